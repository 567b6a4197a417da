"""Reference SQL (DuckDB dialect) for the archive and observation-layer jobs.

Over the raw ``file_listings``, ``observations`` and ``station_history``
tables; each constant states what the matching job returns.
"""

from gustline.plans.stations_sql import STATION_MASTER_SQL

CORE_LIST = ("['STATION', 'DATE', 'SOURCE', 'LATITUDE', 'LONGITUDE', 'ELEVATION', 'NAME', "
             "'REPORT_TYPE', 'QUALITY_CONTROL', 'WND', 'CIG', 'VIS', 'TMP', 'DEW', 'SLP']")

RAW_COLUMNS = ("station, date, source, latitude, longitude, elevation, name, report_type, call_sign, "
               "quality_control, wnd, cig, vis, tmp, dew, slp, rem, aa1, ga1, oc1")

FILE_INVENTORY_SQL = """
SELECT DISTINCT path,
  nullif(regexp_extract(path, '(19|20)[0-9]{2}', 0), '') AS year,
  regexp_replace(regexp_extract(path, '[^/]*$', 0), '\\.csv$', '') AS station_id,
  size_bytes
FROM file_listings
WHERE listed_at = (SELECT max(listed_at) FROM file_listings) AND suffix(path, '.csv')
"""

ARCHIVE_YEARS_SQL = f"""
SELECT DISTINCT year FROM ({FILE_INVENTORY_SQL}) i WHERE year IS NOT NULL
"""

HEADER_AUDIT_SQL = f"""
WITH inv AS ({FILE_INVENTORY_SQL}),
hdr AS (
  SELECT DISTINCT path, header FROM file_listings
  WHERE listed_at = (SELECT max(listed_at) FROM file_listings) AND suffix(path, '.csv')
),
lines AS (SELECT source_file AS path, count(*) AS n FROM observations GROUP BY source_file)
SELECT inv.path, hdr.header AS columns,
  list_filter({CORE_LIST}, lambda c: NOT list_contains(coalesce(hdr.header, []), c)) AS missing_core,
  list_filter(hdr.header, lambda c: NOT list_contains({CORE_LIST}, c)) AS extra_cols,
  CAST(least(coalesce(lines.n, 0), 20) AS BIGINT) AS sample_row_count
FROM inv LEFT JOIN hdr USING (path) LEFT JOIN lines USING (path)
"""

ARCHIVE_DISCOVERY_SQL = f"""
WITH inv AS ({FILE_INVENTORY_SQL}), audit AS ({HEADER_AUDIT_SQL})
SELECT inv.year, count(*) AS n_files, CAST(sum(inv.size_bytes) AS BIGINT) AS total_size_bytes,
  count(*) FILTER (WHERE len(audit.missing_core) > 0) AS n_files_missing_core
FROM inv LEFT JOIN audit USING (path)
WHERE inv.year IS NOT NULL GROUP BY inv.year
"""

SCAN_OBSERVATIONS_SQL = f"""
SELECT source_file, line_no, {RAW_COLUMNS} FROM observations
WHERE source_file IN (SELECT path FROM ({FILE_INVENTORY_SQL}) i)
"""

SCAN_PRUNED_SQL = f"""
SELECT source_file, line_no, {RAW_COLUMNS} FROM observations
WHERE source_file IN (
  SELECT path FROM ({FILE_INVENTORY_SQL}) i
  WHERE year IN ('2019') AND station_id IN (SELECT station_id FROM ({STATION_MASTER_SQL}) m WHERE state = 'TX'))
"""

REFRESH_CHANGED_YEARS_SQL = """
WITH prev AS (
  SELECT DISTINCT path, size_bytes, modified_at FROM file_listings
  WHERE listed_at = (SELECT min(listed_at) FROM file_listings) AND suffix(path, '.csv')
), cur AS (
  SELECT DISTINCT path, size_bytes, modified_at FROM file_listings
  WHERE listed_at = (SELECT max(listed_at) FROM file_listings) AND suffix(path, '.csv')
), changes AS (
  SELECT coalesce(p.path, c.path) AS path,
    CASE WHEN p.path IS NULL THEN 'new' WHEN c.path IS NULL THEN 'removed'
         WHEN p.size_bytes <> c.size_bytes OR p.modified_at <> c.modified_at THEN 'changed' END AS change
  FROM prev p FULL OUTER JOIN cur c ON p.path = c.path
)
SELECT nullif(regexp_extract(path, '(19|20)[0-9]{2}', 0), '') AS year,
  count(*) FILTER (WHERE change = 'new') AS n_new,
  count(*) FILTER (WHERE change = 'changed') AS n_changed,
  count(*) FILTER (WHERE change = 'removed') AS n_removed
FROM changes WHERE change IS NOT NULL GROUP BY 1
"""

DECIMAL = "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)'"


def _decimal(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, {DECIMAL}) THEN TRY_CAST({col} AS DOUBLE) END"


CORE_PROJECTION_SQL = f"""
SELECT source_file, line_no, station, date, source,
  {_decimal('latitude')} AS latitude, {_decimal('longitude')} AS longitude, {_decimal('elevation')} AS elevation,
  name, report_type, quality_control, wnd, cig, vis, tmp, dew, slp
FROM observations
"""

OBS_TS = ("CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') "
          "THEN try_strptime(date, '%Y-%m-%dT%H:%M:%S') END")

OBSERVATION_TIME_SQL = f"""
SELECT source_file, line_no, station AS station_id, obs_ts, CAST(year(obs_ts) AS INTEGER) AS year
FROM (SELECT *, {OBS_TS} AS obs_ts FROM observations) o
"""


def _tok(col: str, n: int, i: int) -> str:
    return f"CASE WHEN len(string_split({col}, ',')) = {n} THEN string_split({col}, ',')[{i}] END"


def _unsigned(col: str, n: int, i: int, sentinel: str, scale: int, as_int: bool = False) -> str:
    t = _tok(col, n, i)
    value = f"TRY_CAST({t} AS INTEGER)" if as_int else f"CAST(TRY_CAST({t} AS BIGINT) AS DOUBLE) / {scale}"
    return f"CASE WHEN regexp_full_match({t}, '[0-9]+') AND {t} <> '{sentinel}' THEN {value} END"


def _signed(col: str, n: int, i: int, sentinel: str, scale: int) -> str:
    t = _tok(col, n, i)
    return (f"CASE WHEN regexp_full_match({t}, '[+-][0-9]+') AND {t} <> '{sentinel}' "
            f"THEN CAST(TRY_CAST({t} AS BIGINT) AS DOUBLE) / {scale} END")


WIND_COLUMNS = (
    f"{_unsigned('wnd', 5, 1, '999', 1, as_int=True)} AS wind_direction_deg, "
    f"{_tok('wnd', 5, 2)} AS wind_direction_qc, {_tok('wnd', 5, 3)} AS wind_type, "
    f"{_unsigned('wnd', 5, 4, '9999', 10)} AS wind_speed_ms, {_tok('wnd', 5, 5)} AS wind_speed_qc"
)
TEMPERATURE_COLUMNS = f"{_signed('tmp', 2, 1, '+9999', 10)} AS temperature_c, {_tok('tmp', 2, 2)} AS temperature_qc"
DEW_POINT_COLUMNS = f"{_signed('dew', 2, 1, '+9999', 10)} AS dew_point_c, {_tok('dew', 2, 2)} AS dew_point_qc"
VISIBILITY_COLUMNS = f"{_unsigned('vis', 4, 1, '999999', 1)} AS visibility_m, {_tok('vis', 4, 2)} AS visibility_qc"
CEILING_COLUMNS = f"{_unsigned('cig', 4, 1, '99999', 1)} AS ceiling_height_m, {_tok('cig', 4, 2)} AS ceiling_qc"
PRESSURE_COLUMNS = (f"{_unsigned('slp', 2, 1, '99999', 10)} AS sea_level_pressure_hpa, "
                    f"{_tok('slp', 2, 2)} AS pressure_qc")

DECODE_WIND_SQL = f"SELECT source_file, line_no, {WIND_COLUMNS} FROM observations"
DECODE_TEMPERATURE_SQL = f"SELECT source_file, line_no, {TEMPERATURE_COLUMNS} FROM observations"
DECODE_DEW_POINT_SQL = f"SELECT source_file, line_no, {DEW_POINT_COLUMNS} FROM observations"
DECODE_VISIBILITY_SQL = f"SELECT source_file, line_no, {VISIBILITY_COLUMNS} FROM observations"
DECODE_CEILING_SQL = f"SELECT source_file, line_no, {CEILING_COLUMNS} FROM observations"
DECODE_PRESSURE_SQL = f"SELECT source_file, line_no, {PRESSURE_COLUMNS} FROM observations"

def bronze_sql(reports_sql: str) -> str:
    """Bronze over any set of raw report rows."""
    return f"""
SELECT station AS station_id, obs_ts, CAST(year(obs_ts) AS INTEGER) AS year, report_type,
  {WIND_COLUMNS}, {TEMPERATURE_COLUMNS}, {DEW_POINT_COLUMNS}, {VISIBILITY_COLUMNS}, {CEILING_COLUMNS},
  {PRESSURE_COLUMNS}
FROM (SELECT *, {OBS_TS} AS obs_ts FROM ({reports_sql}) s) o
"""


BRONZE_SQL = bronze_sql(SCAN_OBSERVATIONS_SQL)

VALID = "('0', '1', '4', '5')"

def silver_sql(bronze_sql: str) -> str:
    """Silver over any bronze row set."""
    return f"""
SELECT b.station_id, b.obs_ts, b.year, b.report_type,
  CASE WHEN wind_direction_qc IN {VALID} AND wind_direction_deg BETWEEN 1 AND 360 THEN wind_direction_deg END
    AS wind_direction_deg, wind_direction_qc, wind_type,
  CASE WHEN wind_speed_qc IN ('1', '5') AND wind_speed_ms BETWEEN 0 AND 90 THEN wind_speed_ms END
    AS wind_speed_ms, wind_speed_qc,
  CASE WHEN temperature_qc IN {VALID} AND temperature_c BETWEEN -93.2 AND 61.8 THEN temperature_c END
    AS temperature_c, temperature_qc,
  CASE WHEN dew_point_qc IN {VALID} AND dew_point_c BETWEEN -98.2 AND 36.8 THEN dew_point_c END
    AS dew_point_c, dew_point_qc,
  CASE WHEN visibility_qc IN {VALID} AND visibility_m >= 0 THEN visibility_m END AS visibility_m, visibility_qc,
  CASE WHEN ceiling_qc IN {VALID} AND ceiling_height_m >= 0 THEN ceiling_height_m END
    AS ceiling_height_m, ceiling_qc,
  CASE WHEN pressure_qc IN {VALID} AND sea_level_pressure_hpa BETWEEN 860 AND 1090 THEN sea_level_pressure_hpa END
    AS sea_level_pressure_hpa, pressure_qc,
  m.station_name, m.state, m.latitude, m.longitude, m.elevation_m
FROM ({bronze_sql}) b JOIN ({STATION_MASTER_SQL}) m ON b.station_id = m.station_id
WHERE b.obs_ts IS NOT NULL
"""


SILVER_SQL = silver_sql(BRONZE_SQL)

# (measurement, flag column, accepted flags, range condition on v)
QUALITY_RULES = (
    ("wind_direction_deg", "wind_direction_qc", VALID, "v BETWEEN 1 AND 360"),
    ("wind_speed_ms", "wind_speed_qc", "('1', '5')", "v BETWEEN 0 AND 90"),
    ("temperature_c", "temperature_qc", VALID, "v BETWEEN -93.2 AND 61.8"),
    ("dew_point_c", "dew_point_qc", VALID, "v BETWEEN -98.2 AND 36.8"),
    ("visibility_m", "visibility_qc", VALID, "v >= 0"),
    ("ceiling_height_m", "ceiling_qc", VALID, "v >= 0"),
    ("sea_level_pressure_hpa", "pressure_qc", VALID, "v BETWEEN 860 AND 1090"),
)


def _quality(measurement: str, flag: str, accepted: str, in_range: str) -> str:
    usable = f"v IS NOT NULL AND f IN {accepted} AND {in_range}"
    return f"""
SELECT '{measurement}' AS measurement, count(*) AS n_total,
  count(*) FILTER (WHERE v IS NULL) AS n_missing,
  count(*) FILTER (WHERE v IS NOT NULL AND (f IS NULL OR f NOT IN {accepted})) AS n_flag_rejected,
  count(*) FILTER (WHERE v IS NOT NULL AND f IN {accepted} AND NOT ({in_range})) AS n_out_of_range,
  count(*) FILTER (WHERE {usable}) AS n_usable,
  avg(v) FILTER (WHERE {usable}) AS mean,
  stddev_samp(v) FILTER (WHERE {usable}) AS stddev,
  min(v) FILTER (WHERE {usable}) AS min,
  quantile_cont(v, 0.5) FILTER (WHERE {usable}) AS median,
  max(v) FILTER (WHERE {usable}) AS max
FROM (SELECT CAST({measurement} AS DOUBLE) AS v, {flag} AS f FROM b) x"""


QUALITY_REPORT_SQL = (
    f"WITH b AS (SELECT * FROM ({BRONZE_SQL}) bb WHERE obs_ts IS NOT NULL)"
    + " UNION ALL ".join(_quality(*r) for r in QUALITY_RULES)
)

SPARSITY_COLUMNS = ("station", "date", "source", "latitude", "longitude", "elevation", "name", "report_type",
                    "call_sign", "quality_control", "wnd", "cig", "vis", "tmp", "dew", "slp", "rem", "aa1",
                    "ga1", "oc1")

COLUMN_SPARSITY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NOT NULL AND {c} <> '') AS n_filled, "
    f"count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NOT NULL AND {c} <> '') / count(*) AS fill_rate "
    f"FROM observations"
    for c in SPARSITY_COLUMNS
)

STATION_POSITION_AUDIT_SQL = f"""
WITH r AS (
  SELECT station AS station_id, CAST({OBS_TS} AS DATE) AS day, {_decimal('latitude')} AS lat, {_decimal('longitude')} AS lon
  FROM ({SCAN_OBSERVATIONS_SQL}) s),
p AS (
  SELECT m.station_id, coalesce(lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180, false) AS located, lat, lon,
    day NOT BETWEEN m.begin_date AND m.end_date AS outside, radians(m.latitude) AS lat0, radians(m.longitude) AS lon0
  FROM r JOIN ({STATION_MASTER_SQL}) m USING (station_id))
SELECT station_id, count(*) AS n_rows, count(*) FILTER (WHERE located) AS n_located,
  count(DISTINCT (lat, lon)) FILTER (WHERE located) AS n_positions,
  max(2 * 6371 * asin(sqrt(least(1, sin((radians(lat) - lat0) / 2) ** 2
    + cos(lat0) * cos(radians(lat)) * sin((radians(lon) - lon0) / 2) ** 2)))) FILTER (WHERE located) AS max_distance_km,
  count(*) FILTER (WHERE outside) AS n_outside_period
FROM p GROUP BY station_id
"""

RECONCILE_LAYERS_SQL = f"""
WITH r AS (
  SELECT source_file AS path, CASE
    WHEN obs_ts IS NULL THEN 'bad time' WHEN m.station_id IS NULL THEN 'out of scope'
    WHEN wind_speed_qc IN ('1', '5') AND wind_speed_ms BETWEEN 0 AND 90 THEN 'used' ELSE 'no wind' END AS outcome
  FROM (SELECT source_file, station, {OBS_TS} AS obs_ts, {WIND_COLUMNS} FROM observations) o
  LEFT JOIN ({STATION_MASTER_SQL}) m ON m.station_id = o.station)
SELECT year, count(outcome) AS n_rows, count(*) FILTER (WHERE outcome = 'bad time') AS n_bad_time,
  count(*) FILTER (WHERE outcome = 'out of scope') AS n_out_of_scope, count(*) FILTER (WHERE outcome = 'no wind') AS n_no_wind,
  count(*) FILTER (WHERE outcome = 'used') AS n_used
FROM (SELECT DISTINCT path, year FROM ({FILE_INVENTORY_SQL}) i) f LEFT JOIN r USING (path) GROUP BY year
"""

ARCHIVE_SQL = {
    "file_inventory": FILE_INVENTORY_SQL,
    "archive_years": ARCHIVE_YEARS_SQL,
    "header_audit": HEADER_AUDIT_SQL,
    "archive_discovery": ARCHIVE_DISCOVERY_SQL,
    "scan_observations": SCAN_OBSERVATIONS_SQL,
    "scan_pruned": SCAN_PRUNED_SQL,
    "station_position_audit": STATION_POSITION_AUDIT_SQL,
    "reconcile_layers": RECONCILE_LAYERS_SQL,
    "refresh_changed_years": REFRESH_CHANGED_YEARS_SQL,
    "core_projection": CORE_PROJECTION_SQL,
    "observation_time": OBSERVATION_TIME_SQL,
    "decode_wind": DECODE_WIND_SQL,
    "decode_temperature": DECODE_TEMPERATURE_SQL,
    "decode_dew_point": DECODE_DEW_POINT_SQL,
    "decode_visibility": DECODE_VISIBILITY_SQL,
    "decode_ceiling": DECODE_CEILING_SQL,
    "decode_pressure": DECODE_PRESSURE_SQL,
    "ingest_bronze": BRONZE_SQL,
    "build_silver": SILVER_SQL,
    "quality_report": QUALITY_REPORT_SQL,
    "column_sparsity": COLUMN_SPARSITY_SQL,
}
