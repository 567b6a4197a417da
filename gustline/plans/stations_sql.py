"""Reference SQL (DuckDB dialect) for the station jobs, over the raw ``station_history`` table.

Each constant states in plain SQL what the matching job in
``gustline.plans.stations`` returns, and serves as an independent check of it.
"""

from gustline.functions.text import NULL_TOKENS, WHITESPACE_CLASS


def _null_tokens(col: str) -> str:
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
    return f"CASE WHEN {col} IN ({tokens}) THEN NULL ELSE {col} END"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')"


def _decimal(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN TRY_CAST({expr} AS DOUBLE) END"


def _date(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{8}}') THEN CAST(try_strptime({expr}, '%Y%m%d') AS DATE) END"


SCAN_STATION_HISTORY_SQL = """
SELECT line_no, usaf, wban, station_name, ctry, state, lat, lon, elev_m, begin_date_raw, end_date_raw
FROM station_history
"""

LOADED_STATIONS_SQL = f"""
WITH raw AS (
  SELECT line_no,
    {_null_tokens('usaf')} AS usaf, {_null_tokens('wban')} AS wban,
    {_null_tokens('station_name')} AS station_name, {_null_tokens('ctry')} AS ctry,
    {_null_tokens('state')} AS state, {_null_tokens('lat')} AS lat, {_null_tokens('lon')} AS lon,
    {_null_tokens('elev_m')} AS elev_m, {_null_tokens('begin_date_raw')} AS b, {_null_tokens('end_date_raw')} AS e
  FROM station_history
), norm AS (
  SELECT line_no,
    {_strip('usaf')} || {_strip('wban')} AS station_id,
    {_strip('station_name')} AS station_name,
    {_strip('ctry')} AS country_code,
    coalesce({_strip('state')}, '') AS state,
    {_decimal(_strip('lat'))} AS latitude,
    {_decimal(_strip('lon'))} AS longitude,
    {_decimal(_strip('elev_m'))} AS elevation_m,
    {_date('b')} AS begin_date,
    {_date('e')} AS end_date
  FROM raw
), located AS (
  SELECT *, CAST(year(begin_date) AS INTEGER) AS begin_year, CAST(year(end_date) AS INTEGER) AS end_year
  FROM norm WHERE station_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_id
      ORDER BY end_year DESC NULLS LAST, begin_year ASC NULLS LAST, line_no) AS rn
  FROM located
)
SELECT station_id, station_name, country_code, state, latitude, longitude, elevation_m,
       begin_date, end_date, begin_year, end_year
FROM ranked WHERE rn = 1
"""

MASTER_FILTER = """
country_code = 'US' AND latitude <> 0 AND longitude <> 0
AND coalesce(state, '') NOT IN ('AK', 'HI', 'PR', 'GU', 'VI', 'AS', 'MP')
AND latitude BETWEEN 24.5 AND 49.5 AND longitude BETWEEN -125 AND -66
AND state <> '' AND begin_year IS NOT NULL AND end_year IS NOT NULL
"""

STATION_MASTER_SQL = f"""
SELECT * FROM ({LOADED_STATIONS_SQL}) loaded WHERE {MASTER_FILTER}
"""

SCOPE_FUNNEL_SQL = f"""
WITH s AS ({LOADED_STATIONS_SQL}),
flags AS (
  SELECT country_code = 'US' AS c1,
         latitude <> 0 AND longitude <> 0 AS c2,
         coalesce(state, '') NOT IN ('AK', 'HI', 'PR', 'GU', 'VI', 'AS', 'MP') AS c3,
         latitude BETWEEN 24.5 AND 49.5 AND longitude BETWEEN -125 AND -66 AS c4,
         state <> '' AND begin_year IS NOT NULL AND end_year IS NOT NULL AS c5
  FROM s
)
SELECT 'total_metadata_stations' AS step, count(*) AS station_count FROM flags
UNION ALL SELECT 'us_stations', count(*) FILTER (WHERE c1) FROM flags
UNION ALL SELECT 'valid_coordinate_us_stations', count(*) FILTER (WHERE c1 AND c2) FROM flags
UNION ALL SELECT 'after_excluding_ak_hi_territories', count(*) FILTER (WHERE c1 AND c2 AND c3) FROM flags
UNION ALL SELECT 'contiguous_us_stations', count(*) FILTER (WHERE c1 AND c2 AND c3 AND c4) FROM flags
UNION ALL SELECT 'final_station_master', count(*) FILTER (WHERE c1 AND c2 AND c3 AND c4 AND c5) FROM flags
"""

MASTER_RECONCILE_SQL = f"""
WITH f AS ({SCOPE_FUNNEL_SQL}), m AS ({STATION_MASTER_SQL})
SELECT (SELECT station_count FROM f WHERE step = 'final_station_master') AS stepwise_count,
       (SELECT count(*) FROM m) AS composed_count,
       (SELECT station_count FROM f WHERE step = 'final_station_master') = (SELECT count(*) FROM m) AS counts_match
"""

COUNTRY_COUNTS_SQL = f"""
SELECT country_code, count(*) AS station_count FROM ({LOADED_STATIONS_SQL}) s
GROUP BY country_code ORDER BY station_count DESC, country_code ASC NULLS FIRST LIMIT 10
"""

STATE_COUNTS_SQL = f"""
SELECT state, count(*) AS station_count FROM ({STATION_MASTER_SQL}) m
GROUP BY state ORDER BY station_count DESC, state ASC LIMIT 25
"""

SELECTED_STATE_COUNTS_SQL = f"""
SELECT state, count(*) AS station_count FROM ({STATION_MASTER_SQL}) m
WHERE state IN ('CA', 'TX', 'MN', 'FL') GROUP BY state
"""


def _describe(col: str) -> str:
    v = f"CAST({col} AS DOUBLE)"
    return (
        f"SELECT '{col}' AS column_name, count({v}) AS n, avg({v}) AS mean, stddev_samp({v}) AS stddev, "
        f"min({v}) AS min, quantile_cont({v}, 0.25) AS p25, quantile_cont({v}, 0.5) AS p50, "
        f"quantile_cont({v}, 0.75) AS p75, max({v}) AS max FROM m"
    )


DESCRIBE_COLUMNS_SQL = f"""
WITH m AS ({STATION_MASTER_SQL})
{_describe('latitude')} UNION ALL {_describe('longitude')}
UNION ALL {_describe('begin_year')} UNION ALL {_describe('end_year')}
"""

YEAR_SPAN_SQL = f"""
SELECT min(begin_year) AS earliest_begin_year, max(end_year) AS latest_end_year FROM ({STATION_MASTER_SQL}) m
"""


def _histogram(col: str) -> str:
    return f"""
SELECT '{col}' AS column_name, CAST(b.bin AS INTEGER) AS bin,
       bd.lo + (b.bin - 1) * (bd.hi - bd.lo) / 30 AS bin_lower,
       bd.lo + b.bin * (bd.hi - bd.lo) / 30 AS bin_upper,
       (SELECT count(*) FROM m WHERE m.{col} IS NOT NULL AND
          least(CAST(floor((m.{col} - bd.lo) * 30 / (bd.hi - bd.lo)) AS INTEGER) + 1, 30) = b.bin) AS station_count
FROM range(1, 31) b(bin),
     (SELECT CASE WHEN min({col}) = max({col}) THEN min({col}) - 0.5 ELSE min({col}) END AS lo,
             CASE WHEN min({col}) = max({col}) THEN max({col}) + 0.5 ELSE max({col}) END AS hi FROM m) bd
"""


YEAR_HISTOGRAM_SQL = f"""
WITH m AS ({STATION_MASTER_SQL})
{_histogram('begin_year')} UNION ALL {_histogram('end_year')}
"""

PREVIEW_SQL = f"""
SELECT * FROM ({STATION_MASTER_SQL}) m ORDER BY station_id LIMIT 5
"""

FILTER_WINDOW_OVERLAP_SQL = f"""
SELECT * FROM ({STATION_MASTER_SQL}) m WHERE begin_year <= 2025 AND end_year >= 1995
"""

FILTER_STATES_WINDOW_SQL = f"""
SELECT * FROM ({STATION_MASTER_SQL}) m
WHERE state IN ('CA', 'TX', 'MN', 'FL') AND begin_year <= 2020 AND end_year >= 2018
"""

STATION_SCOPE_STUDY_SQL = f"""
WITH m AS ({STATION_MASTER_SQL})
SELECT step AS metric, station_count FROM ({SCOPE_FUNNEL_SQL}) f
UNION ALL SELECT 'overlap_1995_2025', count(*) FILTER (WHERE begin_year <= 2025 AND end_year >= 1995) FROM m
UNION ALL SELECT 'states_1995_2025', count(*) FILTER (
    WHERE begin_year <= 2025 AND end_year >= 1995 AND state IN ('CA', 'TX', 'MN', 'FL')) FROM m
UNION ALL SELECT 'states_2018_2020', count(*) FILTER (
    WHERE begin_year <= 2020 AND end_year >= 2018 AND state IN ('CA', 'TX', 'MN', 'FL')) FROM m
UNION ALL SELECT 'state_CA', count(*) FILTER (WHERE state = 'CA') FROM m
UNION ALL SELECT 'state_TX', count(*) FILTER (WHERE state = 'TX') FROM m
UNION ALL SELECT 'state_MN', count(*) FILTER (WHERE state = 'MN') FROM m
UNION ALL SELECT 'state_FL', count(*) FILTER (WHERE state = 'FL') FROM m
"""

# Job name -> reference SQL.
STATION_SQL = {
    "scan_station_history": SCAN_STATION_HISTORY_SQL,
    "load_stations": LOADED_STATIONS_SQL,
    "build_station_master": STATION_MASTER_SQL,
    "scope_funnel": SCOPE_FUNNEL_SQL,
    "master_reconcile": MASTER_RECONCILE_SQL,
    "country_counts": COUNTRY_COUNTS_SQL,
    "state_counts": STATE_COUNTS_SQL,
    "selected_state_counts": SELECTED_STATE_COUNTS_SQL,
    "describe_columns": DESCRIBE_COLUMNS_SQL,
    "year_span": YEAR_SPAN_SQL,
    "year_histogram": YEAR_HISTOGRAM_SQL,
    "preview": PREVIEW_SQL,
    "filter_window_overlap": FILTER_WINDOW_OVERLAP_SQL,
    "filter_states_window": FILTER_STATES_WINDOW_SQL,
    "station_scope_study": STATION_SCOPE_STUDY_SQL,
}
