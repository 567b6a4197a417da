"""Reference SQL (DuckDB dialect) for the gold, feature and report jobs."""

from gustline.plans.archive_sql import OBS_TS, SILVER_SQL
from gustline.plans.stations_sql import LOADED_STATIONS_SQL, STATION_MASTER_SQL


def station_hourly_sql(silver: str) -> str:
    """Station hours over any silver row set."""
    return f"""
WITH u AS (SELECT * FROM ({silver}) s WHERE wind_speed_ms IS NOT NULL),
agg AS (
  SELECT station_id, date_trunc('hour', obs_ts) AS hour_ts, state, count(*) AS n_obs,
    avg(wind_speed_ms) AS wind_speed_ms, max(wind_speed_ms) AS max_wind_speed_ms,
    sum(sin(radians(wind_direction_deg))) AS s, sum(cos(radians(wind_direction_deg))) AS c,
    count(wind_direction_deg) AS nd,
    avg(temperature_c) AS temperature_c, avg(dew_point_c) AS dew_point_c, avg(visibility_m) AS visibility_m,
    avg(ceiling_height_m) AS ceiling_height_m, avg(sea_level_pressure_hpa) AS sea_level_pressure_hpa
  FROM u GROUP BY station_id, date_trunc('hour', obs_ts), state
)
SELECT station_id, hour_ts, state, n_obs, wind_speed_ms, max_wind_speed_ms,
  CASE WHEN nd = 0 OR sqrt(s * s + c * c) < 1e-9 THEN NULL
       WHEN round(degrees(atan2(s, c)), 6) <= 0 THEN round(degrees(atan2(s, c)), 6) + 360
       ELSE round(degrees(atan2(s, c)), 6) END AS wind_direction_deg,
  temperature_c, dew_point_c, visibility_m, ceiling_height_m, sea_level_pressure_hpa
FROM agg
"""


STATION_HOURLY_SQL = station_hourly_sql(SILVER_SQL)

HOURLY_GRID_SQL = f"""
WITH h AS ({STATION_HOURLY_SQL}),
span AS (SELECT station_id, min(hour_ts) AS lo, max(hour_ts) AS hi FROM h GROUP BY station_id),
grid AS (SELECT station_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour_ts FROM span)
SELECT g.station_id, g.hour_ts, h.station_id IS NOT NULL AS observed, h.n_obs, h.wind_speed_ms
FROM grid g LEFT JOIN h ON g.station_id = h.station_id AND g.hour_ts = h.hour_ts
"""

WIND_POTENTIAL_SQL = f"""
SELECT station_id, hour_ts, wind_speed_ms, 0.5 * 1.225 * wind_speed_ms * wind_speed_ms * wind_speed_ms
  AS power_density_wm2
FROM ({STATION_HOURLY_SQL}) h
"""

STATION_DAILY_SQL = f"""
SELECT station_id, CAST(hour_ts AS DATE) AS day, state, count(*) AS n_hours,
  avg(wind_speed_ms) AS mean_wind_speed_ms, min(wind_speed_ms) AS min_wind_speed_ms,
  max(wind_speed_ms) AS max_wind_speed_ms, stddev_samp(wind_speed_ms) AS stddev_wind_speed_ms,
  avg(0.5 * 1.225 * wind_speed_ms * wind_speed_ms * wind_speed_ms) AS mean_power_density_wm2
FROM ({STATION_HOURLY_SQL}) h GROUP BY station_id, CAST(hour_ts AS DATE), state
"""

REGION_DAILY_SQL = f"""
SELECT state, day, count(*) AS n_stations, CAST(sum(n_hours) AS BIGINT) AS n_hours,
  avg(mean_wind_speed_ms) AS mean_wind_speed_ms, max(max_wind_speed_ms) AS max_wind_speed_ms,
  avg(mean_power_density_wm2) AS mean_power_density_wm2
FROM ({STATION_DAILY_SQL}) d GROUP BY state, day
"""

REGION_MONTHLY_SQL = f"""
SELECT state, CAST(date_trunc('month', day) AS DATE) AS month, count(DISTINCT station_id) AS n_stations,
  count(DISTINCT day) AS n_days, count(*) AS n_station_days, CAST(sum(n_hours) AS BIGINT) AS n_hours,
  avg(mean_wind_speed_ms) AS mean_wind_speed_ms, max(max_wind_speed_ms) AS max_wind_speed_ms,
  avg(mean_power_density_wm2) AS mean_power_density_wm2
FROM ({STATION_DAILY_SQL}) d GROUP BY state, CAST(date_trunc('month', day) AS DATE)
"""

BUILD_GOLD_LAYERS_SQL = f"""
SELECT 'station_hourly' AS table_name, (SELECT count(*) FROM ({STATION_HOURLY_SQL}) a) AS n_rows
UNION ALL SELECT 'station_daily', (SELECT count(*) FROM ({STATION_DAILY_SQL}) b)
UNION ALL SELECT 'region_daily', (SELECT count(*) FROM ({REGION_DAILY_SQL}) c)
UNION ALL SELECT 'region_monthly', (SELECT count(*) FROM ({REGION_MONTHLY_SQL}) d)
"""

STATE_WIND_RANKING_SQL = f"""
SELECT month, CAST(rank AS INTEGER) AS rank, state, mean_power_density_wm2 FROM (
  SELECT month, state, mean_power_density_wm2,
    row_number() OVER (PARTITION BY month ORDER BY mean_power_density_wm2 DESC, state ASC) AS rank
  FROM ({REGION_MONTHLY_SQL}) m) r
WHERE rank <= 3
"""

STATION_COVERAGE_SQL = f"""
SELECT station_id, CAST(year(hour_ts) AS INTEGER) AS year, count(*) AS n_hours,
  CASE WHEN (year(hour_ts) % 4 = 0 AND year(hour_ts) % 100 <> 0) OR year(hour_ts) % 400 = 0 THEN 8784 ELSE 8760 END
    AS hours_in_year,
  count(*) / CASE WHEN (year(hour_ts) % 4 = 0 AND year(hour_ts) % 100 <> 0) OR year(hour_ts) % 400 = 0
                  THEN 8784 ELSE 8760 END AS coverage
FROM ({STATION_HOURLY_SQL}) h GROUP BY station_id, year(hour_ts)
"""

LAG_FEATURES_SQL = f"""
WITH h AS ({STATION_HOURLY_SQL})
SELECT h.station_id, h.hour_ts, h.wind_speed_ms, p1.wind_speed_ms AS wind_speed_lag_1h,
  p24.wind_speed_ms AS wind_speed_lag_24h
FROM h
LEFT JOIN h p1 ON p1.station_id = h.station_id AND p1.hour_ts = h.hour_ts - INTERVAL 1 HOUR
LEFT JOIN h p24 ON p24.station_id = h.station_id AND p24.hour_ts = h.hour_ts - INTERVAL 24 HOUR
"""

ROLLING_FEATURES_SQL = f"""
SELECT station_id, hour_ts,
  avg(wind_speed_ms) OVER w AS wind_speed_mean_24h,
  stddev_samp(wind_speed_ms) OVER w AS wind_speed_std_24h,
  count(wind_speed_ms) OVER w AS wind_speed_count_24h
FROM ({STATION_HOURLY_SQL}) h
WINDOW w AS (PARTITION BY station_id ORDER BY hour_ts RANGE BETWEEN INTERVAL 23 HOUR PRECEDING AND CURRENT ROW)
"""

CALENDAR_COLUMNS = """
CAST(hour(hour_ts) AS INTEGER) AS hour_of_day, CAST(isodow(hour_ts) - 1 AS INTEGER) AS day_of_week,
CAST(month(hour_ts) AS INTEGER) AS month,
CASE WHEN month(hour_ts) IN (12, 1, 2) THEN 'DJF' WHEN month(hour_ts) IN (3, 4, 5) THEN 'MAM'
     WHEN month(hour_ts) IN (6, 7, 8) THEN 'JJA' ELSE 'SON' END AS season
"""

CALENDAR_FEATURES_SQL = f"""
SELECT station_id, hour_ts, {CALENDAR_COLUMNS} FROM ({STATION_HOURLY_SQL}) h
"""

HORIZON_TARGETS_SQL = f"""
WITH h AS ({STATION_HOURLY_SQL})
SELECT h.station_id, h.hour_ts, CAST(hz.horizon_h AS INTEGER) AS horizon_h,
  h.hour_ts + hz.horizon_h * INTERVAL 1 HOUR AS target_ts, t.wind_speed_ms AS target_wind_speed_ms
FROM h CROSS JOIN (VALUES (24), (48), (72)) hz(horizon_h)
LEFT JOIN h t ON t.station_id = h.station_id AND t.hour_ts = h.hour_ts + hz.horizon_h * INTERVAL 1 HOUR
"""

MODEL_TABLE_SQL = f"""
WITH lag AS ({LAG_FEATURES_SQL}), roll AS ({ROLLING_FEATURES_SQL}), cal AS ({CALENDAR_FEATURES_SQL}),
tgt AS ({HORIZON_TARGETS_SQL}), m AS ({STATION_MASTER_SQL})
SELECT tgt.station_id, tgt.hour_ts, tgt.horizon_h, tgt.target_ts, lag.wind_speed_ms, lag.wind_speed_lag_1h,
  lag.wind_speed_lag_24h, roll.wind_speed_mean_24h, roll.wind_speed_std_24h, roll.wind_speed_count_24h,
  cal.hour_of_day, cal.day_of_week, cal.month, m.latitude, m.longitude, m.elevation_m, tgt.target_wind_speed_ms
FROM tgt JOIN lag USING (station_id, hour_ts) JOIN roll USING (station_id, hour_ts)
JOIN cal USING (station_id, hour_ts) JOIN m USING (station_id)
WHERE lag.wind_speed_ms IS NOT NULL AND lag.wind_speed_lag_1h IS NOT NULL AND lag.wind_speed_lag_24h IS NOT NULL
  AND roll.wind_speed_mean_24h IS NOT NULL AND roll.wind_speed_std_24h IS NOT NULL
  AND roll.wind_speed_count_24h IS NOT NULL AND m.latitude IS NOT NULL AND m.longitude IS NOT NULL
  AND m.elevation_m IS NOT NULL AND tgt.target_wind_speed_ms IS NOT NULL
"""

TIME_SPLIT_SQL = f"""
SELECT station_id, hour_ts, horizon_h,
  CASE WHEN target_ts < TIMESTAMP '2020-07-01 00:00:00' THEN 'train' ELSE 'test' END AS split
FROM ({MODEL_TABLE_SQL}) t
WHERE target_ts < TIMESTAMP '2020-07-01 00:00:00' OR hour_ts >= TIMESTAMP '2020-07-01 00:00:00'
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH o AS (SELECT {OBS_TS} AS obs_ts, ingested_at FROM observations),
d AS (SELECT CAST(date_trunc('month', obs_ts) AS DATE) AS month, epoch_us(ingested_at) - epoch_us(obs_ts) AS delay
      FROM o WHERE obs_ts IS NOT NULL)
SELECT month, count(*) AS n_rows, count(*) FILTER (WHERE delay > 86400000000) AS n_late_1d,
  count(*) FILTER (WHERE delay > 7 * 86400000000) AS n_late_7d, max(delay) / 3600000000.0 AS max_delay_hours
FROM d GROUP BY month
"""

REPEATED_ROWS_REPORT_SQL = """
WITH per_file AS (SELECT source_file, count(*) AS n_rows FROM observations GROUP BY source_file),
dist AS (SELECT source_file, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM observations) d GROUP BY source_file)
SELECT source_file, n_rows, n_distinct, n_rows - n_distinct AS n_repeated FROM per_file JOIN dist USING (source_file)
"""

UNMATCHED_STATIONS_REPORT_SQL = f"""
WITH o AS (SELECT station FROM observations WHERE ({OBS_TS}) IS NOT NULL),
m AS ({STATION_MASTER_SQL}), l AS ({LOADED_STATIONS_SQL})
SELECT station, count(*) AS n_rows, station IN (SELECT station_id FROM l) AS in_listing
FROM o WHERE station NOT IN (SELECT station_id FROM m) GROUP BY station
"""

DIURNAL_WIND_PROFILE_SQL = f"""
SELECT state, CAST(hour(hour_ts) AS INTEGER) AS hour_of_day, count(DISTINCT station_id) AS n_stations,
  count(*) AS n_station_hours, avg(wind_speed_ms) AS mean_wind_speed_ms,
  avg(0.5 * 1.225 * wind_speed_ms * wind_speed_ms * wind_speed_ms) AS mean_power_density_wm2
FROM ({STATION_HOURLY_SQL}) h GROUP BY state, hour(hour_ts)
"""

STATION_GAP_REPORT_SQL = f"""
WITH g AS (
  SELECT station_id, hour_ts,
    date_diff('hour', lag(hour_ts) OVER (PARTITION BY station_id ORDER BY hour_ts), hour_ts) - 1 AS gap
  FROM ({STATION_HOURLY_SQL}) h)
SELECT station_id, min(hour_ts) AS first_hour_ts, max(hour_ts) AS last_hour_ts,
  date_diff('hour', min(hour_ts), max(hour_ts)) + 1 AS span_hours, count(*) AS n_hours,
  count(*) FILTER (WHERE gap > 0) AS n_gaps, CAST(coalesce(max(gap), 0) AS BIGINT) AS longest_gap_hours
FROM g GROUP BY station_id
"""

GOLD_SQL = {
    "station_hourly": STATION_HOURLY_SQL,
    "hourly_grid": HOURLY_GRID_SQL,
    "wind_potential": WIND_POTENTIAL_SQL,
    "station_daily": STATION_DAILY_SQL,
    "region_daily": REGION_DAILY_SQL,
    "region_monthly": REGION_MONTHLY_SQL,
    "build_gold_layers": BUILD_GOLD_LAYERS_SQL,
    "state_wind_ranking": STATE_WIND_RANKING_SQL,
    "station_coverage": STATION_COVERAGE_SQL,
    "lag_features": LAG_FEATURES_SQL,
    "rolling_features": ROLLING_FEATURES_SQL,
    "calendar_features": CALENDAR_FEATURES_SQL,
    "horizon_targets": HORIZON_TARGETS_SQL,
    "build_model_table": MODEL_TABLE_SQL,
    "time_split": TIME_SPLIT_SQL,
    "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
    "repeated_rows_report": REPEATED_ROWS_REPORT_SQL,
    "unmatched_stations_report": UNMATCHED_STATIONS_REPORT_SQL,
    "diurnal_wind_profile": DIURNAL_WIND_PROFILE_SQL,
    "station_gap_report": STATION_GAP_REPORT_SQL,
}
