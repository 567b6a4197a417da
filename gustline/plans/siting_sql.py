"""Reference SQL (DuckDB dialect) for the siting jobs."""

from gustline.plans.archive_sql import BRONZE_SQL
from gustline.plans.gold_sql import STATION_HOURLY_SQL
from gustline.plans.stations_sql import STATION_MASTER_SQL

WIND_ROSE_SQL = f"""
WITH h AS (SELECT *, 0.5 * 1.225 * wind_speed_ms ** 3 AS power FROM ({STATION_HOURLY_SQL}) s WHERE wind_direction_deg IS NOT NULL),
total AS (SELECT station_id, count(*) AS hours, sum(power) AS energy FROM h GROUP BY station_id)
SELECT h.station_id, CASE WHEN wind_direction_deg >= 348.75 THEN 0.0::DOUBLE ELSE floor((wind_direction_deg + 11.25) / 22.5) * 22.5::DOUBLE END AS sector_deg,
  count(*) AS n_hours, avg(wind_speed_ms) AS mean_wind_speed_ms, count(*) / any_value(hours) AS hour_share,
  CASE WHEN any_value(energy) > 0 THEN sum(power) / any_value(energy) END AS energy_share
FROM h JOIN total USING (station_id) GROUP BY 1, 2
"""

WIND_ATLAS_SQL = f"""
WITH s AS (
  SELECT station_id, CAST(month(hour_ts) AS INTEGER) AS month_of_year, count(*) AS hours, avg(wind_speed_ms) AS speed,
    avg(0.5 * 1.225 * wind_speed_ms ** 3) AS power
  FROM ({STATION_HOURLY_SQL}) h GROUP BY 1, 2)
SELECT CAST(floor(latitude) AS INTEGER) AS cell_latitude, CAST(floor(longitude) AS INTEGER) AS cell_longitude, month_of_year,
  count(DISTINCT station_id) AS n_stations, CAST(sum(hours) AS BIGINT) AS n_hours, avg(speed) AS mean_wind_speed_ms,
  avg(power) AS mean_power_density_wm2
FROM s JOIN ({STATION_MASTER_SQL}) m USING (station_id) GROUP BY 1, 2, 3
"""

QUALITY_RULE_STUDY_SQL = f"""
WITH b AS (
  SELECT station_id, m.state, date_trunc('hour', obs_ts) AS hour, wind_speed_ms, wind_speed_qc
  FROM ({BRONZE_SQL}) r JOIN ({STATION_MASTER_SQL}) m USING (station_id)
  WHERE obs_ts IS NOT NULL AND wind_speed_ms BETWEEN 0 AND 90),
u AS (
  SELECT 'strict' AS rule, * FROM b WHERE wind_speed_qc IN ('1', '5')
  UNION ALL SELECT 'valid', * FROM b WHERE wind_speed_qc IN ('0', '1', '4', '5')
  UNION ALL SELECT 'any', * FROM b),
h AS (SELECT rule, state, station_id, hour, count(*) AS n, avg(wind_speed_ms) AS speed FROM u GROUP BY ALL)
SELECT rule, state, CAST(sum(n) AS BIGINT) AS n_obs, count(*) AS n_hours, avg(speed) AS mean_wind_speed_ms,
  avg(0.5 * 1.225 * speed ** 3) AS mean_power_density_wm2
FROM h GROUP BY rule, state
"""

NEIGHBOUR_CHECK_SQL = f"""
WITH h AS MATERIALIZED (SELECT station_id, hour_ts, wind_speed_ms FROM ({STATION_HOURLY_SQL}) s),
m AS MATERIALIZED (SELECT station_id, radians(latitude) AS lat, radians(longitude) AS lon FROM ({STATION_MASTER_SQL}) m
  WHERE station_id IN (SELECT station_id FROM h)),
d AS (
  SELECT a.station_id, b.station_id AS neighbour_id,
    2 * 6371 * asin(sqrt(least(1, sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) AS km
  FROM m a JOIN m b ON a.station_id <> b.station_id),
p AS (
  SELECT station_id, neighbour_id FROM d WHERE km <= 300
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY km, neighbour_id) <= 5),
x AS (
  SELECT h.station_id, h.hour_ts, any_value(h.wind_speed_ms) - avg(n.wind_speed_ms) AS diff
  FROM h JOIN p USING (station_id) JOIN h n ON n.station_id = p.neighbour_id AND n.hour_ts = h.hour_ts GROUP BY 1, 2)
SELECT s.station_id, (SELECT count(*) FROM p WHERE p.station_id = s.station_id) AS n_neighbours, count(x.diff) AS n_shared_hours,
  avg(x.diff) AS mean_difference_ms, sqrt(avg(x.diff ** 2)) AS rms_difference_ms
FROM (SELECT DISTINCT station_id FROM h) s LEFT JOIN x USING (station_id) GROUP BY s.station_id
"""

SITING_SQL = {
    "neighbour_check": NEIGHBOUR_CHECK_SQL,
    "wind_rose": WIND_ROSE_SQL,
    "wind_atlas": WIND_ATLAS_SQL,
    "quality_rule_study": QUALITY_RULE_STUDY_SQL,
}
