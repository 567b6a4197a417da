"""Reference SQL (DuckDB dialect) for the nightly gold update."""

from gustline.plans.archive_sql import FILE_INVENTORY_SQL, bronze_sql, silver_sql
from gustline.plans.gold_sql import station_hourly_sql


def _hours(arrived: str) -> str:
    """Station hours of the reports that arrived in a period."""
    reports = f"SELECT * FROM observations WHERE source_file IN (SELECT path FROM ({FILE_INVENTORY_SQL}) i) AND {arrived}"
    return station_hourly_sql(silver_sql(bronze_sql(reports)))


def _changes(table: str, keys: str) -> str:
    return f"""
SELECT '{table}' AS table_name, count(*) FILTER (WHERE fresh AND NOT old) AS n_inserted,
  count(*) FILTER (WHERE fresh AND old) AS n_updated, count(*) FILTER (WHERE NOT fresh) AS n_unchanged
FROM (SELECT bool_or(fresh) AS fresh, bool_or(NOT fresh) AS old FROM hours GROUP BY {keys}) k"""


UPDATE_GOLD_INCREMENT_SQL = f"""
WITH hours AS (
  SELECT station_id, state, hour_ts, false AS fresh FROM ({_hours("ingested_at < '2020-12-01'")}) a
  UNION ALL SELECT station_id, state, hour_ts, true FROM ({_hours("ingested_at >= '2020-12-01'")}) b)
{' UNION ALL '.join([
    _changes("station_hourly", "station_id, hour_ts"),
    _changes("station_daily", "station_id, CAST(hour_ts AS DATE)"),
    _changes("region_daily", "state, CAST(hour_ts AS DATE)"),
    _changes("region_monthly", "state, date_trunc('month', hour_ts)"),
])}
"""

INCREMENT_SQL = {"update_gold_increment": UPDATE_GOLD_INCREMENT_SQL}
