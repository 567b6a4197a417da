"""Report jobs: arrival lateness, approximate profiles, repeated rows, unmatched stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.timecols import report_time
from gustline.operators import reports as rp
from gustline.operators.observations import drop_unusable_wind
from gustline.plans.archive import scan_observations
from gustline.plans.layers import silver_rows
from gustline.plans.stations import load_stations, station_master
from gustline.sources import layers, tables
from gustline.sources.workspace import new_run_dir


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per observation month: rows, rows over 1 and 7 days late, and the largest delay."""
    return rp.late_arrival_report(tables.observations(spark, root))


def approx_speed_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of usable wind speed per station."""
    return rp.approx_speed_quantiles(drop_unusable_wind(silver_rows(spark, root)))


def approx_reporting_stations(spark: SparkSession, root: str) -> DataFrame:
    """Approximate count of stations reporting usable wind per state and month."""
    return rp.approx_reporting_stations(drop_unusable_wind(silver_rows(spark, root)))


def repeated_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Per archive file: rows, distinct rows and exact repeats (re-deliveries)."""
    return rp.repeated_rows_report(tables.observations(spark, root))


def unmatched_stations_report(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Write report rows of out-of-master stations to a quarantine table; summarise them per station."""
    reports = tables.observations(spark, root)
    timed = reports.where(report_time(F.col("date")).isNotNull())
    unmatched = rp.unmatched_rows(timed, station_master(spark, root))
    path = quarantine_path or new_run_dir(spark, "quarantine")
    layers.write_layer(unmatched, path, partition_by=None)
    return rp.unmatched_stations_report(spark.read.parquet(path), load_stations(spark, root))


def station_position_audit(spark: SparkSession, root: str) -> DataFrame:
    """Master stations whose listed position or period can be held against what their own reports say."""
    return rp.station_position_audit(scan_observations(spark, root), station_master(spark, root))
