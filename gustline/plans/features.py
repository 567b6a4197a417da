"""Feature jobs: lags, rolling statistics, calendar, horizon targets, model table, split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gustline.operators import features as ft
from gustline.plans.gold import hourly_with_index
from gustline.plans.stations import station_master
from gustline.sources.workspace import new_run_dir

CUTOFF = "2020-07-01 00:00:00"


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    """Wind speed exactly 1 and 24 hours earlier at the same station."""
    return ft.lag_features(hourly_with_index(spark, root))


def rolling_features(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 24-hour mean, stddev and count of hourly wind speed per station."""
    return ft.rolling_features(hourly_with_index(spark, root))


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """UTC hour of day, weekday, month and season of each station hour."""
    return ft.calendar_features(hourly_with_index(spark, root))


def horizon_targets(spark: SparkSession, root: str) -> DataFrame:
    """Wind speed exactly 24, 48 and 72 hours after each station hour."""
    return ft.horizon_targets(hourly_with_index(spark, root))


def model_rows(spark: SparkSession, root: str, hourly: DataFrame | None = None, more: Sequence[str] = ()) -> DataFrame:
    """The model table, computed (not persisted), from the given or freshly computed station hours."""
    hourly = hourly if hourly is not None else hourly_with_index(spark, root)
    return ft.model_table(hourly, station_master(spark, root), more=more)


def build_model_table(spark: SparkSession, root: str, path: str | None = None,
                      hourly: DataFrame | None = None, more: Sequence[str] = ()) -> DataFrame:
    """Write the model table, with ``more`` measurements as features, as Parquet and return it read back."""
    out = path or new_run_dir(spark, "model_table")
    model_rows(spark, root, hourly, more).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def split_table(spark: SparkSession, root: str, cutoff: str = CUTOFF, path: str | None = None,
                hourly: DataFrame | None = None) -> DataFrame:
    """The persisted model table with its train/test label."""
    return ft.time_split(build_model_table(spark, root, path, hourly), cutoff)


def time_split(spark: SparkSession, root: str) -> DataFrame:
    """Train/test label of each model-table row, split by time at the cutoff."""
    return split_table(spark, root).select("station_id", "hour_ts", "horizon_h", "split")
