"""Jobs that judge the wind forecast: monthly retraining, choices of features, and likely ranges."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.operators import backtest
from gustline.operators import features as ft
from gustline.operators import forecast as fc
from gustline.plans.features import CUTOFF, build_model_table
from gustline.plans.gold import persisted_hourly
from gustline.plans.models import forecasts_and_errors
from gustline.sources.workspace import new_run_dir

FEATURE_SETS = {
    "wind": ft.FEATURES,
    "wind_weather": (*ft.FEATURES, "temperature_c", "dew_point_c", "sea_level_pressure_hpa"),
}


def rolling_backtest(spark: SparkSession, root: str, first_month: dt.date = dt.date(2020, 1, 1)) -> DataFrame:
    """Replay monthly retraining: fit on the past, forecast the next month, compare with persistence."""
    return backtest.rolling_backtest(build_model_table(spark, root), first_month)


def compare_feature_sets(spark: SparkSession, root: str, feature_sets: Mapping[str, Sequence[str]] = FEATURE_SETS) -> DataFrame:
    """Whether further measurements of the hour improve the forecast.

    A set may name any feature of the model table and any measurement of the
    station hours.  All sets are compared on the rows that have every one of them.
    """
    more = tuple(dict.fromkeys(c for features in feature_sets.values() for c in features if c not in ft.FEATURES))
    table = build_model_table(spark, root, more=more)
    return backtest.compare_feature_sets(ft.time_split(table, CUTOFF), feature_sets)


def forecast_range(spark: SparkSession, root: str, low: float = 0.1, high: float = 0.9) -> DataFrame:
    """Each station's latest forecasts with a likely range of wind speed and power, from past forecast errors."""
    forecasts, tested = forecasts_and_errors(spark, root, persisted_hourly(spark, root))
    path = new_run_dir(spark, "forecast_errors")
    tested.select("horizon_h", (F.col(fc.LABEL) - F.col(fc.PREDICTION)).alias("error")).write.parquet(path)
    return backtest.forecast_range(forecasts, spark.read.parquet(path), low, high)
