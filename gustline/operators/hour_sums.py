"""Station-hour aggregates as sums that can be added up, so that late reports can join hours that are already there."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.timecols import hour_from_index, hour_index
from gustline.functions.wind import vector_mean_direction
from gustline.operators.gold import STATION_HOURLY_COLUMNS, SUPPORTING

KEYS = ("station_id", "hour_index", "state")
# Columns of which the greatest value counts; all others are added up.
GREATEST = ("speed_max", "last_arrival")


def hour_sums(usable: DataFrame, *more: Column) -> DataFrame:
    """Per station and hour of rows with a usable wind speed: counts, sums and the greatest speed, and ``more`` aggregates."""
    rad = F.radians(F.col("wind_direction_deg").cast("double"))
    return usable.withColumn("hour_index", hour_index(F.col("obs_ts"))).groupBy(*KEYS).agg(
        F.count("*").alias("n_obs"), F.sum("wind_speed_ms").alias("speed_sum"), F.max("wind_speed_ms").alias("speed_max"),
        F.count("wind_direction_deg").alias("n_directions"), F.sum(F.sin(rad)).alias("sin_sum"), F.sum(F.cos(rad)).alias("cos_sum"),
        *[F.count(c).alias(f"{c}_n") for c in SUPPORTING], *[F.sum(c).alias(f"{c}_sum") for c in SUPPORTING], *more)


def add_sums(sums: DataFrame) -> DataFrame:
    """One row per station and hour from any number of partial ones."""
    return sums.groupBy(*KEYS).agg(*[
        (F.max if c in GREATEST else F.sum)(c).alias(c) for c in sums.columns if c not in KEYS])


def hours_from_sums(sums: DataFrame) -> DataFrame:
    """The station-hour table that the summed-up reports give, with ``hour_index``."""
    return sums.select(
        *KEYS, hour_from_index(F.col("hour_index")).alias("hour_ts"), "n_obs", (F.col("speed_sum") / F.col("n_obs")).alias("wind_speed_ms"),
        F.col("speed_max").alias("max_wind_speed_ms"),
        vector_mean_direction(F.col("sin_sum"), F.col("cos_sum"), F.col("n_directions")).alias("wind_direction_deg"),
        *[F.when(F.col(f"{c}_n") > 0, F.col(f"{c}_sum") / F.col(f"{c}_n")).alias(c) for c in SUPPORTING],
    ).select(*STATION_HOURLY_COLUMNS, "hour_index")
