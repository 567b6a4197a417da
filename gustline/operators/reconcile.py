"""Where every archive row ends up, and whether the written layers hold what they should."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.operators import observations as obs
from gustline.operators.joins import join_dimension

OUTCOMES = ("n_bad_time", "n_out_of_scope", "n_no_wind", "n_used")


class LayerMismatch(RuntimeError):
    """A written layer does not hold the rows that the archive gives it."""


def row_outcomes(reports: DataFrame, inventory: DataFrame, master: DataFrame) -> DataFrame:
    """Per year directory of the archive: its rows, each counted once by how far it gets.

    Without a readable time a row stays in bronze, from a station outside the master
    too; without a usable wind speed it stays in silver; all others are used for gold.
    A year whose files hold no rows has zeros.  Rows are counted by file before the years are joined.
    """
    rows = obs.apply_quality_flags_and_ranges(obs.bronze(reports, carry=("source_file",)))
    known = join_dimension(rows, master.select("station_id", F.lit(True).alias("in_scope")), "station_id", "left")
    outcome = (F.when(F.col("obs_ts").isNull(), "n_bad_time").when(F.col("in_scope").isNull(), "n_out_of_scope")
               .when(F.col("wind_speed_ms").isNull(), "n_no_wind").otherwise("n_used"))
    by_file = known.withColumn("outcome", outcome).groupBy(F.col("source_file").alias("path")).agg(
        *[F.count_if(F.col("outcome") == name).alias(name) for name in OUTCOMES])
    years = inventory.select("path", "year").distinct().join(by_file, "path", "left").groupBy("year").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in OUTCOMES])
    return years.select("year", sum((F.col(c) for c in OUTCOMES), F.lit(0)).cast("long").alias("n_rows"), *OUTCOMES)


def check_layers(outcomes: DataFrame, bronze: DataFrame, silver: DataFrame, hourly: DataFrame) -> None:
    """Compare the rows of written layers with the archive's ``row_outcomes``; raise ``LayerMismatch`` naming the first that differs."""
    total = outcomes.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_rows", "n_no_wind", "n_used")]).first()
    checks = (
        ("bronze", total["n_rows"], bronze.agg(F.count(F.lit(1)))),
        ("silver", total["n_no_wind"] + total["n_used"], silver.agg(F.count(F.lit(1)))),
        ("station_hourly", total["n_used"], hourly.agg(F.coalesce(F.sum("n_obs"), F.lit(0)))),
    )
    for layer, expected, counted in checks:
        found = counted.first()[0]
        if found != expected:
            raise LayerMismatch(f"layer {layer} holds {found} rows, but the archive gives it {expected}")
