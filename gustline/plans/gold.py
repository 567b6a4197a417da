"""Gold jobs: station-hour, station-day, region-day and region-month tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.operators import gold
from gustline.operators.observations import drop_unusable_wind
from gustline.plans.layers import silver_rows
from gustline.plans.stations import station_master
from gustline.sources import layers
from gustline.sources.workspace import new_run_dir


def hourly_with_index(spark: SparkSession, root: str | None, silver: DataFrame | None = None) -> DataFrame:
    """Station-hour rows (with ``hour_index``) from silver rows with a usable wind speed."""
    rows = silver if silver is not None else silver_rows(spark, root)
    return gold.station_hourly(drop_unusable_wind(rows))


def persisted_hourly(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Station hours (with ``hour_index``) written once and read back.

    Jobs that use the station hours more than once read them from this table,
    so the raw reports are scanned once and the lineage is cut.
    """
    out = path or new_run_dir(spark, "station_hours")
    hourly_with_index(spark, root).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def station_hourly(spark: SparkSession, root: str) -> DataFrame:
    """The gold station-hour table: wind and supporting weather per station and UTC hour."""
    return hourly_with_index(spark, root).select(*gold.STATION_HOURLY_COLUMNS)


def hourly_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every hour of each station's reporting span, gaps marked unobserved."""
    return gold.hourly_grid(persisted_hourly(spark, root))


def wind_potential(spark: SparkSession, root: str) -> DataFrame:
    """Wind power density of each station hour."""
    return gold.wind_potential(hourly_with_index(spark, root)).select(
        "station_id", "hour_ts", "wind_speed_ms", "power_density_wm2")


def _daily(spark: SparkSession, root: str) -> DataFrame:
    return gold.station_daily(gold.wind_potential(hourly_with_index(spark, root)))


def station_daily(spark: SparkSession, root: str) -> DataFrame:
    """The gold station-day table of wind speed and power density."""
    return _daily(spark, root)


def _regional(spark: SparkSession, root: str, region: Sequence[Column] | None) -> tuple[DataFrame, list[str]]:
    """Station days and the names of their region columns: the state, or columns over the station master."""
    if region is None:
        return _daily(spark, root), ["state"]
    master = station_master(spark, root)
    return gold.in_regions(_daily(spark, root), master, region), master.select(*region).columns


def region_daily(spark: SparkSession, root: str, region: Sequence[Column] | None = None) -> DataFrame:
    """The gold region-day table: station-day means per day and state, or another region of the station master."""
    return gold.region_daily(*_regional(spark, root, region))


def region_monthly(spark: SparkSession, root: str, region: Sequence[Column] | None = None) -> DataFrame:
    """The gold region-month table: station-day means per month and state, or another region of the station master."""
    return gold.region_monthly(*_regional(spark, root, region))


def state_wind_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The three states with the highest mean power density in each month."""
    return gold.state_wind_ranking(region_monthly(spark, root))


def station_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of each year's hours with a usable wind report, per station."""
    return gold.station_coverage(hourly_with_index(spark, root))


def write_gold(spark: SparkSession, silver: DataFrame, gold_root: str) -> dict[str, str]:
    """Write the four gold tables under ``gold_root``; each level is read back before the next.

    Returns the path of each table.  Reading the written station-hour table
    back cuts the lineage, so the daily and regional tables are aggregated
    from the persisted hours rather than recomputed from the reports.
    """
    paths = {name: f"{gold_root.rstrip('/')}/{name}" for name in
             ("station_hourly", "station_daily", "region_daily", "region_monthly")}
    hourly = gold.wind_potential(hourly_with_index(spark, None, silver)).withColumn("year", F.year("hour_ts"))
    layers.write_layer(hourly.drop("hour_index"), paths["station_hourly"], partition_by="year",
                       cluster_by=("station_id", "hour_ts"), compact=True)
    persisted = spark.read.parquet(paths["station_hourly"])
    daily = gold.station_daily(persisted)
    layers.write_layer(daily, paths["station_daily"], partition_by=None)
    daily_back = spark.read.parquet(paths["station_daily"])
    layers.write_layer(gold.region_daily(daily_back), paths["region_daily"], partition_by=None)
    layers.write_layer(gold.region_monthly(daily_back), paths["region_monthly"], partition_by=None)
    return paths


def build_gold_layers(spark: SparkSession, root: str, gold_root: str | None = None) -> DataFrame:
    """Silver to the four gold tables; returns the row count written to each."""
    out = gold_root or new_run_dir(spark, "gold")
    paths = write_gold(spark, silver_rows(spark, root), out)
    counts = None
    for name, path in paths.items():
        c = spark.read.parquet(path).agg(F.count("*").alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def diurnal_wind_profile(spark: SparkSession, root: str) -> DataFrame:
    """The daily wind cycle per state: mean speed and power density by UTC hour of day."""
    return gold.diurnal_wind_profile(gold.wind_potential(hourly_with_index(spark, root)))


def station_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Per station: span, observed hours, gap count and longest gap, to judge fitness for lag features."""
    return gold.station_gap_report(hourly_with_index(spark, root))
