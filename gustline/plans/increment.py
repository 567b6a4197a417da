"""Nightly updates of the gold tables from newly arrived reports.

Each batch of reports is stored as station-hour sums of its own, by month.  Only
the hours that a batch touches are added up again over all batches, and from them
only their days and months; every other row stays as it was.  All tables are
partitioned by month, and only the touched months are rewritten.

A batch has a name.  Running it again replaces its own sums and derives the same
rows, so a run that stopped anywhere is simply repeated, and no report counts twice.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.timecols import hour_from_index
from gustline.operators import gold
from gustline.operators import hour_sums as sums
from gustline.operators import observations as obs
from gustline.plans.archive import file_inventory
from gustline.plans.stations import station_master
from gustline.sources import reports as rep
from gustline.sources import tables
from gustline.sources.workspace import new_run_dir

# The gold tables in the order in which they follow from each other, and their keys.
GOLD_KEYS = {
    "station_hourly": ("station_id", "hour_ts"),
    "station_daily": ("station_id", "day"),
    "region_daily": ("state", "day"),
    "region_monthly": ("state", "month"),
}
SINCE = dt.datetime(2020, 12, 1, tzinfo=dt.timezone.utc)


def _month(day: Column) -> Column:
    return F.date_format(day, "yyyy-MM")


def _write(rows: DataFrame, path: str, *partitions: str) -> None:
    """Overwrite the partitions that ``rows`` has, each with a few well-sized files."""
    rows.hint("rebalance", *partitions).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


def add_batch(usable: DataFrame, gold_root: str, batch: str) -> DataFrame:
    """Merge rows with a usable wind speed into the gold tables under ``gold_root``, which are made if they aren't there.

    Returns a row for each key that the batch touches: the ``table_name`` and
    whether it ``is_new``, as no other batch has reports for it.  A batch without
    rows changes nothing.
    """
    spark, root = usable.sparkSession, gold_root.rstrip("/")
    own = sums.hour_sums(usable).withColumn("in_month", _month(hour_from_index(F.col("hour_index")))).withColumn("batch", F.lit(batch))
    staged = new_run_dir(spark, "gold_batch")
    own.write.parquet(staged)
    own = spark.read.schema(own.schema).parquet(staged)
    months = [r[0] for r in own.select("in_month").distinct().collect()]  # calendar months
    _write(own, f"{root}/hour_sums", "in_month", "batch")
    stored = spark.read.schema(own.schema).parquet(f"{root}/hour_sums").where(F.col("in_month").isin(months))

    # Which batches know an hour tells whether its row, and those of its day and month, are new.
    hour = hour_from_index(F.col("hour_index"))
    known = stored.select("station_id", "state", hour.alias("hour_ts"), F.to_date(hour).alias("day"),
                          F.trunc(F.to_date(hour), "month").alias("month"), (F.col("batch") == batch).alias("own"))
    touched = {table: known.groupBy(*keys).agg(F.bool_or("own").alias("touched"), F.bool_and("own").alias("is_new")).where("touched")
               for table, keys in GOLD_KEYS.items()}

    def touched_part(rows: DataFrame, table: str) -> DataFrame:
        return rows.join(touched[table], list(GOLD_KEYS[table]), "left_semi")

    def replace(table: str, rows: DataFrame, day: Column) -> DataFrame:
        """Put ``rows`` in place of the touched ones; returns the table's rows of the touched months."""
        path, rows = f"{root}/{table}", rows.withColumn("in_month", _month(day))
        _write(rows.limit(0), path, "in_month")  # makes the table if it isn't there
        old = spark.read.schema(rows.schema).parquet(path).where(F.col("in_month").isin(months))
        kept = old.join(touched[table], list(GOLD_KEYS[table]), "left_anti")
        following = new_run_dir(spark, "gold_months")  # a table cannot be read while it is overwritten
        kept.unionByName(rows).write.parquet(following)
        _write(spark.read.schema(rows.schema).parquet(following), path, "in_month")
        return spark.read.schema(rows.schema).parquet(path).where(F.col("in_month").isin(months)).drop("in_month")

    of_hours = stored.join(own.select("station_id", "hour_index"), ["station_id", "hour_index"], "left_semi").drop("in_month", "batch")
    hourly = gold.wind_potential(sums.hours_from_sums(sums.add_sums(of_hours))).drop("hour_index")
    hours = replace("station_hourly", hourly, F.col("hour_ts")).withColumn("day", F.to_date("hour_ts"))
    days = replace("station_daily", gold.station_daily(touched_part(hours, "station_daily")), F.col("day")).withColumn("month", F.trunc("day", "month"))
    replace("region_daily", gold.region_daily(touched_part(days, "region_daily")), F.col("day"))
    replace("region_monthly", gold.region_monthly(touched_part(days, "region_monthly")), F.col("month"))
    return reduce(DataFrame.unionByName, [keys.select(F.lit(table).alias("table_name"), "is_new") for table, keys in touched.items()])


def update_gold_increment(spark: SparkSession, root: str, since: dt.datetime = SINCE, gold_root: str | None = None) -> DataFrame:
    """Merge the reports that arrived at ``since`` or later into gold tables built from the earlier ones.

    Returns for each gold table how many rows came in, were updated, and stayed.
    """
    target = gold_root or new_run_dir(spark, "gold")
    master, inventory = station_master(spark, root), file_inventory(spark, root)

    def usable(arrived: Column) -> DataFrame:
        reports = rep.scan_observations(tables.observations(spark, root).where(arrived), inventory)
        return obs.drop_unusable_wind(obs.silver(obs.bronze(reports), master))

    add_batch(usable(F.col("ingested_at") < F.lit(since)), target, "earlier")
    touched = add_batch(usable(F.col("ingested_at") >= F.lit(since)), target, f"since {since:%Y-%m-%d %H:%M}")
    changes = touched.groupBy("table_name").agg(F.count_if("is_new").alias("n_inserted"), F.count_if(~F.col("is_new")).alias("n_updated"))
    totals = reduce(DataFrame.unionByName, [_count(spark, f"{target}/{table}", table) for table in GOLD_KEYS])
    inserted, updated = (F.coalesce(c, F.lit(0)) for c in ("n_inserted", "n_updated"))
    return totals.join(changes, "table_name", "left").select(
        "table_name", inserted.alias("n_inserted"), updated.alias("n_updated"), (F.col("n_rows") - inserted - updated).alias("n_unchanged"))


def _count(spark: SparkSession, path: str, table: str) -> DataFrame:
    rows = spark.read.schema("in_month string").parquet(path)
    return rows.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(table).alias("table_name"), "n_rows")
