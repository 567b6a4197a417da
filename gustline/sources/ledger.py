"""Which version of each archive file the layers hold, and which report years it feeds.

A file is filed under one year but may hold reports of its neighbours, and some
without a readable time (year NULL).  With the fed years on record, a file that
changes or disappears tells which partitions it leaves stale, and no layer has
to be searched for its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.sources.archive import csv_files

LEDGER_SCHEMA = "path string, size_bytes long, modified_at timestamp, feeds array<struct<year:int>>"


def file_versions(listing: DataFrame) -> DataFrame:
    """Path, size and modification time of every CSV file in a listing, each path once."""
    return csv_files(listing).groupBy("path").agg(F.max(F.struct(
        F.col("size_bytes").cast("long").alias("size_bytes"), F.col("modified_at").cast("timestamp").alias("modified_at"))).alias("version")
    ).select("path", "version.*")


def with_fed_years(versions: DataFrame, reports: DataFrame, file: Column, year: Column) -> DataFrame:
    """Ledger rows of the given file versions; ``file`` and ``year`` are columns of ``reports``, which may hold other files too."""
    fed = reports.select(file.alias("path"), year.alias("year")).join(versions.select("path"), "path", "left_semi")
    feeds = fed.groupBy("path").agg(F.collect_set(F.struct("year")).alias("feeds"))
    none = F.array().cast("array<struct<year:int>>")  # files that only have a header
    return versions.join(feeds, "path", "left").withColumn("feeds", F.coalesce("feeds", none))


def write_ledger(ledger: DataFrame, path: str) -> None:
    ledger.select("path", "size_bytes", "modified_at", "feeds").write.parquet(path)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def unchanged_files(ledger: DataFrame, versions: DataFrame) -> DataFrame:
    """Ledger rows of the files that are still there in the same version."""
    now = versions.select("path", F.col("size_bytes").alias("size_now"), F.col("modified_at").alias("modified_now"))
    same = F.col("size_bytes").eqNullSafe(F.col("size_now")) & F.col("modified_at").eqNullSafe(F.col("modified_now"))
    return ledger.join(now, "path").where(same).select(*ledger.columns)


def fed_years(ledger: DataFrame) -> set[int | None]:
    """All report years that the files feed: a handful of calendar years, and None for reports without a readable time."""
    return {r["year"] for r in ledger.select(F.explode("feeds.year").alias("year")).distinct().collect()}
