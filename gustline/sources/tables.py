"""The raw input tables, stored as Parquet under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STATION_HISTORY = "station_history"
OBSERVATIONS = "observations"
FILE_LISTINGS = "file_listings"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table, ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def observations(spark: SparkSession, root: str) -> DataFrame:
    """Raw report rows, one per archive CSV line, all measurement fields as text."""
    return read_table(spark, root, OBSERVATIONS)


def file_listings(spark: SparkSession, root: str) -> DataFrame:
    """Successive listings of the raw archive: path, size, modification time and header."""
    return read_table(spark, root, FILE_LISTINGS)
