"""Streaming sources of report rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def report_stream(spark: SparkSession, landing_dir: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Report rows arriving as Parquet files in a landing folder, oldest file first.

    Each new file is picked up once; the query's checkpoint records which
    files were consumed, so a restarted query resumes where it stopped.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)
