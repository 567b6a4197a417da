"""Writers for the station export and the bronze, silver and gold layers."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Partitions that a task writes side by side; a scan task holds rows of one or two years.
OPEN_FILES = 16
OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"

# Schemas of the persisted layers, used when reading them back so that the
# partition column keeps its declared type.
BRONZE_SCHEMA = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("obs_ts", T.TimestampNTZType()),
    T.StructField("report_type", T.StringType()),
    T.StructField("wind_direction_deg", T.IntegerType()),
    T.StructField("wind_direction_qc", T.StringType()),
    T.StructField("wind_type", T.StringType()),
    T.StructField("wind_speed_ms", T.DoubleType()),
    T.StructField("wind_speed_qc", T.StringType()),
    T.StructField("temperature_c", T.DoubleType()),
    T.StructField("temperature_qc", T.StringType()),
    T.StructField("dew_point_c", T.DoubleType()),
    T.StructField("dew_point_qc", T.StringType()),
    T.StructField("visibility_m", T.DoubleType()),
    T.StructField("visibility_qc", T.StringType()),
    T.StructField("ceiling_height_m", T.DoubleType()),
    T.StructField("ceiling_qc", T.StringType()),
    T.StructField("sea_level_pressure_hpa", T.DoubleType()),
    T.StructField("pressure_qc", T.StringType()),
    T.StructField("year", T.IntegerType()),
])

# The persisted bronze layer also keeps each row's archive file, so a refresh
# can tell which report years a changed or removed file used to feed.
BRONZE_LAYER_SCHEMA = T.StructType(BRONZE_SCHEMA.fields[:-1] + [
    T.StructField("source_file", T.StringType()),
    T.StructField("year", T.IntegerType()),
])

SILVER_SCHEMA = T.StructType(BRONZE_SCHEMA.fields[:-1] + [
    T.StructField("station_name", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("elevation_m", T.DoubleType()),
    T.StructField("year", T.IntegerType()),
])


def write_station_csv(master: DataFrame, path: str) -> None:
    """Write the station master as one CSV file with a header, sorted by station id.

    The master is one row per station of a listing (bounded by the listing),
    so gathering it into one sorted file is safe; years stay integers.
    """
    (
        master.orderBy("station_id").coalesce(1)
        .write.mode("overwrite").option("header", "true").csv(path)
    )


def write_layer(df: DataFrame, path: str, partition_by: str | None = "year", dynamic: bool = False,
                cluster_by: tuple[str, ...] = (), compact: bool = False) -> None:
    """Write a layer as snappy Parquet, overwriting; optionally only the partitions present in ``df``.

    Rows are written by the tasks that made them, without a shuffle: the archive
    keeps each year's files together, so a scan task feeds one or two years.
    ``compact`` first rebalances rows on the partition column, for tables whose
    tasks hold rows of every year, such as those behind an aggregation; adaptive
    execution then writes each year as a few well-sized files.  ``cluster_by``
    sorts rows within each file.  Other tasks keep a file open for each partition
    instead of sorting all their rows by it, so their memory does not grow with them.
    """
    if partition_by and compact:
        df = df.hint("rebalance", partition_by)
    if cluster_by:
        df = df.sortWithinPartitions(*([partition_by] if partition_by else []), *cluster_by)
    writer = df.write.mode("overwrite").option("compression", "snappy")
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    with _open_files(df.sparkSession, 0 if cluster_by else OPEN_FILES):
        writer.parquet(path)


@contextmanager
def _open_files(spark: SparkSession, files: int) -> Iterator[None]:
    """Let a task write so many partitions side by side; beyond that it sorts the rest of its rows."""
    before = spark.conf.get(OPEN_FILES_KEY)
    spark.conf.set(OPEN_FILES_KEY, str(files))
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES_KEY, before)


def read_layer(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a written layer back, with its declared schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def empty_partitions(spark: SparkSession, path: str, schema: T.StructType, column: str, values) -> None:
    """Empty the listed partitions of a partitioned Parquet table.

    The table is registered as an external table over ``path`` and each
    partition is overwritten with no rows (a static-partition INSERT
    OVERWRITE), so Spark's own commit protocol replaces its content.
    Dropping the external table afterwards leaves the data in place.
    """
    import uuid

    name = f"layer_{uuid.uuid4().hex}"
    data_cols = [f for f in schema.fields if f.name != column]
    part = next(f for f in schema.fields if f.name == column)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_cols + [part])
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet PARTITIONED BY (`{column}`) LOCATION '{path}'")
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        empty = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data_cols)
        for v in values:
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (`{column}` = {'NULL' if v is None else int(v)}) SELECT {empty} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
