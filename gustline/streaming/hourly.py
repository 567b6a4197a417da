"""Streaming station-hour wind aggregates with a lateness limit.

A report is *late* when it arrives more than the lateness limit (7 days)
after its report time.  Late rows go to a side table and never touch an
hour.  The other rows are cleaned, joined to the station master (a static,
size-checked broadcast) and summed up per station and UTC hour, one micro-batch
at a time.

The hours lie in three tables under one folder.  ``open_0`` and ``open_1`` take
turns: each micro-batch adds its sums to the open hours that the batch before it
left in one, and writes the result to the other, so a batch that is run again
starts from the same hours.  Once no report can be on time for an hour any more,
its sums move to ``finished``.  What a batch reads and writes is therefore bounded
by the lateness limit, however long the stream runs.

No watermark is involved, and nothing is dropped: an hour dated in the future
stays open until its time has passed, and should a report that is on time by its
own two times reach an hour that is finished, it is added when the hours are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gustline.functions.timecols import epoch_micros_instant, epoch_micros_ntz
from gustline.operators import observations as obs
from gustline.operators.gold import STATION_HOURLY_COLUMNS
from gustline.operators.hour_sums import add_sums, hour_sums, hours_from_sums
from gustline.operators.joins import join_dimension

HOUR_MICROS = 3_600_000_000
LATENESS_HOURS = 7 * 24


def classify(reports: DataFrame) -> DataFrame:
    """Bronze rows with a report time, carrying arrival time and the lateness flag; without an arrival time none is late."""
    timed = obs.bronze(reports, carry=("ingested_at",)).where(F.col("obs_ts").isNotNull())
    delay = epoch_micros_instant(F.col("ingested_at")) - epoch_micros_ntz(F.col("obs_ts"))
    return timed.withColumn("late", F.coalesce(delay > LATENESS_HOURS * HOUR_MICROS, F.lit(False)))


def partial_hours(on_time: DataFrame, master: DataFrame) -> DataFrame:
    """Station-hour sums of one batch's on-time, cleaned, in-scope rows with usable wind, and the hour of the last arrival."""
    clean = obs.apply_quality_flags_and_ranges(on_time)
    usable = join_dimension(clean, master.select("station_id", "state"), "station_id", "inner").where(F.col("wind_speed_ms").isNotNull())
    return hour_sums(usable, F.floor(F.max(epoch_micros_instant(F.col("ingested_at"))) / HOUR_MICROS).alias("last_arrival"))


def _open_path(hours_path: str, batch_id: int) -> str:
    return f"{hours_path.rstrip('/')}/open_{batch_id % 2}"


def _finished_path(hours_path: str) -> str:
    return f"{hours_path.rstrip('/')}/finished"


def add_to_hours(partial: DataFrame, hours_path: str, batch_id: int) -> None:
    """Add one batch's sums to the open hours, and move those that can get no more on-time reports to the finished ones.

    Hours are finished a whole day of arrivals at a time, which keeps the files of
    the finished table few.  The hour of the last arrival is never among them, so
    the open table says which batch it belongs to as soon as there is any hour.
    """
    spark = partial.sparkSession
    if batch_id == 0:
        partial.limit(0).withColumn("batch_id", F.lit(-1).cast("long")).write.mode("overwrite").parquet(_open_path(hours_path, -1))
    before = spark.read.schema(partial.schema).parquet(_open_path(hours_path, batch_id - 1))
    arrived = before.agg(F.max("last_arrival")).first()[0] or 0
    finished = F.col("hour_index") + 1 + LATENESS_HOURS <= arrived - arrived % 24
    batch = F.lit(batch_id).cast("long").alias("batch_id")
    before.where(finished).select("*", batch).hint("rebalance", "batch_id").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(_finished_path(hours_path))
    add_sums(before.where(~finished).unionByName(partial)).select("*", batch).write.mode("overwrite").parquet(
        _open_path(hours_path, batch_id))


def start_station_hourly(reports: DataFrame, master: DataFrame, hours_path: str, late_path: str,
                         checkpoint: str, available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the hourly aggregation and the late-row side output; returns both queries.

    The tables under ``hours_path`` belong to ``checkpoint``: a new checkpoint needs a new folder.
    """
    rows = classify(reports)
    late_q = (
        rows.where("late").drop("late").writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", f"{checkpoint.rstrip('/')}/late")
        .option("path", late_path)
    )
    hourly_q = (
        rows.where("NOT late").drop("late").writeStream
        .option("checkpointLocation", f"{checkpoint.rstrip('/')}/hourly")
        .foreachBatch(lambda batch, batch_id: add_to_hours(partial_hours(batch, master), hours_path, batch_id))
    )
    if available_now:
        late_q, hourly_q = late_q.trigger(availableNow=True), hourly_q.trigger(availableNow=True)
    return late_q.start(), hourly_q.start()


def current_hours(spark: SparkSession, hours_path: str) -> DataFrame:
    """The station hours so far: the finished ones and those that the last whole batch left open."""
    both = spark.read.parquet(_open_path(hours_path, 0), _open_path(hours_path, 1))
    last = F.lit(both.agg(F.max("batch_id")).first()[0]).cast("long")
    finished = spark.read.schema(both.schema).parquet(_finished_path(hours_path))
    sums = both.where(F.col("batch_id") == last).unionByName(finished.where(F.col("batch_id") <= last))
    return hours_from_sums(add_sums(sums.drop("batch_id", "last_arrival"))).select(*STATION_HOURLY_COLUMNS)


def publish_hours(spark: SparkSession, hours_path: str, table_path: str) -> DataFrame:
    """Write the current station hours as a plain table of one row per hour, for readers of the gold layer."""
    current_hours(spark, hours_path).write.mode("overwrite").parquet(table_path)
    return spark.read.parquet(table_path)
