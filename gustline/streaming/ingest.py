"""Continuous ingestion of arriving report rows into the bronze layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gustline.operators import observations as obs


def start_bronze_ingest(reports: DataFrame, bronze_path: str, checkpoint: str,
                        available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Decode a report stream into bronze rows appended to Parquet partitioned by year.

    The file sink commits each micro-batch in its own log next to the data
    and the checkpoint records the consumed input, so after a stop and a
    restart no row is lost and none is written twice.  Malformed fields
    decode to NULLs and never stop the stream; late rows are appended too.
    """
    rows = obs.bronze(reports).select(*obs.BRONZE_COLUMNS)
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("year")
        .option("checkpointLocation", checkpoint)
        .option("path", bronze_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()
