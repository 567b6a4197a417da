"""Operational reports over the raw and cleaned reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.timecols import epoch_micros_instant, epoch_micros_ntz, report_time
from gustline.operators.joins import join_dimension
from gustline.operators.neighbours import great_circle_km
from gustline.operators.observations import core_projection

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def arrival_delay_micros() -> F.Column:
    """Microseconds from the report time (UTC) to its arrival in the landing area."""
    return epoch_micros_instant(F.col("ingested_at")) - epoch_micros_ntz(F.col("obs_ts"))


def late_arrival_report(reports: DataFrame) -> DataFrame:
    """Per observation month: rows, rows over 1 and 7 days late, and the largest delay in hours."""
    timed = reports.select(report_time(F.col("date")).alias("obs_ts"), "ingested_at").where(
        F.col("obs_ts").isNotNull())
    delay = arrival_delay_micros()
    return (
        timed.select(F.trunc(F.to_date("obs_ts"), "month").alias("month"), delay.alias("delay"))
        .groupBy("month")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("delay") > MICROS_PER_DAY).alias("n_late_1d"),
            F.count_if(F.col("delay") > 7 * MICROS_PER_DAY).alias("n_late_7d"),
            (F.max("delay") / F.lit(float(MICROS_PER_HOUR))).alias("max_delay_hours"),
        )
    )


def approx_speed_quantiles(usable: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of usable speed per station.

    ``percentile_approx`` keeps a bounded quantile sketch per station and
    merges sketches map-side, so the hottest station costs no more memory
    than any other; rank error is at most 1/accuracy of the station's rows,
    and the value returned is always one of the observed speeds.
    """
    sketched = usable.groupBy("station_id").agg(
        F.count("*").alias("n_obs"), F.percentile_approx("wind_speed_ms", [0.5, 0.9], accuracy).alias("__q"))
    return sketched.select("station_id", "n_obs", F.get("__q", F.lit(0)).alias("approx_p50"), F.get("__q", F.lit(1)).alias("approx_p90"))


def approx_reporting_stations(usable: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting stations per state and month (HyperLogLog++ sketches)."""
    return (
        usable.withColumn("month", F.trunc(F.to_date("obs_ts"), "month"))
        .groupBy("state", "month")
        .agg(F.greatest(F.approx_count_distinct("station_id", rsd), F.lit(1)).cast("long").alias("approx_n_stations"))
    )


def _text_digest(columns: list[str]) -> F.Column:
    """SHA-256 over several text columns, each led by its length, so that only equal texts (or NULLs) give equal bytes."""
    parts = [F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in columns]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def repeated_rows_report(reports: DataFrame) -> DataFrame:
    """Per source file: rows, distinct rows (all columns, NULLs equal) and repeats.

    The first aggregate groups on every column, so exact repeats collapse
    map-side and a file with many repeats spreads by row hash; the second
    aggregates the much smaller per-row counts by file.  Texts other than the
    file's path are grouped by their SHA-256 digest: nearly all rows are distinct,
    and a task would otherwise hold the full text of all its rows.
    """
    texts = [c for c, kind in reports.dtypes if kind == "string" and c != "source_file"]
    others = [c for c in reports.columns if c not in texts]
    rows = reports.select(*others, _text_digest(texts).alias("__texts")) if texts else reports
    per_row = rows.groupBy(*rows.columns).agg(F.count("*").alias("__copies"))
    return per_row.groupBy("source_file").agg(
        F.sum("__copies").cast("long").alias("n_rows"),
        F.count("*").alias("n_distinct"),
    ).withColumn("n_repeated", F.col("n_rows") - F.col("n_distinct"))


def unmatched_rows(timed: DataFrame, master: DataFrame) -> DataFrame:
    """Report rows with a report time whose station is not in the master."""
    ids = master.select(F.col("station_id").alias("station")).distinct()
    return join_dimension(timed, ids, "station", "left_anti")


def unmatched_stations_report(unmatched: DataFrame, stations: DataFrame) -> DataFrame:
    """Per unmatched station: rows, and whether the station is listed at all (but out of scope)."""
    per_station = unmatched.groupBy("station").agg(F.count("*").alias("n_rows"))
    listed = stations.select(F.col("station_id").alias("station"), F.lit(True).alias("__listed")).distinct()
    joined = join_dimension(per_station, listed, "station", "left")
    return joined.select("station", "n_rows", F.coalesce("__listed", F.lit(False)).alias("in_listing"))


def station_position_audit(reports: DataFrame, master: DataFrame) -> DataFrame:
    """Per master station with reports: how many positions they give, how far off the farthest is, and rows outside its period.

    A position counts if both numbers can be read and lie on the globe.  Rows are
    first counted by station and position, so distances are taken once for each
    position, and a station with very many reports is combined before the shuffle.
    """
    rows = core_projection(reports).select(
        F.col("station").alias("station_id"), F.to_date(report_time(F.col("date"))).alias("day"),
        F.struct("latitude", "longitude").alias("at"))
    located = F.coalesce(F.col("at.latitude").between(-90, 90) & F.col("at.longitude").between(-180, 180), F.lit(False))
    listed = master.select("station_id", "begin_date", "end_date", F.col("latitude").alias("listed_latitude"), F.col("longitude").alias("listed_longitude"))
    outside = (F.col("day") < F.col("begin_date")) | (F.col("day") > F.col("end_date"))
    by_position = join_dimension(rows, listed, "station_id").groupBy(
        "station_id", "listed_latitude", "listed_longitude", F.when(located, F.col("at.latitude")).alias("latitude"),
        F.when(located, F.col("at.longitude")).alias("longitude")).agg(F.count("*").alias("n"), F.count_if(outside).alias("n_outside"))
    km = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("listed_latitude"), F.col("listed_longitude"))
    return by_position.groupBy("station_id").agg(
        F.sum("n").alias("n_rows"), F.coalesce(F.sum(F.when(F.col("latitude").isNotNull(), F.col("n"))), F.lit(0)).alias("n_located"),
        F.count("latitude").alias("n_positions"), F.max(km).alias("max_distance_km"), F.sum("n_outside").alias("n_outside_period"))
