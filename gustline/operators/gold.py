"""Gold tables: station-hour, station-day, region-day and region-month wind aggregates.

The station-hour table groups on (station, hour), so even a station that
files a large share of all reports spreads over many hours; every aggregate
is algebraic (sums, counts, extremes, sine/cosine sums), so Spark combines
map-side before the shuffle.  Daily and regional tables aggregate the much
smaller hourly table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.timecols import hour_from_index, hour_index, hours_in_year
from gustline.functions.wind import AIR_DENSITY, power_density, vector_mean_direction
from gustline.operators.joins import join_dimension

STATION_HOURLY_COLUMNS = (
    "station_id", "hour_ts", "state", "n_obs", "wind_speed_ms", "max_wind_speed_ms",
    "wind_direction_deg", "temperature_c", "dew_point_c", "visibility_m", "ceiling_height_m",
    "sea_level_pressure_hpa",
)

SUPPORTING = ("temperature_c", "dew_point_c", "visibility_m", "ceiling_height_m", "sea_level_pressure_hpa")


def station_hourly(usable: DataFrame) -> DataFrame:
    """One row per station and UTC hour of rows with a usable wind speed.

    Mean and max speed, vector-mean direction, and means of the supporting
    measurements over their non-null values.  ``hour_index`` (hours since the
    epoch) is carried for the time-series steps.
    """
    rad = F.radians(F.col("wind_direction_deg").cast("double"))
    keyed = usable.withColumn("hour_index", hour_index(F.col("obs_ts")))
    agg = keyed.groupBy("station_id", "hour_index", "state").agg(
        F.count("*").alias("n_obs"),
        F.avg("wind_speed_ms").alias("wind_speed_ms"),
        F.max("wind_speed_ms").alias("max_wind_speed_ms"),
        F.sum(F.sin(rad)).alias("__sin"),
        F.sum(F.cos(rad)).alias("__cos"),
        F.count("wind_direction_deg").alias("__ndir"),
        *[F.avg(c).alias(c) for c in SUPPORTING],
    )
    return agg.select(
        "station_id",
        hour_from_index(F.col("hour_index")).alias("hour_ts"),
        "state", "n_obs", "wind_speed_ms", "max_wind_speed_ms",
        vector_mean_direction(F.col("__sin"), F.col("__cos"), F.col("__ndir")).alias("wind_direction_deg"),
        *SUPPORTING,
        "hour_index",
    )


def wind_potential(hourly: DataFrame, air_density: float = AIR_DENSITY) -> DataFrame:
    """Add the power density of the hourly mean speed (0.5 * rho * v^3, W/m2)."""
    return hourly.withColumn("power_density_wm2", power_density(F.col("wind_speed_ms"), air_density))


# Hours per bucket when a station's hours are generated or scanned in pieces.
GRID_BUCKET_HOURS = 720


def hourly_grid(hourly: DataFrame, bucket_hours: int = GRID_BUCKET_HOURS) -> DataFrame:
    """Every hour from each station's first to last reported hour, gaps marked unobserved.

    The per-station span is one grouped min/max.  The span is cut into
    buckets, the (small) bucket list is spread over tasks, and each task
    generates its buckets' hours, so no task generates a whole station's
    history; the grid is joined back to the observed hours on (station, hour).
    """
    spans = hourly.groupBy("station_id").agg(
        F.min("hour_index").alias("__first"), F.max("hour_index").alias("__last"))
    buckets = spans.select(
        "station_id", "__first", "__last",
        F.explode(F.sequence(F.floor(F.col("__first") / bucket_hours),
                             F.floor(F.col("__last") / bucket_hours))).alias("__b"),
    ).repartition("station_id", "__b")
    grid = buckets.select("station_id", F.explode(F.sequence(
        F.greatest(F.col("__first"), F.col("__b") * bucket_hours),
        F.least(F.col("__last"), F.col("__b") * bucket_hours + bucket_hours - 1),
    )).alias("hour_index"))
    observed = hourly.select("station_id", "hour_index", "n_obs", "wind_speed_ms", F.lit(True).alias("__seen"))
    joined = grid.join(observed, ["station_id", "hour_index"], "left")
    return joined.select(
        "station_id",
        hour_from_index(F.col("hour_index")).alias("hour_ts"),
        F.coalesce("__seen", F.lit(False)).alias("observed"),
        "n_obs", "wind_speed_ms",
    )


def station_daily(hourly_potential: DataFrame) -> DataFrame:
    """Per station and UTC day: hours, speed mean/min/max/stddev and mean power density."""
    return (
        hourly_potential.withColumn("day", F.to_date("hour_ts"))
        .groupBy("station_id", "day", "state")
        .agg(
            F.count("*").alias("n_hours"),
            F.avg("wind_speed_ms").alias("mean_wind_speed_ms"),
            F.min("wind_speed_ms").alias("min_wind_speed_ms"),
            F.max("wind_speed_ms").alias("max_wind_speed_ms"),
            F.stddev_samp("wind_speed_ms").alias("stddev_wind_speed_ms"),
            F.avg("power_density_wm2").alias("mean_power_density_wm2"),
        )
        .select("station_id", "day", "state", "n_hours", "mean_wind_speed_ms", "min_wind_speed_ms",
                "max_wind_speed_ms", "stddev_wind_speed_ms", "mean_power_density_wm2")
    )


def in_regions(daily: DataFrame, master: DataFrame, region: Sequence[Column]) -> DataFrame:
    """Station days with the named columns ``region`` over the station master, such as ``[F.floor("latitude").alias("band")]``."""
    places = master.select("station_id", *region)
    return join_dimension(daily.drop(*places.columns[1:]), places, "station_id")


def region_daily(daily: DataFrame, region: Sequence[str] = ("state",)) -> DataFrame:
    """Per region and day: station-days, hours, mean of daily means, max of daily max, mean power."""
    return daily.groupBy(*region, "day").agg(
        F.count("*").alias("n_stations"),
        F.sum("n_hours").cast("long").alias("n_hours"),
        F.avg("mean_wind_speed_ms").alias("mean_wind_speed_ms"),
        F.max("max_wind_speed_ms").alias("max_wind_speed_ms"),
        F.avg("mean_power_density_wm2").alias("mean_power_density_wm2"),
    )


def region_monthly(daily: DataFrame, region: Sequence[str] = ("state",)) -> DataFrame:
    """Per region and calendar month: distinct stations and days, station-days, hours and wind means."""
    return (
        daily.withColumn("month", F.trunc("day", "month"))
        .groupBy(*region, "month")
        .agg(
            F.count_distinct("station_id").alias("n_stations"),
            F.count_distinct("day").alias("n_days"),
            F.count("*").alias("n_station_days"),
            F.sum("n_hours").cast("long").alias("n_hours"),
            F.avg("mean_wind_speed_ms").alias("mean_wind_speed_ms"),
            F.max("max_wind_speed_ms").alias("max_wind_speed_ms"),
            F.avg("mean_power_density_wm2").alias("mean_power_density_wm2"),
        )
    )


def state_wind_ranking(monthly: DataFrame, k: int = 3) -> DataFrame:
    """Top k states by mean power density in each month, ties by state ascending."""
    from pyspark.sql import Window

    w = Window.partitionBy("month").orderBy(F.col("mean_power_density_wm2").desc(), F.col("state").asc())
    return (
        monthly.select("month", "state", "mean_power_density_wm2", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= k)
        .select("month", "rank", "state", "mean_power_density_wm2")
    )


def station_coverage(hourly: DataFrame) -> DataFrame:
    """Share of the year's hours with a usable wind report, per station and year."""
    per_year = hourly.groupBy("station_id", F.year("hour_ts").alias("year")).agg(F.count("*").alias("n_hours"))
    return per_year.select(
        "station_id", "year", "n_hours",
        hours_in_year(F.col("year")).alias("hours_in_year"),
        (F.col("n_hours") / hours_in_year(F.col("year"))).alias("coverage"),
    )


def diurnal_wind_profile(hourly_potential: DataFrame) -> DataFrame:
    """Mean wind speed and power density per state and UTC hour of day (the daily wind cycle)."""
    return (
        hourly_potential.withColumn("hour_of_day", F.hour("hour_ts"))
        .groupBy("state", "hour_of_day")
        .agg(
            F.count_distinct("station_id").alias("n_stations"),
            F.count("*").alias("n_station_hours"),
            F.avg("wind_speed_ms").alias("mean_wind_speed_ms"),
            F.avg("power_density_wm2").alias("mean_power_density_wm2"),
        )
    )


def station_gap_report(hourly: DataFrame, bucket_hours: int = GRID_BUCKET_HOURS) -> DataFrame:
    """Per station: reporting span, observed hours, number of gaps and the longest gap in hours.

    A gap is a run of missing clock hours between two reported hours.  Gaps
    inside a bucket of hours come from a window per (station, bucket); gaps
    that cross bucket edges come from a window over the per-bucket first and
    last hours, a table of at most one row per station and bucket.  No step
    orders a station's whole history in one task.
    """
    from pyspark.sql import Window

    bucket = F.floor(F.col("hour_index") / bucket_hours)
    tagged = hourly.select("station_id", "hour_index", bucket.alias("__b"))
    within = Window.partitionBy("station_id", "__b").orderBy("hour_index")
    gaps = tagged.withColumn("gap", F.col("hour_index") - F.lag("hour_index").over(within) - 1)
    per_bucket = gaps.groupBy("station_id", "__b").agg(
        F.min("hour_index").alias("first"), F.max("hour_index").alias("last"), F.count("*").alias("n"),
        F.count_if(F.col("gap") > 0).alias("n_gaps"), F.max("gap").alias("longest"),
    )
    across = Window.partitionBy("station_id").orderBy("__b")
    edges = per_bucket.withColumn("edge_gap", F.col("first") - F.lag("last").over(across) - 1)
    summary = edges.groupBy("station_id").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"),
        (F.sum("n_gaps") + F.count_if(F.col("edge_gap") > 0)).alias("n_gaps"),
        F.greatest(F.coalesce(F.max("longest"), F.lit(0)), F.coalesce(F.max("edge_gap"), F.lit(0))).alias("longest"),
    )
    return summary.select(
        "station_id",
        hour_from_index(F.col("first")).alias("first_hour_ts"),
        hour_from_index(F.col("last")).alias("last_hour_ts"),
        (F.col("last") - F.col("first") + 1).cast("long").alias("span_hours"),
        F.col("n").cast("long").alias("n_hours"),
        F.col("n_gaps").cast("long").alias("n_gaps"),
        F.col("longest").cast("long").alias("longest_gap_hours"),
    )
