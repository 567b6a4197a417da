"""Time-series features and forecast targets over the station-hour table.

All windows use *range* frames in whole hours, so a gap is never mistaken
for the previous row.  They do not run over a station's whole history:
each station hour is assigned to a bucket of ``BUCKET_HOURS`` clock hours,
and the rows within the look-back or look-ahead of a bucket's edge are also
copied into the neighbouring bucket as halo rows.  The windows then run per
(station, bucket) and only each bucket's own rows are kept, which gives the
same values as one window over the whole station while capping every group
at a bucket plus its halos, however long a station reports.  All windows of
one step share one exchange and one sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.timecols import season
from gustline.operators.joins import join_dimension

HORIZONS = (24, 48, 72)
LAGS = (1, 24)
ROLLING_HOURS = 24

# Hours per window bucket (30 days); halo rows add (look-back + look-ahead) / BUCKET_HOURS.
BUCKET_HOURS = 720

# Default model features: current speed, its history, calendar and location.
FEATURES = (
    "wind_speed_ms", "wind_speed_lag_1h", "wind_speed_lag_24h", "wind_speed_mean_24h",
    "wind_speed_std_24h", "wind_speed_count_24h", "hour_of_day", "day_of_week", "month",
    "latitude", "longitude", "elevation_m",
)


def _station_hours() -> Window:
    return Window.partitionBy("station_id", "__bucket").orderBy("hour_index")


def with_halo(hourly: DataFrame, back: int, ahead: int, bucket_hours: int = BUCKET_HOURS) -> DataFrame:
    """Station hours tagged with their bucket, plus halo copies for the neighbouring buckets.

    A row is copied to the previous bucket when it lies within ``ahead``
    hours of its own bucket's start, and to the next bucket when it lies
    within ``back`` hours of its end.  ``__own`` marks the original rows.
    Buckets grow with the look-back and look-ahead, so that one neighbour is enough.
    """
    bucket_hours = max(bucket_hours, back + 1, ahead + 1)
    bucket = F.floor(F.col("hour_index") / bucket_hours)
    pos = F.col("hour_index") - bucket * bucket_hours
    copies = F.array(
        F.struct(bucket.alias("b"), F.lit(True).alias("own")),
        F.when(pos < ahead, F.struct((bucket - 1).alias("b"), F.lit(False).alias("own"))),
        F.when(pos >= bucket_hours - back, F.struct((bucket + 1).alias("b"), F.lit(False).alias("own"))),
    )
    tagged = hourly.withColumn("__copy", F.explode(F.filter(copies, lambda c: c.isNotNull())))
    return tagged.withColumn("__bucket", F.col("__copy.b")).withColumn("__own", F.col("__copy.own")).drop("__copy")


def own_rows(df: DataFrame) -> DataFrame:
    """Drop the halo copies once the windows are computed."""
    return df.where(F.col("__own")).drop("__own", "__bucket")


def _value_at_offset(col: str, hours: int) -> F.Column:
    """The value exactly ``hours`` hours away at the same station (negative = earlier), NULL if absent."""
    return F.max(col).over(_station_hours().rangeBetween(hours, hours))


def lag_columns(lags=LAGS) -> list[F.Column]:
    return [_value_at_offset("wind_speed_ms", -k).alias(f"wind_speed_lag_{k}h") for k in lags]


def rolling_columns(hours: int = ROLLING_HOURS) -> list[F.Column]:
    w = _station_hours().rangeBetween(1 - hours, 0)
    return [
        F.avg("wind_speed_ms").over(w).alias(f"wind_speed_mean_{hours}h"),
        F.stddev_samp("wind_speed_ms").over(w).alias(f"wind_speed_std_{hours}h"),
        F.count("wind_speed_ms").over(w).alias(f"wind_speed_count_{hours}h"),
    ]


def calendar_columns() -> list[F.Column]:
    """UTC hour of day, weekday (Monday 0), month and season of ``hour_ts``."""
    return [
        F.hour("hour_ts").alias("hour_of_day"),
        F.weekday("hour_ts").alias("day_of_week"),
        F.month("hour_ts").alias("month"),
        season(F.month("hour_ts")).alias("season"),
    ]


def lag_features(hourly: DataFrame, lags=LAGS) -> DataFrame:
    """Wind speed exactly k hours earlier at the same station, for each k in ``lags``."""
    rows = with_halo(hourly, max(lags), 0)
    return own_rows(rows.select("station_id", "hour_ts", "wind_speed_ms", *lag_columns(lags), "__own", "__bucket"))


def rolling_features(hourly: DataFrame, hours: int = ROLLING_HOURS) -> DataFrame:
    """Trailing ``hours``-hour mean, sample stddev and count of wind speed, current hour included."""
    rows = with_halo(hourly, hours - 1, 0)
    return own_rows(rows.select("station_id", "hour_ts", *rolling_columns(hours), "__own", "__bucket"))


def calendar_features(hourly: DataFrame) -> DataFrame:
    return hourly.select("station_id", "hour_ts", *calendar_columns())


def _target_structs(horizons) -> F.Column:
    return F.array(*[
        F.struct(
            F.lit(h).cast("int").alias("horizon_h"),
            F.timestamp_add("HOUR", F.lit(h), F.col("hour_ts")).alias("target_ts"),
            _value_at_offset("wind_speed_ms", h).alias("target_wind_speed_ms"),
        )
        for h in horizons
    ])


def horizon_targets(hourly: DataFrame, horizons=HORIZONS) -> DataFrame:
    """One row per station hour and horizon with the speed exactly that many hours later."""
    rows = with_halo(hourly, 0, max(horizons))
    with_targets = own_rows(rows.select("station_id", "hour_ts", _target_structs(horizons).alias("__t"),
                                        "__own", "__bucket"))
    return with_targets.select("station_id", "hour_ts", F.inline("__t"))


def feature_rows(hourly: DataFrame, stations: DataFrame) -> DataFrame:
    """Station hours with every feature (lags, rolling, calendar, location); one sort for all windows.

    ``stations`` supplies latitude, longitude and elevation; it is joined
    after the windows so it adds no exchange on the hourly table.
    """
    rows = with_halo(hourly, max(max(LAGS), ROLLING_HOURS - 1), 0)
    feats = own_rows(rows.select(
        "station_id", "hour_ts", "hour_index", "wind_speed_ms",
        *lag_columns(), *rolling_columns(), *calendar_columns(), "__own", "__bucket",
    ))
    loc = stations.select("station_id", "latitude", "longitude", "elevation_m")
    return join_dimension(feats, loc, "station_id", "inner")


def model_table(hourly: DataFrame, stations: DataFrame, horizons=HORIZONS, more: Sequence[str] = ()) -> DataFrame:
    """Features plus targets per (station, hour, horizon); rows missing any feature or target dropped.

    ``more`` names measurements of ``hourly``, such as ``temperature_c``, to take as further features.
    """
    rows = with_halo(hourly, max(max(LAGS), ROLLING_HOURS - 1), max(horizons))
    windowed = own_rows(rows.select(
        "station_id", "hour_ts", "hour_index", "wind_speed_ms",
        *more, *lag_columns(), *rolling_columns(), *calendar_columns(),
        _target_structs(horizons).alias("__t"), "__own", "__bucket",
    ))
    feats = windowed.select(*[c for c in windowed.columns if c != "__t"], F.inline("__t"))
    loc = stations.select("station_id", "latitude", "longitude", "elevation_m")
    table = join_dimension(feats, loc, "station_id", "inner")
    return table.dropna(subset=[*FEATURES, *more, "target_wind_speed_ms"]).select(
        "station_id", "hour_ts", "horizon_h", "target_ts", *FEATURES, *more, "target_wind_speed_ms")


def scorable_rows(hourly: DataFrame, stations: DataFrame) -> DataFrame:
    """Station hours whose features are all present (no target needed)."""
    return feature_rows(hourly, stations).dropna(subset=list(FEATURES))


def latest_per_station(rows: DataFrame) -> DataFrame:
    """Each station's latest row by ``hour_ts``.

    A grouped ``max_by`` over the row, combined map-side, rather than a window
    that would gather a station's history into one task.
    """
    cols = [c for c in rows.columns if c != "station_id"]
    best = rows.groupBy("station_id").agg(F.max_by(F.struct(*cols), F.col("hour_ts")).alias("__r"))
    return best.select("station_id", *[F.col(f"__r.{c}").alias(c) for c in cols])


def time_split(table: DataFrame, cutoff: str = "2020-07-01 00:00:00") -> DataFrame:
    """Label rows train (target before the cutoff) or test (origin at or after it); straddlers dropped."""
    cut = F.lit(cutoff).cast("timestamp_ntz")
    split = F.when(F.col("target_ts") < cut, "train").when(F.col("hour_ts") >= cut, "test")
    return table.withColumn("split", split).where(F.col("split").isNotNull())
