"""Station listing normalisation, deduplication and scope filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.text import decimal_or_null, null_tokens, strip

# Output columns of a normalised station row, in order.
STATION_COLUMNS = (
    "station_id", "station_name", "country_code", "state", "latitude", "longitude",
    "elevation_m", "begin_date", "end_date", "begin_year", "end_year",
)

# States and territories outside the contiguous United States.
EXCLUDED_STATES = ("AK", "HI", "PR", "GU", "VI", "AS", "MP")

# Contiguous-US bounding box, bounds inclusive.
LAT_MIN, LAT_MAX = 24.5, 49.5
LON_MIN, LON_MAX = -125.0, -66.0

# States of the development scope and the project windows.
CHOSEN_STATES = ("CA", "TX", "MN", "FL")
PROJECT_WINDOW = (1995, 2025)
DEV_WINDOW = (2018, 2020)


def listing_date(raw: F.Column) -> F.Column:
    """A yyyyMMdd listing date: exactly eight digits forming a valid date, else NULL."""
    return F.when(raw.rlike(r"^[0-9]{8}$"), F.try_to_date(raw, "yyyyMMdd"))


def _raw(c: str) -> F.Column:
    return null_tokens(F.col(c))


def station_ids() -> F.Column:
    """``station_id``: stripped USAF followed by stripped WBAN; NULL if either is missing."""
    return F.concat(strip(_raw("usaf")), strip(_raw("wban"))).alias("station_id")


def station_text() -> list[F.Column]:
    """Stripped name, country and state; a missing state becomes '', case is kept."""
    return [
        strip(_raw("station_name")).alias("station_name"),
        strip(_raw("ctry")).alias("country_code"),
        F.coalesce(strip(_raw("state")), F.lit("")).alias("state"),
    ]


def station_coordinates() -> list[F.Column]:
    """Latitude, longitude and elevation as decimals; junk and NaN become NULL, -999 stays."""
    return [
        decimal_or_null(strip(_raw("lat"))).alias("latitude"),
        decimal_or_null(strip(_raw("lon"))).alias("longitude"),
        decimal_or_null(strip(_raw("elev_m"))).alias("elevation_m"),
    ]


def station_dates() -> list[F.Column]:
    """Listing period dates (valid yyyyMMdd only) and their years."""
    begin, end = listing_date(_raw("begin_date_raw")), listing_date(_raw("end_date_raw"))
    return [begin.alias("begin_date"), end.alias("end_date"),
            F.year(begin).alias("begin_year"), F.year(end).alias("end_year")]


def normalise_stations(listing: DataFrame) -> DataFrame:
    """Derive typed station columns from raw listing text, one row per listing line.

    Missing-value tokens become NULL, text is stripped, coordinates and
    elevation are parsed as decimals, dates must be valid yyyyMMdd.
    ``line_no`` is kept for file-order ties.
    """
    return listing.select(
        station_ids(), *station_text(), *station_coordinates(), *station_dates(), F.col("line_no"))


def drop_unlocated(stations: DataFrame) -> DataFrame:
    """Drop rows without a station id, latitude or longitude."""
    return stations.dropna(subset=["station_id", "latitude", "longitude"])


def dedup_stations(stations: DataFrame) -> DataFrame:
    """One row per station id: latest end year, then earliest begin year, then first listing line.

    Missing years rank last.  Implemented as a grouped ``min_by`` over a sort
    key, so each station's listings are reduced map-side before the shuffle and
    a station with very many listings never lands whole in one task.
    """
    rank_key = F.struct(
        F.col("end_year").isNull().alias("k1"),
        (-F.col("end_year")).alias("k2"),
        F.col("begin_year").isNull().alias("k3"),
        F.col("begin_year").alias("k4"),
        F.col("line_no").alias("k5"),
    )
    row = F.struct(*[F.col(c) for c in STATION_COLUMNS if c != "station_id"])
    best = stations.groupBy("station_id").agg(F.min_by(row, rank_key).alias("best"))
    return best.select("station_id", *[F.col(f"best.{c}").alias(c) for c in STATION_COLUMNS if c != "station_id"])


def load_stations(listing: DataFrame) -> DataFrame:
    """Normalise the listing into one located row per station id (dedup after dropping unlocated rows)."""
    return listing.transform(normalise_stations).transform(drop_unlocated).transform(dedup_stations)


# ------------------------------------------------------------------ filters

def is_us(country_code: str = "US") -> F.Column:
    return F.coalesce(F.col("country_code") == country_code, F.lit(False))


def has_valid_coordinates() -> F.Column:
    return F.coalesce((F.col("latitude") != 0) & (F.col("longitude") != 0), F.lit(False))


def outside_excluded_states(excluded=EXCLUDED_STATES) -> F.Column:
    return ~F.coalesce(F.col("state"), F.lit("")).isin(*excluded)


def inside_box() -> F.Column:
    return F.coalesce(
        F.col("latitude").between(LAT_MIN, LAT_MAX) & F.col("longitude").between(LON_MIN, LON_MAX),
        F.lit(False),
    )


def has_known_state() -> F.Column:
    return F.coalesce(strip(F.col("state")) != "", F.lit(False))


def has_both_years() -> F.Column:
    return F.col("begin_year").isNotNull() & F.col("end_year").isNotNull()


# Cumulative scope steps: name and the predicate that a station must also pass.
SCOPE_STEPS = (
    ("total_metadata_stations", None),
    ("us_stations", is_us),
    ("valid_coordinate_us_stations", has_valid_coordinates),
    ("after_excluding_ak_hi_territories", outside_excluded_states),
    ("contiguous_us_stations", inside_box),
    ("final_station_master", lambda: has_known_state() & has_both_years()),
)


def filter_country(df: DataFrame, country: str = "US") -> DataFrame:
    return df.where(is_us(country))


def filter_valid_coordinates(df: DataFrame) -> DataFrame:
    return df.where(has_valid_coordinates())


def filter_excluded_states(df: DataFrame, excluded=EXCLUDED_STATES) -> DataFrame:
    return df.where(outside_excluded_states(excluded))


def filter_bounding_box(df: DataFrame) -> DataFrame:
    return df.where(inside_box())


def filter_known_states(df: DataFrame) -> DataFrame:
    return df.where(has_known_state())


def filter_active_years(df: DataFrame) -> DataFrame:
    return df.where(has_both_years())


def station_master(stations: DataFrame) -> DataFrame:
    """Contiguous-US stations with a known state and a dated listing period.

    Applied after deduplication: a station whose winning listing fails a
    filter is out of scope even if an older listing would pass.
    """
    return (
        stations.transform(filter_country)
        .transform(filter_valid_coordinates)
        .transform(filter_excluded_states)
        .transform(filter_bounding_box)
        .transform(filter_known_states)
        .transform(filter_active_years)
    )


def overlaps_window(start: int, end: int) -> F.Column:
    return F.coalesce((F.col("begin_year") <= end) & (F.col("end_year") >= start), F.lit(False))


def filter_window_overlap(master: DataFrame, start: int = PROJECT_WINDOW[0], end: int = PROJECT_WINDOW[1]) -> DataFrame:
    """Stations whose listing years overlap [start, end], bounds inclusive."""
    return master.where(overlaps_window(start, end))


def filter_states_window(master: DataFrame, states=CHOSEN_STATES, start: int = DEV_WINDOW[0],
                         end: int = DEV_WINDOW[1]) -> DataFrame:
    """Stations in the chosen states whose listing years overlap [start, end]."""
    return master.where(F.col("state").isin(*states) & overlaps_window(start, end))


def dev_subset(candidates: DataFrame, n: int = 150, seed: int = 42) -> DataFrame:
    """About ``n`` development stations spread evenly over the states.

    Stations are ranked within their state by a seeded hash (repeatable for a
    seed), then the first ``n`` by (rank, state) are taken: round-robin over
    the states, so a state is short only when it has run out of stations.
    The candidate set is one row per station of the chosen states, bounded by
    the station listing.
    """
    from pyspark.sql import Window

    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("station_id")), 256)
    w = Window.partitionBy("state").orderBy(key, "station_id")
    ranked = candidates.select("station_id", "state", F.row_number().over(w).alias("pick_rank"))
    return ranked.orderBy("pick_rank", "state").limit(n).select("station_id", "state")
