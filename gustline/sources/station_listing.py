"""The station history listing: one line per station listing period."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from gustline.sources.tables import STATION_HISTORY, table_path

# Required listing columns, in listing order.
REQUIRED_COLUMNS = (
    "usaf", "wban", "station_name", "ctry", "state", "lat", "lon", "elev_m",
    "begin_date_raw", "end_date_raw",
)

# Column names of the published CSV listing, mapped to the names used here.
CSV_HEADER_NAMES = {
    "USAF": "usaf", "WBAN": "wban", "STATION NAME": "station_name", "CTRY": "ctry",
    "STATE": "state", "LAT": "lat", "LON": "lon", "ELEV(M)": "elev_m",
    "BEGIN": "begin_date_raw", "END": "end_date_raw",
}


def require_columns(df: DataFrame, required=REQUIRED_COLUMNS) -> None:
    """Raise ValueError naming every required column the listing lacks."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"station listing lacks required columns: {', '.join(missing)}")


def select_listing(df: DataFrame) -> DataFrame:
    """Check the required columns, keep them as unchanged text, plus ``line_no``."""
    require_columns(df)
    cols = [F.col(c).cast("string").alias(c) for c in REQUIRED_COLUMNS]
    return df.select(F.col("line_no").cast("long").alias("line_no"), *cols)


@contextmanager
def _missing_listing(path: str):
    """Turn Spark's own report of a missing path, in whatever store, into FileNotFoundError."""
    try:
        yield
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise FileNotFoundError(f"station listing not found: {path}") from exc
        raise


def scan_station_history(spark: SparkSession, root: str) -> DataFrame:
    """Read the station listing table under ``root``; missing file or columns raise."""
    path = table_path(root, STATION_HISTORY)
    with _missing_listing(path):
        df = spark.read.parquet(path)
    return select_listing(df)


def read_listing_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a station listing CSV (header line, every value as text).

    ``line_no`` is the data line's position in the file, numbered per split
    so the listing is never gathered into one task.
    """
    from gustline.sources.reports import number_lines

    with _missing_listing(path):
        raw = spark.read.csv(path, header=True, inferSchema=False, quote='"')
    renamed = raw.select(
        *[F.col(f"`{c}`").alias(CSV_HEADER_NAMES.get(c, c.lower())) for c in raw.columns],
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("__block"),
    )
    require_columns(renamed)
    return select_listing(number_lines(renamed))
