"""The raw archive: one CSV per station and year at ``<year>/<station>.csv``.

Two views of it are supported.  A *listing* table (path, listed_at, size,
modification time, header) records what a crawl of the archive saw; the
latest listing is the current inventory.  A live folder can be inventoried
the same way with Spark's binary-file source, reading only file metadata.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The fifteen core report columns, in the order an archive file carries them.
CORE_COLUMNS = (
    "STATION", "DATE", "SOURCE", "LATITUDE", "LONGITUDE", "ELEVATION", "NAME",
    "REPORT_TYPE", "QUALITY_CONTROL", "WND", "CIG", "VIS", "TMP", "DEW", "SLP",
)

# A year in a path: 19xx or 20xx.
YEAR_PATTERN = r"(19|20)[0-9]{2}"

CSV_SUFFIX = ".csv"


def path_year(path: Column) -> Column:
    """First 19xx/20xx in the path, as text; NULL when there is none."""
    found = F.regexp_extract(path, YEAR_PATTERN, 0)
    return F.when(found != "", found)


def path_station(path: Column) -> Column:
    """The file name without its directory and without the .csv suffix."""
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.regexp_replace(name, r"\.csv$", "")


def current_listing(listings: DataFrame) -> DataFrame:
    """Rows of the most recent listing (greatest ``listed_at``)."""
    latest = listings.agg(F.max("listed_at").alias("latest_listed_at"))  # a single row
    return listings.join(F.broadcast(latest), F.col("listed_at") == F.col("latest_listed_at"), "left_semi")


def previous_listing(listings: DataFrame) -> DataFrame:
    """Rows of the oldest listing (smallest ``listed_at``)."""
    earliest = listings.agg(F.min("listed_at").alias("earliest_listed_at"))  # a single row
    return listings.join(F.broadcast(earliest), F.col("listed_at") == F.col("earliest_listed_at"), "left_semi")


def csv_files(listing: DataFrame) -> DataFrame:
    """Listing rows whose path ends in .csv (partial transfers such as .csv.tmp are not)."""
    return listing.where(F.col("path").endswith(CSV_SUFFIX))


def inventory_from_listing(listing: DataFrame) -> DataFrame:
    """One row per CSV path of a listing: path, year, station_id, size_bytes.

    The listing rows of one crawl may repeat; a path is kept once.
    """
    files = csv_files(listing).select("path", "size_bytes").dropDuplicates(["path"])
    return files.select(
        "path",
        path_year(F.col("path")).alias("year"),
        path_station(F.col("path")).alias("station_id"),
        F.col("size_bytes").cast("long").alias("size_bytes"),
    )


def file_inventory(listings: DataFrame) -> DataFrame:
    """The current inventory of archive CSV files with year, station and size."""
    return inventory_from_listing(current_listing(listings))


def inventory_folder(spark: SparkSession, root: str) -> DataFrame:
    """Inventory a live archive folder recursively, reading file metadata only.

    Paths are made relative to ``root`` so the year comes from the archive
    layout, never from the root's own name.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .load(root)
        .select("path", "length", "modificationTime")
    )
    rel = relative_path(F.col("path"), root)
    return files.select(
        rel.alias("path"),
        path_year(rel).alias("year"),
        path_station(rel).alias("station_id"),
        F.col("length").alias("size_bytes"),
        F.col("path").alias("uri"),
    )


def relative_path(uri: Column, root: str) -> Column:
    """A file's path below the archive root."""
    base = root.rstrip("/").split("://")[-1] + "/"
    return F.regexp_replace(uri, r"^.*?" + _escape(base), "")


def _escape(text: str) -> str:
    special = set(r"\.^$|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in text)


def archive_years(inventory: DataFrame) -> DataFrame:
    """Distinct non-null years of an inventory, as text."""
    return inventory.where(F.col("year").isNotNull()).select("year").distinct()


def header_audit(inventory: DataFrame, headers: DataFrame, line_counts: DataFrame, sample_rows: int = 20) -> DataFrame:
    """Check each inventoried file's header against the core columns.

    ``headers`` holds (path, header array); ``line_counts`` holds
    (path, n_lines) for files that have data lines.  ``missing_core`` keeps
    core order and ``extra_cols`` header order; names compare exactly.
    """
    core = F.array(*[F.lit(c) for c in CORE_COLUMNS])
    audited = (
        inventory.select("path")
        .join(headers.select("path", F.col("header").alias("columns")), "path", "left")
        .join(line_counts, "path", "left")
    )
    columns = F.coalesce(F.col("columns"), F.array().cast("array<string>"))
    return audited.select(
        "path",
        F.col("columns"),
        F.filter(core, lambda c: ~F.array_contains(columns, c)).alias("missing_core"),
        F.filter(columns, lambda c: ~F.array_contains(core, c)).alias("extra_cols"),
        F.least(F.coalesce(F.col("n_lines"), F.lit(0)), F.lit(sample_rows)).cast("long").alias("sample_row_count"),
    )


def archive_discovery(inventory: DataFrame, audit: DataFrame) -> DataFrame:
    """Per year directory: files, total bytes and files whose header lacks a core column."""
    joined = inventory.join(audit.select("path", "missing_core"), "path", "left")
    return (
        joined.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(
            F.count("*").alias("n_files"),
            F.sum("size_bytes").cast("long").alias("total_size_bytes"),
            F.count_if(F.size(F.coalesce("missing_core", F.array())) > 0).alias("n_files_missing_core"),
        )
    )


def listing_changes(listings: DataFrame) -> DataFrame:
    """Per CSV path, whether it is new, changed or removed between the oldest and newest listing.

    A path is *changed* when it is in both listings with a different size or
    modification time.  Unchanged paths have no row.
    """
    prev = csv_files(previous_listing(listings)).select(
        "path", F.col("size_bytes").alias("prev_size"), F.col("modified_at").alias("prev_modified")
    ).dropDuplicates(["path"])
    cur = csv_files(current_listing(listings)).select(
        "path", F.col("size_bytes").alias("cur_size"), F.col("modified_at").alias("cur_modified")
    ).dropDuplicates(["path"])
    both = prev.join(cur, "path", "full_outer")
    change = (
        F.when(F.col("prev_size").isNull(), "new")
        .when(F.col("cur_size").isNull(), "removed")
        .when((F.col("prev_size") != F.col("cur_size")) | (F.col("prev_modified") != F.col("cur_modified")), "changed")
    )
    return (
        both.select("path", path_year(F.col("path")).alias("year"), change.alias("change"))
        .where(F.col("change").isNotNull())
    )


def changed_years(changes: DataFrame) -> DataFrame:
    """Per year with any change: counts of new, changed and removed files."""
    return (
        changes.groupBy("year")
        .agg(
            F.count_if(F.col("change") == "new").alias("n_new"),
            F.count_if(F.col("change") == "changed").alias("n_changed"),
            F.count_if(F.col("change") == "removed").alias("n_removed"),
        )
    )


def _first_line(uri: str) -> str:
    """The first line of a file, read through pyarrow's filesystem layer (local, HDFS or object stores)."""
    from pyarrow import fs

    filesystem, path = fs.FileSystem.from_uri(uri)
    with filesystem.open_input_stream(path) as stream:
        head = b""
        while b"\n" not in head:
            chunk = stream.read(4096)
            if not chunk:
                break
            head += chunk
    return head.split(b"\n", 1)[0].decode("utf-8", errors="replace").rstrip("\r")


def read_headers(inventory: DataFrame) -> DataFrame:
    """(path, header) of each inventoried file, reading only its first line.

    The file list is spread over tasks and each task opens its own files, so
    no file content passes through the driver; a header is split on commas
    with surrounding quotes removed.  Expects ``path`` and ``uri`` columns.
    """
    import csv

    def heads(batches):
        import pandas as pd

        for batch in batches:
            headers = [next(csv.reader([_first_line(u)]), []) for u in batch["uri"]]
            yield pd.DataFrame({"path": batch["path"], "header": headers})

    return inventory.select("path", "uri").repartition(
        inventory.sparkSession.sparkContext.defaultParallelism, "path"
    ).mapInPandas(heads, "path string, header array<string>")
