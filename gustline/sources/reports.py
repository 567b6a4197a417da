"""Raw hourly report rows of the archive.

Archive files differ in their headers: ``CALL_SIGN`` may sit between core
columns and optional families trail at the end.  Spark's CSV reader binds
columns by position, so all files are read in one scan by position, and a table
that says where each file keeps the wanted columns is joined to the rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.operators.joins import join_dimension

# Raw text columns carried from every report row, in output order.
RAW_TEXT_COLUMNS = (
    "station", "date", "source", "latitude", "longitude", "elevation", "name",
    "report_type", "call_sign", "quality_control", "wnd", "cig", "vis", "tmp",
    "dew", "slp", "rem", "aa1", "ga1", "oc1",
)

SCAN_COLUMNS = ("source_file", "line_no") + RAW_TEXT_COLUMNS


def scan_columns(df: DataFrame) -> DataFrame:
    """Project the raw scan columns; a column the input lacks is NULL."""
    present = set(df.columns)
    cols = [
        (F.col(c).cast("string") if c in present else F.lit(None).cast("string")).alias(c)
        for c in RAW_TEXT_COLUMNS
    ]
    return df.select(F.col("source_file"), F.col("line_no").cast("long").alias("line_no"), *cols)


def restrict_to_files(reports: DataFrame, files: DataFrame) -> DataFrame:
    """Keep report rows whose ``source_file`` is a ``path`` of ``files``, by a semi-join at every size."""
    return reports.join(files.select(F.col("path").alias("source_file")), "source_file", "left_semi")


def restrict_to_directories(reports: DataFrame, files: DataFrame) -> DataFrame:
    """Keep report rows from the directories of ``files`` (one for each year of an archive), by path prefixes that a scan can use."""
    folders = files.select(F.regexp_extract("path", "^.*/", 0).alias("folder")).distinct().collect()
    inside = F.lit(False)
    for row in folders:
        inside = inside | F.col("source_file").startswith(row["folder"])
    return reports.where(inside)


def scan_observations(reports: DataFrame, inventory: DataFrame) -> DataFrame:
    """Report rows of the files in the current inventory, raw text unchanged, repeats kept."""
    return scan_columns(restrict_to_files(reports, inventory))


def pruned_files(inventory: DataFrame, years, stations: DataFrame | None) -> DataFrame:
    """Inventory rows in the chosen years (directory year) and, if given, the chosen stations."""
    chosen = inventory.where(F.col("year").isin([str(y) for y in years]))
    if stations is not None:
        chosen = join_dimension(chosen, stations.select("station_id").distinct(), "station_id", "left_semi")
    return chosen


def column_places(files: DataFrame) -> DataFrame:
    """Where each file's ``header`` has every raw text column, from 0; null for a column that it lacks."""
    names = F.transform("header", F.lower)
    places = [F.array_position(names, c) for c in RAW_TEXT_COLUMNS]
    return files.select("path", "uri", F.array(*[F.when(p > 0, (p - 1).cast("int")) for p in places]).alias("places"))


def read_archive_csv(root: str, files: DataFrame, chosen: Callable[[Column], Column] | None = None, numbered: bool = False) -> DataFrame:
    """Report rows of the CSV files below ``root``, each file's columns bound by its own header, in a single scan.

    ``files`` has the ``path`` below the root, the ``uri`` and the ``header`` of
    every file to read.  ``chosen`` is the condition on a URI by which they were
    chosen, if not all were: it reaches the scan, which then opens no other file.
    With ``numbered``, ``line_no`` is a row's position within its file, which
    takes a second pass; else it is null.
    """
    width = files.agg(F.coalesce(F.max(F.size("header")), F.lit(0))).first()[0]
    rows = (
        files.sparkSession.read.schema(", ".join(f"c{i} string" for i in range(max(1, width))))
        .option("header", "true").option("quote", '"').option("escape", '"').option("mode", "PERMISSIVE")
        .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").csv(root)
    )
    uri = F.col("_metadata.file_path")
    scanned = rows.where(chosen(uri)) if chosen else rows
    scanned = scanned.select(F.array(*rows.columns).alias("cells"), uri.alias("source_file"), F.col("_metadata.file_block_start").alias("__block"))
    scanned = number_lines(scanned) if numbered else scanned.withColumn("line_no", F.lit(None).cast("long"))
    bound = join_dimension(scanned, column_places(files).withColumnRenamed("uri", "source_file"), "source_file")
    cells = [F.get("cells", F.get("places", F.lit(i))).alias(c) for i, c in enumerate(RAW_TEXT_COLUMNS)]
    return bound.select(F.col("path").alias("source_file"), "line_no", *cells)


def number_lines(rows: DataFrame) -> DataFrame:
    """Add ``line_no``, each row's 1-based position within its file, without grouping a file in one task.

    A file is read in splits (``__block`` = the split's start offset) and a
    split's lines are read in order within one task, so a row's position is
    the number of rows in the file's earlier splits plus its position within
    its split.  Only the small per-split counts are aggregated and joined
    back; no task ever holds a whole file.
    """
    seq = rows.withColumn("__seq", F.monotonically_increasing_id())
    splits = seq.groupBy("source_file", "__block").agg(
        F.min("__seq").alias("__first"), F.count("*").alias("__n"))
    earlier = Window.partitionBy("source_file").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("source_file", "__block", "__first",
                            F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset"))
    numbered = join_dimension(seq, offsets, ["source_file", "__block"], "inner")
    return numbered.withColumn(
        "line_no", (F.col("__offset") + F.col("__seq") - F.col("__first") + 1).cast("long")
    ).drop("__seq", "__first", "__offset", "__block")
