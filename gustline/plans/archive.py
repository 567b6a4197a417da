"""Archive jobs: inventory, header audit, scans and incremental refresh."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.operators import observations as obs
from gustline.plans.stations import station_master
from gustline.sources import archive as arc
from gustline.sources import layers, tables
from gustline.sources import reports as rep
from gustline.sources.workspace import new_run_dir


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """CSV files of the current listing with year, station and size."""
    return arc.file_inventory(tables.file_listings(spark, root))


def archive_years(spark: SparkSession, root: str) -> DataFrame:
    """Distinct years of the archive's directory layout."""
    return arc.archive_years(file_inventory(spark, root))


def _headers(spark: SparkSession, root: str) -> DataFrame:
    current = arc.current_listing(tables.file_listings(spark, root))
    return arc.csv_files(current).select("path", "header").dropDuplicates(["path"])


def _line_counts(spark: SparkSession, root: str) -> DataFrame:
    return tables.observations(spark, root).groupBy(F.col("source_file").alias("path")).agg(
        F.count("*").alias("n_lines"))


def header_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each file's header against the core columns, with a capped count of its data lines."""
    return arc.header_audit(file_inventory(spark, root), _headers(spark, root), _line_counts(spark, root))


def archive_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Per year directory: files, bytes and files lacking a core column."""
    inventory = file_inventory(spark, root)
    audit = arc.header_audit(inventory, _headers(spark, root), _line_counts(spark, root))
    return arc.archive_discovery(inventory, audit)


def scan_observations(spark: SparkSession, root: str) -> DataFrame:
    """Report rows of the current inventory's files, raw text unchanged."""
    return rep.scan_observations(tables.observations(spark, root), file_inventory(spark, root))


def scan_pruned(spark: SparkSession, root: str, years=(2019,), states=("TX",)) -> DataFrame:
    """Report rows of the chosen directory years and of master stations in the chosen states.

    The years' directories reach the scan as path prefixes, so files and row
    groups of other years are skipped by their statistics.  For an archive of CSV
    files see ``reports_from_folder``, which opens the chosen files alone.
    """
    stations = station_master(spark, root).where(F.col("state").isin(*states))
    inventory = file_inventory(spark, root)
    of_years = rep.restrict_to_directories(tables.observations(spark, root), rep.pruned_files(inventory, years, None))
    return rep.scan_observations(of_years, rep.pruned_files(inventory, years, stations))


def refresh_changed_years(spark: SparkSession, root: str, bronze_path: str | None = None,
                          silver_path: str | None = None, force_years=()) -> DataFrame:
    """Find years whose files changed between the two listings and rebuild only those layers.

    Returns one row per changed year (new, changed and removed file counts).
    See ``gustline.plans.refresh`` for the rebuild itself.
    """
    from gustline.plans.refresh import refresh_partitions

    listings = tables.file_listings(spark, root)
    summary = arc.changed_years(arc.listing_changes(listings))
    base = new_run_dir(spark, "refresh")
    refresh_partitions(spark, root, bronze_path or f"{base}/bronze", silver_path or f"{base}/silver", force_years)
    return summary.select("year", "n_new", "n_changed", "n_removed")


def reports_from_folder(spark: SparkSession, archive_root: str, years=None, stations: DataFrame | None = None, numbered: bool = False) -> DataFrame:
    """Report rows of a live CSV archive folder, each file bound by its own header.

    Only files of the chosen directory years and ``stations`` are opened, by
    default all.  Their first lines are read inside tasks into a table of
    headers; the reports then take one scan.  ``source_file`` is the path
    relative to the archive root, as in the listings.
    """
    # One id for each station of a listing, so they fit into the scan's condition.
    ids = None if stations is None else [r[0] for r in stations.select("station_id").distinct().collect()]

    def chosen(uri: Column) -> Column:
        path = arc.relative_path(uri, archive_root)
        of_year = F.lit(True) if years is None else arc.path_year(path).isin([str(y) for y in years])
        return of_year if ids is None else of_year & arc.path_station(path).isin(ids)

    everything = years is None and stations is None
    inventory = arc.inventory_folder(spark, archive_root)
    inventory = inventory if everything else inventory.where(chosen(F.col("uri")))
    headers = new_run_dir(spark, "archive_headers")
    inventory.select("path", "uri").join(arc.read_headers(inventory), "path").write.parquet(headers)
    return rep.read_archive_csv(archive_root, spark.read.parquet(headers), None if everything else chosen, numbered)


def bronze_from_folder(spark: SparkSession, archive_root: str, bronze_path: str | None = None) -> DataFrame:
    """Decode a live CSV archive folder into the bronze layer (Parquet by year) and return it read back."""
    path = bronze_path or new_run_dir(spark, "bronze")
    layers.write_layer(obs.bronze(reports_from_folder(spark, archive_root), carry=("source_file",)), path)
    return layers.read_layer(spark, path, layers.BRONZE_SCHEMA).select(*obs.BRONZE_COLUMNS)
