"""Incremental rebuild of the bronze and silver layers after the archive changes.

Layers are partitioned by the report year, and a file may hold reports of
several years.  A ledger keeps the version of every loaded file and the years it
feeds.  Comparing it with the current listing gives the files that are new,
changed or gone since the last refresh, however many listings lie in between,
and with them the years to rebuild.  Each is recomputed from all current rows of
that report year (read with a pushed-down prefix filter on the report time; rows
without a readable time form the NULL-year partition) and written with a dynamic
partition overwrite.  A year for which a layer gets no row any more is emptied.

Before the first write the years and the ledger to come are noted in a log, and
again when all is written.  A rerun against a completed listing rewrites nothing.
A run that finds unfinished notes rebuilds their years too, so it doesn't matter
where the earlier one stopped, nor whether the archive has changed again since.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from gustline.functions.timecols import report_time
from gustline.operators import observations as obs
from gustline.plans.stations import station_master
from gustline.sources import archive as arc
from gustline.sources import layers, ledger, tables
from gustline.sources import reports as rep

Years = set[int | None]
LOG_SCHEMA = "number long, listed_at timestamp, years array<int>, ledger string, done boolean"


def _log_path(bronze_path: str) -> str:
    return bronze_path.rstrip("/") + "_refresh_log"


def _notes(spark: SparkSession, bronze_path: str) -> list[Row]:
    """The log's notes in order: two for each refresh so far."""
    try:
        return sorted(spark.read.schema(LOG_SCHEMA).parquet(_log_path(bronze_path)).collect())
    except AnalysisException:  # no refresh yet
        return []


def _note(spark: SparkSession, bronze_path: str, listed_at, years: Years, ledger_path: str, done: bool) -> Row:
    number = len(_notes(spark, bronze_path))
    note = spark.createDataFrame([(number, listed_at, list(years), ledger_path, done)], LOG_SCHEMA)
    note.write.mode("append").parquet(_log_path(bronze_path))
    return note.first()


def _ledger_path(bronze_path: str) -> str:
    """A new folder beside the layer; a run that stopped before its note leaves one that nothing refers to."""
    return f"{bronze_path.rstrip('/')}_ledger/{uuid4().hex}"


def _in_years(year: Column, years: Years) -> Column:
    dated = year.isin([y for y in years if y is not None])
    return F.coalesce(dated, F.lit(False)) | (year.isNull() & F.lit(None in years))


def build_all(spark: SparkSession, root: str, bronze_path: str, silver_path: str, listing: DataFrame) -> None:
    """Full build of both layers from one listing's files."""
    files = arc.inventory_from_listing(listing)
    bronze = obs.bronze(rep.scan_observations(tables.observations(spark, root), files), carry=("source_file",))
    layers.write_layer(bronze, bronze_path)
    written = layers.read_layer(spark, bronze_path, layers.BRONZE_LAYER_SCHEMA)
    layers.write_layer(obs.silver(written, station_master(spark, root)), silver_path)
    loaded = _ledger_path(bronze_path)
    ledger.write_ledger(ledger.with_fed_years(ledger.file_versions(listing), written, F.col("source_file"), F.col("year")), loaded)
    _note(spark, bronze_path, listing.agg(F.max("listed_at")).first()[0], set(), loaded, done=True)


def plan_refresh(spark: SparkSession, root: str, listing: DataFrame, loaded_path: str, next_path: str) -> Years:
    """Write the ledger that follows from a listing and return the report years on which it differs from the loaded one.

    Only the new and changed files are searched for the years they feed.
    """
    loaded, versions = ledger.read_ledger(spark, loaded_path), ledger.file_versions(listing)
    same = ledger.unchanged_files(loaded, versions)
    arrived = ledger.with_fed_years(versions.join(same, "path", "left_anti"), tables.observations(spark, root),
                                    F.col("source_file"), F.year(report_time(F.col("date"))))
    ledger.write_ledger(same.unionByName(arrived), next_path)
    following = ledger.read_ledger(spark, next_path)
    gone = loaded.join(ledger.unchanged_files(loaded, following), "path", "left_anti")
    come = following.join(ledger.unchanged_files(following, loaded), "path", "left_anti")
    return ledger.fed_years(gone) | ledger.fed_years(come)


def rebuild(spark: SparkSession, root: str, years: Years, fed: Years, bronze_path: str, silver_path: str, listing: DataFrame) -> None:
    """Recompute and overwrite the given report-year partitions of both layers (None: the NULL year) from a listing's files.

    ``fed`` are all years that these files feed.
    """
    if not years:
        return
    keep = report_time(F.col("date")).isNull() if None in years else F.lit(False)
    for year in years - {None}:
        keep = keep | F.col("date").startswith(f"{year:04d}-")
    scoped = rep.scan_observations(tables.observations(spark, root).where(keep), arc.inventory_from_listing(listing))
    bronze = obs.bronze(scoped, carry=("source_file",)).where(_in_years(F.col("year"), years))
    _replace_years(spark, bronze, fed, years, bronze_path, layers.BRONZE_LAYER_SCHEMA)

    rebuilt = layers.read_layer(spark, bronze_path, layers.BRONZE_SCHEMA).where(_in_years(F.col("year"), years))
    master = station_master(spark, root)
    of_master = rebuilt.where("obs_ts IS NOT NULL").join(master.select("station_id"), "station_id", "left_semi")
    _replace_years(spark, obs.silver(rebuilt, master), _years_of(of_master), years, silver_path, layers.SILVER_SCHEMA)


def _years_of(rows: DataFrame) -> Years:
    return {r["year"] for r in rows.select("year").distinct().collect()}


def _replace_years(spark: SparkSession, rows: DataFrame, present: Years, years: Years, path: str, schema) -> None:
    """Overwrite the partitions that ``rows`` has, and empty the others of ``years``, which the overwrite leaves alone."""
    layers.write_layer(rows, path, dynamic=True)
    stale = _years_of(layers.read_layer(spark, path, schema).where(_in_years(F.col("year"), years - present)))
    if stale:
        layers.empty_partitions(spark, path, schema, "year", stale)


def refresh_partitions(spark: SparkSession, root: str, bronze_path: str, silver_path: str, force_years=()) -> list[int | None]:
    """Bring bronze and silver up to the current listing; returns the rebuilt report years.

    Layers that do not exist yet are first built from the oldest listing, then
    the years that changed since are rebuilt.  ``force_years`` are rebuilt in any case.
    """
    listings = tables.file_listings(spark, root)
    current = arc.current_listing(listings)
    listed_at = current.agg(F.max("listed_at")).first()[0]
    if not any(n.done for n in _notes(spark, bronze_path)):
        build_all(spark, root, bronze_path, silver_path, arc.previous_listing(listings))
    notes = _notes(spark, bronze_path)
    last = max(i for i, n in enumerate(notes) if n.done)
    unfinished = notes[last + 1 :]
    if notes[last].listed_at == listed_at and not unfinished and not force_years:
        return []
    if not unfinished or unfinished[-1].listed_at != listed_at or not {*force_years} <= {*unfinished[-1].years}:
        following = _ledger_path(bronze_path)
        years = plan_refresh(spark, root, current, notes[last].ledger, following)
        years = years.union(map(int, force_years), *(n.years for n in unfinished))
        unfinished = [_note(spark, bronze_path, listed_at, years, following, done=False)]
    plan = unfinished[-1]
    fed = ledger.fed_years(ledger.read_ledger(spark, plan.ledger))
    rebuild(spark, root, {*plan.years}, fed, bronze_path, silver_path, current)
    _note(spark, bronze_path, listed_at, {*plan.years}, plan.ledger, done=True)
    return sorted(plan.years, key=lambda y: (y is None, y or 0))
