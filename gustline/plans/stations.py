"""Station jobs: listing scan, normalisation, master, scope profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gustline.operators import profile
from gustline.operators import stations as st
from gustline.sources.layers import write_station_csv
from gustline.sources.station_listing import scan_station_history as _scan
from gustline.sources.workspace import new_run_dir


def scan_station_history(spark: SparkSession, root: str) -> DataFrame:
    """The listing's line number and ten required columns as unchanged text."""
    return _scan(spark, root)


def load_stations(spark: SparkSession, root: str) -> DataFrame:
    """One normalised, located row per station id."""
    return st.load_stations(_scan(spark, root))


def station_master(spark: SparkSession, root: str) -> DataFrame:
    """The contiguous-US station master (no export)."""
    return st.station_master(load_stations(spark, root))


def build_station_master(spark: SparkSession, root: str, export_path: str | None = None) -> DataFrame:
    """Build the station master and export it as one sorted CSV file; returns the master."""
    master = station_master(spark, root)
    write_station_csv(master, export_path or new_run_dir(spark, "station_master_csv"))
    return master


def scope_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Stations left after each cumulative scope filter, in filter order."""
    return profile.scope_funnel(load_stations(spark, root))


def master_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Whether the funnel's final count equals the composed master's row count."""
    stations = load_stations(spark, root)
    return profile.master_reconcile(profile.scope_funnel(stations), st.station_master(stations))


def country_counts(spark: SparkSession, root: str) -> DataFrame:
    """Top ten countries by loaded stations (a missing country is its own group)."""
    return profile.country_counts(load_stations(spark, root))


def state_counts(spark: SparkSession, root: str) -> DataFrame:
    """Top 25 states by master stations."""
    return profile.state_counts(station_master(spark, root))


def selected_state_counts(spark: SparkSession, root: str) -> DataFrame:
    """Master stations in each of the four development states that has any."""
    return profile.selected_state_counts(station_master(spark, root))


def describe_columns(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, stddev, min, quartiles and max of master coordinates and listing years."""
    return profile.describe_columns(station_master(spark, root))


def year_span(spark: SparkSession, root: str) -> DataFrame:
    """Earliest begin year and latest end year among master stations."""
    return profile.year_span(station_master(spark, root))


def year_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Thirty equal-width bins of master begin and end years."""
    return profile.year_histogram(station_master(spark, root))


def preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first n master stations by id."""
    return profile.preview(station_master(spark, root), n)


def filter_window_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Master stations whose listing years overlap the project window 1995 to 2025."""
    return st.filter_window_overlap(station_master(spark, root))


def filter_states_window(spark: SparkSession, root: str) -> DataFrame:
    """Master stations of the development states overlapping 2018 to 2020."""
    return st.filter_states_window(station_master(spark, root))


def dev_subset(spark: SparkSession, root: str, n: int = 150, seed: int = 42) -> DataFrame:
    """About 150 development stations spread evenly over the development states, repeatable by seed."""
    return st.dev_subset(st.filter_states_window(station_master(spark, root)), n, seed)


def station_scope_study(spark: SparkSession, root: str, export_path: str | None = None) -> DataFrame:
    """Scope metrics; exports the (unwindowed) master and checks the funnel against it."""
    stations = load_stations(spark, root)
    master = st.station_master(stations)
    funnel = profile.scope_funnel(stations)
    write_station_csv(master, export_path or new_run_dir(spark, "station_master_csv"))
    check = profile.master_reconcile(funnel, master).first()
    if not check["counts_match"]:
        raise AssertionError(
            f"funnel final count {check['stepwise_count']} != master rows {check['composed_count']}")
    return profile.station_scope_study(funnel, master)
