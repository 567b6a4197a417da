"""Observation layer jobs: decoding, bronze, silver and data-quality profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gustline.operators import observations as obs
from gustline.operators import profile
from gustline.plans.archive import scan_observations
from gustline.plans.stations import station_master
from gustline.sources import layers, tables
from gustline.sources.reports import RAW_TEXT_COLUMNS
from gustline.sources.workspace import new_run_dir


def core_projection(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen core report columns, positions typed, optional families dropped."""
    return obs.core_projection(tables.observations(spark, root))


def observation_time(spark: SparkSession, root: str) -> DataFrame:
    """Each report's UTC time and year, parsed from its DATE text."""
    return obs.observation_time(tables.observations(spark, root))


def decode_wind(spark: SparkSession, root: str) -> DataFrame:
    """Wind direction, type, speed and flags of every report."""
    return obs.decode_wind(tables.observations(spark, root))


def decode_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Air temperature (degrees C) and flag of every report."""
    return obs.decode_temperature(tables.observations(spark, root))


def decode_dew_point(spark: SparkSession, root: str) -> DataFrame:
    """Dew point (degrees C) and flag of every report."""
    return obs.decode_dew_point(tables.observations(spark, root))


def decode_visibility(spark: SparkSession, root: str) -> DataFrame:
    """Visibility (m) and flag of every report."""
    return obs.decode_visibility(tables.observations(spark, root))


def decode_ceiling(spark: SparkSession, root: str) -> DataFrame:
    """Ceiling height (m) and flag of every report."""
    return obs.decode_ceiling(tables.observations(spark, root))


def decode_pressure(spark: SparkSession, root: str) -> DataFrame:
    """Sea-level pressure (hPa) and flag of every report."""
    return obs.decode_pressure(tables.observations(spark, root))


def bronze_rows(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows of the current archive, computed (not persisted)."""
    return obs.bronze(scan_observations(spark, root))


def silver_rows(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows of the current archive, computed (not persisted)."""
    return obs.silver(bronze_rows(spark, root), station_master(spark, root))


def ingest_bronze(spark: SparkSession, root: str, bronze_path: str | None = None) -> DataFrame:
    """Write bronze as Parquet partitioned by year (overwriting) and return it read back.

    The persisted layer also keeps each row's archive file for incremental refreshes.
    """
    path = bronze_path or new_run_dir(spark, "bronze")
    layers.write_layer(obs.bronze(scan_observations(spark, root), carry=("source_file",)), path)
    return layers.read_layer(spark, path, layers.BRONZE_SCHEMA).select(*obs.BRONZE_COLUMNS)


def build_silver(spark: SparkSession, root: str, silver_path: str | None = None,
                 bronze_path: str | None = None) -> DataFrame:
    """Build bronze then silver, write silver partitioned by year, and return it read back."""
    bronze = ingest_bronze(spark, root, bronze_path)
    path = silver_path or new_run_dir(spark, "silver")
    layers.write_layer(obs.silver(bronze, station_master(spark, root)), path)
    return layers.read_layer(spark, path, layers.SILVER_SCHEMA).select(*obs.SILVER_COLUMNS)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per measurement: missing, rejected, implausible and usable counts, with usable statistics."""
    return profile.quality_report(bronze_rows(spark, root))


def column_sparsity(spark: SparkSession, root: str) -> DataFrame:
    """Fill rate of each raw report column, to show which optional fields are too sparse."""
    return profile.column_sparsity(tables.observations(spark, root), RAW_TEXT_COLUMNS)
