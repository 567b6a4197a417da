"""The job that accounts for every archive row on its way to the gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gustline.operators.reconcile import check_layers, row_outcomes
from gustline.plans.archive import file_inventory, scan_observations
from gustline.plans.gold import hourly_with_index
from gustline.plans.layers import build_silver
from gustline.plans.stations import station_master
from gustline.sources import layers
from gustline.sources.workspace import new_run_dir


def reconcile_written(spark: SparkSession, root: str, layer_root: str) -> DataFrame:
    """Check the ``bronze``, ``silver`` and ``station_hourly`` layers under ``layer_root`` against the archive.

    Returns the archive's rows per year by how far they get; raises ``LayerMismatch`` if a layer differs.
    """
    path = new_run_dir(spark, "row_outcomes")
    row_outcomes(scan_observations(spark, root), file_inventory(spark, root), station_master(spark, root)).write.parquet(path)
    outcomes = spark.read.parquet(path)
    check_layers(outcomes, *[layers.read_layer(spark, f"{layer_root}/{name}", schema) for name, schema in (
        ("bronze", layers.BRONZE_SCHEMA), ("silver", layers.SILVER_SCHEMA), ("station_hourly", None))])
    return outcomes


def reconcile_layers(spark: SparkSession, root: str) -> DataFrame:
    """Build the layers, account for every archive row, and stop the run when a layer disagrees."""
    base = new_run_dir(spark, "layers")
    silver = build_silver(spark, root, f"{base}/silver", f"{base}/bronze")
    hourly_with_index(spark, None, silver).write.parquet(f"{base}/station_hourly")
    return reconcile_written(spark, root, base)
