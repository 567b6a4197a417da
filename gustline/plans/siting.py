"""Siting jobs: site assessments, wind roses, the wind map, and the study of flag rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from gustline.operators import gold, neighbours, siting
from gustline.plans.gold import hourly_with_index, persisted_hourly
from gustline.plans.layers import bronze_rows
from gustline.plans.stations import station_master
from gustline.sources.workspace import new_run_dir


def wind_rose(spark: SparkSession, root: str) -> DataFrame:
    """How often the wind blows from each direction at every station, and how much energy it brings."""
    return siting.wind_rose(gold.wind_potential(hourly_with_index(spark, root)))


def wind_atlas(spark: SparkSession, root: str, region: Sequence[Column] | None = None) -> DataFrame:
    """Typical wind and power per one-degree cell, or another region, and calendar month."""
    return siting.wind_atlas(gold.wind_potential(hourly_with_index(spark, root)), station_master(spark, root), region)


def wind_site_assessment(spark: SparkSession, root: str) -> DataFrame:
    """Every station as a wind-farm site: typical annual wind and power, speed distribution and rank."""
    return siting.site_assessment(gold.wind_potential(persisted_hourly(spark, root)))


def quality_rule_study(spark: SparkSession, root: str) -> DataFrame:
    """How the choice of accepted wind-speed flags changes the usable data and the power derived from it."""
    return siting.quality_rule_study(bronze_rows(spark, root), station_master(spark, root))


def neighbour_check(spark: SparkSession, root: str, neighbours_each: int = 5, limit_km: float = 300.0) -> DataFrame:
    """Every station's hourly wind against its nearest stations, which shows faulty and badly sited sensors."""
    hourly = persisted_hourly(spark, root)
    placed = station_master(spark, root).join(hourly.select("station_id").distinct(), "station_id", "left_semi")
    pairs = new_run_dir(spark, "station_neighbours")
    neighbours.nearest_stations(placed, neighbours_each, limit_km).write.parquet(pairs)
    return neighbours.neighbour_check(hourly, spark.read.parquet(pairs))
