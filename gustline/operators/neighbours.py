"""Nearest stations, and each station's wind against theirs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.operators.joins import join_dimension

EARTH_RADIUS_KM = 6371.0
# The first search reaches so far; each later one twice as far, up to the limit.
FIRST_REACH_KM = 75.0


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance on a sphere between two points in degrees, NULL if a number is missing; exact to the rounding for close points, too."""
    half_lat, half_lon = F.sin(F.radians(lat_b - lat_a) / 2), F.sin(F.radians(lon_b - lon_a) / 2)
    chord = half_lat * half_lat + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half_lon * half_lon
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.when(chord > 1, 1.0).otherwise(chord)))


def _cell(lat: Column, lon: Column, size_km: float) -> list[Column]:
    """The cube of space that holds a point of the sphere; unlike degrees, cubes know no date line and no poles."""
    lat, lon = F.radians(lat), F.radians(lon)
    point = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor(x * EARTH_RADIUS_KM / size_km).cast("int") for x in point]


def nearest_stations(stations: DataFrame, k: int = 5, limit_km: float = 300.0) -> DataFrame:
    """The ``k`` nearest other stations of each one within ``limit_km``, ties by id: ``station_id``, ``neighbour_id``, ``km``.

    ``stations`` has one row per ``station_id`` with ``latitude`` and
    ``longitude``.  The search goes outwards: stations meet those of the cubes
    around their own, as wide as the search reaches, which holds all that are so
    near.  Only stations that find fewer than ``k`` go on to a search twice as wide.
    """
    places = stations.select("station_id", "latitude", "longitude")
    searching, found, reach = places, [], min(FIRST_REACH_KM, limit_km)
    while True:
        around = [F.explode(F.sequence(c - 1, c + 1)) for c in _cell(F.col("latitude"), F.col("longitude"), reach)]
        visits = searching
        for axis, cells in zip("xyz", around):
            visits = visits.withColumn(axis, cells)
        there = places.select(F.col("station_id").alias("neighbour_id"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
                              *[c.alias(axis) for axis, c in zip("xyz", _cell(F.col("latitude"), F.col("longitude"), reach))])
        km = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
        near = visits.join(there, ["x", "y", "z"]).where("station_id <> neighbour_id").select("station_id", "neighbour_id", km.alias("km")).where(F.col("km") <= reach)
        nearest = Window.partitionBy("station_id").orderBy("km", "neighbour_id")
        near = near.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
        if reach >= limit_km:
            found.append(near)
            return reduce(DataFrame.union, found).select("station_id", "neighbour_id", "km")
        done = near.where(F.col("rank") == k).select("station_id")
        found.append(near.join(done, "station_id", "left_semi"))
        searching = searching.join(done, "station_id", "left_anti")
        reach = min(2 * reach, limit_km)


def neighbour_check(hourly: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each station's hourly wind against the mean of its neighbours in the same hour.

    ``hourly`` has station hours with ``hour_index``, and ``pairs`` the few
    neighbours of each station.  Rows are grouped by station and hour, so one that
    reports far more often than others spreads over all its hours.
    """
    theirs = join_dimension(
        hourly.select(F.col("station_id").alias("neighbour_id"), "hour_index", F.col("wind_speed_ms").alias("speed")),
        pairs.select("station_id", "neighbour_id"), "neighbour_id").groupBy("station_id", "hour_index").agg(F.avg("speed").alias("neighbour_speed"))
    shared = hourly.select("station_id", "hour_index", "wind_speed_ms").join(theirs, ["station_id", "hour_index"])
    difference = F.col("wind_speed_ms") - F.col("neighbour_speed")
    compared = shared.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_shared_hours"), F.avg(difference).alias("mean_difference_ms"), F.sqrt(F.avg(difference * difference)).alias("rms_difference_ms"))
    counts = pairs.groupBy("station_id").agg(F.count(F.lit(1)).alias("n_neighbours"))
    return hourly.select("station_id").distinct().join(counts, "station_id", "left").join(compared, "station_id", "left").select(
        "station_id", F.coalesce("n_neighbours", F.lit(0)).alias("n_neighbours"), F.coalesce("n_shared_hours", F.lit(0)).alias("n_shared_hours"),
        "mean_difference_ms", "rms_difference_ms")
