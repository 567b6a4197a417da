"""Where the wind is worth harvesting: site assessments, wind roses, a wind map, and how flag rules sway the figures."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.fields import HIGH_QUALITY_FLAGS, RULES_BY_MEASUREMENT, VALID_FLAGS, FieldRule, flag_accepted, in_range
from gustline.functions.timecols import hour_index
from gustline.functions.wind import power_density
from gustline.operators.joins import join_dimension

# Wind-speed flags that each rule accepts; None accepts every flag, a missing one included.
FLAG_RULES: dict[str, tuple[str, ...] | None] = {"strict": HIGH_QUALITY_FLAGS, "valid": VALID_FLAGS, "any": None}

SAME_SPEED = 1e-6  # m/s; speeds no further apart than this count as one


def wind_rose(hourly_potential: DataFrame, sectors: int = 16) -> DataFrame:
    """Per station and compass sector: hours, mean speed, and shares of the station's hours and energy.

    Sectors are named by their centre, north first; a direction between two
    belongs to the clockwise one.  Hours are reduced to a row per sector before
    the shares are taken, so the window sees ``sectors`` rows a station.
    """
    width = 360 / sectors
    sector = F.floor((F.col("wind_direction_deg") + width / 2) / width) % sectors * F.lit(width)
    per_sector = (
        hourly_potential.where(F.col("wind_direction_deg").isNotNull())
        .groupBy("station_id", sector.alias("sector_deg"))
        .agg(F.count("*").alias("n_hours"), F.avg("wind_speed_ms").alias("mean_wind_speed_ms"),
             F.sum("power_density_wm2").alias("__energy"))
    )
    station = Window.partitionBy("station_id")
    return per_sector.select(
        "station_id", "sector_deg", "n_hours", "mean_wind_speed_ms",
        (F.col("n_hours") / F.sum("n_hours").over(station)).alias("hour_share"),
        F.try_divide("__energy", F.sum("__energy").over(station)).alias("energy_share"),
    )


def degree_cells() -> list[Column]:
    """The one-degree cell of a position, by its south-western corner."""
    return [F.floor(c).cast("int").alias(f"cell_{c}") for c in ("latitude", "longitude")]


def wind_atlas(hourly_potential: DataFrame, master: DataFrame, region: Sequence[Column] | None = None) -> DataFrame:
    """Per region and calendar month, all years together: stations, hours, mean speed and power density.

    ``region`` holds named columns over the station master, such as
    ``[F.col("state")]``; one-degree cells by default.  Every station weighs
    the same, however many hours it has.
    """
    per_station = hourly_potential.groupBy("station_id", F.month("hour_ts").alias("month_of_year")).agg(
        F.count("*").alias("hours"), F.avg("wind_speed_ms").alias("speed"), F.avg("power_density_wm2").alias("power"))
    places = master.select("station_id", *(region or degree_cells()))
    return join_dimension(per_station, places, "station_id").groupBy(*places.columns[1:], "month_of_year").agg(
        F.count("*").alias("n_stations"), F.sum("hours").alias("n_hours"),
        F.avg("speed").alias("mean_wind_speed_ms"), F.avg("power").alias("mean_power_density_wm2"))


def quality_rule_study(bronze_rows: DataFrame, master: DataFrame, flag_rules: Mapping[str, Sequence[str] | None] = FLAG_RULES,
                       speed: FieldRule = RULES_BY_MEASUREMENT["wind_speed_ms"]) -> DataFrame:
    """Per flag rule and state: usable rows, station hours, and their mean speed and power density.

    ``speed`` gives the plausible range.  The reports are reduced once to
    station hours that hold a sum and a count for each rule; only those are
    then spread over the rules.
    """
    def usable(flags: Sequence[str] | None) -> Column:
        return F.lit(True) if flags is None else flag_accepted(replace(speed, accepted_flags=tuple(flags)))

    rows = bronze_rows.where(F.col("obs_ts").isNotNull() & in_range(speed)).select(
        "station_id", hour_index(F.col("obs_ts")).alias("hour_index"), speed.measurement, speed.flag)
    hours = rows.groupBy("station_id", "hour_index").agg(*[
        F.struct(F.lit(name).alias("rule"), F.count_if(usable(flags)).alias("n"),
                 F.avg(F.when(usable(flags), F.col(speed.measurement))).alias("speed")).alias(f"rule_{i}")
        for i, (name, flags) in enumerate(flag_rules.items())])
    placed = join_dimension(hours, master.select("station_id", "state"), "station_id")
    by_rule = placed.select("state", F.inline(F.array(*[f"rule_{i}" for i in range(len(flag_rules))]))).where("n > 0")
    return by_rule.groupBy("rule", "state").agg(
        F.sum("n").alias("n_obs"), F.count("*").alias("n_hours"), F.avg("speed").alias("mean_wind_speed_ms"),
        F.avg(power_density(F.col("speed"))).alias("mean_power_density_wm2"))


def weibull(speeds: np.ndarray, counts: np.ndarray) -> tuple[float, float] | None:
    """Shape and scale of the maximum-likelihood Weibull distribution of positive speeds; None if they are all the same."""
    top = speeds.max()
    if top - speeds.min() <= SAME_SPEED:
        return None
    logs = np.log(speeds / top)  # the shape does not depend on the unit, and powers of shares cannot overflow
    mean_log = np.average(logs, weights=counts)

    def excess(shape: float) -> float:
        """Grows with the shape; zero at the likeliest one."""
        return np.average(logs, weights=counts * np.exp(shape * logs)) - 1 / shape - mean_log

    low = high = 1.0
    while excess(high) < 0:
        high *= 2
    while excess(low) > 0:
        low /= 2
    while high - low > 1e-13 * high:
        middle = (low + high) / 2
        if middle in (low, high):
            break
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    return high, top * np.average(np.exp(high * logs), weights=counts) ** (1 / high)


def weibull_fits(hourly: DataFrame) -> DataFrame:
    """Weibull shape and scale of each station's speeds above zero.

    The hours are first counted by speed, before the shuffle too, so a fit gets a row for each different speed.
    """
    counts = hourly.where(F.col("wind_speed_ms") > 0).groupBy("station_id", "wind_speed_ms").agg(F.count("*").alias("n_hours"))

    def fit(station: pd.DataFrame) -> pd.DataFrame:
        found = weibull(station["wind_speed_ms"].to_numpy(), station["n_hours"].to_numpy(dtype=float))
        return pd.DataFrame([(station["station_id"].iloc[0], *found)] if found else [], columns=["station_id", "weibull_shape", "weibull_scale"])

    return counts.groupBy("station_id").applyInPandas(fit, "station_id string, weibull_shape double, weibull_scale double")


def site_assessment(hourly_potential: DataFrame) -> DataFrame:
    """Per station: hours, typical annual speed and power, speed distribution, and rank by power.

    The twelve calendar months weigh equally, so hours that are missing in one season
    don't sway the year; a station that lacks a month has no annual figures and no rank.
    ``hourly_potential`` is read twice: pass a written table.  The rank orders one row per station.
    """
    months = hourly_potential.groupBy("station_id", "state", F.month("hour_ts").alias("month_of_year")).agg(
        F.count("*").alias("hours"), F.avg("wind_speed_ms").alias("speed"), F.avg("power_density_wm2").alias("power"))
    whole_year = F.count("*") == 12
    sites = months.groupBy("station_id", "state").agg(
        F.sum("hours").alias("n_hours"), F.count("*").alias("n_months"),
        F.when(whole_year, F.avg("speed")).alias("annual_wind_speed_ms"), F.when(whole_year, F.avg("power")).alias("annual_power_density_wm2"))
    power = F.col("annual_power_density_wm2")
    place = F.row_number().over(Window.partitionBy(power.isNull()).orderBy(power.desc(), "station_id"))
    return sites.join(weibull_fits(hourly_potential), "station_id", "left").select(
        *sites.columns, "weibull_shape", "weibull_scale", F.when(power.isNotNull(), place).alias("site_rank"))
