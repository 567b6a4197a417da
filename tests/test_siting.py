"""Siting operators on small hand-built rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from gustline.operators import gold, siting


def test_wind_rose_borders_belong_to_the_clockwise_sector(spark):
    rows = [("A", d, 2.0, 4.0) for d in (360.0, 348.75, 11.24, 11.25, None)] + [("B", 180.0, 0.0, 0.0)]
    hours = spark.createDataFrame(rows, "station_id string, wind_direction_deg double, wind_speed_ms double, power_density_wm2 double")
    found = {(r.station_id, r.sector_deg): (r.n_hours, r.hour_share, r.energy_share) for r in siting.wind_rose(hours).collect()}
    assert found == {("A", 0.0): (3, 0.75, 0.75), ("A", 22.5): (1, 0.25, 0.25), ("B", 180.0): (1, 1.0, None)}


def test_wind_atlas_weighs_stations_equally_in_any_region(spark):
    january = dt.datetime(2019, 1, 5)
    hours = spark.createDataFrame([("A", january, 1.0, 1.0)] * 3 + [("B", january, 5.0, 9.0), ("C", january, 7.0, 7.0)],
                                  "station_id string, hour_ts timestamp_ntz, wind_speed_ms double, power_density_wm2 double")
    master = spark.createDataFrame([("A", "TX", 31.9, -97.21), ("B", "TX", 31.0, -98.0), ("C", "TX", 30.99, -98.0)],
                                   "station_id string, state string, latitude double, longitude double")
    assert sorted(map(tuple, siting.wind_atlas(hours, master).collect())) == [(30, -98, 1, 1, 1, 7.0, 7.0), (31, -98, 1, 2, 4, 3.0, 5.0)]
    by_state = siting.wind_atlas(hours, master, [F.col("state")]).collect()
    assert [tuple(r)[:4] for r in by_state] == [("TX", 1, 3, 5)]


def test_quality_rule_study_takes_other_flags(spark):
    at = dt.datetime(2019, 1, 5, 3)
    rows = [("A", at, 2.0, "1"), ("A", at, 4.0, "4"), ("A", at, 6.0, None), ("A", at, 91.0, "1"), ("A", None, 3.0, "1"), ("Z", at, 3.0, "1")]
    bronze = spark.createDataFrame(rows, "station_id string, obs_ts timestamp_ntz, wind_speed_ms double, wind_speed_qc string")
    master = spark.createDataFrame([("A", "TX")], "station_id string, state string")
    found = {r.rule: (r.n_obs, r.n_hours, r.mean_wind_speed_ms) for r in siting.quality_rule_study(bronze, master).collect()}
    assert found == {"strict": (1, 1, 2.0), "valid": (2, 1, 3.0), "any": (3, 1, 4.0)}
    only = siting.quality_rule_study(bronze, master, {"four": ["4"], "none": ["8"]}).collect()
    assert [(r.rule, r.n_obs, r.mean_power_density_wm2) for r in only] == [("four", 1, pytest.approx(0.5 * 1.225 * 64))]


def test_weibull_fit_is_the_likeliest_one():
    speeds, counts = np.array([0.5, 2.0, 3.5, 9.0]), np.array([3.0, 10.0, 6.0, 1.0])
    k, c = siting.weibull(speeds, counts)
    powers = counts * speeds ** k
    assert (powers * np.log(speeds)).sum() / powers.sum() - 1 / k == pytest.approx(np.average(np.log(speeds), weights=counts), abs=1e-10)
    assert c == pytest.approx((powers.sum() / counts.sum()) ** (1 / k))
    assert siting.weibull(np.array([4.0, 4.0000005]), np.ones(2)) is None
    assert siting.weibull(np.array([4.0, 4.00001]), np.ones(2))[0] > 1e5


def test_site_assessment_ranks_stations_with_all_twelve_months(spark):
    def hours(station, months, speed):
        return [(station, "TX", dt.datetime(2019, m, 1, h), speed + h, (speed + h) ** 3) for m in months for h in range(1 + m % 2)]
    rows = hours("B", range(1, 13), 1.0) + hours("A", range(1, 13), 1.0) + hours("C", range(1, 13), 5.0) + hours("D", (1, 2), 9.0) + [
        ("E", "TX", dt.datetime(2019, 1, 1), 0.0, 0.0)] + [("F", "TX", dt.datetime(2019, 1, 1, h), 3.0, 27.0) for h in range(2)]
    table = spark.createDataFrame(rows, "station_id string, state string, hour_ts timestamp_ntz, wind_speed_ms double, power_density_wm2 double")
    found = {r.station_id: r for r in siting.site_assessment(table).collect()}
    assert {s: r.site_rank for s, r in found.items()} == {"C": 1, "A": 2, "B": 3, "D": None, "E": None, "F": None}
    assert (found["A"].n_hours, found["A"].n_months, found["A"].annual_wind_speed_ms) == (18, 12, pytest.approx(1.25))
    assert found["D"].annual_power_density_wm2 is None and found["D"].weibull_shape > 1
    assert found["E"].weibull_shape is None and found["F"].weibull_scale is None


def test_regional_tables_take_any_region_of_the_master(spark):
    day = dt.date(2019, 1, 5)
    daily = spark.createDataFrame([("A", day, "TX", 24, 2.0, 3.0, 8.0), ("B", day, "OK", 12, 4.0, 9.0, 64.0), ("C", day, "TX", 1, 6.0, 6.0, 9.0)],
                                  "station_id string, day date, state string, n_hours long, mean_wind_speed_ms double, "
                                  "max_wind_speed_ms double, mean_power_density_wm2 double")
    master = spark.createDataFrame([("A", "TX", 33.9), ("B", "OK", 33.95), ("C", "TX", 29.0)], "station_id string, state string, latitude double")
    placed = gold.in_regions(daily, master, [F.floor("latitude").alias("band")])
    assert sorted(map(tuple, gold.region_daily(placed, ["band"]).collect())) == [(29, day, 1, 1, 6.0, 6.0, 9.0), (33, day, 2, 36, 3.0, 9.0, 36.0)]
    by_state = gold.region_monthly(gold.in_regions(daily, master, [F.col("state")])).collect()
    assert sorted((r.state, r.n_stations, r.n_hours) for r in by_state) == [("OK", 1, 12), ("TX", 2, 25)]
