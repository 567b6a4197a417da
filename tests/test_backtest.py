"""Fits from sums of products, exact quantiles, and the jobs that judge the forecast, against plain numpy."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from gustline.operators import backtest
from gustline.operators.forecast import LABEL
from gustline.operators.quantiles import exact_quantiles

FEATURES = ("wind_speed_ms", "elevation_m", "fixed")


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    """Made-up model rows from November 2019 to March 2020, none of them in February."""
    rng = np.random.default_rng(5)
    rows = []
    for _ in range(600):
        hour = dt.datetime(2019, 11, 1) + dt.timedelta(hours=int(rng.integers(0, 24 * 150)))
        if hour.month == 2:
            continue
        horizon = int(rng.choice([24, 48]))
        speed, height = rng.gamma(2, 2), rng.uniform(0, 2000)
        rows.append((hour, horizon, hour + dt.timedelta(hours=horizon), speed, height, 7.0, max(0.0, 0.6 * speed + height / 1000 + rng.normal() - 1)))
    path = str(tmp_path_factory.mktemp("model") / "table")
    spark.createDataFrame(rows, "hour_ts timestamp_ntz, horizon_h int, target_ts timestamp_ntz, wind_speed_ms double, "
                                f"elevation_m double, fixed double, {LABEL} double").write.parquet(path)
    return spark.read.parquet(path)


def plain_fit(train, test, features):
    def matrix(rows):
        return np.column_stack([np.ones(len(rows)), rows[list(features)].to_numpy()])
    terms = np.linalg.lstsq(matrix(train), train[LABEL].to_numpy(), rcond=None)[0]
    return matrix(train) @ terms - train[LABEL], np.maximum(matrix(test) @ terms, 0) - test[LABEL]


def rmse(errors):
    return float(np.sqrt(np.mean(errors ** 2)))


def test_running_sums_give_the_errors_of_separate_fits(table):
    rows = table.toPandas()
    found = {(r.month, r.horizon_h): tuple(r)[2:] for r in backtest.rolling_backtest(table, dt.date(2019, 11, 1), FEATURES).collect()}
    expected = {}
    for year, month in ((2019, 11), (2019, 12), (2020, 1), (2020, 2), (2020, 3)):
        start = dt.datetime(year, month, 1)
        for h in (24, 48):
            of = rows[rows.horizon_h == h]
            train, test = of[of.target_ts < start], of[(of.hour_ts >= start) & (of.hour_ts.dt.month == month)]
            if len(train) and len(test):
                linear, still = rmse(plain_fit(train, test, FEATURES)[1]), rmse(test.wind_speed_ms - test[LABEL])
                expected[(start.date(), h)] = (len(train), len(test), linear, still, 1 - linear / still)
    assert found.keys() == expected.keys() and len(found) == 6
    for key, values in expected.items():
        assert found[key] == pytest.approx(values, rel=1e-8)


def test_feature_sets_share_their_rows_and_sums(table):
    split = table.withColumn("split", F.when(F.col("hour_ts") < "2020-01-01", "train").otherwise("test"))
    sets = {"speed": ("wind_speed_ms",), "both": ("elevation_m", "wind_speed_ms")}
    rows = split.toPandas()
    found = {(r.horizon_h, r.feature_set): tuple(r)[2:] for r in backtest.compare_feature_sets(split, sets).collect()}
    assert len(found) == 4
    for (h, name), values in found.items():
        train, test = (rows[(rows.horizon_h == h) & (rows.split == part)] for part in ("train", "test"))
        fitted, tested = plain_fit(train, test, sets[name])
        assert values == pytest.approx((len(train), len(test), rmse(fitted), rmse(tested), float(tested.abs().mean())), rel=1e-8)


def test_quantiles_equal_those_of_sorted_values(spark):
    rng = np.random.default_rng(3)
    groups = {1: rng.normal(size=3000), 2: np.repeat([-1.0, 0.0, 1e9], [5, 900, 2]), 3: np.array([4.5]), 4: np.array([1.0, 2.0])}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [(1, None), (1, float("nan")), (None, 3.0), (5, None)]
    found = exact_quantiles(spark.createDataFrame(rows, "g int, v double"), "g", "v", (0.0, 0.1, 0.9, 1.0), bins=16)
    assert found.keys() == groups.keys()
    for g, values in groups.items():
        assert found[g] == pytest.approx(list(np.quantile(values, (0.0, 0.1, 0.9, 1.0))), rel=1e-12)


def test_forecast_range_stays_above_zero_and_is_null_without_errors(spark):
    at = dt.datetime(2020, 7, 1)
    forecasts = spark.createDataFrame([("A", 24, at, 1.0), ("A", 48, at, 2.0)],
                                      "station_id string, horizon_h int, target_ts timestamp_ntz, predicted_wind_speed_ms double")
    errors = spark.createDataFrame([(24, float(e)) for e in range(-5, 6)], "horizon_h int, error double")
    found = {r.horizon_h: tuple(r)[4:] for r in backtest.forecast_range(forecasts, errors).collect()}
    assert found == {24: (0.0, 5.0, 0.0, pytest.approx(0.5 * 1.225 * 125)), 48: (None,) * 4}


def test_empty_tables_give_empty_results(table):
    nothing = table.limit(0)
    assert backtest.rolling_backtest(nothing, dt.date(2019, 11, 1), FEATURES).count() == 0
    assert backtest.compare_feature_sets(nothing.withColumn("split", F.lit("train")), {"speed": ("wind_speed_ms",)}).count() == 0
    assert exact_quantiles(nothing, "horizon_h", "wind_speed_ms", (0.5,)) == {}
