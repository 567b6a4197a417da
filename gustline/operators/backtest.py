"""How good the wind forecast would have been: monthly retraining, choices of features, and likely ranges."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.wind import power_density
from gustline.operators.features import FEATURES
from gustline.operators.forecast import LABEL, PREDICTION
from gustline.operators.least_squares import fits_table, linear_value, product_sums, solve, solve_for
from gustline.operators.quantiles import exact_quantiles

NO_ERROR = 1e-6  # a persistence error below this leaves nothing to improve on


def _month_number(ts: str) -> Column:
    return (F.year(ts) * 12 + F.month(ts) - 1).cast("long")


def rolling_backtest(table: DataFrame, first_month: dt.date, features: Sequence[str] = FEATURES) -> DataFrame:
    """Per month and horizon: the error of a linear fit on all targets before that month, and of persistence.

    ``table`` is a written model table.  One pass adds up the products of its
    columns by target month; the sums of the months before a month give its fit.
    A second pass, over the tested months only, takes the errors.  Forecasts are floored at zero.
    """
    start = first_month.year * 12 + first_month.month - 1
    sums = product_sums(table.withColumn("month_no", _month_number("target_ts")), [*features, LABEL], ["horizon_h", "month_no"])
    fits = {}
    for horizon in sorted({h for h, _ in sums}):
        months = sorted(m for h, m in sums if h == horizon)
        past, added = 0.0, 0
        for month in range(start, months[-1] + 1):
            while months[added] < month:
                past, added = past + sums[(horizon, months[added])], added + 1
            if added:
                fits[(horizon, month, round(past[0, 0]))] = solve(past)
    folds = fits_table(table.sparkSession, fits, "horizon_h int, month_no long, n_train long")
    tests = table.where(F.col("hour_ts") >= F.lit(first_month)).withColumn("month_no", _month_number("hour_ts"))
    miss = F.greatest(linear_value(features), F.lit(0.0)) - F.col(LABEL)
    still = F.col("wind_speed_ms") - F.col(LABEL)
    errors = tests.join(F.broadcast(folds), ["horizon_h", "month_no"]).groupBy("month_no", "horizon_h", "n_train").agg(
        F.count("*").alias("n_test"), F.sqrt(F.avg(miss * miss)).alias("linear_rmse"), F.sqrt(F.avg(still * still)).alias("persistence_rmse"))
    return errors.select(
        F.make_date(F.floor(F.col("month_no") / 12).cast("int"), (F.col("month_no") % 12 + 1).cast("int"), F.lit(1)).alias("month"),
        "horizon_h", "n_train", "n_test", "linear_rmse", "persistence_rmse",
        F.when(F.col("persistence_rmse") >= NO_ERROR, 1 - F.col("linear_rmse") / F.col("persistence_rmse")).alias("skill"))


def compare_feature_sets(split: DataFrame, feature_sets: Mapping[str, Sequence[str]]) -> DataFrame:
    """Per horizon and set of features: the error of its linear fit on the train rows and on the test rows.

    ``split`` is a written model table with its train and test label and every
    feature of every set, none of them null.  All sets are fitted from the same sums.
    """
    columns = [*dict.fromkeys(c for features in feature_sets.values() for c in features), LABEL]
    sums = product_sums(split.where(F.col("split") == "train"), columns, ["horizon_h"])
    fits = {(horizon, name): solve_for(products, columns, features)
            for (horizon,), products in sums.items() for name, features in feature_sets.items()}
    scored = split.join(F.broadcast(fits_table(split.sparkSession, fits, "horizon_h int, feature_set string")), "horizon_h")
    value, train = linear_value(columns[:-1]), F.col("split") == "train"
    miss, floored = value - F.col(LABEL), F.greatest(value, F.lit(0.0)) - F.col(LABEL)
    return scored.groupBy("horizon_h", "feature_set").agg(
        F.count_if(train).alias("n_train"), F.count_if(~train).alias("n_test"),
        F.sqrt(F.avg(F.when(train, miss * miss))).alias("train_rmse"),
        F.sqrt(F.avg(F.when(~train, floored * floored))).alias("rmse"),
        F.avg(F.when(~train, F.abs(floored))).alias("mae")).where("n_test > 0")


def forecast_range(forecasts: DataFrame, errors: DataFrame, low: float = 0.1, high: float = 0.9) -> DataFrame:
    """Forecasts with the speed and power between which all but the rarest past errors would put them.

    ``errors`` is a written table of ``horizon_h`` and ``error``, the true speed less
    the forecast.  A horizon without errors gets no range.
    """
    found = exact_quantiles(errors, "horizon_h", "error", (low, high))
    ranges = forecasts.sparkSession.createDataFrame([(h, *q) for h, q in found.items()], "horizon_h int, low double, high double")
    speeds = {side: F.greatest(F.col(PREDICTION) + F.col(side), F.when(F.col(side).isNotNull(), 0.0)) for side in ("low", "high")}
    return forecasts.join(F.broadcast(ranges), "horizon_h", "left").select(
        "station_id", "horizon_h", "target_ts", PREDICTION,
        *[speed.alias(f"{side}_wind_speed_ms") for side, speed in speeds.items()],
        *[power_density(speed).alias(f"{side}_power_density_wm2") for side, speed in speeds.items()])
