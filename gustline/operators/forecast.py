"""Forecast models of wind speed 24 to 72 hours ahead, on Spark MLlib.

One model per horizon and family (ordinary least squares, random forest,
gradient-boosted trees), fitted on the rows before a time cutoff and scored
on the rows after it.  Predictions are floored at zero.  Persistence (the
forecast equals the current speed) is the yardstick every model must beat.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.wind import power_density
from gustline.operators.features import FEATURES, HORIZONS

LABEL = "target_wind_speed_ms"
PREDICTION = "predicted_wind_speed_ms"
MODEL_FAMILIES = ("linear", "random_forest", "gbt")
SEED = 42

# Training rows are hash-partitioned on the row key and sorted, so a fit sees
# the same rows in the same order on every run and seeded trees repeat.  The
# partition count is the session's shuffle-partition setting, fixed per deployment.
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def _assembler(features=FEATURES) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")


def estimator(family: str):
    """The MLlib estimator of a model family, with fixed seeds."""
    if family == "linear":
        return LinearRegression(labelCol=LABEL, regParam=0.0, elasticNetParam=0.0,
                                standardization=False, fitIntercept=True, solver="normal")
    if family == "random_forest":
        return RandomForestRegressor(labelCol=LABEL, numTrees=20, maxDepth=6, seed=SEED,
                                     featureSubsetStrategy="onethird", subsamplingRate=1.0)
    if family == "gbt":
        return GBTRegressor(labelCol=LABEL, maxIter=30, maxDepth=4, stepSize=0.1, seed=SEED,
                            lossType="squared")
    raise ValueError(f"unknown model family: {family}")


def stable_order(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """Rows in a deterministic partitioning and order, whatever order they were read in."""
    n = partitions or int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))
    return rows.repartition(n, "station_id", "hour_ts").sortWithinPartitions("station_id", "hour_ts")


def horizon_rows(train: DataFrame, horizon: int) -> DataFrame:
    """One horizon's training rows in their deterministic order."""
    return stable_order(train.where(F.col("horizon_h") == horizon))


def fit(train: DataFrame, family: str, horizon: int, features=FEATURES, ordered: bool = False) -> PipelineModel:
    """Fit one family on one horizon's training rows (``ordered``: already one horizon, in stable order).

    Least squares sums over the rows, so it needs no order and no shuffle.
    """
    if ordered:
        rows = train
    elif family == "linear":
        rows = train.where(F.col("horizon_h") == horizon)
    else:
        rows = horizon_rows(train, horizon)
    return Pipeline(stages=[_assembler(features), estimator(family)]).fit(rows)


def fit_all(train: DataFrame, families=MODEL_FAMILIES, horizons=HORIZONS) -> dict[tuple[str, int], PipelineModel]:
    """One fitted model per (family, horizon).

    Each horizon's rows are ordered once and kept (memory, spilling to disk)
    while its families are fitted, then released.
    """
    from pyspark import StorageLevel

    models = {}
    for h in horizons:
        rows = horizon_rows(train, h).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for f in families:
                models[(f, h)] = fit(rows, f, h, ordered=True)
        finally:
            rows.unpersist()
    return models


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with the model's prediction floored at zero, in ``predicted_wind_speed_ms``."""
    scored = model.transform(rows)
    return scored.withColumn(PREDICTION, F.greatest(F.col("prediction"), F.lit(0.0))).drop("features", "prediction")


def linear_terms(model: PipelineModel, horizon: int, features=FEATURES) -> list[tuple[int, str, float]]:
    """(horizon, term, coefficient) of a fitted linear model, intercept first."""
    lr = model.stages[-1]
    terms = [(horizon, "intercept", float(lr.intercept))]
    terms += [(horizon, name, float(v)) for name, v in zip(features, lr.coefficients.toArray())]
    return terms


def coefficient_table(spark, models: dict[int, PipelineModel]) -> DataFrame:
    """The coefficients of per-horizon linear models as a DataFrame."""
    rows = [t for h, m in sorted(models.items()) for t in linear_terms(m, h)]
    return spark.createDataFrame(rows, "horizon_h int, term string, coefficient double")


def apply_coefficients(rows: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Score rows with a coefficient table: max(0, intercept + sum of coefficient * feature).

    The coefficient table has one row per horizon and term; it is pivoted to
    one row per horizon (a handful of rows) and broadcast.
    """
    wide = coefficients.groupBy("horizon_h").pivot("term", ["intercept", *FEATURES]).agg(F.first("coefficient"))
    wide = wide.select("horizon_h", *[F.col(c).alias(f"__b_{c}") for c in ["intercept", *FEATURES]])
    joined = rows.join(F.broadcast(wide), "horizon_h", "inner")
    linear = F.col("__b_intercept")
    for c in FEATURES:
        linear = linear + F.col(f"__b_{c}") * F.col(c).cast("double")
    return joined.withColumn(PREDICTION, F.greatest(linear, F.lit(0.0))).drop(
        *[f"__b_{c}" for c in ["intercept", *FEATURES]])


def persistence(rows: DataFrame) -> DataFrame:
    """The yardstick forecast: the speed now is the speed later."""
    return rows.withColumn(PREDICTION, F.col("wind_speed_ms"))


def forecast_metrics(predictions: DataFrame) -> DataFrame:
    """RMSE, MAE and row count per model and horizon."""
    e = F.col(PREDICTION) - F.col(LABEL)
    return predictions.groupBy("model", "horizon_h").agg(
        F.count("*").alias("n_rows"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
    )


def compare_models(metrics: DataFrame) -> DataFrame:
    """Rank models per horizon by RMSE ascending, ties by model name."""
    w = Window.partitionBy("horizon_h").orderBy(F.col("rmse").asc(), F.col("model").asc())
    return metrics.select("horizon_h", "model", "rmse", F.row_number().over(w).alias("rank"))


def with_power(forecasts: DataFrame) -> DataFrame:
    """Add the power density of the predicted speed."""
    return forecasts.withColumn("predicted_power_density_wm2", power_density(F.col(PREDICTION)))


def expand_horizons(latest: DataFrame, horizons=HORIZONS) -> DataFrame:
    """One row per latest station hour and horizon, with its target time."""
    hs = F.array(*[F.lit(h).cast("int") for h in horizons])
    return latest.withColumn("horizon_h", F.explode(hs)).withColumn(
        "target_ts", F.timestamp_add("HOUR", F.col("horizon_h"), F.col("hour_ts")))


def state_power_outlook(forecasts: DataFrame, stations: DataFrame) -> DataFrame:
    """Mean predicted speed and power per state and horizon, stations weighing equally."""
    from gustline.operators.joins import join_dimension

    with_state = join_dimension(forecasts, stations.select("station_id", "state"), "station_id", "inner")
    return with_state.groupBy("state", "horizon_h").agg(
        F.count("*").alias("n_stations"),
        F.avg(PREDICTION).alias("mean_predicted_wind_speed_ms"),
        F.avg("predicted_power_density_wm2").alias("mean_predicted_power_density_wm2"),
    )


def forecast_error_by_state(predictions: DataFrame, stations: DataFrame) -> DataFrame:
    """RMSE, MAE and row count per model, state and horizon of test-row predictions."""
    from gustline.operators.joins import join_dimension

    with_state = join_dimension(predictions, stations.select("station_id", "state"), "station_id", "inner")
    e = F.col(PREDICTION) - F.col(LABEL)
    return with_state.groupBy("model", "state", "horizon_h").agg(
        F.count("*").alias("n_rows"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
    )
