"""Exact quantiles of continuous values, found by counting."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BINS = 1024


def exact_quantiles(rows: DataFrame, by: str, value: str, probabilities: Sequence[float], bins: int = BINS) -> dict:
    """Per group, the values at ``p * (n - 1)`` in ascending order, interpolated linearly.

    Each pass counts the rows in equal bins between two values and goes on inside
    the bin that holds the wanted position, until its values are all the same.  So no
    task sorts or holds a group, and each pass sends a row per bin to the driver.
    ``rows`` is read once a pass, four or five times as a rule: pass a written table.
    The groups must be few.  Null and NaN values, and a null group, don't count.
    """
    spark = rows.sparkSession
    kind = rows.schema[by].dataType
    rows = rows.select(F.col(by).alias("group"), F.col(value).cast("double").alias("value")).where(
        "group IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)")
    sizes = {}
    found: dict[tuple, float] = {}
    wanted: dict[tuple, tuple[float, float, int]] = {}  # (group, position): least and greatest value, rows below

    def narrow(key: tuple, least: float, greatest: float, below: int) -> None:
        wanted.pop(key, None)
        if least == greatest:
            found[key] = least
        else:
            wanted[key] = (least, greatest, below)

    for group, n, least, greatest in rows.groupBy("group").agg(F.count("*"), F.min("value"), F.max("value")).collect():
        sizes[group] = n
        for p in probabilities:
            for position in {math.floor(p * (n - 1)), math.ceil(p * (n - 1))}:
                narrow((group, position), least, greatest, 0)

    schema = T.StructType([T.StructField("group", kind), T.StructField("position", T.LongType()),
                           T.StructField("least", T.DoubleType()), T.StructField("greatest", T.DoubleType())])
    share = (F.col("value") - F.col("least")) / (F.col("greatest") - F.col("least"))
    while wanted:
        spans = spark.createDataFrame([(*key, least, greatest) for key, (least, greatest, _) in wanted.items()], schema)
        counts = rows.join(F.broadcast(spans), "group").where(F.col("value").between(F.col("least"), F.col("greatest"))).groupBy(
            "group", "position", F.least(F.floor(share * bins), F.lit(bins - 1)).alias("bin")).agg(
            F.count("*").alias("n"), F.min("value").alias("least"), F.max("value").alias("greatest"))
        filled = defaultdict(list)
        for group, position, *counted in counts.collect():
            filled[(group, position)].append(counted)
        for key, its_bins in filled.items():
            below = wanted[key][2]
            for _, n, least, greatest in sorted(its_bins):
                if key[1] < below + n:
                    narrow(key, least, greatest, below)
                    break
                below += n
    return {group: [_between(found, group, p * (n - 1)) for p in probabilities] for group, n in sizes.items()}


def _between(found: dict, group, at: float) -> float:
    low, high = found[(group, math.floor(at))], found[(group, math.ceil(at))]
    return low + (high - low) * (at - math.floor(at))
