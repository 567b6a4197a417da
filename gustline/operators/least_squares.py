"""Least squares from sums of products.

A linear fit needs no more of its rows than the sums of the products of their
columns.  Those sums add up over tasks, months or any other split, so one pass
over a table serves a fit for every month's past and for every choice of features.
The rows are multiplied as Arrow batches inside the tasks; only the sums of each
group, a few hundred numbers, are shuffled and come to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Below these shares a feature counts as constant, or a mix of features as a repetition of others.
CONSTANT = 1e-12
REPEATED = 1e-10


def product_sums(rows: DataFrame, columns: Sequence[str], by: Sequence[str]) -> dict[tuple[int, ...], np.ndarray]:
    """Per group of the integer columns ``by``: the matrix of summed products of 1 and ``columns``.

    ``columns`` must hold numbers without nulls.  The groups must be few, such as
    months and horizons, as their matrices are returned to the driver.
    """
    by, columns = list(by), list(columns)
    upper = np.triu_indices(len(columns) + 1)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[tuple[int, ...], np.ndarray] = {}
        for batch in batches:
            values = np.column_stack([np.ones(len(batch)), batch[columns].to_numpy(dtype=float)])
            keys, group = np.unique(batch[by].to_numpy(dtype=np.int64), axis=0, return_inverse=True)
            for i, key in enumerate(map(tuple, keys)):
                part = values[group.reshape(-1) == i]
                totals[key] = totals.get(key, 0.0) + (part.T @ part)[upper]
        for key, total in totals.items():
            yield pd.DataFrame({**dict(zip(by, key)), "position": np.arange(len(total)), "total": total})

    schema = ", ".join(f"{c} long" for c in by) + ", position int, total double"
    sums = rows.select(*by, *columns).mapInPandas(add_up, schema).groupBy(*by, "position").agg(F.sum("total").alias("total"))
    found: dict[tuple[int, ...], np.ndarray] = {}
    for *key, position, total in sums.collect():
        matrix = found.setdefault(tuple(key), np.zeros((len(columns) + 1,) * 2))
        i, j = upper[0][position], upper[1][position]
        matrix[i, j] = matrix[j, i] = total
    return found


def solve(products: np.ndarray) -> np.ndarray:
    """Intercept and slopes of the last column on the others, from their summed products.

    Where features repeat each other, the solution with the smallest slopes, in units
    of each feature's spread, is taken; constant features get a slope of zero.
    """
    mean = products[0, 1:] / products[0, 0]
    square = np.diag(products)[1:] / products[0, 0]
    spread = products[1:, 1:] / products[0, 0] - np.outer(mean, mean)
    varies = np.diag(spread)[:-1] > CONSTANT * square[:-1]
    weight = np.where(varies, 1 / np.sqrt(np.where(varies, np.diag(spread)[:-1], 1)), 0)
    inverse = np.linalg.pinv(spread[:-1, :-1] * np.outer(weight, weight), rcond=REPEATED, hermitian=True)
    slopes = weight * (inverse @ (weight * spread[:-1, -1]))
    return np.concatenate([[mean[-1] - slopes @ mean[:-1]], slopes])


def solve_for(products: np.ndarray, columns: Sequence[str], features: Sequence[str]) -> np.ndarray:
    """Like ``solve``, with only ``features`` of ``columns``; the slopes of the others are zero."""
    used = [0, *[i for i, c in enumerate(columns[:-1], 1) if c in features], len(columns)]
    terms = np.zeros(len(columns))
    terms[used[:-1]] = solve(products[np.ix_(used, used)])
    return terms


def fits_table(spark: SparkSession, fits: Mapping[tuple, np.ndarray], keys: str) -> DataFrame:
    """Fitted terms by key as a small table; ``keys`` is the schema of the key columns."""
    return spark.createDataFrame([(*key, terms.tolist()) for key, terms in fits.items()], f"{keys}, terms array<double>")


def linear_value(features: Sequence[str], terms: str = "terms") -> Column:
    """The fitted value of a row that holds the ``terms`` of its fit."""
    value = F.col(terms)[0]
    for i, c in enumerate(features, 1):
        value = value + F.col(terms)[i] * F.col(c)
    return value
