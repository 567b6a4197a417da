"""Forecast jobs checked against brute-force computations and their stated laws."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from gustline.operators import forecast as fc
from gustline.plans import features
from tests.conftest import table_root

ROOT_SCALE = "sf0.01"


@pytest.fixture(scope="module")
def split(spark):
    return features.split_table(spark, table_root(ROOT_SCALE)).cache()


def test_tree_fits_repeat_exactly(spark, split):
    train = split.where(F.col("split") == "train")
    test = split.where((F.col("split") == "test") & (F.col("horizon_h") == 24))
    a = fc.predict(fc.fit(train, "random_forest", 24), test).select("station_id", "hour_ts", fc.PREDICTION)
    b = fc.predict(fc.fit(train, "random_forest", 24), test).select("station_id", "hour_ts", fc.PREDICTION)
    assert sorted(a.collect()) == sorted(b.collect())
