"""A layer that was changed after it was written must stop the run."""

from __future__ import annotations

import pytest

from gustline.operators.reconcile import LayerMismatch, check_layers


@pytest.mark.parametrize(("rows", "layer"), [((9, 6, 5), None), ((8, 6, 5), "bronze"), ((9, 7, 5), "silver"), ((9, 6, 4), "station_hourly")])
def test_the_layer_that_disagrees_is_named(spark, rows, layer):
    outcomes = spark.createDataFrame([("2019", 7, 1, 1, 1, 4), (None, 2, 1, 0, 0, 1), ("2020", 0, 0, 0, 0, 0)],
                                     "year string, n_rows long, n_bad_time long, n_out_of_scope long, n_no_wind long, n_used long")
    bronze, silver = spark.range(rows[0]), spark.range(rows[1])
    hourly = spark.createDataFrame([(rows[2] - 2,), (2,)], "n_obs long")
    if layer is None:
        check_layers(outcomes, bronze, silver, hourly)
    else:
        with pytest.raises(LayerMismatch, match=f"layer {layer} holds"):
            check_layers(outcomes, bronze, silver, hourly)
