"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io
import re

from gustline.operators import observations as obs
from gustline.operators.reports import repeated_rows_report
from gustline.plans import features, gold, layers
from gustline.sources.layers import write_layer
from tests.conftest import table_root


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def test_silver_broadcasts_the_master_and_runs_no_python(spark):
    plan = plan_text(layers.silver_rows(spark, table_root("sf0.01")))
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_station_hours_combine_map_side_and_read_only_needed_columns(spark):
    plan = plan_text(gold.station_hourly(spark, table_root("sf0.01")))
    assert "partial_" in plan  # partial aggregation before the shuffle
    scan_schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "wnd" in line]
    assert scan_schemas and all("rem" not in s and "aa1" not in s for s in scan_schemas)


def test_model_table_windows_share_one_exchange(spark):
    plan = plan_text(features.model_rows(spark, table_root("sf0.01")), mode="simple")
    window_exchanges = [line for line in plan.splitlines()
                        if "Exchange hashpartitioning" in line and "__bucket" in line]
    assert len(window_exchanges) == 1
    assert sum(1 for line in plan.splitlines() if line.lstrip(" +-:").startswith("Window [")) == 1


def test_bronze_is_written_without_moving_the_reports(spark, tmp_path, monkeypatch):
    written = []
    writer = type(spark.range(1)).write
    monkeypatch.setattr(type(spark.range(1)), "write", property(lambda df: written.append(df) or writer.fget(df)))
    reports = spark.read.parquet(f"{table_root('sf0.001')}/observations.parquet")
    write_layer(obs.bronze(reports), str(tmp_path / "bronze"))
    assert "Exchange" not in plan_text(written[0])


def test_station_hours_run_in_methods_that_the_jvm_compiles(spark):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else the code is only made while the query runs
    try:
        stages = plan_text(gold.station_hourly(spark, table_root("sf0.001")), mode="codegen").split("== Subtree ")[1:]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(re.search(r"maxMethodCodeSize:(\d+)", s)[1]) for s in stages if "partial_avg(wind_speed_ms" in s]
    assert sizes and max(sizes) < 8000  # HotSpot only interprets longer ones


def test_a_layer_is_written_without_sorting_a_task_s_rows(spark, tmp_path):
    rows = spark.range(100).selectExpr("id", "CAST(2000 + id % 40 AS INT) AS year")
    write_layer(rows, str(tmp_path / "layer"))
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    plan = next(p for p in (runs.apply(i).physicalPlanDescription() for i in reversed(range(runs.size()))) if str(tmp_path) in p)
    assert "WriteFiles" in plan and "Sort" not in plan
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "layer")).collect())) == sorted(map(tuple, rows.collect()))


def test_repeated_rows_are_found_without_holding_their_texts(spark):
    # Texts made up so that they would be equal if the columns were simply joined.
    rows = [("f", 1, "ab", ""), ("f", 1, "a", "b"), ("f", 1, None, "-"), ("f", 1, "-", None), ("f", 1, "-", None), ("g", 1, None, None)]
    report = repeated_rows_report(spark.createDataFrame(rows, "source_file string, line_no long, name string, rem string"))
    assert sorted(map(tuple, report.collect())) == [("f", 5, 4, 1), ("g", 1, 1, 0)]
    exchanges = [line for line in plan_text(report, mode="simple").splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and not any("rem#" in line for line in exchanges)
