"""Each job against its reference SQL, run by DuckDB over the same raw tables."""

from __future__ import annotations

import pytest

from gustline.plans import archive, features, gold, increment, layers, reconcile, reports, siting, stations
from gustline.plans.reference_sql import REFERENCE_SQL
from tests.compare import assert_same_rows
from tests.conftest import duck_for, table_root

JOBS = {
    **{name: getattr(stations, name) for name in (
        "scan_station_history", "load_stations", "build_station_master", "scope_funnel",
        "master_reconcile", "country_counts", "state_counts", "selected_state_counts",
        "describe_columns", "year_span", "year_histogram", "preview", "filter_window_overlap",
        "filter_states_window", "station_scope_study")},
    **{name: getattr(archive, name) for name in (
        "file_inventory", "archive_years", "header_audit", "archive_discovery",
        "scan_observations", "scan_pruned", "refresh_changed_years")},
    **{name: getattr(layers, name) for name in (
        "core_projection", "observation_time", "decode_wind", "decode_temperature",
        "decode_dew_point", "decode_visibility", "decode_ceiling", "decode_pressure",
        "ingest_bronze", "build_silver", "quality_report", "column_sparsity")},
    **{name: getattr(gold, name) for name in (
        "station_hourly", "hourly_grid", "wind_potential", "station_daily", "region_daily",
        "region_monthly", "build_gold_layers", "state_wind_ranking", "station_coverage",
        "diurnal_wind_profile", "station_gap_report")},
    **{name: getattr(features, name) for name in (
        "lag_features", "rolling_features", "calendar_features", "horizon_targets",
        "build_model_table", "time_split")},
    **{name: getattr(reports, name) for name in (
        "late_arrival_report", "repeated_rows_report", "unmatched_stations_report",
        "station_position_audit")},
    "reconcile_layers": reconcile.reconcile_layers,
    "update_gold_increment": increment.update_gold_increment,
    **{name: getattr(siting, name) for name in ("wind_rose", "wind_atlas", "quality_rule_study", "neighbour_check")},
}

SCALES = ("sf0.01", "odd")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, name, scale):
    root = table_root(scale)
    con = duck_for(root)
    assert_same_rows(JOBS[name](spark, root), con.sql(REFERENCE_SQL[name]))

