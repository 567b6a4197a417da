"""Jobs whose results are open or approximate, checked by brute force and by their laws,
plus the file round trips of the writers and the CSV archive reader."""

from __future__ import annotations

import csv
import glob
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gustline.plans import archive, layers, reports, stations
from gustline.plans.refresh import refresh_partitions
from gustline.sources import archive as arc
from gustline.sources import layers as layer_io
from gustline.sources import tables
from gustline.sources.reports import RAW_TEXT_COLUMNS
from tests.conftest import table_root


def test_dev_subset_is_balanced_and_repeatable(spark):
    root = table_root("sf0.1")
    candidates = {r["station_id"]: r["state"] for r in stations.filter_states_window(spark, root).collect()}
    picked = stations.dev_subset(spark, root).collect()
    assert len(picked) == min(150, len(candidates)) == len({r["station_id"] for r in picked})
    assert all(candidates[r["station_id"]] == r["state"] for r in picked)
    counts = {s: 0 for s in set(candidates.values())}
    for r in picked:
        counts[r["state"]] += 1
    available = {s: sum(1 for v in candidates.values() if v == s) for s in counts}
    for s in counts:
        for t in counts:
            if counts[s] < available[s]:
                assert counts[s] >= counts[t] - 1
    assert sorted(picked) == sorted(stations.dev_subset(spark, root).collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_speed_quantiles_within_rank_error(spark, scale):
    root = table_root(scale)
    usable = layers.silver_rows(spark, root).where(F.col("wind_speed_ms").isNotNull())
    speeds = {}
    for r in usable.select("station_id", "wind_speed_ms").collect():
        speeds.setdefault(r[0], []).append(r[1])
    for r in reports.approx_speed_quantiles(spark, root).collect():
        values = sorted(speeds[r["station_id"]])
        n = len(values)
        assert r["n_obs"] == n
        for q, got in ((0.5, r["approx_p50"]), (0.9, r["approx_p90"])):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, "returned value was never observed"
            assert min(abs(k - exact_rank) for k in ranks) <= 0.01 * n + 1e-9


def test_approx_reporting_stations_within_five_percent(spark):
    root = table_root("sf0.1")
    usable = layers.silver_rows(spark, root).where(F.col("wind_speed_ms").isNotNull())
    exact = {(r[0], r[1]): r[2] for r in usable.groupBy(
        "state", F.trunc(F.to_date("obs_ts"), "month")).agg(F.countDistinct("station_id")).collect()}
    got = {(r[0], r[1]): r[2] for r in reports.approx_reporting_stations(spark, root).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert got[k] >= 1 and abs(got[k] - v) <= 0.05 * v


def _frame_rows(df, cols):
    def key(row):
        return tuple((v is None, v if v is not None else 0) for v in row)

    return sorted((tuple(r) for r in df.select(*cols).collect()), key=key)


def test_refresh_rebuilds_changed_years_to_a_full_build(spark):
    root = table_root("sf0.01")
    base = tempfile.mkdtemp(prefix="refresh-")
    bronze, silver = f"{base}/bronze", f"{base}/silver"
    years = refresh_partitions(spark, root, bronze, silver)
    assert years, "the listings differ, so some years are rebuilt"
    cols = ["station_id", "obs_ts", "wind_speed_ms", "temperature_c", "year"]
    full = layers.bronze_rows(spark, root)
    assert _frame_rows(layer_io.read_layer(spark, bronze, layer_io.BRONZE_SCHEMA), cols) == _frame_rows(full, cols)
    full_silver = layers.silver_rows(spark, root)
    assert _frame_rows(layer_io.read_layer(spark, silver, layer_io.SILVER_SCHEMA), cols) == _frame_rows(
        full_silver, cols)
    # A rerun against the same listing rewrites nothing.
    stamps = {p: os.path.getmtime(p) for p in glob.glob(f"{bronze}/**/*.parquet", recursive=True)}
    assert refresh_partitions(spark, root, bronze, silver) == []
    assert stamps == {p: os.path.getmtime(p) for p in glob.glob(f"{bronze}/**/*.parquet", recursive=True)}
    # A forced year is rebuilt and leaves the tables equal to the full build.
    assert refresh_partitions(spark, root, bronze, silver, force_years=[2019]) != []
    assert _frame_rows(layer_io.read_layer(spark, bronze, layer_io.BRONZE_SCHEMA), cols) == _frame_rows(full, cols)


def test_empty_partition_is_emptied(spark):
    base = tempfile.mkdtemp(prefix="layer-")
    path = f"{base}/t"
    df = spark.range(9).select(F.col("id").cast("string").alias("station_id"), (F.col("id") % 3).cast("int").alias("year"))
    df.write.partitionBy("year").parquet(path)
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("station_id", T.StringType()), T.StructField("year", T.IntegerType())])
    layer_io.empty_partitions(spark, path, schema, "year", [1])
    assert sorted(r[0] for r in spark.read.parquet(path).select("year").distinct().collect()) == [0, 2]


def test_station_master_export_is_one_sorted_csv(spark):
    root = table_root("sf0.01")
    out = tempfile.mkdtemp(prefix="export-") + "/master"
    master = stations.build_station_master(spark, root, out)
    parts = glob.glob(f"{out}/part-*.csv")
    assert len(parts) == 1
    with open(parts[0], newline="") as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == master.columns
    ids = [r[0] for r in rows[1:]]
    assert ids == sorted(ids) and len(ids) == master.count()
    year_col = rows[0].index("begin_year")
    assert all("." not in r[year_col] for r in rows[1:])


def test_layers_are_partitioned_by_year(spark):
    root = table_root("sf0.001")
    base = tempfile.mkdtemp(prefix="layers-")
    silver = layers.build_silver(spark, root, f"{base}/silver", f"{base}/bronze")
    assert silver.count() > 0
    for layer in ("bronze", "silver"):
        dirs = {os.path.basename(p) for p in glob.glob(f"{base}/{layer}/year=*")}
        assert dirs and all(d.startswith("year=") for d in dirs)


def test_scan_pruned_skips_other_years_by_their_paths(spark):
    root = table_root("sf0.01")
    got = archive.scan_pruned(spark, root)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(source_file,archive/2019/)" in plan
    files = {r[0] for r in got.select("source_file").distinct().collect()}
    assert files and all("/2019/" in f for f in files)


def write_csv_archive(spark, root):
    """Write the current archive files of a table set as CSV files under a fresh folder."""
    listing = arc.current_listing(tables.file_listings(spark, root))
    headers = {r["path"]: list(r["header"]) for r in arc.csv_files(listing).select("path", "header").distinct().collect()}
    rows = tables.observations(spark, root).orderBy("source_file", "line_no").collect()
    base = tempfile.mkdtemp(prefix="archive-")
    by_file = {}
    for r in rows:
        by_file.setdefault(r["source_file"], []).append(r)
    for path, header in headers.items():
        full = os.path.join(base, path)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w", newline="") as fh:
            w = csv.writer(fh, quoting=csv.QUOTE_ALL)
            w.writerow(header)
            for r in by_file.get(path, []):
                d = r.asDict()
                w.writerow([d.get(h.lower()) or "" for h in header])
    return base, headers, rows


def _archive_rows(rows, headers):
    """What a CSV archive can give back of report rows: columns that a file lacks and empty ones are null."""
    return sorted((r["source_file"], *((r[c] or "") if c.upper() in headers[r["source_file"]] else "" for c in RAW_TEXT_COLUMNS))
                  for r in rows if r["source_file"] in headers)


def _files_opened(df):
    """Run a query without adaptive planning and return how many CSV files its scans opened, and its rows."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        again = df.select("*")
        rows = again.collect()
        leaves = again._jdf.queryExecution().executedPlan().collectLeaves()
        scans = [leaves.apply(i) for i in range(leaves.size())]
        return [s.metrics().apply("numFiles").value() for s in scans if "csv" in s.toString()], rows
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_csv_archive_round_trip(spark):
    """Reports written as CSV files with differing headers read back column for column, each file opened once."""
    base, headers, rows = write_csv_archive(spark, table_root("sf0.001"))
    opened, back = _files_opened(archive.reports_from_folder(spark, base))
    assert opened == [len(headers)]
    assert sorted((r["source_file"], *(r[c] or "" for c in RAW_TEXT_COLUMNS)) for r in back) == _archive_rows(rows, headers)
    numbered = archive.reports_from_folder(spark, base, numbered=True)
    assert all(r[1] == 1 and r[2] == r[3] for r in numbered.groupBy("source_file").agg(F.min("line_no"), F.max("line_no"), F.count("*")).collect())


def test_only_files_of_the_chosen_years_and_stations_are_opened(spark):
    base, headers, rows = write_csv_archive(spark, table_root("sf0.001"))
    ids = sorted({p.split("/")[-1][:-4] for p in headers})[::3]
    stations = spark.createDataFrame([(i,) for i in ids], "station_id string")
    wanted = {p: h for p, h in headers.items() if "/2019/" in p and p.split("/")[-1][:-4] in ids}
    opened, back = _files_opened(archive.reports_from_folder(spark, base, years=[2019], stations=stations))
    assert opened == [len(wanted)] and 0 < len(wanted) < len(headers)
    assert sorted((r["source_file"], *(r[c] or "" for c in RAW_TEXT_COLUMNS)) for r in back) == _archive_rows(rows, wanted)


def test_live_archive_inventory_and_headers(spark):
    base = tempfile.mkdtemp(prefix="live-2024-")  # a root whose name carries a year
    layout = {
        "archive/2019/A0000199999.csv": ["STATION", "DATE", "SOURCE", "NAME", "CALL_SIGN", "WND"],
        "archive/2020/B0000299999.csv": ["STATION", "DATE", "REM"],
        "archive/2020/notes.txt": None,
    }
    for rel, header in layout.items():
        full = os.path.join(base, rel)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w", newline="") as fh:
            if header:
                csv.writer(fh, quoting=csv.QUOTE_ALL).writerow(header)
                fh.write('"x","2019-01-01T00:00:00","4"\n')
            else:
                fh.write("not an archive file\n")
    inv = arc.inventory_folder(spark, base)
    rows = {r["path"]: r for r in inv.collect()}
    assert set(rows) == {"archive/2019/A0000199999.csv", "archive/2020/B0000299999.csv"}
    assert rows["archive/2019/A0000199999.csv"]["year"] == "2019"
    assert rows["archive/2020/B0000299999.csv"]["station_id"] == "B0000299999"
    heads = {r["path"]: list(r["header"]) for r in arc.read_headers(inv).collect()}
    assert heads == {p: h for p, h in layout.items() if h}
    lines = spark.createDataFrame([("archive/2019/A0000199999.csv", 1)], "path string, n_lines long")
    audit = {r["path"]: r for r in arc.header_audit(inv, arc.read_headers(inv), lines).collect()}
    a = audit["archive/2019/A0000199999.csv"]
    assert a["extra_cols"] == ["CALL_SIGN"] and "SLP" in a["missing_core"] and a["sample_row_count"] == 1
    assert audit["archive/2020/B0000299999.csv"]["sample_row_count"] == 0


def test_gold_rebuild_on_unchanged_input_is_identical(spark):
    from gustline.plans.gold import write_gold

    root = table_root("sf0.001")
    silver = layers.silver_rows(spark, root)
    first = write_gold(spark, silver, tempfile.mkdtemp(prefix="gold-a-"))
    second = write_gold(spark, silver, tempfile.mkdtemp(prefix="gold-b-"))
    for name in first:
        a = spark.read.parquet(first[name])
        b = spark.read.parquet(second[name])
        assert a.count() == b.count() > 0
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_line_numbers_span_splits_of_a_large_file(spark):
    """A file read in many splits is numbered 1..n in file order."""
    base = tempfile.mkdtemp(prefix="split-archive-")
    path = os.path.join(base, "archive/2019/C0000399999.csv")
    os.makedirs(os.path.dirname(path))
    header = ["STATION", "DATE", "NAME", "WND"]
    with open(path, "w", newline="") as fh:
        w = csv.writer(fh, quoting=csv.QUOTE_ALL)
        w.writerow(header)
        for i in range(20000):
            w.writerow(["C0000399999", f"2019-01-01T00:00:{i % 60:02d}", f"SITE {i}, TX US", f"{i % 360:03d},1,N,0050,1"])
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
        back = archive.reports_from_folder(spark, base, numbered=True)
        rows = back.select("line_no", "name").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert sorted(r["line_no"] for r in rows) == list(range(1, 20001))
    assert all(r["name"] == f"SITE {r['line_no'] - 1}, TX US" for r in rows)


def test_bronze_from_a_csv_folder_matches_the_table_path(spark):
    root = table_root("sf0.001")
    base, _, _ = write_csv_archive(spark, root)
    from_folder = archive.bronze_from_folder(spark, base, tempfile.mkdtemp(prefix="bronze-csv-") + "/b")
    from_table = layers.bronze_rows(spark, root)
    cols = ["station_id", "obs_ts", "year", "wind_direction_deg", "wind_speed_ms", "temperature_c",
            "visibility_m", "sea_level_pressure_hpa", "pressure_qc"]
    assert _frame_rows(from_folder, cols) == _frame_rows(from_table, cols)
