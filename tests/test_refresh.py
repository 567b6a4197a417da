"""The archive refresh over successive listings, against full builds of the last one."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gustline.plans import layers
from gustline.plans.refresh import refresh_partitions
from gustline.sources import layers as layer_io
from gustline.sources import tables
from tests.conftest import table_root

COLUMNS = ["station_id", "obs_ts", "report_type", "wind_speed_ms", "temperature_c", "year"]


class Archive:
    """Reports of the smallest table set with listings that the test makes up."""

    def __init__(self, spark, folder):
        self.spark, self.root, self.listings = spark, str(folder / "raw"), []
        self.paths = str(folder / "bronze"), str(folder / "silver")
        os.makedirs(self.root)
        source = table_root("sf0.001")
        os.symlink(f"{source}/station_history.parquet", f"{self.root}/station_history.parquet")
        reports = tables.observations(spark, source)
        # One file holds the only reports of 2031, which come from a station outside the master but for one row.
        last = reports.where(F.col("date").startswith("2019-05")).limit(20).withColumn("date", F.regexp_replace("date", "^2019", "2031"))
        self.master_file, self.other_file = "archive/2031/master.csv", "archive/2031/other.csv"
        known = last.where(F.col("station").isin([r[0] for r in layers.silver_rows(spark, source).select("station_id").distinct().collect()]))
        extra = known.withColumn("source_file", F.lit(self.master_file)).union(known.withColumn("station", F.lit("Z9999999999")).withColumn("source_file", F.lit(self.other_file)))
        reports.union(extra).write.parquet(f"{self.root}/observations.parquet")
        self.files = {r[0]: 1 for r in reports.select("source_file").distinct().collect()} | {self.master_file: 1, self.other_file: 1}

    def list_files(self):
        """Add a listing of the files as they are now, each with its version as its size."""
        at = dt.datetime(2021, 1, 1 + len(self.listings))
        self.listings.append([(path, at, size, dt.datetime(2020, 1, 1), []) for path, size in self.files.items()])
        rows = [row for listing in self.listings for row in listing]
        self.spark.createDataFrame(rows, "path string, listed_at timestamp, size_bytes long, modified_at timestamp, header array<string>").write.mode(
            "overwrite").parquet(f"{self.root}/file_listings.parquet")

    def refresh(self, **how):
        return refresh_partitions(self.spark, self.root, *self.paths, **how)

    def check(self):
        """Both layers hold what a full build from the current listing gives."""
        full = layers.bronze_rows(self.spark, self.root), layers.silver_rows(self.spark, self.root)
        for path, schema, want in zip(self.paths, (layer_io.BRONZE_SCHEMA, layer_io.SILVER_SCHEMA), full):
            got = layer_io.read_layer(self.spark, path, schema).select(COLUMNS)
            assert got.exceptAll(want.select(COLUMNS)).isEmpty() and want.select(COLUMNS).exceptAll(got).isEmpty()


@pytest.fixture
def archive(spark, tmp_path):
    made = Archive(spark, tmp_path)
    made.list_files()
    return made


def test_a_year_that_loses_its_rows_is_emptied_in_each_layer(archive):
    assert archive.refresh() == []
    archive.check()
    del archive.files[archive.master_file]  # 2031 keeps bronze rows, but none of a master station
    archive.list_files()
    assert archive.refresh() == [2031]
    archive.check()
    del archive.files[archive.other_file]
    archive.list_files()
    assert archive.refresh() == [2031]
    archive.check()


def test_a_file_that_came_and_went_between_refreshes(archive):
    gone = archive.files.pop(archive.master_file)
    archive.list_files()
    archive.refresh()
    archive.check()
    archive.files[archive.master_file] = gone
    archive.list_files()
    assert archive.refresh() == [2031]
    archive.check()
    del archive.files[archive.master_file]
    archive.list_files()
    assert archive.refresh() == [2031]  # the oldest listing has the file, the layers do, the newest does not
    archive.check()
    assert archive.refresh() == [] and archive.refresh(force_years=[2019]) == [2019]
    archive.check()


def test_a_stopped_run_and_another_change_before_the_restart(archive, monkeypatch):
    archive.refresh()
    write, left = layer_io.write_layer, [1]

    def failing(*args, **kwargs):
        if not left:
            raise RuntimeError("stopped")
        left.pop()
        write(*args, **kwargs)

    gone = archive.files.pop(archive.master_file)
    archive.list_files()
    monkeypatch.setattr(layer_io, "write_layer", failing)
    with pytest.raises(RuntimeError, match="stopped"):
        archive.refresh()  # bronze is written, silver is not
    monkeypatch.setattr(layer_io, "write_layer", write)
    archive.files[archive.master_file] = gone  # what the layers were built from, so only the unfinished run tells of 2031
    archive.list_files()
    assert archive.refresh() == [2031]
    archive.check()
