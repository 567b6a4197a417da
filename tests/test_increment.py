"""The nightly gold update against full rebuilds."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from gustline.plans import gold
from gustline.plans.increment import GOLD_KEYS, add_batch, update_gold_increment
from gustline.plans.layers import silver_rows
from gustline.operators.observations import drop_unusable_wind
from tests.compare import rows_of
from tests.conftest import table_root


def _table(spark, root, name):
    return spark.read.parquet(f"{root}/{name}").drop("in_month", "power_density_wm2")


def _assert_rebuilt(spark, raw, target):
    """All four tables hold what a full build gives, up to the rounding of sums."""
    for name in GOLD_KEYS:
        want = getattr(gold, name)(spark, raw)
        got = _table(spark, target, name).select(want.columns)
        want, got = (rows_of([tuple(r) for r in df.collect()], 6) for df in (want, got))
        assert len(want) == len(got) > 0
        for a, b in zip(want, got):
            assert all(abs(x - y) < 1e-5 * max(1, abs(x)) if isinstance(x, float) else x == y for x, y in zip(a, b)), (name, a, b)


def test_updated_tables_equal_a_full_build(spark, tmp_path):
    raw, target = table_root("sf0.001"), str(tmp_path / "gold")
    counts = {r.table_name: r for r in update_gold_increment(spark, raw, dt.datetime(2020, 7, 1, tzinfo=dt.timezone.utc), target).collect()}
    _assert_rebuilt(spark, raw, target)
    for name in GOLD_KEYS:
        c = counts[name]
        assert c.n_inserted + c.n_updated + c.n_unchanged == _table(spark, target, name).count()
        assert c.n_inserted and c.n_unchanged


def test_untouched_rows_stay_and_a_repeated_batch_changes_nothing(spark, tmp_path):
    raw, target = table_root("sf0.001"), str(tmp_path / "gold")
    usable = drop_unusable_wind(silver_rows(spark, raw)).withColumn("n", F.pmod(F.xxhash64("station_id", "obs_ts"), F.lit(40)))
    add_batch(usable.where("n > 0"), target, "first")
    before = {name: set(map(tuple, _table(spark, target, name).collect())) for name in GOLD_KEYS}
    late = usable.where("n = 0 AND year = 2019 AND month(obs_ts) < 4")
    stamps = {p: os.path.getmtime(p) for p in glob.glob(f"{target}/*/in_month=*") if "2019-0" not in p}
    assert stamps and add_batch(late, target, "late").count() > 0
    after = {name: set(map(tuple, _table(spark, target, name).collect())) for name in GOLD_KEYS}
    hours = {(r.station_id, r.h) for r in late.select("station_id", F.date_trunc("hour", "obs_ts").cast("timestamp_ntz").alias("h")).collect()}
    assert {r[:2] for r in after["station_hourly"] - before["station_hourly"]} <= hours
    days = {(s, h.date()) for s, h in hours}
    assert {r[:2] for r in after["station_daily"] ^ before["station_daily"]} <= days
    for again in (late, late.limit(0)):
        add_batch(again, target, "late" if again is late else "nothing")
        assert after == {name: set(map(tuple, _table(spark, target, name).collect())) for name in GOLD_KEYS}
    assert stamps == {p: os.path.getmtime(p) for p in stamps}
