import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from gustline.llm import negatives as module
from gustline.llm.negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute(rows, anchors, positives=5, negatives=3):
    rows = [(i, np.floor(np.array(v, np.float32).astype(float) * 256).astype(int), y) for i, v, y in rows]
    found = set()
    for a, v, y in rows:
        if a not in anchors:
            continue
        ranked = sorted((-int(v @ w), i, z) for i, w, z in rows if i != a and len(w) == len(v))
        for score, p, _ in [r for r in ranked if r[2] == y][:positives]:
            near = [(i, -s) for s, i, z in ranked if z != y and 50 * -score <= 100 * -s <= 95 * -score][:negatives]
            found |= {(a, p, n, i, -score, s) for n, (i, s) in enumerate(near, 1)}
    return found


def test_against_brute_force_over_several_parts(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 20))
    rows = [(i, (centres[i % 6] + rng.normal(size=20)).tolist(), int(rng.integers(4))) for i in range(1500)]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0, part_rows=400)
    assert set(map(tuple, found.collect())) == brute(rows, set(range(0, 1500, 50)))


def test_ties_and_odd_rows(spark):
    rows = [(i, [1.0, float(i % 3), 0.5], i % 2) for i in range(24)] + [(30, [-1.0, -1.0, 0.0], 0), (31, [0.0, 0.0, 0.0], 1), (32, [1.0, 2.0], 0), (33, [2.0, 1.0], 0), (34, [1.5, 1.0], 1)]
    odd = [(40, None, 1), (41, [1.0, None, 1.0], 1), (42, [float("nan"), 1.0, 1.0], 0), (43, [float("inf"), 1.0, 1.0], 0), (44, [1.0, 1.0, 1.0], None), (None, [9.0, 9.0, 9.0], 1)]
    table = spark.createDataFrame(rows + odd + rows[:5], SCHEMA).withColumn("score", F.lit("mine"))
    found = mine_hard_negatives(table, F.lit(True)).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == brute(rows, {i for i, *_ in rows})
    assert mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert mine_hard_negatives(table, F.lit(None).cast("boolean")).count() == 0


def test_the_column_scan_finds_the_best_rows_of_each_range_in_several_blocks(monkeypatch):
    monkeypatch.setattr(module, "BLOCK_ROWS", 100)
    rng = np.random.default_rng(8)
    vectors = rng.integers(-20, 21, (750, 21)).astype(float) * (1 + 3 * (np.arange(750) % 5 == 0))[:, None]
    rows = pa.table({"id": rng.permutation(750), "label": rng.integers(0, 3, 750), "vector": pa.array(vectors.tolist())})
    blocks = module.ColumnBlocks(rows, np.float32)
    ids, scores_of = rows["id"].to_numpy(), vectors @ vectors.T
    low, high = np.array([-np.inf, 100, 900, 500, 10**6], np.float32), np.array([np.inf, 101, 2000, 400, 10**7], np.float32)
    for anchor in range(0, 750, 50):
        ranked = np.lexsort((ids, -scores_of[anchor]))
        wanted = blocks.labels != 1
        for (places, scores), a, b in zip(blocks.best(vectors[anchor].astype(np.float32), wanted, low, high, 4), low, high):
            true = [i for i in ranked if rows["label"][int(i)].as_py() != 1 and a <= scores_of[anchor][i] <= b][:4]
            assert blocks.ids[places].tolist() == ids[true].tolist() and scores.tolist() == scores_of[anchor][true].tolist()
