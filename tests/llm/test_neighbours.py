import numpy as np

from gustline.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>"


def brute(vectors, query_id, k):
    query = np.array(vectors[query_id], np.float32).astype(float)
    found = [(np.sqrt(((np.array(v, np.float32).astype(float) - query) ** 2).sum()), i) for i, v in vectors.items() if i != query_id and len(v) == len(query)]
    return sorted(found)[:k]


def test_recall_against_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 24))
    vectors = {i: (centres[i % 20] + 0.5 * rng.normal(size=24)).tolist() for i in range(3000)}
    table = spark.createDataFrame(list(vectors.items()), SCHEMA)
    found = {}
    for r in nearest_neighbours(table, table.where("vec_id % 100 = 0"), k=10, part_rows=1000).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert len(found) == 30 and all(sorted(f) == list(range(1, 11)) for f in found.values())
    hits = 0
    for q, ranked in found.items():
        true = dict((i, d) for d, i in brute(vectors, q, 10))
        hits += sum(i in true for i, _ in ranked.values())
        scores = [ranked[n][1] for n in range(1, 11)]
        assert scores == sorted(scores) and all(abs(true[i] - d) < 1e-12 for i, d in ranked.values() if i in true)
    assert hits >= 0.9 * 300


def test_odd_vectors(spark):
    rows = [(i, [1.0, float(i % 3)]) for i in range(12)] + [
        (20, None), (21, [0.0, 0.0]), (22, [1.0, None]), (23, [float("nan"), 1.0]), (24, [float("inf"), 1.0]), (25, []), (26, [1.0, 2.0, 3.0]), (None, [1.0, 0.0])]
    table = spark.createDataFrame(rows, SCHEMA)
    found = nearest_neighbours(table, table, k=4, part_rows=5).collect()
    assert {r.query_id for r in found} == set(range(12))
    vectors = dict(rows[:12])
    for q in range(12):
        assert [(r.score, r.vec_id) for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] == brute(vectors, q, 4)
    assert nearest_neighbours(table.limit(0), table, k=4).count() == 0
