import numpy as np
import pytest

from gustline.llm.whitening import fit_whitening, identity_error, leading_eigenpairs, packed_vectors, whitened

SCHEMA = "vec_id long, vector array<long>"


@pytest.mark.parametrize("size, count, scale", [(60, 12, 0.9), (200, 8, 1.0), (5, 5, 0.5), (1, 1, 1.0)])
def test_eigenpairs(size, count, scale):
    rows = np.random.default_rng(size).normal(size=(1000, size)) * scale ** np.arange(size)
    matrix = rows.T @ rows
    values, vectors = leading_eigenpairs(lambda columns: matrix @ columns, size, count)
    true = np.linalg.eigvalsh(matrix)[::-1][:count]
    assert np.abs(values - true).max() < 1e-13 * true[0]
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * true[0]
    assert np.abs(vectors.T @ vectors - np.eye(count)).max() < 1e-13


def test_whitened_rows_far_from_zero(spark):
    rng = np.random.default_rng(2)
    vectors = np.floor(rng.normal(size=(700, 30)) * np.linspace(3, 40, 30)).astype(int) + 1_000_000
    blocks = packed_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], SCHEMA), "vec_id", "vector")
    model = fit_whitening(blocks, 10)
    assert model.n == 700 and identity_error(blocks, model) < 1e-12
    centred = vectors - vectors.sum(axis=0) / 700
    values, components = np.linalg.eigh(centred.T @ centred / 700)
    plain = centred @ components[:, ::-1][:, :10] / np.sqrt(values[::-1][:10])
    found = sorted(whitened(blocks, model).collect())
    ours = np.array([r["values"] for r in found])
    assert np.abs(np.abs(ours) - np.abs(plain)).max() < 1e-8
    sums = vectors.sum(axis=0)
    assert [int(r.deviation) for r in found] == [sum((700 * int(x) - int(s)) ** 2 for x, s in zip(v, sums)) for v in vectors]
    assert abs(model.total_variance - np.trace(centred.T @ centred) / 700) < 1e-9 * model.total_variance


def test_odd_vectors(spark):
    rows = [(i, [i, 2 * i, 7]) for i in range(9)] + [(None, [3, 6, 7]), (3, [3, 6, 7]), (20, None), (21, [1, None, 2]), (22, [1, 2]), (23, [])]
    table = spark.createDataFrame(rows, SCHEMA)
    blocks = packed_vectors(table, "vec_id", "vector")
    model = fit_whitening(blocks)
    found = whitened(blocks, model).collect()
    # All vectors lie on one line, so there is one component; rows without an id and repeated rows count.
    assert model.n == 11 and len(model.variances) == 1 and len(found) == 11 and identity_error(blocks, model) < 1e-12
    for some in (table.limit(0), table.where("vec_id = 20")):
        empty = packed_vectors(some, "vec_id", "vector")
        assert fit_whitening(empty).n == 0 and whitened(empty, fit_whitening(empty)).count() == 0
    same = packed_vectors(table.where("vec_id = 3"), "vec_id", "vector")
    assert [len(r["values"]) for r in whitened(same, fit_whitening(same)).collect()] == [0, 0]


def test_huge_deviations_stay_exact(spark):
    rows = [(i, [i * 2**40, -i]) for i in range(5)]
    blocks = packed_vectors(spark.createDataFrame(rows, SCHEMA), "vec_id", "vector")
    model = fit_whitening(blocks)
    assert {r.id: int(r.deviation) for r in whitened(blocks, model).collect()} == {i: (5 * i * 2**40 - 10 * 2**40) ** 2 + (10 - 5 * i) ** 2 for i, _ in rows}
