"""Whitening of vectors: their leading principal components, each scaled to variance one.

The covariance matrix is never built.  All it has to do is to be multiplied by a
few columns at a time, which is one pass over the centred rows on the cluster.
A Jacobi-Davidson iteration on the driver needs no more: it keeps a small basis,
solves the eigenproblem inside it, and widens it by approximate solutions of the
correction equation for every component that isn't exact yet.  Vectors hold whole
numbers, so means are exact and rows are centred without a loss before anything
is multiplied.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.llm.staging import staged

EPS = float(np.finfo(float).eps)
# Steps of the inner solver for each correction, and basis columns for each component before the basis is cut back.
INNER_STEPS = 8
WIDTH = 4
MOST_ROUNDS = 200


@dataclass(frozen=True)
class Whitening:
    """What whitens a vector x: (x - sums / n) projected on the columns of ``components``, over the roots of ``variances``."""

    n: int
    sums: tuple[int, ...]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Whole numbers less their mean; only the mean's fraction is rounded."""
        whole, rest = np.array([divmod(s, self.n) for s in self.sums], dtype=object).reshape(-1, 2).T
        return (vectors - whole.astype(np.int64)).astype(float) - (rest / self.n).astype(float)

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ (self.components / np.sqrt(self.variances))

    def deviations(self, vectors: np.ndarray) -> list[int]:
        """The sums of (n x - sums) squared, exact at any size."""
        sums = np.array(self.sums, dtype=object)
        most = max((abs(self.n * int(v) - s) for v, s in zip(np.r_[vectors.max(axis=0), vectors.min(axis=0)], self.sums * 2)), default=0)
        fits = len(self.sums) * most**2 < 2**63 and max(map(abs, self.sums), default=0) + most < 2**63
        scaled = self.n * vectors - sums.astype(np.int64) if fits else self.n * vectors.astype(object) - sums
        return np.square(scaled).sum(axis=1).tolist()


def packed_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Blocks of rows: their ids, and their vectors as one run of 64-bit integers.

    Rows whose vector is null or has a null component are left out, and so are
    those whose length is not the most frequent one (of several, the greatest).
    """
    whole = F.forall(vector_col, lambda x: x.isNotNull())
    rows = vectors.where(F.coalesce(whole, F.lit(False))).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("vector"), F.size(vector_col).alias("length"))
    length = rows.groupBy("length").count().agg(F.max(F.struct("count", "length"))).first()[0]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([
                pa.array([batch["id"].to_pylist()], pa.list_(pa.int64())),
                pa.array([batch["vector"].flatten().to_numpy().tobytes()], pa.binary())], names=["ids", "vectors"])

    chosen = rows.where(F.col("length") == (length.length if length else 0)).drop("length")
    return staged(chosen.mapInArrow(pack, "ids array<long>, vectors binary"), "packed_vectors")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray]]:
    for batch in batches:
        for ids, data in zip(batch["ids"].to_pylist(), batch["vectors"]):
            yield ids, np.frombuffer(data.as_buffer(), np.int64).reshape(len(ids), -1)


def _summed(blocks: DataFrame, of: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all blocks of the array that ``of`` makes of each one's vectors, added up on the cluster cell by cell."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, vectors in _blocks(batches):
            part = of(vectors)
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size, dtype=np.int64), "value": total.ravel()})

    cells = blocks.mapInArrow(partial, f"cell long, value {kind}").groupBy("cell").agg(F.sum(F.col("value").cast("decimal(38,0)" if kind == "long" else kind)))
    return np.array([value for _, value in sorted(cells.collect())])


def fit_whitening(blocks: DataFrame, components: int = 32) -> Whitening:
    """The leading principal components of all packed vectors, to double precision.

    There are fewer than ``components`` if the vectors vary in fewer directions,
    none if they are all equal, and ``n`` is 0 for an empty table.
    """
    n = blocks.agg(F.coalesce(F.sum(F.size("ids")), F.lit(0))).first()[0]
    sums = tuple(int(s) for s in _summed(blocks, lambda x: x.sum(axis=0), "long")) if n else ()
    mean = Whitening(n, sums, np.zeros((len(sums), 0)), np.zeros(0), 0.0)
    if not sums:
        return mean
    total = float(_summed(blocks, lambda x: np.square(mean.centred(x)).sum(axis=0)).sum()) / n

    def covariance_times(columns: np.ndarray) -> np.ndarray:
        def product(vectors: np.ndarray) -> np.ndarray:
            centred = mean.centred(vectors)
            return centred.T @ (centred @ columns)

        return _summed(blocks, product).reshape(columns.shape) / n

    values, vectors = leading_eigenpairs(covariance_times, len(sums), min(components, len(sums))) if total else (np.zeros(0), mean.components)
    real = values > len(sums) * EPS * total
    return Whitening(n, sums, vectors[:, real], values[real], total)


def leading_eigenpairs(times: Callable[[np.ndarray], np.ndarray], size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix and their unit eigenvectors, by Jacobi-Davidson.

    ``times`` multiplies the matrix by columns.  A pair is locked once its
    residual is down to the rounding of that product; the search goes on at a
    right angle to all locked vectors.
    """
    locked, values = np.zeros((size, 0)), np.zeros(0)
    basis = _widened(locked, np.random.default_rng(size).standard_normal((size, min(size, count + INNER_STEPS))))
    images = times(basis)
    for _ in range(MOST_ROUNDS):
        inside = basis.T @ images
        found, mix = np.linalg.eigh((inside + inside.T) / 2)
        found, basis, images = found[::-1], basis @ mix[:, ::-1], images @ mix[:, ::-1]
        open_pairs = count - len(values)
        residuals = images[:, :open_pairs] - basis[:, :open_pairs] * found[:open_pairs]
        residuals -= locked @ (locked.T @ residuals)
        exact = np.linalg.norm(residuals, axis=0) <= max(size, 64) * EPS * max(found[0], *values[:1], 0.0)
        done = open_pairs if exact.all() else int(np.argmin(exact))
        locked, values = np.c_[locked, basis[:, :done]], np.r_[values, found[:done]]
        if len(values) == count:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        basis, images, found, residuals = basis[:, done:], images[:, done:], found[done:], residuals[:, done:]
        open_pairs -= done
        if basis.shape[1] > WIDTH * count:
            basis, images = basis[:, : open_pairs + INNER_STEPS], images[:, : open_pairs + INNER_STEPS]
        wrong = ~exact[done:]
        fixed = np.c_[locked, basis[:, :open_pairs]]
        corrections = _minres(times, fixed, found[:open_pairs][wrong], -residuals[:, wrong])
        added = _widened(np.c_[locked, basis], corrections)
        if not added.shape[1]:  # the basis is closed under the matrix; only rounding is left, which a fresh product removes
            images = times(basis)
            continue
        basis, images = np.c_[basis, added], np.c_[images, times(added)]
    raise RuntimeError(f"{count - len(values)} of {count} components did not converge")


def _widened(basis: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Unit columns at right angles to ``basis`` and each other that span what ``columns`` add to it."""
    lengths = np.linalg.norm(columns, axis=0)
    columns = columns[:, lengths > 0] / lengths[lengths > 0]
    for _ in range(2):
        columns = columns - basis @ (basis.T @ columns)
        left, sizes, _ = np.linalg.svd(columns, full_matrices=False)
        columns = left[:, (sizes > 1e-10)][:, : basis.shape[0] - basis.shape[1]]
    return columns


def _minres(times: Callable[[np.ndarray], np.ndarray], fixed: np.ndarray, shifts: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve (matrix - shift) x = right for every column, at right angles to ``fixed``, with the least residual in a few steps.

    Each column has a Krylov space of its own; one product serves the next step of all.
    """
    def outside(columns: np.ndarray) -> np.ndarray:
        return columns - fixed @ (fixed.T @ columns)

    def unit(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.linalg.norm(columns, axis=0)
        return np.divide(columns, lengths, out=np.zeros_like(columns), where=lengths > 0), lengths

    first, start = unit(outside(right))
    spaces, bands = [first], np.zeros((len(shifts), INNER_STEPS + 1, INNER_STEPS))
    for step in range(INNER_STEPS):
        last = spaces[-1]
        following = outside(times(last) - last * shifts)
        for back, space in enumerate(spaces[-2:][::-1]):
            along = (space * following).sum(axis=0)
            bands[:, step - back, step] = along
            following = following - space * along
        following, bands[:, step + 1, step] = unit(following)
        spaces.append(following)
    goal = np.zeros(INNER_STEPS + 1)
    goal[0] = 1.0
    weights = np.array([np.linalg.lstsq(band, goal * size, rcond=None)[0] for band, size in zip(bands, start)])
    return np.einsum("sdc,cs->dc", np.array(spaces[:-1]), weights)


def identity_error(blocks: DataFrame, whitening: Whitening) -> float:
    """How far the covariance of all whitened vectors is from the identity, at the worst entry."""
    size = len(whitening.variances)
    if not size:
        return 0.0

    def product(vectors: np.ndarray) -> np.ndarray:
        white = whitening.apply(vectors)
        return white.T @ white

    return float(np.abs(_summed(blocks, product).reshape(size, size) / whitening.n - np.eye(size)).max())


def whitened(blocks: DataFrame, whitening: Whitening) -> DataFrame:
    """Each packed row's ``id``, its ``values`` on all components, and ``deviation``: its squared distance from the mean, times n squared."""
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, vectors in _blocks(batches):
            values = whitening.apply(vectors)
            offsets = np.arange(len(ids) + 1, dtype=np.int32) * values.shape[1]
            yield pa.RecordBatch.from_arrays([
                pa.array(ids, pa.int64()), pa.ListArray.from_arrays(offsets, values.ravel()),
                pa.array(map(str, whitening.deviations(vectors)), pa.string())], names=["id", "values", "deviation"])

    found = blocks.mapInArrow(project, "id long, values array<double>, deviation string")
    return found.withColumn("deviation", F.col("deviation").cast("decimal(38,0)"))
