"""Approximate nearest neighbours with a forest of hash prefixes.

Vectors are dealt into parts of a bounded size.  In each part, every tree gives a
vector a long hash string (the sides of random hyperplanes on which it lies) and
keeps the strings in a sorted array.  A query descends to the longest prefix it
shares with any string; then all trees ascend together, shorter prefix by
shorter prefix, until enough candidates share theirs.  How many are enough is
measured in each part, by comparing some of its own vectors with brute force.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LENGTH = 64


class PrefixForest:
    """Sorted hash strings of one part's vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, trees: int, k: int, recall: float, tests: int = 32):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors, self.trees = ids[order], vectors[order], trees
        self.centre = vectors.mean(axis=0)
        self.planes = np.random.default_rng(vectors.shape[1]).standard_normal((vectors.shape[1], trees * LENGTH))
        codes = self.codes(self.vectors)
        self.rows = np.argsort(codes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(codes, self.rows, axis=1)
        self.enough = self._measure(k, recall, tests)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """A 64-bit hash string for each tree and vector."""
        sides = (vectors - self.centre) @ self.planes > 0
        return np.packbits(sides.reshape(len(vectors), self.trees, LENGTH), axis=2).view(">u8")[:, :, 0].T.astype(np.uint64)

    def candidates(self, queries: np.ndarray, enough: int) -> Iterator[np.ndarray]:
        """For each query, the rows that share the longest prefix that at least ``enough`` strings share."""
        codes = self.codes(queries)
        low, high = np.zeros(codes.shape, np.int64), np.full(codes.shape, len(self.ids))
        for length in range(1, LENGTH + 1):
            rest = np.uint64((1 << (LENGTH - length)) - 1)
            start = np.stack([np.searchsorted(s, c & ~rest) for s, c in zip(self.sorted, codes)])
            stop = np.stack([np.searchsorted(s, c | rest, "right") for s, c in zip(self.sorted, codes)])
            deeper = (stop - start).sum(axis=0) >= enough
            if not deeper.any():
                break
            low[:, deeper], high[:, deeper] = start[:, deeper], stop[:, deeper]
        for q in range(len(queries)):
            found = np.zeros(len(self.ids), bool)
            for rows, a, b in zip(self.rows, low[:, q], high[:, q]):
                found[rows[a:b]] = True
            yield np.flatnonzero(found)

    def _measure(self, k: int, recall: float, tests: int) -> int:
        """How many strings must share the prefix so that ``recall`` of the test vectors' true neighbours are among the candidates."""
        chosen = np.random.default_rng(0).permutation(len(self.ids))[:tests]
        true = [self.nearest(np.arange(len(self.ids)), self.vectors[i], self.ids[i], k)[0] for i in chosen]
        everything = len(self.ids) * self.trees
        if len(self.ids) < tests * k:
            return everything
        for share in (1 / 64, 1 / 32, 1 / 16, 1 / 8, 3 / 16, 1 / 4):
            found = self.candidates(self.vectors[chosen], int(share * everything))
            if sum(np.isin(t, c).sum() for t, c in zip(true, found)) >= recall * sum(map(len, true)):
                return int(share * everything)
        return everything

    def nearest(self, rows: np.ndarray, query: np.ndarray, query_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` rows nearest to the query and their distances; rows are in the order of ids, which settles ties."""
        rows = rows[self.ids[rows] != query_id]
        distance = np.sqrt(np.square(self.vectors[rows] - query).sum(axis=1))
        best = np.argsort(distance, kind="stable")[:k]
        return rows[best], distance[best]


def usable(vector: Column) -> Column:
    """True for vectors that have a direction: not null, not all zero, every component finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
                       trees: int = 16, recall: float = 0.95, part_rows: int = 8192) -> DataFrame:
    """The ``k`` nearest vectors found for each query, by Euclidean distance.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the exact
    distance in double precision; ties go to the smaller id.  A query's own id is
    no candidate.  Rows without an id and vectors that are not ``usable`` take no
    part; vectors only meet those of their own length.  ``queries`` are searched
    in all parts of ``vectors``, batch by batch.
    """
    def clean(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        return rows.where(F.col("id").isNotNull() & usable(F.col("vector"))).withColumn("length", F.size("vector"))

    parts = max(1, -(-vectors.count() // part_rows))
    rows = clean(vectors).withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")).withColumn("is_query", F.lit(False))
    asked = clean(queries).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).withColumn("is_query", F.lit(True))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A part's vectors come first, then the queries."""
        at, held, forest = None, [], None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            key = np.stack([table[c].to_numpy().astype(np.int64) for c in ("part", "length", "is_query")])
            edges = np.flatnonzero(np.r_[True, (np.diff(key) != 0).any(axis=0), True])
            for start, stop in zip(edges[:-1], edges[1:]):
                part, length, is_query = key[:, start].tolist()
                ids = table["id"].to_numpy()[start:stop]
                own = table["vector"].slice(start, stop - start).combine_chunks().flatten().to_numpy().reshape(-1, length)
                if at != (part, length):
                    at, held, forest = (part, length), [], None
                if not is_query:
                    held.append((ids, own))
                elif held:
                    forest = forest or PrefixForest(*map(np.concatenate, zip(*held)), trees, k, recall)
                    found = [forest.nearest(c, q, i, k) for c, q, i in zip(forest.candidates(own, forest.enough), own, ids)]
                    yield pa.RecordBatch.from_pydict({
                        "query_id": np.repeat(ids, [len(r) for r, _ in found]),
                        "vec_id": np.concatenate([forest.ids[r] for r, _ in found]), "score": np.concatenate([d for _, d in found])})

    dealt = rows.union(asked).repartition("part").sortWithinPartitions("part", "length", "is_query")
    found = dealt.mapInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
