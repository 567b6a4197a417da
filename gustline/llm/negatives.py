"""Hard negatives: rows with another label that score almost as high as an anchor's own positives.

Scores are inner products, found dimension by dimension.  Each part of the table
is stored by columns; an anchor reads them in the order of its largest components.
What the columns still to come can add lies between bounds, from which it follows
which rows may yet end among the best of a range of scores.  The others are
dropped on the way, so later columns are read for few rows only.  Components are
whole numbers, so that all scores and bounds are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.llm.parts import deal_in_parts, part_count, visits
from gustline.llm.staging import staged

# Columns that are read before rows are dropped again, and rows whose columns lie together.
STEP = 8
BLOCK_ROWS = 8192
# Dropped rows are taken out of the columns once so many times fewer are left.
SHRINK = 4
FOUND = ["anchor_id", "of_id", "of_score", "id", "score"]


class ColumnBlocks:
    """The rows of one part, by label and id, column by column."""

    def __init__(self, rows: pa.Table, number: type):
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        vectors = rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1).astype(number)
        order = np.lexsort((ids, labels))
        self.ids, self.labels = ids[order], labels[order]
        blocks = [vectors[order[at : at + BLOCK_ROWS]] for at in range(0, len(order), BLOCK_ROWS)]
        self.columns = [np.ascontiguousarray(b.T) for b in blocks]
        self.ranges = [np.stack([b.min(axis=0), b.max(axis=0)]) for b in blocks]

    def best(self, anchor: np.ndarray, wanted: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each range from ``low`` to ``high``, the ``k`` best of the ``wanted`` rows in it: their places and scores."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        places, scores, floor = [], [], low.copy()
        for number, columns in enumerate(self.columns):
            first = number * BLOCK_ROWS
            added = np.sort(anchor * self.ranges[number], axis=0)[:, order]
            rows, score = self._scan(columns, anchor, order, added, wanted[first : first + BLOCK_ROWS], floor, high, k)
            places.append(rows + first)
            scores.append(score)
        place, score = np.concatenate(places), np.concatenate(scores)
        ranked = np.lexsort((self.ids[place], -score))
        place, score = place[ranked], score[ranked]
        for a, b in zip(low, high):
            inside = np.flatnonzero((score >= a) & (score <= b))[:k]
            yield place[inside], score[inside]

    @staticmethod
    def _scan(columns: np.ndarray, anchor: np.ndarray, order: np.ndarray, added: np.ndarray, wanted: np.ndarray,
              floor: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The rows of a block that can be among the best; raises ``floor``, the least score that can, for the blocks to come."""
        # The least and the most that the columns from each one on can add.
        least, most = np.cumsum(np.c_[added, np.zeros(2, added.dtype)][:, ::-1], axis=1)[:, ::-1]
        rows, score = np.arange(len(wanted)), np.where(wanted, 0, np.nan).astype(columns.dtype)  # a dropped row has no score
        for at in range(0, len(order), STEP):
            some, after = order[at : at + STEP], min(at + STEP, len(order))
            score += anchor[some] @ columns[some]
            for i in np.flatnonzero(most[after] - least[after] <= high - floor):
                sure = score[(score >= floor[i] - least[after]) & (score <= high[i] - most[after])]
                if len(sure) >= k:
                    floor[i] = max(floor[i], np.partition(sure, len(sure) - k)[len(sure) - k] + least[after])
            open_rows = (score >= floor.min() - most[after]) & (score <= high.max() - least[after])
            if after == len(order) or SHRINK * np.count_nonzero(open_rows) < len(rows):
                rows, score, columns = rows[open_rows], score[open_rows], columns[:, open_rows] if after < len(order) else columns
            else:
                score[~open_rows] = np.nan
        return rows, score


def whole_components(vector: Column, steps: int) -> Column:
    """Components as whole ``steps``, rounded down; null for a vector that is null or has a null or non-finite component."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("double")))


def mine_hard_negatives(vectors: DataFrame, anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                        positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, steps: int = 256, part_rows: int = 65_536) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that score ``low`` to ``high`` per cent of the positive.

    ``anchor`` is a condition on the columns of ``vectors``.  Its positives are
    the ``positives`` best other rows of its label.  Scores are inner products of
    components rounded down to 1/``steps``, counted in ``steps``; higher ones come
    first, ties by smaller id.  Returns ``anchor_id``, ``positive_id``, ``rank``
    (from 1), ``negative_id``, ``positive_score`` and ``negative_score``; a pair
    without negatives has no row.

    Rows without an id, a label or a vector, or with a null or non-finite
    component take no part.  Vectors only meet those of their own length.  Of
    rows that repeat an id, the one with the greatest label, then the greatest
    vector counts.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                          whole_components(F.col(vector_col), steps).alias("vector"), F.coalesce(anchor, F.lit(False)).alias("is_anchor"))
    rows = rows.where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").groupBy("id").agg(
        F.max(F.struct("label", "vector", "is_anchor")).alias("row"))
    rows = staged(rows.select("id", F.xxhash64("row.label").alias("label"), "row.vector", F.size("row.vector").alias("length"), "row.is_anchor"), "whole_vectors")
    n, length, most = rows.agg(F.count(F.lit(1)), F.max("length"), F.max(F.array_max(F.transform("vector", F.abs)))).first()
    number = exact_type((length or 0) * (most or 0.0) ** 2)
    parts = part_count(spark, n, part_rows)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = blocks = None
        for part, anchors in visits(batches, "length"):
            if part is not held:
                held, blocks = part, ColumnBlocks(part, number)
            found = []
            ids, labels, vectors = (anchors[c].to_numpy() for c in ("id", "label", "vector"))
            for own, label, vector, known in zip(ids, labels, vectors, anchors["positives"].to_pylist()):
                if known is None:
                    wanted, k, of = (blocks.labels == label) & (blocks.ids != own), positives, [(own, 0)]
                    ranges = np.array([[-np.inf], [np.inf]], number)
                else:
                    wanted, k, of = blocks.labels != label, negatives, [(p["id"], p["score"]) for p in known]
                    ranges = np.array([[-(-low * s // 100) for _, s in of], [high * s // 100 for _, s in of]], number)
                for (positive, positive_score), (places, scores) in zip(of, blocks.best(vector.astype(number), wanted, *ranges, k)):
                    found.append((np.full(len(places), own), np.full(len(places), positive), np.full(len(places), positive_score), blocks.ids[places], scores))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found)], names=FOUND)

    def best(asking: DataFrame, k: int) -> DataFrame:
        dealt = deal_in_parts(rows.drop("is_anchor"), asking, "id", "length", parts)
        found = dealt.mapInArrow(search, ", ".join(f"{c} long" for c in FOUND))
        rank = F.row_number().over(Window.partitionBy("anchor_id", "of_id").orderBy(F.desc("score"), "id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= k)

    anchors = rows.where("is_anchor").drop("is_anchor")
    of_anchor = best(anchors.withColumn("positives", F.lit(None).cast("array<struct<id:long,score:long>>")), positives).groupBy(
        F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    return best(anchors.join(of_anchor, "id"), negatives).select(
        "anchor_id", F.col("of_id").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        F.col("of_score").alias("positive_score"), F.col("score").alias("negative_score"))


def exact_type(most: float) -> type:
    """The narrowest type that is exact for whole numbers up to ``most``."""
    if most >= 2**53:
        raise ValueError("inner products of these vectors may exceed 2**53; use fewer steps")
    return np.float32 if most < 2**24 else np.float64
