"""Exact deduplication of texts against a persistent index of their digests.

The index is a Parquet table of SHA-256 digests, bucketed and sorted by
digest.  A batch of documents is reduced to one row per distinct text, joined
to the index by a sort-merge anti-join that leaves the index where it lies,
and what is new is appended under the batch's name.  A batch that is run again,
as its first run may have stopped before its rows were written, finds its own
digests and counts them as new once more.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.staging import rows_with_keys, staged

# Stands for a missing id, behind all others.
NO_ID = -(2**63)


class DigestIndex:
    """The digests of all texts kept so far, stored under ``path``.

    A later session opens the same ``path`` with the same number of buckets.
    Texts are equal when their characters are; a null text counts as empty.
    ``close`` takes the index out of the session's catalog and leaves its files.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark = spark
        self.name = f"digests_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {self.name} (digest BINARY, keep_id BIGINT, batch STRING) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def __enter__(self) -> DigestIndex:
        return self

    def __exit__(self, *error) -> None:
        self.close()

    def close(self) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def table(self) -> DataFrame:
        return self.spark.table(self.name)

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", batch: str | None = None) -> DataFrame:
        """Add a batch and say what happens to each of its rows.

        Returns one row per row of ``docs``: ``id``, ``digest``, ``group_size``
        (rows of the batch with this text), ``keep_id`` (the id of the row that
        stays) and ``kept``.  Of equal texts the largest id stays, null ids
        last; of rows that are equal in both, one stays.  A text that the index
        knew before has no new keeper: ``keep_id`` and ``group_size`` are null
        and ``kept`` is false.  ``batch`` names the batch for the case that it has
        to be run again; the results are then the same.
        """
        rows = staged(_digests(docs, id_col, text_col), "text_digests")
        # Both sides are dealt out for this join alone, so a text with very many copies is split.
        return rows.join(self._new_texts(rows, batch), "digest", "left").select(
            "id", "digest", "group_size", "keep_id",
            F.coalesce(F.col("position") == F.col("keep_position"), F.lit(False)).alias("kept"))

    def new_rows(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", batch: str | None = None) -> DataFrame:
        """Add a batch and return the whole rows of ``docs`` that stay; ``docs`` is read twice and must give the same rows."""
        new = self._new_texts(staged(_digests(docs, id_col, text_col), "text_digests"), batch)
        keys = {"digest": _digest(text_col), "keep_id": F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID))}
        return rows_with_keys(docs, keys, new.select("digest", F.coalesce("keep_id", F.lit(NO_ID)).alias("keep_id")))

    def _new_texts(self, rows: DataFrame, batch: str | None) -> DataFrame:
        """One row for each text that no other batch has brought; afterwards the index holds them all."""
        batch = batch or uuid.uuid4().hex
        texts = rows.groupBy("digest").agg(
            F.max("id").alias("keep_id"),
            F.max_by("position", F.coalesce("id", F.lit(NO_ID))).alias("keep_position"),
            F.count(F.lit(1)).alias("group_size"),
        )
        of_batch = F.col("batch") == batch
        new = staged(texts.hint("merge").join(self.table().where(~of_batch), "digest", "left_anti"), "new_texts")
        unwritten = new.join(self.table().where(of_batch), "digest", "left_anti")
        unwritten.select("digest", "keep_id", F.lit(batch)).write.insertInto(self.name)
        return new


def _digest(text_col: str) -> Column:
    return F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))


def _digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.monotonically_increasing_id().alias("position"), F.col(id_col).cast("long").alias("id"), _digest(text_col).alias("digest"))
