"""Compare some rows with all rows of a table, part by part.

Rows are dealt into parts of a bounded size, and each part is visited by every
row that asks.  A task holds one part at a time; those that ask stream past it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Below so many rows a part is too small to be worth a task of its own.
LEAST_ROWS = 8192


def part_count(spark, rows: int, part_rows: int) -> int:
    """As few parts as hold ``part_rows`` rows at most, or as many as keep all cores busy."""
    return max(1, -(-rows // part_rows), min(spark.sparkContext.defaultParallelism, rows // LEAST_ROWS))


def deal_in_parts(rows: DataFrame, asking: DataFrame, id_col: str, length_col: str, parts: int) -> DataFrame:
    """Partitions in which each part's ``rows`` come first, then all of ``asking``; rows only meet those of equal ``length_col``.

    Columns that one of the two tables lacks are null in its rows.
    """
    held = rows.select("*", F.pmod(F.xxhash64(id_col), F.lit(parts)).cast("int").alias("part"), F.lit(0).alias("asks"))
    visits = asking.select("*", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.lit(1).alias("asks"))
    together = held.unionByName(visits, allowMissingColumns=True)
    return together.repartition(parts, "part").sortWithinPartitions("part", length_col, "asks")


def visits(batches: Iterator[pa.RecordBatch], length_col: str) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Each part's rows with one batch after another of those that ask; the rows are the same object until the part is done."""
    at, waiting, held = None, [], None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        keys = np.stack([table[c].to_numpy().astype(np.int64) for c in ("part", length_col, "asks")])
        edges = np.flatnonzero(np.r_[True, (np.diff(keys) != 0).any(axis=0), True])
        for start, stop in zip(edges[:-1], edges[1:]):
            *part, asks = keys[:, start].tolist()
            if at != part:
                at, waiting, held = part, [], None
            some = table.slice(start, stop - start)
            if not asks:
                waiting.append(some)
            elif held or waiting:
                held, waiting = held or pa.concat_tables(waiting).combine_chunks(), []
                yield held, some
