"""Intermediate tables in the session's shared folder, and running totals over them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.sources.workspace import new_run_dir

# A word is a run of characters other than ASCII white space.
WORD = "[^\\x20\\x09-\\x0D]+"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a new shared folder and read it back.

    Every later use reads the same rows, whichever executors are lost, and the
    lineage behind them is not computed again.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_row(df: DataFrame) -> Column:
    """All columns of ``df`` as one struct, so that new columns cannot clash with them."""
    return F.struct(*[df[f"`{c}`"] for c in df.columns]).alias("row")


def unfold(df: DataFrame, *added: str) -> DataFrame:
    """The columns inside ``row`` and the ``added`` ones, which replace columns of the same name."""
    kept = [c for c in df.schema["row"].dataType.names if c not in added]
    return df.select(*[F.col("row").getField(c).alias(c) for c in kept], *added)


def rows_with_keys(df: DataFrame, keys: dict[str, Column], chosen: DataFrame) -> DataFrame:
    """One whole row of ``df`` for each row of ``chosen``, which holds distinct values of ``keys`` under their names.

    Only keys have to be stored to choose rows, not a second copy of the rows:
    ``df`` is read again, and must then give the same rows.  Null keys match nothing.
    """
    found = df.select(whole_row(df), *[key.alias(name) for name, key in keys.items()]).join(chosen, list(keys), "left_semi")
    copy = F.row_number().over(Window.partitionBy(*keys).orderBy(*keys))
    return unfold(found.withColumn("copy", copy).where("copy = 1").select("row"))


def running_total(rows: DataFrame, keys: list[str], bucket: str, order: list[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all earlier rows of the same ``keys``.

    Rows follow each other by ``bucket``, then by ``order``.  Only the buckets'
    sums are added up per key; the rows themselves are numbered bucket by
    bucket, so a key that holds a large share of all rows still spreads over
    many tasks.  ``rows`` is read twice and must give the same rows both times.
    """
    by_key = [f"__key{i}" for i in range(len(keys))]
    before = Window.partitionBy(*by_key).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = (
        rows.groupBy(*[F.col(k).alias(b) for k, b in zip(keys, by_key)], F.col(bucket).alias("__bucket"))
        .agg(F.sum(value).alias("__sum"))
        .select(*by_key, "__bucket", F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__base"))
    )
    on = F.col(bucket).eqNullSafe(F.col("__bucket"))
    for k, b in zip(keys, by_key):
        on = on & F.col(k).eqNullSafe(F.col(b))
    within = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    numbered = rows.withColumn("__within", F.coalesce(F.sum(value).over(within), F.lit(0)))
    return numbered.join(sums, on).withColumn(name, F.col("__base") + F.col("__within")).drop(
        *by_key, "__bucket", "__base", "__within")
