"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

Fingerprints are linked by meeting in the middle: each one emits every variant
of itself within half the distance, variants are dealt out by value, and
fingerprints that share a variant are linked.  Two rules keep the variants few
without losing a link when the distance is odd, say 2k + 1:

- fingerprints that far apart differ in the parity of their set bits, so only
  even ones need to emit variants with k + 1 changed bits;
- of 2k + 1 differing bits, k + 1 lie in one half of the fingerprint, so these
  changes only need to stay within a half.

All that share a variant are linked through one of them that changed at most k
bits, so a group of any size costs one link per member, not one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.llm.components import connected_components
from gustline.llm.staging import rows_with_keys, staged

BITS = 64
# Variants that are compared in one group, and fingerprints that a task expands at a time.
GROUP_VARIANTS = 2_000_000
STEP = 2_000
# Shingles whose bits are counted at a time.
SHINGLES = 100_000


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text's word shingles, repeats included.

    ASCII capitals are lower-cased; words are parted by ASCII white space.  A
    bit is set if more than half of the shingles' XXH64 hashes have it.  A text
    with fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, n, SHINGLES):
        part = words[start : min(start + SHINGLES, n) + shingle_words - 1]
        shingles = map(b" ".join, zip(*[part[i:] for i in range(shingle_words)])) if len(words) > shingle_words else [b" ".join(words)]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """Add ``fingerprint`` as a long with the same 64 bits; it replaces a column of that name."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return docs.withColumn("fingerprint", fingerprints(F.col(text_col)))


def flips(distance: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The changes that even and odd fingerprints emit, fewest bits first, and how many of them change half the distance at most."""
    def masks(bits, k):
        return [sum(1 << b for b in chosen) for chosen in combinations(bits, k)]

    half = distance // 2
    inner = [m for k in range(half + 1) for m in masks(range(BITS), k)]
    outer = masks(range(BITS // 2), half + 1) + masks(range(BITS // 2, BITS), half + 1) if distance % 2 else []
    return np.array(inner + outer, dtype=np.uint64), np.array(inner, dtype=np.uint64), len(inner)


def near_links(fingerprints: DataFrame, distance: int = 3) -> DataFrame:
    """Links (``a``, ``b``) that join all fingerprints at most ``distance`` bits apart.

    ``fingerprints`` holds each fingerprint once, in a column of that name.
    Not every close pair is named: those that share a variant are linked to one
    of them, and every link is checked to be within the distance.
    """
    even, odd, inner = flips(distance)
    index = np.min_scalar_type(len(even))
    groups = max(1, fingerprints.count() * len(even) // GROUP_VARIANTS)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Variants by group, each as the fingerprint it comes from and the number of its change."""
        for batch in batches:
            every = batch["fingerprint"].to_numpy().view(np.uint64)
            is_odd = np.bitwise_count(every) % 2 == 1
            for some, masks in ((every[~is_odd], even), (every[is_odd], odd)):
                for start in range(0, len(some), STEP):
                    base = some[start : start + STEP]
                    group = _group((base[:, None] ^ masks).ravel(), groups)
                    order = np.argsort(group, kind="stable")
                    ends = np.searchsorted(group[order], np.arange(groups + 1))
                    source, change = base[order // len(masks)], (order % len(masks)).astype(index)
                    full = np.flatnonzero(np.diff(ends))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(full, pa.int64()),
                        pa.array([source[ends[g] : ends[g + 1]].tobytes() for g in full], pa.binary()),
                        pa.array([change[ends[g] : ends[g + 1]].tobytes() for g in full], pa.binary()),
                    ], names=["group", "source", "change"])

    def meet(rows: pa.Table) -> pa.Table:
        source = np.frombuffer(b"".join(rows["source"].to_pylist()), np.uint64)
        change = np.frombuffer(b"".join(rows["change"].to_pylist()), index)
        variant = source ^ even[change]
        order = np.lexsort((change >= inner, variant))
        first = np.r_[True, variant[order][1:] != variant[order][:-1]]
        centre = order[np.flatnonzero(first)[np.cumsum(first) - 1]]
        linked = ~first & (change[centre] < inner)
        a, b = source[centre][linked], source[order][linked]
        near = np.bitwise_count(a ^ b) <= distance
        return pa.table({"a": a[near].view(np.int64), "b": b[near].view(np.int64)})

    emitted = fingerprints.select("fingerprint").mapInArrow(emit, "group long, source binary, change binary")
    return emitted.groupBy("group").applyInArrow(meet, "a long, b long")


def _group(variants: np.ndarray, groups: int) -> np.ndarray:
    mixed = (variants * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
    return (mixed % np.uint64(groups)).astype(np.uint16 if groups <= 65_536 else np.uint32)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """One row per document: ``id``, ``fingerprint`` and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest id that a document reaches over such
    links, its own included (null if none of them has an id).
    """
    hashed = with_fingerprints(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), "text", shingle_words)
    return _components(staged(hashed.drop("text"), "fingerprints"), distance).drop("component")


def _components(hashed: DataFrame, distance: int) -> DataFrame:
    distinct = staged(hashed.groupBy("fingerprint").agg(F.min("id").alias("least_id")), "distinct_fingerprints")
    links = near_links(distinct, distance)
    reached = connected_components(links).withColumnRenamed("node", "fingerprint")
    joined = staged(distinct.join(reached, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint")), "fingerprint_components")
    least = joined.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = staged(joined.join(least, "component").select("fingerprint", "component", "component_id"), "named_fingerprints")
    return hashed.join(named, "fingerprint", "left")


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """The whole rows of ``docs`` that stay when each group of near duplicates keeps one.

    The row with the group's smallest id stays; of several such rows, one.
    ``docs`` is read twice and must give the same rows both times.
    """
    # A missing id comes last.
    keys = {"id_key": F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1)), "text_key": F.xxhash64(text_col)}
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), *[key.alias(name) for name, key in keys.items()])
    hashed = staged(with_fingerprints(rows, "text", shingle_words).drop("text"), "fingerprints")
    stays = _components(hashed, distance).groupBy("component").agg(F.min(F.struct(*keys)).alias("key"))
    return rows_with_keys(docs, keys, stays.select("key.*"))
