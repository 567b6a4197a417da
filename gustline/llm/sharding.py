"""Shards of near equal bytes, by histogram sort.

Rows are ordered by hashes of their text and their id, so equal texts lie
together.  Exact byte counts below candidate boundaries are taken over all rows;
around each wanted boundary the candidates are refined until one of them is near
enough, or until a single row is left to decide.  Only then do rows move, once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.llm.staging import running_total, staged, unfold, whole_row

# The order of rows: equal texts, then equal ids, then where the row was read.
KEYS = ("text_key", "id_key", "row_key")
# Bits of a key that one round of counting tells apart.
ROUND_BITS = 10
LEAST = -(2**63)
# Groups up to this part of a shard's share are never cut.
WHOLE_GROUP = 0.02
# Parts of a shard that are numbered side by side.
SLOT_PARTS = 64


def document_bytes(text: Column, row_bytes: int = 16) -> Column:
    """UTF-8 bytes of the text (null: none) and a fixed cost for each row."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + F.lit(row_bytes)).cast("long")


def shard_documents(docs: DataFrame, shards: int, text_col: str = "text", id_col: str = "doc_id",
                    row_bytes: int = 16, tolerance: float = 0.001) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` to whole documents; see ``assign_shards``."""
    sized = docs.select(document_bytes(F.col(text_col), row_bytes).alias("size"), F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("group"),
                        F.col(id_col).alias("id"), whole_row(docs))
    return unfold(assign_shards(sized, shards, "size", "group", "id", tolerance), "size", "shard", "slot")


def assign_shards(rows: DataFrame, shards: int, size_col: str, group_col: str, id_col: str,
                  tolerance: float = 0.001) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row; both replace columns of that name.

    Shards 0 to ``shards`` - 1 hold near equal sums of ``size_col``: each
    boundary lies within ``tolerance`` of a shard's share from its ideal place,
    or at the nearest row.  Rows with equal ``group_col`` share a shard unless
    they are more than ``WHOLE_GROUP`` of its share; a smaller group at a boundary
    goes whole to the side that its middle is on.  ``slot`` numbers a shard's rows from 0
    without gaps, in pseudorandom order.  An empty table stays empty.
    """
    keyed = staged(rows.select(
        F.col(size_col).alias("size"), F.xxhash64(group_col).alias("text_key"), F.xxhash64(id_col).alias("id_key"),
        F.monotonically_increasing_id().alias("row_key"), whole_row(rows)), "keyed_rows")
    cuts = find_boundaries(keyed, shards, tolerance)
    key = F.struct(*KEYS)
    below = F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in zip(KEYS, cut)]) for cut in cuts])
    shard = F.size(F.filter(below, lambda cut: cut <= key)) if cuts else F.lit(0)
    placed = keyed.select(shard.alias("shard"), F.pmod("id_key", F.lit(SLOT_PARTS)).alias("part"), F.lit(1).alias("one"), *KEYS, "row")
    numbered = running_total(placed, ["shard"], "part", [F.col("id_key"), F.col("row_key")], "one", "slot")
    return unfold(numbered, "shard", "slot")


@dataclass(frozen=True)
class Region:
    """Rows between two candidate boundaries: those with these leading keys and these top bits of the next one."""

    keys: tuple[int, ...] = ()
    bits: int = 0
    prefix: int = 0

    def start(self) -> tuple[int, ...]:
        """The smallest key of the region."""
        first = (self.prefix << (64 - self.bits)) + LEAST
        return (*self.keys, first, *[LEAST] * (len(KEYS) - len(self.keys) - 1))


def find_boundaries(keyed: DataFrame, shards: int, tolerance: float) -> list[tuple[int, ...]]:
    """The first key of each shard but shard 0, from rounds of exact byte counts.

    A round brings at most 2 ** ROUND_BITS counts per boundary to the driver.
    """
    total = keyed.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    near = tolerance * total / shards
    found: dict[int, tuple[int, ...]] = {}
    # For each boundary: the region it lies in, and the bytes before that region.
    open_at = {j: (Region(), 0) for j in range(1, shards)} if total else {}
    while open_at:
        counts = _count_bytes(keyed, {region for region, _ in open_at.values()})
        for j, (region, before) in list(open_at.items()):
            goal = total * j / shards
            for bin_region, size, rows, key_range in counts[region]:
                after = before + size
                if after >= goal:
                    break
                before = after
            whole_group = not region.keys and key_range[0] == key_range[1] and size <= WHOLE_GROUP * total / shards
            if min(goal - before, after - goal) <= near or rows == 1 or whole_group:
                found[j] = bin_region.start() if goal - before <= after - goal else _behind(bin_region)
                del open_at[j]
            elif key_range[0] == key_range[1] and len(region.keys) + 1 < len(KEYS):
                open_at[j] = Region((*region.keys, key_range[0])), before
            else:
                open_at[j] = bin_region, before
    return [found[j] for j in sorted(found)]


def _behind(region: Region) -> tuple[int, ...]:
    """The smallest key behind the region."""
    if region.prefix + 1 < 1 << region.bits:
        return Region(region.keys, region.bits, region.prefix + 1).start()
    if not region.keys:
        return (2**63 - 1,) * len(KEYS)
    return _behind(Region(region.keys[:-1], 64, region.keys[-1] - LEAST))


def _top(key: str, bits: int) -> Column:
    """The top bits of a key, in the order of the signed keys."""
    return F.shiftrightunsigned(F.col(key).bitwiseXOR(F.lit(LEAST)), 64 - bits)


def _count_bytes(keyed: DataFrame, regions: set[Region]) -> dict[Region, list[tuple]]:
    """For each region its next finer regions in order, with their bytes, rows and range of the key."""
    counts: dict[Region, list[tuple]] = {region: [] for region in regions}
    for depth, bits in sorted({(len(r.keys), r.bits) for r in regions}):
        same = [r for r in regions if (len(r.keys), r.bits) == (depth, bits)]
        key, finer, rows = KEYS[depth], min(64, bits + ROUND_BITS), keyed
        lead = [*KEYS[:depth], *["prefix"] * (bits > 0)]
        if bits:
            rows = rows.withColumn("prefix", _top(key, bits))
        if lead:
            wanted = keyed.sparkSession.createDataFrame([(*r.keys, *[r.prefix] * (bits > 0)) for r in same], ", ".join(f"{c} long" for c in lead))
            rows = rows.join(F.broadcast(wanted), lead)  # one row for each boundary at most
        binned = rows.groupBy(*lead, _top(key, finer).alias("bin")).agg(
            F.sum("size"), F.count(F.lit(1)), F.min(key), F.max(key))
        for *found, finer_prefix, size, n, low, high in binned.orderBy("bin").collect():
            region = Region(tuple(found[:depth]), bits, found[depth] if bits else 0)
            counts[region].append((Region(region.keys, finer, finer_prefix), size, n, (low, high)))
    return counts
