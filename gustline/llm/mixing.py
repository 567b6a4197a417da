"""Mixing sources to target weights.

Each source's words are packed into blocks of a fixed length.  A document no
longer than a block belongs whole to the block in which it begins; a longer one is
cut at the blocks' borders.  For every output shard the number of blocks from each source is drawn from a multinomial
distribution over what the sources still have to give.  A source's slots are
numbered across shards and mapped to its blocks by pseudorandom permutations,
one for each pass over the source; slots and blocks then meet by index.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.llm.staging import WORD, running_total, staged, unfold, whole_row

# A word with the white space around it; a text with a word is the chain of these.
WHITE = "[\\x20\\x09-\\x0D]*"
SPACED_WORD = f"{WHITE}{WORD}{WHITE}"
# Parts of a source that are lined up side by side.
LINE_PARTS = 256
# Slots that a task makes at a time.
STEP = 65_536


def target_sizes(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight; no target exceeds ``most`` times its size, and what is cut goes to the others by weight."""
    targets, rest, free = [0.0] * len(sizes), total, set(range(len(sizes)))
    while free:
        share = rest / sum(weights[i] for i in free)
        full = {i for i in free if share * weights[i] >= most * sizes[i]}
        if not full:
            for i in free:
                targets[i] = share * weights[i]
            break
        for i in full:
            targets[i] = most * sizes[i]
            rest -= targets[i]
        free -= full
    return targets


def draw_counts(slots: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """For each shard, how many of its slots each source fills; the sums over shards are ``slots``.

    A shard's counts are drawn in proportion to what each source has left.  What
    a source cannot give any more is drawn again from the others.
    """
    left, counts = slots.astype(np.int64), np.zeros((shards, len(slots)), np.int64)
    rng = np.random.default_rng(seed)
    for shard in range(shards):
        open_slots = -(-int(left.sum()) // (shards - shard))
        while open_slots:
            drawn = np.minimum(rng.multinomial(open_slots, left / left.sum()), left)
            counts[shard] += drawn
            left -= drawn
            open_slots -= int(drawn.sum())
    return counts


def permuted(index: np.ndarray, n: int, seed: int) -> np.ndarray:
    """Where a pseudorandom permutation of 0 to ``n`` - 1 puts each index (a Feistel network, repeated until it lands inside)."""
    half = np.uint64(max(1, -(-int(n - 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng(seed).integers(1, 2**62, 4, dtype=np.uint64)
    out, outside = index.astype(np.uint64), np.ones(len(index), bool)
    while outside.any():
        left, right = out[outside] >> half, out[outside] & mask
        for key in keys:
            mixed = (right + key) * np.uint64(0x9E3779B97F4A7C15)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(29))) >> np.uint64(17) & mask)
        out[outside] = (left << half) | right
        outside = out >= n
    return out.astype(np.int64)


def mix_sources(docs: DataFrame, weights: Sequence[float], share: float = 1.5, most: float = 2.0,
                source_col: str = "source", text_col: str = "text", id_col: str = "doc_id",
                block_words: int = 128, shards: int = 64, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Choose what a mix of all sources takes: ``share`` times all words, divided by weight.

    Sources in code point order, null last, get ``weights`` in turn, over and
    over; none gives more than ``most`` times its words.  Returns two tables:

    - documents: ``position``, ``size`` (words), ``source_size``, ``target``
      (words that its source should give) and the whole ``row``;
    - pieces, one for each stretch of a document in a block of the mix:
      ``position``, ``from_word`` (counted from 0), ``to_word`` (not included),
      ``repeat`` (0 the first time the source is gone through), ``shard`` and
      ``slot``.  Documents of up to ``block_words`` words are one stretch, so
      blocks differ a little in size, and what a source gives in all may be
      somewhat above or below its target.

    Sources are named in the mix's settings, so their sums fit on the driver.
    Texts without a word are never taken.  The same rows give the same mix.
    """
    spark = docs.sparkSession
    rows = staged(docs.select(
        F.monotonically_increasing_id().alias("position"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(id_col).alias("line"), whole_row(docs)), "sized_documents")
    sizes = {r["source"]: r["size"] for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    names = sorted(sizes, key=lambda s: (s is None, s))
    size = np.array([sizes[s] for s in names], dtype=np.int64)
    targets = target_sizes(size, [w for w, _ in zip(cycle(weights), names)], share * int(size.sum()), most)
    blocks = -(-size // block_words)
    slots = np.array([min(round(t * b / s), int(most * b)) if s else 0 for t, b, s in zip(targets, blocks, size)], dtype=np.int64)
    counts = draw_counts(slots, shards, seed)
    first = np.cumsum(counts, axis=0) - counts
    runs = [(i, shard, int(first[shard, i]), int(counts[shard, i]), int(blocks[i])) for shard, i in zip(*np.nonzero(counts))]
    runs = [tuple(map(int, r)) for r in runs]

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in (r for batch in batches for r in batch.to_pylist()):
            for start in range(run["first"], run["first"] + run["n"], STEP):
                slot = np.arange(start, min(start + STEP, run["first"] + run["n"]))
                repeat, index = np.divmod(slot, run["blocks"])
                block = np.empty_like(index)
                for r in np.unique(repeat):
                    block[repeat == r] = permuted(index[repeat == r], run["blocks"], seed + 1_000_003 * run["source_no"] + int(r))
                yield pa.RecordBatch.from_pydict({
                    "source_no": np.full(len(slot), run["source_no"]), "block": block, "repeat": repeat,
                    "shard": np.full(len(slot), run["shard"]), "slot": slot})

    known = spark.createDataFrame([(s, i, int(size[i]), float(targets[i])) for i, s in enumerate(names)],
                                  "name string, source_no long, source_size long, target double")
    drawn = spark.createDataFrame(runs, "source_no long, shard long, first long, n long, blocks long").repartition("shard", "source_no")
    drawn = drawn.mapInArrow(fill, "source_no long, block long, repeat long, shard long, slot long")

    lined = running_total(rows.where("size > 0").select("position", "source", "size", "line", F.pmod("line", F.lit(LINE_PARTS)).alias("part")),
                          ["source"], "part", [F.col("line"), F.col("position")], "size", "start")
    lined = lined.join(F.broadcast(known), F.col("source").eqNullSafe(F.col("name")))
    length = F.lit(block_words)
    begin = F.col("block") * length - F.col("start")
    whole = F.col("size") <= length
    last = F.when(whole, F.expr(f"start div {block_words}")).otherwise(F.expr(f"(start + size - 1) div {block_words}"))
    packed = lined.withColumn("block", F.explode(F.sequence(F.expr(f"start div {block_words}"), last))).select(
        "source_no", "block", "position", F.greatest(begin, F.lit(0)).alias("from_word"),
        F.when(whole, F.col("size")).otherwise(F.least(begin + length, F.col("size"))).alias("to_word"))
    # The slots grow with the input, whatever size Spark expects of them, so they are never broadcast.
    pieces = packed.hint("merge").join(drawn, ["source_no", "block"]).drop("source_no", "block")
    documents = rows.join(F.broadcast(known), F.col("source").eqNullSafe(F.col("name"))).select("position", "size", "source_size", "target", "row")
    return documents, pieces


def mixed_documents(docs: DataFrame, weights: Sequence[float], text_col: str = "text", length_col: str | None = None, **how) -> DataFrame:
    """The mix as documents: each unbroken run of words that is taken of a text, as often as its source is gone through.

    A text of which the mix leaves out a middle part gives a row for what stands
    before the gap and one for what stands behind it, and a document that is taken
    twice gives its rows twice.  Words keep the white space around them, so a text
    that is taken whole stays as it was.  ``length_col``, if given, holds the new
    text's characters.
    """
    documents, pieces = mix_sources(docs, weights, text_col=text_col, **how)
    taken = pieces.groupBy("position", "repeat").agg(F.collect_list("from_word").alias("begins"), F.collect_list("to_word").alias("ends"))
    # A run begins where no piece ends, and ends where none begins.
    runs = F.arrays_zip(F.sort_array(F.array_except("begins", "ends")).alias("begin"), F.sort_array(F.array_except("ends", "begins")).alias("end"))
    taken = taken.select("position", runs.alias("runs"))
    words = F.regexp_extract_all(F.col("row").getField(text_col), F.lit(SPACED_WORD), F.lit(0))
    # As a bound variable the words are found once, not again for every run.
    texts = F.transform(F.array(words), lambda w: F.transform("runs", lambda r: F.array_join(
        F.slice(w, (r["begin"] + 1).cast("int"), (r["end"] - r["begin"]).cast("int")), "")))
    # The old text goes first, or every run would carry a copy of it.
    row = F.col("row").withField(text_col, F.lit(None).cast("string"))
    mixed = documents.join(taken, "position").select(row.alias("row"), F.get(texts, F.lit(0)).alias("texts")).select("row", F.explode("texts").alias("mixed"))
    row = F.col("row").withField(text_col, F.col("mixed"))
    return unfold(mixed.select((row.withField(length_col, F.length("mixed").cast("long")) if length_col else row).alias("row")))
