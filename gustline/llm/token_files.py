"""Token ids of a corpus in compressed, checksummed files.

Documents are lined up by id.  Each file holds blocks of whole documents: a
Parquet row with the documents' ids and lengths, and their token ids behind each
other as one range-coded block.  Blocks are independent, so a reader can start
at any of them, and Spark writes and reads the files in any store it knows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from struct import pack
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gustline.llm.range_coder import decode_block, encode_block

# A block is closed once it has so many ids; its last document stays whole.
BLOCK_IDS = 1 << 20
# A worker remembers the ids of so many words that came last, and of as many before them.
REMEMBERED = 500_000
# Letters at a word's start, and what follows them if it is parted from them for sure.
LETTERS_FIRST = re.compile(r"([^\W\d_]+)([\x00-&(-@\[-`{-\x7f].*)?", re.DOTALL)
# The first bytes of the combining marks that can join an ASCII letter (U+0300 to U+036F).
MARKS = (b"\xcc", b"\xcd")
BLOCK_SCHEMA = "part int, before long, n_ids long, doc_ids array<long>, lengths array<long>, payload binary"


class TextEncoder:
    """Token ids of whole texts, as little-endian unsigned 32-bit integers.

    ``words_apart`` says that the tokenizer drops white space and never joins
    what it parts, so that each word's ids can be found once and remembered.
    It must also keep a run of lower-case letters in composed form whole, each
    letter spelled alike wherever it stands, and part it from ASCII characters
    other than letters and apostrophes.  Such runs need no normalizing or
    splitting and go straight to the tokenizer's model.
    """

    def __init__(self, tokenizer_json: str, words_apart: bool):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.words_apart = words_apart
        normalizer = self.tokenizer.normalizer
        self.folds = normalizer is not None and normalizer.normalize_str("A") == "a"
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.memory = _Memory(self._encode_word)
        self.spelling = _Spelling(self.tokenizer.pre_tokenizer)

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode()
        if not (word.isalpha() and word.islower()):
            parts = LETTERS_FIRST.fullmatch(text)
            # The tokenizer takes some letters apart; a mark that this leaves at the end belongs to what follows.
            if parts and parts[2] and is_normalized("NFC", parts[1]):
                return self.memory[parts[1].encode()] + self.memory[parts[2].encode()]
            if not parts or not text.isalpha() or text != text.lower() or not is_normalized("NFC", text):
                return self._encode(text)
            text = text.translate(self.spelling)
        ids = [t.id for t in self.model.tokenize(text)]
        return pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        if not self.words_apart:
            return self._encode(text)
        data = text.encode()
        lower = data.lower() if self.folds else data
        if self.folds and not any(s in lower for s in self.special):
            if any(m in data for m in MARKS):
                # The tokenizer composes first: J with a caron stays two characters, j with a caron becomes one.
                return b"".join(self.memory[w if any(m in w for m in MARKS) else w.lower()] for w in data.split())
            data = lower
        return b"".join(map(self.memory.__getitem__, data.split()))


class _Memory(dict):
    """The ids of the latest words; a full memory becomes the earlier one, where words that come again are found."""

    def __init__(self, encode):
        self.encode, self.earlier = encode, {}

    def __missing__(self, word: bytes) -> bytes:
        ids = self.earlier.get(word)
        if ids is None:
            ids = self.encode(word)
        if len(self) >= REMEMBERED:
            self.earlier = None  # frees its place before the copy takes it
            self.earlier = self.copy()
            self.clear()
        self[word] = ids
        return ids


class _Spelling(dict):
    """How the tokenizer's model spells each letter."""

    def __init__(self, pre_tokenizer):
        self.pre_tokenizer = pre_tokenizer

    def __missing__(self, letter: int) -> str:
        spelled = self[letter] = "".join(part for part, _ in self.pre_tokenizer.pre_tokenize_str(chr(letter)))
        return spelled


@cache
def encoder_of(tokenizer_json: str, words_apart: bool) -> TextEncoder:
    return TextEncoder(tokenizer_json, words_apart)


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int, words_apart: bool = False,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write every text's token ids and ``end_id`` behind each, in ascending order of the documents' ids.

    Null ids come first, and rows with equal ids are ordered by a hash of their
    text.  A null text counts as empty and has the end id alone.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = encoder_of(tokenizer_json, words_apart), np.array([end_id], "<u4").tobytes()
        part, before, doc_ids, texts, held = TaskContext.get().partitionId(), 0, [], [], 0

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4").astype(np.int64)
            row = {"part": part, "before": before, "n_ids": len(ids), "doc_ids": doc_ids,
                   "lengths": [len(t) // 4 for t in texts], "payload": encode_block(ids)}
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([
                ("part", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                ("lengths", pa.list_(pa.int64())), ("payload", pa.binary())]))

        for batch in batches:
            for doc_id, text in zip(batch["id"].to_pylist(), batch["text"]):
                doc_ids.append(doc_id)
                texts.append(encoder.encode(text.as_py() or "") + end)
                held += len(texts[-1]) // 4
                if held >= BLOCK_IDS:
                    yield block()
                    before, doc_ids, texts, held = before + held, [], [], 0
        if texts:
            yield block()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("tie"))
    lined = rows.repartitionByRange("id", "tie").sortWithinPartitions("id", "tie").drop("tie")
    lined.mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``id``, ``start`` (token ids of all documents before it) and ``token_ids``.

    ``token_ids`` are little-endian unsigned 32-bit integers.  A block that does
    not match its checksum fails the read.
    """
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            ids = decode_block(row["payload"]).astype("<u4")
            ends = np.cumsum(row["lengths"])
            starts = ends - row["lengths"]
            yield pa.RecordBatch.from_arrays([
                pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["base"] + row["before"]),
                pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())], names=["id", "start", "token_ids"])

    files = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    bases = files.groupBy(F.col("part").alias("file")).agg(F.sum("n_ids").alias("n")).select(
        "file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    # One number for each file; the blocks get it while they are still compressed.
    blocks = files.drop("n_ids").join(F.broadcast(bases), F.col("part") == F.col("file"))
    return blocks.mapInArrow(documents, "id long, start long, token_ids binary")
