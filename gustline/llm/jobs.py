"""Jobs that apply the operators to the tables under a root folder.

Each job runs its operator over a whole table and reduces what comes out to ids,
figures and digests, which are small enough to compare between runs.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm import chat, language, mixing, neighbours, quality, sharding, simhash, url_rules, whitening
from gustline.llm.exact_dedup import DigestIndex
from gustline.llm.pieces import decode_pieces, encode_pieces
from gustline.llm.token_files import read_token_files, write_token_files
from gustline.sources.tables import read_table
from gustline.sources.workspace import new_run_dir

MIX_WEIGHTS = (5, 2, 1)
SHARDS = 40
# Host, path and verdict of the rules for web pages.
PAGE_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which of the rows with its text stays: the one with the largest id."""
    with DigestIndex(spark, new_run_dir(spark, "digest_index")) as index:
        found = index.add(read_table(spark, root, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def simhash_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of every document and its group of near duplicates."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"), shingle_words=3, distance=3)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which rule holds for the URL of every web page, and whether the page may be used."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return url_rules.apply_url_rules(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and place of every document, with shards of near equal bytes."""
    text = F.col("text")
    docs = read_table(spark, root, "documents").select(
        "doc_id", sharding.document_bytes(text).alias("size"), F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64(F.coalesce(text, F.lit(""))).alias("text_hash"))
    return sharding.assign_shards(docs, SHARDS, "size", "text_hash", "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix takes that shares 150% of all words among the sources by weight."""
    docs = read_table(spark, root, "documents")
    documents, pieces = mixing.mix_sources(docs.select("doc_id", "source", "text"), MIX_WEIGHTS)
    taken = pieces.groupBy("position").agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken"))
    return documents.join(taken, "position", "left").select(
        "row.doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document; a quarter of them, chosen by id, is held out from training."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = language.train_language_model(docs.where(~held_out))
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "lang_known")


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = read_table(spark, root, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def whitened_vectors(vectors: DataFrame) -> DataFrame:
    """Every vector of whole numbers on each of the 32 leading components, with the share of all variance that a component explains."""
    blocks = whitening.packed_vectors(vectors, "vec_id", "vector")
    model = whitening.fit_whitening(blocks)
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]).cast("array<double>")
    rows = whitening.whitened(blocks, model).select("id", "deviation", F.posexplode("values").alias("at", "whitened"))
    return rows.select(
        F.col("id").alias("vec_id"), (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), F.col("deviation").try_cast("long").alias("deviation"),
        "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(whitening.identity_error(blocks, model)).alias("identity_error"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The measures of every document, whether it fails the base rules, and whether all quality rules let it pass."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return quality.judge_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", F.expr(" OR ".join(quality.BASE_RULES.values())).alias("base_failed"), "kept")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations into training windows and read them back: digests of all turns and of what counts for the loss."""
    windows = chat.chat_windows(turns)
    read = windows.select("conv", "window", F.length("formatted").alias("chars"), chat.read_turns(F.col("formatted"), F.col("context_turns")).alias("turns"),
                          chat.read_loss(F.col("formatted"), F.col("loss")).alias("learned"))
    turn = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    whole = read.groupBy("conv").agg(
        F.sum(F.size("turns")).alias("n_turns"), F.sum("chars").alias("formatted_chars"),
        F.sort_array(F.collect_list(F.struct("window", F.array_join(turn, "").alias("turns"), F.array_join("learned", "").alias("learned")))).alias("windows"))
    text = F.array_join(F.transform("windows", lambda w: w["turns"]), "")
    learned = F.array_join(F.transform("windows", lambda w: w["learned"]), "")
    return whole.select(
        F.col("conv").alias("conv_id"), "n_turns", F.sha2(text, 256).alias("turns_sha256"), F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars")


def token_files(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents, read the files back, and say where each document lies and what it holds.

    ``tokenizer_dir`` holds the vocabulary; the environment variable
    TOKENIZER_DIR names it by default.
    """
    path = new_run_dir(spark, "token_files")
    vocabulary = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    write_token_files(read_table(spark, root, "documents"), path, vocabulary, end_id=2, words_apart=True)
    return read_token_files(spark, path).select(
        F.col("id").alias("doc_id"), "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32"))


def piece_model(tokenizer_dir: str | None = None) -> bytes:
    """The SentencePiece model in ``tokenizer_dir``, or else in the folder that TOKENIZER_DIR names."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def document_pieces(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The SentencePiece ids of every document, and whether they decode to its text."""
    model = piece_model(tokenizer_dir)
    docs = read_table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    encoded = encode_pieces(docs, model)
    restored = F.translate("text", "▁", " ") == F.col("decoded")
    return decode_pieces(encoded, model, text_col="decoded").select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", restored.alias("restored"))
