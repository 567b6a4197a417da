"""From raw documents to token ids, in stages.

Each stage takes (spark, docs, root) and returns a DataFrame, which is written
and read again as the next stage's ``docs``.  All stages but the last return the
columns of the documents table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gustline.llm.exact_dedup import DigestIndex
from gustline.llm.jobs import MIX_WEIGHTS, piece_model
from gustline.llm.language import identify_languages, train_language_model
from gustline.llm.mixing import mixed_documents
from gustline.llm.pieces import encode_pieces
from gustline.llm.simhash import one_per_group
from gustline.llm.staging import staged, unfold, whole_row
from gustline.sources.tables import read_table
from gustline.sources.workspace import new_run_dir


def known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose language the model rejects; it learns from those that have a label.

    Null texts and texts without a letter have no language and go.
    """
    found = identify_languages(docs.select(whole_row(docs), "text"), train_language_model(docs))
    return unfold(found.where("lang_known").select("row"))


def distinct_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each text, the one with the largest id; null and empty texts are one text."""
    with DigestIndex(spark, new_run_dir(spark, "digest_index")) as index:
        return index.new_rows(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates: SimHash of three words, three bits apart at most.

    Null texts and texts without a word are near duplicates of each other.
    """
    return one_per_group(docs, shingle_words=3, distance=3)


def weighted_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mix the sources to their weights; texts become what the mix takes of them, and those without a word go."""
    return mixed_documents(docs, MIX_WEIGHTS, length_col="n_chars")


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add each text's SentencePiece ids; a null or empty text has none."""
    return encode_pieces(docs, piece_model())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("known_languages", known_languages),
    ("distinct_texts", distinct_texts),
    ("distinct_contents", distinct_contents),
    ("weighted_sources", weighted_sources),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
