"""Language identification from averaged hashed subword embeddings.

A text is the average of one embedding for each of its subwords, which are runs
of two to four bytes hashed into a fixed table; a linear softmax turns it into
probabilities.  Both are trained in numpy by stochastic gradient descent, on a
sample of labelled documents whose size a parameter bounds.  A part of the
sample calibrates the probabilities; a text whose best one is too low is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 16
WIDTH = 16
UNKNOWN = "und"
# Bytes of a text whose subwords are held at a time.
STRETCH = 1 << 20
# Besides whole documents, the model learns from pieces of so many words.
PIECE_WORDS = (1, 2, 4, 8, 16, 32)


def subwords(text: str) -> Iterator[np.ndarray]:
    """The table rows of all runs of 2, 3 and 4 bytes of the lower-cased text, a stretch at a time."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "surrogatepass"), np.uint8)
    for start in range(0, max(1, len(data) - 3), STRETCH):
        runs, found = data[start : start + STRETCH + 3].astype(np.uint32), []
        codes = runs
        for n in (2, 3, 4):
            codes = (codes[:-1] << np.uint32(8)) | runs[n - 1 :]
            # Runs that begin behind this stretch belong to the next one.
            found.append((codes[:STRETCH] + np.uint32(n)) * np.uint32(2654435761) >> np.uint32(32 - BUCKET_BITS))
        yield np.concatenate(found)


@dataclass
class LanguageModel:
    """``votes`` holds each subword's share in the logit of each of the ``languages``."""

    languages: list[str]
    votes: np.ndarray
    bias: np.ndarray
    threshold: float = 0.5

    def probabilities(self, text: str) -> np.ndarray:
        total, n = np.zeros(len(self.languages)), 0
        for rows in subwords(text):
            total += self.votes[rows].sum(axis=0)
            n += len(rows)
        return _softmax(total / n + self.bias)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without a letter."""
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNKNOWN, 0.0
        p = self.probabilities(text)
        return self.languages[int(p.argmax())], float(p.max())


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max())
    return e / e.sum()


def train_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                         per_language: int = 200, epochs: int = 4, least_score: float = 0.5) -> LanguageModel:
    """Fit a model to about ``per_language`` documents of each language, or all if there are fewer.

    Rows without a text or language are left out.  The documents are chosen by a
    hash of their id, so a rerun chooses the same.  A fifth of them calibrate the
    scores, so that a score is the chance to be right; the model rejects texts
    whose score lies below ``least_score``.  Without labelled rows the model
    knows no language.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.xxhash64(id_col).alias("chance")).where(
        "text IS NOT NULL AND lang IS NOT NULL")
    share = rows.groupBy("lang").agg((F.lit(per_language) / F.count(F.lit(1))).alias("share"))
    chosen = rows.join(F.broadcast(share), "lang").where((F.col("chance") / 2.0**64 + 0.5) < F.col("share"))

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, lang, chance in zip(batch["text"], batch["lang"], batch["chance"]):
                counts = sum(np.bincount(r, minlength=1 << BUCKET_BITS) for r in subwords(text))
                out, rng = [counts], np.random.default_rng(chance & 0xFFFFFFFF)
                words = text.split()
                for n in PIECE_WORDS:
                    if len(words) > n:
                        at = rng.integers(len(words) - n)
                        out.append(sum(np.bincount(r, minlength=1 << BUCKET_BITS) for r in subwords(" ".join(words[at : at + n]))))
                rows = [np.flatnonzero(c) for c in out]
                yield pd.DataFrame({"lang": lang, "chance": chance, "piece": range(len(out)), "rows": rows,
                                    "weights": [(c[r] / c.sum()).astype(np.float32) for c, r in zip(out, rows)]})

    sample = chosen.select("text", "lang", "chance").mapInPandas(
        examples, "lang string, chance long, piece int, rows array<int>, weights array<float>").toPandas()
    sample = sample.sort_values(["chance", "lang", "piece"], ignore_index=True)
    languages = sorted(sample["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros((1, 0)), np.zeros(0), least_score)
    truth = np.searchsorted(languages, sample["lang"].to_numpy(dtype=object))
    held = (sample["chance"] % 5 == 0).to_numpy() & (len(sample) > 50)
    rows, weights = sample["rows"].to_list(), sample["weights"].to_list()
    embeddings, output, bias = _descend(rows, weights, truth, np.flatnonzero(~held), len(languages), epochs)
    model = LanguageModel(languages, embeddings @ output, bias, least_score)
    if held.any():
        _calibrate(model, [weights[i] @ model.votes[rows[i]] + bias for i in np.flatnonzero(held)], truth[held])
    return model


def _descend(rows: list, weights: list, truth: np.ndarray, learn: np.ndarray, n: int, epochs: int):
    rng = np.random.default_rng(0)
    embeddings = rng.normal(0, 0.1, (1 << BUCKET_BITS, WIDTH)).astype(np.float32)
    output, bias = rng.normal(0, 0.1, (WIDTH, n)), np.zeros(n)
    for epoch in range(epochs):
        rate = 1.0 - epoch / epochs
        for i in rng.permutation(learn):
            text = weights[i] @ embeddings[rows[i]]
            error = -_softmax(text @ output + bias)
            error[truth[i]] += 1
            # A text's subwords share its step, so it is made longer in proportion to what an average dilutes.
            embeddings[rows[i]] += rate * 10 * np.outer(weights[i], output @ error)
            output += rate * np.outer(text, error)
            bias += rate * 0.1 * error
    return embeddings, output, bias


def _calibrate(model: LanguageModel, logits: list[np.ndarray], truth: np.ndarray) -> None:
    """Scale the logits so that the probabilities fit held-out texts of all lengths best."""
    def loss(scale: float) -> float:
        return -sum(np.log(_softmax(x * scale)[t] + 1e-12) for x, t in zip(logits, truth))

    scale = min(np.geomspace(0.05, 5, 41), key=loss)
    model.votes, model.bias = model.votes * scale, model.bias * scale


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_known`` to every row; they replace columns of these names.

    ``lang_known`` is false for texts that the model rejects: those that are
    null or have no letter (``lang_pred`` is ``und``, ``score`` 0) and those
    whose score lies below the model's threshold.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    known = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= model.threshold)
    found = docs.withColumn("lang_pred", predict(F.col(text_col)))
    return found.withColumn("score", F.col("lang_pred.score")).withColumn("lang_pred", F.col("lang_pred.lang_pred")).withColumn("lang_known", known)
