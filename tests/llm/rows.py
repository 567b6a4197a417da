"""Small tables with odd rows, made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "the of and to in that for was with river stone light window garden answer under over never always letter".split()


def prose(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def odd_documents() -> list[tuple]:
    """Copies, near copies, repeated rows, and null, empty, blank and long texts."""
    base = [prose(60 + i, i) for i in range(30)]
    texts = base + base[:5] + [base[0] + " again", base[1].replace("the", "a", 1)]
    texts += [None, "", None, "", " \n\t ", "one", "two words", "?! 123", "Größe\u00a0über  alles\n\nnoch \U0001f600 ein", prose(30_000, 99)]
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or "")) for i, t in enumerate(texts)]
    return rows + [rows[3], rows[3], (None, base[4], None, None, None), (None, None, None, None, None)]


def odd_table(spark):
    return spark.createDataFrame(odd_documents(), SCHEMA)
