import os
import random

import pytest
import sentencepiece

from gustline.llm import pieces
from tests.llm.rows import odd_documents, odd_table

TEXTS = [t for _, t, *_ in odd_documents() if t] + [
    "  hello  world\n\tx ", "日本語 テスト", "ab" * 400, "x" * 700, "    ", "é \U0001f389", "f(x):\n        return x**2", "http://a.b/c?d=e&f=g#" * 9, "<s> </s>"]


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def test_ids_are_those_of_the_sentencepiece_library(model):
    library, codec = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.PieceCodec(model)
    rng = random.Random(3)
    noise = ["".join(rng.choice("abcdefgh ij éß.,!\n0123▁") for _ in range(rng.randint(1, 150))) for _ in range(200)]
    for text, ids in zip(TEXTS + noise, codec.encode(TEXTS + noise), strict=True):
        assert ids.tolist() == library.encode(text)
        assert codec.decode(ids) == text.replace("▁", " ")


def test_ids_are_committed_before_a_long_stretch_ends(model, monkeypatch):
    codec, longest = pieces.PieceCodec(model), 0
    trace = codec._trace

    def watched(last):
        nonlocal longest
        longest = max(longest, len(last))
        return trace(last)

    monkeypatch.setattr(codec, "_trace", watched)
    text = "".join(random.Random(5).choice("etaoinshr") for _ in range(5000))
    ids = codec.search(text)
    assert codec.decode([0, *ids]) == text[1:] or b"".join(codec.bytes[i] for i in ids).decode() == text
    assert longest < 10 * codec.longest


def test_odd_documents(spark, model):
    encoded = pieces.encode_pieces(odd_table(spark), model, ids_col="lang")
    assert encoded.columns == odd_table(spark).columns
    rows = pieces.decode_pieces(encoded, model, ids_col="lang", text_col="source").collect()
    assert len(rows) == len(odd_documents())
    assert all(r.source == (r.text or "") and (len(r.lang) > 0) == bool(r.text) for r in rows)
