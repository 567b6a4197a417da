import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from gustline.llm import token_files
from gustline.llm.range_coder import decode_block, encode_block
from tests.llm.rows import odd_documents, odd_table


def blocks():
    rng = np.random.default_rng(0)
    yield from ([], [5], [0] * 3, [49407] * 1000, rng.integers(0, 49408, 5000), rng.zipf(1.3, 200_000) % 49_000, np.arange(3000), [2**20] * 700)
    yield np.tile(rng.integers(0, 300, 50), 400)


@pytest.mark.parametrize("ids", list(blocks()))
def test_blocks_round_trip(ids):
    ids = np.array(ids, np.int64)
    data = encode_block(ids)
    assert (decode_block(data) == ids).all()
    if len(ids) > 10_000:
        assert len(data) < 2 * len(ids)


def test_a_damaged_block_is_noticed():
    data = bytearray(encode_block(np.arange(5000) % 977))
    data[len(data) // 2] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        decode_block(bytes(data))


@pytest.mark.parametrize("name, words_apart", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_files_hold_what_the_tokenizer_gives_to_whole_texts(spark, tmp_path, monkeypatch, name, words_apart):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 500)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        vocabulary = f.read()
    tokenizer = Tokenizer.from_str(vocabulary)
    extra = [(100, "<|endoftext|> It's <|ENDOFTEXT|> 12ab", None, None, 0), (101, "ΑΣͅ ΣΑΣ é ́x y", None, None, 0)]
    docs = odd_table(spark).union(spark.createDataFrame(extra, odd_table(spark).schema))
    token_files.write_token_files(docs, str(tmp_path / "files"), vocabulary, 2, words_apart)
    found = token_files.read_token_files(spark, str(tmp_path / "files")).orderBy("start").collect()
    start = 0
    for r in found:
        assert r.start == start
        start += len(r.token_ids) // 4
    assert [r.id for r in found] == sorted((r.id for r in found), key=lambda i: (i is not None, i or 0))
    want = sorted((str(i), tokenizer.encode(t or "", add_special_tokens=False).ids + [2]) for i, t, *_ in odd_documents() + extra)
    assert sorted((str(r.id), np.frombuffer(r.token_ids, "<u4").tolist()) for r in found) == want


def test_an_empty_table_gives_readable_files(spark, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        token_files.write_token_files(odd_table(spark).limit(0), str(tmp_path / "files"), f.read(), 2, True)
    assert token_files.read_token_files(spark, str(tmp_path / "files")).count() == 0


def test_words_give_what_they_give_in_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = token_files.TextEncoder(f.read(), words_apart=True)
    rng = random.Random(5)
    # Capitals that have no composed form with a mark, though their small letters have one.
    marked = ["H\u0331", "J\u030c", "T\u0308", "W\u030a", "Y\u030a", "T\u0344"]
    # Letters that the tokenizer takes apart: Devanagari, Hebrew, and one of two marks.
    marked += ["\u095d", "\u095c", "\ufb2a", "\u0344", "\u0958,", "\ufb1d."]
    letters = [*"abcdetrsv ABZ'é́ß .,1<|>_-[]{}@\x00\x1c\x85\n"]
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(1, 30))) for _ in range(3000)]
    texts += ["".join(rng.choice(letters + marked) for _ in range(rng.randint(1, 30))) for _ in range(3000)]
    for text in marked + texts:
        assert encoder.encode(text) == np.array(encoder.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text


def test_words_that_come_again_stay_remembered(monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED", 4)
    encoded = []
    memory = token_files._Memory(lambda word: encoded.append(word) or word[::-1])
    for i in range(30):
        assert (memory[b"the"], memory[b"%d." % i]) == (b"eht", (b"%d." % i)[::-1])
        assert len(memory) + len(memory.earlier) <= 8
    assert encoded.count(b"the") == 1
