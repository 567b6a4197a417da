from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gustline.llm import mixing
from tests.llm.rows import odd_documents, odd_table


def test_targets_are_capped_and_what_is_cut_is_shared_again():
    assert mixing.target_sizes([100, 100, 100], [5, 2, 1], 450, 2) == pytest.approx([200, 500 / 3, 250 / 3])
    assert mixing.target_sizes([10, 100], [1, 1], 500, 2) == [20, 200]
    assert mixing.target_sizes([0, 100], [5, 1], 50, 2) == [0, 50]


@pytest.mark.parametrize("n", [1, 2, 3, 17, 64, 1000])
def test_permutations_reach_every_index_once(n):
    assert sorted(mixing.permuted(np.arange(n), n, 7)) == list(range(n))


def test_counts_add_up_to_the_slots():
    slots = np.array([0, 7, 1000, 333])
    counts = mixing.draw_counts(slots, 9, 1)
    assert (counts.sum(axis=0) == slots).all() and set(counts.sum(axis=1)) <= {148, 149}


def test_each_source_gives_its_target_and_no_document_more_than_twice(spark):
    docs = odd_table(spark).where("coalesce(length(text), 0) < 10000")
    documents, pieces = mixing.mix_sources(docs, (5, 2, 1), block_words=8)
    rows = {r.position: r for r in documents.collect()}
    assert len(rows) == docs.count()
    taken, words = Counter(), defaultdict(Counter)
    for p in pieces.collect():
        taken[p.position] += p.to_word - p.from_word
        words[p.position].update(range(p.from_word, p.to_word))
    by_source = defaultdict(int)
    for position, r in rows.items():
        assert r["size"] == len((r.row.text or "").split(None)) or " " in r.row.text
        assert taken[position] <= 2 * r["size"] and all(n <= 2 for n in words[position].values())
        by_source[r.row.source, r.target] += taken[position]
    assert all(abs(n - target) <= 16 for (_, target), n in by_source.items())
    again = mixing.mix_sources(docs, (5, 2, 1), block_words=8)[1]
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, pieces.collect()))


def test_texts_taken_whole_stay_as_they_were(spark):
    docs = odd_table(spark)
    mixed = mixing.mixed_documents(docs, (1,), share=2.0, length_col="n_chars")
    assert mixed.columns == docs.columns
    want = Counter(t for _, t, *_ in odd_documents() if (t or "").strip(" \n\t"))
    assert Counter(r.text for r in mixed.collect()) == Counter({t: 2 * n for t, n in want.items()})
    assert all(r.n_chars == len(r.text) for r in mixed.collect())
    assert mixing.mixed_documents(docs.limit(0), (1,)).count() == 0
    assert mixing.mixed_documents(docs.where(F.col("text") == ""), (1,)).count() == 0


def test_texts_of_the_mix_are_unbroken_runs_and_short_documents_stay_whole(spark):
    texts = {i: " ".join(f"{i}.{k}" for k in range(n)) for i, n in enumerate([3, 8, 5, 7, 1, 200, 8, 6, 90, 2] * 5)}
    docs = spark.createDataFrame([(i, t, "a") for i, t in texts.items()], "doc_id long, text string, source string")
    mixed = [(r.doc_id, r.text) for r in mixing.mixed_documents(docs, (1,), share=0.5, block_words=8).collect()]
    runs = Counter(i for i, _ in mixed)
    assert max(runs.values()) > 1 and len(runs) < len(texts)
    for i, text in mixed:
        assert text.strip() and text in texts[i]
        assert text == texts[i] or len(texts[i].split()) > 8
    # Runs of one text have a gap between them.
    for i in runs:
        spans = sorted((int(t.split()[0].split(".")[1]), int(t.split()[-1].split(".")[1])) for j, t in mixed if j == i)
        assert all(b > a + 1 for (_, a), (b, _) in zip(spans, spans[1:]))
    assert abs(sum(len(t.split()) for _, t in mixed) - sum(len(t.split()) for t in texts.values()) / 2) <= 80
