import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from gustline.llm import simhash
from tests.llm.rows import odd_documents, odd_table


def slow_fingerprint(text, n=3):
    words = [w for w in "".join(c if c not in " \t\n\x0b\x0c\r" else " " for c in text or "").split(" ") if w]
    words = ["".join(c.lower() if c < "\x80" else c for c in w) for w in words]
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(values, distance):
    """The smallest member that each value reaches over links of at most ``distance`` bits."""
    least = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= distance and least[b] < least[a]:
                    least[a], changed = least[b], True
    return least


def test_fingerprints_are_those_of_a_plain_version():
    for _, text, *_ in odd_documents():
        if len(text or "") < 10_000:
            assert simhash.fingerprint(text) == slow_fingerprint(text)
            assert simhash.fingerprint(text, 5) == slow_fingerprint(text, 5)


def test_long_texts_are_hashed_in_stretches(monkeypatch):
    text = next(t for _, t, *_ in odd_documents() if len(t or "") > 10_000)
    whole = simhash.fingerprint(text)
    monkeypatch.setattr(simhash, "SHINGLES", 1000)
    assert simhash.fingerprint(text) == whole


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_components_are_those_of_all_pairs(spark, monkeypatch, distance):
    monkeypatch.setattr(simhash, "GROUP_VARIANTS", 20_000)
    rng = random.Random(distance)
    values = {0}
    for _ in range(25):
        value = rng.getrandbits(64)
        values.add(value)
        for _ in range(rng.choice([0, 0, 3, 8])):
            value ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5)))
            values.add(value)
    signed = [(int(np.uint64(v).astype(np.int64)),) for v in values]
    rows = spark.createDataFrame([(i, *v) for i, v in enumerate(signed)], "id long, fingerprint long")
    found = simhash._components(rows, distance).collect()
    least = slow_components(values, distance)
    want = Counter(least.values())
    assert sorted(Counter(r.component_id for r in found).values()) == sorted(want.values())
    ids = {v[0]: i for i, v in enumerate(signed)}
    for r in found:
        group = [ids[int(np.uint64(v).astype(np.int64))] for v in values if least[v] == least[int(np.int64(r.fingerprint).astype(np.uint64))]]
        assert r.component_id == min(group)


def test_odd_documents(spark):
    docs = odd_documents()
    found = simhash.near_duplicates(odd_table(spark)).collect()
    assert len(found) == len(docs)
    by_id = {r.id: r for r in found if r.id is not None}
    assert by_id[30].component_id == 0 and by_id[37].fingerprint == by_id[38].fingerprint == 0
    kept = simhash.one_per_group(odd_table(spark))
    assert kept.columns == odd_table(spark).columns
    assert kept.count() == len({r.component_id for r in found})
    assert simhash.near_duplicates(odd_table(spark).limit(0)).count() == 0
