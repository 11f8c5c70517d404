"""SimHash groups against a comparison of every pair."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from marquee.llm import simhash


def _brute(texts):
    bits = [simhash.fingerprint(t) for t in texts]
    group = list(range(len(bits)))
    while True:
        new = [min(group[j] for j in range(len(bits)) if (bits[i] ^ bits[j]).bit_count() <= 3)
               for i in range(len(bits))]
        if new == group:
            return group
        group = new


def test_fingerprint_counts_every_shingle():
    text = "A b\tc a B C a b"
    shingles = ["a b c", "b c a", "c a b", "a b c", "b c a", "c a b"]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    want = sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == want
    assert simhash.fingerprint("One two") == xxhash.xxh64_intdigest("one two", 42)
    assert simhash.fingerprint("") == simhash.fingerprint(None) == 0


def test_groups_equal_all_pairs(spark, documents):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(500)]
    texts = [None, "", " \n", "one", "One", "x" * 50_000]
    for _ in range(25):
        words = rng.choices(vocabulary, k=rng.choice([5, 80, 300]))
        texts.append(" ".join(words))
        for _ in range(rng.choice([0, 1, 6])):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    rows = simhash.near_duplicates(documents(texts)).orderBy("doc_id").collect()
    assert [r.component_id for r in rows] == _brute(texts)
    assert [int(r.fingerprint, 16) for r in rows] == [simhash.fingerprint(t) for t in texts]
    kept = simhash.keep_one(documents(texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(_brute(texts)))
    assert kept.columns == documents(texts).columns


def test_large_bucket_links_like_small_ones():
    rng = np.random.default_rng(3)
    bits = np.zeros(300, dtype=np.uint64)
    for _ in range(4):
        bits ^= np.uint64(1) << rng.integers(0, 40, 300).astype(np.uint64)
    a, b = simhash._links(np.zeros(300, dtype=np.int64), bits, np.arange(300), 3)
    found = dict(zip(a.tolist(), b.tolist(), strict=True))
    group = np.arange(300)
    near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= 3
    while not np.array_equal(new := np.array([group[r].min() for r in near]), group):
        group = new
    assert [found.get(i, i) for i in range(300)] == group.tolist()


def test_empty_table_and_repeated_rows(spark, documents):
    assert simhash.near_duplicates(documents([])).count() == 0
    twice = documents(["a b c d", "other words"]).union(documents(["a b c d"]))
    assert sorted(r.component_id for r in simhash.near_duplicates(twice).collect()) == [0, 0, 1]
