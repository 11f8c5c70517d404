"""Shards of nearly equal bytes, with slots without gaps."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

from marquee.llm import kdtree


def test_shards_are_even_whole_and_gapless(spark, documents):
    rng = random.Random(8)
    copy = "the same text " * 10
    texts = [None, ""] + [copy] * 700 + ["x" * int(rng.lognormvariate(4, 1)) + str(i) for i in range(1400)]
    rows = kdtree.assign_shards(documents(texts), 6).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    size, slots, homes = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(raw) + 8, zlib.crc32(raw))
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        homes[raw].add(r.shard)
    mean = sum(size.values()) / 6
    assert set(size) == set(range(6)) and all(abs(s - mean) < 0.05 * mean for s in size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for raw, h in homes.items() if raw != copy.encode())


def test_few_or_equal_rows(spark, documents):
    assert kdtree.assign_shards(documents([])).count() == 0
    assert kdtree.assign_shards(documents(["a", None])).count() == 2
    twice = documents(["a"]).union(documents(["a"]))
    assert {(r.shard, r.slot) for r in kdtree.assign_shards(twice).collect()} == {(0, 0), (0, 1)}
