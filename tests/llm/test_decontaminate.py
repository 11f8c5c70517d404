"""Benchmark passages against a search for every window in every text."""

from __future__ import annotations

import random
import re

from marquee.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _brute(texts, items):
    rows = []
    for text in texts:
        own, hit, found = _words(text), set(), set()
        for item_id, item in items:
            wanted = _words(item)
            size = min(13, len(wanted))
            windows = {tuple(wanted[i : i + size]) for i in range(len(wanted) - size + 1)} if size else ()
            for p in range(len(own) - size + 1):
                if tuple(own[p : p + size]) in windows:
                    hit |= set(range(p, p + size))
                    found.add(str(item_id))
        rows.append((len(own), sorted(hit), sorted(found)))
    return rows


def _cases():
    rng = random.Random(2)
    few = ["the", "of", "Ünd", "a1"]
    items = [(i, " ".join(rng.choices(few + [f"i{i}w{k}" for k in range(9)], k=rng.choice([3, 13, 14, 40]))))
             for i in range(12)]
    items += [(12, None), (13, " .. "), (14, "the the the the the the the the the the the the the the")]
    texts = [None, "", "...", "the " * 30, "The" + "-the" * 12, "plain words only"]
    for _ in range(60):
        words = rng.choices(few + ["other", "text"], k=rng.choice([5, 60, 400]))
        for _ in range(rng.choice([0, 1, 3])):
            part = rng.choice(items[:12])[1].split()
            cut = rng.randrange(len(part))
            at = rng.randrange(len(words))
            words[at:at] = part[cut // 2 :]
        texts.append(rng.choice([" ", ", ", "\n"]).join(words))
    return texts, items


def test_hits_equal_a_plain_search(spark, documents):
    texts, items = _cases()
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    rows = decontaminate.find_passages(documents(texts), benchmark).orderBy("doc_id").collect()
    assert [(r.n_words, r.hit_words, r.item_ids) for r in rows] == _brute(texts, items)
    by_id = dict((str(i), t) for i, t in items)
    for row, text in zip(rows, texts, strict=True):
        if row.longest:
            n, p, item, q = row.longest
            assert _words(text)[p : p + n] == _words(by_id[item])[q : q + n]


def test_blocks_of_items_give_the_same(spark, documents, monkeypatch):
    texts, items = _cases()
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 300)
    rows = decontaminate.find_passages(documents(texts), benchmark).orderBy("doc_id").collect()
    assert [(r.n_words, r.hit_words, r.item_ids) for r in rows] == _brute(texts, items)


def test_contaminated_documents_go(spark, documents):
    item = " ".join(f"w{i}" for i in range(20))
    texts = [item, item + " x" * 381, item + " x" * 380, None]
    benchmark = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    kept = decontaminate.drop_contaminated(documents(texts), benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]
    assert kept.columns == documents(texts).columns
    assert decontaminate.find_passages(documents([]), benchmark).count() == 0
    assert decontaminate.drop_contaminated(documents(texts), benchmark.limit(0)).count() == 4
