"""Merkle fingerprints: equality, likeness, located edits and neighbours."""

from __future__ import annotations

import re

import xxhash
from pyspark.sql import functions as F

from marquee.llm import merkle

TEXTS = ["one two three\nfour five\n\nsix seven", None, "", "é" * 9, "a b c d e f g h", "a b c d e f x y",
         "one two three\nfour five\n\nsix seven", "w " * 30_000]


def test_next_and_edited_texts(spark, documents, monkeypatch):
    monkeypatch.setattr(merkle, "RANGE_ROWS", 3)
    rows = merkle.with_edited_text(merkle.with_next_text(documents(TEXTS, first=5))).orderBy("doc_id").collect()
    texts = [t or "" for t in TEXTS]
    assert [r.text for r in rows] == texts
    assert [r.next_text for r in rows] == texts[1:] + texts[:1]
    for row in rows:
        k = len(row.text) // 4
        assert row.edited == row.text[: len(row.text) - k] + row.next_text[:k]
    assert merkle.with_next_text(documents([])).count() == 0
    assert merkle.with_next_text(documents(["x"])).first().next_text == "x"


def plain_nodes(text: str) -> set:
    """The whole text, for the root, and its leaves as tuples of words."""
    found = {text}
    for paragraph in text.split("\n"):
        leaf, before = [], None
        for word in re.findall(merkle.WORD, paragraph):
            leaf.append(word)
            if xxhash.xxh64_intdigest(word.encode(), 42) % merkle.LEAF_WORDS == 0 or word == before:
                found.add(tuple(leaf))
                leaf = []
            before = word
        found |= {tuple(leaf)} if leaf else set()
    return found


def test_roots_and_likeness(spark, documents):
    words = [f"word{i}" for i in range(400)]
    texts = [*TEXTS, " ".join(words), " ".join(["new", *words]), " ".join([*words[:-1], "end"]),
             " ".join(words * 50), " ".join(words * 50 + ["end"]), "日本語の文章です。" * 3, "\n \n"]
    text = F.coalesce("text", F.lit(""))
    rows = documents(texts).select("doc_id", text.alias("text"), merkle.root(merkle.tree(text)).alias("root"))
    rows = rows.select("doc_id", "root", merkle.nodes(F.col("text"), F.col("root")).alias("n")).cache()
    root = {r.doc_id: r.root for r in rows.collect()}
    assert root[0] == root[6] and root[1] == root[2] and len(set(root.values())) == len(texts) - 2
    pairs = rows.alias("a").crossJoin(rows.alias("b")).select(
        F.col("a.doc_id"), F.col("b.doc_id"), merkle.likeness(F.col("a.n"), F.col("b.n")))
    near = {(a, b): v for a, b, v in pairs.collect()}
    plain = [plain_nodes(t or "") for t in texts]
    for (a, b), value in near.items():
        assert abs(value - len(plain[a] & plain[b]) / len(plain[a] | plain[b])) < 1e-9
        assert (value == 1) == (root[a] == root[b])
    first = len(TEXTS)
    assert near[first, first + 1] > 0.9 and near[first, first + 2] > 0.9


def test_edits_are_located(spark):
    cases = [("a\nb\n\nc", "a\nb\n\nc", []), ("a\nb\n\nc", "a\nX\n\nc", [(0, 1)]),
             ("a\nb\n\nc\nd", "a\nb\n\nc\nX", [(1, 2)]), ("a", "a\nb", [(0, 1)]), ("", "a", [(0, 0)]),
             ("a\n\nb", "a", [(1, 0), (1, 1)])]
    rows = spark.createDataFrame([(i, a, b) for i, (a, b, _) in enumerate(cases)], "i int, a string, b string")
    found = rows.select("i", merkle.edited_branches(
        merkle.tree(F.col("a")), merkle.tree(F.col("b")))).orderBy("i").collect()
    assert [[tuple(x) for x in r[1]] for r in found] == [want for _, _, want in cases]
