"""Repeated lines against a comparison of every pair of lines."""

from __future__ import annotations

import random

import pyarrow as pa

from marquee.llm import lines


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, c in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, d in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (c != d))
    return row[-1]


def _edited(rng, text, times):
    for _ in range(times):
        i = rng.randrange(len(text) + 1)
        text = text[:i] + rng.choice(["", "x", "é"]) + text[i + rng.randrange(2) :]
    return text


def test_banded_distance_equals_the_full_table():
    rng = random.Random(1)
    for _ in range(3000):
        a = "".join(rng.choices("abé", k=rng.randrange(12)))
        b = _edited(rng, a, rng.randrange(6)) if rng.random() < 0.8 else a[::-1]
        for edits in (0, 1, 2, 3):
            assert lines.within_edits(a, b, edits) == (_distance(a, b) <= edits), (a, b, edits)


def test_probes_meet_every_close_line():
    rng = random.Random(2)
    for _ in range(2000):
        a = "".join(rng.choices("abcd", k=rng.randrange(4, 30)))
        b = _edited(rng, a, rng.randrange(4))
        for edits in (1, 2, 3):
            short, long = sorted([a, b], key=len)
            if len(short) <= edits or _distance(a, b) > edits:
                continue
            index = {(len(short) * (edits + 1) + i, short[s:e])
                     for i, (s, e) in enumerate(lines.segments(len(short), edits))}
            assert index & {(seed, long[s:e]) for seed, s, e in lines.probes(len(long), edits)}


def test_first_of_every_class_stays(spark, documents):
    rng = random.Random(3)
    base = ["".join(rng.choices("abcdefgh ", k=rng.choice([30, 45, 200]))) for _ in range(25)]
    texts = [None, "", "short\nshort", "\n\n", "shorts\n \n ", "new\nshort"]
    for _ in range(60):
        texts.append("\n".join(
            _edited(rng, rng.choice(base), rng.choice([0, 0, 1, 2, 9])) for _ in range(rng.randrange(1, 5))))
    places = [(d, p, t) for d, text in enumerate(texts) for p, t in enumerate((text or "").split("\n"))
              if t.strip()]
    group = list(range(len(places)))
    near = [[j for j, q in enumerate(places) if p[2] == q[2] or min(len(p[2]), len(q[2])) >= lines.MIN_CHARS
             and _distance(p[2], q[2]) <= 2] for p in places]
    while (new := [min(group[j] for j in row) for row in near]) != group:
        group = new
    gone = {(p[0], p[1]) for i, p in enumerate(places) if group[i] != i}
    cleaned = lines.dedupe_lines(documents(texts)).orderBy("doc_id").collect()
    assert {(r.doc_id, x.place) for r in cleaned for x in r.removed or []} == gone >= {(2, 1), (5, 1)}
    for row, text in zip(cleaned, texts, strict=True):
        want = text and "\n".join(t for p, t in enumerate(text.split("\n")) if (row.doc_id, p) not in gone)
        assert row.text == want and row.n_chars == (None if want is None else len(want))
    assert lines.dedupe_lines(documents([])).count() == 0


def test_long_lines_with_other_words_repeat(spark, documents):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(500)]
    kept, gone = [], []
    for size in (20, 59, 150):
        line = rng.choices(words, k=size)
        for edits, into in ((0, kept), (size // lines.RUN - 1, gone), (size // lines.RUN, kept)):
            other = list(line)
            for i in range(edits):
                other[(i + 1) * size // (edits + 1)] = f"replaced{edits}x{i}"
            into.append(" ".join(other))
    # The third line of each size is close to neither of the others.
    found = lines.dedupe_lines(documents(kept + gone)).where("removed is not null").collect()
    assert {r.doc_id for r in found} == set(range(len(kept), len(kept + gone)))


def test_close_long_lines_share_a_run():
    rng = random.Random(5)
    for _ in range(500):
        a = [str(rng.randrange(50)) for _ in range(rng.randrange(20, 90))]
        b = list(a)
        for _ in range(lines.word_edits(len(a))):
            i = rng.randrange(len(b))
            b[i : i + rng.randrange(2)] = rng.choice([[], ["new"]])
        if _distance(a, b) <= lines.word_edits(min(len(a), len(b))):
            keys, own = lines.word_keys([a, b])
            assert set(keys[own == 0]) & set(keys[own == 1])


def test_close_lines_share_a_key():
    rng = random.Random(6)
    for _ in range(500):
        a = "".join(rng.choices("abcd é", k=rng.randrange(10, 60)))
        b = _edited(rng, a, rng.randrange(3))
        keys, own = lines.substring_keys(["before", a, b], 2)
        first, second = ({int(k) for k in keys[own == i]} for i in (1, 2))
        # One of them put the key in, the other did so too or probes it.
        assert any(k & ~1 in first | second for k in {k & ~1 for k in first} & {k & ~1 for k in second})
        assert len(keys[own == 1]) == len(first)


def test_lines_that_meet_often_are_compared_once(monkeypatch):
    words = [f"word{i}" for i in range(40)]
    texts = [" ".join(words), " ".join(words[::-1])]
    compared = []
    monkeypatch.setattr(lines, "within_edits", lambda a, b, edits: compared.append(edits))
    met = pa.RecordBatch.from_pydict({"met": [1, 1, 3, 3, 5, 5], "line": [7, 8] * 3, "text": texts * 3})
    assert sum(b.num_rows for b in lines._links(iter([met]), 2)) == 0
    assert compared == [3]
