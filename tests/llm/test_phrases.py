"""Collocations against a count of every phrase, and filters read back whole."""

import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from marquee.llm import phrases
from tests.llm.conftest import DOCUMENTS


def plain(docs, least, top):
    words, found = Counter(), Counter()
    for text, lang in docs:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", text):
            row = re.findall(r"[^\x20\x09]+", piece)
            words.update((lang or "und") for _ in row)
            found.update((lang or "und", tuple(row[i:i + n]))
                         for n in (1, 2, 3) for i in range(len(row) - n + 1))
    often = {k: f for k, f in found.items() if len(k[1]) > 1 and f >= least}
    rows = []
    for (lang, phrase), a in often.items():
        inside = [f for (other, longer), f in often.items() if other == lang and len(longer) > len(phrase)
                  and phrase in (longer[:2], longer[1:])]
        if any(100 * f >= 50 * a for f in inside):
            continue
        cuts = []
        for k in range(1, len(phrase)):
            left, right = found[lang, phrase[:k]], found[lang, phrase[k:]]
            cuts.append((1_000_000 * a * a // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        rows.append((lang, -score, -a, " ".join(phrase).encode(), left, right))
    out, ranks = [], Counter()
    for lang, score, a, phrase, left, right in sorted(rows):
        ranks[lang] += 1
        if ranks[lang] <= top:
            out.append((lang, ranks[lang], phrase.decode(), -a, left, right, words[lang], -score))
    return out


#: Made-up texts: nulls, repeated rows, phrases over breaks, other scripts, a control character in a word.
TEXTS = [
    (None, "en"), ("", None), ("New York is big. New York is old", "en"), ("new york\tis new,york is", "en"),
    ("a a a a a a a", "fr"), ("été à Paris! Été à Paris; été À Paris", "fr"), ("x\x1cy z x\x1cy z\x0bx\x1cy", None),
    ("one two three four one two three one two", "und"), ("one two three", None), ("is big is big is", "en"),
] * 3


@pytest.mark.parametrize("per_filter", [1 << 24, 4])
def test_like_counting_every_phrase(spark, monkeypatch, per_filter):
    monkeypatch.setattr(phrases, "PER_FILTER", per_filter)
    docs = spark.createDataFrame(
        [(i, t, lang, "made up", 0, "extra") for i, (t, lang) in enumerate(TEXTS)], DOCUMENTS)
    for least, top in ((2, 2000), (6, 3)):
        got = [tuple(r) for r in phrases.mine_phrases(docs, least, top).orderBy("lang", "rank").collect()]
        assert got == plain(TEXTS, least, top) and got


def test_no_documents(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], DOCUMENTS)).count() == 0


@given(st.integers(1, 2**42 - 1), st.data())
def test_packing_can_be_undone(most, data):
    packing = phrases.Packing(most)
    ids = data.draw(st.lists(st.tuples(*[st.integers(0, most)] * 3), min_size=1, max_size=20))
    a, b, c = np.array(ids, np.uint64).T
    packed = packing.pack(a, b, c)
    assert all((half <= packing.mask).all() for half in packed)
    assert [tuple(map(int, r)) for r in zip(*packing.unpack(*packed))] == ids


@given(st.integers(1, 63), st.data())
def test_filters_keep_everything(width, data):
    key = st.tuples(st.integers(0, 2**width - 1), st.integers(0, 2**63))
    entries = data.draw(st.dictionaries(key, st.one_of(st.integers(1, 400), st.just(2**60)), min_size=1, max_size=60))
    high, low = (np.array(x, np.uint64) for x in zip(*entries))
    table = phrases.summed(high, low, np.array(list(entries.values()), np.int64))
    again = phrases.read_filter(phrases.write_filter(*table, width), width)
    assert {(int(h), int(x)): int(n) for h, x, n in zip(*again)} == entries


def test_scores_beyond_64_bits(spark):
    row = spark.range(1).selectExpr("90000000000000L a", "100000000000000L l", "95000000000001L r")
    score = row.select(phrases._score("a", row.l, row.r)).first()[0]
    assert score == 1_000_000 * (9 * 10**13)**2 // (10**14 * 95000000000001)


def test_rank_ties_go_by_bytes(spark):
    texts = [" ".join(p) for p in product(["zé", "ze", "zz"], ["b"])] * 2
    docs = spark.createDataFrame([(i, t, "x", "", 0, "") for i, t in enumerate(texts)], DOCUMENTS)
    assert [r.phrase for r in phrases.mine_phrases(docs, 2).orderBy("rank").collect()] == ["ze b", "zz b", "zé b"]
