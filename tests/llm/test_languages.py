"""Language identification: sums over segmentations against listing them all,
held-out accuracy on the given documents, and odd rows."""

from math import log, prod

import numpy as np
import pyarrow as pa
import pytest

from marquee.llm import languages
from tests.llm.conftest import DOCUMENTS

PIECES = [b" ", b" a", b"a", b"ab", b"b", b"ba", b"c", b"\xc3", b"\xa9", b"\xc3\xa9"]


def segmentations(text):
    if not text:
        yield []
    for piece in PIECES:
        if text.startswith(piece):
            for rest in segmentations(text[len(piece):]):
                yield [piece, *rest]


def test_all_segmentations_count():
    chances = np.random.default_rng(1).dirichlet(np.ones(len(PIECES)), 2).T
    words, lang, weight = ["abba", "a", "é", "cabab", "bbbb"], np.array([0, 1, 0, 1, 1]), np.arange(1.0, 6)
    automaton = languages._automaton(b"\n".join(PIECES))
    data, word, start, size = languages._parts(pa.array(words))
    got, _ = languages._segment(data, start, size, automaton, chances)
    one, expected = languages._segment(data, start, size, automaton, chances, lang[word], weight[word])
    want = np.zeros((len(PIECES), 2))
    for i, w in enumerate(words):
        ways = list(segmentations(b" " + w.encode()))
        for k in range(2):
            each = [prod(chances[PIECES.index(p), k] for p in way) for way in ways]
            assert got[i, k] == pytest.approx(log(sum(each)))
            if k == lang[i]:
                assert one[i, 0] == pytest.approx(log(sum(each)))
                for way, chance in zip(ways, each):
                    for p in way:
                        want[PIECES.index(p), k] += weight[i] * chance / sum(each)
    assert np.allclose(expected.reshape(want.shape), want)


def test_long_words_are_taken_whole():
    words = ["ab" * 100, "", "a" * 31, "a" * 32]
    data, word, start, size = languages._parts(pa.array(words))
    parts = [bytes(data[i:i + n]) for i, n in zip(start, size)]
    assert [b"".join(p for p, w in zip(parts, word) if w == i) for i in range(4)] == [
        b" " + w.encode() for w in words]
    assert max(map(len, parts)) == languages.LONGEST


@pytest.fixture(scope="module")
def pieces(tmp_path_factory):
    """A made-up rank file: frequent parts of words, and some that no lower-case word has."""
    from base64 import b64encode

    path = tmp_path_factory.mktemp("ranks") / "ranks"
    parts = [b" the", b"ing", b"tion", b"er", b" de", b"que", b"ci\xc3\xb3n", b"ich", b"UP", b"  ", b"a1"]
    path.write_bytes(b"".join(b64encode(p) + b" %d\n" % i for i, p in enumerate(parts)))
    return languages.read_pieces(str(path))


def test_held_out_documents(spark, small, pieces):
    assert b"UP" not in pieces and b"a1" not in pieces and b" the" in pieces and b"\xff" in pieces
    docs = spark.read.parquet(f"{small}/documents.parquet")
    found = languages.identify_languages(docs, pieces).where("held_out").join(docs, "doc_id")
    right, n = found.selectExpr("sum(int(lang = lang_pred))", "count(*)").first()
    assert n > 20 and right >= 0.95 * n


def test_odd_rows(spark, pieces):
    texts = [None, "", "12 — !?", "the thing " * 20_000, "the thing", "the thing", "x" * 5000]
    docs = spark.createDataFrame(
        [(i % 6, t, lang, "", 0, "extra") for i, (t, lang) in enumerate(zip(texts, ["en", None, "fr", "en"] * 2))],
        DOCUMENTS)
    rows = languages.identify_languages(docs, pieces).collect()
    assert len(rows) == len(texts)
    assert sorted(r.lang_pred for r in rows)[-3:] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in rows)
    unlabelled = docs.drop("lang").selectExpr("*", "string(null) lang")
    assert {r.lang_pred for r in languages.identify_languages(unlabelled, pieces).collect()} == {"und"}
    assert languages.identify_languages(docs.limit(0), pieces).count() == 0
