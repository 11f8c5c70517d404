"""Source divergence against sums over every term and every pair."""

import re
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from marquee.llm import divergence
from tests.llm.conftest import DOCUMENTS


def plain(docs, least, top):
    documents, counts, groups = Counter(), Counter(), defaultdict(set)
    for text, lang, source in docs:
        text, lang, source = text or "", lang or "", source or ""
        found = re.findall(r"[^\x00-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        documents.update((lang, t) for t in set(found))
        counts.update((lang, source, t) for t in found)
        groups[lang].add(source)
    out = []
    for lang, sources in groups.items():
        terms = [t for (its, t), n in documents.items() if its == lang and n >= least]
        all_n = {t: sum(counts[lang, s, t] for s in sources) for t in terms}

        def share(n, total):
            return 1 + 1_000_000_000 * (n + 5) // (total + 5 * len(terms))

        whole = {t: share(n, sum(all_n.values())) for t, n in all_n.items()}
        shares = {s: {t: share(counts[lang, s, t], sum(counts[lang, s, x] for x in terms)) for t in terms}
                  for s in sources}
        for s in sources:
            pairs = [(-sum(abs(shares[s][t] - shares[o][t]) for t in terms), o.encode()) for o in sources - {s}]
            over = [(whole[t] - shares[s][t], t.encode()) for t in terms
                    if counts[lang, s, t] and shares[s][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(over)[:top])):
                out += [(lang, s, part, item.decode(), -v, i) for i, (v, item) in enumerate(found, 1)]
    return sorted(out)


def made_up(spark):
    """Made-up documents: uneven sources, nulls, repeated rows, a source and a language without terms."""
    rng = np.random.default_rng(3)
    words = ["été", "Alpha", "beta", "x1y", "z", "gamma"] + [f"w{chr(97 + i)}" for i in range(20)]
    rows = [(" ".join(rng.choice(words[j % 5:], 12)), ["en", "fr", None][j % 3],
             ["a", "a", "b", "c", None][rng.integers(5)]) for j in range(60)]
    rows += [(None, "en", "empty"), ("42 !", "none", "a"), (None, "none", "b"), rows[0], rows[0]]
    return rows, spark.createDataFrame(
        [(i, t, lang, s, 0, "extra") for i, (t, lang, s) in enumerate(rows)], DOCUMENTS)


def test_like_comparing_every_term(spark):
    rows, docs = made_up(spark)
    for least, top in ((5, 50), (12, 2)):
        assert sorted(map(tuple, divergence.audit_sources(docs, least, top).collect())) == plain(rows, least, top)


def test_no_documents(spark):
    assert divergence.audit_sources(spark.createDataFrame([], DOCUMENTS)).count() == 0


@given(st.integers(1, 6), st.integers(0, 5), st.data())
def test_trees_that_share_nodes(trees, depth, data):
    counts = np.array(data.draw(st.lists(st.lists(
        st.integers(-1, 3), min_size=2**depth, max_size=2**depth), min_size=trees, max_size=trees)))
    roots, leaves, levels = divergence.shared_nodes(counts)
    prices = np.array([[0 if n < 0 else 7 * n // (i + 1) for n in leaves] for i in range(trees)])
    full = np.array([[0 if n < 0 else 7 * n // (i + 1) for n in row] for i, row in enumerate(counts)])
    got = divergence.distances(roots, levels, prices, 0, np.arange(trees))
    assert got.tolist() == np.abs(full - full[0]).sum(axis=1).tolist()
    assert len(set(roots)) == len({tuple(row) for row in counts})


def test_several_blocks(spark):
    """More terms than a block has, in two languages that meet within one."""
    def word(i):
        return "".join(chr(97 + i // 26**k % 26) for k in range(4))

    rows = [(" ".join(word(i) for i in range(n)), lang, s)
            for lang, s, n in (("en", "a", 5000), ("en", "b", 3000), ("fr", "a", 100), ("fr", "c", 70))]
    docs = spark.createDataFrame([(i, t, lang, s, 0, "") for i, (t, lang, s) in enumerate(rows)], DOCUMENTS)
    assert sorted(map(tuple, divergence.audit_sources(docs, 1, 9).collect())) == plain(rows, 1, 9)
