"""How far the sources of each language differ in the terms they use.

Each source's counts over the numbered terms of its language are a segment
tree.  Trees are cut into blocks of ``LEAVES`` terms, so that no task needs a
whole one.  Within a block equal subtrees are one node, whichever source they
belong to.  Two sources are compared by walking their trees together from the
root, level by level; a pair of nodes that turns up again is priced only once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.ordering import with_global_position
from marquee.llm.common import join_counted, stored
from marquee.llm.words import LETTERS, coded_words, grouped_texts

#: Terms in a block: a power of two.
LEAVES = 4096
#: Sources that one source is compared with at a time.
AT_ONCE = 256
#: A term's share is counted in parts of a thousand million.
SCALE = 1_000_000_000
#: Occurrences that every term is given besides those seen.
UNSEEN = 5


# ------------------------------------------------------------------ counting


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language, source and term its occurrences and documents; each group
    also has a row without a term, so that groups without any are known."""
    for (lang, source), texts in grouped_texts(batches):
        codes, words = coded_words(texts, LETTERS)
        size = len(words) + 1
        counts = np.bincount(codes, minlength=size)[1:]
        document = np.cumsum(codes == 0)
        documents = np.bincount(np.unique(document * size + codes) % size, minlength=size)[1:]
        terms = pa.concat_arrays([words, pa.nulls(1, pa.string())])
        yield pa.RecordBatch.from_arrays([
            pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
            terms, pa.array(np.append(counts, 0)), pa.array(np.append(documents, 0))],
            ["lang", "source", "term", "n", "docs"])


def share(n: str, total: str, terms: str) -> Column:
    """``1 + floor(SCALE (n + UNSEEN) / (total + UNSEEN terms))``, exactly."""
    def exact(c: Column) -> Column:
        return c.cast("decimal(18,0)")

    whole = F.call_function(
        "div", exact(F.col(n) + UNSEEN) * F.lit(SCALE).cast("decimal(10,0)"),
        exact(F.col(total) + UNSEEN * F.col(terms)))
    return 1 + whole.cast("bigint")


# --------------------------------------------------------------------- trees


def shared_nodes(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """One tree for each row of ``counts``, whose length is a power of two.

    Returns the roots, the counts that leaf nodes stand for, and from the top
    down the two children of every node of a level.  Equal subtrees, within a
    row or between rows, are the same node.
    """
    leaves, nodes = np.unique(counts, return_inverse=True)
    nodes = nodes.reshape(counts.shape)
    levels = []
    while nodes.shape[1] > 1:
        left, right = nodes[:, 0::2], nodes[:, 1::2]
        width = int(nodes.max()) + 1
        made, up = np.unique(left * width + right, return_inverse=True)
        levels.append(np.stack([made // width, made % width], axis=1))
        nodes = up.reshape(left.shape)
    return nodes[:, 0], leaves, levels[::-1]


def distances(roots, levels, prices, one: int, others: np.ndarray) -> np.ndarray:
    """Summed differences of prices between tree ``one`` and each of ``others``.

    ``prices`` has a row per tree and a column per leaf node.
    """
    other, a, b = np.arange(len(others)), np.full(len(others), roots[one]), roots[others]
    steps = []
    for children in levels:
        pairs = children[a], children[b]
        other = np.concatenate([other, other])
        a = np.concatenate([pairs[0][:, 0], pairs[0][:, 1]])
        b = np.concatenate([pairs[1][:, 0], pairs[1][:, 1]])
        width = int(max(a.max(), b.max())) + 1
        met, place = np.unique((other * width + a) * width + b, return_inverse=True)
        other, a, b = met // width // width, met // width % width, met % width
        steps.append(place)
    value = np.abs(prices[one, a] - prices[others[other], b])
    for place in reversed(steps):
        both = value[place]
        value = both[: len(both) // 2] + both[len(both) // 2:]
    return value


def _block_distances(rows: list[dict]) -> Iterator[tuple[str, str, int]]:
    """The distance within a block between all its sources, each pair once."""
    counts = np.full((len(rows), LEAVES), -1, np.int64)  # -1: no term has this place
    for i, row in enumerate(rows):
        counts[i, row["first"]:row["last"] + 1] = 0
        for leaf in row["leaves"]:
            counts[i, leaf["at"]] = leaf["n"]
    roots, leaves, levels = shared_nodes(counts)
    prices = np.array([
        [0 if n < 0 else 1 + SCALE * (n + UNSEEN) // (row["total"] + UNSEEN * row["terms"])
         for n in leaves.tolist()] for row in rows], np.int64)
    for one, row in enumerate(rows):
        for start in range(one + 1, len(rows), AT_ONCE):
            others = np.arange(start, min(start + AT_ONCE, len(rows)))
            for other, value in zip(others, distances(roots, levels, prices, one, others)):
                yield row["source"], rows[other]["source"], int(value)


def _all_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task body: rows come sorted by language and block, one per source.
    Distances are added up over the blocks of a language before they go on."""
    def handed_on(lang: str, sums: dict) -> Iterator[pa.RecordBatch]:
        pairs = list(sums)
        for i in range(0, len(pairs), 10_000):
            some = pairs[i:i + 10_000]
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(some), pa.string()), pa.array([p[0] for p in some], pa.string()),
                pa.array([p[1] for p in some], pa.string()), pa.array([sums[p] for p in some], pa.int64())],
                ["lang", "source", "item", "value"])

    key, held, sums = None, [], {}
    for batch in batches:
        for row in batch.to_pylist():
            its_key = row["lang"], row["block"]
            if its_key != key and held:
                for one, other, value in _block_distances(held):
                    sums[one, other] = sums.get((one, other), 0) + value
                if its_key[0] != key[0] or len(sums) > 1_000_000:
                    yield from handed_on(key[0], sums)
                    sums = {}
                held = []
            key = its_key
            held.append(row)
    if held:
        for one, other, value in _block_distances(held):
            sums[one, other] = sums.get((one, other), 0) + value
        yield from handed_on(key[0], sums)


# --------------------------------------------------------------------- audit


def audit_sources(docs: DataFrame, least_docs: int = 30, top: int = 50) -> DataFrame:
    """How the sources in ``docs`` (``text, lang, source``) differ by language.

    A term counts if at least ``least_docs`` documents of the language have it.
    Every source gives each such term a share (see ``share``).  ``part`` is
    ``pair`` for the summed difference of shares to every other source of the
    language, and ``term`` for the ``top`` terms whose share is further above
    that in the whole language.  Returns ``lang, source, part, item, value, rank``.

    Nulls count as empty texts, languages and sources.  Repeated rows count
    each.  A source without terms is still compared; without terms in the whole
    language all differences are 0.  Ties go by the item's bytes.
    """
    rows = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = stored(
        rows.mapInArrow(_term_counts, "lang string, source string, term string, n bigint, docs bigint")
        .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")),
        "term-counts")
    seen = counts.where("term is not null")
    often = seen.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n")).where(
        F.col("docs") >= least_docs).drop("docs")
    terms = stored(with_global_position(often, [F.col("lang"), F.col("term")], "id"), "terms")
    kept = stored(join_counted(
        seen.select("lang", "source", "term", "n"), terms, ["lang", "term"], "inner", 64), "kept-terms")

    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = stored(
        counts.where("term is null").select("lang", "source").join(langs, "lang", "left")
        .join(totals, ["lang", "source"], "left").fillna(0, ["terms", "lang_total", "total"]), "sources")

    value = share("n", "total", "terms") - share("lang_n", "lang_total", "terms")
    above = kept.where("n > 0").join(groups, ["lang", "source"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), value.alias("value")
    ).where("value > 0")

    at = F.col("id") - 1
    placed = {"block": F.floor(at / LEAVES), "at": (at % LEAVES).cast("int")}
    blocks = terms.withColumns(placed).groupBy("lang", "block").agg(
        F.min("at").alias("first"), F.max("at").alias("last"))
    leaves = kept.withColumns(placed).groupBy("lang", "source", "block").agg(
        F.collect_list(F.struct("at", "n")).alias("leaves"))
    trees = groups.join(blocks, "lang", "left").join(leaves, ["lang", "source", "block"], "left").select(
        "lang", F.coalesce("block", F.lit(-1)).alias("block"), "source", "total", "terms",
        F.coalesce("first", F.lit(0)).alias("first"), F.coalesce("last", F.lit(-1)).alias("last"),
        F.coalesce("leaves", F.array().cast(leaves.schema["leaves"].dataType)).alias("leaves"))
    apart = trees.repartition("lang", "block").sortWithinPartitions("lang", "block", "source").mapInArrow(
        _all_distances, "lang string, source string, item string, value bigint"
    ).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    apart = stored(apart, "distances")
    both = apart.union(apart.select("lang", "item", "source", "value")).select(
        "lang", "source", F.lit("pair").alias("part"), "item", "value")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = above.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return both.withColumn("rank", F.row_number().over(order)).union(ranked)
