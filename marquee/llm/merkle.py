"""Document fingerprints as Merkle trees.

Paragraphs are lines, sections are what blank lines part.  A section's digest
covers its paragraphs' digests and the root covers the sections', so equal
roots mean equal texts and differing branches lead to the edited paragraphs.
Under the paragraphs lie leaves, short runs of words.  The words themselves say
where a leaf ends, so that an inserted word changes only the leaf it is in.  The
share of leaves and roots that two texts have in common tells how alike they are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A word ends a leaf if its hash is a multiple of this power of two, the usual
#: number of words in a leaf, or if it repeats the word before.
LEAF_WORDS = 4
#: Chinese and Japanese write no spaces, so each character counts as a word;
#: longer strings than 20 characters are several words.
WORD = r"[\u3040-\u30ff\u3400-\u9fff]|[^\s\u3040-\u30ff\u3400-\u9fff]{1,20}"
#: Rows per range of ids when neighbours are paired.
RANGE_ROWS = 10_000


def tree(text: Column) -> Column:
    """Per section its ``digest`` and those of its ``paragraphs``."""
    def section(part: Column) -> Column:
        return F.transform(F.split(part, "\n"), lambda p: F.sha2(p, 256))

    paragraphs = F.transform(F.split(text, "\n(?=\n)"), section)
    return F.transform(paragraphs, lambda p: F.struct(
        F.sha2(F.array_join(p, ""), 256).alias("digest"), p.alias("paragraphs")))


def root(sections: Column) -> Column:
    return F.sha2(F.array_join(F.transform(sections, lambda s: s["digest"]), ""), 256)


def _with(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _leaves(paragraph: Column) -> Column:
    def ends(words: Column) -> Column:
        last = F.size(words) - 1
        return F.filter(F.transform(words, lambda w, i: F.when(
            (F.xxhash64(w).bitwiseAND(LEAF_WORDS - 1) == 0) | (i == last) | (w == F.get(words, i - 1)), i)),
            lambda i: i.isNotNull())

    def runs(words: Column, ends: Column) -> Column:
        def run(end: Column, i: Column) -> Column:
            start = F.coalesce(F.get(ends, i - 1), F.lit(-1)) + 1
            return F.xxhash64(F.array_join(F.slice(words, start + 1, end - start + 1), " "))
        return F.transform(ends, run)

    return _with(F.regexp_extract_all(paragraph, F.lit(WORD), F.lit(0)),
                 lambda words: _with(ends(words), lambda e: runs(words, e)))


def nodes(text: Column, top: Column) -> Column:
    """32-bit digests of the root ``top`` and of the text's different leaves."""
    leaves = F.flatten(F.transform(F.split(text, "\n"), _leaves))
    return F.array_distinct(F.transform(
        F.concat(F.array(F.xxhash64(top)), leaves), lambda h: h.bitwiseAND(0xFFFFFFFF)))


def fingerprint(top: Column, digests: Column) -> Column:
    """Root and nodes as text: 64 hex digits, a colon, 8 digits a node."""
    return F.concat(top, F.lit(":"), F.array_join(
        F.transform(digests, lambda h: F.lpad(F.lower(F.hex(h)), 8, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Share of nodes, between 0 and 1, that two texts have in common: 1 only
    if their roots are equal."""
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def edited_branches(a: Column, b: Column) -> Column:
    """Where two trees differ: (section, paragraph), both from 0.  Sections of
    equal digest are passed over whole."""
    def paragraphs(x: Column, y: Column) -> Column:
        same = F.arrays_zip(x["paragraphs"].alias("x"), y["paragraphs"].alias("y"))
        return F.when(x["digest"].eqNullSafe(y["digest"]), F.array().cast("array<boolean>")).otherwise(
            F.transform(
                F.when(x.isNull(), F.transform(y["paragraphs"], lambda _: F.lit(True)))
                .when(y.isNull(), F.transform(x["paragraphs"], lambda _: F.lit(True)))
                .otherwise(F.transform(same, lambda p: ~p["x"].eqNullSafe(p["y"]))), lambda d: d))

    marks = F.zip_with(a, b, paragraphs)
    found = F.transform(marks, lambda section, s: F.filter(
        F.transform(section, lambda differs, p: F.when(
            differs, F.struct(s.alias("section"), p.alias("paragraph")))), lambda x: x.isNotNull()))
    return F.flatten(found)


def _range_of(value: Column, starts: list[int]) -> Column:
    """Index of the last of the sorted ``starts`` up to ``value``; 0 for smaller and
    null values.  They are searched in blocks: first for the block, then within it."""
    size = math.isqrt(len(starts)) + 1
    blocks = [starts[i : i + size] for i in range(0, len(starts), size)] or [[0]]

    def up_to(given: Column) -> Column:
        return F.size(F.filter(given, lambda s: s <= value))

    block = up_to(F.lit([b[0] for b in blocks]).cast("array<bigint>")) - 1
    inside = F.get(F.array(*[F.lit(b).cast("array<bigint>") for b in blocks]), F.greatest(block, F.lit(0)))
    return F.greatest(F.greatest(block, F.lit(0)) * size + up_to(inside) - 1, F.lit(0))


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``next_text``, that of the next document by
    ascending doc_id; after the last comes the first.

    Documents are dealt by ranges of ids.  The first one of a range also goes
    to the range before, so every pair meets in one place and texts move once.
    """
    docs = docs.select(
        F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    # Every range starts with an id that exists, the first one with the smallest.
    ids = docs.select("doc_id").where("doc_id is not null").repartitionByRange(
        docs.count() // RANGE_ROWS + 1, "doc_id")
    starts = sorted(r[1] for r in ids.groupBy(F.spark_partition_id()).agg(F.min("doc_id")).collect())
    place = _range_of(F.col("doc_id"), starts)
    own = F.struct(place.alias("range"), F.lit(0).alias("guest"))
    last = max(len(starts) - 1, 0)
    before = F.struct(F.when(place == 0, last).otherwise(place - 1).alias("range"), F.lit(1).alias("guest"))
    is_start = F.coalesce(F.col("doc_id").isin(starts), F.lit(False)) if starts else F.lit(True)
    dealt = docs.select(
        "doc_id", "text",
        F.explode(F.when(is_start, F.array(own, before)).otherwise(F.array(own))).alias("to"))
    order = Window.partitionBy("to.range").orderBy("to.guest", "doc_id")
    return dealt.withColumn("next_text", F.lead("text").over(order)).where("to.guest = 0").drop("to")


def with_edited_text(pairs: DataFrame) -> DataFrame:
    """``edited``: the text with its last quarter replaced by as many first
    characters of ``next_text``, or all of it where that is shorter."""
    size = F.length("text")
    moved = F.floor(size / 4).cast("int")
    return pairs.withColumn("edited", F.concat(
        F.substring("text", F.lit(1), size - moved), F.substring("next_text", F.lit(1), moved)))
