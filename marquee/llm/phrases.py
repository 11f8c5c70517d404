"""Collocations: phrases whose words keep company more than chance explains.

Documents become word numbers a few megabytes at a time, each block with its
own list of words.  The lists are joined with the vocabulary (words that are
frequent enough to be in a phrase), so every block learns the numbers of its
words without any task holding the whole vocabulary.

Phrases are then counted in counting quotient filters.  The packed numbers of
up to three words are permuted by an invertible function, which spreads them
evenly.  The leading bits choose the filter and the slot in it (the quotient);
the filter keeps all remaining bits (the remainder) and a small counter.  As
nothing is cut off, counts are exact and phrases are read back out of the
filters.  Every task sends sorted filters, which are merged by leading bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.ordering import with_global_position
from marquee.llm.common import column, join_counted, stored
from marquee.llm.words import PHRASES, coded_words, grouped_texts

#: Phrases counted before a task hands on its filters.
AT_ONCE = 1 << 21
#: Phrases, repeats included, for which one more filter is used.
PER_FILTER = 1 << 22
#: Parts in which the phrases of a language are ranked at first.
PARTS = 256
#: A counter of one byte; this value means that the count stands in the list behind.
LARGE = 255

_BLOCKS = "block bigint, lang string, n_words bigint, words array<string>, counts array<bigint>, codes binary"


# ------------------------------------------------------- packing and filters


class Packing:
    """Three word numbers of up to ``bits`` bits as two halves of equal width,
    scrambled by three invertible rounds that change one half by the other."""

    def __init__(self, most: int) -> None:
        self.part = max(1, (int(most).bit_length() + 1) // 2)  # half a word number
        self.width = 3 * self.part  # of each half
        self.mask = np.uint64((1 << self.width) - 1)

    def _mixed(self, half: np.ndarray, step: int) -> np.ndarray:
        x = (half + np.uint64(step)) * np.uint64(0x9E3779B97F4A7C15)
        x ^= x >> np.uint64(32)
        x *= np.uint64(0xD6E8FEB86659FD93)
        return (x ^ (x >> np.uint64(29))) & self.mask

    def pack(self, a: np.ndarray, b: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        part = np.uint64(self.part)
        high = (a << part) | (b >> part)
        low = ((b & ((np.uint64(1) << part) - np.uint64(1))) << (part + part)) | c
        high = high ^ self._mixed(low, 1)
        low = low ^ self._mixed(high, 2)
        return high ^ self._mixed(low, 3), low

    def unpack(self, high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        high = high ^ self._mixed(low, 3)
        low = low ^ self._mixed(high, 2)
        high = high ^ self._mixed(low, 1)
        part = np.uint64(self.part)
        few = (np.uint64(1) << part) - np.uint64(1)
        b = ((high & few) << part) | (low >> (part + part))
        return high >> part, b, low & ((np.uint64(1) << (part + part)) - np.uint64(1))


def summed(high: np.ndarray, low: np.ndarray, counts: np.ndarray | None = None) -> tuple:
    """Each different pair once, in order, with the sum of its counts (or of its rows)."""
    order = np.lexsort((low, high))
    high, low = high[order], low[order]
    first = np.flatnonzero(np.r_[len(high) > 0, (high[1:] != high[:-1]) | (low[1:] != low[:-1])])
    if counts is None:
        counts = np.diff(first, append=len(high))
    elif len(first):
        counts = np.add.reduceat(counts[order], first)
    return high[first], low[first], counts


def write_filter(high: np.ndarray, low: np.ndarray, counts: np.ndarray, width: int) -> bytes:
    """A filter of sorted pairs, whose high halves have ``width`` free bits:
    how many entries each slot has, their remainders and their counters."""
    slots = min(width, max(0, len(high).bit_length() - 1))
    free = np.uint64(width - slots)
    runs = np.bincount((high >> free).astype(np.int64), minlength=1 << slots)
    rest = high & ((np.uint64(1) << free) - np.uint64(1))
    wide = counts >= LARGE
    runs = runs.astype(np.min_scalar_type(int(runs.max())))
    return b"".join([
        bytes([slots, runs.itemsize]), len(high).to_bytes(8, "little"), runs.tobytes(),
        _narrow(rest), _narrow(low), np.where(wide, LARGE, counts).astype(np.uint8).tobytes(),
        counts[wide].astype(np.int64).tobytes()])


def read_filter(data: bytes, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    slots, size, n = data[0], data[1], int.from_bytes(data[2:10], "little")
    at = 10 + (size << slots)
    runs = np.frombuffer(data, f"u{size}", 1 << slots, 10)
    rest, at = _widened(data, at, n)
    low, at = _widened(data, at, n)
    counts = np.frombuffer(data, np.uint8, n, at).astype(np.int64)
    counts[counts == LARGE] = np.frombuffer(data, np.int64, offset=at + n)
    slot = np.repeat(np.arange(1 << slots, dtype=np.uint64), runs)
    return (slot << np.uint64(width - slots)) | rest, low, counts


def _narrow(values: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest needs."""
    size = (int(values.max()).bit_length() + 7) // 8 if len(values) else 0
    return bytes([size]) + values.view(np.uint8).reshape(-1, 8)[:, :size].tobytes()


def _widened(data: bytes, at: int, n: int) -> tuple[np.ndarray, int]:
    size = data[at]
    out = np.zeros((n, 8), np.uint8)
    out[:, :size] = np.frombuffer(data, np.uint8, n * size, at + 1).reshape(n, size)
    return out.view(np.uint64).reshape(-1), at + 1 + n * size


# ------------------------------------------------------------------ counting


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as word numbers, some megabytes of one language at a time."""
    block = TaskContext.get().partitionId() << 32
    for (lang,), texts in grouped_texts(batches):
        codes, words = coded_words(texts, PHRASES)
        counts = np.bincount(codes, minlength=len(words) + 1)[1:]
        codes = codes.astype(np.uint16 if len(words) < 1 << 16 else np.uint32)
        yield pa.RecordBatch.from_arrays([
            pa.array([block]), pa.array([lang], pa.string()), pa.array([int(counts.sum())]),
            pa.array([words], pa.list_(pa.string())), pa.array([counts], pa.list_(pa.int64())),
            pa.array([codes.tobytes()], pa.binary())],
            ["block", "lang", "n_words", "words", "counts", "codes"])
        block += 1


def _phrases_of(codes: bytes, n_words: int, at: np.ndarray, ids: np.ndarray) -> list[np.ndarray]:
    """The word numbers of every phrase of two or three vocabulary words in a
    block; the third is 0 in phrases of two."""
    local = np.frombuffer(codes, np.uint16 if n_words < 1 << 16 else np.uint32)
    known = np.zeros(n_words + 1, np.uint64)
    known[at + 1] = ids
    a = np.concatenate([known[local], np.zeros(2, np.uint64)])
    b, c, a = a[1:-1], a[2:], a[:-2]
    two = (a > 0) & (b > 0)
    three = two & (c > 0)
    nothing = np.zeros(int(two.sum()), np.uint64)
    return [np.concatenate(x) for x in ((a[two], a[three]), (b[two], b[three]), (nothing, c[three]))]


def _count_phrases(packing: Packing, leading: int):
    """Task body: filters of the phrases in coded blocks, by leading bits."""
    rest = packing.width - leading

    def handed_on(held: list) -> Iterator[pa.RecordBatch]:
        high, low = (np.concatenate(x) for x in zip(*held))
        held.clear()
        high, low, counts = summed(high, low)
        leads = (high >> np.uint64(rest)).astype(np.int64)
        starts = np.flatnonzero(np.diff(leads, prepend=-1))
        within = high & ((np.uint64(1) << np.uint64(rest)) - np.uint64(1))
        filters = [write_filter(within[i:j], low[i:j], counts[i:j], rest)
                   for i, j in zip(starts, np.append(starts[1:], len(leads)))]
        for i in range(0, len(filters), 256):
            yield pa.RecordBatch.from_arrays(
                [pa.array(leads[starts[i:i + 256]]), pa.array(filters[i:i + 256], pa.binary())],
                ["lead", "filter"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in range(batch.num_rows):
                ids = batch.column("ids")[row].values
                a, b, c = _phrases_of(
                    batch.column("codes")[row].as_py(), batch.column("n_listed")[row].as_py(),
                    ids.field("at").to_numpy(), ids.field("id").to_numpy().astype(np.uint64))
                held.append(packing.pack(a, b, c))
                size += len(a)
                if size >= AT_ONCE:
                    yield from handed_on(held)
                    size = 0
        if size:
            yield from handed_on(held)

    return count


def _merge_filters(packing: Packing, leading: int, least: int):
    """Task body: filters that come sorted by their leading bits are merged,
    and phrases counted at least ``least`` times are read back out of them."""
    rest = packing.width - leading

    def merged(held: list) -> tuple:
        return summed(*(np.concatenate(x) for x in zip(*held)))

    def found(lead: int, held: list) -> pa.RecordBatch:
        high, low, counts = merged(held)
        often = counts >= least
        ids = packing.unpack(high[often] | (np.uint64(lead) << np.uint64(rest)), low[often])
        return pa.RecordBatch.from_arrays(
            [*(pa.array(i.astype(np.int64)) for i in ids), pa.array(counts[often])],
            ["a", "b", "c", "f"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lead, held, new = None, [], 0
        for batch in batches:
            for its_lead, data in zip(column(batch, "lead"), batch.column("filter")):
                if its_lead != lead:
                    if held:
                        yield found(lead, held)
                    lead, held, new = int(its_lead), [], 0
                held.append(read_filter(data.as_py(), rest))
                new += len(held[-1][0])
                if new > max(AT_ONCE, len(held[0][0])):
                    held, new = [merged(held)], 0
        if held:
            yield found(lead, held)

    return merge


def count_phrases(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Exact counts per language: all words (``lang, n``), frequent words
    (``lang, word, f, id``) and frequent phrases of two or three words
    (``a, b, c, f``, as word ids; ``c`` is 0 in phrases of two)."""
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    blocks = stored(texts.mapInArrow(_blocks, _BLOCKS), "word-blocks")
    totals = blocks.groupBy("lang").agg(F.sum("n_words").alias("n"))
    listed = blocks.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("w")).select(
        "lang", F.col("w.words").alias("word"), F.col("w.counts").alias("f"))
    frequent = listed.groupBy("lang", "word").agg(F.sum("f").alias("f")).where(F.col("f") >= least)
    words = stored(with_global_position(frequent, [F.col("lang"), F.col("word")], "id"), "vocabulary")

    most, occurrences = words.agg(
        F.coalesce(F.max("id"), F.lit(0)), F.coalesce(F.sum("f"), F.lit(0))).first()
    packing = Packing(most)
    leading = min(packing.width, max(0, (2 * int(occurrences) // PER_FILTER).bit_length()))
    ids = (
        blocks.select("block", "lang", F.posexplode("words").alias("at", "word"))
        .join(words.select("lang", "word", "id"), ["lang", "word"])
        .groupBy("block").agg(F.collect_list(F.struct("at", "id")).alias("ids"))
    )
    coded = blocks.select("block", F.size("words").alias("n_listed"), "codes").join(ids, "block")
    filters = coded.select("n_listed", "codes", "ids").mapInArrow(
        _count_phrases(packing, leading), "lead bigint, filter binary")
    phrases = filters.repartition("lead").sortWithinPartitions("lead").mapInArrow(
        _merge_filters(packing, leading, least), "a bigint, b bigint, c bigint, f bigint")
    return totals, words, stored(phrases, "phrases")


# ------------------------------------------------------------------- scoring


def _score(a: str, left: Column, right: Column) -> Column:
    """``floor(1000000 a a / (left right))``, in decimals, which hold the products."""
    def exact(c: Column) -> Column:
        return c.cast("decimal(15,0)")

    return F.call_function(
        "div", F.lit(1_000_000).cast("decimal(7,0)") * exact(F.col(a)) * exact(F.col(a)),
        exact(left) * exact(right)).cast("bigint")


def mine_phrases(
    docs: DataFrame, least: int = 10, top: int = 2000, contained_percent: int = 50
) -> DataFrame:
    """The ``top`` collocations of every language in ``docs`` (``text``, ``lang``).

    A phrase has two or three words and occurs at least ``least`` times.  Its
    score is that of its weakest cut in two: how often the phrase occurs,
    squared, against how often the two parts occur.  A phrase inside a longer
    one that has ``contained_percent`` of its occurrences is left out.

    Returns ``lang, rank, phrase, a, l, r, n, score``: occurrences of the phrase,
    of the two parts and of all words.  Null texts count as empty, null languages
    as ``und``; repeated rows count each; no documents give no rows; other
    columns are ignored.  Ties go by occurrences, then by the phrase's bytes.
    """
    totals, words, phrases = count_phrases(docs, least)
    one = words.select("id", "lang", "word", "f")
    two = phrases.where("c = 0").select("a", "b", F.col("f").alias("ab"))
    first = one.select(F.col("id").alias("a"), "lang", F.col("word").alias("word_a"), F.col("f").alias("fa"))
    second = one.select(F.col("id").alias("b"), F.col("word").alias("word_b"), F.col("f").alias("fb"))
    two = stored(join_counted(join_counted(two, first, "a", "inner", 64), second, "b", "inner", 64), "pairs")
    three = phrases.where("c > 0").select("a", "b", "c", "f")
    head = two.select("a", "b", "lang", "ab", "fa", F.concat_ws(" ", "word_a", "word_b").alias("phrase_ab"))
    tail = two.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("ab").alias("bc"),
                      F.col("word_b").alias("word_c"), F.col("fb").alias("fc"))
    three = stored(join_counted(
        join_counted(three, head, ["a", "b"], "inner", 96), tail, ["b", "c"], "inner", 96), "triples")

    longer = three.select("a", "b", "f").union(three.select("b", "c", "f")).groupBy("a", "b").agg(
        F.max("f").alias("longer"))
    kept = two.join(longer, ["a", "b"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < contained_percent * F.col("ab")))
    pairs = kept.select(
        "lang", F.concat_ws(" ", "word_a", "word_b").alias("phrase"), F.col("ab").alias("a"),
        F.col("fa").alias("l"), F.col("fb").alias("r"), _score("ab", F.col("fa"), F.col("fb")).alias("score"))
    early, late = _score("f", F.col("fa"), F.col("bc")), _score("f", F.col("ab"), F.col("fc"))
    triples = three.withColumns({"early": early, "late": late}).select(
        "lang", F.concat_ws(" ", "phrase_ab", "word_c").alias("phrase"), F.col("f").alias("a"),
        F.when(F.col("early") <= F.col("late"), F.col("fa")).otherwise(F.col("ab")).alias("l"),
        F.when(F.col("early") <= F.col("late"), F.col("bc")).otherwise(F.col("fc")).alias("r"),
        F.least("early", "late").alias("score"))
    # A language's phrases are ranked in parts first: only the best of each meet in one task.
    found = pairs.union(triples).withColumn("part", F.xxhash64("phrase") % PARTS)
    for keys in (["lang", "part"], ["lang"]):
        best = Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a"), "phrase")
        found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    ranked = found
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
