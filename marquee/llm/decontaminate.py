"""Benchmark passages in training documents, found with suffix arrays.

Documents are indexed shard by shard where they lie: the runs of words that a
benchmark also uses get a suffix array, and every suffix of every benchmark
item is looked up in it by binary search.  What it meets is extended to the
longest verbatim match.  No document text is shuffled.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import join_counted, stored

WINDOW_WORDS = 13
#: A document is contaminated when at least one word in so many is hit.
HIT_ONE_IN = 20
#: Benchmark text held at once; a larger benchmark is looked up in blocks.
BLOCK_CHARS = 16_000_000

#: ASCII letters in lower case; other ASCII characters but digits part words.
WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())

MATCHES = ("doc_id bigint, n_words bigint, hit_words array<int>, item_ids array<string>, "
           "longest struct<n_words: int, at_word: int, item_id: string, item_word: int>")


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


class Items:
    """A block of benchmark items, as numbers for their words."""

    def __init__(self, rows: list[tuple[str | None, str | None]], window: int):
        self.window, self.ids, self.suffixes = window, [], []
        self.number: dict[bytes, int] = {}
        for item_id, text in rows:
            if own := words(text):
                self.ids.append(item_id)
                self.suffixes.append(np.array(
                    [self.number.setdefault(w, len(self.number) + 1) for w in own], dtype=">u4"))
        self.shortest = min([window, *map(len, self.suffixes)])


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` in the order of what follows them, compared over
    at least ``depth`` numbers; ranks of doubled length in every round."""
    rank, length = np.unique(text, return_inverse=True)[1].astype(np.int64) + 1, 1
    while length < depth and rank.max(initial=0) < len(text):
        after = np.zeros_like(rank)
        after[:-length] = rank[length:]
        rank = np.unique(rank * (len(text) + 1) + after, return_inverse=True)[1].astype(np.int64) + 1
        length *= 2
    return np.argsort(rank, kind="stable")


def _shard_matches(numbers: np.ndarray, items: Items) -> Iterator[tuple[np.ndarray, np.ndarray, int, int]]:
    """Longest matches: (positions in the shard, lengths, item, word of the item).
    ``numbers`` holds 0 for words no item has, and between documents."""
    known = np.flatnonzero(numbers)
    if not len(known):
        return
    first = np.r_[True, np.diff(known) > 1]
    run = np.cumsum(first) - 1
    known = known[(np.bincount(run) >= items.shortest)[run]]
    if not len(known):
        return
    # The runs, each closed by a 0, so that no match reaches into the next.
    gap = np.cumsum(np.r_[0, np.diff(known) > 1]) + np.arange(len(known))
    text = np.zeros(gap[-1] + 2, dtype=">u4")
    origin = np.zeros(len(text), dtype=np.int64)
    text[gap], origin[gap] = numbers[known], known
    order, raw = suffix_array(text, items.window), text.tobytes()
    for item, own in enumerate(items.suffixes):
        size = min(items.window, len(own))
        own_raw, end = own.tobytes(), np.r_[own, 0]
        for word in range(len(own) - size + 1):
            probe = own_raw[4 * word : 4 * (word + size)]

            def key(p, n=4 * size):
                return raw[4 * p : 4 * p + n]

            low = bisect_left(order, probe, key=key)
            if low == len(order) or key(order[low]) != probe:
                continue
            at = np.sort(order[low : bisect_right(order, probe, lo=low, key=key)])
            if word:  # what continues a match was found with its first word
                at = at[(at == 0) | (text[at - 1] != own[word - 1])]
            length = np.full(len(at), size)
            growing = np.arange(len(at))
            while len(growing := growing[
                    (end[word + length[growing]] != 0)
                    & (text[at[growing] + length[growing]] == end[word + length[growing]])]):
                length[growing] += 1
            if len(at):
                yield origin[at], length, item, word


def _matches(batches: Iterator[pa.RecordBatch], items) -> Iterator[pa.RecordBatch]:
    items = items.value
    for batch in batches:
        texts = [words(t.as_py()) for t in batch.column(1)]
        starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
        numbers = np.zeros(starts[-1], dtype=np.uint32)
        for start, own in zip(starts, texts, strict=False):
            numbers[start : start + len(own)] = np.fromiter(
                map(items.number.get, own, repeat(0)), np.uint32, len(own))
        hit, found, longest = np.zeros(len(numbers), dtype=bool), defaultdict(set), {}
        for at, length, item, word in _shard_matches(numbers, items):
            for doc, p, n in zip(
                    (np.searchsorted(starts, at, "right") - 1).tolist(), at.tolist(), length.tolist(),
                    strict=True):
                hit[p : p + n] = True
                found[doc].add(items.ids[item])
                if doc not in longest or n > longest[doc]["n_words"]:
                    longest[doc] = {"n_words": n, "at_word": p - int(starts[doc]),
                                    "item_id": items.ids[item], "item_word": word}
        kind = pa.schema([("h", pa.list_(pa.int32())), ("i", pa.list_(pa.string())), ("l", pa.struct(
            [("n_words", pa.int32()), ("at_word", pa.int32()), ("item_id", pa.string()),
             ("item_word", pa.int32())]))])
        docs = range(len(texts))
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array([len(t) for t in texts], pa.int64()),
            pa.array([np.flatnonzero(hit[starts[d] : starts[d + 1]]).tolist() if d in found else []
                      for d in docs], kind.field("h").type),
            pa.array([list(found.get(d, [])) for d in docs], kind.field("i").type),
            pa.array([longest.get(d) for d in docs], kind.field("l").type),
        ], ["doc_id", "n_words", "hit_words", "item_ids", "longest"])


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple]]:
    block, chars = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        block.append(tuple(row))
        chars += len(row[1] or "")
        if chars >= BLOCK_CHARS:
            yield block
            block, chars = [], 0
    yield block


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """One row per doc_id: ``n_words``, ``hit_words`` (positions of the words
    that lie in a passage of at least ``window`` words that an item has too, or
    in a whole shorter item), ``item_ids`` and the ``longest`` match.

    Null and empty texts have no words and no hits; repeated rows of a document
    count once; items without words are passed over.
    """
    context = docs.sparkSession.sparkContext
    parts = [
        stored(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
            partial(_matches, items=context.broadcast(Items(block, window))), MATCHES),
            "passages")
        for block in _blocks(benchmark)
    ]
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    return found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("hit_words")))).alias("hit_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"),
        F.max("longest").alias("longest"),
    )


def is_contaminated():
    """Over the columns of ``find_passages``."""
    hits = F.size("hit_words")
    return (hits > 0) & (hits * HIT_ONE_IN >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents of which less than one word in 20 is benchmark text."""
    found = stored(
        find_passages(docs, benchmark).where(is_contaminated()).select("doc_id"), "contaminated")
    return join_counted(docs, found, "doc_id", "left_anti", 16)
