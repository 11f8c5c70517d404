"""Repeated lines across documents, also with a few typing differences or, in
longer lines, a few other words.

Two lines within ``edits`` edits of each other share a segment when one of
them is cut into ``edits + 1`` segments.  Lines put the segments of their own
length into an index and probe it with the substrings that a shorter or equal
line could share; lines that meet are compared by banded bit-parallel edit
distance.

In longer lines the number of words that may differ grows with the length, one
for every ``RUN`` words after the first ``RUN``.  So two such lines share a run
of ``RUN`` words, wherever it is, and with it the smallest hash of the shorter
runs in it.  Lines that meet there are compared by the edit distance of their
words.  Of every class of linked lines, only the first occurrence stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain
from operator import ne

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import column, components, join_counted, stored, whole_groups

#: Lines may differ by so many inserted, deleted or replaced characters.
MAX_EDITS = 2
#: Shorter lines, such as notices and headings, repeat only if they are equal.
MIN_CHARS = 30
#: Lines that differ by fewer edited words than they have runs of so many words
#: repeat too.
RUN = 10
#: Words of the shorter runs that are hashed.
GRAM = 7
#: Chinese and Japanese write no spaces: each character counts as a word.
WORD = re.compile(r"[\u3040-\u30ff\u3400-\u9fff]|[^\s\u3040-\u30ff\u3400-\u9fff]+")
UNSPACED = re.compile(r"[\u3040-\u30ff\u3400-\u9fff]")
#: Lines a task remembers as seen, so that frequent ones are indexed once.
SEEN_LINES = 200_000
#: Characters of lines that are indexed at once, and pairs of lines compared at once.
CHARS, PAIRS = 1 << 18, 1 << 16
#: Larger sets of lines that met are spread over all tasks.
FEW = 64
#: Odd factor of the hashes, and the number that undoes it in 64 bits.
FACTOR = 6364136223846793005
INVERSE = pow(FACTOR, -1, 1 << 64)


@lru_cache(maxsize=100_000)
def segments(length: int, edits: int) -> list[tuple[int, int]]:
    """Start and end of each of ``edits + 1`` nearly equal parts."""
    cuts = [length * i // (edits + 1) for i in range(edits + 2)]
    return list(zip(cuts, cuts[1:], strict=False))


@lru_cache(maxsize=100_000)
def probes(length: int, edits: int) -> list[tuple[int, int, int]]:
    """Substrings of a line that may equal a segment of a line as long or up to
    ``edits`` shorter: (seed naming that length and segment, start, end).  Left
    of segment ``i`` at most ``i`` edits can lie, right of it the others."""
    found = []
    for other in range(max(length - edits, edits + 1), length + 1):
        more = length - other
        for i, (start, end) in enumerate(segments(other, edits)):
            low = max(0, start - i, start + more - (edits - i))
            high = min(length - (end - start), start + i, start + more + (edits - i))
            found += [(other * (edits + 1) + i, s, s + end - start) for s in range(low, high + 1)]
    return found


@lru_cache(maxsize=20_000)
def _cuts(length: int, edits: int) -> np.ndarray:
    """Seeds, starts, ends and whether they are only probes, of the substrings
    that stand for a line.  Its own segments are not listed again as probes."""
    own = [(length * (edits + 1) + i, s, e) for i, (s, e) in enumerate(segments(length, edits))]
    others = sorted(set(probes(length, edits)).difference(own))
    return np.array([(*c, 0) for c in own] + [(*c, 1) for c in others]).T


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers over all their bits."""
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def _hashes(text: str, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of many substrings: differences of one running sum over all
    characters, moved to where the substring would stand first."""
    chars = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    factors = np.repeat(np.array([[FACTOR], [INVERSE]], dtype=np.uint64), len(chars) + 1, axis=1)
    factors[:, 0] = 1
    powers, back = np.multiply.accumulate(factors, axis=1)
    sums = np.zeros(len(chars) + 1, dtype=np.uint64)
    np.cumsum(_mixed(chars + np.uint64(FACTOR)) * powers[:-1], out=sums[1:])
    return _mixed((sums[end] - sums[start]) * back[start])


def substring_keys(lines: list[str], edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the substrings that stand for each line, the last bit set for a
    probe, and the index of the line."""
    if not lines:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    cuts = [_cuts(len(line), edits) for line in lines]
    own = np.repeat(np.arange(len(lines)), [c.shape[1] for c in cuts])
    seed, start, end, probe = np.concatenate(cuts, axis=1)
    first = np.cumsum([0, *map(len, lines)])[own]
    key = _mixed(_hashes("".join(lines), start + first, end + first) + seed.astype(np.uint64))
    return key & ~np.uint64(3) | probe.astype(np.uint64), own


def words_of(line: str) -> list[str]:
    return WORD.findall(line) if not line.isascii() and UNSPACED.search(line) else line.split()


def word_edits(words):
    """How many words may differ if the shorter line has so many."""
    return words // RUN - (words >= RUN)


def word_keys(lines: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
    """Of every run of ``RUN`` words, the smallest hash of its runs of ``GRAM``
    words, and the index of the line it is in."""
    own = np.repeat(np.arange(len(lines)), [len(words) for words in lines])
    if len(own) < RUN:
        return np.empty(0, dtype=np.uint64), own[:0]
    every = list(chain.from_iterable(lines))
    sizes = np.fromiter(map(len, every), np.int64, len(every))
    ends = np.cumsum(sizes)
    codes = _hashes("".join(every), ends - sizes, ends)
    grams = np.zeros(len(own) - GRAM + 1, dtype=np.uint64)
    for i in range(GRAM):
        grams = grams * np.uint64(FACTOR) + codes[i : i + len(grams)]
    size = len(own) - RUN + 1
    low = np.minimum.reduce([grams[i : i + size] for i in range(RUN - GRAM + 1)])
    inside = own[:size] == own[RUN - 1 :]
    low, own = low[inside], own[:size][inside]
    new = np.ones(len(low), dtype=bool)
    new[1:] = (low[1:] != low[:-1]) | (own[1:] != own[:-1])
    return low[new], own[new]


def within_edits(a: str | list[str], b: str | list[str], edits: int) -> bool:
    """Whether the edit distance, in characters or listed words, is at most ``edits``.

    Only the band of ``2 * edits + 1`` cells around the diagonal is kept, one
    bit a cell, and moves down one row with each column.  The distance is read
    along the diagonal that ends in the last cell.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    if len(a) == len(b) and sum(map(ne, a, b)) <= edits:
        return True
    skip, most = 0, min(len(a), len(b))
    while skip < most and a[skip] == b[skip]:
        skip += 1
    a, b, most = a[skip:], b[skip:], most - skip
    skip = 0
    while skip < most and a[-1 - skip] == b[-1 - skip]:
        skip += 1
    a, b = a[: len(a) - skip], b[: len(b) - skip]
    if not a or not b:
        return True
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << (i + edits)
    band = (1 << (2 * edits + 1)) - 1
    lower = (1 << edits) - 1  # cells above the first row fall towards it
    rise, fall = band & ~lower, lower
    offset = len(a) - len(b)
    at, score = 1 << (offset + edits), abs(offset)
    for j, c in enumerate(b):
        same = places.get(c, 0) >> j & band
        level = (((same & rise) + rise) ^ rise | same | fall) & band
        if j >= -offset and not level & at:
            score += 1
            if score > edits:
                return False
        right_up = fall | band & ~(level | rise)
        right_down = rise & level
        right_up = right_up << 1 | 1
        rise = (right_down << 1 | ~(level | right_up)) & band
        fall = right_up & level
        rise, fall = rise >> 1 | 1 << (2 * edits), fall >> 1
    return True


def _new_lines(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[list[tuple[int, str]]]:
    """Lines with their hashes, so many at a time; most repeated ones come once."""
    seen: set[int] = set()
    found, size = [], 0
    for batch in batches:
        for text in batch.column(0):
            for line in (text.as_py() or "").split("\n"):
                if len(line) < least or (name := xxhash.xxh64_intdigest(line.encode(), 42)) in seen:
                    continue
                seen.add(name)
                found.append((name, line))
                size += len(line)
                if size >= CHARS:
                    yield found
                    found, size = [], 0
            if len(seen) > SEEN_LINES:
                seen.clear()
    yield found


def _keys(batches: Iterator[pa.RecordBatch], edits: int, least: int) -> Iterator[pa.RecordBatch]:
    """Index and probe entries of every line: the last bit of ``key`` is set for
    a probe, the one before it for a run of words, which needs no probe."""
    for found in _new_lines(batches, least):
        short, short_names, long, long_names = [], [], [], []
        for name, line in found:
            if word_edits(len(words := words_of(line))):
                long.append(words)
                long_names.append(name)
                # One edited character changes at most three words and adds or takes
                # two, so close lines of this length meet by their words in any case.
                if word_edits(len(words) - 2 * edits) >= 3 * edits:
                    continue
            short.append(line)
            short_names.append(name)
        keys, own = substring_keys(short, edits)
        runs, at = word_keys(long)
        key = np.r_[keys, runs & ~np.uint64(3) | np.uint64(2)]
        line = np.r_[np.array(short_names, dtype=np.uint64)[own], np.array(long_names, dtype=np.uint64)[at]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(key.view(np.int64)), pa.array(line.view(np.int64))], ["key", "line"])


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of the sorted entries, those whose key one line put in and others put in
    or probe.  ``met`` stands for the lines that met, so that they are compared
    once however many keys they share; it is odd for words.  Where few lines met,
    its upper half is that of the smallest, so that sets that overlap come together."""
    for rows in whole_groups(batches, lambda t: column(t, "key") >> 1):
        key, line = column(rows, "key"), column(rows, "line")
        starts = np.flatnonzero(np.r_[True, key[1:] >> 1 != key[:-1] >> 1])
        sizes = np.diff(np.r_[starts, len(key)])
        put_in = np.bitwise_and.reduceat(key & 1, starts) == 0
        several = np.minimum.reduceat(line, starts) != np.maximum.reduceat(line, starts)
        met = np.repeat(put_in & several, sizes)
        if not met.any():
            continue
        key, line = np.unique(np.stack([key[met] >> 1, line[met]]), axis=1)
        starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        sizes = np.diff(np.r_[starts, len(key)])
        name, low = np.add.reduceat(line, starts), (1 << 32) - 1
        name = np.where(sizes > FEW, name, np.minimum.reduceat(line, starts) & ~low | name & low)
        name = name & -2 | key[starts] & 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(name, sizes)), pa.array(line)], ["met", "line"])


def _kinds(codes: np.ndarray) -> np.ndarray:
    """How many characters or words there are of each of 256 kinds: one edit
    changes at most two of the counts, by one.  Counts wrap at 16 bits, which
    can only make a difference look smaller."""
    return np.bincount(codes & 255, minlength=256).astype(np.int16)


def _pairs(group: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of every two rows of the same sorted ``group``, some at a time."""
    after = np.searchsorted(group, group, side="right") - np.arange(len(group)) - 1
    upto = np.r_[0, np.cumsum(after)]
    start = 0
    while start < len(group):
        stop = max(start + 1, int(np.searchsorted(upto, upto[start] + PAIRS, side="right")) - 1)
        left = np.repeat(np.arange(start, stop), after[start:stop])
        yield left, left + 1 + np.arange(upto[start], upto[stop]) - upto[left]
        start = stop


def _join_close(lines: list, codes: list[np.ndarray], allowed: np.ndarray, label: np.ndarray,
                group: np.ndarray, at: np.ndarray) -> None:
    """Give lines of a group that are within the allowed edits the same ``label``,
    the smallest of theirs.  ``at`` is the line of each row."""
    used, at = np.unique(at, return_inverse=True)
    counts = np.array([_kinds(codes[i]) for i in used.tolist()], dtype=np.int16).reshape(-1, 256)
    # Which of 64 kinds are there an odd number of times.
    odd = np.bitwise_xor.reduce(counts.reshape(-1, 4, 64) & 1, axis=1).astype(np.uint8)
    parity = np.packbits(odd, axis=1).view(np.uint64)[:, 0]
    allowed = allowed[used]
    for left, right in _pairs(group):
        a, b = at[left], at[right]
        close = (np.bitwise_count(parity[a] ^ parity[b]) <= 2 * np.minimum(allowed[a], allowed[b])) & (
            label[used[a]] != label[used[b]])
        # Lines that met several times are compared once.
        a, b = np.divmod(np.unique(np.minimum(a, b)[close] * len(used) + np.maximum(a, b)[close]), len(used))
        for start in range(0, len(a), 4096):
            i, j = a[start : start + 4096], b[start : start + 4096]
            most = np.minimum(allowed[i], allowed[j])
            near = np.abs(counts[i] - counts[j]).sum(axis=1) <= 2 * most
            for x, y, edits in zip(used[i[near]].tolist(), used[j[near]].tolist(), most[near].tolist(), strict=True):
                low, high = sorted((label[x], label[y]))
                if low != high and within_edits(lines[x], lines[y], edits):
                    label[label == high] = low


def _links(batches: Iterator[pa.RecordBatch], edits: int) -> Iterator[pa.RecordBatch]:
    """Compare the lines that met; as many links as join them, at most one a line."""
    for rows in whole_groups(batches, lambda t: column(t, "met"), 20_000):
        met = column(rows, "met")
        names, first, at = np.unique(column(rows, "line"), return_index=True, return_inverse=True)
        texts = rows.column("text").take(pa.array(first)).to_pylist()
        label = np.arange(len(names))
        by_words = met & 1 == 1
        words: list = [[]] * len(texts)
        chars = words.copy()
        for i in np.unique(at[by_words]).tolist():
            words[i] = words_of(texts[i])
        for i in np.unique(at[~by_words]).tolist():
            chars[i] = np.frombuffer(texts[i].encode("utf-32-le"), dtype=np.uint32)
        _join_close(texts, chars, np.full(len(texts), edits), label, met[~by_words], at[~by_words])
        _join_close(words, [np.fromiter(map(hash, w), np.int64, len(w)) for w in words],
                    word_edits(np.array([len(w) for w in words])), label, met[by_words], at[by_words])
        moved = np.flatnonzero(label != np.arange(len(names)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(names[moved]), pa.array(names[label[moved]])], ["a", "b"])


def _split(docs: DataFrame) -> DataFrame:
    """The lines that are not blank."""
    return docs.select(
        F.col("doc_id").cast("bigint"), F.posexplode(F.split(F.col("text").cast("string"), "\n"))
        .alias("place", "text")).where(F.col("text").rlike(r"\S"))


def line_classes(docs: DataFrame, edits: int = MAX_EDITS, least: int = MIN_CHARS) -> DataFrame:
    """Different lines that are within ``edits`` edits of another, or as many
    edited words as their length allows, directly or over further lines: ``line`` and ``class``, both 64-bit hashes of lines."""
    entries = docs.select(F.col("text").cast("string")).mapInArrow(
        partial(_keys, edits=edits, least=max(least, edits + 1)), "key bigint, line bigint")
    met = stored(
        entries.repartition(F.shiftright("key", 1)).sortWithinPartitions("key")
        .mapInArrow(_meetings, "met bigint, line bigint").distinct(), "lines-met")
    wanted = stored(met.select("line").distinct(), "lines-wanted")
    texts = join_counted(
        _split(docs).select(F.xxhash64("text").alias("line"), "text"), wanted, "line",
        "left_semi", 16).groupBy("line").agg(F.min("text").alias("text"))
    links = met.join(texts, "line").select("met", "line", "text").repartition(F.shiftright("met", 32)) \
        .sortWithinPartitions("met").mapInArrow(partial(_links, edits=edits), "a bigint, b bigint")
    return components(links, "line-links").select(
        F.col("node").alias("line"), F.col("component").alias("class"))


def repeated_lines(docs: DataFrame, edits: int = MAX_EDITS, least: int = MIN_CHARS) -> DataFrame:
    """Lines that repeat an earlier one: ``doc_id``, ``place`` (from 0) and
    ``first``, the doc_id and place where their class occurs first."""
    lines = stored(
        _split(docs).select("doc_id", "place", F.xxhash64("text").alias("line")), "lines")
    classes = stored(line_classes(docs, edits, least), "line-classes")
    entries = join_counted(
        lines.groupBy("line").agg(
            F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("n")),
        classes, "line", "left", 16).withColumn("class", F.coalesce("class", "line"))
    several = entries.groupBy("class").agg(
        F.min("first").alias("first"), F.sum("n").alias("n")).where("n > 1").drop("n")
    repeated = stored(entries.select("line", "class").join(several, "class").drop("class"), "repeated")
    return join_counted(lines, repeated, "line", "inner", 32).where(
        F.struct("doc_id", "place") != F.col("first")).select("doc_id", "place", "first")


def dedupe_lines(docs: DataFrame, edits: int = MAX_EDITS, least: int = MIN_CHARS) -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text``; ``n_chars`` is
    counted anew where there is such a column, and ``removed`` lists each line
    that went as (place, first).  Columns of that name are replaced.

    Lines of fewer than ``least`` characters go only if an equal one came
    earlier.  Blank lines and null texts stay as they are.
    Rows that repeat a doc_id count as the same document.  A document whose
    every line went has an empty text.
    """
    gone = stored(
        repeated_lines(docs, edits, least).groupBy("doc_id").agg(
            F.sort_array(F.collect_set(F.struct("place", "first"))).alias("removed")), "lines-gone")
    joined = join_counted(docs.drop("removed"), gone, "doc_id", "left", 100)
    places = F.col("removed.place")
    left = F.array_join(
        F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains(places, i)), "\n")
    out = joined.withColumn("text", F.when(F.col("removed").isNull(), F.col("text")).otherwise(left))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.drop("removed").columns, "removed")
