"""Near-duplicate documents by SimHash.

Fingerprints of 64 bits are cut into five blocks.  Two fingerprints that
differ in at most three bits agree on at least two whole blocks, so rows are
dealt by every pair of blocks and compared only where a pair is equal.
Documents with equal fingerprints are one entry from the start, so a group of
copies costs no more than a single document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import column, components, join_counted, stored, whole_groups

#: Offset and width of the blocks of a fingerprint.
BLOCKS = [(0, 13), (13, 13), (26, 13), (39, 13), (52, 12)]
MAX_DISTANCE = len(BLOCKS) - 2
SHINGLE_WORDS = 3

#: Buckets up to this size are compared together, larger ones one by one.
SMALL_BUCKET = 48


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles, as an unsigned integer.

    Words are separated by ASCII white space and A-Z are lower-cased.  A text
    of fewer than ``words`` words is one shingle; one of none, or null, is 0.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    if len(tokens) <= words:
        shingles = [tokens]
    else:
        shingles = zip(*(tokens[i:] for i in range(words)), strict=False)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(s), 42) for s in shingles], dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = np.array([fingerprint(t.as_py(), words) for t in batch.column(1)], dtype=np.uint64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])


def merge_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give the ends of every link (a, b) the smaller of their labels, until
    all links agree.  Labels are positions, and a label's own label is itself."""
    while True:
        x, y = label[a], label[b]
        open_ = x != y
        if not open_.any():
            return label
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (deeper := label[label]).tobytes() != label.tobytes():
            label = deeper


def _links(key: np.ndarray, bits: np.ndarray, node: np.ndarray, distance: int):
    """Links that join all close fingerprints of the same key, at most one per
    distinct node: (node, smaller node it is joined with)."""
    names, at = np.unique(node, return_inverse=True)
    label = np.arange(len(names))
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    sizes = np.diff(np.r_[starts, len(key)])
    for start, size in zip(starts[sizes > SMALL_BUCKET], sizes[sizes > SMALL_BUCKET], strict=True):
        own, step = bits[start : start + size], max(1, 2_000_000 // size)
        for i in range(0, size, step):
            rows, cols = np.nonzero(
                np.bitwise_count(own[i : i + step, None] ^ own[None, i:]) <= distance)
            label = merge_labels(label, at[start + i + rows], at[start + i + cols])
    room = np.repeat(np.where(sizes > SMALL_BUCKET, 0, starts + sizes), sizes)
    i = np.arange(len(key))
    for lag in range(1, SMALL_BUCKET):
        i = i[i + lag < room[i]]
        if not len(i):
            break
        near = i[np.bitwise_count(bits[i] ^ bits[i + lag]) <= distance]
        label = merge_labels(label, at[near], at[near + lag])
    moved = np.flatnonzero(label != np.arange(len(names)))
    return names[moved], names[label[moved]]


def _bucket_links(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    for rows in whole_groups(batches, lambda t: column(t, "key")):
        a, b = _links(column(rows, "key"), column(rows, "bits").view(np.uint64),
                      column(rows, "node"), distance)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _block_pairs():
    def block(i):
        offset, width = BLOCKS[i]
        return F.shiftrightunsigned("bits", offset).bitwiseAND((1 << width) - 1)

    return F.array(*[
        F.shiftleft(F.lit(n).cast("bigint"), 32) + F.shiftleft(block(i), 16) + block(j)
        for n, (i, j) in enumerate(combinations(range(len(BLOCKS)), 2))
    ])


def near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest doc_id reachable over fingerprints that
    differ in at most ``distance`` bits (3 at most).

    Null and empty texts have fingerprint zero and link like any other.
    Repeated rows each keep their row.  A row without a doc_id takes the
    component of its exact fingerprint, or none.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"distance must be between 0 and {MAX_DISTANCE}")
    prints = stored(
        docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
            partial(_fingerprints, words=words), "doc_id bigint, bits bigint"),
        "fingerprints")
    entries = stored(
        prints.groupBy("bits").agg(F.min("doc_id").alias("node")).where("node is not null"),
        "fingerprint-entries")
    links = (
        entries.select(F.explode(_block_pairs()).alias("key"), "bits", "node")
        .repartition("key").sortWithinPartitions("key")
        .mapInArrow(partial(_bucket_links, distance=distance), "a bigint, b bigint")
    )
    joined = components(links, "fingerprint-links")
    classes = stored(
        entries.join(joined, "node", "left").select(
            "bits", F.coalesce("component", "node").alias("component_id")),
        "fingerprint-classes")
    return join_counted(prints, classes, "bits", "left", 16).select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, **options) -> DataFrame:
    """The documents without near duplicates: of each group only the one with
    the smallest doc_id stays.  Documents without an id stay."""
    extra = stored(
        near_duplicates(docs, **options).where("doc_id <> component_id").select("doc_id").distinct(),
        "near-copies")
    return join_counted(docs, extra, "doc_id", "left_anti", 16)
