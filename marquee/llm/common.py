"""Helpers the operators share: stored intermediate tables, joins that
broadcast only what was counted first, and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import work_dir

#: Rows of at most this many bytes in all may be broadcast to every executor.
BROADCAST_BYTES = 32 * 1024 * 1024


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back: later steps
    start from files that outlive any executor, not from a recomputation."""
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_counted(
    left: DataFrame, right: DataFrame, on: str | list[str], how: str, row_bytes: int
) -> DataFrame:
    """Join with a stored ``right`` side.  It is broadcast when its counted
    rows fit ``BROADCAST_BYTES``; a larger one is joined by a shuffle."""
    if right.count() * row_bytes <= BROADCAST_BYTES:
        right = F.broadcast(right)
    return left.join(right, on, how)


def components(edges: DataFrame, purpose: str) -> DataFrame:
    """Connected components of the undirected ``edges`` (``a``, ``b`` bigint).

    Returns one row per node that has a link to a smaller one: ``node`` and
    ``component``, the smallest node it can reach.  Alternates the large-star
    and small-star steps, which shrink every component to a star around its
    smallest node in a logarithmic number of steps; no step gathers a
    component in one place.
    """

    def mark(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    stars = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(), purpose)
    before = mark(stars)
    while before[0]:
        both = stars.union(stars.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(low, "a").where("b > a").select(
            F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = low.select("a", F.col("m").alias("b")).union(
            large.join(low, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        ).distinct()
        stars = stored(small, purpose)
        now = mark(stars)
        if now == before:
            break
        before = now
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))


def whole_groups(batches: Iterator[pa.RecordBatch], key, rows: int = 200_000) -> Iterator[pa.Table]:
    """Join batches that come sorted by ``key(table)``, an array, so that no
    value of it is cut in two; each table has at least ``rows`` rows where the
    batches allow it."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size < rows:
            continue
        table = pa.Table.from_batches(held)
        keys = key(table)
        cut = int(keys.searchsorted(keys[-1]))
        if cut:
            yield table.slice(0, cut)
        held = table.slice(cut).combine_chunks().to_batches()
        size, rows = table.num_rows - cut, max(rows, 2 * (table.num_rows - cut))
    if size:
        yield pa.Table.from_batches(held)


def few_at_a_time(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches: what a task makes of them, such as
    the token ids of long texts, is handed on before it adds up."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def column(table: pa.Table, name: str):
    return table.column(name).to_numpy(zero_copy_only=False)
