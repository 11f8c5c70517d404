"""Shards of nearly equal bytes from a k-d tree over document metadata.

Each node is cut at the weighted median (or the share that its number of
shards asks for) along its widest dimension that allows it.  The medians come
from grouped histograms for all nodes of a level at once; only one cut per node
reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from marquee.llm.common import stored

SHARDS = 24
#: Bytes that a stored row needs besides its text.
ROW_BYTES = 8
#: Bins of a node along each dimension, and the share of a node by which a cut
#: may miss its target before another dimension is tried.
BINS = 4096
TOLERANCE = 0.002
#: Parts of a shard that are numbered side by side.
PARTS = 64

#: Dimensions, each from 0 to 1: length on a log scale and a hash of the text.
#: Equal texts lie side by side along both; among them the id decides, so that
#: a cut can go through a group of copies that is larger than a shard.
DIMENSIONS = {
    "length": lambda: F.least(F.log2("size") / 48, F.lit(1.0)),
    "content": lambda: (F.col("text_crc32") + F.shiftrightunsigned(F.xxhash64("doc_id"), 44) / float(1 << 20))
    / float(1 << 32),
}


@dataclass
class Node:
    """Holds ``count`` shards from ``first`` on; once cut, rows of up to ``cut``
    along ``dimension`` go to the left child."""

    first: int
    count: int
    dimension: str = ""
    cut: float = 0.0
    left: Node | None = None
    right: Node | None = None

    def leaves(self) -> list[Node]:
        return self.left.leaves() + self.right.leaves() if self.left and self.right else [self]

    def place(self) -> Column:
        """The first shard of the leaf that a row belongs to."""
        if not self.left or not self.right:
            return F.lit(self.first)
        return F.when(F.col(self.dimension) < self.cut, self.left.place()).otherwise(self.right.place())


def _cuts(points: DataFrame, tree: Node, dimension: str, spans: dict[int, tuple]) -> dict[int, Row]:
    """For each node in ``spans``, the ``best`` cut (miss, cut) along the
    dimension, and the bin that the exact cut lies in (``zoom``: low, bytes
    before it).  A span is (low, high, bytes before, bytes of the node, share
    that should go left)."""
    if not spans:
        return {}
    names = ["low", "high", "before", "total", "share"]
    given = F.create_map(*[x for node, span in spans.items() for x in (
        F.lit(node), F.struct(*[F.lit(float(v)).alias(n) for n, v in zip(names, span, strict=True)]))])
    rows = points.select(tree.place().alias("node"), "size", F.col(dimension).alias("value")).where(
        F.col("node").isin(list(spans))).select("node", "size", "value", given[F.col("node")].alias("s"))
    step = (F.col("s.high") - F.col("s.low")) / BINS
    binned = rows.where("value between s.low and s.high").groupBy(
        "node", "s", F.least(F.floor((F.col("value") - F.col("s.low")) / step), F.lit(BINS - 1)).alias("bin")
    ).agg(F.sum("size").alias("bytes"))
    so_far = F.sum("bytes").over(Window.partitionBy("node").orderBy("bin")) + F.col("s.before")
    edge = F.col("s.low") + F.col("bin") * step
    found = binned.withColumn("so_far", so_far).groupBy("node").agg(
        F.min(F.struct(F.abs(F.col("so_far") / F.col("s.total") - F.col("s.share")).alias("miss"),
                       (edge + step).alias("cut"))).alias("best"),
        F.min(F.when(F.col("so_far") >= F.col("s.total") * F.col("s.share"), F.struct(
            edge.alias("low"), (F.col("so_far") - F.col("bytes")).alias("before")))).alias("zoom"))
    return {r.node: r for r in found.collect()}


def grow(points: DataFrame, shards: int) -> Node:
    """The tree over ``points``: ``size`` and the columns of ``DIMENSIONS``."""
    tree = Node(0, shards)
    while open_ := {leaf.first: leaf for leaf in tree.leaves() if leaf.count > 1}:
        ranges = {r.node: r for r in points.groupBy(tree.place().alias("node")).agg(
            F.sum("size").alias("total"), *[F.struct(F.min(d), F.max(d)).alias(d) for d in DIMENSIONS]
        ).collect()}
        spans = {d: {n: (*ranges[n][d], 0, ranges[n].total, leaf.count // 2 / leaf.count)
                     for n, leaf in open_.items() if n in ranges and ranges[n][d][0] < ranges[n][d][1]}
                 for d in DIMENSIONS}
        cuts = {d: _cuts(points, tree, d, spans[d]) for d in DIMENSIONS}
        chosen = {}
        for n in open_:
            near = [d for d in DIMENSIONS if n in cuts[d] and cuts[d][n].best.miss <= TOLERANCE]
            if near:
                widest = max(near, key=lambda d: ranges[n][d][1] - ranges[n][d][0])
                chosen[n] = (widest, cuts[widest][n].best.cut)
        # Other nodes have a heavy bin where the cut should be: look into it.
        rest = {n: r for n, r in cuts["content"].items() if n not in chosen}
        best = {n: r.best for n, r in rest.items()}
        width = {n: spans["content"][n][1] - spans["content"][n][0] for n in rest}
        while rest := {n: r for n, r in rest.items()
                       if best[n].miss > TOLERANCE and r.zoom and width[n] > BINS * 2.0**-52}:
            width = {n: width[n] / BINS for n in rest}
            rest = _cuts(points, tree, "content", {
                n: (r.zoom.low, r.zoom.low + width[n], r.zoom.before, *spans["content"][n][3:])
                for n, r in rest.items()})
            best |= {n: min(best[n], r.best) for n, r in rest.items()}
        chosen |= {n: ("content", b.cut) for n, b in best.items()}
        for n, leaf in open_.items():
            half = leaf.count // 2
            leaf.left, leaf.right = Node(n, half), Node(n + half, leaf.count - half)
            # All of a node of one point, or none, goes left.
            leaf.dimension, leaf.cut = chosen.get(n, ("length", 2.0))
    return tree


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row per document: ``doc_id``, ``size`` (UTF-8 bytes of the text plus
    ``ROW_BYTES``), ``text_crc32``, ``shard`` (from 0) and ``slot``, its place in
    the shard, without gaps from 0.

    Null texts have no bytes.  Equal texts share a shard unless a cut has to
    go through a large group of them; repeated rows each get a slot.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    points = stored(docs.select(
        F.col("doc_id").cast("bigint"), (F.octet_length(text) + ROW_BYTES).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32")), "sizes").select(
            "*", *[value().alias(name) for name, value in DIMENSIONS.items()])
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(PARTS))
    placed = stored(points.select(
        "doc_id", "size", "text_crc32", grow(points, shards).place().alias("shard"),
        part.alias("part")), "shards")
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")
    offsets = placed.groupBy("shard", "part").agg(F.count("*").alias("n")).select(
        "shard", "part", before.alias("before"))
    row = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id"))
    return placed.withColumn("row", row).join(F.broadcast(offsets), ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("row") - 1).alias("slot"))
