"""URL filter: rules by host and path, and trust that spreads over links.

Hosts that rules allow are trusted seeds, hosts that rules block are blocked
seeds.  Personalised PageRank carries trust along the links between hosts and
distrust against them, so a host that links to blocked ones is suspected too.
The balance of both decides every URL that no rule fits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import stored

DAMPING = 0.85
STEPS = 12
#: A host is blocked when its share of distrust exceeds its share of trust by
#: this much.  Each is a share of the rank that the host would have if every
#: page of every host were such a seed, so 1 means that all around it is blocked.
THRESHOLD = 0.25

#: Hosts that links in HTML name; relative links stay on their host.
LINKED_HOST = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end; empty without one."""
    return F.coalesce(_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule (text like ``example.com/en/``, with its verdict) whose
    host is the given one or a parent of it, and whose path starts the path."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))) \
            .otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts, ``source`` and ``target`` with their
    number ``n``: those in the pages, and each host with its parent domain,
    which hosts of one owner share."""
    linked = pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(LINKED_HOST), F.lit(1))).alias("to"))
    links = linked.select(F.col("host").alias("source"), _lower(F.col("to")).alias("target"))
    counted = links.groupBy("source", "target").agg(F.count("*").alias("n"))
    hosts = pages.select("host").distinct().union(counted.select("target")).distinct()
    parent = F.when(F.size(F.split("host", r"\.")) > 2, F.regexp_extract("host", r"^[^.]*\.(.*)$", 1))
    own = hosts.select(F.col("host").alias("source"), parent.alias("target")).where("target is not null")
    return counted.union(own.withColumn("n", F.lit(1))).union(
        own.select("target", "source", F.lit(1).alias("n"))
    ).where("source <> target and source <> '' and target <> ''").groupBy("source", "target").agg(
        F.sum("n").alias("n"))


def spread(seeds: DataFrame, links: DataFrame, steps: int = STEPS) -> DataFrame:
    """Personalised PageRank of two kinds at once: ``kind``, ``host``, ``rank``.

    ``seeds`` has the same columns; further ones are ranks of their own, which
    spread alike.  Rank of kind ``trust`` follows the links, that of
    ``distrust`` goes from a target back to its sources.  A host that can pass
    nothing on keeps its rank.
    """
    values = [c for c in seeds.columns if c not in ("kind", "host")]
    ways = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), "n") \
        .union(links.select(F.lit("distrust"), "target", "source", "n"))
    total = ways.groupBy("kind", "host").agg(F.sum("n").alias("total"))
    ways = stored(ways.join(total, ["kind", "host"]).select(
        "kind", "host", "to", (F.col("n") / F.col("total")).alias("share")), "host-ways")
    ranks = seeds = stored(seeds, "seed-ranks")
    for step in range(1, steps + 1):
        moved = ranks.join(ways, ["kind", "host"], "left").select(
            "kind", F.coalesce("to", "host").alias("host"),
            *((DAMPING * F.col(v) * F.coalesce("share", F.lit(1.0))).alias(v) for v in values))
        ranks = moved.union(seeds.select("kind", "host", *(((1 - DAMPING) * F.col(v)).alias(v) for v in values))) \
            .groupBy("kind", "host").agg(*(F.sum(v).alias(v) for v in values))
        if step % 4 == 0 or step == steps:
            ranks = stored(ranks, "host-ranks")
    return ranks


def judge_urls(
    pages: DataFrame, rules: list[tuple[str, str]], threshold: float = THRESHOLD
) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, the ``rule`` that fits
    (or null), ``verdict`` (allow or block) and the host's ``suspicion``.

    ``rules`` are (verdict, rule).  Null URLs and URLs without ``://`` have an
    empty host, which nothing links to and which is allowed.
    """
    url = F.col("url").cast("string")
    judged = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"),
                          F.col("html").cast("string").alias("html"))
    links = stored(host_links(judged), "host-links")
    judged = judged.drop("html").withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    own = stored(judged.groupBy("host").agg(
        F.count("*").alias("pages"), F.count_if(F.col("match.verdict") == "allow").alias("trust"),
        F.count_if(F.col("match.verdict") == "block").alias("distrust")), "host-pages")
    kinds = [own.select(F.lit(k).alias("kind"), "host", F.col(k).cast("double").alias("rank"),
                        F.col("pages").cast("double").alias("most")) for k in ("trust", "distrust")]
    share = F.col("rank") / F.col("most")
    balance = spread(reduce(DataFrame.union, kinds), links).groupBy("host").agg(
        F.sum(F.when(F.col("kind") == "distrust", share).otherwise(-share)).alias("suspicion"))
    hosts = own.select("host").join(balance, "host")
    suspected = (F.col("suspicion") >= threshold) & (F.col("host") != "")
    return judged.join(hosts, "host").select(
        "page_id", "host", "path", F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", F.when(suspected, "block").otherwise("allow")).alias("verdict"),
        "suspicion")
