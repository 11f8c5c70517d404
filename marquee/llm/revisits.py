"""Web archive records that say "not modified", resolved to full responses.

A revisit record has no body.  It stands for the latest full response to the
same canonical URL before it, provided that their validators agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Captures of a URL are first brought together within spans of this length.
SPAN_SECONDS = 3600

#: Headers that a 304 response may send to update the stored ones.
UPDATING_HEADERS = ["cache-control", "content-location", "date", "etag", "expires", "vary"]
#: Query parameters that name a campaign, not a page.
TRACKING = r"^(utm_[^=]*|gclid|fbclid)(=|$)"


def canonical_url(url: Column) -> Column:
    """Without fragment, default port and tracking parameters; scheme and host
    in lower case, other parameters in order, and no slash at the end."""
    parts = F.regexp_extract(url, r"(?s)^\s*([^:/?#]+://[^/?#]*)", 1)
    origin = F.regexp_replace(F.lower(parts), r"^(http://.*):80$|^(https://.*):443$", "$1$2")
    path = F.regexp_replace(F.regexp_extract(url, r"(?s)^\s*[^:/?#]+://[^/?#]*([^?#]*)", 1), r"[/\s]+$", "")
    query = F.array_join(F.array_sort(F.filter(
        F.split(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), "&"),
        lambda p: (p != "") & ~p.rlike(TRACKING))), "&")
    whole = F.concat(origin, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))
    return F.when(parts == "", F.trim(url)).otherwise(whole)


def _lower_keys(headers: Column) -> Column:
    """Header names in lower case; of repeated ones, the last counts."""
    return F.aggregate(
        F.map_entries(headers), F.create_map().cast("map<string,string>"),
        lambda done, e: F.map_concat(
            F.map_filter(done, lambda k, _: k != F.lower(e["key"])), F.create_map(F.lower(e["key"]), e["value"])))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit in ``records`` (``record_id``, ``url``,
    ``captured_at`` timestamp, ``kind`` response or revisit, ``status`` int,
    ``headers`` map<string,string>, ``payload_digest`` string).

    Returns ``record_id``, ``url`` (canonical), ``captured_at``, ``state``,
    ``response_id``, ``status``, ``headers`` and ``payload_digest``.  The state
    is ``resolved``, ``no response`` (none is earlier) or ``changed`` (an ETag,
    Last-Modified or digest differs); only a resolved revisit takes the
    response's status, digest and headers, updated by those that a 304 may
    send.  At equal times the record with the smaller id is earlier.  Records
    without URL or time resolve to nothing.

    A URL captured very often is first reduced to its last response per span of
    time, so that no task has to sort all captures of it.
    """
    rows = records.select(
        "record_id", canonical_url(F.col("url")).alias("url"), "captured_at", "kind", "status",
        _lower_keys(F.col("headers")).alias("headers"), "payload_digest",
        F.floor(F.unix_seconds(F.col("captured_at").cast("timestamp")) / SPAN_SECONDS).alias("span"))
    usable = F.col("url").isNotNull() & F.col("captured_at").isNotNull()
    full = F.when((F.col("kind") == "response") & (F.col("status") == 200) & usable, F.struct(
        "captured_at", "record_id", "status", "payload_digest", "headers"))
    rows = rows.withColumn("full", full)
    # A map has no order, so the last response is picked by time and id alone.
    spans = rows.where("full is not null").groupBy("url", "span").agg(
        F.max_by("full", F.struct("captured_at", "record_id")).alias("full"))
    marks = rows.where(usable).select("url", "span").distinct().join(spans, ["url", "span"], "left")
    earlier = marks.select("url", "span", F.last("full", ignorenulls=True).over(
        Window.partitionBy("url").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"))
    within = Window.partitionBy("url", "span").orderBy("captured_at", "record_id").rowsBetween(
        Window.unboundedPreceding, -1)
    found = rows.withColumn("recent", F.when(usable, F.last("full", ignorenulls=True).over(within))) \
        .where("kind = 'revisit'").join(earlier, ["url", "span"], "left") \
        .withColumn("full", F.coalesce("recent", "earlier"))

    def differs(mine: Column, other: Column) -> Column:
        return F.coalesce(mine != other, F.lit(False))

    changed = differs(F.col("payload_digest"), F.col("full.payload_digest"))
    for name in ("etag", "last-modified"):
        changed |= differs(F.try_element_at("headers", F.lit(name)), F.try_element_at("full.headers", F.lit(name)))
    state = F.when(F.col("full").isNull(), "no response").when(changed, "changed").otherwise("resolved")
    updates = F.map_filter("headers", lambda k, _: k.isin(UPDATING_HEADERS))
    kept = F.map_filter("full.headers", lambda k, _: ~F.array_contains(F.map_keys(updates), k))
    resolved = F.col("state") == "resolved"
    return found.withColumn("state", state).select(
        "record_id", "url", "captured_at", "state",
        F.when(F.col("state") != "no response", F.col("full.record_id")).alias("response_id"),
        F.when(resolved, F.col("full.status")).otherwise(F.col("status")).alias("status"),
        F.when(resolved, F.map_concat(kept, F.coalesce(updates, F.create_map().cast("map<string,string>"))))
        .otherwise(F.col("headers")).alias("headers"),
        F.when(resolved, F.col("full.payload_digest")).otherwise(F.col("payload_digest"))
        .alias("payload_digest"))
