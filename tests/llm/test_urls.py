"""URL parts and rules in odd cases, and ranks against plain arithmetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.llm import urls
from marquee.llm.queries import URL_RULES

#: (url, host, path, rule)
CASES = [
    (None, "", "", None), ("no scheme/en/", "", "", None), ("http://", "", "", None),
    ("HTTP://Blog.Example.COM/en/1?x://y#z", "blog.example.com", "/en/1", "example.com/en/"),
    ("http://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/"),
    ("http://m.www.example.com/en/", "m.www.example.com", "/en/", "www.example.com/en/"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/"),
    ("http://example.com", "example.com", "", None), ("http://example.com?a=/en/", "example.com", "", None),
    ("http://x.net/es", "x.net", "/es", None), ("http://x.net/es/\nb", "x.net", "/es/\nb", "net/es/"),
    ("http://com:80/", "com:80", "/", None), ("http://com/", "com", "/", "com/"),
]


def test_parts_and_rules(spark):
    pages = spark.createDataFrame(
        [(i, c[0], None, "x") for i, c in enumerate(CASES)], "page_id bigint, url string, html string, host string")
    rows = urls.judge_urls(pages, URL_RULES).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in rows] == [c[1:] for c in CASES]
    verdicts = {rule: verdict for verdict, rule in URL_RULES}
    assert all(r.verdict == verdicts[r.rule] for r in rows if r.rule)
    assert urls.judge_urls(pages.limit(0), URL_RULES).count() == 0


def test_hosts_that_link_to_blocked_ones_are_blocked(spark):
    bad = '<p><A class="x" href="https://Bad.org/a?b">x</a> <a href=/own>y</a>'
    pages = spark.createDataFrame([
        (1, "http://bad.org/spam/1", None), (2, "http://bad.org/spam/2", ""), (3, "http://bad.org/spam/3", ""),
        (4, "http://fan.info/", bad), (5, "http://calm.info/", '<a href="//good.org/">g</a>'),
        (6, "http://good.org/", "")], "page_id bigint, url string, html string")
    rows = urls.judge_urls(pages, [("block", "bad.org/spam/"), ("allow", "good.org/")]).collect()
    assert {r.page_id: r.verdict for r in rows} == {
        1: "block", 2: "block", 3: "block", 4: "block", 5: "allow", 6: "allow"}


def test_partly_blocked_hosts_with_a_parent_domain(spark):
    parts = [("some.bad.org", 2, 3), ("few.good.net", 1, 9)]
    pages = spark.createDataFrame(
        [(f"http://{host}/{'spam' if i < blocked else 'text'}/{i}", None, i)
         for host, blocked, others in parts for i in range(blocked + others)],
        "url string, html string, page_id bigint")
    rows = urls.judge_urls(pages, [("block", "org/spam/"), ("block", "net/spam/")]).where("rule is null").collect()
    assert {(r.host, r.verdict) for r in rows} == {("some.bad.org", "block"), ("few.good.net", "allow")}
    assert {r.host: r.suspicion for r in rows} == pytest.approx({"some.bad.org": 0.4, "few.good.net": 0.1})


def test_ranks(spark):
    links = [("a", "b", 1), ("a", "c", 3), ("b", "a", 1), ("c", "d", 2)]
    seeds = [("trust", "a", 2.0), ("distrust", "d", 1.0)]
    got = urls.spread(spark.createDataFrame(seeds, "kind string, host string, rank double"),
                      spark.createDataFrame(links, "source string, target string, n bigint"), 5)
    want = {(k, h): r for k, h, r in seeds}
    ways = {("trust", a, b): n for a, b, n in links} | {("distrust", b, a): n for a, b, n in links}
    for _ in range(5):
        new = {(k, h): 0.15 * r for k, h, r in seeds}
        for (kind, host), rank in want.items():
            out = {b: n for (k, a, b), n in ways.items() if (k, a) == (kind, host)} or {host: 1}
            for to, n in out.items():
                new[kind, to] = new.get((kind, to), 0) + 0.85 * rank * n / sum(out.values())
        want = new
    assert {(r.kind, r.host): r["rank"] for r in got.collect()} == pytest.approx(want)
    assert got.agg(F.sum("rank")).first()[0] == pytest.approx(3.0)
