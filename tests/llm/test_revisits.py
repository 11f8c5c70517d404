"""Revisit records resolved by a plain search for the latest earlier response."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from marquee.llm import revisits

SCHEMA = ("record_id bigint, url string, captured_at timestamp, kind string, status int, "
          "headers map<string,string>, payload_digest string, full string")


def test_latest_earlier_response(spark):
    rng = random.Random(6)
    start = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(400):
        response = rng.random() < 0.4
        rows.append((
            i, rng.choice(["http://a.org/x", "HTTP://A.org:80/x/#top", "https://b.org/?b=1&utm_id=3&a=2", None]),
            None if rng.random() < 0.02 else start + dt.timedelta(minutes=rng.randrange(0, 3000, 10)),
            "response" if response else "revisit", rng.choice([200, 200, 404]) if response else 304,
            None if rng.random() < 0.05 else {"ETag": rng.choice("pq"), "Date": str(i), "Server": str(i)},
            "d" if response else None, "extra"))
    key = {"http://a.org/x": "http://a.org/x", "HTTP://A.org:80/x/#top": "http://a.org/x",
           "https://b.org/?b=1&utm_id=3&a=2": "https://b.org?a=2&b=1", None: None}
    got = {r.record_id: r for r in revisits.resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert sorted(got) == [r[0] for r in rows if r[3] == "revisit"]
    for i, url, at, kind, _, headers, *_ in rows:
        if kind != "revisit":
            continue
        before = [(o[2], o[0]) for o in rows if o[3:5] == ("response", 200) and url and at and o[2]
                  and key[o[1]] == key[url] and (o[2], o[0]) < (at, i)]
        row = got[i]
        assert row.url == key[url]
        if not before:
            assert (row.state, row.response_id) == ("no response", None)
            continue
        full = rows[max(before)[1]]
        assert row.response_id == full[0]
        if headers and full[5] and headers["ETag"] != full[5]["ETag"]:
            assert row.state == "changed" and row.status == 304
        else:
            assert row.state == "resolved" and row.status == 200 and row.payload_digest == "d"
            if headers and full[5]:
                assert row.headers == {"etag": headers["ETag"], "date": str(i), "server": str(full[0])}


def test_canonical_urls(spark):
    urls = ["https://A.b:443/C//?", "http://a.b:8080?z&y=1#f", "mailto:x", "", None]
    rows = spark.createDataFrame([(u,) for u in urls], "u string").select(revisits.canonical_url(F.col("u")))
    assert [r[0] for r in rows.collect()] == ["https://a.b/C", "http://a.b:8080?y=1&z", "mailto:x", "", None]
