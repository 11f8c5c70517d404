"""Scheduling: listings against SQL, overlap cases and admission order."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from marquee.functions.intervals import count_overlaps
from marquee.operators import scheduling
from marquee.sources.schemas import SCHEMAS
from marquee.sources.tables import Tables, load_tables
from tests.conftest import assert_same, duck, rows_of

CASES = [
    (scheduling.showtime_details, scheduling.SHOWTIME_DETAILS_SQL, False),
    (scheduling.showtimes_for_movie, scheduling.SHOWTIMES_FOR_MOVIE_SQL, True),
    (scheduling.showtime_listing, scheduling.SHOWTIME_LISTING_SQL, True),
    (scheduling.shows_per_day, scheduling.SHOWS_PER_DAY_SQL, False),
    (scheduling.showtime_conflicts, scheduling.SHOWTIME_CONFLICTS_SQL, False),
]


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_schedule_matches_sql(spark, request, which, fn, sql, ordered):
    location = request.getfixturevalue(which)
    assert_same(fn(load_tables(spark, location)), duck(sql, location), ordered=ordered)


def _shows(spark, rows):
    cols = SCHEMAS["showtimes"].fieldNames()
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return Tables(spark, frames={"showtimes": spark.createDataFrame(full, SCHEMAS["showtimes"])})


D = dt.date(2024, 1, 25)


def test_overlap_cases(spark):
    # Made-up schedule: show 1 in hall 1, 18:30-21:00, active.
    base = dict(id=1, movie_id=1, hall_id=1, show_date=D, start_time="18:30:00",
                end_time="21:00", is_active=True)
    t = _shows(spark, [base])
    probes = [("16:00", "18:30", 1, 0), ("21:00:00", "23:00", 2, 0), ("20:59", "22:00", 3, 1),
              ("19:00", "20:00", 4, 1), ("18:00", "22:00", 5, 1), ("23:00", "01:00", 7, None)]
    p = spark.createDataFrame(
        [(pid, 1, D, s, e, None) for s, e, pid, _ in probes] + [(6, 1, D, "19:00", "20:00", 1)],
        "showtime_id long, hall_id long, show_date date, start_time string, end_time string, exclude_id long",
    )
    got = {r.showtime_id: r.conflicts for r in scheduling.showtime_conflicts(t, p).collect()}
    want = {pid: c for _, _, pid, c in probes}
    want[6] = 0
    assert got == want


def test_admission_order(spark):
    # Made-up proposals, created in order 09:00-11:00, 10:30-12:30, 12:00-14:00.
    rows = [
        dict(id=i, movie_id=1, hall_id=1, show_date=D, start_time=s, end_time=e, is_active=True,
             created_at=dt.datetime(2024, 1, 1, 0, i))
        for i, (s, e) in enumerate([("09:00", "11:00"), ("10:30", "12:30"), ("12:00", "14:00"),
                                    ("23:00", "01:00")], start=1)
    ]
    rows.append(dict(id=9, movie_id=1, hall_id=1, show_date=D, start_time="10:00",
                     end_time="10:30", is_active=True, created_at=None))
    got = {r.showtime_id: (r.admitted, r.reason) for r in scheduling.admit_showtimes(_shows(spark, rows)).collect()}
    assert got == {1: (True, None), 2: (False, "OVERLAP"), 3: (True, None),
                   4: (False, "BAD_INTERVAL"), 9: (False, "OVERLAP")}


def test_admitted_never_overlap(spark, small):
    t = load_tables(spark, small)
    dec = scheduling.admit_showtimes(t).filter("admitted").select(F.col("showtime_id").alias("id"))
    kept = t.showtimes.join(dec, "id", "left_semi")
    conflicts = scheduling.showtime_conflicts(t.replace(showtimes=kept))
    assert conflicts.filter(F.col("conflicts") > 0).count() == 0
    n = t.showtimes.filter(F.col("is_active")).count()
    assert scheduling.admit_showtimes(t).count() == n


def test_maintenance_is_idempotent(spark, small):
    t = load_tables(spark, small)
    once = scheduling.schedule_maintenance(t)
    twice = scheduling.schedule_maintenance(t.replace(showtimes=once.cache()))
    assert_same(twice, rows_of(once))
    added = once.join(t.showtimes.select("id"), "id", "left_anti")
    per_day = {r[0]: r[1] for r in added.groupBy("show_date").count().collect()}
    assert all(v == 5 for v in per_day.values())


def _admit_model(location):
    import os

    import pyarrow.parquet as pq

    def hms(t):
        return t + ":00" if t is not None and len(t) == 5 else t

    rows = [r for r in pq.read_table(os.path.join(location, "showtimes.parquet")).to_pylist()
            if r["is_active"] is True]
    rows.sort(key=lambda r: (r["hall_id"], r["show_date"], r["created_at"] is None,
                             r["created_at"] or dt.datetime.min, r["id"]))
    out, admitted, group = {}, [], None
    for r in rows:
        if (r["hall_id"], r["show_date"]) != group:
            group, admitted = (r["hall_id"], r["show_date"]), []
        s, e = hms(r["start_time"]), hms(r["end_time"])
        if not e > s:
            out[r["id"]] = (False, "BAD_INTERVAL")
        elif any(a < e and b > s for a, b in admitted):
            out[r["id"]] = (False, "OVERLAP")
        else:
            admitted.append((s, e))
            out[r["id"]] = (True, None)
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_admission_matches_serial_model(spark, request, which):
    location = request.getfixturevalue(which)
    got = {r.showtime_id: (r.admitted, r.reason)
           for r in scheduling.admit_showtimes(load_tables(spark, location)).collect()}
    assert got == _admit_model(location)


def test_fill_schedule_fallbacks(spark):
    # Made-up catalog: two movies showing, two active halls and one inactive.
    from tests.golden import frame

    movies = frame(spark, "movies", [
        dict(id=20, title="B", status="NOW SHOWING", is_deleted=False),
        dict(id=10, title="A", status="NOW SHOWING", is_deleted=False),
        dict(id=30, title="C", status="NOW SHOWING", is_deleted=True),
    ])
    halls = frame(spark, "halls", [
        dict(id=7, name="h7", is_active=True), dict(id=5, name="h5", is_active=True),
        dict(id=3, name="h3", is_active=None),
    ])
    shows = frame(spark, "showtimes", [
        dict(id=1, movie_id=10, hall_id=5, show_date=dt.date(2026, 12, 30), start_time="10:00",
             end_time="12:00", is_active=True),
        dict(id=2, movie_id=10, hall_id=5, show_date=dt.date(2026, 12, 31), start_time="10:00",
             end_time="12:00", is_active=False),
    ])
    t = Tables(spark, frames={"movies": movies, "halls": halls, "showtimes": shows})
    got = sorted((str(r.show_date), r.start_time, r.end_time, r.movie_id, r.hall_id)
                 for r in scheduling.fill_schedule(t, dt.datetime(2026, 12, 29, 12), 3).collect())
    slots = [("10:30:00", "13:00:00", 10, 5), ("18:30:00", "21:00:00", 10, 5),
             ("14:00:00", "16:30:00", 20, 7), ("18:30:00", "21:30:00", 10, 5),
             ("19:00:00", "22:00:00", 20, 7)]
    want = sorted((d, *s) for d in ("2026-12-29", "2026-12-31") for s in slots)
    assert got == want
    none = t.replace(halls=halls.filter("id = 3"))
    assert scheduling.fill_schedule(none, dt.datetime(2026, 12, 29, 12), 3).count() == 0


def test_admit_proposals_against_existing(spark):
    # Made-up: show 1 in hall 1 on 2024-01-25, 18:30-21:00, and four proposals.
    t = _shows(spark, [dict(id=1, movie_id=1, hall_id=1, show_date=D, start_time="18:30",
                            end_time="21:00", is_active=True)])
    p = spark.createDataFrame(
        [(1, 1, D, "09:00", "11:00"), (2, 1, D, "10:30", "12:30"), (3, 1, D, "12:00", "14:00"),
         (4, 1, D, "20:00", "22:00"), (5, 1, D, "21:00", "23:00"), (6, 1, D, "23:00", "01:00")],
        "seq long, hall_id long, show_date date, start_time string, end_time string",
    )
    got = {r.seq: (r.admitted, r.reason) for r in scheduling.admit_proposals(t, p).collect()}
    assert got == {1: (True, None), 2: (False, "OVERLAP"), 3: (True, None),
                   4: (False, "OVERLAP"), 5: (True, None), 6: (False, "BAD_INTERVAL")}


def test_table_jobs_are_idempotent(spark, small):
    from marquee.operators import reservations

    t = load_tables(spark, small)
    for job, name in ((scheduling.deactivate_showtimes, "showtimes"),
                      (scheduling.expire_showtimes, "showtimes"),
                      (reservations.purge_expired_holds, "seat_holds")):
        once = job(t).cache()
        twice = job(t.replace(**{name: once}))
        assert_same(twice, rows_of(once))


def test_overlap_counts_equal_a_comparison_of_every_pair(spark):
    """Many shows here end before they start or touch each other."""
    rng = random.Random(5)

    def rows(n):
        return [(i, rng.randrange(3), "d", *(f"{rng.randrange(9)}" for _ in range(2))) for i in range(n)]

    shows = rows(150)
    probes = [r for r in rows(150) if r[3] < r[4]]
    kind = "pid bigint, hall_id bigint, show_date string, start string, end string"
    got = count_overlaps(spark.createDataFrame(probes, kind), spark.createDataFrame(shows, kind))
    assert {r.pid: r.overlaps for r in got.collect()} == {
        p[0]: sum(s[1] == p[1] and s[3] < p[4] and s[4] > p[3] for s in shows) for p in probes}
