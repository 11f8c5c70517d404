"""Catalog listings against SQL statements, plus filter semantics on made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marquee.operators import catalog
from marquee.sources.schemas import SCHEMAS
from marquee.sources.tables import Tables, load_tables
from tests.conftest import assert_same, duck, rows_of

CASES = [
    (catalog.filter_movies, catalog.FILTER_MOVIES_SQL, True),
    (catalog.search_movies, catalog.SEARCH_MOVIES_SQL, True),
    (catalog.movies_by_id, catalog.MOVIES_BY_ID_SQL, False),
    (catalog.local_movies, catalog.LOCAL_MOVIES_SQL, True),
    (catalog.international_movies, catalog.INTERNATIONAL_MOVIES_SQL, True),
    (catalog.list_halls, catalog.LIST_HALLS_SQL, True),
    (catalog.seat_price_list, catalog.SEAT_PRICE_LIST_SQL, True),
    (catalog.schedulable_movies, catalog.SCHEDULABLE_MOVIES_SQL, False),
    (catalog.home_shelves, catalog.HOME_SHELVES_SQL, False),
]


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_listing_matches_sql(spark, request, which, fn, sql, ordered):
    location = request.getfixturevalue(which)
    assert_same(fn(load_tables(spark, location)), duck(sql, location), ordered=ordered)


def _movies(spark, rows):
    base = {c: None for c in SCHEMAS["movies"].fieldNames()}
    full = [tuple({**base, **r}[c] for c in SCHEMAS["movies"].fieldNames()) for r in rows]
    return Tables(spark, frames={"movies": spark.createDataFrame(full, SCHEMAS["movies"])})


def test_wildcards_and_case(spark):
    # Made-up catalog rows for the test.
    t = _movies(spark, [
        dict(id=1, title="Monsoon Nights", status="NOW SHOWING", is_deleted=False, language="Sinhala"),
        dict(id=2, title="100% Love", status="NOW SHOWING", is_deleted=False, language="sinhala "),
        dict(id=3, title="Back\\slash", status="NOW SHOWING", is_deleted=None, language="English"),
        dict(id=4, title="M_N", status="Now Showing", is_deleted=False, language="Tamil",
             release_date=dt.date(2026, 1, 1)),
    ])
    ids = lambda df: sorted(r[0] for r in df.collect())
    assert ids(catalog.search_movies(t, "MONSOON")) == [1]
    assert ids(catalog.search_movies(t, "0%l")) == [2]
    assert ids(catalog.search_movies(t, "m_n")) == [1, 4]
    assert ids(catalog.search_movies(t, "")) == [1, 2, 4]
    assert ids(catalog.local_movies(t)) == [1]
    assert ids(catalog.international_movies(t)) == [2]
    assert ids(catalog.filter_movies(t, include_deleted=True, search="k\\s")) == [3]
    assert [r[0] for r in catalog.filter_movies(t).collect()] == [4, 1, 2]


def test_archive_is_idempotent_and_keeps_bookings(spark, small):
    t = load_tables(spark, small)
    m1, s1 = catalog.archive_movies(t)
    t2 = t.replace(movies=m1, showtimes=s1)
    m2, s2 = catalog.archive_movies(t2)
    assert_same(m2, rows_of(m1))
    assert_same(s2, rows_of(s1))
    target = (F.col("status") == "ENDED") & ~F.coalesce(F.col("is_deleted"), F.lit(False))
    ended = {r[0] for r in t.movies.filter(target).select("id").collect()}
    inactive = s1.filter(F.col("movie_id").isin(list(ended)) & F.col("is_active")).count()
    assert inactive == 0


def test_reprice_last_change_wins(spark, small):
    t = load_tables(spark, small)
    changes = spark.createDataFrame(
        [(1, 1, "950.00"), (2, 3, "2250.00"), (3, 3, "2200.00"), (4, 9, "100.00")],
        "seq long, seat_type_id long, price string",
    )
    got = {r.id: str(r.base_price_lkr) for r in catalog.reprice_seat_types(t, changes).collect()}
    old = {r.id: str(r.base_price_lkr) for r in t.seat_types.collect()}
    assert got[1] == "950.00" and got[3] == "2200.00"
    assert got[2] == old[2] and set(got) == set(old)
