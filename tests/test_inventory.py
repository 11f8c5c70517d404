"""Seat inventory against SQL statements, golden seat-map cases and request checks."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marquee.operators import inventory
from marquee.sources.requests import parse_requests
from marquee.sources.schemas import SCHEMAS
from marquee.sources.tables import Tables, load_tables
from tests.conftest import assert_same, duck

CASES = [
    (inventory.active_holds, inventory.ACTIVE_HOLDS_SQL, False),
    (inventory.hall_seat_layout, inventory.HALL_SEAT_LAYOUT_SQL, True),
    (inventory.booked_seats, inventory.BOOKED_SEATS_SQL, False),
    (inventory.double_sold_seats, inventory.DOUBLE_SOLD_SEATS_SQL, False),
    (inventory.seat_map, inventory.SEAT_MAP_SQL, False),
    (inventory.seat_status_counts, inventory.SEAT_STATUS_COUNTS_SQL, False),
]


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_inventory_matches_sql(spark, request, which, fn, sql, ordered):
    location = request.getfixturevalue(which)
    assert_same(fn(load_tables(spark, location)), duck(sql, location), ordered=ordered)


def _frame(spark, name, rows):
    cols = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], SCHEMAS[name])


def golden_tables(spark):
    """Made-up cinema: hall 1 is 10 x 12 with tiers by row; show 1 on 2024-01-25."""
    from marquee.operators.seeding import generate_seats

    halls = _frame(spark, "halls", [dict(id=1, name="One", hall_type="Standard", capacity=120,
                                         rows_count=10, cols_count=12, is_active=True),
                                    dict(id=2, name="Two", hall_type="Standard", capacity=80,
                                         rows_count=8, cols_count=10, is_active=True)])
    tiers = {1: [1] * 7 + [2, 2, 3], 2: [1] * 5 + [2, 2, 3]}
    seats = generate_seats(halls, tiers).withColumn(
        "id", F.col("hall_id") * 1000 + (F.ascii("row_label") - 65) * 100 + F.col("col_number")
    ).select(*SCHEMAS["seats"].fieldNames())
    seat_types = _frame(spark, "seat_types", [
        dict(id=1, name="Standard", base_price_lkr=Decimal("850.00")),
        dict(id=2, name="Premium", base_price_lkr=Decimal("1200.00")),
        dict(id=3, name="VIP", base_price_lkr=Decimal("1800.00")),
    ])
    shows = _frame(spark, "showtimes", [dict(id=1, movie_id=1, hall_id=1, show_date=dt.date(2024, 1, 25),
                                             start_time="18:30:00", end_time="21:00:00", is_active=True)])
    return Tables(spark, frames={"halls": halls, "seats": seats, "seat_types": seat_types,
                                 "showtimes": shows})


def sid(letter, col, hall=1):
    return hall * 1000 + (ord(letter) - 65) * 100 + col


def test_golden_seat_map(spark):
    t = golden_tables(spark)
    D = dt.datetime(2024, 1, 25, 12, 0)
    bookings = _frame(spark, "bookings", [
        dict(id=1, showtime_id=1, booking_status="CONFIRMED"),
        dict(id=2, showtime_id=1, booking_status="CONFIRMED"),
        dict(id=3, showtime_id=1, booking_status="CANCELLED"),
    ])
    tickets = _frame(spark, "booking_seats", [
        dict(id=1, booking_id=1, seat_id=sid("A", 2)), dict(id=2, booking_id=1, seat_id=sid("A", 10)),
        dict(id=3, booking_id=2, seat_id=sid("H", 1)), dict(id=4, booking_id=2, seat_id=sid("J", 1)),
        dict(id=5, booking_id=3, seat_id=sid("A", 3)),
    ])
    holds = _frame(spark, "seat_holds", [
        dict(id=1, showtime_id=1, seat_id=sid("A", 4), session_id="s1", expires_at=D.replace(minute=3)),
        dict(id=2, showtime_id=1, seat_id=sid("A", 5), session_id="s2", expires_at=D.replace(minute=4)),
        dict(id=3, showtime_id=1, seat_id=sid("A", 6), session_id="s2", expires_at=D),
        dict(id=4, showtime_id=1, seat_id=sid("A", 2), session_id="s2", expires_at=D.replace(minute=4)),
    ])
    t = t.replace(bookings=bookings, booking_seats=tickets, seat_holds=holds)
    row = inventory.seat_status_counts(t, D, "s1").first()
    assert (row.seats, row.booked, row.selected, row.held, row.available) == (120, 4, 1, 1, 114)
    none = inventory.seat_status_counts(t, D, "").first()
    assert (none.selected, none.held) == (0, 2)


def test_parse_keeps_only_digit_tokens(spark):
    # Made-up request rows with malformed seat lists.
    cmds = _frame(spark, "commands", [
        dict(command_id=1, kind="HOLD", seat_list="1,2, 3,-4,5.5,abc,,7,7,٣"),
        dict(command_id=2, kind="HOLD", seat_list=None),
        dict(command_id=2, kind="HOLD", seat_list=None),
        dict(command_id=3, kind="BOOK", booking_source="ONLINE", customer_name=" A ",
             customer_email="", customer_phone="1"),
        dict(command_id=4, kind="BOOK", booking_source="CASHIER", payment_method=" Card "),
    ])
    got = {r.command_id: r for r in parse_requests(cmds).collect()}
    assert got[1].seat_ids == [1, 2, 7, 7] and got[2].seat_ids == []
    assert (got[3].valid, got[3].reason, got[3].customer_name) == (False, "MISSING_CONTACT", "A")
    assert got[4].valid and got[4].customer_name == "Walk-in Customer" and got[4].payment_method == "Card"
    assert len(got) == 4


def test_seat_map_export_round_trip(spark, small):
    import tempfile

    t = load_tables(spark, small)
    records = inventory.seat_map_records(t)
    folder = tempfile.mkdtemp(prefix="marquee-export-")
    inventory.export_seat_maps(records, folder)
    back = inventory.parse_json_records(spark.read.text(folder))
    seats = back.select("showtime_id", F.explode("seats").alias("s")).select(
        "showtime_id", "s.seat_id", "s.seat_number", "s.row_label", "s.col_number", "s.status",
        "s.price")
    upcoming = inventory.seat_map(t, from_date=dt.date(2026, 12, 15)).select(
        "showtime_id", "seat_id", "seat_number", "row_label", "col_number", "status",
        "base_price_lkr")
    assert seats.exceptAll(upcoming).count() == 0 and upcoming.exceptAll(seats).count() == 0
    ordered = back.select(F.col("seats.row_label").alias("r"), F.col("seats.col_number").alias("c"))
    for row in ordered.collect():
        keys = list(zip(row.r, row.c))
        assert keys == sorted(keys)


def test_export_json_round_trip(spark, small):
    import tempfile

    from marquee.operators import catalog
    from marquee.sources.snapshot import export_json

    t = load_tables(spark, small)
    found = catalog.filter_movies(t)
    folder = tempfile.mkdtemp(prefix="marquee-json-")
    export_json(found, folder)
    back = spark.read.schema(found.schema).json(folder)
    assert back.exceptAll(found).count() == 0 and found.exceptAll(back).count() == 0
