"""A small made-up cinema used by the golden tests: hall 1 is 10 rows x 12
seats (rows A-G standard, H-I premium, J VIP), hall 2 is 8 x 10; show 1 is in
hall 1 on 2024-01-25, 18:30-21:00."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from marquee.operators.seeding import generate_seats
from marquee.sources.schemas import SCHEMAS
from marquee.sources.tables import Tables

AS_OF = dt.datetime(2024, 1, 25, 12, 0)


def frame(spark, name, rows):
    cols = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], SCHEMAS[name])


def seat_id(letter: str, col: int, hall: int = 1) -> int:
    return hall * 1000 + (ord(letter) - 65) * 100 + col


def cinema(spark) -> Tables:
    halls = frame(spark, "halls", [
        dict(id=1, name="One", hall_type="Standard", capacity=120, rows_count=10, cols_count=12,
             is_active=True),
        dict(id=2, name="Two", hall_type="Standard", capacity=80, rows_count=8, cols_count=10,
             is_active=True),
    ])
    tiers = {1: [1] * 7 + [2, 2, 3], 2: [1] * 5 + [2, 2, 3]}
    seats = generate_seats(halls, tiers).withColumn(
        "id", F.col("hall_id") * 1000 + (F.ascii("row_label") - 65) * 100 + F.col("col_number")
    ).select(*SCHEMAS["seats"].fieldNames())
    seat_types = frame(spark, "seat_types", [
        dict(id=1, name="Standard", base_price_lkr=Decimal("850.00")),
        dict(id=2, name="Premium", base_price_lkr=Decimal("1200.00")),
        dict(id=3, name="VIP", base_price_lkr=Decimal("1800.00")),
    ])
    shows = frame(spark, "showtimes", [
        dict(id=1, movie_id=1, hall_id=1, show_date=dt.date(2024, 1, 25), start_time="18:30:00",
             end_time="21:00:00", is_active=True),
    ])
    empty = {n: frame(spark, n, []) for n in
             ("bookings", "booking_seats", "seat_holds", "payments", "audit_logs", "users", "movies")}
    return Tables(spark, frames={"halls": halls, "seats": seats, "seat_types": seat_types,
                                 "showtimes": shows, **empty})


def command_log(spark):
    """The golden log: requests 1-13 on show 1 (all contact details made up)."""
    def at(m, s=0):
        return AS_OF + dt.timedelta(minutes=m, seconds=s)

    def a(*cols):
        return ",".join(str(seat_id("A", c)) for c in cols)

    online = dict(booking_source="ONLINE", customer_name="Test Buyer",
                  customer_email="buyer@example.org", customer_phone="+94000000000")
    rows = [
        dict(command_id=1, ts=at(0), kind="HOLD", showtime_id=1, seat_list=a(1, 2), session_id="s1"),
        dict(command_id=2, ts=at(1), kind="HOLD", showtime_id=1, seat_list=a(2, 3), session_id="s2"),
        dict(command_id=3, ts=at(2), kind="HOLD", showtime_id=1, seat_list=a(3), session_id="s3"),
        dict(command_id=4, ts=at(3), kind="HOLD", showtime_id=1, seat_list=a(1), session_id="s1"),
        dict(command_id=5, ts=at(5), kind="HOLD", showtime_id=1, seat_list=a(2), session_id="s2"),
        dict(command_id=6, ts=at(6), kind="BOOK", showtime_id=1, seat_list=a(3), session_id="s1",
             **online),
        dict(command_id=7, ts=at(6, 30), kind="BOOK", showtime_id=1, seat_list=a(3),
             session_id="s3", **online),
        dict(command_id=8, ts=at(7), kind="HOLD", showtime_id=1, seat_list=a(4, 4), session_id="s2"),
        dict(command_id=9, ts=at(7, 10), kind="HOLD", showtime_id=1,
             seat_list=str(seat_id("A", 1, hall=2)), session_id="s2"),
        dict(command_id=10, ts=at(7, 20), kind="BOOK", showtime_id=1,
             seat_list=str(seat_id("A", 1, hall=2)), session_id="s4", booking_source="CASHIER"),
        dict(command_id=11, ts=at(8), kind="CANCEL", booking_id=6),
        dict(command_id=12, ts=at(8, 30), kind="HOLD", showtime_id=1, seat_list=a(3), session_id="s3"),
        dict(command_id=13, ts=at(9), kind="HOLD", showtime_id=1, seat_list="", session_id="s3"),
    ]
    for r in rows:
        r["received_at"] = r["ts"]
    return frame(spark, "commands", rows)


def sales_cinema(spark) -> Tables:
    """The cinema with a third hall (5 x 10, rows A-B premium, C-E VIP), four
    movies (Alpha and Beta showing, Gamma archived, Delta coming soon), shows
    1-3 and five made-up bookings."""
    base = cinema(spark)
    hall3 = frame(spark, "halls", [dict(id=3, name="Three", hall_type="Premium", capacity=50,
                                        rows_count=5, cols_count=10, is_active=True)])
    seats3 = generate_seats(hall3, {3: [2, 2, 3, 3, 3]}).withColumn(
        "id", F.col("hall_id") * 1000 + (F.ascii("row_label") - 65) * 100 + F.col("col_number")
    ).select(*SCHEMAS["seats"].fieldNames())
    movies = frame(spark, "movies", [
        dict(id=1, title="Alpha", status="NOW SHOWING", is_deleted=False),
        dict(id=2, title="Beta", status="NOW SHOWING", is_deleted=False),
        dict(id=3, title="Gamma", status="ENDED", is_deleted=True),
        dict(id=4, title="Delta", status="COMING SOON", is_deleted=False),
    ])
    shows = frame(spark, "showtimes", [
        dict(id=1, movie_id=1, hall_id=1, show_date=dt.date(2024, 1, 25), start_time="18:30:00",
             end_time="21:00:00", is_active=True),
        dict(id=2, movie_id=2, hall_id=2, show_date=dt.date(2024, 1, 25), start_time="14:00:00",
             end_time="16:30:00", is_active=True),
        dict(id=3, movie_id=3, hall_id=3, show_date=dt.date(2024, 1, 24), start_time="18:30:00",
             end_time="21:30:00", is_active=False),
    ])

    def when(day, hour, minute=0):
        return dt.datetime(2024, 1, day, hour, minute)

    bookings = frame(spark, "bookings", [
        dict(id=1, booking_ref="R1", showtime_id=1, booking_source="ONLINE",
             booking_status="CONFIRMED", created_at=when(24, 9), total_amount_lkr=Decimal("1750")),
        dict(id=2, booking_ref="R2", showtime_id=1, booking_source="CASHIER",
             booking_status="CONFIRMED", created_at=when(25, 10), total_amount_lkr=Decimal("3000")),
        dict(id=3, booking_ref="R3", showtime_id=1, booking_source="ONLINE",
             booking_status="CANCELLED", created_at=when(25, 10, 30),
             total_amount_lkr=Decimal("900")),
        dict(id=4, booking_ref="R4", showtime_id=2, booking_source="ONLINE",
             booking_status="PENDING", created_at=when(25, 11), total_amount_lkr=Decimal("1250")),
        dict(id=5, booking_ref="R5", showtime_id=3, booking_source="CASHIER",
             booking_status="COMPLETED", created_at=when(22, 15), total_amount_lkr=Decimal("3600")),
    ])
    price = {"A": Decimal("850"), "H": Decimal("1200"), "J": Decimal("1800"),
             "F": Decimal("1200"), "C": Decimal("1800")}
    tickets = [(1, "A", 2, 1), (1, "A", 10, 1), (2, "H", 1, 1), (2, "J", 1, 1), (3, "A", 3, 1),
               (4, "F", 1, 2), (5, "C", 1, 3), (5, "C", 2, 3)]
    booking_seats = frame(spark, "booking_seats", [
        dict(id=i, booking_id=b, seat_id=seat_id(r, c, h), price_lkr=price[r])
        for i, (b, r, c, h) in enumerate(tickets, start=1)
    ])
    return base.replace(
        halls=base.halls.unionByName(hall3), seats=base.seats.unionByName(seats3),
        movies=movies, showtimes=shows, bookings=bookings, booking_seats=booking_seats,
    )
