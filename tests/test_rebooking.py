"""Rebooking against one-at-a-time processing of the same bookings, and the
seats that moved tickets get."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marquee.functions.exprs import DEFAULT_AS_OF
from marquee.operators import inventory, rebooking
from marquee.sources.tables import load_tables


def one_at_a_time(t):
    starts = {s.id: dt.datetime.fromisoformat(f"{s.show_date} {s.start_time}")
              for s in t.showtimes.collect()}
    shows = {s.id: s for s in t.showtimes.collect() if starts[s.id] > DEFAULT_AS_OF}
    halls = defaultdict(set)
    for s in t.seats.collect():
        halls[s.hall_id].add(s.id)
    booked = defaultdict(set)
    for r in inventory.booked_seats(t).collect():
        booked[r.showtime_id].add(r.seat_id)
    free = {i: len(halls[s.hall_id] - booked[i]) for i, s in shows.items() if s.is_active}
    tickets = defaultdict(int)
    for r in t.booking_seats.collect():
        tickets[r.booking_id] += 1
    live = [b for b in t.bookings.collect()
            if b.booking_status not in (None, "CANCELLED") and tickets[b.id]
            and b.showtime_id in shows and not shows[b.showtime_id].is_active]
    out = []
    for b in sorted(live, key=lambda b: (b.created_at or dt.datetime.max, b.id)):
        old, n = b.showtime_id, tickets[b.id]
        fits = [(abs(starts[i] - starts[old]), starts[i], i) for i in free
                if shows[i].movie_id == shows[old].movie_id and free[i] >= n]
        new = min(fits)[2] if fits else None
        if fits:
            free[new] -= n
        out.append((b.id, old, new, n, "MOVE" if fits else "REFUND"))
    return out


@pytest.mark.parametrize("which", ["small", "odd", "crowded"])
def test_rebooking(spark, request, tmp_path, which):
    t = load_tables(spark, request.getfixturevalue("odd" if which == "odd" else "small"))
    if which == "crowded":
        # Few movies, tiny halls and half of the shows removed, so that shows fill up.
        t = t.replace(
            seats=t.seats.filter("row_label = 'A' AND col_number <= 3"),
            showtimes=t.showtimes.withColumns({"is_active": F.col("id") % 2 == 0,
                                               "movie_id": F.col("id") % 3}))
    want = one_at_a_time(t)
    rebooking.rebook_removed_shows(t).write.parquet(f"{tmp_path}/d")
    decisions = spark.read.parquet(f"{tmp_path}/d")
    assert sorted(map(tuple, decisions.collect())) == sorted(want)
    if which == "crowded":
        assert {row[4] for row in want} == {"MOVE", "REFUND"}

    new = t.replace(**rebooking.apply_rebooking(t, decisions))
    assert new.bookings.count() == t.bookings.count()
    assert new.booking_seats.count() == t.booking_seats.count()
    moved = {row[0]: row[2] for row in want if row[2] is not None}
    halls = {s.id: s.hall_id for s in t.showtimes.collect()}
    seat_hall = {s.id: s.hall_id for s in t.seats.collect()}
    taken = {tuple(r) for r in inventory.booked_seats(t).collect()}
    for r in new.booking_seats.collect():
        if r.booking_id in moved:
            show = moved[r.booking_id]
            assert seat_hall[r.seat_id] == halls[show] and (show, r.seat_id) not in taken
            taken.add((show, r.seat_id))
    refunded = {row[0] for row in want if row[4] == "REFUND"}
    for b in new.bookings.collect():
        assert b.id not in refunded or (b.booking_status, b.payment_status) == (
            "CANCELLED", "REFUNDED")
        assert b.id not in moved or b.showtime_id == moved[b.id]
