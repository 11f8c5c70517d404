"""Offers of other seats against a serial search over every run of seats."""

from decimal import Decimal

import pytest

from marquee.operators import inventory, offers, reservations
from marquee.sources.tables import load_tables


def plain(t, r):
    parsed = {c.command_id: c for c in r.parsed.collect()}
    decided = {d.command_id: d for d in r.decisions.collect()}
    shows = {s.id: s.hall_id for s in t.showtimes.collect()}
    price = {p.id: p.base_price_lkr for p in t.seat_types.collect()}
    seats = {s.id: s for s in t.seats.collect() if price.get(s.seat_type_id) is not None}
    after = reservations.apply_resolution(t, r)
    last = max(c.ts for c in parsed.values())
    taken = {tuple(x) for x in inventory.booked_seats(after).collect()}
    taken |= {(h.showtime_id, h.seat_id) for h in after.seat_holds.collect() if h.expires_at > last}
    books = sorted((c for c in parsed.values() if c.kind == "BOOK"), key=lambda c: (c.ts, c.command_id))
    buyers = {}
    for c in books:
        key = (c.showtime_id, c.session_id if c.session_id is not None else c.command_id)
        if decided[c.command_id].accepted:
            buyers.pop(key, None)
        elif (decided[c.command_id].reason == "ALREADY_BOOKED" and c.booking_source == "ONLINE"
              and c.showtime_id in shows):
            buyers[key] = c
    out = []
    for c in sorted(buyers.values(), key=lambda c: (c.ts, c.command_id)):
        places = {}
        for s in seats.values():
            if s.hall_id == shows[c.showtime_id] and (c.showtime_id, s.id) not in taken:
                key = (s.row_label, s.col_number)
                places[key] = min(places.get(key, s.id), s.id)
        wanted = set(c.seat_ids)
        listed = sum(price[seats[s].seat_type_id] for s in wanted)
        found = []
        for row, col in places:
            run = [places.get((row, col + i)) for i in range(len(wanted))]
            if None not in run:
                change = sum(price[seats[s].seat_type_id] for s in run) - listed
                found.append((abs(change), row, col, run, change))
        _, _, _, run, change = min(found, default=(None, None, None, None, None))
        taken |= {(c.showtime_id, s) for s in run or []}
        out.append((c.command_id, c.showtime_id, run, change))
    return sorted(out)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_like_serving_one_after_the_other(spark, request, which, tmp_path):
    t = load_tables(spark, request.getfixturevalue(which))
    r = reservations.resolve_reservations(t, folder=str(tmp_path))
    got = sorted(tuple(x) for x in offers.offer_other_seats(t, r).collect())
    want = plain(t, r)
    assert got == want and any(x[2] for x in want)


def test_nearest_price_then_row_then_column():
    free = offers.FreeSeats()
    for row, column, price in (("B", 1, 5), ("B", 2, 5), ("A", 1, 9), ("A", 3, 5), ("A", 4, 5), ("A", 5, 5)):
        free.add(row, column, 10 * column + (row == "B"), price)
    assert free.take(2, 10) == ([30, 40], 0)
    assert free.take(2, 10) == ([11, 21], 0)
    assert free.take(2, 10) is None
    assert free.take(1, 8) == ([10], 1)


def test_a_sold_out_show_is_not_searched_again():
    free = offers.FreeSeats()
    for column in (1, 2, 4):
        free.add("A", column, column, Decimal(100))
    assert free.take(3, Decimal(300)) is None
    rows, free.rows = free.rows, None
    assert free.take(3, Decimal(300)) is None and free.take(4, Decimal(400)) is None
    free.rows = rows
    assert free.take(2, Decimal(200)) == ([1, 2], 0)
