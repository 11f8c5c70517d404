"""The reservation fold against a serial brute-force model, plus the
golden command log and the bulk table jobs."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marquee.operators import inventory, reservations
from marquee.sources.requests import parse_requests
from marquee.sources.tables import load_tables
from tests import reservation_model


@pytest.mark.parametrize("which", ["small", "odd"])
def test_fold_matches_serial_model(spark, request, which):
    location = request.getfixturevalue(which)
    t = load_tables(spark, location)
    r = reservations.resolve_reservations(t)
    got = {row.command_id: tuple(row)[1:] for row in r.decisions.collect()}
    want = reservation_model.resolve(location)
    assert set(got) == set(want)
    bad = [(k, got[k], want[k]) for k in want if got[k] != want[k]]
    assert not bad, bad[:5]


def test_no_seat_sold_twice_by_accepted_requests(spark, small):
    t = load_tables(spark, small)
    r = reservations.resolve_reservations(t)
    t2 = reservations.apply_resolution(t, r)
    new = t2.bookings.join(t.bookings.select("id"), "id", "left_anti")
    tickets = t2.booking_seats.join(new.filter(F.col("booking_status") != "CANCELLED")
                                    .select(F.col("id").alias("booking_id"), "showtime_id"), "booking_id")
    assert tickets.groupBy("showtime_id", "seat_id").count().filter("count > 1").count() == 0
    n_ok = r.decisions.filter(F.col("booking_id").isNotNull()).count()
    assert new.count() == n_ok
    assert t2.payments.count() == t.payments.count() + n_ok
    assert t2.audit_logs.count() == t.audit_logs.count() + n_ok
    assert t2.audit_logs.select("id").distinct().count() == t2.audit_logs.count()


def test_ended_holds_do_not_return(spark, small):
    t = load_tables(spark, small)
    r = reservations.resolve_reservations(t)
    left = reservations.apply_resolution(t, r).seat_holds.join(
        r.fold.select("showtime_id").distinct(), "showtime_id", "left_semi")
    want = r.fold_records("H").select("showtime_id", "seat_id")
    assert sorted(left.select("showtime_id", "seat_id").collect()) == sorted(want.collect())


def test_bulk_jobs(spark, small):
    t = load_tables(spark, small)
    parsed = parse_requests(t.commands)
    sales = reservations.accepted_by_check(t, parsed, None)
    books = reservations.create_bookings(sales)
    row = books.orderBy("booking_id").first()
    assert row.booking_ref == f"TKT-{row.created_at:%Y%m%d}-{10000 + row.booking_id}"
    pays = reservations.record_payments(sales).orderBy("booking_id").first()
    assert pays.transaction_ref == "PAY-" + row.booking_ref
    remaining = reservations.release_holds(t, sales)
    assert remaining.count() <= t.seat_holds.count()
    cancelled = reservations.cancel_bookings(t, parsed)
    again = reservations.cancel_bookings(t.replace(bookings=cancelled), parsed)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, cancelled.collect()))
    holds = parsed.filter((F.col("kind") == "HOLD") & F.col("valid"))
    ok = inventory.check_hold_requests(t, holds).filter("accepted").select("command_id")
    placed = reservations.place_holds(t, holds.join(ok, "command_id"))
    assert placed.groupBy("showtime_id", "seat_id").count().filter("count > 1").count() == 0
    audit = reservations.audit_events(sales).orderBy("created_at").first()
    assert audit.details.startswith("Booking TKT-") and "seats, Total: LKR " in audit.details
    assert reservations.purge_expired_holds(t).filter(
        F.col("expires_at") <= dt.datetime(2026, 12, 15, 12)).count() == 0


def test_golden_command_log(spark):
    from tests import golden

    t = golden.cinema(spark)
    t = t.replace(commands=golden.command_log(spark))
    r = reservations.resolve_reservations(t)
    got = {row.command_id: (row.accepted, row.reason, row.conflict_seat, row.expires_at,
                            row.booking_id, row.total_amount_lkr) for row in r.decisions.collect()}
    def at(m, s=0):
        return golden.AS_OF + dt.timedelta(minutes=m, seconds=s)

    assert got[1] == (True, None, None, at(5), None, None)
    assert got[2] == (False, "HELD_BY_OTHER", "A2", None, None, None)
    assert got[3] == (True, None, None, at(7), None, None)
    assert got[4] == (True, None, None, at(8), None, None)
    assert got[5] == (True, None, None, at(10), None, None)
    assert got[6] == (True, None, None, None, 6, Decimal("900.00"))
    assert got[7] == (False, "ALREADY_BOOKED", "A3", None, None, None)
    assert got[8][:2] == (False, "SEAT_NOT_IN_HALL")
    assert got[9][:2] == (False, "SEAT_NOT_IN_HALL")
    assert got[10] == (True, None, None, None, 10, Decimal("850.00"))
    assert got[11][:2] == (True, None)
    assert got[12] == (True, None, None, at(13, 30), None, None)
    assert got[13][:2] == (False, "NO_SEATS")
    new = reservations.apply_resolution(t, r)
    holds = {(h.seat_id, h.session_id) for h in new.seat_holds.collect()
             if h.expires_at > at(9)}
    assert holds == {(golden.seat_id("A", 2), "s2"), (golden.seat_id("A", 3), "s3")}
    live = [b.id for b in new.bookings.collect() if b.booking_status != "CANCELLED"]
    assert live == [10]
    lapsed = {(h.seat_id, h.session_id) for h in reservations.lapsed_holds(t, r, golden.AS_OF).collect()}
    assert (golden.seat_id("A", 2), "s1") in lapsed


def test_hold_conversion_golden(spark):
    from tests import golden

    t = golden.cinema(spark).replace(commands=golden.command_log(spark))
    row = reservations.hold_conversion(reservations.resolve_reservations(t)).first()
    # s1, s2 and s3 held seats; only s1 bought, six minutes after its first hold.
    assert (row.holding_sessions, row.buying_sessions) == (3, 1)
    assert row.median_seconds == 360.0


def test_parsed_log_is_written_once_with_the_invalid_apart(spark, small, tmp_path):
    from marquee.plans import jobs

    parsed = jobs.parse_requests(spark, small, str(tmp_path))
    assert parsed.count() == load_tables(spark, small).commands.select("command_id").distinct().count()
    (folder,) = tmp_path.glob("requests-*")
    apart = spark.read.parquet(str(folder / "valid=false"))
    assert {r.reason for r in apart.collect()} == {"MISSING_CONTACT"}
    assert apart.count() == parsed.where("not valid").count()


def test_accepted_holds_are_decided_once(spark, small, tmp_path):
    from marquee.plans import jobs

    placed = jobs.place_holds(spark, small, str(tmp_path))
    (folder,) = tmp_path.glob("place-holds-*")
    t = load_tables(spark, small)
    want = reservations.place_holds(t, spark.read.parquet(str(folder / "accepted")))
    assert sorted(map(tuple, placed.collect()), key=repr) == sorted(
        map(tuple, want.select(placed.columns).collect()), key=repr)
