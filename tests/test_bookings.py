"""Booking views, tickets and accounts against SQL statements and golden values."""

import pytest

from marquee.operators import accounts, bookings, tickets
from marquee.sources.tables import load_tables
from tests.conftest import assert_same, duck

CASES = [
    (bookings.seat_labels, bookings.SEAT_LABELS_SQL, False),
    (bookings.booking_register, bookings.BOOKING_REGISTER_SQL, True),
    (bookings.recent_bookings, bookings.RECENT_BOOKINGS_SQL, True),
    (bookings.user_booking_history, bookings.USER_BOOKING_HISTORY_SQL, False),
    (bookings.booking_details, bookings.BOOKING_DETAILS_SQL, False),
    (accounts.user_directory, accounts.USER_DIRECTORY_SQL, True),
    (accounts.users_by_email, accounts.USERS_BY_EMAIL_SQL, False),
    (accounts.audit_trail, accounts.AUDIT_TRAIL_SQL, True),
]


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_view_matches_sql(spark, request, which, fn, sql, ordered):
    location = request.getfixturevalue(which)
    assert_same(fn(load_tables(spark, location)), duck(sql, location), ordered=ordered)


def test_ticket_lines_end_with_total(spark, small):
    t = load_tables(spark, small)
    lines = tickets.ticket_lines(t)
    details = bookings.booking_details(t)
    from pyspark.sql import functions as F

    last = lines.groupBy("booking_id").agg(F.max_by("label", "line_no").alias("label"),
                                           F.count(F.lit(1)).alias("n"))
    j = last.join(details.select("booking_id", F.size("seats").alias("k")), "booking_id")
    assert j.filter((F.col("label") != "TOTAL AMOUNT") | (F.col("n") != F.col("k") + 1)).count() == 0
    assert lines.filter(~F.col("amount_text").rlike(r"^Rs\. [0-9]{1,3}(,[0-9]{3})*\.[0-9]{2}$")).count() == 0


def test_manifest_code_text(spark, small):
    t = load_tables(spark, small)
    row = tickets.ticket_manifest(t, issuer="ISSUER").orderBy("booking_id").first()
    assert row.qr_text.startswith(f"ISSUER|REF:{row.booking_ref}|BOOKING_ID:{row.booking_id}|STATUS:")
    assert len(row.show_time) == 5


def test_register_users_rejects_taken_emails(spark, small):
    t = load_tables(spark, small)
    out = accounts.register_users(t)
    rows = out.collect()
    assert len({r.email for r in rows}) == len(rows)
    taken = {r[0].lower() for r in t.users.select("email").collect()}
    for r in rows:
        assert r.accepted == (r.email not in taken)
        assert r.email == r.email.lower().strip()


def test_filtered_register_labels_only_its_bookings(spark, small):
    from pyspark.sql import functions as F

    t = load_tables(spark, small)
    full = {(r.booking_id, r.payment_id): r for r in bookings.booking_register(t).collect()}
    some = bookings.booking_register(t, search="a", status="CONFIRMED").collect()
    assert some and all(r.booking_status == "CONFIRMED" for r in some)
    assert all(full[(r.booking_id, r.payment_id)] == r for r in some)
    hist = bookings.user_booking_history(t, user_ids=[1]).collect()
    everyone = bookings.user_booking_history(t).filter(F.col("user_id") == 1).collect()
    assert hist == everyone


def test_details_by_id_and_ref(spark, small):
    t = load_tables(spark, small)
    full = {r.booking_id: r for r in bookings.booking_details(t).collect()}
    some = list(full)[:7]
    by_id = bookings.booking_details(t, ids=some).collect()
    assert sorted(r.booking_id for r in by_id) == sorted(some)
    assert all(full[r.booking_id] == r for r in by_id)
    ref = full[some[0]].booking_ref
    assert [r.booking_id for r in bookings.booking_details(t, refs=[ref]).collect()] == [some[0]]
