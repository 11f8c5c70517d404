"""Jobs that change tables or check requests, against independent SQL
statements over the same files (the jobs write their new tables to a fresh
folder; the comparison reads what they return)."""

import pytest

from marquee.operators import (
    accounts,
    catalog,
    inventory,
    reservations,
    scheduling,
    seeding,
    tickets,
)
from marquee.plans import jobs, pipelines
from marquee.sources import requests, tables
from tests.conftest import assert_same, duck

CASES = [
    (jobs.parse_requests, requests.PARSE_REQUESTS_SQL),
    (jobs.price_quotes, inventory.PRICE_QUOTES_SQL),
    (jobs.check_booking_requests, inventory.CHECK_BOOKING_REQUESTS_SQL),
    (jobs.check_hold_requests, inventory.CHECK_HOLD_REQUESTS_SQL),
    (jobs.seat_grid, inventory.SEAT_GRID_SQL),
    (jobs.showtimes_by_date, scheduling.SHOWTIMES_BY_DATE_SQL),
    (jobs.expire_showtimes, scheduling.EXPIRE_SHOWTIMES_SQL),
    (jobs.deactivate_showtimes, scheduling.DEACTIVATE_SHOWTIMES_SQL),
    (jobs.archive_movies, catalog.ARCHIVE_MOVIES_SQL),
    (jobs.ticket_manifest, tickets.TICKET_MANIFEST_SQL),
    (jobs.ticket_lines, tickets.TICKET_LINES_SQL),
    (jobs.generate_seats, seeding.GENERATE_SEATS_SQL),
    (jobs.register_users, accounts.REGISTER_USERS_SQL),
    (jobs.purge_expired_holds, reservations.PURGE_EXPIRED_HOLDS_SQL),
    (jobs.cancel_bookings, reservations.CANCEL_BOOKINGS_SQL),
    (jobs.create_bookings, reservations.CREATE_BOOKINGS_SQL),
    (jobs.record_payments, reservations.RECORD_PAYMENTS_SQL),
    (jobs.append_audit_events, reservations.APPEND_AUDIT_EVENTS_SQL),
    (jobs.release_holds, reservations.RELEASE_HOLDS_SQL),
    (jobs.place_holds, reservations.PLACE_HOLDS_SQL),
    (pipelines.load_cinema_tables, tables.LOAD_CINEMA_TABLES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, request, which, fn, sql):
    location = request.getfixturevalue(which)
    assert_same(fn(spark, location), duck(sql, location))
