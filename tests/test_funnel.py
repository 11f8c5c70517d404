"""Session funnel and audit texts against hand-worked values."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marquee.operators import accounts, reservations
from tests import golden


def test_session_funnel(spark, tmp_path):
    t = golden.cinema(spark).replace(commands=golden.command_log(spark))
    r = reservations.resolve_reservations(t, folder=str(tmp_path))
    got = {row.session_id: tuple(row)[1:] for row in reservations.session_funnel(r).collect()}
    # tried, accepted, no seats, bad show, other hall, booked, held by other, sales, seconds
    assert got == {
        "s1": (2, 2, 0, 0, 0, 0, 0, 1, 360.0),
        "s2": (4, 1, 0, 0, 2, 0, 1, 0, None),
        "s3": (3, 2, 1, 0, 0, 0, 0, 0, None),
        "s4": (0, 0, 0, 0, 0, 0, 0, 1, None),
    }


@pytest.mark.parametrize("action,text", [
    ("ADD_MOVIE", "Added movie: Alpha {1} (ID: 7)"),
    ("EDIT_MOVIE", "Updated movie ID 7: Alpha {1}"),
    ("DELETE_MOVIE", "Soft deleted movie ID 7"),
    ("ADD_SHOWTIME", "Created showtime for movie 3 in hall 4 on 2026-12-20"),
    ("EDIT_SHOWTIME", "Updated showtime ID 7"),
    ("DELETE_SHOWTIME", "Deactivated showtime ID 7"),
    ("UPDATE_SEAT_PRICE", "Updated seat type ID 7 price to LKR 950.00"),
    ("REGISTER", "New customer registration: a@example.org"),
    ("LOGIN", "User a@example.org logged in successfully."),
    ("LOGOUT", "User logged out"),
    ("UPDATE_USER_ROLE", "Updated user ID 7 role to 2"),
])
def test_audit_texts(spark, action, text):
    request = spark.createDataFrame(
        [(7, "Alpha {1}", 3, 4, Decimal("950"), "a@example.org", 2)],
        "id bigint, title string, movie_id bigint, hall_id bigint, "
        "base_price_lkr decimal(10,2), email string, role_id bigint",
    ).withColumn("show_date", F.lit("2026-12-20").cast("date"))
    assert request.select(accounts.audit_text(action)).first()[0] == text


def test_audit_log_grows_only(spark):
    log = golden.frame(spark, "audit_logs", [dict(id=5, action="LOGIN", details="made up")])
    t = golden.cinema(spark).replace(audit_logs=log)
    requests = spark.createDataFrame(
        [("LOGOUT", 1, "10.0.0.1"), ("LOGOUT", 2, None), ("OTHER", 3, None)],
        "action string, user_id bigint, ip_address string",
    ).withColumn("created_at", F.lit("2026-12-20").cast("timestamp_ntz"))
    events = accounts.admin_audit_events(requests, ["LOGOUT"])
    rows = accounts.append_admin_audit(t, events).orderBy("id").collect()
    assert [r.id for r in rows] == [5, 6, 7]
    assert rows[0].details == "made up" and {r.user_id for r in rows[1:]} == {1, 2}
