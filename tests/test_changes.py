"""Batches of changes against hand-worked tables (all people and shows made up)."""

import datetime as dt

from marquee.operators import accounts, catalog, scheduling
from marquee.sources.requests import parse_requests
from tests import golden


def test_movies_are_added_and_edited(spark):
    t = golden.cinema(spark).replace(movies=golden.frame(spark, "movies", [
        dict(id=1, title="Old", genre="Drama", status="ENDED", is_deleted=True)]))
    fields = catalog.EDITABLE_MOVIE_FIELDS
    changes = [dict(seq=1, op="EDIT", id=1, title="Lost"), dict(seq=2, op="EDIT", id=1, title="New"),
               dict(seq=3, op="ADD", id=2, title="Added", status="COMING SOON"),
               dict(seq=4, op="EDIT", id=9, title="Unknown")]
    types = {f.name: f.dataType.simpleString() for f in t.movies.schema}
    schema = "seq bigint, op string, id bigint, " + ", ".join(f"`{c}` {types[c]}" for c in fields)
    batch = spark.createDataFrame(
        [tuple(c.get(k) for k in ("seq", "op", "id", *fields)) for c in changes], schema)
    rows = catalog.apply_movie_changes(t, batch, golden.AS_OF).orderBy("id").collect()
    assert [(r.id, r.title, r.genre, r.status, r.is_deleted, r.created_at) for r in rows] == [
        (1, "New", None, None, True, None),
        (2, "Added", None, "COMING SOON", False, golden.AS_OF)]


def test_last_user_change_wins(spark):
    t = golden.cinema(spark).replace(users=golden.frame(spark, "users", [
        dict(id=1, full_name="Ann", phone="1", role_id=1), dict(id=2, full_name="Ben", role_id=1)]))
    changes = spark.createDataFrame(
        [(1, 1, "ROLE", 3, None, None), (2, 1, "ROLE", 2, None, None),
         (1, 1, "PROFILE", None, "Anna", None), (5, 7, "ROLE", 3, None, None)],
        "seq bigint, user_id bigint, kind string, role_id bigint, full_name string, phone string")
    rows = accounts.update_users(t, changes).orderBy("id").collect()
    assert [(r.id, r.full_name, r.phone, r.role_id) for r in rows] == [
        (1, "Anna", None, 2), (2, "Ben", None, 1)]


def test_moves_avoid_active_shows_and_each_other(spark):
    day = dt.date(2024, 1, 25)

    def show(i, start, end, **kw):
        return dict(id=i, movie_id=1, hall_id=1, show_date=day, start_time=start, end_time=end,
                    is_active=True, **kw)

    t = golden.cinema(spark).replace(showtimes=golden.frame(spark, "showtimes", [
        show(1, "10:00:00", "12:00:00"), show(2, "13:00:00", "15:00:00"),
        show(3, "18:00:00", "20:00:00"), show(4, "21:00:00", "23:00:00")]))
    moves = [(1, 1, "14:00", "16:00"), (2, 2, "13:30", "15:30"), (3, 3, "15:30", "17:30"),
             (4, 4, "17:00", "17:45"), (5, 9, "08:00", "09:00")]
    changes = spark.createDataFrame(
        [(seq, i, 1, 1, day, start, end) for seq, i, start, end in moves],
        "seq bigint, showtime_id bigint, movie_id bigint, hall_id bigint, show_date date, "
        "start_time string, end_time string")
    decisions, shows = scheduling.reschedule_showtimes(t, changes)
    verdicts = {r.showtime_id: (r.accepted, r.reason) for r in decisions.collect()}
    assert verdicts == {1: (False, "OVERLAP"), 2: (True, None), 3: (True, None),
                        4: (False, "OVERLAP"), 9: (False, "UNKNOWN_SHOW")}
    assert {r.id: r.start_time for r in shows.collect()} == {
        1: "10:00:00", 2: "13:30", 3: "15:30", 4: "21:00:00"}


def test_overlong_seat_id_is_kept_as_unknown(spark):
    log = golden.frame(spark, "commands", [
        dict(command_id=1, ts=golden.AS_OF, kind="HOLD", showtime_id=1, seat_list="1001," + "9" * 30)])
    assert parse_requests(log).first().seat_ids == [1001, 2**63 - 1]
