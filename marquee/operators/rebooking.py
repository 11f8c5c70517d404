"""Moving customers when upcoming shows are taken off the schedule.

Bookings are served first come, first served, and each takes seats away from
the next, so a movie's bookings are folded in order; movies are independent
and run in parallel.  The fold keeps only the free-seat counts of the movie's
own upcoming shows.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.exprs import as_datetime, hms, is_live, is_true, ts_lit
from marquee.operators.inventory import booked_seats
from marquee.sources.tables import Tables

DECISIONS = ("booking_id bigint, old_showtime_id bigint, new_showtime_id bigint, seats bigint, "
             "action string")


class OpenShows:
    """A movie's shows that still have free seats, in (start, id) order."""

    def __init__(self) -> None:
        self.shows: list[tuple[int, int]] = []
        self.free: dict[int, int] = {}

    def add(self, start: int, show: int, free: int) -> None:
        self.shows.append((start, show))
        self.free[show] = free

    def take(self, start: int, seats: int) -> int | None:
        """The show nearest to ``start`` with room, or None; its seats are taken."""
        shows, free = self.shows, self.free
        split = bisect_right(shows, start, key=lambda s: s[0])
        before = None
        for i in range(split - 1, -1, -1):
            if before is not None and shows[i][0] != shows[before][0]:
                break
            if free[shows[i][1]] >= seats:
                before = i  # of shows with one start, the smallest id is met last
        after = next((i for i in range(split, len(shows)) if free[shows[i][1]] >= seats), None)
        if before is None and after is None:
            return None
        if before is None or (after is not None
                              and shows[after][0] - start < start - shows[before][0]):
            before = after
        show = shows[before][1]
        free[show] -= seats
        if not free[show]:
            del shows[before]
        return show


def _assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by movie: its open shows by start, then its bookings in turn."""
    movie, open_shows = None, OpenShows()
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if row["movie_id"] != movie:
                movie, open_shows = row["movie_id"], OpenShows()
            if row["booking_id"] is None:
                open_shows.add(row["start"], row["showtime_id"], row["seats"])
                continue
            show = open_shows.take(row["start"], row["seats"])
            out.append((row["booking_id"], row["showtime_id"], show, row["seats"],
                        "REFUND" if show is None else "MOVE"))
        columns = list(zip(*out)) or [()] * 5
        types = [pa.int64()] * 4 + [pa.string()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)],
            names=["booking_id", "old_showtime_id", "new_showtime_id", "seats", "action"])


def rebook_removed_shows(t: Tables, as_of=None) -> DataFrame:
    """One row per live booking of an upcoming show that is no longer active.

    A booking moves whole to the active upcoming show of the same movie that
    starts nearest to its own (then the earlier, then the smaller id) and has
    enough seats left; without one it is refunded.
    """
    start = F.concat_ws(" ", F.col("show_date").cast("string"), hms("start_time"))
    upcoming = t.showtimes.select(
        F.col("id").alias("showtime_id"), "movie_id", "hall_id",
        is_true("is_active").alias("_active"), start.cast("timestamp_ntz").alias("_start"),
    ).filter(F.col("_start") > ts_lit(as_datetime(as_of)))
    micros = F.unix_micros(F.col("_start").cast("timestamp")).alias("start")
    removed = upcoming.filter(~F.col("_active"))
    tickets = t.booking_seats.groupBy("booking_id").agg(F.count(F.lit(1)).alias("seats"))
    affected = (
        t.bookings.filter(is_live("booking_status"))
        .select(F.col("id").alias("booking_id"), "showtime_id", "created_at")
        .join(removed, "showtime_id")
        .join(tickets, "booking_id")
        .select("movie_id", "showtime_id", micros, "booking_id", "created_at", "seats")
    )
    active = upcoming.filter("_active")
    seats = t.seats.select("hall_id", F.col("id").alias("seat_id"))
    capacity = seats.groupBy("hall_id").agg(F.count(F.lit(1)).alias("_all"))
    taken = (
        booked_seats(t).join(active.select("showtime_id", "hall_id"), "showtime_id")
        .join(seats, ["hall_id", "seat_id"], "left_semi")
        .groupBy("showtime_id").agg(F.count(F.lit(1)).alias("_taken"))
    )
    free = (
        active.join(affected.select("movie_id").distinct(), "movie_id", "left_semi")
        .join(capacity, "hall_id")
        .join(taken, "showtime_id", "left")
        .select("movie_id", "showtime_id", micros, F.lit(None).cast("bigint").alias("booking_id"),
                F.lit(None).cast("timestamp_ntz").alias("created_at"),
                (F.col("_all") - F.coalesce("_taken", F.lit(0))).alias("seats"))
        .filter(F.col("seats") > 0)
    )
    is_booking = F.col("booking_id").isNotNull()
    return (
        free.unionByName(affected)
        .repartition("movie_id")
        .sortWithinPartitions(
            "movie_id", is_booking, F.when(~is_booking, F.col("start")),
            F.when(~is_booking, F.col("showtime_id")), F.col("created_at").asc_nulls_last(),
            "booking_id")
        .mapInArrow(_assign, DECISIONS)
    )


def apply_rebooking(t: Tables, decisions: DataFrame) -> dict[str, DataFrame]:
    """The new ``bookings`` and ``booking_seats``: moved bookings on their new
    show with each ticket on its own free seat (price unchanged), the others
    cancelled and refunded.  ``decisions`` should be stored, as it is read
    several times."""
    d = decisions.select(F.col("booking_id").alias("id"), "new_showtime_id",
                         F.col("action").alias("_action"))
    refund = F.col("_action") == "REFUND"
    changed = {
        "showtime_id": F.coalesce("new_showtime_id", "showtime_id"),
        "booking_status": F.when(refund, "CANCELLED").otherwise(F.col("booking_status")),
        "payment_status": F.when(refund, "REFUNDED").otherwise(F.col("payment_status")),
    }
    bookings = t.bookings.join(d, "id", "left").select(
        *[changed.get(c, F.col(c)).alias(c) for c in t.bookings.columns])

    moved = decisions.filter(F.col("action") == "MOVE").select(
        "booking_id", F.col("new_showtime_id").alias("showtime_id"))
    # Both numberings stay within one show, whose hall bounds them.
    in_show = Window.partitionBy("showtime_id")
    tickets = t.booking_seats.select("id", "booking_id").join(moved, "booking_id").select(
        "id", "showtime_id", F.row_number().over(in_show.orderBy("id")).alias("_n"))
    free = (
        t.showtimes.select(F.col("id").alias("showtime_id"), "hall_id")
        .join(moved, "showtime_id", "left_semi")
        .join(t.seats.select("hall_id", F.col("id").alias("seat_id")), "hall_id")
        .join(booked_seats(t), ["showtime_id", "seat_id"], "left_anti")
        .select("showtime_id", F.col("seat_id").alias("_seat"),
                F.row_number().over(in_show.orderBy("seat_id")).alias("_n"))
    )
    placed = tickets.join(free, ["showtime_id", "_n"]).select("id", "_seat")
    seats = t.booking_seats.join(placed, "id", "left").select(
        *[(F.coalesce("_seat", "seat_id") if c == "seat_id" else F.col(c)).alias(c)
          for c in t.booking_seats.columns])
    return {"bookings": bookings, "booking_seats": seats}
