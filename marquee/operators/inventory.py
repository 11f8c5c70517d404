"""Seat inventory: holds, sold seats, seat maps, quotes and request checks.

Seat status precedence is BOOKED, SELECTED (the viewer's own unexpired
hold), HELD (anyone else's unexpired hold), AVAILABLE.  A hold is expired
when ``expires_at <= as_of``.  Booking checks look only at seat existence
and sales; hold checks also look at the hall and rival holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.exprs import (
    MONEY_SUM,
    as_datetime,
    date_lit,
    fee_for,
    is_live,
    is_true,
    ts_lit,
)
from marquee.sources.requests import PARSE_REQUESTS_SQL
from marquee.sources.tables import Tables

DEFAULT_VIEWER = "POS-CASHIER-1"


def _ids(values) -> list[int]:
    return [int(v) for v in values]


def active_holds(t: Tables, as_of=None, showtime_ids=None) -> DataFrame:
    """Holds still in force at ``as_of`` (expiring strictly after it)."""
    h = t.seat_holds.filter(F.col("expires_at") > ts_lit(as_datetime(as_of)))
    if showtime_ids is not None:
        h = h.filter(F.col("showtime_id").isin(_ids(showtime_ids)))
    return h.select("id", "showtime_id", "seat_id", "session_id", "expires_at")


def hall_seat_layout(t: Tables, hall_ids=None) -> DataFrame:
    """Seats with tier name, current price and colour, by row and column.

    ``seat_types`` is a fixed four-row dimension, so it is broadcast.
    """
    s = t.seats
    if hall_ids is not None:
        s = s.filter(F.col("hall_id").isin(_ids(hall_ids)))
    tiers = t.seat_types.select(
        F.col("id").alias("seat_type_id"), F.col("name").alias("seat_type_name"),
        "base_price_lkr", "color_code",
    )
    return (
        s.select(F.col("id").alias("seat_id"), "hall_id", "seat_number", "row_label",
                 "col_number", "seat_type_id")
        .join(F.broadcast(tiers), "seat_type_id")
        .select("seat_id", "hall_id", "seat_number", "row_label", "col_number", "seat_type_id",
                "seat_type_name", "base_price_lkr", "color_code")
        .orderBy("hall_id", "row_label", "col_number", "seat_id")
    )


def live_tickets(t: Tables) -> DataFrame:
    """Tickets of live bookings with the booking's show: ticket id, booking, show, seat.

    Joined on the unique booking id, so popular shows cause no skew here.
    """
    live = t.bookings.filter(is_live("booking_status")).select(
        F.col("id").alias("booking_id"), "showtime_id"
    )
    return t.booking_seats.select(F.col("id").alias("ticket_id"), "booking_id", "seat_id").join(
        live, "booking_id"
    )


def booked_seats(t: Tables, showtime_ids=None) -> DataFrame:
    """Distinct (show, seat) pairs of live bookings."""
    b = live_tickets(t).select("showtime_id", "seat_id")
    if showtime_ids is not None:
        b = b.filter(F.col("showtime_id").isin(_ids(showtime_ids)))
    return b.distinct()


def double_sold_seats(t: Tables) -> DataFrame:
    """Seats with two or more live tickets for the same show."""
    return (
        live_tickets(t)
        .groupBy("showtime_id", "seat_id")
        .agg(
            F.count(F.lit(1)).alias("ticket_count"),
            F.array_sort(F.collect_set("booking_id")).alias("booking_ids"),
        )
        .filter(F.col("ticket_count") >= 2)
    )


def seat_map(
    t: Tables, as_of=None, session_id: str | None = DEFAULT_VIEWER, showtime_ids=None,
    from_date=None,
) -> DataFrame:
    """Every seat of each show with its status for the viewer ``session_id``.

    Shows are narrowed (ids, dates) before they meet the seats of their
    hall, since the map is shows x seats.
    """
    when = as_datetime(as_of)
    shows = t.showtimes.select(F.col("id").alias("showtime_id"), "hall_id", "show_date")
    if showtime_ids is not None:
        shows = shows.filter(F.col("showtime_id").isin(_ids(showtime_ids)))
    if from_date is not None:
        shows = shows.filter(F.col("show_date") >= date_lit(from_date))
    layout = hall_seat_layout(t).drop("seat_type_name", "color_code")
    if showtime_ids is not None or from_date is not None:
        t = t.replace(bookings=t.bookings.join(shows, "showtime_id", "left_semi"))
    booked = booked_seats(t).withColumn("_booked", F.lit(True))
    holds = active_holds(t, when).select(
        "showtime_id", "seat_id", F.col("session_id").alias("_holder")
    )
    viewer = F.lit(session_id) if session_id else F.lit(None).cast("string")
    status = (
        F.when(F.col("_booked"), F.lit("BOOKED"))
        .when(F.coalesce(F.col("_holder") == viewer, F.lit(False)), F.lit("SELECTED"))
        .when(F.col("_holder").isNotNull(), F.lit("HELD"))
        .otherwise(F.lit("AVAILABLE"))
    )
    return (
        shows.join(layout, "hall_id")
        .join(booked, ["showtime_id", "seat_id"], "left")
        .join(holds, ["showtime_id", "seat_id"], "left")
        .select("showtime_id", "seat_id", "seat_number", "row_label", "col_number",
                "seat_type_id", "base_price_lkr", status.alias("status"))
    )


def seat_grid(t: Tables, as_of=None, session_id: str | None = DEFAULT_VIEWER) -> DataFrame:
    """Seat map of upcoming shows nested by row, seats in column order."""
    when = as_datetime(as_of)
    m = seat_map(t, when, session_id, from_date=when.date())
    return (
        m.groupBy("showtime_id", "row_label")
        .agg(F.array_sort(F.collect_list(
            F.struct("col_number", "seat_id", "seat_number", "status"))).alias("_s"))
        .select(
            "showtime_id",
            "row_label",
            F.size("_s").cast("int").alias("seat_count"),
            F.transform("_s", lambda x: F.struct(
                x["seat_id"].alias("seat_id"), x["seat_number"].alias("seat_number"),
                x["col_number"].alias("col_number"), x["status"].alias("status"),
            )).alias("seats"),
        )
    )


def seat_status_counts(
    t: Tables, as_of=None, session_id: str | None = DEFAULT_VIEWER, showtime_ids=None
) -> DataFrame:
    """Per show: seats and how many are booked, selected, held and available."""
    m = seat_map(t, as_of, session_id, showtime_ids)

    def n(s: str) -> F.Column:
        return F.count(F.when(F.col("status") == s, 1)).alias(s.lower())

    return m.groupBy("showtime_id").agg(
        F.count(F.lit(1)).alias("seats"), n("BOOKED"), n("SELECTED"), n("HELD"), n("AVAILABLE")
    )


def seat_map_records(t: Tables, as_of=None, session_id: str | None = DEFAULT_VIEWER) -> DataFrame:
    """One JSON record per upcoming show: its id and its seats with status and price."""
    when = as_datetime(as_of)
    m = seat_map(t, when, session_id, from_date=when.date())
    return (
        m.groupBy("showtime_id")
        .agg(F.array_sort(F.collect_list(F.struct(
            "row_label", "col_number", "seat_id", "seat_number", "status",
            F.col("base_price_lkr").alias("price"),
        ))).alias("_s"))
        .select(
            "showtime_id",
            F.to_json(F.struct(
                "showtime_id",
                F.transform("_s", lambda x: F.struct(
                    x["seat_id"].alias("seat_id"), x["seat_number"].alias("seat_number"),
                    x["row_label"].alias("row_label"), x["col_number"].alias("col_number"),
                    x["status"].alias("status"), x["price"].alias("price"),
                )).alias("seats"),
            )).alias("json"),
        )
    )


def export_seat_maps(records: DataFrame, folder: str) -> None:
    """Write the records as JSON lines (one per show) into ``folder``."""
    records.select("json").write.mode("overwrite").text(folder)


def _request_seats(requests: DataFrame) -> DataFrame:
    """One row per request and distinct listed seat id."""
    return requests.select(
        "command_id", "showtime_id", F.explode(F.array_distinct("seat_ids")).alias("seat_id")
    )


def price_quotes(t: Tables, requests: DataFrame) -> DataFrame:
    """Ticket count, subtotal at current tier prices, fee and total per sale request.

    The basket is the distinct listed ids that are seats of a known tier.
    """
    priced = t.seats.select(F.col("id").alias("seat_id"), "seat_type_id").join(
        F.broadcast(t.seat_types.select(F.col("id").alias("seat_type_id"), "base_price_lkr")),
        "seat_type_id",
    )
    basket = (
        _request_seats(requests)
        .join(priced, "seat_id")
        .groupBy("command_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("base_price_lkr").alias("s"))
    )
    j = requests.select("command_id", "booking_source").join(basket, "command_id", "left")
    n = F.coalesce("n", F.lit(0))
    subtotal = F.coalesce("s", F.lit(0)).cast(MONEY_SUM)
    fee = fee_for("booking_source", n > 0)
    return j.select(
        "command_id",
        n.cast("int").alias("ticket_count"),
        subtotal.alias("subtotal"),
        fee.alias("fee"),
        (subtotal + fee).cast(MONEY_SUM).alias("total"),
    )


def check_hold_requests(t: Tables, requests: DataFrame, as_of=None) -> DataFrame:
    """First failure of each hold request, judged alone against the snapshot."""
    when = as_datetime(as_of)
    req = requests.select(
        "command_id", "showtime_id", "session_id", F.size("seat_ids").alias("_listed"),
        F.explode_outer(F.array_distinct("seat_ids")).alias("seat_id"))
    shows = t.showtimes.select(
        F.col("id").alias("showtime_id"), F.col("hall_id").alias("_show_hall"),
        is_true("is_active").alias("_active"),
    )
    seats = t.seats.select(F.col("id").alias("seat_id"), F.col("hall_id").alias("_seat_hall"),
                           "seat_number")
    booked = booked_seats(t).withColumn("_booked", F.lit(True))
    holds = active_holds(t, when).select("showtime_id", "seat_id", F.col("session_id").alias("_holder"))
    per_seat = (
        req.join(shows, "showtime_id", "left")
        .join(seats, "seat_id", "left")
        .join(booked, ["showtime_id", "seat_id"], "left")
        .join(holds, ["showtime_id", "seat_id"], "left")
    )
    rival = F.col("_holder").isNotNull() & ~F.col("_holder").eqNullSafe(F.col("session_id"))
    j = per_seat.groupBy("command_id", "_listed", "_active").agg(
        F.count(F.when(F.col("_seat_hall") == F.col("_show_hall"), 1)).alias("_in_hall"),
        F.min_by("seat_number", F.when(F.col("_booked"), F.col("seat_id"))).alias("_booked_seat"),
        F.min_by("seat_number", F.when(rival, F.col("seat_id"))).alias("_held_seat"),
    )
    reason = (
        F.when(F.col("_listed") == 0, "NO_SEATS")
        .when(~F.coalesce("_active", F.lit(False)), "BAD_SHOWTIME")
        .when(F.col("_in_hall") < F.col("_listed"), "SEAT_NOT_IN_HALL")
        .when(F.col("_booked_seat").isNotNull(), "ALREADY_BOOKED")
        .when(F.col("_held_seat").isNotNull(), "HELD_BY_OTHER")
    )
    return j.select("command_id", reason.alias("reason"), "_booked_seat", "_held_seat").select(
        "command_id",
        F.col("reason").isNull().alias("accepted"),
        "reason",
        F.when(F.col("reason") == "ALREADY_BOOKED", F.col("_booked_seat"))
        .when(F.col("reason") == "HELD_BY_OTHER", F.col("_held_seat"))
        .alias("conflict_seat"),
    )


def check_booking_requests(t: Tables, requests: DataFrame) -> DataFrame:
    """First failure of each sale request, judged alone (holds, hall and
    show activity are not checked)."""
    req = requests.select("command_id", "showtime_id", "seat_ids")
    seats = t.seats.select(F.col("id").alias("seat_id"), "seat_number", "seat_type_id").join(
        F.broadcast(t.seat_types.select(F.col("id").alias("seat_type_id"))), "seat_type_id"
    )
    booked = booked_seats(t).withColumn("_booked", F.lit(True))
    per_seat = (
        _request_seats(req)
        .join(seats, "seat_id", "left")
        .join(booked, ["showtime_id", "seat_id"], "left")
    )
    agg = per_seat.groupBy("command_id").agg(
        F.count("seat_type_id").alias("_known"),
        F.min_by("seat_number", F.when(F.col("_booked"), F.col("seat_id"))).alias("_booked_seat"),
    )
    shows = t.showtimes.select(F.col("id").alias("showtime_id"), F.lit(True).alias("_show"))
    j = req.join(shows, "showtime_id", "left").join(agg, "command_id", "left")
    reason = (
        F.when(F.size("seat_ids") == 0, "NO_SEATS")
        .when(F.coalesce("_known", F.lit(0)) < F.size("seat_ids"), "INVALID_SEATS")
        .when(F.col("_booked_seat").isNotNull(), "ALREADY_BOOKED")
        .when(F.col("_show").isNull(), "BAD_SHOWTIME")
    )
    return j.select(
        "command_id",
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
        F.when(reason == "ALREADY_BOOKED", F.col("_booked_seat")).alias("conflict_seat"),
    )


def parse_json_records(text: DataFrame) -> DataFrame:
    """Decode exported seat-map records (a ``value`` text column) back into rows."""
    schema = (
        "showtime_id bigint, seats array<struct<seat_id:bigint, seat_number:string, "
        "row_label:string, col_number:int, status:string, price:decimal(10,2)>>"
    )
    return text.select(F.from_json("value", schema).alias("r")).select("r.*")


ACTIVE_HOLDS_SQL = """
SELECT id, showtime_id, seat_id, session_id, expires_at FROM seat_holds
WHERE expires_at > TIMESTAMP '2026-12-15 12:00:00'
"""

HALL_SEAT_LAYOUT_SQL = """
SELECT s.id AS seat_id, s.hall_id, s.seat_number, s.row_label, s.col_number, s.seat_type_id,
       st.name AS seat_type_name, st.base_price_lkr, st.color_code
FROM seats s JOIN seat_types st ON st.id = s.seat_type_id
ORDER BY s.hall_id, s.row_label, s.col_number, s.id
"""

BOOKED_SEATS_SQL = """
SELECT DISTINCT b.showtime_id, bs.seat_id
FROM booking_seats bs JOIN bookings b ON b.id = bs.booking_id
WHERE b.booking_status IS NOT NULL AND b.booking_status <> 'CANCELLED'
"""

DOUBLE_SOLD_SEATS_SQL = """
SELECT b.showtime_id, bs.seat_id, count(*) AS ticket_count,
       list_sort(list(DISTINCT bs.booking_id)) AS booking_ids
FROM booking_seats bs JOIN bookings b ON b.id = bs.booking_id
WHERE b.booking_status IS NOT NULL AND b.booking_status <> 'CANCELLED'
GROUP BY 1, 2 HAVING count(*) >= 2
"""

SEAT_MAP_SQL = """
WITH booked AS (
  SELECT DISTINCT b.showtime_id, bs.seat_id
  FROM booking_seats bs JOIN bookings b ON b.id = bs.booking_id
  WHERE b.booking_status IS NOT NULL AND b.booking_status <> 'CANCELLED'
), holds AS (
  SELECT showtime_id, seat_id, session_id FROM seat_holds
  WHERE expires_at > TIMESTAMP '2026-12-15 12:00:00'
)
SELECT sh.id AS showtime_id, s.id AS seat_id, s.seat_number, s.row_label, s.col_number,
       s.seat_type_id, st.base_price_lkr,
       CASE WHEN bk.seat_id IS NOT NULL THEN 'BOOKED'
            WHEN h.session_id = 'POS-CASHIER-1' THEN 'SELECTED'
            WHEN h.session_id IS NOT NULL THEN 'HELD'
            ELSE 'AVAILABLE' END AS status
FROM showtimes sh JOIN seats s ON s.hall_id = sh.hall_id
JOIN seat_types st ON st.id = s.seat_type_id
LEFT JOIN booked bk ON bk.showtime_id = sh.id AND bk.seat_id = s.id
LEFT JOIN holds h ON h.showtime_id = sh.id AND h.seat_id = s.id
"""

SEAT_STATUS_COUNTS_SQL = f"""
SELECT showtime_id, count(*) AS seats,
       count(*) FILTER (WHERE status = 'BOOKED') AS booked,
       count(*) FILTER (WHERE status = 'SELECTED') AS selected,
       count(*) FILTER (WHERE status = 'HELD') AS held,
       count(*) FILTER (WHERE status = 'AVAILABLE') AS available
FROM ({SEAT_MAP_SQL}) GROUP BY showtime_id
"""

SEAT_GRID_SQL = f"""
WITH m AS ({SEAT_MAP_SQL}),
up AS (SELECT m.* FROM m JOIN showtimes sh ON sh.id = m.showtime_id
       WHERE sh.show_date >= DATE '2026-12-15')
SELECT showtime_id, row_label, CAST(count(*) AS INTEGER) AS seat_count,
       list({{'seat_id': seat_id, 'seat_number': seat_number, 'col_number': col_number,
              'status': status}} ORDER BY col_number, seat_id) AS seats
FROM up GROUP BY showtime_id, row_label
"""

PRICE_QUOTES_SQL = f"""
WITH p AS ({PARSE_REQUESTS_SQL}),
b AS (SELECT * FROM p WHERE kind = 'BOOK'),
e AS (SELECT command_id, unnest(list_distinct(seat_ids)) AS seat_id FROM b),
q AS (SELECT e.command_id, count(*) AS n, sum(t.base_price_lkr) AS sub
      FROM e JOIN seats s ON s.id = e.seat_id JOIN seat_types t ON t.id = s.seat_type_id
      GROUP BY e.command_id)
SELECT b.command_id, CAST(coalesce(q.n, 0) AS INTEGER) AS ticket_count,
       coalesce(q.sub, 0) AS subtotal,
       CASE WHEN b.booking_source = 'ONLINE' AND coalesce(q.n, 0) > 0 THEN 50.00 ELSE 0.00 END
         AS fee,
       coalesce(q.sub, 0)
         + CASE WHEN b.booking_source = 'ONLINE' AND coalesce(q.n, 0) > 0 THEN 50.00 ELSE 0.00 END
         AS total
FROM b LEFT JOIN q USING (command_id)
"""

CHECK_BOOKING_REQUESTS_SQL = f"""
WITH p AS ({PARSE_REQUESTS_SQL}),
b AS (SELECT * FROM p WHERE kind = 'BOOK' AND valid),
booked AS ({BOOKED_SEATS_SQL}),
e AS (SELECT command_id, showtime_id, unnest(list_distinct(seat_ids)) AS seat_id FROM b),
a AS (
  SELECT e.command_id, count(t.id) AS known,
         min(CASE WHEN bk.seat_id IS NOT NULL THEN e.seat_id END) AS booked_id
  FROM e LEFT JOIN seats s ON s.id = e.seat_id
  LEFT JOIN seat_types t ON t.id = s.seat_type_id
  LEFT JOIN booked bk ON bk.showtime_id = e.showtime_id AND bk.seat_id = e.seat_id
  GROUP BY e.command_id
),
r AS (
  SELECT b.command_id, a.booked_id,
    CASE WHEN len(b.seat_ids) = 0 THEN 'NO_SEATS'
         WHEN coalesce(a.known, 0) < len(b.seat_ids) THEN 'INVALID_SEATS'
         WHEN a.booked_id IS NOT NULL THEN 'ALREADY_BOOKED'
         WHEN NOT EXISTS (SELECT 1 FROM showtimes sh WHERE sh.id = b.showtime_id)
           THEN 'BAD_SHOWTIME' END AS reason
  FROM b LEFT JOIN a USING (command_id)
)
SELECT r.command_id, r.reason IS NULL AS accepted, r.reason,
       CASE WHEN r.reason = 'ALREADY_BOOKED' THEN s.seat_number END AS conflict_seat
FROM r LEFT JOIN seats s ON s.id = r.booked_id
"""

CHECK_HOLD_REQUESTS_SQL = f"""
WITH p AS ({PARSE_REQUESTS_SQL}),
h AS (SELECT * FROM p WHERE kind = 'HOLD' AND valid),
booked AS ({BOOKED_SEATS_SQL}),
holds AS ({ACTIVE_HOLDS_SQL}),
e AS (SELECT command_id, showtime_id, session_id, unnest(list_distinct(seat_ids)) AS seat_id
      FROM h),
a AS (
  SELECT e.command_id,
         count(*) FILTER (WHERE s.hall_id = sh.hall_id) AS in_hall,
         min(CASE WHEN bk.seat_id IS NOT NULL THEN e.seat_id END) AS booked_id,
         min(CASE WHEN ah.session_id IS NOT NULL AND ah.session_id IS DISTINCT FROM e.session_id
                  THEN e.seat_id END) AS held_id
  FROM e LEFT JOIN showtimes sh ON sh.id = e.showtime_id
  LEFT JOIN seats s ON s.id = e.seat_id
  LEFT JOIN booked bk ON bk.showtime_id = e.showtime_id AND bk.seat_id = e.seat_id
  LEFT JOIN holds ah ON ah.showtime_id = e.showtime_id AND ah.seat_id = e.seat_id
  GROUP BY e.command_id
),
r AS (
  SELECT h.command_id, a.booked_id, a.held_id,
    CASE WHEN len(h.seat_ids) = 0 THEN 'NO_SEATS'
         WHEN NOT coalesce((SELECT is_active FROM showtimes sh WHERE sh.id = h.showtime_id), false)
           THEN 'BAD_SHOWTIME'
         WHEN coalesce(a.in_hall, 0) < len(h.seat_ids) THEN 'SEAT_NOT_IN_HALL'
         WHEN a.booked_id IS NOT NULL THEN 'ALREADY_BOOKED'
         WHEN a.held_id IS NOT NULL THEN 'HELD_BY_OTHER' END AS reason
  FROM h LEFT JOIN a USING (command_id)
)
SELECT r.command_id, r.reason IS NULL AS accepted, r.reason,
       CASE WHEN r.reason = 'ALREADY_BOOKED' THEN sb.seat_number
            WHEN r.reason = 'HELD_BY_OTHER' THEN sh.seat_number END AS conflict_seat
FROM r LEFT JOIN seats sb ON sb.id = r.booked_id LEFT JOIN seats sh ON sh.id = r.held_id
"""
