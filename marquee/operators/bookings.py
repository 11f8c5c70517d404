"""Booking views: seat labels, booking details, user history and the
back-office register.

Bookings meet their show, movie and hall through one pre-joined "show
dimension" (one row per show), so each booking row is joined once on the
show id.  Popular shows make that key skewed; adaptive execution splits
skewed sort-merge partitions, and small dimensions are broadcast by the
optimizer only when their measured size is under the broadcast threshold.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.exprs import contains_ci, date_lit, hms
from marquee.sources.tables import Tables


def seat_labels(t: Tables, bookings: DataFrame | None = None) -> DataFrame:
    """Each booking's seat numbers, sorted as text and joined by ", ".

    With ``bookings`` (a frame with ``booking_id``) only those bookings are
    labelled: their tickets are selected with a semi join before the seats
    are looked up, so a filtered register does not label every booking.
    """
    ids = (
        bookings.select("booking_id").distinct() if bookings is not None
        else t.bookings.select(F.col("id").alias("booking_id"))
    )
    tickets = t.booking_seats.select("booking_id", "seat_id")
    if bookings is not None:
        tickets = tickets.join(ids, "booking_id", "left_semi")
    labels = (
        tickets.join(t.seats.select(F.col("id").alias("seat_id"), "seat_number"), "seat_id")
        .groupBy("booking_id")
        .agg(F.array_join(F.array_sort(F.collect_list("seat_number")), ", ").alias("seat_labels"))
    )
    return ids.join(labels, "booking_id", "left").select(
        "booking_id", F.coalesce("seat_labels", F.lit("")).alias("seat_labels")
    )


def show_dimension(t: Tables) -> DataFrame:
    """One row per show whose movie and hall exist, with their columns."""
    movies = t.movies.select(
        F.col("id").alias("movie_id"), F.col("title").alias("movie_title"), "language",
        "duration_mins",
    )
    halls = t.halls.select(F.col("id").alias("hall_id"), F.col("name").alias("hall_name"))
    return (
        t.showtimes.select(
            F.col("id").alias("showtime_id"), "movie_id", "hall_id", "show_date",
            hms("start_time").alias("start_time"), hms("end_time").alias("end_time"),
        )
        .join(movies, "movie_id")
        .join(halls, "hall_id")
    )


def _select_bookings(
    t: Tables,
    ids: Iterable[int] | DataFrame | None = None,
    refs: Iterable[str] | None = None,
) -> DataFrame:
    b = t.bookings
    if ids is not None:
        frame = ids if isinstance(ids, DataFrame) else t.spark.createDataFrame(
            [(int(i),) for i in ids], "id bigint"
        )
        b = b.join(frame.select(F.col(frame.columns[0]).alias("id")).distinct(), "id", "left_semi")
    if refs is not None:
        b = b.filter(F.col("booking_ref").isin(list(refs)))
    return b


def booking_details(
    t: Tables,
    ids: Iterable[int] | DataFrame | None = None,
    refs: Iterable[str] | None = None,
) -> DataFrame:
    """Full booking view with one payment method and the nested, sorted seats."""
    b = _select_bookings(t, ids, refs).select(
        F.col("id").alias("booking_id"), "booking_ref", "booking_status", "booking_source",
        "total_amount_lkr", "customer_name", "customer_phone", "showtime_id",
    )
    ticket_rows = t.booking_seats.select(F.col("id").alias("ticket_id"), "booking_id", "seat_id",
                                         "price_lkr")
    payment_rows = t.payments
    if ids is not None or refs is not None:
        # Only the chosen bookings' tickets and payments are read further.
        chosen = b.select("booking_id")
        ticket_rows = ticket_rows.join(chosen, "booking_id", "left_semi")
        payment_rows = payment_rows.join(chosen, "booking_id", "left_semi")
    tiers = t.seat_types.select(F.col("id").alias("seat_type_id"), F.col("name").alias("tier"))
    tickets = (
        ticket_rows
        .join(t.seats.select(F.col("id").alias("seat_id"), "seat_number", "seat_type_id"), "seat_id")
        .join(tiers, "seat_type_id", "left")
        .groupBy("booking_id")
        .agg(
            F.array_sort(
                F.collect_list(
                    F.struct("seat_number", "ticket_id", "seat_id", "tier", "price_lkr")
                )
            ).alias("_seats")
        )
        .select(
            "booking_id",
            F.transform(
                "_seats",
                lambda s: F.struct(
                    s["seat_id"].alias("seat_id"),
                    s["seat_number"].alias("seat_number"),
                    s["tier"].alias("seat_type_name"),
                    s["price_lkr"].alias("price_lkr"),
                ),
            ).alias("seats"),
        )
    )
    first_payment = payment_rows.groupBy("booking_id").agg(
        F.min_by("payment_method", "id").alias("payment_method")
    )
    empty = F.array().cast(tickets.schema["seats"].dataType)
    return (
        b.join(show_dimension(t), "showtime_id")
        .join(first_payment, "booking_id", "left")
        .join(tickets, "booking_id", "left")
        .select(
            "booking_id", "booking_ref", "booking_status", "booking_source", "total_amount_lkr",
            "customer_name", "customer_phone", "movie_title", "language", "duration_mins",
            "hall_name", "show_date", "start_time", "payment_method",
            F.coalesce("seats", empty).alias("seats"),
        )
    )


def user_booking_history(t: Tables, user_ids: Iterable[int] | None = None) -> DataFrame:
    """Registered users' bookings (cancelled included), newest first per user."""
    b = t.bookings.filter(F.col("user_id").isNotNull())
    if user_ids is not None:
        b = b.filter(F.col("user_id").isin([int(u) for u in user_ids]))
    chosen = b.select(
        "user_id", F.col("id").alias("booking_id"), "booking_ref", "showtime_id",
        "booking_status", "total_amount_lkr", "created_at",
    )
    return (
        chosen
        .join(show_dimension(t), "showtime_id")
        .join(seat_labels(t, chosen), "booking_id", "left")
        .select(
            "user_id", "booking_id", "booking_ref", "movie_title", "hall_name", "show_date",
            "start_time", "booking_status", "total_amount_lkr", "seat_labels", "created_at",
        )
        .orderBy("user_id", F.col("created_at").desc(), F.col("booking_id").desc())
    )


def _matching(b: DataFrame, search: str | None) -> DataFrame:
    """Bookings whose reference, customer name or phone contains ``search``."""
    if not search:
        return b
    return b.filter(
        F.coalesce(contains_ci("booking_ref", search), F.lit(False))
        | F.coalesce(contains_ci("customer_name", search), F.lit(False))
        | F.coalesce(contains_ci("customer_phone", search), F.lit(False))
    )


def booking_register(
    t: Tables,
    date_from=None,
    date_to=None,
    search: str | None = None,
    status: str | None = None,
    source: str | None = None,
    newest: int | None = None,
) -> DataFrame:
    """Back-office register: one row per booking and payment, newest first;
    with ``newest``, of that many bookings only."""
    b = t.bookings
    if date_from:
        b = b.filter(F.col("created_at") >= date_lit(date_from).cast("timestamp_ntz"))
    if date_to:
        b = b.filter(F.col("created_at") < F.date_add(date_lit(date_to), 1).cast("timestamp_ntz"))
    b = _matching(b, search)
    if status:
        b = b.filter(F.col("booking_status") == status)
    if source:
        b = b.filter(F.col("booking_source") == source)
    pays = t.payments.select(
        "booking_id", F.col("id").alias("payment_id"), "payment_method"
    )
    chosen = b.select(
        F.col("id").alias("booking_id"), "booking_ref", "customer_name", "customer_phone",
        "showtime_id", "booking_status", "booking_source", "total_amount_lkr", "created_at",
    )
    if newest is not None:
        chosen = chosen.join(show_dimension(t), "showtime_id", "left_semi").orderBy(
            F.col("created_at").desc(), F.col("booking_id").desc()).limit(newest)
    filtered = any(v for v in (date_from, date_to, search, status, source, newest))
    labels = seat_labels(t, chosen) if filtered else seat_labels(t)
    return (
        chosen
        .join(show_dimension(t), "showtime_id")
        .join(pays, "booking_id", "left")
        .join(labels, "booking_id", "left")
        .select(
            "booking_id", "payment_id", "booking_ref", "customer_name", "customer_phone",
            "movie_title", "hall_name", "show_date", "booking_status", "booking_source",
            "total_amount_lkr", "payment_method", "seat_labels", "created_at",
        )
        .orderBy(
            F.col("created_at").desc(), F.col("booking_id").desc(),
            F.col("payment_id").asc_nulls_first(),
        )
    )


def recent_bookings(t: Tables, search: str | None = None, k: int = 15) -> DataFrame:
    """The ``k`` newest register rows.  Every booking has at least one, so only
    the ``k`` newest bookings meet payments and seats."""
    return booking_register(t, search=search, newest=k).limit(k).select(
        "booking_id", "payment_id", "booking_ref", "customer_name", "movie_title",
        "booking_status", "total_amount_lkr", "payment_method", "seat_labels", "created_at",
    )


SEAT_LABELS_SQL = """
SELECT b.id AS booking_id,
       coalesce(string_agg(s.seat_number, ', ' ORDER BY s.seat_number), '') AS seat_labels
FROM bookings b
LEFT JOIN booking_seats bs ON bs.booking_id = b.id
LEFT JOIN seats s ON s.id = bs.seat_id
GROUP BY b.id
"""

_SHOW_DIM_SQL = """
  SELECT s.id AS showtime_id, m.title AS movie_title, m.language, m.duration_mins,
         h.name AS hall_name, s.show_date,
         CASE WHEN length(s.start_time) = 5 THEN s.start_time || ':00' ELSE s.start_time END
           AS start_time
  FROM showtimes s JOIN movies m ON m.id = s.movie_id JOIN halls h ON h.id = s.hall_id
"""

BOOKING_REGISTER_SQL = f"""
WITH sd AS ({_SHOW_DIM_SQL}), sl AS ({SEAT_LABELS_SQL})
SELECT b.id AS booking_id, p.id AS payment_id, b.booking_ref, b.customer_name, b.customer_phone,
       sd.movie_title, sd.hall_name, sd.show_date, b.booking_status, b.booking_source,
       b.total_amount_lkr, p.payment_method, sl.seat_labels, b.created_at
FROM bookings b JOIN sd ON sd.showtime_id = b.showtime_id
LEFT JOIN payments p ON p.booking_id = b.id
LEFT JOIN sl ON sl.booking_id = b.id
ORDER BY b.created_at DESC, b.id DESC, p.id ASC NULLS FIRST
"""

RECENT_BOOKINGS_SQL = f"""
SELECT booking_id, payment_id, booking_ref, customer_name, movie_title, booking_status,
       total_amount_lkr, payment_method, seat_labels, created_at
FROM ({BOOKING_REGISTER_SQL}) LIMIT 15
"""

USER_BOOKING_HISTORY_SQL = f"""
WITH sd AS ({_SHOW_DIM_SQL}), sl AS ({SEAT_LABELS_SQL})
SELECT b.user_id, b.id AS booking_id, b.booking_ref, sd.movie_title, sd.hall_name, sd.show_date,
       sd.start_time, b.booking_status, b.total_amount_lkr, sl.seat_labels, b.created_at
FROM bookings b JOIN sd ON sd.showtime_id = b.showtime_id
LEFT JOIN sl ON sl.booking_id = b.id
WHERE b.user_id IS NOT NULL
"""

BOOKING_DETAILS_SQL = f"""
WITH sd AS ({_SHOW_DIM_SQL}),
pay AS (SELECT booking_id, arg_min(payment_method, id) AS payment_method
        FROM payments GROUP BY booking_id),
tk AS (
  SELECT bs.booking_id,
         list({{'seat_id': s.id, 'seat_number': s.seat_number, 'seat_type_name': st.name,
               'price_lkr': bs.price_lkr}} ORDER BY s.seat_number, bs.id) AS seats
  FROM booking_seats bs JOIN seats s ON s.id = bs.seat_id
  LEFT JOIN seat_types st ON st.id = s.seat_type_id
  GROUP BY bs.booking_id
)
SELECT b.id AS booking_id, b.booking_ref, b.booking_status, b.booking_source, b.total_amount_lkr,
       b.customer_name, b.customer_phone, sd.movie_title, sd.language, sd.duration_mins,
       sd.hall_name, sd.show_date, sd.start_time, pay.payment_method, coalesce(tk.seats, []) AS seats
FROM bookings b JOIN sd ON sd.showtime_id = b.showtime_id
LEFT JOIN pay ON pay.booking_id = b.id
LEFT JOIN tk ON tk.booking_id = b.id
"""
