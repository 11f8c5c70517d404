"""Sales reporting: dashboard figures, channel split, top movies, daily
sales, box office and reconciliations.

Two revenues exist and stay apart: day and channel reports sum booking
totals (fee included); movie reports sum ticket prices (fee excluded).

Plan shape used throughout: tickets are pre-aggregated per booking (a
map-side partial aggregate, no skew since booking ids are unique), then
joined to live bookings on the unique booking id, then aggregated per show
before meeting ``showtimes`` and ``movies``.  Popular shows therefore never
produce a skewed join key: hot shows are collapsed by partial aggregation
before any join on the show id.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.exprs import (
    MONEY_SUM,
    as_datetime,
    day_range,
    fee_for,
    is_false,
    is_live,
    money_sum,
    strip_ws,
)
from marquee.sources.tables import Tables


def tickets_per_booking(t: Tables) -> DataFrame:
    """``booking_id``, ``tickets`` and ``ticket_total`` per booking with tickets."""
    return t.booking_seats.groupBy("booking_id").agg(
        F.count(F.lit(1)).alias("tickets"), F.sum("price_lkr").alias("ticket_total")
    )


def live_bookings(t: Tables) -> DataFrame:
    return t.bookings.filter(is_live("booking_status"))


def _live_sales_per_show(t: Tables) -> DataFrame:
    """Per show: live bookings, their tickets and ticket revenue."""
    per_booking = (
        live_bookings(t)
        .select(F.col("id").alias("booking_id"), "showtime_id")
        .join(tickets_per_booking(t), "booking_id", "left")
    )
    return per_booking.groupBy("showtime_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.coalesce(F.sum("tickets"), F.lit(0)).cast("bigint").alias("tickets"),
        F.sum("ticket_total").alias("ticket_total"),
    )


def _live_sales_per_movie(t: Tables) -> DataFrame:
    shows = t.showtimes.select(F.col("id").alias("showtime_id"), "movie_id")
    return (
        _live_sales_per_show(t)
        .join(shows, "showtime_id")
        .groupBy("movie_id")
        .agg(
            F.sum("bookings").alias("bookings"),
            F.sum("tickets").alias("tickets"),
            F.sum("ticket_total").alias("ticket_total"),
        )
    )


def today_sales(t: Tables, as_of: datetime | str | None = None) -> DataFrame:
    """Number and value (fee included) of live bookings made on the day of ``as_of``."""
    day = as_datetime(as_of).date()
    return (
        t.bookings.filter(day_range("created_at", day) & is_live("booking_status"))
        .agg(
            F.count(F.lit(1)).alias("bookings_count"),
            money_sum("total_amount_lkr").alias("revenue"),
        )
    )


def customer_count(t: Tables) -> DataFrame:
    """Number of users with role 1 (customer)."""
    return t.users.filter(F.col("role_id") == 1).agg(F.count(F.lit(1)).alias("customers"))


def active_movie_count(t: Tables) -> DataFrame:
    """Number of non-archived movies whose status is exactly NOW SHOWING."""
    return t.movies.filter(
        is_false("is_deleted") & (F.col("status") == "NOW SHOWING")
    ).agg(F.count(F.lit(1)).alias("active_movies"))


def sales_by_source(t: Tables) -> DataFrame:
    """All-time count and total (fee included) of live bookings per exact channel."""
    return live_bookings(t).groupBy("booking_source").agg(
        F.count(F.lit(1)).alias("bookings_count"), money_sum("total_amount_lkr").alias("total")
    )


def sales_by_day_and_source(t: Tables) -> DataFrame:
    """Live bookings and revenue per purchase date and exact channel."""
    return (
        live_bookings(t)
        .groupBy(F.to_date("created_at").alias("sale_date"), "booking_source")
        .agg(
            F.count(F.lit(1)).alias("bookings_count"),
            money_sum("total_amount_lkr").alias("revenue"),
        )
    )


def top_movies(t: Tables, k: int = 5) -> DataFrame:
    """The ``k`` movies with most live tickets, archived movies included."""
    per_movie = _live_sales_per_movie(t).filter(F.col("tickets") > 0)
    ranked = (
        per_movie.join(t.movies.select(F.col("id").alias("movie_id"), "title"), "movie_id")
        .select(
            "movie_id",
            "title",
            F.col("tickets").cast("bigint").alias("tickets_sold"),
            F.col("ticket_total").cast(MONEY_SUM).alias("revenue"),
        )
        .orderBy(F.col("tickets_sold").desc(), F.col("movie_id").asc())
        .limit(k)
    )
    # The window sees only the k rows kept by the top-k above.
    w = Window.orderBy(F.col("tickets_sold").desc(), F.col("movie_id").asc())
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "movie_id", "title", "tickets_sold", "revenue",
    )


def daily_sales(t: Tables, n: int = 14) -> DataFrame:
    """Count and value of live bookings for the ``n`` latest purchase dates."""
    return (
        live_bookings(t)
        .groupBy(F.to_date("created_at").alias("sale_date"))
        .agg(
            F.count(F.lit(1)).alias("bookings_count"),
            money_sum("total_amount_lkr").alias("revenue"),
        )
        .orderBy(F.col("sale_date").desc_nulls_last())
        .limit(n)
    )


def movie_box_office(t: Tables) -> DataFrame:
    """Live bookings, tickets and ticket revenue of every non-archived movie."""
    movies = t.movies.filter(is_false("is_deleted")).select(
        F.col("id").alias("movie_id"), "title"
    )
    return (
        movies.join(_live_sales_per_movie(t), "movie_id", "left")
        .select(
            "movie_id",
            "title",
            F.coalesce("bookings", F.lit(0)).cast("bigint").alias("total_bookings"),
            F.coalesce("tickets", F.lit(0)).cast("bigint").alias("total_tickets"),
            F.coalesce("ticket_total", F.lit(0)).cast(MONEY_SUM).alias("total_revenue"),
        )
        .orderBy(F.col("total_revenue").desc(), F.col("movie_id").asc())
    )


def admin_dashboard(t: Tables, as_of: datetime | str | None = None) -> DataFrame:
    """All dashboard figures in one row, read from one snapshot.

    Each figure is a one-row aggregate; they are stacked with a union and
    folded by one global aggregate, so no join between them is needed.
    """
    src = sales_by_source(t).filter(F.col("booking_source").isin("ONLINE", "CASHIER"))
    parts = [
        today_sales(t, as_of).select(
            F.col("bookings_count").alias("today_bookings"), F.col("revenue").alias("today_revenue")
        ),
        customer_count(t),
        active_movie_count(t),
        src.select(
            F.when(F.col("booking_source") == "ONLINE", F.col("bookings_count")).alias("online_count"),
            F.when(F.col("booking_source") == "ONLINE", F.col("total")).alias("online_total"),
            F.when(F.col("booking_source") == "CASHIER", F.col("bookings_count")).alias("cashier_count"),
            F.when(F.col("booking_source") == "CASHIER", F.col("total")).alias("cashier_total"),
        ),
        top_movies(t, 1).select(
            F.col("movie_id").alias("top_movie_id"), F.col("tickets_sold").alias("top_movie_tickets")
        ),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    zero_money = F.lit(0).cast(MONEY_SUM)
    return stacked.agg(
        F.coalesce(F.max("today_bookings"), F.lit(0)).cast("bigint").alias("today_bookings"),
        F.coalesce(F.max("today_revenue"), zero_money).cast(MONEY_SUM).alias("today_revenue"),
        F.coalesce(F.max("customers"), F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce(F.max("active_movies"), F.lit(0)).cast("bigint").alias("active_movies"),
        F.coalesce(F.max("online_count"), F.lit(0)).cast("bigint").alias("online_count"),
        F.coalesce(F.max("online_total"), zero_money).cast(MONEY_SUM).alias("online_total"),
        F.coalesce(F.max("cashier_count"), F.lit(0)).cast("bigint").alias("cashier_count"),
        F.coalesce(F.max("cashier_total"), zero_money).cast(MONEY_SUM).alias("cashier_total"),
        F.max("top_movie_id").cast("bigint").alias("top_movie_id"),
        F.max("top_movie_tickets").cast("bigint").alias("top_movie_tickets"),
    )


def revenue_reconciliation(t: Tables) -> DataFrame:
    """Bookings whose stored total differs from ticket prices plus the online fee."""
    b = t.bookings.select(
        F.col("id").alias("booking_id"), "booking_source", "total_amount_lkr"
    )
    joined = b.join(tickets_per_booking(t), "booking_id", "left")
    ticket_total = F.coalesce("ticket_total", F.lit(0)).cast(MONEY_SUM)
    expected = (ticket_total + fee_for("booking_source")).cast(MONEY_SUM)
    return (
        joined.select(
            "booking_id",
            F.coalesce("tickets", F.lit(0)).cast("bigint").alias("ticket_count"),
            ticket_total.alias("ticket_total"),
            expected.alias("expected"),
            "total_amount_lkr",
        )
        .filter(~F.col("total_amount_lkr").eqNullSafe(F.col("expected")))
        .withColumn(
            "difference", (F.col("total_amount_lkr") - F.col("expected")).cast(MONEY_SUM)
        )
    )


def payment_reconciliation(t: Tables) -> DataFrame:
    """Bookings whose payments are missing, repeated, failed or disagree."""
    success = F.col("payment_status") == "SUCCESS"
    pay = t.payments.groupBy("booking_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count(F.when(success, 1)).alias("successes"),
        F.sum(F.when(success, F.col("amount_lkr"))).alias("paid"),
    )
    b = t.bookings.select(
        F.col("id").alias("booking_id"), "total_amount_lkr", "booking_status", "payment_status"
    )
    j = b.join(pay, "booking_id", "left").select(
        "booking_id",
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        F.coalesce("successes", F.lit(0)).alias("successes"),
        F.coalesce("paid", F.lit(0)).cast(MONEY_SUM).alias("paid"),
        "total_amount_lkr",
        "booking_status",
        "payment_status",
    )
    refund_missing = F.coalesce(F.col("booking_status") == "CANCELLED", F.lit(False)) & ~F.coalesce(
        F.col("payment_status") == "REFUNDED", F.lit(False)
    )
    issue = (
        F.when(F.col("payments") == 0, "NO_PAYMENT")
        .when(F.col("successes") == 0, "NO_SUCCESS")
        .when(F.col("successes") >= 2, "MULTIPLE_SUCCESS")
        .when(~F.col("paid").eqNullSafe(F.col("total_amount_lkr")), "AMOUNT_MISMATCH")
        .when(refund_missing, "REFUND_NOT_RECORDED")
    )
    return (
        j.withColumn("issue", issue)
        .filter(F.col("issue").isNotNull())
        .select("booking_id", "payments", "paid", "total_amount_lkr", "issue")
    )


# Statements of the same reports over the tables registered as views, used
# as independent checks of the DataFrame plans above.
TODAY_SALES_SQL = """
SELECT count(*) AS bookings_count, coalesce(sum(total_amount_lkr), 0) AS revenue
FROM bookings
WHERE CAST(created_at AS DATE) = DATE '2026-12-15'
  AND booking_status IS NOT NULL AND booking_status <> 'CANCELLED'
"""

CUSTOMER_COUNT_SQL = "SELECT count(*) AS customers FROM users WHERE role_id = 1"

ACTIVE_MOVIE_COUNT_SQL = """
SELECT count(*) AS active_movies FROM movies
WHERE is_deleted = false AND status = 'NOW SHOWING'
"""

SALES_BY_SOURCE_SQL = """
SELECT booking_source, count(*) AS bookings_count, sum(total_amount_lkr) AS total
FROM bookings
WHERE booking_status IS NOT NULL AND booking_status <> 'CANCELLED'
GROUP BY booking_source
"""

SALES_BY_DAY_AND_SOURCE_SQL = """
SELECT CAST(created_at AS DATE) AS sale_date, booking_source,
       count(*) AS bookings_count, sum(total_amount_lkr) AS revenue
FROM bookings
WHERE booking_status IS NOT NULL AND booking_status <> 'CANCELLED'
GROUP BY 1, 2
"""

TOP_MOVIES_SQL = """
WITH per_movie AS (
  SELECT m.id AS movie_id, m.title, count(*) AS tickets_sold, sum(bs.price_lkr) AS revenue
  FROM booking_seats bs
  JOIN bookings b ON b.id = bs.booking_id
  JOIN showtimes s ON s.id = b.showtime_id
  JOIN movies m ON m.id = s.movie_id
  WHERE b.booking_status IS NOT NULL AND b.booking_status <> 'CANCELLED'
  GROUP BY m.id, m.title
)
SELECT CAST(row_number() OVER (ORDER BY tickets_sold DESC, movie_id) AS INTEGER) AS rank,
       movie_id, title, tickets_sold, revenue
FROM per_movie ORDER BY tickets_sold DESC, movie_id LIMIT 5
"""

ADMIN_DASHBOARD_SQL = """
WITH live AS (
  SELECT * FROM bookings WHERE booking_status IS NOT NULL AND booking_status <> 'CANCELLED'
), best AS (
  SELECT m.id, count(*) AS tickets
  FROM live b
  JOIN booking_seats bs ON bs.booking_id = b.id
  JOIN showtimes s ON s.id = b.showtime_id
  JOIN movies m ON m.id = s.movie_id
  GROUP BY m.id ORDER BY tickets DESC, m.id LIMIT 1
)
SELECT count(*) FILTER (CAST(created_at AS DATE) = DATE '2026-12-15') AS today_bookings,
       coalesce(sum(total_amount_lkr) FILTER (CAST(created_at AS DATE) = DATE '2026-12-15'), 0)
         AS today_revenue,
       (SELECT count(*) FROM users WHERE role_id = 1) AS customers,
       (SELECT count(*) FROM movies WHERE is_deleted = false AND status = 'NOW SHOWING')
         AS active_movies,
       count(*) FILTER (booking_source = 'ONLINE') AS online_count,
       coalesce(sum(total_amount_lkr) FILTER (booking_source = 'ONLINE'), 0) AS online_total,
       count(*) FILTER (booking_source = 'CASHIER') AS cashier_count,
       coalesce(sum(total_amount_lkr) FILTER (booking_source = 'CASHIER'), 0) AS cashier_total,
       (SELECT id FROM best) AS top_movie_id, (SELECT tickets FROM best) AS top_movie_tickets
FROM live
"""

DAILY_SALES_SQL = """
SELECT CAST(created_at AS DATE) AS sale_date, count(*) AS bookings_count,
       sum(total_amount_lkr) AS revenue
FROM bookings
WHERE booking_status IS NOT NULL AND booking_status <> 'CANCELLED'
GROUP BY 1 ORDER BY 1 DESC NULLS LAST LIMIT 14
"""

MOVIE_BOX_OFFICE_SQL = """
SELECT m.id AS movie_id, m.title,
       count(DISTINCT b.id) AS total_bookings,
       count(bs.id) AS total_tickets,
       coalesce(sum(bs.price_lkr), 0) AS total_revenue
FROM movies m
LEFT JOIN showtimes s ON s.movie_id = m.id
LEFT JOIN bookings b ON b.showtime_id = s.id
     AND b.booking_status IS NOT NULL AND b.booking_status <> 'CANCELLED'
LEFT JOIN booking_seats bs ON bs.booking_id = b.id
WHERE m.is_deleted = false
GROUP BY m.id, m.title
ORDER BY total_revenue DESC, movie_id
"""

REVENUE_RECONCILIATION_SQL = """
WITH t AS (
  SELECT b.id AS booking_id, count(bs.id) AS ticket_count,
         coalesce(sum(bs.price_lkr), 0) AS ticket_total,
         coalesce(sum(bs.price_lkr), 0)
           + CASE WHEN b.booking_source = 'ONLINE' THEN 50.00 ELSE 0 END AS expected,
         b.total_amount_lkr
  FROM bookings b LEFT JOIN booking_seats bs ON bs.booking_id = b.id
  GROUP BY b.id, b.booking_source, b.total_amount_lkr
)
SELECT *, total_amount_lkr - expected AS difference FROM t
WHERE total_amount_lkr IS DISTINCT FROM expected
"""

PAYMENT_RECONCILIATION_SQL = """
WITH p AS (
  SELECT b.id AS booking_id, count(p.id) AS payments,
         count(p.id) FILTER (WHERE p.payment_status = 'SUCCESS') AS successes,
         coalesce(sum(p.amount_lkr) FILTER (WHERE p.payment_status = 'SUCCESS'), 0) AS paid,
         b.total_amount_lkr, b.booking_status, b.payment_status
  FROM bookings b LEFT JOIN payments p ON p.booking_id = b.id
  GROUP BY b.id, b.total_amount_lkr, b.booking_status, b.payment_status
), i AS (
  SELECT booking_id, payments, paid, total_amount_lkr,
    CASE WHEN payments = 0 THEN 'NO_PAYMENT'
         WHEN successes = 0 THEN 'NO_SUCCESS'
         WHEN successes >= 2 THEN 'MULTIPLE_SUCCESS'
         WHEN paid IS DISTINCT FROM total_amount_lkr THEN 'AMOUNT_MISMATCH'
         WHEN booking_status = 'CANCELLED' AND payment_status IS DISTINCT FROM 'REFUNDED'
           THEN 'REFUND_NOT_RECORDED' END AS issue
  FROM p
)
SELECT * FROM i WHERE issue IS NOT NULL
"""


def show_occupancy(t: Tables) -> DataFrame:
    """Per show: the hall's seats, the seats sold to live bookings (seats of
    that hall only, each once) and the occupancy share.

    Sold seats are counted per show with a partial aggregate before they
    meet ``showtimes``; seat counts are aggregated per hall.
    """
    from marquee.operators.inventory import booked_seats

    seat_hall = t.seats.select(F.col("id").alias("seat_id"), F.col("hall_id").alias("_seat_hall"))
    shows = t.showtimes.select(F.col("id").alias("showtime_id"), "movie_id", "hall_id", "show_date")
    sold = (
        booked_seats(t)
        .join(seat_hall, "seat_id")
        .join(shows.select("showtime_id", "hall_id"), "showtime_id")
        .filter(F.col("_seat_hall") == F.col("hall_id"))
        .groupBy("showtime_id")
        .agg(F.count(F.lit(1)).alias("sold"))
    )
    capacity = t.seats.groupBy("hall_id").agg(F.count(F.lit(1)).alias("seats"))
    return (
        shows.join(capacity, "hall_id", "left")
        .join(sold, "showtime_id", "left")
        .select(
            "showtime_id", "movie_id", "hall_id", "show_date",
            F.coalesce("seats", F.lit(0)).cast("bigint").alias("seats"),
            F.coalesce("sold", F.lit(0)).cast("bigint").alias("sold"),
            F.when(F.col("seats") > 0, F.coalesce("sold", F.lit(0)) / F.col("seats"))
            .alias("occupancy"),
        )
    )


SHOW_OCCUPANCY_SQL = """
WITH sold AS (
  SELECT b.showtime_id, count(DISTINCT bs.seat_id) AS sold
  FROM booking_seats bs JOIN bookings b ON b.id = bs.booking_id
  JOIN seats s ON s.id = bs.seat_id
  JOIN showtimes sh ON sh.id = b.showtime_id AND sh.hall_id = s.hall_id
  WHERE b.booking_status IS NOT NULL AND b.booking_status <> 'CANCELLED'
  GROUP BY b.showtime_id
), cap AS (SELECT hall_id, count(*) AS seats FROM seats GROUP BY hall_id)
SELECT sh.id AS showtime_id, sh.movie_id, sh.hall_id, sh.show_date,
       coalesce(cap.seats, 0) AS seats, coalesce(sold.sold, 0) AS sold,
       CASE WHEN cap.seats > 0 THEN coalesce(sold.sold, 0) / cap.seats END AS occupancy
FROM showtimes sh LEFT JOIN cap ON cap.hall_id = sh.hall_id
LEFT JOIN sold ON sold.showtime_id = sh.id
"""


def movie_occupancy(t: Tables) -> DataFrame:
    """Per movie and week (from Monday): its shows, their halls' seats, the seats
    sold and the share sold.  Switched-off and unsold shows count too."""
    return (
        show_occupancy(t)
        .groupBy("movie_id", F.date_trunc("week", "show_date").cast("date").alias("week_start"))
        .agg(F.count(F.lit(1)).alias("shows"), F.sum("seats").alias("hall_seats"),
             F.sum("sold").alias("seats_sold"))
        .join(t.movies.select(F.col("id").alias("movie_id"), "title"), "movie_id", "left")
        .select("movie_id", "week_start", "title", "shows", "hall_seats", "seats_sold",
                F.when(F.col("hall_seats") > 0, F.col("seats_sold") / F.col("hall_seats"))
                .alias("occupancy"))
    )


MOVIE_OCCUPANCY_SQL = f"""
WITH o AS ({SHOW_OCCUPANCY_SQL})
SELECT o.movie_id, CAST(date_trunc('week', show_date) AS DATE) AS week_start, any_value(m.title),
       count(*) AS shows, sum(seats) AS hall_seats, sum(sold) AS seats_sold,
       CASE WHEN sum(seats) > 0 THEN sum(sold) / sum(seats) END AS occupancy
FROM o LEFT JOIN movies m ON m.id = o.movie_id GROUP BY o.movie_id, week_start
"""


def cashier_cash_up(t: Tables) -> DataFrame:
    """Per cashier, day and payment method: money taken and given back.

    A refund counts on the day of its payment; so does the payment of a
    booking cancelled later.  A booking paid twice counts twice.
    """
    counter = t.bookings.filter(F.col("booking_source") == "CASHIER").select(
        F.col("id").alias("booking_id"), F.col("user_id").alias("cashier_id"), "booking_status")
    returned = (F.col("payment_status") == "REFUNDED") | F.coalesce(
        F.col("booking_status") == "CANCELLED", F.lit(False))
    return (
        t.payments.filter(F.col("payment_status").isin("SUCCESS", "REFUNDED"))
        .join(counter, "booking_id")
        .groupBy("cashier_id", F.to_date("paid_at").alias("pay_date"),
                 F.lower(strip_ws("payment_method")).alias("payment_method"))
        .agg(F.count(F.lit(1)).alias("payments"), money_sum("amount_lkr").alias("taken"),
             money_sum(F.when(returned, F.col("amount_lkr"))).alias("refunded"))
        .withColumn("net", (F.col("taken") - F.col("refunded")).cast(MONEY_SUM))
    )


CASHIER_CASH_UP_SQL = r"""
SELECT b.user_id AS cashier_id, CAST(p.paid_at AS DATE) AS pay_date,
       lower(regexp_replace(p.payment_method, '^\s+|\s+$', '', 'g')) AS method,
       count(*) AS payments, sum(p.amount_lkr) AS taken,
       coalesce(sum(p.amount_lkr) FILTER (p.payment_status = 'REFUNDED'
                                          OR b.booking_status = 'CANCELLED'), 0) AS refunded,
       taken - refunded AS net
FROM payments p JOIN bookings b ON b.id = p.booking_id
WHERE p.payment_status IN ('SUCCESS', 'REFUNDED') AND b.booking_source = 'CASHIER'
GROUP BY b.user_id, pay_date, method
"""
