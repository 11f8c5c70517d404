"""What online customers book: their value and the movies they share.

A customer is an e-mail address, so guest and account purchases with one
address belong together.  Counter sales share a walk-in address and stay out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.exprs import MONEY_SUM, is_false, is_live, strip_ws
from marquee.sources.tables import Tables


def clean_email(c: str) -> F.Column:
    return F.lower(strip_ws(c))


def online_purchases(t: Tables) -> DataFrame:
    """Live online bookings with their cleaned ``email``; empty addresses drop."""
    return (
        t.bookings.filter(is_live("booking_status") & (F.upper("booking_source") == "ONLINE"))
        .select(F.col("id").alias("booking_id"), "showtime_id", "total_amount_lkr", "created_at",
                clean_email("customer_email").alias("email"))
        .filter(F.col("email") != "")
    )


def customer_value(t: Tables) -> DataFrame:
    """One row per customer: bookings, tickets, money spent, first and last purchase."""
    tickets = t.booking_seats.groupBy("booking_id").agg(F.count(F.lit(1)).alias("_tickets"))
    accounts = t.users.select(clean_email("email").alias("email"), F.lit(True).alias("_known"))
    return (
        online_purchases(t)
        .join(tickets, "booking_id", "left")
        .groupBy("email")
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            F.coalesce(F.sum("_tickets"), F.lit(0)).cast("bigint").alias("tickets"),
            F.sum("total_amount_lkr").cast(MONEY_SUM).alias("spent"),
            F.min("created_at").alias("first_booking"),
            F.max("created_at").alias("last_booking"),
        )
        .join(accounts.distinct(), "email", "left")
        .select("email", F.coalesce("_known", F.lit(False)).alias("registered"), "bookings",
                "tickets", "spent", "first_booking", "last_booking")
    )


def customer_retention(t: Tables) -> DataFrame:
    """Per month of first purchase (``cohort``) and month since: how many of its
    customers bought again, which share that is, and what they spent.  A month
    without purchases has a row too, up to the latest purchase of all."""
    bought = (
        online_purchases(t).where("created_at is not null")
        .groupBy("email", F.trunc("created_at", "month").alias("month"))
        .agg(F.sum("total_amount_lkr").alias("spent"))
    )
    first = Window.partitionBy("email")
    by_month = bought.withColumn("cohort", F.min("month").over(first)).groupBy("cohort", "month").agg(
        F.count("*").alias("active"), F.sum("spent").alias("spent"))
    latest = Window.partitionBy()  # one row per cohort and month by now
    months = by_month.withColumn("latest", F.max("month").over(latest)).where("month = cohort").select(
        "cohort", F.col("active").alias("customers"),
        F.explode(F.sequence("cohort", "latest", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    active = F.coalesce("active", F.lit(0))
    return months.join(by_month, ["cohort", "month"], "left").select(
        "cohort", F.months_between("month", "cohort").cast("int").alias("months_later"), "customers",
        active.alias("active"), (active / F.col("customers")).alias("retention"),
        F.coalesce("spent", F.lit(0)).cast(MONEY_SUM).alias("spent"))


def also_watched(t: Tables, k: int = 10) -> DataFrame:
    """For each movie, the ``k`` movies whose audience overlaps most with its own.

    Similarity is the customers who watched both over those who watched at
    least one.  Archived movies get a list but are never recommended.

    A customer counts once per movie, so one customer adds at most the square
    of the movies shown, however often they book; the pairs are counted
    before they are shuffled, and only one direction of each is counted.
    """
    shows = t.showtimes.select(F.col("id").alias("showtime_id"), "movie_id")
    watched = online_purchases(t).join(shows, "showtime_id").select("email", "movie_id").distinct()
    audience = watched.groupBy("movie_id").agg(F.count(F.lit(1)).alias("viewers"))
    both = (
        watched.withColumnRenamed("movie_id", "a")
        .join(watched.withColumnRenamed("movie_id", "b"), "email")
        .filter(F.col("a") < F.col("b"))
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("shared"))
        .join(audience.select(F.col("movie_id").alias("a"), F.col("viewers").alias("_a")), "a")
        .join(audience.select(F.col("movie_id").alias("b"), F.col("viewers").alias("_b")), "b")
        .select("a", "b", "shared",
                (F.col("shared") / (F.col("_a") + F.col("_b") - F.col("shared")))
                .alias("similarity"))
    )
    directed = both.select(
        F.explode(F.array(
            F.struct(F.col("a").alias("movie_id"), F.col("b").alias("other_movie_id")),
            F.struct(F.col("b").alias("movie_id"), F.col("a").alias("other_movie_id")),
        )).alias("_pair"), "shared", "similarity",
    ).select("_pair.*", "shared", "similarity")
    offered = t.movies.filter(is_false("is_deleted")).select(F.col("id").alias("other_movie_id"))
    best = Window.partitionBy("movie_id").orderBy(
        F.col("similarity").desc(), F.col("other_movie_id").asc())
    return (
        directed.join(offered, "other_movie_id", "left_semi")
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("movie_id", "rank", "other_movie_id", "shared", "similarity")
    )


_PURCHASES_SQL = r"""
SELECT id AS booking_id, showtime_id, total_amount_lkr, created_at,
       lower(regexp_replace(customer_email, '^\s+|\s+$', '', 'g')) AS email
FROM bookings
WHERE booking_status <> 'CANCELLED' AND upper(booking_source) = 'ONLINE'
  AND regexp_replace(customer_email, '^\s+|\s+$', '', 'g') <> ''
"""

CUSTOMER_VALUE_SQL = rf"""
WITH p AS ({_PURCHASES_SQL}),
n AS (SELECT booking_id, count(*) AS tickets FROM booking_seats GROUP BY booking_id)
SELECT email,
       email IN (SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) FROM users)
         AS registered,
       count(*) AS bookings, CAST(coalesce(sum(n.tickets), 0) AS BIGINT) AS tickets,
       sum(total_amount_lkr) AS spent, min(created_at) AS first_booking,
       max(created_at) AS last_booking
FROM p LEFT JOIN n USING (booking_id) GROUP BY email
"""

CUSTOMER_RETENTION_SQL = rf"""
WITH p AS (SELECT email, date_trunc('month', created_at)::DATE AS month, total_amount_lkr
           FROM ({_PURCHASES_SQL}) WHERE created_at IS NOT NULL),
c AS (SELECT email, min(month) AS cohort FROM p GROUP BY email),
n AS (SELECT cohort, count(*) AS customers FROM c GROUP BY cohort),
grid AS (SELECT cohort, customers, unnest(generate_series(
           cohort, (SELECT max(month) FROM p), INTERVAL 1 MONTH))::DATE AS month FROM n),
a AS (SELECT cohort, month, count(DISTINCT email) AS active, sum(total_amount_lkr) AS spent
      FROM p JOIN c USING (email) GROUP BY ALL)
SELECT cohort, datediff('month', cohort, month)::INT AS months_later, customers,
       coalesce(active, 0) AS active, coalesce(active, 0) / customers AS retention,
       coalesce(spent, 0)::DECIMAL(20, 2) AS spent
FROM grid LEFT JOIN a USING (cohort, month)
"""

ALSO_WATCHED_SQL = f"""
WITH w AS (
  SELECT DISTINCT p.email, s.movie_id FROM ({_PURCHASES_SQL}) p
  JOIN showtimes s ON s.id = p.showtime_id
), n AS (SELECT movie_id, count(*) AS viewers FROM w GROUP BY movie_id),
pairs AS (
  SELECT x.movie_id, y.movie_id AS other_movie_id, count(*) AS shared
  FROM w x JOIN w y ON x.email = y.email AND x.movie_id <> y.movie_id GROUP BY ALL
), scored AS (
  SELECT p.*, shared / (a.viewers + b.viewers - shared) AS similarity FROM pairs p
  JOIN n a ON a.movie_id = p.movie_id JOIN n b ON b.movie_id = p.other_movie_id
  WHERE other_movie_id IN (SELECT id FROM movies WHERE is_deleted = false)
)
SELECT movie_id, row_number() OVER (PARTITION BY movie_id
                                    ORDER BY similarity DESC, other_movie_id) AS rank,
       other_movie_id, shared, similarity
FROM scored QUALIFY rank <= 10
"""
