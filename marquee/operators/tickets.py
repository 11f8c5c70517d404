"""Ticket content for every booking: the header with its code text, and the
printable lines (one per seat, then the total including the fee)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.exprs import money_text
from marquee.operators.bookings import BOOKING_DETAILS_SQL, booking_details
from marquee.sources.tables import Tables


def ticket_manifest(t: Tables, issuer: str = "BOXOFFICE", details: DataFrame | None = None) -> DataFrame:
    """Ticket header per booking with the pipe-separated code text."""
    d = details if details is not None else booking_details(t)
    qr = F.concat(
        F.lit(f"{issuer}|REF:"), F.col("booking_ref"),
        F.lit("|BOOKING_ID:"), F.col("booking_id").cast("string"),
        F.lit("|STATUS:"), F.coalesce(F.col("booking_status"), F.lit("None")),
    )
    label = F.when(
        F.coalesce(F.col("payment_method"), F.lit("")) == "", F.lit("ONLINE")
    ).otherwise(F.col("payment_method"))
    return d.select(
        "booking_id", "booking_ref", qr.alias("qr_text"), "movie_title", "language",
        "duration_mins", "hall_name", "show_date",
        F.substring("start_time", 1, 5).alias("show_time"),
        "customer_name", "customer_phone", label.alias("payment_label"), "booking_source",
    )


def ticket_lines(t: Tables, details: DataFrame | None = None) -> DataFrame:
    """Printable ticket lines: seats in order, then the TOTAL AMOUNT line."""
    d = details if details is not None else booking_details(t)
    total = F.struct(
        F.lit("TOTAL AMOUNT").alias("label"), F.lit("").alias("tier"),
        F.col("total_amount_lkr").alias("amount"),
    )
    lines = F.array_append(
        F.transform(
            "seats",
            lambda s: F.struct(
                s["seat_number"].alias("label"),
                F.coalesce(s["seat_type_name"], F.lit("")).alias("tier"),
                s["price_lkr"].alias("amount"),
            ),
        ),
        total,
    )
    return d.select("booking_id", F.posexplode(lines).alias("pos", "line")).select(
        "booking_id",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        F.col("line.label").alias("label"),
        F.col("line.tier").alias("tier"),
        F.concat(F.lit("Rs. "), money_text("line.amount")).alias("amount_text"),
    )


TICKET_MANIFEST_SQL = f"""
SELECT booking_id, booking_ref,
       'BOXOFFICE|REF:' || booking_ref || '|BOOKING_ID:' || CAST(booking_id AS VARCHAR)
         || '|STATUS:' || coalesce(booking_status, 'None') AS qr_text,
       movie_title, language, duration_mins, hall_name, show_date,
       substr(start_time, 1, 5) AS show_time, customer_name, customer_phone,
       CASE WHEN coalesce(payment_method, '') = '' THEN 'ONLINE' ELSE payment_method END
         AS payment_label,
       booking_source
FROM ({BOOKING_DETAILS_SQL})
"""

TICKET_LINES_SQL = f"""
WITH d AS ({BOOKING_DETAILS_SQL}),
seats AS (
  SELECT booking_id, CAST(generate_subscripts(seats, 1) AS INTEGER) AS line_no,
         unnest(seats) AS s
  FROM d
)
SELECT booking_id, line_no, s.seat_number AS label, coalesce(s.seat_type_name, '') AS tier,
       'Rs. ' || format('{{:,.2f}}', s.price_lkr) AS amount_text
FROM seats
UNION ALL
SELECT booking_id, CAST(len(seats) + 1 AS INTEGER), 'TOTAL AMOUNT', '',
       'Rs. ' || format('{{:,.2f}}', total_amount_lkr)
FROM d
"""
