"""Generated dimensions: seats from hall layouts, shows from a daily slot
template, and seeding of empty tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.exprs import date_lit, hms, is_true, max_id
from marquee.functions.ordering import with_global_position
from marquee.sources.snapshot import apply_column_defaults
from marquee.sources.tables import Tables

ROW_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def generate_seats(halls: DataFrame, tiers: DataFrame | dict | None = None) -> DataFrame:
    """One seat per position of each hall's ``rows_count`` x ``cols_count`` grid.

    Row labels are the letters A..Z (at most 26 rows); ``seat_number`` is
    the label followed by the column number.  ``tiers`` maps
    ``(hall_id, row_label)`` to a ``seat_type_id`` (a DataFrame, or a dict
    of hall id to a list of tier ids by row index); unmapped rows get tier 1.
    Halls with null or non-positive counts give no seats; ``capacity`` is
    ignored.  Seat ids are left to the caller.
    """
    ok = (F.col("rows_count") > 0) & (F.col("cols_count") > 0) & (F.col("rows_count") <= 26)
    rows = halls.filter(F.coalesce(ok, F.lit(False))).select(
        F.col("id").alias("hall_id"),
        F.explode(F.sequence(F.lit(0), F.col("rows_count") - 1)).alias("row_index"),
        "cols_count",
    )
    grid = rows.select(
        "hall_id",
        F.substring(F.lit(ROW_LETTERS), F.col("row_index") + 1, 1).alias("row_label"),
        F.explode(F.sequence(F.lit(1), F.col("cols_count"))).alias("col_number"),
    )
    if isinstance(tiers, dict):
        spark = halls.sparkSession
        tiers = spark.createDataFrame(
            [(int(h), ROW_LETTERS[i], int(tier)) for h, ts in tiers.items()
             for i, tier in enumerate(ts)],
            "hall_id bigint, row_label string, seat_type_id bigint",
        )
    if tiers is not None:
        grid = grid.join(tiers.select("hall_id", "row_label", "seat_type_id"),
                         ["hall_id", "row_label"], "left")
    else:
        grid = grid.withColumn("seat_type_id", F.lit(None).cast("bigint"))
    return grid.select(
        "hall_id",
        F.concat("row_label", F.col("col_number").cast("string")).alias("seat_number"),
        "row_label",
        F.col("col_number").cast("int").alias("col_number"),
        F.coalesce("seat_type_id", F.lit(1)).cast("bigint").alias("seat_type_id"),
    )


def day_slots(t: Tables, day: date | str) -> DataFrame:
    """The slots of one day's active shows, as a template for other days."""
    return t.showtimes.filter(is_true("is_active") & (F.col("show_date") == date_lit(day))).select(
        "movie_id", "hall_id", "start_time", "end_time")


def generate_schedule(slots: DataFrame, start: date | str, days: int = 7) -> DataFrame:
    """Repeat daily slots (``movie_id``, ``hall_id``, ``start_time``, ``end_time``)
    on each of ``days`` dates from ``start``.  Equal slots each give their own
    rows; overlaps are not checked."""
    first = date_lit(start)
    dates = F.sequence(first, F.date_add(first, max(days, 1) - 1))
    return slots.filter(F.lit(days > 0)).select(
        "movie_id", "hall_id", F.explode(dates).alias("show_date"),
        hms("start_time").alias("start_time"), hms("end_time").alias("end_time"),
        F.lit(True).alias("is_active"),
    )


def schedule_rows(t: Tables, programme: DataFrame) -> DataFrame:
    """``programme`` as ``showtimes`` rows, with ids after the largest existing one."""
    order = [F.col(c).asc() for c in ("show_date", "hall_id", "start_time", "movie_id")]
    numbered = with_global_position(programme, order, "_n").select(
        (max_id(t.showtimes) + F.col("_n")).alias("id"), *programme.columns)
    return apply_column_defaults("showtimes", numbered)


def seed_tables(
    t: Tables,
    starter: dict[str, DataFrame],
    tiers: DataFrame | dict | None = None,
    slots: DataFrame | None = None,
    start: date | str | None = None,
    days: int = 7,
) -> Tables:
    """Fill empty tables, each judged by itself: starter rows where a starter
    table is empty, seats when ``seats`` is, shows when ``showtimes`` is.

    Each emptiness test reads at most one row.  Non-empty tables are
    returned unchanged, so seeding a populated snapshot is a no-op.
    """
    out = {name: rows for name, rows in starter.items() if getattr(t, name).isEmpty()}
    t2 = t.replace(**out)
    if t2.seats.isEmpty():
        seats = generate_seats(t2.halls, tiers)
        out["seats"] = seats.select(
            # Room for 26 rows of up to 9,999 seats in each hall.
            (F.col("hall_id") * 1_000_000 + (F.ascii("row_label") - 65) * 10_000
             + F.col("col_number")).cast("bigint").alias("id"),
            "hall_id", "seat_number", "row_label", "col_number", "seat_type_id",
        )
    if slots is not None and start is not None and t2.showtimes.isEmpty():
        out["showtimes"] = schedule_rows(t2, generate_schedule(slots, start, days))
    return t.replace(**out)


GENERATE_SEATS_SQL = """
WITH r AS (
  SELECT id AS hall_id, unnest(range(rows_count)) AS i, cols_count FROM halls
  WHERE rows_count > 0 AND cols_count > 0 AND rows_count <= 26
)
SELECT hall_id, chr(CAST(65 + i AS INTEGER)) || CAST(c AS VARCHAR) AS seat_number, chr(CAST(65 + i AS INTEGER)) AS row_label,
       CAST(c AS INTEGER) AS col_number, CAST(1 AS BIGINT) AS seat_type_id
FROM (SELECT hall_id, i, unnest(range(1, cols_count + 1)) AS c FROM r)
"""

# The shows of one template day on each of the seven days from New Year.
GENERATE_SCHEDULE_SQL = """
SELECT movie_id, hall_id, CAST(DATE '2027-01-01' + CAST(d AS INTEGER) AS DATE) AS show_date,
       CASE WHEN length(start_time) = 5 THEN start_time || ':00' ELSE start_time END,
       CASE WHEN length(end_time) = 5 THEN end_time || ':00' ELSE end_time END, true AS is_active
FROM showtimes, range(7) r(d) WHERE show_date = DATE '2026-12-15' AND is_active
"""
