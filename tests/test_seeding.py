"""Seeding fills what is empty and leaves the rest alone."""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee import load_tables
from marquee.operators import seeding


def test_empty_tables_are_filled(spark, small):
    full = load_tables(spark, small)
    starter = {name: getattr(full, name) for name in ("seat_types", "halls", "movies", "users")}
    empty = full.replace(**{name: getattr(full, name).limit(0) for name in (*starter, "seats", "showtimes")})
    slots = full.showtimes.where("is_active").orderBy("id").limit(3).select(
        "movie_id", "hall_id", "start_time", "end_time")
    seeded = seeding.seed_tables(empty, starter, slots=slots, start="2027-01-01", days=2)
    for name, rows in starter.items():
        assert getattr(seeded, name).count() == rows.count()
    halls = full.halls.where("rows_count between 1 and 26 and cols_count > 0")
    wanted = halls.agg(F.sum(F.col("rows_count") * F.col("cols_count"))).first()[0]
    seats = seeded.seats.agg(
        F.count("*"), F.countDistinct("id"), F.countDistinct("hall_id", "seat_number")).first()
    assert tuple(seats) == (wanted, wanted, wanted)
    shows = seeded.showtimes.agg(F.count("*"), F.countDistinct("id"), F.countDistinct("show_date")).first()
    assert tuple(shows) == (6, 6, 2)


def test_each_table_is_judged_by_itself(spark, small):
    full = load_tables(spark, small)
    starter = {"halls": full.halls.limit(1), "movies": full.movies}
    seeded = seeding.seed_tables(full.replace(movies=full.movies.limit(0)), starter)
    assert seeded.halls.count() == full.halls.count() > 1
    assert seeded.movies.count() == full.movies.count()
    assert seeded.seats.exceptAll(full.seats).isEmpty()
