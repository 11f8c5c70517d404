"""Scheduling: show listings, overlap checks, admission, rescheduling and
the daily maintenance (expire past shows, fill empty days).

Overlap is half-open, within one hall and date, against active shows only.
Times are normalised to HH:mm:ss before any comparison.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.exprs import (
    as_datetime,
    date_lit,
    hms,
    is_false,
    is_true,
    max_id,
    ts_lit,
)
from marquee.functions.intervals import admit_in_order, count_overlaps
from marquee.operators.catalog import schedulable_movies
from marquee.sources.tables import Tables

DEFAULT_FILL_AS_OF = datetime(2026, 12, 29, 12, 0, 0)

# Daily template of the schedule filler: (movie position, hall position, start, end).
FILL_SLOTS = (
    (1, 1, "10:30:00", "13:00:00"),
    (1, 1, "18:30:00", "21:00:00"),
    (2, 2, "14:00:00", "16:30:00"),
    (3, 3, "18:30:00", "21:30:00"),
    (2, 2, "19:00:00", "22:00:00"),
)


def _as_date(d: date | datetime | str) -> date:
    if isinstance(d, datetime):
        return d.date()
    if isinstance(d, str):
        return date.fromisoformat(d[:10])
    return d


def _halls(t: Tables) -> DataFrame:
    return t.halls.select(F.col("id").alias("hall_id"), F.col("name").alias("hall_name"))


def _active_shows(t: Tables) -> DataFrame:
    return t.showtimes.filter(is_true("is_active"))


def showtime_details(t: Tables, ids=None) -> DataFrame:
    """Active shows with their movie and hall (the movie's flags are not checked)."""
    s = _active_shows(t)
    if ids is not None:
        s = s.filter(F.col("id").isin([int(i) for i in ids]))
    movies = t.movies.select(F.col("id").alias("movie_id"), "title", "duration_mins", "language")
    return (
        s.select(
            F.col("id").alias("showtime_id"), "movie_id", "hall_id", "show_date",
            hms("start_time").alias("start_time"), hms("end_time").alias("end_time"),
        )
        .join(movies, "movie_id")
        .join(_halls(t), "hall_id")
        .select(
            "showtime_id", "movie_id", "title", "duration_mins", "language", "hall_id",
            "hall_name", "show_date", "start_time", "end_time",
        )
    )


def showtimes_for_movie(t: Tables, from_date="2026-12-15", movie_ids=None) -> DataFrame:
    """Active shows from ``from_date`` on with their hall, by date and start."""
    s = _active_shows(t).filter(F.col("show_date") >= date_lit(_as_date(from_date)))
    if movie_ids is not None:
        s = s.filter(F.col("movie_id").isin([int(i) for i in movie_ids]))
    return (
        s.select(
            F.col("id").alias("showtime_id"), "movie_id", "hall_id", "show_date",
            hms("start_time").alias("start_time"), hms("end_time").alias("end_time"),
        )
        .join(_halls(t), "hall_id")
        .select("showtime_id", "movie_id", "hall_id", "hall_name", "show_date", "start_time",
                "end_time")
        .orderBy("show_date", "start_time", "showtime_id")
    )


def showtime_listing(
    t: Tables, as_of=None, show_date=None, hall_id: int | None = None, include_past: bool = False
) -> DataFrame:
    """Public schedule: active shows of unarchived now-showing movies."""
    s = _active_shows(t)
    if show_date is not None:
        s = s.filter(F.col("show_date") == date_lit(_as_date(show_date)))
    elif not include_past:
        s = s.filter(F.col("show_date") >= date_lit(as_datetime(as_of).date()))
    if hall_id is not None:
        s = s.filter(F.col("hall_id") == int(hall_id))
    movies = t.movies.filter(is_false("is_deleted") & (F.col("status") == "NOW SHOWING")).select(
        F.col("id").alias("movie_id"), "title"
    )
    return (
        s.select(
            F.col("id").alias("showtime_id"), "movie_id", "hall_id", "show_date",
            hms("start_time").alias("start_time"), hms("end_time").alias("end_time"),
        )
        .join(movies, "movie_id")
        .join(_halls(t), "hall_id")
        .select("showtime_id", "movie_id", "title", "hall_id", "hall_name", "show_date",
                "start_time", "end_time")
        .orderBy("show_date", "start_time", "showtime_id")
    )


def showtimes_by_date(t: Tables, from_date="2026-12-15") -> DataFrame:
    """Each movie's upcoming shows grouped by date, nested in start order."""
    rows = showtimes_for_movie(t, from_date)
    return (
        rows.groupBy("movie_id", "show_date")
        .agg(
            F.array_sort(
                F.collect_list(
                    F.struct("start_time", "showtime_id", "hall_id", "hall_name", "end_time")
                )
            ).alias("_s")
        )
        .select(
            "movie_id",
            "show_date",
            F.size("_s").cast("int").alias("show_count"),
            F.transform(
                "_s",
                lambda x: F.struct(
                    x["showtime_id"].alias("showtime_id"), x["hall_id"].alias("hall_id"),
                    x["hall_name"].alias("hall_name"), x["start_time"].alias("start_time"),
                    x["end_time"].alias("end_time"),
                ),
            ).alias("shows"),
        )
    )


def shows_per_day(t: Tables, as_of=None, days: int = 7) -> DataFrame:
    """Active shows on each horizon day (``as_of``'s date and ``days``-1 after)."""
    first = as_datetime(as_of).date()
    horizon = t.spark.range(max(days, 0)).select(
        F.date_add(date_lit(first), F.col("id").cast("int")).alias("show_date")
    )
    counts = (
        _active_shows(t)
        .filter(
            (F.col("show_date") >= date_lit(first))
            & (F.col("show_date") < F.date_add(date_lit(first), max(days, 0)))
        )
        .groupBy("show_date")
        .agg(F.count(F.lit(1)).alias("show_count"))
    )
    return horizon.join(counts, "show_date", "left").select(
        "show_date", F.coalesce("show_count", F.lit(0)).cast("bigint").alias("show_count")
    )


def _intervals(df: DataFrame, *keep: str, id_col: str = "id") -> DataFrame:
    return df.select(
        F.col(id_col).alias("pid"), "hall_id", "show_date",
        hms("start_time").alias("start"), hms("end_time").alias("end"), *keep,
    )


def showtime_conflicts(t: Tables, proposals: DataFrame | None = None) -> DataFrame:
    """Per show (or proposal), how many other active shows overlap it.

    ``proposals`` (optional) has ``showtime_id`` (the probe's id), ``hall_id``,
    ``show_date``, ``start_time``, ``end_time`` and ``exclude_id``; by default
    every showtimes row is probed, excluding itself.
    """
    active = _intervals(_active_shows(t))
    if proposals is None:
        # An active show overlaps itself.
        p = _intervals(t.showtimes, is_true("is_active").alias("own"))
    else:
        excluded = active.select(
            F.col("pid").alias("exclude_id"), F.col("hall_id").alias("_h"),
            F.col("show_date").alias("_d"), F.col("start").alias("_s"), F.col("end").alias("_e"))
        p = _intervals(proposals, "exclude_id", id_col="showtime_id").join(
            excluded, "exclude_id", "left"
        ).select(
            "pid", "hall_id", "show_date", "start", "end",
            ((F.col("_h") == F.col("hall_id")) & (F.col("_d") == F.col("show_date"))
             & (F.col("_s") < F.col("end")) & (F.col("_e") > F.col("start"))).alias("own"),
        )
    good = F.col("end") > F.col("start")
    counted = count_overlaps(p.filter(good), active)
    own = F.coalesce("own", F.lit(False)).cast("int")
    return p.join(counted, "pid", "left").select(
        F.col("pid").alias("showtime_id"),
        (~good).alias("bad_interval"),
        F.when(good, (F.coalesce("overlaps", F.lit(0)) - own).cast("bigint")).alias("conflicts"),
    )


def admit_showtimes(t: Tables) -> DataFrame:
    """Rebuild the schedule: admit active shows per hall and date in creation
    order (undated last, then id), rejecting overlaps with admitted ones."""
    proposals = _intervals(_active_shows(t), "created_at")
    decided = admit_in_order(
        proposals,
        order=(F.col("created_at").isNull(), F.col("created_at"), F.col("pid")),
    )
    return decided.select(F.col("pid").alias("showtime_id"), "admitted", "reason")


def admit_proposals(t: Tables, proposals: DataFrame) -> DataFrame:
    """Admit new shows in order: each proposal (``seq``, ``hall_id``,
    ``show_date``, ``start_time``, ``end_time``) is admitted unless it
    overlaps an active show of the snapshot or a proposal admitted before it
    (by ``seq``) in the same hall and date.  Rejections never block later
    proposals.  Returns ``seq``, ``admitted`` and ``reason``."""
    p = proposals.select(
        F.col("seq").alias("pid"), "hall_id", "show_date",
        hms("start_time").alias("start"), hms("end_time").alias("end"),
    )
    existing = _intervals(_active_shows(t)).drop("pid")
    return admit_in_order(p, order=(F.col("pid"),), blocked=existing).select(
        F.col("pid").alias("seq"), "admitted", "reason"
    )


def _last_changes(changes: DataFrame) -> DataFrame:
    w = Window.partitionBy("showtime_id").orderBy(F.col("seq").desc())
    return changes.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def reschedule_decisions(t: Tables, changes: DataFrame) -> DataFrame:
    """Decide moves of shows to a new movie, hall, date or time.

    ``changes`` has ``seq``, ``showtime_id`` and the new ``movie_id``,
    ``hall_id``, ``show_date``, ``start_time``, ``end_time``.  The last change
    per show wins.  A move is rejected (OVERLAP) when its slot overlaps an
    active show other than itself, or a move admitted earlier in the batch
    (by ``seq``); a slot vacated in this batch frees up only in the next.
    Unknown shows are rejected as UNKNOWN_SHOW, moves ending before they
    start as BAD_INTERVAL.  Returns ``showtime_id``, ``accepted``, ``reason``.
    """
    last = _last_changes(changes)
    known = last.join(t.showtimes.select(F.col("id").alias("showtime_id")), "showtime_id",
                      "left_semi")
    probes = known.select(
        "showtime_id", "hall_id", "show_date", "start_time", "end_time",
        F.col("showtime_id").alias("exclude_id"),
    )
    conflicts = showtime_conflicts(t, probes)
    clear = known.join(conflicts.filter(F.col("conflicts") == 0), "showtime_id", "left_semi")
    folded = admit_in_order(
        _intervals(clear, "seq", id_col="showtime_id"),
        order=(F.col("seq"), F.col("pid")),
    ).select(F.col("pid").alias("showtime_id"), "admitted", F.col("reason").alias("_r2"))
    return (
        last.select("showtime_id")
        .join(conflicts, "showtime_id", "left")
        .join(folded, "showtime_id", "left")
        .select(
            "showtime_id",
            F.coalesce("admitted", F.lit(False)).alias("accepted"),
            F.when(F.col("bad_interval").isNull(), "UNKNOWN_SHOW")
            .when(F.col("bad_interval"), "BAD_INTERVAL")
            .when(F.col("conflicts") > 0, "OVERLAP")
            .otherwise(F.col("_r2"))
            .alias("reason"),
        )
    )


def apply_reschedule(t: Tables, changes: DataFrame, decisions: DataFrame) -> DataFrame:
    """New ``showtimes`` with the accepted moves of ``reschedule_decisions``
    applied (pass its result after persisting it, to decide only once)."""
    moved_cols = ("movie_id", "hall_id", "show_date", "start_time", "end_time")
    moves = _last_changes(changes).join(
        decisions.filter(F.col("accepted")).select("showtime_id"), "showtime_id", "left_semi"
    ).select(
        F.col("showtime_id").alias("id"), *[F.col(c).alias(f"_n_{c}") for c in moved_cols],
        F.lit(True).alias("_moved"),
    )
    return t.showtimes.join(moves, "id", "left").select(
        *[
            F.when(F.col("_moved"), F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c)
            if c in moved_cols else F.col(c)
            for c in t.showtimes.columns
        ]
    )


def reschedule_showtimes(t: Tables, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decisions and the new ``showtimes`` of a batch of moves."""
    decisions = reschedule_decisions(t, changes)
    return decisions, apply_reschedule(t, changes, decisions)


def _set_inactive(t: Tables, hit: DataFrame) -> DataFrame:
    flag = hit.select(F.col("id"), F.lit(True).alias("_hit")).distinct()
    return t.showtimes.join(flag, "id", "left").select(
        *[
            F.when(F.col("_hit"), F.lit(False)).otherwise(F.col("is_active")).alias(c)
            if c == "is_active" else F.col(c)
            for c in t.showtimes.columns
        ]
    )


def deactivate_showtimes(t: Tables, ids=None) -> DataFrame:
    """New ``showtimes`` with the listed shows inactive (default: shows whose
    end is not after their start).  Idempotent."""
    if ids is None:
        hit = t.showtimes.filter(~(hms("end_time") > hms("start_time"))).select("id")
    elif isinstance(ids, DataFrame):
        hit = ids.select(F.col(ids.columns[0]).alias("id"))
    else:
        hit = t.spark.createDataFrame([(int(i),) for i in ids], "id bigint")
    return _set_inactive(t, hit)


def expire_showtimes(t: Tables, as_of=None) -> DataFrame:
    """New ``showtimes`` with every show dated before ``as_of``'s date inactive."""
    today = date_lit(as_datetime(as_of).date())
    return t.showtimes.withColumn(
        "is_active",
        F.when(F.col("show_date") < today, F.lit(False)).otherwise(F.col("is_active")),
    )


def fill_schedule(t: Tables, as_of=None, days: int = 7) -> DataFrame:
    """Template shows for every horizon day with no active show at all.

    Movies m1..m3 are positions 1-3 of ``schedulable_movies`` and halls
    h1..h3 the three smallest active hall ids; a missing second or third
    falls back to the first.  No overlap check is made.
    """
    when = as_datetime(as_of, DEFAULT_FILL_AS_OF)
    first = when.date()
    horizon = t.spark.range(max(days, 0)).select(
        F.date_add(date_lit(first), F.col("id").cast("int")).alias("show_date")
    )
    busy = _active_shows(t).select("show_date").distinct()
    empty = horizon.join(busy, "show_date", "left_anti")
    movies = schedulable_movies(t).filter(F.col("position") <= 3)
    halls = (
        t.halls.filter(is_true("is_active")).select(F.col("id").alias("hall_id"))
        .orderBy("hall_id").limit(3)
    )
    halls = halls.select(
        "hall_id", F.row_number().over(Window.orderBy("hall_id")).alias("position")
    )
    pick = (
        movies.select(F.col("position").alias("p"), F.col("movie_id").alias("m"),
                      F.lit(None).cast("bigint").alias("h"))
        .unionByName(halls.select(F.col("position").alias("p"), F.lit(None).cast("bigint").alias("m"),
                                  F.col("hall_id").alias("h")))
        .select(F.struct(*[F.max(F.when(F.col("p") == i, F.col(c))).alias(f"{c}{i}")
                           for c in ("m", "h") for i in (1, 2, 3)]).alias("pick"))
        .scalar()
    )
    slots = F.explode(
        F.array(*[
            F.struct(F.lit(m).alias("mp"), F.lit(h).alias("hp"), F.lit(s).alias("start_time"),
                     F.lit(e).alias("end_time"), F.lit(i).alias("slot"))
            for i, (m, h, s, e) in enumerate(FILL_SLOTS)
        ])
    )

    def choose(prefix: str, pos: F.Column) -> F.Column:
        one = pick[f"{prefix}1"]
        return (
            F.when(pos == 1, one)
            .when(pos == 2, F.coalesce(pick[f"{prefix}2"], one))
            .otherwise(F.coalesce(pick[f"{prefix}3"], one))
        )

    # The picks are one row of at most six ids, read as a scalar subquery.
    return (
        empty.select("show_date", slots.alias("x"))
        .select(
            choose("m", F.col("x.mp")).alias("movie_id"),
            choose("h", F.col("x.hp")).alias("hall_id"),
            "show_date",
            F.col("x.start_time").alias("start_time"),
            F.col("x.end_time").alias("end_time"),
            F.lit(True).alias("is_active"),
            F.col("x.slot").alias("_slot"),
        )
        .filter(F.col("movie_id").isNotNull() & F.col("hall_id").isNotNull())
    )


def schedule_maintenance(t: Tables, as_of=None, days: int = 7) -> DataFrame:
    """Daily job: expire past shows, then fill empty horizon days.

    Returns the complete new ``showtimes`` table.  New shows get ids after
    the largest existing id, numbered by date and template slot, and
    ``created_at`` = ``as_of``.  A second run at the same ``as_of`` adds
    nothing and changes nothing.
    """
    when = as_datetime(as_of, DEFAULT_FILL_AS_OF)
    expired = expire_showtimes(t, when)
    t2 = t.replace(showtimes=expired)
    new = fill_schedule(t2, when, days)
    # Bounded: at most five new shows per horizon day.
    w = Window.orderBy("show_date", "_slot")
    added = (
        new.select(
            (max_id(expired) + F.row_number().over(w)).cast("bigint").alias("id"),
            "movie_id", "hall_id", "show_date", "start_time", "end_time", "is_active",
            ts_lit(when).alias("created_at"),
        )
    )
    return expired.unionByName(added.select(*expired.columns))


SHOWTIME_DETAILS_SQL = """
SELECT s.id AS showtime_id, s.movie_id, m.title, m.duration_mins, m.language, s.hall_id,
       h.name AS hall_name, s.show_date,
       CASE WHEN length(s.start_time) = 5 THEN s.start_time || ':00' ELSE s.start_time END AS start_time,
       CASE WHEN length(s.end_time) = 5 THEN s.end_time || ':00' ELSE s.end_time END AS end_time
FROM showtimes s JOIN movies m ON m.id = s.movie_id JOIN halls h ON h.id = s.hall_id
WHERE s.is_active
"""

SHOWTIMES_FOR_MOVIE_SQL = """
SELECT s.id AS showtime_id, s.movie_id, s.hall_id, h.name AS hall_name, s.show_date,
       CASE WHEN length(s.start_time) = 5 THEN s.start_time || ':00' ELSE s.start_time END AS start_time,
       CASE WHEN length(s.end_time) = 5 THEN s.end_time || ':00' ELSE s.end_time END AS end_time
FROM showtimes s JOIN halls h ON h.id = s.hall_id
WHERE s.is_active AND s.show_date >= DATE '2026-12-15'
ORDER BY s.show_date, start_time, s.id
"""

SHOWTIME_LISTING_SQL = """
SELECT s.id AS showtime_id, s.movie_id, m.title, s.hall_id, h.name AS hall_name, s.show_date,
       CASE WHEN length(s.start_time) = 5 THEN s.start_time || ':00' ELSE s.start_time END AS start_time,
       CASE WHEN length(s.end_time) = 5 THEN s.end_time || ':00' ELSE s.end_time END AS end_time
FROM showtimes s JOIN movies m ON m.id = s.movie_id JOIN halls h ON h.id = s.hall_id
WHERE s.is_active AND m.is_deleted = false AND m.status = 'NOW SHOWING'
  AND s.show_date >= DATE '2026-12-15'
ORDER BY s.show_date, start_time, s.id
"""

SHOWS_PER_DAY_SQL = """
SELECT CAST(d AS DATE) AS show_date,
       (SELECT count(*) FROM showtimes s WHERE s.show_date = CAST(d AS DATE) AND s.is_active)
         AS show_count
FROM generate_series(DATE '2026-12-15', DATE '2026-12-21', INTERVAL 1 DAY) g(d)
"""

SHOWTIME_CONFLICTS_SQL = """
WITH s AS (
  SELECT id, hall_id, show_date, is_active,
         CASE WHEN length(start_time) = 5 THEN start_time || ':00' ELSE start_time END AS st,
         CASE WHEN length(end_time) = 5 THEN end_time || ':00' ELSE end_time END AS et
  FROM showtimes
)
SELECT p.id AS showtime_id, NOT (p.et > p.st) AS bad_interval,
       CASE WHEN p.et > p.st THEN
         (SELECT count(*) FROM s a WHERE a.is_active AND a.id <> p.id AND a.hall_id = p.hall_id
            AND a.show_date = p.show_date AND a.st < p.et AND a.et > p.st)
       END AS conflicts
FROM s p
"""

SHOWTIMES_BY_DATE_SQL = f"""
WITH r AS ({SHOWTIMES_FOR_MOVIE_SQL})
SELECT movie_id, show_date, CAST(count(*) AS INTEGER) AS show_count,
       list({{'showtime_id': showtime_id, 'hall_id': hall_id, 'hall_name': hall_name,
              'start_time': start_time, 'end_time': end_time}}
            ORDER BY start_time, showtime_id) AS shows
FROM r GROUP BY movie_id, show_date
"""

EXPIRE_SHOWTIMES_SQL = """
SELECT id, CASE WHEN show_date < DATE '2026-12-15' THEN false ELSE is_active END AS is_active
FROM showtimes
"""

DEACTIVATE_SHOWTIMES_SQL = """
WITH s AS (
  SELECT id, is_active,
         CASE WHEN length(start_time) = 5 THEN start_time || ':00' ELSE start_time END AS st,
         CASE WHEN length(end_time) = 5 THEN end_time || ':00' ELSE end_time END AS et
  FROM showtimes
)
SELECT id, CASE WHEN NOT (et > st) THEN false ELSE is_active END AS is_active FROM s
"""
