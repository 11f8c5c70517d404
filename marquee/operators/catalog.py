"""Movie catalog, halls and price tiers: listings, searches and bulk edits.

Search semantics: language matches a whole value ignoring case; genre and
free-text search are case-insensitive substrings in which ``%`` matches any
run and ``_`` any one character.  An empty filter or a limit of 0 means
"not set".  Listings put the newest release first, undated movies last,
ties by id.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.exprs import contains_ci, is_false, is_true
from marquee.functions.ordering import with_global_position
from marquee.sources.snapshot import apply_column_defaults
from marquee.sources.tables import Tables



def newest_first() -> tuple[Column, Column]:
    """Newest release first, undated movies last, ties by id."""
    return (F.col("release_date").desc_nulls_last(), F.col("id").asc())


# Movie fields an edit overwrites (all of them, nulls included).
EDITABLE_MOVIE_FIELDS = (
    "title", "title_sinhala", "poster_url", "backdrop_url", "description", "genre",
    "duration_mins", "language", "country", "release_date", "age_rating", "director",
    "cast", "trailer_url", "status",
)


def _id_frame(t: Tables, ids: Iterable[int] | DataFrame, name: str = "id") -> DataFrame:
    """Requested ids as a one-column DataFrame (distinct)."""
    if isinstance(ids, DataFrame):
        return ids.select(F.col(ids.columns[0]).cast("bigint").alias(name)).distinct()
    return t.spark.createDataFrame([(int(i),) for i in ids], f"{name} bigint").distinct()


def _limited(df: DataFrame, limit: int | None) -> DataFrame:
    ordered = df.orderBy(*newest_first())
    return ordered.limit(limit) if limit else ordered


def filter_movies(
    t: Tables,
    include_deleted: bool = False,
    status: str | None = None,
    language: str | None = None,
    genre: str | None = None,
    search: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Catalog listing under optional, ANDed filters; newest release first."""
    m = t.movies
    conds: list[Column] = []
    if not include_deleted:
        conds.append(is_false("is_deleted"))
    if status:
        conds.append(F.col("status") == status)
    if language:
        conds.append(F.lower("language") == language.lower())
    if genre:
        conds.append(contains_ci("genre", genre))
    if search:
        conds.append(
            F.coalesce(contains_ci("title", search), F.lit(False))
            | F.coalesce(contains_ci("title_sinhala", search), F.lit(False))
            | F.coalesce(contains_ci("cast", search), F.lit(False))
        )
    for c in conds:
        m = m.filter(c)
    cols = ["id", "title", "title_sinhala", "genre", "language", "cast", "status",
            "release_date", "is_deleted"]
    return _limited(m.select(*cols), limit)


def search_movies(t: Tables, term: str = "monsoon", limit: int = 10) -> DataFrame:
    """Quick search over title, local title and cast; the ``limit`` newest."""
    return filter_movies(t, search=term, limit=limit).select(
        "id", "title", "title_sinhala", "cast", "release_date"
    )


def movies_by_id(t: Tables, ids: Iterable[int] | DataFrame | None = None) -> DataFrame:
    """Non-archived movies among the requested ids (default: every movie)."""
    m = t.movies.filter(is_false("is_deleted"))
    if ids is not None:
        m = m.join(_id_frame(t, ids), "id", "left_semi")
    return m.select("id", "title", "status", "language", "duration_mins", "release_date")


def _now_showing(t: Tables) -> DataFrame:
    return t.movies.filter(is_false("is_deleted") & (F.col("status") == "NOW SHOWING"))


def local_movies(t: Tables, language: str = "Sinhala") -> DataFrame:
    """Now-showing movies in the local language (caseless, blanks count)."""
    return (
        _now_showing(t)
        .filter(F.lower("language") == language.lower())
        .select("id", "title", "language", "release_date")
        .orderBy(*newest_first())
    )


def international_movies(t: Tables, language: str = "Sinhala") -> DataFrame:
    """Now-showing movies in any other language; with ``local_movies`` a partition."""
    return (
        _now_showing(t)
        .filter(F.lower("language") != language.lower())
        .select("id", "title", "language", "release_date")
        .orderBy(*newest_first())
    )


def list_halls(t: Tables, ids: Iterable[int] | DataFrame | None = None) -> DataFrame:
    """Active halls by id, or any hall among ``ids``."""
    h = t.halls
    h = h.join(_id_frame(t, ids), "id", "left_semi") if ids is not None else h.filter(
        is_true("is_active")
    )
    return h.select(
        "id", "name", "hall_type", "capacity", "rows_count", "cols_count", "is_active"
    ).orderBy("id")


def seat_price_list(t: Tables) -> DataFrame:
    """Seat tiers and their current prices, by id."""
    return t.seat_types.select(
        "id", "name", "base_price_lkr", "color_code", "description"
    ).orderBy("id")


def schedulable_movies(t: Tables, fallback: int = 5) -> DataFrame:
    """Movies the schedule filler may use, numbered by ascending id.

    Unarchived now-showing movies; when there is none, the ``fallback``
    unarchived movies with the smallest ids.  The fallback branch is gated
    by a NOT EXISTS subquery on the now-showing set, so the choice is made
    in the plan, not on the driver.
    """
    showing = _now_showing(t).select(F.col("id").alias("movie_id"))
    spare = (
        t.movies.filter(is_false("is_deleted"))
        .select(F.col("id").alias("movie_id"))
        .orderBy("movie_id")
        .limit(fallback)
        .filter(~showing.exists())
    )
    chosen = showing.unionByName(spare)
    return with_global_position(chosen, [F.col("movie_id").asc()]).select(
        "movie_id", F.col("position").cast("int").alias("position")
    )


def home_shelves(t: Tables, now_showing: int = 6, coming_soon: int = 4) -> DataFrame:
    """Home page shelves: newest now showing, newest coming soon, and a featured movie."""
    base = t.movies.filter(is_false("is_deleted")).select("id", "title", "release_date", "status")

    def shelf(status: str, k: int, label: str) -> DataFrame:
        top = base.filter(F.col("status") == status).orderBy(*newest_first()).limit(k)
        # The window numbers only the k rows kept above.
        w = Window.orderBy(*newest_first())
        return top.select(
            F.lit(label).alias("shelf"),
            F.row_number().over(w).cast("int").alias("position"),
            F.col("id").alias("movie_id"),
            "title",
            "release_date",
        )

    showing = shelf("NOW SHOWING", now_showing, "now_showing")
    featured = showing.filter(F.col("position") == 1).withColumn("shelf", F.lit("featured"))
    return showing.unionByName(shelf("COMING SOON", coming_soon, "coming_soon")).unionByName(
        featured
    )


def apply_movie_changes(t: Tables, changes: DataFrame, as_of=None) -> DataFrame:
    """New ``movies`` table after a batch of adds and edits.

    ``changes`` has ``seq``, ``op`` ('ADD' or 'EDIT'), ``id`` and the
    editable fields.  Per id the change with the highest ``seq`` wins.  An
    edit overwrites every editable field, nulls included; an edit of an
    unknown id changes nothing.  Adds of a new id append a movie with the
    schema defaults for the fields an add does not carry (created at ``as_of``).
    """
    w = Window.partitionBy("id").orderBy(F.col("seq").desc())
    last = (
        changes.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
    )
    movies = t.movies
    chg = last.select(
        "id", "op", *[F.col(c).alias(f"_new_{c}") for c in EDITABLE_MOVIE_FIELDS]
    )
    joined = movies.join(chg, "id", "left")
    edited = joined.select(
        *[
            F.when(F.col("op").isNotNull(), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
            if c in EDITABLE_MOVIE_FIELDS
            else F.col(c)
            for c in movies.columns
        ]
    )
    added = (
        last.filter(F.col("op") == "ADD")
        .join(movies.select("id"), "id", "left_anti")
        .select("id", *EDITABLE_MOVIE_FIELDS)
    )
    return edited.unionByName(apply_column_defaults("movies", added, as_of))


def archive_movies(
    t: Tables, ids: Iterable[int] | DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Archive movies and deactivate all their shows.

    Returns the new ``movies`` and ``showtimes`` tables.  Default ids: the
    movies already ENDED and not archived.  Bookings are left alone, so
    sales of archived movies stay live.  Idempotent.
    """
    if ids is None:
        target = t.movies.filter(
            (F.col("status") == "ENDED") & ~is_true("is_deleted")
        ).select("id")
    else:
        target = _id_frame(t, ids).join(t.movies.select("id"), "id", "left_semi")
    flag = target.select("id", F.lit(True).alias("_hit")).distinct()
    movies = t.movies.join(flag, "id", "left")
    new_movies = movies.select(
        *[
            F.when(F.col("_hit"), F.lit(True)).otherwise(F.col("is_deleted")).alias(c)
            if c == "is_deleted"
            else F.when(F.col("_hit"), F.lit("ENDED")).otherwise(F.col("status")).alias(c)
            if c == "status"
            else F.col(c)
            for c in t.movies.columns
        ]
    )
    shows = t.showtimes.join(
        flag.select(F.col("id").alias("movie_id"), "_hit"), "movie_id", "left"
    )
    new_shows = shows.select(
        *[
            F.when(F.col("_hit"), F.lit(False)).otherwise(F.col("is_active")).alias(c)
            if c == "is_active"
            else F.col(c)
            for c in t.showtimes.columns
        ]
    )
    return new_movies, new_shows


def reprice_seat_types(t: Tables, changes: DataFrame) -> DataFrame:
    """New ``seat_types`` after ``(seq, seat_type_id, price)`` changes.

    Per tier the change with the highest ``seq`` wins; unknown tiers change
    nothing.  Sold tickets keep the price copied at sale time.
    """
    w = Window.partitionBy("seat_type_id").orderBy(F.col("seq").desc())
    last = (
        changes.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .select(F.col("seat_type_id").alias("id"), F.col("price").cast("decimal(10,2)").alias("_p"))
    )
    st = t.seat_types.join(last, "id", "left")
    return st.select(
        *[
            F.coalesce("_p", "base_price_lkr").alias(c) if c == "base_price_lkr" else F.col(c)
            for c in t.seat_types.columns
        ]
    )


# Statements of the same listings over the tables registered as views, used
# as independent checks of the DataFrame plans above (default parameters).
FILTER_MOVIES_SQL = """
SELECT id, title, title_sinhala, genre, language, "cast", status, release_date, is_deleted
FROM movies WHERE is_deleted = false
ORDER BY release_date DESC NULLS LAST, id
"""

SEARCH_MOVIES_SQL = """
SELECT id, title, title_sinhala, "cast", release_date FROM movies
WHERE is_deleted = false
  AND (coalesce(title ILIKE '%monsoon%', false) OR coalesce(title_sinhala ILIKE '%monsoon%', false)
       OR coalesce("cast" ILIKE '%monsoon%', false))
ORDER BY release_date DESC NULLS LAST, id LIMIT 10
"""

MOVIES_BY_ID_SQL = """
SELECT id, title, status, language, duration_mins, release_date
FROM movies WHERE is_deleted = false
"""

LOCAL_MOVIES_SQL = """
SELECT id, title, language, release_date FROM movies
WHERE is_deleted = false AND status = 'NOW SHOWING' AND lower(language) = 'sinhala'
ORDER BY release_date DESC NULLS LAST, id
"""

INTERNATIONAL_MOVIES_SQL = """
SELECT id, title, language, release_date FROM movies
WHERE is_deleted = false AND status = 'NOW SHOWING' AND lower(language) <> 'sinhala'
ORDER BY release_date DESC NULLS LAST, id
"""

LIST_HALLS_SQL = """
SELECT id, name, hall_type, capacity, rows_count, cols_count, is_active
FROM halls WHERE is_active ORDER BY id
"""

SEAT_PRICE_LIST_SQL = """
SELECT id, name, base_price_lkr, color_code, description FROM seat_types ORDER BY id
"""

SCHEDULABLE_MOVIES_SQL = """
WITH showing AS (
  SELECT id FROM movies WHERE is_deleted = false AND status = 'NOW SHOWING'
), chosen AS (
  SELECT id FROM showing
  UNION ALL
  SELECT id FROM (SELECT id FROM movies WHERE is_deleted = false ORDER BY id LIMIT 5)
  WHERE NOT EXISTS (SELECT 1 FROM showing)
)
SELECT id AS movie_id, CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS position FROM chosen
"""

HOME_SHELVES_SQL = """
WITH live AS (SELECT * FROM movies WHERE is_deleted = false),
ns AS (
  SELECT 'now_showing' AS shelf,
         CAST(row_number() OVER (ORDER BY release_date DESC NULLS LAST, id) AS INTEGER) AS position,
         id AS movie_id, title, release_date
  FROM live WHERE status = 'NOW SHOWING'
  QUALIFY position <= 6
), cs AS (
  SELECT 'coming_soon' AS shelf,
         CAST(row_number() OVER (ORDER BY release_date DESC NULLS LAST, id) AS INTEGER) AS position,
         id AS movie_id, title, release_date
  FROM live WHERE status = 'COMING SOON'
  QUALIFY position <= 4
)
SELECT * FROM ns UNION ALL SELECT * FROM cs
UNION ALL SELECT 'featured', position, movie_id, title, release_date FROM ns WHERE position = 1
"""

ARCHIVE_MOVIES_SQL = """
WITH hit AS (
  SELECT id FROM movies WHERE status = 'ENDED' AND NOT coalesce(is_deleted, false)
)
SELECT m.id,
       CASE WHEN hit.id IS NOT NULL THEN true ELSE m.is_deleted END AS is_deleted,
       CASE WHEN hit.id IS NOT NULL THEN 'ENDED' ELSE m.status END AS status
FROM movies m LEFT JOIN hit ON hit.id = m.id
"""
