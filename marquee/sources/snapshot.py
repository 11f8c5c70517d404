"""Writing table snapshots and filling column defaults of insert batches."""

from __future__ import annotations

import os
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.exprs import as_datetime, ts_lit
from marquee.sources.schemas import SCHEMAS
from marquee.sources.tables import Tables
from marquee.sources.versions import Versions

# Column defaults declared by the schema DDL (``now`` is the insert time).
NOW = object()
COLUMN_DEFAULTS: dict[str, dict[str, object]] = {
    "users": {"role_id": 1, "created_at": NOW},
    "seat_types": {"color_code": "#D4AF6A"},
    "halls": {"rows_count": 8, "cols_count": 10, "is_active": True},
    "movies": {"country": "Sri Lanka", "age_rating": "PG-13", "status": "NOW SHOWING",
               "is_deleted": False, "created_at": NOW},
    "showtimes": {"is_active": True, "created_at": NOW},
    "seat_holds": {"created_at": NOW},
    "bookings": {"booking_status": "CONFIRMED", "payment_status": "PAID",
                 "booking_source": "ONLINE", "created_at": NOW},
    "payments": {"payment_status": "SUCCESS", "paid_at": NOW},
    "audit_logs": {"created_at": NOW},
}


def apply_column_defaults(table: str, rows: DataFrame, as_of: datetime | str | None = None) -> DataFrame:
    """Give an insert batch every column of ``table``.

    Columns the batch omits take their schema default (``as_of`` for the
    insert-time columns) or null; columns it carries keep their values,
    explicit nulls included.  Values are cast to the declared types.
    """
    when = as_datetime(as_of)
    have = set(rows.columns)
    cols = []
    for field in SCHEMAS[table].fields:
        if field.name in have:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
            continue
        default = COLUMN_DEFAULTS.get(table, {}).get(field.name)
        value = ts_lit(when) if default is NOW else F.lit(default)
        cols.append(value.cast(field.dataType).alias(field.name))
    return rows.select(*cols)


def _inside(path: str, folder: str) -> bool:
    p, f = os.path.abspath(path.replace("file:", "")), os.path.abspath(folder.replace("file:", ""))
    return p == f or p.startswith(f.rstrip("/") + "/")


def publish_tables(t: Tables, target: str, names=None, version: int = 0) -> DataFrame:
    """Write tables as one version of those kept in ``target`` and report the
    rows written.  Readers keep seeing the version before until all tables are
    complete; a rerun after a stop replaces partial output and never appends.
    The source location is never a valid target.
    """
    if t.location and (_inside(target, t.location) or _inside(t.location, target)):
        raise ValueError("the snapshot target must not overlap the input location")
    names = list(names or t.names())
    versions = Versions(t.spark, target)
    versions.commit(version, replaced={name: t[name] for name in names}, whole=True)
    counts = [versions.read(name, version).agg(F.count("*").alias("rows_written")).select(
        F.lit(name).alias("table_name"), "rows_written") for name in names]
    return reduce(DataFrame.unionByName, counts)


def write_changed(t: Tables, target: str, **frames: DataFrame) -> Tables:
    """Write the changed tables of a new snapshot to ``target`` and return the
    bundle in which they are read back from there (unchanged tables still
    come from the original location).  Overwrite semantics make a rerun
    into the same target replace, never append."""
    if t.location and (_inside(target, t.location) or _inside(t.location, target)):
        raise ValueError("the snapshot target must not overlap the input location")
    spark = t.spark
    read_back = {}
    for name, df in frames.items():
        path = f"{target.rstrip('/')}/{name}.parquet"
        df.select(*SCHEMAS[name].fieldNames()).write.mode("overwrite").parquet(path)
        read_back[name] = spark.read.schema(SCHEMAS[name]).parquet(path)
    return t.replace(**read_back)


def export_json(df: DataFrame, folder: str) -> None:
    """Write every row of ``df`` as one JSON object per line into ``folder``
    (overwriting it), e.g. seat maps or search results for other clients."""
    df.select(F.to_json(F.struct(*df.columns)).alias("value")).write.mode("overwrite").text(folder)


#: Tables that are mostly joined by booking, and their column with its id.
BY_BOOKING = {"bookings": "id", "booking_seats": "booking_id", "payments": "booking_id"}


def cluster_by_booking(t: Tables, folder: str, prefix: str, buckets: int = 200) -> Tables:
    """Save the tables that are joined by booking in buckets of it, sorted, as
    catalog tables ``<prefix>_<name>`` with their files in ``folder``; returns the
    bundle that reads them.  Jobs over it join bookings, tickets and payments
    where they lie, without a shuffle.  Choose ``buckets`` so that one fits a task."""
    saved = {}
    for name, key in BY_BOOKING.items():
        table = f"{prefix}_{name}"
        t[name].repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).mode("overwrite").option(
            "path", f"{folder.rstrip('/')}/{name}").saveAsTable(table)
        saved[name] = t.spark.table(table)
    return t.replace(**saved)
