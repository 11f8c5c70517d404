"""The request log applied hour by hour, each hour published as one version.

A reader of bookings, tickets, payments and holds sees an hour with all its
sales and cancellations or not at all, and can go back to any earlier hour.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.exprs import as_datetime, is_live, max_id, money_sum, ts_lit
from marquee.operators.reservations import (
    Resolution,
    create_bookings,
    create_tickets,
    payment_rows,
    record_payments,
    resolve_reservations,
)
from marquee.session import work_dir
from marquee.sources.tables import Tables
from marquee.sources.versions import Versions, change_bookings

HOUR = timedelta(hours=1)
TABLES = ("bookings", "booking_seats", "payments", "seat_holds")


def holds_at(t: Tables, r: Resolution, when: datetime) -> DataFrame:
    """``seat_holds`` in force at ``when``, after all requests before it: the
    latest hold of each seat, unless its session or anyone has since bought."""
    now = ts_lit(when)
    granted = r.decisions.where(F.col("accepted") & (F.col("expires_at") > now)).select(
        "command_id", "expires_at")
    new = r.parsed.where((F.col("kind") == "HOLD") & (F.col("ts") < now)).join(granted, "command_id").select(
        "command_id", "ts", "showtime_id", "session_id", "expires_at",
        F.posexplode(F.array_distinct("seat_ids")).alias("pos", "seat_id"))
    first, widest = new.select(F.min("command_id")).scalar(), new.select(F.max("pos") + 1).scalar()
    rows = new.select(
        (max_id(t.seat_holds) + (F.col("command_id") - first) * widest + F.col("pos") + 1).alias("id"),
        "showtime_id", "seat_id", "session_id", "expires_at", F.col("ts").alias("created_at"), "ts", "command_id",
    ).unionByName(t.seat_holds.where(F.col("expires_at") > now).withColumns({
        "ts": ts_lit("1900-01-01 00:00:00"), "command_id": F.lit(-1)}))
    sales = r.sales.where(F.col("ts") < now).select(
        "showtime_id", "seat_ids", F.col("session_id").alias("buyer"), F.struct("ts", "command_id").alias("sold"))
    later = F.col("sold") > F.struct("ts", "command_id")
    by_seat = sales.select("showtime_id", F.explode("seat_ids").alias("seat_id"), "sold")
    by_session = sales.select(F.col("showtime_id").alias("show"), "buyer", "sold")
    left = rows.join(
        by_seat.withColumnsRenamed({"showtime_id": "show", "seat_id": "seat"}),
        (F.col("showtime_id") == F.col("show")) & (F.col("seat_id") == F.col("seat")) & later, "left_anti",
    ).join(by_session, (F.col("showtime_id") == F.col("show")) & (F.col("session_id") == F.col("buyer")) & later,
           "left_anti")
    latest = Window.partitionBy("showtime_id", "seat_id").orderBy(F.desc("ts"), F.desc("command_id"))
    return left.withColumn("_rank", F.row_number().over(latest)).where("_rank = 1").drop("_rank")


def publish_hourly(t: Tables, versions: Versions, as_of=None, folder: str | None = None) -> list[datetime]:
    """Commit the tables as they are at ``as_of`` as version 0, and after each
    hour of the request log as one more.  Returns the versions' times.

    A rerun into the same ``versions`` goes on where the last one stopped.  An
    hour without requests gives a version without changes.
    """
    start = as_datetime(as_of)
    r = resolve_reservations(t, folder=folder)
    versions.commit(0, {name: t[name] for name in TABLES})
    last = r.parsed.agg(F.max("ts")).first()[0]
    hours = max(0, int((last - start) / HOUR) + 1) if last is not None else 0
    # Requests from before the first version belong to its first hour.
    hour = F.greatest(F.lit(1), F.ceil((F.unix_micros(F.col("ts").cast("timestamp")) + 1 - F.unix_micros(
        ts_lit(start).cast("timestamp"))) / F.lit(3_600_000_000))).cast("int")
    busy = {row.hour for row in r.parsed.select(hour.alias("hour")).distinct().collect()}

    sales = r.sales.withColumn("hour", hour)
    when = sales.select(F.col("command_id").alias("booking_id"), "hour")
    bookings = create_bookings(sales).join(when, "booking_id").withColumnRenamed("booking_id", "id")
    tickets = create_tickets(t, sales).join(when, "booking_id")
    payments = payment_rows(t, record_payments(sales)).join(when, "booking_id")
    # The fold names the live bookings that a request cancelled; others of the
    # snapshot are cancelled too, whatever their state.
    known = r.parsed.where("kind = 'CANCEL'").join(
        t.bookings.select(F.col("id").alias("booking_id")), "booking_id", "left_semi")
    cancelled = known.select("booking_id", "ts").unionByName(
        r.fold_records("C").select("booking_id", "ts")).select(F.col("booking_id").alias("id"), hour.alias("hour"))

    newest = versions.latest()
    for version in range(newest + 1, hours + 1):
        if version not in busy:
            versions.commit(version)
            continue
        now = F.col("hour") == version
        change_bookings(
            versions, version, bookings.where(now), cancelled.where(now),
            added={"booking_seats": tickets.where(now), "payments": payments.where(now)},
            replaced={"seat_holds": holds_at(t, r, start + version * HOUR)})
    return [start + version * HOUR for version in range(hours + 1)]


SUMMARY = T.StructType([
    T.StructField("version_time", T.TimestampNTZType()), T.StructField("bookings", T.LongType()),
    T.StructField("live_bookings", T.LongType()), T.StructField("tickets", T.LongType()),
    T.StructField("payments", T.LongType()), T.StructField("revenue", T.DecimalType(20, 2)),
    T.StructField("holds", T.LongType())])


def hourly_snapshots(t: Tables, as_of=None, folder: str | None = None) -> DataFrame:
    """Publish the log hour by hour; one row per version says what it holds."""
    versions = Versions(t.spark, work_dir(t.spark, "hourly", folder))
    rows = []
    for version, when in enumerate(publish_hourly(t, versions, as_of, folder)):
        live = is_live("booking_status")
        booked, running, revenue = versions.read("bookings", version).agg(
            F.count("*"), F.count_if(live), money_sum(F.when(live, F.col("total_amount_lkr")))).first()
        holds = versions.read("seat_holds", version).where(F.col("expires_at") > ts_lit(when))
        rows.append((when, booked, running, versions.read("booking_seats", version).count(),
                     versions.read("payments", version).count(), revenue,
                     holds.select("showtime_id", "seat_id").distinct().count()))
    return t.spark.createDataFrame(rows, SUMMARY)
