"""Other seats for online buyers whose seats were already sold."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.exprs import ts_lit
from marquee.operators.inventory import booked_seats
from marquee.operators.reservations import Resolution, apply_resolution
from marquee.sources.tables import Tables

OFFERS = "command_id bigint, showtime_id bigint, seat_ids array<bigint>, price_change decimal(20,2)"


class FreeSeats:
    """The free seats of one show by row: (column, seat, price), by column."""

    def __init__(self) -> None:
        self.rows: dict[str, list[tuple[int, int, Decimal]]] = {}
        #: So many seats side by side are no longer free anywhere.
        self.too_many: float = inf

    def add(self, row: str, column: int, seat: int, price: Decimal) -> None:
        self.rows.setdefault(row, []).append((column, seat, price))
        self.too_many = inf

    def take(self, n: int, listed: Decimal) -> tuple[list[int], Decimal] | None:
        """``n`` seats side by side whose total price is nearest to ``listed``, then
        in the first row by name, then leftmost; with the difference in price."""
        if n >= self.too_many:
            return None  # seats are only taken, so a sold-out show is not searched for each buyer
        best = None
        for row, seats in self.rows.items():
            for i in range(len(seats) - n + 1):
                if seats[i + n - 1][0] - seats[i][0] == n - 1:
                    change = sum(price for *_, price in seats[i:i + n]) - listed
                    choice = abs(change), row, i, change
                    best = choice if best is None else min(best, choice)
        if best is None:
            self.too_many = n
            return None
        _, row, i, change = best
        taken = [seat for _, seat, _ in self.rows[row][i:i + n]]
        del self.rows[row][i:i + n]
        return taken, change


def _serve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by show: its free seats by row and column, then its buyers in turn."""
    show, free = None, FreeSeats()
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if row["showtime_id"] != show:
                show, free = row["showtime_id"], FreeSeats()
            if row["command_id"] is None:
                free.add(row["row_label"], row["col_number"], row["seat_id"], row["price"])
                continue
            seats, change = free.take(row["seats"], row["price"]) or (None, None)
            out.append((row["command_id"], show, seats, change))
        columns = list(zip(*out)) or [()] * 4
        types = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.decimal128(20, 2)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)],
            names=["command_id", "showtime_id", "seat_ids", "price_change"])


def disappointed_buyers(t: Tables, r: Resolution) -> DataFrame:
    """The last online purchase of each session and show that was refused because
    a seat was sold, unless the session bought there later: ``command_id,
    showtime_id, ts`` and the listed ``seat_ids``."""
    refused = r.decisions.where("reason = 'ALREADY_BOOKED'").select("command_id")
    tries = (
        r.parsed.where("kind = 'BOOK' AND booking_source = 'ONLINE'").join(refused, "command_id")
        .join(t.showtimes.select(F.col("id").alias("showtime_id")), "showtime_id", "left_semi")
        .select("command_id", "showtime_id", "session_id", "ts", "seat_ids")
    )
    latest = Window.partitionBy("showtime_id", "session_id").orderBy(F.desc("ts"), F.desc("command_id"))
    last = tries.where("session_id is not null").withColumn("_n", F.row_number().over(latest)).where(
        "_n = 1").drop("_n").unionByName(tries.where("session_id is null"))
    bought = r.sales.select(
        F.col("showtime_id").alias("_show"), F.col("session_id").alias("_session"),
        F.struct("ts", "command_id").alias("_at"))
    return last.join(
        bought, (F.col("showtime_id") == F.col("_show")) & (F.col("session_id") == F.col("_session"))
        & (F.col("_at") > F.struct("ts", "command_id")), "left_anti").drop("session_id")


def offer_other_seats(t: Tables, r: Resolution) -> DataFrame:
    """Offer each disappointed buyer as many free seats side by side in the same
    show, first come, first served, at a price near that of the listed ones.

    ``r`` is the decided request log.  One row per buyer: ``seat_ids`` by column
    and ``price_change``, both null if no seats fit.  A show's buyers are served
    in one task, over its free seats only.
    """
    buyers = disappointed_buyers(t, r)
    prices = t.seats.join(
        F.broadcast(t.seat_types.select(F.col("id").alias("seat_type_id"), F.col("base_price_lkr").alias("price"))),
        "seat_type_id").where("price is not null").select(
        F.col("id").alias("seat_id"), "hall_id", "row_label", "col_number", "price")
    listed = buyers.select("command_id", F.explode(F.array_distinct("seat_ids")).alias("seat_id")).join(
        prices, "seat_id").groupBy("command_id").agg(F.sum("price").alias("price"), F.count("*").alias("seats"))
    served = buyers.join(listed, "command_id").select(
        "showtime_id", "command_id", "ts", "seats", F.col("price").cast("decimal(20,2)").alias("price"))

    after = apply_resolution(t, r)
    now = ts_lit(r.parsed.agg(F.max("ts")).first()[0] or "1900-01-01")
    held = after.seat_holds.where(F.col("expires_at") > now).select("showtime_id", "seat_id")
    shows = t.showtimes.select(F.col("id").alias("showtime_id"), "hall_id").join(
        buyers.select("showtime_id").distinct(), "showtime_id", "left_semi")
    free = (
        shows.join(prices, "hall_id")
        .join(booked_seats(after).union(held), ["showtime_id", "seat_id"], "left_anti")
        .groupBy("showtime_id", "row_label", "col_number")
        .agg(F.min_by(F.struct("seat_id", "price"), "seat_id").alias("seat"))
        .select("showtime_id", "row_label", "col_number", "seat.seat_id",
                F.col("seat.price").cast("decimal(20,2)").alias("price"))
    )
    return (
        free.unionByName(served, allowMissingColumns=True)
        .repartition("showtime_id")
        .sortWithinPartitions("showtime_id", F.col("command_id").isNotNull(), "ts", "row_label", "col_number",
                              "command_id")
        .mapInArrow(_serve, OFFERS)
    )
