"""Seat reservations: hold, sale and cancel requests and the tables they change.

Two ways of deciding requests exist:

* ``check_*_requests`` (in ``inventory``) judge each request alone against
  the snapshot.  The bulk jobs here (``place_holds``, ``create_bookings``,
  ``record_payments``, ``release_holds``, ``cancel_bookings``,
  ``append_audit_events``) apply such accepted requests as set operations.
* ``resolve_reservations`` decides an ordered log of competing requests the
  way serial processing would: per show, in ``(ts, command_id)`` order,
  each request seeing every earlier effect.  Checks that do not depend on
  earlier requests (parse verdict, empty lists, unknown shows, seats of
  another hall or of no tier) are joins done up front; only the rest enters
  the per-show fold (``marquee.operators.fold``).  The fold's output is
  written once to the work folder and every derived table reads it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.exprs import (
    HOLD_SECONDS,
    MONEY,
    as_datetime,
    max_id,
    is_live,
    is_true,
    ts_lit,
)
from marquee.functions.ordering import with_global_position
from marquee.operators.fold import FOLD_INPUT, FOLD_OUTPUT, make_resolve_fold
from marquee.operators.inventory import price_quotes
from marquee.session import work_dir
from marquee.operators.inventory import (
    CHECK_BOOKING_REQUESTS_SQL,
    CHECK_HOLD_REQUESTS_SQL,
    PRICE_QUOTES_SQL,
)
from marquee.sources.requests import PARSE_REQUESTS_SQL, parse_requests
from marquee.sources.tables import Tables

DECISION_COLUMNS = (
    "command_id", "accepted", "reason", "conflict_seat", "expires_at", "booking_id",
    "total_amount_lkr",
)


def hold_expiry(ts_col) -> F.Column:
    """Request time plus the hold lifetime, cut to whole seconds."""
    return F.date_trunc(
        "second", ts_col + F.expr(f"INTERVAL {HOLD_SECONDS} SECONDS")
    ).cast("timestamp_ntz")


def purge_expired_holds(t: Tables, as_of=None) -> DataFrame:
    """New ``seat_holds`` without the holds expired at ``as_of``.  Idempotent."""
    return t.seat_holds.filter(F.col("expires_at") > ts_lit(as_datetime(as_of)))


def place_holds(t: Tables, accepted: DataFrame) -> DataFrame:
    """New ``seat_holds`` after upserting accepted hold requests.

    Each request holds its distinct seats until ``ts`` + 5 minutes (whole
    seconds).  Per (show, seat) the latest request by ``(ts, command_id)``
    wins over older requests and over the existing hold; the session's other
    holds keep their expiry.  A replaced hold keeps its id; a new one gets
    an id after the largest existing id and ``created_at`` = its request time.
    """
    new = accepted.select(
        "showtime_id", F.explode(F.array_distinct("seat_ids")).alias("seat_id"), "session_id",
        hold_expiry(F.col("ts")).alias("expires_at"), F.col("ts").alias("created_at"),
        F.lit(1).alias("_src"), F.col("ts").alias("_ts"), F.col("command_id").alias("_cid"),
    )
    old = t.seat_holds.select(
        "showtime_id", "seat_id", "session_id", "expires_at", "created_at",
        F.lit(0).alias("_src"), F.lit(None).cast("timestamp_ntz").alias("_ts"),
        F.lit(None).cast("bigint").alias("_cid"),
    )
    w = Window.partitionBy("showtime_id", "seat_id").orderBy(
        F.col("_src").desc(), F.col("_ts").desc(), F.col("_cid").desc()
    )
    kept = (
        new.unionByName(old)
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .drop("_rn", "_src", "_ts", "_cid")
    )
    ids = t.seat_holds.select("id", "showtime_id", "seat_id")
    with_ids = kept.join(ids, ["showtime_id", "seat_id"], "left")
    fresh = with_ids.filter(F.col("id").isNull()).drop("id")
    numbered = with_global_position(
        fresh, [F.col("showtime_id").asc(), F.col("seat_id").asc()], "_n"
    ).withColumn("id", max_id(t.seat_holds) + F.col("_n"))
    cols = ["id", "showtime_id", "seat_id", "session_id", "expires_at", "created_at"]
    return with_ids.filter(F.col("id").isNotNull()).select(*cols).unionByName(
        numbered.select(*cols))


def booking_ref(prefix: str, ts_col, id_col) -> F.Column:
    """``<prefix>-<yyyyMMdd of ts>-<10000 + booking id>``."""
    return F.concat(
        F.lit(prefix + "-"), F.date_format(ts_col, "yyyyMMdd"), F.lit("-"),
        (F.lit(10000) + id_col).cast("string"),
    )


def create_bookings(accepted: DataFrame, prefix: str = "TKT") -> DataFrame:
    """Confirmed, paid bookings for accepted sale requests carrying ``total``."""
    return accepted.select(
        F.col("command_id").alias("booking_id"),
        booking_ref(prefix, F.col("ts"), F.col("command_id")).alias("booking_ref"),
        "user_id",
        "showtime_id",
        F.col("total").cast(MONEY).alias("total_amount_lkr"),
        F.lit("CONFIRMED").alias("booking_status"),
        F.lit("PAID").alias("payment_status"),
        "booking_source",
        "customer_name",
        "customer_email",
        "customer_phone",
        F.col("ts").alias("created_at"),
    )


def create_tickets(
    t: Tables, accepted: DataFrame, after: F.Column | None = None
) -> DataFrame:
    """One ticket per distinct seat of each accepted sale, at the tier's current
    price.  Ticket ids follow ``after`` (default the largest existing id): the
    sale's offset from the smallest new booking id times the widest sale, plus
    the seat's position in its sale — unique, and the same on every rerun."""
    prices = t.seats.select(F.col("id").alias("seat_id"), "seat_type_id").join(
        F.broadcast(t.seat_types.select(F.col("id").alias("seat_type_id"), "base_price_lkr")),
        "seat_type_id",
    )
    first = accepted.select(F.min("command_id")).scalar()
    width = accepted.select(F.max(F.size(F.array_distinct("seat_ids")))).scalar()
    after = max_id(t.booking_seats) if after is None else after
    return (
        accepted.select(
            F.col("command_id").alias("booking_id"),
            F.posexplode(F.array_distinct("seat_ids")).alias("pos", "seat_id"),
        )
        .join(prices, "seat_id")
        .select(
            (after + (F.col("booking_id") - first) * width + F.col("pos") + 1)
            .alias("id"),
            "booking_id",
            "seat_id",
            F.col("base_price_lkr").alias("price_lkr"),
        )
    )


def record_payments(accepted: DataFrame, prefix: str = "TKT") -> DataFrame:
    """One SUCCESS payment of the total per new booking."""
    return accepted.select(
        F.col("command_id").alias("booking_id"),
        "payment_method",
        F.concat(F.lit("PAY-"), booking_ref(prefix, F.col("ts"), F.col("command_id")))
        .alias("transaction_ref"),
        F.col("total").cast(MONEY).alias("amount_lkr"),
        F.lit("SUCCESS").alias("payment_status"),
        F.col("ts").alias("paid_at"),
    )


def payment_rows(t: Tables, new: DataFrame, first=None) -> DataFrame:
    """``payments`` rows for ``new`` payments (one per new booking); ids follow
    the largest existing id, offset by the booking id from ``first``
    (default the smallest new booking id)."""
    if first is None:
        first = new.select(F.min("booking_id")).scalar()
    return new.select(
        (max_id(t.payments) + F.col("booking_id") - first + 1).alias("id"), "booking_id",
        "payment_method", "transaction_ref", "amount_lkr", "payment_status", "paid_at",
    )


def append_payments(t: Tables, new: DataFrame) -> DataFrame:
    """New ``payments``: existing rows plus ``new`` payments (one per new
    booking), whose ids follow the largest existing id in booking order."""
    return t.payments.unionByName(payment_rows(t, new))


def release_holds(t: Tables, accepted: DataFrame) -> DataFrame:
    """Holds left after accepted sales end the buyer session's holds on the
    show and anyone's holds on the sold seats."""
    by_session = accepted.select("showtime_id", "session_id").filter(
        F.col("session_id").isNotNull()
    ).distinct()
    by_seat = accepted.select(
        "showtime_id", F.explode(F.array_distinct("seat_ids")).alias("seat_id")
    ).distinct()
    return (
        t.seat_holds.join(by_session, ["showtime_id", "session_id"], "left_anti")
        .join(by_seat, ["showtime_id", "seat_id"], "left_anti")
        .select("id", "showtime_id", "seat_id", "session_id", "expires_at")
    )


def cancel_bookings(t: Tables, commands: DataFrame) -> DataFrame:
    """New ``bookings``: every booking named by a CANCEL becomes CANCELLED and
    REFUNDED, whatever its state.  Tickets and payments stay.  Idempotent."""
    named = commands.filter(F.col("kind") == "CANCEL").select(
        F.col("booking_id").alias("id"), F.lit(True).alias("_c")
    ).filter(F.col("id").isNotNull()).distinct()
    b = t.bookings.join(named, "id", "left")
    return b.select(*[
        F.when(F.col("_c"), F.lit("CANCELLED")).otherwise(F.col(c)).alias(c)
        if c == "booking_status"
        else F.when(F.col("_c"), F.lit("REFUNDED")).otherwise(F.col(c)).alias(c)
        if c == "payment_status" else F.col(c)
        for c in t.bookings.columns
    ])


def audit_events(accepted: DataFrame, prefix: str = "TKT") -> DataFrame:
    """CREATED_BOOKING audit rows for new bookings (no address), with the
    booking id they record."""
    details = F.concat(
        F.lit("Booking "), booking_ref(prefix, F.col("ts"), F.col("command_id")),
        F.lit(" created for "), F.coalesce("customer_name", F.lit("None")),
        F.lit(" ("), F.size("seat_ids").cast("string"), F.lit(" seats, Total: LKR "),
        F.col("total").cast(MONEY).cast("string"), F.lit(")"),
    )
    return accepted.select(
        F.col("command_id").alias("booking_id"),
        "user_id",
        F.lit("CREATED_BOOKING").alias("action"),
        details.alias("details"),
        F.lit(None).cast("string").alias("ip_address"),
        F.col("ts").alias("created_at"),
    )


def append_audit_events(t: Tables, events: DataFrame) -> DataFrame:
    """New ``audit_logs``: existing rows unchanged plus ``events`` (one per
    new booking, carrying ``booking_id``) with ids after the largest existing
    id, in booking order."""
    first = events.select(F.min("booking_id")).scalar()
    return t.audit_logs.unionByName(
        events.select(
            (max_id(t.audit_logs) + F.col("booking_id") - first + 1).alias("id"), "user_id",
            "action", "details", "ip_address", "created_at",
        )
    )


def accepted_sales(parsed: DataFrame, decisions: DataFrame) -> DataFrame:
    """Accepted BOOK requests with their parsed fields and ``total``."""
    ok = decisions.filter(F.col("accepted") & F.col("booking_id").isNotNull()).select(
        "command_id", F.col("total_amount_lkr").alias("total")
    )
    return parsed.filter(F.col("kind") == "BOOK").join(ok, "command_id")


def accepted_by_check(t: Tables, parsed: DataFrame, verdicts: DataFrame) -> DataFrame:
    """BOOK requests accepted by the independent check, with their quoted total."""
    from marquee.operators.inventory import check_booking_requests

    books = parsed.filter((F.col("kind") == "BOOK") & F.col("valid"))
    ok = verdicts if verdicts is not None else check_booking_requests(t, books)
    quotes = price_quotes(t, books).select("command_id", "total")
    return books.join(ok.filter("accepted").select("command_id"), "command_id").join(
        quotes, "command_id"
    )


# ---------------------------------------------------------------- the fold


def static_checks(t: Tables, parsed: DataFrame) -> DataFrame:
    """Per HOLD/BOOK command: the checks that need no earlier request.

    Adds ``static_reason`` (first failing order-independent check, or null),
    the distinct listed seats with their labels, the show's existence, and
    the quoted total for sales.
    """
    cmds = parsed.filter(F.col("kind").isin("HOLD", "BOOK"))
    shows = t.showtimes.select(
        F.col("id").alias("showtime_id"), F.col("hall_id").alias("_show_hall"),
        is_true("is_active").alias("_active"), F.lit(True).alias("_exists"),
    )
    seats = t.seats.select(
        F.col("id").alias("seat_id"), F.col("hall_id").alias("_seat_hall"), "seat_number",
        "seat_type_id",
    ).join(
        F.broadcast(t.seat_types.select(F.col("id").alias("seat_type_id"),
                                        F.col("base_price_lkr").alias("_price"))),
        "seat_type_id", "left",
    )
    with_show = cmds.join(shows, "showtime_id", "left")
    per_seat = (
        with_show.select("command_id", "_show_hall",
                         F.explode(F.array_distinct("seat_ids")).alias("seat_id"))
        .join(seats, "seat_id", "left")
    )
    agg = per_seat.groupBy("command_id").agg(
        F.count(F.when(F.col("_seat_hall") == F.col("_show_hall"), 1)).alias("_in_hall"),
        F.count("_price").alias("_priced"),
        F.sum("_price").alias("_subtotal"),
        F.array_sort(F.collect_list(F.struct("seat_id", "seat_number"))).alias("_seats"),
    )
    j = with_show.join(agg, "command_id", "left")
    n = F.size("seat_ids")
    hold_reason = (
        F.when(~F.col("valid"), F.col("reason"))
        .when(n == 0, "NO_SEATS")
        .when(~F.coalesce("_active", F.lit(False)), "BAD_SHOWTIME")
        .when(F.coalesce("_in_hall", F.lit(0)) < n, "SEAT_NOT_IN_HALL")
    )
    book_reason = (
        F.when(~F.col("valid"), F.col("reason"))
        .when(n == 0, "NO_SEATS")
        .when(F.coalesce("_priced", F.lit(0)) < n, "INVALID_SEATS")
        .when(F.col("showtime_id").isNull(), "BAD_SHOWTIME")
    )
    online = F.coalesce(F.col("booking_source") == "ONLINE", F.lit(False))
    subtotal = F.coalesce("_subtotal", F.lit(0)).cast("decimal(20,2)")
    total = (subtotal + F.when(online & (n > 0), F.lit(50)).otherwise(F.lit(0))).cast(
        "decimal(20,2)"
    )
    return j.select(
        "command_id", "ts", "kind", "showtime_id", "session_id", "booking_source",
        F.when(F.col("kind") == "HOLD", hold_reason).otherwise(book_reason).alias("static_reason"),
        F.coalesce(F.col("_seats.seat_id"), F.array().cast("array<bigint>")).alias("fold_seats"),
        F.coalesce(F.col("_seats.seat_number"), F.array().cast("array<string>")).alias("fold_labels"),
        F.col("_exists").isNull().alias("bad_show"),
        total.alias("total"),
    )


_NONE = {
    "bigint": lambda: F.lit(None).cast("bigint"),
    "string": lambda: F.lit(None).cast("string"),
    "ts": lambda: F.lit(None).cast("timestamp_ntz"),
    "labels": lambda: F.lit(None).cast("array<string>"),
    "total": lambda: F.lit(None).cast("decimal(20,2)"),
}


def _fold_row(**cols) -> list[F.Column]:
    """A fold input row: given columns, the rest empty, in input order.  Ids that
    do not apply are 0, as a null would turn the column into inexact floats."""
    defaults = {
        "showtime_id": _NONE["bigint"], "phase": lambda: F.lit(1), "ts": _NONE["ts"],
        "command_id": lambda: F.lit(0), "kind": _NONE["string"],
        "seat_ids": lambda: F.array().cast("array<bigint>"), "seat_numbers": _NONE["labels"],
        "session_id": _NONE["string"], "expires_at": _NONE["ts"], "booking_id": lambda: F.lit(0),
        "total": _NONE["total"], "bad_show": lambda: F.lit(False),
        "booking_source": _NONE["string"], "closes_at": _NONE["ts"],
    }
    out = []
    for f in FOLD_INPUT.fields:
        c = cols[f.name] if f.name in cols else defaults[f.name]()
        c = F.col(c) if isinstance(c, str) else c
        out.append(c.cast(f.dataType).alias(f.name))
    return out


def state_rows(
    t: Tables, shows: DataFrame | None = None, phase: int = 0, as_of=None
) -> DataFrame:
    """Snapshot state as fold rows: one row per live booking (with the seats
    of its tickets, aggregated per booking first) and one per hold,
    optionally only for the shows in ``shows`` (a ``showtime_id`` column).
    State rows carry the snapshot time as their event time; a booking's
    purchase time rides in ``expires_at``."""
    snap = ts_lit(as_datetime(as_of))
    live = t.bookings.filter(is_live("booking_status")).select(
        F.col("id").alias("booking_id"), "showtime_id", "created_at", "booking_source",
        "total_amount_lkr",
    ).filter(F.col("showtime_id").isNotNull())
    holds, tickets = t.seat_holds.filter(F.col("showtime_id").isNotNull()), t.booking_seats
    if shows is not None:
        live = live.join(shows, "showtime_id", "left_semi")
        holds = holds.join(shows, "showtime_id", "left_semi")
        tickets = tickets.join(live.select("booking_id"), "booking_id", "left_semi")
    seats = tickets.groupBy("booking_id").agg(F.collect_list("seat_id").alias("_seats"))
    sales = live.join(seats, "booking_id", "left")
    return sales.select(*_fold_row(
        showtime_id="showtime_id", phase=F.lit(phase), ts=snap, kind=F.lit("S_BOOKING"),
        seat_ids=F.coalesce("_seats", F.array().cast("array<bigint>")),
        expires_at="created_at", booking_id="booking_id", total="total_amount_lkr",
        booking_source="booking_source",
    )).unionByName(holds.select(*_fold_row(
        showtime_id="showtime_id", phase=F.lit(phase), ts=snap, kind=F.lit("S_HOLD"),
        seat_ids=F.array("seat_id"), session_id="session_id", expires_at="expires_at")))


def command_rows(
    t: Tables, parsed: DataFrame, book_targets: DataFrame | None = None,
    static: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split requests into fold rows and decisions that need no fold.

    Returns ``(rows, decided)``: ``rows`` are fold input rows for requests
    whose outcome depends on earlier requests; ``decided`` are decisions of
    requests settled by order-independent checks (parse verdict, no seats,
    unknown or inactive show, seats outside the hall or of no tier) and of
    cancellations naming no known booking.  A CANCEL is routed to the show
    of the booking it names: an existing booking, a sale request in
    ``parsed``, or one in ``book_targets`` (``booking_id``, ``showtime_id``).
    """
    static = static if static is not None else static_checks(t, parsed)
    holdbook = static.filter(F.col("static_reason").isNull())
    cancels = parsed.filter(F.col("kind") == "CANCEL").select("command_id", "ts", "booking_id")
    targets = t.bookings.select(F.col("id").alias("booking_id"), "showtime_id").unionByName(
        parsed.filter(F.col("kind") == "BOOK").select(
            F.col("command_id").alias("booking_id"), "showtime_id"
        )
    )
    if book_targets is not None:
        targets = targets.unionByName(book_targets.select("booking_id", "showtime_id"))
    routed = cancels.join(targets.filter(F.col("showtime_id").isNotNull()).distinct(), "booking_id")
    rows = holdbook.select(*_fold_row(
        showtime_id="showtime_id", ts="ts", command_id="command_id", kind="kind",
        seat_ids="fold_seats", seat_numbers="fold_labels", session_id="session_id",
        total="total", bad_show="bad_show", booking_source="booking_source",
    )).unionByName(routed.select(*_fold_row(
        showtime_id="showtime_id", ts="ts", command_id="command_id", kind=F.lit("CANCEL"),
        booking_id="booking_id",
    )))
    none_s, none_ts, none_l = _NONE["string"](), _NONE["ts"](), _NONE["bigint"]()
    rejected = static.filter(F.col("static_reason").isNotNull()).select(
        "command_id", F.lit(False).alias("accepted"), F.col("static_reason").alias("reason"),
        none_s.alias("conflict_seat"), none_ts.alias("expires_at"), none_l.alias("booking_id"),
        F.lit(None).cast(MONEY).alias("total_amount_lkr"),
    )
    unrouted = cancels.join(routed.select("command_id"), "command_id", "left_anti").select(
        "command_id", F.lit(True).alias("accepted"), none_s.alias("reason"),
        none_s.alias("conflict_seat"), none_ts.alias("expires_at"), none_l.alias("booking_id"),
        F.lit(None).cast(MONEY).alias("total_amount_lkr"),
    )
    return rows, rejected.unionByName(unrouted)


def run_fold(rows: DataFrame, horizon=None) -> DataFrame:
    """Fold the rows of every show in ``(ts, command_id)`` order.

    Rows are hash-partitioned by show and sorted within partitions, so the
    fold streams through each partition with the state of one show at a
    time.  A show's requests are inherently sequential and stay in one task.
    """
    return (
        rows.repartition("showtime_id")
        .sortWithinPartitions("showtime_id", "phase", "ts", "command_id")
        .mapInPandas(make_resolve_fold(horizon), FOLD_OUTPUT)
    )


@dataclass
class Resolution:
    """Outcome of ``resolve_reservations``; every frame reads a written table:
    the decisions, all fold records, the parsed requests and the accepted sales."""

    decisions: DataFrame
    fold: DataFrame
    parsed: DataFrame
    sales: DataFrame

    def fold_records(self, rec: str) -> DataFrame:
        return self.fold.filter(F.col("rec") == rec)


def resolve_reservations(
    t: Tables, parsed: DataFrame | None = None, folder: str | None = None
) -> Resolution:
    """Decide the ordered request log against the snapshot (see module notes).

    The parsed log, the fold output and the accepted sales are written to a
    fresh folder under ``folder`` (default: the session's checkpoint folder)
    and read back, which cuts lineage and makes every derived table share one
    set of decisions.  Holds expiring
    by the last request time are reported as lapsed.
    """
    spark = t.spark
    parsed = parsed if parsed is not None else parse_requests(t.commands)
    target = work_dir(spark, "reservation-fold", folder)
    parsed.write.mode("overwrite").parquet(f"{target}/requests")
    parsed = spark.read.parquet(f"{target}/requests")
    static = static_checks(t, parsed).persist(StorageLevel.MEMORY_AND_DISK)
    rows, decided = command_rows(t, parsed, static=static)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    shows = rows.select("showtime_id").distinct()
    folded = run_fold(state_rows(t, shows).unionByName(rows))
    folded.unionByName(decided.select(
        F.lit("D").alias("rec"), *[F.col(c) for c in DECISION_COLUMNS]
    ), allowMissingColumns=True).write.mode("overwrite").parquet(f"{target}/fold")
    fold = spark.read.parquet(f"{target}/fold")
    rows.unpersist()
    static.unpersist()
    decisions = fold.filter(F.col("rec") == "D").select(*DECISION_COLUMNS)
    accepted_sales(parsed, decisions).write.mode("overwrite").parquet(f"{target}/sales")
    return Resolution(decisions=decisions, fold=fold, parsed=parsed,
                      sales=spark.read.parquet(f"{target}/sales"))


def lapsed_holds(t: Tables, r: Resolution, as_of=None) -> DataFrame:
    """Holds that lapse without a refresh or a sale ending them, up to the
    last request time; snapshot holds only if they lapse after ``as_of``."""
    when = ts_lit(as_datetime(as_of))
    folded = r.fold_records("L").select(
        "showtime_id", "seat_id", "session_id", "expires_at", "from_snapshot"
    )
    touched = r.fold.select("showtime_id").distinct()
    untouched = t.seat_holds.join(touched, "showtime_id", "left_anti").select(
        "showtime_id", "seat_id", "session_id", "expires_at", F.lit(True).alias("from_snapshot")
    )
    # Lapses are reported up to the last request time.
    horizon = r.parsed.select(F.max("ts")).scalar()
    remaining = r.fold_records("H").select(
        "showtime_id", "seat_id", "session_id", "expires_at", "from_snapshot"
    )
    return (
        folded.unionByName(remaining).unionByName(untouched)
        .filter((F.col("expires_at") <= horizon)
                & (~F.col("from_snapshot") | (F.col("expires_at") > when)))
        .select("showtime_id", "seat_id", "session_id", "expires_at")
    )


def apply_resolution(t: Tables, r: Resolution, prefix: str = "TKT") -> Tables:
    """New snapshot tables from a resolution: bookings (existing ones
    cancelled, new ones created and possibly cancelled later), tickets,
    payments, remaining holds and audit rows."""
    sales = r.sales
    new_bookings = create_bookings(sales, prefix)
    later_cancel = r.fold_records("C").select(
        F.col("booking_id"), F.lit(True).alias("_late")
    ).distinct()
    new_bookings = new_bookings.join(later_cancel, "booking_id", "left").select(
        *[
            F.when(F.col("_late"), F.lit("CANCELLED")).otherwise(F.col(c)).alias(c)
            if c == "booking_status"
            else F.when(F.col("_late"), F.lit("REFUNDED")).otherwise(F.col(c)).alias(c)
            if c == "payment_status" else F.col(c)
            for c in new_bookings.columns
        ]
    )
    existing = cancel_bookings(t, r.parsed)
    bookings = existing.unionByName(
        new_bookings.withColumnRenamed("booking_id", "id").select(*t.bookings.columns)
    )
    tickets = t.booking_seats.unionByName(create_tickets(t, sales))
    payments = append_payments(t, record_payments(sales, prefix))
    # Every folded show counts, also one whose last hold a sale has ended.
    touched = r.fold.select("showtime_id").distinct()
    untouched = t.seat_holds.join(touched, "showtime_id", "left_anti")
    final = r.fold_records("H").select(
        "showtime_id", "seat_id", "session_id", "expires_at", "from_snapshot"
    )
    old = t.seat_holds.select("showtime_id", "seat_id", "id", "created_at")
    kept = final.filter("from_snapshot").join(old, ["showtime_id", "seat_id"])
    # A hold placed by a request starts at its expiry minus the hold lifetime.
    fresh = final.filter(~F.col("from_snapshot")).withColumn(
        "created_at", F.col("expires_at") - F.expr(f"INTERVAL {HOLD_SECONDS} SECONDS"))
    fresh = with_global_position(
        fresh, [F.col("showtime_id").asc(), F.col("seat_id").asc()], "_n"
    ).withColumn("id", max_id(t.seat_holds) + F.col("_n"))
    cols = ["id", "showtime_id", "seat_id", "session_id", "expires_at", "created_at"]
    holds = untouched.select(*cols).unionByName(kept.select(*cols)).unionByName(
        fresh.select(*cols))
    audit = append_audit_events(t, audit_events(sales, prefix))
    return t.replace(bookings=bookings, booking_seats=tickets, payments=payments,
                     seat_holds=holds, audit_logs=audit)


def hold_conversion(r: Resolution) -> DataFrame:
    """Per show: sessions whose hold was accepted, how many of them then
    bought on that show, the conversion share, and the median seconds from a
    session's first accepted hold to its first sale after it.

    Built from the resolved decisions: accepted holds and sales are reduced
    to one row per (show, session) with partial aggregates before the join.
    """
    ok = r.decisions.filter(F.col("accepted")).select("command_id", "booking_id")
    reqs = r.parsed.select("command_id", "kind", "showtime_id", "session_id", "ts").join(
        ok, "command_id"
    ).filter(F.col("session_id").isNotNull())
    holds = reqs.filter(F.col("kind") == "HOLD").groupBy("showtime_id", "session_id").agg(
        F.min("ts").alias("first_hold"))
    sales = reqs.filter((F.col("kind") == "BOOK") & F.col("booking_id").isNotNull()).select(
        "showtime_id", "session_id", F.col("ts").alias("sale_ts"))
    converted = (
        holds.join(sales, ["showtime_id", "session_id"])
        .filter(F.col("sale_ts") >= F.col("first_hold"))
        .groupBy("showtime_id", "session_id", "first_hold")
        .agg(F.min("sale_ts").alias("first_sale"))
        .select("showtime_id", "session_id",
                (F.unix_micros(F.col("first_sale").cast("timestamp"))
                 - F.unix_micros(F.col("first_hold").cast("timestamp"))).alias("_us"))
    )
    return (
        holds.join(converted, ["showtime_id", "session_id"], "left")
        .groupBy("showtime_id")
        .agg(
            F.count(F.lit(1)).alias("holding_sessions"),
            F.count("_us").alias("buying_sessions"),
            F.percentile_approx(F.col("_us") / F.lit(1_000_000.0), 0.5).alias("median_seconds"),
        )
        .withColumn("conversion", F.col("buying_sessions") / F.col("holding_sessions"))
    )


HOLD_REASONS = ("NO_SEATS", "BAD_SHOWTIME", "SEAT_NOT_IN_HALL", "ALREADY_BOOKED", "HELD_BY_OTHER")


def session_funnel(r: Resolution) -> DataFrame:
    """Per session: holds tried, accepted and rejected by reason, sales made, and
    the seconds from its first hold request to its first accepted sale.

    One grouped count over the decided requests; partial counts keep a busy
    counter's single session from becoming one large group.
    """
    hold, sale = F.col("kind") == "HOLD", (F.col("kind") == "BOOK") & F.col("accepted")

    def count(condition: F.Column) -> F.Column:
        return F.count(F.when(condition, 1))

    micros = F.unix_micros(F.col("ts").cast("timestamp"))
    waited = F.col("_sale") - F.col("_hold")
    return (
        r.parsed.filter(F.col("kind").isin("HOLD", "BOOK") & F.col("session_id").isNotNull())
        .select("command_id", "kind", "session_id", "ts")
        .join(r.decisions.select("command_id", "accepted", "reason"), "command_id")
        .groupBy("session_id")
        .agg(
            count(hold).alias("holds_tried"),
            count(hold & F.col("accepted")).alias("holds_accepted"),
            *[count(hold & (F.col("reason") == reason)).alias(reason.lower())
              for reason in HOLD_REASONS],
            count(sale).alias("sales_made"),
            F.min(F.when(hold, micros)).alias("_hold"), F.min(F.when(sale, micros)).alias("_sale"),
        )
        .withColumn("seconds_to_sale", F.when(waited >= 0, waited / F.lit(1_000_000.0)))
        .drop("_hold", "_sale")
    )


PURGE_EXPIRED_HOLDS_SQL = """
SELECT id, showtime_id, seat_id, session_id, expires_at FROM seat_holds
WHERE expires_at > TIMESTAMP '2026-12-15 12:00:00'
"""

CANCEL_BOOKINGS_SQL = """
WITH named AS (SELECT DISTINCT booking_id FROM commands WHERE kind = 'CANCEL')
SELECT b.id,
       CASE WHEN n.booking_id IS NOT NULL THEN 'CANCELLED' ELSE b.booking_status END
         AS booking_status,
       CASE WHEN n.booking_id IS NOT NULL THEN 'REFUNDED' ELSE b.payment_status END
         AS payment_status
FROM bookings b LEFT JOIN named n ON n.booking_id = b.id
"""

# Sales accepted by the independent check, with their parsed fields and total.
_ACCEPTED_SALES_SQL = f"""
WITH p AS ({PARSE_REQUESTS_SQL}),
ok AS ({CHECK_BOOKING_REQUESTS_SQL}),
q AS ({PRICE_QUOTES_SQL})
SELECT p.*, q.total FROM p JOIN ok USING (command_id) JOIN q USING (command_id)
WHERE ok.accepted
"""

CREATE_BOOKINGS_SQL = f"""
SELECT command_id AS booking_id,
       'TKT-' || strftime(ts, '%Y%m%d') || '-' || CAST(10000 + command_id AS VARCHAR)
         AS booking_ref,
       user_id, showtime_id, CAST(total AS DECIMAL(10,2)) AS total_amount_lkr,
       'CONFIRMED' AS booking_status, 'PAID' AS payment_status, booking_source,
       customer_name, customer_email, customer_phone, ts AS created_at
FROM ({_ACCEPTED_SALES_SQL})
"""

RECORD_PAYMENTS_SQL = f"""
SELECT command_id AS booking_id, payment_method,
       'PAY-TKT-' || strftime(ts, '%Y%m%d') || '-' || CAST(10000 + command_id AS VARCHAR)
         AS transaction_ref,
       CAST(total AS DECIMAL(10,2)) AS amount_lkr, 'SUCCESS' AS payment_status, ts AS paid_at
FROM ({_ACCEPTED_SALES_SQL})
"""

APPEND_AUDIT_EVENTS_SQL = f"""
SELECT user_id, 'CREATED_BOOKING' AS action,
       'Booking TKT-' || strftime(ts, '%Y%m%d') || '-' || CAST(10000 + command_id AS VARCHAR)
         || ' created for ' || customer_name || ' (' || CAST(len(seat_ids) AS VARCHAR)
         || ' seats, Total: LKR ' || printf('%.2f', total) || ')' AS details,
       CAST(NULL AS VARCHAR) AS ip_address, ts AS created_at
FROM ({_ACCEPTED_SALES_SQL})
"""

RELEASE_HOLDS_SQL = f"""
WITH a AS ({_ACCEPTED_SALES_SQL}),
seat AS (SELECT DISTINCT showtime_id, unnest(seat_ids) AS seat_id FROM a)
SELECT h.id, h.showtime_id, h.seat_id, h.session_id, h.expires_at FROM seat_holds h
WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.showtime_id = h.showtime_id
                                   AND a.session_id = h.session_id)
  AND NOT EXISTS (SELECT 1 FROM seat s WHERE s.showtime_id = h.showtime_id
                                        AND s.seat_id = h.seat_id)
"""

PLACE_HOLDS_SQL = f"""
WITH p AS ({PARSE_REQUESTS_SQL}),
ok AS ({CHECK_HOLD_REQUESTS_SQL}),
req AS (SELECT p.* FROM p JOIN ok USING (command_id) WHERE ok.accepted),
new AS (
  SELECT showtime_id, unnest(list_distinct(seat_ids)) AS seat_id, session_id,
         date_trunc('second', ts + INTERVAL 5 MINUTE) AS expires_at, 1 AS src, ts,
         command_id
  FROM req
),
allh AS (
  SELECT * FROM new
  UNION ALL
  SELECT showtime_id, seat_id, session_id, expires_at, 0, NULL, NULL FROM seat_holds
)
SELECT showtime_id, seat_id, session_id, expires_at FROM allh
QUALIFY row_number() OVER (PARTITION BY showtime_id, seat_id
                           ORDER BY src DESC, ts DESC NULLS LAST, command_id DESC NULLS LAST) = 1
"""
