"""Parsing of the raw request log into typed, de-duplicated commands.

Works on a batch DataFrame or a streaming one (every step is a per-row
expression, except the de-duplication, which a stream does with
``dropDuplicatesWithinWatermark``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.exprs import NO_SEAT, seat_id_list, strip_ws

# Counter-sale contact defaults for customers who give no details.
WALK_IN_NAME = "Walk-in Customer"
WALK_IN_EMAIL = "walk-in@boxoffice.example"
WALK_IN_PHONE = "+94700000000"
# Payment method used when a sale names none, per channel.
ONLINE_PAYMENT = "Credit Card"
COUNTER_PAYMENT = "Cash"

COMMAND_COLUMNS = (
    "command_id", "ts", "kind", "showtime_id", "seat_ids", "session_id", "user_id",
    "booking_source", "customer_name", "customer_email", "customer_phone", "payment_method",
    "booking_id", "valid", "reason",
)


def typed_commands(
    raw: DataFrame, walk_in_email: str = WALK_IN_EMAIL, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Per-row parsing: seat list, trimmed contacts, channel defaults, verdict.
    Columns named in ``keep`` are carried through unchanged."""
    book = F.col("kind") == "BOOK"
    online = book & F.coalesce(F.col("booking_source") == "ONLINE", F.lit(False))
    counter = book & ~online
    name, email, phone = (strip_ws(c) for c in ("customer_name", "customer_email", "customer_phone"))
    method = strip_ws("payment_method")

    def missing(c: F.Column) -> F.Column:
        return F.coalesce(F.length(c) == 0, F.lit(True))

    no_contact = online & (missing(name) | missing(email) | missing(phone))
    return raw.select(
        "command_id",
        "ts",
        "kind",
        "showtime_id",
        seat_id_list("seat_list").alias("seat_ids"),
        "session_id",
        "user_id",
        "booking_source",
        F.when(counter, F.coalesce(name, F.lit(WALK_IN_NAME))).otherwise(name).alias("customer_name"),
        F.when(counter, F.coalesce(email, F.lit(walk_in_email))).otherwise(email).alias("customer_email"),
        F.when(counter, F.coalesce(phone, F.lit(WALK_IN_PHONE))).otherwise(phone).alias("customer_phone"),
        F.when(online, F.coalesce(F.when(F.length(method) > 0, method), F.lit(ONLINE_PAYMENT)))
        .when(counter, F.coalesce(F.when(F.length(method) > 0, method), F.lit(COUNTER_PAYMENT)))
        .otherwise(method)
        .alias("payment_method"),
        "booking_id",
        (~no_contact).alias("valid"),
        F.when(no_contact, F.lit("MISSING_CONTACT")).alias("reason"),
        *keep,
    )


def parse_requests(commands: DataFrame, walk_in_email: str = WALK_IN_EMAIL) -> DataFrame:
    """Typed commands, one per ``command_id`` (repeated deliveries count once).

    Repeated deliveries are identical rows, so a row-level ``distinct`` is
    exact; it plans as a hash aggregate with a map-side partial step (a
    ``dropDuplicates`` on the id alone would keep ``first`` of every string
    column, which falls back to a sort-based aggregate).
    """
    return typed_commands(commands.distinct(), walk_in_email)


# Characters removed around contact fields: the same white space as the
# column expression (ASCII blanks and controls 0x1c-0x1f, 0x85 and the
# Unicode space separators).
WHITE_SPACE = (" \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680"
          + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000")

# The parsed request log as a statement over the ``commands`` view (default walk-in address).
PARSE_REQUESTS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM commands),
c AS (
  SELECT *,
    trim(customer_name, '{WHITE_SPACE}') AS n, trim(customer_email, '{WHITE_SPACE}') AS e,
    trim(customer_phone, '{WHITE_SPACE}') AS p, trim(payment_method, '{WHITE_SPACE}') AS m,
    kind = 'BOOK' AND coalesce(booking_source = 'ONLINE', false) AS online,
    kind = 'BOOK' AND NOT coalesce(booking_source = 'ONLINE', false) AS counter
  FROM d
)
SELECT command_id, ts, kind, showtime_id,
  list_transform(
    list_filter(string_split(coalesce(seat_list, ''), ','),
                lambda x: regexp_full_match(x, '[0-9]+')),
    lambda x: coalesce(TRY_CAST(x AS BIGINT), {NO_SEAT})) AS seat_ids,
  session_id, user_id, booking_source,
  CASE WHEN counter THEN coalesce(n, '{WALK_IN_NAME}') ELSE n END AS customer_name,
  CASE WHEN counter THEN coalesce(e, '{WALK_IN_EMAIL}') ELSE e END AS customer_email,
  CASE WHEN counter THEN coalesce(p, '{WALK_IN_PHONE}') ELSE p END AS customer_phone,
  CASE WHEN online THEN coalesce(nullif(m, ''), '{ONLINE_PAYMENT}')
       WHEN counter THEN coalesce(nullif(m, ''), '{COUNTER_PAYMENT}') ELSE m END AS payment_method,
  booking_id,
  NOT (online AND (coalesce(n, '') = '' OR coalesce(e, '') = '' OR coalesce(p, '') = '')) AS valid,
  CASE WHEN online AND (coalesce(n, '') = '' OR coalesce(e, '') = '' OR coalesce(p, '') = '')
       THEN 'MISSING_CONTACT' END AS reason
FROM c
"""
