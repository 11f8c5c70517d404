"""Column expressions shared by the operators.

All of these are compositions of Spark built-ins, so they stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Snapshot time of the ticketing data, used as the default "now".
DEFAULT_AS_OF = datetime(2026, 12, 15, 12, 0, 0)
# Flat booking fee added to sales whose source is exactly ONLINE (LKR).
ONLINE_FEE = "50.00"
# Lifetime of a seat hold, in seconds.
HOLD_SECONDS = 300
# An id that no seat has: the largest bigint.
NO_SEAT = 2**63 - 1

MONEY = "decimal(10,2)"
MONEY_SUM = "decimal(20,2)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_lit(value: datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal, built from text so that no time zone applies."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if hasattr(value, "to_pydatetime"):
        value = value.to_pydatetime()
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def date_lit(value: date | datetime | str) -> Column:
    if isinstance(value, datetime):
        value = value.date()
    if isinstance(value, str):
        value = date.fromisoformat(value[:10])
    return F.lit(value).cast("date")


def as_datetime(value: datetime | str | None, default: datetime = DEFAULT_AS_OF) -> datetime:
    if value is None:
        return default
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def is_true(c: str | Column) -> Column:
    """True only where the flag is exactly true (null counts as false)."""
    return F.coalesce(col(c), F.lit(False))


def is_false(c: str | Column) -> Column:
    """True only where the flag is exactly false (null counts as not false)."""
    return F.coalesce(col(c) == F.lit(False), F.lit(False))


def is_live(status: str | Column = "booking_status") -> Column:
    """A booking is live when its status is set and not exactly CANCELLED."""
    s = col(status)
    return F.coalesce(s != F.lit("CANCELLED"), F.lit(False))


def hms(c: str | Column) -> Column:
    """Normalise a show time to HH:mm:ss (an HH:mm value gains ':00')."""
    t = col(c)
    return F.when(F.length(t) == 5, F.concat(t, F.lit(":00"))).otherwise(t)


def day_range(ts_col: str | Column, day: date) -> Column:
    """``ts_col`` falls on ``day``, written as a range so it pushes down."""
    start = datetime(day.year, day.month, day.day)
    end = F.date_add(date_lit(day), 1).cast("timestamp_ntz")
    return (col(ts_col) >= ts_lit(start)) & (col(ts_col) < end)


def like_escape(term: str) -> str:
    """Escape a search term for ``ilike``: backslashes are literal, while
    ``%`` and ``_`` keep their wildcard meaning."""
    return term.replace("\\", "\\\\")


def contains_ci(c: str | Column, term: str) -> Column:
    """Case-insensitive substring test where ``%`` and ``_`` are wildcards."""
    return col(c).ilike(f"%{like_escape(term)}%")


def money_sum(c: str | Column) -> Column:
    """Sum of a money column, 0.00 when there is nothing to add."""
    return F.coalesce(F.sum(col(c)), F.lit(0).cast(MONEY_SUM)).cast(MONEY_SUM)


def fee_for(source: str | Column, nonempty: Column | None = None) -> Column:
    """The booking fee: 50.00 when the source is exactly ONLINE."""
    cond = F.coalesce(col(source) == F.lit("ONLINE"), F.lit(False))
    if nonempty is not None:
        cond = cond & nonempty
    return F.when(cond, F.lit(ONLINE_FEE).cast(MONEY)).otherwise(F.lit(0).cast(MONEY))


def seat_id_list(seat_list: str | Column) -> Column:
    """Parse a comma-separated seat list into ``array<bigint>``.

    Keeps, in order and with repeats, only tokens made of ASCII digits;
    tokens with blanks, signs, dots or other scripts' digits are dropped.
    A number too long for an id becomes ``NO_SEAT``, so that the request fails
    instead of losing a seat.  A null or empty list gives an empty array.
    """
    tokens = F.split(F.coalesce(col(seat_list), F.lit("")), ",")
    digits = F.filter(tokens, lambda t: t.rlike(r"\A[0-9]+\z"))
    return F.transform(digits, lambda t: F.coalesce(t.try_cast("bigint"), F.lit(NO_SEAT)))


def strip_ws(c: str | Column) -> Column:
    """Remove surrounding white space (blanks, tabs, line breaks)."""
    ws = r"[\s\x{1c}-\x{1f}\x{85}\p{Z}]"
    return F.regexp_replace(col(c), f"^{ws}+|{ws}+$", "")


def money_text(c: str | Column) -> Column:
    """Money with two decimals and comma thousands groups, e.g. ``1,750.00``."""
    return F.format_number(col(c), 2)


def max_id(df) -> Column:
    """The largest ``id`` of ``df`` (0 when empty) as a scalar subquery: the
    one-row aggregate runs once and is used as a value, with no join."""
    return df.select(F.coalesce(F.max("id"), F.lit(0)).alias("top")).scalar()
