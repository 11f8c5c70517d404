"""User accounts: directory, e-mail matching, the audit trail, sign-ups
and profile or role changes."""

from __future__ import annotations

from collections.abc import Iterable
from string import Formatter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.exprs import max_id, strip_ws
from marquee.functions.ordering import with_global_position
from marquee.sources.requests import WHITE_SPACE
from marquee.sources.schemas import ROLE_NAMES
from marquee.sources.tables import Tables, role_name


def user_directory(t: Tables, ids: Iterable[int] | None = None) -> DataFrame:
    """Users whose role is one of the fixed roles, with the role name, by id."""
    u = t.users.filter(F.col("role_id").isin(list(ROLE_NAMES)))
    if ids is not None:
        u = u.filter(F.col("id").isin([int(i) for i in ids]))
    return u.select(
        "id", "full_name", "email", "phone", "role_id",
        role_name(F.col("role_id")).alias("role_name"), "created_at",
    ).orderBy("id")


def users_by_email(t: Tables, emails: Iterable[str] | DataFrame | None = None) -> DataFrame:
    """(input e-mail, user) pairs whose e-mails are equal ignoring case.

    Inputs are de-duplicated before the join, so an address used on many
    bookings is matched once and does not skew the join.
    """
    if emails is None:
        inputs = t.bookings.select(F.col("customer_email").alias("email"))
    elif isinstance(emails, DataFrame):
        inputs = emails.select(F.col(emails.columns[0]).alias("email"))
    else:
        inputs = t.spark.createDataFrame([(e,) for e in emails], "email string")
    inputs = inputs.filter(F.col("email").isNotNull()).distinct()
    users = t.users.select(F.col("id").alias("user_id"), F.lower("email").alias("_key"))
    return inputs.withColumn("_key", F.lower("email")).join(users, "_key").select(
        "email", "user_id"
    )


# Text of each audited action; {name} stands for a field of the request.
AUDIT_TEXTS = {
    "ADD_MOVIE": "Added movie: {title} (ID: {id})",
    "EDIT_MOVIE": "Updated movie ID {id}: {title}",
    "DELETE_MOVIE": "Soft deleted movie ID {id}",
    "ADD_SHOWTIME": "Created showtime for movie {movie_id} in hall {hall_id} on {show_date}",
    "EDIT_SHOWTIME": "Updated showtime ID {id}",
    "DELETE_SHOWTIME": "Deactivated showtime ID {id}",
    "UPDATE_SEAT_PRICE": "Updated seat type ID {id} price to LKR {base_price_lkr}",
    "REGISTER": "New customer registration: {email}",
    "LOGIN": "User {email} logged in successfully.",
    "LOGOUT": "User logged out",
    "UPDATE_USER_ROLE": "Updated user ID {id} role to {role_id}",
}


def audit_text(action: str) -> F.Column:
    """The text of one action, filled from the columns that it names."""
    parts = [F.lit(text) if field is None else F.concat(F.lit(text), F.coalesce(
        F.col(field).cast("string"), F.lit("")))
        for text, field, _, _ in Formatter().parse(AUDIT_TEXTS[action])]
    return F.concat(*parts)


def admin_audit_events(requests: DataFrame, actions: list[str]) -> DataFrame:
    """Audit rows for account and back-office requests.

    ``requests`` carries ``action``, the acting ``user_id``, ``ip_address``,
    ``created_at`` and the fields that the texts of ``actions`` name.
    """
    details = F.lit(None).cast("string")
    for action in actions:
        details = F.when(F.col("action") == action, audit_text(action)).otherwise(details)
    return requests.filter(F.col("action").isin(actions)).select(
        "user_id", "action", details.alias("details"), "ip_address", "created_at")


def append_admin_audit(t: Tables, events: DataFrame) -> DataFrame:
    """New ``audit_logs``: existing rows unchanged, then ``events`` by time,
    with ids after the largest existing one."""
    order = [F.col(c).asc() for c in ("created_at", "action", "details")]
    numbered = with_global_position(events, order, "_n").select(
        (max_id(t.audit_logs) + F.col("_n")).alias("id"), *events.columns)
    return t.audit_logs.unionByName(numbered)


def audit_trail(t: Tables, limit: int = 100) -> DataFrame:
    """The newest ``limit`` audit rows with the acting user's name and role.

    The top-k runs first; only the users it names are then fetched with a
    semi join against the (bounded, ``limit``-row) id list, so the users
    table is filtered, not shuffled whole.
    """
    order = (F.col("created_at").desc(), F.col("id").desc())
    top = t.audit_logs.orderBy(*order).limit(limit)
    ids = top.select(F.col("user_id").alias("id")).filter(F.col("id").isNotNull()).distinct()
    users = t.users.join(F.broadcast(ids), "id", "left_semi").select(
        F.col("id").alias("user_id"), "full_name", role_name(F.col("role_id")).alias("role_name")
    )
    return (
        top.join(users, "user_id", "left")
        .select(
            "id", "created_at", "action", "details", "ip_address", "user_id", "full_name",
            "role_name",
        )
        .orderBy(*order)
    )


def register_users(t: Tables) -> DataFrame:
    """Sign-ups of guest online buyers, with a verdict per cleaned e-mail.

    Guests are bookings with no user and source exactly ONLINE, taken in
    order of purchase time (undated last) then id.  Fields are trimmed and
    the e-mail lower-cased; sign-ups missing a field are dropped.  The first
    sign-up of each e-mail gives the name and phone.  An e-mail already used
    by an account (ignoring case) is rejected as EMAIL_TAKEN.
    """
    signups = (
        t.bookings.filter(F.col("user_id").isNull() & (F.col("booking_source") == "ONLINE"))
        .select(
            "id",
            "created_at",
            strip_ws("customer_name").alias("full_name"),
            F.lower(strip_ws("customer_email")).alias("email"),
            strip_ws("customer_phone").alias("phone"),
        )
        .filter(
            (F.coalesce(F.length("full_name"), F.lit(0)) > 0)
            & (F.coalesce(F.length("email"), F.lit(0)) > 0)
            & (F.coalesce(F.length("phone"), F.lit(0)) > 0)
        )
    )
    order_key = F.struct(F.col("created_at").isNull(), F.col("created_at"), F.col("id"))
    first = signups.groupBy("email").agg(
        F.min_by(F.struct("full_name", "phone", "created_at"), order_key).alias("f")
    )
    taken = t.users.select(F.lower("email").alias("email"), F.lit(True).alias("_taken")).distinct()
    return (
        first.join(taken, "email", "left")
        .select(
            "email",
            F.col("f.full_name").alias("full_name"),
            F.col("f.phone").alias("phone"),
            F.when(F.col("_taken").isNull(), F.lit(1)).cast("bigint").alias("role_id"),
            F.col("f.created_at").alias("created_at"),
            F.col("_taken").isNull().alias("accepted"),
            F.when(F.col("_taken"), F.lit("EMAIL_TAKEN")).alias("reason"),
        )
    )


def new_accounts(t: Tables, verdicts: DataFrame) -> DataFrame:
    """``users`` rows for accepted sign-ups; ids follow the largest existing id
    in order of sign-up time, then e-mail."""
    accepted = verdicts.filter(F.col("accepted"))
    numbered = with_global_position(
        accepted, [F.col("created_at").asc_nulls_last(), F.col("email").asc()], "_n"
    )
    return numbered.select(
        (max_id(t.users) + F.col("_n")).alias("id"), "full_name", "email", "phone",
        F.col("role_id").cast("bigint").alias("role_id"), "created_at",
    )


def update_users(t: Tables, changes: DataFrame) -> DataFrame:
    """New ``users`` table after role and profile changes.

    ``changes`` has ``seq``, ``user_id``, ``kind`` ('ROLE' or 'PROFILE'),
    ``role_id``, ``full_name`` and ``phone``.  Per user and kind the change
    with the highest ``seq`` wins; a ROLE change sets the role, a PROFILE
    change sets name and phone.  Unknown users change nothing.
    """
    w = Window.partitionBy("user_id", "kind").orderBy(F.col("seq").desc())
    last = changes.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    role = last.filter(F.col("kind") == "ROLE").select(
        F.col("user_id").alias("id"), F.col("role_id").alias("_role"), F.lit(True).alias("_r")
    )
    prof = last.filter(F.col("kind") == "PROFILE").select(
        F.col("user_id").alias("id"), F.col("full_name").alias("_name"),
        F.col("phone").alias("_phone"), F.lit(True).alias("_p"),
    )
    u = t.users.join(role, "id", "left").join(prof, "id", "left")
    pick = {
        "role_id": F.when(F.col("_r"), F.col("_role")).otherwise(F.col("role_id")),
        "full_name": F.when(F.col("_p"), F.col("_name")).otherwise(F.col("full_name")),
        "phone": F.when(F.col("_p"), F.col("_phone")).otherwise(F.col("phone")),
    }
    return u.select(*[pick.get(c, F.col(c)).alias(c) for c in t.users.columns])


USER_DIRECTORY_SQL = """
SELECT id, full_name, email, phone, role_id,
       CASE role_id WHEN 1 THEN 'CUSTOMER' WHEN 2 THEN 'CASHIER' WHEN 3 THEN 'ADMIN' END
         AS role_name, created_at
FROM users WHERE role_id IN (1, 2, 3) ORDER BY id
"""

USERS_BY_EMAIL_SQL = """
SELECT DISTINCT b.customer_email AS email, u.id AS user_id
FROM (SELECT DISTINCT customer_email FROM bookings) b
JOIN users u ON lower(u.email) = lower(b.customer_email)
"""

AUDIT_TRAIL_SQL = """
WITH top AS (SELECT * FROM audit_logs ORDER BY created_at DESC, id DESC LIMIT 100)
SELECT a.id, a.created_at, a.action, a.details, a.ip_address, a.user_id, u.full_name,
       CASE u.role_id WHEN 1 THEN 'CUSTOMER' WHEN 2 THEN 'CASHIER' WHEN 3 THEN 'ADMIN' END
         AS role_name
FROM top a LEFT JOIN users u ON u.id = a.user_id
ORDER BY a.created_at DESC, a.id DESC
"""

REGISTER_USERS_SQL = f"""
WITH s AS (
  SELECT id, created_at, trim(customer_name, '{WHITE_SPACE}') AS full_name,
         lower(trim(customer_email, '{WHITE_SPACE}')) AS email, trim(customer_phone, '{WHITE_SPACE}') AS phone
  FROM bookings WHERE user_id IS NULL AND booking_source = 'ONLINE'
),
f AS (
  SELECT * FROM s
  WHERE coalesce(full_name, '') <> '' AND coalesce(email, '') <> '' AND coalesce(phone, '') <> ''
  QUALIFY row_number() OVER (PARTITION BY email ORDER BY created_at NULLS LAST, id) = 1
),
taken AS (SELECT DISTINCT lower(email) AS email FROM users)
SELECT f.email, f.full_name, f.phone,
       CASE WHEN taken.email IS NULL THEN CAST(1 AS BIGINT) END AS role_id, f.created_at,
       taken.email IS NULL AS accepted,
       CASE WHEN taken.email IS NOT NULL THEN 'EMAIL_TAKEN' END AS reason
FROM f LEFT JOIN taken ON taken.email = f.email
"""
