"""Removing the personal data of customers who have long been inactive.

A person is an e-mail address, in accounts and bookings alike.  Sales keep
their dates, seats and amounts; names, addresses and phone numbers go.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.exprs import as_datetime, strip_ws, ts_lit
from marquee.functions.ordering import with_global_position
from marquee.operators.customers import clean_email
from marquee.sources.tables import Tables

CUTOFF = datetime(2026, 10, 1)
#: Pseudonyms are numbered by run, so that they never equal those of an earlier one.
PSEUDONYM = r"^erased-(\d+)-\d+$"
CUSTOMER = 1
ERASED_NAME = "Erased customer"


def inactive_people(t: Tables, cutoff: datetime | str = CUTOFF) -> DataFrame:
    """``email`` and ``pseudonym`` of everyone without a trace from ``cutoff`` on:
    all their accounts are customers', and all accounts, bookings and audit rows
    of these accounts are older.  Rows without a time count as recent."""
    before = ts_lit(as_datetime(cutoff))

    def old(c: str) -> Column:
        return F.coalesce(F.col(c) < before, F.lit(False))

    logs = t.audit_logs.groupBy(F.col("user_id").alias("id")).agg(F.bool_and(old("created_at")).alias("quiet"))
    accounts = t.users.join(logs, "id", "left").select(
        clean_email("email").alias("email"),
        (old("created_at") & F.coalesce(F.col("role_id") == CUSTOMER, F.lit(False))
         & F.coalesce("quiet", F.lit(True))).alias("old"))
    bookings = t.bookings.select(clean_email("customer_email").alias("email"), old("created_at").alias("old"))
    people = accounts.unionByName(bookings).where("email <> ''").groupBy("email").agg(
        F.bool_and("old").alias("old"), F.max(F.regexp_extract("email", PSEUDONYM, 1)).alias("run"))
    run = people.select(F.coalesce(F.max(F.expr("try_cast(run AS bigint)")), F.lit(0)) + 1).scalar()
    numbered = with_global_position(people.where("old"), [F.xxhash64("email"), F.col("email")], "number")
    return numbered.select("email", F.concat_ws("-", F.lit("erased"), run, "number").alias("pseudonym"))


def rows_to_erase(t: Tables, people: DataFrame) -> DataFrame:
    """``table_name``, ``id`` and ``pseudonym`` of every row with data of ``people``:
    their accounts, their bookings, and audit rows that their accounts wrote or
    that name them or one of their bookings as a word."""
    accounts = t.users.select("id", clean_email("email").alias("email")).join(people, "email")
    bookings = t.bookings.select("id", "booking_ref", clean_email("customer_email").alias("email")).join(
        people, "email")
    names = people.select(F.col("email").alias("word")).union(
        bookings.select(F.lower(strip_ws("booking_ref")))).where("word <> ''").distinct()
    words = t.audit_logs.select(
        "id", F.explode(F.array_distinct(F.split(F.lower("details"), r"[\s\x{1c}-\x{1f}\x{85}\p{Z}]+"))).alias("word"))
    written = t.audit_logs.join(accounts.select(F.col("id").alias("user_id")).distinct(), "user_id", "left_semi")
    logs = written.select("id").union(words.join(names, "word", "left_semi").select("id")).distinct()
    return accounts.select(F.lit("users").alias("table_name"), "id", "pseudonym").union(
        bookings.select(F.lit("bookings"), "id", "pseudonym")).union(
        logs.select(F.lit("audit_logs"), "id", F.lit(None).cast("string")))


def erase(t: Tables, rows: DataFrame) -> dict[str, DataFrame]:
    """The new ``users``, ``bookings`` and ``audit_logs``, with the personal data of
    ``rows`` replaced or gone and everything else as it was."""
    def changed(table: str, **values: Column) -> DataFrame:
        marks = rows.where(F.col("table_name") == table).select(
            "id", "pseudonym", F.lit(True).alias("_erased")).distinct()
        return t[table].join(marks, "id", "left").select(*[
            F.when(F.col("_erased"), values[c]).otherwise(F.col(c)).alias(c) if c in values else c
            for c in t[table].columns])

    name, nothing, gone = F.lit(ERASED_NAME), F.lit(""), F.lit(None)
    return {
        "users": changed("users", full_name=name, email=F.col("pseudonym"), phone=nothing),
        "bookings": changed("bookings", customer_name=name, customer_email=F.col("pseudonym"),
                            customer_phone=nothing),
        "audit_logs": changed("audit_logs", details=gone, ip_address=gone),
    }
