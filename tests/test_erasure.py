"""Erasure against a plain search through all rows, and what it leaves alone."""

import re

import pytest
from pyspark.sql import functions as F

from marquee.operators import erasure
from marquee.sources.tables import load_tables


def plain(users, bookings, logs, cutoff):
    def clean(address):
        return (address or "").strip().lower()

    def old(row):
        return row.created_at is not None and row.created_at < cutoff

    people = {clean(u.email) for u in users} | {clean(b.customer_email) for b in bookings}
    recent = {clean(b.customer_email) for b in bookings if not old(b)}
    busy = {r.user_id for r in logs if not old(r)}
    recent |= {clean(u.email) for u in users if not old(u) or u.role_id != 1 or u.id in busy}
    people -= recent | {""}
    mine = [u for u in users if clean(u.email) in people]
    theirs = [b for b in bookings if clean(b.customer_email) in people]
    ids, words = {u.id for u in mine}, people | {b.booking_ref.lower() for b in theirs}
    found = {r.id for r in logs if r.user_id in ids or words & set(re.split(r"\s+", (r.details or "").lower()))}
    return people, ({("users", u.id) for u in mine} | {("bookings", b.id) for b in theirs}
                    | {("audit_logs", i) for i in found})


@pytest.mark.parametrize("which", ["small", "odd"])
def test_like_a_search_through_all_rows(spark, request, which):
    t = load_tables(spark, request.getfixturevalue(which))
    people, want = plain(t.users.collect(), t.bookings.collect(), t.audit_logs.collect(), erasure.CUTOFF)
    found = erasure.inactive_people(t).cache()
    pseudonyms = {r.email: r.pseudonym for r in found.collect()}
    assert set(pseudonyms) == people and people
    assert len(set(pseudonyms.values())) == len(people) and not set(pseudonyms.values()) & people
    rows = erasure.rows_to_erase(t, found).cache()
    assert {(r.table_name, r.id) for r in rows.collect()} == want

    new = erasure.erase(t, rows)
    money = t.bookings.agg(F.sum("total_amount_lkr"), F.count("*")).first()
    assert new["bookings"].agg(F.sum("total_amount_lkr"), F.count("*")).first() == money
    for name, frame in new.items():
        kept = [i for table, i in want if table == name]
        untouched = t[name].where(~F.col("id").isin(kept))
        assert frame.where(~F.col("id").isin(kept)).exceptAll(untouched).isEmpty()
    again = erasure.inactive_people(t.replace(**new))
    assert not {r.pseudonym for r in again.collect()} & set(pseudonyms.values())
