"""The data-quality scan finds planted violations, and the snapshot writer
round-trips tables."""

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from marquee.operators import quality
from marquee.sources.schemas import SCHEMAS
from marquee.sources.snapshot import apply_column_defaults
from marquee.sources.tables import Tables, load_tables, read_table


def _frame(spark, name, rows):
    cols = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], SCHEMAS[name])


def test_planted_violations(spark):
    # Made-up rows with one planted breach of each kind.
    t = Tables(spark, frames={
        "seat_types": _frame(spark, "seat_types", [dict(id=1, name="Std", base_price_lkr=Decimal("1"))]),
        "halls": _frame(spark, "halls", [
            dict(id=1, name="H", hall_type="x", capacity=1, rows_count=1, cols_count=1),
            dict(id=2, name="H", hall_type="x" * 51, capacity=1, rows_count=1, cols_count=None),
        ]),
        "seats": _frame(spark, "seats", [
            dict(id=1, hall_id=1, seat_number="A1", row_label="A", col_number=1, seat_type_id=1),
            dict(id=1, hall_id=9, seat_number="A2" * 6, row_label="A", col_number=2, seat_type_id=1),
        ]),
        "users": _frame(spark, "users", [dict(id=1, full_name="a", email="a@x", phone="1", role_id=1)]),
        "bookings": _frame(spark, "bookings", [
            dict(id=1, booking_ref="R", user_id=7, showtime_id=1, total_amount_lkr=Decimal("1"),
                 customer_name="n", customer_email="e", customer_phone="p"),
        ]),
    })
    got = {tuple(r) for r in quality.check_constraints(
        t, ["seat_types", "halls", "seats", "users", "bookings"]).collect()}
    assert ("halls", "1", "DUPLICATE", "name") in got
    assert ("halls", "2", "NOT_NULL", "cols_count") in got
    assert ("halls", "2", "TOO_LONG", "hall_type") in got
    assert ("halls", "1", "TOO_LONG", "hall_type") not in got
    assert ("seats", "1", "DUPLICATE", "id") in got
    assert ("seats", "1", "TOO_LONG", "seat_number") in got
    assert ("seats", "1", "FOREIGN_KEY", "hall_id") in got
    assert ("bookings", "1", "FOREIGN_KEY", "user_id") in got
    assert ("bookings", "1", "FOREIGN_KEY", "showtime_id") not in got
    summary = {(r.table_name, r.rule): r.violations for r in
               quality.violation_summary(spark.createDataFrame(list(got), "table_name string, row_id string, rule string, column_name string")).collect()}
    assert summary[("seats", "DUPLICATE")] == 1


def test_keys_of_a_growing_table_stay_in_several_tasks(spark):
    """However small the ids compress, no task gets all of them."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        payments = spark.range(2000).select((F.col("id") % 1000).alias("id"))
        repeated = quality.repeated_keys(payments, "payments", ["id"])
        assert repeated.count() == 1000
        assert repeated.select(F.spark_partition_id()).distinct().count() == 4
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_defaults_keep_explicit_nulls(spark):
    # A made-up insert batch that omits the status columns and sets a null source.
    batch = spark.createDataFrame([(1, "R-1", None)], "id long, booking_ref string, booking_source string")
    row = apply_column_defaults("bookings", batch, dt.datetime(2026, 1, 2, 3, 4, 5)).first()
    assert row.booking_status == "CONFIRMED" and row.payment_status == "PAID"
    assert row.booking_source is None and row.created_at == dt.datetime(2026, 1, 2, 3, 4, 5)
    assert row.customer_name is None


def test_scan_matches_sql_on_planted_rows(spark):
    import os
    import tempfile

    from tests.conftest import assert_same, duck

    # The made-up rows of the planted test, written out so both engines read them.
    folder = tempfile.mkdtemp(prefix="marquee-planted-")
    rows = {
        "seat_types": [dict(id=1, name="Std", base_price_lkr=Decimal("1")),
                       dict(id=2, name="Std", base_price_lkr=None)],
        "halls": [dict(id=1, name="H" * 60, hall_type="x", capacity=1, rows_count=1, cols_count=1)],
        "seats": [dict(id=1, hall_id=1, seat_number="A1", row_label="A", col_number=1, seat_type_id=1),
                  dict(id=2, hall_id=1, seat_number="A1", row_label="A", col_number=1, seat_type_id=3)],
    }
    t = Tables(spark, frames={n: _frame(spark, n, r) for n, r in rows.items()})
    for n in [x for x in quality.CHECKED_TABLES if x not in rows]:
        t = t.replace(**{n: _frame(spark, n, [])})
    for n in quality.CHECKED_TABLES:
        t[n].write.mode("overwrite").parquet(os.path.join(folder, f"{n}.parquet"))
    assert_same(quality.check_constraints(t), duck(quality.CHECK_CONSTRAINTS_SQL, folder))


def test_load_rejects_a_stored_type_mismatch(spark, small):
    import os

    import pytest

    from marquee.sources.tables import SchemaMismatch

    folder = tempfile.mkdtemp(prefix="marquee-mismatch-")
    t = load_tables(spark, small)
    t.halls.withColumn("capacity", F.col("capacity").cast("string")).write.parquet(
        os.path.join(folder, "halls.parquet"))
    t.seat_types.drop("color_code").write.parquet(os.path.join(folder, "seat_types.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "halls", verify=True)
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "seat_types", verify=True)
