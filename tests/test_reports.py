"""Reports against independent SQL statements over the same tables."""

import pytest

from marquee.operators import reports
from marquee.sources.tables import load_tables
from tests.conftest import assert_same, duck

CASES = [
    (reports.today_sales, reports.TODAY_SALES_SQL, False),
    (reports.customer_count, reports.CUSTOMER_COUNT_SQL, False),
    (reports.active_movie_count, reports.ACTIVE_MOVIE_COUNT_SQL, False),
    (reports.sales_by_source, reports.SALES_BY_SOURCE_SQL, False),
    (reports.sales_by_day_and_source, reports.SALES_BY_DAY_AND_SOURCE_SQL, False),
    (reports.top_movies, reports.TOP_MOVIES_SQL, True),
    (reports.daily_sales, reports.DAILY_SALES_SQL, True),
    (reports.movie_box_office, reports.MOVIE_BOX_OFFICE_SQL, True),
    (reports.admin_dashboard, reports.ADMIN_DASHBOARD_SQL, False),
    (reports.revenue_reconciliation, reports.REVENUE_RECONCILIATION_SQL, False),
    (reports.payment_reconciliation, reports.PAYMENT_RECONCILIATION_SQL, False),
    (reports.show_occupancy, reports.SHOW_OCCUPANCY_SQL, False),
]


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_report_matches_sql(spark, request, which, fn, sql, ordered):
    location = request.getfixturevalue(which)
    assert_same(fn(load_tables(spark, location)), duck(sql, location), ordered=ordered)


def test_two_revenues_reconcile(spark, small):
    """Booking revenue minus ticket revenue is 50 per live online booking
    (on bookings whose totals are consistent)."""
    from pyspark.sql import functions as F

    t = load_tables(spark, small)
    live = reports.live_bookings(t)
    per = reports.tickets_per_booking(t)
    j = live.join(per, live.id == per.booking_id, "left")
    row = j.agg(
        F.sum("total_amount_lkr").alias("booked"),
        F.sum(F.coalesce("ticket_total", F.lit(0))).alias("tickets"),
        F.count(F.when(F.col("booking_source") == "ONLINE", 1)).alias("online"),
    ).first()
    bad = reports.revenue_reconciliation(t).join(live, F.col("booking_id") == live.id).agg(
        F.coalesce(F.sum("difference"), F.lit(0))
    ).first()[0]
    assert row.booked - row.tickets - bad == 50 * row.online


def test_golden_reports(spark):
    from decimal import Decimal as D

    from marquee.operators.bookings import seat_labels
    from tests import golden

    t = golden.sales_cinema(spark)

    def rows(df):
        return [tuple(r) for r in df.collect()]

    assert rows(reports.today_sales(t, golden.AS_OF)) == [(2, D("4250.00"))]
    assert sorted(rows(reports.sales_by_source(t))) == [
        ("CASHIER", 2, D("6600.00")), ("ONLINE", 2, D("3000.00"))]
    assert [(r.title, r.tickets_sold, r.revenue) for r in reports.top_movies(t).collect()] == [
        ("Alpha", 4, D("4700.00")), ("Gamma", 2, D("3600.00")), ("Beta", 1, D("1200.00"))]
    assert [(str(r.sale_date), r.bookings_count, r.revenue)
            for r in reports.daily_sales(t).collect()] == [
        ("2024-01-25", 2, D("4250.00")), ("2024-01-24", 1, D("1750.00")),
        ("2024-01-22", 1, D("3600.00"))]
    assert [(r.title, r.total_bookings, r.total_tickets, r.total_revenue)
            for r in reports.movie_box_office(t).collect()] == [
        ("Alpha", 2, 4, D("4700.00")), ("Beta", 1, 1, D("1200.00")), ("Delta", 0, 0, D("0.00"))]
    assert rows(reports.admin_dashboard(t, golden.AS_OF)) == [
        (2, D("4250.00"), 0, 2, 2, D("3000.00"), 2, D("6600.00"), 1, 4)]
    labels = {r.booking_id: r.seat_labels for r in seat_labels(t).collect()}
    assert labels[1] == "A10, A2"
    assert reports.revenue_reconciliation(t).count() == 0
