"""Physical plans: no cartesian products or nested-loop joins, no Python, and
filters and column pruning reaching the Parquet scans."""

import pytest

from marquee.operators import (
    accounts,
    bookings,
    catalog,
    inventory,
    reports,
    scheduling,
    tickets,
)
from marquee.sources.requests import parse_requests
from marquee.sources.snapshot import BY_BOOKING, cluster_by_booking
from marquee.sources.tables import load_tables

PLAIN = [
    reports.today_sales, reports.customer_count, reports.active_movie_count,
    reports.sales_by_source, reports.sales_by_day_and_source, reports.top_movies,
    reports.daily_sales, reports.movie_box_office, reports.admin_dashboard,
    reports.revenue_reconciliation, reports.payment_reconciliation, reports.show_occupancy,
    catalog.filter_movies, catalog.search_movies, catalog.movies_by_id, catalog.local_movies,
    catalog.international_movies, catalog.list_halls, catalog.seat_price_list,
    catalog.home_shelves, bookings.seat_labels, bookings.booking_details,
    bookings.user_booking_history, bookings.booking_register, bookings.recent_bookings,
    tickets.ticket_manifest, tickets.ticket_lines, accounts.user_directory,
    accounts.users_by_email, accounts.audit_trail, accounts.register_users,
    scheduling.showtime_details, scheduling.showtimes_for_movie, scheduling.showtime_listing,
    scheduling.showtimes_by_date, scheduling.shows_per_day, scheduling.showtime_conflicts,
    scheduling.deactivate_showtimes, scheduling.expire_showtimes,
    scheduling.admit_showtimes, scheduling.fill_schedule, catalog.schedulable_movies,
    inventory.active_holds, inventory.hall_seat_layout, inventory.booked_seats,
    inventory.double_sold_seats, inventory.seat_map, inventory.seat_grid,
    inventory.seat_status_counts, inventory.seat_map_records,
]

PYTHON_NODES = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", PLAIN, ids=[f.__name__ for f in PLAIN])
def test_no_pairs_and_python_only_in_folds(spark, small, fn):
    plan = _plan(fn(load_tables(spark, small)))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_request_checks_stay_on_the_jvm(spark, small):
    t = load_tables(spark, small)
    parsed = parse_requests(t.commands)
    for df in (inventory.price_quotes(t, parsed), inventory.check_hold_requests(t, parsed),
               inventory.check_booking_requests(t, parsed)):
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_pushdown_and_pruning(spark, small):
    t = load_tables(spark, small)
    plan = _plan(reports.today_sales(t))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in plan
    assert "ReadSchema: struct<total_amount_lkr:decimal(10,2),booking_status:string,created_at" in plan
    plan = _plan(inventory.active_holds(t))
    assert "GreaterThan(expires_at" in plan


@pytest.mark.parametrize("fn,table,scans", [
    (bookings.recent_bookings, "payments", 1), (scheduling.admit_showtimes, "showtimes", 1),
    (scheduling.showtime_conflicts, "showtimes", 5),
], ids=["recent_bookings", "admit_showtimes", "showtime_conflicts"])
def test_tables_are_scanned_seldom(spark, small, fn, table, scans):
    plan = _plan(fn(load_tables(spark, small)))
    assert plan.count(f"{table}.parquet") <= scans


def test_hold_check_reads_the_log_once(spark, small):
    t = load_tables(spark, small)
    plan = _plan(inventory.check_hold_requests(t, parse_requests(t.commands)))
    assert plan.count("commands.parquet") == 1


def test_clustered_tables_join_without_a_shuffle(spark, small, tmp_path):
    t = load_tables(spark, small)
    clustered = cluster_by_booking(t, str(tmp_path), "clustered", buckets=4)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        seats = inventory.booked_seats(clustered)
        join = _plan(seats).split("SortMergeJoin", 1)[1]
        assert "Exchange" not in join and "bookings" in join
        assert sorted(map(tuple, seats.collect())) == sorted(map(tuple, inventory.booked_seats(t).collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        for name in BY_BOOKING:
            spark.sql(f"DROP TABLE clustered_{name}")
