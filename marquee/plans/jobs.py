"""Runnable jobs: one function per query, each taking ``(spark, location)``.

``location`` is the folder holding the tables (``<location>/<name>.parquet``).
Each job loads the tables lazily and runs one operator with its default
parameters; the operators themselves take a ``Tables`` bundle and explicit
parameters, so callers with other inputs use them directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import (
    accounts,
    bookings,
    catalog,
    customers,
    erasure,
    forecasting,
    inventory,
    offers,
    publishing,
    rebooking,
    reports,
    reservations,
    scheduling,
    seeding,
    tickets,
)
from marquee.session import work_dir
from marquee.sources import requests
from marquee.sources.snapshot import write_changed
from marquee.sources.tables import load_tables


def today_sales(spark: SparkSession, location: str) -> DataFrame:
    return reports.today_sales(load_tables(spark, location))


def customer_count(spark: SparkSession, location: str) -> DataFrame:
    return reports.customer_count(load_tables(spark, location))


def active_movie_count(spark: SparkSession, location: str) -> DataFrame:
    return reports.active_movie_count(load_tables(spark, location))


def sales_by_source(spark: SparkSession, location: str) -> DataFrame:
    return reports.sales_by_source(load_tables(spark, location))


def sales_by_day_and_source(spark: SparkSession, location: str) -> DataFrame:
    return reports.sales_by_day_and_source(load_tables(spark, location))


def top_movies(spark: SparkSession, location: str) -> DataFrame:
    return reports.top_movies(load_tables(spark, location))


def daily_sales(spark: SparkSession, location: str) -> DataFrame:
    return reports.daily_sales(load_tables(spark, location))


def movie_box_office(spark: SparkSession, location: str) -> DataFrame:
    return reports.movie_box_office(load_tables(spark, location))


def admin_dashboard(spark: SparkSession, location: str) -> DataFrame:
    return reports.admin_dashboard(load_tables(spark, location))


def revenue_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    return reports.revenue_reconciliation(load_tables(spark, location))


def payment_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    return reports.payment_reconciliation(load_tables(spark, location))


def filter_movies(spark: SparkSession, location: str) -> DataFrame:
    return catalog.filter_movies(load_tables(spark, location))


def search_movies(spark: SparkSession, location: str) -> DataFrame:
    return catalog.search_movies(load_tables(spark, location))


def movies_by_id(spark: SparkSession, location: str) -> DataFrame:
    return catalog.movies_by_id(load_tables(spark, location))


def local_movies(spark: SparkSession, location: str) -> DataFrame:
    return catalog.local_movies(load_tables(spark, location))


def international_movies(spark: SparkSession, location: str) -> DataFrame:
    return catalog.international_movies(load_tables(spark, location))


def list_halls(spark: SparkSession, location: str) -> DataFrame:
    return catalog.list_halls(load_tables(spark, location))


def seat_price_list(spark: SparkSession, location: str) -> DataFrame:
    return catalog.seat_price_list(load_tables(spark, location))


def schedulable_movies(spark: SparkSession, location: str) -> DataFrame:
    return catalog.schedulable_movies(load_tables(spark, location))


def home_shelves(spark: SparkSession, location: str) -> DataFrame:
    return catalog.home_shelves(load_tables(spark, location))


def archive_movies(spark: SparkSession, location: str) -> DataFrame:
    """Archive the ended movies and deactivate their shows, writing new
    ``movies`` and ``showtimes``; returns id, is_deleted and status of every movie."""
    t = load_tables(spark, location)
    movies, shows = catalog.archive_movies(t)
    t2 = write_changed(t, work_dir(spark, "archive"), movies=movies, showtimes=shows)
    return t2.movies.select("id", "is_deleted", "status")


def seat_labels(spark: SparkSession, location: str) -> DataFrame:
    return bookings.seat_labels(load_tables(spark, location))


def booking_details(spark: SparkSession, location: str) -> DataFrame:
    return bookings.booking_details(load_tables(spark, location))


def user_booking_history(spark: SparkSession, location: str) -> DataFrame:
    return bookings.user_booking_history(load_tables(spark, location))


def booking_register(spark: SparkSession, location: str) -> DataFrame:
    return bookings.booking_register(load_tables(spark, location))


def recent_bookings(spark: SparkSession, location: str) -> DataFrame:
    return bookings.recent_bookings(load_tables(spark, location))


def ticket_manifest(spark: SparkSession, location: str) -> DataFrame:
    return tickets.ticket_manifest(load_tables(spark, location))


def ticket_lines(spark: SparkSession, location: str) -> DataFrame:
    return tickets.ticket_lines(load_tables(spark, location))


def user_directory(spark: SparkSession, location: str) -> DataFrame:
    return accounts.user_directory(load_tables(spark, location))


def users_by_email(spark: SparkSession, location: str) -> DataFrame:
    return accounts.users_by_email(load_tables(spark, location))


def audit_trail(spark: SparkSession, location: str) -> DataFrame:
    return accounts.audit_trail(load_tables(spark, location))


def register_users(spark: SparkSession, location: str) -> DataFrame:
    """Verdicts on guest sign-ups; accepted accounts are appended to a new ``users``."""
    t = load_tables(spark, location)
    target = work_dir(spark, "register-users")
    verdicts = accounts.register_users(t)
    verdicts.write.mode("overwrite").parquet(f"{target}/verdicts")
    verdicts = spark.read.parquet(f"{target}/verdicts")
    write_changed(t, target, users=t.users.unionByName(accounts.new_accounts(t, verdicts)))
    return verdicts


def showtime_details(spark: SparkSession, location: str) -> DataFrame:
    return scheduling.showtime_details(load_tables(spark, location))


def showtimes_for_movie(spark: SparkSession, location: str) -> DataFrame:
    return scheduling.showtimes_for_movie(load_tables(spark, location))


def showtime_listing(spark: SparkSession, location: str) -> DataFrame:
    return scheduling.showtime_listing(load_tables(spark, location))


def showtimes_by_date(spark: SparkSession, location: str) -> DataFrame:
    return scheduling.showtimes_by_date(load_tables(spark, location))


def shows_per_day(spark: SparkSession, location: str) -> DataFrame:
    return scheduling.shows_per_day(load_tables(spark, location))


def showtime_conflicts(spark: SparkSession, location: str) -> DataFrame:
    return scheduling.showtime_conflicts(load_tables(spark, location))


def admit_showtimes(spark: SparkSession, location: str) -> DataFrame:
    return scheduling.admit_showtimes(load_tables(spark, location))


def deactivate_showtimes(spark: SparkSession, location: str) -> DataFrame:
    """Deactivate shows whose end is not after their start, writing a new
    ``showtimes``; returns id and is_active of every show."""
    t = load_tables(spark, location)
    t2 = write_changed(t, work_dir(spark, "deactivate"),
                       showtimes=scheduling.deactivate_showtimes(t))
    return t2.showtimes.select("id", "is_active")


def expire_showtimes(spark: SparkSession, location: str) -> DataFrame:
    """Deactivate shows dated before today, writing a new ``showtimes``."""
    t = load_tables(spark, location)
    t2 = write_changed(t, work_dir(spark, "expire"), showtimes=scheduling.expire_showtimes(t))
    return t2.showtimes.select("id", "is_active")


def fill_schedule(spark: SparkSession, location: str) -> DataFrame:
    return scheduling.fill_schedule(load_tables(spark, location)).drop("_slot")


def active_holds(spark: SparkSession, location: str) -> DataFrame:
    return inventory.active_holds(load_tables(spark, location))


def hall_seat_layout(spark: SparkSession, location: str) -> DataFrame:
    return inventory.hall_seat_layout(load_tables(spark, location))


def booked_seats(spark: SparkSession, location: str) -> DataFrame:
    return inventory.booked_seats(load_tables(spark, location))


def double_sold_seats(spark: SparkSession, location: str) -> DataFrame:
    return inventory.double_sold_seats(load_tables(spark, location))


def seat_map(spark: SparkSession, location: str) -> DataFrame:
    return inventory.seat_map(load_tables(spark, location))


def seat_grid(spark: SparkSession, location: str) -> DataFrame:
    return inventory.seat_grid(load_tables(spark, location))


def seat_status_counts(spark: SparkSession, location: str) -> DataFrame:
    return inventory.seat_status_counts(load_tables(spark, location))


def seat_map_export(spark: SparkSession, location: str, folder: str | None = None) -> DataFrame:
    """Write upcoming seat maps as JSON lines to a fresh folder under the
    session's work folder (or ``folder``); returns the written records."""
    records = inventory.seat_map_records(load_tables(spark, location))
    target = work_dir(spark, "seat-maps", folder)
    inventory.export_seat_maps(records, target)
    return spark.read.text(target).select(
        F.get_json_object("value", "$.showtime_id").cast("bigint").alias("showtime_id"),
        F.col("value").alias("json"),
    )


def parse_requests(spark: SparkSession, location: str, folder: str | None = None) -> DataFrame:
    """Typed requests, written once, the invalid ones apart: their folder
    (``valid=false``) is the quarantine, with the reason of each."""
    parsed = requests.parse_requests(load_tables(spark, location).commands)
    target = work_dir(spark, "requests", folder)
    parsed.write.partitionBy("valid").parquet(target)
    return spark.read.schema(parsed.schema).parquet(target).select(parsed.columns)


def _parsed(spark: SparkSession, location: str):
    t = load_tables(spark, location)
    return t, requests.parse_requests(t.commands)


def price_quotes(spark: SparkSession, location: str) -> DataFrame:
    t, parsed = _parsed(spark, location)
    return inventory.price_quotes(t, parsed.filter(F.col("kind") == "BOOK"))


def check_hold_requests(spark: SparkSession, location: str) -> DataFrame:
    t, parsed = _parsed(spark, location)
    return inventory.check_hold_requests(t, parsed.filter((F.col("kind") == "HOLD") & F.col("valid")))


def check_booking_requests(spark: SparkSession, location: str) -> DataFrame:
    t, parsed = _parsed(spark, location)
    return inventory.check_booking_requests(
        t, parsed.filter((F.col("kind") == "BOOK") & F.col("valid"))
    )


def purge_expired_holds(spark: SparkSession, location: str) -> DataFrame:
    """Drop expired holds, writing a new ``seat_holds``."""
    t = load_tables(spark, location)
    t2 = write_changed(t, work_dir(spark, "purge"),
                       seat_holds=reservations.purge_expired_holds(t))
    return t2.seat_holds.select("id", "showtime_id", "seat_id", "session_id", "expires_at")


def place_holds(spark: SparkSession, location: str, folder: str | None = None) -> DataFrame:
    """Upsert the holds of accepted hold requests, writing a new ``seat_holds``.
    The accepted requests are written once, as the upsert reads them more than once."""
    t, parsed = _parsed(spark, location)
    target = work_dir(spark, "place-holds", folder)
    holds = parsed.filter((F.col("kind") == "HOLD") & F.col("valid"))
    ok = inventory.check_hold_requests(t, holds).filter("accepted").select("command_id")
    holds.join(ok, "command_id").select(
        "command_id", "ts", "showtime_id", "seat_ids", "session_id").write.parquet(f"{target}/accepted")
    new = reservations.place_holds(t, spark.read.parquet(f"{target}/accepted"))
    t2 = write_changed(t, target, seat_holds=new)
    return t2.seat_holds.select("showtime_id", "seat_id", "session_id", "expires_at")


def _accepted_sales(spark: SparkSession, location: str):
    """Sales accepted by the independent check, persisted once so that
    bookings, tickets, payments and audit rows derive from one decision set."""
    t, parsed = _parsed(spark, location)
    target = work_dir(spark, "accepted-sales")
    reservations.accepted_by_check(t, parsed, None).write.mode("overwrite").parquet(target)
    return t, parsed, spark.read.parquet(target), target


def create_bookings(spark: SparkSession, location: str) -> DataFrame:
    """New bookings and tickets of accepted sales, appended into a new snapshot."""
    t, _, sales, target = _accepted_sales(spark, location)
    new = reservations.create_bookings(sales)
    write_changed(
        t, target + "-tables",
        bookings=t.bookings.unionByName(new.withColumnRenamed("booking_id", "id"),
                                        allowMissingColumns=True),
        booking_seats=t.booking_seats.unionByName(reservations.create_tickets(t, sales)),
    )
    return new


def record_payments(spark: SparkSession, location: str) -> DataFrame:
    """Payments of the accepted sales, appended into a new ``payments``."""
    t, _, sales, target = _accepted_sales(spark, location)
    new = reservations.record_payments(sales)
    write_changed(t, target + "-tables", payments=reservations.append_payments(t, new))
    return new


def release_holds(spark: SparkSession, location: str) -> DataFrame:
    """Holds left after the accepted sales, written as a new ``seat_holds``."""
    t, _, sales, target = _accepted_sales(spark, location)
    kept = t.seat_holds.join(reservations.release_holds(t, sales).select("id"), "id", "left_semi")
    t2 = write_changed(t, target + "-tables", seat_holds=kept)
    return t2.seat_holds.select("id", "showtime_id", "seat_id", "session_id", "expires_at")


def append_audit_events(spark: SparkSession, location: str) -> DataFrame:
    """CREATED_BOOKING rows for the accepted sales, appended into a new ``audit_logs``."""
    t, _, sales, target = _accepted_sales(spark, location)
    events = reservations.audit_events(sales)
    write_changed(t, target + "-tables",
                  audit_logs=reservations.append_audit_events(t, events))
    return events.drop("booking_id")


def cancel_bookings(spark: SparkSession, location: str) -> DataFrame:
    """Cancel the bookings named by CANCEL requests, writing a new ``bookings``."""
    t, parsed = _parsed(spark, location)
    t2 = write_changed(t, work_dir(spark, "cancel"),
                       bookings=reservations.cancel_bookings(t, parsed))
    return t2.bookings.select("id", "booking_status", "payment_status")


def resolve_reservations(spark: SparkSession, location: str, folder: str | None = None) -> DataFrame:
    """Decide the ordered request log; the fold is persisted once and the new
    bookings, tickets, payments, holds and audit rows are written to a new
    snapshot beside it.  Returns the decisions."""
    t = load_tables(spark, location)
    r = reservations.resolve_reservations(t, folder=folder)
    new = reservations.apply_resolution(t, r)
    write_changed(
        t, work_dir(spark, "reservation-snapshot", folder),
        **{n: new[n] for n in ("bookings", "booking_seats", "payments", "seat_holds", "audit_logs")},
    )
    return r.decisions


def generate_seats(spark: SparkSession, location: str) -> DataFrame:
    """Seat grid of every hall's row and column counts, all in tier 1."""
    return seeding.generate_seats(load_tables(spark, location).halls)


def show_occupancy(spark: SparkSession, location: str) -> DataFrame:
    return reports.show_occupancy(load_tables(spark, location))


def hold_conversion(spark: SparkSession, location: str, folder: str | None = None) -> DataFrame:
    """Hold-to-sale conversion per show, from the resolved request log."""
    t = load_tables(spark, location)
    return reservations.hold_conversion(reservations.resolve_reservations(t, folder=folder))


def session_funnel(spark: SparkSession, location: str, folder: str | None = None) -> DataFrame:
    """Holds, rejections and sales per session, from the resolved request log."""
    t = load_tables(spark, location)
    return reservations.session_funnel(reservations.resolve_reservations(t, folder=folder))


def movie_occupancy(spark: SparkSession, location: str) -> DataFrame:
    return reports.movie_occupancy(load_tables(spark, location))


def cashier_cash_up(spark: SparkSession, location: str) -> DataFrame:
    return reports.cashier_cash_up(load_tables(spark, location))


def customer_value(spark: SparkSession, location: str) -> DataFrame:
    return customers.customer_value(load_tables(spark, location))


def also_watched(spark: SparkSession, location: str) -> DataFrame:
    return customers.also_watched(load_tables(spark, location))


def generate_schedule(
    spark: SparkSession, location: str, template_day: str = "2026-12-15",
    start: str = "2027-01-01", days: int = 7,
) -> DataFrame:
    """A new programme repeating one day's slots; an empty ``showtimes`` is
    filled with it in a new snapshot."""
    t = load_tables(spark, location)
    programme = seeding.generate_schedule(seeding.day_slots(t, template_day), start, days)
    if t.showtimes.isEmpty():
        write_changed(t, work_dir(spark, "programme"),
                      showtimes=seeding.schedule_rows(t, programme))
    return programme


def rebook_removed_shows(spark: SparkSession, location: str, folder: str | None = None) -> DataFrame:
    """Move or refund the bookings of removed shows, writing new ``bookings``
    and ``booking_seats``; returns what happened to each booking."""
    t = load_tables(spark, location)
    target = work_dir(spark, "rebooking", folder)
    rebooking.rebook_removed_shows(t).write.mode("overwrite").parquet(f"{target}/decisions")
    decisions = spark.read.parquet(f"{target}/decisions")
    write_changed(t, target, **rebooking.apply_rebooking(t, decisions))
    return decisions


def show_demand_forecast(spark: SparkSession, location: str, folder: str | None = None) -> DataFrame:
    """Seats sold so far and expected in the end; the model and its error are saved."""
    t = load_tables(spark, location)
    return forecasting.forecast_demand(t, work_dir(spark, "demand", folder)).shows


def hourly_snapshots(spark: SparkSession, location: str) -> DataFrame:
    """The request log applied and published hour by hour."""
    return publishing.hourly_snapshots(load_tables(spark, location))


def customer_retention(spark: SparkSession, location: str) -> DataFrame:
    return customers.customer_retention(load_tables(spark, location))


def erase_customers(spark: SparkSession, location: str) -> DataFrame:
    """Erase long inactive customers, writing the new accounts, bookings and
    audit log; returns the rows that were cleaned."""
    t = load_tables(spark, location)
    target = work_dir(spark, "erased")
    erasure.rows_to_erase(t, erasure.inactive_people(t)).write.parquet(f"{target}/rows")
    rows = spark.read.parquet(f"{target}/rows")
    write_changed(t, target, **erasure.erase(t, rows))
    return rows


def offer_other_seats(spark: SparkSession, location: str) -> DataFrame:
    """Other seats for the online buyers of the request log who came too late."""
    t = load_tables(spark, location)
    return offers.offer_other_seats(t, reservations.resolve_reservations(t))
