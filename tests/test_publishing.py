"""Each hour's version holds the tables as after the requests before it."""

from datetime import timedelta

from pyspark.sql import functions as F

from marquee.functions.exprs import DEFAULT_AS_OF, is_live
from marquee.operators import publishing, reservations
from marquee.sources.tables import load_tables


def test_hours_like_the_log_cut_off_there(spark, small, tmp_path):
    t = load_tables(spark, small)
    rows = {r.version_time: r for r in publishing.hourly_snapshots(t, folder=str(tmp_path)).collect()}
    last = t.commands.agg(F.max("ts")).first()[0]
    times = sorted(rows)
    assert times == [DEFAULT_AS_OF + timedelta(hours=i) for i in range(len(times))]
    assert times[-2] <= last < times[-1]
    start = rows[DEFAULT_AS_OF]
    assert (start.bookings, start.tickets, start.payments) == tuple(
        t[n].count() for n in ("bookings", "booking_seats", "payments"))
    for when in (times[2], times[-1]):
        cut = t.replace(commands=t.commands.where(F.col("ts") < F.lit(str(when)).cast("timestamp_ntz")))
        after = reservations.apply_resolution(cut, reservations.resolve_reservations(cut))
        live = after.bookings.where(is_live())
        holds = after.seat_holds.where(F.col("expires_at") > F.lit(str(when)).cast("timestamp_ntz"))
        assert tuple(rows[when]) == (
            when, after.bookings.count(), live.count(), after.booking_seats.count(), after.payments.count(),
            live.agg(F.sum("total_amount_lkr")).first()[0],
            holds.select("showtime_id", "seat_id").distinct().count())
