"""Customer, cinema and programme reports against independent SQL statements."""

import pytest

from marquee.operators import customers, reports, seeding
from marquee.plans import jobs
from tests.conftest import assert_same, duck

CASES = [
    (jobs.customer_value, customers.CUSTOMER_VALUE_SQL),
    (jobs.customer_retention, customers.CUSTOMER_RETENTION_SQL),
    (jobs.also_watched, customers.ALSO_WATCHED_SQL),
    (jobs.movie_occupancy, reports.MOVIE_OCCUPANCY_SQL),
    (jobs.cashier_cash_up, reports.CASHIER_CASH_UP_SQL),
    (jobs.generate_schedule, seeding.GENERATE_SCHEDULE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_report_matches_sql(spark, request, which, fn, sql):
    location = request.getfixturevalue(which)
    assert_same(fn(spark, location), duck(sql, location))
