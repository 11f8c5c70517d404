"""The demand forecast beats always saying the mean, and stays within the hall."""

import os

from pyspark.sql import functions as F

from marquee.operators.forecasting import forecast_demand
from marquee.sources.tables import load_tables
from tests.conftest import data_root


def test_forecast_is_useful(spark, tmp_path):
    t = load_tables(spark, os.path.join(data_root(), "sf0.01"))
    forecast = forecast_demand(t, str(tmp_path))
    error = forecast.error.first()
    assert error.forecast_error <= 0.6 * error.mean_error
    shows = forecast.shows
    assert shows.filter(F.col("forecast").isNull() | (F.col("forecast") < 0)).isEmpty()
    assert shows.count() == t.showtimes.filter("show_date >= '2026-12-01'").count()


def test_nothing_to_learn_from(spark, small, tmp_path):
    t = load_tables(spark, small)
    later = t.replace(showtimes=t.showtimes.filter("show_date >= '2026-12-01'"))
    shows = forecast_demand(later, str(tmp_path)).shows
    assert shows.count() == later.showtimes.count()
    assert shows.filter(F.col("forecast").isNull()).isEmpty()
