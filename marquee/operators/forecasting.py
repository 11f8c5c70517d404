"""Forecast of how many seats each show will have sold in the end.

A linear regression learns from shows before a cutoff date: the seats sold up
to three days before the show, the usual sales of the movie's other past
shows, and the size of the hall.  Every input is one row per show, built with
grouped aggregates, and the fit itself is distributed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.exprs import as_datetime, date_lit, is_live
from marquee.sources.tables import Tables

DEFAULT_CUTOFF = "2026-12-01"
# Sales later than this many days before the show are not used.
NOTICE_DAYS = 3
# A movie's own average counts fully only after several shows.
PRIOR_SHOWS = 4
FEATURES = ["early", "early_large", "movie_usual", "hall_seats"]


def show_features(t: Tables, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Per show: ``seats_sold`` so far, and the features known three days ahead.

    A movie's usual sales come from its shows before ``cutoff`` only, leaving
    out the show itself, and lean towards the overall mean for new movies.
    """
    shows = t.showtimes.select(F.col("id").alias("showtime_id"), "movie_id", "hall_id",
                               "show_date")
    tickets = t.booking_seats.select("booking_id", "seat_id")
    first_sale = (
        t.bookings.filter(is_live("booking_status"))
        .select(F.col("id").alias("booking_id"), "showtime_id", "created_at")
        .join(tickets, "booking_id")
        .groupBy("showtime_id", "seat_id").agg(F.min("created_at").alias("_sold_at"))
    )
    notice = F.date_sub("show_date", NOTICE_DAYS).cast("timestamp_ntz")
    sold = (
        first_sale.join(shows.select("showtime_id", "show_date"), "showtime_id")
        .groupBy("showtime_id")
        .agg(F.count(F.lit(1)).alias("_sold"),
             F.count(F.when(F.col("_sold_at") < notice, 1)).alias("_early"))
    )
    capacity = t.seats.groupBy("hall_id").agg(F.count(F.lit(1)).alias("hall_seats"))
    base = (
        shows.join(sold, "showtime_id", "left").join(capacity, "hall_id", "left")
        .select("showtime_id", "movie_id", "show_date",
                (F.col("show_date") < date_lit(cutoff)).alias("past"),
                F.coalesce("_sold", F.lit(0)).alias("seats_sold"),
                F.coalesce("_early", F.lit(0)).cast("double").alias("early"),
                F.coalesce("hall_seats", F.lit(0)).cast("double").alias("hall_seats"))
    )
    history = base.filter("past").groupBy("movie_id").agg(
        F.sum("seats_sold").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    overall = base.filter("past").select(F.coalesce(F.avg("seats_sold"), F.lit(0.0))).scalar()
    own = F.when(F.col("past"), F.col("seats_sold")).otherwise(0)
    others = F.coalesce("_n", F.lit(0)) - F.col("past").cast("int")
    return base.join(history, "movie_id", "left").select(
        "showtime_id", "show_date", "past", "seats_sold", "early", "hall_seats",
        F.greatest(F.col("early") - 10, F.lit(0.0)).alias("early_large"),
        ((F.coalesce("_sum", F.lit(0)) - own + PRIOR_SHOWS * overall) / (others + PRIOR_SHOWS))
        .alias("movie_usual"),
    )


@dataclass
class Forecast:
    """``shows`` has a row per show from the cutoff on; ``error`` one row with
    the mean absolute error of the forecast and of always saying the mean."""

    shows: DataFrame
    error: DataFrame


def forecast_demand(t: Tables, folder: str, cutoff=DEFAULT_CUTOFF, as_of=None) -> Forecast:
    """Learn from the shows before ``cutoff`` and forecast the others.

    The features are written to ``folder`` once, and the learned model and its
    error over the shows already played are kept beside them.  Without any
    past show there is nothing to learn, and the forecast is the seats sold
    three days ahead.
    """
    spark = t.spark
    show_features(t, cutoff).write.mode("overwrite").parquet(f"{folder}/features")
    features = spark.read.parquet(f"{folder}/features")
    past, coming = features.filter("past"), features.filter("NOT past")
    if past.isEmpty():
        guessed = coming.withColumn("prediction", F.col("early"))
    else:
        learner = LinearRegression(labelCol="seats_sold", loss="huber", regParam=0.001)
        model = Pipeline(stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"), learner]).fit(past)
        model.write().overwrite().save(f"{folder}/model")
        guessed = PipelineModel.load(f"{folder}/model").transform(coming)
    forecast = F.least(F.greatest("prediction", F.lit(0.0)), F.col("hall_seats"))
    shows = guessed.select("showtime_id", "show_date", "seats_sold", forecast.alias("forecast"))
    usual = past.select(F.avg("seats_sold")).scalar()
    shows.filter(F.col("show_date") < date_lit(as_datetime(as_of))).agg(
        F.avg(F.abs(F.col("forecast") - F.col("seats_sold"))).alias("forecast_error"),
        F.avg(F.abs(usual - F.col("seats_sold"))).alias("mean_error"),
    ).write.mode("overwrite").parquet(f"{folder}/error")
    return Forecast(shows.drop("show_date"), spark.read.parquet(f"{folder}/error"))
