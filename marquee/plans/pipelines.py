"""Multi-step jobs that write their results: table loading with schema
checks, the data-quality scan, snapshot copies and schedule maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import quality, scheduling
from marquee.session import work_dir
from marquee.sources.snapshot import publish_tables
from marquee.sources.tables import load_tables, table_row_counts


def load_cinema_tables(spark: SparkSession, location: str) -> DataFrame:
    """Read all twelve tables with their declared schemas (failing on any
    stored column that is missing or of another type), expose them as
    temporary views, and report the rows read per table."""
    t = load_tables(spark, location, verify=True)
    t.register_views()
    return table_row_counts(t)


def check_constraints(spark: SparkSession, location: str, folder: str | None = None) -> DataFrame:
    """Write the violations table and its count per table and rule to a fresh
    folder; returns the violations read back."""
    t = load_tables(spark, location)
    target = work_dir(spark, "violations", folder)
    quality.check_constraints(t).write.mode("overwrite").parquet(f"{target}/violations")
    violations = spark.read.parquet(f"{target}/violations")
    quality.violation_summary(violations).write.mode("overwrite").parquet(f"{target}/summary")
    return violations


def write_table_snapshot(spark: SparkSession, location: str, folder: str | None = None) -> DataFrame:
    """Copy every table except the request log to a new folder, as a version
    that readers see once all its tables are complete (``Versions(...).read``);
    reports the rows written per table."""
    t = load_tables(spark, location)
    return publish_tables(t, work_dir(spark, "snapshot", folder), [n for n in t.names() if n != "commands"])


def schedule_maintenance(spark: SparkSession, location: str, folder: str | None = None) -> DataFrame:
    """Expire past shows and fill empty horizon days, writing the new
    ``showtimes`` to a new folder; returns the written table."""
    t = load_tables(spark, location)
    new = scheduling.schedule_maintenance(t)
    target = work_dir(spark, "showtimes", folder)
    new.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select(
        "id", "movie_id", "hall_id", "show_date", "start_time", "end_time", "is_active"
    )
