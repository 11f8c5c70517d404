"""Row numbers and running maxima keep large ids exact, however Spark plans them."""

import pytest
from pyspark.sql import functions as F

from marquee.functions.ordering import with_global_position, with_prefix_max

FIRST = 2**53 + 1


@pytest.fixture(params=["true", "false"])
def reuse(spark, request):
    """Whether Spark may run an exchange once for both sides of a join."""
    spark.conf.set("spark.sql.exchange.reuse", request.param)
    yield
    spark.conf.unset("spark.sql.exchange.reuse")


def test_many_rows_have_different_numbers(spark, reuse):
    df = spark.range(50_000).select(F.xxhash64("id").alias("key"), "id").repartition(7)
    rows = with_global_position(df, [F.col("key").asc()], "n").orderBy("key").select("n").collect()
    assert [r.n for r in rows] == list(range(1, 50_001))


def test_positions_and_large_ids(spark):
    df = spark.range(FIRST, FIRST + 500).select(
        "id", F.when(F.col("id") % 2 == 0, F.col("id")).alias("other")).repartition(7)
    rows = with_global_position(df, [F.col("id").desc()], "n").collect()
    assert {(r.id, r.other, r.n) for r in rows} == {
        (i, i if i % 2 == 0 else None, FIRST + 500 - i) for i in range(FIRST, FIRST + 500)}


def test_prefix_max(spark, reuse):
    values = [None, 5, 3, None, FIRST + 2, 9, FIRST + 4, 1]
    df = spark.createDataFrame(list(enumerate(values)), "at int, v bigint")
    got = {r.at: r.m for r in with_prefix_max(df, [F.col("at").asc()], "v", "m", 3).collect()}
    assert got == {i: max((v for v in values[:i] if v is not None), default=None)
                   for i in range(len(values))}
