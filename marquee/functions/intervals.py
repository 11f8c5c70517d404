"""Half-open interval tests on show times.

Show times are ``HH:mm:ss`` strings, so text order is time order.  Counting
overlaps uses a sweep: within each (hall, date) the starts and ends of the
active shows are running-counted in time order, so the work grows with the
number of shows, never with the number of pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_overlaps(
    probes: DataFrame, shows: DataFrame, keys: tuple[str, ...] = ("hall_id", "show_date")
) -> DataFrame:
    """For each probe ``(pid, *keys, start, end)`` count the ``shows``
    ``(sid, *keys, start, end)`` with ``show.start < probe.end`` and
    ``show.end > probe.start``.

    count = #{start < p.end} - #{start < p.end and end <= p.start}.  For a
    well-formed show the second condition reduces to ``end <= p.start``, so one
    sweep over starts, ends and probes counts both.  The rare shows whose end
    is not after their start are matched on the keys, equal ones as one row.
    Returns ``pid`` and ``overlaps``; probes need ``start < end``.
    """
    k = list(keys)
    none = F.lit(None).cast("bigint")

    def moment(time: str, order: int, started: int = 0, ended: int = 0):
        return F.struct(F.col(time).alias("t"), F.lit(order).alias("o"),
                        F.lit(started).alias("started"), F.lit(ended).alias("ended"))

    # At equal times a probe's end comes first and its start last: shows that
    # only touch it do not overlap.
    start, good = moment("start", 1, started=1), F.col("end") > F.col("start")
    marks = shows.select(*k, none.alias("pid"), F.explode(
        F.when(good, F.array(start, moment("end", 1, ended=1))).otherwise(F.array(start))).alias("m"))
    asked = probes.select(*k, "pid", F.explode(
        F.array(moment("end", 0), moment("start", 2))).alias("m"))
    so_far = Window.partitionBy(*k).orderBy("t", "o").rowsBetween(Window.unboundedPreceding, 0)
    swept = (
        marks.unionByName(asked)
        .select(*k, "pid", "m.*")
        .select("pid", F.when(F.col("o") == 0, F.sum("started").over(so_far))
                .otherwise(-F.sum("ended").over(so_far)).alias("n"))
        .filter(F.col("pid").isNotNull())
    )
    bad = shows.filter(~good).groupBy(
        *k, F.col("start").alias("bs"), F.col("end").alias("be")).agg(F.count(F.lit(1)).alias("n"))
    before = (
        probes.join(bad, k)
        .filter((F.col("bs") < F.col("end")) & (F.col("be") <= F.col("start")))
        .select("pid", (-F.col("n")).alias("n"))
    )
    return swept.unionByName(before).groupBy("pid").agg(F.sum("n").alias("overlaps"))


def admit_in_order(
    proposals: DataFrame,
    keys: tuple[str, ...] = ("hall_id", "show_date"),
    order: tuple = (),
    blocked: DataFrame | None = None,
) -> DataFrame:
    """Greedy admission: per key group, in ``order``, admit a proposal
    ``(pid, *keys, start, end)`` unless it overlaps one admitted before it
    (or a ``blocked`` interval of the same group).  A rejected proposal never
    blocks later ones; a proposal whose end is not after its start is
    rejected as BAD_INTERVAL.

    A group's proposals are gathered in order and folded by one expression.  It
    carries the admitted intervals, which never overlap, so that they are
    bounded by the length of a day.  Returns ``pid``, ``admitted``, ``reason``.
    """
    taken = "array<struct<at:int,start:string,end:string>>"
    times = [F.col(c).cast("string").alias(c) for c in ("start", "end")]
    ordered = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    rows = proposals.select(*keys, F.struct(*ordered, "pid", *times).alias("_new"))
    if blocked is not None:
        rows = rows.unionByName(
            blocked.select(*keys, F.struct(F.lit(-1).alias("at"), *times).alias("_old")), allowMissingColumns=True)
    else:
        rows = rows.withColumn("_old", F.lit(None).cast("struct<at:int,start:string,end:string>"))
    groups = rows.groupBy(*keys).agg(
        F.array_sort(F.collect_list("_new")).alias("_new"), F.collect_list("_old").cast(taken).alias("_old"))

    def admit(admitted, x):
        free = ~F.exists(admitted, lambda a: (a["start"] < x["end"]) & (a["end"] > x["start"]))
        return F.when((x["end"] > x["start"]) & free, F.concat(admitted, F.array(x))).otherwise(admitted).cast(taken)

    numbered = F.transform("_new", lambda x, i: F.struct(
        i.cast("int").alias("at"), x["start"].alias("start"), x["end"].alias("end")))
    decided = groups.select("_new", F.aggregate(numbered, F.col("_old"), admit).alias("_admitted")).select(
        F.posexplode("_new").alias("_at", "_row"), F.col("_admitted.at").alias("_admitted"))
    admitted = F.array_contains("_admitted", F.col("_at"))
    return decided.select(
        F.col("_row.pid").alias("pid"), admitted.alias("admitted"),
        F.when(~F.coalesce(F.col("_row.end") > F.col("_row.start"), F.lit(False)), "BAD_INTERVAL")
        .when(~admitted, "OVERLAP").alias("reason"))
