"""Global positions without a single-partition window.

``Window.orderBy`` with no partition moves every row into one task.  For
numbering a whole table in a total order we instead range-partition the
rows, number them inside each partition, and add the row count of all
earlier partitions (a table with one row per partition).

Rows and counts must come from the same partitioning, and range bounds are
sampled anew whenever Spark plans it.  The partitioned rows are therefore
written once to the shared work folder, and both sides read them from there.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.session import work_dir

_NOTHING = np.iinfo(np.int64).min


def _in_ranges(df: DataFrame, order: Sequence[Column], partitions: int | None) -> DataFrame:
    """The rows in range partitions, sorted, with their partition (``_pid``)
    and their place in it (``_local``, from 0)."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row = F.monotonically_increasing_id()  # partition and place, 33 bits for the place
    return (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_row", row)
        .withColumns({"_pid": F.shiftright("_row", 33),
                      "_local": F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))})
        .drop("_row")
    )


def _written(df: DataFrame) -> DataFrame:
    path = work_dir(df.sparkSession, "ordered")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _before(value: Column) -> Column:
    """An aggregate of ``value`` over all earlier partitions."""
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    return value.over(earlier)


def with_global_position(
    df: DataFrame, order: Sequence[Column], name: str = "position", partitions: int | None = None
) -> DataFrame:
    """Add ``name`` (1-based bigint) numbering ``df`` in the total order ``order``."""
    local = _written(_in_ranges(df, order, partitions))
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", F.coalesce(_before(F.sum("_n")), F.lit(0)).alias("_offset"))
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_local") + F.col("_offset") + 1)
        .drop("_pid", "_local", "_offset")
    )


def with_prefix_max(
    df: DataFrame, order: Sequence[Column], value: str, name: str = "prefix_max",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the largest ``value`` (a whole number or a time) among rows
    strictly earlier in the total order ``order`` (null for the first row).

    Same plan as ``with_global_position``: running maxima inside
    range partitions plus the maximum of all earlier partitions.
    """
    ranged = _in_ranges(df, order, partitions)

    def running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _NOTHING
        for batch in batches:
            column = batch.column(value)
            values = column.cast(pa.int64()).fill_null(_NOTHING).to_numpy(zero_copy_only=False)
            top = np.maximum.accumulate(np.concatenate([[best], values]))
            best = top[-1]
            before = pa.array(top[:-1], pa.int64(), mask=top[:-1] == _NOTHING)
            yield batch.append_column("_before", before.cast(column.type))

    local = _written(ranged.mapInArrow(running, T.StructType(
        [*ranged.schema.fields, T.StructField("_before", df.schema[value].dataType)])))
    tops = local.groupBy("_pid").agg(F.max(value).alias("_top"))
    offsets = tops.select("_pid", _before(F.max("_top")).alias("_earlier"))
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.greatest("_before", "_earlier"))
        .drop("_pid", "_local", "_before", "_earlier")
    )
