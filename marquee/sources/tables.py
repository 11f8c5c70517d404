"""Typed scans of the ticketing tables and the immutable table bundle.

``load_tables`` reads each table from ``<location>/<name>.parquet`` (a file
or a folder of part files) with its declared schema.  The bundle is lazy:
a table is only scanned when an operator touches it, so column pruning and
filter pushdown reach the Parquet reader for every job.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.sources.schemas import ROLE_NAMES, SCHEMAS, TABLE_NAMES


class SchemaMismatch(ValueError):
    """A stored table does not have the declared column names and types."""


def _path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, location: str, name: str, verify: bool = False, fmt: str = "parquet"
) -> DataFrame:
    """Scan one table with its declared schema.

    With ``verify`` the stored schema (read from file footers only) must
    list exactly the declared columns with the declared types; a missing
    column or an incompatible type raises ``SchemaMismatch`` instead of
    silently loading nulls.
    """
    schema = SCHEMAS[name]
    path = _path(location, name) if fmt == "parquet" else f"{location.rstrip('/')}/{name}"
    if verify:
        stored = spark.read.format(fmt).load(path).schema
        got = {f.name: f.dataType for f in stored.fields}
        for field in schema.fields:
            if field.name not in got:
                raise SchemaMismatch(f"{name}: column {field.name} is missing")
            if got[field.name] != field.dataType:
                raise SchemaMismatch(
                    f"{name}.{field.name}: stored {got[field.name].simpleString()}, "
                    f"declared {field.dataType.simpleString()}"
                )
    return spark.read.schema(schema).format(fmt).load(path)


class Tables:
    """An immutable bundle of the ticketing tables.

    Tables come either from a storage location (scanned on first use) or
    from DataFrames given directly.  ``replace`` returns a new bundle, which
    is how table-changing jobs hand a new snapshot to the next job.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
        verify: bool = False,
    ) -> None:
        self.spark = spark
        self.location = location
        self.verify = verify
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        frames = self.__dict__["_frames"]
        if name not in frames:
            if self.location is None:
                raise KeyError(f"table {name} was not given")
            frames[name] = read_table(self.spark, self.location, name, self.verify)
        return frames[name]

    def __contains__(self, name: str) -> bool:
        return name in self._frames or (self.location is not None and name in SCHEMAS)

    def names(self) -> list[str]:
        return [n for n in TABLE_NAMES if n in self]

    def replace(self, **frames: DataFrame) -> Tables:
        merged = {**self._frames, **frames}
        return Tables(self.spark, self.location, merged, self.verify)

    def register_views(self, names: Iterable[str] | None = None) -> None:
        """Expose the tables (and ``roles``) as temporary views for SQL."""
        for n in names or self.names():
            self[n].createOrReplaceTempView(n)
        roles(self.spark).createOrReplaceTempView("roles")


def load_tables(spark: SparkSession, location: str, verify: bool = False) -> Tables:
    """Bundle of every table stored under ``location``."""
    return Tables(spark, location, verify=verify)


def roles(spark: SparkSession) -> DataFrame:
    """The fixed role dimension (three rows)."""
    schema = T.StructType(
        [T.StructField("id", T.LongType(), False), T.StructField("name", T.StringType(), False)]
    )
    return spark.createDataFrame(sorted(ROLE_NAMES.items()), schema)


def role_name(role_id) -> F.Column:
    """Role name of a role id column, null for ids outside the fixed set."""
    expr = F.lit(None).cast("string")
    for rid, name in sorted(ROLE_NAMES.items(), reverse=True):
        expr = F.when(role_id == F.lit(rid), F.lit(name)).otherwise(expr)
    return expr


def table_row_counts(tables: Tables, names: Iterable[str] = TABLE_NAMES) -> DataFrame:
    """One row per table: ``table_name`` and ``row_count`` of the rows read.

    Each count is a separate scan aggregated on the executors (Parquet
    counts come from footers); the union of the one-row results is small.
    """
    parts = [
        tables[n].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count"
        )
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Rows per table, over the tables registered as views (the request log included).
LOAD_CINEMA_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in TABLE_NAMES
)
