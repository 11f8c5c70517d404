"""Data-quality scan: rows that break the schema's NOT NULL, length, key,
unique or reference rules.  Comparisons are exact (case and blanks count);
null references are not breaches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources.schemas import FOREIGN_KEYS, MAX_LENGTH, REQUIRED, UNIQUE_KEYS
from marquee.sources.tables import Tables

CHECKED_TABLES = (
    "seat_types", "halls", "seats", "movies", "users", "showtimes", "seat_holds", "bookings",
    "booking_seats", "payments", "audit_logs",
)


#: The tables that grow with every sale and sign-up.
GROWING = ("users", "bookings", "booking_seats", "payments", "audit_logs")


def _spread(df: DataFrame, table: str, key: list[str]) -> DataFrame:
    """The rows of a growing ``table`` by ``key`` in a fixed number of partitions.  They
    are otherwise joined by their compressed size, at which many millions of ids fit
    into one task.  Ids are short, so a quarter of the shuffle partitions will do."""
    if table not in GROWING:
        return df
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(1, partitions // 4), *key)


def repeated_keys(df: DataFrame, table: str, key: list[str]) -> DataFrame:
    """The values of ``key`` without nulls that more than one row of ``table`` has."""
    present = df.select(*key).dropna()
    return _spread(present, table, key).groupBy(*key).count().filter(F.col("count") > 1).drop("count")


def _breach(df: DataFrame, table: str, rule: str, column: str) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"), F.col("id").cast("string").alias("row_id"),
        F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
    )


def check_constraints(t: Tables, tables=CHECKED_TABLES) -> DataFrame:
    """One row per (table, row id, rule, column) breach, de-duplicated.

    Each rule is a filter, an aggregate or an anti join over one table, so
    every check scans only the columns it needs.  Duplicate keys are found
    with a grouped count and, other than ids, a semi join back.
    """
    parts: list[DataFrame] = []
    for name in tables:
        df = t[name]
        # NOT_NULL and TOO_LONG breaches of a table come from one scan: each
        # row yields an array of the rules it breaks, exploded into rows.
        checks = [
            F.when(F.col(c).isNull(), F.struct(F.lit("NOT_NULL").alias("rule"),
                                               F.lit(c).alias("column_name")))
            for c in REQUIRED.get(name, ())
        ] + [
            F.when(F.char_length(c) > limit, F.struct(F.lit("TOO_LONG").alias("rule"),
                                                      F.lit(c).alias("column_name")))
            for c, limit in MAX_LENGTH.get(name, {}).items()
        ]
        if checks:
            parts.append(
                df.select("id", F.explode(F.array_compact(F.array(*checks))).alias("b")).select(
                    F.lit(name).alias("table_name"), F.col("id").cast("string").alias("row_id"),
                    F.col("b.rule").alias("rule"), F.col("b.column_name").alias("column_name"),
                )
            )
        parts.append(_breach(repeated_keys(df, name, ["id"]), name, "DUPLICATE", "id"))
        for key in UNIQUE_KEYS.get(name, []):
            cols = list(key)
            rows = df.join(repeated_keys(df, name, cols), cols, "left_semi")
            parts.append(_breach(rows, name, "DUPLICATE", "+".join(cols)))
    for child, column, parent in FOREIGN_KEYS:
        if child not in tables or parent not in t:
            continue
        ids = t[parent].select(F.col("id").alias(column)).filter(F.col(column).isNotNull())
        orphans = t[child].filter(F.col(column).isNotNull()).join(
            _spread(ids, parent, [column]), column, "left_anti")
        parts.append(_breach(orphans, child, "FOREIGN_KEY", column))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def violation_summary(violations: DataFrame) -> DataFrame:
    """Count of breaches per table and rule."""
    return violations.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("violations"))


def _constraint_statements() -> str:
    parts = []
    for name in CHECKED_TABLES:
        for c in REQUIRED.get(name, ()):
            parts.append(f"SELECT '{name}', CAST(id AS VARCHAR), 'NOT_NULL', '{c}' "
                         f"FROM {name} WHERE {c} IS NULL")
        for c, limit in MAX_LENGTH.get(name, {}).items():
            parts.append(f"SELECT '{name}', CAST(id AS VARCHAR), 'TOO_LONG', '{c}' "
                         f'FROM {name} WHERE length("{c}") > {limit}')
        for key in [("id",), *UNIQUE_KEYS.get(name, [])]:
            cols = ", ".join(key)
            present = " AND ".join(f"{k} IS NOT NULL" for k in key)
            parts.append(
                f"SELECT '{name}', CAST(id AS VARCHAR), 'DUPLICATE', '{'+'.join(key)}' "
                f"FROM {name} WHERE {present} AND ({cols}) IN "
                f"(SELECT {cols} FROM {name} WHERE {present} GROUP BY {cols} HAVING count(*) > 1)"
            )
    for child, column, parent in FOREIGN_KEYS:
        parts.append(f"SELECT '{child}', CAST(id AS VARCHAR), 'FOREIGN_KEY', '{column}' "
                     f"FROM {child} WHERE {column} IS NOT NULL "
                     f"AND {column} NOT IN (SELECT id FROM {parent} WHERE id IS NOT NULL)")
    body = "\nUNION\n".join(parts)
    return f"SELECT DISTINCT * FROM (\n{body}\n) v(table_name, row_id, rule, column_name)"


# Every breach of the declared rules, as one statement over the tables
# registered as views (built from the same rule lists as the scan above).
CHECK_CONSTRAINTS_SQL = _constraint_statements()
