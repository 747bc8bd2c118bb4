"""Data-quality checks: required columns, NULL counts, key uniqueness, table size.

Each check returns a report DataFrame, one row per checked column, instead
of a driver-side dict.  All NULL counts of one table come from a single
aggregate, and the uniqueness check shares one pass per table; the reports
are small, so callers may collect them.  ``strict`` turns failed checks
into one error that names every failing check.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.sources.schemas import REQUIRED_INTERACTION_COLUMNS, REQUIRED_METADATA_COLUMNS

# Required columns of each input, by table name.
REQUIRED_COLUMNS = {
    "user_interactions": REQUIRED_INTERACTION_COLUMNS,
    "user_metadata": REQUIRED_METADATA_COLUMNS,
}


class MissingColumnsError(ValueError):
    """Raised when inputs lack required columns; names every missing column."""


class QualityCheckError(ValueError):
    """Raised in strict mode when any quality check fails."""


def missing_columns(df: DataFrame, required: Sequence[str]) -> list[str]:
    """Required names absent from ``df`` (exact, case-sensitive)."""
    present = set(df.columns)
    return [c for c in required if c not in present]


def require_columns(tables: Mapping[str, DataFrame], required: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS) -> None:
    """Raise one error naming every missing required column of every table."""
    problems = []
    for name, cols in required.items():
        missing = missing_columns(tables[name], cols)
        if missing:
            problems.append(f"{name} is missing required columns: {missing}")
    if problems:
        raise MissingColumnsError("; ".join(problems))


def column_report(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    required: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS,
) -> DataFrame:
    """One row per required (table_name, column_name) with ``present``; reads no data."""
    rows = [
        (name, c, c in set(tables[name].columns))
        for name, cols in required.items()
        for c in cols
    ]
    return spark.createDataFrame(rows, "table_name string, column_name string, present boolean")


def null_counts(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """NULL values per column from one aggregate: table_name, column_name, null_count, passed.

    Empty text and unparseable text are values, not NULL.  Columns absent
    from the table are skipped.
    """
    cols = [c for c in columns if c in df.columns]
    if not cols:
        return df.sparkSession.createDataFrame([], "table_name string, column_name string, null_count bigint, passed boolean")
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stacked = counts.unpivot([], cols, "column_name", "null_count")
    return stacked.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("null_count").cast("long").alias("null_count"),
        (F.col("null_count") == 0).alias("passed"),
    )


def null_report(
    tables: Mapping[str, DataFrame],
    required: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS,
) -> DataFrame:
    """NULL counts of the required columns of every table."""
    parts = [null_counts(tables[name], name, cols) for name, cols in required.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def uniqueness(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """Rows against distinct values of one column, NULL counted as one value."""
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(F.struct(F.col(column))).alias("distinct_values"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        "row_count",
        "distinct_values",
        (F.col("row_count") == F.col("distinct_values")).alias("passed"),
    )


def _table_checks(df: DataFrame, table_name: str, columns: Sequence[str], unique: Sequence[str]) -> DataFrame:
    """NULL counts of ``columns`` and repeats of ``unique`` columns from one aggregate over the table."""
    present = [c for c in columns if c in df.columns]
    keyed = [c for c in unique if c in df.columns]
    aggs = [F.count_if(F.col(c).isNull()).alias(f"n:{c}") for c in present]
    aggs.append(F.count(F.lit(1)).alias("rows"))
    aggs += [F.count_distinct(F.struct(F.col(c))).alias(f"d:{c}") for c in keyed]
    stats = df.agg(*aggs)
    checks = [
        F.struct(F.lit(c).alias("column_name"), F.lit("no_nulls").alias("check"), F.col(f"`n:{c}`").cast("long").alias("failing"))
        for c in present
    ] + [
        F.struct(F.lit(c).alias("column_name"), F.lit("unique").alias("check"), (F.col("rows") - F.col(f"`d:{c}`")).alias("failing"))
        for c in keyed
    ]
    # One row of counts turned into one row per check, reading the aggregate once.
    rows = stats.select(F.explode(F.array(*checks)).alias("c")).select("c.*")
    return rows.select(F.lit(table_name).alias("table_name"), "column_name", "check", "failing")


def quality_report(
    spark: SparkSession,
    log: DataFrame,
    users: DataFrame,
    strict: bool = False,
    required: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS,
) -> DataFrame:
    """One report: presence, NULLs and uniqueness as (table_name, column_name, check, failing, passed).

    Each table is read by one aggregate that counts the NULLs of every
    required column and, for the user extract, the repeated user ids.  In
    strict mode every failed check is named in one ``QualityCheckError``;
    the report is then computed once, before anything is written.
    """
    tables = {"user_interactions": log, "user_metadata": users}
    unique = {"user_metadata": ["user_id"]}
    present = column_report(spark, tables, required).select(
        "table_name",
        "column_name",
        F.lit("present").alias("check"),
        F.when(F.col("present"), 0).otherwise(1).cast("long").alias("failing"),
    )
    report = present
    for name, cols in required.items():
        report = report.unionByName(_table_checks(tables[name], name, cols, unique.get(name, [])))
    report = report.withColumn("passed", F.col("failing") == 0)
    if strict:
        failed = report.where(~F.col("passed")).collect()
        if failed:
            names = ", ".join(f"{r.table_name}.{r.column_name} {r.check} ({r.failing})" for r in failed)
            raise QualityCheckError(f"failed quality checks: {names}")
    return report


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows and top-level columns of each table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB) for the tests.
CHECK_COLUMNS_SQL = """
SELECT * FROM (VALUES
  ('user_interactions', 'user_id', true), ('user_interactions', 'timestamp', true),
  ('user_interactions', 'action_type', true), ('user_interactions', 'page_id', true),
  ('user_interactions', 'duration_ms', true),
  ('user_metadata', 'user_id', true), ('user_metadata', 'join_date', true),
  ('user_metadata', 'country', true), ('user_metadata', 'device_type', true),
  ('user_metadata', 'subscription_type', true)
) AS t(table_name, column_name, present)"""

_NULLS = """
SELECT table_name, column_name, null_count, null_count = 0 AS passed FROM (
  SELECT 'user_interactions' AS table_name, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS null_count FROM user_interactions
  UNION ALL SELECT 'user_interactions', 'timestamp', count(*) FILTER (WHERE "timestamp" IS NULL) FROM user_interactions
  UNION ALL SELECT 'user_interactions', 'action_type', count(*) FILTER (WHERE action_type IS NULL) FROM user_interactions
  UNION ALL SELECT 'user_interactions', 'page_id', count(*) FILTER (WHERE page_id IS NULL) FROM user_interactions
  UNION ALL SELECT 'user_interactions', 'duration_ms', count(*) FILTER (WHERE duration_ms IS NULL) FROM user_interactions
  UNION ALL SELECT 'user_metadata', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM user_metadata
  UNION ALL SELECT 'user_metadata', 'join_date', count(*) FILTER (WHERE join_date IS NULL) FROM user_metadata
  UNION ALL SELECT 'user_metadata', 'country', count(*) FILTER (WHERE country IS NULL) FROM user_metadata
  UNION ALL SELECT 'user_metadata', 'device_type', count(*) FILTER (WHERE device_type IS NULL) FROM user_metadata
  UNION ALL SELECT 'user_metadata', 'subscription_type', count(*) FILTER (WHERE subscription_type IS NULL) FROM user_metadata
)"""

CHECK_NULLS_SQL = _NULLS

CHECK_UNIQUE_SQL = """
SELECT 'user_metadata' AS table_name, 'user_id' AS column_name, count(*) AS row_count,
       count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS distinct_values,
       count(*) = count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS passed
FROM user_metadata"""

QUALITY_REPORT_SQL = (
    "WITH presence AS (" + CHECK_COLUMNS_SQL + "), nulls AS (" + _NULLS + "), uniq AS (" + CHECK_UNIQUE_SQL + """)
SELECT table_name, column_name, 'present' AS "check", CAST(CASE WHEN present THEN 0 ELSE 1 END AS BIGINT) AS failing,
       present AS passed FROM presence
UNION ALL SELECT table_name, column_name, 'no_nulls', null_count, null_count = 0 FROM nulls
UNION ALL SELECT table_name, column_name, 'unique', row_count - distinct_values, row_count = distinct_values FROM uniq"""
)

TABLE_PROFILE_SQL = """
SELECT 'user_interactions' AS table_name, count(*) AS row_count, 7 AS column_count FROM user_interactions
UNION ALL SELECT 'user_metadata', count(*), 5 FROM user_metadata
UNION ALL SELECT 'interaction_redelivery', count(*), 7 FROM interaction_redelivery"""
