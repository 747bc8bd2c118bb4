"""Duplicates, quarantines and reconciliation of the log against a re-send.

Grouping on all compared columns treats NULL as equal to NULL, so exact
duplicate detection and two-sided reconciliation need no null-safe joins:
both sides are tagged, unioned and counted in one aggregate, which Spark
combines map-side before the shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.time import parse_wall_time
from footfall.operators.activity import with_arrival_lag
from footfall.operators.common import PARSED_LOG_SQL
from footfall.sources.schemas import INTERACTION_COLUMNS

# Columns that identify a logged action; ingest_time only records its arrival.
CONTENT_COLUMNS = ["user_id", "timestamp", "action_type", "page_id", "duration_ms", "app_version"]

# The re-sent week: starts from this time up to, not including, the end.
RESEND_WINDOW = (_dt.datetime(2023, 6, 5), _dt.datetime(2023, 6, 12))


def in_window(ts_col: str, start: _dt.datetime, end: _dt.datetime):
    """True when the parsed start lies in [start, end); NULL start gives NULL."""
    t = parse_wall_time(ts_col)
    lo = F.lit(start.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    hi = F.lit(end.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return (t >= lo) & (t < hi)


def duplicate_interactions(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct rows occurring at least twice over all columns, with their number of copies."""
    cols = columns or list(log.columns)
    return log.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def dedupe_interactions(log: DataFrame, content: list[str] = CONTENT_COLUMNS) -> DataFrame:
    """One row per distinct action content, keeping the first arrival and the number of copies."""
    return log.groupBy(*content).agg(
        F.min("ingest_time").alias("ingest_time"), F.count(F.lit(1)).alias("copies")
    )


def duplicate_metadata_keys(users: DataFrame, key: str = "user_id") -> DataFrame:
    """Users with two or more extract rows: rows and distinct attribute versions."""
    attrs = [c for c in users.columns if c != key]
    return (
        users.groupBy(key)
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(F.struct(*attrs)).alias("variants"))
        .where(F.col("row_count") >= 2)
    )


def split_invalid_timestamps(log: DataFrame, ts_col: str = "timestamp") -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined): rows whose start is missing or unreadable go aside with a reason."""
    ok = parse_wall_time(ts_col).isNotNull()
    clean = log.where(ok)
    quarantined = log.where(~ok).withColumn(
        "reason", F.when(F.col(ts_col).isNull(), F.lit("missing")).otherwise(F.lit("unparseable"))
    )
    return clean, quarantined


def split_late_rows(log: DataFrame, limit_seconds: int = 172_800, ts_col: str = "timestamp") -> tuple[DataFrame, DataFrame]:
    """(on_time, late): rows that reached the collector more than ``limit_seconds`` after their start.

    Rows with a missing start stay on the on-time side; the late side
    carries ``lag_seconds``.
    """
    lagged = with_arrival_lag(log, ts_col)
    late = F.coalesce(F.col("lag_seconds") > limit_seconds, F.lit(False))
    return lagged.where(~late).drop("lag_seconds"), lagged.where(late)


def table_diff(
    left: DataFrame,
    right: DataFrame,
    columns: list[str] = CONTENT_COLUMNS,
    left_label: str = "log_only",
    right_label: str = "redelivery_only",
) -> DataFrame:
    """Tuples present more often on one side, labelled by side, with the surplus copies."""
    tagged = left.select(*columns, F.lit(1).alias("_a"), F.lit(0).alias("_b")).unionByName(
        right.select(*columns, F.lit(0).alias("_a"), F.lit(1).alias("_b"))
    )
    counts = tagged.groupBy(*columns).agg(F.sum("_a").alias("_a"), F.sum("_b").alias("_b"))
    return counts.where(F.col("_a") != F.col("_b")).select(
        F.when(F.col("_a") > F.col("_b"), F.lit(left_label)).otherwise(F.lit(right_label)).alias("side"),
        *columns,
        F.abs(F.col("_a") - F.col("_b")).cast("long").alias("copies"),
    )


def resend_diff(
    log: DataFrame,
    resend: DataFrame,
    window: tuple[_dt.datetime, _dt.datetime] = RESEND_WINDOW,
    ts_col: str = "timestamp",
) -> DataFrame:
    """Reconcile the re-sent window against the log's rows of the same window."""
    lo, hi = window
    inside = F.coalesce(in_window(ts_col, lo, hi), F.lit(False))
    return table_diff(log.where(inside), resend.where(inside))


def merge_resend(
    log: DataFrame,
    resend: DataFrame,
    window: tuple[_dt.datetime, _dt.datetime] = RESEND_WINDOW,
    ts_col: str = "timestamp",
) -> DataFrame:
    """The log with its rows of the window replaced by every re-sent row.

    Log rows with a missing start are kept even if they belong to the
    window; all columns pass unchanged.
    """
    lo, hi = window
    keep = ~F.coalesce(in_window(ts_col, lo, hi), F.lit(False))
    cols = [c for c in INTERACTION_COLUMNS if c in log.columns] or list(log.columns)
    return log.where(keep).select(*cols).unionByName(resend.select(*cols))


# Reference SQL (DuckDB) for the tests.
_LOG_COLS = 'user_id, "timestamp", action_type, page_id, duration_ms, app_version, ingest_time'
_CONTENT = 'user_id, "timestamp", action_type, page_id, duration_ms, app_version'

DUPLICATE_INTERACTIONS_SQL = (
    "SELECT " + _LOG_COLS + ", count(*) AS copies FROM user_interactions GROUP BY ALL HAVING count(*) >= 2"
)

DEDUPE_INTERACTIONS_SQL = (
    "SELECT " + _CONTENT + ", min(ingest_time) AS ingest_time, count(*) AS copies FROM user_interactions GROUP BY ALL"
)

DUPLICATE_METADATA_KEYS_SQL = """
SELECT user_id, count(*) AS row_count,
       count(DISTINCT (join_date, country, device_type, subscription_type)) AS variants
FROM user_metadata GROUP BY user_id HAVING count(*) >= 2"""

INVALID_TIMESTAMP_QUARANTINE_SQL = (
    "WITH " + PARSED_LOG_SQL + " SELECT " + _LOG_COLS
    + """, CASE WHEN "timestamp" IS NULL THEN 'missing' ELSE 'unparseable' END AS reason
FROM parsed WHERE start_time IS NULL"""
)

_RESEND_PARSED = PARSED_LOG_SQL.replace("parsed AS", "parsed_resend AS").replace(
    "FROM user_interactions", "FROM interaction_redelivery"
)
_IN_WEEK = "start_time >= TIMESTAMP '2023-06-05 00:00:00' AND start_time < TIMESTAMP '2023-06-12 00:00:00'"

TABLE_DIFF_SQL = (
    "WITH " + PARSED_LOG_SQL + ", " + _RESEND_PARSED + """,
tagged AS (
  SELECT """ + _CONTENT + ", 1 AS a, 0 AS b FROM parsed WHERE " + _IN_WEEK + """
  UNION ALL
  SELECT """ + _CONTENT + ", 0, 1 FROM parsed_resend WHERE " + _IN_WEEK + """
),
counts AS (SELECT """ + _CONTENT + """, sum(a) AS a, sum(b) AS b FROM tagged GROUP BY ALL)
SELECT CASE WHEN a > b THEN 'log_only' ELSE 'redelivery_only' END AS side, """ + _CONTENT + """,
       CAST(abs(a - b) AS BIGINT) AS copies
FROM counts WHERE a <> b"""
)

MERGE_REDELIVERY_SQL = (
    "WITH " + PARSED_LOG_SQL + " SELECT " + _LOG_COLS + " FROM parsed WHERE start_time IS NULL OR NOT ("
    + _IN_WEEK + ") UNION ALL SELECT " + _LOG_COLS + " FROM interaction_redelivery"
)
