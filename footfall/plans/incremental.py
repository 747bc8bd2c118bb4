"""Stored-table maintenance: re-send merges, incremental DAU and last-seen upserts.

The stored log keeps its rows partitioned by ``source`` and ``day``: the first
load is ``base``, and every re-send of a time window is a source of its own.
One row in ``resends`` then commits the re-send. Reading the log drops the rows
that later re-sends replace: those that start in a later window, and all rows
of an earlier re-send of the same window. So a re-send that is applied again
changes nothing, an empty one leaves its window empty, one that breaks off
counts for nothing, and no file is ever rewritten.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.time import parse_wall_time
from footfall.operators.activity import daily_active_users
from footfall.operators.common import PARSED_LOG_SQL, START_TIME_SQL
from footfall.plans.storage import commit_version, read_rows
from footfall.sources.schemas import INTERACTION_COLUMNS

_TIME = "%Y-%m-%d %H:%M:%S"
_RESENDS = "number long, source string, low string, high string"
Span = tuple[_dt.datetime, _dt.datetime]


def _with_day(df: DataFrame, ts_col: str) -> DataFrame:
    return df.withColumn("day", F.to_date(parse_wall_time(ts_col)))


def store_log(log: DataFrame, path: str, ts_col: str = "timestamp") -> None:
    """Write the log as the base of a stored log, replacing the folder."""
    (
        _with_day(log, ts_col)
        .withColumn("source", F.lit("base"))
        .hint("rebalance", "day")
        .write.mode("overwrite")
        .partitionBy("source", "day")
        .parquet(f"{path}/rows")
    )
    # A new base starts without re-sends.
    log.sparkSession.createDataFrame([], _RESENDS).write.mode("overwrite").parquet(f"{path}/resends")


def apply_resend(resend: DataFrame, path: str, window: Span, ts_col: str = "timestamp") -> None:
    """Replace the window in the stored log by the re-sent rows, in one commit."""
    spark = resend.sparkSession
    source = f"resend-{uuid.uuid4().hex}"
    rows = _with_day(resend, ts_col).withColumn("source", F.lit(source)).hint("rebalance", "day")
    rows.write.mode("append").partitionBy("source", "day").parquet(f"{path}/rows")
    number = len(read_rows(spark, f"{path}/resends")) + 1
    commit = spark.createDataFrame([(number, source, *(t.strftime(_TIME) for t in window))], _RESENDS)
    commit.coalesce(1).write.mode("append").parquet(f"{path}/resends")


def read_stored_log(spark: SparkSession, path: str, ts_col: str = "timestamp", keep_day: bool = False) -> DataFrame:
    """The stored log with every re-sent window applied."""
    stored = spark.read.parquet(f"{path}/rows")
    resends = sorted(read_rows(spark, f"{path}/resends"))
    start, source = parse_wall_time(ts_col), F.col("source")
    keep, later, replaced = F.lit(False), F.lit(False), set()
    for r in reversed(resends):
        if (r.low, r.high) not in replaced:
            keep = keep | ((source == r.source) & ~later)
            inside = (start >= F.lit(r.low).cast("timestamp_ntz")) & (start < F.lit(r.high).cast("timestamp_ntz"))
            later = later | F.coalesce(inside, F.lit(False))
            replaced.add((r.low, r.high))
    out = stored.where(keep | ((source == "base") & ~later))
    cols = [c for c in INTERACTION_COLUMNS if c in out.columns]
    return out.select(*cols, *(["day"] if keep_day else []))


def store_daily_active_users(log: DataFrame, path: str) -> None:
    """Write daily active users partitioned by date, replacing the folder."""
    (
        daily_active_users(log)
        .select("interaction_date", "dau")
        .write.mode("overwrite")
        .partitionBy("interaction_date")
        .parquet(path)
    )


def read_daily_active_users(spark: SparkSession, path: str) -> DataFrame:
    """The stored daily actives; a NULL count marks a day that a refresh left without rows."""
    return spark.read.parquet(path).where(F.col("dau").isNotNull()).select("interaction_date", "dau")


def refresh_daily_active_users(spark: SparkSession, log_path: str, dau_path: str, window: Span) -> None:
    """Recompute daily active users for the days that re-sends of the window touch.

    These are the window's days, the NULL day, and the days of rows that any
    re-send of the window brought. Only their partitions of the stored log are
    read, and only their partitions of the stored table are rewritten.
    """
    low, high = (t.strftime(_TIME) for t in window)
    sources = [r.source for r in read_rows(spark, f"{log_path}/resends") if (r.low, r.high) == (low, high)]
    brought = spark.read.parquet(f"{log_path}/rows").where(F.col("source").isin(sources)).select("day").distinct()
    last = (window[1] - _dt.timedelta(microseconds=1)).date()
    span = {window[0].date() + _dt.timedelta(days=k) for k in range((last - window[0].date()).days + 1)}
    days = sorted(span | {r.day for r in brought.collect() if r.day is not None})  # calendar days, so a short list
    touched = read_stored_log(spark, log_path, keep_day=True).where(F.col("day").isNull() | F.col("day").isin(days)).drop("day")
    listed = spark.createDataFrame([(d,) for d in [None, *days]], "day date")
    counts = daily_active_users(touched).select("interaction_date", "dau")
    (
        listed.join(counts, F.col("day").eqNullSafe(F.col("interaction_date")), "left")
        .select("dau", F.col("day").alias("interaction_date"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("interaction_date")
        .parquet(dau_path)
    )


def last_seen_batch(batch: DataFrame, user_col: str = "user_id", ts_col: str = "timestamp") -> DataFrame:
    """Per user of one batch: first and last valid start, latest ingest time."""
    start = parse_wall_time(ts_col)
    return (
        batch.where(F.col(user_col).isNotNull())
        .select(F.col(user_col).alias("user_id"), start.alias("_s"), F.col("ingest_time"))
        .groupBy("user_id")
        .agg(
            F.min("_s").alias("first_seen"),
            F.max("_s").alias("last_seen"),
            F.max("ingest_time").alias("last_ingest_time"),
        )
    )


def _merged_last_seen(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.max("last_ingest_time").alias("last_ingest_time")
    )


def upsert_last_seen(spark: SparkSession, path: str, batch: DataFrame) -> DataFrame:
    """Add one batch to the per-user last-seen table, in one commit; return the table.

    A batch writes one row for each of its users and reads nothing stored. Reading
    takes the least first start, greatest last start and greatest ingest time
    per user, so repeating a batch or changing the order gives the same table.
    """
    commit_version(last_seen_batch(batch), path)
    return read_last_seen(spark, path)


def read_last_seen(spark: SparkSession, path: str) -> DataFrame:
    """The last-seen table with all committed batches."""
    return _merged_last_seen(spark.read.parquet(*(f"{path}/data/{c.folder}" for c in sorted(read_rows(spark, f"{path}/commits")))))


# Reference SQL (DuckDB) for the tests.
_MERGED_LOG = (
    "WITH " + PARSED_LOG_SQL + """,
merged AS (
  SELECT user_id, "timestamp", ingest_time FROM parsed
  WHERE start_time IS NULL
     OR NOT (start_time >= TIMESTAMP '2023-06-05 00:00:00' AND start_time < TIMESTAMP '2023-06-12 00:00:00')
  UNION ALL SELECT user_id, "timestamp", ingest_time FROM interaction_redelivery
)"""
)

INCREMENTAL_DAU_REFRESH_SQL = (
    _MERGED_LOG
    + """,
merged_parsed AS (SELECT *, """
    + START_TIME_SQL
    + """ AS start_time FROM merged)
SELECT CAST(start_time AS DATE) AS interaction_date, count(DISTINCT user_id) AS dau
FROM merged_parsed GROUP BY 1"""
)

USER_LAST_SEEN_UPSERT_SQL = (
    "WITH "
    + PARSED_LOG_SQL
    + ", "
    + PARSED_LOG_SQL.replace("parsed AS", "parsed_resend AS").replace("FROM user_interactions", "FROM interaction_redelivery")
    + """,
both_batches AS (
  SELECT user_id, start_time, ingest_time FROM parsed
  UNION ALL SELECT user_id, start_time, ingest_time FROM parsed_resend
)
SELECT user_id, min(start_time) AS first_seen, max(start_time) AS last_seen, max(ingest_time) AS last_ingest_time
FROM both_batches WHERE user_id IS NOT NULL GROUP BY user_id"""
)
