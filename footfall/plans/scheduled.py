"""The batch job on a schedule: each run takes the log rows that arrived since the last one.

Rows are kept by run and start day, and sessions as pieces, one set per user and
day. A run reads again only what its rows touch: the users of their days and
months, and the actions of their days. The pieces of other days stay where earlier
runs wrote them. Late rows and re-sends may thus change any earlier day, month or
session.

All that a run writes goes to places of its own. One row in ``commits`` then makes
its four outputs the current ones, together. A run that breaks off has changed
nothing, and a run whose label is committed already isn't counted again.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.activity import daily_active_users, monthly_active_users
from footfall.operators.common import MIN_LONG, PARSED_LOG_SQL, USER_ORDER_SQL, start_date
from footfall.operators.enrich import enrich
from footfall.operators.quality import require_columns
from footfall.operators.sessions import report_from_pieces, session_pieces
from footfall.plans.batch import OUTPUTS
from footfall.plans.storage import read_rows, stored, temporary_steps

_COMMITS = "number long, run string, folder string, days array<date>"


def _with_untouched(spark: SparkSession, new: DataFrame, old: str | None, touched: str) -> DataFrame:
    """new and those rows of the stored table that it doesn't replace."""
    return new if old is None else new.unionByName(spark.read.parquet(old).where(f"not ({touched})"))


def _current_pieces(spark: SparkSession, path: str, written: list[tuple[str, list[_dt.date]]]) -> DataFrame:
    """The session pieces of each day from the latest of the runs (folder, days), given in order, that wrote it."""
    latest = {(day - _dt.date(1970, 1, 1)).days: folder for folder, days in written for day in days}
    latest[MIN_LONG] = written[-1][0]  # actions without a start are in every run's pieces
    cells = spark.createDataFrame([(folder, cell) for cell, folder in latest.items()], "run string, __c1 long")
    return spark.read.parquet(f"{path}/session_pieces").join(F.broadcast(cells), ["run", "__c1"]).drop("run")


def run_scheduled(
    spark: SparkSession, arrived: DataFrame, users: DataFrame, path: str, run: str, run_ts: _dt.datetime | None = None
) -> None:
    """Bring the four outputs under ``path`` up to date with the rows of one run.

    ``run`` names the run; its rows count once, however often it is repeated.
    Each output equals what the batch job writes from all rows so far; rows of
    days and months that stay as they were keep their audit stamps. The enriched log
    gets the new rows only, so ``users`` should be the same for all runs. The
    session report is written as a whole, from the stored pieces.
    """
    require_columns({"user_interactions": arrived, "user_metadata": users})
    commits = sorted(read_rows(spark, f"{path}/commits"))
    if run in {c.run for c in commits}:
        return
    run_ts = run_ts or _dt.datetime.now(_dt.timezone.utc)
    folder = f"run-{uuid.uuid4().hex}"
    last = f"{path}/{commits[-1].folder}" if commits else None

    by_day = arrived.withColumn("day", start_date()).hint("rebalance", "day")
    by_day.write.partitionBy("day").parquet(f"{path}/log/run={folder}")
    log = spark.read.parquet(f"{path}/log").where(F.col("run").isin([folder, *(c.folder for c in commits)]))
    log = log.withColumn("day", F.col("day").cast("date"))
    new = log.where(F.col("run") == folder)
    days = sorted(r.day for r in new.where("day is not null").select("day").distinct().collect())  # calendar days, so a short list
    months = sorted({d.replace(day=1) for d in days})

    def among(column: str, dates: list[_dt.date]) -> str:
        listed = ", ".join(f"date'{d}'" for d in dates) or "null"
        return f"({column} is null or coalesce({column} in ({listed}), false))"

    def write(df: DataFrame, name: str) -> None:
        df.write.parquet(f"{path}/{folder}/{name}")

    def daily() -> None:
        counts = daily_active_users(log.where(among("day", days)), run_ts)
        write(_with_untouched(spark, counts, last and f"{last}/daily_active_users", among("interaction_date", days)), "daily_active_users")

    def monthly() -> None:
        counts = monthly_active_users(log.where(among("trunc(day, 'month')", months)), run_ts)
        touched = among("make_date(year, month, 1)", months)
        write(_with_untouched(spark, counts, last and f"{last}/monthly_active_users", touched), "monthly_active_users")

    def sessions() -> None:
        pieces = session_pieces(log.where(among("day", days)).select(arrived.columns))
        pieces.write.parquet(f"{path}/session_pieces/run={folder}")
        written = [*((c.folder, c.days) for c in commits), (folder, days)]
        write(report_from_pieces(_current_pieces(spark, path, written), run_ts), "session_report")

    def enriched() -> None:
        write(enrich(new.select(arrived.columns), users), "enriched_interactions")

    with temporary_steps(spark), ThreadPoolExecutor(max_workers=4) as pool:
        for job in [pool.submit(copy_context().run, step) for step in (sessions, enriched, daily, monthly)]:
            job.result()
    commit = spark.createDataFrame([(len(commits) + 1, run, folder, days)], _COMMITS)
    commit.coalesce(1).write.mode("append").parquet(f"{path}/commits")


def read_scheduled(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The four current outputs by name; none before the first run."""
    folders = [f"{path}/{c.folder}" for c in sorted(read_rows(spark, f"{path}/commits"))]
    if not folders:
        return {}
    current = {name: spark.read.parquet(f"{folders[-1]}/{name}") for name in OUTPUTS if name != "enriched_interactions"}
    return current | {"enriched_interactions": spark.read.parquet(*(f"{f}/enriched_interactions" for f in folders))}


def run_by_month(spark: SparkSession, log: DataFrame, users: DataFrame, path: str) -> DataFrame:
    """One run per calendar month of arrival, in time order: (run_month, output, rows) stored after each.

    The log is dealt out to its months once, so no run reads the rows of others.
    """
    rows = []
    with temporary_steps(spark):
        arrivals = stored(log.withColumn("run_month", F.to_date(F.trunc("ingest_time", "month"))), "arrivals", by="run_month")
        for (start,) in sorted(arrivals.select("run_month").distinct().collect()):
            run_scheduled(spark, arrivals.where(F.col("run_month") == F.lit(start)).drop("run_month"), users, path, str(start))
            rows += [(start, name, table.count()) for name, table in read_scheduled(spark, path).items()]
    return spark.createDataFrame(rows, "run_month date, output string, rows long")


# Reference SQL (DuckDB) for the tests: each run's counts from all rows that had arrived by then.
SCHEDULED_RUN_SQL = (
    "WITH "
    + PARSED_LOG_SQL
    + """,
runs AS (SELECT DISTINCT CAST(date_trunc('month', ingest_time) AS DATE) AS run_month FROM parsed),
so_far AS (
  SELECT r.run_month, p.*, CAST(epoch(start_time) AS BIGINT) AS start_second,
         CAST(epoch(start_time) AS BIGINT) + CAST(trunc(duration_ms / 1000.0) AS BIGINT) AS end_second
  FROM parsed p JOIN runs r ON date_trunc('month', p.ingest_time) <= r.run_month
),
ranked AS (SELECT *, row_number() OVER ("""
    + USER_ORDER_SQL.replace("PARTITION BY user_id", "PARTITION BY run_month, user_id")
    + """) AS rn FROM so_far),
gaps AS (
  SELECT *, start_second - lag(end_second) OVER (PARTITION BY run_month, user_id ORDER BY rn) AS gap,
         lag(end_second) OVER (PARTITION BY run_month, user_id ORDER BY rn) AS previous_end
  FROM ranked
)
SELECT run_month, 'daily_active_users' AS output, count(DISTINCT coalesce(CAST(start_time AS DATE), DATE '0001-01-01')) AS rows FROM so_far GROUP BY 1
UNION ALL SELECT run_month, 'monthly_active_users', count(DISTINCT coalesce(date_trunc('month', start_time), DATE '0001-01-01')) FROM so_far GROUP BY 1
UNION ALL SELECT run_month, 'session_report', count_if(previous_end IS NULL OR coalesce(gap = 0 OR gap > 1200, false)) FROM gaps GROUP BY 1
UNION ALL SELECT r.run_month, 'enriched_interactions', count(m.user_id)
  FROM runs r LEFT JOIN (so_far s JOIN user_metadata m ON s.user_id = m.user_id) ON r.run_month = s.run_month GROUP BY 1"""
)
