"""The batch job: load both inputs, check them, publish four tables.

Steps, each a Spark job over lazily read inputs:

1. Read the interaction log and the user extract (Parquet by path, or CSV
   with declared column types).
2. Stop with one error naming every missing required column.
3. Write the quality report (presence, NULL counts, repeated user ids)
   beside the outputs; failed NULL or uniqueness checks do not stop the
   run unless ``strict`` is set, in which case nothing is written.
4. Write daily and monthly active users, the session report and the
   enriched log, each replacing its folder.  All audit columns of one run
   carry the same run time.

The log is read once per output with only the columns that output needs;
Parquet column pruning and the map-side partial aggregates keep the extra
passes cheap, while caching a log of this size would not fit in memory.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.activity import daily_active_users, monthly_active_users
from footfall.operators.enrich import enrich
from footfall.operators.quality import quality_report, require_columns
from footfall.operators.sessions import GRID_SECONDS, SESSION_SUMMARY_CTE_SQL, session_report
from footfall.plans.storage import temporary_steps
from footfall.sources.files import read_csv, read_parquet, write_parquet
from footfall.sources.schemas import INTERACTIONS_SCHEMA, METADATA_SCHEMA

OUTPUTS = ("daily_active_users", "monthly_active_users", "session_report", "enriched_interactions")


def run_batch_on(
    spark: SparkSession,
    log: DataFrame,
    users: DataFrame,
    out_dir: str,
    run_ts: _dt.datetime | None = None,
    strict: bool = False,
    join_strategy: str = "auto",
    grid_seconds: int = GRID_SECONDS,
    parallel_writes: int = 4,
) -> DataFrame:
    """Run the checks and write the four outputs under ``out_dir``; return rows written per output.

    The four writes are independent Spark jobs; up to ``parallel_writes`` of
    them are submitted at once so that small outputs do not wait behind the
    session report and the enriched log.  Any failed write is raised.  Nothing
    but the outputs and the quality report stays behind.
    """
    require_columns({"user_interactions": log, "user_metadata": users})
    run_ts = run_ts or _dt.datetime.now(_dt.timezone.utc)
    report = quality_report(spark, log, users, strict=strict)
    write_parquet(report, f"{out_dir}/quality_report")

    with temporary_steps(spark):
        outputs = {
            "daily_active_users": daily_active_users(log.select("user_id", "timestamp"), run_ts),
            "monthly_active_users": monthly_active_users(log.select("user_id", "timestamp"), run_ts),
            "session_report": session_report(log, run_ts=run_ts, grid_seconds=grid_seconds),
            "enriched_interactions": enrich(log, users, strategy=join_strategy),
        }
        with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
            pending = [pool.submit(write_parquet, df, f"{out_dir}/{name}") for name, df in outputs.items()]
            for job in pending:
                job.result()

    counts = [
        spark.read.parquet(f"{out_dir}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "rows")
        for name in OUTPUTS
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def run_batch(
    spark: SparkSession,
    log_path: str,
    users_path: str,
    out_dir: str,
    run_ts: _dt.datetime | None = None,
    strict: bool = False,
    input_format: str = "parquet",
    join_strategy: str = "auto",
    grid_seconds: int = GRID_SECONDS,
    parallel_writes: int = 4,
) -> DataFrame:
    """Read both inputs by path (``parquet`` or ``csv``) and run the batch job."""
    if input_format == "parquet":
        log, users = read_parquet(spark, log_path), read_parquet(spark, users_path)
    elif input_format == "csv":
        log = read_csv(spark, log_path, INTERACTIONS_SCHEMA)
        users = read_csv(spark, users_path, METADATA_SCHEMA)
    else:
        raise ValueError(f"input_format must be 'parquet' or 'csv', got {input_format!r}")
    return run_batch_on(spark, log, users, out_dir, run_ts, strict, join_strategy, grid_seconds, parallel_writes)


# Reference SQL (DuckDB) for the tests: rows written per output.
ACTIVITY_BATCH_RUN_SQL = (
    "WITH "
    + SESSION_SUMMARY_CTE_SQL
    + """
SELECT 'daily_active_users' AS output, (SELECT count(DISTINCT CAST(start_time AS DATE)) + max(CASE WHEN start_time IS NULL THEN 1 ELSE 0 END) FROM parsed) AS rows
UNION ALL SELECT 'monthly_active_users', (SELECT count(*) FROM (SELECT DISTINCT year(start_time), month(start_time) FROM parsed))
UNION ALL SELECT 'session_report', (SELECT count(*) FROM summary)
UNION ALL SELECT 'enriched_interactions', (SELECT count(*) FROM user_interactions l JOIN user_metadata m ON l.user_id = m.user_id)"""
)
