"""Load over time: the most users at work at once, and sessions per day under both session rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.common import wall_time_from_epoch
from footfall.operators.sessions import GRID_SECONDS, SESSION_SUMMARY_CTE_SQL, SESSION_SUMMARY_MERGED_CTE_SQL, sessionized, sessions_per_day
from footfall.streaming.jobs import STREAMING_SESSIONS_SQL

_DAY = 86_400


def peak_concurrent_users(log: DataFrame, grid_seconds: int = GRID_SECONDS) -> DataFrame:
    """Per day, the most users at work in one second, and the first second with that many.

    A user is at work from the start of a session (by true idle time) to its
    end.  Sessions of one user never overlap, so counting sessions counts
    users.  Starts and ends are summed per second before the running count,
    which sees at most one row per second of a day.
    """
    rows = sessionized(log.select("user_id", "timestamp", "duration_ms"), "merged", grid_seconds=grid_seconds)
    held = F.floor(F.greatest(F.coalesce(F.col("duration_ms").cast("long"), F.lit(0)), F.lit(0)) / 1000)
    spans = (
        rows.where(F.col("user_id").isNotNull() & F.col("start_second").isNotNull())
        .groupBy("user_id", "session_number")
        .agg(F.min("start_second").alias("first"), F.max(F.col("start_second") + held).alias("last"))
    )
    days = spans.withColumn("day", F.explode(F.sequence(F.floor(F.col("first") / _DAY), F.floor(F.col("last") / _DAY))))
    begin, end = F.greatest("first", F.col("day") * _DAY), F.col("last") + 1
    steps = F.array(F.struct(begin.alias("second"), F.lit(1).alias("step")), F.struct(end.alias("second"), F.lit(-1).alias("step")))
    changes = days.select("day", F.explode(steps).alias("s")).where(F.col("s.second") < (F.col("day") + 1) * _DAY)
    changes = changes.groupBy("day", F.col("s.second").alias("second")).agg(F.sum("s.step").alias("step"))
    users = F.sum("step").over(Window.partitionBy("day").orderBy("second"))
    peak = changes.withColumn("users", users).groupBy("day").agg(F.max(F.struct("users", (-F.col("second")).alias("back"))).alias("peak"))
    return peak.select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("activity_date"),
        F.col("peak.users").alias("peak_users"),
        wall_time_from_epoch(-F.col("peak.back")).alias("peak_time"),
    )


def session_report_by_day(log: DataFrame, grid_seconds: int = GRID_SECONDS) -> DataFrame:
    """Sessions begun per day and their mean length, under each session rule."""
    columns = ["session_date", "rule", "sessions", "avg_session_duration_seconds"]
    by_rule = [sessions_per_day(log, grid_seconds, rule).withColumn("rule", F.lit(rule)).select(columns) for rule in ("previous", "merged")]
    return by_rule[0].union(by_rule[1])


# Reference SQL (DuckDB) for the tests.
PEAK_CONCURRENT_USERS_SQL = f"""
WITH sessions AS ({STREAMING_SESSIONS_SQL}),
days AS (
  SELECT *, CAST(unnest(generate_series(date_trunc('day', session_start), session_end, INTERVAL 1 DAY)) AS DATE) AS activity_date
  FROM sessions
),
moments AS (SELECT DISTINCT activity_date, greatest(session_start, CAST(activity_date AS TIMESTAMP)) AS peak_time FROM days),
counted AS (
  SELECT m.activity_date, m.peak_time, count(DISTINCT d.user_id) AS peak_users
  FROM moments m JOIN days d ON d.activity_date = m.activity_date AND m.peak_time BETWEEN d.session_start AND d.session_end
  GROUP BY ALL
)
SELECT activity_date, peak_users, peak_time FROM counted
QUALIFY row_number() OVER (PARTITION BY activity_date ORDER BY peak_users DESC, peak_time) = 1"""

_PER_DAY_SQL = """
SELECT CAST(session_start AS DATE) AS session_date, '{}' AS rule, count(*) AS sessions,
       avg(session_duration_seconds) AS avg_session_duration_seconds
FROM summary GROUP BY 1"""

SESSION_REPORT_BY_DAY_SQL = (
    "SELECT * FROM (WITH " + SESSION_SUMMARY_CTE_SQL + _PER_DAY_SQL.format("previous")
    + ") UNION ALL SELECT * FROM (WITH " + SESSION_SUMMARY_MERGED_CTE_SQL + _PER_DAY_SQL.format("merged") + ")"
)
