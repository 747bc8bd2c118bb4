"""Active-user metrics on hand-built rows with awkward values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from footfall.operators import activity as A

# All rows below are made up for the tests.
SCHEMA = "user_id string, timestamp string, action_type string, page_id string, duration_ms int"


def _log(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_dau_null_users_bad_times_and_case(spark):
    rows = [
        ("u1", "2023-01-01 10:00:00", "edit", "p1", 1),
        ("U1", "2023-01-01 11:00:00", "edit", "p1", 1),
        ("u1", "2023-01-01 12:00:00", "edit", "p1", 1),
        (None, "2023-01-02 10:00:00", "edit", "p1", 1),
        ("u2", "2023-02-30 10:00:00", "edit", "p1", 1),
        ("u3", None, "edit", "p1", 1),
        ("u2", " 2023-01-03 00:00:00 ", "edit", "p1", 1),
    ]
    got = {r.interaction_date: r.dau for r in A.daily_active_users(_log(spark, rows)).collect()}
    assert got == {dt.date(2023, 1, 1): 2, dt.date(2023, 1, 2): 0, None: 2, dt.date(2023, 1, 3): 1}


def test_same_month_of_two_years_and_dau_within_mau(spark, odd):
    rows = [("u1", "2023-05-01 00:00:00", "edit", "p", 1), ("u1", "2024-05-31 23:59:59", "edit", "p", 1)]
    got = {(r.year, r.month): r.mau for r in A.monthly_active_users(_log(spark, rows)).collect()}
    assert got == {(2023, 5): 1, (2024, 5): 1}
    log = spark.read.parquet(f"{odd}/user_interactions.parquet")
    sticky = A.dau_mau_stickiness(log)
    assert sticky.where((F.col("stickiness") <= 0) | (F.col("stickiness") > 1)).count() == 0


def test_weeks_start_on_monday_across_year_end(spark):
    rows = [
        ("u1", "2023-12-31 23:00:00", "edit", "p", 1),  # a Sunday
        ("u2", "2024-01-01 01:00:00", "edit", "p", 1),  # a Monday
        ("u3", "2023-12-25 00:00:00", "edit", "p", 1),  # the Monday before
    ]
    got = {r.week_start: r.wau for r in A.weekly_active_users(_log(spark, rows)).collect()}
    assert got == {dt.date(2023, 12, 25): 2, dt.date(2024, 1, 1): 1}


def test_rolling_window_fills_quiet_days(spark, odd):
    rows = [("u1", "2023-01-01 10:00:00", "edit", "p", 1), ("u2", "2023-01-31 10:00:00", "edit", "p", 1),
            ("u1", "2023-03-15 10:00:00", "edit", "p", 1)]
    got = {r.activity_date: r.active_users_30d for r in A.rolling_active_users(_log(spark, rows)).collect()}
    assert len(got) == (dt.date(2023, 3, 15) - dt.date(2023, 1, 1)).days + 1
    assert got[dt.date(2023, 1, 30)] == 1 and got[dt.date(2023, 1, 31)] == 1
    assert got[dt.date(2023, 2, 1)] == 1 and got[dt.date(2023, 3, 1)] == 1 and got[dt.date(2023, 3, 2)] == 0
    assert got[dt.date(2023, 3, 15)] == 1
    log = spark.read.parquet(f"{odd}/user_interactions.parquet")
    rolling = A.rolling_active_users(log)
    dau = A.daily_active_users(log).select(F.col("interaction_date").alias("activity_date"), "dau")
    users = log.where(F.col("user_id").isNotNull()).select("user_id").distinct().count()
    bad = rolling.join(dau, "activity_date").where((F.col("active_users_30d") < F.col("dau")) | (F.col("active_users_30d") > users))
    assert bad.count() == 0


def test_new_and_returning_users(spark):
    rows = [("u1", "2023-01-01 10:00:00", "edit", "p", 1), ("u1", "2023-01-02 10:00:00", "edit", "p", 1),
            ("u2", "2023-01-02 11:00:00", "edit", "p", 1), (None, "2023-01-03 11:00:00", "edit", "p", 1)]
    got = {r.activity_date: (r.new_users, r.active_users, r.returning_users) for r in A.new_users_daily(_log(spark, rows)).collect()}
    assert got == {dt.date(2023, 1, 1): (1, 1, 0), dt.date(2023, 1, 2): (1, 2, 1)}


def test_arrival_lag_ignores_daylight_saving(spark):
    """The test session's zone skips 02:00 to 03:00 on 2023-03-12."""
    rows = [
        ("2023-03-12 02:30:00", "2023-03-12 03:30:00.0", 3600),
        ("2023-03-12 01:59:30", "2023-03-12 02:00:30.0", 60),
        ("2023-03-12 12:00:01", "2023-03-12 11:59:59.5", -1),
        ("2023-03-12 12:00:00", "2023-03-12 12:00:01.999999", 1),
        ("1969-12-31 23:59:59", "1970-01-01 00:00:00.5", 1),
        (None, "2023-03-12 12:00:00", None),
    ]
    log = spark.createDataFrame(rows, "timestamp string, arrived string, expected long")
    log = log.withColumn("ingest_time", F.col("arrived").cast("timestamp_ntz"))
    assert all(r.lag_seconds == r.expected for r in A.with_arrival_lag(log).collect())
