"""Session rules on boundary cases, and the skew split against one window per user."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from footfall.operators import sessions as S

# Every case below is a made-up user with hand-placed actions.
BASE = dt.datetime(2024, 1, 1)
SCHEMA = "user_id string, timestamp string, action_type string, page_id string, duration_ms int"


def _ts(seconds):
    if seconds is None:
        return None
    return (BASE + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S")


# (name, [(seconds after 2024-01-01 00:00:00, duration_ms)], sizes under previous, sizes under merged)
CASES = [
    ("gap of exactly 1200 s", [(0, 10000), (1210, 0)], [2], [2]),
    ("gap of 1201 s", [(0, 10000), (1211, 0)], [1, 1], [1, 1]),
    ("overlap", [(0, 60000), (30, 5000)], [2], [2]),
    ("across midnight", [(86390, 5000), (86410, 1000)], [2], [2]),
    ("back to back", [(0, 10000), (10, 5000)], [1, 1], [2]),
    ("short action inside a long one", [(0, 300000), (10, 1000), (1300, 1000)], [2, 1], [3]),
    ("sub-second duration", [(0, 999), (1201, 0)], [1, 1], [1, 1]),
    ("tie, short action first", [(0, 500), (0, 60000)], [1, 1], [2]),
    ("NULL duration", [(0, None), (5, 1000)], [1, 1], [2]),
    ("NULL timestamp", [(None, 1000), (0, 1000)], [1, 1], [1, 1]),
]


def _case_log(spark, actions):
    rows = [("u1", _ts(s), "edit", f"p{i}", d) for i, (s, d) in enumerate(actions)]
    return spark.createDataFrame(rows, SCHEMA)


def _sizes(df):
    rows = df.groupBy("session_number").agg(F.count(F.lit(1)).alias("n")).orderBy("session_number").collect()
    return [r.n for r in rows]


@pytest.mark.parametrize("name,actions,previous,merged", CASES, ids=[c[0] for c in CASES])
def test_session_rules(spark, name, actions, previous, merged):
    log = _case_log(spark, actions)
    assert _sizes(S.sessionize(log, "previous")) == previous
    assert _sizes(S.sessionize(log, "merged")) == merged


def test_null_action_and_null_user(spark):
    rows = [
        ("u1", _ts(0), None, "p1", 1000),
        (None, _ts(0), "edit", "p1", 1000),
        (None, _ts(5000), "edit", "p2", 1000),
    ]
    rep = S.session_report(spark.createDataFrame(rows, SCHEMA), run_ts=BASE).collect()
    by_user = {}
    for r in rep:
        by_user.setdefault(r.user_id, []).append(r)
    assert [(r.session_id, r.actions_per_session) for r in by_user["u1"]] == [("u1-1", 0)]
    assert sorted((r.session_id, r.actions_per_session) for r in by_user[None]) == [(None, 1), (None, 1)]
    assert rep[0].user_id is None


def test_gaps_and_end_seconds(spark):
    log = _case_log(spark, [(0, 1999), (10, 0), (None, 500)])
    got = {
        (r.start_second, r.end_second, r.previous_end_second, r.gap_seconds)
        for r in S.action_gaps(log).collect()
    }
    start = int((BASE - dt.datetime(1970, 1, 1)).total_seconds())
    assert got == {
        (None, None, None, 0),
        (start, start + 1, None, 0),
        (start + 10, start + 10, start + 1, 9),
    }


@pytest.mark.parametrize("rule", ["previous", "merged"])
def test_grid_width_never_changes_sessions(spark, odd, rule):
    """Cutting users into chunks gives exactly the rows of one window per user."""
    log = spark.read.parquet(f"{odd}/user_interactions.parquet")
    whole = S.sessionized(log, rule, grid_seconds=10**9).drop("__un", "__uk")
    split = S.sessionized(log, rule, grid_seconds=3600).drop("__un", "__uk")
    assert whole.exceptAll(split).count() == 0
    assert split.exceptAll(whole).count() == 0


def test_merged_rule_never_adds_sessions(spark, odd):
    log = spark.read.parquet(f"{odd}/user_interactions.parquet")
    prev = S.session_summary(log, "previous").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("actions_per_session").alias("a")
    )
    merged = S.session_summary(log, "merged").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("m"), F.sum("actions_per_session").alias("b")
    )
    joined = prev.join(merged, prev.user_id.eqNullSafe(merged.user_id))
    assert joined.where((F.col("m") > F.col("n")) | (F.col("a") != F.col("b"))).count() == 0
    assert joined.count() == prev.count() == merged.count()


def test_session_actions_sum_to_non_null_actions(spark, odd):
    log = spark.read.parquet(f"{odd}/user_interactions.parquet")
    total = S.session_summary(log).agg(F.sum("actions_per_session")).first()[0]
    assert total == log.where(F.col("action_type").isNotNull()).count()


def test_report_sorted_by_user_and_one_stamp(spark, tiny):
    log = spark.read.parquet(f"{tiny}/user_interactions.parquet")
    rows = S.session_report(log, run_ts=BASE).collect()
    users = [r.user_id for r in rows]
    assert users == sorted(users, key=lambda u: (u is not None, u or ""))
    assert {(r.created_at, r.updated_at) for r in rows} == {(rows[0].created_at, rows[0].created_at)}


@pytest.mark.parametrize("rule", ["previous", "merged"])
def test_grid_width_never_changes_the_report(spark, odd, rule):
    log = spark.read.parquet(f"{odd}/user_interactions.parquet")
    whole = S.session_report(log, rule, run_ts=BASE, grid_seconds=10**9)
    split = S.session_report(log, rule, run_ts=BASE, grid_seconds=1000)
    assert whole.exceptAll(split).count() == 0 and split.exceptAll(whole).count() == 0
    users = [r.user_id for r in split.collect()]
    assert users == sorted(users, key=lambda u: (u is not None, u or ""))


@pytest.mark.parametrize("rule", ["previous", "merged"])
def test_integer_users_and_a_missing_one(spark, rule):
    """Made-up actions: whole-number ids work like text ids, NULL included."""
    rows = [(1, 0, 500), (1, 60, 500), (1, 9000, 500), (None, 0, 500), (None, 50, 500), (2, 5, 500)]
    log = spark.createDataFrame([(u, f"2023-05-01 {s // 3600:02}:{s // 60 % 60:02}:{s % 60:02}", "edit", d) for u, s, d in rows], "user_id int, timestamp string, action_type string, duration_ms int")
    as_text = S.session_report(log.withColumn("user_id", F.col("user_id").cast("string")), rule, run_ts=BASE).collect()
    found = S.session_report(log, rule, run_ts=BASE).collect()
    assert [(r.user_id and str(r.user_id), *r[1:]) for r in found] == [tuple(r) for r in as_text]
    assert [r.actions_per_session for r in found] == [2, 2, 1, 1]


def test_mean_join_splits_a_skewed_user(spark, odd):
    """With lowered thresholds, adaptive execution splits the busiest user's sessions."""
    log = spark.read.parquet(f"{odd}/user_interactions.parquet")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k in before:
        spark.conf.set(k, settings[k])
    try:
        report = S.session_report(log, run_ts=BASE)
        report.collect()
        assert "skew=true" in report._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
