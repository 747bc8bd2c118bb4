"""Three small worked examples (actives, sessions, enrichment), compared in both directions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from footfall.operators.activity import daily_active_users, monthly_active_users
from footfall.operators.enrich import enrich
from footfall.operators.sessions import session_report

ROWS = [
    ("1", "2024-12-01 10:00:00", 300000, "create"),
    ("1", "2024-12-01 10:18:00", 200000, "share"),
    ("1", "2024-12-02 09:00:00", 300000, "page_view"),
    ("3", "2024-12-02 10:00:00", 200000, "share"),
    ("2", "2024-12-03 14:00:00", 100000, "page_view"),
    ("3", "2024-12-03 10:00:00", 200000, "delete"),
    ("1", "2024-12-03 15:00:00", 100000, "page_view"),
]
SCHEMA = "user_id string, timestamp string, duration_ms int, action_type string"
RUN = dt.datetime(2025, 1, 1, 12, 0, 0)


def _log(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_daily_and_monthly_active_users(spark):
    dau = daily_active_users(_log(spark), RUN)
    assert dau.columns == ["interaction_date", "dau", "created_at", "updated_at"]
    got = {(r.interaction_date, r.dau) for r in dau.collect()}
    assert got == {(dt.date(2024, 12, 1), 1), (dt.date(2024, 12, 2), 2), (dt.date(2024, 12, 3), 3)}
    mau = monthly_active_users(_log(spark), RUN)
    assert [(r.year, r.month, r.mau) for r in mau.collect()] == [(2024, 12, 3)]
    stamps = dau.select("created_at", "updated_at").distinct().collect()
    assert len(stamps) == 1 and stamps[0].created_at == stamps[0].updated_at


def test_session_report(spark):
    rep = session_report(_log(spark), run_ts=RUN)
    assert rep.columns == [
        "user_id", "session_id", "actions_per_session", "avg_session_duration_seconds", "created_at", "updated_at",
    ]
    got = [(r.user_id, r.session_id, r.actions_per_session, r.avg_session_duration_seconds) for r in rep.collect()]
    assert got == [
        ("1", "1-1", 2, 560.0),
        ("1", "1-2", 1, 560.0),
        ("1", "1-3", 1, 560.0),
        ("2", "2-1", 1, 100.0),
        ("3", "3-1", 1, 200.0),
        ("3", "3-2", 1, 200.0),
    ]


def test_session_report_over_integer_ids_and_a_null_user(spark):
    rows = [(int(user), *rest) for user, *rest in ROWS] + [(None, "2024-12-03 16:00:00", 1000, "share")]
    log = spark.createDataFrame(rows, SCHEMA.replace("user_id string", "user_id long"))
    got = [(r.user_id, r.session_id, r.actions_per_session, r.avg_session_duration_seconds) for r in session_report(log).collect()]
    assert got == [
        (None, None, 1, 1.0),
        (1, "1-1", 2, 560.0),
        (1, "1-2", 1, 560.0),
        (1, "1-3", 1, 560.0),
        (2, "2-1", 1, 100.0),
        (3, "3-1", 1, 200.0),
        (3, "3-2", 1, 200.0),
    ]


def test_enrichment_keeps_every_match(spark):
    users = spark.createDataFrame([("1", "Kevin"), ("2", "Jane"), ("3", "Alice")], "user_id string, user_name string")
    names = {"1": "Kevin", "2": "Jane", "3": "Alice"}
    for strategy in ("auto", "broadcast", "salted"):
        out = enrich(_log(spark), users, strategy=strategy)
        assert out.columns == ["user_id", "timestamp", "duration_ms", "action_type", "user_name"]
        got = sorted(tuple(r) for r in out.collect())
        assert got == sorted(r + (names[r[0]],) for r in ROWS)


def test_audit_stamp_defaults_to_query_time(spark):
    dau = daily_active_users(_log(spark))
    row = dau.select(F.max("created_at").alias("c")).first()
    assert row.c is not None
