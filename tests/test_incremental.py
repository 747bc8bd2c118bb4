"""Re-sends of a stored log, and versions of a stored table, on made-up rows."""

from __future__ import annotations

import datetime as dt

from footfall.operators.activity import daily_active_users
from footfall.plans import incremental as I

WEEK = (dt.datetime(2023, 6, 5), dt.datetime(2023, 6, 12))
SCHEMA = "user_id string, timestamp string, ingest_time timestamp_ntz"


def _rows(spark, *rows):
    return spark.createDataFrame([(u, t, dt.datetime(2023, 6, 20)) for u, t in rows], SCHEMA)


def _stored(spark, path):
    return sorted((r.user_id, r.timestamp or "") for r in I.read_stored_log(spark, path).collect())


def test_each_resend_replaces_its_window(spark, scratch_dir):
    log_path, dau_path = f"{scratch_dir}/log", f"{scratch_dir}/dau"
    outside = [("a", "2023-06-01 10:00:00"), ("n", None)]
    base = _rows(spark, *outside, ("a", "2023-06-06 10:00:00"), ("b", "2023-06-07 10:00:00"))
    I.store_log(base, log_path)
    I.store_daily_active_users(base, dau_path)
    first = [("a", "2023-06-06 11:00:00"), ("c", "2023-06-12 00:05:00"), ("d", None), ("e", "2023-06-09 09:00:00")]
    smaller = [("b", "2023-06-07 12:00:00")]
    for resend in (first, first, smaller, [], first):
        I.apply_resend(_rows(spark, *resend), log_path, WEEK)
        I.refresh_daily_active_users(spark, log_path, dau_path, WEEK)
        assert _stored(spark, log_path) == sorted((u, t or "") for u, t in outside + resend)
        whole = daily_active_users(I.read_stored_log(spark, log_path)).select("interaction_date", "dau")
        assert sorted(map(str, I.read_daily_active_users(spark, dau_path).collect())) == sorted(map(str, whole.collect()))
    later = (dt.datetime(2023, 6, 9), dt.datetime(2023, 6, 16))
    I.apply_resend(_rows(spark, ("z", "2023-06-10 00:00:00")), log_path, later)
    kept = [r for r in first if r[1] is None or r[1] < "2023-06-09"]
    assert _stored(spark, log_path) == sorted((u, t or "") for u, t in [*outside, *kept, ("z", "2023-06-10 00:00:00")])


def test_unfinished_versions_count_for_nothing(spark, scratch_dir):
    path = f"{scratch_dir}/seen"
    I.upsert_last_seen(spark, path, _rows(spark, ("a", "2023-06-01 10:00:00"), ("b", "2023-06-01 10:00:00")))
    _rows(spark, ("a", None)).write.parquet(f"{path}/data/broken-off")
    assert I.read_last_seen(spark, path).count() == 2
    I.upsert_last_seen(spark, path, _rows(spark, ("c", "2023-06-02 10:00:00")))
    assert I.read_last_seen(spark, path).count() == 3
