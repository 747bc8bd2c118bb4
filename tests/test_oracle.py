"""Every query with reference SQL equals DuckDB's answer over the same tables."""

from __future__ import annotations

import pytest

from footfall.operators import  enrich, reconcile, sessions
from footfall.operators import sessions as S
from footfall.operators.activity import daily_active_users, monthly_active_users
from footfall.plans import incremental
from tests.oracle import compare

LOG = "user_interactions"
USERS = "user_metadata"
RESEND = "interaction_redelivery"
VERSIONS = "user_metadata_versions"


def _t(spark, d, name):
    return spark.read.parquet(f"{d}/{name}.parquet")


def test_incremental_refresh_matches_full_recompute(spark, odd, scratch_dir):
    log, resend = _t(spark, odd, LOG), _t(spark, odd, RESEND)
    log_path, dau_path = f"{scratch_dir}/log", f"{scratch_dir}/dau"
    incremental.store_log(log, log_path)
    incremental.store_daily_active_users(log, dau_path)
    for _ in range(2):
        incremental.apply_resend(resend, log_path, reconcile.RESEND_WINDOW)
        incremental.refresh_daily_active_users(spark, log_path, dau_path, reconcile.RESEND_WINDOW)
        ok, msg = compare(incremental.read_daily_active_users(spark, dau_path), odd, incremental.INCREMENTAL_DAU_REFRESH_SQL)
        assert ok, msg
        ok, msg = compare(incremental.read_stored_log(spark, log_path), odd, reconcile.MERGE_REDELIVERY_SQL)
        assert ok, msg


def test_last_seen_upsert_is_order_free_and_idempotent(spark, odd, scratch_dir):
    log, resend = _t(spark, odd, LOG), _t(spark, odd, RESEND)
    a, b = f"{scratch_dir}/a", f"{scratch_dir}/b"
    incremental.upsert_last_seen(spark, a, log)
    incremental.upsert_last_seen(spark, a, resend)
    incremental.upsert_last_seen(spark, a, resend)
    incremental.upsert_last_seen(spark, b, resend)
    incremental.upsert_last_seen(spark, b, log)
    for path in (a, b):
        ok, msg = compare(incremental.read_last_seen(spark, path), odd, incremental.USER_LAST_SEEN_UPSERT_SQL)
        assert ok, msg
