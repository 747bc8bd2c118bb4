"""The batch job writes exactly the operators' rows, with one run time."""

from __future__ import annotations

import datetime as dt

import pytest

from footfall.operators import quality as Q
from footfall.operators.activity import daily_active_users
from footfall.operators.enrich import enrich
from footfall.plans.batch import run_batch
from footfall.sources.files import read_parquet, write_csv


def test_batch_outputs_and_counts(spark, tiny, scratch_dir):
    run = dt.datetime(2025, 5, 1, 8, 0, 0, tzinfo=dt.timezone.utc)
    log_path, users_path = f"{tiny}/user_interactions.parquet", f"{tiny}/user_metadata.parquet"
    for _ in range(2):
        counts = {r.output: r.rows for r in run_batch(spark, log_path, users_path, scratch_dir, run_ts=run).collect()}
    log, users = read_parquet(spark, log_path), read_parquet(spark, users_path)
    assert counts["enriched_interactions"] == enrich(log, users).count()
    dau = spark.read.parquet(f"{scratch_dir}/daily_active_users")
    assert dau.drop("created_at", "updated_at").exceptAll(daily_active_users(log).drop("created_at", "updated_at")).count() == 0
    assert counts["daily_active_users"] == dau.count()
    stamps = set()
    for name in ("daily_active_users", "monthly_active_users", "session_report"):
        stamps |= {tuple(r) for r in spark.read.parquet(f"{scratch_dir}/{name}").select("created_at", "updated_at").distinct().collect()}
    assert len(stamps) == 1
    assert spark.read.parquet(f"{scratch_dir}/quality_report").count() == 21


def test_csv_inputs_give_the_same_counts(spark, tiny, scratch_dir):
    for t in ("user_interactions", "user_metadata"):
        write_csv(read_parquet(spark, f"{tiny}/{t}.parquet"), f"{scratch_dir}/{t}")
    from_csv = run_batch(spark, f"{scratch_dir}/user_interactions", f"{scratch_dir}/user_metadata",
                         f"{scratch_dir}/out_csv", input_format="csv")
    from_pq = run_batch(spark, f"{tiny}/user_interactions.parquet", f"{tiny}/user_metadata.parquet",
                        f"{scratch_dir}/out_pq")
    assert sorted(tuple(r) for r in from_csv.collect()) == sorted(tuple(r) for r in from_pq.collect())


def test_strict_run_writes_nothing(spark, odd, scratch_dir):
    with pytest.raises(Q.QualityCheckError):
        run_batch(spark, f"{odd}/user_interactions.parquet", f"{odd}/user_metadata.parquet",
                  f"{scratch_dir}/strict", strict=True)
    import os
    assert not os.path.exists(f"{scratch_dir}/strict")


def test_missing_column_stops_the_run(spark, tiny, scratch_dir):
    log = read_parquet(spark, f"{tiny}/user_interactions.parquet").drop("page_id", "duration_ms")
    log.write.parquet(f"{scratch_dir}/log")
    with pytest.raises(Q.MissingColumnsError) as err:
        run_batch(spark, f"{scratch_dir}/log", f"{tiny}/user_metadata.parquet", f"{scratch_dir}/out")
    assert "page_id" in str(err.value) and "duration_ms" in str(err.value)
