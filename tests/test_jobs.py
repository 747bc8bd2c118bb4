"""Published tables: the session report's files hold the rows in user order."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest

from footfall.operators.quality import MissingColumnsError
from footfall.plans import jobs
from footfall.plans.storage import output_path


def test_published_session_report_is_in_user_order(spark, tiny):
    df = jobs.session_report(spark, tiny)
    folder = os.path.dirname(df.inputFiles()[0].replace("file:", ""))
    files = sorted(glob.glob(f"{folder}/part-*.parquet"))
    assert files
    users = []
    for f in files:
        table = pq.read_table(f, columns=["user_id"])
        users.extend(table.column("user_id").to_pylist())
    keys = [(u is not None, u or "") for u in users]
    assert keys == sorted(keys)
    assert len(users) == df.count()
    assert output_path(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir").rstrip("/"))


@pytest.mark.parametrize("job", [jobs.session_report, jobs.session_report_merged])
def test_returned_report_of_many_files_is_in_user_order(spark, tiny, job):
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        report = job(spark, tiny)
        assert len(report.inputFiles()) >= 8
        users = [r.user_id for r in report.collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert users == sorted(users, key=lambda u: (u is not None, u or ""))


def test_a_second_run_leaves_the_first_result_readable(spark, tiny):
    first = jobs.daily_active_users(spark, tiny)
    second = jobs.daily_active_users(spark, tiny)
    assert first.count() == second.count() > 0


def test_jobs_name_all_missing_columns_before_they_start(spark, tiny, scratch_dir):
    log = spark.read.parquet(f"{tiny}/user_interactions.parquet")
    users = spark.read.parquet(f"{tiny}/user_metadata.parquet")
    log.drop("action_type", "page_id").write.parquet(f"{scratch_dir}/a/user_interactions.parquet")
    users.drop("country").write.parquet(f"{scratch_dir}/a/user_metadata.parquet")
    with pytest.raises(MissingColumnsError, match="action_type.*page_id"):
        jobs.session_report(spark, f"{scratch_dir}/a")
    with pytest.raises(MissingColumnsError, match="action_type.*page_id.*country"):
        jobs.dau_by_country(spark, f"{scratch_dir}/a")
    log.drop("app_version").write.parquet(f"{scratch_dir}/b/user_interactions.parquet")
    assert jobs.session_report(spark, f"{scratch_dir}/b").count() == jobs.session_report(spark, tiny).count()
