"""Activity after changes: the whole streams' pairs, in any split and across a restart."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from footfall import streaming
from footfall.streaming.changes import ACTIVITY_AFTER_CHANGE_SQL
from tests.oracle import compare


def land(table, column, folder, cuts):
    """Write the parts of the table between the cuts one after another, as they would arrive."""
    edges = [None, *cuts, None]
    for low, high in zip(edges, edges[1:]):
        part = table
        part = part if low is None else part.where(F.col(column) >= low)
        part = part if high is None else part.where(F.col(column) < high)
        part.coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize(
    ("log_cuts", "change_cuts"),
    [(["2023-03-01", "2023-06-15 12:00:00", "2023-10-01"], ["2022-06-01", "2023-08-01"]), ([], ["2023-02-01", "2023-04-01", "2023-09-01", "2023-11-11"])],
)
def test_pairs_after_both_streams(spark, odd, scratch_dir, log_cuts, change_cuts):
    log, versions = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("user_interactions", "user_metadata_versions"))
    land(log, "ingest_time", f"{scratch_dir}/log", log_cuts)
    land(versions, "updated_at", f"{scratch_dir}/changes", change_cuts)
    folders = [f"{scratch_dir}/{x}" for x in ("log", "changes", "out", "checkpoint")]
    for _ in range(2):  # the second start finds nothing new
        found = streaming.stream_activity_after_change(spark, *folders, max_files_per_trigger=1)
        ok, message = compare(found, odd, ACTIVITY_AFTER_CHANGE_SQL)
        assert ok, message


def test_restart_with_more_of_both(spark, odd, scratch_dir):
    log, versions = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("user_interactions", "user_metadata_versions"))
    folders = [f"{scratch_dir}/{x}" for x in ("log", "changes", "out", "checkpoint")]
    for part in ("< '2023-07-01'", ">= '2023-07-01'"):
        log.where(f"ingest_time {part}").write.mode("append").parquet(folders[0])
        versions.where(f"updated_at {part}").write.mode("append").parquet(folders[1])
        found = streaming.stream_activity_after_change(spark, *folders)
    ok, message = compare(found, odd, ACTIVITY_AFTER_CHANGE_SQL)
    assert ok, message


def test_rows_wait_only_while_a_match_can_arrive(spark, scratch_dir):
    """A made-up user acts once a day and changes plan every ten days; the third day's action was logged three days early."""
    folders = [f"{scratch_dir}/{x}" for x in ("log", "changes", "out", "checkpoint")]
    day = "timestamp_ntz'2023-01-01 12:00:00' + make_dt_interval(cast(id as int))"
    log = spark.range(60).selectExpr("'u' user_id", f"date_format({day}, 'yyyy-MM-dd HH:mm:ss') timestamp", "'edit' action_type", "'p' page_id", "1 duration_ms", "'1' app_version",
                                     f"{day} - make_dt_interval(if(id = 3, 3, 0)) ingest_time")
    changes = spark.range(2, 60, 10).selectExpr("'u' user_id", f"{day} updated_at", "id version", "'x' join_date", "'x' country", "'x' device_type", "'x' subscription_type")
    land(log, "ingest_time", folders[0], ["2023-01-20", "2023-02-10"])
    land(changes, "updated_at", folders[1], ["2023-01-20", "2023-02-10"])
    found = streaming.stream_activity_after_change(spark, *folders, max_files_per_trigger=1)
    starts = sorted((r.version, r.start_time.isoformat()) for r in found.where("version < 60").collect())
    assert len(starts) == len(set(starts)) == 6 * 8 and (3 in {r.start_time.day for r in found.where("version = 2").collect()})
    waiting = spark.read.parquet(f"{folders[2]}/waiting/0")
    assert waiting.count() < 15
