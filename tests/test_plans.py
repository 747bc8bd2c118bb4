"""Physical plan shapes: pruned scans, one shuffle for sessions, no Python in the hot path."""

from __future__ import annotations

import re

from footfall.operators import activity as A
from footfall.operators import audience as U
from footfall.operators import enrich as E
from footfall.operators import history as H
from footfall.operators import sessions as S


def _plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def _exchanges(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) Exchange\n.*?Arguments: (.*?)$", plan, re.M | re.S)


def test_daily_actives_read_two_columns_without_python(spark, tiny, capsys):
    log = spark.read.parquet(f"{tiny}/user_interactions.parquet")
    plan = _plan(A.daily_active_users(log), capsys)
    assert set(re.findall(r"ReadSchema: (struct<.*?>)", plan)) == {"struct<user_id:string,timestamp:string>"}
    assert "Python" not in plan and "ArrowEval" not in plan


def test_sessions_never_gather_the_rows_of_a_user(spark, tiny, capsys):
    """Log rows are dealt out by content or by user and grid cell; only one row per cell by user alone."""
    log = spark.read.parquet(f"{tiny}/user_interactions.parquet")
    plan = _plan(S.session_summary(log), capsys)
    assert "Python" not in plan
    exchanges = _exchanges(plan)
    cells = [x for x in exchanges if "__c1" in x]
    alone = [x for x in exchanges if x.startswith("hashpartitioning(__un") and "__c1" not in x and "session_number" not in x]
    assert cells and len(alone) == 1


def test_join_strategies(spark, tiny, capsys):
    log = spark.read.parquet(f"{tiny}/user_interactions.parquet")
    users = spark.read.parquet(f"{tiny}/user_metadata.parquet")
    assert "BroadcastHashJoin" in _plan(E.enrich(log, users, strategy="broadcast"), capsys)
    salted = _plan(E.enrich(log, users, strategy="salted"), capsys)
    assert "ShuffledHashJoin" in salted
    assert "ShuffledHashJoin" in _plan(E.enrich(log, users, strategy="salted", hot_share=0.01), capsys)


def test_a_large_extract_is_hashed_and_the_log_never_sorted(spark, tiny, capsys, monkeypatch):
    log = spark.read.parquet(f"{tiny}/user_interactions.parquet")
    users = spark.read.parquet(f"{tiny}/user_metadata.parquet")
    rows = E.enrich(log, users).count()
    monkeypatch.setattr(E, "SMALL_BYTES", 0)
    large = E.enrich(log, users)
    plan = _plan(large, capsys)
    assert "ShuffledHashJoin" in plan and "Sort" not in plan.replace("SortAggregate", "")
    assert large.count() == rows


def test_versions_of_users_are_never_gathered_as_objects(spark, tiny, capsys, monkeypatch):
    """A task's memory must not depend on how many versions it reads, so they are only dealt out and sorted."""
    log, versions = (spark.read.parquet(f"{tiny}/{t}.parquet") for t in ("user_interactions", "user_metadata_versions"))
    steps = []
    monkeypatch.setattr(H, "stored", lambda df, name: steps.append(_plan(df, capsys)) or df)
    found = _plan(H.enrich_as_of(log, versions), capsys)
    assert steps and "Aggregate" not in steps[0] + found
    assert len(_exchanges(steps[0])) == 1


def test_rows_with_session_numbers_are_dealt_to_cells_once(spark, tiny, capsys):
    """Whole rows meet once, in their cell; what crosses cells comes from starts and durations."""
    log = spark.read.parquet(f"{tiny}/user_interactions.parquet")
    for rule in S.RULES:
        exchanges = re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: \[(.*?)\]$", _plan(S.sessionize(log, rule), capsys), re.M)
        assert len([x for x in exchanges if "ingest_time" in x]) == 1


def test_shared_accounts_are_swept_in_tasks_of_bounded_size(spark, capsys, monkeypatch):
    log = spark.range(1000).selectExpr("cast(id % 50 as string) user_id", "'2024-01-01 10:00:00' timestamp", "60000 duration_ms", "cast(id as string) app_version")
    monkeypatch.setattr(U, "_SWEPT", 10)
    plan = _plan(U.shared_account_report(log), capsys)
    assert re.search(r"hashpartitioning\(user_id#\d+, day#\d+L?, 101\), REPARTITION_BY_NUM", plan)


def test_attribute_metrics_join_pre_aggregated_pairs(spark, tiny, capsys):
    log = spark.read.parquet(f"{tiny}/user_interactions.parquet")
    users = spark.read.parquet(f"{tiny}/user_metadata.parquet")
    plan = _plan(A.dau_by_country(log, users), capsys)
    assert "Python" not in plan
    assert set(re.findall(r"ReadSchema: (struct<.*?>)", plan)) == {
        "struct<user_id:string,timestamp:string>",
        "struct<user_id:string,country:string>",
    }
