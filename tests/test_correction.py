"""Corrected outputs against the batch job over the new log."""

from __future__ import annotations

from collections import Counter

import pytest

from footfall.plans import correction
from footfall.plans.batch import OUTPUTS, run_batch_on


def rows(table):
    kept = sorted(c for c in table.columns if c not in ("created_at", "updated_at"))
    return Counter(tuple(r) for r in table.select(kept).collect())


def test_only_days_that_differ_are_compared_row_by_row(spark):
    made = "timestamp string, page_id string, action_type string"
    same = [("2024-01-01 10:00:00", "a", None)] * 3 + [("no time", "b", "view")]
    before = spark.createDataFrame([*same, ("2024-01-02 10:00:00", "a", None), ("2024-01-03 10:00:00", "a", "view")], made)
    after = spark.createDataFrame([*same, ("2024-01-02 10:00:00", None, "a"), *[("2024-01-03 10:00:00", "a", "view")] * 2], made)
    changes = correction.changed_rows(before, after)
    assert tuple(changes.first()) == (7, 1, 2)
    both = after.selectExpr("*", "1 __step").union(before.selectExpr("*", "-1"))
    kept = correction._on_changed_days(both, before.columns)
    assert {r.timestamp[:10] for r in kept.collect()} == {"2024-01-02", "2024-01-03"}


def test_outputs_follow_the_log(spark, tiny, scratch_dir, monkeypatch):
    log, users = (spark.read.parquet(f"{tiny}/{t}.parquet") for t in ("user_interactions", "user_metadata"))
    path = f"{scratch_dir}/outputs"
    first = {r.output: r for r in correction.correct_outputs(spark, log, users, path).collect()}
    assert all(r.rows == r.rows_added > 0 and r.rows_removed == 0 for r in first.values())
    before = {name: rows(t) for name, t in correction.current_outputs(spark, path).items()}

    changed = log.where("page_id is null or page_id > 'p000100'").union(log.limit(50))
    with monkeypatch.context() as broken:
        broken.setattr(correction, "changed_rows", lambda *x: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            correction.correct_outputs(spark, changed, users, path)
    assert {name: rows(t) for name, t in correction.current_outputs(spark, path).items()} == before

    found = {r.output: r for r in correction.correct_outputs(spark, changed, users, path).collect()}
    run_batch_on(spark, changed, users, f"{scratch_dir}/batch")
    for name, table in correction.current_outputs(spark, path).items():
        now = rows(table)
        assert now == rows(spark.read.parquet(f"{scratch_dir}/batch/{name}"))
        removed, added = (before[name] - now).total(), (now - before[name]).total()
        assert tuple(found[name]) == (name, now.total(), removed, added)
    again = correction.correct_outputs(spark, changed, users, path).collect()
    assert {r.output for r in again} == set(OUTPUTS) and all(r.rows_removed == r.rows_added == 0 for r in again)
