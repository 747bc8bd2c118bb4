"""Scheduled runs against the batch job over all rows so far."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from footfall.operators import sessions as S
from footfall.plans import scheduled
from footfall.plans.batch import OUTPUTS, run_batch_on
from footfall.sources.schemas import INTERACTIONS_SCHEMA
from tests.oracle import compare, normalized

AUDIT = ("created_at", "updated_at")


def made_up_log(rng, n):
    """Rows of three days that arrive on any later day, some without a time, user or duration."""
    rows = []
    for _ in range(n):
        start = dt.datetime(2023, 1, 30) + dt.timedelta(seconds=rng.randint(0, 3 * 86_400) // 60 * 60)
        text = rng.choice([str(start)] * 12 + [None, "N/A"])
        seen = start + dt.timedelta(days=rng.choice([0, 0, 0, 1, 3]))
        rows.append((rng.choice(["u1", "u1", "u2", "u3", None]), text, rng.choice(["edit", None]), "p1", rng.choice([0, 60_000, 1_140_000, None]), None, seen))
    return rows


def contents(table):
    kept = [c for c in table.columns if c not in AUDIT]
    return normalized(tuple(r) for r in table.select(*sorted(kept)).collect())


@pytest.fixture()
def inputs(spark):
    log = spark.createDataFrame(made_up_log(random.Random(8), 300), INTERACTIONS_SCHEMA)
    users = spark.createDataFrame([("u1", "2020-01-01", "US", "Mac", "free"), ("u1", None, "US", "Mac", "basic"), ("u3", None, None, None, None)],
                                  "user_id string, join_date string, country string, device_type string, subscription_type string")
    return log, users


def assert_current(spark, log, users, path, scratch_dir, name):
    run_batch_on(spark, log, users, f"{scratch_dir}/{name}")
    current = scheduled.read_scheduled(spark, path)
    assert set(current) == set(OUTPUTS)
    for output, table in current.items():
        assert contents(table) == contents(spark.read.parquet(f"{scratch_dir}/{name}/{output}")), (name, output)


def test_outputs_equal_the_batch_job_after_each_run(spark, inputs, scratch_dir, monkeypatch):
    log, users = inputs
    path = f"{scratch_dir}/stored"
    days = sorted({r[0].date() for r in log.select("ingest_time").collect()})
    assert scheduled.read_scheduled(spark, path) == {}
    for k, day in enumerate(days):
        arrived = log.where(f"to_date(ingest_time) = date'{day}'")
        if k == 2:  # a run that breaks off after most of its writes
            with monkeypatch.context() as broken:
                broken.setattr(scheduled, "report_from_pieces", lambda *x: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    scheduled.run_scheduled(spark, arrived, users, path, str(day))
            assert_current(spark, log.where(f"to_date(ingest_time) < date'{day}'"), users, path, scratch_dir, "broken")
        for _ in range(2 if k in (0, 3) else 1):  # repeated runs count once
            scheduled.run_scheduled(spark, arrived, users, path, str(day))
        if k in (0, 2, 3, len(days) - 1):
            assert_current(spark, log.where(f"to_date(ingest_time) <= date'{day}'"), users, path, scratch_dir, f"day{k}")


def test_missing_columns_stop_a_run_before_it_writes(spark, inputs, scratch_dir):
    log, users = inputs
    with pytest.raises(ValueError, match="page_id"):
        scheduled.run_scheduled(spark, log.drop("page_id"), users, f"{scratch_dir}/stored", "x")
    assert scheduled.read_scheduled(spark, f"{scratch_dir}/stored") == {}


def test_runs_by_month_match_sql(spark, tiny, scratch_dir):
    log, users = (spark.read.parquet(f"{tiny}/{t}.parquet") for t in ("user_interactions", "user_metadata"))
    found = scheduled.run_by_month(spark, log, users, f"{scratch_dir}/stored")
    ok, message = compare(found, tiny, scheduled.SCHEDULED_RUN_SQL)
    assert ok, message


def test_a_run_writes_session_pieces_of_its_own_days_alone(spark, inputs, scratch_dir):
    log, users = inputs
    for day in ("2023-01-30", "2023-02-01"):
        scheduled.run_scheduled(spark, log.where(f"timestamp like '{day}%'"), users, f"{scratch_dir}/stored", day)
    cells = spark.read.parquet(f"{scratch_dir}/stored/session_pieces").select("run", "__c1").distinct().collect()
    assert len({r.run for r in cells}) == len(cells) == 2


@pytest.mark.parametrize("rule", S.RULES)
def test_a_report_from_pieces_takes_one_shuffle(spark, inputs, scratch_dir, capsys, rule):
    S.session_pieces(inputs[0], rule).write.parquet(f"{scratch_dir}/pieces")
    report = S.report_from_pieces(spark.read.parquet(f"{scratch_dir}/pieces"), rule=rule)
    report.explain("formatted")
    assert capsys.readouterr().out.count(") Exchange\n") == 1
    assert contents(report) == contents(S.session_report(inputs[0], rule))
