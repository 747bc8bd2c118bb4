"""Erased users leave every stored table, old versions included, and the outputs follow."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from footfall.operators.sessions import session_report
from footfall.plans.batch import run_batch_on
from footfall.plans.erasure import INPUTS, erase_users, without_users
from footfall.plans.storage import commit_version, output_path, read_latest
from footfall.sources.files import read_parquet


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _step_tables(spark):
    folder = output_path(spark, "steps")
    return set(os.listdir(folder)) if os.path.isdir(folder) else set()


def test_erasure_leaves_no_trace_and_repeats_without_effect(spark, odd, scratch_dir):
    store, outputs = f"{scratch_dir}/store", f"{scratch_dir}/outputs"
    steps = _step_tables(spark)
    given = {name: read_parquet(spark, f"{odd}/{name}.parquet") for name in INPUTS}
    for name, table in given.items():
        commit_version(table, f"{store}/{name}")
    run_batch_on(spark, given["user_interactions"], given["user_metadata"], outputs)
    asked = given["user_metadata"].where(F.col("user_id").endswith("7")).select("user_id").distinct()
    asked = asked.union(spark.createDataFrame([(None,)], "user_id string"))
    gone = [r[0] for r in asked.collect() if r[0] is not None]
    assert gone

    first = {r.table_name: (r.rows_before, r.rows_after) for r in erase_users(spark, asked, store, outputs).collect()}
    left = {}
    for name, table in given.items():
        left[name] = table.where(F.col("user_id").isNull() | ~F.col("user_id").isin(gone))
        assert _rows(read_latest(spark, f"{store}/{name}")) == _rows(left[name])
        assert first[name] == (table.count(), left[name].count())
        every_file = spark.read.option("recursiveFileLookup", "true").parquet(f"{store}/{name}/data")
        assert every_file.where(F.col("user_id").isin(gone)).isEmpty()
    assert _step_tables(spark) == steps  # no step table is left that could hold an erased user
    stamps = ("created_at", "updated_at")
    assert _rows(spark.read.parquet(f"{outputs}/session_report").drop(*stamps)) == _rows(session_report(left["user_interactions"]).drop(*stamps))

    again = erase_users(spark, asked, store, outputs).collect()
    assert all(r.rows_before == r.rows_after == first[r.table_name][1] for r in again)


def test_tables_are_neither_shuffled_nor_sorted_for_few_requests(spark, capsys):
    table = spark.range(100).selectExpr("cast(id as string) user_id")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = without_users(table, table.where("user_id like '%7'"))
        left.explain()
        assert left.count() == 90
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "Sort" not in plan
