"""Quality checks: presence, NULL counts and uniqueness semantics, strict mode."""

from __future__ import annotations

import pytest

from footfall.operators import quality as Q


# Rows in these tests are made up for the tests.


def test_missing_columns_are_all_named(spark):
    log = spark.createDataFrame([("u1", 1)], "user_id string, duration_ms int")
    users = spark.createDataFrame([("u1",)], "user_id string")
    with pytest.raises(Q.MissingColumnsError) as err:
        Q.require_columns({"user_interactions": log, "user_metadata": users})
    text = str(err.value)
    for name in ("timestamp", "action_type", "page_id", "join_date", "country", "device_type", "subscription_type"):
        assert name in text
    report = {(r.table_name, r.column_name): r.present for r in Q.column_report(
        spark, {"user_interactions": log, "user_metadata": users}).collect()}
    assert report[("user_interactions", "user_id")] and not report[("user_interactions", "timestamp")]


def test_column_names_are_case_sensitive(spark):
    df = spark.createDataFrame([("u1",)], "User_Id string")
    assert Q.missing_columns(df, ["user_id"]) == ["user_id"]


def test_uniqueness_counts_null_as_a_value(spark):
    def check(values):
        df = spark.createDataFrame([(v,) for v in values], "user_id string")
        return Q.uniqueness(df, "t", "user_id").first().passed

    assert check(["1", None])
    assert not check(["1", None, None])
    assert not check(["a", "a"])
    assert check(["a", "A", "a "])
    assert check([])


def test_nulls_ignore_empty_text_and_nan(spark):
    df = spark.createDataFrame([("", float("nan")), (None, None), (" ", 1.0)], "a string, b double")
    got = {r.column_name: (r.null_count, r.passed) for r in Q.null_counts(df, "t", ["a", "b"]).collect()}
    assert got == {"a": (1, False), "b": (1, False)}
    empty = spark.createDataFrame([], "a string")
    assert [tuple(r)[2:] for r in Q.null_counts(empty, "t", ["a"]).collect()] == [(0, True)]


def test_strict_report_names_every_failed_check(spark, odd):
    log = spark.read.parquet(f"{odd}/user_interactions.parquet")
    users = spark.read.parquet(f"{odd}/user_metadata.parquet")
    with pytest.raises(Q.QualityCheckError) as err:
        Q.quality_report(spark, log, users, strict=True)
    text = str(err.value)
    assert "user_interactions.user_id no_nulls" in text and "user_metadata.user_id unique" in text
    report = Q.quality_report(spark, log, users)
    assert report.where("check = 'present'").count() == 10
