"""Approximate metrics stay within their stated error of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from footfall.operators import sketches as K
from footfall.operators.activity import daily_active_users, monthly_active_users
from footfall.operators.common import start_date


def _within(exact, estimate, rel=0.05):
    return estimate == 0 if exact == 0 else abs(estimate - exact) <= rel * exact


def test_distinct_estimates_within_five_percent(spark, sf001, odd):
    for d in (sf001, odd):
        log = spark.read.parquet(f"{d}/user_interactions.parquet")
        exact = {r.interaction_date: r.dau for r in daily_active_users(log).collect()}
        est = {r.interaction_date: r.dau_estimate for r in K.approx_daily_active_users(log).collect()}
        assert exact.keys() == est.keys()
        assert all(_within(exact[k], est[k]) for k in exact)
        exact_m = {(r.year, r.month): r.mau for r in monthly_active_users(log).collect()}
        est_m = {(r.year, r.month): r.mau_estimate for r in K.approx_monthly_active_users(log).collect()}
        assert exact_m.keys() == est_m.keys() and all(_within(exact_m[k], est_m[k]) for k in exact_m)
        pages = log.groupBy(start_date("timestamp").alias("d")).agg(F.count_distinct("page_id").alias("n"))
        exact_p = {r.d: r.n for r in pages.collect()}
        est_p = {r.activity_date: r.pages_estimate for r in K.approx_distinct_pages_per_day(log).collect()}
        assert exact_p.keys() == est_p.keys() and all(_within(exact_p[k], est_p[k]) for k in exact_p)


def test_heavy_hitters_guarantees(spark, sf001, odd):
    for d in (sf001, odd):
        log = spark.read.parquet(f"{d}/user_interactions.parquet")
        pages = log.where(F.col("page_id").isNotNull())
        n = pages.count()
        exact = {r.page_id: r.c for r in pages.groupBy("page_id").agg(F.count(F.lit(1)).alias("c")).collect()}
        got = {r.page_id: r.actions_estimate for r in K.approx_top_pages(log).collect()}
        must = {p for p, c in exact.items() if c >= 0.002 * n}
        assert must <= got.keys()
        assert all(exact[p] >= 0.001 * n for p in got)
        assert all(abs(exact[p] - got[p]) <= 0.0005 * n for p in got)


def test_heavy_hitters_over_many_partitions(spark):
    # Made-up skewed values: value i occurs i times, spread over 16 partitions.
    df = spark.range(1, 301).select(F.explode(F.array_repeat(F.col("id").cast("string"), F.col("id").cast("int"))).alias("v"))
    df = df.repartition(16)
    n = df.count()
    got = {r.v: r.actions_estimate for r in K.heavy_hitters(df, "v", support=0.005, error=0.001).collect()}
    exact = {str(i): i for i in range(1, 301)}
    assert {v for v, c in exact.items() if c >= 0.005 * n} <= got.keys()
    assert all(abs(exact[v] - c) <= 0.001 * n for v, c in got.items())


def test_session_quantiles_within_rank_error(spark, odd):
    from footfall.operators import sessions as S

    log = spark.read.parquet(f"{odd}/user_interactions.parquet")
    summary = S.session_summary(log).where(F.col("session_start").isNotNull() & F.col("session_duration_seconds").isNotNull())
    by_month = {}
    for r in summary.select(F.trunc(F.to_date("session_start"), "month").alias("m"), "session_duration_seconds").collect():
        by_month.setdefault(r.m, []).append(r.session_duration_seconds)
    got = S.session_duration_quantiles(log).collect()
    assert {r.month_start for r in got} == set(by_month)
    for r in got:
        values = sorted(by_month[r.month_start])
        n = len(values)
        assert r.sessions == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            idx = [i for i, x in enumerate(values) if x == v]
            assert idx, (r.month_start, q, v)
            lo, hi = idx[0] / n, (idx[-1] + 1) / n
            assert lo - 0.01 <= q <= hi + 0.01, (r.month_start, q, v, lo, hi)
