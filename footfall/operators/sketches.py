"""Approximate metrics for cheap dashboards over the whole log.

Distinct counts use Spark's DataSketches HLL aggregate (``hll_sketch_agg``):
each task keeps one sketch per group, partial sketches merge in the
shuffle, and repeated rows never raise an estimate.  A sketch holds exact
hash coupons while a group is small, so small days are counted without the
collisions that make a register-only HyperLogLog miss by one in twenty; at
``lg_config_k = 14`` the relative standard error of large groups is about
0.8 %, so a 5 % bound is over six standard errors.  A sketch never exceeds
2^k bytes.

Heavy hitters use Spark's frequent-items sketch (``approx_top_k``): one pass,
with a bounded number of counters per task, so no per-value count over the
whole log is ever built.  With ``4 / error`` tracked items, an estimate is
off by less than ``error`` times the row count.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.common import start_date

DEFAULT_LG_CONFIG_K = 14


def approx_distinct(col: str, lg_config_k: int = DEFAULT_LG_CONFIG_K):
    """Estimated number of distinct non-NULL values of a column, as a BIGINT aggregate."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_config_k))


def approx_daily_active_users(
    log: DataFrame, lg_config_k: int = DEFAULT_LG_CONFIG_K, user_col: str = "user_id", ts_col: str = "timestamp"
) -> DataFrame:
    """Estimated distinct users per start date (NULL date included)."""
    return (
        log.select(start_date(ts_col).alias("interaction_date"), F.col(user_col).alias("_u"))
        .groupBy("interaction_date")
        .agg(approx_distinct("_u", lg_config_k).alias("dau_estimate"))
    )


def approx_monthly_active_users(
    log: DataFrame, lg_config_k: int = DEFAULT_LG_CONFIG_K, user_col: str = "user_id", ts_col: str = "timestamp"
) -> DataFrame:
    """Estimated distinct users per calendar (year, month) of the start."""
    d = start_date(ts_col)
    return (
        log.select(F.year(d).alias("year"), F.month(d).alias("month"), F.col(user_col).alias("_u"))
        .groupBy("year", "month")
        .agg(approx_distinct("_u", lg_config_k).alias("mau_estimate"))
    )


def approx_distinct_pages_per_day(log: DataFrame, lg_config_k: int = DEFAULT_LG_CONFIG_K, ts_col: str = "timestamp") -> DataFrame:
    """Estimated distinct pages per start date (NULL date included)."""
    return (
        log.select(start_date(ts_col).alias("activity_date"), "page_id")
        .groupBy("activity_date")
        .agg(approx_distinct("page_id", lg_config_k).alias("pages_estimate"))
    )


def heavy_hitters(
    df: DataFrame,
    column: str,
    support: float = 0.002,
    error: float = 0.0005,
) -> DataFrame:
    """Values occurring in at least ``support`` of the non-NULL rows, with estimated counts.

    Every value at or above ``support`` is reported, none below
    ``support - 2 * error``, and each estimate is within ``error`` times the
    non-NULL row count of the exact count.
    """
    if not 0 < error < support:
        raise ValueError("need 0 < error < support")
    least = support - error
    top = F.call_function("approx_top_k", F.col(column), F.lit(math.ceil(1 / least)), F.lit(math.ceil(4 / error)))
    found = df.where(F.col(column).isNotNull()).agg(top.alias("top"), F.count(F.lit(1)).alias("n"))
    return found.select(F.explode("top").alias("t"), "n").where(F.col("t.count") >= F.lit(least) * F.col("n")).select(
        F.col("t.item").alias(column), F.col("t.count").alias("actions_estimate")
    )


def approx_top_pages(log: DataFrame, support: float = 0.002, error: float = 0.0005) -> DataFrame:
    """Pages with at least ``support`` of all page actions, with approximate action counts."""
    return heavy_hitters(log, "page_id", support, error)
