"""Reproducible synthetic interaction logs and user extracts, generated on the cluster.

Rows come from ``spark.range``; every column value is drawn from a seeded
hash of (seed, column, row id), so a seed gives the same rows whatever the
number of partitions, and generation scales with the executors instead of
building rows on the driver.  Value domains are those of the raw inputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Value domains of the generated columns.
ACTION_TYPES = ["page_view", "edit", "create", "delete", "share"]
COUNTRIES = ["US", "UK", "CA", "AU", "DE", "FR", "JP", "IN", "BR", "MX"]
DEVICE_TYPES = ["iPhone", "iPad", "Android Phone", "Android Tablet", "Windows", "Mac"]
SUBSCRIPTION_TYPES = ["free", "basic", "premium", "enterprise"]
USER_ID_SPACE = 1_000_000
PAGE_ID_SPACE = 1_000_000
# Starts lie from 2023-01-01 00:00:00 up to 2023-12-31 00:00:00 inclusive.
FIRST_START = "2023-01-01 00:00:00"
START_SPAN_SECONDS = 364 * 86_400
# Sign-up days lie from 2020-01-01 to 2023-12-31 inclusive.
FIRST_JOIN_DATE = "2020-01-01"
JOIN_SPAN_DAYS = 1_460
DURATION_MS = (100, 300_000)
APP_MAJOR, APP_MINOR, APP_PATCH = (5, 7), (0, 9), (0, 9)


def _draw(seed: int, column: str, row_id: Column, size: int) -> Column:
    """Uniform integer in [0, size) from a hash of (seed, column, row id)."""
    h = F.xxhash64(F.lit(seed), F.lit(column), row_id)
    return F.pmod(h, F.lit(size)).cast("long")


def _between(seed: int, column: str, row_id: Column, lo: int, hi: int) -> Column:
    return _draw(seed, column, row_id, hi - lo + 1) + lo


def _pick(seed: int, column: str, row_id: Column, values: list[str]) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (_draw(seed, column, row_id, len(values)) + 1).cast("int"))


def _padded(prefix: str, n: Column) -> Column:
    return F.format_string(prefix + "%06d", n)


def interactions(spark: SparkSession, rows: int, seed: int = 0, partitions: int | None = None) -> DataFrame:
    """``rows`` log rows: user_id, timestamp text, action_type, page_id, duration_ms, app_version."""
    ids = spark.range(0, rows, numPartitions=partitions) if partitions else spark.range(0, rows)
    i = F.col("id")
    start = F.timestamp_add(
        "SECOND", _draw(seed, "timestamp", i, START_SPAN_SECONDS + 1), F.lit(FIRST_START).cast("timestamp_ntz")
    )
    version = F.concat_ws(
        ".",
        _between(seed, "major", i, *APP_MAJOR).cast("string"),
        _between(seed, "minor", i, *APP_MINOR).cast("string"),
        _between(seed, "patch", i, *APP_PATCH).cast("string"),
    )
    return ids.select(
        _padded("u", _between(seed, "user_id", i, 1, USER_ID_SPACE)).alias("user_id"),
        start.cast("string").alias("timestamp"),
        _pick(seed, "action_type", i, ACTION_TYPES).alias("action_type"),
        _padded("p", _between(seed, "page_id", i, 1, PAGE_ID_SPACE)).alias("page_id"),
        _between(seed, "duration_ms", i, *DURATION_MS).cast("int").alias("duration_ms"),
        version.alias("app_version"),
    )


def users(
    spark: SparkSession,
    rows: int,
    seed: int = 0,
    unique_keys: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """``rows`` user extract rows; ids are drawn with replacement unless ``unique_keys``."""
    if unique_keys and rows > USER_ID_SPACE:
        raise ValueError("more unique users requested than the id space holds")
    ids = spark.range(0, rows, numPartitions=partitions) if partitions else spark.range(0, rows)
    i = F.col("id")
    user = i + 1 if unique_keys else _between(seed, "user_id", i, 1, USER_ID_SPACE)
    join = F.date_add(F.lit(FIRST_JOIN_DATE).cast("date"), _draw(seed, "join_date", i, JOIN_SPAN_DAYS + 1).cast("int"))
    return ids.select(
        _padded("u", user).alias("user_id"),
        join.cast("string").alias("join_date"),
        _pick(seed, "country", i, COUNTRIES).alias("country"),
        _pick(seed, "device_type", i, DEVICE_TYPES).alias("device_type"),
        _pick(seed, "subscription_type", i, SUBSCRIPTION_TYPES).alias("subscription_type"),
    )
