"""Enrichment of the log with user attributes, and join-key skew profiles.

``enrich`` is an inner equi-join on the user id as exact text.  Three
strategies give the same multiset of rows:

``auto``
    Broadcast a small user extract and otherwise shuffle both sides and hash
    the extract.  The log is never sorted, so a task's memory depends on its
    users alone, and adaptive execution splits skewed partitions.
``broadcast``
    Broadcast the extract after checking that it takes at most
    ``broadcast_max_bytes``; above that the salted join is used.
``salted``
    Shuffle join on (user, salt).  Each salted log row gets a salt from its
    row id, so even identical copies spread over ``buckets`` tasks; each
    matching extract row is replicated once per salt, so no match is lost.
    Either every key is salted, or only the keys above ``hot_share`` of the
    log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.common import PARSED_LOG_SQL, unique_name

STRATEGIES = ("auto", "broadcast", "salted")
DEFAULT_BROADCAST_MAX_BYTES = 256 << 20
#: Largest extract that ``auto`` broadcasts.
SMALL_BYTES = 64 << 20


def _size(table: DataFrame) -> int:
    """Bytes of all values written as text, and 16 more for each."""
    row = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + 16 for c in table.columns), F.lit(0).cast("long"))
    return table.agg(F.sum(row)).first()[0] or 0


def small_or_hashed(table: DataFrame) -> DataFrame:
    """The smaller side of a join: broadcast when small, else hashed, so that the larger side is never sorted."""
    return F.broadcast(table) if _size(table) <= SMALL_BYTES else table.hint("shuffle_hash")


def _attributes(log: DataFrame, users: DataFrame, key: str) -> list[str]:
    return [c for c in users.columns if c != key]


def hot_keys(log: DataFrame, share: float, key: str = "user_id") -> list:
    """Non-NULL keys holding at least ``share`` of the log's rows.

    At most ``1 / share`` keys can qualify, so the list is small and
    bounded whatever the log's size; it costs one count and one partial
    aggregate over the key column.
    """
    if not 0 < share <= 1:
        raise ValueError("share must be in (0, 1]")
    threshold = share * log.count()
    rows = (
        log.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("__hot"))
        .agg(F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") >= threshold)
        .select("__hot")
        .collect()
    )
    return [r[0] for r in rows]


def enrich_salted(
    log: DataFrame,
    users: DataFrame,
    buckets: int = 10,
    key: str = "user_id",
    hot_share: float | None = None,
) -> DataFrame:
    """Inner join spreading keys over ``buckets`` shuffle partitions without losing matches.

    With ``hot_share=None`` every key is salted and the whole extract is
    replicated ``buckets`` times.  With a share, one pass over the key column
    finds the keys holding at least that share of the log (at most
    ``1 / hot_share`` of them, a small literal list); only their rows are
    salted and only their extract rows replicated, and every other key
    joins with salt 0.
    """
    if buckets < 1:
        raise ValueError("buckets must be at least 1")
    salt = unique_name("salt", set(log.columns) | set(users.columns))
    right_key = unique_name(f"{key}_r", set(log.columns) | set(users.columns) | {salt})
    attrs = _attributes(log, users, key)
    # Row ids depend only on the task's input split and row position, so a
    # retried task reproduces the same salts.
    spread = F.pmod(F.monotonically_increasing_id(), F.lit(buckets))
    all_salts = F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long"))
    if hot_share is None:
        left = log.withColumn(salt, spread)
        right = users.select(F.col(key).alias(right_key), *attrs, F.explode(all_salts).alias(salt))
    else:
        hot = hot_keys(log, hot_share, key)
        is_hot = F.col(key).isin(hot) if hot else F.lit(False)
        left = log.withColumn(salt, F.when(is_hot, spread).otherwise(F.lit(0)).cast("long"))
        salts = F.when(is_hot, all_salts).otherwise(F.array(F.lit(0).cast("long")))
        right = users.select(F.col(key).alias(right_key), *attrs, F.explode(salts).alias(salt))
    right = right.hint("shuffle_hash")
    joined = left.join(right, (left[key] == right[right_key]) & (left[salt] == right[salt]), "inner")
    return joined.select(*[left[c] for c in log.columns], *[right[c] for c in attrs])


def enrich(
    log: DataFrame,
    users: DataFrame,
    strategy: str = "auto",
    buckets: int = 10,
    key: str = "user_id",
    broadcast_max_bytes: int = DEFAULT_BROADCAST_MAX_BYTES,
    hot_share: float | None = None,
) -> DataFrame:
    """Log columns in table order, then the extract's other columns, for every matching pair."""
    if strategy not in STRATEGIES:
        raise ValueError(f"strategy must be one of {STRATEGIES}, got {strategy!r}")
    attrs = _attributes(log, users, key)
    if strategy == "salted":
        return enrich_salted(log, users, buckets, key, hot_share)
    right_key = unique_name(f"{key}_r", set(log.columns) | set(users.columns))
    right = users.select(F.col(key).alias(right_key), *attrs)
    if strategy == "broadcast":
        # The size check is one pass over the extract; a larger extract
        # would not fit every executor, so fall back to the salted join.
        if _size(users) > broadcast_max_bytes:
            return enrich_salted(log, users, buckets, key, hot_share)
        right = F.broadcast(right)
    else:
        right = small_or_hashed(right)
    joined = log.join(right, log[key] == right[right_key], "inner")
    return joined.select(*[log[c] for c in log.columns], *[right[c] for c in attrs])


def unmatched_interactions(log: DataFrame, users: DataFrame, key: str = "user_id") -> DataFrame:
    """Log rows the inner join drops: NULL key or no extract row with an equal key."""
    keys = users.select(F.col(key).alias("__k")).where(F.col("__k").isNotNull())
    return log.join(keys, log[key] == keys["__k"], "left_anti")


def key_frequencies(log: DataFrame, key: str = "user_id") -> DataFrame:
    """Rows per join key (NULL included) and the key's share of all rows."""
    total = log.select(F.count(F.lit(1))).scalar()
    return (
        log.groupBy(F.col(key).alias(key))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("share", F.col("rows") / total)
    )


def top_join_keys(log: DataFrame, k: int = 50, key: str = "user_id") -> DataFrame:
    """The ``k`` busiest keys ranked by rows, ties by key ascending with NULL first."""
    order = [F.col("rows").desc(), F.col(key).asc_nulls_first()]
    top = log.groupBy(F.col(key).alias(key)).agg(F.count(F.lit(1)).alias("rows")).orderBy(*order).limit(k)
    # The window runs over the k rows kept by the limit.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), key, "rows")


def page_popularity_top(log: DataFrame, k: int = 100, user_col: str = "user_id") -> DataFrame:
    """The ``k`` most acted-on pages with distinct users and total duration."""
    order = [F.col("actions").desc(), F.col("page_id").asc()]
    top = (
        log.where(F.col("page_id").isNotNull())
        .groupBy("page_id")
        .agg(
            F.count(F.lit(1)).alias("actions"),
            F.count_distinct(user_col).alias("users"),
            F.sum(F.col("duration_ms").cast("long")).alias("total_duration_ms"),
        )
        .orderBy(*order)
        .limit(k)
    )
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "page_id", "actions", "users", "total_duration_ms"
    )


# Reference SQL (DuckDB) for the tests.
ENRICH_INTERACTIONS_SQL = """
SELECT l.user_id, l."timestamp", l.action_type, l.page_id, l.duration_ms, l.app_version, l.ingest_time,
       m.join_date, m.country, m.device_type, m.subscription_type
FROM user_interactions l JOIN user_metadata m ON l.user_id = m.user_id"""

UNMATCHED_INTERACTIONS_SQL = """
SELECT * FROM user_interactions l
WHERE l.user_id IS NULL OR NOT EXISTS (SELECT 1 FROM user_metadata m WHERE m.user_id = l.user_id)"""

KEY_FREQUENCIES_SQL = """
SELECT user_id, count(*) AS rows, count(*) / (SELECT count(*) FROM user_interactions) AS share
FROM user_interactions GROUP BY user_id"""

TOP_JOIN_KEYS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rows DESC, user_id ASC NULLS FIRST) AS INTEGER) AS rank, user_id, rows
FROM (SELECT user_id, count(*) AS rows FROM user_interactions GROUP BY user_id)
QUALIFY rank <= 50"""

PAGE_POPULARITY_TOP_SQL = """
SELECT CAST(row_number() OVER (ORDER BY actions DESC, page_id ASC) AS INTEGER) AS rank,
       page_id, actions, users, total_duration_ms
FROM (
  SELECT page_id, count(*) AS actions, count(DISTINCT user_id) AS users,
         CAST(sum(duration_ms) AS BIGINT) AS total_duration_ms
  FROM user_interactions WHERE page_id IS NOT NULL GROUP BY page_id
)
QUALIFY rank <= 100"""

ENRICHED_LOG_BY_DATE_SQL = (
    "WITH "
    + PARSED_LOG_SQL
    + """
SELECT l.user_id, l."timestamp", l.action_type, l.page_id, l.duration_ms, l.app_version, l.ingest_time,
       m.join_date, m.country, m.device_type, m.subscription_type, CAST(l.start_time AS DATE) AS activity_date
FROM parsed l JOIN user_metadata m ON l.user_id = m.user_id"""
)
