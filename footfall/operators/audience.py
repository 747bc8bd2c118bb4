"""Who the active users are: every mix of attributes, months that share users, and accounts used in two places at once."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.text import lower_clean, upper_clean
from footfall.operators.common import PARSED_LOG_SQL, SPANS_SQL, month_start, start_date, wall_time_from_epoch, with_spans

_DAY = 86_400
#: Log rows that one task sweeps for shared accounts.
_SWEPT = 100_000
_ATTRIBUTES = {"country": "all_countries", "device_type": "all_devices", "subscription_type": "all_subscriptions"}


def monthly_actives_cube(log: DataFrame, users: DataFrame) -> DataFrame:
    """Monthly active users for every mix of country, device and tier, with all totals.

    A column that a row sums over is NULL and its flag (``all_...``) is true, which
    tells it from a missing value. A user with several extract rows counts once in
    each mix that one of them gives, and once in every total. The log meets the
    extract as distinct (user, month) pairs.
    """
    months = log.where("user_id is not null").select("user_id", month_start(start_date()).alias("month_start")).distinct()
    cleaned = users.select("user_id", upper_clean("country").alias("country"), "device_type", lower_clean("subscription_type").alias("subscription_type"))
    rows = months.join(cleaned.distinct(), "user_id")
    sets = [("month_start", *kept) for n in range(4) for kept in combinations(_ATTRIBUTES, n)]
    cube = rows.groupingSets([[F.col(c) for c in s] for s in sets], "month_start", *_ATTRIBUTES)
    flags = [(F.grouping(c) == 1).alias(flag) for c, flag in _ATTRIBUTES.items()]
    return cube.agg(*flags, F.count_distinct("user_id").alias("mau"))


def daily_user_sketches(log: DataFrame, lg_entries: int = 14) -> DataFrame:
    """(activity_date, users): a theta sketch of each start date's users, of at most 2^lg_entries hashes."""
    rows = log.where("user_id is not null").select(start_date().alias("activity_date"), "user_id").where("activity_date is not null")
    return rows.groupBy("activity_date").agg(F.theta_sketch_agg("user_id", lg_entries).alias("users"))


def monthly_audience_overlap(sketches: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Per pair of months: users active in both, and in one alone, from the stored daily sketches.

    Figures are exact while two months have fewer users than a sketch has entries;
    beyond that their standard error is below 1% of the users of both.
    """
    months = sketches.groupBy(month_start(F.col("activity_date")).alias("month")).agg(F.theta_union_agg("users", lg_entries).alias("users"))
    later = Window.partitionBy(F.lit(0)).orderBy("month").rowsBetween(1, Window.unboundedFollowing)  # one row per calendar month
    pairs = months.withColumn("b", F.collect_list(F.struct("month", "users")).over(later)).select("month", "users", F.explode("b").alias("b"))
    count = lambda sketch: F.theta_sketch_estimate(sketch).cast("long")
    return pairs.select(
        F.col("month").alias("month_a"),
        F.col("b.month").alias("month_b"),
        count(F.theta_intersection("users", "b.users")).alias("shared_users"),
        count(F.theta_difference("users", "b.users")).alias("only_a"),
        count(F.theta_difference("b.users", "users")).alias("only_b"),
    )


def shared_account_report(log: DataFrame) -> DataFrame:
    """Users whose actions overlap in time under different app versions, and for how long.

    Actions are cut at midnight, so each user's days are swept on their own: where
    a version's running count leaves or reaches zero, the number of versions in use
    changes, and between two changes it holds. Every pair of actions counts this
    way, however many others start between them. Tasks get a fixed number of
    rows on average: sorted times shrink so much in a shuffle that its size says
    little of the memory they need.
    """
    parts = log.count() // _SWEPT + 1
    rows = with_spans(log.where("user_id is not null and app_version is not null").select("user_id", "timestamp", "duration_ms", "app_version"))
    rows = rows.where("start_second < end_second")
    days = F.sequence(F.floor(F.col("start_second") / _DAY), F.floor((F.col("end_second") - 1) / _DAY))
    rows = rows.withColumn("day", F.explode(days)).repartition(parts, "user_id", "day")
    begin, end = F.greatest("start_second", F.col("day") * _DAY), F.least("end_second", (F.col("day") + 1) * _DAY)
    moves = F.explode(F.array(F.struct(begin.alias("second"), F.lit(1).alias("step")), F.struct(end.alias("second"), F.lit(-1).alias("step")))).alias("m")
    moves = rows.select("user_id", "day", "app_version", moves).groupBy("user_id", "day", "app_version", "m.second").agg(F.sum("m.step").alias("step"))
    running = F.sum("step").over(Window.partitionBy("user_id", "day", "app_version").orderBy("second"))
    moves = moves.withColumn("now", running)
    used = (F.col("now") > 0).cast("int") - ((F.col("now") - F.col("step")) > 0).cast("int")
    changes = moves.groupBy("user_id", "day", "second").agg(F.sum(used).alias("used"))
    sweep = Window.partitionBy("user_id", "day").orderBy("second")
    changes = changes.withColumns({"versions": F.sum("used").over(sweep), "until": F.lead("second").over(sweep)}).where("versions > 1")
    by_day = changes.groupBy("user_id", "day").agg(F.sum(F.col("until") - F.col("second")).alias("seconds"), F.max("versions").alias("versions"), F.min("second").alias("first"))
    return by_day.groupBy("user_id").agg(
        F.sum("seconds").alias("shared_seconds"),
        F.count(F.lit(1)).alias("shared_days"),
        F.max("versions").alias("max_versions"),
        wall_time_from_epoch(F.min("first")).alias("first_shared"),
    )


# Reference SQL (DuckDB) for the tests.
MONTHLY_ACTIVES_CUBE_SQL = (
    "WITH "
    + PARSED_LOG_SQL
    + r""",
joined AS (
  SELECT date_trunc('month', p.start_time)::DATE AS month_start, p.user_id,
         upper(regexp_replace(m.country, '^\s+|\s+$', '', 'g')) AS country, m.device_type,
         lower(regexp_replace(m.subscription_type, '^\s+|\s+$', '', 'g')) AS subscription_type
  FROM parsed p JOIN user_metadata m ON p.user_id = m.user_id
)
SELECT month_start, country, device_type, subscription_type, grouping(country) = 1 AS all_countries,
       grouping(device_type) = 1 AS all_devices, grouping(subscription_type) = 1 AS all_subscriptions, count(DISTINCT user_id) AS mau
FROM joined GROUP BY month_start, CUBE (country, device_type, subscription_type)"""
)

MONTHLY_AUDIENCE_OVERLAP_SQL = (
    "WITH "
    + PARSED_LOG_SQL
    + """,
active AS (SELECT DISTINCT date_trunc('month', start_time)::DATE AS month, user_id FROM parsed WHERE start_time IS NOT NULL AND user_id IS NOT NULL),
sizes AS (SELECT month, count(*) AS n FROM active GROUP BY 1),
shared AS (SELECT a.month AS month_a, b.month AS month_b, count(*) AS n FROM active a JOIN active b ON a.user_id = b.user_id AND a.month < b.month GROUP BY ALL)
SELECT a.month AS month_a, b.month AS month_b, coalesce(s.n, 0) AS shared_users, a.n - coalesce(s.n, 0) AS only_a, b.n - coalesce(s.n, 0) AS only_b
FROM sizes a JOIN sizes b ON a.month < b.month LEFT JOIN shared s ON s.month_a = a.month AND s.month_b = b.month"""
)

SHARED_ACCOUNT_REPORT_SQL = (
    "WITH "
    + SPANS_SQL
    + """,
seconds AS (
  SELECT user_id, app_version, unnest(range(start_second, end_second)) AS second FROM spans
  WHERE user_id IS NOT NULL AND app_version IS NOT NULL AND start_second < end_second
),
shared AS (SELECT user_id, second, count(DISTINCT app_version) AS versions FROM seconds GROUP BY 1, 2 HAVING count(DISTINCT app_version) > 1)
SELECT user_id, count(*) AS shared_seconds, count(DISTINCT second // 86400) AS shared_days, max(versions) AS max_versions,
       make_timestamp(min(second) * 1000000) AS first_shared
FROM shared GROUP BY 1"""
)
