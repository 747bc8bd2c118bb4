"""Active-user metrics: daily, weekly, monthly, rolling and by attribute.

Exact distinct counts are planned by Spark as a two-phase aggregate: rows
are first de-duplicated per (period, user) on the map side and only then
counted per period, so a user with a third of all rows costs one row per
period after the partial aggregate.  Metrics that combine the log with
the user extract pre-aggregate both sides to distinct (user, period) and
(user, attribute) pairs before joining, which keeps the join input
proportional to users, not actions.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.audit import with_audit_columns
from footfall.functions.text import lower_clean, upper_clean
from footfall.functions.time import parse_wall_date, parse_wall_time, wall_micros
from footfall.operators.common import PARSED_LOG_SQL, month_start, start_date


def daily_active_users(
    log: DataFrame,
    run_ts: _dt.datetime | Column | None = None,
    user_col: str = "user_id",
    ts_col: str = "timestamp",
) -> DataFrame:
    """Distinct users per calendar day of the start (NULL day included), with audit stamps."""
    out = (
        log.select(F.col(user_col).alias("_u"), start_date(ts_col).alias("interaction_date"))
        .groupBy("interaction_date")
        .agg(F.count_distinct("_u").alias("dau"))
    )
    return with_audit_columns(out, run_ts)


def monthly_active_users(
    log: DataFrame,
    run_ts: _dt.datetime | Column | None = None,
    user_col: str = "user_id",
    ts_col: str = "timestamp",
) -> DataFrame:
    """Distinct users per calendar (year, month) of the start, with audit stamps."""
    d = start_date(ts_col)
    out = (
        log.select(F.col(user_col).alias("_u"), F.year(d).alias("year"), F.month(d).alias("month"))
        .groupBy("year", "month")
        .agg(F.count_distinct("_u").alias("mau"))
    )
    return with_audit_columns(out, run_ts)


def user_growth_monthly(log: DataFrame) -> DataFrame:
    """Per month: active users, and how many are new, stayed, came back or left since the month before.

    Months without actions have rows too.  Users meet as distinct (user, month)
    pairs; the running steps after that see one row per month.
    """
    pairs = log.select("user_id", month_start(start_date()).alias("month_start")).dropna().distinct()
    before = F.lag("month_start").over(Window.partitionBy("user_id").orderBy("month_start"))
    stayed = F.col("before") == F.add_months("month_start", -1)
    months = pairs.withColumn("before", before).groupBy("month_start").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count_if(F.col("before").isNull()).alias("new_users"),
        F.count_if(stayed).alias("retained_users"),
        F.count_if(~stayed).alias("returning_users"),
    )
    in_order = Window.orderBy("month_start")
    until = F.coalesce(F.add_months(F.lead("month_start").over(in_order), -1), F.col("month_start"))
    each = months.withColumn("until", until).withColumn("month", F.explode(F.expr("sequence(month_start, until, interval 1 month)")))
    counts = ["active_users", "new_users", "retained_users", "returning_users"]
    full = each.select(F.col("month").alias("month_start"), *[F.when(F.col("month") == F.col("month_start"), F.col(c)).otherwise(0).alias(c) for c in counts])
    lost = F.coalesce(F.lag("active_users").over(in_order), F.lit(0)) - F.col("retained_users")
    return full.withColumn("lost_users", lost)


def week_start(date: Column) -> Column:
    """Monday on or before the date (pure date arithmetic, no time zone involved)."""
    return F.date_sub(date, (F.dayofweek(date) + 5) % 7)


def weekly_active_users(log: DataFrame, user_col: str = "user_id", ts_col: str = "timestamp") -> DataFrame:
    """Distinct users per week starting Monday."""
    return (
        log.select(F.col(user_col).alias("_u"), week_start(start_date(ts_col)).alias("week_start"))
        .groupBy("week_start")
        .agg(F.count_distinct("_u").alias("wau"))
    )


def active_pairs(log: DataFrame, user_col: str = "user_id", ts_col: str = "timestamp") -> DataFrame:
    """Distinct (user_id, activity_date) pairs with both values present."""
    return (
        log.select(F.col(user_col).alias("user_id"), start_date(ts_col).alias("activity_date"))
        .where(F.col("user_id").isNotNull() & F.col("activity_date").isNotNull())
        .distinct()
    )


def rolling_active_users(
    log: DataFrame,
    days: int = 30,
    user_col: str = "user_id",
    ts_col: str = "timestamp",
) -> DataFrame:
    """For every day from the first to the last active day, users active in the ``days`` ending there.

    Each user's active days are turned into non-overlapping coverage
    intervals (an active day covers itself and the next ``days - 1`` days,
    cut at the user's next active day).  The count on a day is then a
    running sum of interval starts minus interval ends, so no (user, day)
    pair is replicated ``days`` times.  The per-user window sees at most one
    row per calendar day, whatever the user's volume.
    """
    pairs = active_pairs(log, user_col, ts_col)
    w = Window.partitionBy("user_id").orderBy("activity_date")
    nxt = F.lead("activity_date").over(w)
    cover_end = F.coalesce(F.least(F.date_add("activity_date", days - 1), F.date_sub(nxt, 1)), F.date_add("activity_date", days - 1))
    # Each coverage interval becomes +1 on its first day and -1 the day after its end.
    events = pairs.withColumn("cover_end", cover_end).select(
        F.explode(
            F.array(
                F.struct(F.col("activity_date").alias("d"), F.lit(1).alias("delta"), F.lit(True).alias("start")),
                F.struct(F.date_add("cover_end", 1).alias("d"), F.lit(-1).alias("delta"), F.lit(False).alias("start")),
            )
        ).alias("e")
    ).select("e.*")
    daily = events.groupBy("d").agg(F.sum("delta").alias("delta"), F.max("start").alias("active"))
    # The windows below run over one row per event day, which the calendar
    # bounds, not the log size.  Each event day's running count holds until
    # the next event day; days after the last active day are dropped.
    by_day = Window.orderBy("d")
    counted = daily.select(
        "d",
        F.sum("delta").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("n"),
        F.lead("d").over(by_day).alias("next_d"),
        F.max(F.when(F.col("active"), F.col("d"))).over(Window.partitionBy()).alias("last_d"),
    )
    until = F.least(F.coalesce(F.date_sub("next_d", 1), F.col("last_d")), F.col("last_d"))
    return counted.where(F.col("d") <= F.col("last_d")).select(
        F.explode(F.sequence("d", until)).alias("activity_date"),
        F.col("n").cast("long").alias("active_users_30d"),
    )


def dau_mau_stickiness(log: DataFrame, user_col: str = "user_id", ts_col: str = "timestamp") -> DataFrame:
    """Daily actives over the actives of the same calendar month, in one pass over the log.

    A window per (user, month) over distinct (user, day) pairs, at most 31
    rows each, marks a user's first active day of the month; one aggregate
    per day gives the day's actives and those first days, and a window per
    month over the daily rows (at most 31) sums the first days into the
    month's actives.
    """
    pairs = active_pairs(log, user_col, ts_col).withColumn("_m", month_start(F.col("activity_date")))
    first = F.col("activity_date") == F.min("activity_date").over(Window.partitionBy("user_id", "_m"))
    daily = (
        pairs.withColumn("_first", first.cast("long"))
        .groupBy("activity_date", "_m")
        .agg(F.count(F.lit(1)).alias("dau"), F.sum("_first").alias("_firsts"))
    )
    mau = F.sum("_firsts").over(Window.partitionBy("_m"))
    return daily.select("activity_date", "dau", mau.alias("mau")).withColumn(
        "stickiness", F.col("dau") / F.col("mau")
    )


def dau_by_country(log: DataFrame, users: DataFrame, user_col: str = "user_id", ts_col: str = "timestamp") -> DataFrame:
    """Distinct active users per day and cleaned country over the inner-joined log."""
    days = log.select(F.col(user_col).alias("user_id"), start_date(ts_col).alias("activity_date")).where(
        F.col("user_id").isNotNull()
    ).distinct()
    countries = users.select("user_id", upper_clean("country").alias("country")).distinct()
    return (
        days.join(countries, "user_id")
        .groupBy("activity_date", "country")
        .agg(F.count(F.lit(1)).alias("dau"))
    )


def unusual_days(log: DataFrame, around: int = 17, threshold: float = 4.5) -> DataFrame:
    """Daily actives split into trend, weekday pattern and rest, and the days whose rest stands out.

    Dates without actions count as 0. The trend is the median of the dates up to
    ``around`` days away, the weekday's effect the median of what that leaves, and a day is
    unusual if its rest exceeds ``threshold`` times the median size of all rests.
    After the count per day, each step sees one row per calendar date.
    """
    found = log.where("user_id is not null").select(start_date().alias("d"), "user_id").groupBy("d").agg(F.count_distinct("user_id").alias("dau"))
    span = log.agg(F.min(start_date()).alias("low"), F.max(start_date()).alias("high")).where("low is not null")
    dates = span.select(F.explode(F.sequence("low", "high")).alias("activity_date"))
    days = dates.join(found, F.col("activity_date") == F.col("d"), "left").select("activity_date", F.coalesce("dau", F.lit(0).cast("long")).alias("dau"))
    every = Window.partitionBy(F.lit(0))
    near = F.array_sort(F.collect_list("dau").over(every.orderBy("activity_date").rowsBetween(-around, around)))
    days = days.withColumn("near", near).withColumn("n", F.size("near"))
    days = days.withColumn("trend", F.expr("(near[(n - 1) div 2] + near[n div 2]) / 2")).drop("near", "n")
    days = days.withColumn("weekday_effect", F.median(F.col("dau") - F.col("trend")).over(Window.partitionBy(F.weekday("activity_date"))))
    days = days.withColumn("rest", F.col("dau") - F.col("trend") - F.col("weekday_effect"))
    return days.withColumn("unusual", F.abs("rest") > threshold * F.median(F.abs("rest")).over(every))


def user_lifetime_curve(log: DataFrame, gone_after: int = 30) -> DataFrame:
    """Share of users still active after each number of days, by the product-limit estimate.

    A user whose last date lies at least ``gone_after`` days before the log's last one has left;
    the others count as present up to their last date only. After one row per
    user, the running steps see one row per number of days.
    """
    spans = log.where("user_id is not null").select("user_id", start_date().alias("d")).where("d is not null")
    spans = spans.groupBy("user_id").agg(F.min("d").alias("first"), F.max("d").alias("last"))
    latest = spans.agg(F.max("last").alias("end"))
    left = F.date_diff(latest.select("end").scalar(), "last") >= gone_after
    ages = spans.groupBy(F.date_diff("last", "first").alias("lifetime_days")).agg(F.count_if(left).alias("left_users"), F.count_if(~left).alias("still_active"))
    order = Window.partitionBy(F.lit(0)).orderBy("lifetime_days")
    ages = ages.withColumn("at_risk", F.sum(F.col("left_users") + F.col("still_active")).over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    stay = F.product(1 - F.col("left_users") / F.col("at_risk")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return ages.select("lifetime_days", "at_risk", "left_users", "still_active", stay.alias("surviving_share"))


def dau_revisions(log: DataFrame) -> DataFrame:
    """How each day's actives grew by arrival date, and which share of the final figure was known by then.

    A user becomes known for a day with the first of their rows to arrive.
    """
    first = log.where("user_id is not null").select("user_id", "ingest_time", start_date().alias("interaction_date")).where("interaction_date is not null")
    first = first.groupBy("interaction_date", "user_id").agg(F.min("ingest_time").alias("seen"))
    added = first.groupBy("interaction_date", F.to_date("seen").alias("known_on")).agg(F.count(F.lit(1)).alias("added_users"))
    day = Window.partitionBy("interaction_date")
    so_far = F.sum("added_users").over(day.orderBy("known_on").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return added.withColumn("dau", so_far).withColumn("final_share", F.col("dau") / F.sum("added_users").over(day))


def mau_by_subscription(log: DataFrame, users: DataFrame, user_col: str = "user_id", ts_col: str = "timestamp") -> DataFrame:
    """Distinct active users per calendar month and cleaned tier over the inner-joined log."""
    d = start_date(ts_col)
    months = log.select(
        F.col(user_col).alias("user_id"), F.year(d).alias("year"), F.month(d).alias("month")
    ).where(F.col("user_id").isNotNull()).distinct()
    tiers = users.select("user_id", lower_clean("subscription_type").alias("subscription_type")).distinct()
    return (
        months.join(tiers, "user_id")
        .groupBy("year", "month", "subscription_type")
        .agg(F.count(F.lit(1)).alias("mau"))
    )


def daily_actions_by_type(log: DataFrame, user_col: str = "user_id", ts_col: str = "timestamp") -> DataFrame:
    """Actions, distinct users and total duration per day and cleaned action name."""
    return (
        log.select(
            start_date(ts_col).alias("activity_date"),
            lower_clean("action_type").alias("action"),
            F.col(user_col).alias("_u"),
            F.col("duration_ms").cast("long").alias("_d"),
        )
        .groupBy("activity_date", "action")
        .agg(
            F.count(F.lit(1)).alias("actions"),
            F.count_distinct("_u").alias("users"),
            F.sum("_d").alias("total_duration_ms"),
        )
    )


def app_version_adoption(log: DataFrame, user_col: str = "user_id", ts_col: str = "timestamp") -> DataFrame:
    """Distinct users and actions per month and app version; works without the version column."""
    version = F.col("app_version") if "app_version" in log.columns else F.lit(None).cast("string")
    return (
        log.select(
            month_start(start_date(ts_col)).alias("month_start"),
            version.alias("app_version"),
            F.col(user_col).alias("_u"),
        )
        .groupBy("month_start", "app_version")
        .agg(F.count_distinct("_u").alias("users"), F.count(F.lit(1)).alias("actions"))
    )


def new_users_daily(log: DataFrame, user_col: str = "user_id", ts_col: str = "timestamp") -> DataFrame:
    """Users first seen on each day against all users active that day.

    One pass: a per-user window over distinct (user, day) pairs, which holds
    at most one row per calendar day for any user, marks each user's first
    day; one aggregate per day then counts actives and newcomers.
    """
    pairs = active_pairs(log, user_col, ts_col)
    first = F.col("activity_date") == F.min("activity_date").over(Window.partitionBy("user_id"))
    return (
        pairs.withColumn("_new", first.cast("long"))
        .groupBy("activity_date")
        .agg(F.sum("_new").alias("new_users"), F.count(F.lit(1)).alias("active_users"))
        .select(
            "activity_date",
            "new_users",
            "active_users",
            (F.col("active_users") - F.col("new_users")).alias("returning_users"),
        )
    )


def user_activity_profile(log: DataFrame, user_col: str = "user_id", ts_col: str = "timestamp") -> DataFrame:
    """Per user: first and last start, actions, active days, distinct pages, total duration."""
    start = parse_wall_time(ts_col)
    return (
        log.where(F.col(user_col).isNotNull())
        .select(
            F.col(user_col).alias("user_id"),
            start.alias("_s"),
            F.to_date(start).alias("_d"),
            F.col("page_id").alias("_p"),
            F.col("duration_ms").cast("long").alias("_ms"),
        )
        .groupBy("user_id")
        .agg(
            F.min("_s").alias("first_seen"),
            F.max("_s").alias("last_seen"),
            F.count(F.lit(1)).alias("actions"),
            F.count_distinct("_d").alias("active_days"),
            F.count_distinct("_p").alias("distinct_pages"),
            F.sum("_ms").alias("total_duration_ms"),
        )
    )


def cohort_retention_monthly(log: DataFrame, users: DataFrame, user_col: str = "user_id", ts_col: str = "timestamp") -> DataFrame:
    """Monthly active users split by sign-up month, with each cohort's size."""
    signup = (
        users.select("user_id", parse_wall_date("join_date").alias("_j"))
        .where(F.col("_j").isNotNull())
        .groupBy("user_id")
        .agg(month_start(F.min("_j")).alias("cohort_month"))
    )
    sizes = signup.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    activity = (
        log.select(F.col(user_col).alias("user_id"), month_start(start_date(ts_col)).alias("activity_month"))
        .where(F.col("user_id").isNotNull() & F.col("activity_month").isNotNull())
        .distinct()
    )
    active = (
        activity.join(signup, "user_id")
        .groupBy("cohort_month", "activity_month")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    return active.join(sizes, "cohort_month").select("cohort_month", "activity_month", "cohort_size", "active_users")


def hourly_activity_profile(log: DataFrame, user_col: str = "user_id", ts_col: str = "timestamp") -> DataFrame:
    """Actions and distinct users by ISO weekday (1 = Monday) and hour of the start."""
    start = parse_wall_time(ts_col)
    return (
        log.select(
            ((F.dayofweek(start) + 5) % 7 + 1).alias("weekday"),
            F.hour(start).alias("hour"),
            F.col(user_col).alias("_u"),
        )
        .where(F.col("weekday").isNotNull())
        .groupBy("weekday", "hour")
        .agg(F.count(F.lit(1)).alias("actions"), F.count_distinct("_u").alias("users"))
    )


def inactive_users(log: DataFrame, min_days: int = 30, user_col: str = "user_id", ts_col: str = "timestamp") -> DataFrame:
    """Users whose last active day lies at least ``min_days`` before the log's last active day.

    A churn watch list: user_id, last_active_date and days_inactive,
    measured against the latest active day of the whole log (a scalar
    subquery), not the wall clock, so reruns over the same log agree.
    """
    pairs = log.select(F.col(user_col).alias("user_id"), start_date(ts_col).alias("d")).where(
        F.col("user_id").isNotNull() & F.col("d").isNotNull()
    )
    end = pairs.select(F.max("d")).scalar()
    return (
        pairs.groupBy("user_id")
        .agg(F.max("d").alias("last_active_date"))
        .select("user_id", "last_active_date", F.datediff(end, F.col("last_active_date")).alias("days_inactive"))
        .where(F.col("days_inactive") >= min_days)
    )


def with_arrival_lag(log: DataFrame, ts_col: str = "timestamp", ingest_col: str = "ingest_time") -> DataFrame:
    """Add ``lag_seconds``: ingest time minus start, whole seconds truncated toward zero."""
    micros = wall_micros(ingest_col) - wall_micros(parse_wall_time(ts_col))
    return log.withColumn("lag_seconds", ((micros - micros % 1_000_000) / 1_000_000).cast("long"))


def late_arrival_report(log: DataFrame, late_after_seconds: int = 3600, ts_col: str = "timestamp") -> DataFrame:
    """Per start date: rows, rows that arrived more than ``late_after_seconds`` late, longest lag."""
    lagged = with_arrival_lag(log.select(ts_col, "ingest_time"), ts_col)
    return (
        lagged.select(start_date(ts_col).alias("activity_date"), "lag_seconds")
        .where(F.col("activity_date").isNotNull())
        .groupBy("activity_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("lag_seconds") > late_after_seconds).alias("late_rows"),
            F.max("lag_seconds").alias("max_lag_seconds"),
        )
    )


# Reference SQL (DuckDB) for the tests; audit stamps are left out.
_PARSED = "WITH " + PARSED_LOG_SQL

DAILY_ACTIVE_USERS_SQL = _PARSED + """
SELECT CAST(start_time AS DATE) AS interaction_date, count(DISTINCT user_id) AS dau
FROM parsed GROUP BY 1"""

MONTHLY_ACTIVE_USERS_SQL = _PARSED + """
SELECT CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month,
       count(DISTINCT user_id) AS mau
FROM parsed GROUP BY 1, 2"""

WEEKLY_ACTIVE_USERS_SQL = _PARSED + """
SELECT CAST(start_time AS DATE) - CAST(isodow(start_time) - 1 AS INTEGER) AS week_start,
       count(DISTINCT user_id) AS wau
FROM parsed GROUP BY 1"""

_PAIRS = """,
pairs AS (
  SELECT DISTINCT user_id, CAST(start_time AS DATE) AS d FROM parsed
  WHERE user_id IS NOT NULL AND start_time IS NOT NULL
)"""

ROLLING_30_DAY_ACTIVE_USERS_SQL = _PARSED + _PAIRS + """,
calendar AS (
  SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS activity_date FROM pairs
)
SELECT c.activity_date, count(DISTINCT p.user_id) AS active_users_30d
FROM calendar c LEFT JOIN pairs p ON p.d BETWEEN c.activity_date - 29 AND c.activity_date
GROUP BY c.activity_date"""

DAU_MAU_STICKINESS_SQL = _PARSED + _PAIRS + """,
dau AS (SELECT d, count(*) AS dau FROM pairs GROUP BY d),
mau AS (SELECT CAST(date_trunc('month', d) AS DATE) AS m, count(DISTINCT user_id) AS mau FROM pairs GROUP BY 1)
SELECT d AS activity_date, dau, mau, dau / mau AS stickiness
FROM dau JOIN mau ON CAST(date_trunc('month', d) AS DATE) = m"""

DAU_BY_COUNTRY_SQL = _PARSED + r"""
SELECT CAST(l.start_time AS DATE) AS activity_date,
       upper(regexp_replace(m.country, '^\s+|\s+$', '', 'g')) AS country,
       count(DISTINCT l.user_id) AS dau
FROM parsed l JOIN user_metadata m ON l.user_id = m.user_id
GROUP BY 1, 2"""

MAU_BY_SUBSCRIPTION_SQL = _PARSED + r"""
SELECT CAST(year(l.start_time) AS INTEGER) AS year, CAST(month(l.start_time) AS INTEGER) AS month,
       lower(regexp_replace(m.subscription_type, '^\s+|\s+$', '', 'g')) AS subscription_type,
       count(DISTINCT l.user_id) AS mau
FROM parsed l JOIN user_metadata m ON l.user_id = m.user_id
GROUP BY 1, 2, 3"""

DAILY_ACTIONS_BY_TYPE_SQL = _PARSED + r"""
SELECT CAST(start_time AS DATE) AS activity_date,
       lower(regexp_replace(action_type, '^\s+|\s+$', '', 'g')) AS action,
       count(*) AS actions, count(DISTINCT user_id) AS users,
       CAST(sum(duration_ms) AS BIGINT) AS total_duration_ms
FROM parsed GROUP BY 1, 2"""

APP_VERSION_ADOPTION_SQL = _PARSED + """
SELECT CAST(date_trunc('month', start_time) AS DATE) AS month_start, app_version,
       count(DISTINCT user_id) AS users, count(*) AS actions
FROM parsed GROUP BY 1, 2"""

NEW_USERS_DAILY_SQL = _PARSED + _PAIRS + """,
firsts AS (SELECT user_id, min(d) AS first_d FROM pairs GROUP BY user_id),
active AS (SELECT d, count(*) AS active_users FROM pairs GROUP BY d),
new AS (SELECT first_d, count(*) AS new_users FROM firsts GROUP BY first_d)
SELECT a.d AS activity_date, CAST(coalesce(n.new_users, 0) AS BIGINT) AS new_users, a.active_users,
       CAST(a.active_users - coalesce(n.new_users, 0) AS BIGINT) AS returning_users
FROM active a LEFT JOIN new n ON a.d = n.first_d"""

USER_ACTIVITY_PROFILE_SQL = _PARSED + """
SELECT user_id, min(start_time) AS first_seen, max(start_time) AS last_seen, count(*) AS actions,
       count(DISTINCT CAST(start_time AS DATE)) AS active_days, count(DISTINCT page_id) AS distinct_pages,
       CAST(sum(duration_ms) AS BIGINT) AS total_duration_ms
FROM parsed WHERE user_id IS NOT NULL GROUP BY user_id"""

COHORT_RETENTION_MONTHLY_SQL = _PARSED + r""",
joined AS (
  SELECT user_id,
    CASE WHEN regexp_full_match(regexp_replace(join_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
          AND NOT starts_with(regexp_replace(join_date, '^\s+|\s+$', '', 'g'), '0000')
         THEN CAST(try_strptime(regexp_replace(join_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS j
  FROM user_metadata
),
signup AS (
  SELECT user_id, CAST(date_trunc('month', min(j)) AS DATE) AS cohort_month FROM joined
  WHERE j IS NOT NULL GROUP BY user_id
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM signup GROUP BY 1),
activity AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', start_time) AS DATE) AS activity_month
  FROM parsed WHERE user_id IS NOT NULL AND start_time IS NOT NULL
)
SELECT s.cohort_month, a.activity_month, z.cohort_size, count(*) AS active_users
FROM activity a JOIN signup s ON a.user_id = s.user_id JOIN sizes z ON s.cohort_month = z.cohort_month
GROUP BY 1, 2, 3"""

HOURLY_ACTIVITY_PROFILE_SQL = _PARSED + """
SELECT CAST(isodow(start_time) AS INTEGER) AS weekday, CAST(hour(start_time) AS INTEGER) AS hour,
       count(*) AS actions, count(DISTINCT user_id) AS users
FROM parsed WHERE start_time IS NOT NULL GROUP BY 1, 2"""

_LAGGED = """,
lagged AS (
  SELECT *, CAST(trunc((epoch_us(ingest_time) - epoch_us(start_time)) / 1000000.0) AS BIGINT) AS lag_seconds
  FROM parsed WHERE start_time IS NOT NULL
)"""

LATE_ARRIVAL_REPORT_SQL = _PARSED + _LAGGED + """
SELECT CAST(start_time AS DATE) AS activity_date, count(*) AS rows,
       count(*) FILTER (WHERE lag_seconds > 3600) AS late_rows, max(lag_seconds) AS max_lag_seconds
FROM lagged GROUP BY 1"""

LATE_ROWS_QUARANTINE_SQL = _PARSED + _LAGGED + """
SELECT user_id, "timestamp", action_type, page_id, duration_ms, app_version, ingest_time, lag_seconds
FROM lagged WHERE lag_seconds > 172800"""

INACTIVE_USERS_SQL = _PARSED + """,
last AS (
  SELECT user_id, max(CAST(start_time AS DATE)) AS last_active_date FROM parsed
  WHERE user_id IS NOT NULL AND start_time IS NOT NULL GROUP BY user_id
),
ends AS (SELECT max(last_active_date) AS end_date FROM last)
SELECT user_id, last_active_date, CAST(end_date - last_active_date AS INTEGER) AS days_inactive
FROM last, ends WHERE end_date - last_active_date >= 30"""

USER_GROWTH_MONTHLY_SQL = (
    "WITH " + PARSED_LOG_SQL + """,
pairs AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', start_time) AS DATE) AS month FROM parsed
  WHERE user_id IS NOT NULL AND start_time IS NOT NULL
),
months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month_start FROM pairs),
flagged AS (
  SELECT p.*, p.month = min(p.month) OVER (PARTITION BY p.user_id) AS is_new, b.user_id IS NOT NULL AS stayed, a.user_id IS NULL AS leaves
  FROM pairs p
  LEFT JOIN pairs b ON b.user_id = p.user_id AND b.month = p.month - INTERVAL 1 MONTH
  LEFT JOIN pairs a ON a.user_id = p.user_id AND a.month = p.month + INTERVAL 1 MONTH
)
SELECT month_start, count(f.user_id) AS active_users, count(*) FILTER (WHERE is_new) AS new_users,
       count(*) FILTER (WHERE stayed) AS retained_users, count(*) FILTER (WHERE NOT stayed AND NOT is_new) AS returning_users,
       (SELECT count(*) FROM flagged g WHERE g.leaves AND g.month = month_start - INTERVAL 1 MONTH) AS lost_users
FROM months LEFT JOIN flagged f ON f.month = month_start GROUP BY month_start"""
)

UNUSUAL_DAYS_SQL = (
    "WITH "
    + PARSED_LOG_SQL
    + """,
days AS (SELECT CAST(unnest(generate_series(min(start_time)::DATE, max(start_time)::DATE, INTERVAL 1 DAY)) AS DATE) AS activity_date FROM parsed),
counted AS (
  SELECT d.activity_date, count(DISTINCT p.user_id) AS dau FROM days d LEFT JOIN parsed p ON CAST(p.start_time AS DATE) = d.activity_date GROUP BY 1
),
trended AS (SELECT *, median(dau) OVER (ORDER BY activity_date ROWS BETWEEN 17 PRECEDING AND 17 FOLLOWING) AS trend FROM counted),
weekly AS (SELECT *, median(dau - trend) OVER (PARTITION BY dayofweek(activity_date)) AS weekday_effect FROM trended),
rested AS (SELECT *, dau - trend - weekday_effect AS rest FROM weekly)
SELECT *, abs(rest) > 4.5 * median(abs(rest)) OVER () AS unusual FROM rested"""
)

USER_LIFETIME_CURVE_SQL = (
    "WITH "
    + PARSED_LOG_SQL
    + """,
spans AS (
  SELECT user_id, min(start_time)::DATE AS first, max(start_time)::DATE AS last FROM parsed
  WHERE user_id IS NOT NULL AND start_time IS NOT NULL GROUP BY 1
),
ages AS (
  SELECT CAST(last - first AS INTEGER) AS lifetime_days, count_if((SELECT max(last) FROM spans) - last >= 30) AS left_users,
         count_if((SELECT max(last) FROM spans) - last < 30) AS still_active FROM spans GROUP BY 1
),
risks AS (SELECT *, sum(left_users + still_active) OVER (ORDER BY lifetime_days DESC) AS at_risk FROM ages)
SELECT a.lifetime_days, any_value(a.at_risk) AS at_risk, any_value(a.left_users) AS left_users,
       any_value(a.still_active) AS still_active, product(1 - b.left_users / b.at_risk) AS surviving_share
FROM risks a JOIN risks b ON b.lifetime_days <= a.lifetime_days GROUP BY 1"""
)

DAU_REVISIONS_SQL = (
    "WITH "
    + PARSED_LOG_SQL
    + """,
seen AS (
  SELECT CAST(start_time AS DATE) AS interaction_date, user_id, min(ingest_time)::DATE AS known_on FROM parsed
  WHERE start_time IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2
),
moments AS (SELECT DISTINCT interaction_date, known_on FROM seen)
SELECT m.interaction_date, m.known_on, count_if(s.known_on = m.known_on) AS added_users, count_if(s.known_on <= m.known_on) AS dau,
       count_if(s.known_on <= m.known_on) / count(*) AS final_share
FROM moments m JOIN seen s USING (interaction_date) GROUP BY ALL"""
)
