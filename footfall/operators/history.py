"""What is known about a user over time: attribute periods, and the log joined to them.

Input is a table of saved versions of the user extract.  A user's versions
are ordered by updated_at, version and the four attributes, ascending with
NULL first; rows that repeat change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.time import parse_wall_time
from footfall.operators.common import PARSED_LOG_SQL
from footfall.operators.enrich import enrich
from footfall.plans.storage import stored

ATTRIBUTES = ["join_date", "country", "device_type", "subscription_type"]


def user_attribute_history(versions: DataFrame) -> DataFrame:
    """One row per user and period in which no attribute changed; valid_to is NULL for the current one.

    Of versions saved at the same moment the last counts, which a partial
    aggregate finds before the rows of a user meet.
    """
    last = versions.groupBy("user_id", "updated_at").agg(F.max(F.struct("version", *ATTRIBUTES)).alias("v"))
    held = last.select("user_id", F.col("updated_at").alias("valid_from"), F.struct(*[F.col(f"v.{a}") for a in ATTRIBUTES]).alias("held"))
    in_order = Window.partitionBy("user_id").orderBy("valid_from")
    changed = held.withColumn("before", F.lag("held").over(in_order)).where(~F.col("held").eqNullSafe(F.col("before")))
    valid_to = F.lead("valid_from").over(in_order)
    periods = changed.select("user_id", "held.*", "valid_from", valid_to.alias("valid_to"))
    return periods.withColumn("is_current", F.col("valid_to").isNull())


def enrich_as_of(log: DataFrame, versions: DataFrame) -> DataFrame:
    """The log with the attributes each user had when the action began, each action once.

    An action before the first version takes the first, one without a start
    the last; actions of unknown users are dropped.  Each version holds until
    the next one's time, so of a user's versions an action matches exactly one and the
    join never multiplies rows.  Repeated versions and all but the last of one moment hold for no time.
    The periods are stored first, which lets adaptive execution split a hot user's actions.
    """
    in_order = Window.partitionBy("user_id").orderBy(*[F.col(c).asc_nulls_first() for c in ("updated_at", "version", *ATTRIBUTES)])
    periods = versions.withColumns({
        "__from": F.when(F.row_number().over(in_order) > 1, F.col("updated_at")),
        "__to": F.lead("updated_at").over(in_order),
        "__last": F.lead(F.lit(False), 1, True).over(in_order),
    })
    periods = stored(periods.select("user_id", "version", *ATTRIBUTES, "__from", "__to", "__last"), "user-versions")
    joined = enrich(log.withColumn("__start", parse_wall_time("timestamp")), periods)
    held = "if(__start is null, __last, (__from is null or __from <= __start) and (__last or __start < __to))"
    return joined.where(held).select(*log.columns, "version", *ATTRIBUTES)


# Reference SQL (DuckDB) for the tests.
_VERSION_ORDER = "updated_at NULLS FIRST, version NULLS FIRST, join_date NULLS FIRST, country NULLS FIRST, device_type NULLS FIRST, subscription_type NULLS FIRST"

USER_ATTRIBUTE_HISTORY_SQL = f"""
WITH ordered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY {_VERSION_ORDER}) AS rn FROM user_metadata_versions
),
last AS (SELECT * FROM ordered QUALIFY rn = max(rn) OVER (PARTITION BY user_id, updated_at)),
changed AS (
  SELECT * FROM last
  WINDOW w AS (PARTITION BY user_id ORDER BY rn)
  QUALIFY lag(rn) OVER w IS NULL OR join_date IS DISTINCT FROM lag(join_date) OVER w OR country IS DISTINCT FROM lag(country) OVER w
    OR device_type IS DISTINCT FROM lag(device_type) OVER w OR subscription_type IS DISTINCT FROM lag(subscription_type) OVER w
)
SELECT user_id, join_date, country, device_type, subscription_type, updated_at AS valid_from,
       lead(updated_at) OVER w AS valid_to, lead(updated_at) OVER w IS NULL AS is_current
FROM changed WINDOW w AS (PARTITION BY user_id ORDER BY rn)"""

ENRICH_AS_OF_SQL = (
    "WITH " + PARSED_LOG_SQL + f""",
log AS (SELECT *, row_number() OVER () AS id FROM parsed),
versions AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY {_VERSION_ORDER}) AS rn FROM user_metadata_versions
),
picked AS (
  SELECT id, CASE WHEN any_value(start_time) IS NULL THEN max(rn)
                  ELSE coalesce(max(rn) FILTER (WHERE updated_at <= start_time), 1) END AS rn
  FROM log JOIN versions USING (user_id) GROUP BY id
)
SELECT l.user_id, l."timestamp", l.action_type, l.page_id, l.duration_ms, l.app_version, l.ingest_time,
       v.version, v.join_date, v.country, v.device_type, v.subscription_type
FROM log l JOIN picked p USING (id) JOIN versions v ON v.user_id = l.user_id AND v.rn = p.rn"""
)
