"""Typed views of the raw inputs: parse the start and sign-up text once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.functions.time import parse_wall_date, parse_wall_time


def as_text_times(log: DataFrame, ts_col: str = "timestamp") -> DataFrame:
    """Give a log whose start column arrived typed the text form every job reads.

    TIMESTAMP_NTZ keeps its wall time; TIMESTAMP is read as the wall time of
    the session zone; DATE becomes midnight; fractions of a second are cut,
    as the text form has whole seconds.  A text column is left unchanged.
    Casting to text (not ``date_format``) keeps TIMESTAMP_NTZ free of the
    session zone.
    """
    kind = log.schema[ts_col].dataType
    if isinstance(kind, T.StringType):
        return log
    if isinstance(kind, T.DateType):
        text = F.concat(F.col(ts_col).cast("string"), F.lit(" 00:00:00"))
    elif isinstance(kind, (T.TimestampNTZType, T.TimestampType)):
        text = F.substring(F.col(ts_col).cast("string"), 1, 19)
    else:
        raise TypeError(f"{ts_col} must be text, a timestamp or a date, not {kind.simpleString()}")
    return log.withColumn(ts_col, text)


def interactions_typed(log: DataFrame, ts_col: str = "timestamp") -> DataFrame:
    """Replace the start text by ``start_time`` (TIMESTAMP_NTZ) and ``start_valid``.

    One row per log row; bad text gives NULL and never fails the read.
    """
    start = parse_wall_time(ts_col)
    rest = [c for c in log.columns if c not in ("user_id", ts_col)]
    return log.select(
        "user_id",
        start.alias("start_time"),
        start.isNotNull().alias("start_valid"),
        *rest,
    )


def metadata_typed(users: DataFrame, date_col: str = "join_date") -> DataFrame:
    """Replace the sign-up text by ``join_date`` (DATE) and ``join_valid``."""
    joined = parse_wall_date(date_col)
    rest = [c for c in users.columns if c not in ("user_id", date_col)]
    return users.select(
        "user_id",
        joined.alias("join_date"),
        joined.isNotNull().alias("join_valid"),
        *rest,
    )


# Reference SQL (DuckDB) for the tests.
INTERACTIONS_TYPED_LOAD_SQL = r"""
SELECT user_id, start_time, start_time IS NOT NULL AS start_valid, action_type, page_id, duration_ms,
       app_version, ingest_time
FROM (
  SELECT *,
    CASE WHEN regexp_full_match(regexp_replace("timestamp", '^\s+|\s+$', '', 'g'),
                                '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
          AND NOT starts_with(regexp_replace("timestamp", '^\s+|\s+$', '', 'g'), '0000')
         THEN try_strptime(regexp_replace("timestamp", '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S')
    END AS start_time
  FROM user_interactions
)"""

METADATA_TYPED_LOAD_SQL = r"""
SELECT user_id, join_date, join_date IS NOT NULL AS join_valid, country, device_type, subscription_type
FROM (
  SELECT user_id, country, device_type, subscription_type,
    CASE WHEN regexp_full_match(regexp_replace(join_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
          AND NOT starts_with(regexp_replace(join_date, '^\s+|\s+$', '', 'g'), '0000')
         THEN CAST(try_strptime(regexp_replace(join_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE)
    END AS join_date
  FROM user_metadata
)"""
