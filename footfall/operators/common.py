"""Helpers shared by the operators: derived time columns and key handling."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.time import action_end_second, epoch_second, parse_wall_time

# Smallest BIGINT; used as a sort key that precedes every real value.
MIN_LONG = -(2**63)


def wall_time_from_epoch(seconds: Column | str) -> Column:
    """Whole epoch seconds back to a TIMESTAMP_NTZ wall time, with no zone shift."""
    sec = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.timestamp_add("SECOND", sec, F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0)))


def with_spans(
    log: DataFrame,
    ts_col: str = "timestamp",
    dur_col: str = "duration_ms",
) -> DataFrame:
    """Add ``start_time`` (TIMESTAMP_NTZ), ``start_second`` and ``end_second``."""
    start = parse_wall_time(ts_col)
    return (
        log.withColumn("start_time", start)
        .withColumn("start_second", epoch_second("start_time"))
        .withColumn("end_second", action_end_second("start_second", dur_col))
    )


def start_date(ts_col: str = "timestamp") -> Column:
    """Calendar date of the parsed start, NULL when the start is missing or invalid."""
    return F.to_date(parse_wall_time(ts_col))


def month_start(date: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(date, "month")


def unique_name(base: str, taken: Iterable[str]) -> str:
    """A column name starting with ``base`` that is not among ``taken``."""
    taken = set(taken)
    name = base
    i = 0
    while name in taken:
        i += 1
        name = f"{base}_{i}"
    return name


# Reference SQL (DuckDB) shared by the tests of the operators.  The views
# user_interactions, user_metadata and interaction_redelivery hold the raw
# tables.

# The start parsed as parse_wall_time does, over a column named "timestamp".
START_TIME_SQL = r"""CASE WHEN regexp_full_match(regexp_replace("timestamp", '^\s+|\s+$', '', 'g'),
                                '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
          AND NOT starts_with(regexp_replace("timestamp", '^\s+|\s+$', '', 'g'), '0000')
         THEN try_strptime(regexp_replace("timestamp", '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S')
    END"""

# CTE "parsed": the log with start_time.
PARSED_LOG_SQL = "\nparsed AS (\n  SELECT *, " + START_TIME_SQL + " AS start_time\n  FROM user_interactions\n)"

# CTE "spans": parsed plus whole epoch seconds of start and end.
SPANS_SQL = (
    PARSED_LOG_SQL
    + r""",
spans AS (
  SELECT *,
    CAST(epoch(start_time) AS BIGINT) AS start_second,
    CAST(epoch(start_time) AS BIGINT) + CAST(trunc(duration_ms / 1000.0) AS BIGINT) AS end_second
  FROM parsed
)"""
)

# Per-user total order of actions.
USER_ORDER_SQL = r"""PARTITION BY user_id ORDER BY start_second ASC NULLS FIRST, duration_ms ASC NULLS FIRST,
    action_type ASC NULLS FIRST, page_id ASC NULLS FIRST, app_version ASC NULLS FIRST,
    ingest_time ASC NULLS FIRST, "timestamp" ASC NULLS FIRST"""
