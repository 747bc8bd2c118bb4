"""Audit stamps carried by every published activity table."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def run_time_column(run_ts: _dt.datetime | Column | None = None) -> Column:
    """The run time as a TIMESTAMP column: a fixed value when given, else the query start."""
    if run_ts is None:
        return F.current_timestamp()
    if isinstance(run_ts, Column):
        return run_ts.cast("timestamp")
    return F.lit(run_ts).cast("timestamp")


def with_audit_columns(df: DataFrame, run_ts: _dt.datetime | Column | None = None) -> DataFrame:
    """Append ``created_at`` and ``updated_at``, both equal to the run time."""
    ts = run_time_column(run_ts)
    return df.withColumns({"created_at": ts, "updated_at": ts})
