"""Erasure of users from stored tables and from the outputs computed over them.

The stored inputs are versioned tables (see ``footfall.plans.storage``).  An
erasure commits a version without the users, empties every earlier version,
and runs the batch job again over what is left.  Each step can be repeated, so
a run that broke off is mended by running the same requests again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.enrich import small_or_hashed
from footfall.plans.batch import OUTPUTS, run_batch_on
from footfall.plans.storage import commit_version, empty_old_versions, read_latest

INPUTS = ("user_interactions", "user_metadata", "interaction_redelivery", "user_metadata_versions")


def without_users(table: DataFrame, requests: DataFrame, key: str = "user_id") -> DataFrame:
    """Rows whose user is not among the requests, repeats kept; a NULL user matches no request."""
    asked = small_or_hashed(requests.select(requests[key].alias("__asked")))
    return table.join(asked, table[key] == asked["__asked"], "left_anti")


def _sizes(spark: SparkSession, store: str, outputs: str) -> dict[str, int]:
    tables = {name: read_latest(spark, f"{store}/{name}") for name in INPUTS}
    tables |= {name: spark.read.parquet(f"{outputs}/{name}") for name in OUTPUTS}
    return {name: table.count() for name, table in tables.items()}


def erase_users(spark: SparkSession, requests: DataFrame, store: str, outputs: str) -> DataFrame:
    """Erase the requested users from all inputs under ``store`` and correct the batch job's ``outputs``.

    Returns one row per stored table: table_name, rows_before, rows_after.
    """
    before = _sizes(spark, store, outputs)
    for name in INPUTS:
        path = f"{store}/{name}"
        commit_version(without_users(read_latest(spark, path), requests), path)
        empty_old_versions(spark, path)
    run_batch_on(spark, read_latest(spark, f"{store}/user_interactions"), read_latest(spark, f"{store}/user_metadata"), outputs)
    after = _sizes(spark, store, outputs)
    rows = [(name, before[name], after[name]) for name in before]
    return spark.createDataFrame(rows, "table_name string, rows_before long, rows_after long")
