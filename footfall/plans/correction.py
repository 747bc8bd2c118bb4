"""Correction of the batch job's stored outputs when the log behind them changes.

Every run writes its four outputs to a folder of its own, compares them with the
current ones and then makes them current by one row in ``commits``. A run that
breaks off leaves the current outputs whole, and a repeated one changes nothing.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.common import start_date
from footfall.plans.batch import OUTPUTS, run_batch_on
from footfall.plans.storage import read_rows

_AUDIT = ("created_at", "updated_at")


def current_outputs(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The committed outputs by name; none before the first run."""
    commits = read_rows(spark, f"{path}/commits")
    return {name: spark.read.parquet(f"{path}/{max(commits).folder}/{name}") for name in OUTPUTS} if commits else {}


def _on_changed_days(both: DataFrame, columns: list[str]) -> DataFrame:
    """Rows (``__step`` 1 now, -1 before) of the start days on which the two tables differ.

    A day is left out when its rows are as many and two independent 64-bit hashes of
    them add up to the same on both sides, which takes one small row per day.
    """
    both = both.withColumn("__day", start_date())
    missing = [F.col(c).isNull() for c in columns]  # hashes skip NULLs, so their places are hashed too
    sums = [F.sum(F.col("__step") * F.xxhash64(F.lit(k), *columns, *missing).cast("decimal(20,0)")).alias(f"s{k}") for k in (1, 2)]
    days = both.groupBy("__day").agg(F.sum("__step").alias("n"), *sums).where("n <> 0 or s1 <> 0 or s2 <> 0")
    days = F.broadcast(days.select(F.col("__day").alias("__changed")))
    return both.join(days, F.col("__day").eqNullSafe(F.col("__changed")), "left_semi")


def changed_rows(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """One row: rows now, and how many were removed and added, copies counted, audit columns aside.

    Both tables meet in one aggregate that adds up the copies of each distinct row.
    Of tables with a row per action only the days that differ are compared so.
    """
    columns = [c for c in after.columns if c not in _AUDIT]
    rows = F.count(F.lit(1))
    if before is None:
        return after.agg(rows.alias("rows"), F.lit(0).cast("long").alias("rows_removed"), rows.alias("rows_added"))
    both = after.select(*columns, F.lit(1).alias("__step")).union(before.select(*columns, F.lit(-1)))
    if "timestamp" in columns:
        both = _on_changed_days(both, columns)
    both = both.groupBy(*columns).agg(F.sum("__step").alias("__step"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    changes = both.agg(total(F.greatest(-F.col("__step"), F.lit(0))).alias("rows_removed"), total(F.greatest("__step", F.lit(0))).alias("rows_added"))
    return after.agg(rows.alias("rows")).crossJoin(changes)


def correct_outputs(spark: SparkSession, log: DataFrame, users: DataFrame, path: str, run_ts: _dt.datetime | None = None) -> DataFrame:
    """Make the four outputs under ``path`` those of the given log; return what changed per output.

    Columns: output, rows, rows_removed, rows_added.
    """
    before, folder = current_outputs(spark, path), f"run-{uuid.uuid4().hex}"
    run_batch_on(spark, log, users, f"{path}/{folder}", run_ts)
    changes = [
        changed_rows(before.get(name), spark.read.parquet(f"{path}/{folder}/{name}")).select(F.lit(name).alias("output"), "*") for name in OUTPUTS
    ]
    reduce(DataFrame.union, changes).coalesce(1).write.parquet(f"{path}/{folder}/changes")
    number = len(read_rows(spark, f"{path}/commits")) + 1
    spark.createDataFrame([(number, folder)], "number long, folder string").coalesce(1).write.mode("append").parquet(f"{path}/commits")
    return spark.read.parquet(f"{path}/{folder}/changes")
