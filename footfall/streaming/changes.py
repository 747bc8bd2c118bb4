"""What users do after their attributes changed, while the log and the changes both arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.time import parse_wall_time
from footfall.operators.common import PARSED_LOG_SQL
from footfall.plans.storage import stored, temporary_steps
from footfall.sources.schemas import VERSIONS_SCHEMA
from footfall.streaming.jobs import _finish, read_log_stream

_ACTION = ["user_id", "start_time", "action_type", "page_id"]
_CHANGE = [f.name for f in VERSIONS_SCHEMA.fields]
_PAIR = [*_ACTION, "version", "updated_at", "device_type", "subscription_type"]


def _pairs(actions: DataFrame, changes: DataFrame, days: int) -> DataFrame:
    """Actions within ``days`` of a change of their user, unless both are marked ``old``.

    Both sides meet by user and span of days, so a user with very many actions is dealt over many tasks.
    """
    width = max(days, 1)
    span = lambda date: F.floor(F.unix_date(F.to_date(date)) / width)
    until = F.expr(f"updated_at + interval {days} days")
    changes = changes.withColumn("span", F.explode(F.sequence(span("updated_at"), span(until)))).withColumnRenamed("old", "old_change")
    both = actions.withColumn("span", span("start_time")).join(changes.drop("join_date", "country"), ["user_id", "span"])
    return both.where((F.col("start_time") >= F.col("updated_at")) & (F.col("start_time") <= until) & ~(F.col("old") & F.col("old_change"))).select(_PAIR)


def stream_activity_after_change(
    spark: SparkSession,
    landing_dir: str,
    changes_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    days: int = 7,
    late_days: int = 2,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Add every action that starts within ``days`` of a change of its user's attributes, once for each change.

    The log lands in order of arrival and the versions in order of ``updated_at``, give or
    take an hour; either may run ahead. Actions that arrive more than ``late_days`` after
    their start take no part, so a change waits for ``days + late_days`` of arrivals, and
    an action until changes from after its start arrive. First versions are no changes,
    and exact repeats of a version count once.

    Each batch joins what is new to what still waits, and stores its pairs and what
    waits after it. Only the rows that wait are written again, and those of the batch before
    the last are replaced. A batch that runs again replaces what it had stored.
    """

    def add(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        waiting = f"{out_dir}/waiting"
        with temporary_steps(session):
            rows = stored(batch, "arrived").withColumn("old", F.lit(False))
            if epoch:
                before = session.read.schema(batch.schema).parquet(f"{waiting}/{(epoch - 1) % 2}")
                rows = rows.unionByName(before.withColumn("old", F.lit(True)))
            actions, changes = rows.where("version is null"), rows.where("version is not null")
            changes = changes.groupBy(_CHANGE).agg(F.bool_or("old").alias("old"))
            seen = rows.agg(F.max("ingest_time").alias("arrived"), F.min("updated_at").alias("first"), F.max("updated_at").alias("changed")).first()
            arrived, first, changed = (F.lit(t and str(t)).cast("timestamp_ntz") for t in seen)  # as text, free of time zones
            near = F.col("start_time").between(first, changed + F.expr(f"interval {days} days"))
            _pairs(actions.where(near).select(*_ACTION, "old"), changes, days).write.mode("overwrite").parquet(f"{out_dir}/pairs/batch={epoch}")

            # The latest row of each stream always stays, as it tells how far the stream is.
            hour = F.expr("interval 1 hour")
            after = lambda column, latest: F.coalesce(column >= latest - hour, F.lit(True))
            action_waits = after(F.col("start_time"), changed) | (F.col("ingest_time") == arrived)
            change_waits = after(F.expr(f"updated_at + interval {days + late_days} days"), arrived) | after(F.col("updated_at"), changed)
            kept = actions.where(action_waits).drop("old").unionByName(changes.where(change_waits).drop("old"), allowMissingColumns=True)
            kept.write.mode("overwrite").parquet(f"{waiting}/{epoch % 2}")

    log = read_log_stream(spark, landing_dir, max_files_per_trigger)
    log = log.select("user_id", parse_wall_time("timestamp").alias("start_time"), "action_type", "page_id", "ingest_time")
    log = log.where(f"user_id is not null and start_time is not null and ingest_time <= start_time + interval {late_days} days")
    reader = spark.readStream.schema(VERSIONS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    arriving = log.unionByName(reader.parquet(changes_dir).where("version > 1"), allowMissingColumns=True)
    _finish(arriving.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(add).trigger(availableNow=True).start())
    schema = arriving.select(_PAIR).schema
    return spark.read.schema(schema).parquet(f"{out_dir}/pairs").drop("batch")


# Reference SQL (DuckDB) for the tests: all pairs after both streams.
ACTIVITY_AFTER_CHANGE_SQL = (
    "WITH "
    + PARSED_LOG_SQL
    + """,
changes AS (SELECT DISTINCT * FROM user_metadata_versions WHERE version > 1)
SELECT p.user_id, p.start_time, p.action_type, p.page_id, c.version, c.updated_at, c.device_type, c.subscription_type
FROM parsed p JOIN changes c ON p.user_id = c.user_id AND p.start_time BETWEEN c.updated_at AND c.updated_at + INTERVAL 7 DAY
WHERE p.ingest_time <= p.start_time + INTERVAL 2 DAY"""
)
