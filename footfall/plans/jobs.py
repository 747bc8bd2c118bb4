"""One entry point per published query, each taking ``(spark, data_dir)``.

``data_dir`` is a warehouse folder holding ``user_interactions.parquet``,
``user_metadata.parquet`` and ``interaction_redelivery.parquet``.  Queries
that publish a table write it under the shared checkpoint folder (see
``footfall.plans.storage``) and return the table read back, so the
returned rows are exactly what was written.
"""

from __future__ import annotations

import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators import activity as A
from footfall.operators import audience as U
from footfall.operators import capacity as C
from footfall.operators import enrich as E
from footfall.operators import history as H
from footfall.operators import journeys as J
from footfall.operators import quality as Q
from footfall.operators import reconcile as R
from footfall.operators import segments as G
from footfall.operators import sessions as S
from footfall.operators import sketches as K
from footfall.operators.common import start_date
from footfall.plans import incremental as I
from footfall.plans.batch import run_batch
from footfall.plans.correction import correct_outputs
from footfall.plans.scheduled import run_by_month
from footfall.plans.storage import output_path, temporary_steps
from footfall.sources.files import read_csv, read_parquet, write_csv, write_parquet
from footfall.sources.schemas import INTERACTIONS_SCHEMA, METADATA_SCHEMA
from footfall.sources.typed import interactions_typed, metadata_typed

LOG = "user_interactions"
USERS = "user_metadata"
RESEND = "interaction_redelivery"
VERSIONS = "user_metadata_versions"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, name))


def _checked(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """The named tables, or one error that names every required column they lack."""
    tables = {name: _table(spark, data_dir, name) for name in names}
    Q.require_columns(tables, {name: Q.REQUIRED_COLUMNS[LOG if name == RESEND else name] for name in names})
    return list(tables.values())


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return _checked(spark, data_dir, LOG)[0]


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return _checked(spark, data_dir, USERS)[0]


def _log_and_users(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return _checked(spark, data_dir, LOG, USERS)


def _log_and_resend(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return _checked(spark, data_dir, LOG, RESEND)


def _versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, VERSIONS)


def _out(spark: SparkSession, data_dir: str, name: str) -> str:
    """Folder of a job's outputs over one input folder."""
    base = data_dir.rstrip("/")
    tag = f"{base.rsplit('/', 1)[-1]}-{zlib.crc32(base.encode()):08x}"
    return output_path(spark, f"{tag}/{name}")


def _new(spark: SparkSession, data_dir: str, name: str) -> str:
    """A folder for this run alone."""
    return f"{_out(spark, data_dir, name)}/run-{uuid.uuid4().hex}"


def _publish(spark: SparkSession, df: DataFrame, data_dir: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a result to a folder of its own, so that a later run leaves it readable."""
    path = _new(spark, data_dir, name)
    write_parquet(df, path, partition_by=partition_by)
    return spark.read.parquet(path)


# --- activity -------------------------------------------------------------------


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per day with run-time stamps, published as Parquet."""
    return _publish(spark, A.daily_active_users(_log(spark, data_dir)), data_dir, "daily_active_users")


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per calendar month with run-time stamps, published as Parquet."""
    return _publish(spark, A.monthly_active_users(_log(spark, data_dir)), data_dir, "monthly_active_users")


def weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.weekly_active_users(_log(spark, data_dir))


def rolling_30_day_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.rolling_active_users(_log(spark, data_dir), days=30)


def dau_mau_stickiness(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.dau_mau_stickiness(_log(spark, data_dir))


def dau_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.dau_by_country(*_log_and_users(spark, data_dir))


def mau_by_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.mau_by_subscription(*_log_and_users(spark, data_dir))


def daily_actions_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.daily_actions_by_type(_log(spark, data_dir))


def app_version_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.app_version_adoption(_log(spark, data_dir))


def new_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.new_users_daily(_log(spark, data_dir))


def user_growth_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.user_growth_monthly(_log(spark, data_dir))


def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.user_activity_profile(_log(spark, data_dir))


def cohort_retention_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.cohort_retention_monthly(*_log_and_users(spark, data_dir))


def hourly_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.hourly_activity_profile(_log(spark, data_dir))


def inactive_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users inactive for 30 days or more before the log's last active day."""
    return A.inactive_users(_log(spark, data_dir), min_days=30)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.late_arrival_report(_log(spark, data_dir))


def late_rows_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that arrived over two days late, written aside; returns them with their lag."""
    _, late = R.split_late_rows(_log(spark, data_dir))
    return _publish(spark, late, data_dir, "late_rows_quarantine")


# --- approximate ------------------------------------------------------------------


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.approx_daily_active_users(_log(spark, data_dir))


def approx_monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.approx_monthly_active_users(_log(spark, data_dir))


def approx_distinct_pages_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.approx_distinct_pages_per_day(_log(spark, data_dir))


def approx_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.approx_top_pages(_log(spark, data_dir))


def session_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.session_duration_quantiles(_log(spark, data_dir))


# --- sessions ---------------------------------------------------------------------


def _in_user_order(report: DataFrame) -> DataFrame:
    """A table of several files is read back in any order, so the rows are sorted once more."""
    return report.orderBy(F.col("user_id").asc_nulls_first())


def session_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session report under the default rule, published as Parquet, in user order."""
    with temporary_steps(spark):
        return _in_user_order(_publish(spark, S.session_report(_log(spark, data_dir), "previous"), data_dir, "session_report"))


def session_report_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session report with sessions split by true idle time, published as Parquet in user order."""
    with temporary_steps(spark):
        return _in_user_order(_publish(spark, S.session_report(_log(spark, data_dir), "merged"), data_dir, "session_report_merged"))


def action_end_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.action_end_time(_log(spark, data_dir))


def action_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.action_gaps(_log(spark, data_dir))


def sessionize(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.sessionize(_log(spark, data_dir), "previous")


def sessionize_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.sessionize(_log(spark, data_dir), "merged")


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.session_summary(_log(spark, data_dir))


def user_avg_session_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.user_avg_session_duration(_log(spark, data_dir))


def avg_actions_per_session(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.avg_actions_per_session(_log(spark, data_dir))


def session_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.session_length_histogram(_log(spark, data_dir))


def sessions_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.sessions_per_day(_log(spark, data_dir))


def sessions_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.sessions_by_device(*_log_and_users(spark, data_dir))


def session_report_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.session_report_by_day(_log(spark, data_dir))


def peak_concurrent_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.peak_concurrent_users(_log(spark, data_dir))


def page_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.page_transition_counts(_log(spark, data_dir))


def user_behavior_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour clusters of all active users (k-means over activity features)."""
    return G.user_behavior_clusters(_log(spark, data_dir))


def subscription_tier_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier predictions and upgrade scores for users with a known tier."""
    return G.subscription_tier_classifier(*_log_and_users(spark, data_dir))


# --- enrichment -------------------------------------------------------------------


def enrich_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log joined to user attributes, published as Parquet."""
    joined = E.enrich(*_log_and_users(spark, data_dir), strategy="auto")
    return _publish(spark, joined, data_dir, "enrich_interactions")


def enrich_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log with the attributes users had at the time, published as Parquet."""
    return _publish(spark, H.enrich_as_of(_log(spark, data_dir), _versions(spark, data_dir)), data_dir, "enrich_as_of")


def user_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What held for each user from when to when."""
    return H.user_attribute_history(_versions(spark, data_dir))


def enrich_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enrichment join with the user extract broadcast after a check of its size."""
    return E.enrich(*_log_and_users(spark, data_dir), strategy="broadcast", hot_share=0.001)


def enrich_interactions_salted(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.enrich(*_log_and_users(spark, data_dir), strategy="salted", buckets=10, hot_share=0.001)


def unmatched_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows without a user extract row, written beside the enriched log."""
    out = E.unmatched_interactions(*_log_and_users(spark, data_dir))
    return _publish(spark, out, data_dir, "unmatched_interactions")


def enriched_log_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched log written partitioned by action date; returns the folder read back."""
    joined = E.enrich(*_log_and_users(spark, data_dir)).withColumn("activity_date", start_date("timestamp"))
    return _publish(spark, joined, data_dir, "enriched_log_by_date", partition_by=["activity_date"])


def key_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.key_frequencies(_log(spark, data_dir))


def top_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.top_join_keys(_log(spark, data_dir), k=50)


def page_popularity_top(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.page_popularity_top(_log(spark, data_dir), k=100)


# --- loads, sources and sinks -----------------------------------------------------


def interactions_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = spark.read.schema(INTERACTIONS_SCHEMA).parquet(table_path(data_dir, LOG))
    return interactions_typed(raw)


def metadata_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = spark.read.schema(METADATA_SCHEMA).parquet(table_path(data_dir, USERS))
    return metadata_typed(raw)


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log as stored; CSV-style options passed to the reader have no effect."""
    return spark.read.options(header="true", inferSchema="true").parquet(table_path(data_dir, LOG))


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the user extract twice to one folder; the second write replaces the first, so rows are not doubled."""
    users = _table(spark, data_dir, USERS)
    path = _out(spark, data_dir, "parquet_sink")
    write_parquet(users, path)
    write_parquet(users, path)
    return spark.read.parquet(path)


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log as CSV twice (the second replaces the first) and read it back typed."""
    log = _table(spark, data_dir, LOG)
    path = _out(spark, data_dir, "csv_sink")
    write_csv(log, path)
    write_csv(log, path)
    return read_csv(spark, path, INTERACTIONS_SCHEMA)


# --- quality ----------------------------------------------------------------------


def _inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: _table(spark, data_dir, name) for name in (LOG, USERS)}


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence of every required column; fails naming all missing ones."""
    tables = _inputs(spark, data_dir)
    Q.require_columns(tables)
    return Q.column_report(spark, tables)


def check_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _inputs(spark, data_dir)
    Q.require_columns(tables)
    return Q.null_report(tables)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.uniqueness(_users(spark, data_dir), USERS, "user_id")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The combined quality report, written with the run."""
    t = _inputs(spark, data_dir)
    return _publish(spark, Q.quality_report(spark, t[LOG], t[USERS]), data_dir, "quality_report")


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.table_profile({name: _table(spark, data_dir, name) for name in (LOG, USERS, RESEND)})


def table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.resend_diff(*_log_and_resend(spark, data_dir))


def invalid_timestamp_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a missing or unreadable start, written aside; clean rows written too."""
    clean, quarantined = R.split_invalid_timestamps(_log(spark, data_dir))
    write_parquet(clean, _out(spark, data_dir, "interactions_clean"))
    return _publish(spark, quarantined, data_dir, "interactions_quarantine")


def duplicate_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.duplicate_interactions(_log(spark, data_dir))


def dedupe_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct action with its first arrival, written as the de-duplicated log."""
    return _publish(spark, R.dedupe_interactions(_log(spark, data_dir)), data_dir, "interactions_deduplicated")


def duplicate_metadata_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.duplicate_metadata_keys(_users(spark, data_dir))


# --- stored tables ----------------------------------------------------------------


def merge_redelivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the log, apply the re-sent week as one commit, and read the merged log."""
    path = _new(spark, data_dir, "stored_log")
    log, resend = _log_and_resend(spark, data_dir)
    I.store_log(log, path)
    I.apply_resend(resend, path, R.RESEND_WINDOW)
    return I.read_stored_log(spark, path)


def incremental_dau_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the log and its daily actives, merge the re-send, and rewrite only the touched days."""
    log_path = _new(spark, data_dir, "stored_log_for_refresh")
    dau_path = _new(spark, data_dir, "stored_daily_active_users")
    log, resend = _log_and_resend(spark, data_dir)
    I.store_log(log, log_path)
    I.store_daily_active_users(log, dau_path)
    I.apply_resend(resend, log_path, R.RESEND_WINDOW)
    I.refresh_daily_active_users(spark, log_path, dau_path, R.RESEND_WINDOW)
    return I.read_daily_active_users(spark, dau_path)


def user_last_seen_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the log, then the re-send, into a fresh per-user last-seen table."""
    path = _new(spark, data_dir, "user_last_seen")
    for batch in _log_and_resend(spark, data_dir):
        I.upsert_last_seen(spark, path, batch)
    return I.read_last_seen(spark, path)


# --- batch job --------------------------------------------------------------------


def activity_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch job over the Parquet inputs; rows written per output."""
    return run_batch(
        spark,
        table_path(data_dir, LOG),
        table_path(data_dir, USERS),
        _out(spark, data_dir, "activity_batch_run"),
    )


# --- journeys and audience ------------------------------------------------------


def view_edit_share_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.view_edit_share_funnel(_log(spark, data_dir))


def frequent_page_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.frequent_page_paths(_log(spark, data_dir))


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.page_importance(_log(spark, data_dir))


def shared_account_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.shared_account_report(_log(spark, data_dir))


def monthly_actives_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly actives for every mix of attributes, published as Parquet."""
    return _publish(spark, U.monthly_actives_cube(*_log_and_users(spark, data_dir)), data_dir, "monthly_actives_cube")


def monthly_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users that any two months share, from published sketches of each day's users."""
    return U.monthly_audience_overlap(_publish(spark, U.daily_user_sketches(_log(spark, data_dir)), data_dir, "daily_user_sketches"))


def activity_scheduled_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch job run once per month of arrival, each time with that month's rows alone."""
    log, users = _log_and_users(spark, data_dir)
    return run_by_month(spark, log, users, _new(spark, data_dir, "scheduled"))


def redelivery_correction_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the batch job's outputs, merge the re-sent week into the stored log, and correct all four."""
    path, log_path = (_new(spark, data_dir, name) for name in ("corrected_outputs", "stored_log_for_correction"))
    log, resend = _log_and_resend(spark, data_dir)
    users = _users(spark, data_dir)
    correct_outputs(spark, log, users, path)
    I.store_log(log, log_path)
    I.apply_resend(resend, log_path, R.RESEND_WINDOW)
    return correct_outputs(spark, I.read_stored_log(spark, log_path), users, path)


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.unusual_days(_log(spark, data_dir))


def user_lifetime_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.user_lifetime_curve(_log(spark, data_dir))


def dau_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.dau_revisions(_log(spark, data_dir))
