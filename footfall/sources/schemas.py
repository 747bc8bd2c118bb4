"""Declared schemas of the interaction log and the user extract."""

from pyspark.sql import types as T

# Columns of the raw interaction log, in table order.
INTERACTION_COLUMNS = [
    "user_id",
    "timestamp",
    "action_type",
    "page_id",
    "duration_ms",
    "app_version",
    "ingest_time",
]

# Columns every job needs from the log and from the user extract.
REQUIRED_INTERACTION_COLUMNS = ["user_id", "timestamp", "action_type", "page_id", "duration_ms"]
METADATA_COLUMNS = ["user_id", "join_date", "country", "device_type", "subscription_type"]
REQUIRED_METADATA_COLUMNS = list(METADATA_COLUMNS)

INTERACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("action_type", T.StringType()),
        T.StructField("page_id", T.StringType()),
        T.StructField("duration_ms", T.IntegerType()),
        T.StructField("app_version", T.StringType()),
        T.StructField("ingest_time", T.TimestampNTZType()),
    ]
)

METADATA_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in METADATA_COLUMNS])

VERSIONS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("version", T.LongType()),
        *(T.StructField(c, T.StringType()) for c in METADATA_COLUMNS if c != "user_id"),
    ]
)
