"""Parquet and CSV sources and sinks.

Readers are lazy; nothing is counted on load.  Writers replace the target
folder.  CSV is read with a declared schema by default: inference costs a
full extra pass and turns text such as dates into other types.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV dialect.  NULL is an empty unquoted field and empty text a quoted
# empty field; quotes are escaped by doubling; values keep their
# surrounding spaces and may span lines.
_CSV_COMMON = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}
_CSV_WRITE = {**_CSV_COMMON, "nullValue": ""}
# On read, Spark maps a field equal to nullValue to NULL after parsing; a
# NUL character as nullValue keeps a quoted empty field as empty text while
# an unquoted empty field still reads as NULL.
_CSV_READ = {**_CSV_COMMON, "nullValue": "\u0000", "multiLine": "true"}


def read_parquet(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read Parquet with the types stored in the files."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.parquet(*paths)


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] | None = None,
    mode: str = "overwrite",
    rebalance: bool = True,
) -> None:
    """Write Parquet, replacing the folder unless another mode is given.

    With partition columns the rows are first rebalanced on them, so each
    task writes few partition folders and each folder gets few files;
    adaptive execution splits a partition value that holds too many rows
    over several tasks instead of one.
    """
    if partition_by and rebalance:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read CSV with a header into the declared column types, matching header names by name.

    Every field is read as text (no inference pass) and the declared
    columns are then selected by name and cast; a value that does not fit
    its type becomes NULL.  Header columns not in the schema are dropped;
    declared columns missing from the header raise one error naming all of
    them.  With ``schema=None`` the types are inferred, which needs an
    extra pass over the files.
    """
    paths = [path] if isinstance(path, str) else list(path)
    reader = spark.read.options(**_CSV_READ)
    if schema is None:
        return reader.option("inferSchema", "true").csv(paths)
    text = reader.option("inferSchema", "false").csv(paths)
    missing = [f.name for f in schema.fields if f.name not in text.columns]
    if missing:
        raise ValueError(f"CSV header lacks declared columns: {missing}")
    return text.select(
        *[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", max_file_rows: int = 1_000_000) -> None:
    """Write CSV with one header line per file, replacing the folder.

    Values may span lines, so a file is read by one task; ``max_file_rows``
    keeps that task small.
    """
    df.write.mode(mode).options(**_CSV_WRITE, maxRecordsPerFile=max_file_rows).csv(path)


# Reference SQL (DuckDB) for the tests: a round trip returns the table unchanged.
LOG_ROUND_TRIP_SQL = "SELECT * FROM user_interactions"
USERS_ROUND_TRIP_SQL = "SELECT * FROM user_metadata"
