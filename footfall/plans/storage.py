"""Where jobs write, and small versioned tables for upserts.

Outputs and lineage cuts go under the shared folder that the cluster
names in ``spark.checkpoint.dir``, never a machine-local one, so any
executor can read them back after a node is lost.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


#: Step tables of each open ``temporary_steps`` block, the innermost last.
_open: ContextVar[tuple[list[str], ...]] = ContextVar("open", default=())


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def output_path(spark: SparkSession, name: str) -> str:
    """Stable folder for a job's output; a rerun replaces it."""
    return f"{shared_root(spark)}/footfall/{name}"


def stored(df: DataFrame, name: str, result: bool = False, by: str | None = None) -> DataFrame:
    """Write ``df`` once to a new shared folder and read it back.

    Later steps then share one computation, read only the columns they use,
    and a lost executor costs a re-read instead of a re-run. The table lasts until
    the end of the ``temporary_steps`` block around it, if there is one; the
    block's ``result`` lasts as long as what is around the block. With ``by``, the
    last column, each of its values has files of its own.
    """
    path = output_path(df.sparkSession, f"steps/{name}-{uuid.uuid4().hex}")
    blocks = _open.get()[: -1 if result else None]
    if blocks:
        blocks[-1].append(path)
    (df.write.partitionBy(by) if by else df.write).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """Delete the step tables that ``stored`` writes within the block at its end.

    What is computed from them must be written by then. Only folders that the
    block itself made are removed.
    """
    made: list[str] = []
    token = _open.set((*_open.get(), made))
    try:
        yield
    finally:
        _open.reset(token)
        for name in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def read_rows(spark: SparkSession, path: str) -> list:
    """All rows of a small Parquet log of commits, none when it doesn't exist yet."""
    try:
        return spark.read.parquet(path).collect()
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return []
        raise


def read_latest(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest committed version of a versioned table, or None when there is none."""
    commits = read_rows(spark, f"{path}/commits")
    return spark.read.parquet(f"{path}/data/{max(commits).folder}") if commits else None


def empty_old_versions(spark: SparkSession, path: str) -> None:
    """Overwrite every version but the latest with an empty table, so that no file keeps its rows."""
    *old, latest = sorted(read_rows(spark, f"{path}/commits"))
    nothing = spark.createDataFrame([], spark.read.parquet(f"{path}/data/{latest.folder}").schema)
    for commit in old:
        nothing.write.mode("overwrite").parquet(f"{path}/data/{commit.folder}")


def commit_version(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the table's next version.

    The data goes to a folder of its own; one row in ``commits`` then makes it
    the current version, so a write that breaks off changes nothing.
    """
    spark = df.sparkSession
    commits, folder = read_rows(spark, f"{path}/commits"), uuid.uuid4().hex
    df.write.parquet(f"{path}/data/{folder}")
    version = max(commits).version + 1 if commits else 1
    spark.createDataFrame([(version, folder)], "version long, folder string").coalesce(1).write.mode("append").parquet(f"{path}/commits")
    return spark.read.parquet(f"{path}/data/{folder}")
