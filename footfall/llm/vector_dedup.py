"""Near-duplicate vectors by sorted projection passes.

A pass writes down on which sides of random planes a vector lies and sorts all
vectors by that string, so close vectors often become neighbours. Each vector
is compared with the few before it; links that hold are joined over all passes.
Within a group found in this way, links are then counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.frames import saved
from footfall.llm.graph import components

_ROWS = "pass int, label string, key long, id long, vector array<double>"
_PLANES = 60


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors at length 1, without those that are empty, zero or hold a null or non-finite number."""
    for batch in batches:
        sizes = batch.column(2).value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        for size in np.unique(sizes[sizes > 0]):
            rows = batch.filter(pa.array(sizes == size))
            x = _matrix(rows.column(2))  # a null is NaN here
            top = np.abs(x).max(axis=1)
            sound = np.isfinite(top) & (top > 0)
            x = x[sound] / top[sound, None]  # so that squares neither overflow nor vanish
            x /= np.sqrt((x * x).sum(axis=1, keepdims=True))
            rows = rows.filter(pa.array(sound))
            vectors = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * np.int32(size)), pa.array(x.ravel()))
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), vectors], ["id", "label", "vector"])


def _keyed(passes: int):
    """Each unit vector once for every pass, with the sides of that pass's planes as its key."""

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(2).value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                x = _matrix(rows.column(2))
                for k in range(passes):
                    planes = np.random.default_rng([k, int(size)]).standard_normal((int(size), _PLANES))
                    sides = (x @ planes > 0) @ (1 << np.arange(_PLANES, dtype=np.int64))[::-1]
                    columns = [pa.array(np.full(len(rows), k, np.int32)), rows.column(1), pa.array(sides), rows.column(0), rows.column(2)]
                    yield pa.RecordBatch.from_arrays(columns, ["pass", "label", "key", "id", "vector"])

    return key


def _neighbours(window: int, least: float):
    """Links of each row with the `window` rows before it."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table])
            old = 0 if held is None else len(held)
            held = table.slice(max(0, len(table) - window))
            sizes = table["vector"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
            ids, group = table["id"].to_numpy(), np.unique(table["label"].to_numpy(zero_copy_only=False).astype(str), return_inverse=True)[1]
            src, dst = [], []
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                x = _matrix(table["vector"].take(pa.array(own)))
                for k in range(1, min(window, len(own) - 1) + 1):
                    near = np.einsum("ij,ij->i", x[k:], x[:-k]) >= least
                    near &= (group[own[k:]] == group[own[:-k]]) & (own[k:] >= old)
                    src.append(ids[own[k:][near]])
                    dst.append(ids[own[:-k][near]])
            if src:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(src)), pa.array(np.concatenate(dst))], ["src", "dst"])

    return link


def _counted(least: float):
    """Of two blocks of a group: each vector's links, within the block if both are the same."""

    def count(table: pa.Table) -> pa.Table:
        x, mine = _matrix(table["vector"]), table["mine"].to_numpy()
        links = x @ x.T >= least
        np.fill_diagonal(links, False)
        if (mine != mine[0]).any():
            links &= mine[:, None] != mine[None, :]
        return pa.table({"id": table["id"], "n": links @ table["copies"].to_numpy()})

    return count


def similar_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    least: float = 0.98,
    passes: int = 12,
    window: int = 12,
    block: int = 1000,
) -> DataFrame:
    """(id, n_links, component): each vector's close ones and the least id of its group.

    Two vectors link when their labels are equal and not null and their cosine,
    in double precision, is at least `least`. Vectors that are null, empty, all
    zero or hold a null or non-finite number link with nothing, as do vectors
    of different length. Each id should stand once; rows without one are left
    out, and of rows that repeat an id one counts. Other columns are ignored.

    Every link reported holds; a link is missed only if its vectors are apart
    by more than `window` places in all passes and no chain of links joins
    them. More passes or a wider window find more.
    """
    numbers = F.col(vector_col).cast("array<double>")
    every = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), numbers.alias("v"))
    every = every.where("id is not null").dropDuplicates(["id"])
    usable = every.where("label is not null and v is not null").mapInArrow(_unit, "id long, label string, vector array<double>")
    usable = saved(usable.withColumns({"h1": F.xxhash64("vector"), "h2": F.xxhash64(F.lit(1), "vector")}), "vectors")

    # Equal vectors are compared as one, which counts for all of them.
    equal = ["label", "h1", "h2"]
    alike = saved(usable.groupBy(*equal).agg(F.min("id").alias("first"), F.count("*").alias("copies")), "distinct-vectors")
    single = usable.join(alike.select(F.col("first").alias("id"), "copies"), "id").select("id", "label", "vector", "copies")

    partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = single.mapInArrow(_keyed(passes), _ROWS)
    order = ["pass", "label", "key", "id"]
    links = keyed.repartitionByRange(partitions, *order).sortWithinPartitions(*order).mapInArrow(_neighbours(window, least), "src long, dst long")
    groups = components(links)

    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / F.lit(block)).alias("blocks"))
    members = single.join(groups.withColumnRenamed("node", "id"), "id").join(blocks, "component")
    members = members.withColumn("mine", F.pmod(F.xxhash64("id"), F.col("blocks")))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    members = members.select("component", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"), "id", "mine", "vector", "copies")
    counts = members.groupBy("component", "low", "high").applyInArrow(_counted(least), "id long, n long").groupBy("id").agg(F.sum("n").alias("others"))
    found = alike.join(counts.join(groups.withColumnRenamed("node", "id"), "id").withColumnRenamed("id", "first"), "first", "left").select(
        *equal, (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "first").alias("component")
    )
    linked = usable.select("id", *equal).join(saved(found, "vector-links"), equal).select("id", "n_links", "component")
    return every.select("id").join(linked, "id", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component")
    )
