"""Merkle tree over a dataset's rows: a digest and a proof for each row, and checks of later copies.

Rows are leaves, grouped and ordered within their group; runs of consecutive nodes
become their parent until one node a group remains, and the groups' nodes go on
likewise. The tree is built by time-forward processing. Nodes are labelled in an
order in which children come before their parent, and a priority queue ordered by
label hands each digest on to the parent that waits for it. A reversed sweep hands
every node the proof of its parent, so each leaf ends with the siblings that it needs.
Subtrees of `height` levels (4,096 leaves) go through a queue in memory; between subtrees, Spark's
sorted shuffle is the queue.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.frames import saved

#: Children of a node.
_RUN = 8
_NODE = "grp string, node string, total long, place long"
_PROOF = "array<struct<before: string, after: string>>"


def digest(*columns: Column | str) -> Column:
    """SHA-256 of a row's columns, in hex: each `-` if null, else its UTF-8 byte count, a colon and the value."""
    parts = []
    for c in columns:
        value = (F.col(c) if isinstance(c, str) else c).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """rows with `place`, their position in their group `grp` by the given columns, and `total`, the group's size.

    Rows are range-sorted and counted where they lie, so a group of any size is
    spread over many tasks; only counts per task and group meet.
    """
    keys = [F.col(c).asc_nulls_first() for c in ("grp", *order)]
    rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    rows = saved(rows.withColumns({"task": F.spark_partition_id(), "row": F.monotonically_increasing_id()}), "nodes")
    group = Window.partitionBy("grp")
    before = F.coalesce(F.sum("n").over(group.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = rows.groupBy("grp", "task").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    counts = counts.select("grp", "task", (before - F.col("first")).alias("shift"), F.sum("n").over(group).alias("total"))
    return rows.join(counts, ["grp", "task"]).withColumn("place", F.col("row") + F.col("shift")).drop("task", "row", "shift")


def _climb(leaves: list[str], total: int, height: int) -> tuple[str, list[tuple[int, int, list[str]]]]:
    """A subtree's root, and (level, number, children) of its inner nodes in the order of their labels.

    total counts the nodes of the whole group on the leaves' level. The subtree
    ends `height` levels up, or where the group has one node left.
    """
    queue = [(1, i // _RUN, i, leaf) for i, leaf in enumerate(leaves)]
    levels = 0
    while levels < height and total > 1:
        total, levels = -(-total // _RUN), levels + 1
    if not levels:
        return leaves[0], []
    nodes = []
    while True:  # a sorted list is a heap already
        level, number, _, child = heapq.heappop(queue)
        children = [child]
        while queue and queue[0][:2] == (level, number):
            children.append(heapq.heappop(queue)[3])
        nodes.append((level, number, children))
        own = sha256("".join(children).encode()).hexdigest()
        if level == levels:
            return own, nodes
        heapq.heappush(queue, (level + 1, number // _RUN, number, own))


def _root(height: int):
    """One subtree as a node of the level above it."""

    def root(table: pa.Table) -> pa.Table:
        table, span = table.sort_by("place"), _RUN**height
        place, total = table["place"][0].as_py(), table["total"][0].as_py()
        own, _ = _climb(table["node"].to_pylist(), total, height)
        return pa.table({"grp": table["grp"][:1], "node": [own], "total": [-(-total // span)], "place": [place // span]})

    return root


def _proofs(height: int):
    """The nodes of one subtree with their proofs, by a sweep from its root, whose proof is known, to its leaves."""

    def sweep(table: pa.Table, root: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        above = [(p["before"], p["after"]) for p in root["proof"][0].as_py()]
        waiting = {}
        for level, number, children in reversed(_climb(table["node"].to_pylist(), table["total"][0].as_py(), height)[1]):
            suffix = waiting.pop((level, number), above)
            for k in range(len(children)):
                waiting[level - 1, number * _RUN + k] = [("".join(children[:k]), "".join(children[k + 1 :])), *suffix]
        proofs = [waiting.get((0, i), above) for i in range(len(table))]
        before, after = (pa.array([step[k] for proof in proofs for step in proof], pa.string()) for k in range(2))
        offsets = pa.array(np.concatenate([[0], np.cumsum([len(p) for p in proofs])]), pa.int32())
        steps = pa.StructArray.from_arrays([before, after], ["before", "after"])
        table = table.append_column("proof", pa.ListArray.from_arrays(offsets, steps))
        for name in ("subroot", "root"):
            table = table.append_column(name, pa.array([root[name][0].as_py()] * len(table), pa.string()))
        return table

    return sweep


def _levels(nodes: DataFrame, height: int) -> list[DataFrame]:
    """nodes and, level by level, the roots of their subtrees, until every group has one node."""
    levels = [nodes]
    while True:
        chunks = levels[-1].select("grp", "node", "total", "place").groupBy("grp", F.floor(F.col("place") / _RUN**height))
        levels.append(saved(chunks.applyInArrow(_root(height), _NODE), "nodes"))
        if (levels[-1].agg(F.max("total")).first()[0] or 0) <= 1:
            return levels


def _swept(levels: list[DataFrame], top: DataFrame, height: int) -> DataFrame:
    """The lowest level's nodes with their proofs; top has those of the highest level's nodes."""
    for nodes in reversed(levels[:-1]):
        roots = top.select(F.col("grp").alias("of"), F.col("place").alias("at"), "proof", "subroot", "root").groupBy("of", "at")
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
        chunks = nodes.groupBy("grp", F.floor(F.col("place") / _RUN**height))
        top = chunks.cogroup(roots).applyInArrow(_proofs(height), f"{schema}, proof {_PROOF}, subroot string, root string")
    return top


def _leaves(docs: DataFrame, id_col: str, group_col: str, columns: list[str] | None) -> DataFrame:
    name = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    return docs.select(name.alias("grp"), F.col(id_col).alias("id"), digest(*(columns or docs.columns)).alias("node"))


def _proven(leaves: DataFrame, height: int) -> DataFrame:
    """leaves with their proofs, the root of their group and that of the dataset."""
    leaves = _levels(_placed(leaves, "id", "node"), height)
    subroots = _levels(_placed(leaves[-1].select(F.lit("").alias("grp"), F.col("grp").alias("name"), "node"), "name"), height)
    root = subroots[-1].select("grp", "place", F.array().cast(_PROOF).alias("proof"), F.col("node").alias("subroot"), F.col("node").alias("root"))
    groups = _swept(subroots, root, height)
    groups = groups.select(F.col("name").alias("grp"), F.lit(0).cast("long").alias("place"), "proof", F.col("node").alias("subroot"), "root")
    return _swept(leaves, groups, height).withColumnRenamed("node", "leaf")


def manifest(
    docs: DataFrame, id_col: str = "doc_id", group_col: str = "lang", columns: list[str] | None = None, height: int = 4
) -> DataFrame:
    """(id, leaf, subroot, root, proof): each row's digest, the roots of its group and of the dataset, and its proof.

    A leaf is the `digest` of the given columns (all by default) in their order.
    Within a group, leaves ascend by id; every 8 consecutive nodes (the last run
    may be shorter, even of one) become the digest of their joined hex digests,
    until one remains. The groups' subroots, in bytewise order of the group's
    name, go on likewise. proof holds, from the leaf's level to the root's, the
    joined digests of the siblings before and after the node on the way.

    Null groups are a group of their own, which comes first, and null ids come first in
    their group. Rows that share an id follow by leaf, so equal tables give equal
    roots however they are stored. An empty table gives no rows. height sets
    the size of a task's subtree, never the result.
    """
    return _proven(_leaves(docs, id_col, group_col, columns), height).select("id", "leaf", "subroot", "root", "proof")


def checked(
    docs: DataFrame, copy: DataFrame, id_col: str = "doc_id", group_col: str = "lang", columns: list[str] | None = None, height: int = 4
) -> DataFrame:
    """The manifest of docs with folded_root, which the copy's row leads to with the original proof, and verified: whether that is the root.

    The copy's rows are found by id. Where several share it, the one equal to
    the original counts, or that with the least digest if none is. A row
    that the copy lacks has a null folded_root and isn't verified.
    """
    columns = columns or docs.columns
    leaves = _leaves(docs, id_col, group_col, columns)
    found = copy.select(F.col(id_col).alias("i"), digest(*columns).alias("equal"))
    other = found.groupBy("i").agg(F.min("equal").alias("other"))
    leaves = leaves.join(found.distinct(), F.col("id").eqNullSafe(F.col("i")) & (F.col("node") == F.col("equal")), "left").drop("i")
    leaves = leaves.join(other, F.col("id").eqNullSafe(F.col("i")), "left")
    proven = _proven(leaves.select("grp", "id", "node", F.coalesce("equal", "other").alias("found")), height)
    fold = F.aggregate("proof", F.col("found"), lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))
    proven = proven.withColumn("folded_root", fold)
    return proven.select("id", "leaf", "subroot", "root", "proof", "folded_root", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"))
