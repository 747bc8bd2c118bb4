"""Set-similarity self-join of documents on word shingles, by vertical partitioning.

Shingles are 64-bit codes. Their order is cut into fragments, and each document's
set travels as one packed segment per fragment. A fragment sees all documents
that hold a shingle, so it knows exactly which shingles are shared. Shingles
of a single document can't overlap and stop there; the others return to their
document, where their counts are summed. A document with too few shared
shingles has no partner. For the rest, rarest-first prefixes say which
documents can link at all, and within such a cluster the overlaps are counted
fragment by fragment and summed per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.frames import saved
from footfall.llm.graph import components
from footfall.llm.memory import frugal, give_back
from footfall.llm.words import mixed, packed, shingle_sets, unpacked

_SEGMENTS = "fragment int, ids binary, sizes binary, counts binary, codes binary"
_SHARED = "bucket int, ids binary, sizes binary, counts binary, codes binary, ranks binary"
_SETS = "id long, size long, whole boolean, key long, codes binary, prefix array<long>"
_FLUSH = 500_000
#: Bytes of text for each fragment of the shingle order.
_FRAGMENT = 8 << 20
#: Columns of the overlap matrix that are filled and multiplied at a time.
_WIDTH = 4096


def _segments(width: int, fragments: int):
    """Cut each document's shingle set by code range; a row packs the segments of many documents."""

    def emit(ids: list, counts: list, codes: list) -> pa.RecordBatch:
        ids, counts, codes = np.concatenate(ids), np.concatenate(counts), np.concatenate(codes)
        place = ((codes >> np.uint64(32)) * np.uint64(fragments)) >> np.uint64(32)
        owner = np.repeat(np.arange(len(ids)), counts)
        empty = np.flatnonzero(counts == 0)
        cell = owner * fragments + place.astype(np.int64)
        cells, sizes = np.unique(np.concatenate([cell, empty * fragments + ids[empty] % fragments]), return_counts=True)
        owners, places = cells // fragments, cells % fragments
        first = np.ones(len(cells), bool)
        first[1:] = owners[1:] != owners[:-1]
        sizes = np.where(counts[owners] == 0, 0, sizes)
        order = np.argsort(places, kind="stable")
        rows = np.bincount(places, minlength=fragments)
        moved = np.argsort(place, kind="stable")
        columns = [
            pa.array(np.arange(fragments, dtype=np.int32)),
            packed(ids[owners[order]], rows),
            packed(np.where(first, counts[owners] + 1, 0)[order].astype(np.int64), rows),
            packed(sizes[order].astype(np.int32), rows),
            packed(codes[moved], np.bincount(place.astype(np.int64), minlength=fragments)),
        ]
        return pa.RecordBatch.from_arrays(columns, ["fragment", "ids", "sizes", "counts", "codes"]).filter(pa.array(rows > 0))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[list, list, list] = ([], [], [])
        n = 0
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, counts, codes in shingle_sets(batch.column(1), width):
                for part, x in zip(held, (ids[first : first + len(counts)], counts, codes)):
                    part.append(x)
                n += len(codes) + len(counts)
                if n >= _FLUSH:
                    yield emit(*held)
                    held, n = ([], [], []), 0
        if n:
            yield emit(*held)

    return cut


def _shared(buckets: int):
    """Of one fragment: each document's shingles that other documents hold too, with their rarity.

    A row packs what goes back to one bucket of documents. Each document is
    named at least once, with its set's size.
    """

    def share(table: pa.Table) -> pa.Table:
        ids, _ = unpacked(table["ids"], np.int64)
        sizes, _ = unpacked(table["sizes"], np.int64)
        counts, _ = unpacked(table["counts"], np.int32)
        codes, _ = unpacked(table["codes"], np.uint64)
        order = np.argsort(codes, kind="stable")
        new = np.ones(len(codes), bool)
        new[1:] = codes[order][1:] != codes[order][:-1]
        group = np.cumsum(new) - 1
        holders = np.empty(len(codes), np.int64)
        holders[order] = np.bincount(group, minlength=1)[group]
        keep = holders > 1
        owner = np.repeat(np.arange(len(ids)), counts)[keep]
        left = np.bincount(owner, minlength=len(ids))
        bucket = (mixed(ids.astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)
        said = np.flatnonzero((left > 0) | (sizes > 0))
        said = said[np.argsort(bucket[said], kind="stable")]
        moved = np.argsort(bucket[owner], kind="stable")
        rows, values = np.bincount(bucket[said], minlength=buckets), np.bincount(bucket[owner], minlength=buckets)
        columns = [
            pa.array(np.arange(buckets, dtype=np.int32)),
            packed(ids[said], rows),
            packed(sizes[said], rows),
            packed(left[said].astype(np.int32), rows),
            packed(codes[keep][moved], values),
            packed(np.log2(holders[keep][moved]).astype(np.uint8), values),
        ]
        give_back()
        return pa.Table.from_arrays(columns, ["bucket", "ids", "sizes", "counts", "codes", "ranks"]).filter(pa.array(rows > 0))

    return share


def _gathered(percent: int):
    """Of one bucket: each document's size and, if enough of its set is shared, the shared part.

    Shared shingles come rarest first. Counting the unshared ones before them,
    any partner must hold one of the first size - overlap + 1, the prefix.
    """

    def gather(table: pa.Table) -> pa.Table:
        segment_ids, _ = unpacked(table["ids"], np.int64)
        ids, place = np.unique(segment_ids, return_inverse=True)
        size = np.zeros(len(ids), np.int64)
        np.maximum.at(size, place, unpacked(table["sizes"], np.int64)[0] - 1)
        owner = np.repeat(place, unpacked(table["counts"], np.int32)[0])
        able = 100 * np.bincount(owner, minlength=len(ids)) >= np.maximum(percent * size, 1)
        keep = able[owner]
        owner, codes, ranks = owner[keep], unpacked(table["codes"], np.uint64)[0][keep], unpacked(table["ranks"], np.uint8)[0][keep]
        order = np.lexsort((codes, ranks, owner))
        owner, codes = owner[order], codes[order]
        new = np.ones(len(codes), bool)
        new[1:] = (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1])
        owner, codes = owner[new], codes[new]
        counts = np.bincount(owner, minlength=len(ids))
        begin = np.cumsum(counts) - counts
        whole = able & (counts == size)
        key = ids.copy()
        if len(codes):
            sums = np.bitwise_xor.reduceat(mixed(codes ^ size[owner].astype(np.uint64)), begin[counts > 0])
            key[counts > 0] = np.where(whole[counts > 0], sums.view(np.int64), key[counts > 0])
        prefix = np.clip(counts + percent * size // -100 + 1, 0, counts)
        first = np.arange(len(codes)) - begin[owner] < prefix[owner]
        offsets = np.concatenate([[0], np.cumsum(prefix)]).astype(np.int32)
        columns = [
            pa.array(ids),
            pa.array(size),
            pa.array(whole, mask=~able),
            pa.array(key),
            packed(codes, counts),
            pa.ListArray.from_arrays(pa.array(offsets), pa.array(codes[first].view(np.int64))),
        ]
        give_back()
        return pa.Table.from_arrays(columns, ["id", "size", "whole", "key", "codes", "prefix"])

    return gather


def _linked(percent: int):
    """Count the overlaps of two blocks of documents and link each document to the least of its group."""

    def link(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        sizes = table["size"].to_numpy().astype(np.float64)
        codes, counts = unpacked(table["codes"], np.uint64)
        owner = np.repeat(np.arange(len(ids)), counts)
        _, column = np.unique(codes, return_inverse=True)
        order = np.argsort(column, kind="stable")
        column, owner = column[order], owner[order]
        overlap = np.zeros((len(ids), len(ids)))
        for low in range(0, int(column[-1]) + 1 if len(column) else 0, _WIDTH):
            a, b = np.searchsorted(column, (low, low + _WIDTH))
            part = np.zeros((len(ids), _WIDTH), np.float32)
            part[owner[a:b], column[a:b] - low] = 1
            overlap += part @ part.T
        links = 100 * overlap >= percent * (sizes[:, None] + sizes[None, :] - overlap)
        np.fill_diagonal(links, True)
        least = np.arange(len(ids))
        while True:
            reached = np.where(links, least[None, :], len(ids)).min(axis=1)
            reached = reached[reached]
            if (reached == least).all():
                break
            least = reached
        far = least != np.arange(len(ids))
        return pa.table({"src": ids[far], "dst": ids[least[far]]})

    return link


def similar_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    percent: int = 80,
    fragments: int | None = None,
    block: int = 512,
) -> DataFrame:
    """(id, n_shingles, component): groups of documents that Jaccard similarity links, exactly.

    Two documents link when 100 * shared shingles >= percent * shingles of
    either; component is the least id that links reach. A text of fewer than
    `width` words is one shingle; a null or wordless text has none and stays
    alone. Ids are whole numbers; rows without one are left out, and rows that
    repeat an id and its text count once. Other columns are ignored.

    fragments: cuts of the shingle order and buckets of documents; by default as many as keep
    each small enough for a task, whatever the size of docs. block: documents of a cluster that are compared at a time; larger
    clusters are compared block against block in separate tasks, each of which
    returns one link per document at most.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    fragments = fragments or 1 + (texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0) // _FRAGMENT
    segments = texts.mapInArrow(frugal(_segments(width, fragments)), _SEGMENTS)
    shared = segments.groupBy("fragment").applyInArrow(_shared(fragments), _SHARED)
    sets = saved(shared.groupBy("bucket").applyInArrow(_gathered(percent), _SETS), "shingles")

    able = sets.where("whole is not null")
    classes = saved(able.groupBy("whole", "key").agg(F.min("id").alias("class")), "classes")
    heads = able.join(classes.select(F.col("class").alias("id")), "id", "left_semi")

    # Partners' sizes differ by the similarity at most, so they meet in one of two neighbouring size steps.
    step = F.floor(F.log(F.col("size").cast("double")) / F.log(F.lit(100.0 / percent * 1.0001)))
    marks = heads.select("id", F.explode("prefix").alias("code"), F.array(step, step + 1).alias("steps"))
    marks = marks.select("id", "code", F.explode("steps").alias("step"))
    salted = marks.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(64)))
    near = salted.withColumn("least", F.min("id").over(Window.partitionBy("code", "step", "salt")))
    firsts = near.where("id = least").withColumn("head", F.min("id").over(Window.partitionBy("code", "step")))
    able_links = near.select(F.col("id").alias("src"), F.col("least").alias("dst")).union(firsts.select("id", "head")).where("src <> dst")
    clusters = components(able_links.distinct())

    members = heads.select("id", "size", "codes").join(clusters.withColumnRenamed("node", "id"), "id")
    blocks = clusters.groupBy("component").agg(F.ceil(F.count("*") / F.lit(block)).alias("blocks"))
    members = members.join(blocks, "component").withColumn("mine", F.pmod(F.xxhash64("id"), F.col("blocks")))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    members = members.withColumn("other", other).select(
        "component", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"), "id", "size", "codes"
    )
    links = members.groupBy("component", "low", "high").applyInArrow(_linked(percent), "src long, dst long")
    found = components(links)

    classes = classes.join(found.select(F.col("node").alias("class"), "component"), "class", "left")
    joined = able.select("id", "whole", "key").join(classes, ["whole", "key"]).select("id", F.coalesce("component", "class").alias("component"))
    return sets.select("id", "size").join(joined, "id", "left").select(
        F.col("id"), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component")
    )
