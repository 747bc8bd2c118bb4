"""Removal of word passages that an earlier document holds too, by super-k-mer partitioning.

Every window of `span` words has a minimiser: the least code of its runs of
`seed` words. Consecutive windows mostly share it, so they travel as one packed
string of words to the minimiser's bucket, where equal windows meet and sorting
them finds the first document of each. Only strings whose minimiser occurs in
two documents travel at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.frames import saved
from footfall.llm.words import Words, joined_codes, packed, unpacked, words

#: Bytes of text for each bucket of minimisers.
_BUCKET = 16 << 20
#: Documents of one minimiser that a task compares at a time.
_HOLDERS = 250_000


class Runs(NamedTuple):
    """Consecutive windows with one minimiser: their text, first word in it, count, and minimiser."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    code: np.ndarray


def _sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while 2 * done <= width:
        x = np.minimum(x[:-done], x[done:])
        done *= 2
    return np.minimum(x[: len(x) - (width - done)], x[width - done :])


def _runs(w: Words, span: int, seed: int) -> Runs:
    none = np.zeros(0, np.int64)
    if len(w.code) < span:
        return Runs(none, none, none, np.zeros(0, np.uint64))
    least = _sliding_least(joined_codes(w.code, seed), span - seed + 1)
    at = np.arange(len(least))
    text = np.searchsorted(w.bounds, at, "right") - 1
    inside = at + span <= w.bounds[text + 1]
    at, text, least = at[inside], text[inside], least[inside]
    new = np.ones(len(at), bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    return Runs(text[first], at[first] - w.bounds[text[first]], np.diff(np.append(first, len(at))), least[first])


def _minimisers(span: int, seed: int):
    """Each document's distinct minimisers."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for w in words(batch.column(1)):
                runs = _runs(w, span, seed)
                order = np.lexsort((runs.code, runs.text))
                text, code = runs.text[order], runs.code[order]
                new = np.ones(len(code), bool)
                new[1:] = (code[1:] != code[:-1]) | (text[1:] != text[:-1])
                columns = [pa.array(ids[w.first + text[new]]), pa.array(code[new].view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "code"])

    return find


def _strings(span: int, seed: int):
    """The packed words of each document's runs whose minimiser other documents hold too."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            codes, parts = (np.asarray(batch.column(k).flatten()).astype(np.int64) for k in (2, 3))
            sizes = batch.column(2).value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            owner = np.repeat(np.arange(len(ids)), sizes)
            order = np.lexsort((codes, owner))
            wanted = np.rec.fromarrays([owner[order], codes[order]])
            parts = parts[order]
            for w in words(batch.column(1)):
                runs = _runs(w, span, seed)
                asked = np.rec.fromarrays([w.first + runs.text, runs.code.view(np.int64)])
                place = np.minimum(np.searchsorted(wanted, asked), max(len(wanted) - 1, 0))
                hit = np.flatnonzero(wanted[place] == asked) if len(wanted) else np.zeros(0, np.int64)
                length = runs.windows[hit] + span - 1
                begin = w.bounds[runs.text[hit]] + runs.start[hit]
                inner = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
                columns = [
                    pa.array(runs.code[hit].view(np.int64)),
                    pa.array(parts[place[hit]]),
                    pa.array(ids[w.first + runs.text[hit]]),
                    pa.array(runs.start[hit]),
                    packed(w.code[np.repeat(begin, length) + inner], length),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["code", "parts", "id", "start", "words"])

    return pack


def _later(span: int):
    """Of one bucket: the word ranges whose windows all start in an earlier document too."""

    def compare(table: pa.Table) -> pa.Table:
        code, length = unpacked(table["words"], np.uint64)
        ids, start, parts, part = (table[k].to_numpy() for k in ("id", "start", "parts", "part"))
        windows = length - span + 1
        begin = np.cumsum(length) - length
        row = np.repeat(np.arange(len(ids)), windows)
        inner = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
        key = joined_codes(code, span)[begin[row] + inner]
        mine = (key % parts[row].astype(np.uint64)).astype(np.int64) == part[row]
        row, inner, key = row[mine], inner[mine], key[mine]
        order = np.lexsort((ids[row], key))
        new = np.ones(len(order), bool)
        new[1:] = key[order][1:] != key[order][:-1]
        first = np.empty(len(order), np.int64)
        first[order] = ids[row][order][np.flatnonzero(new)][np.cumsum(new) - 1] if len(order) else 0
        late = first < ids[row]
        row, at = row[late], start[row[late]] + inner[late]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (at[1:] != at[:-1] + 1)
        last = np.append(np.flatnonzero(new)[1:], len(row)) - 1 if len(row) else np.zeros(0, np.int64)
        return pa.table({"id": ids[row[new]], "start": at[new].astype(np.int64), "end": (at[last] + span).astype(np.int64)})

    return compare


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the words in its ranges, joined by single spaces."""
    for batch in batches:
        ids = batch.column(0)
        sizes = batch.column(2).value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        ranges = batch.column(2).flatten()
        owner = np.repeat(np.arange(len(ids)), sizes)
        start, end = (np.asarray(ranges.field(k)).astype(np.int64) for k in range(2))
        for w in words(batch.column(1)):
            mine = (owner >= w.first) & (owner < w.first + w.texts())
            offset = w.bounds[owner[mine] - w.first]
            depth = np.zeros(len(w.code) + 1, np.int64)
            np.add.at(depth, offset + start[mine], 1)
            np.add.at(depth, offset + end[mine], -1)
            keep = np.cumsum(depth[:-1]) == 0
            text = np.repeat(np.arange(w.texts()), np.diff(w.bounds))
            total, left = np.diff(w.bounds), np.bincount(text[keep], minlength=w.texts())
            length = (w.end - w.start)[keep] + 1
            inner = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
            joined = np.append(w.data, np.uint8(32))[np.repeat(w.start[keep], length) + inner]
            joined[np.cumsum(length) - 1] = 32
            size = np.bincount(text[keep], length, w.texts()).astype(np.int64)
            drop = np.cumsum(size)[size > 0] - 1  # no space after a text's last word
            kept = packed(np.delete(joined, drop), np.maximum(size - 1, 0))
            columns = [ids.slice(w.first, w.texts()), pa.array(total), pa.array(total - left), kept.cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_removed", "kept"])


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", span: int = 50, seed: int = 10) -> DataFrame:
    """(id, n_words, n_removed, kept): texts without the passages that an earlier document holds.

    A word goes when a window of `span` consecutive words covers it whose words
    also stand, in the same order, in a document with a smaller id. Windows are
    judged on the input. kept is what stays, joined by single spaces. Words are
    compared unchanged. A null or wordless text gives 0 words and an empty
    kept; texts shorter than span lose nothing. Rows without an id are left
    out; rows that share an id never remove each other's words. Other columns
    are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + size // _BUCKET)
    marks = saved(texts.mapInArrow(_minimisers(span, seed), "id long, code long"), "minimisers")
    shared = marks.groupBy("code").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("n")).where("low < high")
    shared = saved(shared.select("code", F.ceil(F.col("n") / F.lit(_HOLDERS)).alias("parts")), "minimisers")
    asked = marks.distinct().join(shared, "code").groupBy("id").agg(F.collect_list(F.struct("code", "parts")).alias("asked"))
    asked = asked.select("id", F.col("asked.code").alias("codes"), F.col("asked.parts").alias("parts"))
    strings = texts.join(asked.hint("shuffle_hash"), "id").select("id", "text", "codes", "parts")
    strings = strings.mapInArrow(_strings(span, seed), "code long, parts long, id long, start long, words binary")
    strings = strings.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    bucket = F.pmod(F.xxhash64("code", "part"), F.lit(buckets)).alias("bucket")
    late = strings.select(bucket, "*").groupBy("bucket").applyInArrow(_later(span), "id long, start long, end long")
    late = late.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    return texts.join(late.hint("shuffle_hash"), "id", "left").select("id", "text", "ranges").mapInArrow(
        _kept, "id long, n_words long, n_removed long, kept string"
    )
