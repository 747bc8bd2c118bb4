"""Removal of line blocks that an earlier document holds too, by pairwise alignment.

Documents that share a telling run are aligned with patience diff, and the
aligned common blocks go from the later document. What is left is aligned again,
as long as it shares a telling run: it moved or repeats. A run tells
when its lines together have just enough words to be rare by chance; often it
is a single line. It pairs a document with the first one that holds it, so
there are never more pairs than runs, however many documents share one.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from footfall.llm.frames import saved
from footfall.llm.memory import frugal
from footfall.llm.words import packed, range_codes, unpacked, words


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's lines as codes, with the number of words in each line."""
    for batch in batches:
        for w in words(batch.column(1)):
            breaks = np.flatnonzero(w.data == 10)
            counts = np.bincount(np.searchsorted(w.edges, breaks, "right") - 1, minlength=w.texts()) + 1
            last = np.cumsum(counts) - 1
            inner = np.ones(counts.sum(), bool)
            inner[last] = False
            end = np.empty(len(inner), np.int64)
            end[inner], end[last] = breaks, w.edges[1:]
            begin = np.empty(len(inner), np.int64)
            begin[1:] = end[:-1] + inner[:-1]
            begin[0] = 0
            sizes = np.searchsorted(w.start, end) - np.searchsorted(w.start, begin)
            columns = [batch.column(0).slice(w.first, w.texts()), packed(range_codes(w.data, begin, end), counts), packed(sizes.astype(np.int32), counts)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "lines", "sizes"])


def telling_runs(codes: np.ndarray, sizes: np.ndarray, counts: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, code) of the runs of lines by which documents may be known.

    These are the shortest runs of at least `min_words` words that begin or end
    at each line with words, within documents of `counts` lines. Any block with
    that many words consists of such runs, but for empty lines at its ends.
    """
    total, bounds = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), np.cumsum(counts)
    line, least = np.flatnonzero(sizes > 0), max(1, min_words)
    first, last = np.repeat(bounds - counts, counts)[line], np.repeat(bounds, counts)[line]
    end = np.searchsorted(total, total[line] + least)
    start = np.searchsorted(total, total[line + 1] - least, "right") - 1
    down, up = end <= last, start >= first
    n = len(codes) + 1
    start, end = np.divmod(np.unique(np.concatenate([line[down] * n + end[down], start[up] * n + line[up] + 1])), n)
    return start, end, range_codes(np.ascontiguousarray(codes).view(np.uint8), start * 8, end * 8).view(np.int64)


def _telling(min_words: int):
    """The codes of each document's telling runs."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, counts = unpacked(batch.column(1), np.int64)
            start, _, run = telling_runs(codes, unpacked(batch.column(2), np.int32)[0], counts, min_words)
            owner = np.searchsorted(np.cumsum(counts), start, "right")
            order = np.lexsort((run, owner))
            run, owner = run[order], owner[order]
            new = np.ones(len(run), bool)
            new[1:] = (run[1:] != run[:-1]) | (owner[1:] != owner[:-1])
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([pa.array(ids[owner[new]]), pa.array(run[new])], ["id", "run"])

    return pick


def _chain(places: list[int]) -> list[int]:
    """Indices of the longest chain of places that never falls; repeats may share a place."""
    tops: list[int] = []
    ends: list[int] = []
    back = []
    for k, place in enumerate(places):
        at = bisect_right(tops, place)
        back.append(ends[at - 1] if at else -1)
        tops[at:], ends[at:] = [place] + tops[at + 1 :], [k] + ends[at + 1 :]
    held, k = [], ends[-1] if ends else -1
    while k >= 0:
        held.append(k)
        k = back[k]
    return held[::-1]


def _numbered(runs: list[int]) -> list[tuple[int, int]]:
    """Each run with how often it came before, which makes repeats unique."""
    seen: Counter[int] = Counter()
    out = []
    for run in runs:
        out.append((run, seen[run]))
        seen[run] += 1
    return out


def shared_lines(old: list[int], new: list[int], sizes: list[int], min_words: int) -> list[int]:
    """Places in `new` of its blocks of at least `min_words` words that `old` has too, in any order and however often.

    Patience diff over telling runs: runs that are unique on both sides anchor the
    alignment, the longest chain of them in one order holds, and blocks grow from it
    over equal neighbours. What is left is aligned again, since it moved or repeats,
    until the texts share no telling run. A chain may also run backwards, so each
    alignment settles at least the square root of what is left.
    """
    words = dict(zip(new, sizes))
    if not any(x in words for x in old):
        return []
    runs = [telling_runs(np.array(x, np.int64), np.array([words.get(y, 0) for y in x]), np.array([len(x)]), min_words) for x in (old, new)]
    starts, codes = runs[0][0].tolist(), runs[0][2].tolist()
    place = dict(zip(_numbered(codes), starts))
    first = dict(zip(reversed(codes), reversed(starts)))
    left, gone = [x for x in zip(*(x.tolist() for x in runs[1])) if x[2] in first], set()
    while left:
        at = [place.get(run, first[run[0]]) for run in _numbered([code for *_, code in left])]
        for k in max(_chain(at), _chain([-x for x in at]), key=len):
            low, high, _ = left[k]
            shift = at[k] - low
            gone.update(range(low, high))
            while low > max(0, -shift) and low - 1 not in gone and old[low - 1 + shift] == new[low - 1]:
                low -= 1
                gone.add(low)
            while high < min(len(new), len(old) - shift) and high not in gone and old[high + shift] == new[high]:
                gone.add(high)
                high += 1
        left = [x for x in left if not gone.issuperset(range(x[0], x[1]))]
    return sorted(gone)


def _aligned(min_words: int):
    """The lines that each later document loses to an earlier one."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, earlier, gone = [], [], []
            for i, other, new, old, size in zip(*(batch.column(k).to_pylist() for k in range(5))):
                old, new = np.frombuffer(old, np.int64).tolist(), np.frombuffer(new, np.int64).tolist()
                lost = shared_lines(old, new, np.frombuffer(size, np.int32).tolist(), min_words)
                if lost:
                    ids.append(i), earlier.append(other), gone.append(lost)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(earlier, pa.int64()), pa.array(gone, pa.list_(pa.int32()))], ["id", "earlier", "gone"]
            )

    return align


@F.pandas_udf(StringType())
def _without(text: pd.Series, gone: pd.Series) -> pd.Series:
    """text without the lines at the places in gone."""

    def rest(whole: str | None, places: np.ndarray | None) -> str | None:
        if whole is None or places is None:
            return whole
        drop = set(places.tolist())
        return "\n".join(line for k, line in enumerate(whole.split("\n")) if k not in drop)

    return pd.Series([rest(*x) for x in zip(text, gone)], dtype=object)


def without_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 5) -> DataFrame:
    """docs with shared line blocks gone from all but their first document.

    All columns stay; `text_col` is what is left, its lines in order. Three
    columns join them, in place of any of these names: n_lines, n_removed and
    earlier, the ids of the documents that hold the removed lines. All blocks
    of at least `min_words` words go, and no shorter ones. A line is the text between line feeds,
    compared byte by byte. A null text stays null and has 0 lines; rows without
    an id stay as they are. Rows that share an id don't affect each other.
    """
    key = F.col(id_col).cast("long")
    texts = docs.select(key.alias("id"), F.col(text_col).alias("text")).where("id is not null")
    lines = saved(texts.mapInArrow(frugal(_lines), "id long, lines binary, sizes binary"), "lines")
    told = lines.mapInArrow(frugal(_telling(min_words)), "id long, run long")
    first = saved(told.groupBy("run").agg(F.min("id").alias("earlier"), F.max("id").alias("last")).where("earlier < last"), "first")
    pairs = saved(told.join(first, "run").where("id > earlier").select("id", "earlier").distinct(), "pairs")
    new = lines.select("id", F.col("lines").alias("new"), "sizes")
    old = lines.select(F.col("id").alias("earlier"), F.col("lines").alias("old"))
    gone = pairs.join(old, "earlier").join(new, "id").select("id", "earlier", "new", "old", "sizes")
    gone = gone.mapInArrow(frugal(_aligned(min_words)), "id long, earlier long, gone array<int>")
    gone = gone.groupBy("id").agg(F.array_sort(F.collect_set("earlier")).alias("earlier"), F.array_distinct(F.flatten(F.collect_list("gone"))).alias("gone"))

    names = [c for c in docs.columns if c not in ("n_lines", "n_removed", "earlier")]
    rows = docs.select(key.alias("id"), F.struct(*docs.columns).alias("row"))
    text = F.col(f"row.{text_col}")
    joined = rows.join(gone.hint("shuffle_hash"), "id", "left").select(
        *(F.col(f"row.{c}").alias(c) for c in names if c != text_col),
        F.when(F.col("gone").isNull(), text).otherwise(_without(F.when(F.col("gone").isNotNull(), text), "gone")).alias(text_col),
        F.coalesce(F.length(text) - F.length(F.replace(text, F.lit("\n"))) + 1, F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("earlier", F.array().cast("array<long>")).alias("earlier"),
    )
    return joined.select(*names, "n_lines", "n_removed", "earlier")
