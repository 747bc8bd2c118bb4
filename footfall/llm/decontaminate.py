"""Passages of test sets in training documents, found by spaced-seed hashing.

A seed hashes six of nine consecutive words and ignores the other three, so a
changed word need not hide a passage. The two masks are chosen so that one of
them hits every window of 13 words that has at most two changed. Hits are then
checked word by word along their alignment. Items too short for that are sought
whole, by a hash of all their words.

Many items may share a sentence that many documents quote. Such a passage is a
class of its own: its documents and its items are listed once each, not in pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.frames import saved
from footfall.llm.memory import frugal
from footfall.llm.words import joined_codes, mixed, words

#: Word positions that count (1) and that are ignored (0).
MASKS = ("111001011", "101110011")
WINDOW = 13
CHANGED = 2
_SPANS = "id long, item long, start long, length long, equal long, passage long"


class Seeds(NamedTuple):
    """The words of test items end to end, and their seeds in order."""

    items: np.ndarray
    code: np.ndarray
    bounds: np.ndarray
    key: np.ndarray
    place: np.ndarray
    seen: np.ndarray


def _keys(code: np.ndarray, mask: str) -> np.ndarray:
    n = max(0, len(code) - len(mask) + 1)
    key = np.full(n, int(mask, 2), np.uint64)
    for k, used in enumerate(mask):
        if used == "1":
            key = mixed(key + code[k : k + n])
    return key


def _slot(key: np.ndarray) -> np.ndarray:
    return (key >> np.uint64(42)).astype(np.int64)


def seeds(items: pa.Table) -> Seeds:
    """Index test items (item, text)."""
    parts = list(words(items.column(1), lower=True))
    code = np.concatenate([w.code for w in parts] or [np.zeros(0, np.uint64)])
    bounds = np.cumsum(np.concatenate([[0], *(np.diff(w.bounds) for w in parts)])).astype(np.int64)
    keys = [_keys(code, m) for m in MASKS]
    key, place = np.concatenate(keys), np.concatenate([np.arange(len(k)) for k in keys])
    item = np.searchsorted(bounds, place, "right") - 1
    own = (place + len(MASKS[0]) <= bounds[item + 1]) & (np.diff(bounds)[item] >= WINDOW)
    order = np.argsort(key[own], kind="stable")
    key, place = key[own][order], place[own][order]
    seen = np.zeros(1 << 22, bool)
    seen[_slot(key)] = True
    return Seeds(items.column(0).to_numpy(), code, bounds, key, place, seen)


def _alignments(code: np.ndarray, bounds: np.ndarray, s: Seeds) -> np.ndarray:
    """Distinct (text, item, place of the item's first word) that a seed suggests."""
    found = []
    for mask in MASKS:
        key = _keys(code, mask)
        at = np.flatnonzero(s.seen[_slot(key)])
        low, high = np.searchsorted(s.key, key[at], "left"), np.searchsorted(s.key, key[at], "right")
        n = high - low
        place = s.place[np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)]
        at = np.repeat(at, n)
        item = np.searchsorted(s.bounds, place, "right") - 1
        found.append(np.stack([np.searchsorted(bounds, at, "right") - 1, item, at - place + s.bounds[item]], axis=1))
    return np.unique(np.concatenate(found), axis=0)


def _passage(code: np.ndarray) -> int:
    return int.from_bytes(blake2b(code.tobytes(), digest_size=8).digest(), "little", signed=True)


def _near(code: np.ndarray, bounds: np.ndarray, s: Seeds) -> Iterator[tuple[int, int, int, int, int, int]]:
    """(text, item, start, length, equal words, passage) of each aligned stretch, from its first equal word to its last."""
    for text, item, origin in _alignments(code, bounds, s).tolist():
        low, high = max(bounds[text], origin), min(bounds[text + 1], origin + s.bounds[item + 1] - s.bounds[item])
        shift = s.bounds[item] - origin
        equal = code[low:high] == s.code[low + shift : high + shift]
        total = np.concatenate([[0], np.cumsum(equal)])
        hits = np.flatnonzero(total[WINDOW:] - total[:-WINDOW] >= WINDOW - CHANGED) if high - low >= WINDOW else []
        if len(hits):
            same = np.flatnonzero(equal[hits[0] : hits[-1] + WINDOW]) + hits[0]
            a, b = same[0], same[-1] + 1
            yield text, item, low + a - bounds[text], b - a, len(same), _passage(s.code[low + a + shift : low + b + shift])


def _whole(code: np.ndarray, bounds: np.ndarray, s: Seeds, short: dict[int, tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[int, int, int, int, int, int]]:
    """The same for items that are too short for seeds: places where all their words stand."""
    for size, (key, item) in short.items():
        found = joined_codes(code, size)
        at = np.flatnonzero(np.isin(found, key))
        text = np.searchsorted(bounds, at, "right") - 1
        at, text = at[at + size <= bounds[text + 1]], text[at + size <= bounds[text + 1]]
        low, high = np.searchsorted(key, found[at], "left"), np.searchsorted(key, found[at], "right")
        for t, a, k, m in zip(text.tolist(), (at - bounds[text]).tolist(), low.tolist(), high.tolist()):
            passage = _passage(s.code[s.bounds[item[k]] : s.bounds[item[k] + 1]])
            yield from ((t, i, a, size, size, passage) for i in item[k:m].tolist())


def _leaks(s: Seeds) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Passages of the given items: each document with the least item of a passage, and each item at least once."""
    sizes, short = np.diff(s.bounds), {}
    for size in range(1, WINDOW):
        item = np.flatnonzero(sizes == size)
        if len(item):
            key = joined_codes(s.code[(s.bounds[item][:, None] + np.arange(size)).ravel()], size)[::size]
            order = np.lexsort((s.items[item], key))
            short[size] = key[order], item[order]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        told = set()
        for batch in batches:
            rows = []
            for w in words(batch.column(1), lower=True):
                least: dict[tuple[int, int], tuple] = {}
                for found in (*_near(w.code, w.bounds, s), *_whole(w.code, w.bounds, s, short)):
                    text, item, passage = found[0], int(s.items[found[1]]), found[5]
                    row = (w.first + text, item, *found[2:])
                    least[text, passage] = min(row, least.get((text, passage), row))
                    if (passage, item) not in told:
                        told.add((passage, item))
                        rows.append(row)
                rows += least.values()
            columns = list(np.array(rows, np.int64).reshape(-1, 6).T)
            columns[0] = batch.column(0).to_numpy(zero_copy_only=False)[columns[0]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", "item", "start", "length", "equal", "passage"])

    return search


def leaked_passages(
    docs: DataFrame,
    tests: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """(id, item, start, length, equal, passage): passages of test items in docs.

    A passage is an aligned stretch made of windows of 13 words with at most two
    changed, without changed words at its ends; start and length count the
    document's words, equal those that agree. Case of A-Z doesn't matter. Items
    of fewer than 13 words must appear whole and unchanged, however short they are: a
    caller who takes one or two words for chance leaves out rows by `equal`.

    passage tells equal stretches of test text. Each of its documents is listed
    with its least item and each of its items with its least document, so rows grow with
    documents and items, not with their pairs; joining the rows with themselves on
    passage gives all pairs. Null or empty texts match nothing; rows without an id are
    left out, and other columns are ignored.

    Test items go to the tasks in blocks of about `block_bytes` of text, one
    after the other with a scan of docs for each, so any size of test set works.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    items = tests.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text")).where("item is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    block = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    parts = [saved(texts.mapInArrow(frugal(_leaks(seeds(items.where(block == k).toArrow()))), _SPANS), "leaks") for k in range(blocks)]
    found = reduce(DataFrame.union, parts)
    by_text = found.groupBy("id", "passage").agg(F.min(F.struct("item", "start", "length", "equal")).alias("x"))
    by_item = found.groupBy("item", "passage").agg(F.min(F.struct("id", "start", "length", "equal")).alias("x"))
    columns = ["id", "item", "start", "length", "equal", "passage"]
    return by_text.select("*", "x.*").select(columns).union(by_item.select("*", "x.*").select(columns)).distinct()
