"""Words and word shingles of whole Arrow text columns, as 64-bit codes.

A word is a longest run of bytes other than space and the controls 0x09 to
0x0D. All functions work on the UTF-8 bytes of many texts at once, so their
cost is a few vector operations per byte and no Python call per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_PIECE = 1 << 20


class Words(NamedTuple):
    """Words of some consecutive texts: byte ranges in `data`, codes, and where each text begins.

    edges counts in bytes, bounds in words; both end with the total.
    """

    first: int
    data: np.ndarray
    edges: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    bounds: np.ndarray

    def texts(self) -> int:
        return len(self.bounds) - 1


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n-1 of the base and of its inverse, modulo 2**64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        p = np.full(n, base, np.uint64)
        p[0] = 1
        both.append(np.cumprod(p, dtype=np.uint64))
    return both[0], both[1]


def range_codes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A code for each byte range data[start:end]; ranges come in order. Equal bytes, equal codes."""
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        a = start[i]
        j = max(i + 1, int(np.searchsorted(start, a + _PIECE)))
        b = int(end[i:j].max())
        n = _PIECE
        while n < b - a + 1:
            n *= 2
        up, down = _powers(n)
        total = np.zeros(b - a + 1, np.uint64)
        np.cumsum(_BYTE[data[a:b]] * up[: b - a], out=total[1:])
        s = start[i:j] - a
        out[i:j] = (total[end[i:j] - a] - total[s]) * down[s]
        i = j
    return mixed(out + (end - start).astype(np.uint64))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column and each row's offsets in them; a null is empty."""
    texts = texts.cast(pa.large_binary())  # before chunks are joined, as together they may pass 2 GB
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null(b"")
    buffers = texts.buffers()
    bounds = np.frombuffer(buffers[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    return data, bounds


def words(texts: pa.Array, lower: bool = False, chunk_bytes: int = 4 << 20) -> Iterator[Words]:
    """Words of whole texts, some texts at a time; lower turns A-Z into a-z first."""
    data, bounds = text_bytes(texts)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + chunk_bytes, "right")) - 1)
        part, edges = data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i]
        if lower:
            part = _LOWER[part]
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = ~_SPACE[part]
        cut = edges[1:-1]  # a word also ends where its text ends
        begins = inside[1:-1] & ~inside[:-2]
        ends = inside[1:-1] & ~inside[2:]
        cut = cut[(cut > 0) & (cut < len(part))]
        begins[cut] |= inside[1:-1][cut]
        ends[cut - 1] |= inside[1:-1][cut - 1]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        yield Words(i, part, edges, start, end, range_codes(part, start, end), np.searchsorted(start, edges))
        i = j


def joined_codes(code: np.ndarray, width: int) -> np.ndarray:
    """A code for each run of `width` consecutive codes."""
    n = len(code) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = (out + code[k : k + n]) * np.uint64(_BASE)
        out ^= out >> np.uint64(32)
    return mixed(out)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, counts, codes): each text's distinct shingles of `width` lower-cased words, sorted.

    A text with fewer words has its whole sequence as its one shingle; a text
    without words has none.
    """
    for w in words(texts, lower=True):
        at, sizes = w.bounds[:-1], np.diff(w.bounds)
        rows = joined_codes(w.code, width)
        keep = np.zeros(len(w.code), bool)
        full = sizes >= width
        edge = np.zeros(len(w.code) + 1, np.int64)
        np.add.at(edge, at[full], 1)
        np.add.at(edge, at[full] + sizes[full] - width + 1, -1)
        keep[:] = np.cumsum(edge[:-1]) > 0
        codes = np.zeros(len(w.code), np.uint64)
        codes[: len(rows)] = rows
        for t in np.flatnonzero(~full & (sizes > 0)):
            keep[at[t]] = True
            codes[at[t]] = joined_codes(w.code[at[t] : at[t] + sizes[t]], int(sizes[t]))[0] ^ np.uint64(sizes[t])
        counts = np.where(full, sizes - width + 1, np.minimum(sizes, 1))
        codes = codes[keep]
        owner = np.repeat(np.arange(len(counts)), counts)
        for a, n in zip((np.cumsum(counts) - counts).tolist(), counts.tolist()):
            codes[a : a + n].sort()
        new = np.ones(len(codes), bool)
        new[1:] = (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1])
        yield w.first, np.bincount(owner[new], minlength=len(counts)), codes[new]


def joined_texts(w: Words, keep: np.ndarray) -> pa.Array:
    """Each text's words that `keep` marks, unchanged and joined by single spaces."""
    text = np.repeat(np.arange(w.texts()), np.diff(w.bounds))[keep]
    length = (w.end - w.start)[keep] + 1
    ends = np.cumsum(length)
    inner = np.arange(length.sum()) - np.repeat(ends - length, length)
    data = np.append(w.data, np.uint8(32))[np.repeat(w.start[keep], length) + inner]
    data[ends - 1] = 32
    size = np.bincount(text, length, w.texts()).astype(np.int64)
    last = np.cumsum(size)[size > 0] - 1  # no space after a text's last word
    return packed(np.delete(data, last), np.maximum(size - 1, 0)).cast(pa.string())


def packed(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Cut an array into consecutive parts of the given counts, as a binary column."""
    values = np.ascontiguousarray(values)
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(np.asarray(counts) * values.itemsize, out=offsets[1:])
    column = pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(values)])
    return column.cast(pa.binary())


def unpacked(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The joined values of a binary column and the count of each row."""
    data, bounds = text_bytes(column)
    return np.frombuffer(data[bounds[0] : bounds[-1]].tobytes(), kind), np.diff(bounds) // np.dtype(kind).itemsize
