"""Stretches in which a text's words repeat with a fixed period, by block convolution.

A run with period q that is long enough holds a whole aligned block of words
twice, q apart. Blocks come in dyadic sizes, each for one range of periods. For a
block x and the window t of words after it, the sums of squared differences

    sum (x[i] - t[i + d])^2 = sum x[i]^2 + sum t[i + d]^2 - 2 sum x[i] t[i + d]

for all distances d at once take one convolution, computed exactly in the
integers modulo a prime. Where a sum is zero, the block comes again, and the pair is
extended to both sides as far as words d apart are equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.words import Words, joined_codes, joined_texts, mixed, words

#: 3 * 2**30 + 1, a prime with transforms of any size up to 2**30; 5 generates its units.
_PRIME = 3221225473
_P = np.uint64(_PRIME)
#: Cells of the convolutions computed at a time.
_CELLS = 1 << 19
_FAR = np.iinfo(np.int64).max
_RUN = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class Runs(NamedTuple):
    """Runs by their first word (counted over all texts), length in words, and smallest period."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1) modulo the prime."""
    out = np.ones(1, np.uint64)
    while len(out) < n:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), _PRIME)) % _P])
    return out[:n]


@lru_cache(maxsize=64)
def _roots(size: int, inverse: bool) -> np.ndarray:
    root = pow(5, (_PRIME - 1) // size, _PRIME)
    return _powers(pow(root, -1, _PRIME) if inverse else root, size // 2)


def _transform(x: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row; its values come in bit-reversed order."""
    shape, half = x.shape, x.shape[1] // 2
    while half:
        x = x.reshape(-1, 2, half)
        a, b = x[:, 0], x[:, 1]
        x = np.stack([(a + b) % _P, (a + _P - b) % _P * _roots(2 * half, False) % _P], 1)
        half //= 2
    return x.reshape(shape)


def _restored(x: np.ndarray) -> np.ndarray:
    """The rows whose transform is x."""
    shape, half = x.shape, 1
    while half < shape[1]:
        x = x.reshape(-1, 2, half)
        a, b = x[:, 0], x[:, 1] * _roots(2 * half, True) % _P
        x = np.stack([(a + b) % _P, (a + _P - b) % _P], 1)
        half *= 2
    return x.reshape(shape) * np.uint64(pow(shape[1], -1, _PRIME)) % _P


def _next_equal(code: np.ndarray, text: np.ndarray, width: int) -> np.ndarray:
    """How far on the same `width` words start again in the same text, for each word."""
    out = np.full(len(code), _FAR)
    key = joined_codes(code, width) ^ mixed(text[: max(len(code) - width + 1, 0)].astype(np.uint64))
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    out[order[:-1][same]] = np.diff(order)[same]
    return out


def _repeats(value: np.ndarray, squares: np.ndarray, at: np.ndarray, stop: np.ndarray, size: int, low: int, high: int):
    """(block, distance) of all blocks of `size` words from `at` that come again low to high words later, before `stop`."""
    distance = np.arange(low, high + 1)
    step = max(1, _CELLS // (4 * size))
    for k in range(0, len(at), step):
        i, end = at[k : k + step, None], stop[k : k + step, None]
        block, window = np.zeros((2, len(i), 4 * size), np.uint64)
        block[:, :size] = value[i + np.arange(size - 1, -1, -1)]
        window[:, : high - low + size] = value.take(i + np.arange(low, high + size), mode="clip")
        product = _restored(_transform(block) * _transform(window) % _P)[:, size - 1 : size + high - low]
        energy = squares.take(i + distance + size, mode="clip") - squares.take(i + distance, mode="clip")
        energy = (energy + squares[i + size] - squares[i]) % _P
        row, d = np.nonzero((energy == product * np.uint64(2) % _P) & (i + distance + size <= end))
        yield i[row, 0], distance[d]


class _Matcher:
    """How far two places of the texts agree, by two polynomial codes of all beginnings."""

    def __init__(self, value: np.ndarray):
        self.codes = []
        for base in (1_234_567_891, 2_718_281_829):
            power = _powers(base, len(value) + 1)
            total = np.zeros(len(value) + 1, np.uint64)
            np.cumsum(value * power[:-1] % _P, out=total[1:])
            self.codes.append((power, total % _P))

    def equal(self, a: np.ndarray, d: np.ndarray, n: int) -> np.ndarray:
        """Whether n words from a equal those from a + d."""
        same = np.ones(len(a), bool)
        for power, total in self.codes:
            same &= (total[a + n] + _P - total[a]) % _P * power[d] % _P == (total[a + d + n] + _P - total[a + d]) % _P
        return same

    def extended(self, a: np.ndarray, d: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The widest ranges around a, within begin to end, whose words d apart are equal."""
        first, last = a.copy(), a + d
        step = 1 << int((end - begin).max(initial=1)).bit_length()
        while step:
            ok = np.flatnonzero(first - step >= begin)
            ok = ok[self.equal(first[ok] - step, d[ok], step)]
            first[ok] -= step
            ok = np.flatnonzero(last + step <= end)
            ok = ok[self.equal(last[ok] - d[ok], d[ok], step)]
            last[ok] += step
            step //= 2
        return first, last


def find_runs(code: np.ndarray, bounds: np.ndarray, shortest: int = 12) -> Runs:
    """All runs of the texts whose word codes lie between consecutive bounds.

    A block of B words serves the periods from 2B-1 to 4B-2 (the smallest block
    also those below), as 2B-1 words always hold an aligned block. A block with
    words that don't come again within reach has no repeat and is left out.
    """
    value = np.unique(code, return_inverse=True)[1].astype(np.uint64)
    squares = np.zeros(len(value) + 1, np.uint64)
    np.cumsum(value * value % _P, out=squares[1:])
    sizes = np.diff(bounds)
    text = np.repeat(np.arange(len(sizes)), sizes)
    found, matcher, size = [], None, 2
    while 2 * size - 1 <= max(sizes.max(initial=0) // 2, 3):
        low, high = (1 if size == 2 else 2 * size - 1), 4 * size - 2
        width = min(size, 4)
        if size <= 4:
            again = _next_equal(code, text, width)
        at = np.arange(0, len(code) - size + 1, size)
        reach = again[: len(at) * size].reshape(-1, size)[:, : size - width + 1].max(1, initial=0)
        at = at[(reach <= high)]
        stop = bounds[1:][text[at]]
        fits = at + low + size <= stop
        seeds = list(_repeats(value, squares, at[fits], stop[fits], size, low, high))
        i, d = (np.concatenate([s[k] for s in seeds] or [np.zeros(0, np.int64)]) for k in range(2))
        order = np.lexsort((i, d))
        i, d = i[order], d[order]
        new = np.ones(len(i), bool)  # one seed is enough for blocks in a row with one distance
        new[1:] = (d[1:] != d[:-1]) | (i[1:] != i[:-1] + size) | (text[i[1:]] != text[i[:-1]])
        i, d = i[new], d[new]
        if len(i):
            matcher = matcher or _Matcher(value)
            first, last = matcher.extended(i, d, bounds[text[i]], bounds[text[i] + 1])
            long = last - first >= np.maximum(shortest, 2 * d)
            found.append(np.stack([first[long], last[long], d[long]]))
        size *= 2
    start, end, period = np.concatenate(found, 1) if found else np.zeros((3, 0), np.int64)
    order = np.lexsort((period, end, start))  # multiples of the smallest period give the same range
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return Runs(start[order], (end - start)[order], period[order])


def _column(w: Words, runs: Runs) -> pa.Array:
    text = np.searchsorted(w.bounds, runs.start, "right") - 1
    offsets = np.searchsorted(text, np.arange(w.texts() + 1))
    fields = [pa.array(x.astype(np.int64)) for x in (runs.start - w.bounds[text], runs.length, runs.period)]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(fields, fields=list(_RUN.value_type)))


def _found(shortest: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in words(batch.column(1)):
                runs = find_runs(w.code, w.bounds, shortest)
                depth = np.zeros(len(w.code) + 1, np.int64)
                np.add.at(depth, runs.start + runs.period, 1)
                np.add.at(depth, runs.start + runs.length, -1)
                once = joined_texts(w, np.cumsum(depth[:-1]) == 0)
                columns = [batch.column(0).slice(w.first, w.texts()), pa.array(np.diff(w.bounds)), _column(w, runs), once]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "runs", "collapsed"])

    return find


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = 12) -> DataFrame:
    """(id, n_words, runs, collapsed): every text's periodic runs, and the text with each run cut to one period.

    A run is a stretch of at least `shortest` words and two periods in which words
    one period apart are equal, with no smaller period, that reaches as far as it
    can. runs holds (start, length, period), counted in words from 0 and ordered by
    start, then period. collapsed leaves out every word that some run holds after
    its first period; the others are joined by single spaces. Words are runs of
    bytes other than white space, compared unchanged.

    Every row gives one row: null and wordless texts have no runs and an empty
    collapsed, rows without an id keep their null, repeated rows repeat. Other
    columns are ignored. Texts are read where they lie; nothing is shuffled.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    runs = "array<struct<start: long, length: long, period: long>>"
    return texts.mapInArrow(_found(shortest), f"id {kind}, n_words long, runs {runs}, collapsed string")
