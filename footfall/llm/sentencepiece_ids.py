"""SentencePiece token ids of whole texts, with each distinct word segmented once.

SentencePiece turns spaces into markers and lets pieces begin with them. If no
piece has a marker after another character, no merge crosses the start of a
marked word, so a text's ids are those of its marked words in order. Each block of
texts becomes a table of its distinct marked words and the places they stand at;
every word of the table is segmented once, and its ids go back to its places.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.words import packed, range_codes, text_bytes

_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
#: Bytes of text whose words share one table.
_BLOCK = 2 << 20


@lru_cache(maxsize=2)
def _model(data: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=data)


def read_model(path: str | None = None) -> bytes:
    """A model file's content; by default `piece_bpe_32k.model` in the folder that TOKENIZER_DIR names.

    Raises ValueError for a model whose pieces can cross the start of a marked
    word, or that sets no marker before a text or has none as a piece, as words can't be
    segmented alone then.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        data = file.read()
    model = _model(data)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    crossing = any(_MARK in p.lstrip(_MARK) for p in pieces)
    if crossing or model.normalize("a b") != f"{_MARK}a{_MARK}b" or model.piece_to_id(_MARK) == model.unk_id():
        raise ValueError("the model's pieces can cross the start of a word")
    return data


def _marked_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every marked word, and its text: words begin with a text, or with a marker after another character."""
    mark = np.frombuffer(_MARK.encode(), np.uint8)
    here = np.zeros(len(data) + 3, bool)
    here[3:] = (data == mark[2]) & (np.roll(data, 1) == mark[1]) & (np.roll(data, 2) == mark[0])
    begins = np.zeros(len(data), bool)
    if len(data) > 2:
        begins[:-2] = here[5:] & ~here[2:-3]
    begins[bounds[:-1][np.diff(bounds) > 0]] = True
    start = np.flatnonzero(begins)
    return start, np.searchsorted(bounds, start, "right") - 1


def _distinct(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[list[str], np.ndarray]:
    """The distinct words of the given byte ranges, and each range's place among them."""
    _, first, place = np.unique(range_codes(data, start, end), return_index=True, return_inverse=True)
    length = (end - start)[first]
    at = np.repeat(start[first], length) + np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    return packed(data[at], length).cast(pa.string()).to_pylist(), place


def _segmented(model: sentencepiece.SentencePieceProcessor, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The joined ids of marked words and the count of each: a word is what the model makes of the text after its first marker."""
    ids = model.encode([w[1:].replace(_MARK, " ") for w in words], num_threads=1)
    alone = [model.piece_to_id(_MARK)]  # the encoder sets no marker before an empty text
    ids = [i or alone for i in ids]
    return np.fromiter(chain.from_iterable(ids), np.int32), np.fromiter(map(len, ids), np.int64, len(ids))


def _encoded(model: sentencepiece.SentencePieceProcessor, texts: list[str], end: bool) -> tuple[np.ndarray, np.ndarray]:
    """The joined ids of texts and where each text's begin."""
    data, bounds = text_bytes(pa.array(model.normalize(texts), pa.large_string()))
    start, text = _marked_words(data, bounds)
    words, place = _distinct(data, start, np.append(start[1:], len(data)))
    known, size = _segmented(model, words)
    length = size[place]
    after = np.cumsum(length)
    ids = known[np.repeat((np.cumsum(size) - size)[place] - after + length, length) + np.arange(length.sum())]
    edges = np.concatenate([[0], after])[np.searchsorted(text, np.arange(len(texts) + 1))]
    if end:
        ids, edges = np.insert(ids, edges[1:], model.eos_id()), edges + np.arange(len(edges))
    return ids, edges


def _ids(data: bytes, end: bool):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(data)
        for batch in batches:
            size = pc.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False)
            block = np.cumsum(size, dtype=np.int64) // _BLOCK
            cuts = [*np.flatnonzero(np.diff(block, prepend=-1)), len(batch)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                ids, edges = _encoded(model, batch.column(1).slice(a, b - a).fill_null("").to_pylist(), end)
                column = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids, pa.int32()))
                decoded = [model.decode(ids[i:j].tolist()) for i, j in zip(edges[:-1], edges[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), column, pa.array(decoded, pa.string())], ["id", "ids", "decoded"])

    return encode


def token_ids(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text", end: bool = True) -> DataFrame:
    """(id, ids, decoded): every whole text's token ids as the model's own encoder gives them, and the text they decode to.

    end appends the model's end id. A null text counts as empty and has the end id
    alone. Every row gives one row: rows without an id keep their null and
    repeated rows repeat. Other columns are ignored. Texts are encoded where they
    lie; nothing is shuffled.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(_ids(model, end), f"id {kind}, ids array<int>, decoded string")
