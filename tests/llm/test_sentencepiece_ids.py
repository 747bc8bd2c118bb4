"""Token ids and decoded texts against the library's own encoder over whole texts."""

from __future__ import annotations

import random

import pytest
import sentencepiece

from footfall.llm.sentencepiece_ids import read_model, token_ids

#: Invented texts around markers, controls, missing characters and long words.
TEXTS = [
    None, "", " ", "   ", "x", "x ", "x x x ", "  lead", "Hello  world\n x", "a▁b", "▁▁a▁ ▁b ▁", "▁",
    "<s> </s> <unk> <0x41>", "\x00a\x00", "é é", "　a\tb\r\n", "ﬁ Ⅳ", "日本語 の。", "\U0001f642\U0001f642 \U0001f642",
    "x" * 30_000 + " y", "word " * 20_000, "â\u0096 q ▀ ▂",
]


@pytest.mark.parametrize("end", [True, False])
def test_ids_equal_those_of_the_library(spark, end):
    model = read_model()
    plain = sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(5)
    pieces = ["▁", " ", "  ", "\n", "a", "the", "The ", "é", "漢", "\U0001f600", "0", "ing", "▀"]
    texts = TEXTS + ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 60))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, word int").repartition(5)
    rows = token_ids(docs, model, end=end).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = plain.encode(texts[r.id] or "", add_eos=end)
        assert (r.ids, r.decoded) == (ids, plain.decode(ids)), repr(texts[r.id])[:80]


def test_empty_table_and_repeated_rows(spark):
    model = read_model()
    assert token_ids(spark.createDataFrame([], "doc_id long, text string"), model).count() == 0
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, "a b")], "doc_id long, text string")
    rows = token_ids(docs, model).collect()
    assert sorted(r.id or 0 for r in rows) == [0, 0, 1] and len({tuple(r.ids) for r in rows}) == 1
