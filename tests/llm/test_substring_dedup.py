"""Removed passages against a brute-force search for earlier windows."""

from __future__ import annotations

import random
import re

import pytest

from footfall.llm import substring_dedup


def brute_force(rows, span):
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    first = {}
    for i in sorted(split):
        for k in range(len(split[i]) - span + 1):
            first.setdefault(tuple(split[i][k : k + span]), i)
    found = {}
    for i, words in split.items():
        gone = {k + j for k in range(len(words) - span + 1) if first[tuple(words[k : k + span])] < i for j in range(span)}
        found[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return found


@pytest.mark.parametrize(("span", "seed", "holders"), [(6, 2, 250_000), (6, 6, 3), (9, 4, 2)])
def test_removed_words_equal_brute_force(spark, monkeypatch, span, seed, holders):
    monkeypatch.setattr(substring_dedup, "_HOLDERS", holders)
    rng = random.Random(span + seed)
    passages = [[f"p{rng.randint(0, 60)}" for _ in range(rng.randint(4, 25))] for _ in range(5)]
    rows = [(90, None), (91, ""), (92, " \n"), (93, "É é\x1cx"), (94, "same " * 40), (95, "same " * 30)]
    for i in range(60):
        words = []
        for _ in range(rng.randint(0, 5)):
            words += rng.choice(passages) if rng.random() < 0.6 else [f"é{rng.randint(0, 9)}" for _ in range(rng.randint(1, 9))]
        rows.append((i, rng.choice([" ", "\n", " \t "]).join(words)))
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, code int").repartition(3)
    found = substring_dedup.without_repeats(docs, span=span, seed=seed).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == brute_force(rows, span)
    assert len(found) == len(rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert substring_dedup.without_repeats(docs).count() == 0
