"""Periodic runs against a brute-force search over all periods."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from footfall.llm.periodic_runs import find_runs, periodic_runs


def brute_force(words, shortest):
    """(start, length, period) of every run, and the words left when each is cut to one period."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(shortest, 2 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    gone = {k for (s, n), q in found.items() for k in range(s + q, s + n)}
    return sorted((s, n, q) for (s, n), q in found.items()), " ".join(w for k, w in enumerate(words) if k not in gone)


def made_up_text(rng):
    words = []
    for _ in range(rng.randint(0, 6)):
        part = [f"é{rng.randint(0, rng.choice([1, 3, 50]))}" for _ in range(rng.randint(1, rng.choice([3, 8, 40])))]
        words += (part * rng.randint(1, 7))[: rng.randint(1, 200)]
        words += words[-rng.randint(1, 60) :] if rng.random() < 0.3 else []
    return rng.choice([" ", "\n", " \t "]).join(words)


@pytest.mark.parametrize("shortest", [12, 30])
def test_runs_equal_brute_force(spark, shortest):
    rng = random.Random(shortest)
    texts = [None, "", " \n", "same", "Same same " * 20, "a b " * 6, "a b " * 5 + "a", *(made_up_text(rng) for _ in range(150))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    rows = periodic_runs(docs, shortest=shortest).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.id] or "")
        assert (r.n_words, ([tuple(x) for x in r.runs], r.collapsed)) == (len(words), brute_force(words, shortest))


def test_words_with_many_overlapping_runs():
    thue_morse = [bin(i).count("1") % 2 for i in range(3000)]
    short, fibonacci = [0], [0, 1]
    while len(fibonacci) < 1500:
        short, fibonacci = fibonacci, fibonacci + short
    for letters in (thue_morse, fibonacci):
        runs = find_runs(np.array(letters, np.uint64), np.array([0, len(letters)]))
        assert list(zip(*(x.tolist() for x in runs))) == brute_force([str(x) for x in letters], 12)[0]


def test_one_very_long_text_of_one_word():
    n = 200_000
    runs = find_runs(np.full(n, 7, np.uint64), np.array([0, 0, n, n]))
    assert [x.tolist() for x in runs] == [[0], [n], [1]]


def test_empty_table_and_rows_without_id(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert periodic_runs(docs).count() == 0
    docs = spark.createDataFrame([(None, "x " * 12), (None, "x " * 12)], "doc_id long, text string")
    assert [(r.id, r.collapsed) for r in periodic_runs(docs).collect()] == [(None, "x")] * 2
