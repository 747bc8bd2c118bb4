"""Mixing targets, what is taken, and the training order."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from footfall.llm.mixing import curriculum


def shared_out(sizes, weights=(3, 1, 2), budget=1.5, most=2.0):
    """Share by weight again and again until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % 3] for k, s in enumerate(names)}
    target, open_, left = {}, set(names), budget * sum(sizes.values())
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level > most * sizes[s]}
        if not full:
            return target | {s: weight[s] * level for s in open_}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= full
    return target


@pytest.mark.parametrize("seed", range(3))
def test_targets_and_taken_words(spark, seed):
    rng = random.Random(seed)
    rows = [(i, rng.choice(["a", "b", "B", "é", None, "c", "c", "c", "c"]), "w " * rng.randint(0, 60)) for i in range(400)]
    rows += [(1000, "a", None), (1001, "empty", ""), (1002, "tiny", "two\x0bwords"), (1003, "c", "long " * 5000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, source string, text string, target int").repartition(5)
    found = curriculum(docs).collect()
    assert sorted(r.id for r in found) == sorted(r[0] for r in rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in found:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r.size and (r.position is None) == (r.taken == 0)
    targets = shared_out(sizes)
    for r in found:
        assert r.size == len((dict((a, c) for a, _, c in rows)[r.id] or "").split())
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(targets[r.source])
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
    used = [r.position for r in found if r.position is not None]
    assert used == sorted(used) and 0 <= used[0] and used[-1] < 1
    assert [tuple(r) for r in curriculum(docs.repartition(2)).collect()] == [tuple(r) for r in found]


def test_rising_sources_come_later(spark):
    docs = spark.createDataFrame([(i, "ab"[i % 2], "five words in each text") for i in range(600)], "doc_id long, source string, text string")
    found = curriculum(docs, weights=(1, 1), slopes=(-0.9, 0.9), budget=1.0).collect()
    early = [r.source for r in found if r.position is not None][:100]
    assert early.count("a") > 80


def test_empty_table(spark):
    assert curriculum(spark.createDataFrame([], "doc_id long, source string, text string")).count() == 0
