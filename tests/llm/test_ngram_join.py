"""The shingle join against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from footfall.llm.ngram_join import similar_groups


def brute_force(rows, width=5, percent=80):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] < group[b]:
                    group[b], changed = group[a], True
    return {i: (len(s), group[i]) for i, s in sets.items()}


def made_up_documents(seed):
    """Invented texts: near copies at many distances, a passage that most share, and odd rows."""
    rng = random.Random(seed)
    word = lambda: f"w{rng.randint(0, 4000)}"
    passage = [word() for _ in range(12)]
    rows = []
    for _ in range(12):
        base = [word() for _ in range(rng.choice([3, 8, 40, 90]))] + passage * rng.randint(0, 1)
        for _ in range(rng.randint(1, 9)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 40))):
                copy[rng.randrange(len(copy))] = word()
            copy = copy[rng.randint(0, 2) :]
            rows.append(" ".join(copy).upper() if rng.random() < 0.2 else "\n".join(copy))
    rows += [None, "", " \t\n", "one", "One", "two words", "é x y z a b c", "same same same same same same same same"]
    rows.append(" ".join(word() for _ in range(3000)))
    rng.shuffle(rows)
    return list(enumerate(rows, 5))


@pytest.mark.parametrize(("seed", "block"), [(1, 512), (2, 3)])
def test_groups_equal_brute_force(spark, seed, block):
    rows = made_up_documents(seed)
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], "doc_id long, text string, component string, size string")
    found = {r[0]: (r[1], r[2]) for r in similar_groups(docs, fragments=7, block=block).collect()}
    assert found == brute_force(rows)


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert similar_groups(docs, fragments=3).count() == 0
    docs = spark.createDataFrame([(2, "a b c d e f"), (2, "a b c d e f"), (None, "a b c d e f"), (7, "A b c d e f")], "doc_id long, text string")
    assert sorted(map(tuple, similar_groups(docs, fragments=3).collect())) == [(2, 2, 2), (7, 2, 2)]
