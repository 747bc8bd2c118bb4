"""Line dedup: alignment against its definition, and whole documents."""

from __future__ import annotations

import random
import time
from itertools import combinations

from footfall.llm.line_dedup import _chain, shared_lines, without_shared_lines


def test_the_longest_chain_aligns():
    rng = random.Random(5)
    for _ in range(300):
        places = [rng.randint(0, 9) for _ in range(rng.randint(0, 9))]
        rising = lambda x: all(a <= b for a, b in zip(x, x[1:]))
        longest = max(n for n in range(len(places) + 1) if any(rising(x) for x in combinations(places, n)))
        found = _chain(places)
        assert len(found) == longest and rising(found) and rising([places[k] for k in found])


def test_long_texts_in_any_order():
    lines, began = list(range(5000)), time.monotonic()
    mixed = random.Random(1).sample(lines, len(lines))
    for new in (lines, lines[::-1], mixed, [7] * 5000):
        assert shared_lines(lines, new, [6] * len(new), 5) == lines, new[:3]
    assert time.monotonic() - began < 40


def test_blocks_in_another_order_go_too(spark):
    assert shared_lines([1, 2, 3, 4], [3, 4, 9, 1, 2], [5, 1, 5, 1, 5], 5) == [0, 1, 3, 4]
    assert shared_lines([1, 2, 3], [3, 2, 1], [5, 2, 5], 5) == [0, 2]
    a, b, c = ("the first made up line number one", "then a second line of text here", "one more line that is rather long")
    docs = spark.createDataFrame([(1, f"{a}\n{b}\n{c}"), (2, f"{c}\nits own\n{b}\n{a}")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in without_shared_lines(docs).collect()} == {1: f"{a}\n{b}\n{c}", 2: "its own"}


def test_every_shared_block_goes():
    rng = random.Random(6)
    for _ in range(2000):
        old, new = ([rng.randint(0, 6) for _ in range(rng.randint(0, 14))] for _ in range(2))
        words = [rng.randint(1, 6) for _ in range(7)]
        expected = set()
        for a in range(len(new)):
            for b in range(a + 1, len(new) + 1):
                if sum(words[x] for x in new[a:b]) >= 5 and any(old[i : i + b - a] == new[a:b] for i in range(len(old))):
                    expected.update(range(a, b))
        assert shared_lines(old, new, [words[x] for x in new], 5) == sorted(expected)
    assert shared_lines([1, 1], [1, 1], [5, 5], 5) == [0, 1]


def test_blocks_of_short_or_repeated_lines_go(spark):
    verse = "red sky\n\nat night\n\nblue sea\nby day"
    refrain = "\n".join(["sing it all over once again"] * 3)
    rows = [(1, verse), (2, verse), (3, f"its own\n{verse}\nred sky"), (4, refrain), (5, refrain), (6, "red sky\nby day")]
    left = {r.doc_id: r.text for r in without_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert left == {1: verse, 2: "", 3: "its own\nred sky", 4: refrain, 5: "", 6: "red sky\nby day"}


def test_shared_blocks_stay_in_the_first_document_only(spark):
    a, b, c, d = ("the first made up line number one", "then a second line of text here", "short", "one more line that is rather long")
    rows = [
        (3, "\n".join([a, b, c]), "x"),
        (5, "\n".join(["intro of its own", a, b, c, "outro"]), "y"),
        (6, "\n".join([d, "short", "new"]), None),
        (8, "\n".join([a, "between", d]), "z"),
        (9, "\n".join([a, b, c]), "z"),
        (10, None, "n"),
        (11, "", "n"),
        (None, a, "n"),
        (12, "short", "n"),
    ]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, source string, earlier int")
    found = without_shared_lines(docs)
    assert found.columns == ["doc_id", "text", "source", "n_lines", "n_removed", "earlier"]
    left = {r.doc_id: (r.text, r.n_lines, r.n_removed, r.earlier) for r in found.collect()}
    assert left[3] == (rows[0][1], 3, 0, [])
    assert left[5] == ("intro of its own\noutro", 5, 3, [3])
    assert left[6] == (rows[2][1], 3, 0, [])
    assert left[8] == ("between", 3, 2, [3, 6])
    assert left[9] == ("", 3, 3, [3])
    assert left[10] == (None, 0, 0, [])
    assert left[11][0] == "" and left[None][0] == a and left[12][0] == "short"
    assert without_shared_lines(docs.limit(0)).count() == 0
