"""The manifest against a tree built in plain Python."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from footfall.llm import merkle


def h(text):
    return sha256(text.encode()).hexdigest()


def leaf(row):
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climbed(nodes):
    """The root of (digest, leaves below) nodes, and the leaves' siblings on the way."""
    steps = {}
    while len(nodes) > 1:
        above = []
        for k in range(0, len(nodes), 8):
            run = [d for d, _ in nodes[k : k + 8]]
            for j, (_, below) in enumerate(nodes[k : k + 8]):
                for x in below:
                    steps.setdefault(x, []).append(("".join(run[:j]), "".join(run[j + 1 :])))
            above.append((h("".join(run)), [x for _, below in nodes[k : k + 8] for x in below]))
        nodes = above
    return nodes[0][0], steps


def brute_force(rows):
    groups = {}
    for n, row in enumerate(rows):
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf(row), n))
    subroots, proofs, own = [], {}, {}
    for g in sorted(groups, key=lambda g: (g is not None, (g or "").encode())):
        subroot, steps = climbed([(d, [n]) for _, _, d, n in sorted(groups[g])])
        members = [n for *_, n in groups[g]]
        subroots.append((subroot, members))
        proofs |= {n: steps.get(n, []) for n in members}
        own |= {n: subroot for n in members}
    root, steps = climbed(subroots)
    return sorted((leaf(r), own[n], root, proofs[n] + steps.get(n, [])) for n, r in enumerate(rows))


SCHEMA = "doc_id long, lang string, text string"


def made_up_rows():
    rng = random.Random(3)
    rows = [(i, rng.choice(["en", "en", "en", "de"]), f"text {i}") for i in rng.sample(range(-50, 900), 700)]
    rows += [(1000 + i, f"é{i}", "x") for i in range(11)]
    return rows + [(5000, None, None), (5001, "", ""), (None, "en", "no id"), (None, "en", "none"), (6000, "de", "A"), (6000, "de", "a"), (6001, "z", "Z" * 100_000)]


@pytest.mark.parametrize("height", [1, 2, 4])
def test_manifest_equals_plain_tree(spark, height):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    found = merkle.manifest(docs, height=height).collect()
    assert sorted((r.leaf, r.subroot, r.root, [tuple(p) for p in r.proof]) for r in found) == brute_force(rows)


def test_changed_and_missing_rows_fail(spark):
    rows = made_up_rows()
    changed = {r[0] for r in rows[::5] if r[0] is not None and r[0] != 6000}
    copy = [(i, g, f"{t}!" if i in changed else t) for i, g, t in rows if i != 5001]
    docs, copy = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(copy, SCHEMA)
    found = merkle.checked(docs, copy).collect()
    assert len(found) == len(rows)
    assert {r.id for r in found if not r.verified} == changed | {5001}
    assert all((r.folded_root == r.root) == r.verified for r in found if r.id != 5001)


def test_one_row_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "en", "x")], SCHEMA)
    one = merkle.manifest(docs).first()
    assert one.leaf == one.subroot == one.root == leaf((1, "en", "x")) and one.proof == []
    assert merkle.manifest(docs.limit(0)).count() == 0
    assert merkle.checked(docs.limit(0), docs).count() == 0
