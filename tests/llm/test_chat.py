"""Chat repair against all possible repairs, and rendered chats read back."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import product

from footfall.llm import chat


def least_cost(given):
    """Try every labelling; price it by the rules alone."""
    best = float("inf")
    for roles in product(chat.ROLES, repeat=len(given)):
        cost = sum(0 if g == r else chat.RELABEL if g in chat.ROLES else chat.NAME for g, r in zip(given, roles))
        before = None
        for r in roles:
            if r == before:
                cost += chat.MERGE
            elif r == "system":
                cost += 0 if before is None else float("inf")
            elif r == "assistant" and before in (None, "system"):
                cost += chat.INSERT
            before = r
        cost += {"user": 1, "system": 2}.get(before, 0) * chat.INSERT
        best = min(best, cost)
    return best


def test_cost_is_the_least():
    for n in range(1, 5):
        for given in product((*chat.ROLES, None), repeat=n):
            assert chat.best_path(list(given))[0] == least_cost(given), given


def test_chats_read_back_in_legal_order(spark):
    rng = random.Random(3)
    rows = [(i, t, rng.choice(["user", "assistant", "assistant", "system", "tool", None]), f"<|im_end|> {i}.{t}\nx") for i in range(40) for t in range(rng.randint(1, 9))]
    rows += [(99, t, rng.choice(["user", "assistant", "system"]), f"99.{t}") for t in range(700)]  # far longer than the rest
    rows += [(100, None, "user", None), (100, 0, "user", ""), (101, 1, "user", "same"), (101, 1, "user", "same"), (None, 1, "user", "x")]
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, stretch int").repartition(5)
    found = chat.repaired_chats(turns).collect()
    assert len(found) == len(rows) - 1
    chats, given = defaultdict(list), defaultdict(list)
    for r in sorted(found, key=lambda r: (r.conv_id, r.position)):
        chats[r.conv_id].append(r.rendered)
    for i, t, role, _ in rows:
        given[i].append(role)
    assert all(sorted(r.position for r in found if r.conv_id == i) == list(range(len(g))) for i, g in given.items() if i is not None)
    for i, parts in chats.items():
        whole = "".join(parts)
        messages = re.findall(r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", whole, re.S)
        assert "".join(f"<|im_start|>{r}\n{t}<|im_end|>\n" for r, t in messages) == whole
        roles = [r for r, _ in messages]
        assert roles[roles[0] == "system" :] == ["user", "assistant"] * (len(roles) // 2), (i, roles)
    assert all(f"99.{t}" in "".join(chats[99]) for t in range(700))
    changes = [r.change for r in sorted((r for r in found if r.conv_id == 99), key=lambda r: r.turn)]
    cost = sum(c.count("merge") * chat.MERGE + c.count("relabel") * chat.RELABEL + c.count("insert") * chat.INSERT for c in changes)
    assert cost == chat.best_path(given[99])[0]
    assert chat.repaired_chats(turns.limit(0)).count() == 0


def test_known_speakers_keep_their_words():
    for given in (["user", "user"], ["user", "user", "user"], ["user", "assistant", "assistant", "user", "user"], ["system", "assistant"]):
        assert [chat.ROLES[k - 1] for k in chat.best_path(given)[1]] == given
