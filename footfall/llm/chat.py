"""Repair and rendering of chats whose turns don't alternate as they should.

A legal chat may open with a system message; then user and assistant take
turns, and the assistant has the last word. Dynamic programming over these
states finds the cheapest way to make a chat legal by merging neighbours,
relabelling turns and inserting empty ones. A long chat is cut into stretches:
the cost of passing each from any state to any other joins them, and then all
stretches are repaired side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.frames import saved

ROLES = ("system", "user", "assistant")
#: Giving a known speaker's words to another costs more than any merge with an empty reply.
MERGE, INSERT, RELABEL, NAME = 1.0, 1.5, 4.0, 0.5
#: Bytes of text in a stretch.
_STRETCH = 8 << 20
#: State 0 is the start; state k is after a message of ROLES[k - 1].
_NEXT = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
_END = {1: (2, 3), 2: (3,), 3: ()}
_PIECES = "conv_id long, turn long, role string, change string, rendered string, position long"


def _move(state: int, role: int) -> tuple[float, tuple[int, ...]] | None:
    """Cost and inserted turns for a message of `role` after `state`; None if there is no legal way."""
    if role in _NEXT[state]:
        return 0.0, ()
    if role == state:
        return MERGE, ()
    between = [k for k in _NEXT[state] if role in _NEXT[k]]
    return (INSERT, (between[0],)) if between else None


_MOVES = [[(s, *m) if (m := _move(s, r)) else None for s in range(4)] for r in range(4)]


def _label(given: str | None, role: int) -> float:
    return 0.0 if given == ROLES[role - 1] else RELABEL if given in ROLES else NAME


def best_path(given: list[str | None], start: int = 0, end: int | None = None) -> tuple[float, list[int]]:
    """The least cost of a stretch of turns and its states; without `end`, what closes the chat counts too."""
    cost = [float("inf")] * 4
    cost[start] = 0.0
    back = []
    for role in given:
        new, links = [float("inf")] * 4, [0] * 4
        for r in (1, 2, 3):
            for move in _MOVES[r]:
                if move and (c := cost[move[0]] + move[1] + _label(role, r)) < new[r]:
                    new[r], links[r] = c, move[0]
        cost = new
        back.append(links)
    closing = [cost[s] + (INSERT * len(_END[s]) if s else float("inf")) for s in range(4)]
    last = int(np.argmin(closing)) if end is None else end
    states, at = [], last
    for links in reversed(back):
        states.append(at)
        at = links[at]
    return (closing if end is None else cost)[last], states[::-1]


def _chats(table: pa.Table) -> Iterator[tuple[int, int]]:
    ids = table["conv_id"].to_numpy()
    edges = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1).tolist(), len(ids)]
    return zip(edges, edges[1:]) if len(ids) else iter(())


_ORDER = [("conv_id", "ascending"), ("place", "ascending")]


def _crossings(table: pa.Table) -> pa.Table:
    """The costs between all states for the chats at a stretch's two ends, which may go on beyond them."""
    table = table.sort_by(_ORDER)
    chats = list(_chats(table))
    rows = []
    for a, b in dict.fromkeys([chats[0], chats[-1]]):
        roles = table["role"][a:b].to_pylist()
        costs = [best_path(roles, s, e)[0] for s in range(4) for e in range(4)]
        rows.append((table["conv_id"][a].as_py(), table["stretch"][a].as_py(), costs, b - a))
    ids, stretches, costs, sizes = zip(*rows)
    types = {"conv_id": pa.int64(), "stretch": pa.int32(), "costs": pa.list_(pa.float64()), "turns": pa.int64()}
    return pa.table({name: pa.array(x, t) for (name, t), x in zip(types.items(), (ids, stretches, costs, sizes))})


def _joined(table: pa.Table) -> pa.Table:
    """The states in which the best repair of a chat enters and leaves each of its stretches, and its turns before them."""
    table = table.sort_by("stretch")
    cost, back = np.array([0.0, np.inf, np.inf, np.inf]), []
    for costs in table["costs"].to_pylist():
        total = cost[:, None] + np.array(costs).reshape(4, 4)
        back.append(total.argmin(axis=0))
        cost = total.min(axis=0)
    at = int(np.argmin([np.inf, *(cost[s] + INSERT * len(_END[s]) for s in (1, 2, 3))]))
    states = [at]
    for links in reversed(back):
        at = int(links[at])
        states.append(at)
    states = states[::-1]
    n, turns = len(table), table["turns"].to_numpy()
    return pa.table(
        {
            "conv_id": table["conv_id"],
            "stretch": table["stretch"],
            "enter": pa.array(states[:-1], pa.int32()),
            "leave": pa.array(states[1:], pa.int32()),
            "last": pa.array([k == n - 1 for k in range(n)]),
            "passed": pa.array(np.cumsum(turns) - turns),
        }
    )


def _empty(roles: tuple[int, ...]) -> str:
    return "".join(f"<|im_start|>{ROLES[r - 1]}\n<|im_end|>\n" for r in roles)


def _rendered(table: pa.Table) -> pa.Table:
    """Each turn's part of the repaired chat."""
    table = table.sort_by(_ORDER)
    out = []
    for a, b in _chats(table):
        rows = table.slice(a, b - a)
        given = rows["role"].to_pylist()
        enter, leave, last, passed = (rows[k][0].as_py() for k in ("enter", "leave", "last", "passed"))
        before = enter or 0
        _, states = best_path(given, before, leave)
        for k, (conv, turn, role, text, state) in enumerate(zip(rows["conv_id"].to_pylist(), rows["turn"].to_pylist(), given, rows["text"].to_pylist(), states)):
            _, _, inserted = _MOVES[state][before]
            merged = state == before
            head = "\n\n" if merged else ("<|im_end|>\n" if before else "") + _empty(inserted) + f"<|im_start|>{ROLES[state - 1]}\n"
            tail = "<|im_end|>\n" + _empty(_END[state]) if k == len(states) - 1 and last is not False else ""
            changes = ["merge"] * merged + ["relabel"] * (role != ROLES[state - 1]) + ["insert"] * bool(inserted or tail and _END[state])
            out.append((conv, turn, ROLES[state - 1], "+".join(changes) or "keep", head + (text or "").replace("<|", "< |") + tail, (passed or 0) + k))
            before = state
    columns = zip(*out) if out else [[]] * 6
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()]
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["conv_id", "turn", "role", "change", "rendered", "position"])


def repaired_chats(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, change, rendered, position): the repaired chats, one row per given turn.

    A chat's rendered texts, put together in order of position (from 0), are the whole
    chat in ChatML; this also works for chats that no single row could hold. change
    says what the repair did: keep, or merge, relabel and insert. Turns with the
    same number go by role, then by a hash of the text; a null turn comes last, a null text is
    empty, and a null or unknown role gets the role that fits. Repeated rows
    are turns of their own. "<|" in a text becomes "< |", so that it can't pass
    for a marker. Rows without conv_id are left out; other columns are ignored.
    """
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text").where("conv_id is not null")
    keys = [F.col("conv_id"), F.col("turn").asc_nulls_last(), F.col("role"), F.xxhash64("text")]
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    stretches = max(int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 + size // _STRETCH)
    rows = rows.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(stretches, *keys, "tie").sortWithinPartitions(*keys, "tie")
    rows = saved(rows.withColumn("stretch", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id()).drop("tie"), "turns")

    ends = rows.select("conv_id", "place", "stretch", "role").groupBy("stretch").applyInArrow(_crossings, "conv_id long, stretch int, costs array<double>, turns long")
    parts = ends.withColumn("n", F.count("*").over(Window.partitionBy("conv_id"))).where("n > 1").drop("n")
    passes = parts.groupBy("conv_id").applyInArrow(_joined, "conv_id long, stretch int, enter int, leave int, last boolean, passed long")
    known = rows.join(passes, ["conv_id", "stretch"], "left")
    return known.groupBy("stretch").applyInArrow(_rendered, _PIECES)
