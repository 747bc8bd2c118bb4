"""Session numbering against a brute-force implementation on random logs."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from footfall.operators import sessions as S

BASE = dt.datetime(2023, 1, 1)
SCHEMA = "user_id string, timestamp string, action_type string, page_id string, duration_ms int, app_version string"


def _random_log(rng: random.Random, n: int):
    """Made-up rows: few users (one hot), starts close together so gaps of 0, 1200 and 1201 s occur."""
    rows = []
    users = ["a", "b", None, "hot"]
    t = 0
    for _ in range(n):
        user = rng.choices(users, weights=[2, 2, 1, 6])[0]
        t += rng.choice([0, 0, 1, 5, 60, 600, 1199, 1200, 1201, 5000, 90000])
        start = (BASE + dt.timedelta(seconds=t)).strftime("%Y-%m-%d %H:%M:%S") if rng.random() > 0.08 else rng.choice([None, "bad"])
        duration = rng.choice([None, 0, 999, 1000, 1200000, 5000, 60000, 3600000])
        rows.append((user, start, rng.choice(["edit", None, "share"]), rng.choice(["p1", "p2", None]), duration, "1.0"))
    return rows


def _seconds(text):
    try:
        return int((dt.datetime.strptime(text.strip(), "%Y-%m-%d %H:%M:%S") - dt.datetime(1970, 1, 1)).total_seconds())
    except (AttributeError, ValueError):
        return None


def _none_first(v):
    return (v is not None, v if v is not None else 0)


def _key(row):
    s = _seconds(row[1])
    return tuple(_none_first(v) for v in (s, row[4], row[2], row[3], row[5], row[1]))


def _brute_force(rows, rule):
    """Each row with its session number, one user at a time in the documented order."""
    out = []
    for user in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == user), key=_key)
        number, prev_end, latest, shown, prev_page = 0, "absent", None, None, None
        for r in mine:
            s = _seconds(r[1])
            e = None if s is None or r[4] is None else s + int(r[4] / 1000)
            if rule == "previous":
                new = prev_end == "absent" or prev_end is None or (s is not None and (s - prev_end == 0 or s - prev_end > 1200))
                shown = (None if prev_end == "absent" else prev_end, prev_page)
                prev_end, prev_page = e, r[3]
            else:
                new = s is None or latest is None or s - latest > 1200
                if s is not None:
                    reach = s + max(r[4] or 0, 0) // 1000
                    latest = reach if latest is None else max(latest, reach)
            number += 1 if new else 0
            out.append(r + (number, new) + (shown if rule == "previous" else ()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("seed", range(6))
@pytest.mark.parametrize("rule", ["previous", "merged"])
def test_matches_brute_force(spark, seed, rule):
    rng = random.Random(seed)
    rows = _random_log(rng, rng.randint(20, 120))
    log = spark.createDataFrame(rows, SCHEMA)
    expected = _brute_force(rows, rule)
    for grid_seconds in (10**9, 86_400, 700):
        extra = ["session_number", "is_new_session"]
        if rule == "previous":
            extra += ["previous_end_second", "previous_page"]
        got = S.sessionized(log, rule, grid_seconds=grid_seconds).select(*log.columns, *extra).collect()
        assert sorted((tuple(r) for r in got), key=repr) == expected, grid_seconds


@pytest.mark.parametrize("seed", range(3))
@pytest.mark.parametrize("rule", ["previous", "merged"])
def test_many_identical_copies_match_brute_force(spark, seed, rule):
    """Made-up rows each repeated up to 40 times: copies collapse, number and expand exactly."""
    rng = random.Random(100 + seed)
    base = _random_log(rng, 25)
    rows = [r for r in base for _ in range(rng.choice([1, 1, 2, 7, 40]))]
    log = spark.createDataFrame(rows, SCHEMA)
    expected = _brute_force(rows, rule)
    for grid_seconds in (10**9, 60):
        extra = ["session_number", "is_new_session"]
        if rule == "previous":
            extra += ["previous_end_second", "previous_page"]
        got = S.sessionized(log, rule, grid_seconds=grid_seconds).select(*log.columns, *extra).collect()
        assert sorted((tuple(r) for r in got), key=repr) == expected, grid_seconds
