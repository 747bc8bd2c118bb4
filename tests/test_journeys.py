"""Page paths, page importance and audiences against plain Python on small invented logs."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import numpy as np
import pytest

from footfall.operators import audience
from footfall.sources.schemas import INTERACTIONS_SCHEMA


def row(user, minute, page, action="page_view", version="1.0.0", duration=1000):
    start = dt.datetime(2023, 3, 1) + dt.timedelta(minutes=minute)
    return (user, str(start), action, page, duration, version, start)


def within(short, long):
    rest = iter(long)
    return all(x in rest for x in short)


def brute_force_paths(sessions, least):
    followers = {}
    for user, trail in sessions:
        trail = [p for k, p in enumerate(trail) if k == 0 or trail[k - 1] != p]
        for n in range(2, len(trail) + 1):
            for path in set(combinations(trail, n)):
                followers.setdefault(path, set()).add(user)
    frequent = {p: len(u) for p, u in followers.items() if len(u) >= least}
    return {p: n for p, n in frequent.items() if not any(p != q and within(p, q) for q in frequent)}


def test_overlap_of_large_months_is_close(spark):
    months = spark.range(60_000).selectExpr("concat('u', id) user_id", "explode(filter(array(if(id < 40000, '2023-01-05', null), if(id >= 25000, '2023-02-07', null)), x -> x is not null)) day")
    log = months.selectExpr("user_id", "concat(day, ' 10:00:00') timestamp")
    sketches = audience.daily_user_sketches(log)
    assert max(len(r.users) for r in sketches.collect()) < 8 * 2**14 + 100
    (found,) = audience.monthly_audience_overlap(sketches).collect()
    for figure, exact in ((found.shared_users, 15_000), (found.only_a, 25_000), (found.only_b, 20_000)):
        assert abs(figure - exact) < 0.05 * 60_000


def test_an_account_is_shared_across_midnight(spark):
    rows = [row("u1", 1439, "a", duration=120_000), row("u1", 1439, "b", version="2.0.0", duration=90_000), row("u2", 5, "a"), row("u2", 5, "a")]
    (found,) = audience.shared_account_report(spark.createDataFrame(rows, INTERACTIONS_SCHEMA)).collect()
    assert tuple(found) == ("u1", 90, 2, 2, dt.datetime(2023, 3, 1, 23, 59))
