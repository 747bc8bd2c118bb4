"""Links and groups of close vectors against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from footfall.llm.vector_dedup import similar_vectors


@pytest.mark.parametrize("block", [1000, 7])
def test_links_equal_all_pairs(spark, block):
    rng = np.random.default_rng(3)
    rows = []
    for g in range(30):
        base = rng.standard_normal(16)
        for _ in range(int(rng.integers(1, 25))):
            rows.append(((base + rng.standard_normal(16) * rng.choice([0, 0.05, 0.15])) * 10.0 ** int(rng.integers(-3, 4)), int(g % 3)))
    rows = [(i, x.tolist(), label) for i, (x, label) in enumerate(rows)]
    rows += [(900, None, 1), (901, [], 1), (902, [0.0] * 16, 1), (903, [float("nan")] * 16, 1), (904, [1.0, None], 1), (905, rows[0][1], None)]
    rows += [(906, [1e200, 1e200], 1), (907, [1e-200, 1e-200], 1), (908, [float("inf"), 1.0], 1)]
    plain = [r for r in rows if r[0] < 900]
    x = np.array([r[1] for r in plain])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    labels = np.array([r[2] for r in plain])
    links = (x @ x.T >= 0.98) & (labels[:, None] == labels[None, :])
    least = np.arange(len(plain))
    for _ in plain:
        least = np.where(links, least[None, :], len(plain)).min(axis=1)
    expected = {i: (int(links[i].sum()) - 1, int(least[i])) for i in range(len(plain))}
    expected |= {i: (0, i) for i in (900, 901, 902, 903, 904, 905, 908)} | {906: (1, 906), 907: (1, 906)}
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, label int, component int").repartition(4)
    found = {r.id: (r.n_links, r.component) for r in similar_vectors(table, block=block).collect()}
    assert found == expected


def test_empty_table(spark):
    assert similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
