"""The classifier chain: held-out accuracy, odd rows, and rejection by the same scores."""

from __future__ import annotations

import random

import pytest

from footfall.llm import toxicity


@pytest.fixture(scope="module")
def rows():
    """Invented documents: toxic ones hold one of a few made-up insults, and most of them are of low quality."""
    rng = random.Random(2)
    found = []
    for i in range(900):
        toxic = i % 3 == 0
        words = [f"word{rng.randint(0, 400)}" for _ in range(rng.randint(20, 60))]
        words += rng.sample(["grobnik", "snarvel", "plunkish", "dwerpy"], 2) if toxic else []
        low = rng.random() < (0.8 if toxic else 0.1)
        words += ["clickhere"] * low
        rng.shuffle(words)
        found.append((i, " ".join(words), int(not low), int(toxic)))
    return found


@pytest.fixture(scope="module")
def chain(spark, rows):
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q, t) for i, _, q, t in rows if i < 600], "doc_id long, quality int, toxic int")
    return toxicity.train(docs, labels, toxicity.CATEGORIES)


def test_unseen_documents_are_told_apart(spark, rows, chain):
    docs = spark.createDataFrame([r[:2] for r in rows if r[0] >= 600], "doc_id long, text string").repartition(3)
    toxic = {r.id for r in toxicity.scores(docs, chain).collect() if r.p_toxic >= toxicity.TOXIC}
    assert len(toxic ^ {i for i, _, _, t in rows if t and i >= 600}) <= 6


def test_rejection_follows_the_scores(spark, rows, chain):
    odd = [(None, None), (None, ""), (1, " \n"), (2, "grobnik snarvel"), (2, "grobnik snarvel"), (3, "word1 " * 300_000), (4, "word1 " * 300_000 + "snarvel")]
    docs = spark.createDataFrame([(i, t, 0.5, str(k)) for k, (i, t) in enumerate([*odd, *(r[:2] for r in rows[:60])])], "doc_id long, text string, p_toxic double, key string")
    said = toxicity.scores(docs.withColumnRenamed("key", "name"), chain, id_col="name").collect()
    kept = toxicity.without_toxic(docs, chain)
    assert kept.columns == docs.columns
    assert sorted(r.key for r in kept.collect()) == sorted(r.id for r in said if r.p_toxic < toxicity.TOXIC)
    assert toxicity.without_toxic(docs.limit(0), chain).count() == 0
