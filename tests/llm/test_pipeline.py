"""The corpus pipeline on made-up documents: copies, leaks and toxic ones go, clean ones stay."""

from __future__ import annotations

import random

import corpus_pipeline
from footfall.llm import toxicity


def sentence(rng, n):
    return " ".join(f"{rng.choice('abcdefgh')}{rng.randint(0, 900)}" for _ in range(n))


def test_each_stage_does_its_job(spark, scratch_dir):
    rng = random.Random(1)
    insult = lambda text: text + " gr" + rng.choice(["umpf", "umpfig"]) + " you grumpfer " + sentence(rng, 3)
    labelled = [(i, insult(sentence(rng, 30)) if i % 3 == 0 else sentence(rng, 30), 1, int(i % 3 == 0)) for i in range(300)]
    item = sentence(rng, 30)
    base = "\n".join(sentence(rng, 9) for _ in range(12))
    lines = sentence(rng, 12) + "\n" + sentence(rng, 12)
    near = base.replace("\n", " ").split(" ")
    near[40] = "changed"
    rows = [(i, t) for i, t, _, _ in labelled] + [
        (1000, insult(sentence(rng, 40))),
        (1001, base),
        (1002, base),
        (1003, " ".join(near)),
        (1004, sentence(rng, 30) + "\n" + lines),
        (1005, sentence(rng, 30) + "\n" + lines),
        (1006, sentence(rng, 20) + " " + item + " " + sentence(rng, 20)),
        (1007, None),
        (1008, ""),
    ]
    docs = spark.createDataFrame([(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, q, t) for i, _, q, t in labelled], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    kept = {None: docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch_dir).persist()
        kept[name] = docs
    ids = {name: {r.doc_id for r in d.select("doc_id").collect()} for name, d in kept.items()}
    assert ids["toxicity"] == {i for i in ids[None] if i != 1000 and not (i < 300 and i % 3 == 0)}
    assert ids["toxicity"] - ids["line dedup"] == {1002}
    assert "\n" not in kept["line dedup"].where("doc_id = 1005").first().text
    assert ids["line dedup"] - ids["n-gram Jaccard join"] == {1003}
    assert ids["n-gram Jaccard join"] - ids["benchmark decontamination"] == {1006}
    assert all(kept[name].columns == kept[None].columns for name, _ in corpus_pipeline.STAGES[:-1])
    assert ids["mixing"] <= ids["benchmark decontamination"] - {1007, 1008}
    assert corpus_pipeline.run(spark, scratch_dir).count() == len(ids["mixing"])


def test_the_mix_keeps_rows_without_an_id_and_rows_that_repeat_one(spark):
    rows = [(None, "one two three"), (None, "four five"), (7, "six seven"), (7, "eight nine ten"), (8, "eleven twelve")]
    docs = spark.createDataFrame([(i, t, "a") for i, t in rows], "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == ["doc_id", "text", "source", "size", "source_size", "target", "taken", "position"]
    assert sorted(r.text for r in mixed.collect()) == sorted(t for _, t in rows)


def test_scores_of_odd_rows(spark):
    rng = random.Random(2)
    docs = spark.createDataFrame([(i, ("vile words " if i % 2 else "fine words ") + sentence(rng, 5)) for i in range(60)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, i % 2) for i in range(60)] + [(None, 1, 1), (3, None, 1)], "doc_id long, quality int, toxic int")
    chain = toxicity.train(docs, labels, toxicity.CATEGORIES)
    odd = spark.createDataFrame([(1, None, 0.5), (None, "", 0.5), (2, "vile", 0.5), (2, "vile", 0.5)], "doc_id long, text string, p_toxic double")
    found = sorted(((r.id or 0, r.p_toxic) for r in toxicity.scores(odd, chain).collect()), key=str)
    assert len(found) == 4 and found[2] == found[3] and found[2][1] > 0.5
    assert toxicity.scores(odd.limit(0), chain).count() == 0
    untrained = toxicity.train(docs.limit(0), labels, toxicity.CATEGORIES)
    assert toxicity.without_toxic(docs, untrained, threshold=0.6).count() == 60
