"""Toxicity by a chain of linear classifiers, one for each label in turn.

Each classifier sees a document's words, their first letters, and what the
classifiers before it said. In training, that is what models said that hadn't
seen the document (out-of-fold), as it will be for new documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.frames import saved
from footfall.llm.memory import frugal, give_back
from footfall.llm.words import Words, range_codes, words

#: Label columns in chain order, with the value that counts as positive: low quality, then toxic.
CATEGORIES = {"quality": 0, "toxic": 1}
#: Probability from which a document counts as toxic.
TOXIC = 0.3
_SIZE = 1 << 20
_STEMS = (4, 5, 6)
#: Bytes of text whose features are in memory at a time.
_CHUNK = 1 << 19
_FOLDS = 3


class Link(NamedTuple):
    """One trained classifier: weights of the features, of each earlier probability, and the constant."""

    label: str
    weights: np.ndarray


class Chain(NamedTuple):
    """Classifiers in order, over the same features."""

    features: np.ndarray
    links: list[Link]


def _features(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature): the distinct words and word beginnings of each text, as hashes below _SIZE."""
    text = np.repeat(np.arange(w.texts()), np.diff(w.bounds))
    cells = [text * _SIZE + (w.code % np.uint64(_SIZE)).astype(np.int64)]
    for n in _STEMS:
        long = w.end - w.start > n
        code = range_codes(w.data, w.start[long], w.start[long] + n)
        cells.append(text[long] * _SIZE + (code % np.uint64(_SIZE)).astype(np.int64))
    cells = np.unique(np.concatenate(cells))
    return cells // _SIZE, cells % _SIZE


def _held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for w in words(batch.column(1), lower=True, chunk_bytes=_CHUNK):
            text, feature = _features(w)
            yield pa.RecordBatch.from_arrays([pa.array(ids[w.first + text]), pa.array(feature)], ["id", "feature"])


def _fit(x: np.ndarray, y: np.ndarray, ridge: float = 0.3) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression, by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(12):
        p = _probability(x, weights)
        slope = x.T @ (p - y) + ridge * weights
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + ridge * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return weights


def _probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))


def train(
    docs: DataFrame,
    labels: DataFrame,
    categories: dict[str, int],
    id_col: str = "doc_id",
    text_col: str = "text",
    sample: int = 8000,
    features: int = 1000,
) -> Chain:
    """Train the chain on at most `sample` labelled documents, those with the least hash of their id.

    categories names the label columns in chain order, each with the value that
    counts as positive. Documents whose text or any label is null don't train.
    Of all words and word beginnings, the `features` that tell a category's
    documents best from others are used; so only sample x features values, a
    bounded table, reach the driver.
    """
    names = [f"is_{c}" for c in categories]
    marked = labels.select(F.col(id_col).cast("long").alias("id"), *((F.col(c) == v).cast("int").alias(f"is_{c}") for c, v in categories.items()))
    marked = marked.dropna().dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(sample)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("text is not null").join(F.broadcast(marked), "id")
    held = saved(texts.select("id", "text").mapInArrow(frugal(_held), "id long, feature long").distinct(), "features")
    rows = texts.select("id", *names).distinct().orderBy("id").toPandas()
    total, positive = len(rows), rows[names].sum()
    counts = held.join(F.broadcast(marked), "id").groupBy("feature").agg(F.count("*").alias("n"), *(F.sum(c).alias(c) for c in names))
    best = F.greatest(*(F.abs(F.col(c) - F.col("n") * (float(positive[c]) / max(total, 1))) for c in names), F.lit(0.0)) / F.sqrt("n")
    chosen = np.sort(np.array([r[0] for r in counts.where("n > 2").orderBy(best.desc(), "feature").limit(features).select("feature").collect()], np.int64))
    kept = held.join(F.broadcast(held.sparkSession.createDataFrame([(int(f),) for f in chosen], "feature long")), "feature").toPandas()

    x = np.zeros((total, len(chosen)))
    x[np.searchsorted(rows["id"], kept["id"]), np.searchsorted(chosen, kept["feature"])] = 1
    one = np.ones((total, 1))
    fold = np.arange(total) % _FOLDS
    links = []
    for name in categories:
        seen, y = np.hstack([x, one]), rows[f"is_{name}"].to_numpy(float)
        links.append(Link(name, _fit(seen, y)))
        unseen = np.zeros((total, 1))
        for k in range(_FOLDS):
            unseen[fold == k, 0] = _probability(seen[fold == k], _fit(seen[fold != k], y[fold != k]))
        x = np.hstack([x, unseen])
    return Chain(chosen, links)


def _scores(chain: Chain):
    size = len(chain.features)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column = np.full(_SIZE, -1)
        column[chain.features] = np.arange(size)
        for batch in batches:
            for w in words(batch.column(1), lower=True, chunk_bytes=_CHUNK):
                text, feature = _features(w)
                known = column[feature] >= 0
                text, feature = text[known], column[feature[known]]
                said = np.zeros((w.texts(), 0))
                for link in chain.links:
                    z = np.bincount(text, link.weights[feature], w.texts())
                    z = z + np.hstack([said, np.ones((w.texts(), 1))]) @ link.weights[size:]
                    said = np.hstack([said, 1 / (1 + np.exp(-np.clip(z, -30, 30)))[:, None]])
                columns = [batch.column(0).slice(w.first, w.texts()), *map(pa.array, said.T.copy())]
                yield pa.RecordBatch.from_arrays(columns, ["id", *(f"p_{x.label}" for x in chain.links)])

    return score


def scores(docs: DataFrame, chain: Chain, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, p_<category>...): the probability of every category for each document, in chain order.

    A null or wordless text gets what the classifiers say of no words at all.
    Other columns are ignored; every row is scored, so repeated rows repeat.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(frugal(_scores(chain)), ", ".join([f"id {kind}", *(f"p_{x.label} double" for x in chain.links)]))


def without_toxic(docs: DataFrame, chain: Chain, text_col: str = "text", threshold: float = TOXIC) -> DataFrame:
    """docs without those whose last category, given all before it, is at least `threshold` likely.

    All columns stay as they are. Documents are scored where they lie, in one
    pass without a shuffle, and only their texts leave the JVM. A null or wordless
    text is judged by what the classifiers say of no words at all.
    """
    judge, last = _scores(chain), f"p_{chain.links[-1].label}"

    @F.arrow_udf("double")
    def probability(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in texts:
            rows = pa.RecordBatch.from_arrays([pa.array(np.arange(len(part))), part], ["id", "text"])
            yield pa.concat_arrays([said[last] for said in judge(iter([rows]))] or [pa.array([], pa.float64())])
        give_back()

    return docs.where(probability(text_col) < threshold)
