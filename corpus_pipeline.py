"""The training-corpus pipeline: from raw documents to an ordered training mix.

STAGES lists its steps. Each takes (spark, docs, data_dir) and returns what it
keeps; run() writes every step's result to the shared folder and hands it on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import decontaminate, line_dedup, mixing, ngram_join, toxicity
from footfall.llm.frames import saved


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents that the classifier chain, trained on the labelled ones, finds toxic."""
    chain = toxicity.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), toxicity.CATEGORIES)
    return toxicity.without_toxic(docs, chain)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete line blocks that an earlier document holds; documents that nothing is left of go."""
    left = line_dedup.without_shared_lines(docs)
    left = left.where((F.col("n_removed") == 0) | (F.trim("text") != ""))
    length = F.when(F.col("n_removed") == 0, F.col("n_chars")).otherwise(F.length("text").cast("long"))
    return left.withColumn("n_chars", length).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    groups = ngram_join.similar_groups(docs)
    return docs.join(groups.where("id <> component").select(F.col("id").alias("doc_id")), "doc_id", "left_anti").select(docs.columns)


def drop_leaked_tests(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents that hold five words or more of a test set's passage; shorter items occur by chance."""
    leaks = decontaminate.leaked_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(leaks.where("equal >= 5").select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the mix uses, with their words in it and their place in training."""
    plan = mixing.curriculum(docs, whole=True).where("taken > 0")
    return plan.select("row.*", "size", "source_size", "target", "taken", "position").orderBy("position", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_leaked_tests),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order over the documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
