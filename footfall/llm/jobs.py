"""Corpus jobs over a folder of input tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import chat, decontaminate, licenses, line_dedup, mixing, ngram_join, sentencepiece_ids, substring_dedup, toxicity, vector_dedup


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its shingle count and the group of near copies it belongs to."""
    groups = ngram_join.similar_groups(_table(spark, data_dir, "documents"))
    return groups.withColumnsRenamed({"id": "doc_id", "component": "component_id"})


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the line blocks of earlier ones, and which documents hold those."""
    docs = line_dedup.without_shared_lines(_table(spark, data_dir, "documents"))
    return docs.select("doc_id", "n_lines", "n_removed", "earlier", "text")


def passage_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words, how many of them repeat an earlier document's passages, and a digest of the rest."""
    docs = substring_dedup.without_repeats(_table(spark, data_dir, "documents"))
    return docs.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probabilities of low quality and of being toxic, and whether it counts as toxic."""
    docs = _table(spark, data_dir, "documents")
    chain = toxicity.train(docs, _table(spark, data_dir, "labels"), toxicity.CATEGORIES)
    said = toxicity.scores(docs, chain)
    return said.select(
        F.col("id").alias("doc_id"), F.col("p_quality").alias("p_low_quality"), "p_toxic", (F.col("p_toxic") >= toxicity.TOXIC).alias("toxic")
    )


def leaked_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of a benchmark item that a document holds, up to a few changed words."""
    leaks = decontaminate.leaked_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return leaks.withColumnsRenamed({"id": "doc_id", "item": "item_id", "start": "start_word", "length": "n_words", "equal": "n_equal"})


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's part in a training mix of all sources, in training order."""
    return mixing.curriculum(_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def repaired_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every turn of the conversations table as its part of a legal, rendered chat."""
    return chat.repaired_chats(_table(spark, data_dir, "conversations"))


def license_notices(spark: SparkSession, data_dir: str, texts_dir: str = "/usr/share/common-licenses") -> DataFrame:
    """License notices and parts of license texts that documents quote; texts_dir holds the full texts."""
    texts = licenses.license_texts(texts_dir)
    return licenses.license_notices(_table(spark, data_dir, "documents"), texts=texts).withColumnRenamed("id", "doc_id")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector with its close ones of the same label, its group, and whether it stays."""
    found = vector_dedup.similar_vectors(_table(spark, data_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))


def tokenised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of SentencePiece tokens, with digests of their ids and of the text they decode to."""
    rows = sentencepiece_ids.token_ids(_table(spark, data_dir, "documents"), sentencepiece_ids.read_model())
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return rows.select(
        F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
