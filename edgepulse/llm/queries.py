"""The operators applied to whole tables of a folder, as ``query(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgepulse.llm import (
    disclosure,
    embedding_dedup,
    language_model,
    mixing,
    packing,
    quality_model,
    quality_rules,
    repeated_passages,
    resampling,
    simhash,
    token_counts,
    toxicity,
    whitening,
)
from edgepulse.llm.tokens import tokenizer_path
from edgepulse.session import scratch_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from confirmed examples and unlabelled text."""
    docs = _table(spark, tables_dir, "documents")
    return toxicity.score_documents(docs, toxicity.train(docs, _table(spark, tables_dir, "labels")))


def adaptive_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of every document under limits of its language and source."""
    return quality_rules.judge(_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a weighted mix of sources takes from every document."""
    return mixing.mix_report(_table(spark, tables_dir, "documents"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return embedding_dedup.near_duplicates(_table(spark, tables_dir, "embeddings"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    return quality_model.score_documents(docs, quality_model.train(docs, _table(spark, tables_dir, "labels")))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, counted by scanning flat token files of the corpus."""
    path = scratch_path(spark, "token-files")
    token_counts.write_token_files(_table(spark, tables_dir, "documents"), tokenizer_path(), path)
    return token_counts.count_tokens(spark, path).select("doc_id", "n_tokens")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens."""
    return packing.pack(_table(spark, tables_dir, "documents"), tokenizer_path())


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under word counts and under a hidden Markov model."""
    return language_model.score_documents(_table(spark, tables_dir, "documents"))


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words left in every document after passages of earlier documents are removed."""
    return repeated_passages.removal_report(_table(spark, tables_dir, "documents"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, and the words beside it that give it away."""
    return disclosure.protection_report(_table(spark, tables_dir, "documents"))


def target_resample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight of every document, and the draw of a tenth that resembles the benchmark texts."""
    return resampling.resample(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on its eight leading whitened components."""
    return whitening.whiten(_table(spark, tables_dir, "embeddings"))
