"""Prepare the documents table for training: each stage's result is written and is the next one's input.

Run it with ``run(spark, base_dir)``, where ``base_dir`` holds the tables ``documents`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import bpe, decontamination, jaccard_join, language, line_dedup
from shelfcast.session import materialize
from shelfcast.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in a language that can be told; null texts and those without a letter go.

    Where no document is labelled, no language can be told, and all stay.
    """
    model = language.fit_languages(docs)
    if not model.languages:
        return docs
    named = language.predict_language(docs, model, lang_col="__lang", score_col="__score")
    return named.where(F.col("__lang") != language.UNKNOWN).select(*docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has too; those with nothing left go."""
    left = line_dedup.remove_repeated_passages(docs, removed_col="__removed").where(F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(*docs.columns)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates.

    Rows that share an id are one document and stay or go together.
    """
    groups = jaccard_join.jaccard_components(docs)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontamination.find_benchmark_passages(docs, read_table(spark, base_dir, "benchmark"))
    return docs.join(materialize(leaks.select("doc_id").distinct(), "leaks"), "doc_id", "left_anti").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to the very same text."""
    decoded = bpe.encode_texts(docs.select("doc_id", "text", "lang", "source"), bpe.tokenizer_content(), ids_col="token_ids", decoded_col="decoded")
    return decoded.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"), (F.col("decoded") == F.col("text")).alias("exact"))


STAGES = [
    ("language", keep_known_languages),
    ("line_dedup", remove_repeated_passages),
    ("near_duplicates", keep_one_near_duplicate),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents table in ``base_dir``; returns the token ids."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir), name)
    return docs
