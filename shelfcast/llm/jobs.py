"""Jobs over the ``documents`` table in ``base_dir``; each returns one row for each document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import (bpe, decontamination, jaccard_join, language, lexical_search, line_dedup, lm_scoring, personal_data, quality,
                           token_alignment)
from shelfcast.sources.tables import read_table


def in_fold(fold: int, of: int, id_col: str = "doc_id") -> F.Column:
    """Whether a row belongs to this one of ``of`` folds, dealt by the CRC-32 of its id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % of == fold


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents outside a held-out fifth."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang", in_fold(0, 5).alias("held_out"))
    model = language.fit_languages(docs.where("not held_out"))
    return language.predict_language(docs.select("doc_id", "text", "held_out"), model).select("doc_id", "held_out", "lang_pred", "score")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document encoded and decoded again: number of tokens, digests of the ids and of the decoded text."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return bpe.encode_texts(docs, bpe.tokenizer_content(), decoded_col="decoded").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def without_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document has too."""
    return line_dedup.remove_repeated_passages(read_table(spark, base_dir, "documents"))


def near_equal_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_join.jaccard_components(read_table(spark, base_dir, "documents"), width=3, percent=90)


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with its place and the number of edits."""
    return decontamination.find_benchmark_passages(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def document_log_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-probability of every document under a model of the documents outside a held-out fifth."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang", in_fold(1, 5).alias("held_out"))
    scores = lm_scoring.score_texts(docs, ~F.col("held_out"), F.col("lang"))
    return scores.select("doc_id", in_fold(1, 5).alias("held_out"), *scores.columns[1:])


GOOD_SCORE = 0.7


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside a held-out quarter."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", in_fold(2, 4).alias("held_out"))
    labels = read_table(spark, base_dir, "labels").where(~in_fold(2, 4))
    scores = quality.score_quality(docs, quality.fit_quality(docs, labels)).drop("text")
    return scores.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of these spans, and all spans with secrets."""
    found = personal_data.find_personal_data(read_table(spark, base_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != "secret")
    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"), count("secret"))


def documents_for_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item, by weighted words."""
    return lexical_search.rank_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def document_token_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """How two tokenizers' tokens of every document line up, and how usual the linked pairs are in all documents."""
    return token_alignment.align_tokens(read_table(spark, base_dir, "documents"), digest=True)[0].withColumnRenamed("groups", "groups_sha256")
