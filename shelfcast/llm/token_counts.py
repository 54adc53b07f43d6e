"""Token totals by source, language and tokenizer that follow changes of a corpus.

A rollup is a folder with three tables that are only ever appended to: ``entries`` with a signed
row for every count that came or went, ``totals`` with their sums for each batch, and
``commits``. A revised document adds its new count and takes away its old one, a deleted one
only the latter, so totals are plain sums and no earlier batch is read again.

A batch counts from the moment its row in ``commits`` is written. Applying a committed batch
again changes nothing, and what a failed or a second concurrent attempt has written is ignored,
as each attempt has a name of its own and the first one committed by name is the one that counts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.bpe import _codec
from shelfcast.llm.workers import prepare_workers

KEYS = ["source", "lang", "tokenizer"]
_TABLES = {
    "entries": "doc_id long, source string, lang string, tokenizer string, documents long, tokens long, batch string, attempt string",
    "totals": "source string, lang string, tokenizer string, documents long, tokens long, batch string, attempt string",
    "commits": "batch string, attempt string",
}


def count_tokens(docs: DataFrame, tokenizers: dict[str, str], text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs`` and tokenizer (name: content of its file), with ``tokenizer`` and ``tokens``.

    The text column and any column of these names are left out. A null text has no tokens.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(tokenizers)  # vocabulary files, a few MB each
    docs = docs.drop("tokenizer", "tokens")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 1024):
                part = batch.slice(a, 1024)
                texts, rest = [t or "" for t in part.column(text_col).to_pylist()], part.drop_columns([text_col])
                for name, content in shared.value.items():
                    n = [len(ids) // 4 for ids in _codec(content).encode(texts)]
                    yield pa.RecordBatch.from_arrays([*rest.columns, pa.array([name] * len(n), pa.string()), pa.array(n, pa.int64())],
                                                     [*rest.schema.names, "tokenizer", "tokens"])

    return docs.mapInArrow(run, docs.drop(text_col).withColumns({"tokenizer": F.lit(""), "tokens": F.lit(0).cast("long")}).schema)


def create_rollup(spark: SparkSession, path: str) -> None:
    """Make the tables of an empty rollup; an existing one stays as it is."""
    for name, schema in _TABLES.items():
        spark.createDataFrame([], schema).write.mode("append").parquet(f"{path}/{name}")


def _committed(spark: SparkSession, path: str, table: str) -> DataFrame:
    commits = spark.read.schema(_TABLES["commits"]).parquet(f"{path}/commits").groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return spark.read.schema(_TABLES[table]).parquet(f"{path}/{table}").join(commits, ["batch", "attempt"]).drop("batch", "attempt")


def apply_batch(spark: SparkSession, path: str, batch: str, changes: DataFrame) -> bool:
    """Apply ``changes(op, doc_id, source, lang, tokenizer, tokens)`` once; whether this call did it.

    ``op`` is ``upsert`` or ``delete``; a delete takes away the document's counts under every
    tokenizer and needs only ``doc_id``. An upsert replaces the document's count under its
    tokenizer. Repeated rows count once; if a batch has different counts for one document and
    tokenizer, the largest one stays, and an upsert wins over a delete. Null sources and
    languages are groups of their own. Rows with a null id or op are ignored, and so are
    deletes of unknown documents.
    """
    if spark.read.schema(_TABLES["commits"]).parquet(f"{path}/commits").where(F.col("batch") == batch).limit(1).count():
        return False
    attempt = uuid.uuid4().hex
    new = (changes.where("op = 'upsert' and doc_id is not null").groupBy("doc_id", "tokenizer")
           .agg(F.max(F.struct("tokens", "source", "lang")).alias("x")).select("doc_id", "x.source", "x.lang", "tokenizer", F.lit(1).cast("long").alias("documents"), "x.tokens"))
    gone = changes.where("op = 'delete' and doc_id is not null").select("doc_id").distinct()
    known = (_committed(spark, path, "entries").groupBy("doc_id", *KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0"))
    replaced = known.join(new.select("doc_id", "tokenizer"), ["doc_id", "tokenizer"], "left_semi")
    deleted = known.join(gone, "doc_id", "left_semi").join(new.select("doc_id", "tokenizer"), ["doc_id", "tokenizer"], "left_anti")
    old = replaced.unionByName(deleted).withColumns({"documents": -F.col("documents"), "tokens": -F.col("tokens")})
    name = {"batch": F.lit(batch), "attempt": F.lit(attempt)}
    new.unionByName(old).withColumns(name).write.mode("append").parquet(f"{path}/entries")
    written = spark.read.schema(_TABLES["entries"]).parquet(f"{path}/entries").where(F.col("attempt") == attempt)
    (written.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
     .withColumns(name).write.mode("append").parquet(f"{path}/totals"))
    spark.createDataFrame([(batch, attempt)], _TABLES["commits"]).coalesce(1).write.mode("append").parquet(f"{path}/commits")
    return True


def token_totals(spark: SparkSession, path: str) -> DataFrame:
    """``source, lang, tokenizer, documents, tokens`` over all committed batches; groups without documents are left out."""
    return (_committed(spark, path, "totals").groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents != 0"))
