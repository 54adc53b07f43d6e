"""Landing CSV ingestion jobs: typed rows, quarantined rejects and the written tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.session import scratch_path
from shelfcast.sources.commits import append_commit, committed
from shelfcast.sources.csv_landing import accepted_rows, parse_lines, rejected_lines
from shelfcast.sources.tables import read_table


def parsed_landing_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_lines(read_table(spark, base_dir, "sales_csv_lines"))


def ingest_sales_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed labelled and unlabelled rows from the landing CSV lines."""
    return accepted_rows(parsed_landing_lines(spark, base_dir))


def ingest_csv_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landing lines that cannot become typed rows, with the reason."""
    return rejected_lines(parsed_landing_lines(spark, base_dir))


ROWS, REJECTS, FILES = "rows", "quarantine", "files"


def take_in_new_files(lines: DataFrame, out_dir: str) -> None:
    """Parse the landing files that ``out_dir`` has no ledger entry for, and commit their typed rows, rejected
    lines and ledger entries together. Without new files nothing is written."""
    spark = lines.sparkSession
    done = committed(spark, out_dir, FILES)
    new = lines if done is None else lines.join(done.select("file_name"), "file_name", "left_anti")
    if new.isEmpty():
        return
    parsed = parse_lines(new.select(*lines.columns)).cache()
    judged = parsed.groupBy("file_name").agg(F.count_if(F.col("status") == "accepted").alias("n_accepted"),
                                             F.count_if(F.col("status") == "rejected").alias("n_rejected"))
    part = lambda k: F.regexp_extract("file_name", "^landing/([^/]+)/([^/]+)/", k)
    known = lambda c: F.coalesce(c, F.lit(0))
    files = new.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines")).join(judged, "file_name", "left").select(
        "file_name", part(1).alias("kind"), part(2).alias("month"), "n_lines", known("n_accepted").alias("n_accepted"),
        known("n_rejected").alias("n_rejected"), (F.col("n_lines") - known("n_accepted") - known("n_rejected")).alias("n_skipped"))
    append_commit(spark, out_dir, {ROWS: accepted_rows(parsed), REJECTS: rejected_lines(parsed), FILES: files})
    parsed.unpersist()


def _taken_in(spark: SparkSession, base_dir: str, out_dir: str | None, table: str) -> DataFrame:
    lines, out_dir = read_table(spark, base_dir, "sales_csv_lines"), out_dir or scratch_path(spark, "landing")
    take_in_new_files(lines, out_dir)
    found = committed(spark, out_dir, table)
    if found is None:  # no landing files at all
        parsed = parse_lines(lines)
        found = {ROWS: accepted_rows, REJECTS: rejected_lines}[table](parsed) if table != FILES else spark.createDataFrame([], LEDGER_DDL)
    return found


LEDGER_DDL = ("file_name string, kind string, month string, n_lines bigint, n_accepted bigint, n_rejected bigint, "
              "n_skipped bigint")


def ingest_new_landing_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Take in the landing files that are not done yet; returns the ledger of all finished files."""
    return _taken_in(spark, base_dir, out_dir, FILES)


def load_sales_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Take in the landing files that are not done yet; returns the typed rows of all finished files."""
    return _taken_in(spark, base_dir, out_dir, ROWS)


def load_csv_rejects(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Take in the landing files that are not done yet; returns the quarantined lines of all finished files."""
    return _taken_in(spark, base_dir, out_dir, REJECTS)
