"""Whole runs and the tables that jobs write: what is read back, and what a rerun changes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from shelfcast.plans import cleaning as C
from shelfcast.plans import ingest as IN
from shelfcast.plans import preparation as PR
from shelfcast.sources.tables import read_table


@pytest.fixture
def base():
    return data_dir("sf0.001")


def same_rows(a, b) -> bool:
    return a.columns == b.columns and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_landing_files_come_in_once_however_they_arrive(spark, base, tmp_path):
    lines = read_table(spark, base, "sales_csv_lines")
    whole = {t: IN._taken_in(spark, base, str(tmp_path / "once"), t) for t in (IN.ROWS, IN.REJECTS, IN.FILES)}
    half = F.crc32(F.col("file_name").cast("binary")) % 2 == 0
    out = str(tmp_path / "twice")
    IN.take_in_new_files(lines.where(half), out)
    # A run that stopped before its commit was logged leaves files that nobody reads.
    lines.limit(3).write.parquet(f"{out}/commits/stopped/{IN.ROWS}")
    for _ in range(2):
        IN.take_in_new_files(lines, out)
        for table, rows in whole.items():
            assert same_rows(IN.committed(spark, out, table), rows)
    ledger = whole[IN.FILES]
    assert ledger.where("n_lines != n_accepted + n_rejected + n_skipped").isEmpty()
    assert ledger.count() == lines.select("file_name").distinct().count()
    assert ledger.agg(F.sum("n_lines")).first()[0] == lines.count()
    assert same_rows(whole[IN.ROWS], IN.ingest_sales_csv(spark, base))


@pytest.mark.parametrize("write,plain,table", [
    (C.write_clean_training_table, C.clean_training_table, ""),
    
    (PR.write_training_features, PR.training_feature_table, "features")])
def test_written_tables_are_replaced_by_a_rerun(spark, base, tmp_path, write, plain, table):
    for _ in range(2):
        got = write(spark, base, str(tmp_path / "out"))
    assert got.count() == plain(spark, base).count() == spark.read.parquet(str(tmp_path / "out" / table)).count()
    assert got.columns == plain(spark, base).columns
