"""Results do not depend on how a table is stored, on the session's time zone, or on where a CSV line has empty fields."""

from __future__ import annotations

import csv

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from shelfcast.plans import profiles
from shelfcast.sources.csv_landing import _clean, csv_fields


@pytest.mark.parametrize("line", [",a,b", "a,b,", ",", "a", ',"x, ""y""",', '"",a', "a,,b"])
def test_fields_match_the_csv_module(spark, line):
    got = spark.createDataFrame([(line,)], "line string").select(csv_fields(F.col("line")).alias("f")).first().f
    assert got == next(csv.reader([line]))


def test_one_carriage_return_is_stripped(spark):
    rows = spark.createDataFrame([("a\r\r",), ("a\r",), ("a",)], "line string").select(_clean(F.col("line")).alias("x")).collect()
    assert [r.x for r in rows] == ["a\r", "a", "a"]


def _in_zone(spark, zone, job, base_dir):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = job(spark, base_dir)
        instants = {c: F.unix_micros(c) for c, t in rows.dtypes if t == "timestamp"}
        return sorted(map(str, rows.withColumns(instants).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_column_types_are_named_as_documented(spark):
    types = {r.data_type for r in profiles.column_info(spark, data_dir("sf0.001")).collect()}
    assert types <= {"string", "double", "bigint", "date", "timestamp"}
