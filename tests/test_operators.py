"""Distributed ranking, sketch-bracketed exact quantiles and statistic joins must give the same
answers as window functions and Spark's own percentile, also on a group holding most rows."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfcast.operators import quantiles as Q
from shelfcast.operators.joins import attach
from shelfcast.operators.ranking import row_number_within


@pytest.fixture(scope="module")
def skewed(spark):
    """Group 'hot' holds about two thirds of the rows; values repeat and some are null."""
    return spark.range(0, 30_000).select(
        F.col("id"),
        F.when(F.col("id") % 3 != 0, F.lit("hot")).otherwise(
            F.concat(F.lit("g"), (F.col("id") % 7).cast("string"))).alias("g"),
        F.when(F.col("id") % 11 == 0, F.lit(None)).otherwise(
            ((F.col("id") * 7919) % 1000) / F.lit(10.0)).alias("v")).repartition(12).cache()


def test_distributed_ranking_equals_window(spark, skewed):
    order = [F.desc("v"), F.asc("id")]
    got = row_number_within(skewed, ["g"], order)
    want = skewed.withColumn("want", F.row_number().over(
        Window.partitionBy("g").orderBy(*order)))
    diff = got.join(want, ["id", "g"]).where(F.col("rank") != F.col("want")).count()
    assert got.count() == skewed.count() and diff == 0


def test_distributed_ranking_without_groups(spark, skewed):
    got = row_number_within(skewed, [], [F.asc("id")])
    assert got.where(F.col("rank") != F.col("id") + 1).count() == 0


def test_sketch_bracketed_quantiles_equal_exact_percentile(spark, skewed):
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = Q.exact_quantiles(skewed, ["g"], "v", probs, accuracy=500).collect()
    want = skewed.where(F.col("v").isNotNull()).groupBy("g").agg(
        F.count(F.lit(1)).alias("n"), F.percentile("v", probs).alias("q")).collect()
    want = {r["g"]: r for r in want}
    assert len(got) == len(want) * len(probs)
    for r in got:
        assert r["n"] == want[r["g"]]["n"]
        assert r["value"] == pytest.approx(want[r["g"]]["q"][r["q_index"]], abs=1e-9)


def test_sketch_bracketed_quantiles_without_groups(spark, skewed):
    got = {r["q_index"]: r["value"]
           for r in Q.exact_quantiles(skewed, [], "v", [0.5, 0.99], accuracy=500).collect()}
    want = skewed.agg(F.percentile("v", [0.5, 0.99])).first()[0]
    assert [got[0], got[1]] == pytest.approx(want, abs=1e-9)


def test_group_mode_ties_go_to_the_smallest_value(spark):
    df = spark.createDataFrame(
        [("a", "x"), ("a", "y"), ("a", "y"), ("a", "x"), ("a", None), ("b", "z"), ("c", None)],
        "g string, v string")
    got = {r["g"]: (r["mode"], r["mode_count"], r["n_values"])
           for r in Q.group_mode(df, ["g"], "v").collect()}
    assert got == {"a": ("x", 2, 4), "b": ("z", 1, 1)}


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_attach_by_shuffle_or_broadcast(spark, skewed, threshold):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        check_attached_means(skewed)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def check_attached_means(skewed):
    stats = skewed.groupBy("g").agg(F.avg("v").alias("mean_v"))
    got = attach(skewed, stats, ["g"])
    want = skewed.withColumn("want", F.avg("v").over(Window.partitionBy("g")))
    joined = got.join(want.select("id", "want"), "id")
    assert joined.count() == skewed.count()
    assert joined.where(F.abs(F.col("mean_v") - F.col("want")) > 1e-9).count() == 0


def test_attach_null_safe_keys(spark):
    rows = spark.createDataFrame([(1, None), (2, "a"), (3, "b")], "id int, k string")
    stats = spark.createDataFrame([(None, 10), ("a", 20)], "k string, s int")
    got = {r["id"]: r["s"] for r in attach(rows, stats, ["k"], null_safe=True).collect()}
    assert got == {1: 10, 2: 20, 3: None}
