"""Model jobs without a SQL statement of their result: the holdout split and folds by their
stated properties, least squares against NumPy, metrics against a direct computation, and
the saved model and prediction files by exact round trips."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from shelfcast.plans import modeling as M
from shelfcast.session import scratch_path


def test_holdout_split_sizes_and_repeatability(spark):
    rows = spark.range(1, 5001).withColumnRenamed("id", "row_id")
    a = M.holdout_split(rows).cache()
    b = M.holdout_split(rows)
    assert a.where(F.col("split") == "test").count() == math.ceil(0.2 * 5000)
    assert a.count() == 5000
    diff = a.join(b.withColumnRenamed("split", "again"), "row_id") \
        .where(F.col("split") != F.col("again")).count()
    assert diff == 0
    # membership does not follow row id order: each fifth of the ids has about a fifth held out
    shares = a.groupBy(((F.col("row_id") - 1) / 1000).cast("int").alias("block")).agg(
        F.avg((F.col("split") == "test").cast("double")).alias("share")).collect()
    assert all(0.15 < r["share"] < 0.25 for r in shares)


def test_holdout_split_on_labelled_rows(spark):
    rows = M.split_training_rows(spark, data_dir("sf0.001"))
    n = rows.count()
    assert rows.select("row_id").distinct().count() == n
    assert rows.where(F.col("split") == "test").count() == math.ceil(0.2 * n)


def test_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(600, 4))
    x = np.column_stack([x, x[:, 0] * 2.0])  # an exactly collinear column
    y = x[:, :4] @ np.array([1.5, -2.0, 0.25, 0.0]) + 3.0 + rng.normal(scale=0.1, size=600)
    df = spark.createDataFrame([(list(map(float, r)), float(v)) for r, v in zip(x, y)],
                               "features array<double>, label double").repartition(40)
    coef, intercept = M.fit_least_squares(df, 5)
    design = np.column_stack([x, np.ones(len(x))])
    want, *_ = np.linalg.lstsq(design, y, rcond=None)
    assert design @ np.append(coef, intercept) == pytest.approx(design @ want, abs=1e-8)


def test_least_squares_by_group_matches_numpy(spark):
    """Indicators 2 to 5 of a row exclude each other; a fifth of the rows have none of them."""
    rng = np.random.default_rng(4)
    x, group, other = rng.normal(size=(500, 2)), rng.integers(0, 5, 500), rng.integers(0, 2, 500)
    y = x @ np.array([1.0, -0.5]) + group * 0.7 + other * 2.0 + rng.normal(scale=0.1, size=500)
    ones = [[0] * int(o) + [int(g)] * int(g > 0) for g, o in zip(group, other)]
    df = spark.createDataFrame(list(zip(x.tolist(), ones, y.tolist())), "features array<double>, ones array<int>, label double")
    coef, intercept = M.fit_least_squares(df, 7, (3, 4))
    design = np.column_stack([x, other, group[:, None] == np.arange(1, 5), np.ones(500)])
    want, *_ = np.linalg.lstsq(design, y, rcond=None)
    assert np.append(coef, intercept) == pytest.approx(want, abs=1e-8)


def test_regression_metrics_match_direct_computation(spark):
    rng = np.random.default_rng(5)
    label = rng.normal(size=300)
    pred = label + rng.normal(scale=0.5, size=300)
    group = np.where(np.arange(300) % 3 == 0, "a", "b")
    df = spark.createDataFrame([(str(g), float(l), float(p)) for g, l, p in
                                zip(group, label, pred)] + [("a", None, 1.0)],
                               "g string, label double, prediction double")
    got = {r["g"]: r for r in M.regression_metrics(df, ["g"]).collect()}
    for g in ("a", "b"):
        m = group == g
        sse = float(((label[m] - pred[m]) ** 2).sum())
        sst = float(((label[m] - label[m].mean()) ** 2).sum())
        assert got[g]["n"] == m.sum()
        assert got[g]["r2"] == pytest.approx(1 - sse / sst, rel=1e-9)
        assert got[g]["rmse"] == pytest.approx(math.sqrt(sse / m.sum()), rel=1e-9)


def test_saved_model_predicts_identically(spark):
    base = data_dir("sf0.001")
    out = M.model_save_load_roundtrip(spark, base).cache()
    unlabelled = spark.read.parquet(f"{base}/unlabelled_sales.parquet")
    assert out.count() == unlabelled.count()
    assert out.where(~F.col("prediction_saved").eqNullSafe(F.col("prediction_loaded"))) \
        .count() == 0


def test_predictions_csv_roundtrip_loses_nothing(spark):
    # Made-up identifiers chosen to stress CSV quoting: commas, quotes, line breaks, empty
    # text, edge spaces and a null-looking token.
    rows = [
        (1, "FDA15", "OUT049", 3735.138),
        (2, 'FD,"X"', "OUT 018", 0.0),
        (3, "line\nbreak", "", -1.5e-12),
        (4, None, "OUT010", None),
        (5, "ünïcode ✓", "OUT\"Q\"", 1e300),
        (7, "  lead", "trail  ", -0.0),
        (8, " ", "\\N", 5e-324),
        (6, "", None, float("nan")),
    ]
    df = spark.createDataFrame(rows, M.PREDICTIONS_DDL).coalesce(2)
    back = M.csv_roundtrip(spark, df, scratch_path(spark, "csv-test")).collect()
    got = sorted(back, key=lambda r: r["row_id"])
    assert len(got) == len(rows)
    for g, w in zip(got, sorted(rows)):
        assert g["row_id"] == w[0] and g["Item_Identifier"] == w[1] \
            and g["Outlet_Identifier"] == w[2]
        if w[3] is None:
            assert g["Item_Outlet_Sales"] is None
        elif math.isnan(w[3]):
            assert math.isnan(g["Item_Outlet_Sales"])
        else:
            assert g["Item_Outlet_Sales"] == w[3]


def test_csv_roundtrip_refuses_an_existing_folder(spark):
    df = spark.createDataFrame([(1, "A", "B", 1.0)], M.PREDICTIONS_DDL)
    path = scratch_path(spark, "csv-test")
    M.csv_roundtrip(spark, df, path)
    with pytest.raises(Exception):
        M.csv_roundtrip(spark, df, path)
