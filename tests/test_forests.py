"""Forests that grow in tasks against a direct computation, and the same trees under different settings."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from test_boosting import as_frame, made_up_rows

from shelfcast.functions.growing import NONE, UNIT, Bins, GrownTree, Rules, Stop, bootstrap_weights, grow_below
from shelfcast.functions.trees import ForestScorer
from shelfcast.operators import forests
from shelfcast.operators.forests import ForestSetting
from shelfcast.operators.tree_rows import find_splits, learn_bins
from shelfcast.plans.forest import load_forest


def direct_tree(x, y, weight, bounds, depth, min_split, min_leaf, probe) -> np.ndarray:
    """Leaf means of ``probe`` rows, by trying every cut in every node."""
    def grow(rows, probes, level):
        w = weight[rows]
        mean = (w * y[rows]).sum() / w.sum()
        out[probes] = mean
        if (depth is not None and level >= depth) or w.sum() < min_split:
            return
        best, split = 1e-9, None
        for f, cuts in enumerate(bounds):
            for c in cuts:
                left = x[rows, f] <= c
                a, b = w[left].sum(), w[~left].sum()
                if min(a, b) >= max(min_leaf, 1):
                    gain = (w * y[rows])[left].sum() ** 2 / a + (w * y[rows])[~left].sum() ** 2 / b - mean ** 2 * w.sum()
                    if gain > best + 1e-9:
                        best, split = gain, (f, c)
        if split:
            f, c = split
            for side in (x[:, f] <= c, x[:, f] > c):
                grow(rows[side[rows]], probes[side[probes]], level + 1)

    out = np.zeros(len(y))
    grow(np.flatnonzero(weight), probe, 0)
    return out[probe]


SETTINGS = [ForestSetting(4, None, 2, 1), ForestSetting(3, 3, 2, 1), ForestSetting(4, 6, 20, 1), ForestSetting(2, None, 2, 5), ForestSetting(4, None, 2, 1, "sqrt")]


def folded(spark, n: int):
    x, y = made_up_rows(n)
    return x, y, as_frame(spark, x, y).withColumn("fold", F.col("row_id") % 3 + 1)


def test_predictions_match_trees_grown_directly(spark):
    x, y, rows = folded(spark, 240)
    bounds = learn_bins(rows, 16).bounds
    got = forests.cross_validated_predictions(rows, SETTINGS, 3, seed=5, max_bins=16).toPandas()
    assert len(got) == len(SETTINGS) * 240 and np.abs(got["label"] - y[got["id"]]).max() < 1e-6
    for k, s in enumerate(SETTINGS[:4]):
        for fold in (1, 2, 3):
            ids = np.arange(240)
            probe = np.flatnonzero(ids % 3 + 1 == fold)
            want = np.mean([direct_tree(x, y, bootstrap_weights(ids, 5 + t) * (ids % 3 + 1 != fold), bounds, s.max_depth, s.min_split, s.min_leaf, probe)
                            for t in range(s.trees)], axis=0)
            mine = got[(got["setting"] == k) & (got["fold"] == fold)].sort_values("id")
            assert np.abs(mine["prediction"].to_numpy() - want).max() < 1e-4


def test_splitting_over_all_rows_first_changes_no_tree(spark, monkeypatch):
    """With few rows to a task, the tops of the trees come from sums over all rows, and some large leaves with them."""
    _, _, rows = folded(spark, 600)
    settings = [*SETTINGS, ForestSetting(3, 1, 2, 1)]
    order = ["setting", "id"]
    once = forests.cross_validated_predictions(rows, settings, 3, seed=1, max_bins=32).orderBy(order).toPandas()
    nodes = {s: tree_predictions(spark, rows, s) for s in settings[:5]}
    monkeypatch.setattr(forests, "TASK_ROWS", 70)
    again = forests.cross_validated_predictions(rows.repartition(3), settings, 3, seed=1, max_bins=32).orderBy(order).toPandas()
    assert once.equals(again)
    for s, want in nodes.items():
        assert np.abs(tree_predictions(spark, rows, s) - want).max() < 1e-9


def tree_predictions(spark, rows, setting: ForestSetting) -> np.ndarray:
    names = [f"f{i}" for i in range(6)]
    forest = load_forest(forests.grow_forest(rows, setting, 9, names, max_bins=32))
    assert len(forest) == setting.trees
    return ForestScorer(forest, names).predict(made_up_rows(600)[0])


def test_saved_forest_fits_its_rows(spark):
    _, y, rows = folded(spark, 600)
    assert ((tree_predictions(spark, rows, ForestSetting(20)) - y) ** 2).mean() < 0.1 * y.var()


@pytest.mark.parametrize("subset", [None, 2])
def test_equal_labels_and_equal_rows_stay_one_leaf(spark, subset):
    bins = learn_bins(as_frame(spark, np.arange(8.0)[:, None] % 2, np.ones(8)), 4)
    tree = GrownTree()
    label = np.array([1, 1, 1, 1]) * UNIT
    means = grow_below(tree, 0, bins, Rules(subset=subset), [Stop()], np.ones(4, np.int64), label, *bins.cells(np.array([[0.0], [1.0], [0.0], [1.0]])))
    assert tree.left.tolist() == [NONE] and means.tolist() == [label.tolist()]


def test_indicators_given_by_place_make_the_same_forest(spark, monkeypatch):
    """Made-up rows with three indicators, as whole arrays and as short rows, in tasks and by sums over all rows."""
    rng = np.random.default_rng(2)
    x, kind = rng.normal(size=(400, 2)), rng.integers(0, 4, 400)
    y = x[:, 0] + (kind == 2) * 3.0
    whole = np.column_stack([x, kind[:, None] == np.arange(1, 4)]).astype(float)
    names, setting = ["a", "b", "k1", "k2", "k3"], ForestSetting(5, 4, min_leaf=3)
    short = spark.createDataFrame([(i, r, [int(k) - 1] * int(k > 0), float(v)) for i, (r, k, v) in enumerate(zip(x.tolist(), kind, y))],
                                  "row_id long, features array<double>, ones array<int>, label double")

    def predictions(rows) -> np.ndarray:
        return ForestScorer(load_forest(forests.grow_forest(rows, setting, 9, names, max_bins=32)), names).predict(whole)

    want = predictions(as_frame(spark, whole, y))
    assert np.abs(predictions(short) - want).max() < 1e-9
    monkeypatch.setattr(forests, "TASK_ROWS", 50)
    assert np.abs(predictions(short) - want).max() < 1e-9


@pytest.mark.parametrize("size", [1, 1 << 34, 1 << 42])
def test_sums_of_a_node_are_exact_for_targets_of_any_size(spark, size):
    """The last two outgrow, after some batches and at once, the number that holds a cell's rows and targets."""
    rng = np.random.default_rng(3)
    x, label = rng.integers(0, 2, (3000, 2)), rng.integers(-size, size + 1, 3000)
    bins = Bins([np.zeros(1)] * 2, np.zeros(2, np.int64))
    cells = [[int(bins.first[f]) + 1 for f in np.flatnonzero(v)] for v in x]
    rows = spark.createDataFrame([(i, int(y), c) for i, (y, c) in enumerate(zip(label, cells))], "id long, label long, cells array<int>").coalesce(1)

    def place(batch):
        ids = batch.column("id").to_numpy()
        return [(ids % 3 - 1, 1 + ids % 2, batch.column("label").to_numpy())]

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    try:
        found = find_splits(rows, bins, Rules(), np.zeros(2, np.uint64), place)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    ids = np.arange(3000)
    for node in range(2):
        own = ids % 3 - 1 == node
        weight, feature = 1 + ids % 2, found.feature[node]
        left = own & (x[:, feature] == 0)
        assert (found.n[node], found.total[node]) == (weight[own].sum(), (weight * label)[own].sum())
        assert (found.left_n[node], found.left_total[node]) == (weight[left].sum(), (weight * label)[left].sum())
