"""Tree ensembles: exact attributions against a brute-force Shapley enumeration, additivity,
scoring and the integrity checks, on small hand-built forests and the stored one."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from shelfcast.functions.trees import ForestExplainer, ForestScorer, Node, forest_from_rows
from shelfcast.plans import forest as FO
from shelfcast.sources.tables import read_table

FEATURES = ["a", "b", "c"]


def _forest():
    """Two small trees: one splits on ``a`` twice along a path and has a right-heavy cover
    (missing values go right), the other uses all three features."""
    t1 = {
        0: Node("a", 0.5, 1, 2, 10.0, None),
        1: Node("b", 2.0, 3, 4, 4.0, None),
        2: Node("a", 0.8, 5, 6, 6.0, None),
        3: Node(None, None, None, None, 1.0, 1.0),
        4: Node(None, None, None, None, 3.0, 3.0),
        5: Node(None, None, None, None, 2.0, -2.0),
        6: Node(None, None, None, None, 4.0, 5.0),
    }
    t2 = {
        0: Node("c", 0.0, 1, 2, 8.0, None),
        1: Node(None, None, None, None, 5.0, 0.5),
        2: Node("b", 1.0, 3, 4, 3.0, None),
        3: Node(None, None, None, None, 1.0, 4.0),
        4: Node("a", 0.1, 5, 6, 2.0, None),
        5: Node(None, None, None, None, 1.0, -1.0),
        6: Node(None, None, None, None, 1.0, 2.5),
    }
    return [t1, t2]


def _missing(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v))


def brute_force(tree, features, row) -> dict[str, float]:
    """Shapley values of one tree for one row by enumerating every feature subset; features
    outside a subset are averaged over the tree's covers."""
    def expected(node_id, known):
        node = tree[node_id]
        if node.is_leaf:
            return node.value
        if node.feature in known:
            v = row[node.feature]
            if _missing(v):
                go_left = tree[node.left].cover >= tree[node.right].cover
            else:
                go_left = v <= node.threshold
            return expected(node.left if go_left else node.right, known)
        lc, rc = tree[node.left].cover, tree[node.right].cover
        return (lc * expected(node.left, known) + rc * expected(node.right, known)) / node.cover

    m = len(features)
    out = {}
    for f in features:
        others = [g for g in features if g != f]
        total = 0.0
        for mask in range(1 << (m - 1)):
            s = {others[j] for j in range(m - 1) if mask >> j & 1}
            w = math.factorial(len(s)) * math.factorial(m - len(s) - 1) / math.factorial(m)
            total += w * (expected(0, s | {f}) - expected(0, s))
        out[f] = total
    return out


def brute_force_predict(tree, row) -> float:
    node = tree[0]
    while not node.is_leaf:
        v = row[node.feature]
        go_left = (tree[node.left].cover >= tree[node.right].cover) if _missing(v) \
            else v <= node.threshold
        node = tree[node.left if go_left else node.right]
    return node.value


# Rows on both sides of every threshold, exactly on thresholds, and with missing values.
ROWS = [
    {"a": 0.2, "b": 1.0, "c": -1.0},
    {"a": 0.5, "b": 2.0, "c": 0.0},
    {"a": 0.7, "b": 3.0, "c": 1.0},
    {"a": 0.9, "b": 0.5, "c": 2.0},
    {"a": float("nan"), "b": 1.5, "c": 0.5},
    {"a": 0.05, "b": None, "c": 3.0},
    {"a": None, "b": None, "c": None},
]


def _matrix(rows):
    return np.array([[np.nan if r[f] is None else r[f] for f in FEATURES] for r in rows],
                    dtype=float)


def test_attributions_equal_brute_force_shapley():
    forest = _forest()
    explainer = ForestExplainer(forest, FEATURES)
    phi = explainer.contributions(_matrix(ROWS))
    for i, row in enumerate(ROWS):
        want = {f: 0.0 for f in FEATURES}
        for tree in forest:
            for f, v in brute_force(tree, FEATURES, row).items():
                want[f] += v / len(forest)
        assert phi[i] == pytest.approx([want[f] for f in FEATURES], abs=1e-12)


def test_attributions_add_up_to_the_prediction():
    forest = _forest()
    explainer = ForestExplainer(forest, FEATURES)
    x = _matrix(ROWS)
    phi = explainer.contributions(x)
    want = [sum(brute_force_predict(t, r) for t in forest) / len(forest) for r in ROWS]
    assert ForestScorer(forest, FEATURES).predict(x) == pytest.approx(want, abs=1e-12)
    assert phi.sum(axis=1) + explainer.base_value == pytest.approx(want, abs=1e-12)


def test_attributions_of_a_path_with_many_features():
    """A chain that tests one more feature at each node: no table of all pass patterns fits."""
    features = [f"f{i}" for i in range(14)]
    chain = {}
    for i, f in enumerate(features):
        chain[2 * i] = Node(f, 0.5, 2 * i + 1, 2 * i + 2, 100.0 - 5 * i, None)
        chain[2 * i + 1] = Node(None, None, None, None, 5.0, float(i))
    chain[28] = Node(None, None, None, None, 30.0, 20.0)
    row = {f: float(i % 5 != 3) for i, f in enumerate(features)}
    got = ForestExplainer([chain], features).contributions(np.array([list(row.values())]))[0]
    want = brute_force(chain, features, row)
    assert got == pytest.approx([want[f] for f in features], abs=1e-9)


@pytest.mark.parametrize("change", [
    {"threshold": None}, {"left_child": None}, {"left_child": 9}, {"left_child": 2}, {"left_child": 0}])
def test_damaged_trees_are_named(change):
    leaf = {"feature": None, "threshold": None, "left_child": None, "right_child": None, "cover": 1.0}
    root = {"tree_id": 7, "node_id": 0, "feature": "a", "threshold": 0.5, "left_child": 1,
            "right_child": 2, "cover": 2.0, "value": None}
    leaves = [leaf | {"tree_id": 7, "node_id": i, "value": 1.0} for i in (1, 2)]
    assert len(forest_from_rows([root, *leaves])) == 1
    with pytest.raises(ValueError, match=r"\[7\]"):
        forest_from_rows([root | change, *leaves])


def test_spark_predictions_and_attributions(spark):
    forest = _forest()
    df = spark.createDataFrame(
        [(i, r["a"], r["b"], r["c"]) for i, r in enumerate(ROWS)],
        "row_id bigint, a double, b double, c double")
    pred = {r["row_id"]: r["prediction"]
            for r in FO.predict_with_forest(df, forest, FEATURES).collect()}
    shap = FO.attribute_rows(df, forest, FEATURES).collect()
    assert len(shap) == len(ROWS) * len(FEATURES)
    for i, row in enumerate(ROWS):
        want = sum(brute_force_predict(t, row) for t in forest) / len(forest)
        assert pred[i] == pytest.approx(want, abs=1e-12)
        mine = [s for s in shap if s["row_id"] == i]
        assert sum(s["contribution"] for s in mine) + mine[0]["base_value"] == \
            pytest.approx(want, abs=1e-9)


def test_stored_forest_attributions_add_up(spark):
    base = data_dir("sf0.001")
    forest = FO.load_forest(read_table(spark, base, "forest_nodes"))
    shap = FO.forest_nodes_tree_shap(spark, base)
    totals = shap.groupBy("row_id").agg(
        (F.sum("contribution") + F.first("base_value")).alias("total"),
        F.count(F.lit(1)).alias("n"))
    labelled = read_table(spark, base, "labelled_sales")
    pred = FO.predict_with_forest(labelled.dropDuplicates(["row_id"]), forest)
    joined = totals.join(pred, "row_id", "full").collect()
    assert joined and all(r["n"] == len(FO.FOREST_FEATURES) for r in joined)
    for r in joined:
        assert r["total"] == pytest.approx(r["prediction"], abs=1e-9)


def test_integrity_report_flags_broken_trees(spark):
    ddl = ("tree_id int, node_id int, feature string, threshold double, left_child int, "
           "right_child int, cover double, value double")
    nodes = spark.createDataFrame([
        # tree 0: sound
        (0, 0, "a", 0.5, 1, 2, 10.0, None), (0, 1, None, None, None, None, 4.0, 1.0),
        (0, 2, None, None, None, None, 6.0, 2.0),
        # tree 1: the children's covers do not add up to the parent's
        (1, 0, "a", 0.5, 1, 2, 10.0, None), (1, 1, None, None, None, None, 4.0, 1.0),
        (1, 2, None, None, None, None, 5.0, 2.0),
        # tree 2: node 3 is unreachable and a leaf has no value
        (2, 0, "b", 1.0, 1, 2, 3.0, None), (2, 1, None, None, None, None, 1.0, None),
        (2, 2, None, None, None, None, 2.0, 0.0), (2, 3, None, None, None, None, 1.0, 0.0),
        # tree 3: a child link points to a missing node
        (3, 0, "b", 1.0, 1, 9, 3.0, None), (3, 1, None, None, None, None, 1.0, 0.0),
    ], ddl)
    got = {r["tree_id"]: r for r in FO.integrity_report(nodes).collect()}
    assert got[0]["valid"] and got[0]["depth"] == 1 and got[0]["n_leaves"] == 2
    assert not got[1]["covers_add_up"] and not got[1]["valid"]
    assert not got[2]["reachable"] and not got[2]["leaves_valued"]
    assert not got[3]["reachable"] and not got[3]["valid"]


def test_stored_forest_is_sound(spark):
    report = FO.forest_integrity_report(spark, data_dir("sf0.001")).collect()
    assert report and all(r["valid"] for r in report)
