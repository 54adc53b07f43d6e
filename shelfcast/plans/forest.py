"""Jobs over a stored tree ensemble: scoring, per-row attributions, their summary and an
integrity report.

The ensemble is a model, not data: its node table is brought to the driver and shipped inside
the scoring and attribution functions to the executors, which work on Arrow batches of rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import schema as S
from shelfcast.functions.trees import ForestExplainer, ForestScorer, Tree, forest_from_rows
from shelfcast.operators.profiling import pearson
from shelfcast.operators.quantiles import quantiles_wide
from shelfcast.operators.ranking import row_number_within
from shelfcast.operators.tree_rows import chosen_features
from shelfcast.session import materialize, ship_library
from shelfcast.sources.tables import distinct_rows, nan_as_null, read_table

# The four inputs of the stored ensemble, in attribution order.
FOREST_FEATURES = [S.PRICE, S.VISIBILITY, S.WEIGHT, S.YEAR]

SHAP_DDL = "row_id bigint, feature string, value double, contribution double, base_value double"


def load_forest(nodes: DataFrame) -> list[Tree]:
    """The trees of a node table; a damaged one raises ValueError with the ids of its bad trees."""
    return forest_from_rows(nodes.collect())


def predict_with_forest(rows: DataFrame, forest: list[Tree],
                        features: list[str] = FOREST_FEATURES) -> DataFrame:
    """Mean leaf value per row: ``prediction`` on the log scale and ``predicted_sales`` =
    exp(prediction) - 1."""
    ship_library(rows.sparkSession)
    scorer = ForestScorer(forest, features)

    def score(batches):
        for pdf in batches:
            x = np.column_stack([pdf[f].to_numpy("float64", na_value=np.nan) for f in features])
            yield pd.DataFrame({S.ROW_ID: pdf[S.ROW_ID], "prediction": scorer.predict(x)})

    inputs = rows.select(S.ROW_ID, *[F.col(f).cast("double").alias(f) for f in features])
    return inputs.mapInPandas(score, f"{S.ROW_ID} bigint, prediction double").withColumn(
        "predicted_sales", F.expm1("prediction"))


def attribute_rows(rows: DataFrame, forest: list[Tree], features: list[str]) -> DataFrame:
    """``attribute_features`` of rows that have a column for each feature."""
    values = F.array(*[F.col(f).cast("double") for f in features])
    return attribute_features(rows.select(S.ROW_ID, values.alias("features")), forest, features)


def _used_features(forest: list[Tree], features: list[str]) -> tuple[ForestExplainer, np.ndarray]:
    """An explainer for the features that the forest splits on, and their places among all."""
    place = {f: i for i, f in enumerate(features)}
    used = sorted({place[n.feature] for tree in forest for n in tree.values() if not n.is_leaf})
    return ForestExplainer(forest, [features[i] for i in used]), np.array(used, np.int64)


def _with_ones(rows: DataFrame) -> DataFrame:
    return rows if "ones" in rows.columns else rows.withColumn("ones", F.array().cast("array<int>"))


def attribute_used_features(rows: DataFrame, forest: list[Tree], features: list[str]) -> DataFrame:
    """``row_id, features, ones`` and ``contributions``: the exact attributions of the features that the forest
    splits on, in the order of ``features``.

    Rows are processed in Arrow batches on the executors; each batch is a few NumPy gathers per leaf, so no
    row is handled in Python one at a time.
    """
    ship_library(rows.sparkSession)
    explainer, used = _used_features(forest, features)

    def explain(batches):
        for batch in batches:
            phi = explainer.contributions(chosen_features(batch.column(1), batch.column(2), used))
            offsets = np.arange(len(phi) + 1, dtype=np.int32) * len(used)
            found = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(phi.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, "contributions"])

    return _with_ones(rows).select(S.ROW_ID, "features", "ones").mapInArrow(
        explain, "row_id bigint, features array<double>, ones array<int>, contributions array<double>")


def one_row_per_feature(attributed: DataFrame, forest: list[Tree], features: list[str], only_used: bool = False) -> DataFrame:
    """``attribute_used_features`` as (row_id, feature, value, contribution, base_value). Features that the forest never
    splits on contribute 0, and are left out on request."""
    explainer, used = _used_features(forest, features)
    places = {int(p): i for i, p in enumerate(used)}
    listed = [(p, f, places.get(p)) for p, f in enumerate(features) if not only_used or p in places]
    table = attributed.sparkSession.createDataFrame(listed, "place int, feature string, at int")
    given = F.size("features")
    value = F.when(F.col("place") < given, F.get("features", F.col("place"))).otherwise(
        F.array_contains("ones", F.col("place") - given).cast("double"))
    return attributed.crossJoin(F.broadcast(table)).select(
        S.ROW_ID, "feature", value.alias("value"), F.coalesce(F.get("contributions", F.col("at")), F.lit(0.0)).alias("contribution"),
        F.lit(explainer.base_value).alias("base_value"))


def attribute_features(rows: DataFrame, forest: list[Tree], features: list[str]) -> DataFrame:
    """(row_id, feature, value, contribution, base_value): exact attributions of rows with a ``features`` array,
    over all features."""
    return one_row_per_feature(attribute_used_features(rows, forest, features), forest, features)


def attribution_means(rows: DataFrame, forest: list[Tree], features: list[str], by: str) -> DataFrame:
    """For each value of the text column ``by`` and each feature: ``n_rows``, ``mean_abs`` and ``mean_contribution``.

    Every batch is summed where it is attributed, so only sums are shuffled. A null value is a group too.
    """
    ship_library(rows.sparkSession)
    explainer, used = _used_features(forest, features)
    names = np.array([features[i] for i in used], object)

    def add_up(batches):
        for batch in batches:
            groups, values = pd.factorize(batch.column(0).to_pandas(), use_na_sentinel=False)
            phi = explainer.contributions(chosen_features(batch.column(1), batch.column(2), used))
            member = (groups == np.arange(len(values))[:, None]).astype(float)
            yield pa.RecordBatch.from_pandas(pd.DataFrame({
                by: np.repeat(np.array([None if pd.isna(v) else v for v in values], object), len(used)), "feature": np.tile(names, len(values)),
                "sum_abs": (member @ np.abs(phi)).ravel(), "total": (member @ phi).ravel()}), pa.schema(
                    [(by, pa.string()), ("feature", pa.string()), ("sum_abs", pa.float64()), ("total", pa.float64())]), preserve_index=False)

    sums = _with_ones(rows).select(by, "features", "ones").mapInArrow(add_up, f"{by} string, feature string, sum_abs double, total double").groupBy(
        by, "feature").agg(F.sum("sum_abs").alias("sum_abs"), F.sum("total").alias("total"))
    groups = rows.groupBy(by).agg(F.count(F.lit(1)).alias("n_rows")).withColumn("feature", F.explode(F.lit(features)))
    same = groups[by].eqNullSafe(sums[by]) & (groups["feature"] == sums["feature"])
    mean = lambda c: F.coalesce(F.col(c) / F.col("n_rows"), F.lit(0.0))
    return groups.join(sums, same, "left").select(groups[by], groups["feature"], "n_rows", mean("sum_abs").alias("mean_abs"), mean("total").alias("mean_contribution"))


def shap_summary(shap: DataFrame, top: int = 20) -> DataFrame:
    """Features ranked by mean absolute attribution, with quantiles and the correlation of
    value with attribution."""
    value = nan_as_null("value")
    stats = shap.groupBy("feature").agg(
        F.avg(F.abs("contribution")).alias("mean_abs"),
        F.avg("contribution").alias("mean_contribution"),
        pearson(value, F.col("contribution")).alias("value_correlation"))
    q = quantiles_wide(shap, ["feature"], "contribution", [0.05, 0.5, 0.95],
                       ["p05", "p50", "p95"]).drop("n")
    out = stats.join(q, "feature", "left")
    ranked = row_number_within(out, [], [F.desc("mean_abs"), F.asc("feature")])
    return ranked.where(F.col("rank") <= top).select(
        "feature", "mean_abs", "mean_contribution", "p05", "p50", "p95", "value_correlation",
        "rank")


INTEGRITY_DDL = ("tree_id int, n_nodes int, n_leaves int, depth int, reachable boolean, "
                 "covers_add_up boolean, leaves_valued boolean, valid boolean")


def _check_tree(pdf: pd.DataFrame) -> pd.DataFrame:
    """Shape, reachability, cover and leaf checks of one tree's nodes."""
    tree_id = int(pdf["tree_id"].iloc[0])
    ids = set(int(i) for i in pdf["node_id"])
    by_id = {int(r.node_id): r for r in pdf.itertuples(index=False)}
    leaf = pdf["feature"].isna()
    leaves_valued = bool((leaf == pdf["value"].notna()).all())
    links_ok = True
    seen: dict[int, int] = {}
    depth = 0
    frontier = [(0, 0)] if 0 in ids else []
    links_ok = 0 in ids
    while frontier:
        nxt = []
        for node_id, d in frontier:
            seen[node_id] = seen.get(node_id, 0) + 1
            if seen[node_id] > 1:
                continue
            depth = max(depth, d)
            r = by_id[node_id]
            if isinstance(r.feature, str):
                for child in (r.left_child, r.right_child):
                    if pd.isna(child) or int(child) not in ids:
                        links_ok = False
                    else:
                        nxt.append((int(child), d + 1))
        frontier = nxt
    reachable = links_ok and len(seen) == len(ids) and all(c == 1 for c in seen.values())
    covers = True
    for r in by_id.values():
        if isinstance(r.feature, str):
            kids = [by_id.get(int(c)) for c in (r.left_child, r.right_child) if not pd.isna(c)]
            if len(kids) != 2 or any(k is None for k in kids):
                covers = False
                continue
            total = kids[0].cover + kids[1].cover
            if abs(r.cover - total) > 1e-9 * max(abs(r.cover), abs(total), 1e-300):
                covers = False
    return pd.DataFrame([{
        "tree_id": tree_id, "n_nodes": len(pdf), "n_leaves": int(leaf.sum()), "depth": depth,
        "reachable": reachable, "covers_add_up": covers, "leaves_valued": leaves_valued,
        "valid": reachable and covers and leaves_valued}])


def integrity_report(nodes: DataFrame) -> DataFrame:
    """One row of checks per tree; each tree's nodes are checked together in one task."""
    ship_library(nodes.sparkSession)
    cols = nodes.select("tree_id", "node_id", "feature", "left_child", "right_child", "cover",
                        "value")
    return cols.groupBy("tree_id").applyInPandas(_check_tree, INTEGRITY_DDL)


# ---- jobs over the stored tables --------------------------------------------------------

def forest_nodes_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of every unlabelled row under the stored ensemble."""
    forest = load_forest(read_table(spark, base_dir, "forest_nodes"))
    rows = read_table(spark, base_dir, S.UNLABELLED_TABLE)
    return predict_with_forest(rows, forest)


def forest_nodes_tree_shap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact attributions of the stored ensemble on each labelled row."""
    forest = load_forest(read_table(spark, base_dir, "forest_nodes"))
    rows = distinct_rows(read_table(spark, base_dir, S.LABELLED_TABLE), FOREST_FEATURES)
    return attribute_rows(rows, forest, FOREST_FEATURES)


def forest_nodes_shap_summary(spark: SparkSession, base_dir: str, top: int = 20) -> DataFrame:
    """The stored ensemble's features ranked by mean absolute attribution."""
    return shap_summary(materialize(forest_nodes_tree_shap(spark, base_dir), "attributions"), top)


def forest_integrity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-tree validation of the stored ensemble."""
    return integrity_report(read_table(spark, base_dir, "forest_nodes"))


_FEATURE_VALUE_SQL = (
    "CASE n.feature WHEN 'Item_MRP' THEN u.Item_MRP WHEN 'Item_Visibility' THEN u.Item_Visibility "
    "WHEN 'Item_Weight' THEN u.Item_Weight "
    "WHEN 'Outlet_Establishment_Year' THEN CAST(u.Outlet_Establishment_Year AS DOUBLE) END")

# Routes every unlabelled row down every stored tree with a recursive walk over the nodes.
FOREST_NODES_PREDICT_SQL = (
    "WITH RECURSIVE walk AS (SELECT u.row_id, t.tree_id, 0 AS node_id FROM unlabelled_sales u "
    "CROSS JOIN (SELECT DISTINCT tree_id FROM forest_nodes) t UNION ALL "
    "SELECT w.row_id, w.tree_id, CASE WHEN x.v IS NULL OR CAST(x.v AS VARCHAR) = 'nan' THEN "
    "(CASE WHEN lc.cover >= rc.cover THEN n.left_child ELSE n.right_child END) "
    "WHEN x.v <= n.threshold THEN n.left_child ELSE n.right_child END "
    "FROM walk w JOIN forest_nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id "
    "JOIN unlabelled_sales u ON u.row_id = w.row_id "
    "JOIN forest_nodes lc ON lc.tree_id = n.tree_id AND lc.node_id = n.left_child "
    "JOIN forest_nodes rc ON rc.tree_id = n.tree_id AND rc.node_id = n.right_child "
    f"CROSS JOIN LATERAL (SELECT {_FEATURE_VALUE_SQL} AS v) x "
    "WHERE n.feature IS NOT NULL) "
    "SELECT w.row_id, avg(n.value) AS prediction, exp(avg(n.value)) - 1 AS predicted_sales "
    "FROM walk w JOIN forest_nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id "
    "WHERE n.feature IS NULL GROUP BY w.row_id")
