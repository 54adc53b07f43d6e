"""Model jobs: holdout split, linear, forest and boosted regressors of log sales, their
metrics and comparison, and the saved model (fitted preparation state plus forest).

All fits run on executors: least squares as a tree of per-partition QR factorisations, forests and
boosted trees from sums per node and bin. Only coefficients, trees and metrics reach the driver.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast import schema as S
from shelfcast.functions import features as FX
from shelfcast.functions.trees import Tree
from shelfcast.operators.boosting import Boosting, fit_boosted_trees
from shelfcast.operators.forests import NODES_DDL, ForestSetting, grow_forest
from shelfcast.operators.joins import attach
from shelfcast.operators.ranking import row_number_within
from shelfcast.operators.tree_rows import batch_cells, batch_matrix, of_complete, scored_by
from shelfcast.plans.forest import load_forest
from shelfcast.plans.preparation import (BASE_FEATURES, ONE_HOT_COLUMNS, PreparationState, fitted_state,
                                          prepare_short, session_key, written_labelled_rows)
from shelfcast.session import materialize, scratch_path, ship_library
from shelfcast.sources.tables import unlabelled_rows

SPLIT_SEED = 0
MODEL_SEED = 42
TEST_SIZE = 0.2

# Hash buckets used to place the exact test/train boundary without a global sort.
_BUCKET_BITS = 20


def complete_features(col: str = "features") -> Column:
    """True when the feature array has no null element."""
    return F.forall(F.col(col), lambda x: x.isNotNull())


def usable(rows: DataFrame) -> DataFrame:
    """Rows with a label and a complete feature array."""
    return rows.where(F.col("label").isNotNull() & complete_features())


def holdout_split(rows: DataFrame, test_size: float = TEST_SIZE, seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``split``: exactly ceil(test_size * n) rows are 'test', the rest 'train'.

    Rows are ordered by a seeded 64-bit hash of row_id (ties by row_id), which is unrelated
    to row order, outlet or month. Counting rows per hash bucket finds the bucket holding
    the boundary; only that bucket's few rows are ranked, so no global sort is needed.
    """
    h = F.xxhash64(F.lit(seed), F.col(S.ROW_ID))
    rows = rows.withColumn("__h", h).withColumn("__b", F.shiftright("__h", 64 - _BUCKET_BITS))
    counts = rows.groupBy("__b").agg(F.count(F.lit(1)).alias("__c")).cache()
    n = counts.agg(F.sum("__c")).first()[0] or 0
    target = math.ceil(test_size * n)
    if target == 0:
        return rows.withColumn("split", F.lit("train")).drop("__h", "__b")
    # At most 2^20 bucket rows: a single ordered window over them is cheap.
    cum = counts.withColumn("__cum", F.sum("__c").over(
        Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, 0)))
    edge = cum.where(F.col("__cum") >= target).orderBy("__b").first()
    boundary, need = edge["__b"], target - (edge["__cum"] - edge["__c"])
    inside = (rows.where(F.col("__b") == boundary)
              .withColumn("__r", F.row_number().over(Window.orderBy("__h", S.ROW_ID)))
              .where(F.col("__r") <= need).select(S.ROW_ID, F.lit(True).alias("__in")))
    out = attach(rows, inside, [S.ROW_ID])
    is_test = (F.col("__b") < boundary) | ((F.col("__b") == boundary) & F.col("__in").isNotNull())
    return out.withColumn("split", F.when(is_test, "test").otherwise("train")).drop(
        "__h", "__b", "__in")


# ---- least squares ----------------------------------------------------------------------

def _qr_r(block: np.ndarray) -> np.ndarray:
    if block.shape[0] == 0:
        return np.zeros((0, block.shape[1]))
    return np.linalg.qr(block, mode="r")


# Indicators of which a row has at most one: the place of the first among all features, and their number.
Exclusive = tuple[int, int]


def _design(batch: pa.RecordBatch, n_features: int, apart: Exclusive) -> tuple[np.ndarray, np.ndarray]:
    """Features and label of each row without the indicators ``apart``, and the one of those that it has (or -1)."""
    x = batch_matrix(batch.column("features"))
    group = np.full(len(x), -1)
    if "ones" in batch.schema.names:
        row, place = batch_cells(batch.column("ones"))
        first, size = apart[0] - x.shape[1], apart[1]
        own = (place >= first) & (place < first + size)
        group[row[own]] = place[own] - first
        rest = np.zeros((len(x), n_features - x.shape[1] - size))
        rest[row[~own], np.where(place < first, place, place - size)[~own]] = 1.0
        x = np.column_stack([x, rest])
    return np.column_stack([x, batch.column("label").to_numpy()]), group


def fit_least_squares(train: DataFrame, n_features: int, apart: Exclusive = (0, 0)) -> tuple[np.ndarray, float]:
    """Ordinary least squares of label on features with an intercept, no penalty.

    The indicators ``apart`` and the intercept are solved by group: with the group's means taken off
    features and label, the other coefficients follow without them, and each group's level from its
    means. So the cost doesn't grow with the square of their number. Each partition reduces its rows to the R factor of a QR
    factorisation; R factors are stacked and reduced again in groups until few remain, and the
    driver solves the small triangular system with a rank-revealing least-squares solve
    (minimum-norm, so exactly collinear features leave the fitted values unchanged).
    """
    width = n_features - apart[1] + 1
    ddl = "r array<double>"
    ship_library(train.sparkSession)
    train = train.select("features", "label", *(["ones"] if "ones" in train.columns else []))

    def add_up(batches):
        sums, counts = np.zeros((apart[1] + 1, width)), np.zeros(apart[1] + 1, np.int64)
        for batch in batches:
            x, group = _design(batch, n_features, apart)
            np.add.at(sums, group + 1, x)
            np.add.at(counts, group + 1, 1)
        there = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(counts[there]), *map(pa.array, sums[there].T)], ["g", "n", *names])

    names = [f"s{i}" for i in range(width)]
    found = train.mapInArrow(add_up, "g long, n long, " + ", ".join(f"{c} double" for c in names)).groupBy("g").agg(
        F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in names]).toPandas()
    n, means = int(found["n"].sum()), np.zeros((apart[1] + 1, width))
    means[found["g"]] = found[names].to_numpy() / found[["n"]].to_numpy()

    def partition_r(batches):
        r = np.zeros((0, width))
        for batch in batches:
            x, group = _design(batch, n_features, apart)
            r = _qr_r(np.vstack([r, x - means[group + 1]]))
        yield pa.RecordBatch.from_arrays([pa.array(list(r), pa.list_(pa.float64()))], ["r"])

    def combine(batches):
        stacked = [np.stack(pdf["r"].to_numpy()) for pdf in batches if len(pdf)]
        r = _qr_r(np.vstack(stacked)) if stacked else np.zeros((0, width))
        yield pd.DataFrame({"r": list(r)})

    factors = train.mapInArrow(partition_r, ddl)
    parts = factors.rdd.getNumPartitions()
    while parts > 16:
        parts = max(1, parts // 16)
        factors = factors.repartition(parts).mapInPandas(combine, ddl)
    rows = factors.collect()
    r = _qr_r(np.array([row["r"] for row in rows])) if rows else np.zeros((0, width))
    rcond = np.finfo(float).eps * max(n, width)
    beta, *_ = np.linalg.lstsq(r[:, :-1], r[:, -1], rcond=rcond)
    level = means[:, -1] - means[:, :-1] @ beta
    there = np.isin(np.arange(len(level)), found["g"])
    intercept = float(level[0]) if there[0] else 0.0
    own = np.where(there, level - intercept, 0.0)[1:]
    return np.concatenate([beta[:apart[0]], own, beta[apart[0]:]]), intercept


def linear_prediction(coef: np.ndarray, intercept: float) -> Column:
    """features . coef + intercept."""
    def predict(x: pa.Array, ones: pa.Array) -> np.ndarray:
        given = batch_matrix(x)
        row, place = batch_cells(ones)
        return given @ coef[:given.shape[1]] + np.bincount(row, coef[given.shape[1] + place], len(given)) + intercept

    return of_complete(predict, ones="ones")


# ---- tree models ------------------------------------------------------------------------

# 200 trees of depth 5, all features at each split.
BASELINE_FOREST = ForestSetting(200, 5)
# The final model: 300 trees of depth 5, at least 5 rows to split and 4 in a leaf.
TUNED_FOREST = ForestSetting(300, 5, min_split=5, min_leaf=4)

# 100 rounds at rate 0.1, at most 31 leaves, at least 20 rows in each.
BOOSTED_LEAFWISE = Boosting(rounds=100, rate=0.1, max_leaves=31, min_rows=20)
# 100 rounds at rate 0.3, depth 6, an L2 penalty of 1 on leaf values.
BOOSTED_DEPTHWISE = Boosting(rounds=100, rate=0.3, max_depth=6, l2=1.0)


def fit_forest(train: DataFrame, setting: ForestSetting, state: PreparationState) -> list[Tree]:
    """The trees of a forest grown on short feature rows. They depend on the rows alone, not on their order or the cluster."""
    return load_forest(grow_forest(train, setting, MODEL_SEED, [n for n, _ in state.feature_names()]))


# ---- metrics ----------------------------------------------------------------------------

def regression_metrics(predictions: DataFrame, keys: list[str]) -> DataFrame:
    """n, R-squared and RMSE of prediction against label per group, in one pass."""
    rows = predictions.where(F.col("label").isNotNull() & F.col("prediction").isNotNull())
    err = F.col("label") - F.col("prediction")
    agg = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum(err * err).alias("__sse"),
                                  F.var_pop("label").alias("__var"))
    sst = F.col("__var") * F.col("n")
    return agg.select(*keys, "n",
                      F.when(sst > 0, 1 - F.col("__sse") / sst).alias("r2"),
                      F.sqrt(F.col("__sse") / F.col("n")).alias("rmse"))


# ---- the labelled table, prepared and split ---------------------------------------------

_PREPARED: dict[tuple, DataFrame] = {}


def split_training_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable training feature rows with their holdout split, computed once per session and
    cached because every model job reads them."""
    key = session_key(spark, base_dir)
    if key not in _PREPARED:
        state = fitted_state(spark, base_dir)
        _PREPARED[key] = holdout_split(learnable_rows(state, written_labelled_rows(spark, base_dir))).cache()
    return _PREPARED[key]


def learnable_rows(state: PreparationState, labelled: DataFrame) -> DataFrame:
    """Short feature rows with a label and all features, written once.

    Rows of an outlet lie together, so most sums for its indicator come from one task.
    """
    rows = prepare_short(state, labelled).withColumn("label", FX.log_label(S.SALES))
    return materialize(usable(rows).select(S.ROW_ID, "features", "ones", "label", S.OUTLET).repartitionByRange(S.OUTLET, S.ROW_ID).drop(S.OUTLET), "features")


_FORESTS = {"forest_baseline": BASELINE_FOREST, "forest": TUNED_FOREST}
_BOOSTED = {"boosted_leafwise": BOOSTED_LEAFWISE, "boosted_depthwise": BOOSTED_DEPTHWISE}

_MODELS: dict[tuple, object] = {}


def fitted_model(spark: SparkSession, base_dir: str, name: str):
    """Model ``name`` fitted on the 'train' rows of ``base_dir``: (coefficients, intercept)
    for 'linear', ``BoostedTrees`` for the boosted ones, else a forest's trees. Fits are deterministic for a table and seed, so
    each is made once per session and shared by every job that needs it."""
    key = (*session_key(spark, base_dir), name)
    if key not in _MODELS:
        train = split_training_rows(spark, base_dir).where(F.col("split") == "train")
        state = fitted_state(spark, base_dir)
        if name == "linear":
            sizes = {c: len(state.levels[c][1:]) for c in ONE_HOT_COLUMNS}
            _MODELS[key] = fit_least_squares(train, len(state.feature_names()), (len(BASE_FEATURES) + sizes[S.ITEM_TYPE], sizes[S.OUTLET]))
        elif name in _BOOSTED:
            _MODELS[key] = fit_boosted_trees(train, _BOOSTED[name], S.ROW_ID, indicators=len(state.indicator_names()))
        else:
            _MODELS[key] = fit_forest(train, _FORESTS[name], state)
    return _MODELS[key]


def fit_and_predict(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Fit model ``name`` on the 'train' rows and predict every row (row_id, split,
    prediction, label)."""
    rows = split_training_rows(spark, base_dir)
    model = fitted_model(spark, base_dir, name)
    if name == "linear":
        prediction = linear_prediction(*model)
    elif name in _BOOSTED:
        prediction = model.prediction(ones="ones")
    else:
        prediction = SalesModel(fitted_state(spark, base_dir), model).prediction()
    return rows.select(S.ROW_ID, "split", prediction.alias("prediction"), "label")


def _model_job(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return fit_and_predict(spark, base_dir, name).select(S.ROW_ID, "split", "prediction")


def holdout_split_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The split of every usable labelled feature row."""
    return split_training_rows(spark, base_dir).select(S.ROW_ID, "split")


def fit_linear_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares predictions of log sales for both splits."""
    return _model_job(spark, base_dir, "linear")


def fit_forest_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Baseline forest predictions of log sales for both splits."""
    return _model_job(spark, base_dir, "forest_baseline")


def fit_tuned_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tuned forest predictions of log sales for both splits."""
    return _model_job(spark, base_dir, "forest")


def fit_boosted_leafwise(spark: SparkSession, base_dir: str) -> DataFrame:
    return _model_job(spark, base_dir, "boosted_leafwise")


def fit_boosted_depthwise(spark: SparkSession, base_dir: str) -> DataFrame:
    return _model_job(spark, base_dir, "boosted_depthwise")


COMPARED_MODELS = ["linear", "forest", "boosted_leafwise", "boosted_depthwise"]


def _all_predictions(spark: SparkSession, base_dir: str, names: list[str]) -> DataFrame:
    out = None
    for name in names:
        p = fit_and_predict(spark, base_dir, name).withColumn("model", F.lit(name))
        out = p if out is None else out.unionByName(p)
    return out


def regression_metrics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """R-squared and RMSE per model and split."""
    preds = _all_predictions(spark, base_dir, COMPARED_MODELS + ["forest_baseline"])
    return regression_metrics(preds, ["model", "split"]).select(
        "model", "split", "n", "r2", "rmse")


def compare_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four models on one split, ranked by held-out R-squared."""
    m = regression_metrics(_all_predictions(spark, base_dir, COMPARED_MODELS),
                           ["model", "split"])
    wide = m.groupBy("model").agg(
        F.max(F.when(F.col("split") == "train", F.col("r2"))).alias("train_r2"),
        F.max(F.when(F.col("split") == "test", F.col("r2"))).alias("test_r2"),
        F.max(F.when(F.col("split") == "test", F.col("rmse"))).alias("test_rmse"))
    return row_number_within(wide, [], [F.desc_nulls_last("test_r2"), F.asc("model")]).select(
        "model", "train_r2", "test_r2", "test_rmse", "rank")


# ---- the saved model --------------------------------------------------------------------

class SalesModel:
    """Fitted preparation state and forest, saved together in one folder."""

    def __init__(self, state: PreparationState, forest: list[Tree]):
        self.state = state
        self.forest = forest

    def save(self, spark: SparkSession, path: str) -> None:
        self.state.to_table(spark).write.mode("overwrite").parquet(f"{path}/state")
        nodes = [(t, i, n.feature, n.threshold, n.left, n.right, n.cover, n.value) for t, tree in enumerate(self.forest) for i, n in tree.items()]
        spark.createDataFrame(nodes, NODES_DDL).coalesce(1).write.mode("overwrite").parquet(f"{path}/forest")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SalesModel":
        state = PreparationState.from_table(spark.read.parquet(f"{path}/state"))
        return cls(state, load_forest(spark.read.parquet(f"{path}/forest")))

    def prediction(self) -> Column:
        """The prediction (log scale) for a short feature row; null where a feature is null."""
        return scored_by(self.forest, [n for n, _ in self.state.feature_names()], ones="ones")

    def predict_features(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction`` to short feature rows."""
        ship_library(rows.sparkSession)
        return rows.withColumn("prediction", self.prediction())

    def score(self, rows: DataFrame, stats: str = "fitted") -> DataFrame:
        """Prepare raw rows with the saved state and predict log sales."""
        return self.predict_features(prepare_short(self.state, rows, stats))


_SAVED: dict[tuple, str] = {}


def train_and_save(spark: SparkSession, base_dir: str, path: str | None = None) -> tuple[str, DataFrame]:
    """Fit the tuned forest on the 'train' rows, save it with the preparation state and its metrics
    per split, and return the path and the metrics."""
    path = path or scratch_path(spark, "sales-model")
    rows = split_training_rows(spark, base_dir)
    forest = fitted_model(spark, base_dir, "forest")
    SalesModel(fitted_state(spark, base_dir), forest).save(spark, path)
    loaded = SalesModel.load(spark, path)
    preds = loaded.predict_features(rows)
    metrics = regression_metrics(preds.withColumn("model", F.lit("forest")), ["model", "split"])
    metrics.select("model", "split", "n", "r2", "rmse").write.mode("overwrite").parquet(f"{path}/metrics")
    _SAVED[session_key(spark, base_dir)] = path
    return path, spark.read.parquet(f"{path}/metrics")


def train_and_save_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training job: metrics per split of the saved tuned forest."""
    return train_and_save(spark, base_dir)[1]


def saved_model_path(spark: SparkSession, base_dir: str) -> str:
    """Path of the model trained on ``base_dir`` in this session, training it if needed."""
    key = session_key(spark, base_dir)
    if key not in _SAVED:
        train_and_save(spark, base_dir)
    return _SAVED[key]


PREDICTIONS_DDL = "row_id bigint, Item_Identifier string, Outlet_Identifier string, " \
                  "Item_Outlet_Sales double"


# Read back as null: an unquoted empty field is null, while the writer quotes every empty
# text (""), so null and empty text stay apart. A text equal to this marker would read as
# null; it is a NUL character, which text columns do not carry.
_CSV_NULL_MARKER = "\u0000"


def write_predictions_csv(df: DataFrame, path: str, overwrite: bool = True) -> None:
    """CSV with a header, one file per partition, row_id first. Nulls are written as an
    unquoted empty field and empty text as "", fields are quoted where needed, and leading
    or trailing spaces are kept. Without ``overwrite`` an existing folder makes the write
    fail."""
    (df.select(S.ROW_ID, S.ITEM, S.OUTLET, S.SALES).write
     .mode("overwrite" if overwrite else "errorifexists")
     .option("header", True).option("escape", '"').option("quoteAll", False)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_predictions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read prediction files back with the fixed schema, binding columns by header."""
    return (spark.read.schema(PREDICTIONS_DDL).option("header", True)
            .option("enforceSchema", False).option("escape", '"').option("multiLine", True)
            .option("nullValue", _CSV_NULL_MARKER).option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def score_table(model: SalesModel, rows: DataFrame) -> DataFrame:
    """Predicted sales on the raw scale for each row: exp(log prediction) - 1."""
    scored = model.score(rows)
    return scored.select(S.ROW_ID, S.ITEM, S.OUTLET,
                         FX.unlog("prediction").alias(S.SALES))


def score_unlabelled_sales(spark: SparkSession, base_dir: str, model_path: str | None = None,
                           out_path: str | None = None) -> DataFrame:
    """Scoring job: load the saved model, score the unlabelled rows, write the predictions
    as CSV (overwriting a previous run) and return the file read back."""
    model = SalesModel.load(spark, model_path or saved_model_path(spark, base_dir))
    out_path = out_path or scratch_path(spark, "predictions")
    write_predictions_csv(score_table(model, unlabelled_rows(spark, base_dir)), out_path)
    return read_predictions_csv(spark, out_path)


def model_save_load_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predictions of the model before saving and after loading it back in a session of its own,
    per unlabelled row."""
    forest = fitted_model(spark, base_dir, "forest")
    before = SalesModel(fitted_state(spark, base_dir), forest)
    path = scratch_path(spark, "sales-model")
    before.save(spark, path)
    fresh = spark.newSession()
    after = SalesModel.load(fresh, path).score(unlabelled_rows(fresh, base_dir))
    loaded_path = scratch_path(spark, "loaded-predictions")
    after.select(S.ROW_ID, F.col("prediction").alias("prediction_loaded")).write.parquet(loaded_path)
    saved = before.score(unlabelled_rows(spark, base_dir)).select(
        S.ROW_ID, F.col("prediction").alias("prediction_saved"))
    return saved.join(spark.read.parquet(loaded_path), S.ROW_ID)


def csv_roundtrip(spark: SparkSession, predictions: DataFrame, path: str) -> DataFrame:
    """Write prediction rows to a new CSV folder (failing if it exists) and read them back."""
    write_predictions_csv(predictions, path, overwrite=False)
    return read_predictions_csv(spark, path)


def predictions_csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """The saved model's predictions for the unlabelled rows, written as CSV and read back."""
    model = SalesModel.load(spark, saved_model_path(spark, base_dir))
    scored = score_table(model, unlabelled_rows(spark, base_dir))
    return csv_roundtrip(spark, scored, scratch_path(spark, "predictions"))
