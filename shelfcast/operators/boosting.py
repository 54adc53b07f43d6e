"""Gradient-boosted regression trees for squared error, with the rate and the leaf penalty on every tree.

Trees grow level by level: the residuals are added up by node, feature and bin, and each node's best split
follows from these sums. A leaf's value is its sum of residuals over its rows plus the penalty, times the rate.

The binned rows stay in the executors' memory in blocks (see ``boosting_blocks``), as there are hundreds of short
passes. Where a level's sums are too many to meet on the driver, each pass chooses its splits on the executors
instead. Both ways give the same trees.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.growing import NONE, UNIT, Bins, GrownTree, Rules, Splits, leaves_reached
from shelfcast.functions.trees import Tree
from shelfcast.operators.boosting_blocks import RowBlocks
from shelfcast.operators.tree_rows import batch_cells, bin_rows, find_splits, learn_bins, scored_by
from shelfcast.session import ship_library, temporary_tables

MOST_SUMS = 1 << 22  # pairs of node and cell whose sums may meet on the driver
REFRESH = 10  # trees after which the residuals are written anew, instead of being worked out in each pass


@dataclass(frozen=True)
class Boosting:
    """Settings of a fit. Without ``max_leaves`` or ``max_depth`` that limit is off."""

    rounds: int = 100
    rate: float = 0.1
    max_leaves: int | None = None
    max_depth: int | None = None
    min_rows: int = 1
    l2: float = 0.0
    max_bins: int = 255

    @property
    def widest_level(self) -> float:
        """The most nodes that are open at once."""
        return min(math.inf if self.max_leaves is None else self.max_leaves, math.inf if self.max_depth is None else 2.0 ** max(self.max_depth - 1, 0))


@dataclass
class BoostedTrees:
    """The mean label and the trees, whose leaf values are added to it. Features go by their position."""

    base: float
    trees: list[Tree]
    n_features: int

    def prediction(self, features: str = "features", ones: str | None = None) -> Column:
        """The predicted label of an array of features; null without one, or where one of them is null.

        ``ones`` is the column with the places of the indicators that are 1, if indicators follow the features.
        """
        return scored_by(self.trees, [str(i) for i in range(self.n_features)], features, ones, self.base, len(self.trees))


def _residuals(batch: pa.RecordBatch, bins: Bins, latest: list[tuple[GrownTree, np.ndarray]], tree: GrownTree) -> tuple[np.ndarray, np.ndarray]:
    """What is left of the labels after the latest trees, and the node of ``tree`` that each row has reached."""
    left = batch.column("label").to_numpy().copy()
    *leaves, node = leaves_reached(bins, [*(t for t, _ in latest), tree], len(left), *batch_cells(batch.column("cells")))
    for (_, values), leaf in zip(latest, leaves):
        left -= values[leaf]
    return left, node


def _refreshed(rows: DataFrame, bins: Bins, trees: list) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(1, "label", pa.array(_residuals(batch, bins, trees, GrownTree())[0]))

    return rows.mapInArrow(run, rows.schema)


def _grow(s: Boosting, find: Callable[[GrownTree, np.ndarray], Splits]) -> GrownTree:
    """One tree from the splits that ``find`` gives for its open nodes. Where the leaves run out, the splits of a level that gain most are made."""
    tree, open_nodes, leaves = GrownTree(), np.zeros(1, np.int64), 1
    while len(open_nodes):
        found = find(tree, open_nodes)
        can = np.flatnonzero(found.feature != NONE)
        if s.max_depth is not None:
            can = can[tree.depth[open_nodes[can]] < s.max_depth]
        if s.max_leaves is not None:
            can = np.sort(can[np.lexsort((can, -found.gain[can]))][:s.max_leaves - leaves])
        new = tree.learn(open_nodes, found, can)
        leaves += len(can)
        full = leaves == s.max_leaves or len(new) and tree.depth[new[0]] == s.max_depth
        open_nodes = new[:0] if full else new
    return tree


def _leaf_values(s: Boosting, tree: GrownTree) -> np.ndarray:
    return np.rint(s.rate * tree.total / (tree.n + s.l2)).astype(np.int64)


def _grow_in_blocks(binned: DataFrame, n_rows: int, bins: Bins, indicators: int, s: Boosting) -> list[GrownTree]:
    """All trees, each level from sums over rows held in memory."""
    trees = []
    with RowBlocks(binned, n_rows, bins, indicators, Rules(s.min_rows, s.l2)) as blocks:
        for done in range(1, s.rounds + 1):
            trees.append(_grow(s, blocks.find_splits))
            if done < s.rounds:
                blocks.take_off(trees[-1], _leaf_values(s, trees[-1]))
    return trees


def _grow_in_passes(binned: DataFrame, bins: Bins, s: Boosting, write: Callable) -> list[GrownTree]:
    """All trees, each level from a pass over the rows."""
    rules, binned = Rules(s.min_rows, s.l2), binned.cache()
    trees, latest, one_part = [], [], binned.rdd.getNumPartitions() == 1

    def find(tree: GrownTree, open_nodes: np.ndarray) -> Splits:
        def place(batch: pa.RecordBatch, latest=latest) -> list:
            at = np.full(len(tree.left), NONE)
            at[open_nodes] = np.arange(len(open_nodes))
            left, node = _residuals(batch, bins, latest, tree)
            return [(at[node], np.ones(len(node), np.int64), left)]

        return find_splits(binned, bins, rules, tree.key[open_nodes], place, one_part)

    for done in range(1, s.rounds + 1):
        trees.append(_grow(s, find))
        latest.append((trees[-1], _leaf_values(s, trees[-1])))
        if len(latest) == REFRESH and done < s.rounds:
            fresh = write(_refreshed(binned, bins, latest), "boosting-rows").cache()
            binned.unpersist()
            binned, latest, one_part = fresh, [], fresh.rdd.getNumPartitions() == 1
    binned.unpersist()
    return trees


def fit_boosted_trees(rows: DataFrame, settings: Boosting, id_col: str, label: str = "label", features: str = "features", indicators: int = 0) -> BoostedTrees:
    """Fit ``settings.rounds`` trees to the rows that have a label and all features.

    Labels are rounded to millionths, and all sums are of whole numbers, so a fit depends neither on the
    order of the rows nor on the cluster. Repeated rows count as often as they occur. Without rows the model
    predicts 0. Where ``indicators`` follow the features, rows have a column ``ones``. Tables written on the way are deleted at the end.
    """
    ship_library(rows.sparkSession)
    rows = rows.where(F.col(label).isNotNull() & F.col(features).isNotNull() & F.forall(features, lambda v: v.isNotNull()))
    bins = learn_bins(rows, settings.max_bins, features, indicators)
    n_features = len(bins.bounds)
    with temporary_tables(rows.sparkSession) as write:
        if not n_features:
            return BoostedTrees(0.0, [], 0)
        binned = write(bin_rows(rows, bins, id_col, label, features), "boosting-rows")
        n, total = binned.agg(F.count("*"), F.sum("label")).first()
        base = round(total / n)
        binned = binned.withColumn("label", F.col("label") - base)
        grown = (_grow_in_blocks(binned, n, bins, indicators, settings) if settings.widest_level * len(bins.feature) <= MOST_SUMS
                 else _grow_in_passes(binned, bins, settings, write))
        names = [str(i) for i in range(n_features)]
        trees = [t.nodes(bins, names, _leaf_values(settings, t) / UNIT) for t in grown]
    return BoostedTrees(base / UNIT, trees, n_features)
