"""Random forests of any depth, scored for many settings at once.

Trees grow in two phases. As long as a node holds more rows than one task takes, it is split from sums over
all rows, like the top levels of a boosted tree. From there on, its rows go to one task, which grows the rest
of that subtree. Where all rows fit a task, the first phase has nothing to do, and a task grows many trees.
Trees of few levels are grown by the first phase alone, as that moves no rows.

Settings that differ only in the number of trees, the depth or the least rows of a split share their trees:
a smaller forest is the first trees of a larger one, and a stricter limit ends the same tree earlier.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.growing import (NONE, UNIT, Bins, GrownTree, Rules, Splits, Stop,
                                         bootstrap_weights, grow_below, leaves_reached)
from shelfcast.operators.tree_rows import batch_cells, bin_rows, find_splits, learn_bins
from shelfcast.session import materialize, ship_library, temporary_tables

TASK_ROWS = 65_536  # rows from which on a task grows the rest of a subtree
TASK_TREES = 32  # trees that a task grows where all rows fit it
PASS_TREES = 64  # trees whose top levels grow in the same passes
PASS_CELLS = 1 << 24  # pairs of node and cell that a pass over the rows adds up, where trees have few levels
PASS_SHALLOW_TREES = 256  # such trees that grow in the same passes
FEW_LEVELS = 8

NODES_DDL = "tree_id int, node_id long, feature string, threshold double, left_child long, right_child long, cover double, value double"


@dataclass(frozen=True)
class ForestSetting:
    """``features`` is 'all', 'sqrt' or 'log2': how many features are looked at in each node."""

    trees: int = 100
    max_depth: int | None = None
    min_split: int = 2
    min_leaf: int = 1
    features: str = "all"

    def rules(self, n_features: int) -> Rules:
        looked_at = {"all": n_features, "sqrt": math.isqrt(n_features), "log2": int(math.log2(max(n_features, 1)))}[self.features]
        return Rules(self.min_leaf, subset=None if looked_at >= n_features else max(looked_at, 1))

    @property
    def stop(self) -> Stop:
        return Stop(self.max_depth, self.min_split)


@dataclass
class _Growth:
    """Trees that grow together: tree ``i`` on the rows outside fold ``folds[i]``, for forests that end by ``stops``."""

    bins: Bins
    rules: Rules
    stops: list[Stop]
    folds: list[int]
    trees: list[GrownTree]

    @property
    def few_levels(self) -> bool:
        return _few_levels(self.stops)

    def reached(self, rows: pa.RecordBatch, which: list[int] | None = None) -> dict[int, np.ndarray]:
        """For each tree (or those given) the node that every row has reached."""
        which = [*range(len(self.trees))] if which is None else which
        return dict(zip(which, leaves_reached(self.bins, [self.trees[i] for i in which], rows.num_rows, *batch_cells(rows.column("cells")))))

    def weights(self, rows: pa.RecordBatch, i: int) -> np.ndarray:
        """How often each row is in a tree's sample; never if it is of the fold left out."""
        return bootstrap_weights(rows.column("id").to_numpy(), self.trees[i].seed) * (rows.column("fold").to_numpy() != self.folds[i])


def _few_levels(stops: list[Stop]) -> bool:
    return all(s.max_depth is not None and s.max_depth <= FEW_LEVELS for s in stops)


def _trees_at_once(n_trees: int, n_rows: int, bins: Bins, stops: list[Stop]) -> int:
    if n_rows <= TASK_ROWS:
        return n_trees
    if not _few_levels(stops):
        return PASS_TREES
    widest = 1 << max(0, *(s.max_depth - 1 for s in stops))
    return min(max(PASS_CELLS // (widest * len(bins.feature)), 1), PASS_SHALLOW_TREES)


def _grow_tops(rows: DataFrame, g: _Growth) -> list[tuple[int, int, int]]:
    """Split all nodes of more than ``TASK_ROWS`` rows; returns tree, node and rows of those left for tasks.

    Trees of few levels are grown to their end, and leave nothing.
    """
    small, open_nodes = [], [np.zeros(1, np.int64) for _ in g.trees]
    while any(map(len, open_nodes)):
        firsts = np.cumsum([0, *map(len, open_nodes)])

        def place(batch: pa.RecordBatch, open_nodes=open_nodes, firsts=firsts) -> list:
            out = []
            for i, leaf in g.reached(batch).items():
                at = np.full(len(g.trees[i].left), NONE)
                at[open_nodes[i]] = firsts[i] + np.arange(len(open_nodes[i]))
                out.append((at[leaf], g.weights(batch, i), batch.column("label").to_numpy()))
            return out

        found = find_splits(rows, g.bins, g.rules, np.concatenate([t.key[nodes] for t, nodes in zip(g.trees, open_nodes)]), place)
        following = []
        for i, (tree, nodes) in enumerate(zip(g.trees, open_nodes)):
            own = Splits(*(v[firsts[i]:firsts[i + 1]] for v in vars(found).values()))
            ended = np.all([s.ends(tree.depth[nodes], own.n) for s in g.stops], axis=0)
            large = own.n > (0 if g.few_levels else TASK_ROWS)
            small += [(i, int(node), int(n)) for node, n in zip(nodes[~large], own.n[~large])]
            new = tree.learn(nodes, own, np.flatnonzero(large & ~ended & (own.feature != NONE)))
            if g.few_levels:  # what is known of a leaf came with the split above it
                new = new[~np.all([s.ends(tree.depth[new], tree.n[new]) for s in g.stops], axis=0)]
            following.append(new)
        open_nodes = following
    return small


def _in_tasks(rows: DataFrame, g: _Growth, n_rows: int, schema: str, finish: Callable) -> DataFrame:
    """Grow the rest of all trees, and return what ``finish`` makes of each subtree and its rows.

    It gets a table of rows, their places in it, the tree's number, the whole tree, the subtree's first node and the
    means that ``grow_below`` returns. Leaves of the tops that no task takes are not among them.
    """
    whole = n_rows <= TASK_ROWS
    small = [(i, 0, n_rows) for i in range(len(g.trees))] if whole else _grow_tops(rows, g)
    groups, held, of = [[]], 0, {}
    for i, node, n in small:
        if groups[-1] and (len(groups[-1]) == TASK_TREES if whole else held + n > TASK_ROWS):
            groups.append([])
            held = 0
        groups[-1].append((i, node))
        of[i, node] = len(groups) - 1
        held += n

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each row once for every group of subtrees that it lies in."""
        to = [np.full(len(t.left), NONE) for t in g.trees]
        for (i, node), group in of.items():
            to[i][node] = group
        for batch in batches:
            n = batch.num_rows
            pairs = np.unique(np.concatenate([to[i][leaf] * n + np.arange(n) for i, leaf in g.reached(batch).items()]))
            pairs = pairs[pairs >= 0]
            for group in np.unique(pairs // n).tolist():
                part = pairs[np.searchsorted(pairs, group * n):np.searchsorted(pairs, (group + 1) * n)] - group * n
                yield pa.RecordBatch.from_arrays([*batch.take(pa.array(part)).columns, pa.array(np.full(len(part), group))], [*batch.schema.names, "group"])

    def grow(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        rows = pa.RecordBatch.from_arrays([c.chunk(0) for c in table.columns], table.column_names)
        row, cell = batch_cells(rows.column("cells"))
        own, out = groups[rows.column("group")[0].as_py()], []
        leaves = g.reached(rows, sorted({i for i, _ in own}))
        for i, node in own:
            weight = g.weights(rows, i)
            used = (leaves[i] == node) & ((weight > 0) | (rows.column("fold").to_numpy() == g.folds[i]))
            place, mine, tree = np.cumsum(used) - 1, used[row], g.trees[i].copy()
            means = grow_below(tree, node, g.bins, g.rules, g.stops, weight[used], rows.column("label").to_numpy()[used], place[row[mine]], cell[mine])
            out.append(finish(rows, np.flatnonzero(used), i, tree, node, means))
        return pa.concat_tables(out)

    return rows.mapInArrow(deal, rows.withColumn("group", F.lit(0).cast("long")).schema).groupBy("group").applyInArrow(grow, schema)


_SUMS = "setting long, fold long, id long, label long, total long"


def cross_validated_predictions(rows: DataFrame, settings: list[ForestSetting], folds: int, seed: int, max_bins: int = 255, indicators: int = 0) -> DataFrame:
    """``setting, fold, id, label, prediction``: each row's prediction by the forest grown without its fold.

    ``rows`` have ``row_id``, ``fold`` from 1 to ``folds``, ``label`` and ``features``, none of them null, and ``ones`` where
    ``indicators`` follow the features. ``setting`` is the
    place in ``settings``. Rows to predict travel with those to learn from, at no weight, so no tree leaves its
    task. The bins of the features are learned from all rows; labels have no part in them.
    """
    ship_library(rows.sparkSession)
    families: dict[tuple, list[int]] = {}
    for i, s in enumerate(settings):
        families.setdefault((s.min_leaf, s.features), []).append(i)
    with temporary_tables(rows.sparkSession) as write:
        bins = learn_bins(rows, max_bins, indicators=indicators)
        binned = write(bin_rows(rows, bins, "row_id").join(rows.select(F.col("row_id").alias("id"), F.col("fold").cast("long").alias("fold")), "id"), "forest-rows")
        n_rows, parts = binned.count(), []
        for members in families.values():
            stops, sizes = [settings[i].stop for i in members], [settings[i].trees for i in members]
            trees = [(fold, t) for fold in range(1, folds + 1) for t in range(max(sizes))]
            step = _trees_at_once(len(trees), n_rows, bins, stops)
            for a in range(0, len(trees), step):
                some = trees[a:a + step]
                growth = _Growth(bins, settings[members[0]].rules(len(bins.bounds)), stops, [f for f, _ in some], [GrownTree(seed + t) for _, t in some])
                parts.append(_predict(binned, growth, n_rows, members, sizes, [t for _, t in some]))
        found = parts[0]
        for part in parts[1:]:
            found = found.union(part)
        trees = F.element_at(F.lit([s.trees for s in settings]), F.col("setting").cast("int") + 1)
        scored = found.groupBy("setting", "fold", "id", "label").agg((F.sum("total") / trees / UNIT).alias("prediction"))
        return materialize(scored.withColumn("label", F.col("label") / UNIT), "forest-predictions")


def _predict(rows: DataFrame, g: _Growth, n_rows: int, members: list[int], sizes: list[int], numbers: list[int]) -> DataFrame:
    """Sums of the trees' predictions for the rows of their fold, for each setting that has the tree."""
    def listed(rows: pa.RecordBatch, at: np.ndarray, i: int, means: np.ndarray) -> pa.Table:
        out = rows.column("fold").to_numpy()[at] == g.folds[i]
        fold, ids, label = (rows.column(c).to_numpy()[at[out]] for c in ("fold", "id", "label"))
        mine = [k for k, size in enumerate(sizes) if numbers[i] < size]
        n = len(mine)
        return pa.table({"setting": np.repeat([members[k] for k in mine], len(ids)).astype(np.int64), "fold": np.tile(fold, n), "id": np.tile(ids, n),
                         "label": np.tile(label, n), "total": means[mine][:, out].ravel()})

    if g.few_levels and n_rows > TASK_ROWS:
        _grow_tops(rows, g)
        return rows.mapInArrow(_summed(g, members, sizes, numbers), _SUMS)
    inside = _in_tasks(rows, g, n_rows, _SUMS, lambda rows, at, i, tree, node, means: listed(rows, at, i, means))
    if n_rows <= TASK_ROWS:
        return inside

    def above(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows that end in a leaf of a top, which has too many rows for a task."""
        for batch in batches:
            for i, leaf in g.reached(batch).items():
                tree = g.trees[i]
                at = np.flatnonzero((tree.left[leaf] == NONE) & (tree.n[leaf] > TASK_ROWS))
                yield from listed(batch, at, i, tree.means(g.stops)[0][:, leaf[at]]).to_batches()

    return inside.union(rows.mapInArrow(above, _SUMS))


def _summed(g: _Growth, members: list[int], sizes: list[int], numbers: list[int]) -> Callable:
    """Adds up the predictions of whole trees for each row of their fold and each setting."""
    means = [t.means(g.stops)[0] for t in g.trees]
    has = np.array(numbers)[:, None] < np.array(sizes)  # whether a tree belongs to a setting

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fold = batch.column("fold").to_numpy()
            total = np.zeros((len(members), len(fold)), np.int64)
            for i, leaf in g.reached(batch).items():
                total += means[i][:, leaf] * has[i][:, None] * (fold == g.folds[i])
            out = np.flatnonzero(np.isin(fold, g.folds))
            for k, member in enumerate(members):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(out), member)), *(batch.column(c).take(pa.array(out)) for c in ("fold", "id", "label")),
                                                  pa.array(total[k, out])], ["setting", "fold", "id", "label", "total"])

    return run


def grow_forest(rows: DataFrame, setting: ForestSetting, seed: int, names: list[str], max_bins: int = 255) -> DataFrame:
    """The nodes of a forest grown on all ``rows``, as a table with one row for each node.

    ``rows`` are as above, without a fold; ``names`` are those of the features and of the indicators after them. Node 0 is a tree's root. Inner nodes have
    ``feature``, ``threshold`` and both children, and leaves a ``value``. ``cover`` counts the rows of the tree's bootstrap sample,
    repeats included.
    """
    ship_library(rows.sparkSession)
    with temporary_tables(rows.sparkSession) as write:
        indicators = len(names) - len(rows.select("features").first()[0]) if "ones" in rows.columns else 0
        bins = learn_bins(rows, max_bins, indicators=indicators)
        binned = write(bin_rows(rows, bins, "row_id").withColumn("fold", F.lit(0).cast("long")), "forest-rows")
        n_rows, parts = binned.count(), []
        step = _trees_at_once(setting.trees, n_rows, bins, [setting.stop])
        for a in range(0, setting.trees, step):
            numbers = range(a, min(a + step, setting.trees))
            g = _Growth(bins, setting.rules(len(bins.bounds)), [setting.stop], [NONE] * len(numbers), [GrownTree(seed + t) for t in numbers])

            def finish(rows, at, i, tree, node, means, g=g, numbers=numbers) -> pa.Table:
                top = len(g.trees[i].left)
                return _node_table(tree, numbers[i], np.append(node, np.arange(top, len(tree.left))), top, node, g.bins, names)

            if g.few_levels and n_rows > TASK_ROWS:
                _grow_tops(binned, g)
            else:
                parts.append(_in_tasks(binned, g, n_rows, NODES_DDL, finish))
            if n_rows > TASK_ROWS:
                tops = [_node_table(t, k, np.flatnonzero(g.few_levels | (t.left != NONE) | (t.n > TASK_ROWS)), len(t.left), 0, bins, names) for t, k in zip(g.trees, numbers)]
                parts.append(rows.sparkSession.createDataFrame(pa.concat_tables(tops).to_pylist(), NODES_DDL))
        found = parts[0]
        for part in parts[1:]:
            found = found.union(part)
        return materialize(found, "forest-nodes")


def _node_table(tree: GrownTree, number: int, nodes: np.ndarray, top: int, start: int, bins: Bins, names: list[str]) -> pa.Table:
    """``nodes`` of a tree. Those that a task made are numbered within its subtree, so the subtree's first node sets them apart."""
    known = lambda ids: np.where(ids < top, ids, (start << 32) + ids)
    leaf = tree.left[nodes] == NONE
    inner = lambda values, kind: pa.array(values, kind, mask=leaf)
    feature, cut = np.where(leaf, 0, tree.feature[nodes]), tree.cut[nodes]
    threshold = np.array([0.0 if end else bins.bounds[f][c] for end, f, c in zip(leaf, feature, cut)])
    return pa.table({
        "tree_id": pa.array(np.full(len(nodes), number), pa.int32()), "node_id": known(nodes), "feature": inner(np.array(names, object)[feature], pa.string()),
        "threshold": inner(threshold, pa.float64()), "left_child": inner(known(tree.left[nodes]), pa.int64()), "right_child": inner(known(tree.right[nodes]), pa.int64()),
        "cover": tree.n[nodes].astype(float), "value": pa.array(tree.total[nodes] / np.maximum(tree.n[nodes], 1) / UNIT, pa.float64(), mask=~leaf)})
