"""Rows binned for tree growing, and the splits of all open nodes found in one pass over them.

Besides their array of ``features``, rows may have an array ``ones``: of the ``indicators`` that follow the
features, each 0 or 1, it holds the places of those that are 1. So a row stays short however many there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.growing import (NONE, UNIT, Bins, Rules, Splits, cell_sums, choose_splits,
                                         node_sums)
from shelfcast.functions.trees import ForestScorer, Tree
from shelfcast.session import ship_library

# Values that agree in their sign, exponent and first 12 binary digits are counted together.
_PREFIX = np.int64(-1) << np.int64(40)
_TREE_ROWS = "id long, label long, cells array<int>"
# Up to so many pairs of node and cell, a task adds up its rows in place.
_IN_PLACE = 1 << 24
_PIECE = 1 << 19  # pairs that it passes on at once
# There, a cell's sum of targets takes the lower bits of a number, and its rows the upper ones; both keep a bit for the sign.
_TARGET_BITS, _COUNT_BITS = 44, 20
_MOST = 1 << _TARGET_BITS - 1


def batch_matrix(column: pa.Array) -> np.ndarray:
    """Equally long arrays of numbers as the rows of a matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return values.reshape(len(column), len(values) // max(len(column), 1))


def batch_cells(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and cell of every entry of an array column."""
    size = np.diff(column.offsets.to_numpy())
    return np.repeat(np.arange(len(column)), size), column.flatten().to_numpy().astype(np.int64)


def cell_columns(column: pa.Array) -> list[tuple[slice | np.ndarray, np.ndarray]]:
    """The first cell of every row, then the second, and so on, each time with the rows that have one."""
    offsets, cells = column.offsets.to_numpy(), column.flatten().to_numpy().astype(np.int64)
    first, size, out = offsets[:-1] - offsets[0], np.diff(offsets), []
    for k in range(int(size.max(initial=0))):
        rows = slice(None) if size.min() > k else np.flatnonzero(size > k)
        out.append((rows, cells[first[rows] + k]))
    return out


def chosen_features(features: pa.Array, ones: pa.Array, chosen: np.ndarray) -> np.ndarray:
    """A matrix of the ``chosen`` features of every row, given by their places in ascending order."""
    x = batch_matrix(features)
    if not len(chosen):
        return np.zeros((len(x), 0))
    given = chosen < x.shape[1]
    out = np.zeros((len(x), len(chosen)))
    out[:, given] = x[:, chosen[given]]
    row, place = batch_cells(ones)
    at = np.minimum(np.searchsorted(chosen, place + x.shape[1]), len(chosen) - 1)
    held = chosen[at] == place + x.shape[1]
    out[row[held], at[held]] = 1.0
    return out


def of_complete(predict: Callable[[pa.Array, pa.Array], np.ndarray], features: str = "features", ones: str | None = None) -> Column:
    """What ``predict`` makes of features and ones; null where a feature is null."""
    @F.arrow_udf("double")
    def run(x: pa.Array, places: pa.Array) -> pa.Array:
        known = x.is_valid()
        out = np.full(len(x), np.nan)
        out[known.to_numpy(zero_copy_only=False)] = predict(x.filter(known), places.filter(known))
        return pa.array(out, mask=~known.to_numpy(zero_copy_only=False))

    known = F.forall(features, lambda v: v.isNotNull())
    places = F.array().cast("array<int>") if ones is None else F.col(ones)
    return run(F.when(known, F.col(features)), places)


def scored_by(trees: list[Tree], names: list[str], features: str = "features", ones: str | None = None,
              base: float = 0.0, times: float = 1.0) -> Column:
    """``base`` plus ``times`` the mean prediction of the trees. Only features that they split on are looked at."""
    place = {n: i for i, n in enumerate(names)}
    used = np.array(sorted({place[n.feature] for t in trees for n in t.values() if not n.is_leaf}), np.int64)
    scorer = ForestScorer(trees, [names[i] for i in used]) if len(used) else None
    rest = float(np.mean([t[0].value for t in trees])) if trees and scorer is None else 0.0

    def predict(x: pa.Array, places: pa.Array) -> np.ndarray:
        return np.full(len(x), base + times * rest) if scorer is None else base + times * scorer.predict(chosen_features(x, places, used))

    return of_complete(predict, features, ones)


def learn_bins(rows: DataFrame, max_bins: int, features: str = "features", indicators: int = 0) -> Bins:
    """At most ``max_bins`` bins of about equally many rows for each feature, from counts over all rows."""
    ship_library(rows.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch_matrix(batch.column(0)) + 0.0  # no negative zero
            prefix = (x.view(np.int64) & _PREFIX).view(float)
            for f in range(x.shape[1]):
                cells, which, n = np.unique(prefix[:, f], return_inverse=True, return_counts=True)
                top = np.full(len(cells), -np.inf)
                np.maximum.at(top, which, x[:, f])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(cells), f)), *map(pa.array, (cells, n, top))], ["feature", "cell", "n", "top"])

    cells = (rows.select(features).mapInArrow(count, "feature long, cell double, n long, top double")
             .groupBy("feature", "cell").agg(F.sum("n").alias("n"), F.max("top").alias("top")))
    own = Window.partitionBy("feature")
    before = F.sum("n").over(own.orderBy("cell")) - F.col("n")
    bins = cells.withColumn("bin", F.floor(before * max_bins / F.sum("n").over(own))).groupBy("feature", "bin").agg(
        F.max("top").alias("top"), F.sum("n").alias("n"))
    found: dict[int, list] = {}
    for r in bins.orderBy("feature", "bin").collect():  # max_bins rows for each feature at most
        found.setdefault(r["feature"], []).append((r["top"], r["n"]))
    common = [int(np.argmax([n for _, n in found[f]])) for f in sorted(found)]
    return Bins([np.array([top for top, _ in found[f][:-1]]) for f in sorted(found)] + [np.zeros(1)] * indicators,
                np.array(common + [0] * indicators, np.int64))


def bin_rows(rows: DataFrame, bins: Bins, id_col: str, label: str = "label", features: str = "features") -> DataFrame:
    """``id, label, cells``: the label in units of 1/UNIT, and the cells outside the features' common bins."""
    has_ones = "ones" in rows.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch_matrix(batch.column(2))
            row, cell = bins.cells(x)
            if has_ones:
                of, place = batch_cells(batch.column(3))
                row, cell = np.append(row, of), np.append(cell, bins.first[place + x.shape[1]] + 1)
                order = np.argsort(row, kind="stable")
                row, cell = row[order], cell[order]
            offsets = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.rint(batch.column(1).to_numpy() * UNIT).astype(np.int64)),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(cell, pa.int32()))], ["id", "label", "cells"])

    return rows.select(id_col, label, features, *["ones"] * has_ones).mapInArrow(run, _TREE_ROWS)


# Nodes of a batch of rows: an array of node numbers (or NONE), whole weights and whole targets.
Placed = tuple[np.ndarray, np.ndarray, np.ndarray]


def find_splits(rows: DataFrame, bins: Bins, rules: Rules, keys: np.ndarray,
                place: Callable[[pa.RecordBatch], list[Placed]], one_part: bool = False) -> Splits:
    """The best split of every node, from one pass over ``rows``.

    ``place`` says in which of ``len(keys)`` nodes the rows of a batch lie, once for each tree. Each task adds
    up its rows by node and cell; the sums of a node meet in one task, as they are bounded by the number of
    bins, and only the chosen splits come to the driver. Rows in ``one_part`` need no shuffle.
    """
    n_cells, n_nodes = len(bins.feature), len(keys)
    names = ["node", "cell", "n", "total"]

    def add_in_place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The same sums as ``add_up`` makes, with the whole node as one more cell at its end.

        Rows and targets of a cell share one number, which is passed on before either can outgrow its part.
        """
        width, room = n_cells + 1, 0
        sums = np.zeros((n_nodes + 1) * width, np.int64)  # rows in no node go to the end
        for batch in batches:
            placed = place(batch)
            most = max((max(int(weight.sum()) << _TARGET_BITS - _COUNT_BITS, int(np.abs(weight * target).sum())) for _, weight, target in placed), default=0)
            if most >= _MOST:
                yield from add_up(iter([batch]))
                continue
            if most > room:
                yield from passed_on(sums)
                sums[:], room = 0, _MOST
            room -= most
            columns = cell_columns(batch.column("cells"))
            for node, weight, target in placed:
                start, both = np.where(node == NONE, n_nodes, node) * width, (weight << _TARGET_BITS) + weight * target
                np.add.at(sums, start + n_cells, both)
                for rows, cell in columns:
                    np.add.at(sums, start[rows] + cell, both[rows])
        yield from passed_on(sums)

    def passed_on(sums: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Sums that aren't 0, piece by piece, as the copies made here take several times their room."""
        spare = 64 - _TARGET_BITS
        for start in range(0, n_nodes * (n_cells + 1), _PIECE):
            piece = sums[start:min(start + _PIECE, n_nodes * (n_cells + 1))]
            there = np.flatnonzero(piece)
            if len(there):
                total = piece[there] << spare >> spare
                node, cell = np.divmod(start + there, n_cells + 1)
                yield pa.RecordBatch.from_arrays([*map(pa.array, (node, np.where(cell == n_cells, NONE, cell), piece[there] - total >> _TARGET_BITS, total))], names)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            row, cell = batch_cells(batch.column("cells"))
            for node, weight, target in place(batch):
                parts.append(cell_sums(node, weight, target, row, cell, n_cells))
                n, total = node_sums(node, weight, target, n_nodes)
                there = np.flatnonzero(n)
                parts.append((there, np.full(len(there), NONE), n[there], total[there]))
            if sum(len(p[0]) for p in parts) > 1 << 20:
                parts = [merge(parts)]
        if parts:
            yield pa.RecordBatch.from_arrays([*map(pa.array, merge(parts))], names)

    def merge(parts: list[tuple]) -> tuple:
        """Sums of all parts by node and cell, in that order; cell NONE has those of the whole node."""
        node, cell, n, total = map(np.concatenate, zip(*parts))
        order = np.lexsort((cell, node))
        node, cell, n, total = node[order], cell[order], n[order], total[order]
        first = np.flatnonzero(np.append(True, (node[1:] != node[:-1]) | (cell[1:] != cell[:-1]))) if len(node) else order
        return (node[first], cell[first], *(np.add.reduceat(v, first) if len(first) else v for v in (n, total)))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [tuple(c.to_numpy() for c in b.columns) for b in batches]
        if parts:
            node, cell, n, total = merge(parts)
            whole = cell == NONE
            mine = node[whole]
            at = np.searchsorted(mine, node[~whole])
            found = choose_splits(bins, rules, keys[mine], n[whole], total[whole], at, cell[~whole], n[~whole], total[~whole])
            yield pa.RecordBatch.from_arrays([*map(pa.array, (mine, *vars(found).values()))], ["node", *vars(found)])

    ddl = "node long, cell long, n long, total long"
    tasks = max(1, min(n_nodes, n_nodes * n_cells >> 16))
    sums = rows.mapInArrow(add_in_place if n_nodes * n_cells <= _IN_PLACE else add_up, ddl)
    found = ((sums if one_part else sums.repartition(tasks, "node"))
             .mapInArrow(choose, "node long, n long, total long, feature long, cut long, gain double, left_n long, left_total long").toPandas())
    out = Splits.none(*np.zeros((2, n_nodes), np.int64))
    for name, values in vars(out).items():
        values[found["node"]] = found[name]
    return out
