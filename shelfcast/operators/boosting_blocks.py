"""Binned rows held in the executors' memory, for trees that are grown one after another.

Each tree needs the residuals of those before it, so a fit makes hundreds of short passes. A partition is one
block of arrays, which a task gets as a whole. It adds up its residuals by node and cell; these sums meet on
the driver. Of two sibling nodes only the smaller one is added up; the other is what is left of their parent.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from shelfcast.functions.growing import NONE, Bins, GrownTree, Rules, Splits, choose_splits
from shelfcast.operators.tree_rows import batch_cells

BLOCK_ROWS = 1 << 16, 1 << 20  # rows that are worth a block, and the most in one
MOST_AT_ONCE = 32  # blocks whose sums go straight to the driver; those of more are merged on the way
RENEW = 20  # trees after which the residuals start from the labels again, so that the chain of blocks stays short

_SUM = np.dtype([("at", np.int64), ("n", np.int64), ("total", np.int64)])


@dataclass
class _Block:
    """Rows by column: the residual, the bin of each feature, and the cells of the indicators that are 1."""

    label: np.ndarray
    bin: np.ndarray
    ones: np.ndarray

    @classmethod
    def of(cls, batches: Iterator[pa.RecordBatch], bins: Bins, width: int) -> _Block:
        parts = [(b.column("label").to_numpy(), *batch_cells(b.column("cells"))) for b in batches]
        starts = np.cumsum([0, *(len(label) for label, _, _ in parts)])
        none = np.zeros(0, np.int64)
        label, row, cell = (np.concatenate([none, *v]) for v in (
            [p[0] for p in parts], [p[1] + start for p, start in zip(parts, starts)], [p[2] for p in parts]))
        feature = bins.feature[cell]
        own = feature < width
        found = np.repeat(bins.common[:width, None], len(label), axis=1).astype(np.int32)
        found[feature[own], row[own]] = (cell - bins.first[feature])[own]
        row, cell = row[~own], cell[~own]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        ones = np.full((place.max(initial=-1) + 1, len(label)), NONE, np.int32)
        ones[place, row] = cell
        return cls(label, found, ones)

    def reached(self, tree: GrownTree, bins: Bins) -> np.ndarray:
        """The node of ``tree`` that each row has come to."""
        width, n = self.bin.shape
        at, rows, found = np.zeros(n, np.int32), np.arange(n), self.bin.ravel()
        inner = tree.left != NONE
        given = inner & (tree.feature < width)
        start = np.where(given, tree.feature * n, 0)
        # No bin lies above a leaf's cut, so its rows stay.
        cut = np.where(given, tree.cut, np.iinfo(np.int32).max).astype(np.int32)
        left = np.where(inner, tree.left, np.arange(len(inner))).astype(np.int32)
        one = np.where(inner & ~given, bins.first[tree.feature] + 1, NONE - 1).astype(np.int32)
        for _ in range(int(tree.depth.max())):
            right = found[start[at] + rows] > cut[at] if width else np.zeros(n, bool)
            if (inner & ~given).any():
                wanted = one[at]
                for cell in self.ones:
                    right |= cell == wanted
            at = left[at] + right
        return at

    def sums(self, tree: GrownTree, bins: Bins, slot: np.ndarray, n_slots: int) -> np.ndarray:
        """Rows and residuals by slot and cell, where ``slot`` has one for each node, or NONE. The last cell has those of the whole node."""
        n_cells = len(bins.feature)
        at = slot[self.reached(tree, bins)]
        inside = slice(None) if (at != NONE).all() else np.flatnonzero(at != NONE)
        start, label = at[inside] * (n_cells + 1), self.label[inside]
        n, total = np.zeros((2, n_slots * (n_cells + 1)), np.int64)

        def add(cell: np.ndarray, label: np.ndarray) -> None:
            np.add.at(n, cell, 1)
            np.add.at(total, cell, label)

        add(start + n_cells, label)
        for first, found in zip(bins.first, self.bin):
            add(start + first + found[inside], label)
        for cell in self.ones:
            cell = cell[inside]
            held = cell != NONE
            add(start[held] + cell[held], label[held])
        there = np.flatnonzero(n)
        out = np.empty(len(there), _SUM)
        out["at"], out["n"], out["total"] = there, n[there], total[there]
        return out


def _merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    both = np.concatenate([a, b])
    both = both[np.argsort(both["at"], kind="stable")]
    first = np.flatnonzero(np.append(True, both["at"][1:] != both["at"][:-1])) if len(both) else np.zeros(0, np.int64)
    out = both[first]
    for name in ("n", "total"):
        out[name] = np.add.reduceat(both[name], first) if len(first) else 0
    return out


class RowBlocks:
    """The rows of a fit, for ``with``: they leave the executors' memory at its end.

    ``rows`` are binned; the last ``indicators`` of the features are 0 or 1.
    """

    def __init__(self, rows: DataFrame, n_rows: int, bins: Bins, indicators: int, rules: Rules):
        sc, least, most = rows.sparkSession.sparkContext, *BLOCK_ROWS
        self.bins, self.rules, width = bins, rules, len(bins.bounds) - indicators
        self.shared = sc.broadcast(bins)
        self.parts = max(min(sc.defaultParallelism, -(-n_rows // least)), -(-n_rows // most))
        shared = self.shared

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(_Block.of(batches, shared.value, width))], pa.binary())], ["block"])

        self.labels: RDD = rows.select("label", "cells").repartition(self.parts).mapInArrow(pack, "block binary").rdd.map(lambda r: pickle.loads(r[0])).persist(StorageLevel.MEMORY_AND_DISK)
        self.blocks, self.done = self.labels, []
        self.old: list[RDD] = []

    def __enter__(self) -> RowBlocks:
        return self

    def __exit__(self, *_) -> None:
        for held in {id(r): r for r in (self.labels, self.blocks, *self.old)}.values():
            held.unpersist()
        self.shared.unpersist()

    def take_off(self, tree: GrownTree, values: np.ndarray) -> None:
        """Lower every row's residual by the value of the leaf that it reaches."""
        self.done.append((tree, values))
        renew = len(self.done) % RENEW == 0
        trees, shared = self.done[:] if renew else [(tree, values)], self.shared

        def lowered(block: _Block) -> _Block:
            label = block.label.copy()
            for tree, values in trees:
                label -= values[block.reached(tree, shared.value)]
            return _Block(label, block.bin, block.ones)

        if self.blocks is not self.labels:
            self.old.append(self.blocks)
        self.blocks = (self.labels if renew else self.blocks).map(lowered).persist(StorageLevel.MEMORY_AND_DISK)

    def find_splits(self, tree: GrownTree, open_nodes: np.ndarray) -> Splits:
        """The best split of every open node: the root, or all nodes that the last splits made."""
        root = len(tree.left) == 1
        small = np.arange(0, len(open_nodes), 2)
        if not root:
            small += tree.n[open_nodes[small + 1]] < tree.n[open_nodes[small]]
        both = np.zeros((2, len(open_nodes), len(self.bins.feature) + 1), np.int64)
        both[:, small] = self._sums(tree, open_nodes[small])
        if not root:
            parents = np.searchsorted(self.open, np.flatnonzero(np.isin(tree.left, open_nodes[::2])))
            both[:, small ^ 1] = self.last[:, parents] - both[:, small]
        self.open, self.last = open_nodes, both
        n, total = both
        cells = n[:, :-1].copy()
        cells[:, self.bins.first + self.bins.common] = 0  # a common bin is what the others leave
        node, cell = np.nonzero(cells)
        return choose_splits(self.bins, self.rules, tree.key[open_nodes], n[:, -1], total[:, -1], node, cell, n[node, cell], total[node, cell])

    def _sums(self, tree: GrownTree, nodes: np.ndarray) -> np.ndarray:
        slot, shared = np.full(len(tree.left), NONE), self.shared
        slot[nodes] = np.arange(len(nodes))
        sums = self.blocks.map(lambda block: block.sums(tree, shared.value, slot, len(nodes)))
        parts = sums.collect() if self.parts <= MOST_AT_ONCE else [sums.treeReduce(_merged)]
        while self.old:  # the blocks made from them are there now
            self.old.pop().unpersist()
        out = np.zeros((2, len(nodes) * (len(self.bins.feature) + 1)), np.int64)
        for found in parts:
            out[0, found["at"]] += found["n"]
            out[1, found["at"]] += found["total"]
        return out.reshape(2, len(nodes), -1)
