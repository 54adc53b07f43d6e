"""Regression-tree ensembles held as node tables, scoring of whole batches of rows and exact
per-row attributions.

A forest is a list of trees; a tree is a dict of node id -> ``Node``. A row goes left at an
inner node when ``value <= threshold``; a missing value (null or NaN) goes to the child with
the larger cover, ties left. The prediction is the mean over trees of the leaf reached.

Attributions are Shapley values of the tree's expected output when the features outside a
set are integrated out along the tree by cover (path-dependent tree attributions, Lundberg,
Erion and Lee, 2018). One leaf contributes ``v * prod_j (o_j if j in S else z_j)`` over the
distinct features j on its path, where z_j is the product of cover fractions of its splits
on j and o_j is 1 when the row passes all of them. Its Shapley values depend only on the
row's pass pattern over those d features, so a leaf gets a table of its 2^d patterns, and
attributing a batch is a gather. Leaves below many features work out the rows' own patterns.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import product

import numpy as np


@dataclass
class Node:
    feature: str | None
    threshold: float | None
    left: int | None
    right: int | None
    cover: float
    value: float | None

    @property
    def is_leaf(self) -> bool:
        return self.feature is None


Tree = dict[int, Node]

# A leaf below more distinct features than this has no table of all 2^d patterns.
TABLE_FEATURES = 12


def forest_from_rows(rows) -> list[Tree]:
    """Build trees from node rows with tree_id, node_id, feature, threshold, left_child,
    right_child, cover and value, ordered by tree id.

    Raises ValueError with the ids of damaged trees: those with an inner node that lacks its
    threshold or a child, a leaf without a value, a node with two parents, or no node 0.
    """
    trees: dict[int, Tree] = {}
    for r in rows:
        trees.setdefault(r["tree_id"], {})[r["node_id"]] = Node(
            r["feature"], r["threshold"], r["left_child"], r["right_child"],
            float(r["cover"]), r["value"])
    damaged = [k for k in sorted(trees) if not _is_whole(trees[k])]
    if damaged:
        raise ValueError(f"damaged trees, by tree_id: {damaged}")
    return [trees[k] for k in sorted(trees)]


def _is_whole(tree: Tree) -> bool:
    children = [c for n in tree.values() if not n.is_leaf for c in (n.left, n.right)]
    return 0 in tree and len({0, *children}) == len(children) + 1 and all(
        n.value is not None if n.is_leaf
        else n.threshold is not None and n.left in tree and n.right in tree
        for n in tree.values())


def _missing_goes_left(tree: Tree, node: Node) -> bool:
    return tree[node.left].cover >= tree[node.right].cover


# ---- prediction -------------------------------------------------------------------------

class ForestScorer:
    """Predictions of a forest over a fixed list of features, for many rows at a time."""

    def __init__(self, forest: list[Tree], features: list[str]):
        index = {f: i for i, f in enumerate(features)}
        self.roots, self.depth = [], 0
        nodes: list[tuple] = []  # (feature, threshold, missing goes left, left, right, value)
        for tree in forest:
            self.roots.append(len(nodes))
            level = [0]
            at = {0: len(nodes)}
            depth = -1
            while level:
                depth += 1
                below = [c for i in level if not tree[i].is_leaf for c in (tree[i].left, tree[i].right)]
                first = len(nodes) + len(level)
                at |= {c: first + k for k, c in enumerate(below)}
                for i in level:
                    n = tree[i]
                    # A leaf leads to itself, so rows that have arrived stay there.
                    nodes.append((0, 0.0, True, at[i], at[i], n.value) if n.is_leaf else
                                 (index[n.feature], n.threshold, _missing_goes_left(tree, n),
                                  at[n.left], at[n.right], 0.0))
                level = below
            self.depth = max(self.depth, depth)
        kinds = (np.int64, float, bool, np.int64, np.int64, float)
        self.nodes = [np.array(c, k) for c, k in zip(zip(*nodes), kinds)]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Mean leaf value reached by each row of ``x``. NaN marks a missing value."""
        feature, threshold, missing_left, left, right, value = self.nodes
        at = np.tile(np.array(self.roots), (len(x), 1))
        row = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            v = x[row, feature[at]]
            go_left = np.where(np.isnan(v), missing_left[at], v <= threshold[at])
            at = np.where(go_left, left[at], right[at])
        return value[at].mean(axis=1)


# ---- attributions -----------------------------------------------------------------------

def _shapley_weights(d: int) -> np.ndarray:
    return np.array([math.factorial(s) * math.factorial(d - s - 1) / math.factorial(d)
                     for s in range(d)])


def _all_patterns(d: int) -> np.ndarray:
    return np.array(list(product([0, 1], repeat=d)), dtype=float)[:, ::-1]


def _leaf_shares(z: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    """Shapley values of one leaf (value 1) for each pass pattern: shape (patterns, d)."""
    d = len(z)
    w = _shapley_weights(d)
    out = np.zeros((len(patterns), d))
    for i in range(d):
        others = [j for j in range(d) if j != i]
        # Coefficients of prod_{j != i} (z_j + o_j t), one polynomial per pattern.
        poly = np.zeros((len(patterns), d))
        poly[:, 0] = 1.0
        for j in others:
            shifted = np.zeros_like(poly)
            shifted[:, 1:] = poly[:, :-1]
            poly = poly * z[j] + shifted * patterns[:, [j]]
        out[:, i] = (patterns[:, i] - z[i]) * (poly[:, : d] * w[None, :]).sum(axis=1)
    return out


@dataclass
class _Leaf:
    value: float
    features: list[int]          # feature indices, distinct, in path order
    tests: list[list[tuple[int, bool]]]  # per feature: (inner node key, went left)
    fractions: np.ndarray        # per feature: the cover fraction that takes this path
    table: np.ndarray | None     # shares for every pattern, unless there are too many


class ForestExplainer:
    """Exact attributions of a forest over a fixed list of features."""

    def __init__(self, forest: list[Tree], features: list[str]):
        self.features = features
        index = {f: i for i, f in enumerate(features)}
        self.n_trees = len(forest)
        self.inner: list[tuple[int, float, bool]] = []  # (feature, threshold, missing left)
        self.leaves: list[_Leaf] = []
        base = 0.0
        for tree in forest:
            stack = [(0, [], 1.0)]
            while stack:
                node_id, path, reach = stack.pop()
                node = tree[node_id]
                if node.is_leaf:
                    base += node.value * reach
                    self.leaves.append(self._leaf(node.value, path, tree))
                    continue
                key = len(self.inner)
                self.inner.append((index[node.feature], float(node.threshold),
                                   _missing_goes_left(tree, node)))
                for child, left in ((node.left, True), (node.right, False)):
                    frac = tree[child].cover / node.cover if node.cover else 0.0
                    stack.append((child, path + [(key, index[node.feature], left, frac)],
                                  reach * frac))
        self.base_value = base / self.n_trees

    def _leaf(self, value: float, path, tree: Tree) -> _Leaf:
        feats: list[int] = []
        tests: list[list[tuple[int, bool]]] = []
        z: list[float] = []
        for key, feat, left, frac in path:
            if feat not in feats:
                feats.append(feat)
                tests.append([])
                z.append(1.0)
            k = feats.index(feat)
            tests[k].append((key, left))
            z[k] *= frac
        fractions = np.array(z)
        small = 0 < len(feats) <= TABLE_FEATURES
        table = _leaf_shares(fractions, _all_patterns(len(feats))) if small else None
        return _Leaf(value, feats, tests, fractions, table)

    def goes_left(self, x: np.ndarray) -> np.ndarray:
        """(rows, inner nodes) booleans: does each row go left at each inner node."""
        out = np.empty((x.shape[0], len(self.inner)), dtype=bool)
        for k, (feat, thr, missing_left) in enumerate(self.inner):
            col = x[:, feat]
            missing = np.isnan(col)
            with np.errstate(invalid="ignore"):
                out[:, k] = np.where(missing, missing_left, col <= thr)
        return out

    def contributions(self, x: np.ndarray) -> np.ndarray:
        """(rows, features) attributions, averaged over trees. NaN marks a missing value."""
        left = self.goes_left(x)
        phi = np.zeros((x.shape[0], len(self.features)))
        for leaf in self.leaves:
            if not leaf.features:
                continue
            passed = np.ones((x.shape[0], len(leaf.features)), dtype=bool)
            for k, tests in enumerate(leaf.tests):
                for key, went_left in tests:
                    passed[:, k] &= left[:, key] == went_left
            if leaf.table is None:
                shares = _leaf_shares(leaf.fractions, passed.astype(float))
            else:
                shares = leaf.table[passed @ (1 << np.arange(len(leaf.features)))]
            phi[:, leaf.features] += leaf.value * shares
        return phi / self.n_trees
