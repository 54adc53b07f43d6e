"""Growing regression trees on binned features, exactly and the same way at any number of rows.

Values of a feature are cut into bins, and a row keeps only the cells (feature and bin) that differ
from the feature's common bin, so rows of many indicators stay short. A split is chosen from the count
and the sum of the targets in each cell of a node. Targets are whole numbers, so these sums don't
depend on the order of the rows, and neither does the tree.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

from shelfcast.functions.trees import Node

# A target of 1.0 as a whole number: sums over 10^12 rows still fit 64 bits.
UNIT = 1 << 20
NONE = -1


@dataclass
class Bins:
    """Upper bounds of every feature's bins (the last one has none) and its common bin."""

    bounds: list[np.ndarray]
    common: np.ndarray

    def __post_init__(self):
        sizes = np.array([len(b) + 1 for b in self.bounds], np.int64)
        self.first = np.cumsum(sizes) - sizes  # a feature's first cell
        self.feature = np.repeat(np.arange(len(sizes)), sizes)  # a cell's feature

    def cells(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and cell of every value outside its feature's common bin, by row."""
        width = x.shape[1]  # indicators may follow, whose cells are known without a search
        found = np.stack([np.searchsorted(b, x[:, f]) for f, b in enumerate(self.bounds[:width])], axis=1)
        row, feature = np.nonzero(found != self.common[:width])
        return row, self.first[feature] + found[row, feature]

    def at_most(self, row: np.ndarray, cell: np.ndarray, feature: np.ndarray, cut: np.ndarray) -> np.ndarray:
        """Whether each row's value of its ``feature`` lies in bin ``cut`` or below."""
        out = self.common[feature] <= cut
        own = self.feature[cell] == feature[row]
        row, cell = row[own], cell[own]
        out[row] = cell - self.first[feature[row]] <= cut[row]
        return out


@dataclass
class Rules:
    """When a node may split. ``subset`` features are drawn at each node from those that can split it."""

    min_rows: int = 1
    l2: float = 0.0
    subset: int | None = None


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def hashes(*parts: np.ndarray | int) -> np.ndarray:
    """A 64-bit hash of the parts, element by element."""
    out = np.uint64(0x9E3779B97F4A7C15)
    with np.errstate(over="ignore"):
        for p in parts:
            out = _mixed(np.atleast_1d(out ^ np.asarray(p).astype(np.uint64)) + np.uint64(0x9E3779B97F4A7C15))
    return out


_POISSON = np.cumsum(np.exp(-1) / np.cumprod([1.0, *range(1, 16)]))
# The draw for each beginning of a hash (12 bits), or NONE where it depends on the rest.
_DRAWS = np.searchsorted(_POISSON, np.arange(4097) / 4096)
_DRAWS = np.where(_DRAWS[1:] == _DRAWS[:-1], _DRAWS[:-1], NONE)


def bootstrap_weights(row_ids: np.ndarray, tree_seed: int) -> np.ndarray:
    """How often each row is in a tree's bootstrap sample: a Poisson draw with mean 1."""
    drawn = hashes(row_ids, tree_seed)
    out = _DRAWS[drawn >> np.uint64(52)]
    rest = np.flatnonzero(out == NONE)
    out[rest] = np.searchsorted(_POISSON, drawn[rest] / 2.0 ** 64)
    return out


@dataclass
class Splits:
    """For each node its rows and targets, and the best split with what goes left: none where ``feature`` is NONE."""

    n: np.ndarray
    total: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    left_n: np.ndarray
    left_total: np.ndarray

    @classmethod
    def none(cls, n: np.ndarray, total: np.ndarray) -> Splits:
        zeros = np.zeros((3, len(n)), np.int64)
        return cls(n, total, np.full(len(n), NONE), zeros[0], np.zeros(len(n)), *zeros[1:])


def choose_splits(bins: Bins, rules: Rules, keys: np.ndarray, n: np.ndarray, total: np.ndarray,
                  node: np.ndarray, cell: np.ndarray, cell_n: np.ndarray, cell_total: np.ndarray) -> Splits:
    """The split of each node that lowers the squared error most; ties go to the first feature and bin.

    ``keys``, ``n`` and ``total`` have one value for each node, the other arrays one for each cell with rows
    in a node, ordered by node and cell.
    """
    best = Splits.none(n, total)
    if not len(node):
        return best
    feature = bins.feature[cell]
    new = np.append(True, (node[1:] != node[:-1]) | (feature[1:] != feature[:-1]))
    start, group = np.flatnonzero(new), np.cumsum(new) - 1
    last = np.append(start[1:], len(node)) - 1
    bin_of, common = cell - bins.first[feature], bins.common[feature]

    def up_to(values: np.ndarray, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sum in this cell and those before it, and in the common bin, which has no cells."""
        run = np.cumsum(values)
        run = run - (run - values)[start][group]
        return run, whole[node] - run[last][group]

    (run_n, common_n), (run_total, common_total) = up_to(cell_n, n), up_to(cell_total, total)
    least, node_n, node_total = max(rules.min_rows, 1), n[node], total[node]
    whole = (node_total / UNIT) ** 2 / (node_n + rules.l2)
    gain, cut, left_n, left = np.zeros(len(node)), bin_of.copy(), run_n, run_total
    # Cut before this cell's bin, right after the common bin if that comes next, or after this cell's bin.
    previous = np.where(new, NONE, np.roll(bin_of, 1))
    for own, at in ((1, np.where((common < bin_of) & (previous < common), common, bin_of - 1)), (0, bin_of)):
        below = common <= at
        some_n, some = run_n - own * cell_n + below * common_n, run_total - own * cell_total + below * common_total
        rest_n = node_n - some_n
        ok = (some_n >= least) & (rest_n >= least)
        score = (some / UNIT) ** 2 / np.maximum(some_n + rules.l2, 1) + ((node_total - some) / UNIT) ** 2 / np.maximum(rest_n + rules.l2, 1)
        better = ok & (score - whole > np.maximum(gain, 1e-10 * score))
        gain, cut = np.where(better, score - whole, gain), np.where(better, at, cut)
        left_n, left = np.where(better, some_n, left_n), np.where(better, some, left)
    if rules.subset is not None:
        # Features that can split a node, in random order; only the first few are looked at.
        able = np.flatnonzero(np.maximum.reduceat(gain, start) > 0)
        of, order = node[start][able], hashes(keys[node[start][able]], feature[start][able])
        order = np.lexsort((order, of))
        late = np.arange(len(able)) - np.searchsorted(of, of[order]) >= rules.subset
        closed = np.zeros(len(start), bool)
        closed[able[order][late]] = True
        gain = np.where(closed[group], 0.0, gain)
    first = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
    most = np.repeat(np.maximum.reduceat(gain, first), np.diff(np.append(first, len(node))))
    at = np.flatnonzero((gain == most) & (gain > 0))
    at = at[np.append(True, node[at][1:] != node[at][:-1])] if len(at) else at
    best.feature[node[at]], best.cut[node[at]], best.gain[node[at]] = feature[at], cut[at], gain[at]
    best.left_n[node[at]], best.left_total[node[at]] = left_n[at], left[at]
    return best


def _empty(kind=np.int64):
    return field(default_factory=lambda: np.full(1, NONE, kind))


@dataclass
class GrownTree:
    """Nodes in the order they were made; node 0 is the root. ``left`` and ``right`` are NONE on leaves."""

    seed: int = 0
    feature: np.ndarray = _empty()
    cut: np.ndarray = _empty()
    left: np.ndarray = _empty()
    right: np.ndarray = _empty()
    n: np.ndarray = _empty()
    total: np.ndarray = _empty()
    depth: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))
    key: np.ndarray = None

    def __post_init__(self):
        if self.key is None:
            self.key = hashes(self.seed)

    def learn(self, nodes: np.ndarray, splits: Splits, chosen: np.ndarray) -> np.ndarray:
        """Note what is known of ``nodes`` and split the ``chosen`` ones; returns the new nodes, left and right in turn."""
        self.n[nodes], self.total[nodes] = splits.n, splits.total
        parents = nodes[chosen]
        new = len(self.feature) + np.arange(2 * len(parents))
        self.feature[parents], self.cut[parents] = splits.feature[chosen], splits.cut[chosen]
        self.left[parents], self.right[parents] = new[::2], new[1::2]
        for name in ("feature", "cut", "left", "right"):
            setattr(self, name, np.append(getattr(self, name), np.full(len(new), NONE)))
        for name, whole, left in (("n", splits.n, splits.left_n), ("total", splits.total, splits.left_total)):
            both = np.stack([left[chosen], (whole - left)[chosen]], axis=1).ravel()
            setattr(self, name, np.append(getattr(self, name), both))
        self.depth = np.append(self.depth, np.repeat(self.depth[parents] + 1, 2))
        self.key = np.append(self.key, hashes(np.repeat(self.key[parents], 2), np.tile([1, 2], len(parents)))[:len(new)])
        return new

    def copy(self) -> GrownTree:
        return GrownTree(**{k: v.copy() if isinstance(v, np.ndarray) else v for k, v in vars(self).items()})

    def means(self, stops: list[Stop]) -> tuple[np.ndarray, np.ndarray]:
        """For each stop and node the mean label of the leaf that the node is in or becomes, and whether that leaf lies above it."""
        own = np.rint(self.total / np.maximum(self.n, 1)).astype(np.int64)
        means, above = np.tile(own, (len(stops), 1)), np.zeros((len(stops), len(own)), bool)
        for parent in np.flatnonzero(self.left != NONE):  # parents come before their children
            for child in (self.left[parent], self.right[parent]):
                for k, stop in enumerate(stops):
                    if above[k, parent] or stop.ends(self.depth[parent], self.n[parent]):
                        means[k, child], above[k, child] = means[k, parent], True
        return means, above

    def nodes(self, bins: Bins, names: list[str], values: np.ndarray) -> dict[int, Node]:
        """The tree with feature names and thresholds on the features' own scale."""
        return {i: Node(None, None, None, None, float(self.n[i]), float(values[i])) if self.left[i] == NONE else
                Node(names[self.feature[i]], float(bins.bounds[self.feature[i]][self.cut[i]]), int(self.left[i]), int(self.right[i]), float(self.n[i]), None)
                for i in range(len(self.left))}


def leaves_reached(bins: Bins, trees: list[GrownTree], n_rows: int, row: np.ndarray, cell: np.ndarray) -> list[np.ndarray]:
    """For each tree the leaf that each row reaches."""
    # A matrix of the features that the trees split on; leaves point to its first column.
    used = np.unique(np.concatenate([t.feature[t.feature != NONE] for t in trees] + [np.zeros(1, np.int64)]))
    column = np.full(len(bins.bounds), NONE)
    column[used] = np.arange(len(used))
    found = np.tile(bins.common[used].astype(np.int32), (n_rows, 1))
    to = column[bins.feature[cell]]
    held = to != NONE
    found[row[held], to[held]] = cell[held] - bins.first[used][to[held]]
    out, rows, found = [], np.arange(n_rows) * len(used), found.ravel()
    for t in trees:
        leaf, own, at = t.left == NONE, np.arange(len(t.left)), np.zeros(n_rows, np.int64)
        # A right child comes right after the left one. No bin lies above a leaf's cut, so its rows stay.
        test, left, cut = np.where(leaf, 0, column[t.feature]), np.where(leaf, own, t.left), np.where(leaf, np.iinfo(np.int32).max, t.cut)
        for _ in range(int(t.depth.max())):
            at = left[at] + (found[rows + test[at]] > cut[at])
        out.append(at)
    return out


def cell_sums(node: np.ndarray, weight: np.ndarray, target: np.ndarray, row: np.ndarray, cell: np.ndarray,
              n_cells: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Node, cell, rows and targets of all cells with rows, ordered by node and cell. Rows of node NONE are left out."""
    held = (weight * (node != NONE))[row] > 0
    row, key = row[held], node[row[held]] * n_cells + cell[held]
    order = np.argsort(key, kind="stable")
    key, row = key[order], row[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
    sums = [np.add.reduceat(v[row], first) if len(key) else first for v in (weight, weight * target)]
    return key[first] // n_cells, key[first] % n_cells, *sums


def node_sums(node: np.ndarray, weight: np.ndarray, target: np.ndarray, n_nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and targets of each node."""
    n, total = np.zeros((2, n_nodes), np.int64)
    inside = node != NONE
    np.add.at(n, node[inside], weight[inside])
    np.add.at(total, node[inside], (weight * target)[inside])
    return n, total


@dataclass(frozen=True)
class Stop:
    """Where a tree ends: nodes of ``max_depth``, or of fewer than ``min_split`` rows, stay leaves."""

    max_depth: int | None = None
    min_split: int = 2

    def ends(self, depth: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (n < self.min_split) | (False if self.max_depth is None else depth >= self.max_depth)


def grow_below(tree: GrownTree, node: int, bins: Bins, rules: Rules, stops: list[Stop], weight: np.ndarray, label: np.ndarray,
               row: np.ndarray, cell: np.ndarray) -> np.ndarray:
    """Grow ``tree`` from ``node`` on until the last of ``stops`` ends it, on the rows that lie there.

    Returns, for each stop, every row's mean label in the leaf it would reach in a tree that ends there. A
    stricter stop only ends the same tree earlier, so one tree answers for all of them. Rows of weight 0 change
    nothing and are only carried along.
    """
    mean, above = tree.means(stops)
    means = np.repeat(mean[:, [node]], len(label), axis=1)
    running = np.repeat(~above[:, [node]], len(label), axis=1)
    nodes, at = np.array([node]), np.zeros(len(label), np.int64)
    while len(nodes):
        n, total = node_sums(at, weight, label, len(nodes))
        inside = np.flatnonzero(at != NONE)
        mean = np.rint(total / np.maximum(n, 1)).astype(np.int64)[at[inside]]
        open_for_any = np.zeros(len(nodes), bool)
        for values, going, stop in zip(means, running, stops):
            values[inside] = np.where(going[inside], mean, values[inside])
            ended = stop.ends(tree.depth[nodes], n)
            going[inside] &= ~ended[at[inside]]
            open_for_any |= ~ended
        at = np.where(at == NONE, NONE, np.where(open_for_any[at], at, NONE))
        found = choose_splits(bins, rules, tree.key[nodes], n, total, *cell_sums(at, weight, label, row, cell, len(bins.feature)))
        chosen = np.flatnonzero(found.feature != NONE)
        new = tree.learn(nodes, found, chosen)
        place = np.full(len(nodes) + 1, NONE)  # the last one is for rows that have arrived
        place[chosen] = np.arange(len(chosen))
        moving = place[at] != NONE
        left = bins.at_most(row, cell, found.feature[at], found.cut[at])
        at = np.where(moving, 2 * place[at] + ~left, NONE)
        held = moving[row]
        row, cell, nodes = row[held], cell[held], new
    return means
