"""Tree growing and boosting against direct computations on small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest

from shelfcast.functions.growing import NONE, UNIT
from shelfcast.operators import boosting, boosting_blocks, tree_rows
from shelfcast.operators.tree_rows import learn_bins


def made_up_rows(n: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Two measures, one of them in few steps, three indicators and a constant."""
    rng = np.random.default_rng(seed)
    x = np.column_stack([rng.normal(size=n).round(2), rng.integers(-3, 4, n), *(rng.random((3, n)) < [[0.5], [0.1], [0.9]]), np.ones(n)]).astype(float)
    y = np.sin(2 * x[:, 0]) + 0.4 * x[:, 1] * x[:, 2] + x[:, 3] + 0.1 * rng.normal(size=n)
    return x, np.rint(y * UNIT) / UNIT


def as_frame(spark, x: np.ndarray, y: np.ndarray):
    return spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(zip(x.tolist(), y.tolist()))], "row_id long, features array<double>, label double")


def direct_boosting(x, y, bounds, s: boosting.Boosting) -> np.ndarray:
    """Predictions by trying every cut at every bound, node by node."""
    base = np.rint(y.sum() / len(y) * UNIT) / UNIT
    out = np.full(len(y), base)
    for _ in range(s.rounds):
        left = y - out
        level, leaves, done = [np.arange(len(y))], 1, []
        for depth in range(99):
            found = []
            for rows in level:
                best = (1e-9, None)
                score = lambda r: left[r].sum() ** 2 / (len(r) + s.l2)
                for f, cuts in enumerate(bounds):
                    for c in cuts:
                        a, b = rows[x[rows, f] <= c], rows[x[rows, f] > c]
                        if min(len(a), len(b)) >= s.min_rows:
                            gain = score(a) + score(b) - score(rows)
                            if gain > best[0] + 1e-9:
                                best = (gain, (a, b))
                found.append(best)
            can = [i for i, (_, split) in enumerate(found) if split and (s.max_depth is None or depth < s.max_depth)]
            can = sorted(can, key=lambda i: -found[i][0])[:None if s.max_leaves is None else s.max_leaves - leaves]
            leaves += len(can)
            done += [rows for i, rows in enumerate(level) if i not in can]
            level = [part for i in sorted(can) for part in found[i][1]]
            if not level:
                break
        for rows in done:
            out[rows] += np.rint(s.rate * left[rows].sum() / (len(rows) + s.l2) * UNIT) / UNIT
    return out


@pytest.mark.parametrize("settings", [boosting.Boosting(rounds=12, rate=0.3, max_depth=3, l2=1.0, max_bins=16),
                                      boosting.Boosting(rounds=3, rate=0.1, max_leaves=7, min_rows=20, max_bins=32)])
def test_small_fit_matches_direct_computation(spark, settings):
    x, y = made_up_rows(300)
    rows = as_frame(spark, x, y)
    bounds = learn_bins(rows, settings.max_bins).bounds
    model = boosting.fit_boosted_trees(rows, settings, "row_id")
    got = rows.select("row_id", model.prediction().alias("p")).orderBy("row_id").toPandas()["p"].to_numpy()
    assert np.abs(got - direct_boosting(x, y, bounds, settings)).max() < 1e-4


def test_every_tree_has_the_rate_and_the_penalty(spark):
    """One leaf, four rows: each round moves the rest of the way by rate * 4 / (4 + penalty)."""
    rows = spark.createDataFrame([(i, [float(i)], y) for i, y in enumerate([1.0, 1.0, 3.0, 3.0])], "row_id long, features array<double>, label double")
    model = boosting.fit_boosted_trees(rows, boosting.Boosting(rounds=2, rate=0.5, max_depth=1, l2=1.0), "row_id")
    step = 0.5 * 2 / 3
    want = 1 - (1 - step) ** 2
    assert [r.p for r in rows.select(model.prediction().alias("p")).collect()] == pytest.approx([2 - want, 2 - want, 2 + want, 2 + want], abs=1e-5)


def test_fit_ignores_row_order_and_skips_unusable_rows(spark):
    x, y = made_up_rows(2_000)
    rows = as_frame(spark, x, y)
    odd = spark.createDataFrame([(-1, None, 1.0), (-2, x[0].tolist(), None), (-3, [None] * 6, 5.0)], rows.schema)
    settings = boosting.Boosting(rounds=11, max_leaves=8)
    a = boosting.fit_boosted_trees(rows.repartition(1), settings, "row_id")
    b = boosting.fit_boosted_trees(rows.union(odd).repartition(7, "label"), settings, "row_id")
    assert a == b
    assert [r.p for r in odd.select(a.prediction().alias("p")).collect()] == [None, pytest.approx(a.base, abs=5), None]
    assert boosting.fit_boosted_trees(rows.limit(0), settings, "row_id").trees == []


def test_bins_hold_similar_numbers_of_rows(spark):
    rng = np.random.default_rng(0)
    x = np.column_stack([rng.lognormal(size=20_000), -rng.lognormal(size=20_000), rng.random(20_000) < 0.001])
    bins = learn_bins(as_frame(spark, x, x[:, 0]), 50)
    assert len(bins.bounds[2]) == 1 and bins.common[2] == 0
    for f in (0, 1):
        counts = np.bincount(np.searchsorted(bins.bounds[f], x[:, f]))
        assert 48 <= len(counts) <= 50 and counts.max() < 500
    row, cell = bins.cells(x)
    assert NONE not in cell and len(row) == sum((np.searchsorted(b, x[:, f]) != bins.common[f]).sum() for f, b in enumerate(bins.bounds))


@pytest.mark.parametrize("settings", [boosting.Boosting(rounds=5, rate=0.3, max_depth=4, l2=1.0, max_bins=16),
                                      boosting.Boosting(rounds=5, rate=0.1, max_leaves=9, min_rows=5, max_bins=32)])
def test_rows_in_memory_and_passes_over_a_table_give_the_same_trees(spark, monkeypatch, settings):
    x, y = made_up_rows(300)
    # The three indicators come last, as the places of those that are 1.
    rows = spark.createDataFrame([(i, [a[0], a[1], a[5]], np.flatnonzero(a[2:5]).tolist(), b) for i, (a, b) in enumerate(zip(x.tolist(), y.tolist()))],
                                 "row_id long, features array<double>, ones array<int>, label double")
    monkeypatch.setattr(boosting_blocks, "BLOCK_ROWS", (50, 60))
    monkeypatch.setattr(boosting_blocks, "RENEW", 2)
    fit = lambda: boosting.fit_boosted_trees(rows, settings, "row_id", indicators=3)
    held = fit()
    monkeypatch.setattr(boosting_blocks, "MOST_AT_ONCE", 1)
    merged = fit()
    monkeypatch.setattr(boosting, "MOST_SUMS", 0)
    passes = fit()
    assert held.trees == merged.trees == passes.trees
    assert {n.feature for t in held.trees for n in t.values()} & {"3", "4", "5"}


def test_sums_passed_on_in_small_pieces_give_the_same_trees(spark, monkeypatch):
    rows = as_frame(spark, *made_up_rows(300))
    monkeypatch.setattr(boosting, "MOST_SUMS", 0)
    fit = lambda: boosting.fit_boosted_trees(rows, boosting.Boosting(rounds=2, max_depth=3, max_bins=16), "row_id").trees
    whole = fit()
    monkeypatch.setattr(tree_rows, "_PIECE", 7)
    assert fit() == whole
