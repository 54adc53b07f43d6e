"""The ranking of documents against a direct computation of every score, on small made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from shelfcast.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def direct(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    held = [(i, Counter(terms(t))) for i, t in docs if i is not None and terms(t)]
    n_docs, n_terms = len(held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item in dict.fromkeys(i for i, _ in items):
        wanted = {t for i, text in items if i == item for t in terms(text)}
        scores = []
        for i, c in held:
            m = 100 - 50 + (50 * c.total() * n_docs) // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in wanted & c.keys())
            scores += [(-score, i)] * (score > 0)
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("seed_docs,cells", [(50_000, 3 << 20), (60, 900)])
def test_ranking_matches_direct_scores(spark, monkeypatch, seed_docs, cells):
    """With one block of queries, and with several blocks and a floor from some of the documents."""
    monkeypatch.setattr(lexical_search, "SEED_DOCS", seed_docs)
    monkeypatch.setattr(lexical_search, "CELLS", cells)
    rng = random.Random(1)
    pool = [a + b for a in ("ab", "Cd", "é", "7", "ß") for b in ("", "x", "Y", "中", "0q", "zz")]
    text = lambda n: "".join(rng.choice(pool) + rng.choice([" ", ", ", "_", "\n", "-"]) for _ in range(n))
    docs = [(i, text(rng.choice([1, 5, 30, 200]))) for i in range(400)]
    docs += [(1000 + i, docs[7][1]) for i in range(30)] + [(5, docs[5][1]), (None, "ab ab"), (2000, None), (2001, ""), (2002, "?! _"), (2003, "ab " * 40_000), (2004, "q" * 60_000)]
    items = [(i, text(rng.randint(1, 25))) for i in range(60)] + [(60, None), (61, "?"), (62, "unseen words"), (3, "Cdx"), (63, docs[7][1])]
    frame = spark.createDataFrame([(i, t, 0, "kept") for i, t in docs], "doc_id long, text string, score int, terms string").repartition(5)
    got = lexical_search.rank_documents(frame, spark.createDataFrame(items, "item_id long, text string"), k=20)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == direct(docs, items, 20)


def test_empty_tables_give_no_ranks(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([("x", "a")], "item_id string, text string")
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0
    assert [r.item_id for r in lexical_search.rank_documents(docs, items).collect()] == ["x"]


def test_groups_of_pairs_are_closed_without_losing_any():
    rng = np.random.default_rng(3)
    queries, docs = (rng.integers(0, 50, (n, 40)) * (rng.random((n, 40)) < 0.2) for n in (70, 900))
    scores = queries @ docs.T
    floor = np.sort(scores, axis=1)[:, -5]
    q, d, score = lexical_search.pairs_above(lexical_search._levels(queries), lexical_search._levels(docs), floor)
    assert {*zip(q.tolist(), d.tolist(), score.tolist())} == {(i, j, scores[i, j]) for i, j in np.argwhere((scores >= floor[:, None]) & (scores > 0)).tolist()}
