"""The highest-scoring documents for each of many queries, by the words that both hold.

A score sums, over a query's terms, the term's weight times its impact in the document. Queries and
documents each form a hierarchy of groups, and a group holds the largest value of every term among its
members: its coordinate maxima. The product of two such vectors bounds the score of every pair below
the two groups, so a pair of groups goes as a whole if that bound is under the weakest k-th score of
its queries. The other pairs are opened, down to single scores. No pair that belongs in the result is
lost, and all numbers are whole, so the ranking is exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from shelfcast.llm.workers import prepare_workers
from shelfcast.session import materialize

LETTERS = bytes(range(128, 256)) + b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
_AS_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if c in LETTERS else 32 for c in range(256))
CELLS = 3 << 20  # entries of the largest matrix that a task holds
FANOUT = 8
SEED_DOCS = 50_000  # documents that are searched first, for a k-th score to begin with


def terms_of(text: str | None) -> list[bytes]:
    """Longest runs of ASCII letters, digits and all characters beyond ASCII, with A to Z lower-cased."""
    return (text or "").encode().translate(_AS_TERMS).split()


def term_weight(n_docs: int, df: int) -> int:
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))


def _query_blocks(queries: DataFrame) -> Iterator[dict]:
    """Distinct terms of each query, in blocks whose queries and terms fit a matrix of ``CELLS`` entries.

    The driver holds one block at a time.
    """
    block, terms = {}, set()
    for row in queries.toLocalIterator():
        own = set(terms_of(row.text)) | block.get(row.id, set())
        if block and (len(block) + 1) * len(terms | own) > CELLS:
            yield block
            block, terms = {}, set()
        block[row.id], terms = own, terms | own
    if block:
        yield block


def _count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, tf``: all terms of each document, and which of the vocabulary it holds how often."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            sizes, ids, times, ends = [], [], [], [0]
            for text in batch.column("text"):
                found = terms_of(text.as_py())
                counts = Counter(found)
                held = counts.keys() & known.keys()
                sizes.append(len(found))
                ids.extend(map(known.__getitem__, held))
                times.extend(map(counts.__getitem__, held))
                ends.append(len(ids))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v, t)) for v, t in ((ids, pa.int32()), (times, pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "tf"])

    return docs.mapInArrow(run, "doc_id long, n long, terms array<int>, tf array<long>")


def _maxima(matrix: np.ndarray) -> np.ndarray:
    """Largest value of each column in every ``FANOUT`` rows."""
    return np.maximum.reduceat(matrix, np.arange(0, len(matrix), FANOUT))


def _levels(matrix: np.ndarray) -> list[np.ndarray]:
    """Coordinate maxima of the hierarchy over the rows, from the top group down to the rows themselves."""
    levels = [matrix]
    while len(levels[0]) > FANOUT:
        levels.insert(0, _maxima(levels[0]))
    return levels


def pairs_above(queries: list[np.ndarray], docs: list[np.ndarray], floor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query row, document row and score of all pairs that score above 0 and no less than the query's ``floor``."""
    depth = max(len(queries), len(docs))
    floors = [floor]
    while len(floors) < len(queries):
        floors.insert(0, np.minimum.reduceat(floors[0], np.arange(0, len(floors[0]), FANOUT)))
    # The shallower hierarchy waits at its top until the other one is as close to its rows.
    step = lambda levels, d: max(0, d - depth + len(levels))
    open_pairs = np.ones((len(queries[0]), len(docs[0])), bool)
    for d in range(depth):
        a, b = step(queries, d), step(docs, d)
        if d and a != step(queries, d - 1):
            open_pairs = np.repeat(open_pairs, FANOUT, axis=0)[:len(queries[a])]
        if d and b != step(docs, d - 1):
            open_pairs = np.repeat(open_pairs, FANOUT, axis=1)[:, :len(docs[b])]
        rows, cols = np.flatnonzero(open_pairs.any(axis=1)), np.flatnonzero(open_pairs.any(axis=0))
        bound = queries[a][rows] @ docs[b][cols].T
        keep = (bound >= np.maximum(floors[a][rows], 1)[:, None]) & open_pairs[np.ix_(rows, cols)]
        open_pairs = np.zeros_like(open_pairs)
        open_pairs[np.ix_(rows, cols)] = keep
        if not keep.any():
            break
    else:
        i, j = np.nonzero(keep)
        return rows[i], cols[j], bound[i, j]
    none = np.zeros(0, np.int64)
    return none, none, none


def _search(vectors: DataFrame, weights: np.ndarray, floor: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """``query, doc_id, score``: from each task, the ``k`` best documents of every query that reach its ``floor``."""
    shared = vectors.sparkSession.sparkContext.broadcast((weights, floor))
    width = weights.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, floor = shared.value
        # Products of whole numbers below 2^53 are exact in floating point, which is far faster.
        exact = np.float64 if weights.sum(axis=1).max() * 1e6 < 2 ** 53 else np.int64
        queries, floor = _levels(weights.astype(exact)), floor.copy()
        strongest = weights.max(axis=0)
        best = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            lists, tf = batch.column("terms"), batch.column("tf").flatten().to_numpy()
            size = np.diff(lists.offsets.to_numpy())
            n, terms, ids = batch.column("n").to_numpy(), lists.flatten().to_numpy(), batch.column("doc_id").to_numpy()
            m = 50 + 50 * n * n_docs // n_terms
            impact = 1_000_000_000 * tf // (1000 * tf + 20 * np.repeat(m, size))
            row = np.repeat(np.arange(len(n)), size)
            # Documents with the same strongest term stand together, so that their maxima stay low.
            by_value = np.lexsort((impact * strongest[terms], row))
            last = np.cumsum(size)[size > 0] - 1
            lead = np.full(len(n), -1)
            lead[size > 0] = terms[by_value][last]
            order = np.lexsort((ids, lead))
            order = order[lead[order] >= 0]
            place = np.full(len(n), -1)
            place[order] = np.arange(len(order))
            by_place = np.argsort(place[row], kind="stable")
            at, terms, impact = place[row][by_place], terms[by_place], impact[by_place]
            part = max(1, CELLS // width)
            for a in range(0, len(order), part):
                lo, hi = np.searchsorted(at, (a, a + part))
                docs = np.zeros((min(part, len(order) - a), width), exact)
                docs[at[lo:hi] - a, terms[lo:hi]] = impact[lo:hi]
                q, d, score = pairs_above(queries, _levels(docs), floor)
                if not len(q):
                    continue
                q, d, score = (np.concatenate([x, y.astype(np.int64)]) for x, y in zip(best, (q, ids[order[a + d]], score)))
                ranked = np.lexsort((d, -score, q))
                q, d, score = q[ranked], d[ranked], score[ranked]
                rank = np.arange(len(q)) - np.searchsorted(q, q)
                best = [x[rank < k] for x in (q, d, score)]
                kth = rank == k - 1
                floor[q[kth]] = np.maximum(floor[q[kth]], score[kth])
        yield pa.RecordBatch.from_arrays([pa.array(best[0], pa.int32()), *map(pa.array, best[1:])], ["query", "doc_id", "score"])

    return vectors.mapInArrow(run, "query int, doc_id long, score long")


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best documents of each query, with their rank."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text", query_id_col: str = "item_id",
                   query_text_col: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` highest-scoring documents of each query, or all that score above 0, if fewer.

    With N documents that hold a term, L terms in all of them, n terms in the document, and df documents
    with the term, a term that occurs tf times adds

        floor(1000 ln((2N + 2) / (2df + 1))) * (10^9 tf div (1000 tf + 20 m)),  m = 50 + 50 n N div L

    where div rounds down. Equal scores are ranked by document id, which must be a whole number; rows
    without one are left out. Null texts have no terms. Rows of one query id are one query with the terms of
    all its texts. Repeated document rows count, and are ranked, as often as they occur.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    docs = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    queries = queries.select(F.col(query_id_col).alias("id"), F.col(query_text_col).alias("text")).orderBy("id")
    kind = queries.schema["id"].dataType
    result = spark.createDataFrame([], f"{query_id_col} {kind.simpleString()}, rank int, doc_id long, score long")
    for block in _query_blocks(queries):
        vocabulary = {t: i for i, t in enumerate(sorted(set().union(*block.values())))}
        if not vocabulary:
            continue
        vectors = materialize(_count_terms(docs, vocabulary).where("n > 0"), "term-counts")
        n_docs, n_terms = vectors.agg(F.count("*"), F.sum("n")).first()
        if not n_docs:
            continue
        df = np.zeros(len(vocabulary), np.int64)
        for term, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            df[term] = count
        # Queries that share their most frequent term stand together.
        own = sorted(((max((df[vocabulary[t]], vocabulary[t]) for t in terms), i) for i, terms in enumerate(block.values()) if terms))
        names = [list(block)[i] for _, i in own]
        weights = np.zeros((len(names), len(vocabulary)), np.int64)
        for row, name in enumerate(names):
            for t in block[name]:
                weights[row, vocabulary[t]] = term_weight(n_docs, int(df[vocabulary[t]]))
        # A k-th score among some documents is a floor for that among all.
        floor = np.zeros(len(names), np.int64)
        parts = max(1, n_docs // SEED_DOCS)
        if parts > 1:
            some = vectors.where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) == 0)
            for query, score in _best(_search(some, weights, floor, n_docs, n_terms, k), k).where(F.col("rank") == k).select("query", "score").toLocalIterator():
                floor[query] = score
        ids = spark.createDataFrame([Row(query=i, id=name) for i, name in enumerate(names)], f"query int, id {kind.simpleString()}")
        ranked = _best(_search(vectors, weights, floor, n_docs, n_terms, k), k).join(F.broadcast(ids), "query")  # a row for each query of the block
        result = result.union(materialize(ranked.select("id", "rank", "doc_id", "score"), "ranking"))
    return result
