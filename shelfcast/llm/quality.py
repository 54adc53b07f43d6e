"""Text quality learned from trusted good texts and unlabelled ones.

Only good texts are taken as labelled; all others may be good or bad. With ``prior``, the share
of good texts, the risk of a classifier is

    prior * loss(good as good) + max(0, loss(unlabelled as bad) - prior * loss(good as bad))

The second part estimates the loss on bad texts without any example of one. It cannot be
negative for real, so it is cut at zero, which stops the classifier from fitting the noise
between the two samples. The classifier is a small neural network over shape features of the
whole text: how its bytes are used, how words look and how often they repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.words import blocks, hash_spans, text_buffer, word_spans
from shelfcast.llm.workers import prepare_workers

SAMPLE_TEXTS = 20_000  # good texts, and unlabelled texts, to learn from at most
HIDDEN = 16

_CLASSES = {"lower": range(97, 123), "upper": range(65, 91), "digit": range(48, 58), "space": (32,), "break": (10,),
            "stop": map(ord, ".,"), "other_ascii": [*range(33, 44), 45, 47, *range(58, 65), *range(91, 97), *range(123, 127)]}
_CLASS = np.full(256, len(_CLASSES))
for _i, _codes in enumerate(_CLASSES.values()):
    _CLASS[[*_codes]] = _i
N_FEATURES = len(_CLASSES) + 1 + 7


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Feature rows of the texts between ``offsets``; one without words has zeros."""
    n, size = len(offsets) - 1, np.maximum(np.diff(offsets), 1)
    text_of_byte = np.repeat(np.arange(n), np.diff(offsets))
    kinds = len(_CLASSES) + 1
    used = np.bincount(text_of_byte * kinds + _CLASS[data[offsets[0]:offsets[-1]]], minlength=n * kinds).reshape(n, kinds) / size[:, None]
    starts, ends = word_spans(data, offsets)
    words = hash_spans(data, starts, int(offsets[-1]))
    text = np.searchsorted(offsets, starts, side="right") - 1
    count = np.maximum(np.bincount(text, minlength=n), 1)
    mean = lambda x: np.bincount(text, x, minlength=n) / count
    length = ends - starts
    average = mean(length)
    key = words ^ (text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, uses = np.unique(key, return_counts=True)
    _, first = np.unique(key, return_index=True)
    distinct = np.bincount(text[first], minlength=n) / count
    most = np.zeros(n)
    np.maximum.at(most, text[first], uses)
    again = np.zeros(len(words))
    again[1:] = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
    last = _CLASS[data[ends - 1]] == len(_CLASSES) - 1
    return np.column_stack((used, np.log1p(count) / 5, average / 10, np.sqrt(np.maximum(mean(length ** 2) - average ** 2, 0)) / 10,
                            distinct * np.log1p(count) / 5, most / count, mean(again), mean(last)))


@dataclass
class QualityModel:
    center: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    prior: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability that a text with these features is good."""
        x = np.clip((x - self.center) / self.scale, -8, 8)
        h = np.tanh(np.column_stack((x, np.ones(len(x)))) @ self.hidden)
        return 1 / (1 + np.exp(-np.column_stack((h, np.ones(len(h)))) @ self.output))


UNTRAINED = QualityModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros((N_FEATURES + 1, HIDDEN)), np.zeros(HIDDEN + 1), 0.5)


def train(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 3000, rate: float = 0.01, seed: int = 5) -> QualityModel:
    """Minimise the non-negative risk with Adam on random batches.

    Where the estimated loss on bad texts is negative, the step goes against its gradient.
    """
    rng = np.random.default_rng(seed)
    center, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-6
    m = QualityModel(center, scale, rng.normal(0, 0.3, (good.shape[1] + 1, HIDDEN)), np.zeros(HIDDEN + 1), prior)
    prepare = lambda x: np.column_stack((np.clip((x - center) / scale, -8, 8), np.ones(len(x))))
    good, unlabelled = prepare(good), prepare(unlabelled)
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in (m.hidden, m.output)]
    for t in range(1, steps + 1):
        g, u = good[rng.integers(0, len(good), 512)], unlabelled[rng.integers(0, len(unlabelled), 1024)]
        x = np.vstack((g, u))
        h = np.column_stack((np.tanh(x @ m.hidden), np.ones(len(x))))
        z = h @ m.output
        p = 1 / (1 + np.exp(-z))
        as_bad = np.logaddexp(0, z)
        bad_risk = as_bad[512:].mean() - prior * as_bad[:512].mean()
        d_bad = np.concatenate((-prior * p[:512] / 512, p[512:] / 1024))
        d_good = np.concatenate((prior * (p[:512] - 1) / 512, np.zeros(1024)))
        d = d_good + d_bad if bad_risk >= 0 else -d_bad
        slopes = [x.T @ ((d[:, None] * m.output[:-1]) * (1 - h[:, :-1] ** 2)), h.T @ d]
        for w, slope, (a, b) in zip((m.hidden, m.output), slopes, moments):
            slope = slope + 1e-4 * w
            a += 0.1 * (slope - a)
            b += 0.001 * (slope ** 2 - b)
            w -= rate * (1 - t / steps) * (a / (1 - 0.9 ** t)) / (np.sqrt(b / (1 - 0.999 ** t)) + 1e-8)
    return m


def _add_score(docs: DataFrame, text_col: str, kind: str, of_features) -> DataFrame:
    """``docs`` with ``score``: what ``of_features`` makes of the feature rows of a block of texts."""
    docs = docs.drop("score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(text_col))
            for a, b in blocks(offsets):
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([*part.columns, of_features(features(data, offsets[a:b + 1]))], [*part.schema.names, "score"])

    return docs.mapInArrow(run, docs.withColumn("score", F.lit(None).cast(kind)).schema)


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Learn from the texts in ``docs`` and the ids that ``labels`` marks as good (1).

    At most ``SAMPLE_TEXTS`` good texts and as many unlabelled ones, picked by the hash of the id,
    reach the driver as features. The share of good ones among all labels estimates the prior;
    labels of bad texts serve for nothing else. Null labels and texts count as absent. Without any
    good text nothing can be learned, and the model gives every text 0.5.
    """
    prepare_workers(docs.sparkSession)
    counts = labels.agg(F.count_if(F.col(label_col) == 1), F.count(label_col)).first()
    if not counts[0]:
        return UNTRAINED
    prior = min(max(counts[0] / counts[1], 0.05), 0.98)
    rows = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    chance = F.pmod(F.xxhash64("id", F.lit(9)), F.lit(1 << 30)) / float(1 << 30)

    def sample(rows: DataFrame, n: int) -> np.ndarray:
        picked = _add_score(rows.where(chance < 0.9 * SAMPLE_TEXTS / max(n, 1)).select("text"), "text", "array<double>",
                            lambda x: pa.array(list(x), pa.list_(pa.float64())))
        return picked.select("score").limit(SAMPLE_TEXTS).toArrow()["score"].combine_chunks().flatten().to_numpy().reshape(-1, N_FEATURES)

    trusted = labels.where(F.col(label_col) == 1).select(F.col(id_col).alias("id")).where(chance < 0.9 * SAMPLE_TEXTS / counts[0]).distinct()
    good = sample(rows.join(F.broadcast(trusted), "id", "left_semi"), 1)
    return train(good, sample(rows, rows.count()), prior) if len(good) else UNTRAINED


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that a text is good, 0 to 1.

    Null and empty texts, and those without words, get the score of an empty text. An existing
    column of that name is replaced.
    """
    prepare_workers(docs.sparkSession)
    return _add_score(docs, text_col, "double", lambda x: pa.array(model.score(x)))
