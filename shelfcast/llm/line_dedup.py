"""Removal of passages that documents repeat.

A passage goes where ``min_words`` words in a row or more stand, byte for byte, in a document
with a smaller id or further up in the same text. Of each passage the first copy stays.

Comparing every run of ``min_words`` words would take many times the room of the texts, so
few words are looked up first. Each text picks seeds, short runs of words whose hash is the
smallest among their neighbours. Seeds depend on nearby words alone, and every run of
``min_words`` words holds one, so equal passages share their seeds wherever they stand. Only
runs whose own seed occurs elsewhere are compared, by 96 bits of hash over their bytes. Texts
equal as a whole are found by a digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.words import _BASE, blocks, mix, text_buffer, word_spans
from shelfcast.llm.workers import prepare_workers
from shelfcast.session import materialize

_SPANS = "__repeated_spans"
_SEEDS = "__repeated_seeds"
_OF = "__of"
_TO_THE_END = (1 << 31) - 1
_BYTE = np.random.default_rng(6).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_OTHER_BASE = np.uint64(0xD6E8FEB86659FD93)


def _byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the bytes of each word, and of each word with the white space after it."""
    lo, hi = int(starts[0]), int(ends[-1])
    bounds = np.column_stack((starts, ends)).ravel() - lo
    lengths = np.diff(np.append(bounds, hi - lo + 1))
    powers = np.full(int(lengths.max()), _BASE, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    within = np.arange(hi - lo + 1) - np.repeat(bounds, lengths)
    sums = np.add.reduceat(np.append(_BYTE[data[lo:hi]], np.uint64(0)) * powers[within], bounds)
    word = mix(sums[::2])
    return word, mix(word + sums[1::2] * _OTHER_BASE)


def _runs(word: np.ndarray, spaced: np.ndarray, width: int, base: np.uint64) -> np.ndarray:
    """Hash of the bytes of every ``width`` words in a row."""
    n = len(word) - width + 1
    rolled = np.zeros(n, np.uint64)
    for k in range(width - 1):
        rolled = rolled * base + spaced[k:k + n]
    return mix(rolled * base + word[width - 1:])


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` values in a row."""
    span = 1
    while 2 * span <= width:
        values, span = pick(values[:-span], values[span:]), 2 * span
    rest = width - span
    return pick(values[:len(values) - rest], values[rest:]) if rest else values


class Words:
    """The words of some texts: bounds in bytes, text numbers, hashes and seeds."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, min_words: int):
        self.starts, self.ends = word_spans(data, offsets)
        self.text = np.searchsorted(offsets, self.starts, side="right") - 1
        self.min_words, self.seed_words = min_words, max(1, min_words // 4)
        self.seeds, self.hashes = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        if len(self.starts) < min_words:
            return
        self.bytes = _byte_hashes(data, self.starts, self.ends)
        whole = self.text[min_words - 1:] == self.text[:len(self.text) - min_words + 1]  # the run from this word ends in the same text
        seeds = _runs(*self.bytes, self.seed_words, _BASE)
        near = min_words - self.seed_words + 1
        self.least = np.where(whole, _sliding(np.minimum, seeds, near), np.uint64(0))
        around = np.zeros(near - 1, np.uint64)
        self.seeds = np.flatnonzero(_sliding(np.maximum, np.concatenate((around, self.least, around)), near) == seeds)
        self.hashes = seeds[self.seeds]

    def runs(self, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word and two hashes of each run of ``min_words`` words whose own seed, the smallest in it, is ``repeated``."""
        if not len(self.seeds):
            return self.seeds, self.hashes, self.hashes
        known = np.full(len(self.starts) - self.seed_words + 1, ~np.uint64(0))
        known[self.seeds[repeated]] = self.hashes[repeated]
        at = np.flatnonzero(_sliding(np.minimum, known, self.min_words - self.seed_words + 1) == self.least)
        return at, *(_runs(*self.bytes, self.min_words, base)[at] for base in (_BASE, _OTHER_BASE))


def _lists(lengths: np.ndarray, values: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    at = pa.array(np.concatenate(([0], np.cumsum(lengths))), pa.int32())
    return pa.ListArray.from_arrays(at, pa.array(values, kind))


def _find_seeds(min_words: int):
    """Seeds of each text of ``min_words`` words or more; the last bit tells whether the text has the seed twice."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            for a, b in blocks(offsets):
                words = Words(data, offsets[a:b + 1], min_words)
                of = words.text[words.seeds]
                seeds = words.hashes & ~np.uint64(1)
                order = np.lexsort((seeds, of))
                same = (seeds[order][1:] == seeds[order][:-1]) & (of[order][1:] == of[order][:-1])
                seeds[order[1:][same]] |= np.uint64(1)
                n = np.bincount(of, minlength=b - a)
                long = np.flatnonzero(n)
                digests = [hashlib.blake2b(data[offsets[a + i]:offsets[a + i + 1]], digest_size=16).digest() for i in long.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(long + a)), pa.array(digests, pa.binary()),
                     pa.array([int.from_bytes(d[:8], "little", signed=True) for d in digests], pa.int64()),
                     _lists(n[long], seeds.view(np.int64), pa.int64())], ["id", "digest", "short", "seeds"])
    return run


def _find_runs(id_col: str, text_col: str, min_words: int):
    """Runs of words to compare, from texts with the numbers of their repeated seeds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column(_SEEDS).is_valid())
            data, offsets = text_buffer(batch.column(text_col))
            ids = batch.column(id_col).cast(pa.int64())
            for a, b in blocks(offsets):
                words = Words(data, offsets[a:b + 1], min_words)
                lists = batch.column(_SEEDS).slice(a, b - a)
                first_seed = np.searchsorted(words.text[words.seeds], np.arange(b - a))
                repeated = np.zeros(len(words.seeds), bool)
                repeated[np.repeat(first_seed, lists.value_lengths().to_numpy()) + lists.flatten().to_numpy()] = True
                at, one, two = words.runs(repeated)
                of = words.text[at]
                first_word = np.searchsorted(words.text, np.arange(b - a))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(one.view(np.int64)), pa.array((two >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                     ids.take(pa.array(of + a)), pa.array((at - first_word[of]).astype(np.int32))], ["one", "two", "id", "at"])
    return run


def remove_spans(text: str, begin: np.ndarray, end: np.ndarray) -> tuple[str, int]:
    """Text without the words from each ``begin`` up to its ``end``, and how many words went."""
    raw = text.encode()
    starts, _ = word_spans(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]))
    n = len(starts)
    depth = np.bincount(np.minimum(begin, n), minlength=n + 1) - np.bincount(np.minimum(end, n), minlength=n + 1)
    gone = np.cumsum(depth)[:n] > 0
    starts[0] = 0  # white space before the first word goes with it
    edges = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False]))))
    cuts = [0, *np.append(starts, len(raw))[edges].tolist(), len(raw)]
    return b"".join(raw[a:b] for a, b in zip(cuts[::2], cuts[1::2])).decode(), int(gone.sum())


def _remove(text_col: str, removed_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, gone = batch.column(text_col).to_pylist(), np.zeros(len(batch), np.int64)
            spans = batch.column(_SPANS)
            for i in np.flatnonzero(spans.is_valid().to_numpy(zero_copy_only=False)).tolist():
                begin, end = (x.to_numpy() for x in spans[i].values.flatten())
                texts[i], gone[i] = remove_spans(texts[i], begin, end)
            columns = {c: batch.column(c) for c in batch.schema.names if c != _SPANS} | {text_col: pa.array(texts, pa.string()), removed_col: pa.array(gone)}
            yield pa.RecordBatch.from_pydict(columns)
    return run


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", removed_col: str = "removed_words",
                             min_words: int = 20) -> DataFrame:
    """``docs`` without repeated passages, and the number of words taken from each text in ``removed_col``.

    Ids are longs; rows that share one are copies of one document and are treated alike. A null text stays null and an empty one empty. A text that consists of
    repeated passages alone becomes empty. Rows with a null id stay as they are, and do not count
    as copies.
    """
    prepare_workers(docs.sparkSession)
    docs = docs.drop(removed_col)
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    found = materialize(source.mapInArrow(_find_seeds(min_words), "id long, digest binary, short long, seeds array<long>"), "seeds")
    firsts = found.groupBy("digest").agg(F.min("id").alias("keep"), F.max("id").alias("last")).where("keep < last").drop("last")
    copies = materialize(found.select("id", "digest").join(firsts, "digest").where("id != keep").select("id").distinct(), "copies")

    # Seeds and runs are each shuffled once: sorted by key, a row meets those before it.
    seeds = (found.join(copies, "id", "left_anti").select("id", "short", F.posexplode("seeds").alias("nth", "seed"))
             .select("id", "short", "nth", F.shiftright("seed", 1).alias("key"), (F.col("seed").bitwiseAND(1) == 1).alias("twice")))
    alike = Window.partitionBy("key")
    repeated = (F.min("short").over(alike) != F.max("short").over(alike)) | F.max("twice").over(alike)
    by_text = (seeds.withColumn("repeated", repeated).where("repeated").groupBy("id").agg(F.collect_list("nth").alias(_SEEDS))
               .withColumnRenamed("id", _OF))
    runs = (docs.select(id_col, text_col).join(by_text, F.col(id_col) == F.col(_OF)).drop(_OF)
            .mapInArrow(_find_runs(id_col, text_col, min_words), "one long, two int, id long, at int"))
    in_order = Window.partitionBy("one", "two").orderBy("id", "at")
    begin = F.when(F.col("id") == F.col("keep"), F.greatest("at", F.col("keep_at") + min_words)).otherwise(F.col("at"))
    spans = materialize(
        runs.select("*", F.first("id").over(in_order).alias("keep"), F.first("at").over(in_order).alias("keep_at"))
        .where("id != keep or at != keep_at").select("id", begin.alias("begin"), (F.col("at") + min_words).alias("end"))
        .union(copies.select("id", F.lit(0), F.lit(_TO_THE_END)))
        .groupBy("id").agg(F.collect_list(F.struct("begin", "end")).alias(_SPANS)).withColumnRenamed("id", _OF), "spans")
    return (docs.join(spans, F.col(id_col) == F.col(_OF), "left").drop(_OF)
            .mapInArrow(_remove(text_col, removed_col), docs.withColumn(removed_col, F.lit(0).cast("long")).schema))
