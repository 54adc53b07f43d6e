"""Passages of benchmark items in documents, with small edits allowed.

Windows of an item's size are laid over a document wherever it has one of the item's anchors, in
the place that the anchor has in the item. Anchors are the item's rarest words and pairs of neighbouring words, as
many as it takes for one to come through the largest number of edits with the wanted recall. Items and windows are embedded by random walks over their bytes, from the anchor to either end: a walk copies the byte it stands on to the
output and then, by a random bit for this step and byte, stays or moves on. After an insertion
or deletion two walks soon fall into step again, so a small edit distance becomes a small
number of differing output bytes. Keys of a few sampled output bytes, taken again and again,
are compared; enough keys are used for the wanted recall at the largest edit distance. Windows that
share a key with the item, and do not differ from it in far more sampled bytes than that distance changes, are
verified by their exact edit distance.

Letters A to Z are compared in lower case and every white space as one space.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.words import _BASE, _SPACE, blocks, hash_spans, mix, text_buffer, word_spans
from shelfcast.llm.workers import prepare_workers

KEY_BYTES = 4
RECALL = 0.999
DIFFERING = 0.5  # share of output bytes that the largest edit distance changes, at most
MARGIN = 0.15  # by how much more of the sampled bytes may differ before a window is dropped without verification
MIN_BYTES = 20  # shorter items stand in too many texts to tell a leak
ITEM_BLOCK = 5000  # items searched for in one pass over the documents

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[_SPACE] = 32


@dataclass
class Items:
    ids: list[int]
    texts: list[bytes]
    words: np.ndarray  # anchor word hashes in ascending order, with the item and place of each
    item: np.ndarray
    place: np.ndarray
    bits: np.ndarray  # of the walks, by step and byte
    keys: np.ndarray  # for each key and byte in it, where it is sampled in the window (0 to 1)
    sampled: np.ndarray  # the anchors' output there


def sample_walks(texts: np.ndarray, anchors: np.ndarray, before: np.ndarray, after: np.ndarray, bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Output bytes sampled from the walks over windows that reach from ``before`` to ``after`` each anchor.

    Both walks take two steps for each byte of the window; rows are the bytes of the keys.
    """
    steps = (keys.reshape(-1, 1) * 2 * (before + after)).astype(np.int64)
    back = steps < 2 * before
    steps -= np.where(back, 0, 2 * before)
    out = np.zeros(steps.shape, np.uint8)
    last = len(texts) - 1
    for direction, reach, mine in ((-1, before, back), (1, after, ~back)):
        # The longest walks come first, so that those that have ended are left out of each step.
        order = np.argsort(-reach, kind="stable")
        reach, start, column = reach[order], anchors[order], np.argsort(order)
        walk = np.zeros((2 * int(reach.max(initial=0)) + 1, len(anchors)), np.uint8)
        at = np.zeros(len(anchors), np.int64)
        going = np.searchsorted(-2 * reach, -np.arange(len(walk)), side="right")
        for step, n in enumerate(going.tolist()):
            here = at[:n]
            c = np.where(here < reach[:n], texts[np.clip(start[:n] + direction * here, 0, last)], 0)
            walk[step, :n] = c
            here += bits[step][c]
        np.copyto(out, walk[np.minimum(steps, len(walk) - 1), column], where=mine)
    return out


def edit_distance_within(item: bytes, text: bytes) -> tuple[int, int]:
    """Smallest edit distance between ``item`` and any part of ``text``, and where that part ends.

    Bit-parallel dynamic programming: one column of the table is two integers.
    """
    m, masks = len(item), {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << m) - 1, 1 << (m - 1)
    plus, minus, score, best, end = full, 0, m, m, 0
    for j, c in enumerate(text):
        eq = masks.get(c, 0)
        xv = eq | minus
        xh = (((eq & plus) + plus) ^ plus) | eq
        ph, mh = minus | (~(xh | plus) & full), plus & xh
        score += bool(ph & top) - bool(mh & top)
        ph, mh = (ph << 1) & full, (mh << 1) & full
        plus, minus = mh | (~(xv | ph) & full), ph & xv
        if score < best:
            best, end = score, j + 1
    return best, end


def anchor_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word, where each character of a script without spaces is a word."""
    starts, ends = word_spans(data, offsets)
    part = data[int(offsets[0]):int(offsets[-1])]
    thai = np.append((part[:-1] == 0xE0) & (part[1:] >= 0xB8), False) if len(part) else np.zeros(0, bool)
    single = np.flatnonzero((part >= 0xE3) & (part <= 0xEF) | thai) + int(offsets[0])
    if not len(single):
        return starts, ends
    both = np.union1d(starts, single)
    return both, np.minimum(np.append(both[1:], offsets[-1]), ends[np.searchsorted(starts, both, side="right") - 1])


def choose_anchors(lengths: np.ndarray, word_counts: np.ndarray, pair_counts: np.ndarray, max_edits: float) -> tuple[np.ndarray, np.ndarray]:
    """Which words of an item, and which pairs of neighbours, by their first word, are its anchors.

    They are taken in the order of their counts, the rarest first, until the chance that edits hit them all is
    below 1 - ``RECALL``; an item with too few words for that uses all. A word is hit where one of its bytes
    or the white space beside it is edited.
    """
    whole, n = ((1 - max_edits) ** (lengths + 2.0)).tolist(), len(lengths)
    order = np.argsort(np.concatenate([word_counts, pair_counts]), kind="stable")

    def chosen(size: int) -> tuple[np.ndarray, np.ndarray]:
        mark = np.zeros(2 * n - 1, bool)
        mark[order[:size]] = True
        return mark[:n], mark[n:]

    def lost(size: int) -> float:
        """The chance that none of the first ``size`` anchors is whole."""
        words, pairs = chosen(size)
        last_whole, last_hit = 0.0, 1.0
        for p, alone, paired in zip(whole, words.tolist(), [False, *pairs.tolist()]):
            last_whole, last_hit = 0.0 if alone else (last_hit + (0.0 if paired else last_whole)) * p, (last_whole + last_hit) * (1 - p)
        return last_whole + last_hit

    few, many = 0, len(order)
    while few < many:
        size = (few + many) // 2
        few, many = (few, size) if lost(size) < 1 - RECALL else (size + 1, many)
    return chosen(few)


def _among(keys: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Places of the hashes that may be among the keys; most others differ from all of them in their last bits already."""
    known = np.zeros(1 << 20, bool)
    known[keys & np.uint64(len(known) - 1)] = True
    return np.flatnonzero(known[hashes & np.uint64(len(known) - 1)])


def count_in_documents(source: DataFrame, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of ``texts`` and of their pairs of neighbours, and how often each stands in all documents."""
    data, offsets = text_buffer(pa.array(texts, pa.string()))
    words = hash_spans(_FOLD[data], anchor_spans(_FOLD[data], offsets)[0], int(offsets[-1]))
    keys = np.unique(np.concatenate([words, word_pairs(words)]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(keys), np.int64)
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            data = _FOLD[data]
            for a, b in blocks(offsets):
                starts, _ = anchor_spans(data, offsets[a:b + 1])
                words = hash_spans(data, starts, int(offsets[b]))
                text = np.searchsorted(offsets[a:b + 1], starts, side="right")
                for found in (words, word_pairs(words)[text[1:] == text[:-1]]):
                    found = found[_among(keys, found)]
                    at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
                    n += np.bincount(at[keys[at] == found], minlength=len(keys))
        there = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(n[there])], ["at", "n"])

    counts = np.zeros(len(keys), np.int64)
    if len(keys):
        for r in source.select("text").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():
            counts[r["at"]] = r["n"]
    return keys, counts


def index_items(ids: list[int], texts: list[str], max_edits: float, counted: tuple[np.ndarray, np.ndarray], seed: int = 11) -> Items:
    """Items of ``MIN_BYTES`` or more with their anchors and the samples of their walks.

    ``counted`` tells how often their words and pairs stand in the documents (see ``count_in_documents``).
    """
    rng = np.random.default_rng(seed)
    data, offsets = text_buffer(pa.array(texts, pa.string()))
    data = np.append(_FOLD[data], np.uint8(0))
    starts, ends = anchor_spans(data, offsets)
    words, text = hash_spans(data, starts, int(offsets[-1])), np.searchsorted(offsets, starts, side="right") - 1
    pairs = word_pairs(words)
    keys, counts = counted
    word_counts, pair_counts = (counts[np.searchsorted(keys, found)] for found in (words, pairs))
    anchors, kept = [], []
    for i in range(len(texts)):
        own = np.flatnonzero(text == i)
        if len(own) and ends[own[-1]] - starts[own[0]] >= MIN_BYTES:
            alone, paired = choose_anchors(ends[own] - starts[own], word_counts[own], pair_counts[own[:-1]], max_edits)
            for w, anchor in [*zip(own[alone].tolist(), words[own[alone]].tolist()), *zip(own[:-1][paired].tolist(), pairs[own[:-1][paired]].tolist())]:
                anchors.append((anchor, len(kept), int(starts[w] - starts[own[0]]), int(starts[w]), int(ends[own[-1]] - starts[w])))
            kept.append((ids[i], data[starts[own[0]]:ends[own[-1]]].tobytes()))
    anchors.sort()
    table = np.array(anchors, object).reshape(-1, 5)
    item, place, at, after = (table[:, k].astype(np.int64) for k in range(1, 5))
    bits = rng.integers(0, 2, (2 * max((len(t) for _, t in kept), default=0) + 2, 256))
    keys = rng.random((math.ceil(math.log(1 - RECALL) / math.log(1 - (1 - DIFFERING) ** KEY_BYTES)), KEY_BYTES))
    return Items([i for i, _ in kept], [t for _, t in kept], table[:, 0].astype(np.uint64), item, place, bits, keys,
                 sample_walks(data, at, place, after, bits, keys))


def word_pairs(words: np.ndarray) -> np.ndarray:
    """A hash for each word with the next one; none is that of a single word."""
    return mix(words[:-1] * _BASE + words[1:]) if len(words) > 1 else words[:0]


def _windows(items: Items, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, anchor and place of each word or pair of words that is an anchor of an item; once for each item it is in."""
    starts, _ = anchor_spans(data, offsets)
    words = hash_spans(data, starts, int(offsets[-1]))
    pairs = word_pairs(words)  # one that runs into the next text fits no item, or is verified and dropped
    starts, words = np.append(starts, starts[:len(pairs)]), np.append(words, pairs)
    hit = _among(items.words, words)
    lo, hi = np.searchsorted(items.words, words[hit], "left"), np.searchsorted(items.words, words[hit], "right")
    n = hi - lo
    anchor = np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n) + np.repeat(lo, n)
    word = np.repeat(starts[hit], n)
    return np.searchsorted(offsets, word, side="right") - 1, anchor, word


def find_items(items: Items, data: np.ndarray, offsets: np.ndarray, max_edits: float) -> list[tuple[int, int, int, int, int]]:
    """Text, item, first and last byte and edit distance of every passage found, the best for each text and item.

    ``data`` holds folded bytes.
    """
    text, anchor, word = _windows(items, data, offsets)
    found: dict[tuple[int, int], tuple[int, int, int]] = {}
    lengths = np.array([len(t) for t in items.texts], np.int64)
    order = np.argsort(items.item[anchor], kind="stable")
    for a in range(0, len(order), 4000):
        t, k, w = (x[order[a:a + 4000]] for x in (text, anchor, word))
        before, after = items.place[k], lengths[items.item[k]] - items.place[k]
        same = sample_walks(data, w, before, after, items.bits, items.keys) == items.sampled[:, k]
        shared = same.reshape(*items.keys.shape, -1).all(axis=1).any(axis=0) & (same.mean(axis=0) >= 1 - DIFFERING - MARGIN)
        for t, i, s in zip(t[shared].tolist(), items.item[k[shared]].tolist(), (w - before)[shared].tolist()):
            allowed = int(max_edits * lengths[i])
            best = found.get((t, i))
            if best and best[2] == 0:
                continue
            lo = max(s - allowed, int(offsets[t]))
            part = data[lo:min(s + int(lengths[i]) + allowed, int(offsets[t + 1]))].tobytes()
            at = part.find(items.texts[i])
            distance, end = (0, at + int(lengths[i])) if at >= 0 else edit_distance_within(items.texts[i], part)
            if distance <= allowed and (best is None or distance < best[2]):
                begin = end - edit_distance_within(items.texts[i][::-1], part[:end][::-1])[1] if distance else at
                found[t, i] = lo + begin - int(offsets[t]), lo + end - int(offsets[t]), distance
    return [(t, i, *f) for (t, i), f in found.items()]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            item_col: str = "item_id", item_text_col: str = "text", max_edits: float = 0.1) -> DataFrame:
    """``id, item, start, end, edits`` of each item that a document holds with up to ``max_edits`` of its length in edits.

    ``start`` and ``end`` count code points. Where a document has an item more than once, the
    closest passage is returned. Items of under ``MIN_BYTES``, null ones included, are too common to
    tell a leak and are left out; null and empty documents hold none. Repeated rows of
    ``docs`` have a result each, those of ``benchmark`` one together. Items are
    searched for in blocks of ``ITEM_BLOCK``, so what is sent to the tasks stays bounded.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text")).where("text is not null")
    n_blocks = max(1, math.ceil(items.count() * 1.1 / ITEM_BLOCK))
    schema = source.select("id").withColumns({"item": F.lit(0).cast("long"), "start": F.lit(0), "end": F.lit(0), "edits": F.lit(0)}).schema

    def search(block: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == block).distinct().orderBy("item", "text").collect()
        texts = [r["text"] for r in rows]
        shared = spark.sparkContext.broadcast(index_items([r["item"] for r in rows], texts, max_edits, count_in_documents(source, texts)))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                data, offsets = text_buffer(batch.column("text"))
                data = _FOLD[data]
                for a, b in blocks(offsets):
                    hits = find_items(index, data, offsets[a:b + 1], max_edits) if index.ids else []
                    points = []
                    for t, _, start, end, _ in hits:
                        raw = data[offsets[a + t]:offsets[a + t] + end].tobytes()
                        points.append((len(raw[:start].decode(errors="ignore")), len(raw.decode(errors="ignore"))))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").take(pa.array([a + h[0] for h in hits], pa.int64())), pa.array([index.ids[h[1]] for h in hits], pa.int64()),
                         pa.array([p[0] for p in points], pa.int32()), pa.array([p[1] for p in points], pa.int32()), pa.array([h[4] for h in hits], pa.int32())],
                        ["id", "item", "start", "end", "edits"])

        return source.mapInArrow(run, schema)

    found = search(0)
    for block in range(1, n_blocks):
        found = found.union(search(block))
    return found.withColumnsRenamed({"id": id_col, "item": item_col})
