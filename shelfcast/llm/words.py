"""Word and shingle hashes of Arrow text batches, computed over whole byte buffers.

A word is a longest run of bytes other than space and the ASCII controls 9 to 13, with the
letters A to Z lower-cased. Words never cross documents. Equal words have equal 64-bit
hashes in every process, so hashes from different tasks can be compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20  # texts are worked on in blocks of about this many bytes

_rng = np.random.default_rng(20)
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_VALUE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_VALUE[65:91] = _VALUE[97:123]
_VALUE[_SPACE] = 0
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row and the offsets of each; a null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    off = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), off


def blocks(offsets: np.ndarray, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts holding about ``block_bytes`` bytes each, one text at least."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word of the texts between ``offsets``."""
    lo, hi = int(offsets[0]), int(offsets[-1])
    solid = ~_SPACE[data[lo:hi]]
    if not solid.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edge = np.zeros(hi - lo + 1, bool)
    edge[offsets - lo] = True
    begins = solid.copy()
    begins[1:] &= ~solid[:-1] | edge[1:-1]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:] | edge[1:-1]
    return np.flatnonzero(begins) + lo, np.flatnonzero(ends) + lo + 1


def hash_spans(data: np.ndarray, starts: np.ndarray, stop: int) -> np.ndarray:
    """Hash of the bytes from each start to the next one, white space left out."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = np.diff(np.append(starts, stop))
    lo = int(starts[0])
    within = np.arange(lo, stop) - np.repeat(starts, lengths)
    powers = np.full(int(lengths.max()), _BASE, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    return mix(np.add.reduceat(_VALUE[data[lo:stop]] * powers[within], starts - lo))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and where each text's words begin in that list (one more at the end)."""
    starts, _ = word_spans(data, offsets)
    return (hash_spans(data, starts, int(offsets[-1])),
            np.searchsorted(starts, offsets, side="left"))


def shingles_of(words: np.ndarray, first: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Per text, its distinct ``width``-word shingle hashes in ascending order.

    A text of fewer words has one shingle, the whole sequence; one without words has none.
    """
    rolled = words
    for k in range(1, width):
        rolled = rolled[:-1] * _BASE + words[k:] if len(rolled) > 1 else rolled[:0]
    rolled = mix(rolled)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            s = np.sort(rolled[a:b - width + 1])
            keep = np.empty(len(s), bool)
            keep[0] = True
            np.not_equal(s[1:], s[:-1], out=keep[1:])
            yield s[keep]
        elif b > a:
            h = words[a]
            with np.errstate(over="ignore"):
                for w in words[a + 1:b]:
                    h = h * _BASE + w
            yield mix(np.array([h ^ np.uint64(b - a)], np.uint64))
        else:
            yield rolled[:0]


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Distinct shingle hashes of each text of an Arrow column."""
    data, offsets = text_buffer(texts)
    for a, b in blocks(offsets):
        words, first = word_hashes(data, offsets[a:b + 1])
        yield from shingles_of(words, first, width)
