"""Byte-pair encoding and decoding with the vocabulary of a byte-level tokenizer file.

A text is split into pieces (words with the space before them, numbers, punctuation, white
space). A piece starts as single bytes; the neighbouring pair with the lowest merge rank is
joined until no pair has a rank. Short pieces are merged many at a time in one matrix: each
row holds the parts of a piece and the rank of every adjacent pair, each step finds the least
rank of a row, deletes the boundary there and looks up the two ranks beside it. Long pieces
use a heap instead, as scanning them again and again would take quadratic time. Words that
a worker has seen before come from a cache of bounded size.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.workers import prepare_workers

TOKENIZER_FILE = "byte_bpe_50k.json"
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
SHORT = 32  # longest piece, in bytes, that is merged in the matrix
CACHE_WORDS = 350_000
_NONE = np.int32(2 ** 31 - 1)


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file, by letter."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in set(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairCodec:
    """Encodes and decodes texts with the vocabulary, merges and added tokens of a JSON tokenizer file."""

    def __init__(self, content: str) -> None:
        spec = json.loads(content)
        letters, vocab = _byte_letters(), spec["model"]["vocab"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {i: bytes(letters[c] for c in t) for t, i in vocab.items() if all(c in letters for c in t)}
        self.bytes_of |= {i: t.encode() for t, i in self.added.items()}
        self.first = np.array([vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])], np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.size = max(self.bytes_of) + 1
        pairs = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], np.int64)
        joined = np.array([vocab[a + b] for a, b in merges], np.int64)
        # Open addressing with a few probes finds the rank of very many pairs at once.
        self.bits = int(len(pairs) * 8).bit_length()
        self.slots = np.full((1 << self.bits) + 64, -1, np.int64)
        self.rank_at = np.full(len(self.slots), _NONE, np.int32)
        self.joined, self.probes = joined, 1
        for rank, (pair, slot) in enumerate(zip(pairs.tolist(), self._slot(pairs).tolist())):
            n = 1
            while self.slots[slot] != -1:
                slot, n = slot + 1, n + 1
            self.slots[slot], self.rank_at[slot], self.probes = pair, rank, max(self.probes, n)
        self.ranks = dict(zip(pairs.tolist(), range(len(pairs))))
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self.cache: dict[str, np.ndarray] = {}

    def _slot(self, pairs: np.ndarray) -> np.ndarray:
        return (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left * self.size + right
        slot = self._slot(pairs)
        out = np.where(self.slots[slot] == pairs, self.rank_at[slot], _NONE)
        for k in range(1, self.probes):
            out = np.where(self.slots[slot + k] == pairs, self.rank_at[slot + k], out)
        return out

    def _merge_short(self, pieces: list[bytes]) -> list[bytes]:
        """Packed token ids of pieces of equal length."""
        n, width = len(pieces), len(pieces[0])
        done = [b""] * n

        def finish(rows: np.ndarray, parts: np.ndarray) -> None:
            packed, size = parts.astype(np.int32).tobytes(), 4 * parts.shape[1]
            for k, r in enumerate(rows.tolist()):
                done[r] = packed[k * size:(k + 1) * size]

        parts = self.first[np.frombuffer(b"".join(pieces), np.uint8).reshape(n, width)]
        ranks = self._rank(parts[:, :-1], parts[:, 1:]) if width > 1 else np.zeros((n, 0), np.int32)
        rows = np.arange(n)
        while ranks.shape[1]:
            at = ranks.argmin(axis=1)
            least = ranks[np.arange(len(rows)), at]
            ended = least == _NONE
            finish(rows[ended], parts[ended])
            go = ~ended
            rows, parts, ranks, at, least = rows[go], parts[go], ranks[go], at[go], least[go]
            if not len(rows):
                return done
            # Every row loses one boundary: part ``at + 1`` goes, and so does rank ``at``.
            line, k = np.arange(len(rows)), np.arange(parts.shape[1])
            parts[line, at] = self.joined[least]
            parts = parts[k != at[:, None] + 1].reshape(len(rows), -1)
            ranks = ranks[k[:-1] != at[:, None]].reshape(len(rows), -1)
            left, right = at > 0, at < parts.shape[1] - 1
            ranks[line[left], at[left] - 1] = self._rank(parts[line[left], at[left] - 1], parts[line[left], at[left]])
            ranks[line[right], at[right]] = self._rank(parts[line[right], at[right]], parts[line[right], at[right] + 1])
        finish(rows, parts)
        return done

    def _merge_long(self, piece: bytes) -> bytes:
        """Packed token ids of one piece of any length, in time n log n."""
        part = self.first[np.frombuffer(piece, np.uint8)].tolist()
        n = len(part)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(part, part[1:])) if (r := self.ranks.get(a * self.size + b)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if part[i] != a or j >= n or part[j] != b:
                continue  # one of the two has been merged since
            part[i], part[j], after[i] = int(self.joined[rank]), -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < n and (r := self.ranks.get(part[x] * self.size + part[y])) is not None:
                    heapq.heappush(heap, (r, x, part[x], part[y]))
        return np.array([p for p in part if p >= 0], np.int32).tobytes()

    def _merge(self, pieces: set[str]) -> dict[str, bytes]:
        """Packed token ids of each piece."""
        by_length: dict[int, list[str]] = {}
        for p in pieces:
            n = len(p.encode())
            by_length.setdefault(n if n <= SHORT else 0, []).append(p)
        out: dict[str, bytes] = {}
        for n, group in by_length.items():
            raw = [p.encode() for p in group]
            out.update(zip(group, self._merge_short(raw) if n else map(self._merge_long, raw)))
        return out

    def _encode_pieces(self, text: str) -> bytes:
        """Packed ids of any text; added tokens are recognised."""
        parts = self.split_added.split(text) if self.split_added else [text]
        found = [PIECES.findall(p) for p in parts[::2]]
        ids = self._merge({p for x in found for p in x})
        out = [b"".join(map(ids.__getitem__, x)) for x in found]
        for i, added in enumerate(parts[1::2]):
            out[i] += np.int32(self.added[added]).tobytes()
        return b"".join(out)

    def _learn(self, words: set[str]) -> None:
        """Cache the ids of words that follow a space, or None where white space adjoins that space.

        A piece can hold the space before a word, and never runs past the next single space, so
        such words can be split into pieces on their own. Keys that begin with a space are words
        at the start of a text.
        """
        plain = [w for w in words if w and not w.lstrip(" ")[:1].isspace() and not w[-1].isspace()]
        found = [PIECES.findall(w[1:] if w[0] == " " else " " + w) for w in plain]
        ids = self._merge({p for x in found for p in x})
        self.cache.update(dict.fromkeys(words))
        self.cache.update(zip(plain, (ids[x[0]] if len(x) == 1 else b"".join([ids[p] for p in x]) for x in found)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as packed 32-bit integers."""
        split = [t.split(" ") for t in texts]
        for found in split:
            found[0] = " " + found[0]
        words = set().union(*split)
        new = words - self.cache.keys()
        if len(self.cache) + len(new) > CACHE_WORDS:
            self.cache.clear()
            new = words
        self._learn(new)
        out = []
        for text, found in zip(texts, split):
            ids = [*map(self.cache.__getitem__, found)]
            odd = None in ids or any(t in text for t in self.added)
            out.append(self._encode_pieces(text) if odd else b"".join(ids))
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of token ids; ids outside the vocabulary are left out, broken UTF-8 is replaced."""
        try:
            found = [*map(self.bytes_of.__getitem__, ids)]
        except KeyError:
            found = [self.bytes_of.get(i, b"") for i in ids]
        return b"".join(found).decode(errors="replace")


@lru_cache(maxsize=2)
def _codec(content: str) -> BytePairCodec:
    return BytePairCodec(content)


def tokenizer_content(path: str | None = None) -> str:
    """A tokenizer file's text; by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def _parts(batch: pa.RecordBatch, name: str, rows: int = 1024) -> Iterator[tuple[pa.RecordBatch, list]]:
    for a in range(0, batch.num_rows, rows):
        part = batch.slice(a, rows)
        yield part, part.column(name).to_pylist()


def encode_texts(docs: DataFrame, tokenizer: str, text_col: str = "text", ids_col: str = "ids", decoded_col: str | None = None) -> DataFrame:
    """``docs`` with ``ids_col``, the token ids of each text. A null text counts as empty: no ids.

    ``tokenizer`` is the content of the tokenizer file. With ``decoded_col`` the ids are decoded
    again in the same pass, so that a worker holds the vocabulary once. Existing columns of these
    names are replaced.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(tokenizer)  # a vocabulary file, a few MB
    added = {ids_col: "array<int>"} | ({decoded_col: "string"} if decoded_col else {})
    docs = docs.drop(*added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for part, texts in _parts(batch, text_col):
                packed = codec.encode([t or "" for t in texts])
                ends = np.cumsum([0, *(len(p) // 4 for p in packed)])
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))
                new = [ids]
                if decoded_col:
                    new.append(pa.array([codec.decode(np.frombuffer(p, np.int32).tolist()) for p in packed], pa.string()))
                yield pa.RecordBatch.from_arrays([*part.columns, *new], [*part.schema.names, *added])
        codec.cache.clear()  # the worker lives on, and other tasks need its memory

    return docs.mapInArrow(run, docs.withColumns({c: F.lit(None).cast(t) for c, t in added.items()}).schema)


def decode_ids(docs: DataFrame, tokenizer: str, ids_col: str = "ids", decoded_col: str = "decoded") -> DataFrame:
    """``docs`` with ``decoded_col``, the text of the token ids. Null ids count as none: empty text."""
    spark = docs.sparkSession
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(tokenizer)
    docs = docs.drop(decoded_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for a in range(0, batch.num_rows, 1024):
                part = batch.slice(a, 1024)
                lists = part.column(ids_col)
                ids, ends = lists.flatten().fill_null(-1).to_numpy().tolist(), np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy()).tolist()
                texts = pa.array([codec.decode(ids[x:y]) for x, y in zip([0, *ends], ends)], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, decoded_col])

    return docs.mapInArrow(run, docs.withColumn(decoded_col, F.lit(None).cast("string")).schema)
