"""How the tokens of two tokenizers line up, and which pairs of tokens usually do.

Both tokenizers cut the same bytes, so a token of one and a token of the other are linked where they
overlap. Each pair of token ids gets an inverted list of the documents that hold it linked: for every
block of documents a compressed bitmap of places. Further bitmaps, the planes, hold the binary digits of
how often a document links the pair beyond once. Blocks share no document, so the corpus-wide bitmap of
a pair is theirs side by side, and its bits are counted block by block. The lists then carry each pair's
count back to the documents.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.bpe import PIECES, _byte_letters, tokenizer_content
from shelfcast.llm.workers import prepare_workers
from shelfcast.session import materialize

PIECE_FILE = "piece_bpe_32k.model"
BLOCK_DOCS = 8192  # documents of a block, so that a place fits 16 bits
BLOCK_LINKS = 1 << 21  # distinct pairs in documents after which a block ends early
PART_BYTES = 1 << 20  # texts that are aligned at once
BITMAP_BYTES = BLOCK_DOCS // 8

_DOC = "block long, place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string"
_PAIR = "a int, b int, plane int, places binary, docs int"


def piece_model(path: str | None = None) -> bytes:
    """A sentencepiece model's content; by default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE), "rb") as f:
        return f.read()


class Aligner:
    """Encodes texts with a byte-level tokenizer (A) and a sentencepiece model (B) and links their tokens."""

    def __init__(self, tokenizer: str, pieces: bytes) -> None:
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        self.tokenizer, spec, byte = tokenizer, json.loads(tokenizer), _byte_letters()
        vocab, special = spec["model"]["vocab"], {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
        spelled = {i: bytes(byte[c] for c in t) for t, i in vocab.items() if i not in special}
        joined = [vocab["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in spec["model"]["merges"]]
        if joined != sorted(joined):
            raise ValueError("the ids of the tokenizer's merges do not ascend, so they are no ranks")
        # Strings of special tokens in a text are plain text.
        self.a = Encoding("a", pat_str=PIECES.pattern, mergeable_ranks={t: i for i, t in spelled.items()}, special_tokens={})
        known = spelled | special
        self.bytes_a = [known.get(i, b"") for i in range(max(known) + 1)]
        self.b = SentencePieceProcessor(model_proto=pieces)
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b.vocab_size())))]
        self.length_a, self.length_b = (np.array([*map(len, x)], np.int64) for x in (self.bytes_a, self.bytes_b))
        # A token's text in a listing of groups, with what follows it: within its side, and at the end of it.
        self.names = [f"{i}{end}" for n, ends in ((len(self.bytes_a), ",|"), (len(self.bytes_b), ",;")) for end in ends for i in range(n)]

    def _encode_a(self, text: str) -> np.ndarray:
        try:
            return self.a.encode_to_numpy(text, disallowed_special=())
        except ValueError:  # millions of white-space characters in a row; the other library is slower, but takes them
            from tokenizers import Tokenizer

            slow = Tokenizer.from_str(self.tokenizer)
            slow.encode_special_tokens = True
            slow.no_truncation()
            return np.array(slow.encode(text, add_special_tokens=False).ids, np.int64)

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of a space and each text; none where the tokens don't spell just that."""
        a, b = [self._encode_a(" " + t) for t in texts], self.b.encode(texts, num_threads=1)
        for k, text in enumerate(texts):
            whole = b" " + text.encode()
            if not text or b"".join(map(self.bytes_a.__getitem__, a[k].tolist())) != whole or b"".join(map(self.bytes_b.__getitem__, b[k])) != whole:
                a[k], b[k] = [], []
        return [np.asarray(x, np.int64) for x in a], [np.asarray(x, np.int64) for x in b]

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Per text its numbers (A tokens, B tokens, groups, links) and listing of groups; per link its text and both ids."""
        a, b = self.encode(texts)
        counts = np.array([[*map(len, a)], [*map(len, b)]], np.int64)
        ids_a, ids_b = np.concatenate(a), np.concatenate(b)
        ends_a, ends_b = np.cumsum(self.length_a[ids_a]), np.cumsum(self.length_b[ids_b])
        text_ends = np.append(0, ends_a)[np.cumsum(counts[0])]
        in_a, in_b = (np.zeros(text_ends[-1] + 1, bool) for _ in range(2))
        in_a[ends_a], in_b[ends_b] = True, True
        # Between two neighbouring ends of any token lies the overlap of one A and one B token, and every overlap is such a stretch.
        links, group_end = np.flatnonzero(in_a | in_b), in_a & in_b
        groups = np.flatnonzero(group_end)
        # For each end, how many ends of a kind come before it: the token or group that it lies in.
        before = lambda marks: np.cumsum(marks, dtype=np.int32) - marks
        token_a, token_b, group = before(in_a), before(in_b), before(group_end)
        links_by_text, groups_by_text = (np.diff(np.searchsorted(x, text_ends, side="right"), prepend=0) for x in (links, groups))
        numbers = np.stack([*counts, groups_by_text, links_by_text], axis=1)

        # The listing has all A tokens of a group, then its B tokens; the last of either side has another sign after it.
        b_until, a_until = token_b[groups] + 1, token_a[groups] + 1
        group_a, group_b = group[ends_a], group[ends_b]
        listing = np.zeros(len(ids_a) + len(ids_b), np.int64)
        listing[np.arange(len(ids_a)) + np.append(0, b_until)[group_a]] = ids_a + len(self.bytes_a) * group_end[ends_a]
        listing[np.arange(len(ids_b)) + a_until[group_b]] = ids_b + 2 * len(self.bytes_a) + len(self.bytes_b) * group_end[ends_b]
        names, stops = listing.tolist(), np.cumsum(counts.sum(axis=0)).tolist()
        listed = ["".join(map(self.names.__getitem__, names[x:y]))[:-1] for x, y in zip([0, *stops], stops)]
        return numbers, listed, np.repeat(np.arange(len(texts)), links_by_text), ids_a[token_a[links]], ids_b[token_b[links]]


@lru_cache(maxsize=1)
def _aligner(tokenizer: str, pieces: bytes) -> Aligner:
    return Aligner(tokenizer, pieces)


def compress(places: np.ndarray, first: np.ndarray) -> pa.Array:
    """One binary value for each run of ascending ``places``: 16-bit places, or a bitmap where that is no longer."""
    ends = np.append(first[1:], len(places))
    size = 2 * (ends - first)
    dense = np.flatnonzero(size >= BITMAP_BYTES)
    data, parts, done = places.astype("<u2"), [], 0
    for k in dense.tolist():
        bits = np.zeros(BLOCK_DOCS, np.uint8)
        bits[places[first[k]:ends[k]]] = 1
        parts += [data[done:first[k]].tobytes(), np.packbits(bits).tobytes()]
        done = ends[k]
    size[dense] = BITMAP_BYTES
    offsets = np.append(0, np.cumsum(size)).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(b"".join([*parts, data[done:].tobytes()]))])


def expand(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every set place of the values that ``compress`` made: the row of its value, and the place."""
    if not len(packed):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    packed = packed.combine_chunks() if isinstance(packed, pa.ChunkedArray) else packed
    _, offsets, data = packed.buffers()
    offsets = np.frombuffer(offsets, np.int32)[packed.offset:packed.offset + len(packed) + 1].astype(np.int64)
    size = np.diff(offsets)
    raw = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]
    dense = np.flatnonzero(size == BITMAP_BYTES)
    in_list = np.repeat(size != BITMAP_BYTES, size)
    row, place = np.repeat(np.arange(len(size)), np.where(size == BITMAP_BYTES, 0, size // 2)), raw[in_list].view("<u2")
    which, bit = np.nonzero(np.unpackbits(raw[~in_list].reshape(-1, BITMAP_BYTES), axis=1))
    return np.concatenate([row, dense[which]]), np.concatenate([place.astype(np.int64), bit])


def _pair_rows(block: int, pairs: np.ndarray, places: np.ndarray, times: np.ndarray, width: int) -> pa.RecordBatch:
    """The lists of all pairs of a block: plane 0 has every document, plane k those with binary digit k-1 of ``times - 1`` set."""
    order = np.lexsort((places, pairs))
    pairs, places, extra = pairs[order], places[order], times[order] - 1
    columns = []
    for plane in range(1 + int(extra.max(initial=0)).bit_length()):
        held = np.ones(len(pairs), bool) if plane == 0 else (extra >> (plane - 1)) & 1 == 1
        p, at = pairs[held], places[held]
        first = np.flatnonzero(np.append(True, p[1:] != p[:-1])) if len(p) else np.zeros(0, np.int64)
        docs = np.diff(np.append(first, len(p)))
        columns.append([pa.array(p[first] // width, pa.int32()), pa.array(p[first] % width, pa.int32()), pa.array(np.full(len(first), plane), pa.int32()),
                        compress(at, first), pa.array(docs if plane == 0 else np.zeros(len(first), np.int64), pa.int32())])
    merged = [pa.concat_arrays(c) for c in zip(*columns)]
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(merged[0]), block), pa.int64()), *merged], ["block", "a", "b", "plane", "places", "docs"])


def _parts(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts of about ``PART_BYTES``, with the first one's row."""
    first, part, size = 0, [], 0
    for row, text in enumerate(texts):
        part.append(text.as_py() or "")
        size += len(part[-1])
        if size >= PART_BYTES or len(part) == 1024:
            yield first, part
            first, part, size = row + 1, [], 0
    if part:
        yield first, part


def _encode(docs: DataFrame, tokenizer: str, pieces: bytes, digest: bool) -> DataFrame:
    """Rows of two kinds: one for each document, and, where ``a`` is set, the lists of each block of documents."""
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer, pieces))  # two vocabulary files, a few MB
    doc_names, pair_names = ([c.split()[0] for c in ddl.split(", ")] for ddl in (_DOC, _PAIR))
    schema = docs.sparkSession.createDataFrame([], f"{_DOC}, {_PAIR}").schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        width, number = len(aligner.bytes_b), TaskContext.get().partitionId() << 32
        kinds = {"places": pa.binary(), "groups": pa.string(), **{c: pa.int64() for c in ("block", "doc_id", "n_a", "n_b", "n_groups", "n_links")}}
        whole = lambda rows: pa.RecordBatch.from_arrays(
            [rows.column(c) if c in rows.schema.names else pa.nulls(rows.num_rows, kinds.get(c, pa.int32())) for c in doc_names + pair_names], doc_names + pair_names)
        used, held, links = 0, [], 0

        def close() -> Iterator[pa.RecordBatch]:
            if held:
                yield whole(_pair_rows(number, *map(np.concatenate, zip(*held)), width))

        for batch in batches:
            ids = batch.column("doc_id")
            for first, texts in _parts(batch.column("text")):
                if used + len(texts) > BLOCK_DOCS or links > BLOCK_LINKS:
                    yield from close()
                    number, used, held, links = number + 1, 0, [], 0
                numbers, listed, text, a, b = aligner.align(texts)
                keys, times = np.unique((a * width + b) * len(texts) + text, return_counts=True)
                if digest:
                    listed = [x and sha256(x.encode()).hexdigest() for x in listed]
                held.append((keys // len(texts), keys % len(texts) + used, times))
                links += len(keys)
                yield whole(pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(texts), number)), pa.array(np.arange(used, used + len(texts)), pa.int32()), ids.slice(first, len(texts)),
                     *map(pa.array, numbers.T.astype(np.int64).copy()), pa.array(listed, pa.string())], doc_names))
                used += len(texts)
        yield from close()

    return docs.mapInArrow(run, schema)


def align_tokens(docs: DataFrame, tokenizer: str | None = None, pieces: bytes | None = None, id_col: str = "doc_id", text_col: str = "text",
                 digest: bool = False) -> tuple[DataFrame, DataFrame]:
    """The documents with their links scored, and the pairs of token ids with the number of documents that link them.

    Documents: ``doc_id``, ``n_a`` and ``n_b`` tokens, ``n_groups`` (stretches between places where both
    tokenizers end a token), ``n_links``, ``n_best`` (links to a token that most documents link with that A token;
    ties count), ``count_sum`` (documents that link the same pair, summed over links) and ``groups``, the ids of each
    group, as in ``a1,a2|b1;a3|b2,b3``, or with ``digest`` the SHA-256 of that text in hexadecimal. Pairs: ``a``, ``b``, ``docs`` and ``best``.

    ``tokenizer`` is the content of a byte-level tokenizer file (A), ``pieces`` that of a sentencepiece model that adds a
    space (B). A document that is null or empty, or that one of the two can't spell, has no tokens: its numbers are 0
    and ``groups`` is empty. Ids must be whole numbers or null. Repeated rows stay, and each counts as a document.
    """
    prepare_workers(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows = materialize(_encode(docs, tokenizer or tokenizer_content(), pieces or piece_model(), digest), "token-lists")
    lists = rows.where("a is not null").select("block", "a", "b", "plane", "places", "docs")
    same_a = Window.partitionBy("a")  # a row for each token of B at most
    pairs = materialize(lists.groupBy("a", "b").agg(F.sum("docs").alias("docs")).withColumn("best", F.col("docs") == F.max("docs").over(same_a)), "token-pairs")

    result = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
    names = [c.split()[0] for c in result.split(", ")]

    def score(docs: pa.Table, found: pa.Table) -> pa.Table:
        row, place = expand(found.column("places"))
        weight = 1 << np.maximum(found.column("plane").to_numpy().astype(np.int64) - 1, 0)
        sums = np.zeros((2, BLOCK_DOCS), np.int64)
        for total, value in zip(sums, (found.column("best").to_numpy(), found.column("docs").to_numpy())):
            np.add.at(total, place, (value * weight)[row])
        at = docs.column("place").to_numpy()
        kept = [docs.column(c) for c in names[:5]]
        return pa.table([*kept, pa.array(sums[0][at]), pa.array(sums[1][at]), docs.column("groups")], names)

    scored = lists.drop("docs").join(pairs, ["a", "b"]).select(F.col("block").alias("of"), "plane", "places", "docs", F.col("best").cast("long").alias("best"))
    numbered = rows.where("a is null").select(*[c.split()[0] for c in _DOC.split(", ")])
    # A block has a bounded number of documents and links.
    return numbered.groupBy("block").cogroup(scored.groupBy("of")).applyInArrow(score, result), pairs
