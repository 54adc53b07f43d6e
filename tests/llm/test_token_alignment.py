"""Aligned tokens against a direct comparison of byte ranges, on small made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from shelfcast.llm import token_alignment
from shelfcast.llm.bpe import tokenizer_content

TEXTS = [None, "", " ", "the the the the", "  two  spaces ", "▁ is a space to one of them", "odd <s> </s> <|endoftext|> marks", "a €😀 é\x00 z", "中文字符", "word " * 3000,
         "x" * 2000, "The quick brown fox", "The quick brown fox", "tab\tand\r\nlines\n\n\n"]


@pytest.fixture(scope="module")
def aligner():
    return token_alignment.Aligner(tokenizer_content(), token_alignment.piece_model())


def ranges(ids: list[int], spelled: list[bytes]) -> list[tuple[int, int, int]]:
    at, out = 0, []
    for i in ids:
        out.append((i, at, at := at + len(spelled[i])))
    return out


def direct(aligner: token_alignment.Aligner, docs: list[tuple]) -> tuple[list[tuple], Counter]:
    linked, rows = [], []
    for _, text in docs:
        a, b = (ranges(ids[0], x) for ids, x in zip(aligner.encode([text or ""]), (aligner.bytes_a, aligner.bytes_b)))
        ends, pairs, j = {x[2] for x in a} & {x[2] for x in b}, [], 0
        for i, lo, hi in a:
            while b[j][2] <= lo:
                j += 1
            k = j
            while k < len(b) and b[k][1] < hi:
                pairs.append((i, b[k][0]))
                k += 1
        groups, lo = [], 0
        sides = [{e: [] for e in sorted(ends)} for _ in range(2)]
        for side, tokens in zip(sides, (a, b)):
            close = iter(sorted(ends))
            end = next(close, None)
            for i, _, hi in tokens:
                end = next(close) if hi > end else end
                side[end].append(str(i))
        groups = ";".join(f"{','.join(sides[0][e])}|{','.join(sides[1][e])}" for e in sorted(ends))
        linked.append(pairs)
        rows.append((len(a), len(b), len(ends), len(pairs), groups))
    count = Counter(p for pairs in linked for p in set(pairs))
    best = {a: max(n for (x, _), n in count.items() if x == a) for a in {a for a, _ in count}}
    return sorted((i, *row[:4], sum(count[p] == best[p[0]] for p in pairs), sum(count[p] for p in pairs), row[4])
                  for (i, _), row, pairs in zip(docs, rows, linked)), count


@pytest.mark.parametrize("block_links", [token_alignment.BLOCK_LINKS, 500])
def test_links_and_counts_match_direct_comparison(spark, monkeypatch, aligner, block_links):
    """With one block of documents for each task, and with several."""
    monkeypatch.setattr(token_alignment, "BLOCK_LINKS", block_links)
    monkeypatch.setattr(token_alignment, "PART_BYTES", 5_000)
    rng = random.Random(2)
    docs = list(enumerate(TEXTS)) + [(100 + i, " ".join(rng.choices("alignment of tokens überall sometimes naïve 1234".split(), k=rng.randint(1, 60)))) for i in range(1200)] + [(3, TEXTS[3])]
    frame = spark.createDataFrame([(i, t, 1, "kept") for i, t in docs], "doc_id long, text string, a int, block string").repartition(2)
    found, pairs = token_alignment.align_tokens(frame)
    want, count = direct(aligner, docs)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    assert sorted(map(tuple, found.collect())) == want
    assert {(r.a, r.b): r.docs for r in pairs.collect()} == dict(count)


def test_empty_table_has_no_pairs(spark):
    found, pairs = token_alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"))
    assert found.count() == pairs.count() == 0


def test_places_survive_compression():
    rng = np.random.default_rng(5)
    runs = [np.sort(rng.choice(token_alignment.BLOCK_DOCS, n, replace=False)) for n in (1, 511, 512, 513, 3, 8192, 8000, 2)]
    first = np.cumsum([0, *map(len, runs[:-1])])
    packed = token_alignment.compress(np.concatenate(runs), first)
    row, place = token_alignment.expand(packed)
    assert [sorted(place[row == k].tolist()) for k in range(len(runs))] == [r.tolist() for r in runs]
    row, place = token_alignment.expand(packed.slice(2, 3))
    assert [sorted(place[row == k].tolist()) for k in range(3)] == [r.tolist() for r in runs[2:5]]


def test_millions_of_spaces_are_encoded(aligner):
    text = " " * 3_000_000 + "a"
    numbers, _, _, a, b = aligner.align([text, "b"])
    assert numbers[1].tolist() == [1, 1, 1, 1] and sum(len(aligner.bytes_a[i]) for i in aligner.encode([text])[0][0]) == len(text) + 1
