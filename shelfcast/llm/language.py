"""Language identification by cross-parsing.

Each language is represented by a suffix automaton over a sample of its labelled text. A
document is read against each automaton from left to right, always taking the longest piece
that occurs in the sample; the fewer pieces it takes, the closer the languages. A letter that
the sample lacks is a piece of its own. Each piece costs the same bits in every language, enough
to point to any place in a full sample or to any letter there is, so a small sample is no
advantage, and the language with the fewest pieces wins.

Whole texts are read. To keep NumPy busy, texts are laid out in rows of ``ROW`` letters that are
read side by side; a row starts a new phrase, for every language alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.words import blocks, text_buffer
from shelfcast.llm.workers import prepare_workers

UNKNOWN = "und"
ROW = 512
SAMPLE_CHARS = 24_000  # letters of labelled text learned for each language, at most
SAMPLE_DOCS = 60  # documents they come from, at most
MAX_LANGUAGES = 200  # languages that can be learned, those with most texts first


@dataclass
class LanguageModel:
    """``step[state + letter]`` holds twice the next state, plus one where a phrase begins."""

    languages: list[str]
    letters: str
    roots: np.ndarray
    step: np.ndarray


def suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads exactly the substrings of ``text``; 0 is its start."""
    moves, link, length, last = [{}], [-1], [0], 0
    for c in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return moves


def _letters_of(text: str) -> str:
    """Lower-case letters, with one space for each run of other characters."""
    return " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split())


def build_model(samples: dict[str, str]) -> LanguageModel:
    """Automata of each language's sample text; one without letters is left out. Columns: 0 fills rows, 1 is any unknown letter."""
    samples = {lang: letters[:SAMPLE_CHARS] for lang, t in sorted(samples.items()) if (letters := _letters_of(t))}
    letters = "".join(sorted(set("".join(samples.values())) | {" "}))
    width = len(letters) + 2
    code = {c: i + 2 for i, c in enumerate(letters)}
    tables, roots, at = [], [], 0
    for text in samples.values():
        moves = suffix_automaton([code[c] for c in text])
        table = np.zeros((len(moves), width), np.int64)
        start = np.full(width, at * 2 + 1, np.int64)  # an unknown letter is a phrase of its own
        for c, to in moves[0].items():
            start[c] = (at + to * width) * 2 + 1
        table[:] = start
        for s, m in enumerate(moves[1:], 1):
            for c, to in m.items():
                table[s, c] = (at + to * width) * 2
        table[:, 0] = (at + np.arange(len(moves)) * width) * 2
        tables.append(table)
        roots.append(at)
        at += table.size
    step = np.concatenate([t.ravel() for t in tables]) if tables else np.zeros(0, np.int64)
    return LanguageModel([*samples], letters, np.array(roots, np.int64), step.astype(np.int32) if at < 1 << 30 else step)


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def _columns(letters: str) -> np.ndarray:
    """Column of every code point: its letter, the space for what is no letter, or 1."""
    column = np.where(_is_letter(), 1, letters.index(" ") + 2).astype(np.int32)
    for i, c in enumerate(letters):
        for x in {c, c.upper(), c.title()} - {" "}:
            if len(x) == 1:
                column[ord(x)] = i + 2
    return column


def count_phrases(model: LanguageModel, column: np.ndarray, texts: list[str]) -> np.ndarray:
    """Phrases of each text (rows) in each language (columns)."""
    space = model.letters.index(" ") + 2
    points = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), np.uint32)
    codes = column[points]
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    keep = codes != space
    keep[1:] |= codes[:-1] != space
    codes, owner = codes[keep], owner[keep]
    size = np.bincount(owner, minlength=len(texts))
    rows = -(-size // ROW)
    first_row, first = np.cumsum(rows) - rows, np.cumsum(size) - size
    grid = np.zeros((int(rows.sum()), ROW), np.int32)
    place = np.arange(len(codes)) - first[owner]
    grid.ravel()[(first_row[owner] * ROW) + place] = codes
    grid = np.ascontiguousarray(grid.T)
    phrases = np.zeros((len(texts), len(model.languages)))
    of_row = np.repeat(np.arange(len(texts)), rows)
    for k, root in enumerate(model.roots):
        state = np.full(grid.shape[1], root, model.step.dtype)
        begun = np.zeros(grid.shape[1], model.step.dtype)
        for letters in grid:
            state += letters
            state = model.step.take(state)
            begun += state & 1
            state >>= 1
        phrases[:, k] = np.bincount(of_row, begun, minlength=len(texts))
    return phrases


def classify(model: LanguageModel, column: np.ndarray, texts: list[str]) -> tuple[list[str], np.ndarray]:
    """Language and score of each text; see ``predict_language``."""
    if not model.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    phrases = count_phrases(model, column, texts)
    order = np.sort(phrases, axis=1)
    score = 1 - order[:, 0] / np.maximum(order[:, 1], 1) if order.shape[1] > 1 else np.ones(len(texts))
    letter = _is_letter()
    known = [bool(letter[np.frombuffer(t.encode("utf-32-le", "replace"), np.uint32)].any()) for t in texts]
    best = phrases.argmin(axis=1)
    return ([model.languages[b] if k else UNKNOWN for b, k in zip(best.tolist(), known)], np.where(known, score, 0.0))


def fit_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from rows that have a text with a letter and a language other than ``und``, which says that it is not known.

    From each language come ``SAMPLE_DOCS`` different texts picked by the hash of their id, a
    slice of each; this bounds what reaches the driver, however large the table is. Without such
    rows the model has no languages, and every text is ``und`` to it.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        (F.col("lang") != UNKNOWN) & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MAX_LANGUAGES).collect()}
    if not counts:
        return build_model({})
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, 8.0 * SAMPLE_DOCS / n)))
    slice_chars = 2 * SAMPLE_CHARS // SAMPLE_DOCS
    picked = (rows.withColumn("pick", F.pmod(F.xxhash64("id"), F.lit(1 << 30)))
              .where(F.col("pick") < share[F.col("lang")] * (1 << 30))
              .withColumn("text", F.substr("text", F.pmod("pick", F.greatest(F.lit(1), F.length("text") - slice_chars)).cast("int") + 1, F.lit(slice_chars)))
              .groupBy("lang", "text").agg(F.min("pick").alias("pick"))
              .withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("pick", "text")))
              .where(F.col("n") <= SAMPLE_DOCS).orderBy("lang", "n").collect())
    samples: dict[str, str] = dict.fromkeys(counts, "")
    for r in picked:
        samples[r["lang"]] += " " + r["text"]
    return build_model(samples)


def predict_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_col: str = "lang_pred", score_col: str = "score") -> DataFrame:
    """``docs`` with the language and score of each text in ``lang_col`` and ``score_col``, which are replaced if they exist.

    The score is the lead over the second-best language, 0 to 1 (1 if only one language was
    learned). A null text or one without any letter is ``und`` with score 0. On a tie the
    first language in alphabetical order wins.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(model)  # bounded by SAMPLE_CHARS and MAX_LANGUAGES
    docs = docs.drop(lang_col, score_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        column = _columns(model.letters)
        for batch in batches:
            for a, b in blocks(text_buffer(batch.column(text_col))[1]):
                part = batch.slice(a, b - a)
                langs, score = classify(model, column, [t or "" for t in part.column(text_col).to_pylist()])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(langs, pa.string()), pa.array(score)],
                                                 [*part.schema.names, lang_col, score_col])

    return docs.mapInArrow(run, docs.withColumns({lang_col: F.lit(""), score_col: F.lit(0.0)}).schema)
