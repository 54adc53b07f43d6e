"""Groups of documents whose word-shingle sets have a high Jaccard similarity.

Two sets are linked when ``100 * intersection >= percent * union``. The candidates come from
parity sketches: the shingles of a set are dealt over ``parts`` words by their hash, and each
shingle flips the bits of its hash in its own word. A shingle that only one of two sets has
changes one word, so the number of differing words is never larger than the symmetric
difference of the sets. Within a band of sizes a linked pair differs in at most
``parts - 1`` shingles, so at least one word is equal, and an equality join on single words
finds every linked pair (pigeonhole principle).

Equal sets are one class from the start. Every class is compared with one pivot of each
sketch word it shares, not with all others there. What a pivot cannot settle is compared
within blocks of bounded size, with early rejection by a bit sketch, until every pair of
different components that share a word has been looked at.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.components import connected_components
from shelfcast.llm.words import _BASE, mix, shingle_sets
from shelfcast.llm.workers import prepare_workers
from shelfcast.session import materialize

BAND = 1.5  # largest by smallest size in a band
SMALL_PARTS = 2  # words of fewer shingles carry too little to join on ...
MANY_WORDS = 48  # ... in sketches of this many words or more
BLOCK_ROWS = 1000  # classes compared with each other in one task
SKETCH_BITS = 4096


def band_keys(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Join keys of a set: one for each sketch word, in its size band and the one below.

    A sketch of ``MANY_WORDS`` words skips those of under ``SMALL_PARTS`` shingles. For two
    linked sets to be missed, all their equal words (a third of all on average) would have to
    be such ones, which has a probability under 1e-9.
    """
    n = len(hashes)
    band = int(math.log(n) / math.log(BAND) + 1e-9)
    keys = []
    for g in (band, band - 1):
        if g < band and n * percent > 100 * BAND ** band:
            continue  # the partner would lie in the same band
        most = BAND ** (g + 1) * (100 - percent) / percent  # symmetric difference of a linked pair
        parts = int(most + 1e-9) + 1
        part = ((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        at = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
        words = np.bitwise_xor.reduceat(hashes, at)
        part = part[at]
        if parts >= MANY_WORDS:
            full = np.diff(np.append(at, n)) >= SMALL_PARTS
            words, part = words[full], part[full]
        elif len(at) < parts:  # words without shingles are equal too
            empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), part)
            part, words = np.concatenate((part, empty)), np.concatenate((words, empty * np.uint64(0)))
        keys.append(mix(words + (part + np.uint64(g + 1 << 32)) * _BASE))
    return np.concatenate(keys)


def _sketches(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, one, two, keys = [], [], [], []
            for s in shingle_sets(batch.column("text"), width):
                size.append(len(s))
                one.append(np.add.reduce(s) if len(s) else 0)
                two.append(np.bitwise_xor.reduce(mix(s)) if len(s) else 0)
                keys.append(band_keys(s, percent) if len(s) else s)
            lengths = np.cumsum([0, *map(len, keys)], dtype=np.int32)
            flat = np.concatenate(keys) if keys else np.zeros(0, np.uint64)
            as_long = lambda x: pa.array(np.array(x, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(size, pa.int64()), as_long(one), as_long(two),
                 pa.ListArray.from_arrays(pa.array(lengths), as_long(flat))],
                ["id", "size", "sum", "parity", "keys"])
    return run


def _common(a: np.ndarray, b: np.ndarray) -> int:
    both = np.concatenate((a, b))
    both.sort()
    return int(np.count_nonzero(both[1:] == both[:-1]))


def _linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    common = _common(a, b)
    return 100 * common >= percent * (len(a) + len(b) - common) > 0


def _check_pairs(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = zip(shingle_sets(batch.column("text_a"), width), shingle_sets(batch.column("text_b"), width))
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array([_linked(x, y, percent) for x, y in sets], pa.bool_())],
                ["a", "b", "linked"])
    return run


def _check_block(width: int, percent: int):
    """Links that join different components within a block of rows; one for each such pair."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        sets = list(shingle_sets(pa.array(rows["text"]), width))
        size = np.array([len(s) for s in sets])
        bits = np.zeros((len(sets), SKETCH_BITS // 8), np.uint8)
        for i, s in enumerate(sets):
            bits[i] = np.packbits(np.bincount((s % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1)
        bits = bits.view(np.uint64)
        ids, main = rows["id"].to_numpy(), rows["main"].to_numpy()
        root = {c: c for c in rows["component"]}

        def find(c):
            while root[c] != c:
                c = root[c]
            return c

        own, links = rows["component"].to_numpy(), []
        for i in np.flatnonzero(~main):
            differ = np.bitwise_count(bits ^ bits[i]).sum(axis=1, dtype=np.int64)
            near = (differ * (100 + percent) <= (size + size[i]) * (100 - percent)) & (own != own[i])
            for j in np.flatnonzero(near):
                x, y = find(own[i]), find(own[j])
                if x != y and _linked(sets[i], sets[j], percent):
                    root[max(x, y)] = min(x, y)
                    links.append((ids[i], ids[j]))
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")
    return run


def _open_blocks(shared: DataFrame, component: DataFrame) -> DataFrame:
    """Classes that share a word with the same pivot and are not one component yet, dealt into blocks to compare.

    Two classes that share a word share its pivot, so each pair meets in the group of a pivot. Most
    classes there belong to the pivot's component; the others are compared with them and with one
    another.
    """
    rows = (shared.select("pivot", "id").distinct().join(component, "id")
            .join(component.select(F.col("id").alias("pivot"), F.col("component").alias("of")), "pivot")
            .withColumn("main", F.expr("component = of")))
    groups = (rows.groupBy("pivot").agg(F.count_if(~F.col("main")).alias("others"), F.count_if("main").alias("mains"))
              .where("others > 0 and others + mains > 2")  # of two, one is the pivot, and it was compared
              .select("pivot", F.ceil(F.col("others") / BLOCK_ROWS).cast("int").alias("n_others"), F.ceil(F.col("mains") / BLOCK_ROWS).cast("int").alias("n_mains")))
    rows = rows.join(groups, "pivot")
    # Block (i, j) holds others j and, for i >= 0, the mains i or, for i < 0, the others -1 - i.
    rows = rows.withColumn("own", F.pmod(F.xxhash64("id"), F.when(F.col("main"), F.col("n_mains")).otherwise(F.col("n_others"))).cast("int"))
    cells = F.when(F.col("main"), F.expr("transform(sequence(0, n_others - 1), j -> struct(own as i, j as j))")).otherwise(F.expr(
        "concat(transform(sequence(0, n_mains - 1), i -> struct(i as i, own as j)),"
        " transform(sequence(0, n_others - 1), i -> struct(-1 - least(i, own) as i, greatest(i, own) as j)))"))
    return rows.select("pivot", "id", "component", "main", F.explode(cells).alias("cell"))


def jaccard_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       width: int = 5, percent: int = 80) -> DataFrame:
    """``id, n_shingles, component_id`` for each row of ``docs``, ids being longs.

    ``component_id`` is the smallest id reachable by links, the document's own included. Null
    and empty texts and those without words have no shingles and no links; a text of fewer
    than ``width`` words is one shingle. Rows with a null id are left out; rows that share an id are
    one document and get the same component.
    """
    prepare_workers(docs.sparkSession)
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    sets = materialize(source.mapInArrow(_sketches(width, percent),
                                         "id long, size long, sum long, parity long, keys array<long>"), "sketches")
    same = ["size", "sum", "parity"]
    classes = sets.where("size > 0").groupBy(*same).agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("keys").alias("keys"))
    words = classes.select("id", "copies", F.explode("keys").alias("key"))
    # A text that was copied whole is likely what near copies were made from: it is the pivot.
    pivots = (words.groupBy("key").agg(F.coalesce(F.min(F.when(F.col("copies") > 1, F.col("id"))), F.min("id")).alias("pivot"),
                                       F.count("*").alias("n")).where("n > 1").drop("n"))
    shared = materialize(words.select("key", "id").join(pivots, "key"), "shared-words")

    pairs = shared.where("id != pivot").select(F.col("id").alias("a"), F.col("pivot").alias("b")).distinct()
    texts = materialize(source.join(shared.select("id").distinct(), "id", "left_semi"), "candidates")
    links = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
             .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
             .mapInArrow(_check_pairs(width, percent), "a long, b long, linked boolean").where("linked").drop("linked"))
    itself = shared.select(F.col("id").alias("a"), F.col("id").alias("b")).distinct()
    component = materialize(connected_components(links.union(itself)), "components")

    blocks = _open_blocks(shared, component)
    more = (blocks.join(texts, "id").select("pivot", "cell", "id", "component", "main", "text")
            .groupBy("pivot", "cell").applyInPandas(_check_block(width, percent), "a long, b long"))
    # The links left over join whole components, so they are few.
    of = lambda name: component.select(F.col("id").alias(name), F.col("component").alias(f"of_{name}"))
    joined = connected_components(more.join(of("a"), "a").join(of("b"), "b").select(F.col("of_a").alias("a"), F.col("of_b").alias("b")))
    component = (component.join(joined.select(F.col("id").alias("component"), F.col("component").alias("larger")), "component", "left")
                 .select("id", F.coalesce("larger", "component").alias("component_id")))

    grouped = classes.select(*same, "id").join(component, "id", "left").select(*same, F.coalesce("component_id", "id").alias("component_id"))
    return (sets.select("id", *same).join(grouped, same, "left")
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")))
