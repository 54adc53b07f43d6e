"""The text operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import (bpe, decontamination, fingerprints, jaccard_join, language, line_dedup, personal_data,
                           quality, token_counts)
from shelfcast.llm.words import hash_spans, text_buffer, word_spans

SCHEMA = "doc_id long, text string, score string, spans string, removed_words string"
ODD_TEXTS = [None, "", "   \n\t", "one", "One  two", "word " * 30_000, "x" * 50_000, "same text here, twice over", "same text here, twice over", "ä€😀 é z"]


def words(rng: random.Random, n: int, syllables: str = "an er th in on ed st re at or") -> str:
    return " ".join("".join(rng.choices(syllables.split(), k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts in a table whose other columns have names that the operators use too."""
    return spark.createDataFrame([(i, t, "kept", None, "kept") for i, t in enumerate(ODD_TEXTS)], SCHEMA).cache()


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.tokenizer_content()


def shingles(text: str | None, width: int) -> frozenset:
    w = (text or "").encode().lower().split()
    return frozenset(tuple(w[i:i + width]) for i in range(len(w) - width + 1)) if len(w) >= width else frozenset([tuple(w)] if w else [])


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_jaccard_groups_match_brute_force(spark, width, percent):
    rng = random.Random(4)
    texts = list(ODD_TEXTS)
    for _ in range(12):  # copies with a few replaced words, chained so that groups need several links
        text = words(rng, rng.randint(5, 200)).split()
        for _ in range(10):
            texts.append(" ".join(text))
            text[rng.randrange(len(text))] = words(rng, 1)
    sets = [shingles(t, width) for t in texts]
    root = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0 and root[a] != root[b]:
            lo, hi = sorted((root[a], root[b]))
            root = [lo if r == hi else r for r in root]
    got = jaccard_join.jaccard_components(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), width=width, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_codec_matches_the_tokenizers_library(spark, odd, tokenizer):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))
    extra = ["a<|endoftext|> b", "don't  stop\n \nhere   now ", "12½³ नमस्ते"]
    docs = odd.select("doc_id", "text").union(spark.createDataFrame([(100 + i, t) for i, t in enumerate(extra)], "doc_id long, text string"))
    for r in bpe.decode_ids(bpe.encode_texts(docs, tokenizer, decoded_col="same_pass"), tokenizer).collect():
        assert r.same_pass == r.decoded
        assert r.ids == library.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded == (r.text or "")


def test_language_held_out(spark, odd):
    rng = random.Random(1)
    kinds = {"aa": "an er th in on ed", "bb": "ciü ung sch ein ver", "cc": "eau oi ment que ç"}
    rows = [(i, words(rng, 40, kinds[k]), k) for i, k in enumerate(rng.choices(list(kinds), k=300))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(docs.where("doc_id % 5 != 0"))
    held_out = language.predict_language(docs.where("doc_id % 5 = 0"), model).collect()
    assert sum(r.lang == r.lang_pred for r in held_out) >= 0.95 * len(held_out)
    got = {r.doc_id: r for r in language.predict_language(odd, model).collect()}
    assert [got[i].lang_pred for i in (0, 1, 2)] == ["und"] * 3 and all(0 <= r.score <= 1 for r in got.values())
    untaught = language.predict_language(docs.limit(5), language.fit_languages(docs.limit(0))).collect()
    assert {(r.lang_pred, r.score) for r in untaught} == {("und", 0.0)}


def test_languages_with_few_or_no_letters_win_nothing(spark):
    rng = random.Random(5)
    kinds = {"aa": "an er th in on ed", "bb": "ciü ung sch ein ver"}
    rows = [(words(rng, 40, kinds[k]), k) for k in rng.choices(list(kinds), k=100)]
    few = [("12 345 6", "zxx"), ("7 89", "und"), (rows[0][0], "und"), ("a 1", "cc"), ("ein", "dd")]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows + few)], "doc_id long, text string, lang string")
    model = language.fit_languages(docs)
    assert model.languages == ["aa", "bb", "cc", "dd"]
    assert all(r.lang_pred == r.lang for r in language.predict_language(docs.where("doc_id < 100"), model).collect())


def test_repeated_passages_go_and_other_text_stays(spark, odd):
    rng = random.Random(8)
    passage = words(rng, 90)
    own = [words(rng, 80) for _ in range(6)]
    docs = spark.createDataFrame([(i, f"{t} {passage}\n{t[::-1]}" if i < 4 else t) for i, t in enumerate(own)], "doc_id long, text string")
    got = {r.doc_id: r for r in line_dedup.remove_repeated_passages(docs).collect()}
    assert passage in got[0].text and got[0].removed_words == 0
    assert all(passage not in got[i].text and own[i] in got[i].text and 50 < got[i].removed_words <= 92 for i in (1, 2, 3))
    assert all(got[i].text == own[i] for i in (4, 5))
    kept = {r.doc_id: r for r in line_dedup.remove_repeated_passages(odd).collect()}
    assert kept[0].text is None and kept[1].text == "" and kept[7].text == kept[8].text and kept[3].score == "kept"


def test_repeated_words_match_brute_force(spark):
    """Passages of every length from 15 words, copies with another case, whole copies and repeats within a text."""
    rng = random.Random(14)
    texts = []
    for n in range(15, 60):
        passage = words(rng, n)
        other = passage.replace(" ", " X", 1)
        texts += [f"{words(rng, rng.randint(0, 30))} {p} {words(rng, rng.randint(0, 30))}" for p in (other, passage, passage, other)]
    texts += texts[:40] + [f"{texts[0]}\n{words(rng, 9)} {texts[0]}", "again " * 70]
    seen, want = {}, []
    for i, text in enumerate(texts):
        w, gone = [*re.finditer(r"\S+", text)], set()
        for at in range(len(w) - 19):
            doc, first = seen.setdefault(text[w[at].start():w[at + 19].end()], (i, at))
            if (doc, first) != (i, at):
                gone |= {*range(max(at, first + 20) if doc == i else at, at + 20)}
        want.append([x.group() for k, x in enumerate(w) if k not in gone])
    got = {r.doc_id: r for r in line_dedup.remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [got[i].text.split() for i in range(len(texts))] == want
    assert all(got[i].text == "" for i in range(180, 220) if len(texts[i].split()) >= 20)


def test_benchmark_passages_with_edits(spark, odd):
    rng = random.Random(3)
    items = [words(rng, 30) for _ in range(20)]
    docs = []
    for i, item in enumerate(items):
        edited = list(item.upper())
        for _ in range(i % 5):
            edited[rng.randrange(len(edited))] = "#"
        docs.append((i, f"é {words(rng, 50)} {''.join(edited)} {words(rng, 50)}"))
    docs.append((99, words(rng, 100)))
    bench = spark.createDataFrame([*enumerate(items), (50, None), (51, "the")], "item_id long, text string")
    table = spark.createDataFrame(docs, "doc_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in decontamination.find_benchmark_passages(table, bench).collect()}
    assert set(got) == {(i, i) for i in range(20)}
    assert docs[0][1][got[0, 0].start:got[0, 0].end].lower() == items[0] and all(r.edits <= 4 for r in got.values())
    assert decontamination.find_benchmark_passages(odd, bench).count() == 0
    assert decontamination.find_benchmark_passages(table, bench.limit(0)).count() == 0


def test_benchmark_passages_with_every_long_word_edited(spark):
    rng = random.Random(21)
    items = [words(rng, 40) for _ in range(20)]
    docs = []
    for i, item in enumerate(items):
        w = item.split()
        for k in sorted(range(len(w)), key=lambda k: -len(w[k]))[:12]:
            w[k] = "#" + w[k][1:]
        docs.append((i, f"{words(rng, 50)} {' '.join(w)} {words(rng, 50)}"))
    bench = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    got = decontamination.find_benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"), bench).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in got} == {(i, i, 12) for i in range(20)}


def test_short_benchmark_items_and_scripts_without_spaces(spark):
    """Made-up questions: seven words, Chinese and Thai, inside other text of the same script."""
    items = ["Which river runs through the old town?", "中国的首都是哪一座城市以及它有多少人口和多大的面积呢", "เมืองหลวงของประเทศไทยคือเมืองอะไรและมีประชากรเท่าไร", "Is it so?"]
    around = ["some words before", "这是一段关于地理的文字其中包含", "นี่คือข้อความ", "well"]
    docs = [(i, f"{x}{' ' if i in (0, 3) else ''}{item}{' ' if i in (0, 3) else ''}{x}") for i, (x, item) in enumerate(zip(around, items))]
    docs += [(10, items[1].replace("首都", "省会")), (11, around[1] * 9), (12, around[2] * 9)]
    got = decontamination.find_benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                                                  spark.createDataFrame([*enumerate(items)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.edits > 0) for r in got} == {(0, 0, False), (1, 1, False), (2, 2, False), (10, 1, True)}
    assert all(docs[r.doc_id][1][r.start:r.end] == items[r.item_id] for r in got if not r.edits)


def test_token_totals_follow_changes_once(spark, odd, tokenizer, tmp_path):
    path = str(tmp_path / "rollup")
    token_counts.create_rollup(spark, path)
    change = lambda *rows: spark.createDataFrame(rows, "op string, doc_id long, source string, lang string, tokenizer string, tokens long")
    load = change(("upsert", 1, "a", "en", "t", 5), ("upsert", 1, "a", "en", "t", 5), ("upsert", 2, "a", None, "t", 7), ("upsert", 3, "b", "en", "t", 1))
    assert token_counts.apply_batch(spark, path, "1", load) and not token_counts.apply_batch(spark, path, "1", load)
    assert token_counts.apply_batch(spark, path, "2", change(("upsert", 1, "b", "en", "t", 9), ("delete", 2, *[None] * 4), ("delete", 77, *[None] * 4)))
    assert [tuple(r) for r in token_counts.token_totals(spark, path).collect()] == [("b", "en", "t", 2, 10)]
    counted = {r.doc_id: r.tokens for r in token_counts.count_tokens(odd, {"t": tokenizer}).collect()}
    assert counted[0] == counted[1] == 0 and counted[7] == counted[8] > 0


def test_quality_held_out(spark, odd):
    rng = random.Random(2)
    good = [words(rng, rng.randint(20, 80)) + "." for _ in range(500)]
    bad = [" ".join([words(rng, 1)] * 40) for _ in range(50)] + [" ".join(w + "###" for w in words(rng, 40).split()) for _ in range(50)]
    docs = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 500)) for i in range(600)], "doc_id long, quality int")
    m = quality.fit_quality(docs, labels.where("doc_id % 4 != 2"))
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, m).collect()}
    held_out = [i for i in scores if i % 4 == 2]
    assert sum((scores[i] >= 0.7) == (i < 500) for i in held_out) >= 0.95 * len(held_out)
    assert all(0 <= r.score <= 1 for r in quality.score_quality(odd, m).collect())
    for few_docs, few_labels in ((docs, labels.limit(0)), (docs.limit(0), labels), (docs, labels.where("quality = 0"))):
        assert {r.score for r in quality.score_quality(odd, quality.fit_quality(few_docs, few_labels)).collect()} == {0.5}


def test_fingerprint_likeness(spark, odd):
    rng = random.Random(9)
    rows = []
    for i in range(60):
        a = words(rng, 300).split()
        rows.append((i, " ".join(a), " ".join(a[:150 + 2 * i] + words(rng, 150 - 2 * i).split())))
    t = spark.createDataFrame(rows, "id long, a string, b string")
    got = t.select("id", fingerprints.likeness(fingerprints.fingerprint("a"), fingerprints.fingerprint("b")).alias("x")).collect()
    errors = [r.x - len(shingles(rows[r.id][1], 5) & shingles(rows[r.id][2], 5)) / len(shingles(rows[r.id][1], 5) | shingles(rows[r.id][2], 5)) for r in got]
    assert sum(e * e for e in errors) / 60 < 0.05 ** 2
    texts = [r.f for r in odd.orderBy("doc_id").select(fingerprints.as_text(fingerprints.fingerprint("text")).alias("f")).collect()]
    assert texts[0] == texts[1] == texts[2] == "" and texts[7] == texts[8] and len(texts[3]) == 256


def test_personal_data_spans(spark, odd):
    # All addresses, numbers and keys are made up for the test.
    key = hashlib.sha1(b"made up").hexdigest()
    text = f'é a.b@c-d.ef, 10.0.0.1 and 300.1.1.1; call +1 (743) 555-3824, pay 4111 1111 1111 1111 or 4111 1111 1111 1112. token = "{key}"'
    docs = odd.select("doc_id", "text").union(spark.createDataFrame([(50, text)], "doc_id long, text string"))
    got = {r.doc_id: [(s["kind"], text[s["start"]:s["end"]]) for s in r.spans] for r in personal_data.find_personal_data(docs).collect()}
    assert got[50] == [("email", "a.b@c-d.ef"), ("ip", "10.0.0.1"), ("phone", "+1 (743) 555-3824"), ("card", "4111 1111 1111 1111"), ("secret", key)]
    assert len(got) == 11 and not any(got[i] for i in range(10))


def test_rare_words_are_told_from_all_documents(spark):
    texts = ["red fox", "fox red fox", "", "Blue  red fox sea", None] * 700 + ["sea blue"]
    source = spark.createDataFrame([(t,) for t in texts], "text string").where("text is not null")
    keys, counts = decontamination.count_in_documents(source, ["blue sea fox red"])
    n = dict(zip(keys.tolist(), counts.tolist()))
    data, offsets = text_buffer(pa.array(["blue sea fox red"]))
    hashes = hash_spans(data, word_spans(data, offsets)[0], int(offsets[-1]))
    assert [n[h] for h in hashes.tolist()] == [701, 701, 2800, 2100]
    assert [n[h] for h in decontamination.word_pairs(hashes).tolist()] == [0, 0, 700]
