"""The URL filter against a direct application of the rules, on small made-up URLs."""

from __future__ import annotations

import re
from collections import Counter

from shelfcast.llm import url_filters

RULES = [("net", "/", "block"), ("Example.net", "/en/", "allow"), ("example.com", "/de", "block"), ("b.c", "/x/", "block"), ("a.b.c", "/", "allow"),
         ("org", None, "allow"), (None, "/y", "block"), ("net", "/", "allow"), ("dup.io", "/", None)]
LISTED = ["http://list.io/Page/?b=2&a=1&utm_source=x#top", "https://org/only", None, "no url", "http://LIST.io", "http://list.io"]
URLS = ["http://shop.example.net/en/1", "http://example.net/de/1", "http://notexample.com/de/", "http://www.EXAMPLE.com/deutsch?x=1", "http://q.a.b.c/x/1",
        "http://org?x", "http://net", "http://net/", "ftp://LIST.io/Page?a=1&b=2", "http://list.io/page?a=1&b=2", "http://list.io/#", "http://list.io/other", "https://org/only/",
        "a://b://net/", "://", "http:///x", "", None, None, "net/", "http://net/\n/x", "http://" + "a." * 5_000 + "net/" + "x" * 50_000, "http://net/", "http://dup.io/"]


def expected(url: str | None) -> tuple:
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (m[1].lower(), m[2]) if m else ("", "")
    rules = {}
    for h, p, v in RULES:
        key = ((h or "").lower(), p or "")
        rules[key] = max(rules.get(key, ""), v or "allow")
    fits = [(len(h + p), len(h), h + p, v) for (h, p), v in rules.items() if host and (host == h or host.endswith("." + h)) and path.startswith(p)]
    on_list = url in ("ftp://LIST.io/Page?a=1&b=2", "http://list.io/#")
    return (host, path, *(max(fits)[2:] if fits else (None, "block" if on_list else "allow")))


def test_rules_and_list_match_a_direct_application(spark):
    pages = spark.createDataFrame([(i // 2, u, "kept", "old") for i, u in enumerate(URLS)], "page_id long, url string, key string, host string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    judged = url_filters.judge_urls(pages, rules, spark.createDataFrame([(u,) for u in LISTED], "url string"))
    assert judged.columns == ["page_id", "url", "key", "host", "path", "rule", "verdict"]
    assert Counter(map(tuple, judged.collect())) == Counter((i // 2, u, "kept", *expected(u)) for i, u in enumerate(URLS))
    assert url_filters.judge_urls(pages.limit(0), rules.limit(0), pages.limit(0)).count() == 0
    assert {r.verdict for r in url_filters.judge_urls(pages, rules.limit(0), pages.limit(0)).collect()} == {"allow"}


def test_filter_knows_every_listed_text_and_few_others(spark):
    texts = spark.range(20_000).selectExpr("cast(id as string) key")
    blocks = 1024
    made = url_filters.bloom_blocks(texts, blocks)
    assert url_filters.maybe_listed(texts, made, blocks).count() == 20_000
    assert url_filters.maybe_listed(spark.range(20_000).selectExpr("concat('other', id) key"), made, blocks).count() < 200
