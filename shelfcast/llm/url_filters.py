"""Blocks or allows URLs by host and path rules and by a list of single URLs.

Every listed text, a rule (``example.com/de/``) or a canonical URL, sets eight bits in one block of a
Bloom filter. A URL yields one candidate text for each way a rule could fit it, and its own canonical
form. Candidates that the filter doesn't know are dropped where they are made; the few others are
joined with the list itself, which removes false positives. So the list may be as large as it likes:
only the filter, whose size is bounded, is sent to every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.session import materialize

ALLOW, BLOCK = "allow", "block"
WORDS = 8  # a block is eight 64-bit words, and a text sets one bit in each
TEXTS_PER_BLOCK = 32
MAX_BLOCKS = 1 << 18  # 16 MB; a longer list only lets more candidates through to the exact join
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(\??[^#]*)"


def _part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, group)


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash sign, in lower case. Empty without ``://``."""
    return F.translate(_part(url, 1), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to a question mark or hash sign."""
    return _part(url, 2)


def canonical_url(url: Column) -> Column:
    """Host, path without its last slash, and the sorted query without tracking parameters (``utm_...``)."""
    query = F.array_sort(F.filter(F.split(F.substr(_part(url, 3), F.lit(2)), "&"), lambda p: (p != "") & ~p.startswith("utm_")))
    return F.concat(url_host(url), F.regexp_replace(url_path(url), "/$", ""), F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&"))).otherwise(""))


def _rule_key(host: Column, path: Column) -> Column:
    """The length of the host keeps ``a/b`` + ``/c`` apart from ``a`` + ``/b/c``."""
    return F.concat(F.length(host).cast("string"), F.lit(" "), host, path)


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.hash(key), F.lit(blocks))


def _bits(key: Column) -> list[Column]:
    """The bit that a text sets in each word of its block."""
    h = F.xxhash64(key)
    return [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(h, 6 * i).bitwiseAND(F.lit(63)).cast("int")) for i in range(WORDS)]


def bloom_blocks(entries: DataFrame, blocks: int, key: str = "key") -> DataFrame:
    """The filter as a table: one row for each block in use, with its words ``w0`` to ``w7``."""
    return entries.select(_block(F.col(key), blocks).alias("block"), *[b.alias(f"w{i}") for i, b in enumerate(_bits(F.col(key)))]).groupBy("block").agg(
        *[F.bit_or(f"w{i}").alias(f"w{i}") for i in range(WORDS)])


def maybe_listed(candidates: DataFrame, filter_blocks: DataFrame, blocks: int, key: str = "key") -> DataFrame:
    """The candidates whose bits are all set: every listed text, and a few others."""
    words = [f"w{i}" for i in range(WORDS)]
    hit = candidates.withColumn("block", _block(F.col(key), blocks)).join(F.broadcast(filter_blocks), "block")  # MAX_BLOCKS rows at most
    for word, bit in zip(words, _bits(F.col(key))):
        hit = hit.where(F.col(word).bitwiseAND(bit) != 0)
    return hit.drop("block", *words)


def judge_urls(pages: DataFrame, rules: DataFrame, listed: DataFrame, url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of every URL.

    A rule of ``rules(host, path, verdict)`` fits its host and all subdomains where the URL's path
    starts with its own. The longest rule that fits decides (of equally long ones that with the longer
    host; of equal rules that block). Where none fits, ``rule`` is null, and a URL is blocked if the
    canonical form of a URL in ``listed(url)`` equals its own. Nulls in a rule's host or path count as
    empty, a null verdict as ``allow``. A null URL, or one without ``://``, has an empty host and
    path, fits no rule and is on no list. Existing columns of these names are replaced, and repeated
    rows stay.
    """
    pages = pages.drop("host", "path", "rule", "verdict")
    empty = F.lit("")
    rules = rules.select(F.translate(F.coalesce("host", empty), _UPPER, _LOWER).alias("host"), F.coalesce("path", empty).alias("path"),
                         F.coalesce("verdict", F.lit(ALLOW)).alias("verdict"))
    known = listed.where(url_host(F.col("url")) != "").select(F.concat(F.lit("="), canonical_url(F.col("url"))).alias("key")).distinct()
    entries = materialize(
        rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict")).select(_rule_key(F.col("host"), F.col("path")).alias("key"), "host", "path", "verdict")
        .unionByName(known.withColumn("verdict", F.lit(BLOCK)), allowMissingColumns=True), "url-list")
    size, hosts, paths = entries.agg(F.count("*"), F.collect_set(F.length("host")), F.collect_set(F.length("path"))).first()
    blocks = min(MAX_BLOCKS, 1 << max(0, (size // TEXTS_PER_BLOCK).bit_length()))

    # A rule can only fit with a host and a path of a length that some rule has.
    host, path = F.col("host"), F.col("path")
    dot_before = lambda n: F.substr(host, F.length(host) - n, F.lit(1)) == "."
    ends = F.transform(F.filter(F.lit(hosts).cast("array<int>"), lambda n: (n == F.length(host)) | (n < F.length(host)) & dot_before(n)),
                       lambda n: F.substr(host, F.length(host) - n + 1, n))
    starts = F.transform(F.filter(F.lit(paths).cast("array<int>"), lambda n: n <= F.length(path)), lambda n: F.substr(path, F.lit(1), n))
    fits = F.flatten(F.transform(ends, lambda h: F.transform(starts, lambda p: _rule_key(h, p))))
    own = F.array(F.concat(F.lit("="), canonical_url(F.col("url"))))
    candidates = (pages.select(F.col(url_col).alias("url")).select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
                  .where("host != ''").select("url", F.explode(F.concat(fits, own)).alias("key")))
    hits = maybe_listed(candidates, bloom_blocks(entries, blocks), blocks).join(entries, "key")
    rule = F.when(host.isNotNull(), F.concat("host", "path"))
    # Rules come before listed URLs, as a null length is the smallest.
    verdicts = hits.groupBy("url").agg(F.max_by(F.struct(rule.alias("rule"), "verdict"), F.struct(F.length(rule), F.length("host"))).alias("best"))
    judged = pages.join(verdicts.withColumnRenamed("url", "__url"), F.col(url_col) == F.col("__url"), "left")
    return judged.select(*pages.columns, url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"),
                         F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(ALLOW)).alias("verdict"))
