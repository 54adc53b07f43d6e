"""Personal data and secrets in texts, as spans.

E-mail addresses, IP addresses, card numbers and phone numbers are found by pattern. Secrets such
as access keys have no fixed form, so weak labelers vote on every long mixed string: its pattern,
a list of known key beginnings, the words before it and the quotes around it. Expectation
maximisation estimates from all votes, without any label, how reliable each labeler is and how
likely each string is a secret; a logistic classifier over the string's shape and surroundings is
trained on these probabilities and decides.

All rows are handled by DataFrame operations. Only counts of equal votes and features, whose number
is fixed by the number of labelers and features, reach the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.session import materialize

_LOCAL = "A-Za-z0-9._%+-"
# A match starts where the last one ended or where its first run of characters begins, which
# finds the same matches as trying every position, in linear time.
PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{16,}+",
}
KINDS = list(PATTERNS)
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Labelers vote yes or no; null is no vote.
LABELERS = {
    "pattern": "case when match rlike '^(?:[0-9a-fA-F]{32,}|[A-Z0-9]{20}|[A-Za-z0-9]{36,})$' and match rlike '[A-Za-z]' then true when match rlike '^[0-9]+$|[a-z]{6,}' then false end",
    "known_start": "case when match rlike '^(?:AKIA|ASIA|AIza|ghp|gho|xox|sk|pk|eyJ)' then true end",
    "context": "case when before rlike '(?i)(?:token|secret|password|passwd|key|auth|bearer)[^A-Za-z0-9]{0,5}$' then true end",
    "mixed": "length(regexp_replace(match, '[0-9]', '')) between 3 and length(match) - 3",
}
FEATURES = {
    "hex": "match rlike '^(?:[0-9a-f]+|[0-9A-F]+)$'", "upper": "match rlike '^[A-Z0-9]+$'", "long": "length(match) >= 32", "very_long": "length(match) >= 64",
    "digits_only": "match rlike '^[0-9]+$'", "few_digits": "length(regexp_replace(match, '[^0-9]', '')) < 3", "quoted": "before rlike '[\"\\']$'",
    "assigned": "before rlike '[=:][^A-Za-z0-9]{0,3}$'", "named": "before rlike '(?i)(?:token|secret|password|key)[^A-Za-z0-9]{0,5}$'",
}


def _matches(text: Column) -> Column:
    """Every match of every pattern, in order: the characters before it since the last match, and the last 24 of them."""
    def of_kind(kind: str, pattern: str) -> Column:
        parts = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"), F.split(text, pattern, -1).alias("gap"))
        some = F.filter(parts, lambda p: p["match"].isNotNull())
        return F.transform(some, lambda p, i: F.struct(F.lit(KINDS.index(kind)).alias("kind"), i.alias("n"), p["match"].alias("match"),
                                                       F.length(p["gap"]).alias("gap"), F.right(p["gap"], F.lit(24)).alias("before")))
    # Texts without the one character that a pattern needs are not searched.
    needs = {"email": "@", "phone": "+", "ip": "."}
    return F.concat(*(F.when(text.contains(needs[k]) if k in needs else text.rlike("[0-9]"), of_kind(k, p)).otherwise(F.array()) for k, p in PATTERNS.items()))


def find_candidates(docs: DataFrame) -> DataFrame:
    """``id, kind, start, end, match, before`` of every match in ``docs(id, text)``; places are code points.

    Rows that share an id are copies of one document, whose matches are returned once.
    """
    found = docs.select("id", F.explode(_matches(F.col("text"))).alias("m")).select("id", "m.*")
    order = Window.partitionBy("id", "kind").orderBy("n")
    found = found.withColumn("last", F.lag("n", 1, -1).over(order)).where("last != n")
    end = F.sum(F.col("gap") + F.length("match")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return found.withColumn("end", end).select("id", "kind", (F.col("end") - F.length("match")).alias("start"), "end", "match", "before")


def _valid() -> Column:
    """Whether a match of the first four kinds is what its pattern stands for."""
    digits = F.regexp_replace("match", "[^0-9]", "")
    kind = lambda k: F.col("kind") == KINDS.index(k)
    return (F.when(kind("email"), True).when(kind("ip"), F.col("match").rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"))
            .when(kind("card"), F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)).when(kind("phone"), F.length(digits).between(10, 15)).otherwise(False))


def estimate_reliability(votes: dict[tuple, int], rounds: int = 50) -> dict[tuple, float]:
    """Probability that strings with these votes are secrets; votes are true, false or null.

    Each labeler has its own chance to vote yes on secrets and on others, whenever it votes.
    """
    belief = {v: min(max((1 + v.count(True)) / (2 + v.count(True) + v.count(False)), 0.05), 0.95) for v in votes}
    for _ in range(rounds):
        total = sum(votes.values())
        share = (1 + sum(n * belief[v] for v, n in votes.items())) / (2 + total)
        rates = []
        for k in range(len(LABELERS)):
            cast = [(v, n) for v, n in votes.items() if v[k] is not None]
            rates.append([(prior + sum(n * w(v) for v, n in cast if v[k])) / (1 + sum(n * w(v) for v, n in cast))
                          for w, prior in ((belief.__getitem__, 0.8), (lambda v: 1 - belief[v], 0.2))])
        for v in votes:
            odds = math.log(share / (1 - share))
            for vote, (yes, no) in zip(v, rates):
                if vote is not None:
                    odds += math.log(yes / no) if vote else math.log((1 - yes) / (1 - no))
            belief[v] = 1 / (1 + math.exp(-max(min(odds, 30), -30)))
    return belief


def train_classifier(rows: list[tuple[tuple, int, float]], steps: int = 400) -> list[float]:
    """Logistic weights, the constant last, for ``(features, count, probability)`` rows."""
    weights, total = [0.0] * (len(FEATURES) + 1), sum(n for _, n, _ in rows) or 1
    for _ in range(steps):
        slope = [1e-3 * w for w in weights]
        for x, n, p in rows:
            x = [*map(float, x), 1.0]
            error = n / total * (1 / (1 + math.exp(-sum(a * b for a, b in zip(weights, x)))) - p)
            slope = [s + error * a for s, a in zip(slope, x)]
        weights = [w - 2.0 * s for w, s in zip(weights, slope)]
    return weights


def _secrets(candidates: DataFrame) -> DataFrame:
    """The rows that the classifier takes for secrets."""
    votes, features = ([F.expr(e).alias(k) for k, e in d.items()] for d in (LABELERS, FEATURES))
    counted = candidates.groupBy(*votes, *features).count().collect()
    if not counted:
        return candidates
    k, by_votes = len(LABELERS), defaultdict(int)
    for r in counted:
        by_votes[tuple(r[:k])] += r["count"]
    belief = estimate_reliability(by_votes)
    weights = train_classifier([(tuple(r[k:-1]), r["count"], belief[tuple(r[:k])]) for r in counted])
    odds = sum((F.expr(e).cast("double") * w for e, w in zip(FEATURES.values(), weights)), F.lit(weights[-1]))
    return candidates.where(odds > 0)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, spans`` for each row of ``docs``: structs of start, order of the kind, kind and end, in this order.

    Rows that share an id are copies of one document. Null and empty texts have no spans. Matches of one kind never overlap; those of
    different kinds can. A secret that lies within a span of another kind is left out.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = materialize(find_candidates(source), "personal-data")
    secret = F.col("kind") == KINDS.index("secret")
    base = found.where(~secret & _valid())
    secrets = _secrets(found.where(secret))
    within = base.select(F.col("id").alias("of"), F.col("start").alias("s"), F.col("end").alias("e"))
    secrets = secrets.join(within, (F.col("id") == F.col("of")) & (F.col("start") < F.col("e")) & (F.col("s") < F.col("end")), "left_anti")
    names = F.array(*map(F.lit, KINDS))
    spans = base.unionByName(secrets).groupBy("id").agg(F.sort_array(F.collect_list(
        F.struct("start", F.col("kind").alias("order"), names[F.col("kind")].alias("kind"), "end"))).alias("spans"))
    return source.select("id").join(spans, "id", "left").select(F.col("id").alias(id_col), F.coalesce("spans", F.array()).alias("spans"))
