"""Fixed-size text fingerprints whose likeness estimates the Jaccard similarity of two texts.

Each five-word shingle is hashed once (one-permutation MinHash): the high bits of the hash pick
one of 256 bins and the smallest hash in each bin is its value. An empty bin borrows the value of
another one, tried in an order that is random but the same for all texts (optimal
densification) and mixes it with its own number. Of each value the four lowest bits are stored. Two different values agree in
these by chance once in sixteen times, which the likeness corrects for.

Everything is a column expression over one row, without shuffles.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BINS, BITS, WIDTH = 256, 4, 5
_BELOW = 63 - 8  # bits of a 63-bit hash below those that pick the bin
_REST = (1 << _BELOW) - 1
_PROBES = 6
_PER_LONG = 64 // BITS
_SPACES = " \t\n\x0b\f\r"


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), then)[0]


def _shingles(text: Column) -> Column:
    """Hashes of the shingles, 63 bits each; a text of fewer words is one shingle."""
    def of_words(w: Column) -> Column:
        n = F.size(w)
        return F.when(n >= WIDTH, F.transform(F.slice(w, 1, F.greatest(n - WIDTH + 1, F.lit(0))), lambda x, i: F.xxhash64(x, *(w[i + k] for k in range(1, WIDTH))))
                      ).otherwise(F.array(F.xxhash64(w)))
    words = F.split(F.btrim(F.lower(text), F.lit(_SPACES)), r"[ \t-\r]+")
    return F.transform(_let(F.transform(words, lambda w: F.xxhash64(w)), of_words), lambda h: F.shiftrightunsigned(h, 1))


def _bin(x: Column) -> Column:
    return F.shiftright(x, _BELOW)


def _smallest(hashes: Column) -> Column:
    """Smallest hash in each bin. An empty bin has its largest possible hash, which is added to all."""
    largest = F.transform(F.sequence(F.lit(0).cast("long"), F.lit(BINS - 1).cast("long")), lambda i: F.shiftleft(i, _BELOW).bitwiseOR(F.lit(_REST)))
    return _let(F.sort_array(F.concat(hashes, largest)), lambda s: F.filter(s, lambda x, i: (i == 0) | (_bin(x) != _bin(s[F.greatest(i - 1, F.lit(0))]))))


def _fill(bins: Column) -> Column:
    """Bins with the empty ones filled: a few random probes first, then the rest in random order."""
    empty = lambda x: x.bitwiseAND(F.lit(_REST)) == _REST

    def fill(b: Column, full: Column) -> Column:
        def borrow(i: Column) -> Column:
            probes = (_let(b[F.pmod(F.xxhash64(i, F.lit(t)), F.lit(BINS)).cast("int")], lambda x: F.when(~empty(x), x)) for t in range(_PROBES))
            return F.xxhash64(i, F.coalesce(*probes, F.array_min(F.transform(full, lambda x: F.struct(F.xxhash64(i, _bin(x)).alias("order"), x.alias("x"))))["x"]))
        return F.transform(b, lambda x, i: F.when(empty(x), borrow(i)).otherwise(x))

    return _let(bins, lambda b: _let(F.filter(b, lambda x: ~empty(x)), lambda full: fill(b, full)))


def fingerprint(text: str | Column) -> Column:
    """Packed fingerprint, an array of 16 longs. Null texts and those without words have null."""
    text = F.col(text) if isinstance(text, str) else text
    pack = lambda v: F.transform(F.sequence(F.lit(0), F.lit(BINS // _PER_LONG - 1)), lambda k: F.aggregate(
        F.slice(v, k * _PER_LONG + 1, _PER_LONG), F.lit(0).cast("long"), lambda a, x: F.shiftleft(a, BITS).bitwiseOR(x.bitwiseAND(F.lit((1 << BITS) - 1)))))
    return F.when(text.rlike(r"[^ \t-\r]"), _let(_fill(_smallest(_shingles(text))), pack))


def as_text(packed: str | Column) -> Column:
    """Fingerprint in hexadecimal digits; null becomes empty."""
    return F.coalesce(F.array_join(F.transform(packed, lambda x: F.lower(F.lpad(F.hex(x), 16, "0"))), ""), F.lit(""))


def likeness(a: str | Column, b: str | Column) -> Column:
    """Estimated Jaccard similarity, 0 to 1. Two texts without words are alike, one of them is like no other."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    ones = int("1" * _PER_LONG, 16)

    def differing(x: Column) -> Column:
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        return F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(ones)))

    unequal = F.aggregate(F.zip_with(a, b, lambda x, y: differing(x.bitwiseXOR(y))), F.lit(0), lambda s, n: s + n)
    by_chance = 1 / 2 ** BITS
    estimate = F.greatest(F.lit(0.0), (1 - unequal / BINS - by_chance) / (1 - by_chance))
    return F.when(a.isNull() & b.isNull(), 1.0).when(a.isNull() | b.isNull(), 0.0).otherwise(estimate)
