"""Column expressions for the derived sales features.

Every function returns a ``Column`` built from Spark SQL functions, so it runs inside
whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-cased fat-content spellings and the class each one means.
FAT_SPELLINGS = {"low fat": "Low Fat", "lf": "Low Fat", "regular": "Regular", "reg": "Regular"}

# List-price bands: right-closed intervals (0, 70], (70, 140], (140, 210], (210, 310].
PRICE_BAND_EDGES = [0.0, 70.0, 140.0, 210.0, 310.0]
PRICE_BAND_LABELS = ["Low", "Medium", "High", "Very High"]

# Outlet age is counted from this fixed year, never from the clock.
AGE_AS_OF_YEAR = 2025


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def string_map(mapping: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def normalize_fat(col: str | Column) -> Column:
    """Lower-case (no trimming) and map to ``Low Fat`` or ``Regular``; anything else is null."""
    return F.try_element_at(string_map(FAT_SPELLINGS), F.lower(_col(col)))


def log_label(col: str | Column) -> Column:
    """ln(1 + sales); null for null sales or sales at or below -1."""
    c = _col(col)
    return F.when(c > -1, F.log1p(c))


def unlog(col: str | Column) -> Column:
    """Inverse of ``log_label``: exp(x) - 1, unclipped."""
    return F.expm1(_col(col))


def price_band(col: str | Column) -> Column:
    """``Low``, ``Medium``, ``High`` or ``Very High``; null at or below 0 and above 310."""
    c = _col(col)
    expr = None
    for lo, hi, label in zip(PRICE_BAND_EDGES, PRICE_BAND_EDGES[1:], PRICE_BAND_LABELS):
        cond = (c > lo) & (c <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def fixed_width_bin(col: str | Column, last_edge: float | Column, width: float = 20.0) -> Column:
    """Right-closed bin index ``ceil(p / width) - 1`` for p in (0, last_edge], else null."""
    c = _col(col)
    edge = last_edge if isinstance(last_edge, Column) else F.lit(float(last_edge))
    return F.when((c > 0) & (c <= edge), (F.ceil(c / width) - 1).cast("int"))


def last_bin_edge(max_price: Column, width: float = 20.0) -> Column:
    """Upper edge of the last bin: the largest price rounded up to a multiple of ``width``."""
    return F.ceil(max_price / width) * width


def outlet_age(col: str | Column, as_of: int = AGE_AS_OF_YEAR) -> Column:
    return (F.lit(as_of) - _col(col)).cast("bigint")


def fat_is_known(col: str | Column) -> Column:
    """True when the lower-cased spelling is one of the known fat classes."""
    return F.lower(_col(col)).isin(*FAT_SPELLINGS.keys())
