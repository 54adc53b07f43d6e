"""Exact quantiles and modes per group with bounded memory per task.

Spark's exact ``percentile`` and ``mode`` hold every distinct value of a group in one task.
These versions combine partial aggregates instead, so a group holding a third of all rows
is spread over many tasks:

* ``exact_quantiles`` brackets each wanted rank with a mergeable quantile sketch, counts the
  values below the bracket, and ranks only the distinct values inside it, over many tasks.
* ``group_mode`` counts (group, value) pairs with map-side combining, then keeps the most
  frequent value per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.joins import attach, join_written
from shelfcast.operators.ranking import running_total
from shelfcast.session import materialize

# Sketch accuracy: ranks are bracketed within 3/ACCURACY of the group size. Groups smaller
# than ACCURACY are ranked whole.
ACCURACY = 20_000


def _key_cols(keys: list[str]) -> list[str]:
    return keys if keys else ["__all"]


def exact_quantiles(df: DataFrame, keys: list[str], value: str | Column,
                    probs: list[float], accuracy: int = ACCURACY) -> DataFrame:
    """Quantiles at position (n-1)q with linear interpolation, per group of ``keys``.

    Nulls are skipped (turn NaN into null first). Returns one row per (group, probability
    index ``q_index``) with ``n`` (non-null values in the group) and ``value``. Groups with no
    value are absent. The job fails rather than return a value outside its bracket.
    """
    v = F.col(value) if isinstance(value, str) else value
    base = df.select(*[F.col(k) for k in keys], v.cast("double").alias("__v"))
    if not keys:
        base = base.withColumn("__all", F.lit(0))
    gk = _key_cols(keys)
    base = base.where(F.col("__v").isNotNull()).cache()  # read by several aggregations
    eps = 1.0 / accuracy
    lo_p = [max(p - 3 * eps, 0.0) for p in probs]
    hi_p = [min(p + 3 * eps, 1.0) for p in probs]

    sketch = base.groupBy(*gk).agg(
        F.count(F.lit(1)).alias("__n"), F.min("__v").alias("__min"),
        F.max("__v").alias("__max"),
        F.percentile_approx("__v", lo_p + hi_p, accuracy).alias("__b"))
    n = F.col("__n")
    whole = n < F.lit(accuracy)  # small groups: the bracket is the whole group
    bounds = materialize(sketch.select(*gk, "__n", *[
        col for i, p in enumerate(probs) for col in (
            F.when(whole | F.lit(lo_p[i] <= 0.0), F.col("__min"))
             .otherwise(F.col("__b")[i]).alias(f"__lo{i}"),
            F.when(whole | F.lit(hi_p[i] >= 1.0), F.col("__max"))
             .otherwise(F.col("__b")[len(probs) + i]).alias(f"__hi{i}"))]), "quantile-brackets")
    joined = join_written(base, bounds, gk, how="inner", null_safe=True)

    below = joined.groupBy(*gk).agg(*[
        F.count_if(F.col("__v") < F.col(f"__lo{i}")).alias(f"__below{i}")
        for i in range(len(probs))])
    k_in = F.array_compact(F.array(*[
        F.when((F.col("__v") >= F.col(f"__lo{i}")) & (F.col("__v") <= F.col(f"__hi{i}")),
               F.lit(i)) for i in range(len(probs))]))
    window_values = (joined.select(*gk, "__v", F.explode(k_in).alias("q_index"))
                     .groupBy(*gk, "q_index", "__v").agg(F.count(F.lit(1)).alias("__c")))
    window_values = running_total(window_values, [*gk, "q_index"], [F.asc("__v")],
                                  F.col("__c"), "__end")

    targets = (bounds.select(*gk, "__n", F.explode(F.array(*[
        F.struct(F.lit(i).alias("q_index"), F.lit(float(p)).alias("__p"))
        for i, p in enumerate(probs)])).alias("__t")).select(*gk, "__n", "__t.*"))
    below_long = below.select(*gk, F.explode(F.array(*[
        F.struct(F.lit(i).alias("q_index"), F.col(f"__below{i}").alias("__below"))
        for i in range(len(probs))])).alias("__x")).select(*gk, "__x.*")
    targets = attach(targets, below_long, [*gk, "q_index"], how="inner", null_safe=True)
    pos = (F.col("__n") - 1) * F.col("__p")
    targets = targets.select(*gk, "q_index", "__n", "__below",
                             F.floor(pos).alias("__r0"), F.ceil(pos).alias("__r1"),
                             (pos - F.floor(pos)).alias("__frac"))

    located = attach(window_values, targets, [*gk, "q_index"], how="inner", null_safe=True)
    start = F.col("__below") + F.col("__end") - F.col("__c")
    stop = F.col("__below") + F.col("__end") - 1

    def at(rank: str) -> Column:
        return F.when((start <= F.col(rank)) & (F.col(rank) <= stop), F.col("__v"))

    picked = located.groupBy(*gk, "q_index", "__n", "__frac").agg(
        F.max(at("__r0")).alias("__v0"), F.max(at("__r1")).alias("__v1"))
    checked = F.when(F.col("__v0").isNull() | F.col("__v1").isNull(),
                     F.raise_error(F.lit("quantile rank fell outside its sketch bracket")))
    result = picked.select(
        *gk, "q_index", F.col("__n").alias("n"),
        F.coalesce(checked.cast("double"),
                   F.col("__v0") + (F.col("__v1") - F.col("__v0")) * F.col("__frac"))
        .alias("value"))
    base.unpersist()  # all that is read from here on has been written
    return result if keys else result.drop("__all")


def quantiles_wide(df: DataFrame, keys: list[str], value: str | Column, probs: list[float],
                   names: list[str], accuracy: int = ACCURACY) -> DataFrame:
    """``exact_quantiles`` with one column per probability, named by ``names``."""
    long = exact_quantiles(df, keys, value, probs, accuracy)
    return long.groupBy(*keys, "n").agg(*[
        F.max(F.when(F.col("q_index") == i, F.col("value"))).alias(name)
        for i, name in enumerate(names)])


def group_mode(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Most frequent non-null ``value`` per group, counted by rows; ties to the smallest.

    Returns keys, ``mode``, ``mode_count`` and ``n_values`` (rows with a non-null value).
    Groups without a value are absent.
    """
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__c")))
    return counts.groupBy(*keys).agg(
        F.min_by(F.col(value), F.struct((-F.col("__c")).alias("c"), F.col(value).alias("v")))
        .alias("mode"),
        F.max("__c").alias("mode_count"),
        F.sum("__c").alias("n_values"))
