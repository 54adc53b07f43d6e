"""Sales totals by key, rankings and month-over-month change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast import schema as S
from shelfcast.operators.ranking import row_number_within


def group_totals(df: DataFrame, key: str, value: str = S.SALES) -> DataFrame:
    """Sum of non-null ``value`` and row count per non-null ``key``.

    The total is null for a group with no value. Partial sums are combined map-side, so a
    key holding most rows costs no more than any other.
    """
    return (df.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.sum(value).alias("total_sales"), F.count(F.lit(1)).alias("n_rows")))


def top_k_totals(totals: DataFrame, key: str, k: int = 5) -> DataFrame:
    """The ``k`` keys with the largest non-null total, ties by key; ``rank`` 1..k."""
    top = (totals.where(F.col("total_sales").isNotNull())
           .orderBy(F.desc("total_sales"), F.asc(key)).limit(k))
    return row_number_within(top, [], [F.desc("total_sales"), F.asc(key)]).select(
        F.col("rank"), key, "total_sales")


def ranked_totals(totals: DataFrame, key: str) -> DataFrame:
    """Every key ranked by total, best first; null totals last, ordered by key."""
    order = [F.col("total_sales").isNull(), F.desc("total_sales"), F.asc(key)]
    return row_number_within(totals, [], order).select(key, "rank", "total_sales")


def monthly_totals_with_change(current: DataFrame, key: str = S.OUTLET,
                               period: str = S.PERIOD) -> DataFrame:
    """Per (key, month): total sales, distinct items, and change from the month before.

    The previous month is found by joining the monthly totals to themselves shifted by one
    month, so no window has to hold all months of a key in one task.
    """
    monthly = current.groupBy(key, period).agg(
        F.sum(S.SALES).alias("total_sales"),
        F.countDistinct(S.ITEM).alias("n_items"))
    previous = monthly.select(
        key, F.add_months(F.col(period), 1).alias(period),
        F.col("total_sales").alias("prev_total"))
    out = monthly.join(previous, [key, period], "left")
    return out.select(key, period, "total_sales", "n_items", "prev_total",
                      (F.col("total_sales") - F.col("prev_total")).alias("change"))
