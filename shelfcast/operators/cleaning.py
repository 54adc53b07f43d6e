"""Repairs of missing and inconsistent values, each a group statistic joined back.

The statistics are computed from the raw values with partial aggregation and attached with
a checked broadcast, never with a window over the whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast import schema as S
from shelfcast.functions.features import normalize_fat
from shelfcast.operators.joins import attach
from shelfcast.operators.quantiles import group_mode, quantiles_wide


def group_means(df: DataFrame, col: str, by: str) -> DataFrame:
    """Per group: mean of non-null values, their count and the row count."""
    return df.groupBy(by).agg(F.avg(col).alias("mean"), F.count(col).alias("n_values"),
                              F.count(F.lit(1)).alias("n_rows"))


def group_medians(df: DataFrame, col: str, by: str) -> DataFrame:
    """Per group present: exact median of non-null values (null if none), count and zeros."""
    counts = df.groupBy(by).agg(F.count(col).alias("n_values"),
                                F.count_if(F.col(col) == 0).cast("bigint").alias("n_zero"))
    med = quantiles_wide(df, [by], col, [0.5], ["median"]).drop("n")
    return counts.join(med, by, "left")


def group_modes(df: DataFrame, col: str, by: str) -> DataFrame:
    """Per group present: most frequent non-null value (ties to the smallest), its count."""
    groups = df.groupBy(by).agg(F.count(col).alias("n_sizes"))
    modes = group_mode(df, [by], col).select(by, "mode", "mode_count")
    out = groups.join(modes, by, "left")
    return out.select(by, "mode", F.coalesce("mode_count", F.lit(0)).alias("mode_count"),
                      "n_sizes")


def mean_fill(df: DataFrame, col: str, by: str) -> DataFrame:
    return df.groupBy(by).agg(F.avg(col).alias(f"__fill_{col}"))


def mode_fill(df: DataFrame, col: str, by: str) -> DataFrame:
    return group_mode(df, [by], col).select(by, F.col("mode").alias(f"__fill_{col}"))


def median_fill(df: DataFrame, col: str, by: str) -> DataFrame:
    return quantiles_wide(df, [by], col, [0.5], [f"__fill_{col}"]).drop("n")


def _fill_null(df: DataFrame, col: str) -> DataFrame:
    fill = f"__fill_{col}"
    return df.withColumn(col, F.coalesce(F.col(col), F.col(fill))).drop(fill)


def _fill_zero(df: DataFrame, col: str) -> DataFrame:
    fill = f"__fill_{col}"
    return df.withColumn(
        col, F.when(F.col(col) == 0, F.col(fill)).otherwise(F.col(col))).drop(fill)


def impute_group_mean(df: DataFrame, col: str, by: str) -> DataFrame:
    """A null takes its group's mean; a group with no value stays null."""
    return _fill_null(attach(df, mean_fill(df, col, by), [by]), col)


def impute_group_mode(df: DataFrame, col: str, by: str) -> DataFrame:
    """A null takes its group's most frequent value; a group with no value stays null."""
    return _fill_null(attach(df, mode_fill(df, col, by), [by]), col)


def replace_zero_group_median(df: DataFrame, col: str, by: str) -> DataFrame:
    """Exactly 0 takes its group's median, the zeros included in it; null stays null."""
    return _fill_zero(attach(df, median_fill(df, col, by), [by]), col)


def replace_zero_mean(df: DataFrame, col: str) -> tuple[DataFrame, DataFrame]:
    """Exactly 0 takes the overall mean of the column (zeros included).

    Returns the repaired rows and the one-row table holding that mean as ``mean``.
    """
    mean = df.agg(F.avg(col).alias("mean"))
    out = df.crossJoin(F.broadcast(mean.withColumnRenamed("mean", "__m")))
    out = out.withColumn(col, F.when(F.col(col) == 0, F.col("__m")).otherwise(F.col(col)))
    return out.drop("__m"), mean


def normalize_fat_content(df: DataFrame, col: str = S.FAT) -> DataFrame:
    return df.withColumn(col, normalize_fat(col))


def clean_training_rows(df: DataFrame) -> DataFrame:
    """The training repairs: weights by item-type mean, sizes by outlet-type mode, fat
    spellings unified, zero visibility by item-type median.

    All three statistics come from the raw input rows, which are cached because four
    aggregations read them.
    """
    df = df.cache()
    out = attach(df, mean_fill(df, S.WEIGHT, S.ITEM_TYPE), [S.ITEM_TYPE])
    out = attach(out, median_fill(df, S.VISIBILITY, S.ITEM_TYPE), [S.ITEM_TYPE])
    out = attach(out, mode_fill(df, S.SIZE, S.OUTLET_TYPE), [S.OUTLET_TYPE])
    out = _fill_zero(_fill_null(_fill_null(out, S.WEIGHT), S.SIZE), S.VISIBILITY)
    return normalize_fat_content(out).select(*df.columns)
