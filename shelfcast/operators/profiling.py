"""Table profiles: shapes, column summaries, frequencies and simple statistics.

Each profile is one or two aggregations over the table, computed on executors; only the
small result reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast import schema as S
from shelfcast.operators.quantiles import quantiles_wide
from shelfcast.operators.ranking import row_number_within
from shelfcast.sources.tables import nan_as_null


def _not_missing(df: DataFrame, col: str) -> Column:
    """The column as counted: NaN in a double column is missing."""
    dtype = df.schema[col].dataType.typeName()
    return nan_as_null(col) if dtype == "double" else F.col(col)


def table_shape(df: DataFrame, table_name: str) -> DataFrame:
    """Row count of the table as stored and the number of columns in its schema."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(table_name).alias("table_name"), "n_rows",
        F.lit(len(df.columns)).cast("int").alias("n_columns"))


def column_info(df: DataFrame, table_name: str) -> DataFrame:
    """Position, name, type and non-null count of every column, from one aggregation."""
    counts = df.agg(*[F.count(_not_missing(df, c)).alias(c) for c in df.columns])
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.lit(df.schema[c].dataType.simpleString().removesuffix("_ntz")).alias("data_type"),
                 F.col(c).alias("n_non_null"))
        for i, c in enumerate(df.columns)])
    return counts.select(F.inline(entries)).select(
        F.lit(table_name).alias("table_name"), "column_name",
        F.col("position").cast("int"), "data_type", "n_non_null")


def null_counts(df: DataFrame, cols: list[str], stage: str) -> DataFrame:
    """Nulls per column (NaN included), from one aggregation."""
    counts = df.agg(*[F.count_if(_not_missing(df, c).isNull()).alias(c) for c in cols])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_null"))
                        for c in cols])
    return counts.select(F.inline(entries)).select(
        F.lit(stage).alias("stage"), "column_name", F.col("n_null").cast("bigint"))


def long_text(df: DataFrame, cols: list[str]) -> DataFrame:
    """(row_id, column_name, value) for the text columns, nulls kept."""
    return df.unpivot([S.ROW_ID], cols, "column_name", "value")


def long_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """(row_id, column_name, value) for numeric columns as doubles, nulls dropped."""
    cast = df.select(S.ROW_ID, *[F.col(c).cast("double").alias(c) for c in cols])
    return cast.unpivot([S.ROW_ID], cols, "column_name", "value").where(
        F.col("value").isNotNull())


def value_frequencies(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, value, n_rows) for each non-null value of each text column."""
    return (long_text(df, cols).where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows")))


def category_value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Frequencies ranked within each column: most frequent first, ties by value."""
    freq = value_frequencies(df, cols)
    return row_number_within(freq, ["column_name"], [F.desc("n_rows"), F.asc("value")])


def distinct_values_first_seen(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct values (null included) with the smallest row id holding each, in that order."""
    first = long_text(df, cols).groupBy("column_name", "value").agg(
        F.min(S.ROW_ID).alias("first_row_id"))
    ranked = row_number_within(first, ["column_name"], [F.asc("first_row_id")], "order")
    return ranked.select("column_name", "value", "first_row_id", "order")


_QUARTILES = [0.25, 0.5, 0.75]
_QUARTILE_NAMES = ["p25", "p50", "p75"]


def describe_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per numeric column."""
    long = long_numeric(df, cols)
    moments = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    quartiles = quantiles_wide(long, ["column_name"], "value", _QUARTILES, _QUARTILE_NAMES)
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    out = (names.join(moments, "column_name", "left")
           .join(quartiles.drop("n"), "column_name", "left"))
    return out.select("column_name", F.coalesce("n", F.lit(0)).alias("n"), "mean", "std",
                      "min", "p25", "p50", "p75", "max")


def describe_text(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, distinct count, most frequent value (ties to the smallest) and its count."""
    freq = value_frequencies(df, cols)
    summary = freq.groupBy("column_name").agg(
        F.sum("n_rows").alias("n"), F.count(F.lit(1)).alias("n_unique"),
        F.min_by("value", F.struct((-F.col("n_rows")).alias("c"), F.col("value").alias("v")))
        .alias("top"),
        F.max("n_rows").alias("freq"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    out = names.join(summary, "column_name", "left")
    return out.select("column_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                      F.coalesce("n_unique", F.lit(0)).cast("bigint").alias("n_unique"),
                      "top", "freq")


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over rows where both are non-null; null for a constant side."""
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` smallest and ``n`` largest row ids, ranked from each end."""
    head = df.orderBy(F.asc(S.ROW_ID)).limit(n)
    tail = df.orderBy(F.desc(S.ROW_ID)).limit(n)
    head = row_number_within(head, [], [F.asc(S.ROW_ID)]).withColumn("end", F.lit("head"))
    tail = row_number_within(tail, [], [F.desc(S.ROW_ID)]).withColumn("end", F.lit("tail"))
    cols = [c for c in df.columns]
    return head.unionByName(tail).select("end", "rank", *cols)
