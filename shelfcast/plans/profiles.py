"""Profiling jobs over the stored sales tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import schema as S
from shelfcast.operators import profiling as P
from shelfcast.operators.cleaning import clean_training_rows
from shelfcast.plans.oracle import LABELLED_CTE, NUMERIC_LONG_CTE, TEXT_LONG_CTE, with_ctes
from shelfcast.sources.tables import as_instants, labelled_rows, read_table


def table_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored row and column counts of both sales tables."""
    return P.table_shape(read_table(spark, base_dir, S.LABELLED_TABLE), S.LABELLED_TABLE) \
        .unionByName(P.table_shape(read_table(spark, base_dir, S.UNLABELLED_TABLE),
                                   S.UNLABELLED_TABLE))


def column_info(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position, type and non-null count of every column of both sales tables."""
    return P.column_info(read_table(spark, base_dir, S.LABELLED_TABLE), S.LABELLED_TABLE) \
        .unionByName(P.column_info(read_table(spark, base_dir, S.UNLABELLED_TABLE),
                                   S.UNLABELLED_TABLE))


def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per data column before and after the training repairs."""
    rows = labelled_rows(spark, base_dir, S.DATA_COLUMNS)
    raw = P.null_counts(rows, S.DATA_COLUMNS, "raw")
    cleaned = P.null_counts(clean_training_rows(rows), S.DATA_COLUMNS, "cleaned")
    return raw.unionByName(cleaned)


def category_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency and rank of every value of each text column."""
    rows = labelled_rows(spark, base_dir, S.TEXT_COLUMNS)
    return P.category_value_counts(rows, S.TEXT_COLUMNS).select(
        "column_name", "value", "n_rows", "rank")


def distinct_values_first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct values of each text column, null included, in first-seen order."""
    rows = labelled_rows(spark, base_dir, S.TEXT_COLUMNS)
    return P.distinct_values_first_seen(rows, S.TEXT_COLUMNS)


def describe_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, deviation, min, exact quartiles and max of the numeric columns."""
    rows = labelled_rows(spark, base_dir, S.NUMERIC_COLUMNS)
    return P.describe_numeric(rows, S.NUMERIC_COLUMNS)


def describe_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric statistics for numbers; count, distinct count, top value and its
    frequency for text; one row per data column."""
    rows = labelled_rows(spark, base_dir, S.DATA_COLUMNS)
    numeric = P.describe_numeric(rows, S.NUMERIC_COLUMNS).select(
        "column_name", "n", F.lit(None).cast("bigint").alias("n_unique"),
        F.lit(None).cast("string").alias("top"), F.lit(None).cast("bigint").alias("freq"),
        "mean", "std", "min", "p25", "p50", "p75", "max")
    text = P.describe_text(rows, S.TEXT_COLUMNS).select(
        "column_name", "n", "n_unique", "top", "freq",
        *[F.lit(None).cast("double").alias(c)
          for c in ["mean", "std", "min", "p25", "p50", "p75", "max"]])
    return numeric.unionByName(text)


def column_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean sales, mean log sales and mean raw visibility."""
    rows = labelled_rows(spark, base_dir, [S.SALES, S.VISIBILITY])
    return rows.agg(
        F.avg(S.SALES).alias("mean_sales"),
        F.avg(F.when(F.col(S.SALES) > -1, F.log1p(S.SALES))).alias("mean_log_sales"),
        F.avg(S.VISIBILITY).alias("mean_visibility"))


def price_sales_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of list price with sales over complete pairs."""
    rows = labelled_rows(spark, base_dir, [S.PRICE, S.SALES])
    both = F.col(S.PRICE).isNotNull() & F.col(S.SALES).isNotNull()
    return rows.agg(F.count_if(both).cast("bigint").alias("n_pairs"),
                    P.pearson(S.PRICE, S.SALES).alias("correlation"))


def preview_rows(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The first and last ``n`` labelled rows by row id."""
    return as_instants(P.preview(labelled_rows(spark, base_dir), n))


TABLE_SHAPE_SQL = (
    "SELECT 'labelled_sales' AS table_name, COUNT(*) AS n_rows, 15 AS n_columns "
    "FROM labelled_sales UNION ALL "
    "SELECT 'unlabelled_sales', COUNT(*), 14 FROM unlabelled_sales")

NULL_COUNTS_RAW_SQL = (
    with_ctes(LABELLED_CTE)
    + "SELECT 'raw' AS stage, column_name, n_null FROM (SELECT "
    + ", ".join(f"COUNT(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in S.DATA_COLUMNS)
    + " FROM labelled) UNPIVOT (n_null FOR column_name IN ("
    + ", ".join(S.DATA_COLUMNS) + "))")

CATEGORY_VALUE_COUNTS_SQL = (
    with_ctes(LABELLED_CTE, TEXT_LONG_CTE)
    + "SELECT column_name, value, COUNT(*) AS n_rows, CAST(row_number() OVER ("
    "PARTITION BY column_name ORDER BY COUNT(*) DESC, value) AS INTEGER) AS rank "
    "FROM text_long WHERE value IS NOT NULL GROUP BY column_name, value")

DISTINCT_VALUES_FIRST_SEEN_SQL = (
    with_ctes(LABELLED_CTE, TEXT_LONG_CTE)
    + "SELECT column_name, value, MIN(row_id) AS first_row_id, CAST(row_number() OVER ("
    "PARTITION BY column_name ORDER BY MIN(row_id)) AS INTEGER) AS \"order\" "
    "FROM text_long GROUP BY column_name, value")

DESCRIBE_NUMERIC_SQL = (
    with_ctes(LABELLED_CTE, NUMERIC_LONG_CTE)
    + "SELECT column_name, COUNT(*) AS n, avg(value) AS mean, stddev_samp(value) AS std, "
    "min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, "
    "quantile_cont(value, 0.75) AS p75, max(value) AS max FROM numeric_long GROUP BY 1")

DESCRIBE_ALL_SQL = (
    with_ctes(LABELLED_CTE, NUMERIC_LONG_CTE, TEXT_LONG_CTE)
    + ", freq AS (SELECT column_name, value, COUNT(*) AS c FROM text_long "
    "WHERE value IS NOT NULL GROUP BY 1, 2) "
    "SELECT column_name, COUNT(*) AS n, CAST(NULL AS BIGINT) AS n_unique, "
    "CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq, avg(value) AS mean, "
    "stddev_samp(value) AS std, min(value) AS min, quantile_cont(value, 0.25) AS p25, "
    "quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max "
    "FROM numeric_long GROUP BY 1 UNION ALL "
    "SELECT column_name, SUM(c), COUNT(*), arg_min(value, (-c, value)), MAX(c), "
    "NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM freq GROUP BY 1")

COLUMN_MEANS_SQL = (
    with_ctes(LABELLED_CTE)
    + "SELECT avg(Item_Outlet_Sales) AS mean_sales, "
    "avg(CASE WHEN Item_Outlet_Sales > -1 THEN ln(1 + Item_Outlet_Sales) END) AS mean_log_sales, "
    "avg(Item_Visibility) AS mean_visibility FROM labelled")

PRICE_SALES_CORRELATION_SQL = (
    with_ctes(LABELLED_CTE)
    + "SELECT COUNT(*) FILTER (WHERE Item_MRP IS NOT NULL AND Item_Outlet_Sales IS NOT NULL) "
    "AS n_pairs, corr(Item_MRP, Item_Outlet_Sales) AS correlation FROM labelled")

PREVIEW_ROWS_SQL = (
    with_ctes(LABELLED_CTE)
    + "SELECT 'head' AS \"end\", CAST(row_number() OVER (ORDER BY row_id) AS INTEGER) AS rank, * "
    "FROM (SELECT * FROM labelled ORDER BY row_id LIMIT 5) UNION ALL "
    "SELECT 'tail', CAST(row_number() OVER (ORDER BY row_id DESC) AS INTEGER), * "
    "FROM (SELECT * FROM labelled ORDER BY row_id DESC LIMIT 5)")
