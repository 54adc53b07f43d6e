"""Cleaning and feature-derivation jobs over the stored sales tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import schema as S
from shelfcast.functions import features as FX
from shelfcast.operators import cleaning as C
from shelfcast.plans.oracle import LABELLED_CTE, UNLABELLED_CTE, with_ctes
from shelfcast.session import scratch_path
from shelfcast.sources.tables import labelled_rows, unlabelled_rows

CLEANED_COLUMNS = [S.WEIGHT, S.FAT, S.VISIBILITY, S.SIZE]


def clean_training_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The repaired values of the labelled table, one row per row id."""
    rows = labelled_rows(spark, base_dir, [S.ITEM_TYPE, S.OUTLET_TYPE, *CLEANED_COLUMNS])
    return C.clean_training_rows(rows).select(S.ROW_ID, *CLEANED_COLUMNS)


def write_clean_training_table(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the whole labelled table with the training repairs applied, other columns unchanged,
    and return the repaired values. Overwrites ``out_path``."""
    out_path = out_path or scratch_path(spark, "clean-training-table")
    C.clean_training_rows(labelled_rows(spark, base_dir)).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path).select(S.ROW_ID, *CLEANED_COLUMNS)


def impute_weight_by_item_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing weights filled with their item type's mean weight."""
    rows = labelled_rows(spark, base_dir, [S.ITEM_TYPE, S.WEIGHT])
    return C.impute_group_mean(rows, S.WEIGHT, S.ITEM_TYPE).select(S.ROW_ID, S.WEIGHT)


def impute_outlet_size_by_outlet_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing outlet sizes filled with their outlet type's most frequent size."""
    rows = labelled_rows(spark, base_dir, [S.OUTLET_TYPE, S.SIZE])
    return C.impute_group_mode(rows, S.SIZE, S.OUTLET_TYPE).select(S.ROW_ID, S.SIZE)


def repair_zero_visibility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zero visibility replaced by its item type's median visibility (zeros included)."""
    rows = labelled_rows(spark, base_dir, [S.ITEM_TYPE, S.VISIBILITY])
    return C.replace_zero_group_median(rows, S.VISIBILITY, S.ITEM_TYPE).select(
        S.ROW_ID, S.VISIBILITY)


def _residual_repair(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    repaired = repair_zero_visibility(spark, base_dir)
    return C.replace_zero_mean(repaired, S.VISIBILITY)


def replace_residual_zero_visibility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visibility still zero after the median repair replaced by the overall mean."""
    out, _ = _residual_repair(spark, base_dir)
    return out


def visibility_mean_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repaired visibility over the mean visibility taken after the median repair."""
    out, mean = _residual_repair(spark, base_dir)
    ratio = F.try_divide(F.col(S.VISIBILITY), F.col("mean"))
    return out.crossJoin(F.broadcast(mean)).select(S.ROW_ID, ratio.alias("Visibility_MeanRatio"))


def normalize_fat_content(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fat-content spellings mapped onto ``Low Fat`` and ``Regular``."""
    rows = labelled_rows(spark, base_dir, [S.FAT])
    return rows.select(S.ROW_ID, FX.normalize_fat(S.FAT).alias(S.FAT))


def weight_mean_by_item_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean weight per item type, with the counts behind it."""
    rows = labelled_rows(spark, base_dir, [S.ITEM_TYPE, S.WEIGHT])
    return C.group_means(rows, S.WEIGHT, S.ITEM_TYPE).select(
        S.ITEM_TYPE, F.col("mean").alias("mean_weight"), F.col("n_values").alias("n_weights"),
        "n_rows")


def outlet_size_mode_by_outlet_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most frequent outlet size per outlet type, with its count."""
    rows = labelled_rows(spark, base_dir, [S.OUTLET_TYPE, S.SIZE])
    return C.group_modes(rows, S.SIZE, S.OUTLET_TYPE).select(
        S.OUTLET_TYPE, F.col("mode").alias("mode_size"), "mode_count", "n_sizes")


def visibility_median_by_item_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median visibility per item type, zeros included."""
    rows = labelled_rows(spark, base_dir, [S.ITEM_TYPE, S.VISIBILITY])
    return C.group_medians(rows, S.VISIBILITY, S.ITEM_TYPE).select(
        S.ITEM_TYPE, F.col("median").alias("median_visibility"), "n_values", "n_zero")


# Sketch accuracy of the approximate median: rank error at most n / 1000.
MEDIAN_ACCURACY = 1_000


def approx_visibility_median_by_item_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median visibility per item type from a mergeable sketch, for very large tables."""
    rows = labelled_rows(spark, base_dir, [S.ITEM_TYPE, S.VISIBILITY])
    return rows.groupBy(S.ITEM_TYPE).agg(
        F.percentile_approx(S.VISIBILITY, 0.5, MEDIAN_ACCURACY).alias("approx_median"),
        F.count(S.VISIBILITY).alias("n_values"))


def log_sales_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training label ln(1 + sales) per labelled row."""
    rows = labelled_rows(spark, base_dir, [S.SALES])
    return rows.select(S.ROW_ID, FX.log_label(S.SALES).alias("label"))


def _both_tables(spark: SparkSession, base_dir: str, cols: list[str]) -> DataFrame:
    labelled = labelled_rows(spark, base_dir, cols).withColumn(
        "table_name", F.lit(S.LABELLED_TABLE))
    unlabelled = unlabelled_rows(spark, base_dir, cols).withColumn(
        "table_name", F.lit(S.UNLABELLED_TABLE))
    return labelled.unionByName(unlabelled)


def price_fixed_width_bins(spark: SparkSession, base_dir: str, width: float = 20.0) -> DataFrame:
    """Right-closed price bins of ``width`` fitted on labelled prices, applied to both tables."""
    fitted = labelled_rows(spark, base_dir, [S.PRICE]).agg(
        FX.last_bin_edge(F.max(S.PRICE), width).alias("__last"))
    rows = _both_tables(spark, base_dir, [S.PRICE]).crossJoin(F.broadcast(fitted))
    b = FX.fixed_width_bin(S.PRICE, F.col("__last"), width)
    return rows.select("table_name", S.ROW_ID, b.alias("bin"),
                       (b * width).cast("double").alias("lower"),
                       (b * width + width).cast("double").alias("upper"))


def price_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price band of every sales row."""
    rows = _both_tables(spark, base_dir, [S.PRICE])
    return rows.select("table_name", S.ROW_ID, FX.price_band(S.PRICE).alias("MRP_Category"))


def outlet_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outlet age as of the fixed year, from each row's own establishment year."""
    rows = _both_tables(spark, base_dir, [S.YEAR])
    return rows.select("table_name", S.ROW_ID, FX.outlet_age(S.YEAR).alias("Outlet_Age"))


_MEAN_WEIGHT_BY_TYPE_CTE = (
    "wm AS (SELECT Item_Type, avg(Item_Weight) AS mean_weight, COUNT(Item_Weight) AS n_weights, "
    "COUNT(*) AS n_rows FROM labelled GROUP BY 1)")
_SIZE_MODE_CTE = (
    "sc AS (SELECT Outlet_Type, Outlet_Size, COUNT(*) AS c FROM labelled "
    "WHERE Outlet_Size IS NOT NULL GROUP BY 1, 2), "
    "sm AS (SELECT t.Outlet_Type, arg_min(sc.Outlet_Size, (-sc.c, sc.Outlet_Size)) AS mode_size, "
    "COALESCE(MAX(sc.c), 0) AS mode_count, COALESCE(SUM(sc.c), 0) AS n_sizes "
    "FROM (SELECT DISTINCT Outlet_Type FROM labelled) t LEFT JOIN sc USING (Outlet_Type) "
    "GROUP BY 1)")
_VIS_MEDIAN_CTE = (
    "vm AS (SELECT Item_Type, median(Item_Visibility) AS median_visibility, "
    "COUNT(Item_Visibility) AS n_values, COUNT(*) FILTER (WHERE Item_Visibility = 0) AS n_zero "
    "FROM labelled GROUP BY 1)")
_FAT_SQL = ("CASE lower(Item_Fat_Content) WHEN 'low fat' THEN 'Low Fat' WHEN 'lf' THEN 'Low Fat' "
            "WHEN 'regular' THEN 'Regular' WHEN 'reg' THEN 'Regular' END")

WEIGHT_MEAN_BY_ITEM_TYPE_SQL = with_ctes(LABELLED_CTE, _MEAN_WEIGHT_BY_TYPE_CTE) + \
    "SELECT Item_Type, mean_weight, n_weights, n_rows FROM wm"
OUTLET_SIZE_MODE_BY_OUTLET_TYPE_SQL = with_ctes(LABELLED_CTE, _SIZE_MODE_CTE) + \
    "SELECT Outlet_Type, mode_size, mode_count, n_sizes FROM sm"
VISIBILITY_MEDIAN_BY_ITEM_TYPE_SQL = with_ctes(LABELLED_CTE, _VIS_MEDIAN_CTE) + \
    "SELECT Item_Type, median_visibility, n_values, n_zero FROM vm"
IMPUTE_WEIGHT_BY_ITEM_TYPE_SQL = with_ctes(LABELLED_CTE, _MEAN_WEIGHT_BY_TYPE_CTE) + \
    "SELECT row_id, COALESCE(Item_Weight, mean_weight) AS Item_Weight FROM labelled " \
    "JOIN wm USING (Item_Type)"
IMPUTE_OUTLET_SIZE_BY_OUTLET_TYPE_SQL = with_ctes(LABELLED_CTE, _SIZE_MODE_CTE) + \
    "SELECT row_id, COALESCE(Outlet_Size, mode_size) AS Outlet_Size FROM labelled " \
    "JOIN sm USING (Outlet_Type)"
REPAIR_ZERO_VISIBILITY_SQL = with_ctes(LABELLED_CTE, _VIS_MEDIAN_CTE) + \
    "SELECT row_id, CASE WHEN Item_Visibility = 0 THEN median_visibility ELSE Item_Visibility " \
    "END AS Item_Visibility FROM labelled JOIN vm USING (Item_Type)"
REPLACE_RESIDUAL_ZERO_VISIBILITY_SQL = (
    "WITH r AS (" + REPAIR_ZERO_VISIBILITY_SQL + "), m AS (SELECT avg(Item_Visibility) AS m FROM r) "
    "SELECT row_id, CASE WHEN Item_Visibility = 0 THEN m ELSE Item_Visibility END "
    "AS Item_Visibility FROM r, m")
VISIBILITY_MEAN_RATIO_SQL = (
    "WITH r AS (" + REPAIR_ZERO_VISIBILITY_SQL + "), m AS (SELECT avg(Item_Visibility) AS m FROM r) "
    "SELECT row_id, CASE WHEN m = 0 THEN NULL ELSE (CASE WHEN Item_Visibility = 0 THEN m "
    "ELSE Item_Visibility END) / m END AS Visibility_MeanRatio FROM r, m")
CLEAN_TRAINING_TABLE_SQL = with_ctes(LABELLED_CTE, _MEAN_WEIGHT_BY_TYPE_CTE, _SIZE_MODE_CTE,
                                     _VIS_MEDIAN_CTE) + (
    "SELECT row_id, COALESCE(Item_Weight, mean_weight) AS Item_Weight, "
    f"{_FAT_SQL} AS Item_Fat_Content, "
    "CASE WHEN Item_Visibility = 0 THEN median_visibility ELSE Item_Visibility END "
    "AS Item_Visibility, COALESCE(Outlet_Size, mode_size) AS Outlet_Size FROM labelled "
    "JOIN wm USING (Item_Type) JOIN sm USING (Outlet_Type) JOIN vm USING (Item_Type)")
NORMALIZE_FAT_CONTENT_SQL = with_ctes(LABELLED_CTE) + \
    f"SELECT row_id, {_FAT_SQL} AS Item_Fat_Content FROM labelled"
LOG_SALES_TARGET_SQL = with_ctes(LABELLED_CTE) + \
    "SELECT row_id, CASE WHEN Item_Outlet_Sales > -1 THEN ln(1 + Item_Outlet_Sales) END " \
    "AS label FROM labelled"
_BOTH_TABLES_CTE = (
    "both_tables AS (SELECT 'labelled_sales' AS table_name, row_id, Item_MRP, "
    "Outlet_Establishment_Year FROM labelled UNION ALL SELECT 'unlabelled_sales', row_id, "
    "Item_MRP, Outlet_Establishment_Year FROM unlabelled)")
PRICE_FIXED_WIDTH_BINS_SQL = with_ctes(LABELLED_CTE, UNLABELLED_CTE, _BOTH_TABLES_CTE) + (
    ", e AS (SELECT ceil(max(Item_MRP) / 20) * 20 AS last_edge FROM labelled), "
    "b AS (SELECT table_name, row_id, CASE WHEN Item_MRP > 0 AND Item_MRP <= last_edge "
    "THEN CAST(ceil(Item_MRP / 20) - 1 AS INTEGER) END AS bin FROM both_tables, e) "
    "SELECT table_name, row_id, bin, CAST(bin * 20 AS DOUBLE) AS lower, "
    "CAST(bin * 20 + 20 AS DOUBLE) AS upper FROM b")
PRICE_CATEGORY_SQL = with_ctes(LABELLED_CTE, UNLABELLED_CTE, _BOTH_TABLES_CTE) + (
    "SELECT table_name, row_id, CASE WHEN Item_MRP > 0 AND Item_MRP <= 70 THEN 'Low' "
    "WHEN Item_MRP > 70 AND Item_MRP <= 140 THEN 'Medium' "
    "WHEN Item_MRP > 140 AND Item_MRP <= 210 THEN 'High' "
    "WHEN Item_MRP > 210 AND Item_MRP <= 310 THEN 'Very High' END AS MRP_Category "
    "FROM both_tables")
OUTLET_AGE_SQL = with_ctes(LABELLED_CTE, UNLABELLED_CTE, _BOTH_TABLES_CTE) + (
    "SELECT table_name, row_id, CAST(2025 - Outlet_Establishment_Year AS BIGINT) AS Outlet_Age "
    "FROM both_tables")
