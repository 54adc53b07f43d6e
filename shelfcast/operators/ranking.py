"""Row numbers and running totals within groups that do not put a whole group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.joins import attach
from shelfcast.session import materialize


def running_total(df: DataFrame, partition_by: list[str], order_by: list[Column],
                  weight: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over a row and all before it in its group.

    ``order_by`` must order the rows of a group totally (no ties). Rows are range-partitioned
    on (group, order), so one big group spreads over many tasks; each part is summed on its own,
    and a table with one row for each part and group says what came before.
    """
    keys = [F.col(c) for c in partition_by] + list(order_by)
    # Written once, so the parts stay as they are from here on.
    rows = materialize(df.repartitionByRange(*keys).withColumn("__part", F.spark_partition_id()),
                       "ordered")
    parts = rows.groupBy("__part", *partition_by).agg(F.sum(weight).alias("__sum"))
    earlier = Window.partitionBy(*partition_by).orderBy("__part").rowsBetween(
        Window.unboundedPreceding, -1)
    parts = parts.select("__part", *partition_by,
                         F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__before"))
    within = Window.partitionBy("__part", *partition_by).orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    summed = rows.withColumn("__within", F.sum(weight).over(within))
    out = attach(summed, parts, ["__part", *partition_by], how="inner", null_safe=True)
    return out.withColumn(name, F.col("__before") + F.col("__within")).drop(
        "__part", "__before", "__within")


def row_number_within(df: DataFrame, partition_by: list[str], order_by: list[Column],
                      name: str = "rank") -> DataFrame:
    """Add ``name``: the 1-based position of each row in its group under ``order_by``, which
    must order the rows of a group totally."""
    return running_total(df, partition_by, order_by, F.lit(1), name).withColumn(
        name, F.col(name).cast("int"))
