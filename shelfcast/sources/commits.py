"""Sets of tables that grow by whole commits.

A commit writes its rows of every table to a folder of its own, and one small row in the log names it once
they are complete. A run that stops midway leaves a folder that the log lacks, so nobody reads it. Of
two runs at once only the first one's commit enters the log; the other fails and can be run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _commits(spark: SparkSession, path: str) -> list[str]:
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/log")
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return []
    return [r["folder"] for r in spark.read.schema("folder string").parquet(f"{path}/log/*").collect()]


def append_commit(spark: SparkSession, path: str, tables: dict[str, DataFrame]) -> None:
    """Add rows to several tables at ``path``, all or none of them."""
    number, folder = len(_commits(spark, path)), uuid.uuid4().hex
    for name, rows in tables.items():
        rows.write.parquet(f"{path}/commits/{folder}/{name}")
    spark.createDataFrame([(folder,)], "folder string").coalesce(1).write.parquet(f"{path}/log/{number:08d}")


def committed(spark: SparkSession, path: str, name: str) -> DataFrame | None:
    """All rows of a table at ``path``; None before the first commit."""
    folders = _commits(spark, path)
    return spark.read.parquet(*[f"{path}/commits/{f}/{name}" for f in folders]) if folders else None
