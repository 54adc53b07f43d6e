"""Tables that are replaced as a whole while others read them.

Each version is a folder of its own, and one small row names it once it is complete. A run that
stops midway leaves a folder that no row names, so readers keep the version before.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSIONS_DDL = "position bigint, version string"


def publish(table: DataFrame, path: str, position: int | None = None) -> None:
    """Make ``table`` the current version of the table at ``path``.

    The version with the largest ``position`` is the current one; by default that is the time.
    ``table`` may read the version it replaces.
    """
    spark, version = table.sparkSession, uuid.uuid4().hex
    table.write.parquet(f"{path}/versions/{version}")
    row = (time.time_ns() if position is None else position, version)
    spark.createDataFrame([row], _VERSIONS_DDL).coalesce(1).write.mode("append").parquet(
        f"{path}/published")


def current_version(spark: SparkSession, path: str) -> tuple[int, DataFrame]:
    """Position and rows of the current version of the table at ``path``."""
    last = spark.read.schema(_VERSIONS_DDL).parquet(f"{path}/published").orderBy(
        F.desc("position"), "version").first()
    return last["position"], spark.read.parquet(f"{path}/versions/{last['version']}")
