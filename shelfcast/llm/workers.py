"""Settings that the Python workers of the text operators need."""

from __future__ import annotations

from pyspark.sql import SparkSession

from shelfcast.session import ship_library

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def prepare_workers(spark: SparkSession) -> None:
    """Send the package to the workers, and texts in batches of about ``BATCH_BYTES``.

    A worker and its executor both hold a batch several times over, so Spark's default of 64 MB
    costs hundreds of MB for each core. A session with a value of its own keeps it.
    """
    ship_library(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))
