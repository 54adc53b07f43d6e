"""Reviews of predictions and corrections: small hand-worked feeds, and the laws that tie the
results per outlet type to those of the whole table."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from shelfcast.session import scratch_path
from shelfcast.sources.published import current_version, publish

MONTH = dt.date(2024, 1, 1)


def test_a_stopped_publication_leaves_the_old_table(spark):
    path = scratch_path(spark, "published")
    publish(spark.range(3), path)
    broken = spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(
        F.raise_error(F.lit("stopped on purpose")).cast("long")).alias("id"))
    with pytest.raises(Exception, match="stopped on purpose"):
        publish(broken, path)
    assert current_version(spark, path)[1].count() == 3
    publish(current_version(spark, path)[1].where("id > 0"), path)
    assert current_version(spark, path)[1].count() == 2
