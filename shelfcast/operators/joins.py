"""Joining per-group statistics back onto rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from shelfcast.session import materialize


def attach(df: DataFrame, stats: DataFrame, keys: list[str], how: str = "left",
           null_safe: bool = False) -> DataFrame:
    """Join a per-group table onto ``df`` by ``keys``.

    The statistics are written first, so Spark knows their size in bytes when it plans the
    join: below ``spark.sql.autoBroadcastJoinThreshold`` it broadcasts them and never shuffles
    the large side, above it both sides are shuffled and AQE splits skewed keys. With
    ``null_safe`` a null key matches a null key.
    """
    return join_written(df, materialize(stats, "group-statistics"), keys, how, null_safe)


def join_written(df: DataFrame, stats: DataFrame, keys: list[str], how: str = "left",
                 null_safe: bool = False) -> DataFrame:
    """``attach`` for a table that is read from storage, or so small that its size doesn't matter."""
    if not null_safe:
        return df.join(stats, on=keys, how=how)
    renamed = stats.withColumnsRenamed({k: f"__k_{k}" for k in keys})
    same = reduce(lambda a, b: a & b, [df[k].eqNullSafe(renamed[f"__k_{k}"]) for k in keys])
    return df.join(renamed, on=same, how=how).drop(*[f"__k_{k}" for k in keys])
