"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component``: the smallest id reachable from every id in ``links(a, b)``.

    Each round points all neighbours of an id at the smallest of them, first among the larger
    neighbours, then among the smaller ones, until only stars around the smallest ids are
    left; the number of rounds grows with the logarithm of a component's size. The smallest
    neighbour is an aggregate that is joined back, so an id with very many links is
    pre-aggregated and its join can be split. Every round is a written table. Links of an id
    with itself keep the id in the result. Nulls count as no link.
    """
    links = links.where("a is not null and b is not null")
    edges = materialize(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .distinct(), "links")
    nodes = edges.select(F.explode(F.array("u", "v")).alias("id")).distinct()
    edges, before = edges.where("u != v"), None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        larger = (both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                  .where("u != v").distinct())
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = (larger.join(lowest, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
                   .where("u != v").distinct())
        edges = materialize(smaller, "stars")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return (nodes.join(edges.withColumnRenamed("u", "id"), "id", "left")
            .select("id", F.coalesce("v", "id").alias("component")))
