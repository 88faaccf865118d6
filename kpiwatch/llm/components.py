"""Connected components of a table of links, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiwatch.llm.tables import save


def _toward_minimum(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them.

    With ``larger_only`` a node passes on only neighbours above itself, otherwise only
    those below. Alternating both keeps components and shrinks them to stars. The minimum
    is a pre-aggregated value joined back, so a node with very many links stays spread."""
    if larger_only:
        near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = near.groupBy("a").agg(F.min("b").alias("low"))
    joined = near.join(lowest.withColumn("low", F.least("a", "low")), "a")
    moved = joined.where("b > a") if larger_only else joined
    out = moved.select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not larger_only:
        out = out.unionByName(lowest.select("a", F.col("low").alias("b")))
    return out.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node in ``links`` (a, b).

    Each turn is written to the shared folder. It ends when a turn changes nothing, after
    about as many turns as the logarithm of the largest component."""
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = save(links, "links")
    state = None
    while True:
        new = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state = new
        links = save(_toward_minimum(_toward_minimum(links, larger_only=True), larger_only=False), "links")
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
