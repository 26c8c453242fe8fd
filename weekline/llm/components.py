"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekline.llm.storage import store


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it can reach: node, component.

    ``links`` has the long columns a and b. Two steps alternate until nothing changes: every node ties its
    larger neighbours to its smallest neighbour, then its smaller ones. Long chains
    halve each time, nodes with very many links are reduced before they are shuffled,
    and each step is stored, so no lineage builds up.
    """
    links = store(_down(links), "links")
    seen = None
    while (now := _fingerprint(links)) != seen:
        seen = now
        links = store(_tie_smaller(_tie_larger(links)), "links")
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()


def _down(links: DataFrame) -> DataFrame:
    """Links once each, from the larger to the smaller node."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()


def _tie_larger(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _tie_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    others = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return least.select("a", F.col("least").alias("b")).unionByName(others).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
