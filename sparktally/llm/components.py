"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.llm.stored import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node of ``links``: the smallest node reachable from it.

    Alternates two rewrites until the links no longer change: each node's larger neighbours
    move to its smallest neighbour, then its smaller ones do.  Chains shorten exponentially, the
    number of links never grows, and a node with very many links only ever needs their minimum,
    which Spark combines before the shuffle.  Every round is a stored table.
    """
    edges = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                   .where("u != v").distinct(), "components")
    state = _state(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = (both.where("v > u").join(low, "u")
                 .select(F.col("v").alias("u"), F.col("low").alias("v")).where("u != v").distinct())
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(low, "u")
        edges = stored(small.where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
                       .unionByName(low.select("u", F.col("low").alias("v"))).distinct(), "components")
        before, state = state, _state(edges)
        if state == before:
            break
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))


def _state(edges: DataFrame) -> tuple:
    """A count and a checksum of the links, equal when two rounds hold the same ones."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
