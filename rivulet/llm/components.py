"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` holds pairs ``(a, b)`` of node ids in any order, repeats allowed;
    pairs with a null or with two equal ids are ignored.  Returns one row
    ``(id, component_id)`` per linked node other than the smallest ones, whose
    component is their own id.

    Every step hangs the neighbours of each node onto its smallest neighbour,
    first the larger ones and then the smaller ones, so that each component
    shrinks to a star around its smallest node within a number of steps that
    grows with the logarithm of its size.
    """
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = saved(small.union(lowest).distinct(), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id"))


def _state(edges: DataFrame) -> tuple:
    """Count and order-free checksum of the links."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())
