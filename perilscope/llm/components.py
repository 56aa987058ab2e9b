"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilscope.lake import Lake


def connected_components(links: DataFrame, lake: Lake) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a, b``); a component is its smallest node.

    Each pass links the neighbours of a node to the smallest of them, first the larger
    neighbours, then the smaller ones, until every link is between a node and the smallest
    node of its component.  Chains shorten by half or more in a pass.  Passes are stored in
    ``lake``, which keeps the lineage short.
    """
    links = lake.replace(links.selectExpr("greatest(a, b) u", "least(a, b) v").where("u <> v").distinct(), "links", "pass_0")
    before, n = _state(links), 0
    while before[0]:
        n += 1
        both = links.unionAll(links.selectExpr("v u", "u v"))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).selectExpr("u", "least(u, m) m")
        larger = both.join(smallest, "u").where("v > u").selectExpr("v u", "m v").distinct()
        smallest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(smallest, "u").select(F.explode(F.expr("array(struct(v, m), struct(u as v, m))")).alias("l"))
        smaller = smaller.selectExpr("l.v u", "l.m v").where("u <> v").distinct()
        links = lake.replace(smaller, "links", f"pass_{n}")
        after = _state(links)
        if after == before:
            break
        before = after
    return links.selectExpr("u node", "v component").unionAll(links.selectExpr("v node", "v component").distinct())


def _state(links: DataFrame) -> tuple:
    """Number of links and an order-free checksum of them."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
