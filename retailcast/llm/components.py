"""Connected components of graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailcast.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of each node: columns ``node`` and ``component``, the smallest
    node in it. ``edges`` has columns ``a`` and ``b``; direction, repetition and
    loops do not matter, and edges with a null end are ignored. Nodes without an
    edge to another node are absent.

    Large-star and small-star steps take turns: each node's neighbours are hung
    on the smallest of them, until every component is a star. A step takes the
    minimum per node by aggregation, so a node with millions of edges is summed
    up where its edges lie. Each round is written to shared storage.
    """
    links = materialize(edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "components")
    while not _are_stars(links):
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = materialize(large.distinct(), "components")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = materialize(small.union(least).distinct(), "components")
    nodes = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.union(links.select("v", "v").distinct())


def _are_stars(links: DataFrame) -> bool:
    """Whether each node hangs on one centre and no centre on another node."""
    centres = links.select(F.explode(F.array(F.struct(F.col("u").alias("node"), "v"), F.struct(F.col("v").alias("node"), "v"))).alias("end"))
    return centres.groupBy("end.node").agg(F.min("end.v").alias("least"), F.max("end.v").alias("most")).where("least < most").isEmpty()
