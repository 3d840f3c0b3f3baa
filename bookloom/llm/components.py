"""Connected components of a link table, as rounds of joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookloom.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the undirected graph whose edges are the rows of ``links``.

    ``links`` has the columns ``a`` and ``b`` of one orderable type; repeated links,
    loops and either direction are fine, and links with a null end are ignored.
    Returns one row ``(node, component)`` per linked node, where ``component`` is the
    smallest node of its component. No links give an empty result.

    Each round every node moves to the neighbour (or itself) with the smallest hash for
    that round, and the graph shrinks to the nodes moved to. Fresh hashes per round make
    it shrink by a constant factor on any shape, long chains and huge stars included.
    The move table is stored before it is joined, so both join sides are plain shuffles
    that Spark can split when one node has a large share of the links.
    """
    ends = links.where("a <> b").select("a", "b")
    graph = materialize(ends.union(ends.select("b", "a")).distinct(), "links")
    nodes = graph.select(F.col("a").alias("node")).distinct()
    labels = nodes.withColumn("label", F.col("node"))
    number = 0
    while not graph.isEmpty():
        number += 1
        order = lambda c: F.struct(F.xxhash64(F.lit(number), c).alias("h"), c.alias("to"))
        nearest = graph.groupBy("a").agg(F.min(order(F.col("b"))).alias("best"))
        moves = materialize(nearest.select("a", F.least("best", order(F.col("a")))["to"].alias("to")), "moves")
        labels = labels.join(moves.withColumnRenamed("a", "label"), "label", "left").select(
            "node", F.coalesce("to", "label").alias("label"))
        graph = materialize(
            graph.join(moves, "a").select(F.col("to").alias("a"), "b")
            .join(moves.select(F.col("a").alias("b"), F.col("to").alias("end")), "b")
            .select("a", F.col("end").alias("b")).where("a <> b").distinct(), "links")
    labels = materialize(labels, "labels")
    smallest = materialize(labels.groupBy("label").agg(F.min("node").alias("component")), "smallest")
    return labels.join(smallest, "label").select("node", "component")
