"""Connected components of a large graph by repeated star contraction.

In turn, every node's larger neighbours and then its smaller ones are linked to
the smallest node next to it. Each component thereby shrinks to a star around
its smallest node in a few rounds. Each round's edges are written to the shared
folder, so a lost executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlab.plans.common import write_result


def _contract(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours, and the node, to its smallest neighbour."""
    both = edges.union(edges.select("b", "a")) if larger else edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = both.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"), F.col("a").alias("via"))
    if larger:
        moved = moved.where(F.col("a") > F.col("via"))
    else:
        moved = moved.select("a", "b").union(least.select("a", F.col("m").alias("b")))
    return moved.select("a", "b").where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Nodes with the smallest node of their component: node, component.

    ``edges`` has two columns of one integer type. Nodes without an edge to
    another node are not in the result.
    """
    spark = edges.sparkSession
    a, b = edges.columns
    edges = write_result(spark, edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct(), "edges")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        edges = write_result(spark, _contract(_contract(edges, True), False), "edges")
    heads = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(heads)
