"""Connected components of a graph held as DataFrames.

Uses the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): each round is a
couple of joins and aggregations on the edge list, the number of rounds
grows with log(n), and nothing is collected to the driver except two
numbers per round to detect convergence. Lineage is cut with a reliable
checkpoint every round, so long runs neither grow their plans nor lose work
with an executor.

Node ids may be of any orderable type; each component is labelled by its
smallest node id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def _undirected(edges: DataFrame) -> DataFrame:
    e = edges.select("u", "v").where(F.col("u") != F.col("v"))
    return e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def _large_star(both: DataFrame) -> DataFrame:
    mins = both.groupBy("u").agg(F.min("v").alias("_mn"))
    j = both.join(mins, "u").withColumn("_m", F.least("u", "_mn"))
    return j.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("_m").alias("v")) \
        .where(F.col("u") != F.col("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    e = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    mins = e.groupBy("u").agg(F.min("v").alias("_mn"))
    j = e.join(mins, "u").withColumn("_m", F.least("u", "_mn"))
    linked = j.select(F.col("v").alias("u"), F.col("_m").alias("v"))
    centre = mins.select("u", F.least("u", "_mn").alias("v"))
    return linked.unionByName(centre).where(F.col("u") != F.col("v")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    r = edges.agg(F.count(F.lit(1)).alias("n"),
                  F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h")).first()
    return (r["n"], r["h"])


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``nodes(id)``, ``edges(u, v)`` -> ``(id, component)`` where component
    is the smallest id in the node's connected component."""
    e = _undirected(edges)
    prev = None
    for _ in range(max_rounds):
        e = _large_star(_undirected(e))
        e = cut_lineage(_small_star(e))
        fp = _fingerprint(e)
        if fp == prev:
            break
        prev = fp
    else:
        raise RuntimeError("connected components did not converge")
    labels = _undirected(e).groupBy("u").agg(F.min("v").alias("_mn")) \
        .select(F.col("u").alias("id"), F.least("u", "_mn").alias("component"))
    return (nodes.select("id").distinct().join(labels, "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))
