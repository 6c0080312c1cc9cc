"""Connected components of a graph given as an edge table, by alternating star contraction.

Each pass joins every node's neighbours to the smallest of them, first for the
larger neighbours, then for the smaller ones. The edge set shrinks towards one
star per component in a number of passes that grows with the logarithm of the
longest path. Edges stay distributed; only a count and a checksum reach the
driver, to see that a pass changed nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesrecon.session import materialize, run_dir


def _larger_to_smallest(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among it and its neighbours."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .distinct())


def _smaller_to_smallest(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them; edges have u > v."""
    lowest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(lowest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(lowest.select("u", F.col("m").alias("v"))).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Return ``node, component`` for every node that has an edge to another one.

    ``component`` is the smallest node reachable. Repeated edges and edges from
    a node to itself change nothing; edges with a NULL end are ignored. An edge
    table without rows gives an empty result.
    """
    folder = run_dir(edges.sparkSession, "components")
    current = materialize(
        edges.where(f"`{a}` <> `{b}`")
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), f"{folder}/0")
    before, step = _state(current), 0
    while True:
        step += 1
        current = materialize(_smaller_to_smallest(_larger_to_smallest(current)), f"{folder}/{step}")
        after = _state(current)
        if after == before:
            break
        before = after
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
