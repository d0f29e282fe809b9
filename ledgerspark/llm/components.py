"""Connected components of a graph held as an edge table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the edges ``(a, b)``: the smallest node it can reach.

    Nodes are ranked by a hash. Each pass maps every node to the first of its
    neighbours and itself, and rewrites the edges between the nodes that remain.
    The random ranking makes the graph shrink by a constant factor each time,
    long chains included. No neighbour list is ever gathered: the edges of a node
    are reduced to one before the shuffle.

    Every pass is written to the shared folder, so a lost executor does not
    replay earlier ones and the planner knows the true sizes.
    """
    folder = f"{shared_dir(edges.sparkSession)}/components-{uuid.uuid4().hex}"

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return frame.sparkSession.read.schema(frame.schema).parquet(f"{folder}/{name}")

    edges = stored(_distinct(edges), "edges-0")
    passes = []
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = F.min(F.struct(F.xxhash64("b"), "b"))
        step = both.groupBy(F.col("a").alias("node")).agg(first.alias("first"))
        step = step.select("node", F.when(F.xxhash64("node") <= F.col("first.col1"), F.col("node")).otherwise(F.col("first.b")).alias("root"))
        step = stored(step, f"step-{len(passes)}")
        passes.append(step)
        left = step.select(F.col("node").alias("a"), F.col("root").alias("new_a"))
        right = step.select(F.col("node").alias("b"), F.col("root").alias("new_b"))
        moved = edges.join(left, "a").join(right, "b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
        edges = stored(_distinct(moved), f"edges-{len(passes)}")
    if not passes:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = passes.pop()
    while passes:
        later = found.select(F.col("node").alias("root"), F.col("root").alias("last"))
        found = passes.pop().join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    found = stored(found, "roots")
    smallest = found.groupBy("root").agg(F.min("node").alias("smallest"))
    return found.join(smallest, "root").select("node", F.col("smallest").alias("root"))


def _distinct(edges: DataFrame) -> DataFrame:
    """Each undirected edge once, without loops."""
    return edges.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
