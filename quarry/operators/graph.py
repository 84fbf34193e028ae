"""Graph queries on an undirected edge table: size, breadth-first search and its uses.

Breadth-first search advances a frontier one level per step: join the frontier
to the adjacency table, drop visited nodes with an anti join, keep the
smallest parent per new node.  The visited table is checkpointed every level,
so the plan does not grow with the depth, and only one count per level
reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir


def undirected_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Distinct unordered pairs (a < b) of different ends; repeats, directions and self-loops collapse."""
    a, b = F.col(src), F.col(dst)
    return edges.where(a != b).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()


def adjacency(undirected: DataFrame) -> DataFrame:
    """Both directions of every undirected edge: (node, neighbour)."""
    return undirected.select(F.col("a").alias("node"), F.col("b").alias("nbr")).unionByName(
        undirected.select(F.col("b").alias("node"), F.col("a").alias("nbr"))
    )


def graph_size(vertices: DataFrame, undirected: DataFrame) -> DataFrame:
    """Number of vertices (given ones plus edge ends) and of undirected edges."""
    ends = undirected.select(F.col("a").alias("id")).unionByName(undirected.select(F.col("b").alias("id")))
    nodes = vertices.select("id").unionByName(ends).distinct()
    return nodes.agg(F.count(F.lit(1)).alias("vertices")).withColumn("edges", F.lit(undirected.count()).cast("long"))


def bfs(adj: DataFrame, source, max_depth: int | None = None, target=None) -> DataFrame:
    """Shortest hop distance and a parent (the smallest one a level nearer) for every node reached.

    Stops when the frontier is empty, at ``max_depth`` or once ``target`` is reached.
    Returns (node, dist, parent); the source has dist 0 and a NULL parent.
    """
    spark = adj.sparkSession
    checkpoint_dir(spark)
    adj = adj.cache()
    visited = spark.createDataFrame([(source, 0, None)], "node long, dist int, parent long")
    frontier = visited.select("node")
    level = 0
    while max_depth is None or level < max_depth:
        level += 1
        reached = frontier.join(adj, "node").select(F.col("nbr").alias("node"), F.col("node").alias("parent"))
        new = reached.join(visited.select("node"), "node", "left_anti").groupBy("node").agg(F.min("parent").alias("parent"))
        new = new.select("node", F.lit(level).alias("dist"), "parent").checkpoint(eager=True)
        if new.isEmpty():
            break
        visited = visited.unionByName(new).checkpoint(eager=True)
        frontier = new.select("node")
        if target is not None and not new.where(F.col("node") == target).isEmpty():
            break
    adj.unpersist()
    return visited


def path_to(tree: DataFrame, source, target) -> list:
    """Nodes of the tree path from ``source`` to ``target`` (empty when the target was not reached)."""
    found = tree.where(F.col("node") == target).select("dist", "parent").first()
    if found is None:
        return []
    path = [target]
    parent = found["parent"]
    while parent is not None:
        path.append(parent)
        parent = tree.where(F.col("node") == parent).select("parent").first()["parent"]
    path.reverse()
    return path if path[0] == source else []
