"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """The smallest node of each node's component: (node, component).

    Edges have no direction; null ends are left out.  A node that only has an
    edge to itself is a component of its own.

    Each step points the larger neighbours of every node to the smallest one,
    then does the same for the smaller neighbours, so that chains halve and
    every component ends as a star.  A node with very many edges only ever meets
    one row of its own, its smallest neighbour; adaptive execution splits that
    join.  Each step's edges are written to the shared checkpoint folder.
    """
    spark = edges.sparkSession
    folder = f"{checkpoint_dir(spark)}/components-{uuid.uuid4().hex}"
    given = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where("u is not null and v is not null")
    given.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().write.parquet(f"{folder}/0")
    whole = spark.read.parquet(f"{folder}/0")
    now, before, step = whole.where("u != v"), None, 0
    while True:
        state = now.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, step = state, step + 1
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("e"))
        small.select("e.u", F.col("e.m").alias("v")).where("u != v").distinct().write.parquet(f"{folder}/{step}")
        now = spark.read.parquet(f"{folder}/{step}")
    nodes = whole.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    return nodes.join(now.select(F.col("u").alias("node"), F.col("v").alias("component")), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
