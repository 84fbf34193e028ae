"""The tree of shared beginnings of conversations, with totals for every subtree.

A node stands for one sequence of first turns.  Inference servers keep the state
of such a beginning and reuse it, so the tree tells how much a cache would save,
and where conversations that share a template part.

Totals of subtrees are rolled up in bands of ``height`` levels.  A node is added
to its ancestors of the same band only; then the top nodes of each band, deepest
band first, pass their finished totals to the band above.  No node meets more
than ``height`` ancestors, and a tree of depth D takes D / ``height`` rounds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.shared import keep

ID_BLOCK = 1024
SUMS = ["n_leaves", "saved_tokens", "n_children"]


def _prefixes(turns: DataFrame, members: DataFrame, height: int) -> DataFrame:
    """One row per conversation and depth: (conv_id, depth, node, above, chars, last).

    ``node`` is the same for equal beginnings: two hashes of every turn with its
    place, joined by exclusive or.  ``above`` holds the ancestors that the node
    is rolled up to, from the top of their band down to its parent.
    """
    empty = F.lit(None).cast("string")
    rows = turns.withColumn("level", F.lit(1)).unionByName(
        members.select("conv_id", F.lit(0).alias("level"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"), empty.alias("role"), empty.alias("text"))
    )
    order = Window.partitionBy("conv_id").orderBy("level", F.col("turn").asc_nulls_first(), "role", "text")
    placed = rows.withColumn("depth", F.row_number().over(order) - 1)
    mark = lambda seed: F.when(F.col("level") == 0, F.lit(0)).otherwise(F.xxhash64(F.lit(seed), "depth", "role", "text"))
    marked = placed.select("*", mark(1).alias("a"), mark(2).alias("b"))
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    nodes = marked.withColumn("node", F.struct(F.bit_xor("a").over(so_far).alias("a"), F.bit_xor("b").over(so_far).alias("b")))
    before = F.collect_list("node").over(order.rowsBetween(-height, -1))
    in_band = F.when(F.col("depth") > 0, F.pmod(F.col("depth") - 1, F.lit(height)) + 1).otherwise(0)
    return nodes.select(
        "conv_id",
        F.col("depth").cast("long").alias("depth"),
        "node",
        F.slice(before, F.size(before) - in_band + 1, in_band).alias("above"),
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("chars"),
        F.lead("level").over(order).isNull().alias("last"),
    )


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined conversation ids that end at each node: (node, ends_sha256).

    Ids are joined in blocks first, so a node with very many ends sends few rows
    to the task that digests it, which reads them one by one.
    """
    block = F.floor(F.col("conv_id") / ID_BLOCK).alias("block")
    joined = ends.groupBy("node", block).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done: list[tuple] = []
            for now, ids in zip(zip(batch["a"].to_pylist(), batch["b"].to_pylist()), batch["ids"]):
                if now == node:
                    state.update(b",")
                else:
                    if state:
                        done.append((*node, state.hexdigest()))
                    node, state = now, hashlib.sha256()
                state.update(ids.as_buffer())
            yield rows(done)
        if state:
            yield rows([(*node, state.hexdigest())])

    def rows(found: list[tuple]) -> pa.RecordBatch:
        a, b, digests = zip(*found) if found else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digests, pa.string())], ["a", "b", "ends_sha256"])

    ordered = joined.select("node.a", "node.b", "block", "ids").repartition("a", "b").sortWithinPartitions("a", "b", "block")
    return ordered.mapInArrow(digest, "a long, b long, ends_sha256 string").select(F.struct("a", "b").alias("node"), "ends_sha256")


def _rolled_up(nodes: DataFrame, height: int) -> DataFrame:
    """(node, n_leaves, saved_tokens, n_children), the first two over each node's whole subtree."""
    add = [F.sum(c).alias(c) for c in SUMS]
    none = F.lit(0).cast("long")
    top = (F.col("depth") % height == 0) & (F.col("depth") > 0)
    own = nodes.select("node", "n_leaves", "saved_tokens", none.alias("n_children"))
    up = nodes.where(~top).select(F.explode("above").alias("node"), "n_leaves", "saved_tokens", none.alias("n_children"))
    parents = nodes.where("depth > 0").select(F.element_at("above", -1).alias("node"), none.alias("n_leaves"), none.alias("saved_tokens"), F.lit(1).cast("long").alias("n_children"))
    total = own.unionByName(up).unionByName(parents).groupBy("node").agg(*add)
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    if deepest < height:
        return total
    total = keep(total)
    tops = keep(nodes.where(top).select("node", "depth", "above").join(total, "node"))
    passed = total.limit(0)
    everything = total
    for depth in range(deepest // height * height, 0, -height):
        here = tops.where(F.col("depth") == depth)
        finished = here.drop("depth", "above").unionByName(passed).groupBy("node").agg(*add)
        going = here.select("node", "above").join(finished, "node").select(F.explode("above").alias("node"), "n_leaves", "saved_tokens", none.alias("n_children"))
        passed = keep(going.groupBy("node").agg(*add))
        everything = everything.unionByName(passed)
    return everything.groupBy("node").agg(*add)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, height: int = 64) -> DataFrame:
    """One row per distinct beginning: the tree's nodes, from the root without turns down.

    ``turns`` has conv_id (a whole number), turn, role and text; other columns are not looked
    at.  ``conversations`` lists conv_ids that may have no turns; they belong to the root.
    Columns: conv_id (the node's smallest member), depth, parent_conv_id (the parent's conv_id,
    null for the root), n_convs (members), n_children, n_leaves (childless nodes of the subtree),
    saved_tokens (over the subtree, code points of a node's last text that all members but one
    need not compute again) and ends_sha256 (of the members that end here, ascending).

    Turns follow ``turn``, those without one first; equal turns, repeated rows among them, all
    stay, by role and text.  A null role or text is an empty one.  Without any conversation
    there are no rows.
    """
    said = turns.select("conv_id", "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    members = said.select("conv_id")
    if conversations is not None:
        members = conversations.select("conv_id").unionByName(members)
    prefixes = keep(_prefixes(said, members.distinct(), height))
    nodes = keep(
        prefixes.groupBy("node", "depth")
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.count_if("last").alias("n_ends"), F.max("chars").alias("chars"), F.first("above").alias("above"))
        .withColumn("n_leaves", (F.col("n_ends") == F.col("n_convs")).cast("long"))
        .withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("chars"))
    )
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    told = nodes.select("node", "conv_id", "depth", "n_convs", F.try_element_at("above", F.lit(-1)).alias("parent"))
    return (
        told.join(_rolled_up(nodes, height), "node")
        .join(_end_digests(prefixes.where("last").select("node", "conv_id")), "node", "left")
        .join(parents, "parent", "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    )
