"""Doctor referral network, read as undirected: size, paths, distances and communities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import graph
from quarry.operators.components import connected_components
from quarry.operators.relational import count_by
from quarry.sources.tables import read_table


def _network(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Doctors with any other id seen in referrals, and the distinct links between them."""
    referrals = read_table(spark, root, "referrals", ["src_doctor_id", "dst_doctor_id"])
    seen = referrals.select(F.explode(F.array("src_doctor_id", "dst_doctor_id")).alias("id"))
    doctors = read_table(spark, root, "doctors", ["doctor_id"]).select(F.col("doctor_id").alias("id")).unionByName(seen)
    return doctors, graph.undirected_edges(referrals, "src_doctor_id", "dst_doctor_id")


def _ends(spark: SparkSession, root: str) -> tuple[int, int]:
    row = read_table(spark, root, "doctors", ["doctor_id"]).agg(F.min("doctor_id").alias("lo"), F.max("doctor_id").alias("hi")).first()
    return row["lo"], row["hi"]


def referral_graph_size(spark: SparkSession, root: str) -> DataFrame:
    """Doctors (with any id seen in referrals) and distinct undirected referral links."""
    doctors, edges = _network(spark, root)
    return graph.graph_size(doctors, edges)


def referral_components(spark: SparkSession, root: str) -> DataFrame:
    """The connected group of every doctor: its smallest doctor_id and its size."""
    doctors, edges = _network(spark, root)
    alone = doctors.select(F.col("id").alias("a"), F.col("id").alias("b"))
    found = connected_components(edges.unionByName(alone), "a", "b")
    sizes = found.groupBy("component").agg(F.count("node").alias("size"))
    return found.join(sizes, "component").select(F.col("node").alias("doctor_id"), "component", "size")


def referral_shortest_path(spark: SparkSession, root: str) -> DataFrame:
    """One fewest-hop path from the smallest to the largest doctor_id; no rows when unreachable."""
    _, edges = _network(spark, root)
    source, target = _ends(spark, root)
    tree = graph.bfs(graph.adjacency(edges), source, target=target)
    path = graph.path_to(tree, source, target)
    hops = len(path) - 1
    return spark.createDataFrame([(i, node, hops) for i, node in enumerate(path)], "step int, doctor_id bigint, hops int")


def doctors_at_distance(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    """Doctors exactly ``k`` hops from the smallest doctor_id."""
    _, edges = _network(spark, root)
    source, _ = _ends(spark, root)
    tree = graph.bfs(graph.adjacency(edges), source, max_depth=k)
    return tree.where(F.col("dist") == k).select(F.col("node").alias("doctor_id"))


def reachable_doctors(spark: SparkSession, root: str) -> DataFrame:
    """Every doctor reachable from the smallest doctor_id, with its hop distance."""
    _, edges = _network(spark, root)
    source, _ = _ends(spark, root)
    tree = graph.bfs(graph.adjacency(edges), source)
    return tree.where(F.col("dist") > 0).select(F.col("node").alias("doctor_id"), F.col("dist").alias("distance"))


def referral_spanning_tree(spark: SparkSession, root: str) -> DataFrame:
    """Breadth-first spanning tree of the source doctor's component: (doctor, parent, depth)."""
    _, edges = _network(spark, root)
    source, _ = _ends(spark, root)
    tree = graph.bfs(graph.adjacency(edges), source)
    return tree.where(F.col("dist") > 0).select(F.col("node").alias("doctor_id"), F.col("parent").alias("parent_id"),
                                               F.col("dist").alias("depth"))


def doctors_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Number of doctors in each region; doctors without one are a group of their own."""
    return count_by(read_table(spark, root, "doctors", ["region"]), ["region"], "size")


def community_members(spark: SparkSession, root: str) -> DataFrame:
    """Each doctor in the community of their region: its size, and with how many doctors inside and outside it they share referrals.

    Doctors without a region are a community of their own.
    """
    doctors = read_table(spark, root, "doctors", ["doctor_id", "region"])
    sizes = doctors_by_region(spark, root).select(F.col("region").alias("community"), "size")
    both = graph.adjacency(graph.undirected_edges(read_table(spark, root, "referrals", ["src_doctor_id", "dst_doctor_id"]), "src_doctor_id", "dst_doctor_id"))
    home = lambda id, region: doctors.select(F.col("doctor_id").alias(id), F.col("region").alias(region))
    linked = both.join(home("node", "own"), "node").join(home("nbr", "other"), "nbr")
    same = F.col("own").eqNullSafe(F.col("other"))
    links = linked.groupBy(F.col("node").alias("doctor_id")).agg(F.count_if(same).alias("inside"), F.count_if(~same).alias("outside"))
    return doctors.join(sizes, F.col("region").eqNullSafe(F.col("community"))).join(links, "doctor_id", "left").select(
        "doctor_id", "region", "size", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("inside", "outside")]
    )


REFERRAL_GRAPH_SIZE_SQL = """
WITH e AS (SELECT DISTINCT least(src_doctor_id, dst_doctor_id) AS a, greatest(src_doctor_id, dst_doctor_id) AS b
           FROM referrals WHERE src_doctor_id <> dst_doctor_id),
v AS (SELECT doctor_id AS id FROM doctors UNION SELECT src_doctor_id FROM referrals UNION SELECT dst_doctor_id FROM referrals)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM v) AS vertices, (SELECT CAST(count(*) AS BIGINT) FROM e) AS edges
"""

REACHABLE_DOCTORS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT least(src_doctor_id, dst_doctor_id) AS a, greatest(src_doctor_id, dst_doctor_id) AS b
  FROM referrals WHERE src_doctor_id <> dst_doctor_id),
adj AS (SELECT a AS node, b AS nbr FROM e UNION ALL SELECT b, a FROM e),
walk(node, dist) USING KEY (node) AS (
  SELECT min(doctor_id), 0 FROM doctors
  UNION
  SELECT adj.nbr, w.dist + 1 FROM walk w JOIN adj ON adj.node = w.node
  LEFT JOIN recurring.walk seen ON seen.node = adj.nbr
  WHERE seen.node IS NULL OR seen.dist > w.dist + 1)
SELECT node AS doctor_id, CAST(dist AS INTEGER) AS distance FROM walk WHERE dist > 0
"""

DOCTORS_BY_REGION_SQL = "SELECT region, count(*) AS size FROM doctors GROUP BY region"

DOCTORS_AT_DISTANCE_SQL = """
WITH e AS (
  SELECT DISTINCT least(src_doctor_id, dst_doctor_id) AS a, greatest(src_doctor_id, dst_doctor_id) AS b
  FROM referrals WHERE src_doctor_id <> dst_doctor_id),
adj AS (SELECT a AS node, b AS nbr FROM e UNION ALL SELECT b, a FROM e),
src AS (SELECT min(doctor_id) AS s FROM doctors),
n1 AS (SELECT DISTINCT adj.nbr AS node FROM adj JOIN src ON adj.node = src.s),
n2 AS (SELECT DISTINCT adj.nbr AS node FROM adj JOIN n1 ON adj.node = n1.node)
SELECT n2.node AS doctor_id FROM n2 CROSS JOIN src
WHERE n2.node <> src.s AND n2.node NOT IN (SELECT node FROM n1)
"""

COMMUNITY_MEMBERS_SQL = """
WITH l AS (SELECT src_doctor_id AS a, dst_doctor_id AS b FROM referrals UNION SELECT dst_doctor_id, src_doctor_id FROM referrals),
n AS (SELECT l.a, x.region IS NOT DISTINCT FROM y.region AS same
      FROM l JOIN doctors x ON x.doctor_id = l.a JOIN doctors y ON y.doctor_id = l.b WHERE l.a <> l.b)
SELECT doctor_id, region, count(*) OVER (PARTITION BY region) AS size,
       (SELECT count(*) FROM n WHERE n.a = doctor_id AND same) AS inside, (SELECT count(*) FROM n WHERE n.a = doctor_id AND NOT same) AS outside
FROM doctors
"""
