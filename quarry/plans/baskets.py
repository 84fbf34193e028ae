"""Shopping baskets: frequent itemsets, association rules and pair support."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from quarry.functions.columns import to_baskets
from quarry.operators.association import association_rules as rules_from
from quarry.operators.association import frequent_itemsets as itemsets_of
from quarry.operators.association import itemset_support, recommend
from quarry.sources.tables import read_table

# The twelve 0/1 item columns of a checkout.
ITEMS = ["milk", "bread", "butter", "eggs", "cheese", "apples", "coffee", "tea", "sugar", "yogurt", "pasta", "honey"]
MIN_SUPPORT = 0.2
MIN_CONFIDENCE = 0.5


def baskets_of(spark: SparkSession, root: str) -> DataFrame:
    """One row per checkout with the sorted set of items bought (NULL counts as absent)."""
    return read_table(spark, root, "baskets", ["basket_id", *ITEMS]).select("basket_id", to_baskets(ITEMS, "items"))


def frequent_itemsets(spark: SparkSession, root: str) -> DataFrame:
    """Itemsets bought together in at least 20% of all baskets (empty baskets included in N)."""
    return itemsets_of(baskets_of(spark, root), "items", MIN_SUPPORT)


def association_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rules A => I - A of the frequent itemsets with confidence >= 0.5, multi-item consequents included."""
    baskets = baskets_of(spark, root)
    n = baskets.count()
    sets = itemsets_of(baskets, "items", MIN_SUPPORT).cache()
    return rules_from(sets, n, MIN_CONFIDENCE)


def basket_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """What each basket lacks, by the strongest association rule that applies to it."""
    found = recommend(baskets_of(spark, root), "items", association_rules(spark, root))
    return found.select("basket_id", "recommended", "rule", "confidence")


def basket_item_support(spark: SparkSession, root: str) -> DataFrame:
    """Share of baskets holding each of the 66 item pairs (pairs never bought together omitted)."""
    pairs = [list(p) for p in combinations(ITEMS, 2)]
    return itemset_support(baskets_of(spark, root), "items", pairs)


# The pair report as DuckDB SQL (tables as views under their names), used to check it.
BASKET_ITEM_SUPPORT_SQL = """
WITH n AS (SELECT count(*) AS n FROM baskets),
held AS (
  UNPIVOT (SELECT basket_id, milk, bread, butter, eggs, cheese, apples, coffee, tea, sugar, yogurt, pasta, honey FROM baskets)
  ON milk, bread, butter, eggs, cheese, apples, coffee, tea, sugar, yogurt, pasta, honey INTO NAME item VALUE v),
one AS (SELECT basket_id, item FROM held WHERE v = 1)
SELECT [a.item, b.item] AS items, CAST(count(*) AS BIGINT) AS count, count(*) / max(n.n) AS support
FROM one a JOIN one b ON a.basket_id = b.basket_id AND a.item < b.item CROSS JOIN n
GROUP BY a.item, b.item
"""
