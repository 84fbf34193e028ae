"""Frequent itemsets, association rules and itemset support over baskets.

Baskets are sorted arrays of distinct item names.  Frequent itemsets come from
MLlib's parallel FP-growth; rules are derived from the itemsets with Spark
joins, so multi-item consequents are included.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def frequent_itemsets(baskets: DataFrame, items: str, min_support: float) -> DataFrame:
    """Itemsets contained in at least min_support * N baskets (N counts empty baskets too).

    Returns (items sorted, count, support).
    """
    n = baskets.count()
    if n == 0:
        return baskets.sparkSession.createDataFrame([], "items array<string>, count bigint, support double")
    model = FPGrowth(itemsCol=items, minSupport=min_support, minConfidence=1.0).fit(baskets.select(items))
    need = math.ceil(min_support * n - 1e-9)
    sets = model.freqItemsets.where(F.col("freq") >= need)
    return sets.select(F.array_sort("items").alias("items"), F.col("freq").cast("long").alias("count"),
                       (F.col("freq") / F.lit(float(n))).alias("support"))


def association_rules(itemsets: DataFrame, n_baskets: int, min_confidence: float) -> DataFrame:
    """Every split A => I - A of a frequent itemset I (|I| >= 2) with count(I)/count(A) >= min_confidence.

    Proper non-empty subsets are enumerated by bit mask; antecedent and
    consequent counts come from equi-joins on the sorted item arrays.
    """
    big = itemsets.where(F.size("items") >= 2)
    splits = big.select("items", F.col("count").alias("n_i"), F.explode(F.sequence(F.lit(1).cast("long"), F.pow(F.lit(2), F.size("items")).cast("long") - 2)).alias("mask"))
    ante = F.filter("items", lambda x, i: F.col("mask").bitwiseAND(F.pow(F.lit(2), i).cast("long")) != 0)
    splits = splits.select("items", "n_i", ante.alias("antecedent"))
    splits = splits.withColumn("consequent", F.array_except("items", "antecedent"))
    counts = itemsets.select(F.col("items").alias("_k"), F.col("count").alias("_c"))
    with_a = splits.join(counts, F.col("antecedent") == F.col("_k")).select("items", "n_i", "antecedent", "consequent", F.col("_c").alias("n_a"))
    with_c = with_a.join(counts, F.col("consequent") == F.col("_k")).select("antecedent", "consequent", "n_i", "n_a", F.col("_c").alias("n_c"))
    conf = F.col("n_i") / F.col("n_a")
    rules = with_c.where(conf >= min_confidence)
    return rules.select(
        "antecedent", "consequent",
        (F.col("n_i") / F.lit(float(n_baskets))).alias("support"),
        conf.alias("confidence"),
        (conf / (F.col("n_c") / F.lit(float(n_baskets)))).alias("lift"),
    )


def itemset_support(baskets: DataFrame, items: str, candidates: list[list[str]]) -> DataFrame:
    """Baskets containing each candidate itemset (zero counts omitted) and their share.

    ``items`` are sets.  Equal baskets are counted first; a set holds a candidate
    when it shares as many items with it as the candidate has.
    """
    n = baskets.count()
    wanted = baskets.sparkSession.createDataFrame([(sorted(set(c)),) for c in candidates], "cand array<string>").distinct()
    wanted = wanted.select("cand", F.size("cand").alias("need"), F.explode("cand").alias("item"))
    sets = baskets.groupBy(F.col(items).alias("held")).agg(F.count(F.lit(1)).alias("n"))
    shared = sets.select("held", "n", F.explode("held").alias("item")).join(wanted, "item")
    hits = shared.groupBy("held", "n", "cand", "need").agg(F.count(F.lit(1)).alias("have")).where("have = need")
    return hits.groupBy(F.col("cand").alias("items")).agg(F.sum("n").alias("count")).withColumn("support", F.col("count") / F.lit(float(n)))


def rule_text(antecedent: str, consequent: str) -> Column:
    """A rule as readable text, such as ``bread, milk => butter``."""
    return F.concat(F.array_join(antecedent, ", "), F.lit(" => "), F.array_join(consequent, ", "))


def recommend(baskets: DataFrame, items: str, rules: DataFrame) -> DataFrame:
    """Add to each basket the strongest rule that applies to it: (recommended, rule, confidence).

    A rule applies where all items of its antecedent are in the basket and none of its
    consequent.  Of equally confident rules the one with the smaller text is taken; baskets
    without a rule are left out.  ``items`` are sets.  Each different set is matched once,
    however many baskets hold it.
    """
    told = rules.select("antecedent", "consequent", "confidence", rule_text("antecedent", "consequent").alias("rule"))
    sets = baskets.select(F.array_sort(items).alias("held")).distinct()
    # Rules meet only the sets that hold their first item.
    near = sets.select("held", F.explode("held").alias("item")).join(told.withColumn("item", F.col("antecedent")[0]), "item")
    fits = near.where((F.size(F.array_intersect("held", "antecedent")) == F.size("antecedent")) & ~F.arrays_overlap("held", "consequent"))
    best = fits.groupBy("held").agg(F.min_by(F.struct(F.col("consequent").alias("recommended"), "rule", "confidence"), F.struct(-F.col("confidence"), "rule")).alias("best"))
    return baskets.join(best, F.array_sort(items) == F.col("held")).select(*baskets.columns, "best.*")
