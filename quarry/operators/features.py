"""Feature preparation: scaling, encoding, splitting and principal components."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import col_of
from quarry.operators.ordering import global_index, rank_within
from quarry.operators.relational import distinct_values


def standard_scaler(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population std of each column (std 0 becomes 1), from one aggregate."""
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)],
                 *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    out = {}
    for i, c in enumerate(cols):
        sd = row[f"s{i}"]
        out[c] = (float(row[f"m{i}"]) if row[f"m{i}"] is not None else 0.0, float(sd) if sd else 1.0)
    return out


def standardize(df: DataFrame, stats: dict[str, tuple[float, float]], names: dict[str, str] | None = None) -> DataFrame:
    """Apply z = (x - mean) / std with fitted ``stats``; ``names`` maps input to output columns."""
    names = names or {c: c for c in stats}
    return df.withColumns({names[c]: (F.col(c).cast("double") - F.lit(m)) / F.lit(s) for c, (m, s) in stats.items()})


def unstandardize(df: DataFrame, stats: dict[str, tuple[float, float]], names: dict[str, str]) -> DataFrame:
    """Invert :func:`standardize`."""
    return df.withColumns({c: F.col(names[c]) * F.lit(s) + F.lit(m) for c, (m, s) in stats.items()})


def label_levels(df: DataFrame, col: str) -> list:
    """Sorted distinct non-null values of a label column (binary order)."""
    return [v for v in distinct_values(df, col) if v is not None]


def label_encode(col: str | Column, levels: list) -> Column:
    """Codes 0..k-1 in the order of ``levels``; unknown or NULL values give NULL."""
    pos = F.array_position(F.array(*[F.lit(v) for v in levels]), col_of(col))
    return F.when(pos > 0, (pos - 1).cast("int"))


def label_decode(code: str | Column, levels: list) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in levels]), col_of(code).cast("int") + 1)


def one_hot(df: DataFrame, col: str, levels: list, names: list[str]) -> DataFrame:
    """0/1 columns for ``levels`` (exact match; NULL and other values give 0 everywhere)."""
    return df.withColumns({n: F.col(col).eqNullSafe(F.lit(v)).cast("int") for v, n in zip(levels, names)})


def split_hash(key: str, seed: int) -> Column:
    return F.xxhash64(F.lit(int(seed)), F.col(key))


def train_test_split(df: DataFrame, key: str, test_share: float, seed: int, out: str = "split") -> DataFrame:
    """Seeded split of rows (one per ``key``) into exactly ceil(share * n) 'test' rows.

    Rows are ordered by a hash of (seed, key), ties by key, and the first
    ceil(share * n) are 'test'.  The choice depends only on key and seed, never
    on row order or partitioning, and ignores the label.  Positions come from a
    distributed global index.
    """
    keys = df.select(key, split_hash(key, seed).alias("_h"))
    n = keys.count()
    n_test = math.ceil(test_share * n - 1e-9)
    indexed = global_index(keys, ["_h", key], "_pos")
    labels = indexed.select(key, F.when(F.col("_pos") < n_test, "test").otherwise("train").alias(out))
    return df.join(labels, key)


def stratified_folds(df: DataFrame, key: str, label: str, folds: int, seed: int, out: str = "fold") -> DataFrame:
    """Within each label, rows ordered by a hash of (seed, key) are dealt to folds 0..folds-1 in turn."""
    ranked = rank_within(df.withColumn("_h", split_hash(key, seed)), [label], ["_h", key], "_r")
    return ranked.withColumn(out, (F.col("_r") % folds).cast("int")).drop("_h", "_r")


def covariance_from_aggregate(df: DataFrame, cols: list[str], population: bool = False) -> tuple[np.ndarray, np.ndarray, int]:
    """(mean vector, covariance matrix, n) of complete rows, from one aggregate."""
    fn = F.covar_pop if population else F.covar_samp
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]
    aggs += [fn(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"c{i}_{j}")
             for i, a in enumerate(cols) for j, b in enumerate(cols) if i <= j]
    row = df.agg(*aggs).first()
    p = len(cols)
    cov = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"] if row[f"c{i}_{j}"] is not None else float("nan")
    mean = np.array([row[f"m{i}"] if row[f"m{i}"] is not None else float("nan") for i in range(p)])
    return mean, cov, int(row["n"])


def linear_combination(cols: list[str], weights, intercept: float = 0.0) -> Column:
    expr = F.lit(float(intercept))
    for c, w in zip(cols, weights):
        expr = expr + F.lit(float(w)) * F.col(c)
    return expr


def pca(df: DataFrame, cols: list[str], k: int, keep: list[str]) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Principal component scores of (already centred or standardised) ``cols``.

    The p x p covariance is one aggregate; its eigenvectors are taken on the
    driver, each signed so that its largest-magnitude loading is positive.
    Returns (scores frame, loadings p x k, explained-variance ratios).
    """
    _, cov, _ = covariance_from_aggregate(df, cols)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for j in range(vecs.shape[1]):
        big = np.argmax(np.abs(vecs[:, j]))
        if vecs[big, j] < 0:
            vecs[:, j] = -vecs[:, j]
    ratios = vals / vals.sum()
    scores = df.select(*keep, *[linear_combination(cols, vecs[:, j]).alias(f"pc{j + 1}") for j in range(k)])
    return scores, vecs[:, :k], ratios[:k]
