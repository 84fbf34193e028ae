"""Exact nearest neighbours by inner product, with a vector-approximation file.

Vectors are whole numbers.  Their approximation keeps the cell, a few numbers
wide, in which each component lies; from a query's product with the cells follow
a lower and an upper bound of its score.  The approximations are scanned in
full, and exact vectors read from the best upper bound down until the k-th score
is at least every bound that is left.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

CELL = 2
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 4096


def _best(query: np.ndarray, own: int, approx: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int, cell: int) -> np.ndarray:
    """Rows of the k best vectors for one query; ``approx`` is its product with their cells."""
    low, high = (cell - 1) * np.minimum(query, 0).sum(), (cell - 1) * np.maximum(query, 0).sum()
    others = np.flatnonzero(ids != own)
    if len(others) > k:
        kth = np.partition(approx[others], len(others) - k)[len(others) - k]
        others = others[cell * approx[others] + high >= cell * kth + low]
    others = others[np.argsort(-approx[others], kind="stable")]
    rows, scores, at, step = others[:0], np.empty(0, np.int64), 0, 4 * k
    while at < len(others):
        if len(rows) == k and cell * approx[others[at]] + high < scores[-1]:
            break
        read = others[at : at + step]
        rows, scores = np.append(rows, read), np.append(scores, vectors[read] @ query)
        order = np.lexsort((ids[rows], -scores))[:k]
        rows, scores, at, step = rows[order], scores[order], at + step, 2 * step
    return rows


def search_block(queries: pd.DataFrame, data: pd.DataFrame, k: int, cell: int = CELL) -> pd.DataFrame:
    """The k best rows of ``data`` for each query; both have ``vec_id`` and ``v``."""
    vectors, asked = np.stack(data["v"].to_list()).astype(np.int64), np.stack(queries["v"].to_list()).astype(np.int64)
    ids = data["vec_id"].to_numpy()
    cells = np.floor_divide(vectors, cell)
    exact = float(np.abs(asked).max(initial=0)) * float(np.abs(cells).max(initial=0)) * max(1, asked.shape[1]) < 2**52
    number = np.float64 if exact else np.int64  # floats hold these sums exactly, and multiply faster
    found = []
    for at in range(0, len(asked), 128):
        products = (asked[at : at + 128].astype(number) @ cells.T.astype(number)).astype(np.int64)
        for query, own, approx in zip(asked[at : at + 128], queries["vec_id"][at : at + 128], products):
            rows = _best(query, own, approx, ids, vectors, k, cell)
            found.append(pd.DataFrame({"query_id": own, "vec_id": ids[rows], "score": vectors[rows] @ query}))
    return pd.concat(found)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors of highest inner product with each query: (query_id, rank, vec_id, score).

    Both tables have ``vec_id`` and ``v``, an array of whole numbers.  A query
    never finds the row of its own id; ties go to the smaller id; queries with
    fewer than ``k`` others get all of them.  Vectors are compared with those of
    the same length.  Rows with a null vector or component take no part.

    Of equal vectors only the ``k + 1`` smallest ids can ever be among the best,
    so a vector with very many copies is thinned out first.  Queries and vectors
    then meet in blocks of bounded size.
    """
    whole = lambda df: df.select("vec_id", "v", F.size("v").alias("size")).where("v is not null and not exists(v, x -> x is null)")
    among = Window.partitionBy("v").orderBy("vec_id")
    data = whole(vectors).withColumn("copy", F.row_number().over(among)).where(F.col("copy") <= k + 1).drop("copy")
    asked = whole(queries)
    n_data, n_asked = vectors.count(), queries.count()
    data_blocks, asked_blocks = max(1, -(-n_data // BLOCK_VECTORS)), max(1, -(-n_asked // BLOCK_QUERIES))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asked.withColumn("a", block(asked_blocks)).withColumn("b", every(data_blocks))
    right = data.withColumn("b", block(data_blocks)).withColumn("a", every(asked_blocks))

    def search(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if some.empty or others.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_block(some, others, k)

    keys = ["size", "a", "b"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def neighbour_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, by whole-number inner product.

    Components are scaled by 64 and rounded down; embeddings with a component
    that isn't finite take no part.
    """
    table = read_table(spark, sf_dir, "embeddings", ["vec_id", "embedding"])
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = table.where(finite).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("v"))
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))
