"""Scalar Column expressions shared by the operators (all JVM-side, codegen friendly)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN and NULL both mean "no value"; Spark treats NaN as a number, so map it to NULL."""
    x = col_of(c).cast("double")
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def fold_text(c: str | Column) -> Column:
    """Trim surrounding white space (spaces, tabs, line breaks) and lower-case."""
    return F.lower(F.regexp_replace(col_of(c), r"^\s+|\s+$", ""))


def band(c: str | Column, upper_edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label ranges closed on the right: value <= edge[i] gets labels[i]; the rest the last label.

    NULL input gives NULL.  ``labels`` has one more entry than ``upper_edges``.
    """
    x = col_of(c)
    expr = None
    for edge, label in zip(upper_edges, labels):
        expr = F.when(x <= edge, label) if expr is None else expr.when(x <= edge, label)
    return F.when(x.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(labels[-1]))


def flag_equals(c: str | Column, value) -> Column:
    """1 on exact equality, otherwise 0 (missing values included)."""
    return col_of(c).eqNullSafe(F.lit(value)).cast("int")


def points(conditions: Sequence[tuple[Column, int]]) -> Column:
    """Sum of points for each condition met; a NULL comparison adds nothing."""
    total = F.lit(0)
    for cond, pts in conditions:
        total = total + F.when(cond, F.lit(pts)).otherwise(F.lit(0))
    return total.cast("int")


def hashed_uniform(seed: int, stream: str, *keys: str | Column) -> Column:
    """A reproducible uniform number in [0, 1) from (seed, stream, keys).

    It depends only on the key values, never on row order or partitioning.
    """
    h = F.xxhash64(F.lit(int(seed)), F.lit(stream), *[col_of(k) for k in keys])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def to_baskets(item_cols: Sequence[str], out: str = "items") -> Column:
    """The sorted set of column names whose value is 1 (NULL counts as absent)."""
    names = sorted(item_cols)
    arr = F.array(*[F.when(F.col(f"`{n}`") == 1, F.lit(n)) for n in names])
    return F.array_sort(F.array_compact(arr)).alias(out)
