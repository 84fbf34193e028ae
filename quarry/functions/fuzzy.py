"""Fuzzy membership functions and Mamdani/Sugeno inference as Column expressions.

Memberships are closed-form (no sampled lookup), NULL in, NULL out.  A
Mamdani output is the centroid of the clipped, max-merged output terms: for
piecewise-linear terms it is integrated exactly over the breakpoints of the
merged shape; smooth (Gaussian) terms are integrated on a fine grid that also
holds the clip points.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def _edge_up(x: Column, a: float, b: float) -> Column:
    return (x - F.lit(a)) / F.lit(b - a) if b > a else F.when(x >= F.lit(a), F.lit(1.0)).otherwise(F.lit(0.0))


def _edge_down(x: Column, c: float, d: float) -> Column:
    return (F.lit(d) - x) / F.lit(d - c) if d > c else F.when(x <= F.lit(d), F.lit(1.0)).otherwise(F.lit(0.0))


def trapezoid(x: Column, a: float, b: float, c: float, d: float) -> Column:
    """1 on [b, c], linear on [a, b] and [c, d], 0 outside; equal ends make a vertical step."""
    m = F.greatest(F.lit(0.0), F.least(F.lit(1.0), _edge_up(x, a, b), _edge_down(x, c, d)))
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(m)


def triangle(x: Column, a: float, b: float, c: float) -> Column:
    """Rises linearly a..b, falls b..c."""
    return trapezoid(x, a, b, b, c)


def gaussian(x: Column, centre: float, sigma: float) -> Column:
    return F.exp(-((x - F.lit(centre)) ** 2) / F.lit(2.0 * sigma * sigma))


@dataclass(frozen=True)
class Term:
    """A membership function: ``tri`` (a, b, c), ``trap`` (a, b, c, d) or ``gauss`` (centre, sigma)."""

    kind: str
    params: tuple

    def column(self, x: Column) -> Column:
        if self.kind == "tri":
            return triangle(x, *self.params)
        if self.kind == "trap":
            return trapezoid(x, *self.params)
        return gaussian(x, *self.params)

    def corners(self) -> tuple[float, float, float, float]:
        p = self.params
        return (p[0], p[1], p[1], p[2]) if self.kind == "tri" else tuple(p)


def tri(a, b, c) -> Term:
    return Term("tri", (float(a), float(b), float(c)))


def trap(a, b, c, d) -> Term:
    return Term("trap", (float(a), float(b), float(c), float(d)))


def gauss(centre, sigma) -> Term:
    return Term("gauss", (float(centre), float(sigma)))


@dataclass(frozen=True)
class MamdaniSystem:
    """Two inputs, AND (min) rules mapping (term of x, term of y) to an output term."""

    x_terms: dict[str, Term]
    y_terms: dict[str, Term]
    out_terms: dict[str, Term]
    rules: tuple[tuple[str, str, str], ...]
    out_range: tuple[float, float]

    def levels(self, x: Column, y: Column) -> dict[str, Column]:
        """Firing level of each output term: max over its rules of min(memberships)."""
        mx = {n: t.column(x) for n, t in self.x_terms.items()}
        my = {n: t.column(y) for n, t in self.y_terms.items()}
        out = {}
        for name in self.out_terms:
            fired = [F.least(mx[a], my[b]) for a, b, o in self.rules if o == name]
            out[name] = F.greatest(*fired) if len(fired) > 1 else (fired[0] if fired else F.lit(0.0))
        return out

    def score(self, df, x: str, y: str, out: str, grid_points: int = 4001):
        """Add column ``out``: the centroid output; NULL when no rule fires or an input is NULL.

        Firing levels are computed once into their own columns, so the
        integration over the output range refers to them instead of
        repeating the membership expressions at every breakpoint.
        """
        names = {n: f"_level_{n}" for n in self.out_terms}
        staged = df.withColumns({names[n]: c for n, c in self.levels(F.col(x), F.col(y)).items()})
        levels = {n: F.col(names[n]) for n in names}
        if all(t.kind in ("tri", "trap") for t in self.out_terms.values()):
            value = centroid_piecewise_linear(levels, self.out_terms, *self.out_range)
        else:
            udf = grid_centroid_udf(list(self.out_terms.values()), *self.out_range, grid_points)
            value = udf(F.array(*[levels[n] for n in self.out_terms]))
        missing = F.col(x).isNull() | F.col(y).isNull()
        return staged.withColumn(out, F.when(missing, F.lit(None).cast("double")).otherwise(value)).drop(*names.values())


def _merged(levels: dict[str, Column], terms: dict[str, Term], v: Column) -> Column:
    parts = [F.least(levels[n], t.column(v)) for n, t in terms.items()]
    return F.greatest(*parts) if len(parts) > 1 else parts[0]


def _line_crossings(terms: Sequence[Term], lo: float, hi: float) -> list[float]:
    """x where an edge of one piecewise-linear term crosses an edge of another."""
    segs = []
    for t in terms:
        a, b, c, d = t.corners()
        if b > a:
            segs.append((a, b, 0.0, 1.0))
        if d > c:
            segs.append((c, d, 1.0, 0.0))
    pts = []
    for i in range(len(segs)):
        for j in range(i + 1, len(segs)):
            x0, x1, y0, y1 = segs[i]
            u0, u1, w0, w1 = segs[j]
            s1 = (y1 - y0) / (x1 - x0)
            s2 = (w1 - w0) / (u1 - u0)
            if s1 == s2:
                continue
            xc = (w0 - s2 * u0 - y0 + s1 * x0) / (s1 - s2)
            if max(x0, u0) <= xc <= min(x1, u1) and lo <= xc <= hi:
                pts.append(xc)
    return pts


def _integrate(bp: Column, mu) -> Column:
    """Exact centroid of a function linear between consecutive sorted breakpoints ``bp``.

    One pass over the (x, mu(x)) points: the accumulator carries the previous
    point, so every segment's area and first moment are added in order and
    the breakpoint array is evaluated once.
    """
    pts = F.transform(bp, lambda v: F.struct(v.alias("x"), mu(v).alias("y")))

    def step(acc, p):
        x0, m0, x1, m1 = acc["px"], acc["py"], p["x"], p["y"]
        dx = x1 - x0
        area = F.coalesce(dx * (m0 + m1) / 2.0, F.lit(0.0))
        moment = F.coalesce(dx / 6.0 * (x0 * (2.0 * m0 + m1) + x1 * (m0 + 2.0 * m1)), F.lit(0.0))
        return F.struct((acc["a"] + area).alias("a"), (acc["m"] + moment).alias("m"),
                        x1.alias("px"), m1.alias("py"))

    init = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("m"),
                    F.lit(None).cast("double").alias("px"), F.lit(None).cast("double").alias("py"))
    total = F.aggregate(pts, init, step)
    return F.when(total["a"] > 1e-12, total["m"] / total["a"])


def centroid_piecewise_linear(levels: dict[str, Column], terms: dict[str, Term], lo: float, hi: float) -> Column:
    """Exact centroid of max_k min(level_k, term_k(v)) over [lo, hi] for triangle/trapezoid terms.

    Breakpoints: the range ends, term corners, crossings of term edges, and the
    points where each term's edges reach each firing level.
    """
    consts = {lo, hi}
    for t in terms.values():
        consts.update(p for p in t.corners() if lo <= p <= hi)
    consts.update(_line_crossings(list(terms.values()), lo, hi))
    pts = [F.lit(float(c)) for c in sorted(consts)]
    for t in terms.values():
        a, b, c, d = t.corners()
        for lvl in levels.values():
            if b > a:
                pts.append(F.lit(a) + lvl * F.lit(b - a))
            if d > c:
                pts.append(F.lit(d) - lvl * F.lit(d - c))
    arr = F.array(*pts)
    bp = F.array_sort(F.array_distinct(F.filter(arr, lambda v: v.isNotNull() & (v >= lo) & (v <= hi))))
    return _integrate(bp, lambda v: _merged(levels, terms, v))


def centroid_on_grid(levels: dict[str, Column], terms: dict[str, Term], lo: float, hi: float, points: int) -> Column:
    """Centroid by the trapezoid rule on an even grid plus each term's clip points."""
    step = (hi - lo) / (points - 1)
    grid = F.transform(F.sequence(F.lit(0), F.lit(points - 1)), lambda i: F.lit(lo) + i * F.lit(step))
    extra = []
    for t in terms.values():
        if t.kind == "gauss":
            centre, sigma = t.params
            for lvl in levels.values():
                half = F.lit(sigma) * F.sqrt(F.lit(-2.0) * F.log(F.greatest(lvl, F.lit(1e-300))))
                ok = (lvl > 0) & (lvl < 1)
                extra += [F.when(ok, F.lit(centre) - half), F.when(ok, F.lit(centre) + half)]
    allpts = F.concat(grid, F.array(*extra)) if extra else grid
    bp = F.array_sort(F.array_distinct(F.filter(allpts, lambda v: v.isNotNull() & (v >= lo) & (v <= hi))))
    return _integrate(bp, lambda v: _merged(levels, terms, v))


def _membership_np(term: Term, v):
    if term.kind == "gauss":
        centre, sigma = term.params
        return np.exp(-((v - centre) ** 2) / (2.0 * sigma * sigma))
    a, b, c, d = term.corners()
    up = (v - a) / (b - a) if b > a else (v >= a).astype(float)
    down = (d - v) / (d - c) if d > c else (v <= d).astype(float)
    return np.clip(np.minimum(up, down), 0.0, 1.0)


def _clip_points(term: Term, level: float) -> list[float]:
    """Where a term's membership equals ``level`` (its clip corners)."""
    import math

    if not 0.0 < level < 1.0:
        return []
    if term.kind == "gauss":
        centre, sigma = term.params
        half = sigma * math.sqrt(-2.0 * math.log(level))
        return [centre - half, centre + half]
    a, b, c, d = term.corners()
    return [a + level * (b - a), d - level * (d - c)]


def grid_centroid_udf(terms: Sequence[Term], lo: float, hi: float, points: int):
    """Pandas UDF: centroid of max_k min(level_k, term_k(v)) on an even grid plus the clip points.

    Meant for the distinct input combinations of a table (a small set); the
    integration runs vectorised in NumPy, one Arrow batch at a time.
    """
    grid = np.linspace(lo, hi, points)

    @F.pandas_udf("double")
    def centroid(levels: pd.Series) -> pd.Series:
        out = []
        for lv in levels:
            if lv is None or any(x is None for x in lv):
                out.append(None)
                continue
            extra = [p for t, l in zip(terms, lv) for p in _clip_points(t, float(l)) if lo <= p <= hi]
            # Mirrored points keep the grid even around its middle, where balanced rules cancel out.
            v = np.unique(np.concatenate([grid, extra, [lo + hi - p for p in extra]]))
            mu = np.max([np.minimum(float(l), _membership_np(t, v)) for t, l in zip(terms, lv)], axis=0)
            area = np.trapezoid(mu, v)
            out.append(float(np.trapezoid(mu * v, v) / area) if area > 1e-12 else None)
        return pd.Series(out, dtype="float64")

    return centroid


def sugeno_score(firing: Sequence[tuple[Column, Column]], empty_value: float = 0.0) -> Column:
    """sum(alpha * z) / sum(alpha) over (alpha, z) rules; ``empty_value`` when no rule fires."""
    num = sum((a * z for a, z in firing), F.lit(0.0))
    den = sum((a for a, _ in firing), F.lit(0.0))
    return F.when(den > 0, num / den).otherwise(F.lit(empty_value))


def clip(x: Column, lo: float, hi: float) -> Column:
    """``x`` moved into lo..hi; NULL stays NULL."""
    return F.when(x.isNotNull(), F.least(F.lit(hi), F.greatest(F.lit(lo), x)))
