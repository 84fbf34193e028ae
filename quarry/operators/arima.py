"""ARIMA(1, d, 1) models of many series by exact Gaussian likelihood, block by block.

Run over one block of a series, the filter's innovations are an affine function
of the prediction it starts from.  So a block needs no word from the one before
it: it returns a few sums for each pair of parameters tried, and these chain
together into the likelihood of the whole series.  Blocks are cut into tiles in
the same way, and the tiles of many series advance side by side.

Every pass tries a number of steps for all series at once, and series leave the
search as they converge.  Series of one block have all their passes in one go, by
the task that holds them.

Parameters are searched as inverse hyperbolic tangents.  All of the stationary
and invertible region is open to them, up to its very edge.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, IntegerType, StructField, StructType

from quarry.operators.stationarity import lag_sums
from quarry.session import checkpoint_dir

#: Every pair of these is tried first.  A search starts from each pair that beats its neighbours.
GRID = np.array([-3.0, -2.0, -1.2, -0.6, 0.0, 0.6, 1.2, 2.0, 3.0])
AROUND = 0.3 * np.array([[0, 0], [1, 1], [-1, -1], [1, -1], [-1, 1], [0, 1]])
#: Differences of the log-likelihood are taken at this distance.
REACH = 1e-3
STENCIL = REACH * np.array([[0, 0], [1, 0], [-1, 0], [0, 1], [0, -1], [1, 1], [-1, -1]])
#: Steps are shortened by adding these multiples of the largest curvature.
DAMPING = [0.0, 0.03, 1.0, 30.0]
LONGEST_STEP = 2.0
EDGE = 300.0
#: Gains in log-likelihood below this end a search.
TOLERANCE = 1e-5
HOPE = 50
PASSES = 60
#: Consecutive values that the filter takes one by one, and how many such tiles it runs over at once.
TILE = 128
TOGETHER = 4096

DOUBLES = ArrayType(DoubleType())


def _spread(ar: np.ndarray, ma: np.ndarray, t: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """D(t) and D(t + 1) - D(t), where D(t + 1) / D(t) is the variance of innovation t over that of the noise."""
    small = np.exp(-2 * np.abs(ma))
    with np.errstate(divide="ignore"):
        log_r = np.maximum(2 * (np.log1p(-small) - np.log1p(small)), -700.0)
    # sinh(ar + ma)^2 / cosh(ma)^2, written so that large arguments don't overflow.
    excess = np.exp(2 * (np.logaddexp(ar + ma, -ar - ma) - np.logaddexp(ma, -ma))) * np.tanh(ar + ma) ** 2
    return 1 + excess * np.expm1(t * log_r) / np.expm1(log_r), excess * np.exp(t * log_r)


def _join(first: np.ndarray, then: np.ndarray, guess: np.ndarray | tuple = (0.0, 0.0)) -> np.ndarray:
    """Nine sums over two stretches of a series from those over each; ``guess`` is what the latter assumed as first predictions.

    With v the innovations of the values, u those of a series of ones and q the weight of the first prediction in
    either, these are: the weight of the first prediction in the next one, the next predictions of both, and the sums
    of vv, vu, uu, vq, uq and qq, each over its variance.
    """
    weight, end_v, end_u, vv, vu, uu, vq, uq, qq = then
    carried, a, b = first[0], first[1] - guess[0], first[2] - guess[1]
    return np.stack([
        weight * carried, weight * a + end_v, weight * b + end_u,
        first[3] + vv - 2 * a * vq + a * a * qq, first[4] + vu - a * uq - b * vq + a * b * qq, first[5] + uu - 2 * b * uq + b * b * qq,
        first[6] + carried * (vq - a * qq), first[7] + carried * (uq - b * qq), first[8] + carried**2 * qq])


class _Tiles:
    """Blocks of many series, each cut into tiles of up to ``TILE`` values."""

    def __init__(self, blocks: list[np.ndarray], start: np.ndarray):
        sizes = np.array([len(w) for w in blocks])
        self.count = -(-sizes // TILE)
        self.first = self.count.cumsum() - self.count
        block = np.repeat(np.arange(len(sizes)), self.count)
        number = np.arange(len(block)) - self.first[block]
        self.start = start[block] + number * TILE
        self.length = np.minimum(sizes[block] - number * TILE, TILE)
        self.later = number > 0
        padded = np.zeros((len(block), TILE))
        padded[np.arange(TILE) < self.length[:, None]] = np.concatenate(blocks)
        self.before = np.where(self.later, np.roll(padded[:, -1], 1), 0.0)
        self.values = np.ascontiguousarray(padded.T)

    def sums(self, block: np.ndarray, ar: np.ndarray, ma: np.ndarray, ones: bool = True) -> np.ndarray:
        """The nine sums of ``_join`` over the given blocks, each with its own parameters; without ``ones``, those of u are 0."""
        ends = self.count[block].cumsum()
        out, begin = np.empty((9, len(block))), 0
        while begin < len(block):
            end = max(begin + 1, int(np.searchsorted(ends, ends[begin] + TOGETHER)))
            out[:, begin:end] = self._side_by_side(block[begin:end], ar[begin:end], ma[begin:end], ones)
            begin = end
        return out

    def _side_by_side(self, block: np.ndarray, ar: np.ndarray, ma: np.ndarray, ones: bool) -> np.ndarray:
        count = self.count[block]
        first = count.cumsum() - count
        of = np.repeat(np.arange(len(block)), count)
        tile = self.first[block][of] + np.arange(len(of)) - first[of]
        order = np.argsort(-self.length[tile], kind="stable")  # those still running are always the first ones
        of, tile = of[order], tile[order]
        running = np.searchsorted(-self.length[tile], -np.arange(self.length[tile[0]]))
        phi, theta = np.tanh(ar)[of], np.tanh(ma)[of]
        level, rise = _spread(ar[of], ma[of], self.start[tile])
        excess = rise / level
        excess[excess < 1e-30] = 0.0
        # A tile's first prediction is guessed from the value before it, so that little is left to correct.
        guess = np.stack([phi * self.before[tile], phi * self.later[tile] * ones])
        sums = np.zeros((9, len(tile)))
        sums[0], sums[1:3] = 1.0, guess
        for w, k in zip(self.values, running):
            carried, a, b, vv, vu, uu, vq, uq, qq = sums[:, :k]
            x, near, far, more = w.take(tile[:k]), theta[:k], phi[:k], excess[:k]
            share = 1 / (1 + more)
            v, q = x - a, carried * share
            scaled = v * share
            vv += v * scaled
            vq += v * q
            qq += carried * q
            np.add(near * scaled, far * x, out=a)
            if ones:
                u = 1 - b
                scaled = u * share
                vu += v * scaled
                uu += u * scaled
                uq += u * q
                np.add(near * scaled, far, out=b)
            np.multiply(-near, q, out=carried)
            more *= near * near * share
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        total = sums[:, back[first]]
        for number in range(1, count.max()):
            longer = np.flatnonzero(count > number)
            at = back[first[longer] + number]
            total[:, longer] = _join(total[:, longer], sums[:, at], guess[:, at])
        return total


@pandas_udf(DOUBLES)
def _block_sums(w: pd.Series, start: pd.Series, points: pd.Series) -> pd.Series:
    """Nine rows of sums over each block, a column for each of its pairs of parameters."""
    if not len(w):
        return pd.Series([], dtype=object)
    tried = [len(p) // 2 for p in points]
    sums = _Tiles(list(w), start.to_numpy()).sums(np.repeat(np.arange(len(w)), tried), *np.concatenate(list(points)).reshape(-1, 2).T)
    return pd.Series([part.ravel() for part in np.split(sums, np.cumsum(tried)[:-1], axis=1)])


def _chain(blocks: list[np.ndarray]) -> list[np.ndarray]:
    """The nine sums over the first block of a series, the first two, and so on."""
    return list(accumulate((np.asarray(flat).reshape(9, -1) for flat in blocks), _join))


def _likelihood(sums: np.ndarray, ar: np.ndarray, ma: np.ndarray, n: np.ndarray | int, d: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log-likelihood, mean and noise variance for each pair of parameters; the latter two are the best for the pair."""
    vv, vu, uu = sums[3:6]
    mean = vu / uu if d == 0 else np.zeros_like(vv)
    variance = (vv - mean * vu) / n
    with np.errstate(divide="ignore", invalid="ignore"):
        value = -0.5 * n * (np.log(2 * math.pi * variance) + 1) - 0.5 * np.log(_spread(ar, ma, n)[0])
    return np.where(np.isfinite(value), value, -math.inf), mean, variance


def _grid_points() -> np.ndarray:
    return np.stack(np.meshgrid(GRID, GRID, indexing="ij"), axis=-1).reshape(-1, 2)


def _first_points(value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A search from each peak of each series' likelihood over the grid: its series and first points.

    Where one term undoes the other the likelihood is equal but for rounding, so that a peak may have many points.
    """
    size = len(GRID)
    value = value.reshape(-1, size, size)
    framed = np.pad(value, [(0, 0), (1, 1), (1, 1)], constant_values=-math.inf)
    near = [framed[:, i : i + size, j : j + size] for i in range(3) for j in range(3)]
    series, *peak = np.nonzero(np.isfinite(value) & (value >= np.max(near, axis=0) - TOLERANCE))
    return series, GRID[np.stack(peak, axis=-1)][:, None] + AROUND


def _highest(reached: np.ndarray) -> np.ndarray:
    """Place of the highest value in each row: the first of those that are equal but for rounding."""
    return (reached >= reached.max(axis=1, keepdims=True) - 1e-3 * TOLERANCE).argmax(axis=1)


def _steps(slope: np.ndarray, curve: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each search steps uphill of various lengths, led by none at all; also the gain that the full step promises."""
    bends, axes = np.linalg.eigh(curve)
    along = np.einsum("sji,sj->si", axes, slope)
    steep = np.maximum(np.abs(bends), 1e-9)
    steps = np.stack([np.einsum("sij,sj->si", axes, along / (steep + damp * steep.max(axis=1, keepdims=True))) for damp in DAMPING], axis=1)
    steps *= np.minimum(1.0, LONGEST_STEP / np.maximum(np.hypot(*steps.T).T, 1e-300))[..., None]
    far = 3 * steps[:, :1]
    far *= np.minimum(1.0, LONGEST_STEP / np.maximum(np.hypot(*far.T).T, 1e-300))[..., None]
    return np.concatenate([np.zeros_like(far), steps, far], axis=1), 0.5 * (along**2 / steep).sum(axis=1)


MODEL = StructType([StructField(name, DoubleType()) for name in ("x_ar", "x_ma", "mean", "sigma2", "llf", "ar1_se", "ma1_se")])
MOVE = StructType([StructField("done", BooleanType()), StructField("points", DOUBLES), *MODEL.fields])


def _judge(series: np.ndarray, centre: np.ndarray, value: np.ndarray, mean: np.ndarray, variance: np.ndarray, gained: np.ndarray) -> tuple:
    """What follows from the log-likelihood around the centre of each search, of which a series may have many.

    A search ends when steps gain nothing.  It is given up when it meets a better one, ends below one, or is
    further below one than ``HOPE`` times what it gained last.  Returns for each series with a search its number,
    its best model and whether that is final, then for each search that goes on its series and next points.
    """
    order = np.lexsort((-value[:, 0], series))
    series, centre, value, mean, variance, gained = (x[order] for x in (series, centre, value, mean, variance, gained))
    mid, right, left, up, down, both, neither = value.T
    slope = np.stack([right - left, up - down], axis=1) / (2 * REACH)
    cross = (both + neither + 2 * mid - right - left - up - down) / 2
    bend = np.stack([right + left - 2 * mid, up + down - 2 * mid], axis=1) / REACH**2
    cross = cross / REACH**2
    steps, promised = _steps(slope, np.stack([bend[:, 0], cross, cross, bend[:, 1]], axis=1).reshape(-1, 2, 2))
    ended = np.minimum(promised, gained) < TOLERANCE

    leads = np.diff(series, prepend=-1) != 0
    of = leads.cumsum() - 1
    met = np.zeros(len(series), dtype=bool)
    for k in range(1, np.bincount(of).max(initial=0)):
        met[k:] |= (of[k:] == of[:-k]) & (np.hypot(*(centre[k:] - centre[:-k]).T) < 0.01)
    going = leads | ~(met | ended | (mid + HOPE * gained < mid[leads][of]))
    final = ended[leads] & (np.bincount(of, going) == 1)

    det = bend[leads].prod(axis=1) - cross[leads] ** 2
    peaked = (det > 0) & (bend[leads, 0] < 0)
    with np.errstate(divide="ignore", invalid="ignore"):
        spread = np.where(peaked[:, None], np.sqrt(-bend[leads, ::-1] / det[:, None]) / np.cosh(centre[leads]) ** 2, np.nan)
    models = np.column_stack([centre, mean, variance, mid])[leads]
    return series[leads], np.column_stack([models, spread]), final, series[going], (centre[:, None] + steps)[going]


def _search(values: list[np.ndarray], d: int) -> np.ndarray:
    """All searches of series of one block: a row of ``MODEL`` for each, which is empty where none converges."""
    tiles, n = _Tiles(values, np.zeros(len(values), dtype=int)), np.array([len(w) for w in values])

    def tried(series: np.ndarray, points: np.ndarray) -> list[np.ndarray]:
        which, (ar, ma) = np.repeat(series, points.shape[1]), points.reshape(-1, 2).T
        return [x.reshape(points.shape[:2]) for x in _likelihood(tiles.sums(which, ar, ma, d == 0), ar, ma, n[which], d)]

    models, every = np.full((len(values), len(MODEL.names)), np.nan), np.arange(len(values))
    series, points = _first_points(tried(every, np.broadcast_to(_grid_points(), (len(values), len(GRID) ** 2, 2)))[0])
    for turn in range(PASSES):
        if not len(series):
            break
        points, row = np.clip(points, -EDGE, EDGE), np.arange(len(series))
        reached = tried(series, points)[0]
        while True:  # until the likelihood is finite all around the best points
            best = _highest(reached)
            around = tried(series, points[row, best][:, None] + STENCIL)
            usable = np.isfinite(around[0]).all(axis=1)
            lost = ~usable & np.isfinite(reached[row, best])
            if not lost.any():
                break
            reached[lost, best[lost]] = -math.inf
        gained = around[0][:, 0] - reached[:, 0] if turn else np.full(len(series), math.inf)
        value, mean, variance = around
        found, model, final, series, points = _judge(*(x[usable] for x in (series, points[row, best], value, mean[:, 0], variance[:, 0], gained)))
        models[found[final]] = model[final]
        on = ~np.isin(series, found[final])
        series, points = series[on], points[on]
    return models


@pandas_udf(MODEL)
def _search_alone(w: pd.Series, d: pd.Series) -> pd.DataFrame:
    models = np.full((len(w), len(MODEL.names)), np.nan)
    for order in d.unique():
        models[d == order] = _search(list(w[d == order]), order)
    return pd.DataFrame(models, columns=MODEL.names)


def _stencils(points: np.ndarray) -> np.ndarray:
    return (np.clip(points, -EDGE, EDGE)[..., None, :] + STENCIL).reshape(-1)


@pandas_udf(DOUBLES)
def _peaks(blocks: pd.Series, n: pd.Series, d: pd.Series) -> pd.Series:
    """First points of all searches of a series; none where the likelihood is nowhere finite."""
    return pd.Series([_stencils(_first_points(_likelihood(_chain(parts)[-1], *_grid_points().T, *about)[0])[1]) for parts, *about in zip(blocks, n, d)])


def _next_points(parts: list[np.ndarray], flat: np.ndarray, n: int, d: int, after_step: bool) -> tuple:
    """Take each search of a series to the best of its points, and choose the next ones: a row of ``MOVE``."""
    tried = np.asarray(flat).reshape(-1, len(AROUND), len(STENCIL), 2)
    value, mean, variance = (x.reshape(tried.shape[:-1]) for x in _likelihood(_chain(parts)[-1], *tried.reshape(-1, 2).T, n, d))
    reached = np.where(np.isfinite(value).all(axis=2), value[:, :, 0], -math.inf)
    row = np.flatnonzero(np.isfinite(reached).any(axis=1))
    if not len(row):
        return True, None, *[None] * len(MODEL.names)
    best = _highest(reached[row])
    gained = reached[row, best] - reached[row, 0] if after_step else np.full(len(row), math.inf)
    _, (model,), (final,), _, points = _judge(np.zeros(len(row), dtype=int), tried[row, best, 0], value[row, best], mean[row, best, 0], variance[row, best, 0], gained)
    return bool(final), _stencils(points), *model


@pandas_udf(MOVE)
def _advance(blocks: pd.Series, points: pd.Series, n: pd.Series, d: pd.Series, stepped: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_next_points(*series) for series in zip(blocks, points, n, d, stepped)], columns=MOVE.names)


def _dealt_out(blocks: DataFrame, keys: list[str]) -> DataFrame:
    """``blocks`` over as many tasks as a shuffle has: few bytes make much work here, so tasks must not be merged by size."""
    return blocks.repartition(int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys, "start")


def _evaluated(blocks: DataFrame, state: DataFrame, keys: list[str]) -> DataFrame:
    """``state`` with the sums of each series' blocks, in order, for its points."""
    sums = _dealt_out(blocks.join(state, keys), keys).withColumn("sums", _block_sums("w", "start", "points"))
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("start", "sums"))), lambda b: b["sums"])
    return sums.groupBy(*keys).agg(*(F.first(c).alias(c) for c in state.columns if c not in keys), ordered.alias("blocks"))


def arima_fit(blocks: DataFrame, keys: list[str]) -> DataFrame:
    """One model for each series of ``blocks`` (keys..., d, n, start, y), which are differenced d times already.

    Returns (keys..., d, n, const, ar1, ma1, ar1_se, ma1_se, sigma2, aic, llf, status, x_ar, x_ma), the last two
    being the parameters as searched.  There is a constant only where d = 0.  Series that are constant, hold infinite
    values, have under five values or don't converge get the model (0, d, 0) and status 'fallback'.
    """
    checkpoint_dir(blocks.sparkSession)
    total = F.sum(F.aggregate("y", F.lit(0.0), lambda s, v: s + v))
    about = blocks.groupBy(*keys).agg(
        F.first("d").alias("d"), F.first("n").alias("n"), (total / F.first("n")).alias("level"),
        (F.min(F.array_min("y")) < F.max(F.array_max("y"))).alias("varies"), F.count("start").alias("parts"),
    ).withColumn("level", F.when(F.col("d") == 0, F.col("level")).otherwise(F.lit(0.0))).checkpoint()
    centred = blocks.join(about.select(*keys, "level"), keys)
    values = centred.select(*keys, "start", F.transform("y", lambda v: v - F.col("level")).alias("w")).checkpoint()
    squares = values.groupBy(*keys).agg(F.sum(F.aggregate("w", F.lit(0.0), lambda s, v: s + v * v)).alias("squares"))

    finite = ~F.isnan("level") & (F.abs("level") < float("inf"))
    usable = about.where(F.col("varies") & finite & (F.col("n") >= 5))
    alone = _dealt_out(values.join(usable.where("parts = 1").select(*keys, "d"), keys), keys).select(*keys, _search_alone("w", "d").alias("m"))
    finished = [alone.select(*keys, "m.*").checkpoint()]
    long = usable.where("parts > 1")
    values = values.join(long.select(*keys), keys).checkpoint()
    grid = long.select(*keys, "n", "d", F.array(*[F.lit(float(x)) for x in _grid_points().reshape(-1)]).alias("points"))
    state = _evaluated(values, grid, keys).select(*keys, "n", "d", _peaks("blocks", "n", "d").alias("points")).where(F.size("points") > 0)
    for turn in range(PASSES):
        step = _advance("blocks", "points", "n", "d", F.lit(turn > 0))
        moved = _evaluated(values, state, keys).select(*keys, "n", "d", step.alias("m")).select(*keys, "n", "d", "m.*").checkpoint()
        finished.append(moved.where("done").drop("done", "points", "n", "d"))
        state = moved.where(~F.col("done")).select(*keys, "n", "d", "points")
        if state.isEmpty():
            break
    models = about.join(squares, keys).join(reduce(DataFrame.unionByName, finished), keys, "left")
    ok = F.col("llf").isNotNull()
    plain = F.col("squares") / F.col("n")
    sigma2 = F.when(ok, F.col("sigma2")).otherwise(plain)
    flat_llf = F.when(plain > 0, -0.5 * F.col("n") * (F.log(2 * math.pi * plain) + 1))
    llf = F.when(ok, F.col("llf")).otherwise(flat_llf)
    terms = F.when(ok, 3).otherwise(1) + F.when(F.col("d") == 0, 1).otherwise(0)
    return models.select(
        *keys, "d", "n", F.when(F.col("d") == 0, F.col("level") + F.coalesce("mean", F.lit(0.0))).alias("const"),
        F.tanh("x_ar").alias("ar1"), F.tanh("x_ma").alias("ma1"), "ar1_se", "ma1_se", sigma2.alias("sigma2"),
        (2 * terms - 2 * llf).alias("aic"), llf.alias("llf"), F.when(ok, "ok").otherwise("fallback").alias("status"), "x_ar", "x_ma")


@pandas_udf(DOUBLES)
def _block_starts(blocks: pd.Series) -> pd.Series:
    return pd.Series([[0.0, *(float(sums[1, 0]) for sums in _chain(parts))] for parts in blocks])


@pandas_udf(DOUBLES)
def _innovations(w: pd.Series, start: pd.Series, points: pd.Series, first: pd.Series) -> pd.Series:
    """One-step prediction errors of each block, whose first prediction is known; all blocks advance side by side."""
    if not len(w):
        return pd.Series([], dtype=object)
    sizes, flat = np.array([len(values) for values in w]), np.concatenate(list(w))
    ends = sizes.cumsum()
    order = np.argsort(-sizes, kind="stable")
    at, predicted = (ends - sizes)[order], first.to_numpy(dtype=float)[order]
    ar, ma = np.stack(list(points))[order].T
    level, rise = _spread(ar, ma, start.to_numpy()[order])
    excess, phi, theta = rise / level, np.tanh(ar), np.tanh(ma)
    for k in np.searchsorted(-sizes[order], -np.arange(sizes.max())):
        x = flat[at[:k]]
        error, share = x - predicted[:k], theta[:k] / (1 + excess[:k])
        flat[at[:k]] = error
        predicted[:k] = phi[:k] * x + share * error
        excess[:k] *= theta[:k] * share
        at[:k] += 1
    return pd.Series(np.split(flat, ends[:-1]))


def _filtered(blocks: DataFrame, models: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Blocks less their constant, and for each model the predictions that its blocks, and the future, start from."""
    zero = F.lit(0.0)
    state = models.select(*keys, F.coalesce("const", zero).alias("level"), F.array(F.coalesce("x_ar", zero), F.coalesce("x_ma", zero)).alias("points"))
    values = blocks.join(state.select(*keys, "level"), keys).select(*keys, "start", F.transform("y", lambda v: v - F.col("level")).alias("w"))
    return values, _evaluated(values, state.select(*keys, "points"), keys).select(*keys, "points", _block_starts("blocks").alias("starts"))


def arima_residuals(blocks: DataFrame, models: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., start, y): blocks of one-step prediction errors, in the places of the values predicted."""
    values, state = _filtered(blocks, models, keys)
    order = F.array_sort(F.collect_list("start"))
    place = values.groupBy(*keys).agg(order.alias("order")).select(*keys, F.posexplode("order").alias("i", "start"))
    known = values.join(place.join(state, keys).select(*keys, "start", "points", F.get("starts", F.col("i")).alias("first")), [*keys, "start"])
    return known.select(*keys, "start", _innovations("w", "start", "points", "first").alias("y"))


def arima_diagnostics(blocks: DataFrame, models: DataFrame, keys: list[str], nlags: int = 20) -> DataFrame:
    """(keys..., n_resid, mse, acf1, max_abs_acf) from the one-step prediction errors of each model."""
    errors = arima_residuals(blocks, models, keys).checkpoint()
    total = lambda term: F.sum(F.aggregate("y", F.lit(0.0), lambda s, v: s + term(v)))
    n = F.sum(F.size("y")).cast("long")
    about = errors.groupBy(*keys).agg(n.alias("n_resid"), (total(lambda v: v * v) / n).alias("mse"), (total(lambda v: v) / n).alias("centre"),
                                      (F.min(F.array_min("y")) < F.max(F.array_max("y"))).alias("varies"))
    # What precedes a block is a few values for each, so a series' window is small.
    ends = errors.select(*keys, "start", F.slice("y", F.greatest(F.size("y") - nlags + 1, F.lit(1)), nlags).alias("end"))
    before = ends.select(*keys, "start", F.lag("end").over(Window.partitionBy(*keys).orderBy("start")).alias("before"))
    known = errors.join(before, [*keys, "start"]).join(about, keys)
    products = known.select(*keys, lag_sums("y", F.coalesce("before", F.array().cast(DOUBLES)), "centre", F.lit(nlags - 1)).alias("s"))
    sums = products.groupBy(*keys).agg(*[F.sum(F.get("s", F.lit(k + 1))).alias(f"s{k}") for k in range(nlags + 1)])
    acf = [F.when((F.col("n_resid") > k) & F.col("varies") & (F.col("s0") > 0), F.col(f"s{k}") / F.col("s0")) for k in range(1, nlags + 1)]
    return about.join(sums, keys).select(*keys, "n_resid", "mse", acf[0].alias("acf1"), F.greatest(*[F.abs(r) for r in acf]).alias("max_abs_acf"))


@pandas_udf(ArrayType(StructType([StructField("h", IntegerType()), StructField("mean", DoubleType()), StructField("half", DoubleType())])))
def _ahead(points: pd.Series, n: pd.Series, d: pd.Series, base: pd.Series, predicted: pd.Series, sigma2: pd.Series, steps: pd.Series) -> pd.Series:
    """Forecasts and 1.96 standard errors, for many models side by side."""
    x_ar, x_ma = np.stack(points.to_numpy()).T
    ar, ma = np.tanh(x_ar), np.tanh(x_ma)
    level, rise = _spread(x_ar, x_ma, n.to_numpy())
    unsure = rise / level
    summed = d.to_numpy() == 1
    power, reached = np.ones(len(n)), np.ones(len(n))
    noise = np.ones(len(n))
    out = []
    for h in range(1, int(steps.iloc[0]) + 1):
        weight = np.where(summed, reached, power)
        half = 1.96 * np.sqrt((weight**2 * unsure + noise) * sigma2)
        out.append([{"h": h, "mean": m, "half": s} for m, s in zip(base + weight * predicted, half)])
        noise = noise + np.where(summed, 1 + (ar + ma) * reached, (ar + ma) * power) ** 2
        power = power * ar
        reached = reached + power
    return pd.Series([list(rows) for rows in zip(*out)])


def arima_forecast(blocks: DataFrame, models: DataFrame, last: DataFrame, keys: list[str], steps: int = 10) -> DataFrame:
    """(keys..., h, mean, lower, upper) for h = 1..steps on the original scale, with 95% intervals.

    ``last`` (keys..., last) holds the last value of each undifferenced series.
    """
    _, state = _filtered(blocks, models, keys)
    known = state.join(models.select(*keys, "n", "d", "const", "sigma2"), keys).join(last, keys)
    base = F.when(F.col("d") == 1, F.col("last")).otherwise(F.col("const"))
    ahead = _ahead("points", "n", "d", base, F.element_at("starts", -1), "sigma2", F.lit(steps))
    rows = known.select(*keys, F.inline(ahead))
    return rows.select(*keys, "h", "mean", (F.col("mean") - F.col("half")).alias("lower"), (F.col("mean") + F.col("half")).alias("upper"))
