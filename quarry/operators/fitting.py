"""Fitting model parameters by iterative minimisation of a loss averaged over a table.

For least-squares losses every step's mean loss and gradient are linear in a
few table moments, so one Spark aggregate gathers the moments (a Gram matrix)
and each optimiser step then costs no further pass over the data.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class LeastSquaresLoss:
    """Mean squared error of y ~ X w, from moments collected in one aggregate."""

    def __init__(self, df: DataFrame, design: list[Column], target: Column):
        cols = [c.cast("double") for c in design]
        y = target.cast("double")
        p = len(cols)
        aggs = [F.count(F.lit(1)).alias("n"), F.avg(y * y).alias("yy")]
        aggs += [F.avg(c * y).alias(f"xy{i}") for i, c in enumerate(cols)]
        aggs += [F.avg(a * b).alias(f"xx{i}_{j}") for i, a in enumerate(cols) for j, b in enumerate(cols) if i <= j]
        row = df.agg(*aggs).first()
        self.n = int(row["n"])
        self.yy = float(row["yy"])
        self.xy = np.array([row[f"xy{i}"] for i in range(p)], dtype=float)
        self.xx = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                self.xx[i, j] = self.xx[j, i] = row[f"xx{i}_{j}"]

    def loss(self, w: np.ndarray) -> float:
        return float(w @ self.xx @ w - 2 * w @ self.xy + self.yy)

    def gradient(self, w: np.ndarray) -> np.ndarray:
        return 2 * (self.xx @ w - self.xy)

    def solution(self) -> np.ndarray:
        return np.linalg.solve(self.xx, self.xy)


def gradient_descent(loss, init, lr: float, max_iter: int = 200, tol: float = 1e-6, clip: float = 1000.0):
    """Fixed-step descent; components clipped to +-clip; stops on a small gradient norm or overflow.

    Returns the history [(step, params, loss)], step 0 being the start.
    """
    w = np.array(init, dtype=float)
    history = [(0, w.copy(), loss.loss(w))]
    for step in range(1, max_iter + 1):
        g = np.clip(loss.gradient(w), -clip, clip)
        if np.linalg.norm(g) < tol:
            break
        w = w - lr * g
        value = loss.loss(w)
        if not np.isfinite(value):
            break
        history.append((step, w.copy(), value))
    return history


def conjugate_gradient(loss, init, variant: str = "fletcher-reeves", max_iter: int = 100, tol: float = 1e-6, c: float = 1e-4):
    """Nonlinear conjugate gradient with Armijo backtracking from a unit step.

    ``variant`` is 'fletcher-reeves' or 'polak-ribiere' (non-negative).
    Returns (iterations, params, loss).
    """
    w = np.array(init, dtype=float)
    g = loss.gradient(w)
    d = -g
    it = 0
    for it in range(1, max_iter + 1):
        if np.linalg.norm(g) < tol:
            it -= 1
            break
        if g @ d >= 0:
            d = -g
        f0, step = loss.loss(w), 1.0
        while loss.loss(w + step * d) > f0 + c * step * (g @ d) and step > 1e-20:
            step /= 2
        w = w + step * d
        g_new = loss.gradient(w)
        if variant == "fletcher-reeves":
            beta = (g_new @ g_new) / (g @ g)
        else:
            beta = max(0.0, g_new @ (g_new - g) / (g @ g))
        d = -g_new + beta * d
        g = g_new
    return it, w, loss.loss(w)
