"""Adaptive neuro-fuzzy inference (ANFIS) trained over a distributed table.

The rule base is small (all pairs of Gaussian terms of two inputs), so the
model's parameters live on the driver; the rows never do.  Each epoch is one
``mapInPandas`` pass in which every partition returns a few fixed-size sums,
which Spark adds up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Anfis:
    """First-order Sugeno model with Gaussian terms on two inputs (all term pairs are rules).

    Training alternates, once per epoch, a least-squares solve of the linear
    rule outputs and a gradient step on the term centres and widths.  Each
    epoch is one pass over the rows: every partition returns its Gram matrix,
    right-hand side, loss sums and premise gradient.
    """

    def __init__(self, n_terms: int = 3, lr: float = 0.05, ridge: float = 1e-8):
        self.n_terms = n_terms
        self.lr = lr
        self.ridge = ridge
        span = np.linspace(-1.5, 1.5, n_terms)
        self.centres = np.array([span, span], dtype=float)
        self.widths = np.ones((2, n_terms))
        self.theta = np.zeros(3 * n_terms * n_terms)

    @staticmethod
    def _forward(x, centres, widths, theta):
        m = centres.shape[1]
        power = [-((x[:, [d]] - centres[d]) ** 2) / (2 * widths[d] ** 2) for d in range(2)]
        # Only shares of the memberships' sum matter, so the nearest term counts as 1 even far away from all.
        mu = [np.exp(p - p.max(axis=1, keepdims=True)) for p in power]
        w = (mu[0][:, :, None] * mu[1][:, None, :]).reshape(len(x), m * m)
        s = w.sum(1)
        wn = w / s[:, None]
        phi = np.concatenate([wn * x[:, [0]], wn * x[:, [1]], wn], axis=1)
        return w, s, phi, phi @ theta

    def predict(self, x1: Column, x2: Column) -> Column:
        """The model's output for two inputs, null where one is null."""
        shares = []
        for x, centres, widths in zip((x1, x2), self.centres, self.widths):
            power = [-((x - float(c)) ** 2) / (2 * float(w) ** 2) for c, w in zip(centres, widths)]
            mu = [F.exp(p - F.greatest(*power)) for p in power]
            shares.append([m / sum(mu[1:], mu[0]) for m in mu])
        parts = [
            a * b * (x1 * float(u) + x2 * float(v) + float(w))
            for (a, b), u, v, w in zip(((a, b) for a in shares[0] for b in shares[1]), *self.theta.reshape(3, -1))
        ]
        return sum(parts[1:], parts[0])

    def epoch_sums(self, batches: Iterator[pd.DataFrame], x_cols: list[str], y_col: str, train_col: str) -> Iterator[pd.DataFrame]:
        """Sums over one partition, as a list: Gram matrix, right-hand side, gradients, squared errors and counts."""
        m = self.n_terms
        k = 3 * m * m
        gram, rhs = np.zeros((k, k)), np.zeros(k)
        grad_c, grad_s = np.zeros((2, m)), np.zeros((2, m))
        losses = np.zeros(4)
        for pdf in batches:
            x = pdf[x_cols].to_numpy(dtype=float)
            y = pdf[y_col].to_numpy(dtype=float)
            train = pdf[train_col].to_numpy(dtype=bool)
            w, s, phi, f = self._forward(x, self.centres, self.widths, self.theta)
            e = f - y
            losses += [(e[train] ** 2).sum(), train.sum(), (e[~train] ** 2).sum(), (~train).sum()]
            xt, yt, et, pt = x[train], y[train], e[train], phi[train]
            gram += pt.T @ pt
            rhs += pt.T @ yt
            # Rule outputs and d f / d w_r = (f_r - f) / sum(w).
            th = self.theta.reshape(3, m * m)
            fr = xt[:, [0]] * th[0] + xt[:, [1]] * th[1] + th[2]
            df_dw = (fr - f[train][:, None]) / s[train][:, None]
            g = (et[:, None] * df_dw * w[train]).reshape(-1, m, m)
            for d in range(2):
                gd = g.sum(axis=2 - d)
                diff = xt[:, [d]] - self.centres[d]
                grad_c[d] += (gd * diff / self.widths[d] ** 2).sum(0)
                grad_s[d] += (gd * diff ** 2 / self.widths[d] ** 3).sum(0)
        yield pd.DataFrame({"sums": [np.concatenate([gram.ravel(), rhs, grad_c.ravel(), grad_s.ravel(), losses])]})

    def _total(self, data: DataFrame, x_cols: list[str], y_col: str, train_col: str) -> list[np.ndarray]:
        """The parts of :meth:`epoch_sums`, added up over all rows."""
        m, k = self.n_terms, 3 * self.n_terms**2
        parts = data.mapInPandas(lambda rows, model=self: model.epoch_sums(rows, x_cols, y_col, train_col), "sums array<double>")
        total = np.zeros(k * k + k + 4 * m + 4)
        for r in parts.select(F.posexplode("sums").alias("at", "s")).groupBy("at").agg(F.sum("s").alias("s")).collect():
            total[r["at"]] = r["s"]
        return np.split(total, np.cumsum([k * k, k, 4 * m]))

    def fit(self, df: DataFrame, x_cols: list[str], y_col: str, train_col: str, epochs: int = 30) -> list[tuple[int, float, float | None]]:
        """Train, and return the history [(epoch, train_mse, test_mse)].

        Each epoch solves the linear outputs for the present terms, then moves the
        terms down the slope of the loss.  A step that made the loss worse is taken
        back and tried shorter.  The model ends as the best of all epochs, so on
        the training rows no plane fits better.
        """
        data = df.select(*x_cols, y_col, train_col).cache()
        k, rate, best, history = 3 * self.n_terms**2, self.lr, None, []
        for epoch in range(epochs + 1):
            gram, rhs, *_ = self._total(data, x_cols, y_col, train_col)
            gram = gram.reshape(k, k)
            self.theta = np.linalg.solve(gram + self.ridge * max(np.trace(gram) / k, 1.0) * np.eye(k), rhs)
            _, _, slope, (sse, n, test_sse, n_test) = self._total(data, x_cols, y_col, train_col)
            history.append((epoch, sse / max(n, 1), test_sse / n_test if n_test else None))
            better = best is None or sse < best[0]
            rate *= 1.2 if better else 0.25
            if better:
                best = sse, self.centres, self.widths, self.theta, slope.reshape(2, 2, -1) / max(np.linalg.norm(slope), 1e-12)
            _, centres, widths, _, step = best
            self.centres, self.widths = centres - rate * step[0], np.maximum(widths - rate * step[1], 1e-3)
        _, self.centres, self.widths, self.theta, _ = best
        data.unpersist()
        return history
