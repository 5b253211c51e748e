"""Penalised least squares from sufficient statistics (one fit in a task).

A fit needs only S = sum z z' over its rows, with z = (1, x_1..x_p, y):
the row count, the means and the centred cross-products all come from S,
and so does the squared error of any linear predictor on another set of
rows (w' S_other w with w = (-b0, -beta, 1)). Spark aggregates S once for
each fold; every penalty is then solved from it.

A model may also have an indicator for each level of a text column. A row has
at most one level, so these columns need no part of S: ``levels``, the sum of z
over the rows of each level, holds all there is to know. Given the other
coefficients, a level's own follows from its sum, so the time and memory of a
fit grow with the number of levels, not with its square.
"""

from __future__ import annotations

import math

import numpy as np


def tri_size(d: int) -> int:
    return d * (d + 1) // 2


def unpack(vec, d: int) -> np.ndarray:
    """Symmetric d x d matrix from its upper triangle, row by row."""
    s = np.zeros((d, d))
    s[np.triu_indices(d)] = np.asarray(vec, dtype=float)
    return s + np.triu(s, 1).T


def select(s: np.ndarray, features: list[int]) -> np.ndarray:
    """Sub-matrix for (1, chosen features, y); ``features`` are 1-based
    positions of x columns in S."""
    idx = [0] + list(features) + [s.shape[0] - 1]
    return s[np.ix_(idx, idx)]


def sparse_minimum(g: np.ndarray, c: np.ndarray, l1: float, start: np.ndarray) -> np.ndarray:
    """Minimises 0.5 b'Gb - c'b + l1 |b|_1 for a positive definite G.

    The coefficients that are not 0 are solved for at once, given their signs.
    On the way there, some may reach 0 and leave. Once none does, the one that
    most wants to leave 0 joins them. The objective falls with every step."""
    b, sign = start.copy(), np.sign(start)
    near = 1e-12 * (float(np.abs(c).max(initial=0.0)) + l1)
    for _ in range(10_000):
        on = np.flatnonzero(sign)
        if len(on):
            found = np.linalg.solve(g[np.ix_(on, on)], c[on] - l1 * sign[on])
            crossed = found * sign[on] < 0
            if crossed.any():
                share = np.full(len(on), np.inf)
                share[crossed] = b[on][crossed] / (b[on] - found)[crossed]
                b[on] += min(float(share.min()), 1.0) * (found - b[on])
                gone = on[share <= share.min()]
                b[gone], sign[gone] = 0.0, 0.0
                continue
            b[on] = found
        pull = np.where(sign == 0, c - g @ b, 0.0)
        most = int(np.argmax(np.abs(pull))) if len(b) else 0
        if not len(b) or abs(pull[most]) <= l1 + near:
            return b
        sign[most] = np.sign(pull[most])
    raise ArithmeticError("the L1-penalised fit didn't settle")


def penalised(s: np.ndarray, l1: float, l2: float, beta0: np.ndarray | None = None,
              levels: np.ndarray | None = None) -> tuple[float, np.ndarray]:
    """(intercept, coefficients) minimising 0.5 sum r^2 + l1 |b|_1 + 0.5 l2 |b|^2,
    intercept unpenalised. The coefficients of the levels come last.

    With the levels' coefficients at their best for any b, the objective is made of
    quadratic pieces. A piece is set by the levels that have a coefficient and
    their signs. Its minimum gives the next piece, until that stays the same."""
    p = len(s) - 2
    levels = np.zeros((0, p + 2)) if levels is None else levels
    m, sy, size = levels[:, :-1], levels[:, -1], np.where(levels[:, 0] + l2 > 0, levels[:, 0] + l2, 1.0)

    def of_levels(theta: np.ndarray) -> np.ndarray:
        r = sy - m @ theta
        return np.sign(r) * np.maximum(np.abs(r) - l1, 0.0)

    def gradient(theta: np.ndarray) -> np.ndarray:
        """Without the L1 penalty."""
        return s[:-1, :-1] @ theta - s[:-1, -1] + m.T @ (of_levels(theta) / size) + l2 * np.r_[0.0, theta[1:]]

    def slope(theta: np.ndarray, way: np.ndarray) -> float:
        """How fast the objective rises at theta on the way."""
        return float(gradient(theta) @ way + l1 * np.sign(theta[1:]) @ way[1:])

    near = 1e-11 * (float(np.abs(s[:-1, -1]).max()) + l1)

    theta = np.zeros(p + 1)
    if s[0, 0] > 0:
        theta[0] = s[0, -1] / s[0, 0]
    if beta0 is not None:
        theta[1:] = beta0[:p]
        theta[0] -= s[0, 1:-1] @ theta[1:] / s[0, 0]
    # A piece may fall without end, as where a feature hardly varies within the levels.
    # A small pull towards the last point holds it, and fades as the points settle.
    pull = 1e-8 * np.maximum(np.diag(s)[:-1], 1e-12)
    for _ in range(1000):
        signs = np.sign(of_levels(theta)) if l1 else np.ones(len(levels))
        on = signs != 0
        q = m[on] / size[on, None]
        a = s[:-1, :-1] - m[on].T @ q + np.diag(pull)
        c = s[:-1, -1] - q.T @ (sy[on] - signs[on] * l1) + pull * theta
        g, rest = a[1:, 1:] - np.outer(a[0, 1:], a[0, 1:]) / a[0, 0], c[1:] - a[0, 1:] * c[0] / a[0, 0]
        g += l2 * np.eye(p)
        b = sparse_minimum(g, rest, l1, theta[1:]) if l1 else np.linalg.solve(g, rest)
        step = np.r_[(c[0] - a[0, 1:] @ b) / a[0, 0], b] - theta
        if slope(theta + step, step) > 0:  # beyond the lowest point on the way
            low, high = 0.0, 1.0
            for _ in range(60):
                middle = (low + high) / 2
                low, high = (low, middle) if slope(theta + middle * step, step) > 0 else (middle, high)
            if np.any(np.sign(of_levels(theta + step)) != signs):
                step = step * high
        theta = theta + step
        left = gradient(theta) + l1 * np.sign(np.r_[0.0, theta[1:]])
        left[1:] = np.where(theta[1:] == 0, np.maximum(np.abs(left[1:]) - l1, 0.0), left[1:])
        if np.abs(left).max() <= near or np.abs(step).max() <= 1e-12 * max(1.0, float(np.abs(theta).max())):
            return float(theta[0]), np.r_[theta[1:], of_levels(theta) / size]
    raise ArithmeticError("the coefficients of the levels didn't settle")


def elastic_net(s: np.ndarray, alpha: float, l1_ratio: float, beta0: np.ndarray | None = None,
                levels: np.ndarray | None = None) -> tuple[float, np.ndarray]:
    """(intercept, coefficients) minimising (1/(2n)) sum r^2 +
    alpha*r*|b|_1 + alpha*(1-r)/2*|b|^2, intercept unpenalised."""
    n = s[0, 0]
    return penalised(s, n * alpha * l1_ratio, n * alpha * (1 - l1_ratio), beta0, levels)


def ridge(s: np.ndarray, alpha: float, levels: np.ndarray | None = None) -> tuple[float, np.ndarray]:
    """(intercept, coefficients) minimising sum r^2 + alpha |b|^2."""
    return penalised(s, 0.0, alpha, levels=levels)


def sse(s: np.ndarray, b0: float, beta: np.ndarray, levels: np.ndarray | None = None) -> float:
    p = len(s) - 2
    w = np.r_[-b0, -beta[:p], 1.0]
    own = 0.0 if levels is None else float(np.sum(beta[p:] * (levels[:, 0] * beta[p:] - 2 * levels @ w)))
    return max(float(w @ s @ w) + own, 0.0)


def rmse(s: np.ndarray, b0: float, beta: np.ndarray, levels: np.ndarray | None = None) -> float:
    n = s[0, 0]
    return math.sqrt(sse(s, b0, beta, levels) / n) if n > 0 else math.nan


def r2(s: np.ndarray, b0: float, beta: np.ndarray, levels: np.ndarray | None = None) -> float:
    n = s[0, 0]
    sst = s[-1, -1] - s[0, -1] ** 2 / n if n > 0 else math.nan
    return 1 - sse(s, b0, beta, levels) / sst if sst and sst > 0 else math.nan
