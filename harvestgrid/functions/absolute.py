"""Exact absolute-error regression with penalised coefficients (one fit in a task)."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

TOLERANCE = 1e-11
#: Gap from which the exactly fitted rows are worth trying.
NEAR = 1e-4
STEPS = 200


class Design:
    """A matrix of dense columns, followed by an indicator column for each of
    ``count`` levels. ``level`` numbers the level of each row, -1 for none."""

    def __init__(self, x: np.ndarray, level: np.ndarray, count: int):
        self.x, self.level, self.count = x, level, count

    def rows(self, chosen: np.ndarray) -> Design:
        return Design(self.x[chosen], self.level[chosen], self.count)

    def by_level(self, a: np.ndarray) -> np.ndarray:
        return np.bincount(self.level + 1, a, self.count + 1)[1:]

    def fitted(self, b: np.ndarray) -> np.ndarray:
        p = self.x.shape[1]
        return self.x @ b[:p] + np.r_[b[p:], 0.0][self.level]

    def transposed(self, a: np.ndarray) -> np.ndarray:
        return np.r_[self.x.T @ a, self.by_level(a)]

    def solver(self, weight: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        """The product with the inverse of X X' + diag(weight). It takes one system of
        the size of the dense columns, as the levels' columns have no row in common."""
        v = 1 / weight
        total = self.by_level(v)
        mean = np.column_stack([self.by_level(v * column) for column in self.x.T]) / np.where(total > 0, total, 1.0)[:, None]
        kept = np.r_[1 / (1 + total), 0.0]
        around = np.r_[mean, np.zeros((1, self.x.shape[1]))][self.level]
        apart = self.x - around
        inner = np.eye(self.x.shape[1]) + apart.T @ (apart * v[:, None]) + mean.T @ (mean * (total / (1 + total))[:, None])
        apart += around * kept[self.level][:, None]

        def solve(r: np.ndarray) -> np.ndarray:
            rest = r - self.x @ np.linalg.solve(inner, apart.T @ (v * r))
            return v * (rest - np.r_[self.by_level(v * rest) * kept[:-1], 0.0][self.level])

        return solve


def duality_gap(x: Design, y: np.ndarray, cost: float, a: np.ndarray) -> float:
    """Distance of the dual numbers' coefficients x'a from the minimum, as a
    share of the objective."""
    b = x.transposed(a)
    objective = 0.5 * b @ b + cost * np.abs(y - x.fitted(b)).sum()
    return (objective - (y @ a - 0.5 * b @ b)) / (1 + objective)


def on_fitted_rows(x: Design, y: np.ndarray, cost: float, a: np.ndarray) -> np.ndarray:
    """Dual numbers with those near a bound put on it and the others, whose
    rows are fitted exactly, solved for."""
    free = np.abs(a) < cost * (1 - 1e-4)
    out = np.where(free, 0.0, np.sign(a) * cost)
    rows, target = x.rows(free), y[free] - x.rows(free).fitted(x.transposed(out))
    solve, found = rows.solver(np.full(len(target), 1e-6)), np.zeros(len(target))
    for _ in range(20):  # each round takes away nearly all that the small weight adds
        found += solve(target - rows.fitted(rows.transposed(found)))
    out[free] = found
    return np.clip(out, -cost, cost)


def least_absolute(x: np.ndarray, y: np.ndarray, cost: float, level: np.ndarray | None = None, count: int = 0) -> np.ndarray:
    """Coefficients b that minimise 0.5 |b|^2 + cost * sum |y - x b|. Those of the
    indicators of ``count`` levels, if any, come last; see ``Design``.

    The dual is a quadratic program over one bounded number for each row,
    solved by an interior-point method: each step takes one system of the size
    of b. Once near the solution, the rows that it fits exactly are known and
    give the solution itself as a linear system. The search ends when the
    duality gap, which bounds the distance from the minimum, is ``TOLERANCE`` of
    the objective, and raises if it can't get there.
    """
    n = len(y)
    if n == 0:
        return np.zeros(x.shape[1] + count)
    x = Design(x, np.full(n, -1) if level is None else level, count)
    # the dual numbers lie between -cost and cost; their distances from both
    # bounds are kept, as differences would lose the smallest ones
    s, t = np.full(n, float(cost)), np.full(n, float(cost))
    low = np.full(n, max(1.0, float(np.abs(y).mean())))
    high = low.copy()
    for _ in range(STEPS):
        a = (s - t) / 2
        b = x.transposed(a)
        residual = y - x.fitted(b)
        gap = duality_gap(x, y, cost, a)
        if gap <= NEAR:
            exact = on_fitted_rows(x, y, cost, a)
            if duality_gap(x, y, cost, exact) <= TOLERANCE:
                return x.transposed(exact)
        if gap <= TOLERANCE:
            return b
        solve = x.solver(np.maximum(low / s + high / t, 1e-12))

        def newton(low_gap: np.ndarray, high_gap: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            da = solve(residual + low - high + low_gap / s - high_gap / t)
            return da, (low_gap - low * da) / s, (high_gap + high * da) / t

        def longest(da: np.ndarray, dl: np.ndarray, dh: np.ndarray) -> float:
            ratios = [1.0]
            for value, change in ((s, da), (t, -da), (low, dl), (high, dh)):
                falling = change < 0
                if falling.any():
                    ratios.append(float((-value[falling] / change[falling]).min()))
            return min(ratios)

        # a step straight at the solution tells how far to stay from the bounds
        da, dl, dh = newton(-low * s, -high * t)
        k = longest(da, dl, dh)
        centre = (low @ s + high @ t) / (2 * n)
        ahead = ((low + k * dl) @ (s + k * da) + (high + k * dh) @ (t - k * da)) / (2 * n)
        aim = centre * max(ahead / centre, 1e-2) ** 3
        da, dl, dh = newton(aim - low * s - da * dl, aim - high * t + da * dh)
        k = 0.995 * longest(da, dl, dh)
        s, t, low, high = s + k * da, t - k * da, low + k * dl, high + k * dh
    raise ArithmeticError(f"absolute-error regression didn't converge for cost {cost}")
