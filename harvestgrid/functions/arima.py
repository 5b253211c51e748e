"""ARIMA(p, d, q) by exact Gaussian maximum likelihood.

Runs inside a Spark task on one or a few series (grouped map); Spark distributes the
series and candidate orders. The likelihood of the d-times differenced
series comes from a Kalman filter with the stationary initial covariance;
sigma^2 is concentrated out. AR and MA polynomials are parameterised by
partial autocorrelations (Jones 1980), so every candidate is stationary and
invertible. The fits of all prefixes and starting points of many series are
optimised together, as rows of NumPy arrays.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cache
from itertools import product

import numpy as np

LOG2PI = math.log(2 * math.pi)
#: Beyond it tanh is so close to 1 that a model counts as outside the stationary region.
EDGE = 9.0
#: Models filtered at once, so that their states stay in the processor's cache.
BLOCK = 2048


def difference(x: np.ndarray, d: int) -> np.ndarray:
    w = np.asarray(x, dtype=float)
    for _ in range(d):
        w = w[1:] - w[:-1]
    return w


def pacf_to_poly(r: np.ndarray) -> np.ndarray:
    """AR coefficients phi (x_t = sum phi_i x_{t-i} + e_t) from partial
    autocorrelations in (-1, 1), by the Durbin-Levinson recursion. Further
    axes of ``r`` hold separate models."""
    phi = np.zeros((0, *r.shape[1:]))
    for k, rk in enumerate(r):
        new = np.empty((k + 1, *r.shape[1:]))
        new[:k] = phi - rk * phi[::-1]
        new[k] = rk
        phi = new
    return phi


def _transform(u: np.ndarray, p: int, q: int) -> tuple[np.ndarray, np.ndarray]:
    """AR and MA coefficients of many models, a row of ``u`` for each."""
    return pacf_to_poly(np.tanh(u.T[:p])).T, -pacf_to_poly(np.tanh(u.T[p:p + q])).T


def _state_space(phi: np.ndarray, theta: np.ndarray):
    p, q = len(phi), len(theta)
    r = max(p, q + 1)
    ph = np.zeros(r)
    ph[:p] = phi
    rv = np.zeros(r)
    rv[0] = 1.0
    rv[1:q + 1] = theta
    t = np.zeros((r, r))
    t[:, 0] = ph
    if r > 1:
        t[:-1, 1:] = np.eye(r - 1)
    rr = np.outer(rv, rv)
    try:
        p0 = np.linalg.solve(np.eye(r * r) - np.kron(t, t), rr.reshape(-1)).reshape(r, r)
    except np.linalg.LinAlgError:
        p0 = np.eye(r) * 1e6
    return t, rr, p0


def kalman(w: np.ndarray, phi: np.ndarray, theta: np.ndarray, mu: float):
    """Innovations v_t, their scaled variances F_t, and the predicted state
    and covariance after the last observation (for forecasting)."""
    t, rr, pmat = _state_space(phi, theta)
    r = t.shape[0]
    a = np.zeros(r)
    n = len(w)
    v = np.empty(n)
    fv = np.empty(n)
    steady = False
    k_gain = None
    f_ss = None
    for i in range(n):
        if steady:
            f = f_ss
            vi = w[i] - mu - a[0]
            a = t @ a + k_gain * vi
        else:
            f = pmat[0, 0]
            vi = w[i] - mu - a[0]
            tp = t @ pmat[:, 0]
            k_gain = tp / f
            a = t @ a + k_gain * vi
            p_new = t @ pmat @ t.T + rr - np.outer(k_gain, k_gain) * f
            if np.max(np.abs(p_new - pmat)) < 1e-13:
                steady = True
                f_ss = p_new[0, 0]
                k_gain = (t @ p_new[:, 0]) / f_ss
            pmat = p_new
        v[i] = vi
        fv[i] = f
    return v, fv, a, pmat, t


def concentrated_loglik(w: np.ndarray, phi, theta, mu) -> tuple[float, float]:
    v, fv, _, _, _ = kalman(w, phi, theta, mu)
    n = len(w)
    if np.any(fv <= 0) or not np.all(np.isfinite(v)):
        return -math.inf, math.nan
    sigma2 = float(np.sum(v * v / fv) / n)
    if sigma2 <= 0:
        return -math.inf, math.nan
    ll = -0.5 * n * (LOG2PI + math.log(sigma2) + 1) - 0.5 * float(np.sum(np.log(fv)))
    return ll, sigma2


def filter_prefixes(w: np.ndarray, phi: np.ndarray, theta: np.ndarray,
                    mu: np.ndarray | float = 0.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Many ARMA models (``phi`` and ``theta`` have a row for each) on every prefix
    of a series: row i is for i + 1 values. Gives the innovation variances, the
    summed logarithms of the innovations' scaled variances and the predictions of
    the next value. ``w`` is one series for all models, or has a column for each."""
    models, p = phi.shape
    q = theta.shape[1]
    r = max(p, q + 1)
    t = np.zeros((models, r, r))
    t[:, :p, 0] = phi
    t[:, np.arange(r - 1), np.arange(1, r)] = 1.0
    shock = np.zeros((models, r))
    shock[:, 0], shock[:, 1:q + 1] = 1.0, theta
    noise = shock[:, :, None] * shock[:, None, :]
    # the stationary covariance P = T P T' + noise, as a linear system
    system = np.eye(r * r) - np.einsum("mij,mkl->mikjl", t, t).reshape(models, r * r, r * r)
    cov = np.linalg.solve(system, noise.reshape(models, r * r, 1)).reshape(models, r, r)
    # From here on the models are the last axis. An observation leaves no doubt about
    # the first component of the state, so the next covariance is that of the others, moved up.
    cov, noise, state = (np.ascontiguousarray(np.moveaxis(x, 0, -1)) for x in (cov, noise, np.zeros((models, r))))
    lags = np.ascontiguousarray(t[:, :, 0].T)
    errors, spreads, ahead = np.empty((3, len(w), models))
    for i, value in enumerate(w):
        spreads[i] = f = np.maximum(cov[0, 0], 1e-12)
        errors[i] = error = value - mu - state[0]
        gain = cov[1:, 0] / f
        moved = state[1:] + gain * error
        state = lags * (state[0] + error)
        state[:-1] += moved
        ahead[i] = state[0]
        rest = cov[1:, 1:] - gain[:, None] * cov[0, 1:]
        cov = noise.copy()
        cov[:-1, :-1] += rest
    n = np.arange(1, len(w) + 1)[:, None]
    errors *= errors
    errors /= spreads
    return np.cumsum(errors, axis=0) / n, np.cumsum(np.log(spreads), axis=0), ahead + mu


def profile_loglik(n: np.ndarray, variance: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Concentrated log-likelihood of ``n`` values, from ``filter_prefixes``."""
    with np.errstate(divide="ignore"):
        return -0.5 * n * (LOG2PI + np.log(variance) + 1) - 0.5 * spread


def prefix_logliks(w: np.ndarray, phi: np.ndarray, theta: np.ndarray, mu: np.ndarray | float = 0.0) -> np.ndarray:
    """Concentrated log-likelihoods of many models on every prefix of a series."""
    variance, spread, _ = filter_prefixes(w, phi, theta, mu)
    return profile_loglik(np.arange(1, len(w) + 1)[:, None], variance, spread)


@cache
def model_grid(p: int, q: int) -> np.ndarray:
    """A coarse grid of points over all stationary, invertible models."""
    return np.array(list(product((-2.5, -1.0, -0.3, 0.3, 1.0, 2.5), repeat=p + q)))


def likely_starts(logliks: np.ndarray, grid: np.ndarray) -> np.ndarray:
    """The likeliest points of the grid in separate regions; twice as many for
    each coefficient more."""
    number = 3 * 2 ** (grid.shape[1] - 2)
    out: list[np.ndarray] = []
    for i in np.argsort(-np.nan_to_num(logliks, nan=-np.inf), kind="stable"):
        if all(np.abs(grid[i] - z).max() > 1.0 for z in out):
            out.append(grid[i])
            if len(out) == number:
                break
    return np.array(out)


def minimise(f: Callable[[np.ndarray, np.ndarray], np.ndarray], points: np.ndarray,
             tolerance: float = 1e-12, h: float = 1e-6) -> tuple[np.ndarray, np.ndarray]:
    """Minima near many ``points`` at once (BFGS), and the values there.

    ``f(points, which)`` gives a value for each point; ``which`` says which of
    the starting points it descends from. A search ends when a step improves
    the value by less than ``tolerance``, however many steps that takes."""
    z = np.array(points, dtype=float)
    number, k = z.shape
    value = f(z, np.arange(number))
    if k == 0:
        return z, value

    def gradient(at: np.ndarray, which: np.ndarray) -> np.ndarray:
        move = h * np.maximum(1.0, np.abs(at))
        shift = move[:, :, None] * np.eye(k)
        both = np.concatenate([at[:, None] + shift, at[:, None] - shift], axis=1).reshape(-1, k)
        found = f(both, np.repeat(which, 2 * k)).reshape(-1, 2, k)
        return np.nan_to_num((found[:, 0] - found[:, 1]) / (2 * move), nan=0.0, posinf=0.0, neginf=0.0)

    live = np.flatnonzero(np.isfinite(value))
    slope, inverse = np.zeros((number, k)), np.tile(np.eye(k), (number, 1, 1))
    with np.errstate(invalid="ignore"):
        slope[live] = gradient(z[live], live)
        while len(live):
            way = -(inverse[live] @ slope[live][:, :, None])[:, :, 0]
            uphill = (way * slope[live]).sum(axis=1) >= 0
            inverse[live[uphill]], way[uphill] = np.eye(k), -slope[live[uphill]]
            gain = 1e-4 * (way * slope[live]).sum(axis=1)
            step, trial, reached = 1.0, z[live], value[live]
            left, several = np.arange(len(live)), 1
            while len(left) and step > 1e-12:
                # The first good one of the halved steps counts; a few points that go on failing try several at once.
                steps = step * 0.5 ** np.arange(max(1, min(several, 256 // len(left))))
                steps = steps[(steps > 1e-12) | (steps == step)]
                tried = z[live[left], None] + steps[:, None] * way[left, None]
                found = f(tried.reshape(-1, k), np.repeat(live[left], len(steps))).reshape(len(left), -1)
                good = found <= value[live[left], None] + steps * gain[left, None]
                some, first = np.flatnonzero(good.any(axis=1)), good.argmax(axis=1)
                trial[left[some]], reached[left[some]] = tried[some, first[some]], found[some, first[some]]
                left, step = np.delete(left, some), steps[-1] / 2
                several *= 3
            moved = np.setdiff1d(np.arange(len(live)), left)
            live, trial, reached = live[moved], trial[moved], reached[moved]
            after = gradient(trial, live)
            s, y = trial - z[live], after - slope[live]
            sy = (s * y).sum(axis=1)
            curved = sy > 1e-16
            s, y, rho = s[curved], y[curved], 1 / sy[curved, None, None]
            turn = np.eye(k) - rho * s[:, :, None] * y[:, None, :]
            inverse[live[curved]] = turn @ inverse[live[curved]] @ turn.transpose(0, 2, 1) + rho * s[:, :, None] * s[:, None, :]
            done = value[live] - reached <= tolerance * (1 + np.abs(reached))
            z[live], value[live], slope[live] = trial, reached, after
            live = live[~done]
    return z, value


@dataclass
class ArimaFit:
    p: int
    d: int
    q: int
    drift: bool
    ok: bool
    ar: np.ndarray = field(default_factory=lambda: np.zeros(0))
    ma: np.ndarray = field(default_factory=lambda: np.zeros(0))
    const: float = 0.0
    sigma2: float = math.nan
    loglik: float = math.nan
    nobs: int = 0
    ahead: float = math.nan  # prediction of the next value of the differenced series

    @property
    def n_params(self) -> int:
        return self.p + self.q + (1 if self.drift else 0) + 1

    @property
    def aic(self) -> float:
        return 2 * self.n_params - 2 * self.loglik

    @property
    def bic(self) -> float:
        return self.n_params * math.log(self.nobs) - 2 * self.loglik if self.nobs > 0 else math.nan

    def terms(self) -> list[tuple[str, float]]:
        if not self.ok:
            return [("status", None)]
        out = [(f"ar.L{i + 1}", float(v)) for i, v in enumerate(self.ar)]
        out += [(f"ma.L{i + 1}", float(v)) for i, v in enumerate(self.ma)]
        if self.drift:
            out.append(("const", float(self.const)))
        out += [("sigma2", self.sigma2), ("loglik", self.loglik), ("aic", self.aic),
                ("bic", self.bic), ("nobs", float(self.nobs))]
        return out


def fit_many(series: Sequence[tuple[np.ndarray, Sequence[int]]], p: int, d: int, q: int,
             drift: bool = False) -> list[list[ArimaFit]]:
    """For each (series, lengths) the exact maximum-likelihood fits of its first
    ``lengths`` points.

    All fits run at once, each from several starts: with more than one
    coefficient the likelihood has several maxima. A step over few models takes
    as long as one over thousands, so several series are best fitted together."""
    fits = [[ArimaFit(p, d, q, drift, ok=False, nobs=max(0, n - d)) for n in lengths] for _, lengths in series]
    columns, points, size, column, of, usable = [], [], [], [], [], []
    starts = [np.zeros(p + q)]
    if p + q:
        starts.append(np.r_[np.full(p, 0.3), np.full(q, -0.3)])
    for (x, _), own in zip(series, fits):
        w = difference(x, d)
        found = [fit for fit in own if fit.nobs >= max(2, p + q + int(drift) + 1) and np.all(np.isfinite(w[:fit.nobs]))]
        if not found:
            continue
        w = w[:max(fit.nobs for fit in found)]
        if p + q > 1:
            grid = model_grid(p, q)
            known = prefix_logliks(w - w.mean() * drift, *_transform(grid, p, q))
        for fit in found:
            regions = list(likely_starts(known[fit.nobs - 1], grid)) if p + q > 1 else []
            for start in starts + regions:
                points.append(np.r_[start, [w[:fit.nobs].mean()] * drift])
                size.append(fit.nobs)
                column.append(len(columns))
                of.append(len(usable))
            usable.append(fit)
        columns.append(w)
    if not usable:
        return fits
    # Shorter series end in zeros, which no prefix of them reaches.
    values = np.zeros((max(map(len, columns)), len(columns)))
    for k, w in enumerate(columns):
        values[:len(w), k] = w
    size, column, of = np.array(size), np.array(column), np.array(of)

    def filtered(z: np.ndarray, which: np.ndarray) -> np.ndarray:
        """Log-likelihood, variance and next value of each model on its own prefix."""
        out = np.empty((3, len(z)))
        for first in range(0, len(z), BLOCK):
            part = slice(first, first + BLOCK)
            n, models = size[which[part]], z[part]
            made = filter_prefixes(values[:n.max(), column[which[part]]], *_transform(models, p, q), models[:, p + q] if drift else 0.0)
            variance, spread, ahead = (x[n - 1, np.arange(len(n))] for x in made)
            out[:, part] = profile_loglik(n, variance, spread), variance, ahead
        return out

    def objective(z: np.ndarray, which: np.ndarray) -> np.ndarray:
        out = np.full(len(z), np.inf)
        inside = np.flatnonzero((np.abs(z[:, :p + q]) <= EDGE).all(axis=1))
        logliks = filtered(z[inside], which[inside])[0]
        out[inside] = np.where(np.isfinite(logliks), -logliks / size[which[inside]], np.inf)
        return out

    # A rough search from every start; only those that may still win are finished.
    found, value = minimise(objective, np.array(points).reshape(len(points), -1), tolerance=1e-7)
    lowest = np.full(len(usable), np.inf)
    np.minimum.at(lowest, of, value)
    close = np.flatnonzero(value <= lowest[of] + 1e-5)
    found[close], value[close] = minimise(lambda z, which: objective(z, close[which]), found[close])
    order = np.lexsort((value, of))
    best = order[np.searchsorted(of[order], np.arange(len(usable)))]
    phi, theta = _transform(found[best], p, q)
    for i, (fit, loglik, sigma2, ahead) in enumerate(zip(usable, *filtered(found[best], best))):
        if math.isfinite(value[best[i]]) and math.isfinite(loglik):
            fit.ok, fit.ar, fit.ma, fit.const = True, phi[i], theta[i], float(found[best[i], p + q]) if drift else 0.0
            fit.loglik, fit.sigma2, fit.ahead = float(loglik), float(sigma2), float(ahead)
    return fits


def fit_prefixes(x: np.ndarray, lengths: Sequence[int], p: int, d: int, q: int, drift: bool = False) -> list[ArimaFit]:
    """Exact maximum-likelihood fits of the first ``lengths`` points of a series."""
    return fit_many([(x, lengths)], p, d, q, drift)[0]


def fit_arima(x: np.ndarray, p: int, d: int, q: int, drift: bool = False) -> ArimaFit:
    """Exact maximum-likelihood ARIMA fit of one series."""
    return fit_prefixes(x, [len(x)], p, d, q, drift)[0]


def standard_errors(x: np.ndarray, fit: ArimaFit, step: float = 1e-4) -> np.ndarray:
    """Standard errors of the AR, MA and drift coefficients, from the second
    derivatives of the exact log-likelihood by all coefficients and sigma2.
    NaN where the curvature gives none, as on the edge of the stationary region."""
    w = difference(np.asarray(x, dtype=float), fit.d)
    at = np.r_[fit.ar, fit.ma, [fit.const] if fit.drift else [], fit.sigma2]
    steps = step * np.maximum(np.abs(at), [*np.full(fit.p + fit.q, 0.1), *np.full(len(at) - fit.p - fit.q, 1e-6)])

    def loglik(values: np.ndarray) -> float:
        p, q = fit.p, fit.q
        v, f, *_ = kalman(w, values[:p], values[p:p + q], values[p + q] if fit.drift else 0.0)
        return -0.5 * float(np.sum(LOG2PI + np.log(values[-1] * f) + v * v / (values[-1] * f)))

    moves = np.diag(steps)
    curvature = np.empty((len(at), len(at)))
    try:
        with np.errstate(all="ignore"):
            for i, a in enumerate(moves):
                for j, b in enumerate(moves):
                    curvature[i, j] = (loglik(at + a + b) - loglik(at + a - b) - loglik(at - a + b)
                                       + loglik(at - a - b)) / (4 * steps[i] * steps[j])
            return np.sqrt(np.diag(np.linalg.inv(-curvature)))[:-1]
    except np.linalg.LinAlgError:
        return np.full(len(at) - 1, np.nan)


def _integration_weights(d: int) -> list[float]:
    """x_t = w_t + sum_j c_j x_{t-j}: c_j = -(-1)^j C(d, j)."""
    return [-((-1) ** j) * math.comb(d, j) for j in range(1, d + 1)]


def one_step(x: np.ndarray, fit: ArimaFit) -> tuple[np.ndarray, np.ndarray]:
    """In-sample one-step predictions and standard errors of x_t given all
    earlier points, for t = d .. n-1 (0-based), on the scale of x."""
    x = np.asarray(x, dtype=float)
    w = difference(x, fit.d)
    v, fv, _, _, _ = kalman(w, fit.ar, fit.ma, fit.const)
    w_hat = w - v
    c = _integration_weights(fit.d)
    n = len(x)
    pred = np.empty(n - fit.d)
    for i, t in enumerate(range(fit.d, n)):
        pred[i] = w_hat[i] + sum(c[j] * x[t - 1 - j] for j in range(fit.d))
    return pred, np.sqrt(fit.sigma2 * fv)


def next_value(x: np.ndarray, fit: ArimaFit) -> float:
    """The forecast of the point after ``x``, the points that ``fit`` was fitted on."""
    return fit.ahead + sum(c * x[-1 - j] for j, c in enumerate(_integration_weights(fit.d)))


def psi_weights(fit: ArimaFit, n: int) -> np.ndarray:
    """MA(infinity) weights of the integrated model, psi_0 .. psi_{n-1}."""
    ar = np.array(fit.ar, dtype=float)
    poly = np.r_[1.0, -ar]
    for _ in range(fit.d):
        poly = np.convolve(poly, [1.0, -1.0])
    phi_star = -poly[1:]
    psi = np.zeros(n)
    if n:
        psi[0] = 1.0
    for j in range(1, n):
        val = fit.ma[j - 1] if j - 1 < len(fit.ma) else 0.0
        for i in range(1, min(j, len(phi_star)) + 1):
            val += phi_star[i - 1] * psi[j - i]
        psi[j] = val
    return psi


def forecast(x: np.ndarray, fit: ArimaFit, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean forecasts of x for h = 1..steps after the last point, and
    standard errors sqrt(sigma2 * sum_{j<h} psi_j^2)."""
    x = np.asarray(x, dtype=float)
    w = difference(x, fit.d)
    _, _, a, _, t = kalman(w, fit.ar, fit.ma, fit.const)
    w_fore = np.empty(steps)
    state = a.copy()
    for h in range(steps):
        w_fore[h] = fit.const + state[0]
        state = t @ state
    c = _integration_weights(fit.d)
    hist = list(x)
    out = np.empty(steps)
    for h in range(steps):
        val = w_fore[h] + sum(c[j] * hist[-1 - j] for j in range(fit.d))
        out[h] = val
        hist.append(val)
    psi = psi_weights(fit, steps)
    se = np.sqrt(fit.sigma2 * np.cumsum(psi * psi))
    return out, se
