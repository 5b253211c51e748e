"""Boosted trees against a brute-force numpy booster with the same bins,
objective and tie-breaking, on small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest

from harvestgrid.operators import boosting
from harvestgrid.operators.boosting import BoostParams


def _soft(g, a):
    return np.sign(g) * max(abs(g) - a, 0.0)


def _brute_force(b, y, fit, p: BoostParams, loss: str, base: float):
    """Level-wise exact search over the bin cuts, one node at a time."""
    margin = np.full(len(y), base)
    for _ in range(p.trees):
        if loss == "squared":
            g, h = margin - y, np.ones(len(y))
        else:
            q = 1 / (1 + np.exp(-margin))
            g, h = q - y, np.maximum(q * (1 - q), 1e-16)
        node = np.zeros(len(y), dtype=int)
        open_nodes = {0}
        weights = {}
        for level in range(p.depth + 1):
            nxt = set()
            for nd in sorted(open_nodes):
                m = fit & (node == nd)
                G, H = g[m].sum(), h[m].sum()
                best = None
                if level < p.depth:
                    for f in range(b.shape[1]):
                        for cut in sorted(set(b[m, f])):
                            left = m & (b[:, f] <= cut)
                            right = m & (b[:, f] > cut)
                            gl, hl = g[left].sum(), h[left].sum()
                            if hl < p.min_child_weight or H - hl < p.min_child_weight or not right.any():
                                continue
                            sc = lambda gg, hh: _soft(gg, p.reg_alpha) ** 2 / (hh + p.reg_lambda)
                            gain = 0.5 * (sc(gl, hl) + sc(G - gl, H - hl) - sc(G, H)) - p.gamma
                            if gain > 1e-12 and (best is None or gain > best[0] + 1e-12):
                                best = (gain, f, cut)
                if best is None:
                    weights[nd] = -p.rate * _soft(G, p.reg_alpha) / (H + p.reg_lambda)
                else:
                    _, f, cut = best
                    rows = node == nd
                    node[rows] = np.where(b[rows, f] > cut, 2 * nd + 2, 2 * nd + 1)
                    nxt |= {2 * nd + 1, 2 * nd + 2}
            open_nodes = nxt
            if not open_nodes:
                break
        margin = margin + np.array([weights.get(n, 0.0) for n in node])
    return margin


@pytest.mark.parametrize("loss", ["squared", "logistic"])
def test_matches_brute_force(spark, loss):
    rng = np.random.default_rng(11)
    n = 60
    x = rng.normal(size=(n, 3))
    x[:, 2] = np.round(x[:, 2])  # a feature with repeated values
    y = x[:, 0] * 2 - x[:, 1] + rng.normal(0, 0.2, n)
    if loss == "logistic":
        y = (y > 0).astype(float)
    part = np.where(np.arange(n) < 45, "train", "test")
    rows = [(i, str(part[i]), *map(float, x[i]), float(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "id int, split string, a double, b double, c double, y double")
    feats = ["a", "b", "c"]
    cands = [BoostParams(rate=0.5, trees=3, depth=3, min_child_weight=2.0, gamma=0.05, reg_alpha=0.1),
             BoostParams(rate=0.3, trees=2, depth=2)]
    fit = boosting.fit_boosted(df, ["id"], feats, "y", cands, loss)
    got = {(r["cand"], r["id"]): r["margin"] for r in fit.rows.collect()}

    edges = boosting.bin_edges(df.filter("split = 'train'"), feats)
    bins = np.array([[sum(e < v for e in edges[f]) for f, v in zip(feats, x[i])] for i in range(n)])
    base = boosting.base_margin(df.filter("split = 'train'"), "y", loss)
    for k, p in enumerate(cands):
        want = _brute_force(bins, y, part == "train", p, loss, base)
        assert np.allclose([got[(k, i)] for i in range(n)], want, atol=1e-9)


def test_l1_penalty_shrinks_leaves(spark):
    rows = [(i, "train", float(i % 7), float(i % 7) * 3.0) for i in range(40)]
    df = spark.createDataFrame(rows, "id int, split string, a double, y double")
    plain = boosting.fit_boosted(df, ["id"], ["a"], "y", [BoostParams(trees=1, depth=1)])
    l1 = boosting.fit_boosted(df, ["id"], ["a"], "y", [BoostParams(trees=1, depth=1, reg_alpha=5.0)])
    wp = sorted(abs(r["weight"]) for r in plain.trees.filter("is_leaf").collect())
    wl = sorted(abs(r["weight"]) for r in l1.trees.filter("is_leaf").collect())
    assert all(a < b for a, b in zip(wl, wp))
