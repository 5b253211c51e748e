"""Fitting many series together: the fits of each alone, in far fewer passes."""

from __future__ import annotations

import numpy as np

from harvestgrid.functions import arima


def test_series_fitted_together_equal_those_fitted_alone(monkeypatch):
    rng = np.random.default_rng(8)
    series = [(np.cumsum(rng.normal(0.2, 1, n)), range(n - 4, n + 1)) for n in (30, 41, 36, 25, 33, 38)]
    passes = []
    plain = arima.filter_prefixes
    monkeypatch.setattr(arima, "filter_prefixes", lambda *args: passes.append(1) or plain(*args))
    together = arima.fit_many(series, 1, 1, 1)
    few = len(passes)
    alone = [arima.fit_prefixes(x, lengths, 1, 1, 1) for x, lengths in series]
    assert few < (len(passes) - few) / 2
    for (x, lengths), some, others in zip(series, together, alone):
        for n, a, b in zip(lengths, some, others):
            assert a.ok and b.ok and np.isclose(a.loglik, b.loglik) and np.allclose([*a.ar, *a.ma], [*b.ar, *b.ma], atol=1e-6)
            assert np.isclose(arima.next_value(x[:n], a), arima.forecast(x[:n], a, 1)[0][0])
