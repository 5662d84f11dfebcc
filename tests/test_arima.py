"""Seasonal ARIMA: the errors by plain recursion, planted parameters, and the forecast by plain recursion."""

import numpy as np

from cairn.operators import arima


def _series(n, params, season, seed=1):
    a, s_a, b, s_b = params
    e, w = np.random.default_rng(seed).normal(size=n), np.zeros(n)
    back = lambda x, t, k: x[t - k] if t >= k else 0.0
    for t in range(n):
        w[t] = (a * back(w, t, 1) + s_a * back(w, t, season) - a * s_a * back(w, t, season + 1)
                + e[t] + b * back(e, t, 1) + s_b * back(e, t, season) + b * s_b * back(e, t, season + 1))
    y = np.zeros(n + season + 1)
    y[:season + 1] = 50 + np.sin(np.arange(season + 1))
    for t in range(n):
        i = t + season + 1
        y[i] = y[i - 1] + y[i - season] - y[i - season - 1] + w[t]
    return y, w, e


def test_errors_are_recovered():
    params = (0.5, 0.2, -0.3, -0.6)
    _, w, e = _series(400, params, 6)
    np.testing.assert_allclose(arima.innovations(w, params, 6), e, atol=1e-8)


def test_planted_parameters_are_found():
    params = (0.6, 0.3, -0.2, -0.7)
    y, _, _ = _series(12_000, params, 24)
    np.testing.assert_allclose(arima.fit(y), params, atol=0.08)


def test_forecast_continues_the_recursion():
    params, season = (0.5, 0.2, -0.3, -0.6), 6
    # The errors after the cut are zero, so the series itself is the mean forecast.
    y, w, e = _series(300, params, season)
    cut = 200
    e = np.where(np.arange(300) < cut, e, 0)
    a, s_a, b, s_b = params
    for t in range(cut, 300):
        w[t] = (a * w[t - 1] + s_a * w[t - 6] - a * s_a * w[t - 7] + b * e[t - 1] + s_b * e[t - 6] + b * s_b * e[t - 7])
        y[t + 7] = y[t + 6] + y[t + 1] - y[t] + w[t]
    np.testing.assert_allclose(arima.forecast(y[:cut + 7], params, 100, season), y[cut + 7:], atol=1e-6)
