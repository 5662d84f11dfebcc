"""Seasonal ARIMA(1,1,1)(1,1,1,s) of one evenly spaced series: conditional least squares fit and mean forecast.

The model of the differenced series w = (1 - B)(1 - B^s) y is (1 - a B)(1 - A B^s) w = (1 + b B)(1 + C B^s) e.
"""

from __future__ import annotations

import numpy as np


def _lag(x: np.ndarray, n: int) -> np.ndarray:
    return np.concatenate([np.zeros(min(n, len(x))), x[:-n]]) if n else x


def _undo(x: np.ndarray, c: float, lag: int) -> np.ndarray:
    """x / (1 - c B^lag), by 1 / (1 - z) = (1 + z)(1 + z^2)(1 + z^4)..., which ends where a power reaches past the series."""
    while lag < len(x) and abs(c) > 1e-12:
        x = x + c * _lag(x, lag)
        c, lag = c * c, 2 * lag
    return x


def innovations(w: np.ndarray, params, season: int) -> np.ndarray:
    """The one-step errors e of the differenced series."""
    a, s_a, b, s_b = params
    x = w - a * _lag(w, 1)
    x = x - s_a * _lag(x, season)
    return _undo(_undo(x, -b, 1), -s_b, season)


def fit(y: np.ndarray, season: int = 24, rounds: int = 50, bound: float = 0.98) -> np.ndarray:
    """(a, A, b, C) with the least sum of squared errors after the first season, by damped Gauss-Newton steps.

    All four stay within `bound`, so the model is stationary and invertible.
    """
    w = np.diff(y)
    w = w[season:] - w[:-season]
    errors = lambda free: innovations(w, bound * np.tanh(free), season)[season + 1:]
    free, damping = np.arctanh(np.array([0.3, 0.1, -0.3, -0.5]) / bound), 1e-3
    e = errors(free)
    for _ in range(rounds):
        slope = np.column_stack([(errors(free + step) - e) / 1e-5 for step in 1e-5 * np.eye(4)])
        square = slope.T @ slope
        step = np.linalg.solve(square + np.diag(damping * np.diag(square) + 1e-9), -slope.T @ e)
        new = errors(free + step)
        if new @ new < e @ e:
            done = e @ e - new @ new < 1e-9 * (e @ e)
            free, e, damping = free + step, new, damping / 5
            if done:
                break
        else:
            damping *= 10
    return bound * np.tanh(free)


def forecast(y: np.ndarray, params, steps: int, season: int = 24) -> np.ndarray:
    """Mean forecast of the next `steps` values."""
    a, s_a, b, s_b = params
    at = lambda c, lag: np.concatenate([[1.0], np.zeros(lag - 1), [c]])
    past = np.convolve(np.convolve(at(-a, 1), at(-s_a, season)), np.convolve(at(-1, 1), at(-1, season)))
    shocks = np.convolve(at(b, 1), at(s_b, season))
    w = np.diff(y)
    e = innovations(w[season:] - w[:-season], params, season)
    n, weights = len(past) - 1, -past[:0:-1]
    known = y[-n:]
    out = np.concatenate([known, np.zeros(steps)])
    recent = np.concatenate([e[-(len(shocks) - 1):], np.zeros(len(shocks))])
    for t in range(steps):
        value = weights @ out[t:t + n]
        if t < len(shocks) - 1:
            value += shocks[:0:-1] @ recent[t:t + len(shocks) - 1]
        out[n + t] = value
    return out[n:]
