"""Seasonal-trend decomposition by local regression (STL) of evenly spaced series.

Season and trend are smoothed in turn: the values of one phase of the cycle over all cycles give the season, freed from what is slower than a
cycle; the trend is smoothed from the rest. A season may therefore change over time.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Cycles that one value of the season is smoothed over.
SEASON_SPAN = 15
_PASSES = 3


def local_lines(y: np.ndarray, span: int, ahead: int = 0) -> np.ndarray:
    """Each value replaced by that of a line through its `span` nearest neighbours, near ones weighing more; `ahead` adds places before and after."""
    n, width = len(y), min(span, len(y))
    at = np.arange(-ahead, n + ahead)
    start = np.clip(at - width // 2, 0, n - width)
    x, near = start[:, None] + np.arange(width) - at[:, None], sliding_window_view(y, width)[start]
    reach = np.maximum(np.abs(x).max(1), 1) * max(1.0, span / n)
    w = (1 - np.minimum(np.abs(x) / reach[:, None], 1) ** 3) ** 3
    total = w.sum(1)
    # A single far value has no weight of its own; it then counts fully.
    w, total = np.where(total[:, None] > 0, w, 1.0), np.where(total > 0, total, width)
    mean_x, mean_y = (w * x).sum(1) / total, (w * near).sum(1) / total
    off = x - mean_x[:, None]
    spread = (w * off * off).sum(1)
    slope = np.where(spread > 1e-12, (w * off * near).sum(1) / np.maximum(spread, 1e-12), 0.0)
    return mean_y - slope * mean_x


def _mean_of(y: np.ndarray, n: int) -> np.ndarray:
    return sliding_window_view(y, n).mean(1)


def stl(y: np.ndarray, period: int, season_span: int = SEASON_SPAN) -> tuple[np.ndarray, np.ndarray]:
    """Trend and season of a series without gaps. One shorter than two cycles has its mean as the trend, and no season."""
    n = len(y)
    if n < 2 * period:
        return np.full(n, y.mean()), np.zeros(n)
    slow = period + 1 - period % 2
    # The least span with which the trend cannot take up what the season leaves out.
    wide = int(np.ceil(1.5 * period / (1 - 1.5 / season_span))) // 2 * 2 + 1
    trend = np.zeros(n)
    for _ in range(_PASSES):
        cycles = np.empty(n + 2 * period)
        for phase in range(period):
            cycles[phase::period] = local_lines((y - trend)[phase::period], season_span, ahead=1)
        level = local_lines(_mean_of(_mean_of(_mean_of(cycles, period), period), 3), slow)
        season = cycles[period : period + n] - level
        trend = local_lines(y - season, wide)
    return trend, season


def decompose(series: DataFrame, key: str, time: str, value: str, period: int, step: int = 3600) -> DataFrame:
    """Columns key, time, observed, trend, seasonal and resid for every value of several series, one value at most for each `step` seconds.

    Missing steps are interpolated first. A task holds one series, whose length is bounded by the calendar, not by the rows behind it.
    """
    rows = series.select(F.col(key).alias("key"), F.col(time).alias("time"), F.col(value).cast("double").alias("observed"), F.floor(F.unix_seconds(time) / step).alias("at")).where("observed is not null")

    def split(one: pd.DataFrame) -> pd.DataFrame:
        one = one.sort_values("at", ignore_index=True)
        at = (one["at"] - one["at"][0]).to_numpy()
        trend, season = stl(np.interp(np.arange(at[-1] + 1), at, one["observed"]), period)
        one["trend"], one["seasonal"] = trend[at], season[at]
        return one.assign(resid=one["observed"] - one["trend"] - one["seasonal"]).drop(columns="at")

    names = {"key": key, "time": time}
    kinds = f"key {rows.schema['key'].dataType.simpleString()}, time {rows.schema['time'].dataType.simpleString()}, observed double, trend double, seasonal double, resid double"
    return rows.groupBy("key").applyInPandas(split, kinds).withColumnsRenamed(names)
