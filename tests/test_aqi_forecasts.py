"""Backtest and chart of the AQI forecasts, on made-up series."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from cairn.plans import aqi, aqi_forecasts

START = dt.datetime(2024, 1, 1)


def series(spark, **cities):
    """One row an hour for each value that is not None."""
    rows = [(c, START + dt.timedelta(hours=h), float(y)) for c, ys in cities.items() for h, y in enumerate(ys) if y is not None]
    return spark.createDataFrame(rows, "city string, ts timestamp, y double")


def daily(days):
    return [50 + 20 * np.sin(2 * np.pi * h / 24) + (h % 24 == 7) * 9 for h in range(24 * days)]


def test_a_series_that_repeats_daily_is_forecast(spark):
    errors = {(r["city"], r["model"]): r for r in aqi_forecasts.forecast_errors(
        aqi_forecasts.backtest_forecasts(series(spark, a=daily(30), short=[3, 3, 3], one=[1]))).collect()}
    assert set(errors) == {(c, m) for c in ("a", "short") for m in ("calendar", "sarima")}
    a = errors["a", "sarima"]
    assert (a["n_train"], a["n_test"], a["first_test"]) == (576, 144, START + dt.timedelta(hours=576))
    assert a["mae"] < 0.4 and a["r2"] > 0.99
    short = errors["short", "sarima"]
    assert (short["n_train"], short["n_test"], short["mae"], short["r2"]) == (2, 1, 0.0, None)


def test_held_out_values_change_no_forecast(spark):
    y = daily(20)
    y[40:50] = [None] * 10
    cut = len(y) - 94  # ceil(0.2 * 470) held-out hours
    other = y[:cut] + [v * 3 - 7 for v in y[cut:]]
    found = [{(r["model"], r["ts"]): r["forecast"] for r in aqi_forecasts.backtest_forecasts(series(spark, a=s)).collect()} for s in (y, other)]
    assert found[0] == found[1] and len(found[0]) == 2 * 94


def test_calendar_errors_match_least_squares(spark):
    rng = np.random.default_rng(3)
    y = [v + rng.normal() for v in daily(60)]
    row = aqi_forecasts.forecast_errors(aqi_forecasts.backtest_forecasts(series(spark, a=y))).where("model = 'calendar'").first()
    at = [START + dt.timedelta(hours=h) for h in range(len(y))]
    x = np.array([[1, t.hour, t.day, t.month] for t in at], float)
    cut = len(y) - -(-len(y) // 5)
    beta = np.linalg.lstsq(x[:cut], np.array(y[:cut]), rcond=None)[0]
    miss = x[cut:] @ beta - y[cut:]
    assert np.isclose(row["mae"], np.abs(miss).mean()) and np.isclose(row["rmse"], np.sqrt((miss ** 2).mean()))


def test_gaps_are_filled_in_time(spark):
    got = aqi_forecasts.filled_hours(series(spark, a=[1, None, None, 4, 6])).orderBy("position").collect()
    assert [(r["position"], r["value"]) for r in got] == [(0, 1.0), (1, 2.0), (2, 3.0), (3, 4.0), (4, 6.0)]
    assert [r["ts"] for r in got] == [START + dt.timedelta(hours=h) for h in range(5)]


def test_chart_joins_history_and_forecasts(spark, small):
    late, early = (aqi_forecasts.forecast_chart(spark, small, start, 20, 50).toPandas() for start in (9000, 8990))
    key = ["city", "ts"]
    assert not early.duplicated(key).any()
    # A smaller start only adds rows.
    assert len(late.merge(early, on=list(late.columns))) == len(late) < len(early)
    want = aqi.forecast_calendar(spark, small, 20).toPandas()
    both = want.merge(early, on=key)
    assert len(both) == len(want) and np.allclose(both["forecast"], both["calendar"]) and both["history"].isna().all()
    for _, rows in early.groupby("city"):
        rows = rows.sort_values("position")
        assert (rows["position"].diff().dropna() == 1).all() and rows["sarima"].notna().sum() == 50
        assert rows["ts"].diff().dropna().eq(np.timedelta64(1, "h")).all()


@pytest.mark.parametrize("n", [2, 5, 6, 10, 11])
def test_a_fifth_is_held_out_rounded_up(spark, n):
    assert aqi_forecasts.held_out(series(spark, a=range(n))).where(F.col("held")).count() == -(-n // 5)
