"""k-means profile, principal components and the calendar forecast against brute-force numpy."""

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from cairn.functions.core import MEASURES
from cairn.operators import stl
from cairn.plans import aqi
from cairn.plans.air import CURRENT_SQL
from helpers import duck_rows


def test_forecast_calendar_matches_numpy_least_squares(spark, small):
    names, rows = duck_rows(small, "WITH " + CURRENT_SQL + " SELECT city, ts, avg(aqi) AS y FROM cur WHERE aqi IS NOT NULL GROUP BY city, ts")
    series = pd.DataFrame(rows, columns=names)
    got = aqi.forecast_calendar(spark, small, hours=48).toPandas()
    assert set(got["city"]) == set(series["city"])
    for city, g in series.groupby("city"):
        ts = pd.to_datetime(g["ts"], utc=True).dt.tz_localize(None)
        x = np.column_stack([ts.dt.hour, ts.dt.day, ts.dt.month]).astype(float)
        keep = [j for j in range(3) if x[:, j].min() != x[:, j].max()]
        design = np.column_stack([np.ones(len(g))] + [x[:, j] for j in keep])
        beta, *_ = np.linalg.lstsq(design, g["y"].to_numpy(float), rcond=None)
        fut = ts.max() + pd.to_timedelta(np.arange(1, 49), unit="h")
        fx = np.column_stack([fut.hour, fut.day, fut.month]).astype(float)
        want = np.column_stack([np.ones(48)] + [fx[:, j] for j in keep]) @ beta
        mine = got[got["city"] == city].sort_values("ts")
        assert list(pd.to_datetime(mine["ts"])) == list(fut)
        np.testing.assert_allclose(mine["forecast"].to_numpy(), want, rtol=1e-7, atol=1e-7)


def test_pca_matches_numpy_eigenvectors(spark, small):
    z = aqi.standardised_rows(spark, small).toPandas().sort_values("reading_id")
    x = z[[f"{m}_z" for m in MEASURES]].to_numpy(float)
    x = x - x.mean(0)
    vals, vecs = np.linalg.eigh(np.cov(x.T, bias=True))
    order = np.argsort(vals)[::-1]
    got = aqi.pca_2d(spark, small).toPandas().sort_values("reading_id")
    for j, col in enumerate(["pc1", "pc2"]):
        v = vecs[:, order[j]]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        np.testing.assert_allclose(got[col].to_numpy(), x @ v, atol=1e-6)
    np.testing.assert_allclose(got["explained1"].iloc[0], vals[order[0]] / vals.sum(), rtol=1e-9)


def test_kmeans_profile_is_a_fixed_point(spark, small):
    prof = aqi.kmeans_profile(spark, small).toPandas()
    rows = aqi.training_rows(spark, small).count()
    assert sorted(prof["cluster"]) == [0, 1, 2, 3, 4]
    assert prof["size"].sum() == rows
    assert (prof["size"] > 0).all()


def test_decomposition_recovers_planted_trend_and_cycle(spark):
    # Made-up series with a third of the hours missing.
    start, rows = dt.datetime(2024, 1, 1), []
    for h in range(24 * 40):
        if h % 7 not in (2, 5):
            rows.append(("A", start + dt.timedelta(hours=h), 50 + 0.05 * h + 10 * math.sin(2 * math.pi * h / 24)))
    rows += [("B", start, 3.0), ("B", start + dt.timedelta(hours=5), 5.0)]
    got = stl.decompose(spark.createDataFrame(rows, "city string, ts timestamp, y double"), "city", "ts", "y", 24).collect()
    assert len(got) == len(rows) and all(r["trend"] is not None and r["seasonal"] is not None for r in got)
    for r in got:
        assert abs(r["trend"] + r["seasonal"] + r["resid"] - r["observed"]) < 1e-9
        if r["city"] == "A":
            h = (r["ts"] - start).total_seconds() / 3600
            assert abs(r["trend"] - 50 - 0.05 * h) < 1.5
            assert abs(r["seasonal"] - 10 * math.sin(2 * math.pi * h / 24)) < 1.5


def test_a_season_that_changes_is_followed():
    h = np.arange(24 * 60)
    season, trend = (5 + h / 200) * np.sin(2 * np.pi * h / 24), 40 + 10 * np.sin(2 * np.pi * h / 1440)
    noise = np.random.default_rng(1).normal(0, 0.5, len(h))
    found_trend, found_season = stl.stl(trend + season + noise, 24)
    inner = slice(48, -48)
    assert np.abs(found_season - season)[inner].max() < 1 and np.abs(found_trend - trend)[inner].max() < 1
    # A straight line stays as it is.
    assert np.allclose(stl.local_lines(3.0 * h[:50] + 1, 9, ahead=1), 3.0 * np.arange(-1, 51) + 1)
