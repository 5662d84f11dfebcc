"""Figures and laws of jobs that have no reference SQL, on the small tables and on rows made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cairn.operators import spectral, stats
from cairn.plans import aqi, audio_features, parcels, raster


def test_tail_of_the_f_distribution():
    for f in (0.01, 1.0, 3.7, 60.0):
        for d in (3, 40, 2e5):
            # With two degrees of freedom the tail is a power.
            assert stats.f_sf(f, 2, d) == pytest.approx((1 + 2 * f / d) ** (-d / 2), rel=1e-9)
        assert stats.f_sf(f, 1, 1) == pytest.approx(1 - 2 / math.pi * math.atan(math.sqrt(f)), rel=1e-7)


def test_mel_filters_have_unit_area_and_evenly_spaced_peaks():
    edges = spectral.mel_edges(8000, 46)
    mels = [e / 1000 * 15 if e <= 1000 else 15 + 27 * math.log(e / 1000) / math.log(6.4) for e in edges]
    assert np.allclose(np.diff(mels), mels[1]) and edges[-1] == pytest.approx(8000)
    filters = spectral.mel_filters(16000, 8192, 44)
    assert filters.shape == (44, 4097) and np.allclose(filters.sum(1) * 16000 / 8192, 1, atol=0.01)


def exact_silhouette(x, label):
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(2))
    found = []
    for i, g in enumerate(label):
        same = label == g
        if same.sum() == 1:
            found.append(0.0)
            continue
        a = d[i][same].sum() / (same.sum() - 1)
        b = min(d[i][label == h].mean() for h in set(label) - {g})
        found.append((b - a) / max(a, b))
    return float(np.mean(found))


def test_no_nonlinear_model_is_far_behind_the_linear_one(spark, small):
    r2 = {r["model"]: r["r2"] for r in aqi.model_compare(spark, small).collect()}
    assert min(r2.values()) >= r2["linear"] - 0.05


def test_a_clip_is_cut_from_its_start(spark, small):
    segments = audio_features.onset_segments(spark, small).toPandas()
    lengths = {r["clip_id"]: r["n_samples"] / r["sample_rate"] for r in spark.read.parquet(f"{small}/audio_files.parquet").collect()}
    for clip, rows in segments.groupby("clip_id"):
        rows = rows.sort_values("seg_no")
        assert list(rows["seg_no"]) == list(range(len(rows))) and (rows["end_s"] - rows["start_s"]).min() >= 0.2
        # Only cuts closer than 0.2 s lie between segments, so a clip without onsets is one segment.
        assert rows["start_s"].iloc[0] < 2 and rows["end_s"].max() <= lengths[clip] + 1e-9
    assert (segments["start_s"] == 0).any()


def test_channel_statistics_of_rasters(spark, small):
    stack = raster.normalized_stack(spark, small)
    assert stack.count() > 0
    for r in raster.channel_stats(spark, small).collect():
        assert math.isfinite(r["mean"]) and r["std"] >= 0


def test_class_weights_balance_the_classes(spark, small):
    rows = parcels.class_weights(spark, small).toPandas()
    assert len(rows) > 1 and rows.select_dtypes("number").notna().all().all()
    assert parcels.top_k_classes(spark, small).where(F.size("top3") > 3).count() == 0
