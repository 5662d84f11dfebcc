"""Whole jobs: checks against brute-force computations and tables made here."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cairn.plans import aqi, audio, parcels, raster


def _write(spark, base, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(base, f"{name}.parquet"))


AUDIO_FILES = "clip_id long, path string, split string, label string, sample_rate int, n_samples long"
AUDIO_BLOCKS = "clip_id long, block_no int, samples array<float>"


def test_split_silence_example(spark, tmp_base):
    # A made-up clip at rate 2: 1, 0, 0, 1, 0, 0, 0, 1 split over two blocks.
    _write(spark, tmp_base, "audio_files", [(1, "clips/train/cat/a.wav", "train", "cat", 2, 8)], AUDIO_FILES)
    _write(spark, tmp_base, "audio_blocks", [(1, 0, [1.0, 0.0, 0.0]), (1, 1, [1.0, 0.0, 0.0, 0.0, 1.0])], AUDIO_BLOCKS)
    got = [(r.start_sample, r.end_sample) for r in audio.split_silence(spark, tmp_base).orderBy("piece_no").collect()]
    assert got == [(0, 1), (3, 8)]


def test_chunks_keep_short_tail(spark, tmp_base):
    _write(spark, tmp_base, "audio_files", [(1, "clips/train/cat/a.wav", "train", "cat", 4, 10)], AUDIO_FILES)
    _write(spark, tmp_base, "audio_blocks", [(1, 0, [0.1] * 6), (1, 1, [0.2] * 4)], AUDIO_BLOCKS)
    ch = audio.chunk_table(spark, tmp_base).orderBy("chunk_no").collect()
    assert [r.n_samples for r in ch] == [4, 4, 2]
    assert ch[1].samples == pytest.approx([0.1, 0.1, 0.2, 0.2])
    assert ch[0].name == "chunk_0000.wav"


def test_clip_stats_example(spark, tmp_base):
    _write(spark, tmp_base, "audio_files", [(1, "clips/train/cat/a.wav", "train", "cat", 2, 2)], AUDIO_FILES)
    _write(spark, tmp_base, "audio_blocks", [(1, 0, [-0.9, 0.1])], AUDIO_BLOCKS)
    r = audio.clip_stats(spark, tmp_base).first()
    assert r.max_value == pytest.approx(0.1) and r.mean_abs == pytest.approx(0.5) and r.std == pytest.approx(0.5)


def test_interval_label_first_in_file_order(spark, tmp_base):
    _write(spark, tmp_base, "audio_files", [(1, "clips/train/cat/a.wav", "train", "cat", 2, 12)], AUDIO_FILES)
    _write(spark, tmp_base, "audio_blocks", [(1, 0, [0.5] * 12)], AUDIO_BLOCKS)
    _write(spark, tmp_base, "audio_annotations", [(1, 0, 0.0, 2.5, "cat"), (1, 1, 2.5, 4.0, "dog")],
           "clip_id long, ann_pos int, start_time double, end_time double, label string")
    got = {r.chunk_no: r.label for r in audio.segments_labelled(spark, tmp_base).collect()}
    # Midpoints 0.5, 1.5, 2.5 (both hold it: the first wins), 3.5, 4.5 and 5.5 (none).
    assert got == {0: "cat", 1: "cat", 2: "cat", 3: "dog", 4: None, 5: None}


def test_stft_matches_numpy(spark, tmp_base):
    rng = np.random.default_rng(1)
    x = rng.uniform(-0.5, 0.5, 5000).astype(np.float32)
    _write(spark, tmp_base, "audio_files", [(1, "clips/train/cat/a.wav", "train", "cat", 8000, 5000)], AUDIO_FILES)
    _write(spark, tmp_base, "audio_blocks", [(1, 0, x[:3000].tolist()), (1, 1, x[3000:].tolist())], AUDIO_BLOCKS)
    got = {r.frame_no: np.array(r.mag) for r in audio.stft_magnitudes(spark, tmp_base).collect()}
    pad = np.concatenate([np.zeros(1024), x.astype(np.float64), np.zeros(2048)])
    win = 0.5 - 0.5 * np.cos(2 * np.pi * np.arange(2048) / 2048)
    assert sorted(got) == list(range(0, 5000 // 512 + 1))
    for t in (0, 5, 9):
        ref = np.abs(np.fft.rfft(pad[t * 512:t * 512 + 2048] * win))
        assert np.allclose(got[t], ref, rtol=1e-4, atol=1e-4)


def test_raster_indices_of_zero_bands(spark, tmp_base):
    rows = [(1, b, 2, 2, [0.0] * 4, "train", "1") for b in ["B04", "B08", "B11", "B12"]]
    _write(spark, tmp_base, "raster_bands", rows, "tile_id long, band string, height int, width int, pixels array<float>, split string, class_id string")
    r = raster.indices_summary(spark, tmp_base).first()
    assert r.ndvi_mean == 0.0 and r.ndmi11_median == 0.0 and r.moisture_mean == 0.0


def test_linear_fit_matches_numpy(spark, small):
    train, test, scaler, model = aqi.fit_linear_job(spark, small)
    tr = train.select(*aqi.SCALED, "aqi").toPandas()
    X = np.column_stack([np.ones(len(tr)), tr[aqi.SCALED].to_numpy()])
    beta = np.linalg.lstsq(X, tr["aqi"].to_numpy(), rcond=None)[0]
    assert model.intercept == pytest.approx(beta[0], rel=1e-6)
    assert list(model.coefficients) == pytest.approx(list(beta[1:]), rel=1e-5, abs=1e-6)
    n = train.count() + test.count()
    assert test.count() == math.ceil(0.2 * n)


def test_permutation_importance_bounds(spark, small):
    imp = {r.feature: r.importance for r in aqi.permutation_importance(spark, small).collect()}
    assert set(imp) == set(aqi.MEASURES) and all(v > -0.05 for v in imp.values())


def test_smote_grows_every_class_to_majority(spark, small):
    out = parcels.smote_balance(spark, small)
    sizes = {r.kf2: r["count"] for r in out.groupBy("kf2").count().collect()}
    assert len(set(sizes.values())) == 1
    assert out.select("row_no").distinct().count() == out.count()
