"""Resampling, blockwise spectra and audio features on tones built by the test."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cairn.operators import spectral
from cairn.plans import audio, audio_features

TONE = 440.0
CLIPS = [(1, 8000, 20_001, 3000), (2, 16000, 12_345, 4096), (3, 22050, 30_000, 8192)]


def _tone(sr, n):
    return (0.5 * np.sin(2 * np.pi * TONE * np.arange(n) / sr)).astype(np.float32)


@pytest.fixture(scope="module")
def tone_base(tmp_path_factory):
    # Made-up corpus: pure tones at three rates, cut into blocks of uneven size.
    base = tmp_path_factory.mktemp("tones")
    files, blocks = [], []
    for cid, sr, n, size in CLIPS:
        files.append({"clip_id": cid, "path": f"clips/train/cat/tone_{cid}.wav", "split": "train", "label": "cat",
                      "sample_rate": sr, "n_samples": n})
        y = _tone(sr, n)
        for b, s0 in enumerate(range(0, n, size)):
            blocks.append({"clip_id": cid, "block_no": b, "samples": y[s0:s0 + size].tolist()})
    pd.DataFrame(files).astype({"sample_rate": "int32"}).to_parquet(base / "audio_files.parquet")
    pd.DataFrame(blocks).astype({"block_no": "int32"}).to_parquet(base / "audio_blocks.parquet")
    return str(base)


def _clip(df, cid, col="samples", order="block_no"):
    rows = df.where(F.col("clip_id") == cid).orderBy(order).collect()
    return np.concatenate([np.asarray(r[col], dtype=np.float64) for r in rows])


def test_resample_to_common_rate(spark, tone_base):
    out = audio_features.resample(spark, tone_base)
    for cid, sr, n, _ in CLIPS:
        y = _clip(out, cid)
        assert len(y) == math.ceil(n * 16000 / sr)
        want = 0.5 * np.sin(2 * np.pi * TONE * np.arange(len(y)) / 16000)
        inner = slice(64, len(y) - 64)
        assert np.max(np.abs(y[inner] - want[inner])) < 5e-3


def test_blockwise_frames_equal_whole_clip_frames(spark, tone_base):
    b = audio.blocks(spark, tone_base)
    got = spectral.stft_frames(b, 512, 128).where(F.col("clip_id") == 1).orderBy("frame_no").collect()
    y = _tone(8000, 20_001).astype(np.float64)
    padded = np.concatenate([np.zeros(256), y, np.zeros(256)])
    win = 0.5 - 0.5 * np.cos(2 * np.pi * np.arange(512) / 512)
    assert [r["frame_no"] for r in got] == list(range(len(y) // 128 + 1))
    for r in got:
        t = r["frame_no"]
        want = np.abs(np.fft.rfft(padded[t * 128:t * 128 + 512] * win))
        np.testing.assert_allclose(np.asarray(r["mag"]), want, rtol=1e-4, atol=1e-4)


def test_tone_centroid_and_chroma(spark, tone_base):
    ft = audio_features.frame_table(spark, tone_base).toPandas()
    inner = ft[ft["frame_no"].between(3, 20)]
    assert abs(inner["centroid"].median() - TONE) < 40
    chroma = np.stack(inner["chroma"].to_numpy())
    assert (chroma.argmax(axis=1) == 9).all()  # A


def test_deltas_of_a_ramp(spark):
    df = spark.createDataFrame([(1, t, [float(t), 2.0 * t]) for t in range(12)], "clip_id long, frame_no int, v array<double>")
    d = spectral.deltas(df, "clip_id", "frame_no", "v", "d").orderBy("frame_no").collect()
    for r in d[4:8]:
        assert r["d"] == pytest.approx([1.0, 2.0])


def test_feature_shapes(spark, tone_base):
    m = audio_features.mfcc_features(spark, tone_base).collect()
    assert len(m) == 3 and all(len(r["mfcc20_mean"]) == 20 and len(r["mfcc30_stats"]) == 180 for r in m)
    s = audio_features.spectral_features(spark, tone_base).collect()
    assert all(len(r["features"]) == len(audio_features.SPECTRAL_NAMES) == 56 for r in s)
    mel = audio_features.mel_spectrogram(spark, tone_base, n_mels=64, frame=1024, hop=256)
    assert mel.where(F.size("mel_db") != 64).count() == 0
    assert mel.agg(F.max(F.array_max("mel_db"))).first()[0] == 0.0


def test_onsets_at_tone_bursts(spark, tmp_path):
    # Made-up clip: three 0.4 s tone bursts at 0.5 s, 1.5 s and 2.5 s over near silence.
    sr, n = 16000, 16000 * 3 + 8000
    rng = np.random.default_rng(3)
    y = (1e-4 * rng.standard_normal(n)).astype(np.float32)
    for s0 in (0.5, 1.5, 2.5):
        a = int(s0 * sr)
        y[a:a + int(0.4 * sr)] += _tone(sr, int(0.4 * sr))
    pd.DataFrame([{"clip_id": 7, "path": "clips/train/dog/bursts.wav", "split": "train", "label": "dog",
                   "sample_rate": sr, "n_samples": n}]).astype({"sample_rate": "int32"}).to_parquet(tmp_path / "audio_files.parquet")
    pd.DataFrame([{"clip_id": 7, "block_no": b, "samples": y[s:s + 8192].tolist()} for b, s in enumerate(range(0, n, 8192))]
                 ).astype({"block_no": "int32"}).to_parquet(tmp_path / "audio_blocks.parquet")
    seg = audio_features.onset_segments(spark, str(tmp_path)).orderBy("seg_no").collect()
    starts = [r["start_s"] for r in seg]
    for s0 in (0.5, 1.5, 2.5):
        assert any(abs(s - s0) <= 0.1 for s in starts)
    assert all(r["end_s"] - r["start_s"] >= 0.2 for r in seg)
    assert all(a["end_s"] == b["start_s"] for a, b in zip(seg, seg[1:]))


def test_resampling_reuses_its_kernels():
    spectral._kernels.cache_clear()
    tone = np.sin(np.arange(22_050) * 2 * np.pi * 440 / 22_050)
    parts = [spectral.resample_block(tone, 0, start, 11_025, len(tone), 22_050, 16_000) for start in (0, 11_025)]
    assert spectral._kernels.cache_info().misses == 1 and spectral._kernels(22_050, 16_000).shape[0] == 320
    got = np.concatenate([samples for _, samples in parts])
    assert [at for at, _ in parts] == [0, 8_000] and len(got) == 16_000
    assert np.abs(got - np.sin(np.arange(16_000) * 2 * np.pi * 440 / 16_000))[100:-100].max() < 1e-3


def _noise_base(folder, rate, size):
    # Made-up clip: 24,000 samples of noise, cut into blocks of `size`.
    y = np.random.default_rng(5).uniform(-0.5, 0.5, 24_000).astype(np.float32)
    folder.mkdir()
    pd.DataFrame([{"clip_id": 1, "path": "clips/train/cat/noise.wav", "split": "train", "label": "cat", "sample_rate": rate, "n_samples": len(y)}]
                 ).astype({"sample_rate": "int32"}).to_parquet(folder / "audio_files.parquet")
    pd.DataFrame([{"clip_id": 1, "block_no": b, "samples": y[s:s + size].tolist()} for b, s in enumerate(range(0, len(y), size))]
                 ).astype({"block_no": "int32"}).to_parquet(folder / "audio_blocks.parquet")
    return str(folder)


@pytest.mark.parametrize("rate", [8_000, 22_050, 96_000])
def test_cutting_a_clip_into_blocks_changes_no_feature(spark, tmp_path, rate):
    whole, cut = (_noise_base(tmp_path / str(size), rate, size) for size in (24_000, 8_192))
    np.testing.assert_allclose(_clip(audio_features.resample(spark, cut), 1), _clip(audio_features.resample(spark, whole), 1), atol=1e-6)
    a, b = (audio_features.frame_table(spark, base).orderBy("frame_no").collect() for base in (whole, cut))
    assert [r.frame_no for r in a] == [r.frame_no for r in b] == list(range(math.ceil(24_000 * 16_000 / rate) // 512 + 1))
    np.testing.assert_allclose([r.mfcc for r in a], [r.mfcc for r in b], atol=1e-3)


def test_samples_become_features_in_one_step(spark, tone_base):
    # Spectra and resampled samples are many times larger than the features, so they stay in the worker that makes them.
    frames = spectral.frame_features(audio_features.clip_blocks(spark, tone_base), 16_000)
    plan = frames._jdf.queryExecution().analyzed().toString()
    assert plan.count("MapInPandas") == 1 and "PythonUDF" not in plan
