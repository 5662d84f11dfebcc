"""Signal operators on audio held as sample blocks: resampling, short-time spectra and per-frame
spectral features.

A block never needs its whole clip. Each block carries a short context of the previous and next
block, which is all that a resampling kernel or an analysis
frame reaches into, so the work is one Arrow-batched numpy pass per block and scales with the
number of blocks, not with the length of the longest clip.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

#: Sample blocks whose results a worker holds at a time.
_BLOCKS = 16

# ----------------------------------------------------------------------------------------------
# Filter banks (built from their defining rules)
# ----------------------------------------------------------------------------------------------


#: The mel scale has 15 steps of equal width up to 1000 Hz; beyond, 27 steps multiply the frequency by 6.4.
_EVEN_MELS, _EVEN_HZ, _STEPS, _FACTOR = 15, 1000.0, 27, 6.4


def mel_edges(top_hz: float, n: int) -> np.ndarray:
    """`n` frequencies from 0 to `top_hz` that are evenly spaced on the mel scale."""
    beyond = max(0.0, math.log(top_hz / _EVEN_HZ, _FACTOR) * _STEPS)
    mels = np.linspace(0, min(top_hz / _EVEN_HZ, 1.0) * _EVEN_MELS + beyond, n)
    return np.minimum(mels / _EVEN_MELS, 1.0) * _EVEN_HZ * _FACTOR ** (np.maximum(mels - _EVEN_MELS, 0) / _STEPS)


@functools.lru_cache(maxsize=64)
def mel_filters(sr: int, n_fft: int, n_mels: int) -> np.ndarray:
    """Triangles of unit area in Hz over the FFT's frequencies, one row each; a triangle reaches from the peak before to the one after."""
    hz, edges = np.fft.rfftfreq(n_fft, 1 / sr), mel_edges(sr / 2, n_mels + 2)
    return np.stack([np.interp(hz, (low, peak, high), (0, 2 / (high - low), 0)) for low, peak, high in zip(edges, edges[1:], edges[2:])])


@functools.lru_cache(maxsize=16)
def dct_matrix(n_out: int, n_in: int) -> np.ndarray:
    """Orthonormal DCT-II rows 0..n_out-1 (cepstral coefficients of a log-mel frame)."""
    n = np.arange(n_in)
    k = np.arange(n_out)[:, None]
    m = np.cos(np.pi * k * (2 * n + 1) / (2.0 * n_in)) * math.sqrt(2.0 / n_in)
    m[0] /= math.sqrt(2.0)
    return m


@functools.lru_cache(maxsize=16)
def chroma_bins(sr: int, n_fft: int) -> np.ndarray:
    """Pitch class (C = 0 ... B = 11, A4 = 440 Hz) of every FFT bin; -1 for the DC bin."""
    f = np.linspace(0, sr / 2.0, 1 + n_fft // 2)
    pc = np.full(len(f), -1)
    pos = f > 0
    pc[pos] = np.mod(np.round(69 + 12 * np.log2(f[pos] / 440.0)).astype(int), 12)
    return pc


# ----------------------------------------------------------------------------------------------
# Block context
# ----------------------------------------------------------------------------------------------


def with_context(blocks: DataFrame, context: int | Column) -> DataFrame:
    """Blocks (clip_id, block_no, start, total, samples) plus `prev`/`nxt`: the last/first `context`
    samples of the neighbouring blocks.

    Each block sends its two edges to the blocks next to it, so the samples of one long clip are
    spread over all tasks. Blocks of a clip are numbered without gaps.
    """
    context = F.lit(context) if isinstance(context, int) else context
    edge = blocks.schema["samples"].dataType

    def sent(step, own=None, prev=None, nxt=None):
        parts = ((own, T.StructType(blocks.schema.fields), "own"), (prev, edge, "prev"), (nxt, edge, "nxt"))
        return F.struct((F.col("block_no") + step).alias("to"), *[(F.lit(None) if v is None else v).cast(t).alias(n) for v, t, n in parts])

    tail = F.slice("samples", F.greatest(F.size("samples") - context, F.lit(0)) + 1, context)
    parcels = F.array(sent(0, own=F.struct(*blocks.columns)), sent(1, prev=tail), sent(-1, nxt=F.slice("samples", F.lit(1), context)))
    met = blocks.select("clip_id", F.explode(parcels).alias("p")).groupBy("clip_id", "p.to").agg(
        *[F.first(f"p.{c}", ignorenulls=True).alias(c) for c in ("own", "prev", "nxt")])
    return met.where("own is not null").select("own.*", "prev", "nxt")


def _stretch(buf: np.ndarray, off: int, lo: int, hi: int) -> np.ndarray:
    """Samples [lo, hi) of a clip from a buffer that begins at sample `off`; zeros outside the buffer."""
    out = np.zeros(hi - lo)
    a, b = max(lo, off), min(hi, off + len(buf))
    if a < b:
        out[a - lo:b - lo] = buf[a - off:b - off]
    return out


def _per_block(blocks: DataFrame, context: int | Column, results: Callable[..., dict | None], schema: T.StructType) -> DataFrame:
    """Rows that `results` finds in each block, as columns by name.

    It gets the samples of the block and its context, the place of the first of them in the clip, the block's start and length, the
    length of the clip and its sample rate.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for k in range(0, len(pdf), _BLOCKS):
                found = []
                for r in pdf.iloc[k : k + _BLOCKS].itertuples(index=False):
                    before = [] if r.prev is None else r.prev
                    buf = np.concatenate([before, r.samples, [] if r.nxt is None else r.nxt]).astype(np.float64)
                    rows = results(buf, r.start - len(before), r.start, len(r.samples), r.total, r.sample_rate)
                    if rows:
                        found.append(pd.DataFrame({"clip_id": r.clip_id, "block_no": r.block_no} | rows)[schema.names])
                if found:
                    yield pd.concat(found, ignore_index=True)

    return with_context(blocks, context).mapInPandas(run, schema)


# ----------------------------------------------------------------------------------------------
# Band-limited resampling: Kaiser-windowed sinc interpolation
# ----------------------------------------------------------------------------------------------

ZERO_CROSSINGS = 16
ROLLOFF = 0.945
KAISER_BETA = 8.6


def _reach(rate: int) -> Column:
    """Input samples on either side of a place that its value at `rate` can depend on."""
    return F.ceil(F.greatest(F.col("sample_rate") / rate, F.lit(1.0)) * (ZERO_CROSSINGS / ROLLOFF)).cast("int") + 1


@functools.lru_cache(maxsize=4)
def _kernels(sr_in: int, sr_out: int) -> np.ndarray:
    """Interpolation weights for every place that an output sample can have between two input samples.

    The places repeat after sr_out / gcd output samples. Row p holds the weights for a place p * gcd / sr_out behind an input sample.
    """
    cutoff = min(1.0, sr_out / sr_in) * ROLLOFF
    half = ZERO_CROSSINGS / cutoff
    reach = int(math.ceil(half))
    step = math.gcd(sr_in, sr_out)
    t = (np.arange(0, sr_out, step) / sr_out)[:, None] - np.arange(-reach + 1, reach + 1)
    win = np.i0(KAISER_BETA * np.sqrt(np.clip(1.0 - (t / half) ** 2, 0.0, 1.0))) / np.i0(KAISER_BETA)
    return np.where(np.abs(t) < half, cutoff * np.sinc(cutoff * t) * win, 0.0)


def _resampled(buf: np.ndarray, off: int, m0: int, m1: int, sr_in: int, sr_out: int) -> np.ndarray:
    """Output samples [m0, m1) of a clip whose input samples from `off` on are in `buf`."""
    if sr_in == sr_out:
        return _stretch(buf, off, m0, m1).astype(np.float32)
    kernels = _kernels(sr_in, sr_out)
    reach = kernels.shape[1] // 2
    before, behind = np.divmod(np.arange(m0, m1, dtype=np.int64) * sr_in, sr_out)
    near = sliding_window_view(_stretch(buf, off, before[0] - reach + 1, before[-1] + reach + 1), 2 * reach)
    out, step = np.zeros(m1 - m0, dtype=np.float32), math.gcd(sr_in, sr_out)
    # Samples that lie alike between their neighbours share a kernel and come at even distances.
    for k in range(min(len(kernels), len(out))):
        alike = out[k::len(kernels)]
        alike[:] = near[before[k] - before[0]::sr_in // step][:len(alike)] @ kernels[behind[k] // step]
    return out


def _place(sample: int, sr_in: int, sr_out: int) -> int:
    """The first output sample at or after an input sample."""
    return -(-sample * sr_out // sr_in)


def resample_block(buf: np.ndarray, off: int, s0: int, length: int, n: int, sr_in: int, sr_out: int):
    """Output samples whose time falls inside input samples [s0, s0 + length) of a clip of n
    samples. Returns (first output index, samples)."""
    m0, m1 = _place(s0, sr_in, sr_out), _place(s0 + length, sr_in, sr_out)
    return m0, _resampled(buf[:n - off], off, m0, m1, sr_in, sr_out) if m1 > m0 else np.zeros(0, dtype=np.float32)


def resample_blocks(blocks: DataFrame, rate: int) -> DataFrame:
    """Blocks (clip_id, block_no, start, total, samples, sample_rate) resampled to `rate`. Output block
    b holds the output samples timed inside input block b, so blocks stay in order and the
    clip's output length is ceil(n * rate / sample_rate)."""

    def results(buf, off, s0, length, n, sr):
        start, samples = resample_block(buf, off, s0, length, n, sr, rate)
        return {"start": [start], "samples": [samples]}

    schema = T.StructType([blocks.schema["clip_id"], blocks.schema["block_no"], T.StructField("start", T.LongType()),
                           T.StructField("samples", T.ArrayType(T.FloatType()))])
    return _per_block(blocks, _reach(rate), results, schema).withColumn("sample_rate", F.lit(rate))


# ----------------------------------------------------------------------------------------------
# Short-time spectra: periodic Hann frames, centred, zero padded at the clip edges
# ----------------------------------------------------------------------------------------------

def block_spectra(buf: np.ndarray, off: int, s0: int, length: int, n: int, sr: int, rate: int, frame: int, hop: int):
    """Magnitude spectra at `rate` of the frames whose centre sample lies in this block (the last block
    also owns the final centre), and the number of the first one."""
    m0, m1, end = (_place(s, sr, rate) for s in (s0, s0 + length, n))
    t0, t1 = -(-m0 // hop), end // hop if m1 >= end else (m1 - 1) // hop
    if m1 <= m0 or t1 < t0:
        return t0, np.zeros((0, frame // 2 + 1), dtype=np.float32)
    a, b = t0 * hop - frame // 2, t1 * hop - frame // 2 + frame
    lo, hi = max(a, 0), min(b, end)
    samples = _stretch(_resampled(buf, off, lo, hi, sr, rate), lo, a, b)
    win = 0.5 - 0.5 * np.cos(2 * np.pi * np.arange(frame) / frame)
    return t0, np.abs(np.fft.rfft(sliding_window_view(samples, frame)[::hop] * win)).astype(np.float32)


def stft_frames(blocks: DataFrame, frame: int = 2048, hop: int = 512) -> DataFrame:
    """(clip_id, frame_no, mag array<float>) for blocks (clip_id, block_no, start, total, samples)."""

    def results(buf, off, s0, length, n, sr):
        first, mag = block_spectra(buf, off, s0, length, n, sr, sr, frame, hop)
        return {"frame_no": np.arange(first, first + len(mag)), "mag": list(mag)} if len(mag) else None

    schema = T.StructType([blocks.schema["clip_id"], T.StructField("frame_no", T.IntegerType()), T.StructField("mag", T.ArrayType(T.FloatType()))])
    return _per_block(blocks.withColumn("sample_rate", F.lit(1)), frame, results, schema)


# ----------------------------------------------------------------------------------------------
# Per-frame features
# ----------------------------------------------------------------------------------------------

AMIN = 1e-10
TOP_DB = 80.0
ROLL_PERCENT = 0.85


def spectrum_features(mag: np.ndarray, sr: int, n_mels: int) -> dict:
    """Features of magnitude spectra, one row each; `frame_features` names them."""
    s = mag.astype(np.float64)
    n_fft = 2 * (s.shape[1] - 1)
    freqs = np.linspace(0, sr / 2.0, s.shape[1])
    power = s * s
    logmel = 10.0 * np.log10(np.maximum(power @ mel_filters(sr, n_fft, n_mels).T, AMIN))
    classes = chroma_bins(sr, n_fft)
    chroma = np.stack([power[:, classes == c].sum(axis=1) for c in range(12)], axis=1)
    top = chroma.max(axis=1, keepdims=True)
    tot = s.sum(axis=1)
    safe, sounds = np.where(tot > 0, tot, 1.0), tot > 0
    centroid = (s @ freqs) / safe
    bandwidth = np.sqrt(np.maximum((s * (freqs - centroid[:, None]) ** 2).sum(axis=1) / safe, 0.0))
    roll = np.minimum((np.cumsum(s, axis=1) < ROLL_PERCENT * tot[:, None]).sum(axis=1), s.shape[1] - 1)
    return {"logmel": list(logmel), "loudest": logmel.max(axis=1), "chroma": list(np.divide(chroma, top, out=np.zeros_like(chroma), where=top > 0)),
            "centroid": centroid * sounds, "bandwidth": bandwidth * sounds, "rolloff": freqs[roll] * sounds,
            "rms": np.sqrt(power.sum(axis=1) * 2.0) / n_fft}


def frame_features(blocks: DataFrame, rate: int | None = None, frame: int = 2048, hop: int = 512, n_mels: int = 128) -> DataFrame:
    """One row per frame of blocks (clip_id, block_no, start, total, samples, sample_rate), at `rate` or else the clip's own.

    `logmel` is the mel power in dB (10 log10, floor 1e-10) and `loudest` its maximum; `chroma` the energy per pitch class, scaled
    so the frame's largest class is 1; then the magnitude-weighted spectral `centroid`, `bandwidth` (weighted std about the
    centroid), `rolloff` frequency (85% of magnitude below it) and the `rms`. A block goes from samples to features in one
    step, so neither resampled samples nor spectra, which are many times larger, leave the worker.
    """
    def results(buf, off, s0, length, n, sr):
        to = rate or sr
        first, mag = block_spectra(buf, off, s0, length, n, sr, to, frame, hop)
        return {"frame_no": np.arange(first, first + len(mag))} | spectrum_features(mag, to, n_mels) if len(mag) else None

    values, one = T.ArrayType(T.DoubleType()), T.DoubleType()
    kinds = {"frame_no": T.IntegerType(), "logmel": values, "loudest": one, "chroma": values, "centroid": one, "bandwidth": one, "rolloff": one, "rms": one}
    schema = T.StructType([blocks.schema["clip_id"], *[T.StructField(name, kind) for name, kind in kinds.items()]])
    half = F.lit(frame // 2) if rate is None else F.ceil(F.col("sample_rate") * (frame // 2) / rate).cast("int") + _reach(rate)
    return _per_block(blocks, half, results, schema)


def cepstra(frames: DataFrame, logmel: str, clip_max: str, n_mfcc: int, out: str = "mfcc") -> DataFrame:
    """MFCCs: the log-mel frame floored at `clip_max` - 80 dB, then the orthonormal DCT-II."""

    @pandas_udf(T.ArrayType(T.DoubleType()))
    def run(lm: pd.Series, top: pd.Series) -> pd.Series:
        if lm.empty:
            return lm
        x = np.maximum(np.stack(lm.to_numpy()), top.to_numpy()[:, None] - TOP_DB)
        return pd.Series(list(x @ dct_matrix(n_mfcc, x.shape[1]).T))

    return frames.withColumn(out, run(logmel, clip_max))


def _scaled_difference(weight: float):
    return lambda a, b: (a - b) * F.lit(weight)


def deltas(df: DataFrame, key: str, order: str, col: str, out: str, width: int = 9) -> DataFrame:
    """Regression slope of each array element over `width` neighbouring frames (edges repeat the
    first and last frame), as lead/lag window expressions over the clip's frames."""
    half = width // 2
    w = Window.partitionBy(key).orderBy(order)

    def shifted(k):
        if k > 0:
            chain = [F.lead(col, j).over(w) for j in range(k, 0, -1)]
        else:
            chain = [F.lag(col, j).over(w) for j in range(-k, 0, -1)]
        return F.coalesce(*chain, F.col(col))

    norm = 2.0 * sum(i * i for i in range(1, half + 1))
    acc = None
    for i in range(1, half + 1):
        term = F.zip_with(shifted(i), shifted(-i), _scaled_difference(float(i)))
        acc = term if acc is None else F.zip_with(acc, term, lambda a, b: a + b)
    return df.withColumn(out, F.transform(acc, lambda v: v / F.lit(norm)))


def array_mean_std(df: DataFrame, key: str, col: str) -> DataFrame:
    """Element-wise mean and population std of an array column per key: (key, mean, std) arrays.
    One grouped aggregate over (key, position), combined map-side."""
    long = df.select(key, F.posexplode(col).alias("pos", "v"))
    g = long.groupBy(key, "pos").agg(F.avg("v").alias("m"), F.stddev_pop("v").alias("s"))
    packed = g.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("pos", "m", "s"))).alias("_p"))
    return packed.select(key, F.transform("_p", lambda x: x["m"]).alias("mean"),
                         F.transform("_p", lambda x: x["s"]).alias("std"))
