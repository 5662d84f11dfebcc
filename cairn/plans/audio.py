"""Audio held as blocks of decoded mono samples: corpus index, clip statistics, one-second
chunks, silence splitting, interval labels, frame RMS filtering, spectrograms and features.

A clip is never gathered into one array: work runs per block (with the neighbouring samples a
frame needs) or per one-second chunk, and per-clip results are aggregates over those rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.functions.ranking import quantile_map
from cairn.operators import spectral, stats
from cairn.session import job_dir, read_table

QUIET = 1e-3
FRAME = 2048
HOP = 512


def files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "audio_files")


def blocks(spark: SparkSession, base: str) -> DataFrame:
    """Blocks with their first sample index and the clip's `total` of samples. Only block sizes are ordered, not the samples."""
    b = read_table(spark, base, "audio_blocks")
    clip = Window.partitionBy("clip_id")
    before = clip.orderBy("block_no").rowsBetween(Window.unboundedPreceding, -1)
    sizes = b.select("clip_id", "block_no", F.size("samples").cast("long").alias("n"))
    starts = sizes.select("clip_id", "block_no", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"), F.sum("n").over(clip).alias("total"))
    return b.join(starts, ["clip_id", "block_no"])


def corpus_index(spark: SparkSession, base: str) -> DataFrame:
    f = files(spark, base).where(F.lower("path").endswith(".wav"))
    parts = F.split("path", "/")
    f = f.where((F.size(parts) == 4) & (parts[0] == "clips")).select(
        "clip_id", parts[1].alias("split"), parts[2].alias("folder_class"), "sample_rate",
        (F.col("n_samples") / F.col("sample_rate")).alias("duration"))
    labels = f.select("folder_class").distinct()
    labels = labels.withColumn("label_id", (F.row_number().over(Window.partitionBy(F.lit(1)).orderBy("folder_class")) - 1).cast("int"))
    return f.join(F.broadcast(labels), "folder_class").select("clip_id", "split", "folder_class", "label_id", "sample_rate", "duration")


def clip_stats(spark: SparkSession, base: str) -> DataFrame:
    """Duration, mean |s|, population std and signed maximum per clip, from per-block sums."""
    b = blocks(spark, base).where(F.size("samples") > 0)
    n_b = F.size("samples")
    mean_b = F.aggregate("samples", F.lit(0.0), lambda a, v: a + v) / n_b
    per = b.select("clip_id", n_b.alias("n"), mean_b.alias("mb"), "samples").select(
        "clip_id", "n", "mb",
        # Squares about the block mean, combined across blocks by the parallel-variance rule.
        F.aggregate("samples", F.lit(0.0), lambda a, v: a + (v - F.col("mb")) * (v - F.col("mb"))).alias("m2"),
        F.aggregate("samples", F.lit(0.0), lambda a, v: a + F.abs(v)).alias("sa"),
        F.array_max("samples").alias("mx"),
    )
    g = per.groupBy("clip_id").agg(F.sum("n").alias("n"), (F.sum(F.col("n") * F.col("mb")) / F.sum("n")).alias("mean"),
                                   F.sum("sa").alias("sa"), F.max("mx").alias("mx"))
    m2 = per.join(g.select("clip_id", "mean"), "clip_id").groupBy("clip_id").agg(
        F.sum(F.col("m2") + F.col("n") * (F.col("mb") - F.col("mean")) * (F.col("mb") - F.col("mean"))).alias("m2"))
    f = files(spark, base).select("clip_id", "sample_rate")
    j = f.join(g, "clip_id", "left").join(m2, "clip_id", "left")
    return j.select(
        "clip_id",
        (F.coalesce(F.col("n"), F.lit(0)) / F.col("sample_rate")).alias("duration"),
        (F.col("sa") / F.col("n")).alias("mean_abs"),
        F.sqrt(F.col("m2") / F.col("n")).alias("std"),
        F.col("mx").cast("double").alias("max_value"),
    )


def chunk_table(spark: SparkSession, base: str) -> DataFrame:
    """One-second pieces: each block emits its slice of every chunk it overlaps, and the slices
    of a chunk (at most a few blocks) are joined in block order."""
    b = blocks(spark, base).join(files(spark, base).select("clip_id", "sample_rate"), "clip_id")
    n = F.size("samples")
    first = (F.col("start") / F.col("sample_rate")).cast("long")
    last = ((F.col("start") + n - 1) / F.col("sample_rate")).cast("long")
    b = b.where(n > 0).select("clip_id", "block_no", "start", "samples", "sample_rate",
                              F.explode(F.sequence(first, last)).alias("chunk_no"))
    lo = F.greatest(F.col("chunk_no") * F.col("sample_rate"), F.col("start"))
    hi = F.least((F.col("chunk_no") + 1) * F.col("sample_rate"), F.col("start") + F.size("samples"))
    pieces = b.select("clip_id", "chunk_no", "block_no", "sample_rate",
                      F.slice("samples", (lo - F.col("start") + 1).cast("int"), (hi - lo).cast("int")).alias("part"))
    ch = pieces.groupBy("clip_id", "chunk_no").agg(
        F.array_sort(F.collect_list(F.struct("block_no", "part"))).alias("_p"), F.first("sample_rate").alias("sample_rate"))
    samples = F.flatten(F.transform("_p", lambda p: p["part"]))
    return ch.select(
        "clip_id", F.col("chunk_no").cast("int").alias("chunk_no"),
        F.format_string("chunk_%04d.wav", F.col("chunk_no").cast("int")).alias("name"),
        (F.col("chunk_no") * F.col("sample_rate")).cast("long").alias("start_sample"),
        F.size(samples).cast("int").alias("n_samples"), samples.alias("samples"), "sample_rate",
    )


def chunks(spark: SparkSession, base: str) -> DataFrame:
    out = chunk_table(spark, base).drop("sample_rate")
    path = job_dir(spark, "audio_chunks", fresh=True)
    out.write.mode("overwrite").partitionBy("clip_id").parquet(path)
    return spark.read.schema(out.schema).parquet(path).select("clip_id", "chunk_no", "name", "start_sample", "n_samples", "samples")


RUNS = T.ArrayType(T.StructType([T.StructField("s", T.LongType()), T.StructField("e", T.LongType())]))


def _quiet_runs(samples: pd.Series, start: pd.Series) -> pd.Series:
    out = []
    for arr, s0 in zip(samples, start):
        q = np.abs(np.asarray(arr, dtype=np.float64)) < QUIET
        if not q.any():
            out.append([])
            continue
        d = np.diff(np.concatenate([[0], q.astype(np.int8), [0]]))
        st = np.nonzero(d == 1)[0]
        en = np.nonzero(d == -1)[0]
        out.append([{"s": int(a + s0), "e": int(b + s0)} for a, b in zip(st, en)])
    return pd.Series(out)


def split_silence(spark: SparkSession, base: str) -> DataFrame:
    """Pieces between interior quiet runs of exactly `sample_rate` samples (runs removed).

    Quiet runs are found per block (numpy on Arrow batches), then runs that continue across a
    block edge are merged by gaps-and-islands over the run rows of the clip.
    """
    from pyspark.sql.functions import pandas_udf

    runs_udf = pandas_udf(_quiet_runs, RUNS)
    b = blocks(spark, base)
    runs = b.select("clip_id", F.explode(runs_udf("samples", "start")).alias("r")).select("clip_id", "r.s", "r.e")
    w = Window.partitionBy("clip_id").orderBy("s")
    runs = runs.withColumn("_new", F.when(F.lag("e").over(w) == F.col("s"), 0).otherwise(1))
    runs = runs.withColumn("_g", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    merged = runs.groupBy("clip_id", "_g").agg(F.min("s").alias("s"), F.max("e").alias("e"))
    info = files(spark, base).select("clip_id", "sample_rate").join(
        b.groupBy("clip_id").agg(F.sum(F.size("samples")).cast("long").alias("n")), "clip_id")
    cuts = merged.join(info, "clip_id").where(
        ((F.col("e") - F.col("s")) == F.col("sample_rate")) & (F.col("s") > 0) & (F.col("e") < F.col("n")))
    # Piece boundaries: 0, each cut's start/end, and the clip end.
    bounds = cuts.select("clip_id", F.col("s").alias("cut_s"), F.col("e").alias("cut_e"))
    wc = Window.partitionBy("clip_id").orderBy("cut_s")
    ends = bounds.select("clip_id", F.coalesce(F.lag("cut_e").over(wc), F.lit(0)).alias("start_sample"), F.col("cut_s").alias("end_sample"))
    last = info.join(bounds.groupBy("clip_id").agg(F.max("cut_e").alias("m")), "clip_id", "left").select(
        "clip_id", F.coalesce("m", F.lit(0)).alias("start_sample"), F.col("n").alias("end_sample"))
    pieces = ends.unionByName(last).where(F.col("end_sample") > F.col("start_sample"))
    wp = Window.partitionBy("clip_id").orderBy("start_sample")
    return pieces.select("clip_id", (F.row_number().over(wp) - 1).cast("int").alias("piece_no"),
                         F.col("start_sample").cast("long"), F.col("end_sample").cast("long"))


def segments_labelled(spark: SparkSession, base: str) -> DataFrame:
    """Label each one-second segment of annotated clips with the first annotation (file order)
    whose closed interval holds its midpoint. Annotations are keyed by the whole seconds they
    cover, so the range join is an equi-join on (clip, second)."""
    ann = read_table(spark, base, "audio_annotations").dropDuplicates(["clip_id", "ann_pos"])
    ann = ann.where(F.col("start_time") <= F.col("end_time"))
    ch = chunk_table(spark, base).join(ann.select("clip_id").distinct(), "clip_id", "left_semi")
    seg = ch.select("clip_id", "chunk_no", ((F.col("start_sample") + F.col("n_samples") / 2) / F.col("sample_rate")).alias("mid"))
    keyed = ann.select("clip_id", "ann_pos", "start_time", "end_time", "label",
                       F.explode(F.sequence(F.floor("start_time").cast("long"), F.floor("end_time").cast("long"))).alias("sec"))
    j = seg.withColumn("sec", F.floor("mid").cast("long")).join(keyed, ["clip_id", "sec"], "left").where(
        F.col("ann_pos").isNull() | ((F.col("start_time") <= F.col("mid")) & (F.col("mid") <= F.col("end_time"))))
    best = j.groupBy("clip_id", "chunk_no", "mid").agg(F.min_by(F.struct("label"), F.col("ann_pos")).alias("b"))
    out = seg.join(best.select("clip_id", "chunk_no", F.col("b.label").alias("label")), ["clip_id", "chunk_no"], "left")
    return out.select("clip_id", "chunk_no", "mid", "label")


def _frame_rms(samples):
    """Mean frame RMS of one segment: frames every 512 samples, 2048 wide, centred, zero padded."""
    n = F.size(samples)
    idx = F.sequence(F.lit(0), F.floor(n / HOP).cast("int"))

    def rms(t):
        a = F.greatest(t * HOP - FRAME // 2, F.lit(0))
        b = F.least(t * HOP + FRAME // 2, n)
        seg = F.slice(samples, a + 1, F.greatest(b - a, F.lit(0)))
        return F.sqrt(F.aggregate(seg, F.lit(0.0), lambda acc, v: acc + v * v) / FRAME)

    vals = F.transform(idx, rms)
    return F.aggregate(vals, F.lit(0.0), lambda acc, v: acc + v) / F.size(vals)


def drop_silent(spark: SparkSession, base: str) -> DataFrame:
    ch = chunk_table(spark, base).select("clip_id", "chunk_no", _frame_rms(F.col("samples")).alias("rms_mean"))
    ch = ch.persist()
    # Segments per clip are few (one per second), so an exact per-clip percentile is bounded.
    p10 = ch.groupBy("clip_id").agg(F.percentile("rms_mean", 0.1).alias("p10"))
    return ch.join(p10, "clip_id").select("clip_id", "chunk_no", "rms_mean", (F.col("rms_mean") > F.col("p10")).alias("keep"))


def class_histogram(spark: SparkSession, base: str) -> DataFrame:
    st = clip_stats(spark, base).join(files(spark, base).select("clip_id", "label").where(F.col("label").isNotNull()), "clip_id")
    h = stats.histogram(st, "mean_abs", 20, by="label")
    return h.select("label", "bin", "lower", "upper", "count", (F.col("count") / (F.col("n") * F.col("w"))).alias("density"))


def stft_magnitudes(spark: SparkSession, base: str) -> DataFrame:
    return spectral.stft_frames(blocks(spark, base), FRAME, HOP)


def stft_db(spark: SparkSession, base: str) -> DataFrame:
    m = stft_magnitudes(spark, base).persist()
    peak = m.groupBy("clip_id").agg(F.max(F.array_max("mag")).alias("M"))
    ref = F.lit(20.0) * F.log10(F.greatest(F.col("M"), F.lit(1e-10)))
    db = F.transform("mag", lambda v: F.greatest(F.lit(20.0) * F.log10(F.greatest(v.cast("double"), F.lit(1e-10))) - ref, F.lit(-80.0)).cast("float"))
    return m.join(peak, "clip_id").select("clip_id", F.col("frame_no").cast("int"), db.alias("bands"))


# Reference SQL (DuckDB)

CORPUS_INDEX_SQL = """
WITH f AS (SELECT clip_id, string_split(path, '/') AS p, sample_rate, n_samples FROM audio_files WHERE lower(path) LIKE '%.wav'),
g AS (SELECT clip_id, p[2] AS split, p[3] AS folder_class, sample_rate, n_samples / sample_rate AS duration FROM f WHERE len(p) = 4 AND p[1] = 'clips'),
l AS (SELECT folder_class, CAST(row_number() OVER (ORDER BY folder_class COLLATE "C") - 1 AS INTEGER) AS label_id FROM (SELECT DISTINCT folder_class FROM g))
SELECT clip_id, split, folder_class, label_id, sample_rate, duration FROM g JOIN l USING (folder_class)
"""

CLIP_STATS_SQL = """
WITH b AS (SELECT DISTINCT ON (clip_id, block_no) clip_id, block_no, samples FROM audio_blocks),
s AS (SELECT clip_id, unnest(samples)::DOUBLE AS v FROM b),
g AS (SELECT clip_id, count(*) AS n, avg(abs(v)) AS mean_abs, stddev_pop(v) AS std, max(v) AS max_value FROM s GROUP BY clip_id)
SELECT f.clip_id, coalesce(g.n, 0) / f.sample_rate AS duration, g.mean_abs, g.std, g.max_value
FROM audio_files f LEFT JOIN g ON g.clip_id = f.clip_id
"""
