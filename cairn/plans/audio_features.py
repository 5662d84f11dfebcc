"""Audio features: resampling to one rate, mel spectrograms, MFCCs with deltas, and the per-clip
spectral summary (MFCC, chroma, centroid, bandwidth, roll-off) used by the audio classifiers.

Frames come from `cairn.operators.spectral` (blocks with neighbour context, numpy per Arrow
batch). Steps that need a clip-wide value (the loudest bin, frame neighbours for deltas, the
per-clip mean and std) are grouped aggregates or window functions partitioned by clip, never a
gathered clip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.operators import spectral
from cairn.plans.audio import blocks, files

COMMON_RATE = 16_000
N_MELS = 128


def clip_blocks(spark: SparkSession, base: str, clips: DataFrame | None = None) -> DataFrame:
    """Blocks with the clip's sample rate; only those of `clips` (a clip_id table) when given."""
    f = files(spark, base).select("clip_id", "sample_rate")
    if clips is not None:
        f = f.join(clips.select("clip_id").distinct(), "clip_id", "left_semi")
    return blocks(spark, base).join(f, "clip_id")


def resample(spark: SparkSession, base: str, rate: int = COMMON_RATE) -> DataFrame:
    """Every clip at `rate` samples per second (Kaiser-windowed sinc, anti-aliased when the rate
    drops), one row per block: (clip_id, block_no, start_sample, n_samples, samples, sample_rate)."""
    r = spectral.resample_blocks(clip_blocks(spark, base), rate)
    return r.select("clip_id", "block_no", F.col("start").alias("start_sample"),
                    F.size("samples").cast("long").alias("n_samples"), "samples", "sample_rate")


def mel_spectrogram(spark: SparkSession, base: str, n_mels: int = 20, frame: int = 2048, hop: int = 512) -> DataFrame:
    """Mel power per frame in dB relative to the clip's loudest mel bin, floored 80 dB below it,
    each clip at its own rate: (clip_id, frame_no, mel_db array<float> of n_mels)."""
    feats = spectral.frame_features(clip_blocks(spark, base), None, frame, hop, n_mels).select("clip_id", "frame_no", "logmel", "loudest").persist()
    top = feats.groupBy("clip_id").agg(F.max("loudest").alias("top"))
    db = F.transform("logmel", lambda v: F.greatest(v - F.col("top"), F.lit(-spectral.TOP_DB)).cast("float"))
    return feats.join(top, "clip_id").select("clip_id", F.col("frame_no").cast("int"), db.alias("mel_db"))


def frame_table(spark: SparkSession, base: str, n_mfcc: int = 30, clips: DataFrame | None = None) -> DataFrame:
    """Per frame of every clip at the common rate: 30 MFCCs, chroma, centroid, bandwidth, roll-off."""
    feats = spectral.frame_features(clip_blocks(spark, base, clips), COMMON_RATE, n_mels=N_MELS).persist()
    top = feats.groupBy("clip_id").agg(F.max("loudest").alias("top"))
    withtop = feats.join(top, "clip_id")
    return spectral.cepstra(withtop, "logmel", "top", n_mfcc).drop("logmel", "loudest", "top")


def mfcc_features(spark: SparkSession, base: str) -> DataFrame:
    """Per clip: mean of the first 20 MFCCs, and mean and std of 30 MFCCs, their deltas and
    second deltas (180 values: mfcc mean, mfcc std, delta mean, delta std, delta2 mean, delta2 std)."""
    ft = frame_table(spark, base).select("clip_id", "frame_no", "mfcc")
    d1 = spectral.deltas(ft, "clip_id", "frame_no", "mfcc", "d1")
    d2 = spectral.deltas(d1, "clip_id", "frame_no", "d1", "d2")
    both = spectral.array_mean_std(d2.select("clip_id", F.concat("mfcc", "d1", "d2").alias("v")), "clip_id", "v")
    stats = F.concat(*[F.slice(c, at, 30) for at in (1, 31, 61) for c in ("mean", "std")])
    return both.select("clip_id", F.slice("mean", 1, 20).alias("mfcc20_mean"), stats.alias("mfcc30_stats"))


SPECTRAL_NAMES = (
    [f"mfcc{i}_mean" for i in range(13)] + [f"mfcc{i}_std" for i in range(13)]
    + [f"chroma{i}_mean" for i in range(12)] + [f"chroma{i}_std" for i in range(12)]
    + ["centroid_mean", "centroid_std", "bandwidth_mean", "bandwidth_std", "rolloff_mean", "rolloff_std"]
)


def spectral_summary(frames: DataFrame) -> DataFrame:
    """(clip_id, features array<double> of 56) from a frame table, in SPECTRAL_NAMES order."""
    values = F.concat(F.slice("mfcc", 1, 13), "chroma", F.array("centroid", "bandwidth", "rolloff"))
    both = spectral.array_mean_std(frames.select("clip_id", values.alias("v")), "clip_id", "v")
    parts = [F.slice(c, at, n) for at, n in ((1, 13), (14, 12), (26, 1), (27, 1), (28, 1)) for c in ("mean", "std")]
    return both.select("clip_id", F.concat(*parts).alias("features"))


def spectral_features(spark: SparkSession, base: str, clips: DataFrame | None = None) -> DataFrame:
    """Per clip 56 values: mean and std of 13 MFCCs and 12 chroma bins, and of the spectral
    centroid, bandwidth and roll-off, at the common rate."""
    return spectral_summary(frame_table(spark, base, clips=clips))


def midpoint_threshold(spark: SparkSession, base: str) -> DataFrame:
    """Cat or dog by the first MFCC: the threshold is halfway between the two class means over
    train clips, and a clip goes to the class whose mean lies on its side."""
    m = mfcc_features(spark, base).select("clip_id", F.col("mfcc20_mean")[0].alias("mfcc1"))
    f = files(spark, base).select("clip_id", "split", "label")
    rows = f.join(m, "clip_id")
    # Two class means: one small aggregate, read back as literals.
    mr = rows.where((F.col("split") == "train") & F.col("label").isin("cat", "dog")).groupBy().agg(
        F.avg(F.when(F.col("label") == "cat", F.col("mfcc1"))).alias("cat_mean"),
        F.avg(F.when(F.col("label") == "dog", F.col("mfcc1"))).alias("dog_mean")).first()
    cat, dog = mr["cat_mean"], mr["dog_mean"]
    if cat is None or dog is None:
        thr, pred = F.lit(None).cast("double"), F.lit(None).cast("string")
    else:
        thr = F.lit((cat + dog) / 2.0)
        pred = F.when((F.col("mfcc1") > thr) == F.lit(dog > cat), F.lit("dog")).otherwise(F.lit("cat"))
    return rows.select("clip_id", "split", "label", "mfcc1", thr.alias("threshold"), pred.alias("prediction"))


# ----------------------------------------------------------------------------------------------
# Onset segments: positive mel-spectral flux, peaks above a local mean, backtracked to the
# preceding minimum of the envelope; segments run from one onset to the next.
# ----------------------------------------------------------------------------------------------

ONSET_HOP = 512
ONSET_DELTA = 0.07
MIN_SEGMENT_S = 0.2


def onset_envelope(spark: SparkSession, base: str, clips: DataFrame | None = None) -> DataFrame:
    """(clip_id, frame_no, env): mean over 128 mel bands of the rise in dB (relative to the
    clip's loudest bin, floored 80 dB below) from the previous frame, scaled to 0..1 per clip."""
    lm = spectral.frame_features(clip_blocks(spark, base, clips), COMMON_RATE, hop=ONSET_HOP, n_mels=N_MELS).select(
        "clip_id", "frame_no", F.col("logmel").alias("lm"), "loudest").persist()
    top = lm.groupBy("clip_id").agg(F.max("loudest").alias("top"))
    db = lm.join(top, "clip_id").select(
        "clip_id", "frame_no", F.transform("lm", lambda v: F.greatest(v - F.col("top"), F.lit(-spectral.TOP_DB))).alias("db"))
    w = Window.partitionBy("clip_id").orderBy("frame_no")
    prev = F.lag("db").over(w)
    rise = F.zip_with("db", prev, lambda a, b: F.greatest(a - b, F.lit(0.0)))
    flux = F.when(prev.isNull(), F.lit(0.0)).otherwise(
        F.aggregate(rise, F.lit(0.0), lambda acc, v: acc + v) / F.size("db"))
    e = db.select("clip_id", "frame_no", flux.alias("flux"))
    span = Window.partitionBy("clip_id")
    lo, hi = F.min("flux").over(span), F.max("flux").over(span)
    return e.select("clip_id", "frame_no",
                    F.when(hi > lo, (F.col("flux") - lo) / (hi - lo)).otherwise(F.lit(0.0)).alias("env"))


def onset_segments(spark: SparkSession, base: str, clips: DataFrame | None = None) -> DataFrame:
    """Per clip, segments between its start, its onsets and its end that last at
    least 0.2 s: (clip_id, seg_no, start_s, end_s, start_sample, end_sample) at the clip's rate.

    A frame is an onset when its envelope is at least the mean of the frames 0.1 s around it plus
    0.07; each onset moves back to the latest local minimum of the envelope at or before it."""
    env = onset_envelope(spark, base, clips)
    w = Window.partitionBy("clip_id").orderBy("frame_no")
    avg_span = int(0.10 * COMMON_RATE // ONSET_HOP)
    local_mean = F.avg("env").over(w.rowsBetween(-avg_span, avg_span))
    is_min = (F.col("env") <= F.lag("env").over(w)) & (F.col("env") < F.lead("env").over(w))
    e = env.select("clip_id", "frame_no", "env", (F.col("env") >= local_mean + ONSET_DELTA).alias("peak"),
                   F.coalesce(is_min, F.lit(False)).alias("is_min"))
    last_min = F.last(F.when(F.col("is_min"), F.col("frame_no")), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, 0))
    onsets = e.select("clip_id", "peak", F.coalesce(last_min, F.lit(0)).alias("onset")).where("peak").select(
        "clip_id", "onset").distinct()
    info = files(spark, base).select("clip_id", "sample_rate", (F.col("n_samples") / F.col("sample_rate")).alias("duration"))
    ws = Window.partitionBy("clip_id").orderBy("onset")
    t = (F.col("onset") * ONSET_HOP / COMMON_RATE).cast("double")
    # The start of a clip is a cut point like any onset, so a clip without onsets is one segment.
    cuts = onsets.unionByName(info.select("clip_id", F.lit(0).cast(onsets.schema["onset"].dataType).alias("onset"))).distinct()
    seg = cuts.join(info, "clip_id").select(
        "clip_id", "sample_rate", t.alias("start_s"), F.coalesce(F.lead(t).over(ws), F.col("duration")).alias("end_s"))
    seg = seg.where((F.col("end_s") - F.col("start_s")) >= MIN_SEGMENT_S)
    return seg.select(
        "clip_id", (F.row_number().over(Window.partitionBy("clip_id").orderBy("start_s")) - 1).cast("int").alias("seg_no"),
        "start_s", "end_s", F.round(F.col("start_s") * F.col("sample_rate")).cast("long").alias("start_sample"),
        F.round(F.col("end_s") * F.col("sample_rate")).cast("long").alias("end_sample"))


# ----------------------------------------------------------------------------------------------
# Whole job: recordings to a labelled, split segment dataset with features.
# ----------------------------------------------------------------------------------------------


def media_to_dataset(spark: SparkSession, base: str) -> DataFrame:
    """Onset segments of the annotated recordings, kept when their mean frame RMS is strictly
    above the recording's 10th percentile, labelled by the first annotation (file order) whose
    interval holds the segment midpoint, split 80/20 stratified by label, with the mean of 20
    MFCCs per segment. Written as Parquet by split under the shared folder and read back.

    Frames are assigned to segments by a running window over the union of frame and segment-start
    rows of each clip (the latest start at or before the frame), so no range join is needed."""
    from cairn.operators import sampling
    from cairn.session import job_dir, read_table

    ann = read_table(spark, base, "audio_annotations").dropDuplicates(["clip_id", "ann_pos"])
    ann = ann.where(F.col("start_time") <= F.col("end_time"))
    annotated = ann.select("clip_id").distinct()
    segs = onset_segments(spark, base, annotated).join(annotated, "clip_id", "left_semi").persist()

    feats = spectral.frame_features(clip_blocks(spark, base, annotated), COMMON_RATE, n_mels=N_MELS).select(
        "clip_id", "frame_no", "rms", "logmel", "loudest").persist()
    top = feats.groupBy("clip_id").agg(F.max("loudest").alias("top"))
    frames = spectral.cepstra(feats.join(top, "clip_id"), "logmel", "top", 20).select(
        "clip_id", (F.col("frame_no") * 512.0 / COMMON_RATE).alias("t"), "rms", "mfcc")

    marks = segs.select("clip_id", F.col("start_s").alias("t"), "seg_no", "end_s",
                        F.lit(None).cast("double").alias("rms"), F.lit(None).cast("array<double>").alias("mfcc"))
    both = frames.select("clip_id", "t", F.lit(None).cast("int").alias("seg_no"), F.lit(None).cast("double").alias("end_s"),
                         "rms", "mfcc").unionByName(marks)
    w = Window.partitionBy("clip_id").orderBy("t", F.col("seg_no").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    owned = both.select("clip_id", "t", "rms", "mfcc", F.last("seg_no", ignorenulls=True).over(w).alias("seg"),
                        F.last("end_s", ignorenulls=True).over(w).alias("seg_end"))
    owned = owned.where(F.col("rms").isNotNull() & F.col("seg").isNotNull() & (F.col("t") < F.col("seg_end")))
    key = F.concat_ws("_", "clip_id", "seg").alias("segment_key")
    # Materialised once: loudness, percentiles, MFCC means and the split all read it.
    per = owned.select("clip_id", F.col("seg").alias("seg_no"), key, "rms", "mfcc").persist()
    loud = per.groupBy("clip_id", "seg_no").agg(F.avg("rms").alias("rms_mean"))
    p10 = loud.groupBy("clip_id").agg(F.percentile("rms_mean", 0.1).alias("p10"))
    kept = loud.join(p10, "clip_id").where(F.col("rms_mean") > F.col("p10")).drop("p10")
    mf = spectral.array_mean_std(per, "segment_key", "mfcc").select("segment_key", F.col("mean").alias("mfcc_mean"))

    seg = segs.join(kept, ["clip_id", "seg_no"]).withColumn("mid", (F.col("start_s") + F.col("end_s")) / 2)
    keyed = ann.select("clip_id", "ann_pos", "start_time", "end_time", "label",
                       F.explode(F.sequence(F.floor("start_time").cast("long"), F.floor("end_time").cast("long"))).alias("sec"))
    j = seg.withColumn("sec", F.floor("mid").cast("long")).join(keyed, ["clip_id", "sec"], "inner").where(
        (F.col("start_time") <= F.col("mid")) & (F.col("mid") <= F.col("end_time")) & F.col("label").isNotNull())
    lab = j.groupBy("clip_id", "seg_no").agg(F.min_by("label", "ann_pos").alias("label"))
    rows = seg.join(lab, ["clip_id", "seg_no"]).withColumn("segment_key", F.concat_ws("_", "clip_id", "seg_no")).persist()
    split = sampling.split_stratified(rows, "segment_key", "label", 0.2)
    out = split.join(mf, "segment_key").select("clip_id", "seg_no", "start_s", "end_s", "label", "split", "rms_mean", "mfcc_mean")
    path = job_dir(spark, "audio_segment_dataset", fresh=True)
    out.write.mode("overwrite").partitionBy("split").parquet(path)
    return spark.read.parquet(path).select("clip_id", "seg_no", "start_s", "end_s", "label", "split", "rms_mean", "mfcc_mean")
