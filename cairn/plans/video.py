"""Video frames: one frame per second, minute labels, per-class splits, the written dataset and
per-split evaluation of frame-class predictions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.functions.core import u
from cairn.functions.ranking import rank_within
from cairn.operators import augment as aug
from cairn.operators import images as img
from cairn.operators import metrics, sampling
from cairn.sources.sinks import append_missing, write_partitioned
from cairn.session import job_dir, read_table

FRAME_SCHEMA = T.StructType([
    T.StructField("image_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("pixels", T.ArrayType(T.ShortType())),
    T.StructField("video_id", T.LongType()),
    T.StructField("frame_t", T.DoubleType()),
])


def frames(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "image_pixels", FRAME_SCHEMA).where(F.col("video_id").isNotNull())


def frame_sample(spark: SparkSession, base: str) -> DataFrame:
    """The earliest frame of every whole second (ties by image id), numbered per video."""
    f = frames(spark, base).select("video_id", "image_id", "frame_t", F.floor("frame_t").cast("long").alias("second"))
    # Reduce to one frame per (video, second) map-side before any ordering.
    first = f.groupBy("video_id", "second").agg(F.min(F.struct("frame_t", "image_id")).alias("m"))
    kept = first.select("video_id", "second", F.col("m.frame_t").alias("frame_t"), F.col("m.image_id").alias("image_id"))
    ranked = rank_within(kept, ["video_id"], [F.col("frame_t"), F.col("image_id")], "frame_no")
    return ranked.select("video_id", F.col("frame_no").cast("int").alias("frame_no"), "image_id", "second")


def frame_labels(spark: SparkSession, base: str, start_minute: int = 10, start_second: int = 0) -> DataFrame:
    s = frame_sample(spark, base)
    minute = F.lit(start_minute) + F.floor((F.lit(start_second) + F.col("frame_no")) / 60).cast("int")
    return s.select("video_id", "frame_no", "image_id", F.format_string("%02d", minute).alias("cls"))


def class_split(spark: SparkSession, base: str) -> DataFrame:
    lab = frame_labels(spark, base).select("image_id", "video_id", "cls")
    return sampling.split_per_class_min(lab, "image_id", ["video_id", "cls"]).select("image_id", "video_id", "cls", "split")


def frames_dataset(spark: SparkSession, base: str) -> DataFrame:
    """Kept frames with class, split and pixels, written by split and class (replacing an earlier
    layout), plus a table of frames and classes per split."""
    lab = frame_labels(spark, base).select("image_id", "frame_no")
    sp = class_split(spark, base)
    px = frames(spark, base).select("image_id", "height", "width", "channels", "pixels")
    rows = sp.join(lab, "image_id").join(px, "image_id").select(
        "image_id", "video_id", "frame_no", "cls", "split", "height", "width", "channels", "pixels"
    )
    root = job_dir(spark, "video_frames_dataset", base=base)
    write_partitioned(rows, f"{root}/frames", ["split", "cls"])
    # Read back with the written schema: partition folders would otherwise be typed by guess.
    out = spark.read.schema(rows.schema).parquet(f"{root}/frames")
    out.groupBy("split").agg(F.count(F.lit(1)).alias("n_frames"), F.count_distinct("cls").alias("n_classes")).write.mode(
        "overwrite").parquet(f"{root}/split_counts")
    return out.select("image_id", "video_id", "frame_no", "cls", "split", "height", "width", "channels", "pixels")


def augment_dataset(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Every split frame as it is, and each train frame also in grey and with shifted colours, both with three black squares.

    The dataset is laid out by split and class; a rerun makes only the variants that are missing.
    """
    px = frames(spark, base).select("image_id", "height", "width", "channels", "pixels")
    rows = class_split(spark, base).select("image_id", "split", "cls").join(px, "image_id")
    kinds = F.when(F.col("split") == "train", F.array(*map(F.lit, ["original", "gray_cut", "color_cut"]))).otherwise(F.array(F.lit("original")))
    rows = rows.withColumn("variant", F.explode(kinds))
    shifted = F.col("variant") == "color_cut"
    factors = ["brightness", "contrast", "saturation"]
    rows = rows.withColumns({f: F.when(shifted, 0.85 + 0.3 * u("image_id", F.lit(f), seed=seed)) for f in factors})

    def one(p, h, w, c, variant, brightness, contrast, saturation, key):
        v, squares = aug.to_rgb(img.picture(p, h, w, c)), []
        if variant != "original":
            v = aug.gray(v) if variant == "gray_cut" else aug.jitter(v, brightness, contrast, saturation)
            v, squares = aug.cut_squares(v, np.random.default_rng([seed, key & 0xFFFFFFFFFFFFFFFF]))
        return {"squares": [dict(zip(("x", "y", "side"), s)) for s in squares], "pixels": v.astype(np.int16).ravel()}

    made = img.per_picture(one, "struct<squares:array<struct<x:int,y:int,side:int>>,pixels:array<smallint>>",
                           *[F.col(c) for c in ("pixels", "height", "width", "channels", "variant")],
                           *[F.coalesce(f, F.lit(1.0)) for f in factors], F.xxhash64("image_id", "variant"))
    out = rows.withColumn("made", made).select("image_id", "variant", "split", "cls", "height", "width", *factors, "made.squares", "made.pixels")
    path = job_dir(spark, "video_augment", base=base)
    return append_missing(out, path, ["image_id", "variant"], ["split", "cls"]).select(*out.columns)


def model_compare(spark: SparkSession, base: str) -> DataFrame:
    sp = class_split(spark, base)
    pred = F.when(u("image_id") >= 0.25, F.col("cls")).otherwise(F.format_string("%02d", F.col("cls").cast("int") + 1))
    p = sp.withColumn("pred", pred)
    classes = sp.select("split", F.col("cls").alias("pred")).distinct()
    sizes = sp.groupBy("split").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("cls").alias("k"))
    kept = p.join(classes, ["split", "pred"], "left_semi")
    res = None
    for s in [r["split"] for r in sizes.collect()]:
        m = metrics.classification_metrics(kept.where(F.col("split") == s), "cls", "pred").select(
            F.lit(s).alias("split"), F.col("n").cast("long").alias("n_scored"), "accuracy", "f1_macro", "f1_weighted"
        )
        res = m if res is None else res.unionByName(m)
    out = sizes.join(res, "split", "left")
    return out.select("split", F.col("n").cast("long"), F.col("k").cast("long"),
                      F.coalesce("n_scored", F.lit(0)).cast("long").alias("n_scored"), "accuracy", "f1_macro", "f1_weighted")


# Reference SQL (DuckDB)

FRAME_SAMPLE_SQL = """
WITH f AS (SELECT video_id, image_id, frame_t, CAST(floor(frame_t) AS BIGINT) AS second FROM image_pixels WHERE video_id IS NOT NULL),
k AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY video_id, second ORDER BY frame_t, image_id) = 1)
SELECT video_id, CAST(row_number() OVER (PARTITION BY video_id ORDER BY frame_t, image_id) - 1 AS INTEGER) AS frame_no, image_id, second FROM k
"""

FRAME_LABELS_SQL = "WITH s AS (" + FRAME_SAMPLE_SQL + """)
SELECT video_id, frame_no, image_id, printf('%02d', 10 + (0 + frame_no) // 60) AS cls FROM s
"""

CLASS_SPLIT_SQL = "WITH l AS (" + FRAME_LABELS_SQL + """),
r AS (SELECT *, row_number() OVER (PARTITION BY video_id, cls ORDER BY (('0x' || substr(md5('42:' || image_id), 1, 8))::UBIGINT / 4294967296.0), image_id) - 1 AS rk,
             count(*) OVER (PARTITION BY video_id, cls) AS n FROM l),
q AS (SELECT *, greatest(1, round_even(0.8 * n, 0)) AS t0, greatest(1, round_even(0.1 * n, 0)) AS v0 FROM r),
q2 AS (SELECT *, CASE WHEN t0 + v0 > n - 1 THEN greatest(1, n - 1 - t0) ELSE v0 END AS v1 FROM q),
q3 AS (SELECT *, CASE WHEN t0 + v0 > n - 1 AND t0 + v1 > n - 1 THEN n - 1 - v1 ELSE t0 END AS t1 FROM q2),
q4 AS (SELECT *, CASE WHEN n <= 2 THEN 1 ELSE t1 END AS t, CASE WHEN n = 1 THEN 0 WHEN n = 2 THEN 1 ELSE v1 END AS v FROM q3)
SELECT image_id, video_id, cls, CASE WHEN rk < t THEN 'train' WHEN rk < t + v THEN 'val' ELSE 'test' END AS split FROM q4
"""
