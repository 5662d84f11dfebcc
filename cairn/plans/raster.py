"""Satellite tiles held as one row per band: catalog, spectral indices, true-colour stretch,
channel statistics, the normalised 15-channel stack, padding and a tile classifier.

Bands of a tile are brought side by side with a pivot on the 13 known band names (explicit
values, so no extra pass to find them); per-pixel work is then array arithmetic in the row.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.operators import augment as aug
from cairn.operators import metrics, models, prep
from cairn.operators.images import per_picture
from cairn.sources.artifacts import ArtifactStore
from cairn.session import read_table

# The 13 band names of a tile, in channel order.
BANDS = ["B01", "B02", "B03", "B04", "B05", "B06", "B07", "B08", "B8A", "B09", "B10", "B11", "B12"]
CHANNELS = BANDS + ["ndvi", "ndmi"]
EPS = 1e-6


def bands(spark: SparkSession, base: str) -> DataFrame:
    """Band rows, one for each tile and band."""
    return read_table(spark, base, "raster_bands")


def wide(spark: SparkSession, base: str) -> DataFrame:
    """One row per tile with a struct(height, width, pixels) column per band (null if absent)."""
    b = bands(spark, base)
    meta = b.groupBy("tile_id").agg(F.first("split").alias("split"), F.first("class_id").alias("class_id"))
    piv = b.groupBy("tile_id").pivot("band", BANDS).agg(F.first(F.struct("height", "width", "pixels")))
    return piv.join(meta, "tile_id")


def _same_shape(names: list[str]) -> Column:
    cond = F.lit(True)
    for n in names:
        cond = cond & F.col(n).isNotNull()
    for n in names[1:]:
        cond = cond & (F.col(f"{n}.height") == F.col(f"{names[0]}.height")) & (F.col(f"{n}.width") == F.col(f"{names[0]}.width"))
    return cond


def _nd(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: (x - y) / (x + y + F.lit(EPS)))


def catalog(spark: SparkSession, base: str) -> DataFrame:
    b = bands(spark, base)
    per = b.groupBy("tile_id").agg(
        F.first("split").alias("split"), F.first("class_id").alias("class_id"),
        F.count_distinct("band").cast("int").alias("n_bands"),
        F.array_sort(F.array_except(F.array(*[F.lit(x) for x in BANDS]), F.collect_set("band"))).alias("missing"),
        F.max(F.when(F.col("band") == "B04", F.col("height"))).alias("height"),
        F.max(F.when(F.col("band") == "B04", F.col("width"))).alias("width"),
        F.count_distinct(F.struct("height", "width")).alias("_shapes"),
        F.sum(F.size(F.filter("pixels", lambda v: F.isnan(v)))).cast("long").alias("n_nan"),
    )
    complete = (F.col("n_bands") == 13) & (F.col("_shapes") == 1) & (F.size("missing") == 0)
    return per.select("tile_id", "split", "class_id", "n_bands", "missing", "height", "width", complete.alias("complete"), "n_nan")


def _median(arr: Column) -> Column:
    s = F.array_sort(arr)
    n = F.size(s)
    mid_lo = F.element_at(s, ((n - 1) / 2).cast("int") + 1)
    mid_hi = F.element_at(s, (n / 2).cast("int") + 1)
    return F.when(n > 0, (mid_lo.cast("double") + mid_hi.cast("double")) / 2)


def _mean(arr: Column) -> Column:
    return F.when(F.size(arr) > 0, F.aggregate(arr, F.lit(0.0), lambda a, v: a + v) / F.size(arr))


def indices_summary(spark: SparkSession, base: str) -> DataFrame:
    w = wide(spark, base).where(_same_shape(["B04", "B08", "B11", "B12"]))
    quad = F.arrays_zip(F.col("B04.pixels").alias("r"), F.col("B08.pixels").alias("n"), F.col("B11.pixels").alias("s1"), F.col("B12.pixels").alias("s2"))
    ok = F.filter(quad, lambda p: ~(F.isnan(p["r"]) | F.isnan(p["n"]) | F.isnan(p["s1"]) | F.isnan(p["s2"])))
    w = w.withColumn("_p", ok)

    def idx(f):
        return F.transform("_p", lambda p: f(p).cast("double"))

    eps = F.lit(EPS)
    series = {
        "ndvi": idx(lambda p: (p["n"] - p["r"]) / (p["n"] + p["r"] + eps)),
        "ndmi11": idx(lambda p: (p["n"] - p["s1"]) / (p["n"] + p["s1"] + eps)),
        "ndmi12": idx(lambda p: (p["n"] - p["s2"]) / (p["n"] + p["s2"] + eps)),
        "moisture": idx(lambda p: (p["s1"] - p["n"]) / (p["s1"] + p["n"] + eps)),
    }
    w = w.withColumns({f"_{k}": v for k, v in series.items()})
    cols = []
    for k in series:
        cols += [_mean(F.col(f"_{k}")).alias(f"{k}_mean"), _median(F.col(f"_{k}")).alias(f"{k}_median")]
    return w.select("tile_id", *cols)


def _percentile(sorted_arr: Column, q: float) -> Column:
    n = F.size(sorted_arr)
    x = (n - 1) * q
    lo = F.floor(x).cast("int")
    hi = F.ceil(x).cast("int")
    vlo = F.element_at(sorted_arr, lo + 1).cast("double")
    vhi = F.element_at(sorted_arr, hi + 1).cast("double")
    return vlo + (x - lo) * (vhi - vlo)


def rgb_stretch(spark: SparkSession, base: str) -> DataFrame:
    w = wide(spark, base).where(_same_shape(["B04", "B03", "B02"]))
    allv = F.array_sort(F.filter(F.concat("B04.pixels", "B03.pixels", "B02.pixels"), lambda v: ~F.isnan(v)))
    w = w.withColumn("_s", allv).withColumn("p2", _percentile(F.col("_s"), 0.02)).withColumn("p98", _percentile(F.col("_s"), 0.98))

    def st(v):
        return F.when(F.isnan(v), F.lit(float("nan"))).otherwise(
            F.least(F.greatest((v - F.col("p2")) / (F.col("p98") - F.col("p2") + F.lit(EPS)), F.lit(0.0)), F.lit(1.0)))

    trip = F.arrays_zip(F.col("B04.pixels").alias("r"), F.col("B03.pixels").alias("g"), F.col("B02.pixels").alias("b"))
    rgb = F.flatten(F.transform(trip, lambda p: F.array(st(p["r"].cast("double")), st(p["g"].cast("double")), st(p["b"].cast("double")))))
    return w.select("tile_id", F.col("B04.height").alias("height"), F.col("B04.width").alias("width"), "p2", "p98", rgb.alias("rgb"))


def _complete_channels(spark: SparkSession, base: str) -> DataFrame:
    """Complete tiles with 15 channel arrays: the 13 bands, NDVI and NDMI per pixel."""
    cat = catalog(spark, base).where("complete").select("tile_id")
    w = wide(spark, base).join(cat, "tile_id")
    chans = {b: F.col(f"{b}.pixels") for b in BANDS}
    chans["ndvi"] = _nd(F.col("B08.pixels"), F.col("B04.pixels"))
    chans["ndmi"] = _nd(F.col("B08.pixels"), F.col("B11.pixels"))
    return w.select("tile_id", "split", "class_id", F.col("B04.height").alias("height"), F.col("B04.width").alias("width"),
                    *[v.alias(f"c_{k}") for k, v in chans.items()])


def channel_stats_table(spark: SparkSession, base: str) -> DataFrame:
    t = _complete_channels(spark, base).where(F.col("split") == "train")
    per = []
    for i, c in enumerate(CHANNELS):
        ok = F.filter(f"c_{c}", lambda v: ~F.isnan(v))
        per.append(F.struct(
            F.lit(i).alias("channel_no"), F.lit(c).alias("channel"),
            _mean(F.transform(ok, lambda v: v.cast("double"))).alias("m1"),
            _mean(F.transform(ok, lambda v: v.cast("double") * v.cast("double"))).alias("m2"),
        ))
    long = t.select(F.explode(F.array(*per)).alias("s")).select("s.*")
    g = long.groupBy("channel_no", "channel").agg(F.avg("m1").alias("mean"), F.avg("m2").alias("m2"))
    return g.select(F.col("channel_no").cast("int"), "channel", "mean",
                    F.sqrt(F.greatest(F.col("m2") - F.col("mean") ** 2, F.lit(EPS))).alias("std"))


def channel_stats(spark: SparkSession, base: str) -> DataFrame:
    st = channel_stats_table(spark, base)
    rows = st.orderBy("channel_no").collect()
    ArtifactStore.for_session(spark, base).save(
        "raster_channel_stats", params={r["channel"]: [r["mean"], r["std"]] for r in rows}, tables={"stats": st})
    return st


def normalized_stack(spark: SparkSession, base: str) -> DataFrame:
    st = {r["channel"]: (r["mean"], r["std"]) for r in channel_stats_table(spark, base).collect()}
    t = _complete_channels(spark, base)
    def zscore(m, s):
        return lambda v: ((v.cast("double") - F.lit(m)) / F.lit(s)).cast("float")

    parts = [F.transform(f"c_{c}", zscore(*st[c])) for c in CHANNELS]
    return t.select("tile_id", "split", "class_id", "height", "width", F.concat(*parts).alias("values"))


def pad(spark: SparkSession, base: str) -> DataFrame:
    b1 = bands(spark, base).where(F.col("band") == "B01").select("tile_id", F.col("height").alias("_h"), F.col("width").alias("_w"), "pixels")
    mx = b1.agg(F.max("_h").alias("H"), F.max("_w").alias("W")).first()
    H, W = int(mx["H"]), int(mx["W"])

    def val(i):
        r = (i / W).cast("int")
        c = i % W
        inside = (r < F.col("_h")) & (c < F.col("_w"))
        return F.when(inside, F.get("pixels", (r * F.col("_w") + c).cast("int"))).otherwise(F.lit(0.0).cast("float"))

    # Input sizes keep their own names: an output alias `width` would shadow them in this select.
    return b1.select("tile_id", F.lit(H).alias("height"), F.lit(W).alias("width"),
                     F.transform(F.sequence(F.lit(0), F.lit(H * W - 1)), val).alias("pixels"))


#: Flips (left-right, top-bottom), angle in degrees and scale of each variant.
VARIANTS = [(True, False, 0.0, 1.0), (False, True, 0.0, 1.0), (True, True, 0.0, 1.0), (False, False, 30.0, 1.0), (False, False, -15.0, 1.5)]


def augment_tiles(spark: SparkSession, base: str, variants: list[tuple[bool, bool, float, float]] = VARIANTS) -> DataFrame:
    """Variants of every padded raster: flipped, then turned on the same canvas, then scaled."""
    def one(p, h, w, number):
        left_right, top_bottom, angle, scale = variants[number]
        v = aug.flip(np.asarray(p).reshape(h, w), left_right, top_bottom)
        v = aug.rotate(v, angle) if angle else v
        v = aug.resize(v, int(h * scale), int(w * scale)) if scale != 1 else v
        return {"height": v.shape[0], "width": v.shape[1], "pixels": v.astype(np.float32).ravel()}

    rows = pad(spark, base).withColumn("variant", F.explode(F.sequence(F.lit(0), F.lit(len(variants) - 1))))
    made = per_picture(one, "struct<height:int,width:int,pixels:array<float>>", *[F.col(c) for c in ("pixels", "height", "width", "variant")])
    return rows.select("tile_id", "variant", made.alias("v")).select("tile_id", "variant", "v.*")


def tile_classifier(spark: SparkSession, base: str) -> DataFrame:
    s = normalized_stack(spark, base)
    n = F.col("height") * F.col("width")
    feats = []
    for i, c in enumerate(CHANNELS):
        seg = F.slice("values", (n * i + 1).cast("int"), n.cast("int"))
        feats.append(_mean(F.transform(F.filter(seg, lambda v: ~F.isnan(v)), lambda v: v.cast("double"))).alias(f"m_{c}"))
    rows = s.select("tile_id", "split", "class_id", *feats).fillna(0.0).persist()
    names = [f"m_{c}" for c in CHANNELS]
    labels = rows.select("class_id").distinct().withColumn("label", (F.dense_rank().over(Window.orderBy("class_id")) - 1).cast("double"))
    rows = rows.join(F.broadcast(labels), "class_id")
    data = models.assemble(rows, names)
    train = data.where(F.col("split") == "train")
    lr = models.classifier("logistic", "label", C=1.0, n_rows=train.count()).fit(train)
    out = []
    for sp in ("valid", "test"):
        p = lr.transform(data.where(F.col("split") == sp))
        m = metrics.classification_metrics(p, "label", "prediction").first()
        out.append((sp, int(m["n"] or 0), m["accuracy"], m["f1_macro"]))
    return spark.createDataFrame(out, "split string, n bigint, accuracy double, f1_macro double")


# Reference SQL (DuckDB)

PAD_SQL = """
WITH b AS (SELECT DISTINCT ON (tile_id) tile_id, height AS h0, width AS w0, pixels AS px FROM raster_bands WHERE band = 'B01'),
m AS (SELECT max(h0) AS H, max(w0) AS W FROM b)
SELECT tile_id, H AS height, W AS width,
  list_transform(range(0, H * W), lambda i: CASE WHEN i // W < h0 AND i % W < w0
                                            THEN px[(i // W) * w0 + i % W + 1] ELSE 0::FLOAT END) AS pixels
FROM b, m
"""
