"""Operator edge cases on small rows built here."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cairn.functions.core import LIMITS, exceeds_any, u
from cairn.functions.ranking import bucket_of, global_rank, quantile_map, rank_within
from cairn.operators import geo, metrics, prep, sampling, stats


def test_impute_median_fills_gap(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (None,), (10.0,), (20.0,)], "x double")
    out = [r.x for r in prep.impute_median(df, ["x"]).collect()]
    assert sorted(out) == [1.0, 2.0, 6.0, 10.0, 20.0]


def test_fixed_bins_are_right_closed(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 20.0, 20.5, 25.0, 70.0, 71.0, None]], "aqi double")
    got = [r.c for r in df.select(prep.bin_fixed("aqi", [0, 20, 25, 45, 70]).alias("c")).collect()]
    assert got == [None, 0, 1, 1, 3, 4, None]


def test_shape_moments_bias_corrected(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 10]], "x double")
    r = stats.shape_moments(df, ["x"]).first()
    assert r.skew == pytest.approx(1.697056, abs=1e-6)
    assert r.kurtosis == pytest.approx(3.152, abs=1e-3)


def test_standard_scale_population_std(spark):
    df = spark.createDataFrame([(1.0,), (3.0,)], "x double")
    sc = prep.standard_scale_fit(df, ["x"])
    got = sorted(r.x for r in prep.scale_with(df, sc).collect())
    assert got == [-1.0, 1.0]


def test_quantile_threshold(spark):
    df = spark.createDataFrame([(float(v),) for v in range(1, 21)], "x double")
    assert quantile_map(df, ["x"], [0.95])[("x", 0.95)] == pytest.approx(19.05)


def test_exceedance_needs_strictly_above(spark):
    row = {m: lim for m, lim in LIMITS.items()}
    df = spark.createDataFrame([row, {m: None for m in LIMITS}], ", ".join(f"{m} double" for m in LIMITS))
    assert [r.e for r in df.select(exceeds_any().alias("e")).collect()] == [False, False]


def test_split_per_class_min_sizes(spark):
    rows = []
    sizes = {"a": 1, "b": 2, "c": 3, "d": 5, "e": 25, "f": 60}
    i = 0
    for cls, n in sizes.items():
        for _ in range(n):
            rows.append((i, cls))
            i += 1
    df = spark.createDataFrame(rows, "id long, cls string")
    out = sampling.split_per_class_min(df, "id", ["cls"]).groupBy("cls", "split").count().collect()
    got = {(r.cls, r.split): r["count"] for r in out}
    expect = {"a": (1, 0, 0), "b": (1, 1, 0), "c": (1, 1, 1), "d": (3, 1, 1), "e": (20, 2, 3), "f": (48, 6, 6)}
    for cls, (t, v, s) in expect.items():
        assert (got.get((cls, "train"), 0), got.get((cls, "val"), 0), got.get((cls, "test"), 0)) == (t, v, s)


def test_global_rank_is_a_permutation_and_repeatable(spark):
    df = spark.range(5000).withColumn("g", (F.col("id") % 3).cast("int"))
    key = [u("id"), F.col("id")]
    a = global_rank(df, key, "r").select("id", "r")
    b = global_rank(df.repartition(7), key, "r").select("id", "r")
    assert a.agg(F.min("r"), F.max("r"), F.count_distinct("r")).first()[:] == (0, 4999, 5000)
    assert a.join(b, ["id", "r"]).count() == 5000
    w = rank_within(df, ["g"], key, "r")
    assert {r.g: (r.lo, r.hi) for r in w.groupBy("g").agg(F.min("r").alias("lo"), F.max("r").alias("hi")).collect()} == {
        0: (0, 1666), 1: (0, 1666), 2: (0, 1665)}


def test_stratified_split_exact_sizes(spark):
    rows = [(i, 1 if i < 70 else 2) for i in range(100)]
    df = spark.createDataFrame(rows, "id long, c int")
    out = sampling.split_stratified(df, "id", "c", 0.2).groupBy("c", "split").count().collect()
    got = {(r.c, r.split): r["count"] for r in out}
    assert got[(1, "test")] == 14 and got[(2, "test")] == 6


def test_mercator_edge(spark):
    df = spark.createDataFrame([(180.0, 0.0)], "lon double, lat double")
    r = df.select(geo.mercator_x("lon").alias("x"), geo.mercator_y("lat").alias("y")).first()
    assert r.x == pytest.approx(20037508.34, abs=0.01) and r.y == pytest.approx(0.0, abs=1e-6)


def test_polygon_centroid_with_hole(spark):
    def sq(x0, y0, s):
        return [(float(a), float(b)) for a, b in [(x0, y0), (x0 + s, y0), (x0 + s, y0 + s), (x0, y0 + s), (x0, y0)]]

    df = spark.createDataFrame([(1, [sq(0, 0, 4), sq(0, 0, 2)])], "id long, rings array<array<struct<x:double,y:double>>>")
    r = geo.polygon_centroids(df, "id", "rings").first()
    # 16 - 4 = 12; moments (16 * 2 - 4 * 1) / 12 = 7/3.
    assert r.area == pytest.approx(12.0) and r.cx == pytest.approx(7 / 3) and r.cy == pytest.approx(7 / 3)


def test_classification_metrics_conventions(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (2, 2), (3, 2)], "y int, p int")
    m = metrics.classification_metrics(df, "y", "p").first()
    assert m.accuracy == pytest.approx(0.5)
    # Class 3 is never predicted: its precision is 0 by convention; recalls are 0.5, 1, 0.
    assert m.recall_macro == pytest.approx(0.5)
    assert m.precision_macro == pytest.approx((1 + 1 / 3 + 0) / 3)
    cm = metrics.confusion_matrix(df, "y", "p")
    assert cm.count() == 9 and cm.agg(F.sum("count")).first()[0] == 4


def test_roc_auc_counts_ties_half(spark):
    df = spark.createDataFrame([(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.1)], "y int, s double")
    r = {x.name: x.auc for x in metrics.roc_auc_ovr(df, "y", {1: "s"}).collect()}
    assert r["1"] == pytest.approx((2 + 1 + 0.5) / 4)


def test_histogram_last_bin_closed(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 10]], "x double")
    h = stats.histogram(df, "x", 5).orderBy("bin").collect()
    assert [r["count"] for r in h] == [2, 2, 0, 0, 1]


def test_kde_integrates_to_one(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 2, 3, 7, 8]], "x double")
    k = stats.kde(df, "x", 200).orderBy("point_no").collect()
    step = k[1].x - k[0].x
    assert sum(r.density for r in k) * step == pytest.approx(1.0, abs=0.02)


def test_norm_ppf_matches_stdlib(spark):
    from statistics import NormalDist

    ps = [0.001, 0.02, 0.3, 0.5, 0.8, 0.99]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = [r.z for r in df.select(stats.norm_ppf(F.col("p")).alias("z")).collect()]
    for p, z in zip(ps, got):
        assert z == pytest.approx(NormalDist().inv_cdf(p), abs=1e-7)


def test_f_tail_known_value():
    # F(2, 10) upper tail at 4.1028 is 0.05.
    assert stats.f_sf(4.1028, 2, 10) == pytest.approx(0.05, abs=1e-4)


def test_shapiro_wilk_normal_sample_is_high(spark):
    from statistics import NormalDist

    vals = [NormalDist().inv_cdf((i + 0.5) / 200) for i in range(200)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    r = stats.shapiro_wilk(df, ["x"]).first()
    assert r.w > 0.99 and r.p > 0.5


def test_weighted_resample_balances(spark):
    rows = [(i, 1 if i < 900 else 2) for i in range(1000)]
    df = spark.createDataFrame(rows, "id long, c int")
    d = sampling.weighted_resample(df, "id", "c", 4000)
    share = d.where("c = 1").count() / 4000
    assert abs(share - 0.5) < 4 * math.sqrt(0.25 / 4000) and d.count() == 4000


def test_spatial_context_near_the_pole(spark):
    centers = spark.createDataFrame([("a", 89.0, 10.0), ("b", 50.0, 10.0), ("c", None, None)], "track_id string, center_lat double, center_lon double")
    rows = [(1, 89.0, 10.25, "cafe"), (2, 89.0, 10.27, "bank"), (3, 50.0, 10.25, "cafe"), (4, 50.004, 10.006, "bench")]
    features = spark.createDataFrame(rows, "feature_id long, latitude double, longitude double, amenity string")
    for tag in geo.TAGS:
        if tag != "amenity":
            features = features.withColumn(tag, F.lit(None).cast("string"))
    got = {r["track_id"]: r["amenities"] for r in geo.spatial_context(centers, features).collect()}
    assert got == {"a": ["cafe"], "b": ["bench"], "c": []}


def test_roc_points_span_the_area(spark):
    rng = np.random.default_rng(6)
    rows = [(int(y), float(s)) for y, s in zip(rng.integers(0, 2, 300), rng.integers(0, 40, 300) / 40)]
    df = spark.createDataFrame(rows, "y int, s double")
    pts = metrics.roc_points(df, "y", {1: "s"}).orderBy("point_no").collect()
    pos, neg = ([s for y, s in rows if y == v] for v in (1, 0))
    assert [p.point_no for p in pts] == list(range(len({s for _, s in rows}) + 1))
    assert (pts[0].fpr, pts[0].tpr, pts[0].threshold) == (0, 0, None) and (pts[-1].fpr, pts[-1].tpr) == (1, 1)
    for p in pts[1:]:
        assert p.tpr == pytest.approx(sum(s >= p.threshold for s in pos) / len(pos))
        assert p.fpr == pytest.approx(sum(s >= p.threshold for s in neg) / len(neg))
    area = sum((b.fpr - a.fpr) * (a.tpr + b.tpr) / 2 for a, b in zip(pts, pts[1:]))
    assert area == pytest.approx(metrics.roc_auc_ovr(df, "y", {1: "s"}).where("name = '1'").first().auc)


def test_text_order_is_ranked_in_many_buckets(spark):
    df = spark.range(3000).select("id", F.when(F.col("id") % 3 == 0, "same").otherwise(F.md5(F.col("id").cast("string"))).alias("name"))
    want = {r.id: i for i, r in enumerate(sorted(df.collect(), key=lambda r: (r.name, r.id)))}
    assert {r.id: r.r for r in global_rank(df, [F.col("name"), F.col("id")], "r").collect()} == want
    assert df.select(bucket_of(df, F.col("name"), 16).alias("b")).distinct().count() > 8


def test_quantiles_with_a_value_that_most_rows_share(spark):
    values = np.array([0.5] * 700 + [i / 7 for i in range(299)])
    df = spark.createDataFrame([(float(v), None) for v in values] + [(None, None)], "a double, b double")
    qs = [0.0, 0.1, 0.25, 0.5, 0.9, 0.995, 1.0]
    got = quantile_map(df, ["a", "b"], qs)
    assert [got[("a", q)] for q in qs] == pytest.approx(list(np.quantile(values, qs))) and got[("b", 0.5)] is None
