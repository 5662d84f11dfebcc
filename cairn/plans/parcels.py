"""Forest parcels: species shares, anomaly flags, area centroids, splits, balancing, the
quality-class classifier and its batch scoring, and the classification-metric reports.

Where a report needs class predictions or scores that no model here produced, it uses fixed
stand-in predictions derived from the seeded hash, so its figures can be checked exactly.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.functions.core import u
from cairn.functions.ranking import global_rank, quantile_map
from cairn.operators import geo, metrics, models, prep, sampling
from cairn.sources.artifacts import ArtifactStore
from cairn.session import job_dir, read_table

STAND = ["h1", "amz2", "h2", "d2", "skal2", "tur1h2"]
CLASSES = [1, 2, 3, 4, 5]
Z = [f"{c}_z" for c in STAND]


def parcels(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "forest_parcels")


def labelled(spark: SparkSession, base: str) -> DataFrame:
    return parcels(spark, base).where(F.col("kf2").isNotNull())


def species_share(spark: SparkSession, base: str) -> DataFrame:
    p = parcels(spark, base).where(F.col("mr1").isNotNull())
    counts = p.groupBy(F.col("mr1").alias("code")).agg(F.count(F.lit(1)).alias("n"))
    codes = read_table(spark, base, "species_codes")
    total = F.sum("n").over(Window.partitionBy(F.lit(1)))
    # The dictionary is a fixed small table.
    j = counts.join(F.broadcast(codes), "code", "left")
    return j.select(
        "code",
        F.coalesce(F.col("name"), F.concat(F.lit("unknown ("), F.col("code"), F.lit(")"))).alias("name"),
        "n",
        F.bround(F.col("n") * 100.0 / total, 2).alias("share"),
    )


def anomaly_flag(spark: SparkSession, base: str) -> DataFrame:
    p = parcels(spark, base)
    p95 = quantile_map(p, ["amz2"], [0.95])[("amz2", 0.95)]
    return p.select(
        "parcel_id", "amz2", F.lit(p95).cast("double").alias("p95"),
        F.when(F.col("amz2") > F.lit(p95), 1).otherwise(0).cast("int").alias("anomaly"),
    )


def centroids(spark: SparkSession, base: str) -> DataFrame:
    c = geo.polygon_centroids(parcels(spark, base), "parcel_id", "rings")
    mean = lambda name: c.select(F.avg(name)).scalar().alias(f"mean_{name}")
    return c.select("parcel_id", "area", "cx", "cy", mean("cx"), mean("cy"))


def stratified_split(spark: SparkSession, base: str) -> DataFrame:
    return sampling.split_stratified(labelled(spark, base).select("parcel_id", "kf2"), "parcel_id", "kf2", 0.2)


def class_weights(spark: SparkSession, base: str) -> DataFrame:
    train = stratified_split(spark, base).where(F.col("split") == "train")
    return sampling.class_weights(train, "kf2").select("parcel_id", "kf2", "weight")


def weighted_resample(spark: SparkSession, base: str) -> DataFrame:
    train = stratified_split(spark, base).where(F.col("split") == "train")
    return sampling.weighted_resample(train, "parcel_id", "kf2")


# ----------------------------------------------------------------------------------------------
# Stand-in predictions and scores for the metric reports
# ----------------------------------------------------------------------------------------------


def standin_predictions(spark: SparkSession, base: str) -> DataFrame:
    p = labelled(spark, base).select("parcel_id", "kf2")
    return p.withColumn("pred", F.when(u("parcel_id") >= 0.3, F.col("kf2")).otherwise((F.col("kf2") % 5) + 1).cast("int"))


def standin_scores(spark: SparkSession, base: str) -> DataFrame:
    p = labelled(spark, base).select("parcel_id", "kf2")
    raw = {c: u("parcel_id", F.lit(c)) + F.when(F.col("kf2") == c, 1.0).otherwise(0.0) for c in CLASSES}
    p = p.withColumns({f"raw_{c}": e for c, e in raw.items()})
    tot = sum((F.col(f"raw_{c}") for c in CLASSES[1:]), F.col(f"raw_{CLASSES[0]}"))
    return p.withColumns({f"score_{c}": F.col(f"raw_{c}") / tot for c in CLASSES})


def classification_metrics_eval(spark: SparkSession, base: str) -> DataFrame:
    m = metrics.classification_metrics(standin_predictions(spark, base), "kf2", "pred")
    return m.drop("n")


def classification_report_eval(spark: SparkSession, base: str) -> DataFrame:
    r = metrics.classification_report(standin_predictions(spark, base), "kf2", "pred")
    return r.select(F.col("class").cast("int").alias("class"), "precision", "recall", "f1", "support")


def confusion_matrix_eval(spark: SparkSession, base: str) -> DataFrame:
    c = metrics.confusion_matrix(standin_predictions(spark, base), "kf2", "pred")
    return c.select(F.col("true_class").cast("int"), F.col("pred_class").cast("int"), "count")


def roc_auc_eval(spark: SparkSession, base: str) -> DataFrame:
    s = standin_scores(spark, base)
    return metrics.roc_auc_ovr(s, "kf2", {c: f"score_{c}" for c in CLASSES})


def roc_curve_points(spark: SparkSession, base: str) -> DataFrame:
    """Points of each class's ROC curve, ready to plot."""
    points = metrics.roc_points(standin_scores(spark, base), "kf2", {c: f"score_{c}" for c in CLASSES})
    return points.withColumn("cls", F.col("cls").cast("int"))


def top_k_classes(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    s = standin_scores(spark, base)
    ranked = metrics.ranked_classes(CLASSES, [f"score_{c}" for c in CLASSES])
    s = s.withColumn("_r", ranked)
    top = F.slice("_r", 1, k)
    return s.select(
        "parcel_id",
        F.col("_r")[0]["cls"].cast("int").alias("top1"),
        F.col("_r")[0]["score"].alias("top1_conf"),
        F.transform(top, lambda x: x["cls"].cast("int")).alias("top3"),
        F.transform(top, lambda x: x["score"]).alias("top3_conf"),
        F.array_contains(F.transform(top, lambda x: x["cls"]), F.col("kf2")).alias("hit3"),
    )


def log_loss_eval(spark: SparkSession, base: str) -> DataFrame:
    s = standin_scores(spark, base).withColumns({f"logit_{c}": 4 * F.col(f"raw_{c}") for c in CLASSES})
    logits = [F.col(f"logit_{c}") for c in CLASSES]
    mx = F.greatest(*logits)
    lse = mx + F.log(sum((F.exp(l - mx) for l in logits[1:]), F.exp(logits[0] - mx)))
    true_logit = F.lit(None).cast("double")
    for c in CLASSES:
        true_logit = F.when(F.col("kf2") == c, F.col(f"logit_{c}")).otherwise(true_logit)
    best = F.array_sort(F.array(*[F.struct((-F.col(f"logit_{c}")).alias("n"), F.lit(c).alias("c")) for c in CLASSES]))[0]["c"]
    return s.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(lse - true_logit).alias("log_loss"),
        F.avg(F.when(best == F.col("kf2"), 1.0).otherwise(0.0)).alias("accuracy"),
    )


# ----------------------------------------------------------------------------------------------
# Quality-class classifier
# ----------------------------------------------------------------------------------------------


def _complete(df: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for c in STAND:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def model_rows(spark: SparkSession, base: str):
    """Complete labelled parcels, split as the stratified split restricted to them, scaled."""
    split = stratified_split(spark, base).select("parcel_id", "split")
    rows = _complete(labelled(spark, base)).join(split, "parcel_id")
    train = rows.where(F.col("split") == "train")
    scaler = prep.standard_scale_fit(train, STAND)
    scaled = prep.scale_with(rows, scaler, "_z").withColumn("label", (F.col("kf2") - 1).cast("double"))
    return models.assemble(scaled, Z), scaler


def _fit_quality(spark: SparkSession, base: str):
    rows, scaler = model_rows(spark, base)
    rows = rows.persist()
    train = rows.where(F.col("split") == "train")
    n_train = train.count()
    lr = models.classifier("logistic", "label", C=1.0, n_rows=n_train).fit(train)
    return rows, scaler, lr, n_train


def quality_classifier(spark: SparkSession, base: str) -> DataFrame:
    rows, scaler, lr, n_train = _fit_quality(spark, base)
    store = ArtifactStore.for_session(spark, base)
    store.save("parcel_quality", models={"logistic": lr}, params={"scaler": scaler, "features": STAND, "classes": CLASSES})
    test = rows.where(F.col("split") == "test")
    pred = lr.transform(test).withColumn("pred", (F.col("prediction") + 1).cast("int"))
    m = metrics.classification_metrics(pred, "kf2", "pred")
    return m.select(F.lit(n_train).cast("long").alias("n_train"), F.col("n").cast("long").alias("n_test"),
                    "accuracy", "balanced_accuracy", "precision_macro", "recall_macro", "f1_macro", "f1_weighted")


def _load_quality(spark: SparkSession, base: str):
    store = ArtifactStore.for_session(spark, base)
    if store.latest("parcel_quality") is None:
        _, scaler, lr, _ = _fit_quality(spark, base)
        store.save("parcel_quality", models={"logistic": lr}, params={"scaler": scaler, "features": STAND, "classes": CLASSES})
    params = store.load_params("parcel_quality")
    model = store.load_model("parcel_quality", "logistic", LogisticRegressionModel)
    return model, {k: tuple(v) for k, v in params["scaler"].items()}


def score_parcels(model, scaler, df: DataFrame) -> DataFrame:
    """Class (1..5 as trained), per-class probabilities and confidence for complete rows."""
    scored = model.transform(models.assemble(prep.scale_with(_complete(df), scaler, "_z"), Z))
    prob = vector_to_array("probability")
    best = F.array_sort(F.transform(prob, lambda p, i: F.struct((-p).alias("n"), i.alias("i"))))[0]
    return scored.select(
        "parcel_id",
        (best["i"] + 1).cast("int").alias("prediction"),
        F.array_max(prob).alias("confidence"),
        prob.alias("probability"),
    )


def batch_score(spark: SparkSession, base: str) -> DataFrame:
    model, scaler = _load_quality(spark, base)
    out = score_parcels(model, scaler, parcels(spark, base))
    path = job_dir(spark, "parcel_scores", fresh=True)
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def upload_scoring(spark: SparkSession, base: str) -> DataFrame:
    """Whole layer: model class and confidence, age anomaly, area centroid and species name."""
    model, scaler = _load_quality(spark, base)
    p = parcels(spark, base)
    scores = score_parcels(model, scaler, p).select("parcel_id", "prediction", "confidence")
    anom = anomaly_flag(spark, base).select("parcel_id", "anomaly", "p95")
    cen = geo.polygon_centroids(p, "parcel_id", "rings").select("parcel_id", "cx", "cy")
    codes = read_table(spark, base, "species_codes")
    names = p.select("parcel_id", "mr1").join(F.broadcast(codes), p["mr1"] == codes["code"], "left").select(
        "parcel_id",
        F.when(F.col("mr1").isNull(), F.lit(None).cast("string"))
        .otherwise(F.coalesce(F.col("name"), F.concat(F.lit("unknown ("), F.col("mr1"), F.lit(")")))).alias("species"),
    )
    out = p.select("parcel_id").join(scores, "parcel_id", "left").join(anom, "parcel_id", "left").join(cen, "parcel_id", "left").join(names, "parcel_id", "left")
    out = out.select("parcel_id", "prediction", "confidence", "anomaly", "p95", "cx", "cy", "species")
    path = job_dir(spark, "parcel_layer", fresh=True)
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def smote_balance(spark: SparkSession, base: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Training rows with every quality class grown to the size of the largest by synthetic rows between neighbours."""
    rows, _ = model_rows(spark, base)
    train = rows.where(F.col("split") == "train").select("parcel_id", "kf2", *Z).persist()
    grown = sampling.smote(train, "parcel_id", "kf2", Z, k, seed)
    return global_rank(grown, [F.col("origin_id"), F.col("copy")], "row_no").select(
        "row_no", "origin_id", F.col("kf2").cast("int"), "synthetic", "features")


# ----------------------------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ----------------------------------------------------------------------------------------------

UHASH = "(('0x' || substr(md5({key}), 1, 8))::UBIGINT / 4294967296.0)"

SPECIES_SHARE_SQL = """
WITH c AS (SELECT mr1 AS code, count(*) AS n FROM forest_parcels WHERE mr1 IS NOT NULL GROUP BY mr1)
SELECT c.code, coalesce(s.name, 'unknown (' || c.code || ')') AS name, c.n,
       round_even(c.n * 100.0 / sum(c.n) OVER (), 2) AS share
FROM c LEFT JOIN species_codes s ON s.code = c.code
"""

ANOMALY_FLAG_SQL = """
WITH q AS (SELECT quantile_cont(amz2, 0.95) AS p95 FROM forest_parcels)
SELECT parcel_id, amz2, p95, CAST(CASE WHEN amz2 > p95 THEN 1 ELSE 0 END AS INTEGER) AS anomaly FROM forest_parcels, q
"""

STRATIFIED_SPLIT_SQL = """
WITH l AS (SELECT parcel_id, kf2, """ + UHASH.format(key="'42:' || parcel_id") + """ AS u FROM forest_parcels WHERE kf2 IS NOT NULL),
c AS (SELECT kf2, count(*) AS n_c FROM l GROUP BY kf2),
t AS (SELECT ceil(sum(n_c) * 0.2) AS T, sum(n_c) AS n FROM c),
q AS (SELECT kf2, floor(T * n_c / n) AS fl, T * n_c / n - floor(T * n_c / n) AS fr, T FROM c, t),
r AS (SELECT *, row_number() OVER (ORDER BY fr DESC, kf2) AS rr, T - sum(fl) OVER () AS left_seats FROM q),
s AS (SELECT kf2, fl + CASE WHEN rr <= left_seats THEN 1 ELSE 0 END AS seats FROM r),
k AS (SELECT l.*, row_number() OVER (PARTITION BY l.kf2 ORDER BY u, parcel_id) - 1 AS rk FROM l)
SELECT parcel_id, k.kf2, CASE WHEN rk < seats THEN 'test' ELSE 'train' END AS split FROM k JOIN s ON s.kf2 = k.kf2
"""

PRED_SQL = """
p AS (SELECT parcel_id, kf2, CAST(CASE WHEN """ + UHASH.format(key="'42:' || parcel_id") + """ >= 0.3 THEN kf2 ELSE (kf2 % 5) + 1 END AS INTEGER) AS pred
      FROM forest_parcels WHERE kf2 IS NOT NULL),
cls AS (SELECT kf2 AS c FROM p UNION SELECT pred FROM p),
pc AS (SELECT c, (SELECT count(*) FROM p WHERE kf2 = c AND pred = c) AS tp, (SELECT count(*) FROM p WHERE kf2 = c) AS nt,
              (SELECT count(*) FROM p WHERE pred = c) AS np FROM cls),
rep AS (SELECT c, CASE WHEN np > 0 THEN tp / np ELSE 0 END AS precision, CASE WHEN nt > 0 THEN tp / nt ELSE 0 END AS recall, nt, tp FROM pc),
rep2 AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1 FROM rep)
"""

CLASSIFICATION_REPORT_SQL = "WITH " + PRED_SQL + """
SELECT CAST(c AS INTEGER) AS class, precision, recall, f1, nt AS support FROM rep2
"""

CLASSIFICATION_METRICS_SQL = "WITH " + PRED_SQL + """
SELECT sum(tp) / sum(nt) AS accuracy, avg(CASE WHEN nt > 0 THEN recall END) AS balanced_accuracy,
       avg(precision) AS precision_macro, avg(recall) AS recall_macro, avg(f1) AS f1_macro,
       sum(f1 * nt) / sum(nt) AS f1_weighted FROM rep2
"""

CONFUSION_MATRIX_SQL = "WITH " + PRED_SQL + """
SELECT CAST(a.c AS INTEGER) AS true_class, CAST(b.c AS INTEGER) AS pred_class,
       (SELECT count(*) FROM p WHERE kf2 = a.c AND pred = b.c) AS count
FROM cls a, cls b
"""

SCORES_SQL = """
r AS (SELECT parcel_id, kf2,
        """ + UHASH.format(key="'42:' || parcel_id || ':1'") + """ + CASE WHEN kf2 = 1 THEN 1 ELSE 0 END AS r1,
        """ + UHASH.format(key="'42:' || parcel_id || ':2'") + """ + CASE WHEN kf2 = 2 THEN 1 ELSE 0 END AS r2,
        """ + UHASH.format(key="'42:' || parcel_id || ':3'") + """ + CASE WHEN kf2 = 3 THEN 1 ELSE 0 END AS r3,
        """ + UHASH.format(key="'42:' || parcel_id || ':4'") + """ + CASE WHEN kf2 = 4 THEN 1 ELSE 0 END AS r4,
        """ + UHASH.format(key="'42:' || parcel_id || ':5'") + """ + CASE WHEN kf2 = 5 THEN 1 ELSE 0 END AS r5
      FROM forest_parcels WHERE kf2 IS NOT NULL)
"""

LOG_LOSS_SQL = "WITH " + SCORES_SQL + """,
l AS (SELECT kf2, 4 * r1 AS l1, 4 * r2 AS l2, 4 * r3 AS l3, 4 * r4 AS l4, 4 * r5 AS l5 FROM r),
m AS (SELECT *, greatest(l1, l2, l3, l4, l5) AS mx FROM l)
SELECT count(*) AS n,
  avg(mx + ln(exp(l1 - mx) + exp(l2 - mx) + exp(l3 - mx) + exp(l4 - mx) + exp(l5 - mx))
      - CASE kf2 WHEN 1 THEN l1 WHEN 2 THEN l2 WHEN 3 THEN l3 WHEN 4 THEN l4 ELSE l5 END) AS log_loss,
  avg(CASE WHEN (CASE WHEN l1 = mx THEN 1 WHEN l2 = mx THEN 2 WHEN l3 = mx THEN 3 WHEN l4 = mx THEN 4 ELSE 5 END) = kf2
           THEN 1.0 ELSE 0.0 END) AS accuracy
FROM m
"""

ROC_AUC_SQL = "WITH " + SCORES_SQL + """,
s AS (SELECT parcel_id, kf2, r1 / (r1 + r2 + r3 + r4 + r5) AS s1, r2 / (r1 + r2 + r3 + r4 + r5) AS s2,
             r3 / (r1 + r2 + r3 + r4 + r5) AS s3, r4 / (r1 + r2 + r3 + r4 + r5) AS s4, r5 / (r1 + r2 + r3 + r4 + r5) AS s5 FROM r),
long AS (SELECT 1 AS c, s1 AS score, kf2 = 1 AS pos FROM s UNION ALL SELECT 2, s2, kf2 = 2 FROM s UNION ALL
         SELECT 3, s3, kf2 = 3 FROM s UNION ALL SELECT 4, s4, kf2 = 4 FROM s UNION ALL SELECT 5, s5, kf2 = 5 FROM s),
pairs AS (SELECT a.c, sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END) AS w,
                 count(*) AS np FROM long a JOIN long b ON a.c = b.c AND a.pos AND NOT b.pos GROUP BY a.c),
sup AS (SELECT c, sum(CASE WHEN pos THEN 1 ELSE 0 END) AS support FROM long GROUP BY c),
auc AS (SELECT CAST(pairs.c AS VARCHAR) AS name, w / np AS auc, support FROM pairs JOIN sup ON sup.c = pairs.c WHERE support > 0)
SELECT name, auc, support FROM auc
UNION ALL SELECT 'macro', avg(auc), sum(support) FROM auc
UNION ALL SELECT 'weighted', sum(auc * support) / sum(support), sum(support) FROM auc
"""

CENTROIDS_SQL = """
WITH rings AS (SELECT parcel_id, ri, ring FROM (SELECT parcel_id, unnest(rings) AS ring, generate_subscripts(rings, 1) AS ri FROM forest_parcels)),
pts AS (SELECT parcel_id, ri, unnest(ring) AS p, generate_subscripts(ring, 1) AS pi FROM rings),
seg AS (SELECT parcel_id, ri, p.x AS x0, p.y AS y0, lead(p.x) OVER w AS x1, lead(p.y) OVER w AS y1
        FROM pts WINDOW w AS (PARTITION BY parcel_id, ri ORDER BY pi)),
rs AS (SELECT parcel_id, ri, sum(x0 * y1 - x1 * y0) / 2 AS a, sum((x0 + x1) * (x0 * y1 - x1 * y0)) / 6 AS mx,
              sum((y0 + y1) * (x0 * y1 - x1 * y0)) / 6 AS my FROM seg WHERE x1 IS NOT NULL GROUP BY parcel_id, ri),
sg AS (SELECT parcel_id, ri, CASE WHEN ri = 1 THEN 1 ELSE -1 END * CASE WHEN a < 0 THEN -1 ELSE 1 END AS sg, a, mx, my FROM rs),
tot AS (SELECT parcel_id, sum(sg * a) AS area, sum(sg * mx) AS mx, sum(sg * my) AS my FROM sg GROUP BY parcel_id),
c AS (SELECT parcel_id, area, mx / area AS cx, my / area AS cy FROM tot)
SELECT parcel_id, area, cx, cy, avg(cx) OVER () AS mean_cx, avg(cy) OVER () AS mean_cy FROM c
"""
