"""Classifiers of clip class (cat, dog, ...) from the per-clip spectral summary.

Rows are clips with a label; the split column of the corpus decides train and test. Features are
the 56 spectral summary values, z-scored with train statistics. The comparison saves the forest,
the scaler and the label encoder as one artifact version; retraining and stream scoring reuse
that version frozen.
"""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
from pyspark.ml.classification import OneVsRest, RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from cairn.functions.core import u
from cairn.functions.ranking import rank_within
from cairn.operators import metrics, models, prep
from cairn.plans.audio import files
from cairn.plans.audio_features import SPECTRAL_NAMES, spectral_features
from cairn.session import job_dir
from cairn.sources.artifacts import ArtifactStore

ARTIFACT = "audio_classifier"
Z = [f"{c}_z" for c in SPECTRAL_NAMES]
FOREST_DEPTH = 30  # MLlib's deepest tree; "unlimited" in practice for clip-sized tables


def clip_table(spark: SparkSession, base: str, clips: DataFrame | None = None) -> DataFrame:
    """One row per clip: clip_id, split, label and the 56 named feature columns."""
    feats = spectral_features(spark, base, clips)
    wide = feats.select("clip_id", *[F.col("features")[i].alias(n) for i, n in enumerate(SPECTRAL_NAMES)])
    return files(spark, base).select("clip_id", "split", "label").join(wide, "clip_id")


def encoder(rows: DataFrame) -> list[str]:
    """Sorted class names of the labelled clips (a handful of values)."""
    return [r[0] for r in rows.where(F.col("label").isNotNull()).select("label").distinct().orderBy("label").collect()]


def encode(df: DataFrame, classes: list[str], out: str = "y") -> DataFrame:
    idx = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col("label")) - 1
    return df.withColumn(out, F.when(idx >= 0, idx.cast("double")))


def score_frozen(rows: DataFrame, forest, scaler: dict, classes: list[str]) -> DataFrame:
    """(clip_id, prediction class name, confidence = its probability) with the frozen model."""
    x = models.assemble(prep.scale_with(rows, scaler, "_z"), Z)
    p = forest.transform(x)
    names = F.array(*[F.lit(c) for c in classes])
    idx = F.col("prediction").cast("int")
    return p.select("clip_id", F.element_at(names, idx + 1).alias("prediction"),
                    F.element_at(vector_to_array("probability"), idx + 1).alias("confidence"))


ROWS_PER_PARTITION = 50_000


def sized(df: DataFrame) -> DataFrame:
    """A persisted table narrowed to one partition per 50,000 rows: iterative fitters run one
    job per pass, and on a clip-per-row table the task count, not the data, would dominate."""
    n = df.count()
    return df.coalesce(max(1, math.ceil(n / ROWS_PER_PARTITION))).persist()


def prepared(spark: SparkSession, base: str):
    """(train, test, scaler, classes) with scaled, assembled features and encoded labels."""
    # The clip features are checkpointed: every fit below then plans over a plain scan instead
    # of the whole spectral pipeline.
    rows = sized(clip_table(spark, base).where(F.col("label").isNotNull()).checkpoint())
    classes = encoder(rows)
    train = rows.where(F.col("split") == "train")
    scaler = prep.standard_scale_fit(train, SPECTRAL_NAMES)

    def ready(df):
        return models.assemble(encode(prep.scale_with(df, scaler, "_z"), classes), Z).persist()

    return ready(train), ready(rows.where(F.col("split") == "test")), scaler, classes


def _estimator(name: str, n_classes: int, n_train: int, **kw):
    if name == "gbt" and n_classes > 2:
        return OneVsRest(classifier=models.classifier("gbt", "y", **kw), labelCol="y", featuresCol="features")
    if name == "logistic":
        return models.classifier("logistic", "y", C=kw.get("C", 1.0), n_rows=n_train)
    return models.classifier(name, "y", n_classes=n_classes, **kw)


def fit_predict(name: str, train: DataFrame, test: DataFrame, n_classes: int, n_train: int, **kw) -> DataFrame:
    """(clip_id, y, prediction) of one model family on test."""
    if name == "knn":
        knn = models.knn_classify(train.select("clip_id", *Z, "y"), test.select("clip_id", *Z, "y"), Z, "y", "clip_id", kw.get("k", 5))
        return knn.select("clip_id", "y", "prediction")
    if name == "lda":
        m = models.fit_lda(train, Z, "y")
        return models.lda_predict(test, m, Z).select("clip_id", "y", F.col("prediction").cast("double"))
    if name == "svm":
        # RBF kernel through random Fourier features, one-vs-rest linear SVMs on top.
        # The projection is materialised once: the optimiser passes over it many times.
        tr, te = (rff_vectors(d.select("clip_id", "y", *Z), Z, gamma=1.0 / len(Z)).persist() for d in (train, test))
        svm = models.classifier("svm_linear", "y")
        est = svm if n_classes <= 2 else OneVsRest(classifier=svm, labelCol="y", featuresCol="features")
        return est.fit(tr).transform(te).select("clip_id", "y", "prediction")
    model = _estimator(name, n_classes, n_train, **kw).fit(train)
    return model.transform(test).select("clip_id", "y", "prediction")


def rff_vectors(df: DataFrame, columns: list[str], n_components: int = 200, gamma: float = 1.0, seed: int = 42) -> DataFrame:
    """Replace `features` with random Fourier features of `columns` approximating the RBF kernel
    exp(-gamma |x - y|^2): sqrt(2/D) cos(xW + b), one numpy product per Arrow batch."""
    rng = np.random.default_rng(seed)
    w = rng.normal(0, math.sqrt(2 * gamma), size=(len(columns), n_components))
    b = rng.uniform(0, 2 * math.pi, size=n_components)
    scale = math.sqrt(2.0 / n_components)

    @pandas_udf("array<double>")
    def project(x: pd.Series) -> pd.Series:
        if len(x) == 0:
            return pd.Series([], dtype=object)
        m = np.stack([np.asarray(v, dtype=np.float64) for v in x])
        return pd.Series(list(scale * np.cos(m @ w + b)))

    return df.withColumn("features", array_to_vector(project(F.array(*columns))))


MODELS = {
    "logistic": dict(C=1.0),
    "forest": dict(numTrees=300, maxDepth=FOREST_DEPTH),
    "gbt": dict(maxIter=50, maxDepth=3),
    "tree": dict(maxDepth=FOREST_DEPTH),
    "naive_bayes": {},
    "knn": dict(k=5),
    "lda": {},
    "svm": {},
}


def save_forest(store: ArtifactStore, forest, scaler: dict, classes: list[str], name: str = ARTIFACT, **extra) -> int:
    params = {"scaler": {k: list(v) for k, v in scaler.items()}, "classes": classes, "features": SPECTRAL_NAMES, **extra}
    return store.save(name, models={"forest": forest}, params=params)


def cat_dog_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Eight classifiers compared on test clips: accuracy and macro F1 per model. The forest,
    scaler and label encoder are saved as a new artifact version."""
    train, test, scaler, classes = prepared(spark, base)
    n_train = train.count()
    k = len(classes)
    out = None
    for name, kw in MODELS.items():
        if name == "forest":
            forest = _estimator("forest", k, n_train, **kw).fit(train)
            save_forest(ArtifactStore.for_session(spark, base), forest, scaler, classes)
            pred = forest.transform(test).select("clip_id", "y", "prediction")
        else:
            pred = fit_predict(name, train, test, k, n_train, **kw)
        m = metrics.classification_metrics(pred, "y", "prediction").select(
            F.lit(name).alias("model"), F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_test"), "accuracy", "f1_macro")
        out = m if out is None else out.unionByName(m)
    return out


# ----------------------------------------------------------------------------------------------
# Grid search with stratified folds
# ----------------------------------------------------------------------------------------------

GRID = [("logistic", {"C": 0.1}), ("logistic", {"C": 1.0}), ("logistic", {"C": 10.0}),
        ("forest", {"numTrees": 200, "maxDepth": 10}), ("forest", {"numTrees": 200, "maxDepth": None}),
        ("forest", {"numTrees": 300, "maxDepth": 10}), ("forest", {"numTrees": 300, "maxDepth": None})]


def stratified_folds(df: DataFrame, id_col: str, class_col: str, k: int = 3, salt: str = "fold") -> DataFrame:
    """fold = rank within class by seeded hash, modulo k: every fold gets each class's share."""
    r = rank_within(df.withColumn("_u", u(id_col, F.lit(salt))), [class_col], [F.col("_u"), F.col(id_col)], "_r")
    return r.withColumn("fold", (F.col("_r") % k).cast("int")).drop("_u", "_r", "_r_n")


def _params_text(kw: dict) -> str:
    return json.dumps({k: ("None" if v is None else v) for k, v in kw.items()}, sort_keys=True)


def _kw(kw: dict) -> dict:
    return {k: (FOREST_DEPTH if (k == "maxDepth" and v is None) else v) for k, v in kw.items()}


def _f1(pred: DataFrame) -> float:
    r = metrics.classification_metrics(pred, "y", "prediction").first()
    return float(r["f1_macro"] or 0.0)


def tune_grid(spark: SparkSession, base: str, folds: int = 3) -> DataFrame:
    """Mean macro F1 over stratified folds of the train clips per setting; the best setting (ties
    to the first listed) is refitted on all train clips and scored on test."""
    train, test, scaler, classes = prepared(spark, base)
    train = sized(stratified_folds(train, "clip_id", "y", folds))
    k = len(classes)
    rows = []
    for name, kw in GRID:
        scores = []
        for f in range(folds):
            tr = train.where(F.col("fold") != f)
            va = train.where(F.col("fold") == f)
            scores.append(_f1(fit_predict(name, tr, va, k, tr.count(), **_kw(kw))))
        rows.append([name, _params_text(kw), sum(scores) / len(scores)])
    best = max(range(len(rows)), key=lambda i: (rows[i][2], -i))
    name, kw = GRID[best]
    test_f1 = _f1(fit_predict(name, train, test, k, train.count(), **_kw(kw)))
    data = [(m, p, s, i == best, test_f1 if i == best else None) for i, (m, p, s) in enumerate(rows)]
    return spark.createDataFrame(data, "model string, params string, cv_f1_macro double, is_best boolean, test_f1_macro double")


# ----------------------------------------------------------------------------------------------
# Retraining under the frozen scaler and encoder
# ----------------------------------------------------------------------------------------------


def load_frozen(spark: SparkSession, base: str):
    """(forest, scaler, classes) of the latest saved audio classifier, fitting one if none exists."""
    store = ArtifactStore.for_session(spark, base)
    if store.latest(ARTIFACT) is None:
        train, _, scaler, classes = prepared(spark, base)
        forest = _estimator("forest", len(classes), train.count(), **MODELS["forest"]).fit(train)
        save_forest(store, forest, scaler, classes)
    params = store.load_params(ARTIFACT)
    forest = store.load_model(ARTIFACT, "forest", RandomForestClassificationModel)
    return forest, {k: tuple(v) for k, v in params["scaler"].items()}, params["classes"]


def retrain_clips(spark: SparkSession, base: str, wanted: tuple[str, ...] = ("cat", "dog")) -> DataFrame:
    """Old train clips plus newly labelled clips (the test split standing in for uploads). The frozen encoder
    holds the `wanted` classes only. New clips whose label it does not know are quarantined with reason
    'unknown_label'. The forest is refitted under the frozen scaler and saved as a new version;
    the frozen test set (test clips of known classes) is scored."""
    _, scaler, classes = load_frozen(spark, base)
    classes = [c for c in classes if c in wanted]
    rows = clip_table(spark, base).where(F.col("label").isNotNull()).persist()
    known = F.col("label").isin(*classes)
    old = rows.where((F.col("split") == "train") & known)
    new = rows.where(F.col("split") == "test")
    rejected = new.where(~known).select("clip_id", "label", F.lit("unknown_label").alias("reason"))
    rejected.write.mode("overwrite").parquet(job_dir(spark, "audio_retrain_quarantine", fresh=True))
    n_rejected = rejected.count()

    def ready(df):
        return models.assemble(encode(prep.scale_with(df, scaler, "_z"), classes), Z)

    train = ready(old.unionByName(new.where(known))).persist()
    test = ready(rows.where((F.col("split") == "test") & known))
    n_train = train.count()
    forest = _estimator("forest", len(classes), n_train, **MODELS["forest"]).fit(train)
    save_forest(ArtifactStore.for_session(spark, base), forest, scaler, classes, name=f"{ARTIFACT}_retrained", retrained_on=n_train)
    pred = forest.transform(test).select("y", "prediction")
    m = metrics.classification_metrics(pred, "y", "prediction")
    return m.select(F.lit(n_rejected).cast("long").alias("n_rejected"), F.lit(n_train).cast("long").alias("n_train"),
                    *[F.bround(F.coalesce(F.col(c), F.lit(0.0)), 4).alias(c)
                      for c in ("accuracy", "precision_macro", "recall_macro", "f1_macro")])
