"""Supervised models on MLlib, plus the few estimators MLlib lacks.

Features arrive as named double columns; `assemble` packs them into the `features` vector that
MLlib stages expect. Models that MLlib does not have are written as distributed aggregates:
the network regressor sums gradients over all partitions in each step; the k-NN vote and the
linear discriminant are joins and small solves.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def assemble(df: DataFrame, features: list[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol=out, handleInvalid="error").transform(df)


def fit_linear(train: DataFrame, label: str = "label", features: str = "features", weight: str | None = None):
    """Ordinary least squares with intercept (normal equations, no penalty)."""
    lr = LinearRegression(featuresCol=features, labelCol=label, solver="normal", regParam=0.0,
                          elasticNetParam=0.0, standardization=False, fitIntercept=True)
    if weight:
        lr = lr.setWeightCol(weight)
    return lr.fit(train)


def linear_predict_expr(coefs: list[float], intercept: float, columns: list[str]):
    """The fitted line as a column expression (stays in generated JVM code)."""
    expr = F.lit(float(intercept))
    for c, b in zip(columns, coefs):
        expr = expr + F.lit(float(b)) * F.col(c)
    return expr


def regressor(name: str, label: str = "label", features: str = "features", seed: int = 42, **kw):
    if name == "linear":
        return LinearRegression(featuresCol=features, labelCol=label, solver="normal", regParam=0.0, standardization=False)
    if name == "gbt":
        return GBTRegressor(featuresCol=features, labelCol=label, seed=seed, maxDepth=kw.get("maxDepth", 6),
                            stepSize=kw.get("stepSize", 0.1), maxIter=kw.get("maxIter", 100))
    if name == "forest":
        return RandomForestRegressor(featuresCol=features, labelCol=label, seed=seed, numTrees=kw.get("numTrees", 100),
                                     maxDepth=kw.get("maxDepth", 12))
    raise ValueError(name)


def classifier(name: str, label: str = "label", features: str = "features", seed: int = 42, n_classes: int = 2, **kw):
    """MLlib classifiers under the names used by the comparison jobs."""
    if name == "logistic":
        c = kw.get("C", 1.0)
        return LogisticRegression(featuresCol=features, labelCol=label, family="multinomial", maxIter=200,
                                  regParam=kw.get("regParam", 1.0 / max(c, 1e-12) / max(kw.get("n_rows", 1), 1)),
                                  elasticNetParam=0.0, standardization=False)
    if name == "forest":
        # Deep trees are large. With the node of each row kept beside it, no pass has to send all trees to every task and walk them again.
        return RandomForestClassifier(featuresCol=features, labelCol=label, seed=seed, numTrees=kw.get("numTrees", 200),
                                      maxDepth=kw.get("maxDepth", 20), bootstrap=True, cacheNodeIds=True)
    if name == "tree":
        return DecisionTreeClassifier(featuresCol=features, labelCol=label, seed=seed, maxDepth=kw.get("maxDepth", 20))
    if name == "gbt":
        return GBTClassifier(featuresCol=features, labelCol=label, seed=seed, maxIter=kw.get("maxIter", 50), maxDepth=kw.get("maxDepth", 3))
    if name == "naive_bayes":
        return NaiveBayes(featuresCol=features, labelCol=label, modelType="gaussian")
    if name == "mlp":
        d = kw["n_features"]
        return MultilayerPerceptronClassifier(featuresCol=features, labelCol=label, seed=seed, maxIter=300,
                                              layers=[d, kw.get("hidden", 32), n_classes])
    if name == "svm_linear":
        return LinearSVC(featuresCol=features, labelCol=label, regParam=kw.get("regParam", 0.01), maxIter=100)
    raise ValueError(name)


# --------------------------------------------------------------------------------------------
# Network regressor: two ReLU hidden layers, trained by quasi-Newton steps on the gradient of all
# rows. Each step is one Spark job over the table.
# --------------------------------------------------------------------------------------------


def _init_weights(sizes, rng):
    ws = []
    for a, b in zip(sizes[:-1], sizes[1:]):
        ws.append(rng.normal(0, math.sqrt(2.0 / a), size=(a, b)))
        ws.append(np.zeros(b))
    return ws


def _forward(ws, x):
    acts = [x]
    h = x
    n_layers = len(ws) // 2
    for i in range(n_layers):
        z = h @ ws[2 * i] + ws[2 * i + 1]
        h = np.maximum(z, 0) if i < n_layers - 1 else z
        acts.append(h)
    return acts


def _grads(ws, x, y):
    """Gradient of the mean squared error of these rows, and the sum of their squared errors."""
    acts = _forward(ws, x)
    n_layers = len(ws) // 2
    miss = acts[-1][:, 0] - y
    delta = miss[:, None] * (2.0 / len(y))
    gs = [None] * len(ws)
    for i in reversed(range(n_layers)):
        gs[2 * i] = acts[i].T @ delta
        gs[2 * i + 1] = delta.sum(0)
        if i > 0:
            delta = (delta @ ws[2 * i].T) * (acts[i] > 0)
    return gs, (miss**2).sum()


def _newton_step(steps: list[np.ndarray], changes: list[np.ndarray], gradient: np.ndarray) -> np.ndarray:
    """Quasi-Newton (BFGS) step for a gradient, from the latest steps and the changes of the gradient that they made."""
    if not steps:
        return -gradient / max(1.0, np.linalg.norm(gradient))
    s, y = np.stack(steps, 1), np.stack(changes, 1)
    products = s.T @ y
    scale = products[-1, -1] / (y[:, -1] @ y[:, -1])
    along_s, along_y = s.T @ gradient, y.T @ gradient
    upper = np.triu(products)
    a = np.linalg.solve(upper, along_s)
    c = np.linalg.solve(upper.T, np.diag(products) * a + scale * (y.T @ (y @ a) - along_y))
    return -(scale * gradient + s @ c - scale * (y @ a))


def fit_mlp_regressor(train: DataFrame, features: list[str], label: str, hidden=(64, 32), passes: int = 120, seed: int = 42):
    """Fit the network; returns (weights, y_mean, y_std).

    Every pass over the rows sums their gradients where they are, so the fit is the same however the rows are partitioned, up to
    rounding. The driver holds a few sets of weights. The fit ends after `passes`, or once no step lowers the error noticeably.
    """
    st = train.agg(F.avg(label).alias("m"), F.stddev_pop(label).alias("s"), F.count(label).alias("n")).first()
    y_m, y_s = float(st["m"]), float(st["s"] or 1.0)
    start = _init_weights([len(features), *hidden, 1], np.random.default_rng(seed))
    shapes, ends = [w.shape for w in start], np.cumsum([w.size for w in start])[:-1]
    data = train.where(F.col(label).isNotNull()).select(*[F.col(c).cast("double") for c in features], ((F.col(label) - y_m) / y_s).alias("_y")).persist()

    def error(flat: np.ndarray) -> tuple[float, np.ndarray]:
        """Mean squared error of all rows, and its gradient."""
        def sums(batches):
            ws = [p.reshape(shape) for p, shape in zip(np.split(flat, ends), shapes)]
            total = np.zeros(len(flat) + 1)
            for pdf in batches:
                x, y = pdf[features].to_numpy(dtype=float), pdf["_y"].to_numpy(dtype=float)
                if len(y):
                    gradient, squares = _grads(ws, x, y)
                    total[:-1] += len(y) * np.concatenate([g.ravel() for g in gradient])
                    total[-1] += squares
            yield pd.DataFrame({"place": np.arange(len(total)), "part": total})

        summed = data.mapInPandas(sums, "place int, part double").groupBy("place").agg(F.sum("part").alias("s")).toPandas()
        mean = summed.sort_values("place")["s"].to_numpy() / st["n"]
        return float(mean[-1]), mean[:-1]

    at = np.concatenate([w.ravel() for w in start])
    (now, gradient), left = error(at), passes - 1
    steps, changes = [], []
    size = 1.0
    while left > 0 and size > 1e-6:
        step = size * _newton_step(steps, changes, gradient)
        (then, there), left = error(at + step), left - 1
        if not then <= now + 1e-4 * (step @ gradient):
            size /= 4.0
            continue
        change = there - gradient
        if step @ change > 1e-12:
            steps, changes = [*steps[-9:], step], [*changes[-9:], change]
        gain, at, now, gradient, size = now - then, at + step, then, there, 1.0
        if gain < 1e-6 * now:
            break
    data.unpersist()
    return [p.reshape(shape) for p, shape in zip(np.split(at, ends), shapes)], y_m, y_s


def mlp_predict(df: DataFrame, model, features: list[str], out: str = "prediction") -> DataFrame:
    """Score with the fitted network in Arrow batches."""
    ws, y_m, y_s = model
    from pyspark.sql.functions import pandas_udf
    import pandas as pd

    @pandas_udf("double")
    def score(v: pd.Series) -> pd.Series:
        x = np.stack(v.to_numpy()).astype(float)
        return pd.Series(_forward(ws, x)[-1][:, 0] * y_s + y_m)

    return df.withColumn(out, score(F.array(*[F.col(c).cast("double") for c in features])))


# --------------------------------------------------------------------------------------------
# k-NN vote and linear discriminant
# --------------------------------------------------------------------------------------------


def knn_classify(train: DataFrame, test: DataFrame, features: list[str], label: str, id_col: str, k: int = 5,
                 out: str = "prediction") -> DataFrame:
    """Majority label of the k nearest train rows (Euclidean), ties to the lower label.

    Exact, by the join of `cairn.operators.neighbors`.
    """
    from cairn.operators.neighbors import knn_join

    pairs = knn_join(test, train, features, id_col, id_col, k, right_cols=[label])
    votes = pairs.groupBy("left_id", label).agg(F.count(F.lit(1)).alias("_v"), F.min("dist").alias("_d"))
    w = Window.partitionBy("left_id").orderBy(F.desc("_v"), F.col(label))
    best = votes.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(F.col("left_id").alias(id_col), F.col(label).alias(out))
    return test.join(best, id_col, "left")


def fit_lda(train: DataFrame, features: list[str], label: str):
    """Class means, priors and pooled covariance (one aggregate); returns per-class linear scores."""
    d = len(features)
    agg = train.groupBy(label).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(c).alias(f"m_{i}") for i, c in enumerate(features)],
        *[F.sum(F.col(a) * F.col(b)).alias(f"s_{i}_{j}") for i, a in enumerate(features) for j, b in enumerate(features) if j >= i],
    ).collect()
    n_tot = sum(r["n"] for r in agg)
    k = len(agg)
    S = np.zeros((d, d))
    means, priors, classes = [], [], []
    for r in agg:
        m = np.array([r[f"m_{i}"] for i in range(d)])
        sxx = np.zeros((d, d))
        for i in range(d):
            for j in range(i, d):
                sxx[i, j] = sxx[j, i] = r[f"s_{i}_{j}"]
        S += sxx - r["n"] * np.outer(m, m)
        means.append(m)
        priors.append(r["n"] / n_tot)
        classes.append(r[label])
    cov = S / max(n_tot - k, 1)
    inv = np.linalg.pinv(cov)
    coefs = [inv @ m for m in means]
    inter = [-0.5 * m @ inv @ m + math.log(p) for m, p in zip(means, priors)]
    return classes, coefs, inter


def lda_predict(df: DataFrame, model, features: list[str], out: str = "prediction") -> DataFrame:
    classes, coefs, inter = model
    scores = []
    for c, w, b in zip(classes, coefs, inter):
        e = F.lit(float(b))
        for f, wi in zip(features, w):
            e = e + F.lit(float(wi)) * F.col(f)
        scores.append(F.struct((-e).alias("neg"), F.lit(c).alias("cls")))
    return df.withColumn(out, F.array_sort(F.array(*scores))[0]["cls"])


def random_fourier_features(df: DataFrame, features: list[str], n_components: int = 200, gamma: float = 1.0,
                            seed: int = 42, out: str = "rff") -> DataFrame:
    """Random Fourier features approximating an RBF kernel exp(-gamma |x - y|^2)."""
    rng = np.random.default_rng(seed)
    W = rng.normal(0, math.sqrt(2 * gamma), size=(len(features), n_components))
    b = rng.uniform(0, 2 * math.pi, size=n_components)
    scale = math.sqrt(2.0 / n_components)
    cols = []
    for j in range(n_components):
        e = F.lit(float(b[j]))
        for i, f in enumerate(features):
            e = e + F.lit(float(W[i, j])) * F.col(f)
        cols.append((F.cos(e) * scale).alias(f"{out}_{j}"))
    return df.select("*", *cols), [f"{out}_{j}" for j in range(n_components)]


def probability_array(df: DataFrame, col: str = "probability", out: str = "prob") -> DataFrame:
    return df.withColumn(out, vector_to_array(F.col(col)))
