"""AQI modelling: the training table, its statistics, and the regression jobs.

Training rows are the current readings with all six measures and the AQI present, narrowed to
32-bit float. The split is exact and reproducible: the test set is the ceil(0.2 n) rows with the
smallest seeded hash u(reading_id). Features are scaled with train statistics (population std).
"""

from __future__ import annotations

import math

import pandas as pd

from pyspark.ml.regression import GBTRegressor, LinearRegressionModel
from pyspark.ml.tuning import CrossValidator
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.functions.core import AIR_VALUES, MEASURES, u
from cairn.functions.ranking import quantile_map
from cairn.operators import attributions, metrics, models, prep, sampling, stats, stl
from cairn.plans.air import CURRENT_SQL, current_readings
from cairn.sources.artifacts import ArtifactStore
from cairn.sources.sinks import write_parquet_zstd
from cairn.session import job_dir

FIXED_EDGES = [0.0, 20.0, 25.0, 45.0, 70.0]
SCALED = [f"{m}_s" for m in MEASURES]


def training_float(spark: SparkSession, base: str) -> DataFrame:
    cur = current_readings(spark, base, ["reading_id", *AIR_VALUES])
    complete = cur.where(_all_not_null(AIR_VALUES))
    return complete.select("reading_id", *[F.col(c).cast("float").alias(c) for c in AIR_VALUES])


def _all_not_null(cols):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def training_table(spark: SparkSession, base: str) -> DataFrame:
    """Model-ready AQI table written as zstd Parquet to the shared folder and read back."""
    path = job_dir(spark, "aqi_training_table", fresh=True)
    write_parquet_zstd(training_float(spark, base), path)
    return spark.read.parquet(path)


def training_rows(spark: SparkSession, base: str) -> DataFrame:
    """Training rows with values as double (from the float table)."""
    t = training_float(spark, base)
    return t.select("reading_id", *[F.col(c).cast("double").alias(c) for c in AIR_VALUES])


def class_bins(spark: SparkSession, base: str) -> DataFrame:
    rows = training_rows(spark, base)
    q = quantile_map(rows, ["aqi"], [0.0, 0.22, 0.89, 1.0])
    cuts = [q[("aqi", x)] for x in (0.0, 0.22, 0.89, 1.0)]
    return rows.select(
        "reading_id", "aqi",
        prep.bin_fixed("aqi", FIXED_EDGES).alias("fixed_class"),
        prep.bin_by_cuts("aqi", cuts).alias("quantile_class"),
    )


def corr_ranking(spark: SparkSession, base: str) -> DataFrame:
    rows = training_rows(spark, base).withColumns({
        "noise_10": 10 * u("reading_id", F.lit(1)),
        "noise_100": 100 * u("reading_id", F.lit(2)),
        "noise_1": u("reading_id", F.lit(3)),
    })
    return stats.corr_with(rows, "aqi", [*MEASURES, "noise_10", "noise_100", "noise_1"])


def anova_by_class(spark: SparkSession, base: str) -> DataFrame:
    rows = training_rows(spark, base).withColumn("cls", prep.bin_fixed("aqi", FIXED_EDGES)).where(F.col("cls").isNotNull())
    return stats.anova_oneway(rows, MEASURES, "cls")


def normality_report(spark: SparkSession, base: str) -> DataFrame:
    rows = training_rows(spark, base)
    sw = stats.shapiro_wilk(rows, AIR_VALUES)
    mom = stats.shape_moments(rows, AIR_VALUES)
    return sw.join(mom, "column", "left").select(
        "column", "w", "p", (F.col("p") > 0.05).alias("normal"), "skew", "kurtosis", "skew_class", "kurtosis_class"
    )


# ----------------------------------------------------------------------------------------------
# Split, scaler and least squares
# ----------------------------------------------------------------------------------------------


def split_rows(spark: SparkSession, base: str) -> DataFrame:
    return sampling.split_random(training_rows(spark, base), "reading_id", 0.2)


def fit_linear_job(spark: SparkSession, base: str):
    """Split, scale on train, fit OLS. Returns (train, test, scaler, model), train/test scaled."""
    rows = split_rows(spark, base).persist()
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    scaler = prep.standard_scale_fit(train, MEASURES)
    train_s = models.assemble(prep.scale_with(train, scaler, "_s"), SCALED)
    test_s = models.assemble(prep.scale_with(test, scaler, "_s"), SCALED)
    model = models.fit_linear(train_s, "aqi")
    return train_s, test_s, scaler, model


def save_linear(store: ArtifactStore, name: str, scaler, model, train=None, test=None) -> int:
    params = {"scaler": scaler, "features": MEASURES, "coefficients": list(model.coefficients), "intercept": model.intercept}
    tables = {}
    if train is not None:
        tables["train"] = train.select("reading_id", *AIR_VALUES)
    if test is not None:
        tables["test"] = test.select("reading_id", *AIR_VALUES)
    return store.save(name, models={"linear": model}, params=params, tables=tables)


def linear_fit_eval(spark: SparkSession, base: str) -> DataFrame:
    train, test, scaler, model = fit_linear_job(spark, base)
    save_linear(ArtifactStore.for_session(spark, base), "aqi_linear", scaler, model, train, test)
    pred = model.transform(test)
    m = metrics.regression_metrics(pred, "aqi", "prediction", digits=3)
    n_train = train.count()
    return m.select(F.lit(n_train).cast("long").alias("n_train"), F.col("n").cast("long").alias("n_test"), "mae", "rmse", "r2")


BOOSTED = {"maxDepth": 5, "stepSize": 0.1, "maxIter": 60}


def with_line(rows: DataFrame, linear) -> DataFrame:
    """Scaled `rows` with the linear model's prediction `line` and what it leaves of the index, `rest`."""
    lined = linear.copy({linear.predictionCol: "line"}).transform(rows)
    return lined.withColumn("rest", F.col("aqi") - F.col("line"))


def model_compare(spark: SparkSession, base: str) -> DataFrame:
    """Linear, boosted trees, forest and a 64-32 ReLU network on the same split and scaling.

    Trees predict steps, so on few rows they are worse at the linear part of the index than a line. They are fitted on what
    the linear model leaves over, and their prediction is added to its own.
    """
    train, test, scaler, lin = fit_linear_job(spark, base)
    rest = with_line(train, lin).persist()
    lined = with_line(test, lin).persist()
    store = ArtifactStore.for_session(spark, base)
    preds = {"linear": lined.withColumn("prediction", F.col("line"))}
    gbt = models.regressor("gbt", "rest", **BOOSTED).fit(rest)
    forest = models.regressor("forest", "rest", numTrees=60, maxDepth=10).fit(rest)
    for name, model in (("gbt", gbt), ("forest", forest)):
        preds[name] = model.transform(lined).withColumn("prediction", F.col("prediction") + F.col("line"))
    net = models.fit_mlp_regressor(rest, SCALED, "aqi")
    preds["mlp"] = models.mlp_predict(test, net, SCALED)
    store.save("aqi_models", models={"linear": lin, "gbt": gbt, "forest": forest},
               params={"scaler": scaler, "trees_add_to": "linear", "mlp": [w.tolist() for w in net[0]], "mlp_y": [net[1], net[2]]})
    out = None
    for name in ("linear", "gbt", "forest", "mlp"):
        m = metrics.regression_metrics(preds[name], "aqi", "prediction", digits=3)
        row = m.select(F.lit(name).alias("model"), F.col("n").cast("long").alias("n_test"), "mae", "rmse", "r2")
        out = row if out is None else out.unionByName(row)
    return out


def tune_random(spark: SparkSession, base: str, n_iter: int = 4, seed: int = 42) -> DataFrame:
    """Random search of boosted-tree depth and learning rate with 3-fold CV on train rows."""
    import random

    train, test, scaler, _ = fit_linear_job(spark, base)
    grid = [(d, r) for d in (4, 6, 8) for r in (0.03, 0.1, 0.3)]
    chosen = random.Random(seed).sample(grid, n_iter)
    est = GBTRegressor(featuresCol="features", labelCol="aqi", seed=seed, maxIter=20)
    maps = []
    for d, r in chosen:
        maps.append({est.maxDepth: d, est.stepSize: r})
    ev = RegressionEvaluator(labelCol="aqi", predictionCol="prediction", metricName="rmse")
    cv = CrossValidator(estimator=est, estimatorParamMaps=maps, evaluator=ev, numFolds=3, seed=seed, parallelism=4)
    cvm = cv.fit(train.persist())
    scores = list(zip(chosen, cvm.avgMetrics))
    best = min(scores, key=lambda t: (t[1], t[0][0], t[0][1]))
    bd, br = best[0]
    model = GBTRegressor(featuresCol="features", labelCol="aqi", seed=seed, maxIter=20, maxDepth=bd, stepSize=br).fit(train)
    ArtifactStore.for_session(spark, base).save("aqi_gbt_tuned", models={"gbt": model}, params={"scaler": scaler, "depth": bd, "rate": br})
    tm = metrics.regression_metrics(model.transform(test), "aqi", "prediction").first()
    rows = [
        (d, r, float(s), (d, r) == (bd, br), float(tm["rmse"]) if (d, r) == (bd, br) else None,
         float(tm["r2"]) if (d, r) == (bd, br) else None)
        for (d, r), s in scores
    ]
    return spark.createDataFrame(rows, "depth int, rate double, cv_rmse double, is_best boolean, test_rmse double, test_r2 double")


def batch_score(spark: SparkSession, base: str) -> DataFrame:
    """Score complete current readings with the latest saved linear model; writes a score table."""
    store = ArtifactStore.for_session(spark, base)
    if store.latest("aqi_linear") is None:
        train, test, scaler, model = fit_linear_job(spark, base)
        save_linear(store, "aqi_linear", scaler, model, train, test)
    params = store.load_params("aqi_linear")
    model = store.load_model("aqi_linear", "linear", LinearRegressionModel)
    scaler = {k: tuple(v) for k, v in params["scaler"].items()}
    cur = current_readings(spark, base, ["reading_id", *MEASURES]).where(_all_not_null(MEASURES))
    scored = model.transform(models.assemble(prep.scale_with(cur, scaler, "_s"), SCALED))
    out = scored.select("reading_id", F.col("prediction").alias("aqi_pred"))
    path = job_dir(spark, "aqi_batch_scores", fresh=True)
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def permutation_importance(spark: SparkSession, base: str, repeats: int = 10) -> DataFrame:
    """Drop in test R squared of the linear model when one measure is shuffled among the test rows."""
    _, test, _, model = fit_linear_job(spark, base)
    line = models.linear_predict_expr(list(model.coefficients), model.intercept, SCALED)
    imp = attributions.permutation_importance(test.select("reading_id", "aqi", *SCALED).persist(), "reading_id", SCALED, "aqi",
                                              lambda rows: rows.withColumn("prediction", line), repeats)
    imp = imp.withColumn("feature", F.regexp_replace("feature", "_s$", ""))
    return imp.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("importance"), "feature")).cast("int"))


def artifact_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Save scaler and model as a new version, reload the latest by name, score test rows both ways."""
    train, test, scaler, model = fit_linear_job(spark, base)
    store = ArtifactStore(job_dir(spark, "artifact_roundtrip", fresh=True))
    v1 = save_linear(store, "aqi_linear", scaler, model)
    before = model.transform(test).select("reading_id", F.col("prediction").alias("pred_saved"))
    loaded = store.load_model("aqi_linear", "linear", LinearRegressionModel)
    params = store.load_params("aqi_linear")
    sc = {k: tuple(v) for k, v in params["scaler"].items()}
    raw_test = test.select("reading_id", *MEASURES)
    after = loaded.transform(models.assemble(prep.scale_with(raw_test, sc, "_s"), SCALED)).select(
        "reading_id", F.col("prediction").alias("pred_loaded")
    )
    v2 = save_linear(store, "aqi_linear", scaler, model)
    assert v2 == v1 + 1 and store.load_params("aqi_linear", v1) == params
    return before.join(after, "reading_id")


# ----------------------------------------------------------------------------------------------
# Unsupervised views of the training rows: k-means profile and a two-component projection.
# ----------------------------------------------------------------------------------------------

Z_MEASURES = [f"{m}_z" for m in MEASURES]


def standardised_rows(spark: SparkSession, base: str) -> DataFrame:
    """Training rows (double) with each measure z-scored by its mean and population std."""
    rows = training_rows(spark, base)
    scaler = prep.standard_scale_fit(rows, MEASURES)
    return prep.scale_with(rows, scaler, "_z")


def kmeans_labels(z: DataFrame, k: int = 5) -> DataFrame:
    """The standardised rows with their k-means `cluster`."""
    from cairn.operators import cluster

    return cluster.kmeans(z, Z_MEASURES, k)[0]


def kmeans_profile(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Five k-means groups of the standardised measures, profiled by size and unscaled means.

    The labelling is the best of several seeded runs polished until every row sits at its
    nearest centroid; the profile is one grouped aggregate (map-side combined).
    """
    labelled = kmeans_labels(standardised_rows(spark, base).persist(), k)
    out = labelled.groupBy(F.col("cluster").cast("int").alias("cluster")).agg(
        F.count(F.lit(1)).alias("size"), *[F.avg(c).cast("double").alias(c) for c in AIR_VALUES])
    return out


def pca_components(z: DataFrame, columns: list[str], n: int = 2):
    """Top `n` unit eigenvectors of the covariance of `columns` (largest entry signed positive),
    the explained-variance ratios and the column means. One aggregate pass; the d x d matrix
    is the only thing that reaches the driver."""
    import numpy as np

    d = len(columns)
    aggs = [F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)]
    aggs += [F.covar_pop(a, b).alias(f"c{i}_{j}") for i, a in enumerate(columns) for j, b in enumerate(columns) if j >= i]
    r = z.agg(*aggs).first()
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = r[f"c{i}_{j}"]
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    comps = []
    for j in range(n):
        v = vecs[:, j]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        comps.append(v)
    ratios = vals[:n] / vals.sum()
    means = [float(r[f"m{i}"]) for i in range(d)]
    return comps, [float(x) for x in ratios], means


def pca_2d(spark: SparkSession, base: str) -> DataFrame:
    """Projection of the centred, standardised measures on the first two principal components."""
    z = standardised_rows(spark, base).persist()
    comps, ratios, means = pca_components(z, Z_MEASURES, 2)
    proj = []
    for v in comps:
        e = F.lit(0.0)
        for c, m, w in zip(Z_MEASURES, means, v):
            e = e + F.lit(float(w)) * (F.col(c) - F.lit(m))
        proj.append(e)
    return z.select(F.col("reading_id").cast("long"), proj[0].alias("pc1"), proj[1].alias("pc2"),
                    F.lit(ratios[0]).alias("explained1"), F.lit(ratios[1]).alias("explained2"))


# ----------------------------------------------------------------------------------------------
# Calendar forecast: per city, least squares of hourly mean AQI on hour, day of month and month.
# Each city's fit needs only its moment sums (one grouped aggregate, combined map-side), so a
# city holding a third of all rows costs no more than any other; the solve runs per city row.
# ----------------------------------------------------------------------------------------------

CALENDAR_TERMS = ["hour", "day", "month"]
FORECAST_HOURS = 17_520


def city_hourly_aqi(spark: SparkSession, base: str) -> DataFrame:
    """Mean of non-null AQI per city and hour, hours without a value left out."""
    cur = current_readings(spark, base, ["city", "aqi"]).where(F.col("aqi").isNotNull())
    return cur.groupBy("city", "ts").agg(F.avg("aqi").alias("y"))


def _calendar(ts: str = "ts") -> dict:
    return {"hour": F.hour(ts).cast("double"), "day": F.dayofmonth(ts).cast("double"), "month": F.month(ts).cast("double")}


def _solve_calendar(batches):
    import numpy as np

    d = len(CALENDAR_TERMS)
    for pdf in batches:
        out = {"city": [], "b0": [], "b_hour": [], "b_day": [], "b_month": []}
        for _, r in pdf.iterrows():
            n = float(r["n"])
            mx = np.array([r[f"s_{a}"] for a in CALENDAR_TERMS]) / n
            my = r["s_y"] / n
            sxx = np.array([[r[f"s_{a}_{b}" if i <= j else f"s_{b}_{a}"] for j, b in enumerate(CALENDAR_TERMS)]
                            for i, a in enumerate(CALENDAR_TERMS)]) - n * np.outer(mx, mx)
            sxy = np.array([r[f"s_{a}_y"] for a in CALENDAR_TERMS]) - n * mx * my
            # A term that never changes over the city's series is dropped (coefficient 0).
            keep = [i for i, a in enumerate(CALENDAR_TERMS) if r[f"min_{a}"] != r[f"max_{a}"]]
            beta = np.zeros(d)
            if keep:
                sol, *_ = np.linalg.lstsq(sxx[np.ix_(keep, keep)], sxy[keep], rcond=None)
                beta[keep] = sol
            out["city"].append(r["city"])
            out["b0"].append(float(my - beta @ mx))
            for a, b in zip(CALENDAR_TERMS, beta):
                out[f"b_{a}"].append(float(b))
        yield pd.DataFrame(out)


def calendar_fit(series: DataFrame) -> DataFrame:
    """Per city OLS coefficients (b0, b_hour, b_day, b_month) of `y` on the calendar terms."""
    cal = series.select("city", "ts", "y", *[e.alias(k) for k, e in _calendar().items()])
    aggs = [F.count(F.lit(1)).alias("n"), F.sum("y").alias("s_y"), F.max("ts").alias("last_ts")]
    for i, a in enumerate(CALENDAR_TERMS):
        aggs += [F.sum(a).alias(f"s_{a}"), F.sum(F.col(a) * F.col("y")).alias(f"s_{a}_y"),
                 F.min(a).alias(f"min_{a}"), F.max(a).alias(f"max_{a}")]
        aggs += [F.sum(F.col(a) * F.col(b)).alias(f"s_{a}_{b}") for b in CALENDAR_TERMS[i:]]
    moments = cal.groupBy("city").agg(*aggs)
    coefs = moments.drop("last_ts").mapInPandas(
        _solve_calendar, "city string, b0 double, b_hour double, b_day double, b_month double")
    return coefs.join(moments.select("city", "last_ts"), "city")


def calendar_value() -> F.Column:
    """The fitted calendar model's value at `ts`, from the columns of `calendar_fit`."""
    cal = _calendar()
    return F.col("b0") + F.col("b_hour") * cal["hour"] + F.col("b_day") * cal["day"] + F.col("b_month") * cal["month"]


def calendar_ahead(series: DataFrame, hours: int) -> DataFrame:
    """(city, ts, forecast) for the `hours` hours after the last one of each city's `series`."""
    grid = calendar_fit(series).select("*", F.explode(F.sequence(F.lit(1), F.lit(hours))).alias("k")).withColumn(
        "ts", F.col("last_ts") + F.make_dt_interval(F.lit(0), F.col("k")))
    return grid.select("city", "ts", calendar_value().alias("forecast"))


def forecast_calendar(spark: SparkSession, base: str, hours: int = FORECAST_HOURS) -> DataFrame:
    """Fitted calendar model of each city scored on the `hours` hours after its last series hour."""
    return calendar_ahead(city_hourly_aqi(spark, base), hours)


# ----------------------------------------------------------------------------------------------
# Seasonal-trend decomposition of each city's hourly mean AQI (daily period), additive:
# observed = trend + seasonal + residual. The series is aggregated to (city, hour) first, so its
# length follows the time span, not the data volume; windows are partitioned by city.
# ----------------------------------------------------------------------------------------------

PERIOD = 24


def stl_decompose(spark: SparkSession, base: str, period: int = PERIOD) -> DataFrame:
    """Trend, daily season and residual of every observed hour of each city."""
    return stl.decompose(city_hourly_aqi(spark, base), "city", "ts", "y", period)


# ----------------------------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ----------------------------------------------------------------------------------------------

TRAINING_SQL = CURRENT_SQL + """,
tf AS (SELECT reading_id, CAST(co AS FLOAT) AS co, CAST(no2 AS FLOAT) AS no2, CAST(so2 AS FLOAT) AS so2,
              CAST(o3 AS FLOAT) AS o3, CAST(pm25 AS FLOAT) AS pm25, CAST(pm10 AS FLOAT) AS pm10, CAST(aqi AS FLOAT) AS aqi
       FROM cur WHERE co IS NOT NULL AND no2 IS NOT NULL AND so2 IS NOT NULL AND o3 IS NOT NULL
         AND pm25 IS NOT NULL AND pm10 IS NOT NULL AND aqi IS NOT NULL),
td AS (SELECT reading_id, CAST(co AS DOUBLE) AS co, CAST(no2 AS DOUBLE) AS no2, CAST(so2 AS DOUBLE) AS so2,
              CAST(o3 AS DOUBLE) AS o3, CAST(pm25 AS DOUBLE) AS pm25, CAST(pm10 AS DOUBLE) AS pm10, CAST(aqi AS DOUBLE) AS aqi FROM tf)
"""

TRAINING_TABLE_SQL = "WITH " + TRAINING_SQL + " SELECT * FROM tf"

CLASS_BINS_SQL = "WITH " + TRAINING_SQL + """,
q AS (SELECT quantile_cont(aqi, 0.0) AS q0, quantile_cont(aqi, 0.22) AS q22, quantile_cont(aqi, 0.89) AS q89,
             quantile_cont(aqi, 1.0) AS q100 FROM td)
SELECT reading_id, aqi,
  CAST(CASE WHEN aqi <= 0 THEN NULL WHEN aqi <= 20 THEN 0 WHEN aqi <= 25 THEN 1 WHEN aqi <= 45 THEN 2
            WHEN aqi <= 70 THEN 3 ELSE 4 END AS INTEGER) AS fixed_class,
  CAST(CASE WHEN aqi < q0 THEN NULL WHEN aqi <= q22 THEN 0 WHEN aqi <= q89 THEN 1 WHEN aqi <= q100 THEN 2 END AS INTEGER) AS quantile_class
FROM td, q
"""

UHASH_SQL = "(('0x' || substr(md5({key}), 1, 8))::UBIGINT / 4294967296.0)"

CORR_RANKING_SQL = "WITH " + TRAINING_SQL + """,
x AS (SELECT *, 10 * """ + UHASH_SQL.format(key="'42:' || reading_id || ':1'") + """ AS noise_10,
              100 * """ + UHASH_SQL.format(key="'42:' || reading_id || ':2'") + """ AS noise_100,
              """ + UHASH_SQL.format(key="'42:' || reading_id || ':3'") + """ AS noise_1 FROM td),
c AS (SELECT corr(co, aqi) AS co, corr(no2, aqi) AS no2, corr(so2, aqi) AS so2, corr(o3, aqi) AS o3,
             corr(pm25, aqi) AS pm25, corr(pm10, aqi) AS pm10, corr(noise_10, aqi) AS noise_10,
             corr(noise_100, aqi) AS noise_100, corr(noise_1, aqi) AS noise_1 FROM x),
l AS (UNPIVOT c ON co, no2, so2, o3, pm25, pm10, noise_10, noise_100, noise_1 INTO NAME feature VALUE r)
SELECT feature, r, CAST(row_number() OVER (ORDER BY r DESC, feature) AS INTEGER) AS rank FROM l
"""
