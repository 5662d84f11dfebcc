"""Descriptive statistics, distribution checks and tests, as partial-plus-final aggregates.

Order statistics use the distributed rank of `cairn.functions.ranking`; distribution tails
(normal, F) are evaluated on the few aggregated rows with the standard library.
"""

from __future__ import annotations

import math

import numpy as np

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.core import col
from cairn.functions.ranking import quantile_map, quantiles_long, rank_within


def unpivot_values(df: DataFrame, columns: list[str], name: str = "column", value: str = "v", keep=()) -> DataFrame:
    """(keep..., column, v) rows, one per input row and column, v as double (nulls kept)."""
    s = F.explode(F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in columns]))
    return df.select(*keep, s.alias("_s")).select(*keep, f"_s.{name}", f"_s.{value}")


def pairwise_corr(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r of every ordered pair over rows where both are non-null; null if fewer than two
    such rows or a zero variance. One aggregate pass over the table."""
    aggs = []
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        xa = F.when(both, F.col(a))
        xb = F.when(both, F.col(b))
        aggs += [
            F.count(xa).alias(f"n{i}"),
            F.covar_pop(xa, xb).alias(f"c{i}"),
            F.var_pop(xa).alias(f"va{i}"),
            F.var_pop(xb).alias(f"vb{i}"),
        ]
    one = df.agg(*aggs)
    rows = []
    for i, (a, b) in enumerate(pairs):
        r = F.when(
            (F.col(f"n{i}") >= 2) & (F.col(f"va{i}") > 0) & (F.col(f"vb{i}") > 0),
            F.col(f"c{i}") / F.sqrt(F.col(f"va{i}") * F.col(f"vb{i}")),
        )
        rows.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(f"n{i}").alias("n"), r.alias("r")))
        if a != b:
            rows.append(F.struct(F.lit(b).alias("a"), F.lit(a).alias("b"), F.col(f"n{i}").alias("n"), r.alias("r")))
    return one.select(F.explode(F.array(*rows)).alias("s")).select("s.*")


def corr_with(df: DataFrame, target: str, features: list[str]) -> DataFrame:
    """Signed Pearson r of each feature with the target, ranked descending (ties by name)."""
    one = df.agg(*[F.corr(f, target).alias(f) for f in features])
    long = one.select(
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("r")) for f in features])).alias("s")
    ).select("s.*")
    w = Window.orderBy(F.desc_nulls_last("r"), "feature")
    return long.withColumn("rank", F.row_number().over(w).cast("int"))


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count and percentage of each non-null value per column."""
    long = unpivot_values(df, columns, value="value").where(F.col("value").isNotNull())
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    tot = F.sum("n").over(Window.partitionBy("column"))
    return counts.select("column", F.col("value").cast("int").alias("value"), "n", (F.col("n") * 100.0 / tot).alias("pct"))


def describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, sample std, min, exact quartiles, max per column."""
    long = unpivot_values(df, columns)
    basic = long.groupBy("column").agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    q = quantiles_long(df, columns, [0.25, 0.5, 0.75])
    qw = q.groupBy("column").agg(
        F.max(F.when(F.col("q") == 0.25, F.col("value"))).alias("p25"),
        F.max(F.when(F.col("q") == 0.5, F.col("value"))).alias("p50"),
        F.max(F.when(F.col("q") == 0.75, F.col("value"))).alias("p75"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    out = names.join(basic, "column", "left").join(qw, "column", "left")
    return out.select(
        "column",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min",
        "p25",
        "p50",
        "p75",
        "max",
    )


def boxplot_stats(df: DataFrame, column: str) -> DataFrame:
    """Quartiles, whiskers within 1.5 IQR and the outlier count of one column."""
    q = quantile_map(df, [column], [0.25, 0.5, 0.75])
    q1, med, q3 = q[(column, 0.25)], q[(column, 0.5)], q[(column, 0.75)]
    if q1 is None:
        return df.sparkSession.createDataFrame(
            [], "q1 double, median double, q3 double, iqr double, low_whisker double, high_whisker double, n_outliers bigint"
        )
    iqr = q3 - q1
    lo_lim, hi_lim = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    v = F.col(column).cast("double")
    agg = df.where(v.isNotNull()).agg(
        F.min(F.when(v >= lo_lim, v)).alias("low_whisker"),
        F.max(F.when(v <= hi_lim, v)).alias("high_whisker"),
    )
    res = agg.first()
    n_out = df.where((v < F.lit(res["low_whisker"])) | (v > F.lit(res["high_whisker"]))).count()
    return df.sparkSession.createDataFrame(
        [(q1, med, q3, iqr, res["low_whisker"], res["high_whisker"], n_out)],
        "q1 double, median double, q3 double, iqr double, low_whisker double, high_whisker double, n_outliers bigint",
    )


def histogram(df: DataFrame, column: str, bins: int = 30, by: str | None = None) -> DataFrame:
    """Equal-width bins between each group's min and max (a-0.5, b+0.5 when equal); the last bin
    also holds the maximum. Empty bins appear with count 0."""
    v = F.col(column).cast("double")
    if by is None:
        df = df.withColumn("_all", F.lit(0))
    keys = [by or "_all"]
    vals = df.select(*keys, v.alias("v")).where(F.col("v").isNotNull())
    ext = vals.groupBy(*keys).agg(F.min("v").alias("a0"), F.max("v").alias("b0"), F.count(F.lit(1)).alias("n"))
    ext = (
        ext.withColumn("a", F.when(F.col("a0") == F.col("b0"), F.col("a0") - 0.5).otherwise(F.col("a0")))
        .withColumn("b", F.when(F.col("a0") == F.col("b0"), F.col("b0") + 0.5).otherwise(F.col("b0")))
        .withColumn("w", (F.col("b") - F.col("a")) / F.lit(bins))
    )
    # One row per group: small, joined by broadcast.
    binned = vals.join(F.broadcast(ext.select(*keys, "a", "w")), keys)
    binned = binned.withColumn("bin", F.least(F.floor((F.col("v") - F.col("a")) / F.col("w")).cast("int"), F.lit(bins - 1)))
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = ext.select(*keys, "a", "w", "n", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, [*keys, "bin"], "left").select(
        *keys,
        F.col("bin").cast("int").alias("bin"),
        (F.col("a") + F.col("bin") * F.col("w")).alias("lower"),
        (F.col("a") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        "n",
        "w",
    )
    return out.drop("_all")


def kde(df: DataFrame, column: str, points: int = 200, out_name: str | None = None) -> DataFrame:
    """Gaussian KDE, bandwidth s n^(-1/5) (sample std), grid min - 3h .. max + 3h.

    Rows are first reduced to distinct values with counts, so each grid point sums over
    distinct values only; the grid is generated per distinct value, never by a join.
    """
    v = F.col(column).cast("double")
    vals = df.select(v.alias("x")).where(F.col("x").isNotNull())
    st = vals.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("x").alias("s"), F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    n, s, lo, hi = st["n"], st["s"], st["lo"], st["hi"]
    h = s * n ** (-0.2)
    g0, g1 = lo - 3 * h, hi + 3 * h
    step = (g1 - g0) / (points - 1)
    distinct = vals.groupBy("x").agg(F.count(F.lit(1)).alias("w"))
    g = F.lit(g0) + F.col("point_no") * F.lit(step)
    z = (g - F.col("x")) / F.lit(h)
    contrib = F.col("w") * F.exp(-0.5 * z * z) / F.lit(math.sqrt(2 * math.pi))
    dens = (
        distinct.select("x", "w", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point_no"))
        .groupBy("point_no")
        .agg(F.sum(contrib).alias("_s"))
    )
    return dens.select(
        F.col("point_no").cast("int").alias("point_no"),
        (F.lit(g0) + F.col("point_no") * F.lit(step)).alias(out_name or column),
        (F.col("_s") / F.lit(n * h)).alias("density"),
    )


def norm_ppf(p) -> Column:
    """Inverse standard normal CDF as a column expression (Acklam's rational approximation,
    relative error below 1.2e-9), so it stays in generated JVM code."""
    p = col(p)
    a = [-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02, 1.383577518672690e02,
         -3.066479806614716e01, 2.506628277459239e00]
    b = [-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02, 6.680131188771972e01,
         -1.328068155288572e01]
    c = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00, -2.549732539343734e00,
         4.374664141464968e00, 2.938163982698783e00]
    d = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00, 3.754408661907416e00]
    plow = 0.02425

    def tail(q):
        num = ((((c[0] * q + c[1]) * q + c[2]) * q + c[3]) * q + c[4]) * q + c[5]
        den = (((d[0] * q + d[1]) * q + d[2]) * q + d[3]) * q + 1
        return num / den

    ql = F.sqrt(-2 * F.log(p))
    qu = F.sqrt(-2 * F.log(1 - p))
    q = p - 0.5
    r = q * q
    central = (((((a[0] * r + a[1]) * r + a[2]) * r + a[3]) * r + a[4]) * r + a[5]) * q / (
        ((((b[0] * r + b[1]) * r + b[2]) * r + b[3]) * r + b[4]) * r + 1
    )
    return F.when(p < plow, tail(ql)).when(p > 1 - plow, -tail(qu)).otherwise(central)


def qq_points(df: DataFrame, column: str) -> DataFrame:
    """Normal probability plot: ordered values against Filliben plotting positions."""
    vals = df.select(F.col(column).cast("double").alias("ordered"), F.lit("x").alias("_g")).where(F.col("ordered").isNotNull())
    ranked = rank_within(vals, ["_g"], [F.col("ordered")], "r")
    n = F.col("r_n")
    i = F.col("r") + 1
    mn = F.pow(F.lit(0.5), 1.0 / n)
    m = F.when(i == n, mn).when(i == 1, 1 - mn).otherwise((i - 0.3175) / (n + 0.365))
    pts = ranked.select(i.cast("long").alias("i"), norm_ppf(m).alias("theoretical"), "ordered")
    fit = pts.agg(
        F.regr_slope("ordered", "theoretical").alias("slope"),
        F.regr_intercept("ordered", "theoretical").alias("intercept"),
        F.corr("ordered", "theoretical").alias("r"),
    ).first()
    return pts.select("i", "theoretical", "ordered", *[F.lit(fit[k]).cast("double").alias(k) for k in ("slope", "intercept", "r")])


def _poly(cc, x):
    return sum(c * x**k for k, c in enumerate(cc))


def _norm_sf(z):
    return 0.5 * math.erfc(z / math.sqrt(2))


def shapiro_wilk(df: DataFrame, columns: list[str]) -> DataFrame:
    """Shapiro-Wilk W and p per column with Royston's (1995) coefficients and p approximation.

    Pass 1 ranks the values (distributed) and sums m_i^2; the per-column constants of the
    weights are computed from a handful of numbers; pass 2 sums a_i x_(i) and the squares.
    """
    spark = df.sparkSession
    long = unpivot_values(df, columns).where(F.col("v").isNotNull())
    ranked = rank_within(long, ["column"], [F.col("v")], "r").withColumnRenamed("r_n", "n")
    i = F.col("r") + 1
    m = norm_ppf((i - 0.375) / (F.col("n") + 0.25))
    ranked = ranked.withColumn("m", m).persist()
    per = ranked.groupBy("column").agg(
        F.max("n").alias("n"),
        F.sum(F.col("m") * F.col("m")).alias("summ2"),
        F.max(F.when(F.col("r") == F.col("n") - 1, F.col("m"))).alias("m_n"),
        F.max(F.when(F.col("r") == F.col("n") - 2, F.col("m"))).alias("m_n1"),
        F.avg("v").alias("mean"),
    ).collect()
    c1 = [0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056]
    c2 = [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]
    params = []
    for row in per:
        n, summ2, m_n, m_n1 = row["n"], row["summ2"], row["m_n"], row["m_n1"]
        if n < 3:
            params.append((row["column"], n, None, None, None, None, 0.0))
            continue
        ss = math.sqrt(summ2)
        rsn = 1.0 / math.sqrt(n)
        a_n = m_n / ss + _poly(c1, rsn)
        if n == 3:
            params.append((row["column"], n, math.sqrt(0.5), 0.0, 1.0, 0, row["mean"]))
            continue
        if n > 5:
            a_n1 = m_n1 / ss + _poly(c2, rsn)
            fac = math.sqrt((summ2 - 2 * m_n**2 - 2 * m_n1**2) / (1 - 2 * a_n**2 - 2 * a_n1**2))
            k = 2
        else:
            a_n1 = None
            fac = math.sqrt((summ2 - 2 * m_n**2) / (1 - 2 * a_n**2))
            k = 1
        params.append((row["column"], n, a_n, a_n1, fac, k, row["mean"]))
    pdf = spark.createDataFrame(params, "column string, n2 bigint, a_n double, a_n1 double, fac double, k int, mean double")
    j = ranked.join(F.broadcast(pdf), "column")
    r, n = F.col("r"), F.col("n")
    a = (
        F.when(F.col("n2") == 3, F.when(r == 0, -F.col("a_n")).when(r == 2, F.col("a_n")).otherwise(0.0))
        .when(r == n - 1, F.col("a_n"))
        .when(r == 0, -F.col("a_n"))
        .when((F.col("k") == 2) & (r == n - 2), F.col("a_n1"))
        .when((F.col("k") == 2) & (r == 1), -F.col("a_n1"))
        .otherwise(F.col("m") / F.col("fac"))
    )
    sums = j.groupBy("column").agg(
        F.sum(a * F.col("v")).alias("num"),
        F.sum((F.col("v") - F.col("mean")) * (F.col("v") - F.col("mean"))).alias("ssq"),
        F.max("n").alias("n"),
    ).collect()
    ranked.unpersist()
    out = []
    for row in sums:
        n = row["n"]
        w = (row["num"] ** 2 / row["ssq"]) if row["ssq"] else None
        out.append((row["column"], w, _sw_pvalue(w, n) if w is not None else None))
    got = {c for c, _, _ in out}
    out += [(c, None, None) for c in columns if c not in got]
    return spark.createDataFrame(out, "column string, w double, p double")


def _sw_pvalue(w: float, n: int) -> float | None:
    if n < 3:
        return None
    w = min(w, 1.0)
    if n == 3:
        pi6, stqr = 6.0 / math.pi, math.asin(math.sqrt(0.75))
        return max(0.0, pi6 * (math.asin(math.sqrt(w)) - stqr))
    y = math.log(1 - w) if w < 1 else -math.inf
    an = float(n)
    if n <= 11:
        gamma = _poly([-2.273, 0.459], an)
        if y >= gamma:
            return 1e-99
        y = -math.log(gamma - y)
        mu = _poly([0.544, -0.39978, 0.025054, -6.714e-4], an)
        s = math.exp(_poly([1.3822, -0.77857, 0.062767, -0.0020322], an))
    else:
        xx = math.log(an)
        mu = _poly([-1.5861, -0.31082, -0.083751, 0.0038915], xx)
        s = math.exp(_poly([-0.4803, -0.082676, 0.0030302], xx))
    if y == -math.inf:
        return 1.0
    return _norm_sf((y - mu) / s)


def shape_moments(df: DataFrame, columns: list[str]) -> DataFrame:
    """Bias-corrected skew and excess kurtosis per column, with verbal classes."""
    long = unpivot_values(df, columns).where(F.col("v").isNotNull())
    g = long.groupBy("column").agg(F.count("v").alias("n"), F.skewness("v").alias("g1"), F.kurtosis("v").alias("g2"))
    n = F.col("n").cast("double")
    skew = F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2)
    kurt = ((n + 1) * F.col("g2") + 6) * (n - 1) / ((n - 2) * (n - 3))
    out = g.select("column", skew.alias("skew"), kurt.alias("kurtosis"))
    return out.select(
        "column",
        "skew",
        "kurtosis",
        F.when(F.abs("skew") < 0.5, "symmetric").when(F.abs("skew") < 1, "moderate").otherwise("strong").alias("skew_class"),
        F.when(F.col("kurtosis") > 0, "peaked").when(F.col("kurtosis") < 0, "flat").otherwise("normal").alias("kurtosis_class"),
    )


def f_sf(f: float, d1: float, d2: float) -> float:
    """Upper tail of the F distribution: the part of the beta density with halves of d2 and d1 that lies below x = d2 / (d2 + d1 f).

    With t = x exp(-v / a) the integral runs over all positive v and falls off like exp(-v). The trapezoid rule on
    v = exp(s - exp(-s)), whose ends vanish doubly exponentially, gives it to about twelve digits.
    """
    if f is None:
        return None
    if f <= 0:
        return 1.0
    a, b, log_x = d2 / 2, d1 / 2, -math.log1p(d1 * f / d2)
    s, step = np.linspace(-5, 8, 5001, retstep=True)
    v = np.exp(s - np.exp(-s))
    logs = -v + (b - 1) * np.log(-np.expm1(log_x - v / a)) + np.log(v * (1 + np.exp(-s)))
    top = logs.max()
    area = math.log(np.exp(logs - top).sum() * step) + top
    return min(1.0, math.exp(a * log_x - math.log(a) + area + math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)))


def anova_oneway(df: DataFrame, features: list[str], group: str) -> DataFrame:
    """One-way ANOVA F and p of each feature across groups, ranked by p (ties by larger F, name)."""
    long = unpivot_values(df, features, name="feature", keep=[group]).where(F.col("v").isNotNull() & F.col(group).isNotNull())
    per = long.groupBy("feature", group).agg(F.count("v").alias("nc"), F.avg("v").alias("mc"), F.var_pop("v").alias("vc"))
    tot = per.groupBy("feature").agg(
        F.sum("nc").alias("n"),
        F.count(F.lit(1)).alias("k"),
        (F.sum(F.col("nc") * F.col("mc")) / F.sum("nc")).alias("grand"),
    )
    j = per.join(tot, "feature")
    ss = j.groupBy("feature").agg(
        F.sum(F.col("nc") * (F.col("mc") - F.col("grand")) * (F.col("mc") - F.col("grand"))).alias("ssb"),
        F.sum(F.col("nc") * F.col("vc")).alias("ssw"),
        F.max("n").alias("n"),
        F.max("k").alias("k"),
    ).collect()
    rows = []
    for r in ss:
        n, k = r["n"], r["k"]
        f = None
        if k > 1 and n > k and r["ssw"] and r["ssw"] > 0:
            f = (r["ssb"] / (k - 1)) / (r["ssw"] / (n - k))
        p = f_sf(f, k - 1, n - k) if f is not None else None
        rows.append((r["feature"], f, p))
    rows.sort(key=lambda t: (t[2] is None, t[2] if t[2] is not None else 0, -(t[1] or 0), t[0]))
    out = [(feat, f, p, i + 1) for i, (feat, f, p) in enumerate(rows)]
    return df.sparkSession.createDataFrame(out, "feature string, f double, p double, rank int")
