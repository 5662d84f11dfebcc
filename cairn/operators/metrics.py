"""Model evaluation as aggregates: regression metrics, confusion tables, per-class reports,
ROC areas, top-k and log loss. Classification metrics follow the macro conventions: classes are
the union of true and predicted values and 0/0 counts as 0."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.core import safe_div
from cairn.functions.ranking import bucket_of


def regression_metrics(df: DataFrame, label: str = "label", pred: str = "prediction", digits: int | None = None) -> DataFrame:
    """One row: n, mae, rmse and r2 = 1 - SSE/SST (half-to-even rounding when `digits`)."""
    err = F.col(pred) - F.col(label)
    one = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sum(err * err).alias("sse"),
        (F.var_pop(label) * F.count(label)).alias("sst"),
    )
    out = one.select("n", "mae", "rmse", (1 - F.col("sse") / F.col("sst")).alias("r2"))
    if digits is not None:
        out = out.select("n", *[F.bround(c, digits).alias(c) for c in ("mae", "rmse", "r2")])
    return out


def confusion_matrix(df: DataFrame, label: str = "label", pred: str = "prediction",
                     true_name: str = "true_class", pred_name: str = "pred_class") -> DataFrame:
    """Counts for every (true, predicted) pair of the class union, zeros included."""
    counts = df.groupBy(F.col(label).alias(true_name), F.col(pred).alias(pred_name)).agg(F.count(F.lit(1)).alias("count"))
    classes = df.select(F.col(label).alias("c")).union(df.select(F.col(pred).alias("c")))
    # The class set is small; the grid is two explodes of it, not a join.
    cs = classes.agg(F.array_sort(F.collect_set("c")).alias("cs"))
    grid = cs.select(F.explode("cs").alias(true_name), "cs").select(true_name, F.explode("cs").alias(pred_name))
    return grid.join(counts, [true_name, pred_name], "left").select(
        true_name, pred_name, F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )


def per_class(df: DataFrame, label: str = "label", pred: str = "prediction") -> DataFrame:
    """class, tp, n_true, n_pred per class of the union of true and predicted values."""
    t = df.groupBy(F.col(label).alias("class")).agg(
        F.count(F.lit(1)).alias("n_true"), F.sum(F.when(F.col(label) == F.col(pred), 1).otherwise(0)).alias("tp")
    )
    p = df.groupBy(F.col(pred).alias("class")).agg(F.count(F.lit(1)).alias("n_pred"))
    return t.join(p, "class", "full").select(
        "class",
        F.coalesce("tp", F.lit(0)).alias("tp"),
        F.coalesce("n_true", F.lit(0)).alias("n_true"),
        F.coalesce("n_pred", F.lit(0)).alias("n_pred"),
    )


def classification_report(df: DataFrame, label: str = "label", pred: str = "prediction") -> DataFrame:
    """precision, recall, f1 and support per class (and tp, kept for the summary metrics)."""
    pc = per_class(df, label, pred)
    prec = safe_div("tp", "n_pred")
    rec = safe_div("tp", "n_true")
    out = pc.select("class", "tp", prec.alias("precision"), rec.alias("recall"), F.col("n_true").cast("long").alias("support"))
    return out.select(
        "class", "precision", "recall",
        safe_div(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")).alias("f1"),
        "support", "tp",
    )


def classification_metrics(df: DataFrame, label: str = "label", pred: str = "prediction") -> DataFrame:
    """accuracy, balanced_accuracy, macro precision/recall/F1, weighted F1 and n, one row."""
    rep = classification_report(df, label, pred)
    return rep.agg(
        (F.sum("tp") / F.sum("support")).alias("accuracy"),
        F.avg(F.when(F.col("support") > 0, F.col("recall"))).alias("balanced_accuracy"),
        F.avg("precision").alias("precision_macro"),
        F.avg("recall").alias("recall_macro"),
        F.avg("f1").alias("f1_macro"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("f1_weighted"),
        F.sum("support").alias("n"),
    )


def _scores_from_top(df: DataFrame, label: str, scores: dict) -> DataFrame:
    """One row per class and distinct score: positives `np` and negatives `nn` with that score, `tp` and `fp` at or above
    it, the class totals `P` and `N`, and `point_no` (1 for the highest score).

    Scores are cut into buckets of similar size, so that the running sums of a class are spread over many tasks.
    """
    parts = [F.struct(F.lit(c).alias("cls"), F.col(s).cast("double").alias("score"), (F.col(label) == F.lit(c)).alias("pos")) for c, s in scores.items()]
    long = df.select(F.explode(F.array(*parts)).alias("p")).select("p.*")
    per_score = long.groupBy("cls", "score").agg(F.count_if("pos").alias("np"), F.count_if(~F.col("pos")).alias("nn"))
    per_score = per_score.withColumn("bucket", bucket_of(per_score, F.col("score")))
    sums = {"tp": F.sum("np"), "fp": F.sum("nn"), "point_no": F.count(F.lit(1))}
    # One row per class and bucket.
    totals = per_score.groupBy("cls", "bucket").agg(*[e.alias(f"b_{c}") for c, e in sums.items()])
    above = Window.partitionBy("cls").orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("cls")
    totals = totals.select("cls", "bucket", *[F.coalesce(F.sum(f"b_{c}").over(above), F.lit(0)).alias(f"a_{c}") for c in sums],
                           F.sum("b_tp").over(whole).alias("P"), F.sum("b_fp").over(whole).alias("N"))
    within = Window.partitionBy("cls", "bucket").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0)
    ranked = per_score.withColumns({c: e.over(within) for c, e in sums.items()}).join(totals, ["cls", "bucket"])
    return ranked.select("cls", "score", "np", "nn", "P", "N", *[(F.col(c) + F.col(f"a_{c}")).alias(c) for c in sums])


def roc_points(df: DataFrame, label: str, scores: dict) -> DataFrame:
    """The ROC curve of each class that occurs as true, one-vs-rest: a point per distinct score from the highest down,
    after a starting point (0, 0) without threshold. `fpr` is null for a class without negatives."""
    ranked = _scores_from_top(df, label, scores).where(F.col("P") > 0)
    rate = lambda hits, total: F.try_divide(F.col(hits).cast("double"), F.col(total))
    points = ranked.select("cls", F.col("point_no").cast("long"), F.col("score").alias("threshold"), rate("fp", "N").alias("fpr"), rate("tp", "P").alias("tpr"))
    start = ranked.select("cls", "N").distinct().select(
        "cls", F.lit(0).cast("long").alias("point_no"), F.lit(None).cast("double").alias("threshold"),
        F.when(F.col("N") > 0, 0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return start.unionByName(points)


def roc_auc_ovr(df: DataFrame, label: str, scores: dict) -> DataFrame:
    """One-vs-rest trapezoid ROC area per class occurring as true, then macro and weighted means.

    `scores` maps class value -> score column. The area is P(positive scores higher) + P(tie) / 2,
    from counts per distinct score.
    """
    auc = _scores_from_top(df, label, scores).groupBy("cls").agg(
        F.sum(F.col("np") * (F.col("N") - F.col("fp") + 0.5 * F.col("nn"))).alias("s"), F.first("P").alias("P"), F.first("N").alias("N"))
    auc = auc.where(F.col("P") > 0).select(
        F.col("cls").cast("string").alias("name"), F.try_divide("s", F.col("P") * F.col("N")).alias("auc"), F.col("P").cast("long").alias("support")
    )
    summ = auc.agg(
        F.avg("auc").alias("macro"), (F.sum(F.col("auc") * F.col("support")) / F.sum("support")).alias("weighted"), F.sum("support").alias("support")
    )
    tail = summ.select(F.explode(F.array(
        F.struct(F.lit("macro").alias("name"), F.col("macro").alias("auc"), F.col("support").cast("long").alias("support")),
        F.struct(F.lit("weighted").alias("name"), F.col("weighted").alias("auc"), F.col("support").cast("long").alias("support")),
    )).alias("s")).select("s.*")
    return auc.unionByName(tail)


def ranked_classes(classes: list, score_cols: list[str]):
    """Array of (class, score) structs sorted by score descending, ties to the smaller class."""
    arr = F.array(*[F.struct((-F.col(s)).alias("neg"), F.lit(c).alias("cls"), F.col(s).alias("score")) for c, s in zip(classes, score_cols)])
    return F.array_sort(arr)


def multiclass_f1(df: DataFrame, label: str = "label", pred: str = "prediction") -> DataFrame:
    m = classification_metrics(df, label, pred)
    return m.select("n", "accuracy", "f1_macro")
