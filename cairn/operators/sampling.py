"""Exact, reproducible sampling, splitting and class balancing.

Random choices come from the seeded hash `u(key)`, so a row's fate does not depend on
partitioning or retries. Exact sizes come from the distributed rank, never from `randomSplit`
or `sampleBy`, which are approximate.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.core import u
from cairn.functions.ranking import global_rank, largest_remainder_quotas, rank_within
from cairn.operators.neighbors import knn_join


def smallest_by_hash(df: DataFrame, id_col: str, n_take, salt=None, flag: str = "picked") -> DataFrame:
    """Flag the `n_take` rows with the smallest u(id[, salt]), ties by id."""
    key = u(id_col) if salt is None else u(id_col, F.lit(salt))
    ranked = global_rank(df.withColumn("_u", key), [F.col("_u"), F.col(id_col)], "_r")
    return ranked.withColumn(flag, F.col("_r") < F.lit(n_take)).drop("_u", "_r")


def split_random(df: DataFrame, id_col: str, test_frac: float = 0.2, salt=None) -> DataFrame:
    """split = 'test' for the ceil(test_frac n) rows with the smallest u(id), else 'train'."""
    n = df.count()
    t = math.ceil(test_frac * n - 1e-9)
    out = smallest_by_hash(df, id_col, t, salt, "_test")
    return out.withColumn("split", F.when(F.col("_test"), "test").otherwise("train")).drop("_test")


def sample_n(df: DataFrame, id_col: str, n: int) -> DataFrame:
    """Exactly n rows (all if fewer) without replacement: the n smallest u(id)."""
    return smallest_by_hash(df, id_col, n, flag="_keep").where("_keep").drop("_keep")


def split_stratified(df: DataFrame, id_col: str, class_col: str, test_frac: float = 0.2, salt=None,
                     test_name: str = "test", train_name: str = "train") -> DataFrame:
    """Stratified split with exact sizes: T = ceil(test_frac n) seats, per class floor(T n_c / n)
    plus largest remainders (ties to the smaller class); within a class the seats go to the
    smallest u(id[, salt]), ties by id."""
    key = u(id_col) if salt is None else u(id_col, F.lit(salt))
    counts = df.groupBy(class_col).agg(F.count(F.lit(1)).alias("n_c"))
    total = F.ceil(F.sum("n_c").over(Window.partitionBy(F.lit(1))) * F.lit(test_frac) - F.lit(1e-9))
    quotas = largest_remainder_quotas(counts, class_col, total)
    ranked = rank_within(df.withColumn("_u", key), [class_col], [F.col("_u"), F.col(id_col)], "_r")
    # One row per class: a bounded broadcast.
    j = ranked.join(F.broadcast(quotas.select(class_col, "seats")), class_col)
    return j.withColumn("split", F.when(F.col("_r") < F.col("seats"), test_name).otherwise(train_name)).drop(
        "_u", "_r", "_r_n", "seats"
    )


def split_per_class_min(df: DataFrame, id_col: str, class_cols: list[str]) -> DataFrame:
    """80/10/10 per class with at least one row in each part when the class has 3 or more:
    n = 1 all train; n = 2 one train and one val; else t = max(1, round(.8 n)),
    v = max(1, round(.1 n)) (half to even), shrunk so at least one row is left for test."""
    ranked = rank_within(df.withColumn("_u", u(id_col)), class_cols, [F.col("_u"), F.col(id_col)], "_r")
    n = F.col("_r_n")
    t0 = F.greatest(F.lit(1), F.bround(n * 0.8, 0).cast("long"))
    v0 = F.greatest(F.lit(1), F.bround(n * 0.1, 0).cast("long"))
    over = (t0 + v0) > (n - 1)
    v1 = F.when(over, F.greatest(F.lit(1), n - 1 - t0)).otherwise(v0)
    t1 = F.when(over & ((t0 + v1) > (n - 1)), n - 1 - v1).otherwise(t0)
    t = F.when(n == 1, 1).when(n == 2, 1).otherwise(t1)
    v = F.when(n == 1, 0).when(n == 2, 1).otherwise(v1)
    r = F.col("_r")
    split = F.when(r < t, "train").when(r < t + v, "val").otherwise("test")
    return ranked.withColumn("split", split).drop("_u", "_r", "_r_n")


def class_weights(df: DataFrame, class_col: str, out: str = "weight") -> DataFrame:
    """Balanced weights n / (k n_c); each class's weights sum to n / k."""
    counts = df.groupBy(class_col).agg(F.count(F.lit(1)).alias("_nc"))
    all_w = Window.partitionBy(F.lit(1))
    counts = counts.withColumn("_n", F.sum("_nc").over(all_w)).withColumn("_k", F.count(F.lit(1)).over(all_w))
    return df.join(F.broadcast(counts), class_col).withColumn(
        out, F.col("_n") / (F.col("_k") * F.col("_nc"))
    ).drop("_nc", "_n", "_k")


def weighted_resample(df: DataFrame, id_col: str, class_col: str, n_draws: int | None = None, seed: int = 42) -> DataFrame:
    """n independent draws with replacement, each row weighted 1 / (its class size).

    Equivalent two-step draw: pick a class uniformly, then a row uniformly within it. Draw d
    picks class index floor(k u(d, 'c')) and row rank floor(n_c u(d, 'r')); rows are matched by
    an equi-join on (class, rank) against the ranked table, so nothing is collected.
    """
    spark = df.sparkSession
    ranked = rank_within(df.withColumn("_u", u(id_col)), [class_col], [F.col("_u"), F.col(id_col)], "_r")
    classes = ranked.groupBy(class_col).agg(F.max("_r_n").alias("_nc"))
    classes = classes.withColumn("_ci", (F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(class_col)) - 1))
    k = F.count(F.lit(1)).over(Window.partitionBy(F.lit(1)))
    classes = classes.withColumn("_k", k)
    n = n_draws if n_draws is not None else df.count()
    draws = spark.range(n).withColumnRenamed("id", "draw_no")
    kk = classes.agg(F.max("_k")).first()[0]
    draws = draws.withColumn("_ci", F.floor(u("draw_no", F.lit("c"), seed=seed) * F.lit(kk)).cast("long"))
    draws = draws.join(F.broadcast(classes.select("_ci", class_col, "_nc")), "_ci")
    draws = draws.withColumn("_r", F.floor(u("draw_no", F.lit("r"), seed=seed) * F.col("_nc")).cast("long"))
    out = draws.join(ranked.select(class_col, "_r", id_col), [class_col, "_r"])
    return out.select(F.col("draw_no").cast("long").alias("draw_no"), id_col, class_col)


def assign_batches(df: DataFrame, id_col: str, batch_size: int = 32, epochs: int = 3) -> DataFrame:
    """Per epoch e, order rows by u(id, e) (ties by id); position p gives batch p div size."""
    per_epoch = df.select(id_col).withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
    ranked = rank_within(per_epoch.withColumn("_u", u(id_col, "epoch")), ["epoch"], [F.col("_u"), F.col(id_col)], "_p")
    return ranked.select(
        F.col("epoch").cast("int").alias("epoch"),
        id_col,
        F.floor(F.col("_p") / batch_size).cast("int").alias("batch_no"),
        (F.col("_p") % batch_size).cast("int").alias("pos"),
    )


def smote(train: DataFrame, key: str, label: str, features: list[str], k: int = 5, seed: int = 42) -> DataFrame:
    """Grow every class to the size of the largest with rows between a row and one of its k nearest rows of the same class.

    Returns origin_id, `label`, copy (0 for the rows given), synthetic and the array features. The rows of a class take
    turns as origins; a class of one row is repeated.
    """
    ranked = rank_within(train.withColumn("_u", u(key, seed=seed)), [label], [F.col("_u"), F.col(key)], "_at").drop("_u")
    largest = train.groupBy(label).count().agg(F.max("count")).first()[0] or 0
    vector = F.array(*[F.col(f).cast("double") for f in features])
    near = knn_join(train, train, features, key, key, k, partition_cols=[label], exclude_self=True)
    ends = near.join(train.select(F.col(key).alias("right_id"), vector.alias("y")), "right_id")
    ends = ends.groupBy(F.col("left_id").alias("origin_id")).agg(F.array_sort(F.collect_list(F.struct("rank", "y"))).alias("ends"))
    copies = F.floor((F.lit(largest) - F.col("_at") - 1) / F.col("_at_n"))
    rows = ranked.select(F.col(key).alias("origin_id"), label, vector.alias("x"), F.explode(F.sequence(F.lit(0).cast("long"), copies)).alias("copy"))
    rows = rows.join(ends, "origin_id", "left")
    end = F.get("ends", F.floor(u("origin_id", "copy", F.lit("end"), seed=seed) * F.size("ends")).cast("int"))["y"]
    part = u("origin_id", "copy", F.lit("part"), seed=seed)
    between = F.zip_with("x", end, lambda a, b: a + part * (b - a))
    synthetic = F.col("copy") > 0
    return rows.select("origin_id", label, "copy", synthetic.alias("synthetic"),
                       F.when(synthetic & F.col("ends").isNotNull(), between).otherwise(F.col("x")).alias("features"))
