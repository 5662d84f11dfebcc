"""Distributed global rank, exact quantiles and quota splits.

A global `row_number()` without a partition pulls a whole table into one task. These helpers
rank in buckets instead: the first ordering column is cut at approximate quantiles (a few
hundred numbers, fixed once as literals), so the bucket of a row is a pure function of its
values and rows are spread evenly. Each bucket is ranked by its own window; a table of
per-bucket counts supplies the offsets. Because buckets depend only on row values, a recomputed
task after an executor loss lands every row in the same bucket again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.functions.core import col


def _n_buckets(df: DataFrame, num_buckets: int | None) -> int:
    if num_buckets:
        return num_buckets
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _search(v: Column, bounds: list, lo: int, hi: int) -> Column:
    """Number of bounds strictly below v, by a balanced comparison tree over bounds[lo:hi]."""
    if lo >= hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(v > F.lit(bounds[mid]), _search(v, bounds, mid + 1, hi)).otherwise(_search(v, bounds, lo, mid))


#: Rows looked at for each bucket bound of values that are not numbers.
SAMPLED_PER_BOUND = 20


def bucket_of(df: DataFrame, first: Column, num_buckets: int | None = None) -> Column:
    """A bucket number that never decreases as `first` grows, with about equal bucket sizes.

    Bounds of texts and dates come from a sample of rows with the smallest hashes. They only decide how evenly rows are spread.
    """
    n = _n_buckets(df, num_buckets)
    if n <= 1:
        return F.lit(0)
    dtype = df.select(first.alias("_f")).schema["_f"].dataType
    if isinstance(dtype, T.NumericType):
        first = first.cast("double")
        probs = [i / n for i in range(1, n)]
        bounds = df.agg(F.percentile_approx(first, probs, 10000).alias("b")).first()["b"] or []
    else:
        sampled = df.select(first.alias("_f"), F.xxhash64(*df.columns).alias("_h")).where("_f is not null")
        rows = sorted(r["_f"] for r in sampled.orderBy("_h", "_f").limit(SAMPLED_PER_BOUND * n).collect())
        bounds = [rows[i * len(rows) // n] for i in range(1, n)] if rows else []
    bounds = sorted({b for b in bounds if b is not None})
    return _search(first, bounds, 0, len(bounds)) if bounds else F.lit(0)


def rank_within(df: DataFrame, groups: list[str], order, rank_col: str = "rank",
                num_buckets: int | None = None, bucket: Column | None = None) -> DataFrame:
    """0-based rank inside each group by ascending `order` (a total order: end it with a key).

    A group holding a third of the table is still spread over many buckets. Group sizes come
    back as `<rank_col>_n`. `bucket` may supply a ready bucket column (non-decreasing in the
    order within each group).
    """
    order = [col(c) for c in order]
    keyed = df.withColumn("_bkt", bucket if bucket is not None else bucket_of(df, order[0], num_buckets))
    counts = keyed.groupBy(*groups, "_bkt").agg(F.count(F.lit(1)).alias("_c"))
    gw = Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(1))
    # One row per (group, bucket). Ranked rows already lie by these keys, so no join moves them again.
    offsets = counts.select(
        *groups, "_bkt",
        F.coalesce(F.sum("_c").over(gw.orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_c").over(gw).alias(f"{rank_col}_n"),
    )
    w = Window.partitionBy(*groups, "_bkt").orderBy(*order)
    ranked = keyed.withColumn("_in", F.row_number().over(w) - 1)
    out = ranked.join(offsets, [*groups, "_bkt"]).withColumn(rank_col, (F.col("_off") + F.col("_in")).cast("long"))
    return out.drop("_bkt", "_in", "_off")


def global_rank(df: DataFrame, order, rank_col: str = "rank", num_buckets: int | None = None) -> DataFrame:
    """Add `rank_col`: the 0-based position of each row in ascending `order` over the whole table."""
    return rank_within(df, [], order, rank_col, num_buckets).drop(f"{rank_col}_n")


def quantiles_long(df: DataFrame, columns: list[str], qs: list[float], num_buckets: int | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation at position q (n - 1), zero-based.

    Returns one row per (column, q): `column`, `q`, `value` (null for a column without values).
    Equal values are counted first, so a value that many rows share is one row, and running counts are taken in
    value buckets. Only the two order statistics around each position are kept.
    """
    n = _n_buckets(df, num_buckets)
    probs = [i / n for i in range(1, n)]
    # Bucket bounds of every column from one aggregate; each column is cut at its own bounds.
    got = df.agg(*[F.percentile_approx(F.col(c).cast("double"), probs, 10000).alias(c) for c in columns]).first()
    v = F.col("v")
    bucket = F.lit(0)
    for c in columns:
        bounds = sorted({float(b) for b in (got[c] or []) if b is not None})
        bucket = F.when(F.col("column") == F.lit(c), _search(v, bounds, 0, len(bounds))).otherwise(bucket)
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in columns])
        ).alias("s")
    ).select("s.column", "s.v").where(F.col("v").isNotNull())
    counted = long.groupBy("column", "v").agg(F.count(F.lit(1)).alias("c")).withColumn("_bkt", bucket)
    before = Window.partitionBy("column").orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counted.groupBy("column", "_bkt").agg(F.sum("c").alias("_c")).select(
        "column", "_bkt", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    upto = Window.partitionBy("column", "_bkt").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    # Value v holds the positions from `start` to before `stop`.
    placed = counted.withColumn("_in", F.sum("c").over(upto)).join(offsets, ["column", "_bkt"]).select(
        "column", "v", (F.col("_off") + F.col("_in") - F.col("c")).alias("start"), (F.col("_off") + F.col("_in")).alias("stop"))
    qdf = df.sparkSession.createDataFrame([(c, float(q)) for c in columns for q in qs], "column string, q double")
    sizes = placed.groupBy("column").agg(F.max("stop").alias("n"))
    targets = (
        qdf.join(sizes, "column", "left")
        .withColumn("x", F.col("q") * (F.col("n") - 1))
        .withColumn("lo", F.floor("x").cast("long"))
        .withColumn("hi", F.ceil("x").cast("long"))
        .withColumn("frac", F.col("x") - F.col("lo"))
    )
    holds = lambda at: (F.col(at) >= F.col("start")) & (F.col(at) < F.col("stop"))
    # One row for each column and quantile asked for.
    picks = placed.join(F.broadcast(targets.select("column", "q", "lo", "hi")), "column").where(holds("lo") | holds("hi"))
    agg = picks.groupBy("column", "q").agg(F.max(F.when(holds("lo"), F.col("v"))).alias("v_lo"), F.max(F.when(holds("hi"), F.col("v"))).alias("v_hi"))
    return (
        targets.join(agg, ["column", "q"], "left")
        .select(
            "column",
            "q",
            (F.col("v_lo") + F.col("frac") * (F.col("v_hi") - F.col("v_lo"))).alias("value"),
        )
    )


def quantile_map(df: DataFrame, columns: list[str], qs: list[float]) -> dict[tuple[str, float], float | None]:
    """Exact quantiles as plain numbers, for use as model parameters (a handful of values)."""
    rows = quantiles_long(df, columns, qs).collect()
    return {(r["column"], r["q"]): r["value"] for r in rows}


def largest_remainder_quotas(counts: DataFrame, class_col: str, total) -> DataFrame:
    """Seats per class: floor(T n_c / n), remaining seats to the largest fractional parts,
    ties to the smaller class value. `counts` has `class_col` and `n_c` (one row per class);
    `total` is a column (or literal) holding T. Runs on the small per-class table."""
    n_all = F.sum("n_c").over(Window.partitionBy(F.lit(1)))
    exact = F.col("_T") * F.col("n_c") / F.col("_n")
    base = (
        counts.withColumn("_T", total)
        .withColumn("_n", n_all)
        .withColumn("_exact", exact)
        .withColumn("_floor", F.floor("_exact").cast("long"))
        .withColumn("_frac", F.col("_exact") - F.col("_floor"))
    )
    left = F.col("_T") - F.sum("_floor").over(Window.partitionBy(F.lit(1)))
    order = Window.partitionBy(F.lit(1)).orderBy(F.desc("_frac"), F.col(class_col))
    return (
        base.withColumn("_left", left)
        .withColumn("_r", F.row_number().over(order))
        .withColumn("seats", F.col("_floor") + F.when(F.col("_r") <= F.col("_left"), 1).otherwise(0))
        .drop("_T", "_n", "_exact", "_floor", "_frac", "_left", "_r")
    )
