"""Projections, filters and cleaning of tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.functions.core import LIMITS, col, nan_to_null
from cairn.functions.ranking import quantile_map


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep one row per key: the one with the largest `order` tuple.

    A `max_by` aggregate rather than a window: it combines map-side, so a hot key is reduced
    before the shuffle instead of being sorted in one task.
    """
    others = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*[F.col(c) for c in others]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*keys).agg(best.alias("_best")).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in others])


def nan_to_null_cols(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.withColumns({c: nan_to_null(c) for c in columns})


def select_numeric(df: DataFrame, exclude: list[str] = ()) -> DataFrame:
    """Keep numeric columns."""
    keep = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in exclude]
    return df.select(*keep)


def filter_isin(df: DataFrame, column: str, values) -> DataFrame:
    """Keep rows whose value is listed; `None` keeps all."""
    if values is None:
        return df
    return df.where(F.col(column).isin(list(values)))


def _as_date(d) -> dt.date:
    if isinstance(d, dt.datetime):
        return d.date()
    if isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d))


def filter_date_range(df: DataFrame, column: str, first_day=None, last_day=None) -> DataFrame:
    """UTC days, both ends included: first 00:00 <= ts < last + 1 day (a half-open range)."""
    if first_day is not None:
        start = dt.datetime.combine(_as_date(first_day), dt.time(0))
        df = df.where(F.col(column) >= F.lit(start))
    if last_day is not None:
        end = dt.datetime.combine(_as_date(last_day) + dt.timedelta(days=1), dt.time(0))
        df = df.where(F.col(column) < F.lit(end))
    return df


def pct_of_limit(df: DataFrame, limits: dict[str, float] = LIMITS, suffix: str = "_pct") -> DataFrame:
    """Each measure as a percentage of its limit; null stays null."""
    return df.withColumns({f"{m}{suffix}": F.col(m) / F.lit(lim) * 100.0 for m, lim in limits.items()})


def impute_median(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fill nulls of each column with its exact median (mean of the middle two for even counts).

    The medians are computed by a distributed rank and applied as literals (one per column).
    """
    med = {c: v for (c, _), v in quantile_map(df, columns, [0.5]).items()}
    return df.withColumns(
        {c: F.coalesce(F.col(c).cast("double"), F.lit(med.get(c)).cast("double")) for c in columns}
    )


def standard_scale_fit(df: DataFrame, columns: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population std of each column (std 1 where 0 or undefined): the scaler."""
    aggs = []
    for c in columns:
        aggs.append(F.avg(c).alias(f"{c}__mean"))
        aggs.append(F.stddev_pop(c).alias(f"{c}__std"))
    r = df.agg(*aggs).first()
    out = {}
    for c in columns:
        m = r[f"{c}__mean"]
        s = r[f"{c}__std"]
        out[c] = (float(m) if m is not None else 0.0, float(s) if s else 1.0)
    return out


def scale_with(df: DataFrame, params: dict[str, tuple[float, float]], suffix: str = "") -> DataFrame:
    """(x - mean) / std with a fitted scaler."""
    return df.withColumns({f"{c}{suffix}": (F.col(c) - F.lit(m)) / F.lit(s) for c, (m, s) in params.items()})


def bin_fixed(c, edges: list[float]) -> Column:
    """Right-closed bins (e0, e1], (e1, e2], ... with the last bin open above; <= e0 is null."""
    c = col(c)
    expr = F.when(c.isNull() | (c <= F.lit(edges[0])), F.lit(None).cast("int"))
    for i, e in enumerate(edges[1:]):
        expr = expr.when(c <= F.lit(e), F.lit(i))
    return expr.otherwise(F.lit(len(edges) - 1)).cast("int")


def bin_by_cuts(c, cuts: list[Column | float]) -> Column:
    """Classes between cut points c0 <= c1 <= ...: [c0, c1] is 0, (c1, c2] is 1, ...;
    a value goes to the lowest class whose interval holds it."""
    c = col(c)
    cuts = [x if isinstance(x, Column) else F.lit(x) for x in cuts]
    expr = F.when(c < cuts[0], F.lit(None).cast("int"))
    for i, e in enumerate(cuts[1:]):
        expr = expr.when(c <= e, F.lit(i))
    return expr.cast("int")


def validate_decimal(c) -> Column:
    """Parse trimmed text as a finite decimal number with '.' separator, else null."""
    t = F.trim(col(c))
    ok = t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    v = t.try_cast("double")
    return F.when(ok & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)
