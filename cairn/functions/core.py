"""Column helpers shared by every job: the seeded hash uniform, NaN cleaning, safe division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42

# Limits of the six pollutants used by the dashboard jobs.
LIMITS = {"co": 5.0, "no2": 0.04, "so2": 0.05, "o3": 0.06, "pm25": 15.0, "pm10": 45.0}
MEASURES = ["co", "no2", "so2", "o3", "pm25", "pm10"]
AIR_VALUES = MEASURES + ["aqi"]


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def u(*parts, seed: int = SEED) -> Column:
    """Uniform in [0, 1): first 8 hex digits of md5('seed:p1:p2...') divided by 2^32.

    Depends only on the key, so it is stable under retries and repartitioning, and any SQL
    engine with md5 can reproduce it.
    """
    key = F.concat_ws(":", F.lit(str(seed)), *[col(p).cast("string") for p in parts])
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def nan_to_null(c) -> Column:
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def safe_div(a, b) -> Column:
    """a / b, 0 when b is 0 or null (the convention of the classification metrics)."""
    a, b = col(a), col(b)
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def exceeds_any(limits: dict[str, float] = LIMITS) -> Column:
    """True when any measure is strictly above its limit; null never exceeds."""
    out = F.lit(False)
    for m, lim in limits.items():
        out = out | F.coalesce(F.col(m) > F.lit(lim), F.lit(False))
    return out
