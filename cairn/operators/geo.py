"""Geometry on coordinate arrays: polygon centroids, Web Mercator, track lines and lengths,
and the grid-cell join of map features near track centres."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_MERCATOR = 6378137.0
EARTH_MEAN = 6371008.8
DEG_M = 111320.0


def polygon_centroids(df: DataFrame, id_col: str, rings_col: str) -> DataFrame:
    """Area and area centroid per polygon: the outline counts positive and every later ring
    (a hole) negative, each by the absolute value of its shoelace area."""
    r = df.select(id_col, F.posexplode(rings_col).alias("ri", "ring"))
    # Consecutive vertex pairs of each closed ring, built inside the row (no shuffle).
    pairs = F.transform(F.sequence(F.lit(0), F.size("ring") - 2), lambda i: F.struct(
        F.col("ring")[i]["x"].alias("x0"), F.col("ring")[i]["y"].alias("y0"),
        F.col("ring")[i + 1]["x"].alias("x1"), F.col("ring")[i + 1]["y"].alias("y1")))
    r = r.where(F.size("ring") >= 2).withColumn("pp", pairs)

    def total(f):
        return F.aggregate("pp", F.lit(0.0), lambda acc, p: acc + f(p))

    def cross(p):
        return p["x0"] * p["y1"] - p["x1"] * p["y0"]

    r = r.select(
        id_col, "ri",
        (total(cross) / 2).alias("a"),
        (total(lambda p: (p["x0"] + p["x1"]) * cross(p)) / 6).alias("mx"),
        (total(lambda p: (p["y0"] + p["y1"]) * cross(p)) / 6).alias("my"),
    )
    sg = F.when(F.col("ri") == 0, 1.0).otherwise(-1.0) * F.when(F.col("a") < 0, -1.0).otherwise(1.0)
    tot = r.groupBy(id_col).agg(F.sum(sg * F.col("a")).alias("area"), F.sum(sg * F.col("mx")).alias("mx"), F.sum(sg * F.col("my")).alias("my"))
    return tot.select(id_col, "area", (F.col("mx") / F.col("area")).alias("cx"), (F.col("my") / F.col("area")).alias("cy"))


def mercator_x(lon) -> Column:
    return F.lit(EARTH_MERCATOR) * F.radians(lon)


def mercator_y(lat) -> Column:
    return F.lit(EARTH_MERCATOR) * F.log(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2))


def haversine(lat1, lon1, lat2, lon2, radius: float = EARTH_MEAN) -> Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.sin(dp / 2) ** 2 + F.cos(p1) * F.cos(p2) * F.sin(dl / 2) ** 2
    return F.lit(2 * radius) * F.asin(F.sqrt(a))


def track_lines(points: DataFrame) -> DataFrame:
    """One ordered coordinate list per track (segments concatenated)."""
    pts = F.array_sort(F.collect_list(F.struct("segment_no", "point_no", F.col("longitude").alias("x"), F.col("latitude").alias("y"))))
    lines = points.groupBy("track_id").agg(pts.alias("_p"))
    coords = F.transform("_p", lambda p: F.struct(p["x"].alias("x"), p["y"].alias("y")))
    return lines.select("track_id", F.size("_p").cast("long").alias("n_points"), coords.alias("coords"))


def track_lengths(points: DataFrame) -> DataFrame:
    """Planar Mercator length and great-circle length per track, by `lag` over its points."""
    w = Window.partitionBy("track_id").orderBy("segment_no", "point_no")
    p = points.select(
        "track_id", "segment_no", "point_no", "latitude", "longitude",
        mercator_x("longitude").alias("mx"), mercator_y("latitude").alias("my"),
    )
    p = p.withColumns({
        "plat": F.lag("latitude").over(w), "plon": F.lag("longitude").over(w),
        "pmx": F.lag("mx").over(w), "pmy": F.lag("my").over(w),
    })
    return p.groupBy("track_id").agg(
        F.coalesce(F.sum(F.hypot(F.col("mx") - F.col("pmx"), F.col("my") - F.col("pmy"))), F.lit(0.0)).alias("length_mercator"),
        F.coalesce(F.sum(haversine("plat", "plon", "latitude", "longitude")), F.lit(0.0)).alias("length_haversine"),
    )


TAGS = ["highway", "building", "amenity", "leisure", "natural", "landuse", "shop"]


def spatial_context(centers: DataFrame, features: DataFrame, half_side_m: float = 500.0) -> DataFrame:
    """Features with any tag whose point lies in the box of +-half_side_m round each centre.

    Both sides are keyed by grid cells, so the join is an equi-join: each centre probes all cells
    that its box touches, and the exact box test runs on those candidates only.
    """
    dlat = half_side_m / DEG_M
    tagged = features.where(F.greatest(*[F.col(t).isNotNull() for t in TAGS]))
    # Wide enough that boxes up to 85 degrees of latitude touch three cells at most.
    cell_lat = dlat
    cell_lon = half_side_m / (DEG_M * math.cos(math.radians(85.0)))
    f = tagged.select(
        "feature_id", "latitude", "longitude", "amenity", "highway", "natural",
        F.floor(F.col("latitude") / cell_lat).cast("long").alias("cy"),
        F.floor(F.col("longitude") / cell_lon).cast("long").alias("cx"),
    )
    c = centers.select("track_id", "center_lat", "center_lon")
    # Near the poles a box spans many degrees of longitude, at most all of them.
    dlon = F.least(F.lit(half_side_m) / (F.lit(DEG_M) * F.greatest(F.cos(F.radians("center_lat")), F.lit(1e-9))), F.lit(360.0))
    cells = lambda at, half, size: F.explode(F.sequence(F.floor((at - half) / size).cast("long"), F.floor((at + half) / size).cast("long")))
    probe = c.where("center_lat is not null and center_lon is not null").select("*", cells(F.col("center_lat"), F.lit(dlat), cell_lat).alias("cy"))
    probe = probe.select("*", cells(F.col("center_lon"), dlon, cell_lon).alias("cx"))
    near = probe.join(f, ["cy", "cx"]).where(
        (F.abs(F.col("latitude") - F.col("center_lat")) <= F.lit(dlat)) & (F.abs(F.col("longitude") - F.col("center_lon")) <= dlon)
    )
    agg = near.groupBy("track_id").agg(
        F.array_sort(F.collect_set("amenity")).alias("amenities"),
        F.array_sort(F.collect_set("highway")).alias("highways"),
        F.array_sort(F.collect_set("natural")).alias("naturals"),
        F.count_distinct("feature_id").alias("n_features"),
    )
    empty = F.array().cast("array<string>")
    return c.select("track_id").join(agg, "track_id", "left").select(
        "track_id",
        F.coalesce("amenities", empty).alias("amenities"),
        F.coalesce("highways", empty).alias("highways"),
        F.coalesce("naturals", empty).alias("naturals"),
        F.coalesce("n_features", F.lit(0)).cast("long").alias("n_features"),
    )
