"""GPS tracks: lines, projections, centres, lengths, map surroundings and the track dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import geo
from cairn.session import job_dir, read_table


def points(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "track_points")


def lines(spark: SparkSession, base: str) -> DataFrame:
    return geo.track_lines(points(spark, base))


def mercator_points(spark: SparkSession, base: str) -> DataFrame:
    p = points(spark, base)
    return p.select("track_id", "segment_no", "point_no", geo.mercator_x("longitude").alias("x"), geo.mercator_y("latitude").alias("y"))


def centers(spark: SparkSession, base: str) -> DataFrame:
    return points(spark, base).groupBy("track_id").agg(
        F.avg("latitude").alias("center_lat"), F.avg("longitude").alias("center_lon"), F.count(F.lit(1)).alias("n_points")
    )


def lengths(spark: SparkSession, base: str) -> DataFrame:
    return geo.track_lengths(points(spark, base))


def spatial_context(spark: SparkSession, base: str) -> DataFrame:
    return geo.spatial_context(centers(spark, base), read_table(spark, base, "map_features"))


def dataset(spark: SparkSession, base: str) -> DataFrame:
    """Centre, surroundings, image path and Mercator length per track, written as a table."""
    c = centers(spark, base).select("track_id", "center_lat", "center_lon")
    out = (
        c.join(spatial_context(spark, base), "track_id", "left")
        .join(lengths(spark, base).select("track_id", F.col("length_mercator").alias("length_m")), "track_id", "left")
        .select("track_id", "center_lat", "center_lon", "amenities", "highways", "naturals", "n_features",
                F.concat(F.lit("track_images/"), F.col("track_id"), F.lit(".png")).alias("image_path"), "length_m")
    )
    path = job_dir(spark, "track_dataset", fresh=True)
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB)

LINES_SQL = """
SELECT track_id, count(*) AS n_points,
       list({'x': longitude, 'y': latitude} ORDER BY segment_no, point_no) AS coords
FROM track_points GROUP BY track_id
"""

MERCATOR_SQL = """
SELECT track_id, segment_no, point_no, 6378137.0 * radians(longitude) AS x,
       6378137.0 * ln(tan(pi() / 4 + radians(latitude) / 2)) AS y
FROM track_points
"""

CENTERS_SQL = """
SELECT track_id, avg(latitude) AS center_lat, avg(longitude) AS center_lon, count(*) AS n_points
FROM track_points GROUP BY track_id
"""

LENGTHS_SQL = """
WITH p AS (SELECT track_id, segment_no, point_no, latitude, longitude,
                  6378137.0 * radians(longitude) AS mx, 6378137.0 * ln(tan(pi() / 4 + radians(latitude) / 2)) AS my
           FROM track_points),
l AS (SELECT *, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon, lag(mx) OVER w AS pmx, lag(my) OVER w AS pmy
      FROM p WINDOW w AS (PARTITION BY track_id ORDER BY segment_no, point_no))
SELECT track_id,
  coalesce(sum(sqrt((mx - pmx) * (mx - pmx) + (my - pmy) * (my - pmy))), 0) AS length_mercator,
  coalesce(sum(2 * 6371008.8 * asin(sqrt(pow(sin((radians(latitude) - radians(plat)) / 2), 2)
      + cos(radians(plat)) * cos(radians(latitude)) * pow(sin((radians(longitude) - radians(plon)) / 2), 2)))), 0) AS length_haversine
FROM l GROUP BY track_id
"""

SPATIAL_CONTEXT_SQL = """
WITH c AS (SELECT track_id, avg(latitude) AS clat, avg(longitude) AS clon FROM track_points GROUP BY track_id),
f AS (SELECT * FROM map_features WHERE coalesce(highway, building, amenity, leisure, "natural", landuse, shop) IS NOT NULL),
n AS (SELECT c.track_id, f.feature_id, f.amenity, f.highway, f."natural" FROM c JOIN f
      ON abs(f.latitude - c.clat) <= 500 / 111320.0 AND abs(f.longitude - c.clon) <= 500 / (111320.0 * cos(radians(c.clat)))),
a AS (SELECT track_id, list_sort(list_distinct(list(amenity) FILTER (WHERE amenity IS NOT NULL))) AS amenities,
             list_sort(list_distinct(list(highway) FILTER (WHERE highway IS NOT NULL))) AS highways,
             list_sort(list_distinct(list("natural") FILTER (WHERE "natural" IS NOT NULL))) AS naturals,
             count(DISTINCT feature_id) AS n_features FROM n GROUP BY track_id)
SELECT c.track_id, coalesce(a.amenities, []::VARCHAR[]) AS amenities, coalesce(a.highways, []::VARCHAR[]) AS highways,
       coalesce(a.naturals, []::VARCHAR[]) AS naturals, coalesce(a.n_features, 0) AS n_features
FROM c LEFT JOIN a ON a.track_id = c.track_id
"""
