"""Air-quality readings: curation and the dashboard queries.

Every query here starts from the *current* readings: one row per station hour, the version with
the latest `ingested_at` (then the largest `reading_id`), NaN measures as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.functions.core import AIR_VALUES, LIMITS, MEASURES, exceeds_any
from cairn.operators import prep
from cairn.session import job_dir, read_table
from cairn.sources import shared_files

AIR_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        *[T.StructField(m, T.DoubleType()) for m in AIR_VALUES],
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("note", T.StringType()),
    ]
)

CURRENT_COLUMNS = ["station_id", "ts", "reading_id", "city", *AIR_VALUES, "ingested_at", "note"]


def current_of(raw: DataFrame, columns: list[str] = CURRENT_COLUMNS) -> DataFrame:
    """Collapse raw deliveries to the current version of each (station_id, ts), with these keys and `columns`.

    Only what is asked for is read and shuffled: the versions travel whole, so later column pruning cannot narrow them.
    """
    keys, order = ["station_id", "ts"], ["ingested_at", "reading_id"]
    kept = list(dict.fromkeys([*keys, *columns]))
    cur = prep.latest_per_key(raw.select(*dict.fromkeys([*kept, *order])), keys, order)
    return prep.nan_to_null_cols(cur, [c for c in AIR_VALUES if c in kept]).select(*kept)


def current_readings(spark: SparkSession, base: str, columns: list[str] = CURRENT_COLUMNS) -> DataFrame:
    return current_of(read_table(spark, base, "air_readings", AIR_SCHEMA), columns)


def upsert_current(spark: SparkSession, incoming: DataFrame, table_dir: str) -> DataFrame:
    """Merge `incoming` raw rows into the curated table under `table_dir`.

    Each merge writes a complete new version folder, which counts once Spark has marked it as written. A job stopped
    half-way leaves the previous version in force, and a rerun repeats the merge from it. Merging the same rows again
    gives the same table.
    """
    done = [v for v in shared_files.names(table_dir) if shared_files.exists(f"{table_dir}/{v}/_SUCCESS")]
    merged = incoming.select(*AIR_SCHEMA.fieldNames())
    if done:
        merged = merged.unionByName(spark.read.schema(AIR_SCHEMA).parquet(f"{table_dir}/{max(done)}"))
    out = f"{table_dir}/v{int(max(done)[1:]) + 1 if done else 1:06d}"
    current_of(merged).write.mode("overwrite").parquet(out)
    return spark.read.schema(AIR_SCHEMA).parquet(out).select(*CURRENT_COLUMNS)


def readings_current(spark: SparkSession, base: str) -> DataFrame:
    """Curated table of current readings, merged into the shared folder as an upsert."""
    raw = read_table(spark, base, "air_readings", AIR_SCHEMA)
    return upsert_current(spark, raw, job_dir(spark, "air_readings_current", base=base))


def in_range(spark: SparkSession, base: str, cities=None, first_day=None, last_day=None, values: list[str] = MEASURES) -> DataFrame:
    """Cities and `values` of the current readings of some cities and days."""
    cur = current_readings(spark, base, ["city", *values])
    cur = prep.filter_isin(cur, "city", cities)
    return prep.filter_date_range(cur, "ts", first_day, last_day)


def top_cities(spark: SparkSession, base: str, cities=None, first_day=None, last_day=None, k: int = 10) -> DataFrame:
    """The k cities with the highest mean PM2.5 in range, its share of the limit, and whether any
    reading exceeded a limit."""
    rows = in_range(spark, base, cities, first_day, last_day)
    per_city = (
        rows.groupBy("city")
        .agg(F.avg("pm25").alias("mean_pm25"), F.bool_or(exceeds_any()).alias("any_exceedance"))
        .where(F.col("mean_pm25").isNotNull())
    )
    top = per_city.orderBy(F.desc("mean_pm25"), F.asc("city")).limit(k)
    # At most k rows remain, so a global window is cheap here.
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("mean_pm25"), F.asc("city"))).cast("int").alias("rank"),
        "city",
        "mean_pm25",
        (F.col("mean_pm25") / F.lit(LIMITS["pm25"]) * 100.0).alias("pct_of_limit"),
        "any_exceedance",
    )


def kpi_summary(spark: SparkSession, base: str, cities=None, first_day=None, last_day=None) -> DataFrame:
    rows = in_range(spark, base, cities, first_day, last_day)
    return rows.agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_distinct("city").alias("n_cities"),
        F.count_distinct(F.when(exceeds_any(), F.col("city"))).alias("n_cities_exceeding"),
    )


def mean_pct_of_limit(spark: SparkSession, base: str, cities=None, first_day=None, last_day=None) -> DataFrame:
    rows = in_range(spark, base, cities, first_day, last_day)
    means = rows.agg(*[F.avg(m).alias(m) for m in MEASURES])
    long = means.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("measure"), F.col(m).alias("mean"), F.lit(LIMITS[m]).alias("limit"))
                    for m in MEASURES
                ]
            )
        ).alias("s")
    ).select("s.*")
    return long.withColumn("pct", F.col("mean") / F.col("limit") * 100.0)


def reading_limits(spark: SparkSession, base: str) -> DataFrame:
    cur = current_readings(spark, base, ["reading_id", *MEASURES])
    return prep.pct_of_limit(cur).select(
        "reading_id", "station_id", "ts", *[f"{m}_pct" for m in MEASURES], exceeds_any().alias("exceeds")
    )


def city_means(spark: SparkSession, base: str, cities=None, first_day=None, last_day=None) -> DataFrame:
    rows = in_range(spark, base, cities, first_day, last_day, AIR_VALUES).where(F.col("city").isNotNull())
    return rows.groupBy("city").agg(F.count(F.lit(1)).alias("n"), *[F.avg(m).alias(m) for m in AIR_VALUES])


def date_extent(spark: SparkSession, base: str) -> DataFrame:
    raw = read_table(spark, base, "air_readings", AIR_SCHEMA)
    return (
        raw.where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count_distinct("station_id").alias("n_stations"))
    )


def hourly_fill(spark: SparkSession, base: str) -> DataFrame:
    """Complete hourly PM2.5 per station, gaps filled linearly in hour position; leading gaps
    stay null and trailing gaps repeat the last known value."""
    cur = current_readings(spark, base, ["pm25"])
    bounds = cur.groupBy("station_id").agg(F.min("ts").alias("t0"), F.max("ts").alias("t1"))
    grid = bounds.select(
        "station_id", "t0", F.explode(F.sequence("t0", "t1", F.expr("INTERVAL 1 HOUR"))).alias("ts")
    )
    full = grid.join(cur, ["station_id", "ts"], "left").withColumn(
        "pos", ((F.unix_micros("ts") - F.unix_micros("t0")) / F.lit(3_600_000_000)).cast("long")
    )
    known = F.when(F.col("pm25").isNotNull(), F.struct(F.col("pos").alias("p"), F.col("pm25").alias("v")))
    # Both are running frames (linear); a frame reaching to unbounded following would be
    # re-evaluated per row.
    fwd = Window.partitionBy("station_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    bwd = Window.partitionBy("station_id").orderBy(F.desc("pos")).rowsBetween(Window.unboundedPreceding, 0)
    before = F.last(known, ignorenulls=True).over(fwd)
    after = F.last(known, ignorenulls=True).over(bwd)
    filled = full.withColumn("b", before).withColumn("a", after)
    interp = F.col("b.v") + (F.col("a.v") - F.col("b.v")) * (
        (F.col("pos") - F.col("b.p")) / F.when(F.col("a.p") == F.col("b.p"), 1).otherwise(F.col("a.p") - F.col("b.p"))
    )
    value = (
        F.when(F.col("pm25").isNotNull(), F.col("pm25"))
        .when(F.col("b").isNull(), F.lit(None).cast("double"))
        .when(F.col("a").isNull(), F.col("b.v"))
        .otherwise(interp)
    )
    return filled.select("station_id", "ts", "pm25", value.alias("pm25_filled"))


def corr_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Pearson r for every ordered pair of the seven values over pairwise-complete rows."""
    cur = current_readings(spark, base, AIR_VALUES).select(*AIR_VALUES)
    from cairn.operators.stats import pairwise_corr

    return pairwise_corr(cur, AIR_VALUES)


def float32_report(spark: SparkSession, base: str) -> DataFrame:
    raw = read_table(spark, base, "air_readings", AIR_SCHEMA)
    agg = raw.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(m).alias(m) for m in AIR_VALUES])
    long = agg.select(
        "_rows",
        F.explode(F.array(*[F.struct(F.lit(m).alias("column"), F.col(m).alias("non_null")) for m in AIR_VALUES])).alias("s"),
    )
    return long.select(
        F.col("s.column").alias("column"),
        F.lit("double").alias("type_before"),
        F.lit("float").alias("type_after"),
        F.col("s.non_null").alias("non_null"),
        (F.col("_rows") * 8).alias("bytes_before"),
        (F.col("_rows") * 4).alias("bytes_after"),
    )


DAILY_REPORT_SQL = """
SELECT city, to_date(ts) AS day, count(*) AS n_readings, avg(pm25) AS mean_pm25
FROM {table}
WHERE city IS NOT NULL
GROUP BY city, to_date(ts)
"""


def daily_sql_report(spark: SparkSession, base: str, table_name: str = "air_current") -> DataFrame:
    """Save current readings as a named table (replacing it) and answer SQL over it."""
    from cairn.sources.sinks import save_table

    save_table(spark, current_readings(spark, base), table_name, location=job_dir(spark, f"tables/{table_name}", fresh=True))
    return spark.sql(DAILY_REPORT_SQL.format(table=table_name))


# Reference SQL (DuckDB) for the queries above, over the raw table `air_readings`.
CURRENT_SQL = """
cur AS (
  SELECT station_id, ts, reading_id, city,
    CASE WHEN isnan(co) THEN NULL ELSE co END AS co,
    CASE WHEN isnan(no2) THEN NULL ELSE no2 END AS no2,
    CASE WHEN isnan(so2) THEN NULL ELSE so2 END AS so2,
    CASE WHEN isnan(o3) THEN NULL ELSE o3 END AS o3,
    CASE WHEN isnan(pm25) THEN NULL ELSE pm25 END AS pm25,
    CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END AS pm10,
    CASE WHEN isnan(aqi) THEN NULL ELSE aqi END AS aqi,
    ingested_at, note
  FROM (SELECT *, row_number() OVER (PARTITION BY station_id, ts ORDER BY ingested_at DESC, reading_id DESC) AS rn
        FROM air_readings) t
  WHERE rn = 1)
"""

EXCEEDS_SQL = (
    "(coalesce(co > 5.0, false) OR coalesce(no2 > 0.04, false) OR coalesce(so2 > 0.05, false) "
    "OR coalesce(o3 > 0.06, false) OR coalesce(pm25 > 15.0, false) OR coalesce(pm10 > 45.0, false))"
)

READINGS_CURRENT_SQL = "WITH " + CURRENT_SQL + " SELECT * FROM cur"

TOP_CITIES_SQL = (
    "WITH " + CURRENT_SQL + f""",
per AS (SELECT city, avg(pm25) AS mean_pm25, bool_or({EXCEEDS_SQL}) AS any_exceedance
        FROM cur GROUP BY city HAVING count(pm25) > 0)
SELECT CAST(row_number() OVER (ORDER BY mean_pm25 DESC, city) AS INTEGER) AS rank, city, mean_pm25,
       mean_pm25 / 15.0 * 100 AS pct_of_limit, any_exceedance
FROM per QUALIFY rank <= 10
"""
)

KPI_SUMMARY_SQL = (
    "WITH " + CURRENT_SQL + f"""
SELECT count(*) AS n_readings, count(DISTINCT city) AS n_cities,
       count(DISTINCT CASE WHEN {EXCEEDS_SQL} THEN city END) AS n_cities_exceeding
FROM cur
"""
)

MEAN_PCT_OF_LIMIT_SQL = (
    "WITH " + CURRENT_SQL + """,
lim(measure, lim) AS (VALUES ('co', 5.0::DOUBLE), ('no2', 0.04::DOUBLE), ('so2', 0.05::DOUBLE),
                              ('o3', 0.06::DOUBLE), ('pm25', 15.0::DOUBLE), ('pm10', 45.0::DOUBLE)),
m AS (SELECT avg(co) AS co, avg(no2) AS no2, avg(so2) AS so2, avg(o3) AS o3, avg(pm25) AS pm25, avg(pm10) AS pm10 FROM cur),
l AS (UNPIVOT m ON co, no2, so2, o3, pm25, pm10 INTO NAME measure VALUE mean)
SELECT lim.measure, l.mean, lim.lim AS "limit", l.mean / lim.lim * 100 AS pct
FROM lim LEFT JOIN l ON l.measure = lim.measure
"""
)

READING_LIMITS_SQL = (
    "WITH " + CURRENT_SQL + f"""
SELECT reading_id, station_id, ts, co / 5.0 * 100 AS co_pct, no2 / 0.04 * 100 AS no2_pct,
       so2 / 0.05 * 100 AS so2_pct, o3 / 0.06 * 100 AS o3_pct, pm25 / 15.0 * 100 AS pm25_pct,
       pm10 / 45.0 * 100 AS pm10_pct, {EXCEEDS_SQL} AS exceeds
FROM cur
"""
)

CITY_MEANS_SQL = (
    "WITH " + CURRENT_SQL + """
SELECT city, count(*) AS n, avg(co) AS co, avg(no2) AS no2, avg(so2) AS so2, avg(o3) AS o3,
       avg(pm25) AS pm25, avg(pm10) AS pm10, avg(aqi) AS aqi
FROM cur WHERE city IS NOT NULL GROUP BY city
"""
)

DATE_EXTENT_SQL = """
SELECT city, min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT station_id) AS n_stations
FROM air_readings WHERE city IS NOT NULL GROUP BY city
"""

HOURLY_FILL_SQL = (
    "WITH " + CURRENT_SQL + """,
b AS (SELECT station_id, min(ts) AS t0, max(ts) AS t1 FROM cur GROUP BY station_id),
g AS (SELECT station_id, t0, unnest(generate_series(t0, t1, INTERVAL 1 HOUR)) AS ts FROM b),
f AS (SELECT g.station_id, g.ts, cur.pm25, (epoch(g.ts) - epoch(g.t0)) / 3600 AS pos
      FROM g LEFT JOIN cur ON cur.station_id = g.station_id AND cur.ts = g.ts),
w AS (SELECT *,
        last_value(CASE WHEN pm25 IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS bp,
        last_value(pm25 IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS bv,
        first_value(CASE WHEN pm25 IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS ap,
        first_value(pm25 IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS av
      FROM f)
SELECT station_id, ts, pm25,
  CASE WHEN pm25 IS NOT NULL THEN pm25
       WHEN bp IS NULL THEN NULL
       WHEN ap IS NULL THEN bv
       ELSE bv + (av - bv) * ((pos - bp) / (ap - bp)) END AS pm25_filled
FROM w
"""
)

FLOAT32_REPORT_SQL = """
WITH n AS (SELECT count(*) AS r FROM air_readings),
c AS (SELECT count(co) AS co, count(no2) AS no2, count(so2) AS so2, count(o3) AS o3, count(pm25) AS pm25,
             count(pm10) AS pm10, count(aqi) AS aqi FROM air_readings),
l AS (UNPIVOT c ON co, no2, so2, o3, pm25, pm10, aqi INTO NAME "column" VALUE non_null)
SELECT l."column", 'double' AS type_before, 'float' AS type_after, l.non_null, n.r * 8 AS bytes_before, n.r * 4 AS bytes_after
FROM l, n
"""

CORR_MATRIX_SQL = (
    "WITH " + CURRENT_SQL + """,
l AS (SELECT row_number() OVER () AS rid, * FROM cur),
u AS (UNPIVOT (SELECT rid, co, no2, so2, o3, pm25, pm10, aqi FROM l) ON co, no2, so2, o3, pm25, pm10, aqi INTO NAME name VALUE v),
names(name) AS (VALUES ('co'), ('no2'), ('so2'), ('o3'), ('pm25'), ('pm10'), ('aqi')),
pairs AS (SELECT x.name AS a, y.name AS b FROM names x, names y),
j AS (SELECT ua.name AS a, ub.name AS b, ua.v AS va, ub.v AS vb FROM u ua JOIN u ub ON ua.rid = ub.rid),
s AS (SELECT a, b, count(*) AS n, var_pop(va) AS xa, var_pop(vb) AS xb, corr(va, vb) AS r FROM j GROUP BY a, b)
SELECT pairs.a, pairs.b, coalesce(s.n, 0) AS n,
  CASE WHEN s.n >= 2 AND s.xa > 0 AND s.xb > 0 THEN s.r END AS r
FROM pairs LEFT JOIN s ON s.a = pairs.a AND s.b = pairs.b
"""
)

DAILY_SQL_REPORT_SQL = (
    "WITH " + CURRENT_SQL + """
SELECT city, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_readings, avg(pm25) AS mean_pm25
FROM cur WHERE city IS NOT NULL GROUP BY city, CAST(ts AT TIME ZONE 'UTC' AS DATE)
"""
)
