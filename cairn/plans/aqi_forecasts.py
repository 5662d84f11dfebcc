"""What the two AQI forecasts are worth, and both of them next to the history they continue.

A city's series holds one value an hour, however many stations it has, so all steps by city are bounded by its time span.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.plans import aqi, aqi_models
from cairn.session import job_dir


def held_out(series: DataFrame) -> DataFrame:
    """`series` (city, ts, y) with `held` set on the last fifth of each city's hours, rounded up, and `n_train`, the number before.

    Cities with a single hour are left out.
    """
    city = Window.partitionBy("city")
    numbered = series.withColumns({"n": F.count(F.lit(1)).over(city), "nth": F.row_number().over(city.orderBy("ts"))})
    parts = numbered.where("n > 1").withColumn("n_train", F.expr("n - (n + 4) div 5"))
    return parts.select("city", "ts", "y", "n_train", (F.col("nth") > F.col("n_train")).alias("held"))


def backtest_forecasts(series: DataFrame) -> DataFrame:
    """Forecasts of the held-out hours by models that saw only the hours before: city, model, n_train, ts, observed, forecast."""
    def seasonal(rows: pd.DataFrame) -> pd.DataFrame:
        seen, held = rows[~rows["held"]], rows[rows["held"]]
        last, at = seen["at"].max() // 3600, held["at"].to_numpy() // 3600
        ahead = aqi_models.continued(seen["at"].to_numpy() // 3600, seen["y"].to_numpy(), int(at.max() - last))
        return held.assign(forecast=ahead[np.maximum(at - last - 1, 0)])[["city", "n_train", "at", "y", "forecast"]]

    parts = held_out(series)
    fit = aqi.calendar_fit(parts.where(~F.col("held")))
    calendar = parts.where("held").join(fit, "city").select("city", F.lit("calendar").alias("model"), "n_train", "ts", F.col("y").alias("observed"),
                                                            aqi.calendar_value().alias("forecast"))
    rows = parts.select("city", "n_train", F.unix_seconds("ts").alias("at"), "y", "held")
    ahead = rows.groupBy("city").applyInPandas(seasonal, "city string, n_train long, at long, y double, forecast double")
    return calendar.unionByName(ahead.select("city", F.lit("sarima").alias("model"), "n_train", F.timestamp_seconds("at").alias("ts"),
                                             F.col("y").alias("observed"), "forecast"))


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Errors by city and model. `r2` is null where all observed values are equal."""
    miss = F.col("forecast") - F.col("observed")
    spread = F.when(F.min("observed") < F.max("observed"), F.var_pop("observed") * F.count("observed"))
    return forecasts.groupBy("city", "model").agg(
        F.first("n_train").alias("n_train"), F.count(F.lit(1)).alias("n_test"), F.min("ts").alias("first_test"), F.avg(F.abs(miss)).alias("mae"),
        F.sqrt(F.avg(miss * miss)).alias("rmse"), (1 - F.sum(miss * miss) / spread).alias("r2"))


def backtest(spark: SparkSession, base: str) -> DataFrame:
    """Hold out the end of each city's hourly AQI, forecast it with both models and compare their errors.

    The forecasts are written to the shared folder, and the errors come from what was written.
    """
    path = job_dir(spark, "aqi_backtest_forecasts", fresh=True)
    backtest_forecasts(aqi.city_hourly_aqi(spark, base)).write.parquet(path)
    return forecast_errors(spark.read.parquet(path))


def filled_hours(series: DataFrame) -> DataFrame:
    """(city, ts, position, value) for every hour from a city's first to its last, numbered from 0; gaps are filled linearly."""
    city = Window.partitionBy("city")
    after = city.orderBy("ts")
    known = series.withColumns({"next_ts": F.lead("ts").over(after), "next_y": F.lead("y").over(after), "first_ts": F.min("ts").over(city)})
    gap = (F.unix_seconds("next_ts") - F.unix_seconds("ts")) / 3600
    hours = known.select("*", F.coalesce(gap, F.lit(1.0)).alias("gap")).select(
        "*", F.explode(F.sequence(F.lit(0), F.ceil("gap").cast("int") - 1)).alias("k"))
    value = F.when(F.col("k") == 0, F.col("y")).otherwise(F.col("y") + (F.col("next_y") - F.col("y")) * F.col("k") / F.col("gap"))
    ts = F.col("ts") + F.make_dt_interval(F.lit(0), F.col("k"))
    return hours.select("city", ts.alias("ts"), _hours_since("first_ts", ts).alias("position"), value.alias("value"))


def _hours_since(first: str, ts: F.Column) -> F.Column:
    return F.floor((F.unix_seconds(ts) - F.unix_seconds(F.col(first))) / 3600)


def forecast_chart(spark: SparkSession, base: str, start: int = 7000, calendar_hours: int = 200, sarima_hours: int = 500) -> DataFrame:
    """Rows to plot: each city's hourly AQI from position `start` on, then the first hours of both forecasts.

    Forecast hours go on with the numbering, and their `history` is null. A city with no hour at `start` or later has forecast hours only.
    """
    series = aqi.city_hourly_aqi(spark, base)
    nothing = F.lit(None).cast("double")
    history = filled_hours(series).where(F.col("position") >= start).select(
        "city", "ts", "position", F.col("value").alias("history"), nothing.alias("calendar"), nothing.alias("sarima"))
    both = aqi.calendar_ahead(series, calendar_hours).select("city", "ts", F.col("forecast").alias("calendar"), nothing.alias("sarima")).unionByName(
        aqi_models.seasonal_ahead(series, sarima_hours).select("city", "ts", nothing.alias("calendar"), F.col("forecast").alias("sarima")))
    ahead = both.groupBy("city", "ts").agg(F.max("calendar").alias("calendar"), F.max("sarima").alias("sarima"))
    ahead = ahead.join(series.groupBy("city").agg(F.min("ts").alias("first_ts")), "city")
    return history.unionByName(ahead.select("city", "ts", _hours_since("first_ts", F.col("ts")).alias("position"), nothing.alias("history"), "calendar", "sarima"))
