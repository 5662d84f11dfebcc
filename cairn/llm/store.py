"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cairn.session import job_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet to a new folder of the shared working folder and read it from there.

    Later steps start from these files, so a lost executor costs no more than its own tasks.
    """
    spark = df.sparkSession
    path = job_dir(spark, name, fresh=True)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
