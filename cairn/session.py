"""Session setup, table loading and the shared working folder."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "cairn", checkpoint_dir: str | None = None) -> SparkSession:
    """A session with the settings every job here assumes: UTC, ANSI, AQE, Arrow, no web UI.

    `checkpoint_dir` is the folder that all executors share; a running session cannot change it.
    """
    builder = SparkSession.builder.config("spark.checkpoint.dir", checkpoint_dir) if checkpoint_dir else SparkSession.builder
    return (
        builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def read_table(spark: SparkSession, base: str, name: str, schema=None) -> DataFrame:
    """Read the Parquet table `name` under folder `base`, optionally with a declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(os.path.join(base, f"{name}.parquet"))


def stream_table(spark: SparkSession, base: str, name: str, schema) -> DataFrame:
    """The table `name` under folder `base` as a stream of its Parquet files.

    The table may be one file or a folder of part files, and more of either may land beside it under names that begin with its own.
    """
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 16).parquet(os.path.join(base, f"{name}*.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints, artifacts and curated tables.

    Taken from `spark.checkpoint.dir`. When a session has none (a local run), the warehouse
    folder is used and registered as the checkpoint folder, so that every job of the session
    agrees on one place.
    """
    conf = spark.sparkContext.getConf()
    path = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if warehouse.startswith("file:"):
            warehouse = warehouse[len("file:"):]
        path = os.path.join(warehouse, "_cairn_shared")
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def job_dir(spark: SparkSession, name: str, fresh: bool = False, base: str | None = None) -> str:
    """A folder for one named job under the shared folder; `fresh` adds a unique run suffix.

    With `base`, the folder belongs to what the job keeps from run to run for the tables under `base`.
    """
    path = os.path.join(shared_dir(spark), name)
    if base is not None:
        path = os.path.join(path, hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:16])
    if fresh:
        path = os.path.join(path, uuid.uuid4().hex[:12])
    return path


def local_path(path: str) -> str:
    """Strip a `file:` scheme so Python's stdlib can open a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path
