"""Score clips as their rows land in the corpus table, with the frozen audio classifier.

The corpus table is read with Structured Streaming (`availableNow`): a run takes every file not
yet seen and stops. Each micro-batch computes features only for its own clips (their blocks are
a semi-join of the block table) and writes its scores under its batch id with overwrite. The checkpoint
remembers the clips that have come, so replays, restarts and repeated deliveries leave each clip once.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from cairn.plans import audio_models
from cairn.plans.audio import files
from cairn.session import job_dir, stream_table
from cairn.sources import shared_files


def clip_stream(spark: SparkSession, base: str) -> DataFrame:
    return stream_table(spark, base, "audio_files", files(spark, base).schema)


def stream_score(spark: SparkSession, base: str) -> DataFrame:
    root = job_dir(spark, f"audio_stream_score/{hashlib.sha1(base.encode()).hexdigest()[:10]}")
    forest, scaler, classes = audio_models.load_frozen(spark, base)
    scored_dir = f"{root}/scores"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = audio_models.clip_table(spark, base, batch)
        out = audio_models.score_frozen(rows, forest, scaler, classes)
        out.write.mode("overwrite").parquet(f"{scored_dir}/batch={batch_id}")

    q = (clip_stream(spark, base).select("clip_id").dropDuplicates(["clip_id"]).writeStream.foreachBatch(handle)
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    if not shared_files.exists(scored_dir):
        return spark.createDataFrame([], "clip_id bigint, prediction string, confidence double")
    return spark.read.parquet(scored_dir).select("clip_id", "prediction", "confidence")
