"""Streams over landed upload files: scoring with the frozen model, and one refit per batch.

Both read the landing folder with Structured Streaming (`availableNow`), so a run processes
every file not yet seen and stops. The checkpoint records which files were processed and, where rows
are scored, the ids that have come: an upload that is delivered again in any later file changes nothing. Each
micro-batch writes its output under its batch id with overwrite, so a replay after a failure
rewrites the same folder instead of adding rows. Streams over very many ids should keep them in RocksDB
(`spark.sql.streaming.stateStore.providerClass`).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.core import MEASURES
from cairn.operators import prep
from cairn.plans import aqi, uploads
from cairn.sources.artifacts import ArtifactStore
from cairn.session import job_dir, stream_table


def _stream_dir(spark: SparkSession, name: str, source: str) -> str:
    return job_dir(spark, f"{name}/{hashlib.sha1(source.encode()).hexdigest()[:10]}")


def upload_stream(spark: SparkSession, landing: str) -> DataFrame:
    return stream_table(spark, landing, "retrain_uploads", uploads.UPLOAD_SCHEMA)


def stream_score(spark: SparkSession, base: str) -> DataFrame:
    """Score accepted uploads as their files land, with the frozen linear model; rejected rows
    go to a quarantine folder. Each upload id is scored once across batches and restarts."""
    root = _stream_dir(spark, "upload_stream_score", base)
    store = ArtifactStore.for_session(spark, base)
    if store.latest("aqi_linear") is None:
        train, test, scaler, model = aqi.fit_linear_job(spark, base)
        aqi.save_linear(store, "aqi_linear", scaler, model, train, test)
    params = store.load_params("aqi_linear")
    scaler = {k: tuple(v) for k, v in params["scaler"].items()}
    from cairn.operators.models import linear_predict_expr

    pred = linear_predict_expr(params["coefficients"], params["intercept"], aqi.SCALED)

    def handle(batch: DataFrame, batch_id: int) -> None:
        v = uploads.validate(batch)
        out = prep.scale_with(v.where("accepted"), scaler, "_s").select("upload_id", "aqi", pred.alias("aqi_pred"))
        out.write.mode("overwrite").parquet(f"{root}/scores/batch={batch_id}")
        v.where(~F.col("accepted")).select("upload_id", "batch_id", "received_at", "reason").write.mode(
            "overwrite").parquet(f"{root}/quarantine/batch={batch_id}")

    q = (upload_stream(spark, base).dropDuplicates(["upload_id"]).writeStream.foreachBatch(handle)
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema("upload_id bigint, aqi double, aqi_pred double").parquet(f"{root}/scores").drop("batch")


def retrain_batches(spark: SparkSession, base: str) -> DataFrame:
    """Each accepted upload batch extends the training set; the linear model is refitted and
    scored on the frozen test set, one version per batch.

    The stream only collects accepted rows. Versions come from all of them, in the order in which the batches were
    received, so they do not depend on how files fell into micro-batches. Refits use cumulative
    least-squares sums, one small solve for each version. A batch whose training set is unchanged keeps its saved model.
    """
    root = _stream_dir(spark, "aqi_retrain_batches", base)
    store = ArtifactStore(f"{root}/artifacts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        uploads.validate(batch).where("accepted").write.mode("overwrite").parquet(f"{root}/accepted/part={batch_id}")

    q = (upload_stream(spark, base).writeStream.foreachBatch(handle)
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    # An upload that is delivered again, in whichever file, is one training row: that of its first batch.
    accepted = spark.read.parquet(f"{root}/accepted").drop("part")
    first = accepted.groupBy("upload_id").agg(F.min_by(F.struct(*accepted.columns), F.struct("received_at", "batch_id")).alias("r")).select("r.*")
    versions, test, scaler = uploads.versions_table(spark, base, first)
    for bid, ver, n_train, beta in versions:
        name = f"aqi_linear_retrained/{bid}"
        if store.latest(name) is None or store.load_params(name)["n_train"] != n_train:
            store.save(name, params={"scaler": scaler, "features": MEASURES, "intercept": beta[0], "coefficients": beta[1:],
                                     "batch_id": bid, "version": ver, "n_train": n_train})
    uploads.score_versions(spark, test, versions).write.mode("overwrite").parquet(f"{root}/metrics")
    return spark.read.parquet(f"{root}/metrics").select("batch_id", "version", "n_train", "mae", "rmse", "r2")
