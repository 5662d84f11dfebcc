"""Score photos as their rows land, with the saved fruit classifier.

The image table is read with Structured Streaming (`availableNow`): a run takes every file not yet
seen and stops. The checkpoint remembers the images that have come, and scores of a micro-batch lie in a folder of their
own, so replays, restarts and repeated deliveries leave each image once.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.plans import images
from cairn.session import job_dir, stream_table
from cairn.sources.artifacts import ArtifactStore

ARTIFACT = "fruit_classifier"
SCORES = "image_id bigint, top1 string, top1_conf double, top3 array<string>, top3_conf array<double>"


def stream_score(spark: SparkSession, base: str) -> DataFrame:
    """The three most probable fruit classes of every JPEG; other files go to a quarantine folder with a reason.

    A first run without a saved classifier fits one. Later versions of it do not change what has been scored.
    """
    store = ArtifactStore.for_session(spark, base)
    if store.latest(ARTIFACT) is None:
        images.fruit_classifier(spark, base)
    version = store.latest(ARTIFACT)
    scaler = {k: tuple(v) for k, v in store.load_params(ARTIFACT, version)["scaler"].items()}
    model = store.load_model(ARTIFACT, "logistic", LogisticRegressionModel, version)
    labels = store.load_table(spark, ARTIFACT, "labels", version)
    root = job_dir(spark, "image_stream_score", base=base)

    def handle(batch: DataFrame, batch_id: int) -> None:
        images.top_classes(batch.where("jpeg").drop("jpeg"), model, scaler, labels).write.mode("overwrite").parquet(f"{root}/scores/batch={batch_id}")
        batch.where("not jpeg").select("image_id", "path", F.lit("not_jpeg").alias("reason")).write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch_id}")

    landed = stream_table(spark, base, "image_pixels", images.pixels_table(spark, base).schema)
    jpeg = F.coalesce(F.lower("path").endswith(".jpg"), F.lit(False))
    query = (landed.withColumn("jpeg", jpeg).dropDuplicates(["image_id", "jpeg"]).writeStream.foreachBatch(handle).option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(SCORES).parquet(f"{root}/scores").drop("batch")
