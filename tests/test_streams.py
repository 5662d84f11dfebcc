"""Upload streams: replays, restarts and files that arrive in several runs; artifacts of several folders."""

import os
import shutil

import pandas as pd
from pyspark.sql import functions as F
from cairn.sources.artifacts import ArtifactStore
from cairn.streaming import images, uploads


def landing(tmp_base, small, name):
    base = os.path.join(tmp_base, name)
    os.makedirs(base)
    shutil.copy(f"{small}/air_readings.parquet", base)
    return base


def test_uploads_delivered_again_change_nothing(spark, tmp_base, small):
    base = landing(tmp_base, small, "again")
    shutil.copy(f"{small}/retrain_uploads.parquet", base)
    scores, versions = sorted(uploads.stream_score(spark, base).collect()), sorted(uploads.retrain_batches(spark, base).collect())
    assert len({r["upload_id"] for r in scores}) == len(scores) > 0
    # The same uploads in another file, and one new row.
    table = spark.read.parquet(f"{small}/retrain_uploads.parquet").toPandas()
    table.to_parquet(f"{base}/retrain_uploads_2.parquet", coerce_timestamps="us")
    assert sorted(uploads.stream_score(spark, base).collect()) == scores
    assert sorted(uploads.retrain_batches(spark, base).collect()) == versions
    new = table[table["upload_id"] == scores[0]["upload_id"]].head(1).assign(upload_id=10**9)
    pd.concat([new, new]).to_parquet(f"{base}/retrain_uploads_3.parquet", coerce_timestamps="us")
    again = uploads.stream_score(spark, base).collect()
    assert len(again) == len(scores) + 1 and sorted(r for r in again if r["upload_id"] != 10**9) == scores
    more = uploads.retrain_batches(spark, base).collect()
    assert max(r["n_train"] for r in more) == max(r["n_train"] for r in versions) + 1


def test_versions_do_not_depend_on_how_files_arrive(spark, tmp_base, small):
    whole, parts = landing(tmp_base, small, "whole"), landing(tmp_base, small, "parts")
    table = spark.read.parquet(f"{small}/retrain_uploads.parquet")
    shutil.copy(f"{small}/retrain_uploads.parquet", whole)
    want = sorted(uploads.retrain_batches(spark, whole).collect())
    assert want and [r["version"] for r in sorted(want, key=lambda r: r["version"])] == list(range(1, len(want) + 1))
    # Rows of a batch are split over two files, and the second one lands after a first run.
    for k in (0, 1):
        table.where(F.col("upload_id") % 2 == k).toPandas().to_parquet(f"{parts}/retrain_uploads_{k}.parquet", coerce_timestamps="us")
        got = sorted(uploads.retrain_batches(spark, parts).collect())
    assert got == want
    assert sorted(uploads.retrain_batches(spark, parts).collect()) == want


def test_artifacts_of_two_folders_do_not_mix(spark):
    a, b = ArtifactStore.for_session(spark, "/tables/a"), ArtifactStore.for_session(spark, "/tables/b")
    assert a.save("m", params={"x": 1}) == 1 and a.save("m", params={"x": 2}) == 2 and b.save("m", params={"x": 9}) == 1
    assert a.load_params("m")["x"] == 2 and a.load_params("m", 1)["x"] == 1 and b.load_params("m")["x"] == 9
    assert b.latest("other") is None


def test_images_are_scored_once_and_by_their_pixels(spark, tmp_base, small):
    base = os.path.join(tmp_base, "photos")
    os.makedirs(base)
    table = spark.read.parquet(f"{small}/image_pixels.parquet").toPandas()
    table.to_parquet(f"{base}/image_pixels.parquet")
    first = {r["image_id"]: r for r in images.stream_score(spark, base).collect()}
    jpeg = table["path"].str.lower().str.endswith(".jpg")
    assert set(first) == set(table["image_id"][jpeg])
    for r in first.values():
        assert r["top1"] == r["top3"][0] and r["top1_conf"] == r["top3_conf"][0] and sum(r["top3_conf"]) <= 1 + 1e-9
        assert list(r["top3_conf"]) == sorted(r["top3_conf"], reverse=True)
    # A copy of an image under another id and path, and rows that were scored before, land in a second file.
    again = table[jpeg].head(3)
    copy = again.head(1).assign(image_id=10**9, path="elsewhere/copy.JPG")
    pd.concat([again, copy]).to_parquet(f"{base}/image_pixels_2.parquet")
    rows = images.stream_score(spark, base).collect()
    second = {r["image_id"]: r for r in rows}
    assert len(rows) == len(second) == len(first) + 1 and all(second[i] == r for i, r in first.items())
    assert second[10**9][1:] == first[again["image_id"].iloc[0]][1:]


def in_parts(spark, small, base, name):
    """A copy of the table as a folder of part files."""
    spark.read.parquet(f"{small}/{name}.parquet").repartition(3).write.parquet(f"{base}/{name}.parquet")


def test_scores_of_images_in_a_folder_of_part_files(spark, tmp_base, small):
    base = os.path.join(tmp_base, "folder")
    in_parts(spark, small, base, "image_pixels")
    jpeg = spark.read.parquet(f"{small}/image_pixels.parquet").where(F.lower("path").endswith(".jpg"))
    assert sorted(r["image_id"] for r in images.stream_score(spark, base).collect()) == sorted(r["image_id"] for r in jpeg.collect())
