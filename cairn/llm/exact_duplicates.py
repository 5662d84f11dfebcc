"""Exact duplicates against a persistent index of text digests.

The index is a table bucketed and sorted by digest. New texts are reduced to one row per digest, those
already indexed are removed by a sort-merge anti-join on the buckets, and the rest is appended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

INDEX_SCHEMA = "digest string, keep_id bigint, group_size bigint"


def without_space(text: Column) -> Column:
    """The text without space and the controls 9 to 13."""
    for c in " \n\t\r\x0b\x0c":
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


class DigestIndex:
    """A digest table in a folder. A later session that opens the same folder goes on with it."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.path = spark, path
        self.table = "digests_" + uuid.uuid5(uuid.NAMESPACE_URL, path).hex
        place = path.replace("'", "\\'")
        spark.sql(f"create table if not exists {self.table} ({INDEX_SCHEMA}) using parquet "
                  f"clustered by (digest) sorted by (digest) into {buckets} buckets location '{place}'")
        self.buckets = buckets

    def add(self, digests: DataFrame) -> None:
        """Append the rows (digest, keep_id, group_size) whose digest is new. Adding rows again changes nothing."""
        known = self.spark.table(self.table).select("digest")
        fresh = digests.hint("merge").join(known.hint("merge"), "digest", "left_anti")
        fresh.select("digest", "keep_id", "group_size").repartition(self.buckets, "digest").write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)

    def rows(self) -> DataFrame:
        """The index as plain files: a join with them can split a digest that many documents have."""
        return self.spark.read.schema(INDEX_SCHEMA).parquet(self.path)


def exact_duplicates(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add the documents to the index and return one row for each: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical without white space; null counts as empty. Of equal new texts the one with
    the most characters stays, then the smallest id. A text that an earlier batch has brought keeps that
    batch's document and group size. Rows without an id give way to those with one; rows that repeat an id share its
    verdict. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    marks = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.length(text).alias("n"), F.sha2(without_space(text).cast("binary"), 256).alias("digest"))
    # The largest struct is the longest text, then the smallest id; null sorts below every number.
    best = F.max(F.struct("n", (-F.col("doc_id")).alias("back")))
    index.add(marks.groupBy("digest").agg(best.alias("best"), F.count("*").alias("group_size"))
              .select("digest", (-F.col("best.back")).alias("keep_id"), "group_size"))
    found = marks.select("doc_id", "digest").join(index.rows(), "digest")
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))
