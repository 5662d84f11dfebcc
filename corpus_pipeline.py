"""From raw documents to encoded training text: filter, deduplicate, decontaminate, encode.

Every stage takes (spark, docs, base) and works on all documents that the one before has kept. All but the
last return the columns of `documents`. Every row is judged by its own text: rows that share an id, or have none, are
told apart, and of rows that repeat each other one stays.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from cairn.llm import decontamination, exact_duplicates, near_duplicates, piece_lattice, quality_votes
from cairn.llm.jobs import GOOD
from cairn.llm.store import saved
from cairn.session import job_dir, read_table


#: Number of a row within a stage, since ids may repeat.
ROW = "_row_of_stage"
#: File that a row comes from.
FILE = "_file_of_row"


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number for each row.

    Rows of whole Parquet files are numbered by their places in them, which every reading finds again. Other documents are written with
    their numbers, so no later step can number them anew.
    """
    try:
        place = docs.metadataColumn("_metadata")
        placed = docs.withColumns({FILE: place["file_path"], ROW: place["row_index"]})
        there = docs.sparkSession.read.parquet(*docs.inputFiles()).count()
    except AnalysisException:
        return saved(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered-documents")
    read = placed.select(FILE, ROW, F.monotonically_increasing_id().alias("at"))
    # Files count in the order in which Spark reads them.
    files = read.groupBy(FILE).agg(F.count("*").alias("n"), F.count_distinct(ROW).alias("places"), F.min("at").alias("at")).orderBy("at").collect()
    if sum(f["n"] for f in files) != there or any(f["n"] != f["places"] for f in files):
        return saved(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered-documents")
    starts, free = [], 0
    for f in files:
        # Parts of a large file may lie in several tasks, so its numbers may reach those of the next file.
        free = max(free, f["at"])
        starts.append((f[FILE], free))
        free += f["n"]
    starts = docs.sparkSession.createDataFrame(starts, f"{FILE} string, _start bigint")
    return placed.join(F.broadcast(starts), FILE).withColumn(ROW, F.col("_start") + F.col(ROW)).drop(FILE, "_start")


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The numbered documents whose number is not among the `doc_id` of `dropped`, with their columns as they were."""
    return rows.join(dropped.select(F.col("doc_id").alias(ROW)), ROW, "left_anti").drop(ROW)


def good_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that resemble those labelled as good. Where no label fits, all stay."""
    counts, labels = quality_votes.labelled_sample(docs, read_table(spark, base, "labels"))
    if not len(labels):
        return docs
    rows = _numbered(docs)
    scored = quality_votes.quality_scores(rows, quality_votes.fit_quality(counts, labels), id_col=ROW)
    return _without(rows, scored.where(F.col("score") < GOOD))


def distinct_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group with the same text apart from white space: the longest, then the first."""
    rows, index = _numbered(docs), exact_duplicates.DigestIndex(spark, job_dir(spark, "digest-index", fresh=True))
    return _without(rows, exact_duplicates.exact_duplicates(rows, index, id_col=ROW).where("not kept"))


def distinct_contents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    rows = _numbered(docs)
    return _without(rows, near_duplicates.near_duplicates(rows, id_col=ROW).where("not kept"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    rows = _numbered(docs)
    return _without(rows, decontamination.benchmark_leaks(rows, read_table(spark, base, "benchmark"), id_col=ROW).select("doc_id").distinct())


def encoded(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Vocabulary pieces of every document."""
    return piece_lattice.encode_pieces(docs, piece_lattice.load_pieces(piece_lattice.default_model()))


STAGES = [
    ("quality", good_quality),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_contents),
    ("benchmark passages", without_benchmarks),
    ("encoding", encoded),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written before the next stage reads it."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, base), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, base)
