"""The operators applied to whole tables of a folder. Each job takes (spark, base) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cairn.llm import conversation_repair, decontamination, exact_duplicates, language_id, license_scan, near_duplicates, packing, piece_lattice, quality_votes, secret_scan, token_alignment, url_filter, warc
from cairn.session import job_dir, read_table

#: Score from which a text counts as good.
GOOD = 0.3


def _fold(key: Column, parts: int) -> Column:
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % parts, F.lit(-1))


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Vocabulary pieces of every document, with the next best segmentations and a check of the round trip."""
    return piece_lattice.encode_pieces(read_table(spark, base, "documents"), piece_lattice.load_pieces(piece_lattice.default_model()))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document: counts of the pattern kinds, a digest of their spans, and all spans."""
    found = secret_scan.find_secrets(read_table(spark, base, "documents"))
    spans = lambda a: F.array_join(F.transform(a, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    known = F.filter("secrets", lambda s: s["kind"] != "novel")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(spans(known).cast("binary"), 256).alias("base_sha256"), spans(F.col("secrets")).alias("spans"))


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Allow or block for the URL of every page."""
    return url_filter.judge_urls(read_table(spark, base, "pages").select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict", "p_block")


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every page written to compressed archives and read back from them."""
    archives = warc.write_archives(read_table(spark, base, "pages"), warc.archive_folder(spark))
    return warc.read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def exact_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """The document that stays for every document, over a new digest index."""
    index = exact_duplicates.DigestIndex(spark, job_dir(spark, "digest-index", fresh=True))
    return exact_duplicates.exact_duplicates(read_table(spark, base, "documents"), index)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, base, "documents")
    held_out = _fold(F.col("doc_id"), 4) == 2
    languages = language_id.learn_languages(docs.where(~held_out))
    found = language_id.identify_languages(docs, languages)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score", "trusted")


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """License notices in every document."""
    return license_scan.find_licenses(read_table(spark, base, "documents"))


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark passages in documents, one row for each document and passage."""
    return decontamination.benchmark_leaks(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    held_out = _fold(F.col("doc_id"), 5) == 0
    model = quality_votes.fit_quality(*quality_votes.labelled_sample(docs, labels.where(~held_out)))
    scored = quality_votes.quality_scores(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Component of near-duplicates of every document."""
    return near_duplicates.near_duplicates(read_table(spark, base, "documents"))


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired turns for every `conv_id` of `conversations`, also of those that have lost all turns."""
    found = conversation_repair.repair_conversations(turns)
    # Null ids take part in the joins as a value of their own.
    key = F.struct("conv_id").alias("k")
    known = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct().select(key, "conv_id")
    made = known.join(found.conversations.select(key, "*").drop("conv_id"), "k", "left").join(conversation_repair.conversation_digests(found.turns).select(key, "sha256"), "k", "left").drop("k")
    return made.fillna(0).select(*made.columns[:-2], F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"))


def aligned_documents(spark: SparkSession, base: str) -> DataFrame:
    """Linked tokens of two tokenizers in every document, with corpus-wide counts of the linked pairs."""
    return token_alignment.align_tokens(read_table(spark, base, "documents"), token_alignment.default_vocabularies()).documents


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Place of every document in token sequences of full length."""
    return packing.pack_documents(read_table(spark, base, "documents"), packing.default_tokenizer())
