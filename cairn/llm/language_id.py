"""Language identification by compression.

For every language, labelled texts make a raw Zstandard dictionary. A text is compressed in blocks with each dictionary;
the language whose dictionary leaves the fewest bytes is chosen, and a narrow lead is not trusted.
"""

from __future__ import annotations

import math

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window, functions as F

#: Bytes of a dictionary, and labelled texts of a language that fill it: those with the smallest hashes of their ids.
DICTIONARY_BYTES = 100_000
MAX_TEXTS = 200
#: Characters that are compressed at once, so that the dictionary counts for every part of a long text alike.
BLOCK_CHARS = 1_000
LEVEL = 6
#: Saved bytes for each byte of the best result under which a decision is not trusted.
NARROW = 0.01
UNKNOWN = "und"


def learn_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> dict[str, bytes]:
    """Dictionary of every label in the documents. Each is bounded in size; labels should be a closed set, as languages are."""
    ids = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(lang_col).cast("string").alias("language")).where("id is not null and language is not null")
    place = F.row_number().over(Window.partitionBy("language").orderBy(F.xxhash64("id"), "id"))
    chosen = ids.withColumn("place", place).where(F.col("place") <= MAX_TEXTS)
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    # An excerpt at a random place bounds what the driver gets, and many texts share a dictionary.
    size = DICTIONARY_BYTES // 50
    start = 1 + F.pmod(F.xxhash64("id"), F.greatest(F.length("text") - size, F.lit(1)))
    part = F.substring("text", start.cast("int"), F.lit(size))
    found: dict[str, list[tuple[int, str]]] = {}
    # Of rows that repeat an id one text is taken.
    for r in texts.join(F.broadcast(chosen), "id").groupBy("language", "id").agg(F.min("place").alias("place"), F.min(part).alias("text")).where("text is not null").collect():
        found.setdefault(r["language"], []).append((r["place"], r["text"]))
    # Zstandard favours the end of a dictionary, so the first texts come last.
    return {k: "\n".join(t for _, t in sorted(v, reverse=True)).lower().encode()[-DICTIONARY_BYTES:] for k, v in sorted(found.items())}


class Languages:
    """Compressors of all languages."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.names = list(dictionaries)
        self.packers = []
        for data in dictionaries.values():
            primed = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            primed.precompute_compress(level=LEVEL)
            self.packers.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=primed, write_content_size=False, write_checksum=False, write_dict_id=False))

    def classify(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether the lead is wide enough to be trusted."""
        if not text or not self.names or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, False
        text = text.lower()
        blocks = [text[k : k + BLOCK_CHARS].encode("utf-8", "replace") for k in range(0, len(text), BLOCK_CHARS)]
        sizes = [sum(len(p.compress(b)) for b in blocks) for p in self.packers]
        best = min(sizes)
        score = 1 / sum(math.exp(max(-50.0, 40 * (best - s) / best)) for s in sizes)
        second = min((s for k, s in enumerate(sizes) if k != sizes.index(best)), default=math.inf)
        return self.names[sizes.index(best)], score, second - best >= NARROW * best


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns doc_id, language, score and trusted for every row.

    Null texts and texts without a letter are `und` with score 0; ties go to the first language in
    alphabetical order and are not trusted. Only the text counts; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def classify(batches):
        languages = Languages(shared.value)
        for b in batches:
            found = [languages.classify(t) for t in b.column(1).to_pylist()]
            columns = [pa.array([f[k] for f in found], kind) for k, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([b.column(0), *columns], ["doc_id", "language", "score", "trusted"])

    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(classify, "doc_id bigint, language string, score double, trusted boolean")
