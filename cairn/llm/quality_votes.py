"""Text quality by votes of the nearest labelled texts in a latent-semantic space.

The terms of a text are runs of three character classes (upper case, lower case, digit, kinds of signs, ...)
and repeats of the word before. A truncated singular value decomposition of a labelled sample turns their
weights into short vectors; every text is compared with all sample vectors by exact blocked cosine products.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cairn.llm.shingles import text_blocks, word_hashes

CLASSES = 16
#: Class trigrams, then words equal to the one before and other words.
TERMS = CLASSES**3 + 2
DIMENSIONS = 48
#: Labelled texts of each class that vote, those with the smallest hashes of their ids.
MAX_PER_CLASS = 2_000
NEIGHBOURS = 25
BLOCK_ROWS = 512

_CLASS = np.full(256, 15, np.int32)
_CLASS[128:] = 3
for _number, _chars in enumerate((b" \t", b"\n\r\x0b\x0c", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b".", b",", b"!", b"?:;", b"'\"", b"|", b"#", b"*&%$", b"-_/\\", b"()[]{}<>")):
    _CLASS[list(_chars)] = _number


def term_counts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Counts of the terms (columns) in every text (rows) of a block."""
    rows = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    kinds = _CLASS[data]
    counts = np.zeros((len(ends), TERMS), np.float32)
    if len(data) > 2:
        code = (kinds[:-2] * CLASSES + kinds[1:-1]) * CLASSES + kinds[2:]
        whole = rows[:-2] == rows[2:]
        counts[:, :-2] = np.bincount(rows[:-2][whole] * CLASSES**3 + code[whole], minlength=len(ends) * CLASSES**3).reshape(len(ends), -1)
    words, per = word_hashes(data, ends)
    if len(words):
        owner = np.repeat(np.arange(len(ends)), per)
        again = np.zeros(len(words), bool)
        again[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
        counts[:, -2] = np.bincount(owner[again], minlength=len(ends))
        counts[:, -1] = per - counts[:, -2]
    return counts


@dataclass
class QualityModel:
    """Projection of weighted terms, and the labelled vectors with their labels."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, counts: np.ndarray) -> np.ndarray:
        """Unit vectors of latent dimensions; texts without terms have a zero vector."""
        found = (_term_weights(counts) * self.weights) @ self.axes
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest labelled texts, weighted by similarity; without any similar text, the share in the sample."""
        near = self.embed(counts) @ self.vectors.T
        k = min(NEIGHBOURS, near.shape[1])
        top = np.argpartition(near, -k, axis=1)[:, -k:] if k < near.shape[1] else np.broadcast_to(np.arange(k), near.shape)
        votes = np.maximum(np.take_along_axis(near, top, 1), 0) ** 8
        total = votes.sum(1)
        share = (votes * self.labels[top]).sum(1) / np.maximum(total, 1e-9)
        return np.clip(np.where(total > 1e-9, share, self.labels.mean()), 0, 1)


def _term_weights(counts: np.ndarray) -> np.ndarray:
    """Terms count by their share of a text, so that long and short texts compare."""
    share = counts / np.maximum(counts[:, :-2].sum(1, keepdims=True), 1)
    return np.log1p(1000 * share)


def fit_quality(counts: np.ndarray, labels: np.ndarray, seed: int = 7) -> QualityModel:
    """Fit on the term counts and 0/1 labels of a bounded sample."""
    terms = _term_weights(counts.astype(np.float32))
    weights = np.log((1 + len(terms)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
    terms *= weights
    size = min(DIMENSIONS, *terms.shape)
    # Randomised range finder with two power steps.
    span = terms @ np.random.default_rng(seed).standard_normal((terms.shape[1], min(size + 12, *terms.shape))).astype(np.float32)
    for _ in range(2):
        span = terms @ (terms.T @ np.linalg.qr(span)[0])
    axes = np.linalg.svd(np.linalg.qr(span)[0].T @ terms, full_matrices=False)[2][:size].T.astype(np.float32)
    model = QualityModel(weights, np.ascontiguousarray(axes), np.empty((0, size), np.float32), labels.astype(np.float32))
    model.vectors = model.embed(counts)
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> tuple[np.ndarray, np.ndarray]:
    """Term counts and labels of at most MAX_PER_CLASS labelled texts of each class."""
    labels = labels.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("int").alias("label"))
    chosen = None
    for label in (0, 1):
        part = labels.where((F.col("label") == label) & F.col("id").isNotNull()).distinct().orderBy(F.xxhash64("id"), "id").limit(MAX_PER_CLASS)
        chosen = part if chosen is None else chosen.unionByName(part)
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))

    def count(batches):
        for b in batches:
            for row, counts in _counted(b.column(2)):
                some = [np.flatnonzero(c) for c in counts]
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).slice(row, len(counts)), b.column(1).slice(row, len(counts)), pa.array(some, pa.list_(pa.int32())), pa.array([c[s] for c, s in zip(counts, some)], pa.list_(pa.float32()))],
                    ["id", "label", "terms", "counts"])

    # The sample has a fixed size, so it is sent to where the texts are. Of rows that repeat an id one text is taken.
    rows = texts.join(F.broadcast(chosen), "id").groupBy("id", "label").agg(F.min("text").alias("text")).mapInArrow(count, "id bigint, label int, terms array<int>, counts array<float>").collect()
    rows.sort(key=lambda r: (r["id"], r["label"], len(r["terms"])))
    counts = np.zeros((len(rows), TERMS), np.float32)
    for k, r in enumerate(rows):
        counts[k, r["terms"]] = r["counts"]
    return counts, np.array([r["label"] for r in rows], np.float32)


def _counted(texts: pa.Array):
    for first in range(0, len(texts), BLOCK_ROWS):
        for row, data, ends in text_blocks(texts.slice(first, BLOCK_ROWS)):
            yield first + row, term_counts(data, ends)


def quality_scores(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns doc_id and score (0 to 1, higher: label 1 is likelier) for every row.

    Only the text counts. Null and empty texts get the share of label 1 in the sample; equal texts get equal scores. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for b in batches:
            for row, counts in _counted(b.column(1)):
                yield pa.RecordBatch.from_arrays([b.column(0).slice(row, len(counts)), pa.array(shared.value.score(counts), pa.float64())], ["doc_id", "score"])

    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(score, "doc_id bigint, score double")
