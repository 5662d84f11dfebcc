"""Tokens of two tokenizers over the same text, linked where their bytes overlap, with corpus-wide counts of every pair.

Places where tokens of both end cut a text into groups. Most groups are one token on either side with the same bytes;
an array from each id of the first vocabulary to the id with the same bytes in the second one names that pair, so its count fits into
a vector as long as the vocabulary. Only the pairs of irregular groups are shuffled to be counted: each block of documents
sends every such pair once, and receives its count.

No token of either tokenizer spans the end of a word, so a word with the spaces before it is aligned once and kept.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from cairn.llm.packing import byte_letters
from cairn.llm.store import saved

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Aligned words that a Python worker keeps; when there are more it starts anew.
KEPT_WORDS = 400_000
#: Characters of text whose documents form a block.
BLOCK_CHARS = 16_000_000
#: What byte-level tokenizers of this kind take as a word.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space after other white space may share a token with it.
_JOINED = re.compile(r"(?:^|\s) ").search
_cut = re.compile(r"(?<=\S) ").split


class Vocabularies(NamedTuple):
    """Paths of a byte-level tokenizer and of a SentencePiece model with a space put before every text."""

    bytes_path: str
    pieces_path: str


def default_vocabularies() -> Vocabularies:
    """The files in the folder that TOKENIZER_DIR names."""
    return Vocabularies(*(os.path.join(os.environ["TOKENIZER_DIR"], f) for f in (BYTE_FILE, PIECE_FILE)))


class WordAligner:
    """Aligned words, numbered in the order in which they came up. A word begins with its spaces, the first one left out."""

    def __init__(self, vocabularies: Vocabularies):
        with open(vocabularies.bytes_path, encoding="utf-8") as f:
            spec = json.load(f)
        special, letters = [t["content"] for t in spec["added_tokens"]], byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.first = tiktoken.Encoding("bytes", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        model = sentencepiece.SentencePieceProcessor(model_file=vocabularies.pieces_path)
        pieces = [model.id_to_piece(i) for i in range(len(model))]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("pieces that go on after the end of a word cannot be aligned word by word")
        self.space = [pieces.index("▁")]
        self.second = model.encode
        self.a_bytes = {i: t for t, i in ranks.items()}
        self.b_bytes = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i) or model.is_unknown(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        by_bytes = {t: i for i, t in reversed(list(enumerate(self.b_bytes))) if t and not model.is_byte(i)}
        self.same = np.array([by_bytes.get(self.a_bytes.get(i), -1) for i in range(max(self.a_bytes) + 1)])
        self.clear()

    def clear(self) -> None:
        self.words: dict[str, int] = {}
        self.shown: list[bytes] = []
        #: Tokens of either side, groups and links of each word; -1 tokens where bytes are lost.
        self.sizes = array("i")
        #: First ids of the one-to-one groups with the same bytes, and the pairs of the other groups; `*_ends` close each word's part.
        self.regular, self.regular_ends = array("i"), array("q", [0])
        self.irregular, self.irregular_ends = array("q"), array("q", [0])

    def _align(self, word: str, b: list[int]) -> int:
        a, text = self.first(" " + word), b" " + word.encode()
        links, groups, shown = 0, 0, []
        if b"".join([self.b_bytes[i] for i in b]) != text or b"".join([self.a_bytes[i] for i in a]) != text:
            self.sizes.extend((-1, 0, 0, 0))
        else:
            i = j = at = bt = from_a = from_b = 0
            while i < len(a):
                # Link the two tokens at hand, then pass the one that ends first, or both.
                end_a, end_b = at + len(self.a_bytes[a[i]]), bt + len(self.b_bytes[b[j]])
                links += 1
                if end_a == end_b and i == from_a and j == from_b and self.same[a[i]] == b[j]:
                    self.regular.append(a[i])
                else:
                    self.irregular.append(a[i] << 32 | b[j])
                if end_a <= end_b:
                    i, at = i + 1, end_a
                if end_b <= end_a:
                    j, bt = j + 1, end_b
                if end_a == end_b:
                    groups += 1
                    shown.append(f"{','.join(map(str, a[from_a:i]))}|{','.join(map(str, b[from_b:j]))}")
                    from_a, from_b = i, j
            self.sizes.extend((len(a), len(b), groups, links))
        self.shown.append(";".join(shown).encode())
        self.regular_ends.append(len(self.regular))
        self.irregular_ends.append(len(self.irregular))
        return len(self.shown) - 1

    def numbers(self, text: str) -> list[int]:
        """The word numbers of a text."""
        words = _cut(text) if _JOINED(text) else text.split(" ")
        found = list(map(self.words.get, words))
        if None in found:
            new = list(dict.fromkeys(w for w, n in zip(words, found) if n is None))
            for word, pieces in zip(new, self.second(new, num_threads=1)):
                # The model puts no space before an empty text.
                self.words[word] = self._align(word, pieces if word else self.space)
            found = list(map(self.words.__getitem__, words))
        return found


def _parts(ends: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of all elements of the given rows of a list column, and the size of each row."""
    sizes = ends[rows + 1] - ends[rows]
    return np.repeat(ends[rows] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum()), sizes


_KINDS = {"block": pa.string(), "doc_id": pa.int64(), "sizes": pa.list_(pa.int64()), "groups_sha256": pa.string(), "words": pa.list_(pa.int32()),
          "regular": pa.list_(pa.int32()), "regular_sizes": pa.list_(pa.int32()), "irregular": pa.list_(pa.int32()), "irregular_sizes": pa.list_(pa.int32()),
          "pairs": pa.list_(pa.int64()), "counts": pa.list_(pa.int64())}
_FOUND = ("block string, doc_id bigint, sizes array<bigint>, groups_sha256 string, words array<int>, regular array<int>, regular_sizes array<int>, "
          "irregular array<int>, irregular_sizes array<int>, pairs array<bigint>, counts array<bigint>")


def _batch(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r.get(k) for r in rows], kind) for k, kind in _KINDS.items()], list(_KINDS))


_aligners: dict[Vocabularies, WordAligner] = {}


def _aligner(vocabularies: Vocabularies) -> WordAligner:
    """A Python worker keeps its aligned words from task to task."""
    if vocabularies not in _aligners:
        _aligners[vocabularies] = WordAligner(vocabularies)
    return _aligners[vocabularies]


def _aligned(docs: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """Three kinds of rows: documents as numbers of their block's words, the words of a block, and a task's counts of regular pairs (without a block)."""

    def align(batches):
        known, task, block = _aligner(vocabularies), TaskContext.get().partitionId(), 0
        regular = np.zeros(len(known.same), np.int64)
        held: list[tuple] = []
        chars = 0

        def closed():
            """The rows of a block, and its regular pairs added to the task's vector."""
            nonlocal regular, block
            every = np.concatenate([h[3] for h in held])
            times = np.bincount(every, minlength=len(known.shown))
            used = np.flatnonzero(times)
            local = np.cumsum(times > 0) - 1
            take, regular_sizes = _parts(np.frombuffer(known.regular_ends, np.int64), used)
            ids = np.frombuffer(known.regular, np.int32)[take] if len(take) else np.empty(0, np.int32)
            regular += np.bincount(ids, np.repeat(times[used], regular_sizes), len(regular)).astype(np.int64)
            take, irregular_sizes = _parts(np.frombuffer(known.irregular_ends, np.int64), used)
            links = np.frombuffer(known.irregular, np.int64)[take] if len(take) else np.empty(0, np.int64)
            pairs, place = np.unique(links, return_inverse=True)
            counts = np.bincount(place, np.repeat(times[used], irregular_sizes), len(pairs)).astype(np.int64)
            name = f"{task}-{block}"
            block += 1
            yield _batch([{"block": name, "regular": ids, "regular_sizes": regular_sizes, "irregular": place, "irregular_sizes": irregular_sizes, "pairs": pairs, "counts": counts}])
            for k in range(0, len(held), 1000):
                yield _batch([{"block": name, "doc_id": i, "sizes": sizes, "groups_sha256": digest, "words": local[words]} for i, sizes, digest, words in held[k : k + 1000]])

        for b in batches:
            for doc_id, value in zip(b.column(0).to_pylist(), b.column(1)):
                text = value.as_py() or ""
                words = np.array(known.numbers(text) if text else [], np.int32)
                sizes = np.frombuffer(known.sizes, np.int32).reshape(-1, 4)[words] if len(words) else np.zeros((1, 4), np.int32)
                if not len(words) or sizes[:, 0].min() < 0:
                    held.append((doc_id, [0, 0, 0, 0], "", words[:0]))
                else:
                    digest = hashlib.sha256(b";".join(map(known.shown.__getitem__, words.tolist()))).hexdigest()
                    held.append((doc_id, sizes.sum(axis=0, dtype=np.int64), digest, words))
                chars += len(text)
                if chars > BLOCK_CHARS or len(known.shown) > KEPT_WORDS:
                    yield from closed()
                    held, chars = [], 0
                    if len(known.shown) > KEPT_WORDS:
                        known.clear()
        if held:
            yield from closed()
        some = np.flatnonzero(regular)
        yield _batch([{"regular": some, "counts": regular[some]}])

    return docs.mapInArrow(align, _FOUND)


class Alignment(NamedTuple):
    """`documents`: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256. `pairs`: a, b, count, best."""

    documents: DataFrame
    pairs: DataFrame


def align_tokens(docs: DataFrame, vocabularies: Vocabularies, id_col: str = "doc_id", text_col: str = "text") -> Alignment:
    """Link the tokens of both tokenizers in every whole text.

    Per document: tokens of either side, groups, links, how many links have a pair that no other pair of the same second id exceeds in the
    corpus (`best`), the sum of the links' corpus-wide counts, and a digest of the groups. Texts that are null, empty or that a tokenizer does not give back
    byte by byte have no tokens. Rows that repeat a document count like any others. Other columns are ignored.
    """
    spark = docs.sparkSession
    found = saved(_aligned(docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text")), vocabularies), "aligned-words")
    same = _aligner(vocabularies).same
    # One row for each id of the first vocabulary at most, which bounds what the driver and every task hold of it.
    regular = found.where("block is null").select(F.explode(F.arrays_zip("regular", "counts")).alias("r")).groupBy(F.col("r.regular").alias("a")).agg(F.sum("r.counts").alias("n"))
    twins = spark.createDataFrame(pa.table({"a": np.flatnonzero(same >= 0).astype(np.int32), "b": same[same >= 0].astype(np.int32)}))
    sent = found.where("block is not null and pairs is not null").select("block", F.explode(F.arrays_zip("pairs", "counts")).alias("p")).select("block", F.col("p.pairs").alias("pair"), F.col("p.counts").alias("n"))
    code = lambda a, b: F.shiftleft(F.col(a).cast("bigint"), 32).bitwiseOR(F.col(b).cast("bigint"))
    counts = sent.select("pair", "n").unionByName(regular.join(F.broadcast(twins), "a").select(code("a", "b").alias("pair"), "n")).groupBy("pair").agg(F.sum("n").alias("count"))
    counts = saved(counts.select("pair", F.shiftright("pair", 32).cast("int").alias("a"), F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int").alias("b"), "count"), "pair-counts")
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    pairs = counts.join(F.broadcast(most), "b").select("pair", "a", "b", "count", (F.col("count") == F.col("most")).alias("best"))
    totals = np.zeros((2, len(same)), np.int64)
    for a, count, best in pairs.join(F.broadcast(twins), ["a", "b"]).select("a", "count", "best").collect():
        totals[:, a] = count, best
    shared = spark.sparkContext.broadcast(totals)
    received = sent.select(F.col("block").alias("sender"), "pair").join(pairs, "pair").select("sender", "pair", "count", "best")

    def summed(rows: pa.Table, answers: pa.Table) -> pa.Table:
        """Counts of the links of every document of a block."""
        order = np.argsort(answers["pair"].to_numpy())
        irregular = np.stack([answers["count"].to_numpy()[order], answers["best"].to_numpy().astype(np.int64)[order]])
        is_block = rows["pairs"].is_valid().to_pylist()
        words = rows.slice(is_block.index(True), 1)
        by_word = 0
        for name, values in (("regular", shared.value), ("irregular", irregular)):
            ids, sizes = (words[c].combine_chunks().flatten().to_numpy() for c in (name, f"{name}_sizes"))
            upto = np.zeros((2, len(ids) + 1), np.int64)
            np.cumsum(values[:, ids], axis=1, out=upto[:, 1:])
            ends = np.concatenate([[0], np.cumsum(sizes)])
            by_word = by_word + upto[:, ends[1:]] - upto[:, ends[:-1]]
        docs = rows.filter(pa.array([not b for b in is_block]))
        listed = docs["words"].combine_chunks()
        ends = np.concatenate([[0], np.cumsum(listed.value_lengths().to_numpy())]).astype(np.int64)
        upto = np.concatenate([np.zeros((2, 1), np.int64), np.cumsum(by_word[:, listed.flatten().to_numpy()], axis=1)], axis=1)
        links = upto[:, ends[1:]] - upto[:, ends[:-1]]
        sizes = docs["sizes"].combine_chunks().flatten().to_numpy().reshape(-1, 4)
        return pa.table({"doc_id": docs["doc_id"], **{n: sizes[:, k] for k, n in enumerate(("n_a", "n_b", "n_groups", "n_links"))},
                         "n_best": links[1], "count_sum": links[0], "groups_sha256": docs["groups_sha256"]})

    in_blocks = found.where("block is not null").drop("counts")
    made = in_blocks.groupBy("block").cogroup(received.groupBy("sender")).applyInArrow(
        summed, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string")
    return Alignment(made, pairs.drop("pair"))
