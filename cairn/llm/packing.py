"""Documents packed into token sequences of a fixed length with little padding.

How well documents fit together depends on their lengths alone, so the plan is made from the number of documents of
every length, a table as long as a sequence. A bin is filled greedily with the longest document that still fits; then its
smallest one gives way to two others that fill the larger gap more tightly. As long as the lengths last, the same bin is
repeated, so the plan stays small for any number of documents. A document finds its place by its rank among those of its length.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F
from tokenizers import Tokenizer

from cairn.llm.store import saved

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
#: Id that ends every document.
END_ID = 0
#: Encoded words that a Python worker keeps; when there are more it starts anew.
KEPT_WORDS = 1_000_000

#: Characters that need no composing and have one lower-case form: ASCII without controls, and Latin letters.
_PLAIN = re.compile("[\t\n\r!-~¡-įı-ɏ]*").fullmatch


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable Latin-1 for itself, then the others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class WordEncoder:
    """Ids of a tokenizer that lower-cases words and marks their ends. No token spans a space, so words are encoded once and kept.

    Plain words are merged by rank; whatever else a text holds goes through the tokenizer itself.
    """

    def __init__(self, path: str):
        self.whole = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        suffix, letters = spec["model"]["end_of_word_suffix"], byte_letters()
        self.special = [t["content"] for t in spec["added_tokens"]]
        ranks = {}
        for token, i in spec["model"]["vocab"].items():
            if token not in self.special:
                # No UTF-8 text holds the byte FF, so it can mark the end of a word.
                ranks[bytes(letters[c] for c in token.removesuffix(suffix)) + b"\xff" * token.endswith(suffix)] = i
        self.merge = tiktoken.Encoding("words", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})._core_bpe.encode_single_piece
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.kept: dict[str, bytes] = {}

    def _encode_word(self, word: str) -> bytes:
        if _PLAIN(word) and not any(s in word for s in self.special):
            ids = [i for w in self.words(word.lower()) for i in self.merge(w.encode() + b"\xff")]
        else:
            ids = self.whole.encode(word, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers."""
        words, kept = text.split(" "), self.kept
        found = list(map(kept.get, words))
        if None in found:
            if len(kept) > KEPT_WORDS:
                kept.clear()
            for k, word in enumerate(words):
                if found[k] is None:
                    found[k] = kept.get(word)
                    if found[k] is None:
                        found[k] = kept[word] = self._encode_word(word)
        return b"".join(found)


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The encoder of a file; a Python worker keeps it from task to task."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def plan_bins(counts: np.ndarray) -> list[tuple[int, dict[int, int]]]:
    """Bins for `counts[n]` documents of each length n: (how many such bins, documents of each length in one of them).

    A bin holds len(counts) - 1 tokens.
    """
    left, size = counts.astype(np.int64).copy(), len(counts) - 1
    lengths = np.arange(size + 1)
    left[0] = 0
    bins = []

    def longest() -> np.ndarray:
        """The greatest length that is left, up to every length; 0 for none."""
        return np.maximum.accumulate(np.where(left > 0, lengths, 0))

    upto = longest()
    while upto[size]:
        used: dict[int, int] = {}

        def move(n: int, by: int) -> None:
            nonlocal upto
            used[n] = used.get(n, 0) + by
            left[n] -= by
            if left[n] == 0 or left[n] == -by:
                upto = longest()

        gap = size
        while n := int(upto[gap]):
            many = min(int(left[n]), gap // n)
            move(n, many)
            gap -= n * many
        while gap:
            smallest = min(n for n, k in used.items() if k)
            room = gap + smallest
            first = np.flatnonzero(left[:room] > 0)
            second = upto[room - first]
            # The only document of its length can't be taken twice.
            second = np.where((second == first) & (left[first] < 2), upto[np.maximum(first - 1, 0)], second)
            total = np.where(second > 0, first + second, 0)
            if not len(total) or total.max() <= smallest:
                break
            k = int(total.argmax())
            a, b = int(first[k]), int(second[k])
            move(smallest, -1)
            move(a, 1)
            move(b, 1)
            gap = room - a - b
        used = {n: k for n, k in used.items() if k}
        again = min(int(left[n]) // k for n, k in used.items())
        for n, k in used.items():
            left[n] -= k * again
        upto = longest()
        bins.append((again + 1, used))
    return bins


class Places:
    """Sequence and offset of a document by its length and its rank among the documents of that length."""

    def __init__(self, counts: np.ndarray):
        rows, taken, sequence = [], {}, 0
        for many, used in plan_bins(counts):
            offset = 0
            for n, k in used.items():
                rows.append((n, taken.get(n, 0), sequence, k, offset))
                taken[n] = taken.get(n, 0) + k * many
                offset += n * k
            sequence += many
        self.sequences = sequence
        table = np.array(sorted(rows), np.int64).reshape(-1, 5)
        self.by_length = {int(n): table[table[:, 0] == n, 1:] for n in np.unique(table[:, 0])}

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
        for n in np.unique(length):
            here = length == n
            first, base, each, at = self.by_length[int(n)].T
            row = np.searchsorted(first, rank[here], "right") - 1
            nth = rank[here] - first[row]
            sequence[here], offset[here] = base[row] + nth // each[row], at[row] + nth % each[row] * n
        return sequence, offset


def _pieces(docs: DataFrame, path: str, size: int, with_ids: bool, id_col: str, text_col: str) -> DataFrame:
    """Every document cut into pieces; `nth` counts the pieces of the same length in a task."""
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"] + ["ids"] * with_ids
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, task int, nth bigint" + ", ids array<int>" * with_ids
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches):
        words, task, seen = encoder(path), TaskContext.get().partitionId(), [0] * (size + 1)
        for b in batches:
            doc_ids, texts = b.column(0), b.column(1)
            # The ids of a few long texts fill a batch of their own.
            columns, row, kept, held = [array("q") for _ in range(6)], array("q"), [], 0

            def made():
                arrays = [doc_ids.take(pa.array(row, pa.int64())), *(pa.array(c, kind) for c, kind in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())))]
                if with_ids:
                    ends = np.cumsum([0, *columns[2]]).astype(np.int32)
                    arrays.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(kept), np.int32))))
                return pa.RecordBatch.from_arrays(arrays, names)

            for k in range(len(texts)):
                ids = words.encode(texts[k].as_py() or "") + end
                total = len(ids) // 4
                for start in range(0, total, size):
                    length, part = min(size, total - start), ids[4 * start : 4 * (start + size)]
                    for column, value in zip(columns, (start // size, start, length, zlib.crc32(part), task, seen[length])):
                        column.append(value)
                    row.append(k)
                    seen[length] += 1
                    if with_ids:
                        kept.append(part)
                held += len(ids)
                if with_ids and held > 16_000_000:
                    yield made()
                    columns, row, kept, held = [array("q") for _ in range(6)], array("q"), [], 0
            yield made()

    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, path: str, size: int = SEQUENCE_TOKENS, with_ids: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place of every document in sequences of at most `size` tokens.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset, and with `with_ids` the tokens, `ids`. A document ends with
    an end token, so null and empty texts have one token. Only documents longer than a sequence are cut, into pieces of full length and a last,
    shorter one. Rows that repeat an id are packed like any others, rows without an id keep null. Other columns are ignored.
    """
    pieces = saved(_pieces(docs, path, size, with_ids, id_col, text_col), "token-pieces")
    # One row for each task and length: ranks never need the documents themselves in one place.
    counts = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    earlier = F.coalesce(F.sum("n").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    totals = np.zeros(size + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():
        totals[length] = n
    places = docs.sparkSession.sparkContext.broadcast(Places(totals))

    def place(batches):
        for b in batches:
            sequence, offset = places.value.find(b.column("length").to_numpy(), b.column("rank").to_numpy())
            columns = {n: b.column(n) for n in b.schema.names if n != "rank"} | {"sequence_id": pa.array(sequence), "offset": pa.array(offset)}
            yield pa.RecordBatch.from_pydict({n: columns[n] for n in names})

    before = counts.select("task", "length", earlier.alias("before"))
    ranked = pieces.join(before, ["task", "length"]).withColumn("rank", F.col("nth") + F.col("before")).drop("task", "nth", "before")
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"] + ["ids"] * with_ids
    return ranked.mapInArrow(place, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint" + ", ids array<int>" * with_ids)


def token_sequences(packed: DataFrame) -> DataFrame:
    """The sequences themselves: sequence_id, ids, doc_ids. `packed` has the column `ids`; one group holds one sequence."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids", "doc_id")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select("sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.doc_id").alias("doc_ids"))
