"""Encoding into SentencePiece vocabulary pieces with the N best segmentations, and exact decoding.

All ways to cut a text into pieces form a lattice. A forward Viterbi pass gives the best score up to every
position. For the N best paths, an A* search runs backward from the end; the forward scores are its
heuristic and exact, so paths leave the queue in their final order. No piece spans the end of a word, so a long
text's lattice is a chain of small ones: each word is solved once and its result is kept.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from array import array

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, functions as F

MODEL_FILE = "piece_bpe_32k.model"
N_BEST = 3
#: Solved words that a task keeps; when there are more it starts anew.
KEPT_WORDS = 500_000

#: Characters that patterns count as letters though they are numerals.
_NUMERALS = "²³¹¼½¾"
_LETTER, _SIGN = rf"[^\W\d_{_NUMERALS}]", rf"(?:[^\w ]|[\d_{_NUMERALS}])"
_WORDS = r" *[^ ]+| +"
_WORDS_AND_SIGNS = rf" *{_LETTER}+| *{_SIGN}+| +"


def load_pieces(path: str) -> list[tuple[str, float, str]]:
    """Text, score and kind (normal, byte or other) of every piece of a model file, by id.

    Scores of a unigram model are log probabilities. Those of a merge (BPE) model only rank the pieces, 0, -1, -2 and so on; a piece then
    gets the log probability that its rank has by Zipf's law, so that sums of scores compare segmentations in a sensible way.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    other = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
    ranked = all(model.get_score(i).is_integer() for i in range(len(model)))
    score = lambda i: -math.log(2 - model.get_score(i)) if ranked and not other(i) and not model.is_byte(i) else model.get_score(i)
    return [(model.id_to_piece(i), score(i), "byte" if model.is_byte(i) else "other" if other(i) else "normal") for i in range(len(model))]


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


class PieceLattice:
    """Segments texts with a table of pieces. A space stands for itself; the mark that vocabularies use for it is ordinary text."""

    def __init__(self, table: list[tuple[str, float, str]]):
        # Multiples of a power of two add up without rounding, so equal segmentations stay equal and the search need not look at all of them.
        exact = lambda s: round(s * 65536) / 65536
        self.pieces = {p.replace("▁", " "): (i, exact(s)) for i, (p, s, kind) in enumerate(table) if kind == "normal"}
        self.byte_ids = [i for i, (_, _, kind) in enumerate(table) if kind == "byte"]
        self.bytes = [bytes([self.byte_ids.index(i)]) if kind == "byte" else p.replace("▁", " ").encode() if kind == "normal" else b"" for i, (p, _, kind) in enumerate(table)]
        self.longest = max(map(len, self.pieces))
        # Every beginning of a piece, so that a search knows when no longer piece can follow.
        self.starts: dict[str, tuple[int, float] | bool] = {p[:k]: False for p in self.pieces for k in range(1, len(p))} | self.pieces
        self.unknown = min((s for _, s in self.pieces.values() if s > -1e8), default=0.0) - 10
        inner = [p for p in self.pieces if re.search(r"[^ ] ", p)]
        mixed = [p for p in self.pieces if re.search(f"{_LETTER}{_SIGN}|{_SIGN}{_LETTER}", p)]
        # Words may be cut apart from signs only if no piece holds both.
        self.units = re.compile(r"(?s).+" if inner else _WORDS if mixed else _WORDS_AND_SIGNS).findall
        self.solved: dict[str, tuple[bytes, float, float]] = {}

    def _edges(self, unit: str, i: int):
        """Pieces that begin at i: end, ids, score. A character that no piece stands for becomes its bytes."""
        for j in range(i + 1, min(len(unit), i + self.longest) + 1):
            if found := self.pieces.get(unit[i:j]):
                yield j, (found[0],), found[1]
        if unit[i] not in self.pieces:
            yield i + 1, tuple(self.byte_ids[b] for b in unit[i].encode()), self.unknown

    def _solve(self, unit: str) -> tuple[bytes, float, float]:
        """Ids and score of the best segmentation of a word, and how far the second best is behind."""
        n, get = len(unit), self.starts.get
        best, second, back = [-math.inf] * (n + 1), [-math.inf] * (n + 1), [None] * (n + 1)
        best[0] = 0.0
        for i in range(n):
            here = best[i]
            for j in range(i + 1, n + 1):
                found = get(unit[i:j])
                if found:
                    score = here + found[1]
                    if score > best[j]:
                        second[j], best[j], back[j] = best[j], score, (i, found[0])
                    elif score > second[j]:
                        second[j] = score
                elif found is None:
                    break
            if unit[i] not in self.pieces:
                score = here + self.unknown
                if score > best[i + 1]:
                    second[i + 1], best[i + 1], back[i + 1] = best[i + 1], score, (i, None)
                elif score > second[i + 1]:
                    second[i + 1] = score
        ids, gap, j = [], math.inf, n
        while j:
            gap = min(gap, best[j] - second[j])
            i, piece = back[j]
            ids += [piece] if piece is not None else [self.byte_ids[b] for b in reversed(unit[i].encode())]
            j = i
        ids.reverse()
        return array("i", ids).tobytes(), best[n], gap

    def n_best(self, unit: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The n best segmentations of a string, best first: score and ids."""
        into: list[list] = [[] for _ in range(len(unit) + 1)]
        ahead = [0.0] + [-math.inf] * len(unit)
        for i in range(len(unit)):
            for j, ids, score in self._edges(unit, i):
                into[j].append((i, ids, score))
                ahead[j] = max(ahead[j], ahead[i] + score)
        queue, found = [(-ahead[-1], len(unit), 0.0, ())], []
        while queue and len(found) < n:
            _, at, behind, ids = heapq.heappop(queue)
            if not at:
                found.append((behind, ids))
            for i, more, score in into[at]:
                heapq.heappush(queue, (-(behind + score + ahead[i]), i, behind + score, more + ids))
        return found

    def encode(self, text: str, n: int = N_BEST) -> tuple[np.ndarray, float, list[tuple[float, list[tuple[int, int, tuple[int, ...]]]]]]:
        """Ids and score of the best segmentation, then up to n - 1 next ones as (loss, changes).

        A change (at, count, ids) replaces `count` of the best ids from `at` on.
        """
        if not text:
            return np.empty(0, np.int32), 0.0, []
        units, solved = self.units(" " + text), self.solved
        found = list(map(solved.get, units))
        if None in found:
            if len(solved) > KEPT_WORDS:
                solved.clear()
            for k, unit in enumerate(units):
                if found[k] is None:
                    found[k] = solved[unit] = solved.get(unit) or self._solve(unit)
        packed, scores, gaps = zip(*found)
        # A text's n best segmentations differ from the best only in the n - 1 words with the closest second choices.
        sums: list[tuple[float, tuple]] = [(0.0, ())]
        for k in heapq.nsmallest(n - 1, range(len(units)), gaps.__getitem__):
            choices = self.n_best(units[k], n)
            more = [(loss + choices[0][0] - score, (*changed, (k, ids))) for loss, changed in sums for score, ids in choices[1:]]
            sums = heapq.nsmallest(n, sums + more, key=lambda s: s[0])
        others = []
        for loss, changed in sums[1:]:
            others.append((loss, [(sum(map(len, packed[:k])) // 4, len(packed[k]) // 4, ids) for k, ids in sorted(changed)]))
        return np.frombuffer(b"".join(packed), np.int32), sum(scores), others

    def decode(self, ids) -> str:
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")[1:]


_CHANGES = pa.list_(pa.struct([("loss", pa.float64()), ("changes", pa.list_(pa.struct([("at", pa.int32()), ("count", pa.int32()), ("ids", pa.list_(pa.int32()))])))]))
_ENCODED = "doc_id bigint, pieces array<int>, score double, others array<struct<loss:double,changes:array<struct<at:int,count:int,ids:array<int>>>>>, exact boolean"
_ROWS = 200


def encode_pieces(docs: DataFrame, table: list[tuple[str, float, str]], n: int = N_BEST, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Best segmentation of every whole text and its next best ones: doc_id, pieces, score, others, exact.

    `others` gives each further segmentation by its loss against the best and the pieces it changes.
    `exact` says that the pieces decode to the very text. Null and empty texts have no pieces and score 0. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def encode(batches):
        lattice = PieceLattice(shared.value)
        for batch in batches:
            for first in range(0, batch.num_rows, _ROWS):
                b = batch.slice(first, _ROWS)
                texts = [t or "" for t in b.column(1).to_pylist()]
                made = [lattice.encode(t, n) for t in texts]
                ids = [m[0] for m in made]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                others = [[{"loss": loss, "changes": [{"at": at, "count": count, "ids": new} for at, count, new in changes]} for loss, changes in m[2]] for m in made]
                exact = [lattice.decode(i.tolist()) == t for i, t in zip(ids, texts)]
                yield pa.RecordBatch.from_arrays(
                    [b.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))), pa.array([m[1] for m in made], pa.float64()), pa.array(others, _CHANGES), pa.array(exact)],
                    ["doc_id", "pieces", "score", "others", "exact"])

    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(encode, _ENCODED)


def decode_pieces(encoded: DataFrame, table: list[tuple[str, float, str]]) -> DataFrame:
    """Texts of encoded documents: doc_id, text. Null pieces give null."""
    shared = encoded.sparkSession.sparkContext.broadcast(table)

    def decode(batches):
        lattice = PieceLattice(shared.value)
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array([None if p is None else lattice.decode(p) for p in b.column(1).to_pylist()], pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "pieces").mapInArrow(decode, "doc_id bigint, text string")
