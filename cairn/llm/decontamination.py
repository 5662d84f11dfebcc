"""Benchmark passages in documents, also slightly edited ones, by the q-gram lemma.

A passage of m characters that appears in a text with at most k edits shares at least
m + 1 - q (k + 1) of its q-grams with it, on diagonals at most k apart. Shared q-grams are counted in
overlapping bands of diagonals; bands that reach the bound are aligned, and the edits decide.
Passages too short for that are searched for as they are, between the bounds of words.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

Q = 8
#: For passages of which Q characters would leave no bound, such as 20 characters with two edits.
SHORT_Q = 6
#: Edits allowed for each character of a passage.
EDIT_RATE = 0.1
#: Shorter passages have to appear without an edit and as whole words.
LEAST_CHARS = 20
#: Characters of benchmark text that are searched in one pass over the documents.
BLOCK_CHARS = 4_000_000
TEXT_BLOCK = 1_000_000
#: Shared q-grams that are looked at together; texts with more are searched in smaller groups.
MOST_HITS = 5_000_000


def _folded(char: str) -> str:
    if char.isspace():
        return " "
    return next((c for c in (char.casefold(), char.lower()) if len(c) == 1), char)


#: Code points from here on have neither letter case nor white space.
_FOLD_END = 0x1F000
_FOLD = np.array([ord(_folded(chr(c))) for c in range(_FOLD_END)], np.int32)
_BASE = 0x2545F4914F6CDD1D


def fold(text: str) -> np.ndarray:
    """One code point for each character, without letter case and kind of white space."""
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.int32)
    if len(chars) and chars.max() >= _FOLD_END:
        return np.where(chars < _FOLD_END, _FOLD[np.minimum(chars, _FOLD_END - 1)], chars)
    return _FOLD[chars]


def qgrams(chars: np.ndarray, q: int = Q) -> np.ndarray:
    """A 64-bit hash of every q-gram. Equal hashes of different q-grams only add places to align."""
    if len(chars) < q:
        return np.empty(0, np.uint64)
    if q == 1:
        return chars.astype(np.uint64)
    tail = q // 2
    tails = qgrams(chars, tail)
    heads = qgrams(chars, q - tail) if q % 2 else tails
    return heads[: len(chars) - q + 1] * np.uint64(pow(_BASE, tail, 1 << 64)) + tails[q - tail :]


def aligned(passage: np.ndarray, text: np.ndarray, low: int, high: int, most: int) -> tuple[int, int]:
    """Fewest edits that turn the passage into a part of the text, and the part's end; the passage's
    character i is only set against the text's characters i + low to i + high. It stops early, with more than `most`, once that is sure."""
    width = np.arange(low, high + 1)
    inside = np.full(len(passage) + len(width) + 2, -1, np.int32)
    a, b = max(0, low), min(len(text), high + len(passage) + 1)
    inside[a - low : b - low] = text[a:b]
    # Start anywhere in the band, but not before or after the text.
    cost = np.where((width >= 0) & (width <= len(text)), 0, 1 << 20)
    steps, skipped = np.arange(len(width)), np.full(len(width), 1 << 20)
    for i, char in enumerate(passage):
        skipped[:-1] = cost[1:] + 1
        cost = np.minimum(cost + (inside[i : i + len(width)] != char), skipped)
        cost = np.minimum.accumulate(cost - steps) + steps
        if i % 16 == 15 and cost.min() > most:
            break
    best = int(cost.argmin())
    return int(cost[best]), len(passage) + int(width[best])


def least_shared(size, q: int):
    """Fewest q-grams that a passage of this size shares with a text that holds it with all allowed edits."""
    return size + 1 - q * (np.asarray(size * EDIT_RATE).astype(int) + 1)


class Passages:
    """A block of passages, ready to be searched for by their q-grams."""

    def __init__(self, items: list[tuple[int, str]], q: int = Q):
        self.q = q
        self.ids = [i for i, _ in items]
        self.chars = [fold(t) for _, t in items]
        sizes = np.array([len(c) for c in self.chars])
        self.edits = (sizes * EDIT_RATE).astype(int)
        self.bound = least_shared(sizes, q)
        self.step = int(self.edits.min()) + 1
        self.longest = int((sizes + self.edits).max())
        grams = [qgrams(c, q) for c in self.chars]
        every, item = np.concatenate(grams), np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        at = np.concatenate([np.arange(len(g)) for g in grams])
        # A passage may repeat a q-gram many times, as in a ruler line. Places closer than one step of the bands make one entry.
        near = at // (self.edits[item] + 1)
        order = np.lexsort((at, near, item, every))
        every, item, at, near = every[order], item[order], at[order], near[order]
        first = np.flatnonzero(np.concatenate([[True], (every[1:] != every[:-1]) | (item[1:] != item[:-1]) | (near[1:] != near[:-1])]))
        self.weight = np.diff(np.append(first, len(every)))
        self.item, self.low, self.high = item[first], at[first], at[first + self.weight - 1]
        self.grams, self.first, self.count = np.unique(every[first], return_index=True, return_counts=True)
        self.bits = 20 + max(0, int(len(self.grams)) // 100_000).bit_length()
        self.seen = np.zeros(1 << self.bits, bool)
        self.seen[self._slot(self.grams)] = True

    def _slot(self, grams: np.ndarray) -> np.ndarray:
        return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)

    def _hits(self, chars: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Where the passages' q-grams lie: rank of the q-gram, text, first and last place. Places of one q-gram within a step are one hit."""
        grams = qgrams(chars, self.q)
        places = np.flatnonzero(self.seen[self._slot(grams)])
        rank = np.minimum(np.searchsorted(self.grams, grams[places]), len(self.grams) - 1)
        real = self.grams[rank] == grams[places]
        places, rank = places[real], rank[real]
        text = np.searchsorted(ends, places)
        cell = rank * (len(chars) // self.step + 1) + places // self.step
        order = np.argsort(cell, kind="stable")
        cell, places, rank, text = cell[order], places[order], rank[order], text[order]
        first = np.flatnonzero(np.concatenate([[True], (cell[1:] != cell[:-1]) | (text[1:] != text[:-1])])) if len(cell) else order
        return rank[first], text[first], places[first], places[np.append(first[1:], len(places)) - 1] if len(cell) else places

    def search(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, int]]:
        """(text number, passage number, edits, start, end) of the best place of every passage in every text."""
        long = sum(map(len, texts)) > 2 * TEXT_BLOCK
        if not long:
            chars = fold("\0".join(texts))
            ends = np.cumsum([len(t) + 1 for t in texts]) - 1
            rank, text, low, high = self._hits(chars, ends)
            many = self.count[rank]
        if long or many.sum() > MOST_HITS:
            if len(texts) > 1:
                half = len(texts) // 2
                yield from self.search(texts[:half])
                yield from ((half + t, *found) for t, *found in self.search(texts[half:]))
                return
            if len(texts[0]) > 4 * self.longest:
                # What begins in the first half ends within the length of a passage after it.
                half, both = len(texts[0]) // 2, {}
                for shift, part in ((0, texts[0][: half + self.longest]), (half, texts[0][half:])):
                    for _, i, edits, start, end in self.search([part]):
                        found = (edits, start + shift, end + shift)
                        both[i] = min(both.get(i, found), found)
                yield from ((0, i, *found) for i, found in sorted(both.items()))
                return
        hit = np.repeat(self.first[rank] - (np.cumsum(many) - many), many) + np.arange(many.sum())
        text, item = np.repeat(text, many), self.item[hit]
        step = self.edits[item] + 1
        left, right = np.repeat(low, many) - self.high[hit], np.repeat(high, many) - self.low[hit]
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        solved: dict[tuple[int, bytes], tuple[int, int]] = {}
        for half in (0, 1):
            # Bands of twice the step begin at every step, so diagonals within one step lie together in one of them.
            band, other = (left + step * half) // (2 * step), (right + step * half) // (2 * step)
            # The diagonals of a hit spread over less than two steps, so it counts in two bands at most.
            two = np.flatnonzero(other != band)
            bands, entry, texts_of = np.concatenate([band, other[two]]), np.concatenate([hit, hit[two]]), np.concatenate([text, text[two]])
            items = self.item[entry]
            # Most bands hold a few chance hits. Counts of hashed bands are never too small, so they spare these the sort.
            slot = (((bands * len(self.ids) + items).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int64)
            full = np.bincount(slot, self.weight[entry], 1 << 20)[slot] >= self.bound[items]
            if not full.any():
                continue
            # The lemma counts every q-gram of the passage once, however often the text repeats it.
            lowest, entries = int(bands.min()), len(self.item)
            span = int(bands.max()) - lowest + 1
            shared = np.unique((texts_of[full] * span + bands[full] - lowest) * entries + entry[full])
            entry, place = shared % entries, shared // entries
            keys, back = np.unique(place * len(self.ids) + self.item[entry], return_inverse=True)
            items, place = keys % len(self.ids), keys // len(self.ids)
            enough = np.bincount(back, self.weight[entry]) >= self.bound[items]
            for t, i, b in zip((place[enough] // span).tolist(), items[enough].tolist(), (place[enough] % span + lowest).tolist()):
                if best.get((t, i), (1,))[0] == 0:
                    continue
                k, begin = int(self.edits[i]), int(ends[t - 1]) + 1 if t else 0
                low = (2 * b - half) * (k + 1) - begin
                first, last, whole = low - k, low + 2 * (k + 1) + k, chars[begin : int(ends[t])]
                # Repetitive texts show the same window again and again.
                inner = first >= 0 and last + len(self.chars[i]) < len(whole)
                window = (i, whole[first : last + len(self.chars[i]) + 1].tobytes()) if inner else None
                if window in solved:
                    edits, end = solved[window]
                else:
                    edits, end = aligned(self.chars[i], whole, first, last, k)
                    end -= first
                    if inner:
                        solved[window] = edits, end
                end += first
                if edits <= k:
                    found = (edits, max(0, end - len(self.chars[i])), end)
                    best[t, i] = min(best.get((t, i), found), found)
        for (t, i), found in sorted(best.items()):
            yield t, i, *found


#: Scripts that put no space between words: Thai and Lao, Burmese, Khmer, kana and Chinese characters.
_UNSPACED = ((0x0E00, 0x0F00), (0x1000, 0x10A0), (0x1780, 0x1800), (0x2E80, 0x3130), (0x31F0, 0xA000), (0xF900, 0xFB00), (0xFF66, 0xFFA0))
_LETTER = np.array([unicodedata.category(chr(c))[0] in "LMN" for c in range(_FOLD_END)] + [False])
for _first, _end in _UNSPACED:
    _LETTER[_first:_end] = False


class ShortPassages:
    """Passages that are searched for without edits and as whole words. In scripts without spaces a word may begin anywhere."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = [i for i, _ in items]
        self.by_size: dict[int, dict[int, list[int]]] = {}
        for n, (_, text) in enumerate(items):
            chars = fold(text)
            self.by_size.setdefault(len(chars), {}).setdefault(int(qgrams(chars, len(chars))[0]), []).append(n)

    def search(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, int]]:
        """(text number, passage number, 0, start, end) of the first place of every passage in every text."""
        chars = fold("\0".join(texts))
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        letter = _LETTER[np.minimum(chars, _FOLD_END)]
        bounds = np.ones(len(chars) + 1, bool)
        bounds[1:-1] = ~(letter[1:] & letter[:-1])
        for size, passages in self.by_size.items():
            if size > len(chars):
                continue
            places = np.flatnonzero(bounds[: len(chars) - size + 1] & bounds[size:])
            grams = qgrams(chars, size)[places]
            known = np.isin(grams, np.array(list(passages), np.uint64))
            places, grams = places[known], grams[known]
            text = np.searchsorted(ends, places)
            inside = places + size <= ends[text]
            first: dict[tuple[int, int], int] = {}
            for t, gram, place in zip(text[inside].tolist(), grams[inside].tolist(), places[inside].tolist()):
                first.setdefault((t, gram), place)
            for (t, gram), place in first.items():
                start = place - (int(ends[t - 1]) + 1 if t else 0)
                for n in passages[gram]:
                    yield t, n, 0, start, start + size


def prepared(items: list[tuple[int, str]]) -> list[Passages | ShortPassages]:
    """The searches that together find all passages."""
    long, middle, short = [], [], []
    for item, text in items:
        if len(text) >= LEAST_CHARS:
            (long if least_shared(len(text), Q) > 1 else middle).append((item, text))
        elif text.strip():
            short.append((item, text.strip()))
    return [make(some) for make, some in ((Passages, long), (lambda some: Passages(some, SHORT_Q), middle), (ShortPassages, short)) if some]


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[int, str]]]:
    """The passages in blocks of bounded size; the driver holds one block at a time."""
    rows = benchmark.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string")).where(F.col(text_col).isNotNull()).distinct()
    block, size = [], 0
    for item, text in rows.toLocalIterator():
        if block and size + len(text) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text)
    if block:
        yield block


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Benchmark passages found in documents: doc_id, item_id, edits, start, end (its best place, in characters).

    One row for each document and passage with at most one edit in ten characters; letter case and the kind of white space don't count.
    Passages under 20 characters count only without an edit and as whole words, so a passage of one common word is found in every document
    with that word. Documents without a leak, with null or empty text give no row, nor do blank passages. Rows that repeat a document repeat its result.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    schema = "doc_id bigint, item_id bigint, edits int, start int, end int"

    def searched(items):
        def search(batches):
            searches = prepared(items)
            for b in batches:
                ids, all_texts, row = b.column(0).to_pylist(), [t or "" for t in b.column(1).to_pylist()], 0
                found = []
                while row < len(ids):
                    stop, size = row, 0
                    while stop < len(ids) and (stop == row or size + len(all_texts[stop]) <= TEXT_BLOCK):
                        size += len(all_texts[stop])
                        stop += 1
                    found += [(ids[row + t], s.ids[i], *rest) for s in searches for t, i, *rest in s.search(all_texts[row:stop])]
                    row = stop
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32())
                yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], kind) for k, kind in enumerate(kinds)], ["doc_id", "item_id", "edits", "start", "end"])

        return texts.mapInArrow(search, schema)

    leaks = None
    for items in _blocks(benchmark, item_col, item_text_col):
        found = searched(items)
        leaks = found if leaks is None else leaks.unionByName(found)
    return docs.sparkSession.createDataFrame([], schema) if leaks is None else leaks
