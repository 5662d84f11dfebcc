"""Word-shingle sets of texts, computed for whole Arrow batches at once.

A word is a run of characters other than space and the controls 9 to 13; A-Z count as a-z. A text's
set holds the 64-bit hashes of its distinct runs of five words. A text of fewer words has one
element, its whole word sequence; a text without words, or null, has an empty set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
#: Bytes of text handled at once; a longer text is handled alone. Working arrays take about 60 times as much.
BLOCK_BYTES = 2_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(n: int, seed: int) -> np.ndarray:
    """`n` fixed odd 64-bit multipliers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)) | np.uint64(1)


def text_blocks(column: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of at most `most` bytes.

    Yields the first row's number, the UTF-8 bytes of the run, and each row's end within them.
    Null rows count as empty.
    """
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, data[offsets[row] : offsets[stop]], offsets[row + 1 : stop + 1] - offsets[row]
        row = stop


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a block, and the number of words of each row."""
    inside = np.flatnonzero(~_SPACE[data])
    if not len(inside):
        return np.empty(0, np.uint64), np.zeros(len(ends), np.int64)
    fresh = np.zeros(len(data) + 1, bool)
    fresh[0] = True
    fresh[ends] = True
    first = fresh[inside]
    first[1:] |= np.diff(inside) > 1
    first[0] = True
    # A row's first word follows spaces as often as the row's start.
    starts = np.flatnonzero(first)
    within = np.arange(len(inside)) - np.repeat(starts, np.diff(np.append(starts, len(inside))))
    letters = (_LOWER[data[inside]] + np.uint64(1)) * constants(int(within.max()) + 1, 1)[within]
    counts = np.diff(np.searchsorted(inside[starts], ends, "left"), prepend=0)
    return mix(np.add.reduceat(letters, starts)), counts


def shingle_sets(data: np.ndarray, ends: np.ndarray, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes, ascending within each row, and the set size of each row."""
    words, counts = word_hashes(data, ends)
    factors = constants(width, 2)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    sums = np.zeros(len(words), np.uint64)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    firsts = np.cumsum(counts) - counts
    for k in range(width):
        sums += padded[k : k + len(words)] * factors[k]
    for row in np.flatnonzero((counts > 0) & (counts < width)):
        a, n = firsts[row], counts[row]
        sums[a] = (words[a : a + n] * factors[:n]).sum(dtype=np.uint64) + np.uint64(n)
    take = np.repeat(firsts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    found = mix(sums[take])
    stops = np.cumsum(sizes)
    for a, b in zip(stops - sizes, stops):
        found[a:b].sort()
    new = np.ones(len(found), bool)
    new[1:] = found[1:] != found[:-1]
    new[(stops - sizes)[sizes > 0]] = True
    kept = np.concatenate([[0], np.cumsum(new)])
    return found[new], kept[stops] - kept[stops - sizes]
