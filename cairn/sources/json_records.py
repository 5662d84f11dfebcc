"""Records of one large JSON file, read by many tasks.

A file is cut into ranges of bytes. Where a range begins, inside a string or how deep in the structure, depends on all bytes before it. So
every task first reports what its range does to each possible beginning; a running sum over these short reports then tells how each
range really begins. In a second pass every task reads the records that start in its range, the last one to its end.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cairn.sources import shared_files

RANGE_BYTES = 16 << 20
_QUOTE, _BACKSLASH = 34, 92
_SIGN = np.zeros(256, np.int8)
_SIGN[list(b"{[")], _SIGN[list(b"}]")] = 1, -1
_MARK = _SIGN != 0
_MARK[_QUOTE] = True
#: How a range may begin: outside strings, in a string, in a string after a backslash.
OUTSIDE, INSIDE, ESCAPED = range(3)


class Structure(NamedTuple):
    """Brackets outside strings: their places, and the depth before and after each, counted from the beginning of the bytes. `end` is the state after them."""

    at: np.ndarray
    before: np.ndarray
    after: np.ndarray
    end: int


def structure(data: bytes, begin: int) -> Structure:
    """Brackets of a part of a JSON text that begins in the given state."""
    chars = np.frombuffer(data, np.uint8)
    marks = np.flatnonzero(_MARK[chars])
    quote = chars[marks] == _QUOTE
    escapes, after_backslash = np.flatnonzero(chars == _BACKSLASH), False
    if len(escapes) or begin == ESCAPED:
        # A quote counts unless an odd number of backslashes stands before it.
        first = np.concatenate([[True], np.diff(escapes) > 1]) if len(escapes) else np.empty(0, bool)
        starts = escapes[first]
        ends = escapes[np.append(np.flatnonzero(first)[1:], len(escapes)) - 1] + 1 if len(escapes) else starts
        sizes = ends - starts
        if begin == ESCAPED and (not len(starts) or starts[0] > 0):
            starts, ends, sizes = np.append(0, starts), np.append(0, ends), np.append(1, sizes)
        elif begin == ESCAPED:
            sizes[0] += 1
        odd = ends[sizes % 2 == 1]
        after_backslash = bool(len(odd)) and odd[-1] == len(chars)
        quote &= ~np.isin(marks, odd)
        marks, quote = marks[quote | (chars[marks] != _QUOTE)], quote[quote | (chars[marks] != _QUOTE)]
    inside = (np.cumsum(quote) + (begin != OUTSIDE)) % 2 == 1
    at = marks[~quote & ~inside]
    after = np.cumsum(_SIGN[chars[at]], dtype=np.int64)
    ends_inside = bool(inside[-1]) if len(inside) else begin != OUTSIDE
    return Structure(at, after - _SIGN[chars[at]], after, (ESCAPED if after_backslash else INSIDE) if ends_inside else OUTSIDE)


def _records(source, start: int, stop: int, begin: int, depth: int, level: int) -> Iterator[bytes]:
    """Objects that start between `start` and `stop` with `level` brackets open round them."""
    source.seek(start)
    data, more = source.read(stop - start), stop - start
    while True:
        found = structure(data, begin)
        opens = np.frombuffer(data, np.uint8)[found.at] == ord("{")
        first = found.at[opens & (found.before + depth == level)]
        last = found.at[~opens & (found.after + depth == level)]
        first = first[first < stop - start]
        # The first closing bracket after a record's start that leads back to the level is its own.
        closed = np.searchsorted(last, first)
        if not len(first) or closed[-1] < len(last):
            yield from (data[a : last[k] + 1] for a, k in zip(first.tolist(), closed.tolist()))
            return
        extra = source.read(more)
        if not extra:
            raise ValueError("the file ends within a record")
        data, more = data + extra, 2 * more


def json_records(spark: SparkSession, path: str, level: int = 1, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The objects of a JSON file in order: pos (from 0), record (its JSON text).

    `level` is the number of brackets round each: 1 for the elements of an array, 2 for those of an array within an object.
    """
    path = shared_files.qualified(path)
    length = shared_files.size(path)
    count = -(-length // range_bytes)
    ranges = spark.range(0, count, 1, max(1, count))

    def report(batches):
        store, place = shared_files.task_store(path)
        for b in batches:
            for k in b.column(0).to_pylist():
                with store.open_input_file(place) as source:
                    source.seek(k * range_bytes)
                    data = source.read(range_bytes)
                for begin in (OUTSIDE, INSIDE, ESCAPED):
                    found = structure(data, begin)
                    depths, times = np.unique(found.before[np.frombuffer(data, np.uint8)[found.at] == ord("{")], return_counts=True)
                    yield pa.RecordBatch.from_pydict({"k": [k], "begin": [begin], "end": [found.end], "change": [int(found.after[-1]) if len(found.after) else 0],
                                                      "depths": pa.array([depths], pa.list_(pa.int64())), "times": pa.array([times], pa.list_(pa.int64()))})

    reports = {(r["k"], r["begin"]): r for r in ranges.mapInArrow(report, "k long, begin long, end long, change long, depths array<long>, times array<long>").collect()}
    begins, state, depth, pos = [], OUTSIDE, 0, 0
    for k in range(count):
        begins.append((state, depth, pos))
        r = reports[k, state]
        pos += sum(n for d, n in zip(r["depths"], r["times"]) if d + depth == level)
        state, depth = r["end"], depth + r["change"]

    def read(batches):
        store, place = shared_files.task_store(path)
        for b in batches:
            for k in b.column(0).to_pylist():
                begin, depth, pos = begins[k]
                with store.open_input_file(place) as source:
                    held, size = [], 0
                    for record in _records(source, k * range_bytes, min(length, (k + 1) * range_bytes), begin, depth, level):
                        held.append(record.decode())
                        size += len(record)
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_pydict({"pos": range(pos, pos + len(held)), "record": held})
                            held, size, pos = [], 0, pos + len(held)
                    yield pa.RecordBatch.from_arrays([pa.array(range(pos, pos + len(held)), pa.int64()), pa.array(held, pa.string())], ["pos", "record"])

    return ranges.mapInArrow(read, "pos long, record string")
