"""Functions over Arrow batches whose results are much larger than their input."""

from __future__ import annotations

from collections.abc import Callable
from typing import Iterator

import pandas as pd
from pyspark.sql import functions as F


def strip_udf(f: Callable, result, rows: int):
    """A pandas UDF of `f` over several columns that hands its results on after every few rows.

    An Arrow batch holds thousands of rows. A worker keeps the results of at most `rows` of them, however large the table.
    """
    def run(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for columns in batches:
            for k in range(0, len(columns[0]), rows):
                yield f(*(c.iloc[k : k + rows].reset_index(drop=True) for c in columns))

    return F.pandas_udf(run, result)
