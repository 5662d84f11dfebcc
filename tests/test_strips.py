"""Results of large UDFs leave the worker a few rows at a time."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from cairn.functions.strips import strip_udf


def test_a_function_sees_few_rows_at_a_time(spark):
    seen = strip_udf(lambda a, b: pd.Series([len(a)] * len(a)) + 1000 * (a + b), "long", 64)
    rows = spark.range(0, 1000, 1, 1).withColumn("n", seen("id", F.lit(0))).collect()
    assert all(r["n"] // 1000 == r["id"] and 0 < r["n"] % 1000 <= 64 for r in rows) and len(rows) == 1000
