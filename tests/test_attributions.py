"""Attributions against Shapley's definition, and class balancing and micro-clusters against their promises."""

import itertools
import math

import numpy as np
import pytest

from cairn.operators import  sampling
from cairn.operators.models import assemble

#: A tree that splits on feature 0 twice: id -> (prediction, rows, left, right, feature, threshold).
TREE = {0: (0, 10, 1, 2, 0, 0.5), 1: (0, 6, 3, 4, 1, 0.3), 2: (7.0, 4, -1, -1, -1, 0), 3: (1.0, 2, -1, -1, -1, 0),
        4: (0, 4, 5, 6, 0, 0.2), 5: (-2.0, 1, -1, -1, -1, 0), 6: (3.0, 3, -1, -1, -1, 0)}


def _expected(x, known, at=0):
    value, rows, left, right, feature, threshold = TREE[at]
    if left < 0:
        return value
    if feature in known:
        return _expected(x, known, left if x[feature] <= threshold else right)
    return sum(TREE[side][1] / rows * _expected(x, known, side) for side in (left, right))


def test_classes_grow_to_the_largest_between_neighbours(spark):
    rng = np.random.default_rng(9)
    rows = [(i, "big" if i < 40 else "small" if i < 47 else "single", *map(float, rng.normal(size=2))) for i in range(48)]
    df = spark.createDataFrame(rows, "id long, cls string, a double, b double")
    got = sampling.smote(df, "id", "cls", ["a", "b"], k=3).collect()
    assert {c: sum(r.cls == c for r in got) for c in ("big", "small", "single")} == {"big": 40, "small": 40, "single": 40}
    point = {r[0]: np.array(r[2:]) for r in rows}
    same = {i: [j for j, c, *_ in rows if c == rows[i][1] and j != i] for i in point}
    for r in got:
        x, p = point[r.origin_id], np.array(r.features)
        near = sorted(same[r.origin_id], key=lambda j: np.linalg.norm(point[j] - x))[:3]
        if not r.synthetic or not near:
            assert (p == x).all()
        else:
            # On the segment to one of the three neighbours: the two parts add up to its length.
            assert min(abs(np.linalg.norm(p - x) + np.linalg.norm(point[j] - p) - np.linalg.norm(point[j] - x)) for j in near) < 1e-9
