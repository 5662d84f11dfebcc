"""Stratified folds of the audio grid search: every row in one fold, each class spread evenly."""

from collections import Counter

from cairn.plans.audio_models import stratified_folds


def test_folds_split_each_class_evenly(spark):
    # Made-up rows: three classes of uneven size.
    rows = [(i, float(c)) for c, n in enumerate([10, 7, 2]) for i in range(c * 100, c * 100 + n)]
    df = spark.createDataFrame(rows, "clip_id long, y double")
    got = stratified_folds(df, "clip_id", "y", 3).collect()
    assert sorted(r["clip_id"] for r in got) == sorted(i for i, _ in rows)
    for c, n in enumerate([10, 7, 2]):
        sizes = Counter(r["fold"] for r in got if r["y"] == c)
        assert sum(sizes.values()) == n
        assert max(sizes.values()) - min(sizes.get(f, 0) for f in range(3)) <= 1
