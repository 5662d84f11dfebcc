"""One JSON file read in small ranges. All records are made up for the tests."""

import json
import random

import pytest

from cairn.sources.json_records import json_records


def value(rng, deep=0):
    kind = rng.randrange(6 if deep < 3 else 3)
    if kind == 3:
        return [value(rng, deep + 1) for _ in range(rng.randint(0, 3))]
    if kind > 3:
        return {f"k{i}": value(rng, deep + 1) for i in range(rng.randint(0, 3))}
    return rng.choice([None, True, rng.random(), "".join(rng.choice('ab{}[]",\\é漢\n ') for _ in range(rng.randint(0, 12)))])


@pytest.mark.parametrize("range_bytes", [7, 64, 1000])
def test_ranges_give_every_record_once_and_in_order(spark, tmp_base, range_bytes):
    rng = random.Random(range_bytes)
    records = [{"n": i, "v": value(rng)} for i in range(12 if range_bytes < 10 else 80)]
    for name, whole, level in (("array", records, 1), ("nested", {"name": "}{[", "features": records, "after": [1]}, 2)):
        path = f"{tmp_base}/{name}.json"
        with open(path, "w", encoding="utf-8") as f:
            json.dump(whole, f, ensure_ascii=range_bytes == 64, indent=rng.choice([None, 1]))
        got = sorted(json_records(spark, path, level, range_bytes).collect())
        assert [r["pos"] for r in got] == list(range(len(records)))
        assert [json.loads(r["record"]) for r in got] == records


def test_an_array_without_records(spark, tmp_base):
    for text in ("[]", ""):
        with open(f"{tmp_base}/empty.json", "w", encoding="utf-8") as f:
            f.write(text)
        assert json_records(spark, f"{tmp_base}/empty.json").count() == 0
