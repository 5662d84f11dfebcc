"""Packing of documents into token sequences. All texts are made up for the tests."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cairn.llm import packing


def test_words_encode_as_the_tokenizer_does():
    whole, words = Tokenizer.from_file(packing.default_tokenizer()), packing.WordEncoder(packing.default_tokenizer())
    rng = random.Random(7)
    texts = ["", " ", "It's a TEST,we'll see 42x", "é É é ΑΣ İI ﬁ 漢字　x", "a<|endoftext|>b <|endoftext|", "a\x1cb\x85c\xa0d ́x", "-" * 5000, "x" * 5000]
    texts += ["".join(rng.choice("abcdeTHN  \n\t.,'!0123éßİ漢́\x1c\xa0µ²") for _ in range(rng.randint(1, 60))) for _ in range(3000)]
    for text in texts:
        assert np.frombuffer(words.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("seed", range(6))
def test_bins_use_every_document_once_and_waste_little(seed):
    rng, size = np.random.default_rng(seed), 64
    lengths = np.minimum(rng.geometric(rng.choice([0.03, 0.1, 0.3]), 3000), size)
    counts = np.bincount(lengths, minlength=size + 1)
    held = np.zeros(size + 1, int)
    for many, used in packing.plan_bins(counts):
        assert sum(n * k for n, k in used.items()) <= size
        for n, k in used.items():
            held[n] += many * k
    assert (held == counts).all()
    bins = sum(many for many, _ in packing.plan_bins(counts))
    # No packing needs fewer than the tokens or the documents over half a bin.
    least = max(-(-int(lengths.sum()) // size), int((lengths > size // 2).sum()))
    assert bins <= least * 1.01 + 1


def test_two_that_fit_better_replace_the_smallest():
    counts = np.zeros(11, int)
    counts[[6, 3, 2]] = 1, 1, 2
    # 6 and 3 leave a gap of one; two documents of two fill it.
    assert packing.plan_bins(counts)[0] == (1, {6: 1, 2: 2})


def test_packed_documents_rebuild_their_tokens(spark):
    rng = random.Random(3)
    texts = [None, "", "w " * 300, "w " * 64, "w " * 63] + [" ".join(rng.choice("abcdefgh") for _ in range(rng.randint(0, 90))) for _ in range(400)]
    rows = [(i % 390 if i else None, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, task string, offset int").repartition(5)
    whole = Tokenizer.from_file(packing.default_tokenizer())
    packed = packing.pack_documents(docs, packing.default_tokenizer(), size=64, with_ids=True)
    got = packed.collect()
    made = sorted((r["doc_id"] or -1, r["piece"], tuple(r["ids"])) for r in got)
    ids = [(i or -1, whole.encode(t or "", add_special_tokens=False).ids + [0]) for i, t, *_ in rows]
    assert made == sorted((i, k // 64, tuple(t[k : k + 64])) for i, t in ids for k in range(0, len(t), 64))
    ends = {}
    for r in sorted(got, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0) and r["start"] == 64 * r["piece"] and r["length"] == len(r["ids"])
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 64
    sequences = {r["sequence_id"]: r["ids"] for r in packing.token_sequences(packed).collect()}
    assert all(sequences[r["sequence_id"]][r["offset"] : r["offset"] + r["length"]] == r["ids"] for r in got)


def test_no_documents_need_no_sequence(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs, packing.default_tokenizer()).count() == 0
