"""Languages, quality, benchmark passages and vocabulary pieces: held-out accuracy, planted cases and exact round trips. Texts are made up."""

import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from cairn.llm import decontamination, jobs, language_id, piece_lattice, quality_votes

ODD = [None, "", " ", "\n\n", "12 34 !?", "a", "▁ ▁▁", "日本 \U0001f600  x", "x" * 30_000]


def test_languages_held_out(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    got = jobs.document_languages(spark, base).where("held_out").join(spark.read.parquet(f"{base}/documents.parquet"), "doc_id").select(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert got > 0.95


def test_languages_of_odd_rows(spark):
    docs = spark.createDataFrame([(i, t, "l") for i, t in enumerate(ODD)], "doc_id long, text string, language string")
    got = {r["doc_id"]: r for r in language_id.identify_languages(docs, {"en": b"the and of", "fr": b"le et de"}).collect()}
    assert [got[i]["language"] == "und" for i in range(9)] == [True] * 5 + [False, True, False, False]
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert language_id.learn_languages(docs.limit(0).withColumn("lang", F.lit("x"))) == {}


def test_quality_held_out(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    scored = jobs.document_quality(spark, base).where("held_out").join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id")
    right = scored.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).collect()
    assert len(right) == 2 and all(r[1] > 0.95 for r in right)


def test_quality_of_odd_rows(spark):
    counts = np.zeros((4, quality_votes.TERMS), np.float32)
    counts[:2, 5], counts[2:, 9] = 3, 4
    model = quality_votes.fit_quality(counts, np.array([0, 0, 1, 1]))
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(ODD)], "doc_id long, text string, score string")
    got = quality_votes.quality_scores(docs, model).collect()
    assert len(got) == len(ODD) and all(0 <= r["score"] <= 1 for r in got)


def edited(text, edits, r):
    chars = list(text)
    for _ in range(edits):
        at = r.randrange(len(chars))
        chars[at : at + 1] = r.choice(["", "q", chars[at] + "z"])
    return "".join(chars)


def test_planted_passages_are_found_and_clean_texts_are_not(spark):
    r = random.Random(3)
    word = lambda: "".join(r.choice("aeionrst") for _ in range(r.randrange(2, 8)))
    prose = lambda n: " ".join(word() for _ in range(n))
    items = [(i, prose(r.randrange(12, 60))) for i in range(40)] + [(90, None), (91, "short")]
    docs, planted = [(i, t) for i, t in enumerate(ODD)] + [(50 + i, prose(300)) for i in range(40)], set()
    for i, text in items[:40]:
        docs.append((100 + i, prose(r.randrange(80)) + " " + edited(text.upper() if i % 3 else text, len(text) * (i % 8) // 100, r) + " " + prose(50)))
        planted.add((100 + i, i))
    found = decontamination.benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(f["doc_id"], f["item_id"]) for f in found} == planted
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), nothing).count() == 0


@pytest.mark.parametrize("first, last", [("一", "鿋"), ("а", "я"), ("α", "ω"), ("ا", "ي"), ("\U00020000", "\U00020fff")])
def test_passages_of_other_scripts_match_only_themselves(first, last):
    r = random.Random(5)
    text = lambda n: "".join(chr(r.randint(ord(first), ord(last))) for _ in range(n))
    passage, other = text(60), text(400)
    search = decontamination.Passages([(1, passage)]).search
    assert list(search([other, text(60)])) == []
    assert list(search([other, other + passage.upper() + other])) == [(1, 0, 0, 400, 460)]
    assert [f[:3] for f in search([other + passage[:20] + passage[21:50] + "x" + passage[51:] + other])] == [(0, 0, 2)]


@pytest.mark.parametrize("size", [20, 24, 29, 30, 32, 40, 41])
def test_one_edit_in_ten_characters_is_allowed_at_every_length(size):
    passage = "the quick brown fox jumps over a lazy dog"[:size]
    # Evenly spread edits leave the fewest characters in a row.
    chars, edits = list(passage), size // 10
    for k in range(edits):
        chars[(k + 1) * size // (edits + 1)] = "#"
    (search,) = decontamination.prepared([(1, passage)])
    assert [f[:3] for f in search.search(["0123456789" * 9, "0123456789" * 9 + "".join(chars) + "0123456789"])] == [(1, 0, edits)]


def test_short_passages_are_found_as_whole_words(spark):
    items = [(1, "Blue whale"), (2, "42"), (3, "東京の首都"), (4, " "), (5, ""), (6, None), (7, "blue\twhale ")]
    docs = [(1, "a blue\nwhale, a blue whale"), (2, "blue whales 421 142"), (3, "it is 42."), (4, "日本の東京の首都です"), (5, "東京の首相"), (6, None), (7, "42")]
    found = decontamination.benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 0, 2, 12), (1, 7, 0, 2, 12), (3, 2, 0, 6, 8), (4, 3, 0, 3, 8), (7, 2, 0, 0, 2)]


@pytest.fixture(scope="module")
def pieces():
    return piece_lattice.load_pieces(piece_lattice.default_model())


def every_path(lattice, unit):
    if not unit:
        return [(0.0, ())]
    return [(s + score, ids + rest) for end, ids, score in lattice._edges(unit, 0) for s, rest in every_path(lattice, unit[end:])]


def test_n_best_matches_all_paths(pieces):
    lattice = piece_lattice.PieceLattice(pieces)
    for text in ("the cat", "Ünion, x1", "aaaa b", "日本語 ok"):
        want = sorted((s for s, _ in every_path(lattice, " " + text)), reverse=True)
        ids, score, others = lattice.encode(text, 4)
        assert np.allclose([score, *(score - loss for loss, _ in others)], want[:4])
        for loss, changes in others:
            changed = ids.tolist()
            for at, count, new in reversed(changes):
                changed[at : at + count] = new
            assert lattice.decode(changed) == text


def test_pieces_round_trip(spark, pieces):
    docs = spark.createDataFrame([(i, t, "p") for i, t in enumerate(ODD)], "doc_id long, text string, pieces string")
    made = piece_lattice.encode_pieces(docs, pieces)
    assert all(r["exact"] for r in made.collect())
    assert dict(piece_lattice.decode_pieces(made, pieces).collect()) == {i: t or "" for i, t in enumerate(ODD)}


def test_ruler_lines_take_time_in_proportion():
    words = " ".join(f"word{i}" for i in range(12))
    passage = "-" * 200 + words
    (search,) = decontamination.prepared([(1, passage), (2, "=-" * 110)])
    start = time.process_time()
    assert list(search.search(["-" * 3_000_000])) == []
    text = "-" * 1_000_000 + words + "=-" * 500_000
    assert list(search.search([text])) == [(0, 0, 0, 999_800, 999_800 + len(passage)), (0, 1, 0, 1_000_000 + len(words), 1_000_000 + len(words) + 220)]
    assert time.process_time() - start < 60


def fewest_edits(passage, text):
    """Fewest edits between the passage and any part of the text."""
    row = [0] * (len(text) + 1)
    for n, char in enumerate(passage, 1):
        new = [n]
        for j, other in enumerate(text, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (char != other)))
        row = new
    return min(row)


def test_search_agrees_with_brute_force():
    rng = random.Random(9)
    for _ in range(150):
        alphabet = rng.choice(["-=", "abc ", "abcdefghijklmnop "])
        passage = "x" + "".join(rng.choice(alphabet) for _ in range(rng.randint(40, 70))) + "x"
        copy = list(passage)
        for _ in range(rng.randint(0, 9)):
            copy[rng.randrange(len(copy))] = rng.choice(["", "y", "zz"])
        text = "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 90))) + "".join(copy) + "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 90)))
        edits = fewest_edits(passage, text)
        (search,) = decontamination.prepared([(1, passage)])
        found = [f[2] for f in search.search([text])]
        assert found == ([edits] if edits <= int(len(passage) * decontamination.EDIT_RATE) else []), (passage, text)
