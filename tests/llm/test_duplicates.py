"""Exact and near duplicates against brute force over small texts that the tests make up."""

import random
import re

from cairn.llm.components import connected_components
from cairn.llm.exact_duplicates import DigestIndex, exact_duplicates
from cairn.llm.near_duplicates import near_duplicates

SPACE = re.compile(r"[\x20\x09-\x0D]+")
ODD = [None, "", " \n\t", "one", "one two three four", "One TWO three four", "Éa ÉA éa x y z", "\u00a0 a b c d e f", "a b a b a b a b a b a b"]


def shingles(text):
    words = [w for w in SPACE.split(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words)} - {()} if len(words) < 5 else {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def near_truth(rows):
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


def made_texts():
    r = random.Random(5)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(4))
    texts = list(ODD) + list(ODD[3:5])
    for family in range(12):
        base = [word() for _ in range(r.randrange(60, 160))]
        for _ in range(14):
            copy = list(base)
            for _ in range(r.randrange(0, 9)):
                copy[r.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += [" ".join(word() for _ in range(3000))] * 2
    r.shuffle(texts)
    return list(enumerate(texts, 100))


def test_near_duplicates_match_brute_force(spark):
    rows = made_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, id string, hub int")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(docs).collect()}
    assert got == near_truth(rows)


def test_near_duplicates_of_nothing_and_of_rows_without_id(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    got = near_duplicates(spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f")], "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"], r["kept"]) for r in got) == [(0, None, True), (1, 1, True), (1, 1, True)]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (3, 2)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 140)}}


def exact_truth(rows):
    groups = {}
    for i, t in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    return {i: (min(g)[1], len(g), i == min(g)[1]) for g in groups.values() for _, i in g}


def test_exact_duplicates_match_brute_force(spark, tmp_base):
    rows = list(enumerate(ODD * 3 + ["a  b", "ab", "a b", " a b", "one ", "ONE"]))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, digest string")
    index = DigestIndex(spark, tmp_base + "/index", buckets=4)
    first = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_duplicates(docs, index).collect()}
    assert first == exact_truth(rows)
    # The same batch again changes nothing; a later one finds its texts indexed.
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_duplicates(docs, index).collect()} == first
    later = spark.createDataFrame([(500, "a b"), (501, "new"), (502, "n ew")], "doc_id long, text string")
    got = {r["doc_id"]: (r["keep_id"], r["kept"]) for r in exact_duplicates(later, DigestIndex(spark, tmp_base + "/index", buckets=4)).collect()}
    assert got == {500: (first[len(ODD) * 3][0], False), 501: (502, False), 502: (502, True)}
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string"), index).count() == 0
