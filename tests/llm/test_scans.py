"""Secrets, licenses, URLs and archives. All texts, credentials and URLs here are made up for the tests."""

import hashlib
import re
import time

import pytest

from cairn.llm import license_scan, secret_scan, url_filter, warc

KEY = "q7Zt0XvB3nLw9Ksd8Rf2Hy6M"


def test_known_secret_patterns():
    text = f"é password = '{'x' * 8}' token:short7 API_KEY=\"ABCDEFGH\" secret=token=abc AKIA{'A1' * 6} AKIA12 {'0f' * 16} {'0f' * 15}"
    got = secret_scan.secret_spans(text)
    assert [k for k, _, _ in got] == ["assign", "assign", "assign", "access", "hex"]
    assert text[got[0][1] : got[0][2]].startswith("password") and text[got[2][1] : got[2][2]] == "secret=token=abc"
    assert secret_scan.secret_spans("paſſword=abcdefghij") == []


def test_novel_strings_need_a_sensitive_context_and_no_repetition():
    found = f"Authorization Bearer {KEY} sent"
    assert secret_scan.secret_spans(found) == [("novel", 21, 21 + len(KEY))]
    assert secret_scan.secret_spans(f"the weather was {KEY} today") == []
    assert secret_scan.secret_spans("credential application_json_content_type_1 repeats application_json_content_type_1") == []


@pytest.mark.parametrize("key", ["qZtXvBnLwKsdRfHyMpQaGjTc", "xkqzjvwpfhgtrmbn", "QWZKXJVBPLRTMHGD"])
def test_keys_of_letters_alone_are_found(key):
    assert secret_scan.secret_spans(f"Authorization Bearer {key} sent") == [("novel", 21, 21 + len(key))]


@pytest.mark.parametrize("name", ["getUserAuthenticationProvider", "internationalization", "AUTHENTICATIONREQUIRED", "Benutzerverwaltungssystem", "anticonstitutionnellement"])
def test_long_words_and_identifiers_are_no_keys(name):
    assert secret_scan.secret_spans(f"the token of {name} here") == []


def test_texts_of_many_secrets_take_time_in_proportion():
    text = "\n".join(f"token=abcdefgh{i} Bearer {KEY}" for i in range(1000)) + "\n" + "\n".join(f"token=abcdefgh{i}" for i in range(200_000))
    start = time.process_time()
    got = secret_scan.secret_spans(text)
    assert [k for k, _, _ in got].count("assign") == 201_000 and time.process_time() - start < 30


def test_secrets_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (None, f"auth {KEY}", "x"), (3, "word " * 50_000, "x")], "doc_id long, text string, secrets string")
    assert sorted((r["doc_id"] or 0, len(r["secrets"])) for r in secret_scan.find_secrets(docs).collect()) == [(0, 1), (1, 0), (2, 0), (3, 0)]


def brute_licenses(text):
    words = lambda t: [w for w in re.split("[^a-z0-9]+", t.lower()) if w]
    runs = lambda w: {tuple(w[i : i + 5]) for i in range(len(w) - 4)}
    have = runs(words(text or ""))
    return {k for k, t in license_scan.TEMPLATES.items() if runs(words(t)) <= have}


def test_licenses_match_brute_force(spark):
    fill = " ".join(f"w{i}" for i in range(700))
    texts = [None, "", "MIT", fill] + [f"{fill[: 37 * k]}\n{t.upper() if k % 2 else t} {fill}" for k, t in enumerate(license_scan.TEMPLATES.values())]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, found string")
    got = {}
    for r in license_scan.find_licenses(docs).collect():
        got.setdefault(r["doc_id"], set()).add(r["license"])
        assert 0.75 <= r["contained"] <= 1
    for i, t in enumerate(texts):
        assert brute_licenses(t) <= got.get(i, set())
    assert not set(got) & {0, 1, 2, 3}
    assert license_scan.find_licenses(docs.limit(0)).count() == 0


@pytest.mark.parametrize("url, host, path, rule", [
    ("http://A.Example.ORG/es/1?x=/en/", "a.example.org", "/es/1", "example.org/es/"),
    ("http://example.org/en/1", "example.org", "/en/1", "example.org/en/1"),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/"),
    ("http://x.com/de", "x.com", "/de", None), ("https://x.com?/de/", "x.com", "", None),
    ("no scheme.com/de/", "", "", None), (None, "", "", None), ("a://b://c/d#e", "b:", "//c/d", None)])
def test_url_parts_and_rules(spark, url, host, path, rule):
    df = spark.createDataFrame([(url, "taken")], "url string, verdict string")
    r = url_filter.judge_urls(df).first()
    assert (r["host"], r["path"], r["rule"]) == (host, path, rule) and r["verdict"] in ("allow", "block")


def test_url_model_carries_labels_to_unseen_urls(spark):
    rows = [(f"{'casino' if i % 2 else 'library'}{i}.net", f"/{'win' if i % 2 else 'read'}/{i}", i % 2) for i in range(200)]
    model = url_filter.fit_url_model(spark.createDataFrame(rows, "host string, path string, blocked int"))
    new = spark.createDataFrame([(f"http://my{w}{i}.net/{p}/x{i}",) for i in range(20) for w, p in (("casino", "win"), ("library", "read"))], "url string")
    assert all((r["verdict"] == "block") == ("casino" in r["url"]) for r in url_filter.judge_urls(new, model).collect())


def test_archives_round_trip(spark, tmp_base):
    long = "<p>é</p>" * 40
    pages = [(3, "http://a/\r\nx", long), (2, None, long), (5, "u", long), (7, "u", "short"), (8, "u", "short"), (9, "u", None), (10, "u", "x\r\n\r\ny" * 90_000)]
    pages += [(i, "u", f"{i} {long} {i}") for i in range(20, 80)]
    archives = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), tmp_base + "/warc")
    got = {r["page_id"]: r for r in warc.read_archives(archives).collect()}
    assert len(got) == len(pages) and archives.agg({"records": "sum"}).first()[0] == len(pages)
    for i, _, html in pages:
        data, r = (html or "").encode(), got[i]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", 2) if i in (3, 5) else ("response", None))
        assert r["payload"] == (None if i in (3, 5) else data)
    assert warc.read_archives(warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), tmp_base + "/none")).count() == 0


def test_archives_lie_in_the_default_file_system(spark, tmp_base):
    archives = warc.write_archives(spark.createDataFrame([(1, "u", "page")], "page_id long, url string, html string"), tmp_base + "/warc")
    assert archives.first()["path"].startswith("file:/")


def test_a_task_fills_several_archives(spark, tmp_base):
    pages = spark.range(0, 3000, 1, 2).selectExpr("id as page_id", "concat('http://a/', id) as url", "concat(id, repeat(sha2(string(id), 256), 4)) as html")
    archives = warc.write_archives(pages, tmp_base + "/warc", archive_bytes=20_000, training_bytes=10_000)
    # More archives than any stage has tasks, so tasks had to go on after a full one.
    assert archives.count() > 16 and archives.agg({"records": "sum"}).first()[0] == 3000
    assert sorted(r["page_id"] for r in warc.read_archives(archives).select("page_id").collect()) == list(range(3000))
