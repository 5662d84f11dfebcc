"""Linked tokens of two tokenizers, against a count over all pairs of tokens. All texts are made up for the tests."""

import hashlib
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from cairn.llm import token_alignment
from cairn.llm.packing import byte_letters


def spans(pieces):
    at, found = 0, []
    for i, data in pieces:
        found.append((i, at, at + len(data)))
        at += len(data)
    return found


def brute_force(texts):
    """Per text the tokens' spans of both sides, groups and links, from the tokenizers' results for the whole text."""
    paths, letters = token_alignment.default_vocabularies(), byte_letters()
    first, second = Tokenizer.from_file(paths.bytes_path), sentencepiece.SentencePieceProcessor(model_file=paths.pieces_path)
    first.encode_special_tokens = True
    made = []
    for text in texts:
        a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()) for i in second.encode(text or "")]
        whole = b" " + (text or "").encode()
        if b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            made.append(([], [], [], ""))
            continue
        a, b = spans(a), spans(b)
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = [",".join(str(i) for i, s, e in a if lo <= s and e <= hi) + "|" + ",".join(str(j) for j, s, e in b if lo <= s and e <= hi) for lo, hi in zip([0, *cuts], cuts)]
        made.append((a, b, links, ";".join(groups)))
    return made


def test_links_and_counts_match_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", " ", "a ", "  a\n  b \n c", "a▁b", "漢字かな é", "<s> <|endoftext|> <0x41>", "x  y  ", "-" * 300, "the end"] * 2
    texts += ["".join(rng.choice(["the ", "token", "ization", " ", "\n", "é", ",", "42", "Straße ", "  ", "\t", "漢"]) for _ in range(rng.randint(1, 25))) for _ in range(300)]
    docs = spark.createDataFrame([(i // 2, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, pair int, block string").repartition(3)
    wanted = brute_force(texts)
    counts = Counter(link for _, _, links, _ in wanted for link in links)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    rows = sorted((i // 2, len(a), len(b), g.count(";") + 1 if g else 0, len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
                   hashlib.sha256(g.encode()).hexdigest() if g else "") for i, (a, b, links, g) in enumerate(wanted))
    found = token_alignment.align_tokens(docs, token_alignment.default_vocabularies())
    assert sorted(map(tuple, found.documents.collect())) == rows
    assert {(r["a"], r["b"]): r["count"] for r in found.pairs.collect()} == counts


def test_blocks_do_not_change_the_result():
    known = token_alignment.WordAligner(token_alignment.default_vocabularies())
    before = [known.shown[n] for n in known.numbers("Some words, some  more words ")]
    known.clear()
    assert [known.shown[n] for n in known.numbers("Some words, some  more words ")] == before


def test_no_documents_have_no_links(spark):
    found = token_alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), token_alignment.default_vocabularies())
    assert found.documents.count() == 0 and found.pairs.count() == 0
