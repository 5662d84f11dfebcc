"""Repair of conversations against a search over all edits. All turns are made up for the tests."""

import hashlib
import heapq
import random
import re

from cairn.llm import conversation_repair as repair


def faults(rows):
    """(initial, fault) of each (role, text)."""
    found, seen = [], set()
    for role, text in rows:
        bare = text.rstrip(" \t\n\x0b\x0c\r")
        found.append((role[:1], "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "fine"))
        seen.add((role, text))
    return found


def brute_force(turns):
    """Cheapest edits by a search over all of them, the alphabetically first at equal cost."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, audit, at, roles = heapq.heappop(queue)
        tail = (at, roles[-1:])
        if tail in done:
            continue
        done.add(tail)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        moves = [(5, "I", at, r) for r in "ua"]
        if at < len(turns):
            initial, fault = turns[at]
            moves.append((2, "D", at + 1, ""))
            if fault in ("fine", "truncated"):
                extra = 5 * (fault == "truncated")
                moves += [(extra, "K", at + 1, initial)] if initial and initial in "sua" else []
                moves += [(1 + extra, "R", at + 1, r) for r in "ua"]
        for more, edit, to, role in moves:
            if not role or roles[-1:] + role in ("s", "u", "su", "ua", "au"):
                heapq.heappush(queue, (cost + more, audit + edit, to, roles + role))


def letters(turns):
    return "".join(chr(65 + 4 * ("sua".index(r) if r and r in "sua" else 3) + repair.FAULTS.index(f)) for r, f in turns)


def test_parsing_finds_the_cheapest_edits():
    rng = random.Random(11)
    for _ in range(4000):
        turns = [(rng.choice("ssuuuuaaaax"), rng.choice(("fine",) * 6 + repair.FAULTS)) for _ in range(rng.randint(1, 14))]
        assert repair.cheapest(repair.parsed(letters(turns))) == brute_force(turns), turns


def test_every_split_gives_the_same_cell():
    rng = random.Random(2)
    for _ in range(200):
        turns = "".join(rng.choice("ABCDEFGHIJKLMNOP") for _ in range(9))
        assert len({repair.combined(repair.parsed(turns[:k]), repair.parsed(turns[k:])) for k in range(1, 9)}) == 1


def expected(rows):
    """Report and repaired lines of the sorted (turn, role, text) of a conversation."""
    turns = faults([(r, t) for _, r, t in rows])
    cost, audit = brute_force(turns)
    lines, k, left = [], 0, len(audit) - audit.count("D")
    for edit in audit:
        if edit == "I":
            lines.append(("user", "assistant")[left % 2] + ":")
        else:
            _, role, text = rows[k]
            k += 1
            if edit != "D":
                lines.append(f"{role if edit == 'K' else ('user', 'assistant')[left % 2]}:{text}")
        left -= edit != "D"
    numbers = [n for n, _, _ in rows if n is not None]
    initials = [r for r, _ in turns]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    count = lambda f: sum(x == f for _, x in turns)
    return gaps, count("blank"), count("duplicate"), count("truncated"), sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_repaired_tables_match_brute_force(spark, monkeypatch):
    # Pieces of four turns, so that most conversations are put together from several.
    monkeypatch.setattr(repair, "PIECE_BITS", 2)
    rng = random.Random(4)
    conversations = {}
    for conv_id in [None, *range(120)]:
        rows = []
        for n in range(rng.randint(1, 30)):
            role = ("user", "assistant")[n % 2] if rng.random() < 0.8 else rng.choice(["system", "user", "", None, "tool"])
            text = rng.choice([f"Text {n}.", f"Text {n}!\n ", f"cut {n}", "Same.", "", None, " \t"]) if rng.random() < 0.5 else f"Fine {n}?"
            rows.append((None if n == 0 and conv_id == 5 else 2 * n if conv_id == 7 else n, role, text))
        conversations[conv_id] = rows
    docs = spark.createDataFrame([(c, *r, "x") for c, rows in conversations.items() for r in rows], "conv_id long, turn long, role string, text string, piece string").repartition(6)
    found = repair.repair_conversations(docs)
    digests = {r["conv_id"]: r["sha256"] for r in repair.conversation_digests(found.turns).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    got = {r["conv_id"]: (*r[1:], digests.get(r["conv_id"], empty)) for r in found.conversations.collect()}
    null = lambda s: " " if s is None else s
    assert got == {c: expected([(n, null(r), null(t)) for n, r, t in rows]) for c, rows in conversations.items()}


def test_no_turns_need_no_repair(spark):
    found = repair.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert found.conversations.count() == 0 and found.turns.count() == 0
