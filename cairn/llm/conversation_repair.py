"""The cheapest repair of conversations whose turns are lost, empty, repeated, cut off or given to the wrong speaker.

A repaired conversation is empty, or an optional system turn followed by pairs of a user's and an assistant's turn. The grammar
for it is in Chomsky normal form. Its symbols say what a span of turns turns into: one symbol for every speaker
that may stand before the span and every one that may then end it, so a rule has the form (before, after) -> (before, between) (between, after).
A span's cell holds the least cost of each symbol, and the alphabetically first list of edits with that cost. The cells
of single turns are closed under insertions; longer spans are combined bottom-up by length.

Symbols are made so that every split of a span gives the same cell. Spans are therefore halved instead of split everywhere, and
a long conversation is parsed in pieces by many tasks.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cairn.llm.store import saved

#: Costs of the edits; a turn that is cut off costs more if it stays. Nothing but deletion mends an empty or repeated turn.
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
#: Turns that follow one another in the sorted table and are parsed together: 2 to this power at most.
PIECE_BITS = 12
_SPACE = " \t\n\x0b\x0c\r"

#: Speaker of the turn before (- for none), and whom it may be followed by.
_FOLLOWS = {"-": "su", "s": "u", "u": "a", "a": "u"}
SYMBOLS = [(p, q) for p in _FOLLOWS for q in _FOLLOWS if q != "-" and (q != "s" or p in "-s") or p == q]
RULES = [(SYMBOLS.index((p, q)), SYMBOLS.index((p, r)), SYMBOLS.index((r, q))) for p, q in SYMBOLS for r in _FOLLOWS if (p, r) in SYMBOLS and (r, q) in SYMBOLS]
FAULTS = ("fine", "blank", "duplicate", "truncated")
_ROLES = "sua-"

#: (cost, edits) of every symbol; None where a span cannot become it.
Cell = tuple[tuple[int, str] | None, ...]


def combined(left: Cell, right: Cell) -> Cell:
    """The cell of two spans that follow each other."""
    best: list[tuple[int, str] | None] = [None] * len(SYMBOLS)
    for whole, a, b in RULES:
        x, y, now = left[a], right[b], best[whole]
        if x and y and (now is None or x[0] + y[0] <= now[0]):
            made = (x[0] + y[0], x[1] + y[1])
            if now is None or made < now:
                best[whole] = made
    return tuple(best)


def _insertions() -> Cell:
    """What insertions alone lead to: no turn, one, or two."""
    best = {(p, p): (0, "") for p in _FOLLOWS}
    for _ in range(2):
        for (p, q), (cost, edits) in list(best.items()):
            for speaker in _FOLLOWS[q].replace("s", ""):
                best[p, speaker] = min(best.get((p, speaker), (99, "")), (cost + INSERT, edits + "I"))
    return tuple(best.get(s) for s in SYMBOLS)


def _single(role: str, fault: str) -> Cell:
    """The cell of one turn, with insertions on either side."""
    best = {(p, p): (DELETE, "D") for p in _FOLLOWS}
    if fault in ("fine", "truncated"):
        extra = CUT_OFF if fault == "truncated" else 0
        for p, speakers in _FOLLOWS.items():
            for q in speakers:
                if q == role:
                    best[p, q] = (extra, "K")
                elif q != "s":
                    best[p, q] = (extra + REROLE, "R")
    return combined(combined(_insertions(), tuple(best.get(s) for s in SYMBOLS)), _insertions())


#: A letter for each kind of turn: by the speaker's initial, then by fault.
_SINGLE = {chr(65 + 4 * r + f): _single(role, fault) for r, role in enumerate(_ROLES) for f, fault in enumerate(FAULTS)}


@lru_cache(1 << 15)
def _short(turns: str) -> Cell:
    return _SINGLE[turns] if len(turns) == 1 else combined(_short(turns[: len(turns) // 2]), _short(turns[len(turns) // 2 :]))


def _merged(cells: list[Cell]) -> Cell:
    while len(cells) > 1:
        cells = [combined(*cells[k : k + 2]) if k + 1 < len(cells) else cells[k] for k in range(0, len(cells), 2)]
    return cells[0]


def parsed(turns: str) -> Cell:
    """The cell of a run of turns, given by their letters."""
    return _merged([_short(turns[k : k + 8]) for k in range(0, len(turns), 8)])


def cheapest(cell: Cell) -> tuple[int, str]:
    """Cost and edits that turn a whole conversation into a right one."""
    return min(c for c, s in zip(cell, SYMBOLS) if c and s in (("-", "-"), ("-", "a")))


_LEGAL = {a + b for a, b in ("su", "ua", "au")}


def _illegal(turns: str) -> int:
    """Neighbouring turns whose speakers may not follow each other."""
    roles = [_ROLES[(ord(c) - 65) // 4] for c in turns]
    return sum(a + b not in _LEGAL for a, b in zip(roles, roles[1:]))


_PIECES = "conv_id bigint, piece struct<first:bigint,n:bigint,blank:bigint,duplicate:bigint,truncated:bigint,turns:bigint,low:bigint,high:bigint,illegal:bigint,ends:string,cell:array<struct<cost:bigint,edits:string>>>"
_CELL = pa.list_(pa.struct([("cost", pa.int64()), ("edits", pa.string())]))
_PIECE = pa.struct([(n, pa.int64()) for n in ("first", "n", "blank", "duplicate", "truncated", "turns", "low", "high", "illegal")] + [("ends", pa.string()), ("cell", _CELL)])


def _parse_pieces(batches):
    """Every piece of a conversation with its cell."""
    for b in batches:
        rows = b.to_pylist()
        for r in rows:
            turns = r.pop("letters")
            r |= {"illegal": _illegal(turns), "ends": turns[0] + turns[-1], "cell": [c and dict(zip(("cost", "edits"), c)) for c in parsed(turns)]}
        yield pa.RecordBatch.from_arrays([pa.array([r.pop("conv_id") for r in rows], pa.int64()), pa.array(rows, _PIECE)], ["conv_id", "piece"])


_REPORT = "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"
_COUNTS = ("blank", "duplicate", "truncated", "illegal")


def _join_pieces(batches):
    """Every conversation with its report and the first row and size of its pieces."""
    for b in batches:
        made = {n: [] for n in ("conv_id", "gaps", *_COUNTS, "cost", "audit", "pieces")}
        for conv_id, pieces in zip(b.column(0).to_pylist(), b.column(1)):
            pieces = pieces.as_py()
            cost, audit = cheapest(_merged([tuple(c and (c["cost"], c["edits"]) for c in p["cell"]) for p in pieces]))
            counts = {n: sum(p[n] for p in pieces) for n in _COUNTS}
            counts["illegal"] += sum(_illegal(a["ends"][1] + b["ends"][0]) for a, b in zip(pieces, pieces[1:]))
            lows, highs = ([p[n] for p in pieces if p[n] is not None] for n in ("low", "high"))
            # A turn number that goes on in the next piece is one number.
            numbers = sum(p["turns"] for p in pieces) - sum(a == b for a, b in zip(highs, lows[1:]))
            row = {"conv_id": conv_id, "gaps": highs[-1] - lows[0] + 1 - numbers if lows else 0, **counts, "cost": cost, "audit": audit, "pieces": [{"first": p["first"], "n": p["n"]} for p in pieces]}
            for n, v in row.items():
                made[n].append(v)
        kinds = [pa.int64()] * 7 + [pa.string(), pa.list_(pa.struct([("first", pa.int64()), ("n", pa.int64())]))]
        yield pa.RecordBatch.from_arrays([pa.array(v, kind) for v, kind in zip(made.values(), kinds)], list(made))


_MADE = pa.list_(pa.struct([("position", pa.int64()), ("edit", pa.string()), ("role", pa.string())]))
_BATCH_ROWS = 4096


def _row_edits(batches):
    """For every row that stays or has insertions next to it, the turns that stand in its place."""
    rows: list[int] = []
    turns: list[list[dict]] = []
    batch = lambda: pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(turns, _MADE)], ["row", "made"])
    for b in batches:
        for audit, pieces in zip(b.column(0).to_pylist(), b.column(1)):
            left = sum(e != "D" for e in audit)
            # Pairs follow an optional first system turn, so the number of turns that are still to come tells the speaker.
            position, at = 0, 0
            for piece in pieces:
                first, n = piece["first"].as_py(), piece["n"].as_py()
                for row in range(first, first + n):
                    made = []
                    while at < len(audit):
                        edit = audit[at]
                        if edit != "I" and made and made[-1]["edit"] != "I":
                            break
                        at += 1
                        made.append({"position": position, "edit": edit, "role": None if edit in "KD" else ("user", "assistant")[left % 2]})
                        if edit != "D":
                            position, left = position + 1, left - 1
                    made = [m for m in made if m["edit"] != "D"]
                    if made:
                        rows.append(row)
                        turns.append(made)
                    if len(rows) >= _BATCH_ROWS:
                        yield batch()
                        rows, turns = [], []
    yield batch()


class Repairs(NamedTuple):
    """`conversations`: conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit. `turns`: conv_id, position, role, text, edit."""

    conversations: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame) -> Repairs:
    """Faults and cheapest repair of every conversation. `turns` has the columns conv_id, turn, role and text.

    Turns follow their numbers, those without one first; equal numbers are ordered by role, then by the first 100 characters of the text.
    A turn's first fault counts: blank, duplicate (role and text came before), truncated (no `.`, `!` or `?` at the end). `gaps` counts missing
    turn numbers, `illegal` neighbours whose speakers may not follow each other. `audit` has one letter for each edit: K keep, R give
    to the other speaker, D delete, I insert an empty turn. A null role or text counts as one space; rows without conv_id are one
    conversation. Conversations without turns give no row. Other columns are ignored.

    A task holds at most ten times the audit of a conversation, never its texts.
    """
    space = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" "))
    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"), space("role").alias("role"), space("text").alias("text"))
    rows = rows.withColumn("digest", F.sha2(F.concat_ws("\0", space("conv_id"), "role", "text").cast("binary"), 256)).withColumn("arrived", F.monotonically_increasing_id())
    # Sorted as a whole, so that a long conversation lies in many partitions and still has an order.
    order = ["conv_id", "turn", "role", "opening", "digest", "arrived"]
    rows = rows.withColumn("opening", F.substring("text", 1, 100)).repartitionByRange(*order).sortWithinPartitions(*order).drop("opening", "arrived").withColumn("row", F.monotonically_increasing_id())
    rows = saved(rows, "ordered-turns")

    seen = rows.groupBy("digest").agg(F.min("row").alias("first_row"), F.count("*").alias("n")).where("n > 1")
    bare = F.rtrim("text", F.lit(_SPACE))
    marked = rows.select("conv_id", "turn", "row", "digest", F.substring("role", 1, 1).alias("initial"), (bare == "").alias("blank"), F.substring(bare, -1, 1).isin(*".!?").alias("ended"))
    marked = marked.withColumn("k", F.struct("digest")).join(seen.select(F.struct("digest").alias("k"), "first_row"), "k", "left")
    fault = F.when(F.col("blank"), 1).when(F.col("row") > F.col("first_row"), 2).when(~F.col("ended"), 3).otherwise(0)
    role = F.when(F.col("initial") == "s", 0).when(F.col("initial") == "u", 1).when(F.col("initial") == "a", 2).otherwise(3)
    marked = marked.select("conv_id", "turn", "row", fault.alias("fault"), F.char(65 + 4 * role + fault).alias("letter"))

    letters = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("row", "letter"))), lambda x: x["letter"]), "")
    pieces = marked.groupBy("conv_id", F.shiftright("row", PIECE_BITS).alias("piece")).agg(
        F.min("row").alias("first"), F.count("*").alias("n"), *(F.count_if(F.col("fault") == k).alias(name) for k, name in enumerate(FAULTS) if k),
        F.size(F.collect_set("turn")).cast("bigint").alias("turns"), F.min("turn").alias("low"), F.max("turn").alias("high"), letters.alias("letters")).drop("piece")
    whole = pieces.mapInArrow(_parse_pieces, _PIECES).groupBy("conv_id").agg(F.array_sort(F.collect_list("piece")).alias("pieces"))
    found = saved(whole.mapInArrow(_join_pieces, _REPORT + ", pieces array<struct<first:bigint,n:bigint>>"), "repaired-conversations")

    edits = found.select("audit", "pieces").mapInArrow(_row_edits, "row bigint, made array<struct<position:bigint,edit:string,role:string>>")
    made = rows.select("row", "conv_id", "role", "text").join(edits, "row").select("conv_id", "role", "text", F.explode("made").alias("m"))
    made = made.select("conv_id", F.col("m.position").alias("position"), F.coalesce("m.role", "role").alias("role"), F.when(F.col("m.edit") == "I", "").otherwise(F.col("text")).alias("text"), F.col("m.edit").alias("edit"))
    return Repairs(found.drop("pieces"), made)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of the lines `role:text` of every conversation in order: conv_id, sha256.

    A digest needs its lines one after the other, so a task reads a conversation as a stream and holds one batch of it.
    """
    def digest(batches):
        done, now, name = [], None, None
        batch = lambda: pa.RecordBatch.from_arrays([pa.array([i for i, _ in done], pa.int64()), pa.array([d for _, d in done], pa.string())], ["conv_id", "sha256"])
        for b in batches:
            for conv_id, role, text in zip(*(b.column(k).to_pylist() for k in range(3))):
                if now is None or conv_id != name:
                    if now is not None:
                        done.append((name, now.hexdigest()))
                    now, name = hashlib.sha256(), conv_id
                else:
                    now.update(b"\n")
                now.update(f"{role}:{text}".encode())
            yield batch()
            done = []
        if now is not None:
            done.append((name, now.hexdigest()))
            yield batch()

    lines = turns.repartition("conv_id").sortWithinPartitions("conv_id", "position").select("conv_id", "role", "text")
    return lines.mapInArrow(digest, "conv_id bigint, sha256 string")
