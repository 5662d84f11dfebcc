"""Secrets in texts: known patterns, and strings in a sensitive context that do not compress.

A candidate's novelty is the number of bytes that it adds when it is compressed with Zstandard after the text
around it and a list of common identifiers. Words and names repeat what the compressor has
just seen and add little; keys and passwords add about as many bytes as they have characters.
A long word may add as much as a key, so letters that read like words are left out.
"""

from __future__ import annotations

import itertools
import re

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

#: In the order that decides between spans with the same start.
KINDS = ("assign", "access", "hex", "novel")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
# A run that is too short holds no shorter match that is long enough, so these two can ask for the length at once.
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")

_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_CONTEXT = re.compile(r"key|token|secret|passw|pwd|auth|credential|bearer|private|signature|login", re.IGNORECASE | re.ASCII)
#: Characters before a candidate in which a sensitive word counts, and those on either side that prime the compressor.
CONTEXT_CHARS = 40
AROUND_CHARS = 400
#: Added bytes for each character from which a candidate is reported.
NOVELTY = 0.9
IDENTIFIERS = (
    "username password secret_key access_key api_key private_key public_key client_id client_secret token_type access_token refresh_token "
    "authorization authentication credentials connection_string database_url configuration environment application/json content-type "
    "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 https://www.example.com/index.html getElementById addEventListener "
    "BEGIN PRIVATE KEY BEGIN CERTIFICATE xxxxxxxxxxxxxxxxxxxxxxxx 00000000000000000000 ------------------------ ======================== "
).encode()

#: The 200 letter pairs that are most common within words: a first letter and all that follow it.
_PAIRS = {g[0] + c for g in (
    "abcdgilmnprstuy baeilosu caehiklortu daeilosu eacdefglmnprstvwx faefiloru geirs haeio iabcdefglmnoprstvz ke ladeilostuy mabeiop nacdefginostuv "
    "obcdlmnoprstuvw paeiloprty qu racdegimnorstuy sacehilopstuy tacehiloprstuy uabeilmnprst vaei waei xt yp ze").split() for c in g[1:]}
_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
#: Share of common pairs from which letters read like words. Random letters seldom reach it: about 1 in 100 lower-case and 1 in 2000 mixed-case strings of 16.
WORDLIKE = 0.65


def reads_like_words(letters: str) -> bool:
    """Whether letters split into ordinary or camel-case words; every split costs a pair."""
    common = sum(a + b in _PAIRS for word in _WORD.findall(letters) for a, b in itertools.pairwise(word.lower()))
    return common >= WORDLIKE * (len(letters) - 1)


def added_bytes(candidate: str, around: str) -> int:
    """Bytes that a candidate adds after the text around it and the common identifiers."""
    primed = zstandard.ZstdCompressionDict(IDENTIFIERS + around.encode("utf-8", "replace"), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    pack = zstandard.ZstdCompressor(level=19, dict_data=primed, write_content_size=False, write_dict_id=False)
    return len(pack.compress(candidate.encode())) - len(pack.compress(b""))


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) of a text in code points, end exclusive, by start."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    # Spans by start, each end raised to the greatest one so far: both they and the candidates then only move on.
    taken, last = sorted((a, b) for _, a, b in found), 0
    ends = list(itertools.accumulate((b for _, b in taken), max))
    for m in _CANDIDATE.finditer(text):
        a, b = m.span()
        value = m[0]
        while last < len(taken) and ends[last] <= a:
            last += 1
        if last < len(taken) and taken[last][0] < b or not _CONTEXT.search(text, max(0, a - CONTEXT_CHARS), a) or value.isalpha() and reads_like_words(value):
            continue
        around = text[max(0, a - AROUND_CHARS) : a] + text[b : b + AROUND_CHARS]
        if added_bytes(value, around) >= NOVELTY * len(value):
            found.append(("novel", a, b))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns doc_id and secrets, an array of (kind, start, end), for every row.

    Null and empty texts have none. Letters that read like words are no secret unless a pattern names them.
    Repeated rows each get their own result; other columns are ignored.
    """
    def scan(batches):
        for b in batches:
            found = [[dict(zip(("kind", "start", "end"), s)) for s in secret_spans(t)] if t else [] for t in b.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(found, _SPANS)], ["doc_id", "secrets"])

    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(scan, "doc_id bigint, secrets array<struct<kind:string,start:int,end:int>>")
