"""WARC archives with a Zstandard dictionary of their own.

An archive begins with a skippable frame that holds a dictionary trained on its first records; every
record follows as a frame of its own, compressed with that dictionary. A page whose payload
an earlier page has brought is archived as a revisit without the payload.
"""

from __future__ import annotations

import hashlib
import itertools
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from cairn.llm.store import saved
from cairn.session import job_dir
from cairn.sources.shared_files import qualified

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
#: Records that a dictionary is trained on, in bytes.
TRAINING_BYTES = 4 << 20
#: An archive is closed once it has reached this size.
ARCHIVE_BYTES = 256 << 20
#: Shorter payloads are always stored in full.
LEAST_REVISIT_BYTES = 100

RECORD_SCHEMA = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload binary"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id, url, payload: bytes, digest: str, size: int, refers_to) -> bytes:
    """One response or revisit record. A revisit keeps the HTTP headers, so also the payload's length."""
    revisit = refers_to is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size
    block = http if revisit else http + payload
    target = "".join(c for c in url or "" if c >= " ")
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>", "WARC-Date: 1970-01-01T00:00:00Z",
             f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha256:{digest}", f"X-Page-ID: {'' if page_id is None else page_id}"]
    if revisit:
        lines += [f"WARC-Profile: {_PROFILE}", f"X-Refers-To-Page-ID: {refers_to}"]
    head = "\r\n".join([*lines, "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""])
    return head.encode() + block + b"\r\n\r\n"


def write_archive(records: Iterator[bytes], out, archive_bytes: int = ARCHIVE_BYTES, training_bytes: int = TRAINING_BYTES) -> int:
    """Write records to an open file until it reaches `archive_bytes`; returns how many. The others stay in `records`.
    Too few records to train on leave the dictionary out."""
    first, size = [], 0
    for r in records:
        first.append(r)
        size += len(r)
        if size >= training_bytes:
            break
    trained = None
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, first, k=512, d=8)
    except (zstandard.ZstdError, ValueError):
        pass
    written = 0
    if trained:
        data = trained.as_bytes()
        written += out.write(struct.pack("<II", DICTIONARY_FRAME, len(data)) + data)
    pack = zstandard.ZstdCompressor(level=3, dict_data=trained, write_checksum=True)
    n = 0
    for part in (first, records):
        for r in part:
            written += out.write(pack.compress(r))
            n += 1
            if part is records and written >= archive_bytes:
                return n
    return n


def read_archive(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """WARC headers and block of every record of an open archive, one record in memory at a time."""
    start = source.read(8)
    trained = None
    if len(start) == 8 and struct.unpack("<II", start)[0] == DICTIONARY_FRAME:
        trained = zstandard.ZstdCompressionDict(source.read(struct.unpack("<II", start)[1]))
    else:
        source.seek(0)
    plain = zstandard.ZstdDecompressor(dict_data=trained).stream_reader(source, read_across_frames=True)
    rest = b""
    while True:
        while (end := rest.find(b"\r\n\r\n")) < 0:
            more = plain.read(1 << 16)
            if not more:
                if rest:
                    raise ValueError("the archive ends within a record")
                return
            rest += more
        headers = dict(line.split(": ", 1) for line in rest[:end].decode().split("\r\n")[1:])
        stop = end + 4 + int(headers["Content-Length"])
        parts, have = [rest], len(rest)
        while have < stop + 4:
            more = plain.read(max(1 << 16, stop + 4 - have))
            if not more:
                raise ValueError("the archive ends within a record")
            parts.append(more)
            have += len(more)
        rest = b"".join(parts)
        yield headers, rest[end + 4 : stop]
        rest = rest[stop + 4 :]


def _open(path: str):
    """File system and path of a qualified path."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES, training_bytes: int = TRAINING_BYTES) -> DataFrame:
    """Archive every page (page_id, url, html) under `folder`; returns the archives: path, records.

    Of pages with equal payloads of at least 100 bytes the one with the smallest page_id is stored
    and the others revisit it; a null page_id revisits too. Rows that repeat the smallest page_id are all stored.
    Null html is an empty payload. A task opens another archive whenever one has reached `archive_bytes`. A task that runs twice writes another file; only files of finished tasks are listed.
    """
    folder = qualified(folder)
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "utf-8").alias("payload"))
    rows = rows.withColumns({"digest": F.sha2("payload", 256), "size": F.octet_length("payload").cast("bigint")})
    same = (rows.where(F.col("size") >= LEAST_REVISIT_BYTES).groupBy("digest", "size").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
            .where("n > 1 and first_id is not null").select("digest", "first_id"))
    rows = rows.join(same, "digest", "left").withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))).drop("first_id")
    rows = rows.withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")))

    def write(batches):
        def records():
            for b in batches:
                for row in zip(*(c.to_pylist() for c in b.columns)):
                    yield record(*row)

        store, place = _open(folder)
        store.create_dir(place, recursive=True)
        left = records()
        for r in left:
            name = f"pages-{uuid.uuid4().hex}.warc.zst"
            with store.open_output_stream(f"{place}/{name}", compression=None) as out:
                # Unlike a generator, a chain that is dropped leaves `left` open for the next archive.
                n = write_archive(itertools.chain([r], left), out, archive_bytes, training_bytes)
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [n]})

    return saved(rows.select("page_id", "url", "payload", "digest", "size", "refers_to").mapInArrow(write, "path string, records bigint"), "warc-list")


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the listed archives: page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload (null for revisits).

    Digest and length of a response are computed from the payload as read; a digest unlike the recorded one is an error.
    """
    def read(batches):
        for b in batches:
            for path in b.column(0).to_pylist():
                store, place = _open(path)
                with store.open_input_file(place) as source:
                    rows, size = [], 0
                    for head, block in read_archive(source):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        said = head["WARC-Payload-Digest"].removeprefix("sha256:")
                        revisit = head["WARC-Type"] == "revisit"
                        if not revisit and hashlib.sha256(payload).hexdigest() != said:
                            raise ValueError(f"{path}: a payload differs from its digest")
                        length = int(http.rpartition(b"Content-Length: ")[2]) if revisit else len(payload)
                        rows.append((int(head["X-Page-ID"]) if head["X-Page-ID"] else None, head["WARC-Target-URI"], length, said, head["WARC-Type"],
                                     int(head["X-Refers-To-Page-ID"]) if revisit else None, None if revisit else payload))
                        size += len(block)
                        if size > 8 << 20:
                            yield _frame(rows)
                            rows, size = [], 0
                    yield _frame(rows)

    spark = archives.sparkSession
    return archives.select("path").repartition(max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))).mapInArrow(read, RECORD_SCHEMA)


def _frame(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], [c.split()[0] for c in RECORD_SCHEMA.split(", ")])


def archive_folder(spark: SparkSession) -> str:
    """A new folder for archives in the shared working folder."""
    return job_dir(spark, "warc", fresh=True)
