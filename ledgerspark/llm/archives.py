"""Web pages in Zstandard-compressed WARC archives.

An archive begins with a skippable frame that holds a compression dictionary.
Every record after it is a frame of its own, compressed with that dictionary, so
small pages compress well and records can be decoded one at a time. Pages with
equal content are stored once: the others are ``revisit`` records that refer to
the one with the content.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.tables import look_up, read_table, stored
from ledgerspark.session import shared_dir

DICTIONARY_FRAME = bytes.fromhex("5d2a4d18")
COMPRESSED = bytes.fromhex("28b52ffd")
# The dictionary is learned from the beginnings of an archive's first pages.
DICTIONARY_BYTES, SAMPLE_BYTES, SAMPLE_PAGE_BYTES = 32_768, 2_000_000, 16_384
# A task starts another archive when one has grown to this size.
ARCHIVE_BYTES = 256_000_000
READ_BYTES = 65_536

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
REQUIRED = ("warc-type", "warc-record-id", "warc-date", "content-length")
_RECORDS = ("path string, record_id string, record_type string, url string, refers_to string, "
            "payload_bytes long, payload_digest string, payload binary, fault string")


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds a path, and the path within it."""
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def record_head(record_id: str, url: str | None, date: str, digest: bytes, payload_bytes: int, refers_to: str | None) -> bytes:
    """Everything of a record that stands before its payload; a revisit has no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}\r\n\r\n"
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url and "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in url),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "WARC-Refers-To": refers_to and f"<{refers_to}>",
        "WARC-Profile": refers_to and REVISIT_PROFILE,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(http) + (0 if refers_to else payload_bytes),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", http]).encode()


def learn_dictionary(pages: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for pages like these; none when they are too few or too short to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [page[:SAMPLE_PAGE_BYTES] for page in pages if page])
    except zstandard.ZstdError:
        return None


def _write(records: Iterator[tuple[bytes, bytes]], folder: str) -> Iterator[tuple[str, int, int]]:
    """Store records (head, payload) in new archives; yields each one's path, number of records and size."""
    system, root = _open(folder)
    system.create_dir(root)
    record = next(records, None)
    while record:
        waiting, held = [], 0
        while record and held < SAMPLE_BYTES:
            waiting.append(record)
            held += min(len(record[1]), SAMPLE_PAGE_BYTES) + len(record[0])
            record = next(records, None)
        dictionary = learn_dictionary([payload for _, payload in waiting])
        compressor = zstandard.ZstdCompressor(dict_data=dictionary)
        name, count = f"pages-{uuid.uuid4().hex}.warc.zst", 0
        with system.open_output_stream(f"{root}/{name}", compression=None) as out:
            if dictionary:
                content = dictionary.as_bytes()
                out.write(DICTIONARY_FRAME + len(content).to_bytes(4, "little") + content)
            while waiting or (record and out.tell() < ARCHIVE_BYTES):
                if waiting:
                    head, payload = waiting.pop(0)
                else:
                    (head, payload), record = record, next(records, None)
                frame = compressor.compressobj(size=len(head) + len(payload) + 4)
                for part in (head, payload, b"\r\n\r\n"):
                    out.write(frame.compress(part))
                out.write(frame.flush())
                count += 1
            size = out.tell()
        yield f"{folder}/{name}", count, size


def read_frames(source) -> Iterator[bytes]:
    """The content of every record frame of an open archive, one at a time."""
    dictionary, waiting = None, source.read(8)
    if waiting[:4] == DICTIONARY_FRAME:
        content = source.read(int.from_bytes(waiting[4:], "little"))
        if content[:4] == COMPRESSED:
            content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
        dictionary, waiting = zstandard.ZstdCompressionDict(content), b""
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    while waiting := waiting or source.read(READ_BYTES):
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            waiting = waiting or source.read(READ_BYTES)
            if not waiting:
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(waiting))
            waiting = b""
        waiting = frame.unused_data
        yield b"".join(parts)


def parse_record(content: bytes) -> dict[str, object]:
    """The columns of one record; ``fault`` says what is wrong with it, if anything."""
    head, _, rest = content.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    found = {"record_id": fields.get("warc-record-id", "").strip("<>"), "record_type": fields.get("warc-type"),
             "url": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
             "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None}
    missing = [name for name in REQUIRED if name not in fields]
    if not version.startswith("WARC/1.") or missing:
        return found | {"fault": f"missing {', '.join(missing)}" if missing else "no WARC version"}
    length = fields["content-length"]
    if not length.isdecimal() or rest[int(length):] != b"\r\n\r\n" or len(rest) != int(length) + 4:
        return found | {"fault": "the block does not have the stated length"}
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    if found["record_type"] == "revisit":
        sizes = [line.partition(b":")[2] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
        return found | {"payload_bytes": int(sizes[0]) if sizes else None}
    found |= {"payload_bytes": len(payload), "payload": payload}
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return found | {"payload_digest": digest, "fault": "the payload does not have the stated digest"
                    if found["payload_digest"] not in (None, digest) else None}


def page_record_id(page_id: Column) -> Column:
    return F.concat(F.lit("urn:x-page:"), F.coalesce(page_id.cast("string"), F.lit("")))


def page_of_record(record_id: Column) -> Column:
    """The page that a record stands for; null for a page without an id."""
    return F.regexp_extract(record_id, "^urn:x-page:(.*)$", 1).try_cast("long")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Store every row of ``pages`` as a record in archives under ``folder``; returns ``(path, records, bytes)`` of each archive.

    Reads ``page_id``, ``url`` and ``html`` (null: an empty page). Of pages with
    equal content, that with the largest ``page_id`` holds it and the others
    refer to it; pages under ``least_bytes`` are always stored in full, and so
    are pages without an id when no copy has one. Rows that repeat the id of the
    page with the content are stored in full like it. White space and control
    characters in a URL are written as percent codes.

    Every attempt of a task writes files of its own. The returned table lists
    those that count; a lost executor may leave others behind.
    """
    payload = F.coalesce(F.col("html").cast("string").cast("binary"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        payload.alias("payload")).withColumn("digest", F.unhex(F.sha1("payload")))
    copies = rows.filter(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(
        F.count("*").alias("asked"), F.max("page_id").alias("response")).filter("asked > 1")
    same = F.col("page_id").eqNullSafe(F.col("response")) | F.col("response").isNull()
    records = look_up(rows, copies, "digest").select(
        page_record_id(F.col("page_id")).alias("record_id"), "url", "digest", F.octet_length("payload").alias("size"),
        F.when(same, F.col("payload")).alias("payload"), F.when(~same, page_record_id(F.col("response"))).alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple[bytes, bytes]]:
            for batch in batches:
                for values in zip(*(batch.column(name) for name in ("record_id", "url", "digest", "size", "refers_to", "payload"))):
                    record_id, url, digest, size, refers_to, payload = (value.as_py() for value in values)
                    yield record_head(record_id, url, date, digest, size, refers_to), payload or b""

        for path, count, size in _write(rows(), folder):
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [count], "bytes": [size]})

    return stored(records.mapInArrow(write, "path string, records long, bytes long"), "page-archives")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the archives whose ``path`` is given.

    Columns: ``path``, ``record_id``, ``record_type``, ``url``, ``refers_to``,
    ``payload_bytes`` and ``payload_digest`` (of the full content, for revisits
    too), ``payload`` (null for revisits, and without ``payloads``) and
    ``fault``: null for a sound record, otherwise what is wrong with its headers,
    length or digest. An archive that cannot be decoded any further ends with a
    record that has only a ``fault``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [column.split()[0] for column in _RECORDS.split(", ")]
        types = {"payload_bytes": pa.int64(), "payload": pa.binary()}
        schema = pa.schema([(name, types.get(name, pa.string())) for name in names])
        for path in (path.as_py() for batch in batches for path in batch.column("path")):
            system, name = _open(path)
            rows, held = [], 0
            with system.open_input_stream(name, compression=None) as source:
                frames = read_frames(source)
                while True:
                    try:
                        content = next(frames, None)
                    except (ValueError, zstandard.ZstdError) as error:
                        rows.append({"path": path, "fault": str(error)})
                        break
                    if content is None:
                        break
                    rows.append({"path": path} | parse_record(content))
                    if payloads:
                        held += len(content)
                    else:
                        rows[-1].pop("payload", None)
                    if len(rows) == 5_000 or held > 16_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    paths = archives.select("path")
    return paths.repartitionByRange(max(1, paths.count()), "path").mapInArrow(read, _RECORDS)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all pages in archives, read these back and list their records by page; a faulty record ends the job."""
    archives = write_archives(read_table(spark, tables_dir, "pages"), f"{shared_dir(spark)}/warc-{uuid.uuid4().hex}")
    sound = F.when(F.col("fault").isNull(), F.col("record_type")).otherwise(F.raise_error(F.concat_ws(": ", "path", "fault")))
    return read_archives(archives, payloads=False).select(
        page_of_record(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest",
        sound.alias("record_type"), page_of_record(F.col("refers_to")).alias("refers_to"))
