"""Web archives (WARC) of page tables, compressed record by record with a shared Zstandard dictionary."""

from __future__ import annotations

import re
import struct
import uuid
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.llm.storage import small_or_shuffled, stored, with_workers
from riskline.session import work_dir

DICTIONARY_FRAME = 0x184D2A5D  # a skippable frame that holds the dictionary of the frames after it
DICTIONARY_BYTES = 64 * 1024
SAMPLE_BYTES = 4 * 1024 * 1024
READ_BYTES = 64 * 1024
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode("ascii")


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def record(page_id: int | None, url: str | None, payload: bytes, revisits: int | None, is_revisit: bool, date: str) -> bytes:
    """One WARC/1.1 record; a revisit has the HTTP header only and names the page that has the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if is_revisit else http + payload
    fields = {"WARC-Type": "revisit" if is_revisit else "response", "WARC-Record-ID": _urn(page_id), "WARC-Date": date,
              "WARC-Target-URI": re.sub(r"\s", "%20", url or "about:blank"), "WARC-Payload-Digest": f"sha1:{digest(payload)}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    if is_revisit:
        fields |= {"WARC-Refers-To": _urn(revisits), "WARC-Profile": REVISIT_PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def _headers(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode("utf-8", "surrogatepass").split(": ", 1) for line in lines[1:])
    return {k.lower(): v for k, v in pairs}


def parse(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of a record."""
    head, block = data.split(b"\r\n\r\n", 1)
    fields = _headers(head.split(b"\r\n"))
    http, payload = block[:int(fields["content-length"])].split(b"\r\n\r\n", 1)
    return fields, _headers(http.split(b"\r\n")), payload


def train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary from sample records; where they are too few or too alike to train on, their own bytes serve as one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(records)[:DICTIONARY_BYTES], zstandard.DICT_TYPE_RAWCONTENT)


def write_archive(records: Iterator[bytes], file) -> int:
    """Write records to a file, each in a frame of its own after the dictionary; returns how many."""
    sample, size = [], 0
    for data in records:
        sample.append(data)
        size += len(data)
        if size >= SAMPLE_BYTES:
            break
    if not sample:
        return 0
    trained = train_dictionary(sample)
    content = trained.as_bytes()
    file.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
    compressor = zstandard.ZstdCompressor(dict_data=trained)
    n = 0
    for source in (sample, records):
        for data in source:
            file.write(compressor.compress(data))
            n += 1
    return n


def read_archive(file) -> Iterator[bytes]:
    """The records of an archive one by one."""
    start = file.read(8)
    if not start:
        return
    magic, size = struct.unpack("<II", start)
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary")
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(file.read(size)))
    rest = file.read(READ_BYTES)
    while rest:
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if not rest:
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(rest))
            rest = frame.unused_data if frame.eof else file.read(READ_BYTES)
        yield b"".join(parts)
        rest = rest or file.read(READ_BYTES)


def _open(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> DataFrame:
    """Write a record per page into archives under ``folder``; returns ``path`` and ``n_records`` of each archive.

    ``pages`` has ``page_id``, ``url`` and ``html``. Of pages with the same payload of at
    least ``least_bytes`` bytes, that with the smallest page_id is a response and the
    others revisit it; copies of that row are responses too. A null html is
    empty. Each task writes one file under a new name, and only files of finished
    tasks are in the result, so that a repeated task leaves no double records.
    """
    pages = with_workers(pages).select(
        F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("payload", F.sha1("html"))
    repeated = stored(
        pages.where(F.octet_length("html") >= least_bytes).groupBy("payload")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").select("payload", "first_id"), "payloads")
    planned = pages.join(small_or_shuffled(repeated), "payload", "left").select(
        "page_id", "url", "html", "first_id", F.expr("first_id IS NOT NULL AND NOT page_id <=> first_id").alias("is_revisit"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                for row in zip(*(batch.column(c) for c in ("page_id", "url", "html", "first_id", "is_revisit"))):
                    page_id, url, html, first, revisit = (x.as_py() for x in row)
                    yield record(page_id, url, html.encode("utf-8"), first, revisit, date)

        path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        system, name = _open(path)
        system.create_dir(name.rpartition("/")[0])
        with system.open_output_stream(name) as file:
            n = write_archive(records(), file)
        yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([n], pa.int64())], ["path", "n_records"])

    return stored(planned.mapInArrow(write, "path string, n_records long"), "archives")


READ = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, html string"


def read_archives(archives: DataFrame) -> DataFrame:
    """Read the records of archives back, one row each; ``html`` is null for revisits.

    Each payload is held against the digest in its record. There are as many tasks as archives.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p.as_py() for batch in batches for p in batch.column("path")):
            system, name = _open(path)
            rows, size = [], 0
            with system.open_input_stream(name) as file:
                for data in read_archive(file):
                    fields, http, payload = parse(data)
                    stated, kind = fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"]
                    if kind == "response" and digest(payload) != stated:
                        raise ValueError(f"{path}: the payload of {fields['warc-record-id']} is damaged")
                    rows.append((_page(fields["warc-record-id"]), fields["warc-target-uri"], int(http["content-length"]), stated,
                                 kind, _page(fields.get("warc-refers-to")), payload.decode() if kind == "response" else None))
                    size += len(data)
                    if size > SAMPLE_BYTES:
                        yield _batch(rows)
                        rows, size = [], 0
            if rows:
                yield _batch(rows)

    filled = with_workers(archives).where("n_records > 0")
    return filled.repartition(max(1, filled.count())).mapInArrow(read, READ)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string())
    names = [field.split()[0] for field in READ.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)


def archive_folder(pages: DataFrame) -> str:
    """A new folder for archives under the shared folder."""
    return work_dir(pages.sparkSession, "archives")
