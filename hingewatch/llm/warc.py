"""Web pages as WARC records inside ZIP archives, written and read by Spark.

An archive holds two stored members: the records, each compressed on its own,
and an index of where each record lies. A reader takes the directory and the
index, then fetches only the byte ranges it wants; nothing is unpacked to disk.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hingewatch.llm import zip_archive
from hingewatch.llm.storage import written
from hingewatch.llm.words import row_groups

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.txt"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE = "urn:page:"
# Bytes of neighbouring records that one range read fetches, at least.
RANGE_BYTES = 4 << 20
MOST_TASKS = 20_000

RECORD = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
          "payload_digest string, payload binary")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _line(text: str) -> str:
    """Header text on one line."""
    return text.replace("\r", "%0D").replace("\n", "%0A")


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit that keeps the HTTP header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = {"WARC-Type": "response" if refers_to is None else "revisit",
            "WARC-Record-ID": f"<{PAGE}{'' if page_id is None else page_id}>", "WARC-Date": date}
    if url is not None:
        head["WARC-Target-URI"] = _line(url)
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<{PAGE}{refers_to}>", "WARC-Profile": PROFILE}
    head |= {"WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
             "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n").encode() + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if line)


def _page(name: str | None) -> int | None:
    number = (name or "").strip("<>").removeprefix(PAGE)
    return int(number) if number else None


def parse_record(data: bytes) -> tuple:
    """The values of RECORD. A payload that doesn't fit its digest is an error."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    kind = fields["WARC-Type"]
    if kind == "response" and payload_digest(payload) != digest:
        raise ValueError(f"{fields['WARC-Record-ID']}: the payload is damaged")
    return (_page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), kind, _page(fields.get("WARC-Refers-To")),
            int(_fields(http)["Content-Length"]), digest, payload if kind == "response" else None)


def _with_revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Add refers_to: the smallest page_id with the same payload, if smaller."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload"))
    prints = rows.where(F.octet_length("payload") >= least_bytes).select(
        "page_id", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("bytes"))
    first = (prints.groupBy("digest", "bytes").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("times"))
             .where("times > 1"))
    again = (prints.join(first, ["digest", "bytes"]).where("page_id > refers_to")
             .select("page_id", "refers_to").distinct())
    return rows.join(again, "page_id", "left")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write a WARC record for each row of ``pages`` (page_id, url, html) into
    ZIP archives under ``folder``, one for each task, and return their paths.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the smallest page_id is a response and the others revisit it. A null html is
    an empty payload. Rows with a null page_id are responses, as are all rows
    that repeat the smallest page_id. ``folder`` is any place that Arrow's file
    systems reach from all executors. A task that runs twice writes a second
    file, but only one of them is returned.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_system(folder)
        name, index, at = f"{uuid.uuid4().hex}.zip", [], 0
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
            with archive.open(RECORDS, "w", force_zip64=True) as records:
                for rows in row_groups(batches):
                    for page_id, url, payload, refers_to in rows:
                        packer = zlib.compressobj(1, wbits=31)
                        packed = packer.compress(warc_record(page_id, url, payload, refers_to, date)) + packer.flush()
                        records.write(packed)
                        index.append(f"{at} {len(packed)}")
                        at += len(packed)
            archive.writestr(INDEX, "\n".join(index))
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"])], ["path"])

    rows = _with_revisits(pages, least_bytes).select("page_id", "url", "payload", "refers_to")
    return written(rows.mapInArrow(write, "path string"), "warc-archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives in column ``path``, with the columns of RECORD.

    Tasks read neighbouring records by byte range, so one large archive is read
    by many. The payload of a revisit is null; payload_bytes and payload_digest
    are those of the full payload all the same.
    """

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_groups(batches):
            for (path,) in rows:
                with _open(path) as file:
                    found = zip_archive.members(file, file.size())
                    index, data_at = found[INDEX], found[RECORDS].data_at(file)
                    lines = zip_archive.read_range(file, index.data_at(file), index.size).decode().split("\n")
                parts: list[tuple[int, list[int]]] = []
                for at, length in (map(int, line.split()) for line in lines if line):
                    if not parts or data_at + at - parts[-1][0] >= RANGE_BYTES:
                        parts.append((data_at + at, []))
                    parts[-1][1].append(length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path] * len(parts), pa.string()), pa.array([p[0] for p in parts], pa.int64()),
                     pa.array([p[1] for p in parts], pa.list_(pa.int64()))], ["path", "start", "lengths"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()
        for rows in row_groups(batches):
            for path, start, lengths in rows:
                with _open(path) as file:
                    data, at, out = memoryview(zip_archive.read_range(file, start, sum(lengths))), 0, []
                for length in lengths:
                    out.append(parse_record(zlib.decompress(data[at : at + length], wbits=31)))
                    at += length
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    names = [c.split()[0] for c in RECORD.split(", ")]
    found = archives.select("path").mapInArrow(ranges, "path string, start long, lengths array<long>")
    # Each row is small but stands for megabytes, so the number of tasks is set
    # here, not by the size of the rows.
    tasks = min(MOST_TASKS, max(1, found.count()))
    return found.repartition(tasks, "path", "start").mapInArrow(read, RECORD)


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for an address, and the path there. Arrow knows the
    object store that Spark calls s3a (or s3n) as s3."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", uri))


def _open(path: str) -> pa.NativeFile:
    store, at = file_system(path)
    return store.open_input_file(at)
