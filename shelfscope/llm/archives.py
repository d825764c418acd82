"""Web archives in ZIP packages, read in place.

Pages are written as WARC records, each compressed by itself, into packages:
ZIP files whose members - the archive and an index of its records - are
stored without further compression.  A reader finds the members through the
package's central directory (in its 64-bit form where the package is large),
and reads the index and then the records as byte ranges; nothing is
unpacked and no file is read whole.

Packages are opened with pyarrow's file systems, so the folder can be any
URI that these know and all executors can reach.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.columns import SLICE_ROWS
from shelfscope.storage import materialize

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/records.cdxj"
#: Payloads below this are stored again rather than referred to.
LEAST_SHARED = 100
#: Consecutive records are read in ranges of about this many bytes.
RANGE_BYTES = 4 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _record_id(page_id: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def warc_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record with the payload, or a revisit record that refers to the page with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "WARC-Profile": None if refers_to is None else _PROFILE,
        "WARC-Refers-To": None if refers_to is None else _record_id(refers_to),
        "Page-ID": page_id,
        "Refers-To-Page-ID": refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The page of a record: the payload's length and digest are computed for responses and read from the fields of revisits."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page_id = int(fields["Page-ID"]) if "Page-ID" in fields else None
    found = {"page_id": page_id, "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"]}
    if found["record_type"] == "response":
        return found | {"payload": payload, "payload_bytes": len(payload), "payload_digest": hashlib.sha256(payload).hexdigest(), "refers_to": None}
    sizes = [int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    return found | {"payload": None, "payload_bytes": sizes[0], "payload_digest": digest, "refers_to": int(fields["Refers-To-Page-ID"])}


@dataclass
class Member:
    offset: int  # of the member's data in the package
    size: int


def stored_members(package) -> dict[str, Member]:
    """The members of a ZIP package (a seekable pyarrow file), from its central directory."""
    size = package.size()
    tail_at = max(0, size - 65_557 - 20)  # the end record has a comment of up to 65,535 bytes
    tail = package.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no end of a central directory: not a ZIP package, or cut short")
    entries, length, at = struct.unpack_from("<HLL", tail, end + 10)
    if 0xFFFF == entries or 0xFFFFFFFF in (length, at):
        _, record_at = struct.unpack_from("<LQ", tail, end - 20 + 4)
        entries, length, at = struct.unpack("<QQQ", package.read_at(24, record_at + 32))
    directory, place, found = package.read_at(length, at), 0, {}
    for _ in range(entries):
        method, = struct.unpack_from("<H", directory, place + 10)
        packed, full, name_size, extra_size, comment_size = struct.unpack_from("<LLHHH", directory, place + 20)
        header_at, = struct.unpack_from("<L", directory, place + 42)
        name = directory[place + 46 : place + 46 + name_size].decode()
        extra = directory[place + 46 + name_size :][:extra_size]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values, only for the fields that are full
                wide = iter(struct.unpack(f"<{n // 8}Q", extra[4 : 4 + n // 8 * 8]))
                full, packed, header_at = (next(wide) if v == 0xFFFFFFFF else v for v in (full, packed, header_at))
            extra = extra[4 + n :]
        if method != zipfile.ZIP_STORED:
            raise ValueError(f"{name} is compressed: its records can't be read in place")
        local = package.read_at(30, header_at)
        found[name] = Member(header_at + 30 + sum(struct.unpack_from("<HH", local, 26)), packed)
        place += 46 + name_size + extra_size + comment_size
    return found


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to packages in ``folder``, one for each task; returns their paths.

    Of the pages with the same payload of ``LEAST_SHARED`` bytes or more,
    that with the smallest id is stored and the others refer to it.  A null
    html is an empty payload; a page without an id is stored whole.  A task that is run again writes a package
    with another name; only those in the result count.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    long_ones = pages.where(F.octet_length("payload") >= LEAST_SHARED)
    shared = long_ones.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    joined = pages.join(shared, "digest", "left")
    rows = joined.select("page_id", "url", "payload", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to"))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        path = f"{root}/{uuid.uuid4().hex}.zip"
        index, at = [], 0
        with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(ARCHIVE, "w", force_zip64=True) as archive:
                for batch in (b for whole in ([first], batches) for b in whole):
                    for start in range(0, batch.num_rows, SLICE_ROWS):
                        for row in batch.slice(start, SLICE_ROWS).to_pylist():
                            data = gzip.compress(warc_record(**row, date=date), 6, mtime=0)
                            archive.write(data)
                            index.append(f'{row["page_id"]} {json.dumps({"offset": at, "length": len(data)})}\n')
                            at += len(data)
            package.writestr(INDEX, "".join(index))
        yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([len(index)], pa.int64())], ["path", "records"])

    return materialize(rows.mapInArrow(written, "path string, records long"))


def read_packages(packages: DataFrame, folder: str) -> DataFrame:
    """The records of packages (path) in ``folder``: page_id, url, payload, payload_bytes, payload_digest, record_type, refers_to."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            with store.open_input_file(path) as package:
                members = stored_members(package)
                index, archive = members[INDEX], members[ARCHIVE]
                lines = package.read_at(index.size, index.offset).decode().splitlines()
                places = [(x["offset"], x["length"]) for x in (json.loads(line.split(" ", 1)[1]) for line in lines)]
                for start, end, group in _ranges(places):
                    data = package.read_at(end - start, archive.offset + start)
                    rows = [parse_record(gzip.decompress(data[at - start : at - start + n])) for at, n in group]
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return packages.select("path").mapInArrow(read, RECORDS)


def _ranges(places: list[tuple[int, int]]) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
    """Neighbouring records to read together: start, end and the records' places."""
    group: list[tuple[int, int]] = []
    for at, n in sorted(places):
        if group and at + n - group[0][0] > RANGE_BYTES:
            yield group[0][0], sum(group[-1]), group
            group = []
        group.append((at, n))
    if group:
        yield group[0][0], sum(group[-1]), group
