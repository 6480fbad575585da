"""Web archives in ZIP packages, read by byte ranges.

A package holds two stored (not compressed) members: ``archive/data.warc.gz``,
one gzip member per WARC record, and ``indexes/index.jsonl``, where each record
lies. The reader finds the members through the package's central directory,
ZIP64 fields included, and reads single records without unpacking anything.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffbook.llm.batches import slices
from staffbook.llm.store import make_folder, open_input, open_output
from staffbook.llm.workers import map_arrow

DATA, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
_FULL32, _FULL16 = 0xFFFFFFFF, 0xFFFF


def warc_record(page: int, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit of an equal payload, which keeps the HTTP header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{page}>"),
              ("WARC-Date", date), ("WARC-Payload-Digest", f"sha256:{digest}")]
    if url:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url)))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
        payload = b""
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(http) + len(payload)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode("utf-8") + http + payload + b"\r\n\r\n"


def read_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The WARC header, the HTTP header and the payload of a record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, dict(line.split(": ", 1) for line in http.decode("utf-8").split("\r\n")[1:]), payload


def members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Where the data of each stored member of a ZIP package begins, and its size."""
    size = file.size()
    tail_at = max(0, size - 22 - _FULL16 - 20)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP package")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if _FULL32 in (length, start) or count == _FULL16:
        (directory,) = struct.unpack_from("<Q", tail, tail.rindex(b"PK\x06\x07", 0, end) + 8)
        count, length, start = struct.unpack_from("<QQQ", file.read_at(56, directory), 32)
    entries, at, out = file.read_at(length, start), 0, {}
    for _ in range(count):
        method, = struct.unpack_from("<H", entries, at + 10)
        sizes = struct.unpack_from("<II", entries, at + 20)
        name_size, extra_size, comment_size = struct.unpack_from("<HHH", entries, at + 28)
        local, = struct.unpack_from("<I", entries, at + 42)
        name = entries[at + 46:at + 46 + name_size].decode("utf-8")
        extra, packed = entries[at + 46 + name_size:at + 46 + name_size + extra_size], sizes[0]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:
                # 64-bit values, only for the fields that are full: size, packed size, place.
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                if sizes[1] == _FULL32:
                    next(wide)
                packed = next(wide) if packed == _FULL32 else packed
                local = next(wide) if local == _FULL32 else local
            extra = extra[4 + n:]
        if method == 0:
            name_there, extra_there = struct.unpack("<HH", file.read_at(4, local + 26))
            out[name] = local + 30 + name_there + extra_there, packed
        at += 46 + name_size + extra_size + comment_size
    return out


def records(path: str) -> Iterator[bytes]:
    """The records of a package, each read by its own range."""
    with open_input(path) as file:
        found = members(file)
        at, size = found[INDEX]
        data, _ = found[DATA]
        for line in file.read_at(size, at).splitlines():
            place = json.loads(line)
            yield gzip.decompress(file.read_at(place["length"], data + place["offset"]))


def write_archives(pages: DataFrame, folder: str, least: int = 100, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as packages below ``folder``; returns their paths.

    Of pages whose payloads are equal and at least ``least`` bytes long, the one
    with the smallest id is stored and the others refer to it. A null html is an
    empty payload. Rows that repeat an id get a record each, and repeat its
    role. Rows without an id are left out, since no record could name them. Only
    packages of finished tasks are listed.
    """
    make_folder(folder)
    marked = pages.filter(F.col("page_id").isNotNull()).select(
        F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.coalesce("html", F.lit("")).alias("html"))
    marked = marked.withColumn("size", F.octet_length("html")).withColumn("digest", F.sha2("html", 256))
    first = (
        marked.filter(F.col("size") >= least).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .filter("n > 1").select("digest", "first")
    )
    roles = marked.join(first, "digest", "left").withColumn("refers_to", F.expr("nullif(first, page_id)")).drop("first")

    def write(batches):
        path, offset, index = f"{folder}/{uuid.uuid4().hex}.wacz", 0, []
        batches = slices(batches, "html")
        batch = next(batches, None)
        if batch is None:
            return
        with open_output(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(DATA, "w", force_zip64=True) as data:
                while batch is not None:
                    for row in batch.to_pylist():
                        record = gzip.compress(warc_record(
                            row["page_id"], row["url"], row["html"].encode("utf-8"), row["size"], row["digest"],
                            row["refers_to"], date), 3, mtime=0)
                        data.write(record)
                        index.append(json.dumps({"page": row["page_id"], "offset": offset, "length": len(record)}))
                        offset += len(record)
                    batch = next(batches, None)
            package.writestr(INDEX, "\n".join(index))
        yield pa.RecordBatch.from_pydict({"path": [path]})

    listed = f"{folder}/packages.parquet"
    map_arrow(roles, write, "path string").write.parquet(listed)
    return pages.sparkSession.read.parquet(listed)


def read_archives(packages: DataFrame) -> DataFrame:
    """The records of the packages at ``path``: page, payload size and digest, type, and the page it refers to.

    Raises an error where a stored payload does not match its digest.
    """
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64())])

    def number(urn: str | None) -> int | None:
        return int(urn[len("<urn:page:"):-1]) if urn else None

    def read(batches):
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            rows = []
            for record in records(path):
                head, http, payload = read_record(record)
                digest = head["WARC-Payload-Digest"].removeprefix("sha256:")
                if head["WARC-Type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"{head['WARC-Record-ID']} in {path} is damaged")
                rows.append((number(head["WARC-Record-ID"]), int(http["Content-Length"]), digest, head["WARC-Type"],
                             number(head.get("WARC-Refers-To"))))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    spread = packages.select("path").repartition(max(1, packages.count()))
    return map_arrow(spread, read, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint")
