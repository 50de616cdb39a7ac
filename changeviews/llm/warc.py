"""Web archives: writing pages as WARC records and reading archives in splits.

Every record is a gzip member of its own, so a reader can start at any of them. Pages with
equal payloads are stored once: the others are ``revisit`` records that name the stored one.

The reader cuts files into byte ranges. A task looks for the first bytes of a gzip member in
its range, checks a candidate by decoding its beginning, and owns the records that start
inside the range, however far the last one reaches.

Archives are written by the tasks themselves, each attempt under a new name. Only the
files that the written list names count, so a repeated or lost attempt leaves no record twice.

Defined results: a null payload is empty; a null url or key is left out of the record; rows
that repeat the key of a stored page are stored too; extra columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeviews import storage

LEAST_SHARED = 1000  # bytes from which an equal payload is stored once
SPLIT_BYTES = 16 << 20
MAGIC = b"\x1f\x8b\x08"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "2025-01-01T00:00:00Z"


def record(kind: str, key: int | None, url: str | None, refers_to: int | None, payload: bytes, size: int, digest: str) -> bytes:
    """One gzip member. A revisit keeps the HTTP header, with the length of the payload that it leaves out."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    if kind == "response":
        block += payload
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:page:{'' if key is None else key}>",
        "WARC-Date": DATE,
        "WARC-Target-URI": url and "".join(c if c > " " else f"%{ord(c):02X}" for c in url),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Profile": PROFILE if kind == "revisit" else None,
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if kind == "revisit" else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    packer = zlib.compressobj(4, wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def write(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id``, ``url``, ``html`` as archives below ``folder``; the written list of ``path`` and ``length``."""
    spark = pages.sparkSession
    full = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html")).withColumns({
        "digest": F.sha1(F.col("html").cast("binary")), "size": F.octet_length("html").cast("long")})
    stored = (full.where(F.col("size") >= LEAST_SHARED).groupBy("digest")
              .agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1").drop("n"))
    linked = full.join(stored, "digest", "left")
    revisit = F.coalesce(F.col("stored") != F.col("page_id"), F.col("stored").isNotNull())
    records = linked.select("page_id", "url", "size", "digest", F.when(revisit, F.col("stored")).alias("refers_to"),
                            F.when(~revisit, F.col("html")).alias("html"))

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        out, path = None, ""
        for batch in batches:
            for i in range(batch.num_rows):
                row = {x: batch.column(x)[i].as_py() for x in batch.schema.names}
                if out is None:
                    store.create_dir(root, recursive=True)
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    path, out = f"{folder}/{name}", store.open_output_stream(f"{root}/{name}", compression=None)
                kind = "response" if row["refers_to"] is None else "revisit"
                out.write(record(kind, row["page_id"], row["url"], row["refers_to"], (row["html"] or "").encode(), row["size"], row["digest"]))
        if out is not None:
            length = out.tell()
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "length": [length]})

    records.mapInArrow(archive, "path string, length long").write.parquet(f"{folder}/list")
    return spark.read.schema("path string, length long").parquet(f"{folder}/list")


def members(store: fs.FileSystem, path: str, start: int, end: int) -> Iterator[bytes]:
    """The decoded gzip members that begin in [start, end) and hold a WARC record."""
    with store.open_input_file(path) as file:
        data, at = file.read_at(end - start + len(MAGIC) - 1, start), 0  # the first bytes may reach over the end
        while True:
            at = data.find(MAGIC, at)
            if at < 0 or at >= end - start:
                return
            text, used = decoded(file, data, at, start)
            if text is None:
                at += 1
                continue
            yield text
            at += used


def decoded(file: pa.NativeFile, data: bytes, at: int, start: int) -> tuple[bytes | None, int]:
    """The member at ``at`` and its length, or None if no WARC record begins there."""
    unpacker = zlib.decompressobj(wbits=31)
    try:
        parts = [unpacker.decompress(data[at : at + 512])]
        if len(parts[0]) >= 5 and not parts[0].startswith(b"WARC/"):
            return None, 0
        fed = min(at + 512, len(data))
        while not unpacker.eof:
            more = data[fed : fed + (1 << 16)] if fed < len(data) else file.read_at(1 << 16, start + fed)
            if not more:
                return None, 0
            parts.append(unpacker.decompress(more))
            fed += len(more)
    except zlib.error:
        return None, 0
    text = b"".join(parts)
    return (text, fed - at - len(unpacker.unused_data)) if text.startswith(b"WARC/") else (None, 0)


def parsed(text: bytes) -> dict:
    head, _, rest = text.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    response = fields["WARC-Type"] == "response"
    page = lambda name: int(x) if (x := fields.get(name, "")[10:-1]) else None
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    digest = hashlib.sha1(payload).hexdigest() if response else base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex()
    return {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "payload_bytes": len(payload) if response else size,
            "payload_digest": digest, "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"),
            "payload": payload if response else None}


def read(files: DataFrame, payloads: bool = True, split: int = SPLIT_BYTES) -> DataFrame:
    """The records of archives given by ``path`` and ``length``; without ``payload`` where it isn't needed."""
    types = {"page_id": pa.int64(), "url": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
             "record_type": pa.string(), "refers_to": pa.int64(), "payload": pa.binary()}
    schema = pa.schema([(k, v) for k, v in types.items() if payloads or k != "payload"])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(row["path"])
                found, held = [], 0
                for text in members(store, path, row["start"], min(row["start"] + split, row["length"])):
                    found.append({k: v for k, v in parsed(text).items() if k in schema.names})
                    held += len(text) * payloads + 1000
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(found, schema)
                        found, held = [], 0
                yield pa.RecordBatch.from_pylist(found, schema)

    ranges = files.where("length > 0").select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(split).cast("long"))).alias("start"))
    ddl = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return ranges.repartition("path", "start").mapInArrow(records, ddl + ", payload binary" * payloads)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive ``pages`` and list the records read back."""
    files = write(spark.read.parquet(f"{data_dir}/pages.parquet"), storage.run_folder(spark, "warc"))
    return read(files, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
