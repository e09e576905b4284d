"""Web archives (WARC) with a two-level index of captures.

Captures are written as gzipped WARC records.  Their keys, the address with
its host reversed and the capture's number, are sorted into compressed index
blocks, and a sparse directory holds the first key of each block.  A lookup
searches the directory, then one block, and reads only the record's bytes.

Tasks read and write archives through pyarrow's file systems, so ``folder``
must be one that it can open: a shared mount, HDFS, S3 or Google storage.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from pubtrends.llm.common import stored
from pubtrends.session import prepare, run_folder, ship_package

#: Smaller payloads are stored again each time.
LEAST_REVISIT_BYTES = 1000
BLOCK_LINES = 1000
FILE_BYTES = 1 << 30
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _at(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path there."""
    local = re.sub(r"^(file:)?/+", "/", path)
    return (fs.LocalFileSystem(), local) if local.startswith("/") else fs.FileSystem.from_uri(path)


def capture_key(url: str | None, capture: int | None, digest: bytes) -> str:
    """Sort key: ``com,example,www)/path``, the capture's number and its payload's digest; what is no address sorts as it is."""
    try:
        parts = urlsplit((url or "").strip())
        host = ",".join(reversed((parts.hostname or "").split(".")))
        place = f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}" if host else (url or "")
    except ValueError:
        place = url or ""
    return f"{re.sub(r'[\x00-\x20]', '+', place)} {'' if capture is None else format(capture, '020d')} {digest[:8].hex()}"


def _record_id(capture: int | None, digest: bytes) -> str:
    """An id from the capture's number in 64 bits, a bit for one without a number, and 63 bits of the payload's digest."""
    number = ((capture or 0) % (1 << 64)) << 64 | (capture is None) << 63 | int.from_bytes(digest[:8]) >> 1
    return f"<urn:uuid:{uuid.UUID(int=number)}>"


def _capture_of(record_id: str) -> int | None:
    number = uuid.UUID(record_id.strip("<>").removeprefix("urn:uuid:")).int
    capture = number >> 64
    return None if number >> 63 & 1 else capture - (capture >> 63 << 64)


def record(capture: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit that leaves the payload to another record."""
    digest = hashlib.sha1(payload).digest()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_record_id(capture, digest)}",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{base64.b32encode(digest).decode()}"]
    if url:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m.group()):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: {_record_id(refers_to, digest)}"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parsed(data: bytes) -> dict:
    """A record's type, capture, reference and payload; a revisit tells the payload's size and digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    kind = fields["WARC-Type"]
    if kind == "revisit":
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        digest, payload = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex(), None
    else:
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    refers_to = fields.get("WARC-Refers-To")
    return {"capture": _capture_of(fields["WARC-Record-ID"]), "record_type": kind, "payload": payload, "payload_bytes": size,
            "payload_digest": digest, "refers_to": None if refers_to is None else _capture_of(refers_to)}


def write_archive(captures: DataFrame, folder: str) -> DataFrame:
    """Write ``captures`` (capture, url, payload) to WARC files; returns where each record lies.

    Of records with equal payloads of at least 1000 bytes the one with the
    largest number holds the payload and the others refer to it.  A null
    payload counts as empty.  Every attempt of a task writes a file of its
    own, and only those of finished tasks are referred to.
    """
    ship_package(captures.sparkSession)
    payload = F.coalesce("payload", F.lit(""))
    sized = captures.select("capture", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    large = F.octet_length("payload") >= LEAST_REVISIT_BYTES
    copied = sized.where(large).groupBy("digest").agg(F.max("capture").alias("holder"), F.count(F.lit(1)).alias("n"))
    copied = stored(copied.where("n > 1").select("digest", "holder"), "copied-payloads")
    marked = sized.join(copied, "digest", "left").select(
        "capture", "url", "payload", F.when(large & ~F.col("holder").eqNullSafe(F.col("capture")), F.col("holder")).alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, place = _at(folder)
        system.create_dir(place, recursive=True)
        out, name = None, ""
        try:
            for batch in batches:
                rows = []
                for row in batch.to_pylist():
                    if out is None or out.tell() >= FILE_BYTES:
                        if out is not None:
                            out.close()
                        name = f"{uuid.uuid4().hex}.warc.gz"
                        out = system.open_output_stream(f"{place}/{name}", compression=None)
                    payload = row["payload"].encode()
                    data = gzip.compress(record(row["capture"], row["url"], payload, row["refers_to"], date), 3)
                    rows.append({"key": capture_key(row["url"], row["capture"], hashlib.sha1(payload).digest()), "file": name, "offset": out.tell(), "length": len(data)})
                    out.write(data)
                yield pa.RecordBatch.from_pylist(rows, pa.schema([("key", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())]))
        finally:
            if out is not None:
                out.close()

    return stored(marked.mapInArrow(write, "key string, file string, offset long, length long"), "captures")


def write_index(places: DataFrame, folder: str) -> list[tuple[str, str]]:
    """Sort ``places`` into index files of compressed blocks, each with its sparse directory.

    Returns the first key and the name of each file, one per partition, in order.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, place = _at(folder)
        system.create_dir(place, recursive=True)
        name, directory, lines = uuid.uuid4().hex, [], []
        with system.open_output_stream(f"{place}/{name}.idx.gz", compression=None) as out:

            def close_block() -> None:
                data = gzip.compress("\n".join(lines).encode())
                directory.append(f"{lines[0].split(chr(9), 1)[0]}\t{out.tell()}\t{len(data)}")
                out.write(data)
                lines.clear()

            for batch in batches:
                for row in batch.to_pylist():
                    lines.append(f"{row['key']}\t{row['file']}\t{row['offset']}\t{row['length']}")
                    if len(lines) >= BLOCK_LINES:
                        close_block()
            if lines:
                close_block()
        with system.open_output_stream(f"{place}/{name}.dir", compression=None) as out:
            out.write("\n".join(directory).encode())
        first = directory[0].split("\t", 1)[0] if directory else None
        yield pa.RecordBatch.from_pylist([{"first": first, "name": name}], pa.schema([("first", pa.string()), ("name", pa.string())]))

    parts = int(places.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = places.repartitionByRange(parts, "key").sortWithinPartitions("key")
    files = stored(ordered.mapInArrow(write, "first string, name string"), "index-files").where("first is not null").collect()
    return sorted(((r["first"], r["name"]) for r in files), key=lambda x: x[0].encode())


def look_up(keys: DataFrame, index: list[tuple[str, str]], folder: str) -> DataFrame:
    """Where the record of each ``key`` lies; keys that the index lacks give no row.

    Keys are dealt to the tasks by index file and arrive in order, so that a
    task holds one directory and one block at a time.
    """
    firsts, names = [k.encode() for k, _ in index], [n for _, n in index]

    def route(keys):
        return keys.map(lambda k: None if k is None else names[max(0, bisect_right(firsts, k.encode()) - 1)] if names else None)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, place = _at(folder)
        name, opened, starts, blocks, at, block = None, None, [], [], -1, {}
        for batch in batches:
            rows = []
            for wanted, key in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if wanted != name:
                    name, at = wanted, -1
                    with system.open_input_stream(f"{place}/{name}.dir", compression=None) as source:
                        blocks = [x.split("\t") for x in source.read().decode().split("\n")]
                    starts = [b[0].encode() for b in blocks]
                    opened = system.open_input_file(f"{place}/{name}.idx.gz")
                k = bisect_right(starts, key.encode()) - 1
                if k < 0:
                    continue
                if k != at:
                    at, text = k, gzip.decompress(opened.read_at(int(blocks[k][2]), int(blocks[k][1]))).decode()
                    block = dict(line.split("\t", 1) for line in text.split("\n"))
                if key in block:
                    file, offset, length = block[key].split("\t")
                    rows.append({"file": file, "offset": int(offset), "length": int(length)})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())]))

    routed = keys.select(F.pandas_udf(route, "string")("key").alias("name"), "key").where("name is not null")
    dealt = routed.repartition("name").sortWithinPartitions("name", "key")
    return dealt.mapInArrow(search, "file string, offset long, length long")


def read_records(places: DataFrame, folder: str) -> DataFrame:
    """Read and parse the records at ``places``, file by file in order of their offsets."""
    schema = pa.schema([("capture", pa.int64()), ("record_type", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("refers_to", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, place = _at(folder)
        name, opened = None, None
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows = []
                for row in batch.slice(at, 200).to_pylist():
                    if row["file"] != name:
                        name, opened = row["file"], system.open_input_file(f"{place}/{row['file']}")
                    rows.append(parsed(gzip.decompress(opened.read_at(row["length"], row["offset"]))))
                yield pa.RecordBatch.from_pylist(rows, schema)

    # Slices of a file go to different tasks, so one large file is no bottleneck.
    slices = places.repartition("file", F.floor(F.col("offset") / (32 << 20))).sortWithinPartitions("file", "offset")
    return slices.mapInArrow(read, "capture long, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, look each up in the index, and report what its record holds.

    Rows that share a page_id are archived and found one by one; one without
    a page_id has none in its record either.
    """
    pages = prepare(spark).read.parquet(f"{folder}/pages.parquet")
    archive = run_folder(spark, "archive")
    places = write_archive(pages.select(F.col("page_id").alias("capture"), "url", F.col("html").alias("payload")), archive)
    index = write_index(places, archive)
    found = read_records(look_up(places.select("key"), index, archive), archive)
    return found.select(F.col("capture").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
