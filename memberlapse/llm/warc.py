"""WARC archives in seekable Zstandard bundles: written by all tasks, indexed by record, read back frame by frame.

A bundle is a row of independent Zstandard frames, each holding some whole records, and a seek table in a
skippable last frame, so ordinary tools can decompress it and readers can jump to one frame. The index maps each
record to its bundle, frame and offset in the decompressed frame. Only bundles that the index names count: what a
lost or repeated task leaves behind is never read.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlapse.llm.shards import saved
from memberlapse.sources.store import join_path, workspace

FRAME = 1 << 20  # bytes of records in a frame, before compression
BUNDLE = 1 << 28  # bytes of a bundle, after compression
SHARED = 1000  # bytes from which equal payloads are stored once
TABLE, FOOTER = 0x184D2A5E, 0x8F92EAB1  # magic numbers of the seekable format


def write(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html") -> DataFrame:
    """Write one record for each row to bundles in ``folder``; returns the index: id, bundle, frame, offset, length.

    The payload is the text in UTF-8; null is empty. Of records with equal payloads of ``SHARED`` bytes or more the one
    with the largest key is a response and the others revisit it; repeated rows of that key are all responses.
    An empty table writes nothing. Rows without a key are stored too, and never revisited.
    """
    rows = pages.select(
        F.col(key).cast("long").alias("id"), F.col(url).cast("string").alias("url"),
        F.coalesce(F.col(payload).cast("string").cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    copies = rows.where(F.octet_length("payload") >= SHARED).groupBy("digest")
    copies = copies.agg(F.max("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(copies, "digest", "left").withColumn("refers_to", F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first")))
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pyarrow.fs.FileSystem.from_uri(folder)
        pack = zstandard.ZstdCompressor(level=3)
        out, path, frames, records, held, written = None, "", [], [], 0, 0
        index: list[tuple] = []

        def end_frame() -> None:
            nonlocal out, path, records, held, written
            if out is None:
                name = f"{uuid.uuid4().hex}.warc.zst"
                path, out = join_path(folder, name), files.open_output_stream(f"{root}/{name}", compression=None)
            block = pack.compress(b"".join(records))
            out.write(block)
            frames.append((len(block), held))
            records, held, written = [], 0, written + len(block)

        def end_bundle() -> pa.RecordBatch:
            nonlocal out, written
            entries = b"".join(struct.pack("<II", *frame) for frame in frames)
            table = entries + struct.pack("<IBI", len(frames), 0, FOOTER)
            out.write(struct.pack("<II", TABLE, len(table)) + table)
            out.close()
            batch = pa.record_batch({
                "id": pa.array([i[0] for i in index], pa.int64()), "bundle": pa.array([path] * len(index), pa.string()),
                **{name: pa.array([i[k] for i in index], pa.int64()) for k, name in enumerate(("frame", "offset", "length"), 1)},
            })
            out, written = None, 0
            frames.clear()
            index.clear()
            return batch

        for batch in batches:
            for row in batch.to_pylist():
                record = _record(row["id"], row["url"], row["payload"], row["digest"], row["refers_to"], date)
                index.append((row["id"], len(frames), held, len(record)))
                records.append(record)
                held += len(record)
                if held >= FRAME:
                    end_frame()
                    if written >= BUNDLE:
                        yield end_bundle()
        if records:
            end_frame()
        if out is not None:
            yield end_bundle()

    files, root = pyarrow.fs.FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    found = rows.select("id", "url", "payload", "digest", "refers_to")
    return saved(found.mapInArrow(store, "id long, bundle string, frame long, offset long, length long"))


def _name(key: int | None) -> str:
    return f"<urn:page:{'' if key is None else key}>"


def _record(key: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit has the response's header without its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_name(key)}",
        f"WARC-Date: {date}", "WARC-Payload-Digest: sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        lines.append(f"WARC-Refers-To: {_name(refers_to)}")
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read(index: DataFrame) -> DataFrame:
    """The records that ``index`` names: id, record_type, refers_to, payload, payload_bytes and payload_digest.

    Opens each bundle once, finds frames through its seek table and decompresses only those that hold wanted
    records. The size and digest of a revisit are those of the payload it stands for, as its header has them.
    """
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        path = source = place = None
        frames: list[tuple[int, int]] = []
        content = b""
        for batch in batches:
            out: list[dict] = []
            held = 0
            for row in batch.to_pylist():
                if row["bundle"] != path:
                    path, place = row["bundle"], None
                    files, name = pyarrow.fs.FileSystem.from_uri(path)
                    source = files.open_input_file(name)
                    frames = _seek_table(source)
                if row["frame"] != place:
                    place = row["frame"]
                    source.seek(frames[place][0])
                    content = unpack.decompress(source.read(frames[place][1]))
                out.append(_parsed(content[row["offset"]:row["offset"] + row["length"]]))
                held += row["length"]
                if held > 16 * FRAME:
                    yield pa.RecordBatch.from_pylist(out, schema)
                    out, held = [], 0
            yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema([("id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
    wanted = index.repartition("bundle").sortWithinPartitions("bundle", "frame", "offset")
    return wanted.mapInArrow(fetch, "id long, record_type string, refers_to long, payload binary, "
                             "payload_bytes long, payload_digest string")


def _seek_table(source: pa.NativeFile) -> list[tuple[int, int]]:
    """Where each frame of a bundle begins, and its compressed size."""
    end = source.size()
    source.seek(end - 9)
    number, _, magic = struct.unpack("<IBI", source.read(9))
    if magic != FOOTER:
        raise ValueError("the bundle has no seek table")
    source.seek(end - 9 - 8 * number)
    sizes = [size for size, _ in struct.iter_unpack("<II", source.read(8 * number))]
    begins, at = [], 0
    for size in sizes:
        begins.append((at, size))
        at += size
    return begins


def _parsed(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    key = re.fullmatch(r"<urn:page:(-?\d*)>", fields["WARC-Record-ID"])[1]
    out = {"id": int(key) if key else None, "record_type": fields["WARC-Type"], "refers_to": None}
    if out["record_type"] == "revisit":
        out["refers_to"] = int(re.fullmatch(r"<urn:page:(-?\d+)>", fields["WARC-Refers-To"])[1])
        digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
        return out | {"payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload_digest": digest}
    return out | {"payload": payload, "payload_bytes": len(payload), "payload_digest": hashlib.sha1(payload).hexdigest()}


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page written to archives in the shared folder and read back from them."""
    folder = join_path(workspace(spark), f"archives-{uuid.uuid4().hex}")
    found = read(write(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder))
    return found.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
