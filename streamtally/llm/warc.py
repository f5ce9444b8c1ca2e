"""WARC archives of web pages: a writer and a splittable reader.

The writer puts each record into a gzip member of its own and stores equal
payloads once: later ones become ``revisit`` records that refer to the first.

The reader deals archives out in byte ranges. A task looks for the gzip magic
number in its range, accepts a candidate when the bytes decode to a WARC
header, and reads every record that starts inside the range, to its end beyond
it if need be. So each record has one owner, however large the files are.

Archive folders are opened through ``pyarrow.fs`` and must be reachable from
all executors. A null page text counts as an empty payload. Pages that share
both id and payload are all stored as responses. Archives that hold other
archives uncompressed inside a record can't be split safely; read those with a
range longer than the file.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.sources.sinks import checkpointed

FILE_BYTES = 256 * 1024 * 1024
RANGE_BYTES = 16 * 1024 * 1024

_MAGIC = b"\x1f\x8b\x08"
_CHUNK = 1 << 18
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"

RECORD = (
    "file string, position long, record_type string, record_id string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^(?:file:)?/+", "file:///", path))


def page_urn(page_id: object) -> str:
    """The record id of a page."""
    return f"urn:page:{'' if page_id is None else page_id}"


def _member(row: dict) -> bytes:
    payload = (row["payload"] or "").encode("utf-8", "surrogatepass")
    revisit = row["first_id"] is not None and row["first_id"] != row["page_id"]
    block = _HTTP if revisit else _HTTP + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{page_urn(row['page_id'])}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": re.sub(r"\s", "", row["url"] or ""),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(row['digest'])).decode()}",
        "WARC-Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if revisit:
        headers["WARC-Refers-To"] = f"<{page_urn(row['first_id'])}>"
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _write(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        out, name = None, ""
        for batch in batches:
            for i in range(batch.num_rows):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"  # a repeated task never touches an earlier attempt's file
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                out.write(_member(batch.slice(i, 1).to_pylist()[0]))
                if out.tell() >= FILE_BYTES:
                    yield _listed(folder, name, out.tell())
                    out.close()
                    out = None
        if out is not None:
            size = out.tell()
            out.close()
            yield _listed(folder, name, size)

    return write


def _listed(folder: str, name: str, size: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}"], "bytes": pa.array([size], pa.int64())})


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html") -> DataFrame:
    """Write one record per page below ``folder`` and return the archives, (file, bytes).

    Only listed files count: what a failed task left behind is not in the list.
    """
    system, root = _open(folder)
    system.create_dir(root, recursive=True)
    rows = pages.select(
        F.col(id_column).alias("page_id"), F.col(url_column).alias("url"), F.col(payload_column).alias("payload")
    ).withColumn("digest", F.sha1(F.coalesce("payload", F.lit(""))))
    firsts = rows.groupBy("digest").agg(F.min("page_id").alias("first_id"))
    return checkpointed(rows.join(firsts, "digest").mapInArrow(_write(folder), "file string, bytes long"))


def _read_member(file: pa.NativeFile, at: int) -> tuple[bytes, int] | None:
    """(content, position after it) of the gzip member at ``at`` if it holds a WARC record."""
    unpacker, parts, checked = zlib.decompressobj(31), [], False
    try:
        while not unpacker.eof:
            data = file.read_at(_CHUNK, at)
            if not data:
                return None
            parts.append(unpacker.decompress(data))
            at += len(data)
            if not checked and sum(map(len, parts)) >= 5:
                if not b"".join(parts).startswith(b"WARC/"):
                    return None
                checked = True
    except zlib.error:
        return None
    return (b"".join(parts), at - len(unpacker.unused_data)) if checked else None


def _record(file: str, position: int, content: bytes) -> dict:
    head, _, rest = content.partition(b"\r\n\r\n")
    headers = {}
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        key, _, value = line.partition(":")
        headers[key.strip().lower()] = value.strip()
    block = rest[: int(headers.get("content-length", 0))]
    kind = headers.get("warc-type")
    payload = block.partition(b"\r\n\r\n")[2] if headers.get("content-type", "").startswith("application/http") else block
    if kind == "revisit":
        digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
        size, payload = int(headers["warc-payload-length"]) if "warc-payload-length" in headers else None, None
    else:
        digest, size = base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
    refers_to = headers.get("warc-refers-to")
    return {
        "file": file, "position": position, "record_type": kind, "record_id": headers.get("warc-record-id", "").strip("<>"),
        "target_uri": headers.get("warc-target-uri"), "refers_to": refers_to and refers_to.strip("<>"),
        "payload_digest": digest, "payload_bytes": size, "payload": payload,
    }


_RECORD_ARROW = pa.schema(
    [(n, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[t]) for n, t in (x.split() for x in RECORD.split(", "))]
)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for task in batch.to_pylist():
            system, path = _open(task["file"])
            rows, held = [], 0
            with system.open_input_file(path) as file:
                at, end = task["start"], task["end"]
                data = file.read_at(end - at + len(_MAGIC) - 1, at)
                base = at
                while True:
                    found = data.find(_MAGIC, at - base)
                    if found < 0 or base + found >= end:
                        break
                    at = base + found
                    member = _read_member(file, at)
                    if member is None:
                        at += 1
                        continue
                    rows.append(_record(task["file"], at, member[0]))
                    held += len(member[0])
                    at = member[1]
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_ARROW)
                        rows, held = [], 0
                    if at >= end:
                        break
            yield pa.RecordBatch.from_pylist(rows, _RECORD_ARROW)


def read_archives(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the archives ``files`` (file, bytes).

    ``payload_digest`` (base32 SHA-1) and ``payload_bytes`` describe the full
    payload; a revisit takes them from its header and has no payload.
    """
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(range_bytes).cast("long")))
    ranges = files.where("bytes > 0").select("file", "bytes", starts.alias("start"))
    ranges = ranges.select("file", "start", F.least("bytes", F.col("start") + range_bytes).alias("end"))
    # The list of ranges is tiny, so without a number of its own Spark would read all archives in one task.
    tasks = 4 * files.sparkSession.sparkContext.defaultParallelism
    return ranges.repartition(tasks, "file", "start").mapInArrow(_read, RECORD)
