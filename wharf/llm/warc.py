"""Web archives with an index of captures in two levels.

Tasks write WARC files in which every record is a gzip member of its own, so that one can be
read by its offset. The index lists captures by URL with the host's labels reversed, which
keeps a site's pages together. Its sorted lines are cut into compressed blocks, and a sparse
directory holds the first key of each block. A lookup searches the directory, then reads one
block and one record by range.

An archive is a folder with warc/ (records), index/ (compressed blocks) and directory/ (a
Parquet table with one row for each index file). Files that a failed task left behind are
named nowhere and do no harm. Files are written through pyarrow, which reaches local and
shared folders, HDFS, S3 and Google Cloud Storage.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from contextlib import ExitStack
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.tables import written
from wharf.llm.words import chunks
from wharf.session import scratch_dir

BLOCK_LINES = 3000
FILE_BYTES = 1 << 30

_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LINE = pa.schema([("key", pa.string()), ("page_id", pa.int64()), ("line", pa.string())])
_CAPTURE = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload string"
_DIRECTORY = "first_key string, last_key string, file string, keys array<string>, offsets array<bigint>"


def store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path.removeprefix("file:")


def url_key(url: str) -> str:
    """A URL without its scheme and with the host's labels reversed, as com,example)/path."""
    host, rest = re.match(r"(?s)(?:[^/?#]*?://)?([^/?#]*)(.*)", url).groups()
    return quote(",".join(reversed(host.lower().split("."))) + ")" + rest, safe="%/:?#[]@!$&'()*+,;=~")


def _record(page_id: int | None, url: str, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A response, or a revisit that has only the HTTP header of the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Target-URI: {quote(url, safe='%/:?#[]@!$&()*+,;=~' + chr(39))}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(http) + (0 if revisit else len(payload))}",
    ]
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_REVISIT}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + http + (b"" if revisit else payload) + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def _parse(record: bytes) -> dict:
    """The capture in one WARC record; the digest of a response is computed anew."""
    head, _, rest = record.partition(b"\r\n\r\n")
    head = _fields(head)
    http, _, payload = rest[: int(head["Content-Length"])].partition(b"\r\n\r\n")
    revisit = head["WARC-Type"] == "revisit"
    page, refers = (x.removeprefix("<urn:page:").rstrip(">") for x in (head["WARC-Record-ID"], head.get("WARC-Refers-To", "")))
    return {
        "page_id": int(page) if page else None,
        "url": head["WARC-Target-URI"],
        "record_type": head["WARC-Type"],
        "refers_to": int(refers) if refers else None,
        "payload_bytes": int(_fields(http)["Content-Length"]) if revisit else len(payload),
        "payload_digest": head["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "payload": None if revisit else payload.decode(),
    }


def _write_records(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    disk, folder = store(folder)
    with ExitStack() as stack:
        out, name, offset = None, "", 0
        for batch in batches:
            for at, html in chunks(batch["html"]):
                rows = []
                for row in batch.slice(at, len(html)).to_pylist():
                    if out is None or offset > FILE_BYTES:
                        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = stack.enter_context(disk.open_output_stream(f"{folder}/{name}", compression=None))
                    digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
                    squeeze = zlib.compressobj(4, wbits=31)
                    data = squeeze.compress(_record(row["page_id"], row["url"], row["html"].encode(), digest, row["refers_to"], date)) + squeeze.flush()
                    out.write(data)
                    key = url_key(row["url"])
                    rows.append((key, row["page_id"], f"{key} {date} {json.dumps({'file': name, 'offset': offset, 'length': len(data)})}"))
                    offset += len(data)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _LINE.types)], schema=_LINE)


def _write_blocks(batches: Iterator[pa.RecordBatch], folder: str, block_lines: int) -> Iterator[pa.RecordBatch]:
    disk, folder = store(folder)
    name, keys, offsets, lines, last = f"{uuid.uuid4().hex}.cdx.gz", [], [0], [], None
    with ExitStack() as stack:
        out = None

        def flush() -> None:
            nonlocal out
            out = out or stack.enter_context(disk.open_output_stream(f"{folder}/{name}", compression=None))
            data = zlib.compress("\n".join(lines).encode(), wbits=31)
            out.write(data)
            offsets.append(offsets[-1] + len(data))
            lines.clear()

        for batch in batches:
            for key, line in zip(batch["key"].to_pylist(), batch["line"].to_pylist()):
                if not lines:
                    keys.append(key)
                lines.append(line)
                last = key
                if len(lines) == block_lines:
                    flush()
        if lines:
            flush()
    if keys:
        columns = {"first_key": [keys[0]], "last_key": [last], "file": [name], "keys": [keys], "offsets": [offsets]}
        yield pa.RecordBatch.from_pydict(columns)


def write_archive(pages: DataFrame, folder: str, least_bytes: int = 0, date: datetime | None = None, block_lines: int = BLOCK_LINES) -> None:
    """Write page_id, url and html of every row as a WARC record below a new folder.

    Of pages with equal html of at least `least_bytes` bytes, the one with the smallest id is
    stored as a response and the others as revisits of it. Null html counts as empty and a
    null URL as an empty one. A page without an id is a revisit if any page with an id has its
    html. Repeated rows are written again. Characters that URLs can't hold are escaped.
    """
    spark = pages.sparkSession
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    for part in ("warc", "index"):
        disk, path = store(f"{folder}/{part}")
        disk.create_dir(path, recursive=True)
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"), html.alias("html"), F.sha1(html).alias("digest"))
    # Stored, so that Spark can split the join of a page with very many copies.
    first = written(rows.groupBy("digest").agg(F.min("page_id").alias("first")), "first-captures")
    original = F.when((F.octet_length("html") >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    lines = written(
        rows.join(first, "digest")
        .select("page_id", "url", "html", "digest", original.alias("refers_to"))
        .mapInArrow(lambda b: _write_records(b, f"{folder}/warc", stamp), "key string, page_id bigint, line string"),
        "captures",
    )
    directory = lines.orderBy("key", "page_id").mapInArrow(lambda b: _write_blocks(b, f"{folder}/index", block_lines), _DIRECTORY)
    directory.write.parquet(f"{folder}/directory")


def _read_range(disk: fs.FileSystem, path: str, offset: int, length: int) -> bytes:
    with disk.open_input_file(path) as f:
        return zlib.decompress(f.read_at(length, offset), wbits=31)


def _read_blocks(batches: Iterator[pa.RecordBatch], folder: str, with_payload: bool) -> Iterator[pa.RecordBatch]:
    disk, folder = store(folder)
    for batch in batches:
        for block in batch.to_pylist():
            lines = _read_range(disk, f"{folder}/index/{block['file']}", block["offset"], block["length"]).decode().split("\n")
            places = sorted((p["file"], p["offset"], p["length"]) for p in (json.loads(x.split(" ", 2)[2]) for x in lines))
            rows, size, opened, name = [], 0, None, None
            with ExitStack() as stack:
                for file, offset, length in places:
                    if file != name:
                        name, opened = file, stack.enter_context(disk.open_input_file(f"{folder}/warc/{file}"))
                    capture = _parse(zlib.decompress(opened.read_at(length, offset), wbits=31))
                    if not with_payload:
                        capture["payload"] = None
                    rows.append(capture)
                    size += len(capture["payload"] or "")
                    if size > 1 << 23:
                        yield pa.RecordBatch.from_pylist(rows, _CAPTURE_TYPE)
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, _CAPTURE_TYPE)


_CAPTURE_TYPE = pa.schema(
    [(c.split()[0], {"bigint": pa.int64(), "string": pa.string()}[c.split()[1]]) for c in _CAPTURE.split(", ")]
)


def read_archive(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """All captures of an archive, read block by block through its index.

    Returns page_id, url, record_type, refers_to, payload_bytes, payload_digest (bare base32
    SHA-1) and payload, which revisits lack.
    """
    directory = spark.read.schema(_DIRECTORY).parquet(f"{folder}/directory")
    blocks = directory.select("file", "offsets", F.posexplode(F.slice("offsets", 1, F.size("offsets") - 1)).alias("at", "offset")).select(
        "file", "offset", (F.get("offsets", F.col("at") + 1) - F.col("offset")).alias("length")
    )
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), blocks.count() // 20)  # their few bytes stand for much data
    return blocks.repartition(tasks, "file", "offset").mapInArrow(lambda b: _read_blocks(b, folder, with_payload), _CAPTURE)


def find_captures(spark: SparkSession, folder: str, url: str) -> Iterator[dict]:
    """The captures of one URL, whatever its scheme, read one at a time.

    Only index files whose range of keys holds the URL's are opened, in them only the blocks
    that binary search in the directory points to.
    """
    key = url_key(url)
    disk, path = store(folder)
    directory = spark.read.schema(_DIRECTORY).parquet(f"{folder}/directory")
    for part in directory.where((F.col("first_key") <= key) & (F.col("last_key") >= key)).orderBy("first_key").toLocalIterator():
        for block in range(max(0, bisect_left(part.keys, key) - 1), bisect_right(part.keys, key)):
            start, end = part.offsets[block : block + 2]
            lines = _read_range(disk, f"{path}/index/{part.file}", start, end - start).decode().split("\n")
            own = [line.split(" ", 1)[0] for line in lines]
            for line in lines[bisect_left(own, key) : bisect_right(own, key)]:
                place = json.loads(line.split(" ", 2)[2])
                yield _parse(_read_range(disk, f"{path}/warc/{place['file']}", place["offset"], place["length"]))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to an archive in the shared work folder and list what it then holds."""
    folder = scratch_dir(spark, "warc")
    write_archive(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return read_archive(spark, folder, with_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
