"""Web pages as WARC archives: one gzip member per record, written and read one record at a time.

Of pages with equal payloads, the first is stored whole and the others as revisits that refer to it. A reader
inflates member after member, frames each record by its content length and verifies its digests.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arari.llm.common import read_named, whole_text
from arari.session import new_run_dir

ARCHIVE_BYTES = 1 << 30
READ_BYTES = 1 << 18
BATCH_BYTES = 8 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("page_id string, url string, record_type string, refers_to string, payload_digest string, "
           "payload_bytes long, payload binary")


def digest(data: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _urn(page_id: str | None) -> str:
    return f"<urn:page:{quote(page_id or '', safe='')}>"


def record(page_id: str | None, url: str | None, payload: bytes, first: str | None, date: str) -> bytes:
    """One WARC record: a response with the payload, or a revisit of page ``first`` with the HTTP header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    fields = [("WARC-Type", "response" if first is None else "revisit"), ("WARC-Record-ID", _urn(page_id)),
              ("WARC-Date", date), ("Content-Type", "application/http; msgtype=response"),
              ("WARC-Payload-Digest", f"sha1:{digest(payload)}"), ("WARC-Block-Digest", f"sha1:{digest(block)}")]
    if url is not None:
        fields.append(("WARC-Target-URI", quote(url, safe="%/:?#[]@!$&'()*+,;=~")))
    if first is not None:
        fields += [("WARC-Refers-To", _urn(first)), ("WARC-Profile", PROFILE)]
    head = "".join(f"{k}: {v}\r\n" for k, v in [*fields, ("Content-Length", len(block))])
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def members(stream) -> Iterator[bytes]:
    """The inflated gzip members of a binary stream; only the current one is in memory."""
    raw = stream.read(READ_BYTES)
    while raw:
        inflate, parts = zlib.decompressobj(wbits=31), []
        while not inflate.eof:
            if not raw and not (raw := stream.read(READ_BYTES)):
                raise ValueError("the archive ends within a record")
            parts.append(inflate.decompress(raw))
            raw = inflate.unused_data
        yield b"".join(parts)
        raw = raw or stream.read(READ_BYTES)


def parse(member: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields in lower case and the content block; raises ValueError where length or block digest is wrong."""
    head, _, rest = member.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    n = int(fields["content-length"])
    block = rest[:n]
    if not version.startswith("WARC/") or rest[n:] != b"\r\n\r\n":
        raise ValueError("a record's content length does not fit")
    if fields.get("warc-block-digest", f"sha1:{digest(block)}") != f"sha1:{digest(block)}":
        raise ValueError(f"a record's block digest does not fit: {fields.get('warc-record-id')}")
    return fields, block


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z", revisit_bytes: int = 0,
                   archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to archives in ``folder`` and return their paths and record counts.

    Payloads are the html in UTF-8; null is empty. Equal payloads of ``revisit_bytes`` or more are stored once,
    with the smallest page_id; every row of that page_id is stored whole. A task that is repeated writes new
    files, and only files of finished tasks are in the list, which is kept in the folder as ``list``.
    """
    from pyarrow import fs

    payload = whole_text("html").cast("binary")
    rows = pages.select(F.col("page_id").cast("string").alias("name"), "page_id", F.col("url").cast("string").alias("url"),
                        payload.alias("payload"), F.sha1(payload).alias("same"))
    first = rows.groupBy("same").agg(F.min("page_id").alias("first"))
    refers = F.when((F.octet_length("payload") >= revisit_bytes) & ~F.col("first").eqNullSafe(F.col("page_id")),
                    F.col("first").cast("string"))
    rows = rows.join(first, "same").select("name", "url", "payload", refers.alias("first"))

    def write(batches):
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, path, count = None, "", 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    path, count = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{path}", compression=None)
                deflate = zlib.compressobj(wbits=31)
                out.write(deflate.compress(record(row["name"], row["url"], row["payload"], row["first"], date))
                          + deflate.flush())
                count += 1
                if out.tell() >= archive_bytes:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})

    rows.mapInArrow(write, "path string, records long").write.parquet(f"{folder}/list")
    return pages.sparkSession.read.parquet(f"{folder}/list")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """The records of ``archives`` (path) in ``folder``, each archive read in sequence by one task.

    A revisit has no payload; its length comes from the stored HTTP header.
    """
    from pyarrow import fs

    from urllib.parse import unquote

    def page(urn: str | None) -> str | None:
        return None if urn is None else unquote(urn.removeprefix("<urn:page:").removesuffix(">"))

    def read(batches):
        store, root = fs.FileSystem.from_uri(folder)
        names = [x.split()[0] for x in RECORDS.split(", ")]
        kinds = pa.schema([(n, {"payload": pa.binary(), "payload_bytes": pa.int64()}.get(n, pa.string())) for n in names])
        rows, size = [], 0
        for path in (x for batch in batches for x in batch.column(0).to_pylist()):
            with store.open_input_stream(f"{root}/{path}", compression=None) as stream:
                for member in members(stream):
                    fields, block = parse(member)
                    http, _, body = block.partition(b"\r\n\r\n")
                    whole = fields["warc-type"] == "response"
                    found = fields["warc-payload-digest"].removeprefix("sha1:")
                    if whole and found != digest(body):
                        raise ValueError(f"a record's payload digest does not fit: {fields['warc-record-id']}")
                    length = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
                    rows.append((page(fields["warc-record-id"]) or None, fields.get("warc-target-uri"), fields["warc-type"],
                                 page(fields.get("warc-refers-to")), found, length, body if whole else None))
                    size += len(block)
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k.type) for c, k in zip(zip(*rows), kinds)], schema=kinds)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k.type) for c, k in zip(zip(*rows), kinds)], schema=kinds)

    paths = archives.select("path")
    return paths.repartition(max(1, paths.count()), "path").mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Archive a folder's ``pages`` and list the records as the archives give them back."""
    folder = f"{new_run_dir(spark, 'archives')}/warc"
    found = read_archives(write_archives(read_named(spark, path, "pages"), folder), folder)
    return found.select(F.col("page_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        F.col("refers_to").cast("long").alias("refers_to"), "url")
