"""Web archives: one gzip member per WARC record, written and read one record at a time.

The first page with a given payload is a response record; later ones are revisit records that
refer to it and hold only the HTTP header. Archives go to any folder that all machines reach,
through pyarrow's file systems (local, HDFS, object stores). A writing task gives its files names of
its own, and only files listed in the returned table count, so a repeated task leaves no trace in
the result.
"""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcube.session import new_run_dir

from .storage import stored, table

MAX_ARCHIVE_BYTES = 1 << 30
CHUNK = 1 << 20
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"
_ID = "<urn:page:{}>"


def digest(data: bytes) -> str:
    """SHA-1 in bare upper-case base32."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _payload(html: str | None) -> bytes:
    return (html or "").encode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>" if page_id is None else _ID.format(page_id), "WARC-Date": date,
        # an address may hold anything; line breaks would end the field
        "WARC-Target-URI": None if url is None else url.replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}", "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is None:
        block += payload
    else:
        fields |= {"WARC-Refers-To": _ID.format(refers_to),
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    fields |= {"WARC-Block-Digest": f"sha1:{digest(block)}", "Content-Length": len(block)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    pack = zlib.compressobj(wbits=31)
    return pack.compress(head.encode()) + pack.compress(block + b"\r\n\r\n") + pack.flush()


def _writer(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        out, name, records = None, "", 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    name, records = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                out.write(record(row["page_id"], row["url"], _payload(row["html"]), row["refers_to"], date))
                records += 1
                if out.tell() >= MAX_ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pylist([{"file": name, "records": records}])
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist([{"file": name, "records": records}])
    return run


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id, url, html``); returns ``file, records``.

    Of records with equal payloads of at least ``min_revisit_bytes``, the one with the smallest
    page id is a response and the others revisit it. A null html is an empty payload; a null url
    leaves the field out. Rows with the smallest id of their payload are all responses, should ids
    repeat. Rows without a page id are responses that nothing refers to. Other columns are ignored.
    """
    fs.FileSystem.from_uri(folder)[0].create_dir(fs.FileSystem.from_uri(folder)[1], recursive=True)
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html",
                         F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("sha1"))
    digests = stored(pages.select("page_id", "sha1", F.octet_length(F.coalesce("html", F.lit(""))).alias("n_bytes")),
                     "digests")
    firsts = digests.where(F.col("n_bytes") >= min_revisit_bytes).groupBy("sha1").agg(
        F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = digests.join(firsts, "sha1").where("page_id <> refers_to").select("page_id", "sha1", "refers_to").distinct()
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return stored(pages.join(revisits, ["page_id", "sha1"], "left").select("page_id", "url", "html", "refers_to")
                  .mapInArrow(_writer(folder, now), "file string, records long"), "archives")


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an open archive, holding one record at a time.

    Raises ``ValueError`` for a cut-off record, a wrong length or a wrong digest.
    """
    rest = b""
    while True:
        rest = rest or stream.read(CHUNK)
        if not rest:
            return
        member, data = zlib.decompressobj(wbits=31), io.BytesIO()
        while not member.eof:
            if not rest and not (rest := stream.read(CHUNK)):
                raise ValueError("the archive ends within a record")
            data.write(member.decompress(rest))
            rest = member.unused_data
        head, _, body = data.getvalue().partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields["Content-Length"])
        block, end = body[:length], body[length:]
        if not version.startswith("WARC/") or len(block) != length or end != b"\r\n\r\n":
            raise ValueError(f"record {fields.get('WARC-Record-ID')} isn't framed by its length")
        if fields["WARC-Block-Digest"] != f"sha1:{digest(block)}":
            raise ValueError(f"record {fields['WARC-Record-ID']} has another digest than its block")
        yield fields, block


def _page_of(field: str | None) -> int | None:
    start, end = _ID.split("{}")
    return int(field.removeprefix(start).removesuffix(end)) if field and field.startswith(start) else None


def _reader(folder: str, payloads: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            *([("payload", pa.binary())] if payloads else [])])
        for batch in batches:
            for name in batch["file"].to_pylist():
                with system.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    rows, size = [], 0
                    for fields, block in read_records(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        http = dict(line.split(b": ", 1) for line in http.split(b"\r\n")[1:])
                        kind, sha1 = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        if kind == "response" and sha1 != digest(payload):
                            raise ValueError(f"record {fields['WARC-Record-ID']} has another digest than its payload")
                        url = fields.get("WARC-Target-URI")
                        rows.append({
                            "page_id": _page_of(fields["WARC-Record-ID"]),
                            "url": url and url.replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%"),
                            "record_type": kind, "refers_to": _page_of(fields.get("WARC-Refers-To")),
                            "payload_bytes": int(http[b"Content-Length"]), "payload_digest": sha1,
                            **({"payload": payload if kind == "response" else None} if payloads else {})})
                        size += len(payload) if payloads else 100
                        if size > CHUNK:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)
    return run


def read_archives(archives: DataFrame, folder: str, payloads: bool = False) -> DataFrame:
    """Read the records of the archives that ``write_archives`` returned, checking every digest.

    One row per record; with ``payloads`` also the payload of each response. Payload length and
    digest of a revisit are those of the full payload it stands for.
    """
    n = max(1, archives.count())
    return archives.select("file").repartition(n, "file").mapInArrow(
        _reader(folder, payloads), RECORD + (", payload binary" if payloads else ""))


def page_archives(spark: SparkSession, base: str) -> DataFrame:
    """Write the ``pages`` table to web archives in the shared folder and read them back."""
    folder = f"{new_run_dir(spark, 'warc')}/archives"
    return read_archives(write_archives(table(spark, base, "pages"), folder), folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
