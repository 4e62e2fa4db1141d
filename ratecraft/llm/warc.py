"""WARC archives: write pages, read them back, salvage damaged files.

Every record is a gzip member of its own. The reader checks each member and
record; after a failed check it searches for the next valid member or version
line, goes on from there, and reports the skipped bytes as a gap. The same holds
for the records inside a member, whose rows all have the member's place.

Pages with a null html have an empty payload, those with a null url no target.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.text import stored
from ratecraft.session import scratch_path

REVISIT_BYTES = 100          # smaller payloads are always stored
RECORDS_PER_FILE = 1000      # a reading task holds one file in memory
MEMBER, VERSION = b"\x1f\x8b\x08", b"WARC/1."
START = re.compile(re.escape(MEMBER) + b"|" + re.escape(VERSION))
INNER_START = re.compile(re.escape(VERSION))
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
RECORD = ("file string, offset long, length long, error string, record_type string, record_id string, "
          "refers_to string, target_uri string, payload binary, payload_bytes long, payload_digest string")


def record(page: int, url: str | None, html: str | None, digest: str, first: int | None) -> bytes:
    """One response record, or a revisit of page ``first`` without the payload."""
    body = (html or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n".encode()
    block = http if first is not None else http + body
    fields = {"WARC-Type": "response" if first is None else "revisit", "WARC-Record-ID": f"<urn:page:{page}>",
              "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Payload-Digest": f"sha256:{digest}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    if url:
        fields["WARC-Target-URI"] = re.sub(r"[\r\n]+", " ", url)
    if first is not None:
        fields["WARC-Refers-To"] = f"<urn:page:{first}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _members(batches):
    for batch in batches:
        out = []
        for page, url, html, digest, first in zip(*(c.to_pylist() for c in batch.columns)):
            member = gzip.compress(record(page, url, html, digest, first), 6, mtime=0)
            # The text writer ends each row with one zero byte. That is the last byte of the
            # member's length field, or, beyond 16 MB, of an empty member after it.
            out.append((member if member[-1] == 0 else member + EMPTY_MEMBER)[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["member"])


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a record per page; repeats of a payload revisit its smallest page_id."""
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html",
                         F.sha2(F.coalesce("html", F.lit("")).cast("binary"), 256).alias("digest"))
    first = stored(pages.filter(F.octet_length("html") >= REVISIT_BYTES).groupBy("digest")
                   .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
                   .filter("n > 1").select("digest", "first"), "repeated-payloads")
    (pages.join(first, "digest", "left")
     .select("page_id", "url", "html", "digest", F.expr("if(first = page_id, null, first)"))
     .mapInArrow(_members, "member binary").select(F.col("member").cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _inflate(data: bytes, at: int) -> tuple[bytes, int]:
    """Content and end of the gzip member at ``at``; zlib.error if it is damaged."""
    stream, out, view = zlib.decompressobj(31), [], memoryview(data)
    while not stream.eof:
        if at >= len(data):
            raise zlib.error("the member is cut off")
        part = view[at:at + 65536]
        out.append(stream.decompress(part))
        at += len(part)
    return b"".join(out), at - len(stream.unused_data)


def _parse(data: bytes, at: int) -> tuple[dict, bytes, int]:
    """Fields, block and end of the record at ``at``; ValueError if a check fails."""
    if data[at:at + len(VERSION)] != VERSION:
        raise ValueError("no version line")
    head = data.find(b"\r\n\r\n", at)
    if head < 0:
        raise ValueError("no end of the header")
    fields = {k.strip().lower(): v.strip() for k, _, v in
              (x.partition(":") for x in data[at:head].decode("utf-8", "replace").split("\r\n")[1:])}
    if not fields.get("content-length", "").isdigit():
        raise ValueError("no content length")
    end = head + 4 + int(fields["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        raise ValueError("wrong content length")
    return fields, data[head + 4:end], end + 4


def _content(fields: dict, block: bytes) -> tuple:
    """Payload, its full length and digest; ValueError if the digest is wrong."""
    kind, digest, payload = fields.get("warc-type"), fields.get("warc-payload-digest", ""), block
    n = None
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        if size := re.search(rb"(?im)^content-length: *(\d+)", head):
            n = int(size[1])
    if kind == "revisit":
        return None, n, digest.removeprefix("sha256:")
    found = hashlib.sha256(payload).hexdigest()
    if digest.startswith("sha256:") and digest != f"sha256:{found}":
        raise ValueError("wrong payload digest")
    return payload, len(payload), found


def salvage(data: bytes, start: re.Pattern = START):
    """Yield (offset, length, error, fields, content) for records and gaps, in order."""
    at, gap, why = 0, None, ""
    while at < len(data):
        try:
            if start is START and data.startswith(MEMBER, at):
                plain, end = _inflate(data, at)
                parts = [(error and f"{error} (bytes {a} to {a + n} of the member's content)", fields, content)
                         for a, n, error, fields, content in salvage(plain, INNER_START)]
            else:
                fields, block, end = _parse(data, at)
                parts = [(None, fields, _content(fields, block))]
        except (ValueError, zlib.error) as e:
            gap, why = (at, str(e)) if gap is None else (gap, why)
            following = start.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield gap, at - gap, why, {}, (None, None, None)
            gap = None
        for error, fields, content in parts:
            yield at, end - at, error, fields, content
        at = end
    if gap is not None:
        yield gap, len(data) - gap, why, {}, (None, None, None)


def _records(batches):
    for batch in batches:
        for file, data in zip(batch.column(0).to_pylist(), batch.column(1)):
            rows, size = [], 0
            for at, n, error, f, (payload, length, digest) in salvage(data.as_py()):
                rows.append((file, at, n, error, f.get("warc-type"), f.get("warc-record-id"),
                             f.get("warc-refers-to"), f.get("warc-target-uri"), payload, length, digest))
                size += len(payload or b"")
                if size > 1 << 23:
                    yield _batch(rows)
                    rows, size = [], 0
            yield _batch(rows)


def _batch(rows):
    long, text = pa.int64(), pa.string()
    kinds = [text, long, long, text, text, text, text, text, pa.binary(), long, text]
    names = [x.split()[0] for x in RECORD.split(", ")]
    columns = list(zip(*rows)) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)


def read_archives(spark, path: str) -> DataFrame:
    """Records of all archives under ``path``; rows with an ``error`` are skipped gaps."""
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_records, RECORD)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write the pages to archives, read them back and digest every page's record."""
    path = scratch_path(pages.sparkSession, "warc")
    write_archives(pages, path)
    page = r"<urn:page:(-?\d+)>"
    return read_archives(pages.sparkSession, path).filter("error is null").select(
        F.regexp_extract("record_id", page, 1).cast("long").alias("page_id"), "payload_bytes",
        "payload_digest", "record_type",
        F.expr("try_cast(regexp_extract(refers_to, '<urn:page:(-?[0-9]+)>', 1) as long)").alias("refers_to"))
