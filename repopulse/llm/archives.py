"""Web archives: write pages as compressed WARC records, and read archives back even where they are damaged.

Pages with equal payloads are stored once; the others become revisit records.  The
reader checks every record.  After a failed check it looks for the next place where
a valid record starts, goes on from there and reports the bytes in between.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.session import checkpoint_root, table_path, work_folder

#: Equal payloads from this size on are stored once.
LEAST_REVISIT_BYTES = 1000
RECORDS_PER_FILE = 5000

_MEMBER = b"\x1f\x8b\x08"
_VERSION = b"WARC/1."
_VERSION_START = re.compile(re.escape(_VERSION))
_ANY_START = re.compile(re.escape(_MEMBER) + b"|" + re.escape(_VERSION))
_EMPTY_MEMBER = zlib.compress(b"", wbits=31)
READ_SCHEMA = (
    "file string, offset long, length long, problem string, record_id string, record_type string, "
    "refers_to string, target string, payload_digest string, payload_bytes long, payload binary"
)


def mark_revisits(pages: DataFrame) -> DataFrame:
    """Add `payload_digest`, `payload_bytes` and `refers_to`, the page that holds an equal payload.

    Of equal payloads of at least LEAST_REVISIT_BYTES the page with the largest id
    holds it; `refers_to` is null for that page and for all smaller payloads.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("payload_digest"), F.octet_length(html).cast("long").alias("payload_bytes"))
    held = (
        pages.where(F.col("payload_bytes") >= LEAST_REVISIT_BYTES)
        .groupBy("payload_digest")
        .agg(F.max("page_id").alias("holder"), F.min("page_id").alias("least"))
        .where("holder > least")
        .drop("least")
    )
    refers = F.when(F.col("holder") != F.col("page_id"), F.col("holder"))
    return pages.join(held, "payload_digest", "left").withColumn("refers_to", refers).drop("holder")


def _record(page: dict, date: str) -> bytes:
    revisit = page["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}\r\n\r\n"
    block = http.encode() + (b"" if revisit else page["html"].encode())
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{page['page_id']}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {re.sub(r'[\x00-\x20]+', '%20', page['url'] or 'about:blank')}",
        f"WARC-Payload-Digest: sha1:{page['payload_digest']}",
        f"WARC-Block-Digest: sha1:{hashlib.sha1(block).hexdigest()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        lines[3:3] = [f"WARC-Refers-To: <urn:page:{page['refers_to']}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write one compressed record per page, in as many archive files as needed.

    Takes `page_id`, `url` and `html`; a null page is empty.  Spark's text writer
    stores the records, so any file system of the cluster will do.  It ends each row
    with a separator: here a zero byte, which is the last byte of every member.
    """
    date = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                members = [zlib.compress(_record(page, date), wbits=31) for page in batch.slice(at, 200).to_pylist()]
                members = [m if m[-1] == 0 else m + _EMPTY_MEMBER for m in members]
                yield pa.RecordBatch.from_arrays([pa.array([m[:-1] for m in members], pa.binary())], ["value"])

    records = mark_revisits(pages).mapInArrow(compress, "value binary")
    writer = records.select(F.col("value").cast("string")).write.mode("append")
    writer.option("lineSep", "\0").option("maxRecordsPerFile", records_per_file).text(folder)


def _parse(data: bytes, at: int) -> tuple[dict, int]:
    """The record that starts at a place of uncompressed `data`, and where it ends; ValueError if it fails a check."""
    head_end = data.find(b"\r\n\r\n", at) if data.startswith(_VERSION, at) else -1
    if head_end < 0:
        raise ValueError("no record header")
    lines = data[at:head_end].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("no length")
    start = head_end + 4
    end = start + int(fields["content-length"])
    block = data[start:end]
    if data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("wrong length")
    digest = fields.get("warc-block-digest", "")
    if digest.startswith("sha1:") and digest[5:] != hashlib.sha1(block).hexdigest():
        raise ValueError("wrong block digest")
    http, _, payload = block.partition(b"\r\n\r\n")
    size = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", http)
    kind = fields.get("warc-type")
    if kind == "response" and fields.get("warc-payload-digest", "").startswith("sha1:"):
        if fields["warc-payload-digest"][5:] != hashlib.sha1(payload).hexdigest():
            raise ValueError("wrong payload digest")
    record = {
        "record_id": fields.get("warc-record-id", "").strip("<>"),
        "record_type": kind,
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "target": fields.get("warc-target-uri"),
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
        "payload_bytes": int(size[1]) if size and kind == "revisit" else len(payload),
        "payload": payload,
    }
    return record, end + 4


def _unpack(data: bytes, at: int) -> tuple[bytes, int]:
    """The text of the compressed member that starts at a place, and where the member ends."""
    member, text, step = zlib.decompressobj(wbits=31), [], at
    while not member.eof:  # in steps, so that a member is not followed by a copy of all that comes after it
        if step >= len(data):
            raise ValueError("cut off")
        text.append(member.decompress(data[step : step + 65536]))
        step += 65536
    return b"".join(text), min(step, len(data)) - len(member.unused_data)


def _plain_rows_at(data: bytes, at: int) -> tuple[Iterable[dict], int]:
    """The row for the uncompressed record that starts at a place, and where it ends."""
    record, end = _parse(data, at)
    return [{"offset": at, "length": end - at, **record}], end


def _rows_at(data: bytes, at: int) -> tuple[Iterable[dict], int]:
    """The rows for what starts at a place of an archive, compressed or not, and where it ends."""
    if not data.startswith(_MEMBER, at):
        return _plain_rows_at(data, at)
    text, end = _unpack(data, at)
    rows = _scan(text, _plain_rows_at, _VERSION_START)
    first = next(rows, None)
    if first and first["length"] == len(text) and "problem" in first:
        raise ValueError(first["problem"])
    place = {"offset": at, "length": end - at}
    return (row | place for row in chain([first] if first else [], rows)), end


def _scan(data: bytes, rows_at: Callable, starts: re.Pattern) -> Iterator[dict]:
    """All rows of `data`; after a failed check, goes on from the next of the `starts` that holds a valid record."""
    at, gap, problem = 0, None, ""
    while at < len(data):
        try:
            rows, end = rows_at(data, at)
        except (ValueError, zlib.error) as error:
            if gap is None:
                gap, problem = at, str(error)
            following = starts.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield {"offset": gap, "length": at - gap, "problem": problem}
            gap = None
        yield from rows
        at = end
    if gap is not None:
        yield {"offset": gap, "length": len(data) - gap, "problem": problem}


def salvage(data: bytes) -> Iterator[dict]:
    """All valid records of an archive, and a row with `problem` for each gap between them.

    A compressed member may hold any number of records.  They, and gaps between them,
    have the place of the member, as nothing in it can be reached without the rest.
    """
    return _scan(data, _rows_at, _ANY_START)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all archives in a folder; rows with a `problem` are gaps that hold no valid record.

    Each archive is read by one task, so files should stay well below a task's
    memory, as those of `write_archives` do.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"]):
                rows: list[dict] = []
                for row in salvage(content.as_py()):
                    rows.append({"file": file.as_py(), **row})
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    text, number = pa.string(), pa.int64()
    kinds = {"offset": number, "length": number, "payload_bytes": number, "payload": pa.binary()}
    schema = pa.schema([(part.split()[0], kinds.get(part.split()[0], text)) for part in READ_SCHEMA.split(", ")])
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(read, READ_SCHEMA)


def run_page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list what each page's record says."""
    checkpoint_root(spark)
    folder = work_folder(spark, "archives")
    write_archives(spark.read.parquet(table_path(tables_dir, "pages")), folder)
    page = lambda column: F.regexp_extract(column, "^urn:page:(-?[0-9]+)$", 1).try_cast("long")
    records = read_archives(spark, folder).where("problem is null")
    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
