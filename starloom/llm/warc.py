"""Web archives: writing pages as WARC files and reading them back.

Pages are dealt into ranges of ids with about equally many bytes. Each range is sorted and written by one task,
which starts another file whenever the compressed size reaches a limit. Headers, record ids and digests follow from
the pages alone, so the same pages always give the same files. A page whose content an earlier one has is stored as
a short revisit record that names it.

Tasks write under temporary names that no other attempt uses. Spark keeps the file list of one successful attempt for
each task; these files then get their final names, and last the list itself is published as the manifest. Readers
open only files that the manifest names, so a stopped or repeated task leaves nothing that they would see.
"""

from __future__ import annotations

import base64
import gzip
import math
import re
import uuid
from collections.abc import Callable, Iterator
from hashlib import sha1

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.session import fresh_path, work_dir
from starloom.sources import runs

#: Compressed bytes of a file, and the number of parts of the id range whose bytes are counted.
FILE_BYTES, BUCKETS = 1 << 30, 1 << 14
#: Ranges number about the square root of the pages' size in these units.
RANGE_UNIT = 1 << 18
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary"
MANIFEST_COLUMNS = "name string, written_as string, records long, bytes long, sha1 string"


def digest_text(data: bytes) -> str:
    """The SHA-1 of ``data`` in upper-case base 32, as archives write it."""
    return base64.b32encode(sha1(data).digest()).decode()


def record_id(page_id: int | None, url: str | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url}')}>"


def _record(fields: dict[str, object], block: bytes) -> bytes:
    """One record as a gzip member of its own."""
    fields = fields | {"WARC-Block-Digest": f"sha1:{digest_text(block)}", "Content-Length": len(block)}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", mtime=0)


def page_record(page: dict, first: dict | None, date: str) -> bytes:
    """A response record, or a revisit record without the content if that is the content of the page ``first``."""
    payload, repeats = page["payload"], first is not None
    url = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", page["url"] or "") or None
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    return _record({
        "WARC-Type": "revisit" if repeats else "response",
        "WARC-Record-ID": record_id(page["id"], page["url"]), "WARC-Date": date, "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest_text(payload)}",
        "WARC-Profile": REVISIT if repeats else None,
        "WARC-Refers-To": record_id(first["id"], first["url"]) if repeats else None,
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page["id"], "Refers-To-Page-ID": first["id"] if repeats else None,
    }, head if repeats else head + payload)


def _ranges(pages: DataFrame) -> tuple[DataFrame, Column, int]:
    """A table of id buckets with the ranges that each belongs to, a page's bucket, and the number of ranges.

    Ids are counted in buckets of equal width. A bucket with more bytes than a range is split by url and content.
    """
    low, high, total = pages.agg(F.min("id"), F.max("id"), F.coalesce(F.sum("size"), F.lit(0))).first()
    width = ((high or 0) - (low or 0)) // BUCKETS + 1
    bucket = F.coalesce(F.floor((F.col("id").cast("double") - float(low or 0)) / width), F.lit(-1))
    ranges = math.isqrt(total // RANGE_UNIT) + 1
    share = total / ranges + 1
    before = F.sum("size").over(Window.orderBy("bucket")) - F.col("size")
    return pages.groupBy(bucket.alias("bucket")).agg(F.sum("size").alias("size")).select(
        "bucket", F.floor(before / share).alias("from"), F.ceil(F.col("size") / share).alias("parts")
    ), bucket, ranges


def write_warc(
    pages: DataFrame, folder: str, min_bytes: int = 0, file_bytes: int = FILE_BYTES, date: str = "2000-01-01T00:00:00Z",
    id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
) -> DataFrame:
    """Write every page as a record below the new ``folder``; return the manifest.

    Of pages with equal content of at least ``min_bytes`` bytes, the one with the smallest id is stored in full. Null
    content is empty. Control characters and spaces in a URL are percent-encoded, and without a URL a record has none.
    ``date`` is the date of all records. The folder must be on storage that pyarrow can write and all tasks reach.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("payload")).select(
        "*", F.sha2("payload", 256).alias("digest"), (F.octet_length("payload") + 1).cast("long").alias("size")
    )
    work_dir(spark)
    brief = rows.drop("payload").checkpoint()
    first = F.min(F.struct(F.col("id").isNull().alias("without"), "id", "url"))
    repeated = brief.where(F.col("size") > min_bytes).groupBy("digest").agg(first.alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    repeats = brief.join(repeated, "digest").where("NOT first.id <=> id").select("id", "url", "digest", "first").distinct()
    buckets, bucket, ranges = _ranges(brief)
    # What a page repeats travels as a row of its own just before it, so the content moves only once.
    dealt = rows.drop("size").unionByName(repeats, allowMissingColumns=True).withColumn("bucket", bucket).join(
        F.broadcast(buckets), "bucket"  # at most one row for each part of the id range
    ).withColumn("range", F.col("from") + F.pmod(F.xxhash64("url", "digest"), "parts"))
    ordered = dealt.repartition(ranges, "range").sortWithinPartitions("range", "id", "url", "digest", F.col("payload").isNotNull())
    attempts = f"{folder.rstrip('/')}/_attempts"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(attempts)
        own = f"{root}/{uuid.uuid4().hex}"
        store.create_dir(own)
        file, at, first, repeating = None, None, None, None
        for batch in batches:
            for page in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                key = (page["id"], page["url"], page["digest"])
                if page["payload"] is None:
                    first, repeating = page["first"], key
                    continue
                record = page_record(page, first if repeating == key else None, date)
                if file and (page["range"] != at or file.size + len(record) > file_bytes):
                    yield file.close()
                    file = _File(store, own, at, file.number + 1, date) if page["range"] == at else None
                if not file:
                    at = page["range"]
                    file = _File(store, own, at, 0, date)
                file.add(record)
        if file:
            yield file.close()

    written = f"{attempts}/manifest-{uuid.uuid4().hex}"
    ordered.select("range", "id", "url", "digest", "payload", "first").mapInArrow(write, MANIFEST_COLUMNS).write.parquet(written)
    _move_files(spark.read.parquet(written), folder)
    runs.publish_once(spark, written, manifest_path(folder))
    return spark.read.parquet(manifest_path(folder))


class _File:
    """An archive file being written, which starts with a record about itself."""

    def __init__(self, store: fs.FileSystem, folder: str, range_: int, number: int, date: str):
        self.name, self.number = f"pages-{range_:07d}-{number:04d}.warc.gz", number
        self.path = f"{folder}/{self.name}"
        self.stream, self.size, self.records, self.sha1 = store.open_output_stream(self.path, compression=None), 0, -1, sha1()
        self.add(_record({
            "WARC-Type": "warcinfo", "WARC-Record-ID": record_id(None, self.name), "WARC-Date": date,
            "WARC-Filename": self.name, "Content-Type": "application/warc-fields",
        }, b"software: starloom\r\nformat: WARC File Format 1.1\r\n"))

    def add(self, record: bytes) -> None:
        self.stream.write(record)
        self.sha1.update(record)
        self.size += len(record)
        self.records += 1

    def close(self) -> pa.RecordBatch:
        self.stream.close()
        values = (self.name, self.path, self.records, self.size, self.sha1.hexdigest())
        names = ("name", "written_as", "records", "bytes", "sha1")
        return pa.RecordBatch.from_pydict({k: [v] for k, v in zip(names, values, strict=True)})


def manifest_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/manifest.parquet"


def _each_file(files: DataFrame, work: Callable[[fs.FileSystem, str, dict], Iterator[pa.RecordBatch]], folder: str, schema: str) -> DataFrame:
    """Apply ``work`` to every listed file, in about as many tasks as there are files."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for file in batch.to_pylist():
                yield from work(store, root, file)

    return files.repartition(files.count() or 1, "name").mapInArrow(run, schema)


def _move_files(files: DataFrame, folder: str) -> None:
    def move(store: fs.FileSystem, root: str, file: dict) -> Iterator[pa.RecordBatch]:
        # A task that runs again finds the files that it has already moved.
        if store.get_file_info(file["written_as"]).type != fs.FileType.NotFound:
            store.move(file["written_as"], f"{root}/{file['name']}")
        yield pa.RecordBatch.from_pydict({"moved": [1]})

    _each_file(files, move, folder.rstrip("/"), "moved long").agg(F.sum("moved")).first()


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Every page record of the archives in ``folder``; a revisit has the digest and size, but no content.

    Fails if the content of a record doesn't have the digest that its header states.
    """

    def read(store: fs.FileSystem, root: str, file: dict) -> Iterator[pa.RecordBatch]:
        with store.open_input_stream(f"{root}/{file['name']}", compression=None) as stream:
            held, size = [], 0
            for record in read_records(stream):
                held.append(record)
                size += len(record["payload"] or b"")
                if size > 1 << 23 or len(held) >= 10_000:
                    yield _as_batch(held)
                    held, size = [], 0
            yield _as_batch(held)

    return _each_file(spark.read.parquet(manifest_path(folder)), read, folder.rstrip("/"), RECORD)


def _as_batch(records: list[dict]) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    columns = [c.split() for c in RECORD.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[name] for r in records], kinds[kind]) for name, kind in columns], names=[c[0] for c in columns])


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if line)


def read_records(stream) -> Iterator[dict]:
    """The page records of one archive file, in order."""
    with gzip.GzipFile(fileobj=stream) as data:
        while line := data.readline():
            head = [line]
            while (line := data.readline()) != b"\r\n":
                head.append(line)
            fields = _fields(b"".join(head))
            block = data.read(int(fields["Content-Length"]))
            data.read(4)
            if fields["WARC-Type"] not in ("response", "revisit"):
                continue
            http, _, payload = block.partition(b"\r\n\r\n")
            digest, whole = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "response"
            if whole and digest_text(payload) != digest:
                raise ValueError(f"damaged content in record {fields['WARC-Record-ID']}")
            ids = [int(fields[f]) if f in fields else None for f in ("Page-ID", "Refers-To-Page-ID")]
            yield {
                "page_id": ids[0], "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"], "payload_digest": digest,
                "payload_bytes": int(_fields(http)["Content-Length"]), "refers_to": ids[1], "payload": payload if whole else None,
            }


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages and list the records that the archives hold."""
    folder = fresh_path(spark, "archive")
    write_warc(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)
    return read_warc(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
