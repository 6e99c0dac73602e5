"""WARC archives of web pages with a two-level capture index.

Captures are sorted by URL key, the host's labels reversed and then the path, so one site's pages lie
together.  Each task writes three files: the archive, with one gzip member per record; the index, with
the captures' keys and places in compressed blocks of ``BLOCK`` lines; and the directory, with each
block's first key and place.  A lookup finds the file by the files' first keys and the block by binary
search in the directory, then reads just that block and those records.

Files carry a random name, and only those of tasks that finished are listed in the table ``parts``; what
a lost task leaves behind is never read.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.llm.common import slices

BLOCK = 500
#: Payloads below this size are stored again rather than referred to.
LEAST_SHARED = 100
_PARTS = "first_key string, name string, captures long"
_CAPTURE = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def url_key(url: Column) -> Column:
    """``com,example,www)/path?query`` for a URL; an empty key for null.  Scheme, user, port and fragment don't count."""
    bare = F.regexp_replace(F.trim(F.coalesce(url, F.lit(""))), r"^[A-Za-z][A-Za-z0-9+.\-]*://|#.*$", "")
    host = F.lower(F.regexp_replace(F.regexp_extract(bare, r"^([^/?]*)", 1), r"^.*@|:\d*$", ""))
    key = F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.regexp_extract(bare, r"^[^/?]*(.*)$", 1))
    return F.when(bare == "", "").otherwise(F.regexp_replace(key, r"\s", "%20"))


def _folder(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path.removeprefix("file:"))


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(wbits=31)
    return packer.compress(data) + packer.flush()


def _record(page: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    body = payload if refers_to is None else b""
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}",
        f"X-Payload-Length: {len(payload)}",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {len(body)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def _parsed(record: bytes) -> tuple:
    """Page, URL, type, page referred to, payload size, digest and payload of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload, kind = rest[: int(fields["Content-Length"])], fields["WARC-Type"]
    page, digest, size = int(fields["WARC-Record-ID"][10:-1]), fields["WARC-Payload-Digest"][7:], int(fields["X-Payload-Length"])
    if kind == "response" and (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
        raise ValueError(f"the payload of page {page} is damaged")
    refers = fields.get("WARC-Refers-To")
    return page, fields.get("WARC-Target-URI"), kind, refers and int(refers[10:-1]), size, digest, payload if kind == "response" else None


def _writer(path: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _folder(path)
        store.create_dir(folder, recursive=True)
        name, first_key, count = uuid.uuid4().hex, None, 0
        with (
            store.open_output_stream(f"{folder}/{name}.warc.gz", compression=None) as archive,
            store.open_output_stream(f"{folder}/{name}.cdx.gz", compression=None) as index,
            store.open_output_stream(f"{folder}/{name}.idx", compression=None) as directory,
        ):
            lines: list[str] = []
            revisit, refers_to = None, None

            def close_block() -> None:
                block, at = _member("\n".join(lines).encode()), index.tell()
                index.write(block)
                directory.write(f"{lines[0].split(' ')[0]} {at} {len(block)}\n".encode())
                lines.clear()

            for batch in batches:
                for rows in slices(batch, "html"):
                    for row in rows.to_pylist():
                        if row["refers_to"] is not None:
                            revisit, refers_to = row["page_id"], row["refers_to"]
                            continue
                        payload = (row["html"] or "").encode()
                        digest = hashlib.sha256(payload).hexdigest()
                        record = _member(_record(row["page_id"], row["url"], payload, digest, refers_to if row["page_id"] == revisit else None, date))
                        first_key = row["key"] if first_key is None else first_key
                        lines.append(f"{row['key']} {row['page_id']} {archive.tell()} {len(record)}")
                        archive.write(record)
                        count += 1
                        if len(lines) == BLOCK:
                            close_block()
            if lines:
                close_block()
        if count:
            yield pa.record_batch({"first_key": [first_key], "name": [name], "captures": [count]})

    return run


def write_captures(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Archive every page under the folder ``path``, which all executors share, with its capture index.

    ``pages`` needs ``page_id`` (unique), ``url`` and ``html``; a null ``html`` is an empty payload.  Of pages with
    equal payloads of ``LEAST_SHARED`` bytes or more, that with the smallest ``page_id`` keeps the payload and the
    others refer to it.
    """
    pages = pages.select(url_key(F.col("url")).alias("key"), "page_id", "url", "html")
    marks = pages.where(F.octet_length("html") >= LEAST_SHARED).select("key", "page_id", F.sha2("html", 256).alias("digest"))
    shared = marks.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = marks.join(shared, "digest").where("page_id <> refers_to").select("key", "page_id", "refers_to")
    # Marks of revisits travel as small rows that sort just before their page, so that the payloads are shuffled once.
    rows = pages.withColumn("refers_to", F.lit(None).cast("long")).unionByName(revisits, allowMissingColumns=True)
    # Sorted as UTF-8 bytes, the order in which keys are searched.
    ordered = rows.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id", F.desc_nulls_last("refers_to"))
    ordered.mapInArrow(_writer(path, date), _PARTS).write.parquet(f"{path}/parts")


def _reader(path: str, names: list[str], payloads: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _folder(path)
        opened: tuple = (None,)
        done: tuple = ()
        schema = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=schema)

        for batch in batches:
            found, size = [], 0
            for part, key in zip(batch.column("part").to_pylist(), batch.column("key").to_pylist(), strict=True):
                if opened[0] != part:
                    archive, index = (store.open_input_file(f"{folder}/{names[part]}.{kind}") for kind in ("warc.gz", "cdx.gz"))
                    with store.open_input_stream(f"{folder}/{names[part]}.idx", compression=None) as f:
                        directory = [line.split(b" ") for line in f.read().splitlines()]
                    opened, done = (part, archive, index, [d[0] for d in directory], directory), (None, None)
                _, archive, index, firsts, directory = opened
                wanted = key.encode()
                # A key that opens a block may also close the one before.
                for number in range(max(0, bisect_left(firsts, wanted) - 1), bisect_right(firsts, wanted)):
                    if done[0] != number:
                        _, at, length = directory[number]
                        lines = [x.split(b" ") for x in zlib.decompress(index.read_at(int(length), int(at)), 31).split(b"\n")]
                        done = (number, lines, [x[0] for x in lines])
                    _, lines, keys = done
                    for _, _, at, length in lines[bisect_left(keys, wanted) : bisect_right(keys, wanted)]:
                        row = _parsed(zlib.decompress(archive.read_at(int(length), int(at)), 31))
                        found.append(row if payloads else (*row[:-1], None))
                        size += len(row[-1] or b"") if payloads else 0
                        if size > 8 << 20 or len(found) == 10_000:
                            yield table(found)
                            found, size = [], 0
            if found:
                yield table(found)

    return run


def lookup(spark: SparkSession, path: str, urls: DataFrame, column: str = "url", payloads: bool = True) -> DataFrame:
    """All captures of the given URLs, read from the archives under ``path``.

    Returns ``page_id``, ``url``, ``record_type`` (``response`` or ``revisit``), ``refers_to`` (of revisits),
    ``payload_bytes`` and ``payload_digest`` (SHA-256 in hex, both of the full payload) and ``payload`` (null for revisits,
    or for all without ``payloads``).  A null URL finds the captures without one.
    """
    # One row per archive file, however many captures it holds.
    parts = sorted((r["first_key"].encode(), r["name"]) for r in spark.read.schema(_PARTS).parquet(f"{path}/parts").collect())
    firsts, names = [p[0] for p in parts], [p[1] for p in parts]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key in batch.column("key").to_pylist():
                wanted = key.encode()
                rows += [(p, key) for p in range(max(0, bisect_left(firsts, wanted) - 1), bisect_right(firsts, wanted))]
            yield pa.record_batch({"part": pa.array([r[0] for r in rows], pa.int32()), "key": pa.array([r[1] for r in rows], pa.string())})

    keys = urls.select(url_key(F.col(column)).alias("key")).distinct()
    routed = keys.mapInArrow(route, "part int, key string").repartition(max(1, len(parts)), "part").sortWithinPartitions("part", "key")
    return routed.mapInArrow(_reader(path, names, payloads), _CAPTURE)
