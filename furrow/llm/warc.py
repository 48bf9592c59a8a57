"""Web pages in WARC archives with an index of byte ranges, and reads of chosen records through it.

Archives are written and read through ``pyarrow.fs``: a folder may lie on a disk that all executors share, or on HDFS,
S3 or Google Cloud Storage.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from base64 import b32decode, b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from furrow.llm.common import staged
from furrow.session import checkpoint_dir

INDEX = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_digest", pa.string()), ("file", pa.string()),
                   ("offset", pa.int64()), ("length", pa.int64())])
RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
# An archive is closed once it is this long, and one read covers at most READ bytes, gaps of up to GAP bytes included.
ARCHIVE, READ, GAP = 1 << 30, 8 << 20, 64 << 10
# Records name each other by the id of their page.
URN = "<urn:page:%s>"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``path``, and the path within it."""
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), schema.types)], schema=schema)


def to_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One gzip member with a response record, or with a revisit record, which has the HTTP headers but no payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if refers_to is None else http
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Date: {date}",
            f"WARC-Record-ID: {URN % ('' if page_id is None else page_id)}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}", f"WARC-Payload-Digest: sha1:{b32encode(bytes.fromhex(digest)).decode()}"]
    if url is not None:
        # Line breaks and other characters that a header can't hold are percent-encoded.
        head.append(f"WARC-Target-URI: {quote(url, safe=''.join(map(chr, range(33, 127))))}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: {URN % refers_to}", f"WARC-Profile: {REVISIT}"]
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


def from_record(member: bytes) -> tuple:
    """The fields of RECORD from one gzip member; raises if the payload doesn't match its digest."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    kind, size = fields["WARC-Type"], int(http.rpartition(b" ")[2])
    if kind == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"damaged archive: payload of {fields['WARC-Record-ID']} doesn't match its digest")
    page = lambda name: int(fields[name][10:-1]) if fields.get(name, URN % "") != URN % "" else None
    return (page("WARC-Record-ID"), fields.get("WARC-Target-URI"), kind, page("WARC-Refers-To"), digest, size,
            payload if kind == "response" else None)


def write_archives(pages: DataFrame, folder: str | None = None, min_shared: int = 1000, id_col: str = "page_id",
                   url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Write a WARC record for every row of ``pages`` and return the index of the archives (see INDEX).

    Of records with equal payloads of ``min_shared`` bytes or more, the one with the largest id holds the payload and the
    others refer to it. A null payload is written as an empty one; a null url is left out. Rows that repeat the largest
    id each hold the payload, and so does a row whose copies all lack an id. An empty table gives an empty index. Each
    task writes new files under ``folder`` (by default a new one in the shared checkpoint folder); only the files of
    tasks that finished are in the index, so a lost executor leaves at most files that nothing refers to.
    """
    spark = pages.sparkSession
    folder = folder or f"{checkpoint_dir(spark).rstrip('/')}/archives-{uuid.uuid4().hex}"
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload"),
                        F.sha1(payload).alias("digest"))
    shared = staged(rows.where(F.octet_length("payload") >= min_shared).groupBy("digest")
                    .agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
                    .select(F.col("digest").alias("shared"), "holder"))
    # Payloads move only if the shared ones are too many for Spark to broadcast; small payloads are then dealt by page.
    key = F.when(F.octet_length("payload") >= min_shared, F.col("digest")).otherwise(F.concat(F.lit("page "), F.coalesce("page_id", F.lit(0))))
    refers_to = F.when(F.col("page_id").isNull() | (F.col("page_id") < F.col("holder")), F.col("holder"))
    linked = rows.join(shared, key == F.col("shared"), "left").select("page_id", "url", "payload", "digest", refers_to.alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = file_system(folder)
        system.create_dir(root, recursive=True)
        out, name, at = None, None, 0
        for batch in batches:
            index = []
            for page_id, url, content, digest, holder in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None or at >= ARCHIVE:
                    if out is not None:
                        out.close()
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                record = to_record(page_id, url, content, digest, holder, date)
                out.write(record)
                index.append((page_id, url, digest, f"{folder}/{name}", at, len(record)))
                at += len(record)
            if index:
                yield to_batch(index, INDEX)
        if out is not None:
            out.close()

    return staged(linked.mapInArrow(write, from_arrow_schema(INDEX)))


def byte_ranges(places: Iterator[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Join records that lie close together, given in order: (file, start, end, [(offset, length), ...]) per read."""
    file, start, end, parts = None, 0, 0, []
    for name, offset, length in places:
        if parts and (name != file or offset > end + GAP or offset + length > start + READ):
            yield file, start, end, parts
            parts = []
        if not parts:
            file, start, end = name, offset, offset
        parts.append((offset, length))
        end = max(end, offset + length)
    if parts:
        yield file, start, end, parts


def read_records(index: DataFrame, payloads: bool = True) -> DataFrame:
    """The records that the rows of ``index`` point to (see RECORD), read in few byte ranges in the order of the files.

    Select the wanted rows of an index that ``write_archives`` returned. A revisit record has no payload, but its digest
    and size, and ``refers_to`` names the page that holds it. Without ``payloads`` they are checked but not returned.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = (place for batch in batches for place in zip(*(column.to_pylist() for column in batch.columns)))
        name, source = None, None
        for file, start, end, parts in byte_ranges(places):
            if file != name:
                system, path = file_system(file)
                name, source = file, system.open_input_file(path)
            data = memoryview(source.read_at(end - start, start))
            found = (from_record(data[at - start:at - start + length]) for at, length in parts)
            yield to_batch([x if payloads else (*x[:-1], None) for x in found], RECORD)

    # The index is small, so tasks are numbered by the bytes they read. Long archives are cut into stretches.
    total = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, total // (16 * READ))
    stretch = F.floor(F.col("offset") / READ)
    return (index.select("file", "offset", "length").repartition(tasks, "file", stretch).sortWithinPartitions("file", "offset")
            .mapInArrow(read, from_arrow_schema(RECORD)))
