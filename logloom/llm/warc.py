"""Web archives (WARC) that are read through an index.

Writing returns an index: file, offset and length of every record with its URL
and digest.  Reading takes any rows of that index, sorts them by place and
fetches neighbouring records in one read.  A payload that occurs in several
records is stored once; the others revisit it.
"""

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.sources.tables import load_table, scratch_path

REVISIT_BYTES = 1000
READ_BYTES = 8 << 20
GAP_BYTES = 64 << 10
# A payload that very many records share is looked up in so many places.
SALTS = 16
INDEX = "file string, offset long, length long, page_id long, url string, digest string"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    name = lambda x: f"<urn:page:{'' if x is None else x}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {name(page_id)}", f"WARC-Date: {date}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=';/?:@&=+$,#%[]!*()~')}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: {name(refers_to)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _parse(record: bytes) -> tuple:
    """The fields of a record, without its URL; the digest is that of the payload as read."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda x: int(x[10:-1]) if len(x or "") > 11 else None
    said = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "revisit":
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        return number(fields["WARC-Record-ID"]), "revisit", number(fields["WARC-Refers-To"]), said, size, None
    digest = hashlib.sha1(payload).hexdigest()
    if digest != said:
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged: its payload has the digest {digest}, not {said}")
    return number(fields["WARC-Record-ID"]), "response", None, digest, len(payload), payload


def arrow_uri(folder: str) -> str:
    """The address by which Arrow knows a folder that Spark reaches at ``folder``."""
    if folder.startswith(("s3a://", "s3n://")):
        return f"s3{folder[3:]}"
    return folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"


def _open(folder: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(arrow_uri(folder))


def _write_files(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)
        # A repeated task writes a new file; the index names only those of finished tasks.
        name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:12]}.warc.gz"
        offset, file = 0, None
        for batch in batches:
            rows = []
            file = file or store.open_output_stream(f"{path}/{name}", compression=None)
            for page_id, url, html, digest, refers_to in zip(*(batch.column(i).to_pylist() for i in range(5))):
                packed = gzip.compress(_record(page_id, url, html.encode(), digest, refers_to, date), 3)
                file.write(packed)
                rows.append((name, offset, len(packed), page_id, url, digest))
                offset += len(packed)
            if rows:
                types = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["file", "offset", "length", "page_id", "url", "digest"])
        if file:
            file.close()

    return run


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html) and return the index, kept in ``<folder>/index``.

    ``folder`` is new and every executor can reach it.  Null html is an empty
    payload.  Of equal payloads of at least ``REVISIT_BYTES`` bytes, the one
    with the largest page_id is stored, and the others revisit it.
    """
    store, path = _open(folder)
    store.create_dir(path, recursive=True)
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    shared = rows.where(F.octet_length("html") >= REVISIT_BYTES).groupBy("digest").agg(F.max("page_id").alias("stored"), F.count(F.lit(1)).alias("n"))
    shared = shared.where("n > 1").select("digest", "stored", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    salted = rows.withColumn("salt", F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)).cast("int"))
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("stored")), F.col("stored"))
    records = salted.join(shared, ["digest", "salt"], "left").select("page_id", "url", "html", "digest", refers_to.alias("refers_to"))
    records.mapInArrow(_write_files(folder, datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")), INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def _read_ranges(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)

        def read(name: str, group: list[tuple[int, int, str]]) -> pa.RecordBatch:
            start = group[0][0]
            with store.open_input_file(f"{path}/{name}") as file:
                data = file.read_at(group[-1][0] + group[-1][1] - start, start)
            rows = []
            for offset, length, url in group:
                page_id, *rest = _parse(gzip.decompress(data[offset - start : offset - start + length]))
                rows.append((page_id, url, *rest))
            types = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary())
            names = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

        current, group = None, []
        for batch in batches:
            for name, offset, length, url in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if group and (name != current or offset > group[-1][0] + group[-1][1] + GAP_BYTES or offset + length - group[0][0] > READ_BYTES):
                    yield read(current, group)
                    group = []
                current = name
                group.append((offset, length, url))
        if group:
            yield read(current, group)

    return run


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that the rows of ``index`` name; revisits have a null payload."""
    places = index.select("file", "offset", "length", "url").repartition("file").sortWithinPartitions("file", "offset")
    return places.mapInArrow(_read_ranges(folder), RECORD)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as it comes back from archives in the shared work folder."""
    folder = scratch_path(spark, "warc")
    index = write_archives(load_table(spark, root, "pages"), folder)
    return read_records(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
