"""Archives: exact round trip, revisits, and reading a selection."""

import gzip
import hashlib
import os

from logloom.llm import warc


def test_round_trip_and_revisits(spark, workdir):
    long = "é\r\n\r\nWARC/1.1 " * 200
    pages = [(1, "http://a/ b\r\nX: y", long), (2, None, long), (3, "u", "short"), (4, "u", "short"), (5, "v", None), (6, "v", ""), (7, "w", long + "!"), (None, "n", long)]
    frame = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string").repartition(3)
    folder = f"{workdir}/archives"
    index = warc.write_archives(frame, folder)
    rows = {r.page_id: r for r in warc.read_records(index, folder).collect()}
    assert len(rows) == len(pages)
    for page_id, url, html in pages:
        data, row = (html or "").encode(), rows[page_id]
        assert (row.url, row.payload_bytes, row.payload_digest) == (url, len(data), hashlib.sha1(data).hexdigest())
        revisit = page_id in (1, None)
        assert (row.record_type, row.refers_to) == (("revisit", 2) if revisit else ("response", None))
        assert row.payload is None if revisit else bytes(row.payload) == data
    assert [r.page_id for r in warc.read_records(index.where("page_id = 7"), folder).collect()] == [7]
    packed = b"".join(gzip.open(os.path.join(folder, f)).read() for f in os.listdir(folder) if f.endswith(".warc.gz"))
    assert packed.count(b"WARC-Record-ID") == len(pages)


def test_empty_table(spark, workdir):
    folder = f"{workdir}/none"
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_records(warc.write_archives(none, folder), folder).count() == 0


def test_addresses_for_arrow():
    assert warc.arrow_uri("s3a://bucket/a s3a://b") == "s3://bucket/a s3a://b"
    assert warc.arrow_uri("hdfs://host/a") == "hdfs://host/a" and warc.arrow_uri("file:/a") == "file:/a"
    assert warc.arrow_uri("/a/b") == "file:///a/b"
