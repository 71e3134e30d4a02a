"""Web archives without repeated payloads.

Pages become WARC records. Of records with the same long payload one stays a
response, and the others become revisit records that refer to it. Only digests
and ids are shuffled to find them. Spark's own text writer makes the archive
files, with its commit protocol and on any store; the reader goes by each
record's Content-Length, so a payload may hold any text.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm.storage import Workspace
from stationflow.session import run_dir, ship_package, table_path

#: Payloads of fewer bytes are stored again rather than referred to.
MIN_BYTES = 1000
RECORDS_PER_FILE = 5000
_END = "\r\n\r\n"
_RECORDS = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload binary"


def write_archives(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z", id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write one WARC record per page, gzipped, into the new folder ``path``.

    Of pages with equal payloads of at least ``MIN_BYTES`` bytes, the one with
    the largest id is the response, and the others revisit it. A null html is
    an empty payload, and a null URL an empty one. A page without an id is
    always a response. Other columns are not read.
    """
    text = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), r"[\r\n]", "").alias("url"), text.alias("html"))
    rows = rows.withColumns({"digest": F.sha1(F.col("html").cast("binary")), "bytes": F.octet_length("html")})
    same = rows.where(F.col("page_id").isNotNull() & (F.col("bytes") >= MIN_BYTES)).groupBy("digest")
    originals = same.agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").select("digest", "original")
    originals = Workspace(pages.sparkSession, "archives").keep(originals, "originals")
    rows = rows.join(originals, "digest", "left")
    revisit = F.coalesce(F.col("page_id") != F.col("original"), F.lit(False))
    kind, url = F.when(revisit, "revisit").otherwise("response"), F.col("url")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes"), F.lit(_END))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("html")))
    urn = lambda name: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(name).cast("string"), F.lit("")), F.lit(">"))
    refers = F.when(
        revisit,
        F.concat(
            F.lit("\r\nWARC-Refers-To: "), urn("original"), F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        ),
    ).otherwise("")
    head = [("WARC/1.1\r\nWARC-Type: ", kind), ("\r\nWARC-Record-ID: ", urn("page_id")), (f"\r\nWARC-Date: {date}\r\nWARC-Target-URI: ", url)]
    head += [("\r\nWARC-Payload-Digest: sha1:", F.col("digest")), ("", refers), ("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: ", F.octet_length(block))]
    record = F.concat(*(part for name, value in head for part in (F.lit(name), value)), F.lit(_END), block)
    rows.select(record.alias("value")).write.option("lineSep", _END).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path, compression="gzip")


def _records(file: io.BufferedIOBase) -> Iterator[dict[str, object]]:
    """The records of one archive, in order."""
    number = re.compile(r"<urn:page:(-?\d+)>")
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        head = {}
        while line := file.readline().strip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            head[name] = value
        _, _, payload = file.read(int(head["Content-Length"])).partition(_END.encode())
        ids = [int(m[1]) if (m := number.search(head.get(k, ""))) else None for k in ("WARC-Record-ID", "WARC-Refers-To")]
        digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
        yield {"page_id": ids[0], "url": head["WARC-Target-URI"], "record_type": head["WARC-Type"], "refers_to": ids[1], "payload_digest": digest, "payload": payload}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in ``path``; a revisit's payload is empty."""
    ship_package(spark)
    names = [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for record in _records(gzip.GzipFile(fileobj=io.BytesIO(content.as_py()))):
                    rows.append(record)
                    size += len(record["payload"])
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, pa.schema(names))
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, pa.schema(names))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(run, _RECORDS)


def page_archive_records(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to archives, read those back, and resolve each revisit to the response it refers to."""
    path = run_dir(spark, "page-archives")
    write_archives(spark.read.parquet(table_path(tables, "pages")), path)
    records = read_archives(spark, path)
    found = records.select("page_id", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"), "record_type", "refers_to", F.col("payload_digest").alias("stated"))
    found = Workspace(spark, "page-records").keep(found, "records")
    revisits = found.where("record_type = 'revisit'").select("page_id", "record_type", "refers_to", F.col("stated").alias("payload_digest"))
    referred = revisits.select(F.col("refers_to").alias("original")).distinct()
    originals = found.where("record_type = 'response'").join(referred, F.col("page_id") == F.col("original"), "left_semi")
    originals = originals.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest").dropDuplicates(["refers_to", "payload_digest"])
    originals = Workspace(spark, "page-originals").keep(originals, "originals")
    # An id can have several payloads, so the digest that the revisit states has to agree.
    resolved = revisits.join(originals, ["refers_to", "payload_digest"]).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    return found.where("record_type = 'response'").drop("stated").union(resolved)
