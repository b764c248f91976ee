"""Deduplicated WARC archives: equal payloads are stored once and revisited elsewhere.

Only headers travel by payload digest; a widespread payload therefore never gathers in one task.
Archives are written with Spark's text writer, one record per line and the record end as line
separator, so they go to any file system Spark can write to.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.session import work_path

SMALLEST_SHARED = 100       # bytes; smaller payloads are always stored in full
RECORDS_PER_FILE = 20_000

_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
_READ = ("record_id long, target_uri string, record_type string, payload_digest string, payload_bytes long, "
         "refers_to long, payload string")


def resolve_payloads(payloads: DataFrame, smallest: int = SMALLEST_SHARED) -> DataFrame:
    """For each record whose payload an earlier record has: record_id and refers_to.

    ``payloads`` has record_id and payload.  The record with the smallest id of each digest is the
    original; payloads under ``smallest`` bytes have none."""
    headers = (payloads.where(F.octet_length("payload") >= smallest)
               .select("record_id", F.sha2("payload", 256).alias("digest")))
    originals = (headers.groupBy("digest").agg(F.min("record_id").alias("refers_to"), F.count("*").alias("n"))
                 .where("n > 1").drop("n"))
    return headers.join(originals, "digest").where("record_id <> refers_to").select("record_id", "refers_to").distinct()


def write_archives(records: DataFrame, path: str, smallest: int = SMALLEST_SHARED) -> None:
    """Write one WARC record per row of (record_id, target_uri, payload) as gzip files under ``path``.

    A null payload is an empty one.  A null address becomes the record's own URN; control characters
    and spaces in addresses are percent-encoded, as they would break the header.  Other columns are
    ignored.  An empty table writes an archive without records."""
    pages = records.select(F.col("record_id").cast("long"), "target_uri", F.coalesce("payload", F.lit("")).alias("payload"))
    revisits = resolve_payloads(pages, smallest)
    urn = F.concat(F.lit("urn:record:"), F.col("record_id"))
    address = F.coalesce(F.regexp_replace("target_uri", r"[\x00-\x20\x7f]", "%20"), urn)
    size, revisit = F.octet_length("payload").cast("string"), F.col("refers_to").isNotNull()
    http = F.concat(F.lit(_HTTP), size, F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <"), urn, F.lit(">\r\nWARC-Target-URI: "), address,
        F.lit("\r\nWARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Payload-Digest: sha256:"), F.sha2("payload", 256),
        F.when(revisit, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <urn:record:"),
            F.col("refers_to"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit("\r\n\r\n"))
    (pages.join(revisits, "record_id", "left").select(F.concat(header, block).alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    found = {}
    while (line := stream.readline()).strip():
        name, _, value = line.decode("utf-8").partition(":")
        found[name.lower()] = value.strip()
    return found


def parse_records(stream: io.BufferedIOBase, payloads: bool) -> Iterator[tuple]:
    """The records of one uncompressed archive, by the lengths that their headers state."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no WARC record where one should start: {version[:40]!r}")
        warc = _headers(stream)
        block = io.BytesIO(stream.read(int(warc["content-length"])))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {warc['warc-record-id']} does not end where its length says")
        block.readline()
        size = int(_headers(block)["content-length"])
        digest = warc["warc-payload-digest"].removeprefix("sha256:")
        number = lambda name: int(warc[name].strip("<>").rpartition(":")[2]) if name in warc else None
        payload = None
        if warc["warc-type"] == "response":
            body = block.read()
            if len(body) != size or hashlib.sha256(body).hexdigest() != digest:
                raise ValueError(f"record {warc['warc-record-id']} does not hold the payload its digest names")
            payload = body.decode("utf-8", "surrogatepass") if payloads else None
        yield number("warc-record-id"), warc["warc-target-uri"], warc["warc-type"], digest, size, number("warc-refers-to"), payload


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives under ``path``; revisits have a null payload.

    Every stored payload is checked against its digest.  Without ``payloads`` they are dropped after
    the check."""
    schema = pa.schema([(n, pa.int64() if t == "long" else pa.string()) for n, t in (c.split() for c in _READ.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                with gzip.open(io.BytesIO(content.as_buffer())) as stream:
                    for row in parse_records(stream, payloads):
                        rows.append(row)
                        held += len(row[-1] or "")
                        if len(rows) >= 5000 or held > 16_000_000:
                            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, _READ)


def with_original_payloads(records: DataFrame) -> DataFrame:
    """Archive records with the payload of each revisit taken from the response that it refers to."""
    originals = records.where("record_type = 'response'").select(F.col("record_id").alias("refers_to"), F.col("payload").alias("original"))
    return (records.join(originals, "refers_to", "left")
            .withColumn("payload", F.coalesce("payload", "original")).select(*records.columns))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the whole ``pages`` table and list the records that the archives then hold."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    path = work_path(spark, "archives")
    write_archives(pages.select(F.col("page_id").alias("record_id"), F.col("url").alias("target_uri"), F.col("html").alias("payload")), path)
    return read_archives(spark, path, payloads=False).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "target_uri")
