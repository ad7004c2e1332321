"""WARC archives whose payloads are stored once, under their own digest.

Pages are written as WARC 1.1 records.  Of several pages with the same large payload, one record
carries it and the others (``revisit``) refer to that one.  Reading goes the other way: the files
are parsed, every payload is checked against the digest in its header, payload bytes are kept once
by digest, exact headers are kept apart, and a join puts full records together again.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import new_run_dir, stored
from quarry.sources.tables import read_table

REVISIT_BYTES = 1000
RECORDS_PER_FILE = 2000
BATCH_BYTES = 4 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "<urn:page:"


def write_archive(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write one record for each page into gzip files of at most RECORDS_PER_FILE records.

    Among equal payloads of REVISIT_BYTES or more, the page with the largest id keeps the payload
    (so do exact repeats of it).  Smaller payloads always stay with their record.  A null payload
    is empty, a null address has no header line, and a page without an id gets an empty one.
    """
    pages = pages.select(F.col(page_id).cast("long").alias("id"), F.regexp_replace(url, r"[\r\n]", "%0A").alias("url"),
                         F.coalesce(F.col(html), F.lit("")).alias("payload"))
    pages = pages.select("*", F.octet_length("payload").alias("size"), F.sha2("payload", 256).alias("digest"))
    owners = stored(pages.where(F.col("size") >= REVISIT_BYTES).groupBy("digest")
                    .agg(F.max("id").alias("owner"), F.count(F.lit(1)).alias("n")).where("n > 1 and owner is not null")
                    .select("digest", "owner"), "owners")
    pages = pages.join(owners, "digest", "left")
    revisit = F.col("owner").isNotNull() & ~F.col("id").eqNullSafe(F.col("owner"))
    end = "\r\n"
    name = lambda c: F.concat(F.lit(_RECORD), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">" + end))
    header = F.concat(
        F.lit("WARC/1.1" + end), F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(end + "WARC-Record-ID: "), name("id"), F.lit("WARC-Date: 1970-01-01T00:00:00Z" + end),
        F.coalesce(F.concat(F.lit("WARC-Target-URI: "), "url", F.lit(end)), F.lit("")),
        F.lit("WARC-Payload-Digest: sha256:"), "digest", F.lit(end),
        F.when(revisit, F.concat(F.lit(f"WARC-Profile: {_PROFILE}{end}WARC-Refers-To: "), name("owner"))).otherwise(""),
        F.lit("Content-Length: "), F.when(revisit, 0).otherwise(F.col("size")).cast("string"), F.lit(end + end))
    # the writer ends each row with the last line feed of the record
    record = F.concat(header, F.when(revisit, "").otherwise(F.col("payload")), F.lit("\r\n\r"))
    (pages.select(record.alias("value")).write.option("compression", "gzip").option("lineSep", "\n")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse_records(file: io.BufferedIOBase) -> Iterator[tuple[str, dict[str, str], bytes]]:
    """Exact header, its fields and the payload of each record; the payload must match its digest."""
    while line := file.readline():
        header = [line]
        while (line := file.readline()) != b"\r\n":
            if not line:
                raise ValueError("the archive ends within a header")
            header.append(line)
        text = b"".join(header).decode()
        fields = dict(x.split(": ", 1) for x in text.split("\r\n")[1:-1])
        payload = file.read(int(fields["Content-Length"]))
        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
        if fields["WARC-Type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"the payload of {fields['WARC-Record-ID']} doesn't match its digest")
        if file.read(4) != b"\r\n\r\n":
            raise ValueError(f"the record {fields['WARC-Record-ID']} has another length than its header says")
        yield text, fields, payload


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["id", "record_type", "refers_to", "digest", "header", "payload"]
    page = lambda x: int(x.removeprefix(_RECORD)[:-1] or -1) if x and x != _RECORD + ">" else None
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.binary()]
    make = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)
    for batch in batches:
        for content in batch["content"]:
            rows, size = [], 0
            for header, fields, payload in parse_records(gzip.open(io.BytesIO(content.as_py()))):
                response = fields["WARC-Type"] == "response"
                rows.append((page(fields["WARC-Record-ID"]), fields["WARC-Type"], page(fields.get("WARC-Refers-To")),
                             fields["WARC-Payload-Digest"].removeprefix("sha256:"), header, payload if response else None))
                size += len(payload)
                if size >= BATCH_BYTES:
                    yield make(rows)
                    rows, size = [], 0
            if rows:
                yield make(rows)


def read_archive(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The archive as two tables: ``headers`` of all records, and ``payloads`` once by digest.

    Payloads have their size and SHA-1 beside them, so a reader of those alone never moves the
    bytes.  Only payloads that several records carry are brought together to keep one of each.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    records = files.mapInArrow(_parse, "id long, record_type string, refers_to long, digest string, header string, payload binary")
    held = records.where("payload is not null").select("digest", "payload")
    repeated = stored(held.groupBy("digest").count().where("count > 1").select("digest"), "repeated")
    once = held.join(repeated, "digest", "left_anti").union(
        held.join(repeated, "digest", "left_semi").dropDuplicates(["digest"]))
    return records.drop("payload"), stored(once.select(
        "*", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_sha1")), "payloads")


def full_records(headers: DataFrame, payloads: DataFrame) -> DataFrame:
    """Every record with its header and full payload, revisits included."""
    return headers.join(payloads, "digest")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and list what each record holds."""
    path = new_run_dir(spark, "archive")
    write_archive(read_table(spark, data_dir, "pages"), path)
    return full_records(*read_archive(spark, path)).select(
        F.col("id").alias("page_id"), "payload_bytes", F.col("payload_sha1").alias("payload_digest"), "record_type", "refers_to")
