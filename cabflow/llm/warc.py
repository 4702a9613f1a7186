"""Write captures as WARC archives, read archives, and put the records of each capture together.

A capture is a transaction of several records: the request, the response (or a revisit, if the same
payload is already stored) and metadata. Request and metadata name the response's record in
``WARC-Concurrent-To``; ``captures`` joins them over it into one nested row.
"""

from __future__ import annotations

import gzip
import hashlib
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Bytes of records per archive file, so that one task can hold a file.
FILE_BYTES = 32 << 20
END = "\r\n\r\n"


@F.pandas_udf(StringType())
def payload_digest(payload):
    """SHA-1 of each binary payload in base32, as WARC headers give it."""
    return payload.map(lambda x: b32encode(hashlib.sha1(x).digest()).decode())


def _record(kind: Column | str, record_id: Column, fields: dict[str, Column | str], block: Column) -> Column:
    """One record without its closing line ends. A field with a null value is left out."""
    as_column = lambda x: F.lit(x) if isinstance(x, str) else x
    head = {"WARC-Type": kind, "WARC-Record-ID": record_id, **fields, "Content-Length": F.octet_length(block).cast("string")}
    # A line end inside a value would end the field.
    lines = [F.concat(F.lit(f"\r\n{k}: "), F.regexp_replace(as_column(v), r"[\r\n]+", " ")) for k, v in head.items()]
    return F.concat(F.lit("WARC/1.1"), F.concat_ws("", *lines), F.lit(END), block)


def write_archives(pages: DataFrame, path: str, *, key: str = "page_id", url: str = "url", html: str = "html", date: str = "2024-01-01T00:00:00Z") -> None:
    """Write each row as the records of one capture into gzip-compressed archives below ``path``.

    The payload is the text in UTF-8; null is empty. Of rows with equal payloads, that with the largest
    key is stored as a response and the others as revisits of it; rows that repeat that key and payload
    are responses too. A null key is smaller than any other. ``date`` is the capture time to record.
    """
    payload = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(
        F.col(key).cast("string").alias("key"), F.col(key).alias("order"), F.col(url).alias("url"), payload.alias("payload"),
        payload_digest(payload.cast("binary")).alias("digest"),
    )
    copies = (
        rows.groupBy("digest").agg(F.max("order").alias("stored"), F.count("*").alias("n")).where("n > 1").select("digest", "stored")
    )
    first = F.coalesce(F.col("order") == F.col("stored"), F.col("stored").isNull())
    name = lambda kind: F.concat(
        F.lit("<urn:uuid:"),
        F.regexp_replace(F.md5(F.concat_ws("/", F.lit(kind), "key", "row")), r"(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"),
        F.lit(">"),
    )
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("payload").cast("string"), F.lit(END)
    )
    shared = {"WARC-Date": date, "WARC-Target-URI": F.col("url")}
    digest = {"WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest")}
    with_response = {"WARC-Concurrent-To": name("response")}
    response = {**shared, **digest, "Content-Type": "application/http; msgtype=response"}
    revisit = {**response, "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    records = F.array(
        _record("request", name("request"), {**shared, **with_response, "Content-Type": "application/http; msgtype=request"}, F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(" HTTP/1.1" + END))),
        F.when(F.col("first"), _record("response", name("response"), response, F.concat(http, "payload"))).otherwise(
            _record("revisit", name("response"), revisit, http)
        ),
        _record("metadata", name("metadata"), {**shared, **with_response, "Content-Type": "application/warc-fields"}, F.concat(F.lit("page-id: "), F.coalesce("key", F.lit("")), F.lit("\r\n"))),
    )
    size = pages.agg(F.avg(F.octet_length(html))).first()[0] or 0
    (
        rows.join(copies, "digest", "left")
        .withColumns({"first": first, "row": F.monotonically_increasing_id()})
        .select(F.explode(records))
        .write.option("lineSep", END)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", max(3, int(3 * FILE_BYTES / (size + 1500))))
        .text(path)
    )


def parse(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields (names in lower case) and the block of each record of an archive."""
    if data[:2] == b"\x1f\x8b":
        data = gzip.decompress(data)
    at = data.find(b"WARC/")
    while at >= 0:
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        stop = end + 4 + int(fields["content-length"])
        yield fields, data[end + 4 : stop]
        at = data.find(b"WARC/", stop)


def read_records(spark: SparkSession, path: str, *, payloads: bool = True) -> DataFrame:
    """One row per record of the archives at ``path``.

    For HTTP records, ``payload`` is what follows the HTTP header, ``payload_bytes`` and ``payload_digest``
    describe the full payload, and a revisit takes them from its headers. Without ``payloads`` only
    metadata records keep theirs, for jobs that need no pages.
    """
    schema = "record_id string, type string, concurrent_to string, target_uri string, date string, payload_bytes long, payload_digest string, payload binary"
    names = [x.split()[0] for x in schema.split(", ")]
    kinds = [pa.string()] * 5 + [pa.int64(), pa.string(), pa.binary()]

    def row(fields: dict[str, str], block: bytes) -> tuple:
        head, _, body = block.partition(b"\r\n\r\n") if fields.get("content-type", "").startswith("application/http") else (b"", b"", block)
        size, digest = len(body), b32encode(hashlib.sha1(body).digest()).decode()
        if fields.get("warc-type") == "revisit":
            lengths = [x.partition(b":")[2] for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:")]
            size, digest = int(lengths[0]) if lengths else None, fields.get("warc-payload-digest", "").rpartition(":")[2] or None
        get = fields.get
        return get("warc-record-id"), get("warc-type"), get("warc-concurrent-to"), get("warc-target-uri"), get("warc-date"), size, digest, body if payloads or get("warc-type") == "metadata" else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = [row(*record) for record in parse(content.as_py())]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, schema)


def captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``response``, ``request``, ``metadata`` and, for a revisit, ``refers_to``.

    Every response and revisit makes a row; a record that it lacks is null. If several requests or
    metadata records name the same response, the one with the smallest record id is taken. ``refers_to`` is the
    stored capture's metadata record, found by payload digest. Records that belong to no response are
    left out.
    """
    part = lambda kind: (
        records.where(F.col("type") == kind).groupBy(F.col("concurrent_to").alias("id")).agg(F.min(F.struct("record_id", "target_uri", "date", "payload")).alias(kind))
    )
    response = F.struct("record_id", "type", "target_uri", "date", "payload_bytes", "payload_digest", "payload").alias("response")
    joined = (
        records.where(F.col("type").isin("response", "revisit"))
        .select(F.col("record_id").alias("id"), response)
        .join(part("request"), "id", "left")
        .join(part("metadata"), "id", "left")
    )
    revisited = records.where(F.col("type") == "revisit").select(F.col("payload_digest").alias("digest")).distinct()
    stored = (
        records.where(F.col("type") == "response")
        .select(F.col("record_id").alias("id"), F.col("payload_digest").alias("digest"))
        .join(revisited, "digest")
        .join(part("metadata"), "id")
        .groupBy("digest")
        .agg(F.min("metadata").alias("refers_to"))
    )
    is_revisit = F.when(F.col("response.type") == "revisit", F.col("response.payload_digest"))
    return joined.join(stored, is_revisit == F.col("digest"), "left").select("response", "request", "metadata", "refers_to")


def page_id(metadata: str) -> Column:
    """The page id that ``write_archives`` stores in a capture's metadata record."""
    return F.regexp_extract(F.col(f"{metadata}.payload").cast("string"), r"page-id: (-?\d+)", 1).try_cast("long")
