"""Web archives: writing captures as WARC files and assembling them again.

A capture is a transaction of three records: the request, the response (or, for a payload stored
before, a revisit that refers to it) and metadata. Request and metadata name the response in their
``WARC-Concurrent-To`` header. Reading parses every record by its stated length and joins the three
through that identifier into one nested row per capture.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .staging import staged

CRLF = "\r\n"
VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 as 32 characters of upper-case base32, as WARC digests are written."""
    digits = F.sha1(payload)
    # Ten hexadecimal digits are eight digits to the base 32; these use another alphabet.
    parts = [F.lpad(F.conv(F.substring(digits, 10 * i + 1, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record(kind: Column | str, headers: dict[str, Column], block: Column) -> Column:
    """One WARC record as text; headers with a null value are left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    lines = [F.lit(VERSION), F.concat(F.lit("WARC-Type: "), kind), *(F.concat(F.lit(f"{name}: "), value) for name, value in headers.items())]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.concat_ws(CRLF, *lines, length), F.lit(CRLF * 2), block)


def write_archive(pages: DataFrame, path: str, date: str, least_bytes: int = 0, most_broadcast: int = 200_000) -> None:
    """Write a request, a response or revisit, and a metadata record for every row of ``pages``.

    ``pages`` holds ``page_id``, ``url`` and ``html``; a null payload is empty. Of equal payloads of at
    least ``least_bytes`` bytes the one with the largest ``page_id`` is the response and the others
    revisit it; rows that repeat that id are responses too, and so are payloads that only rows without an
    id have. ``date`` is the capture time in ISO 8601. Files are gzip-compressed WARC 1.1.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    captures = pages.select("page_id", "url", payload.alias("payload"), F.monotonically_increasing_id().alias("row"))
    captures = captures.withColumns({"digest": base32_sha1(F.col("payload").cast("binary")), "bytes": F.octet_length("payload").cast("long")})
    name = lambda page, row: F.concat(F.lit("<urn:capture:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(":"), row.cast("string"), F.lit(">"))
    stored = captures.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(
        F.max("page_id").alias("first_page"), F.max_by("row", "page_id").alias("first_row"), F.count(F.lit(1)).alias("n")
    )
    stored = staged(stored.where((F.col("n") > 1) & F.col("first_page").isNotNull()).drop("n").withColumnRenamed("digest", "of"), "warc-payloads")
    # Few payloads recur as a rule; then they travel to the pages instead of the pages to them.
    few = stored.count() <= most_broadcast
    captures = captures.join(F.broadcast(stored) if few else stored, F.col("digest") == F.col("of"), "left")
    again = (F.col("bytes") >= least_bytes) & F.col("of").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_page"))

    url = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    target = F.when(url != "", url)
    main = name(F.col("page_id"), F.col("row"))
    common = {"WARC-Target-URI": target, "WARC-Date": F.lit(date)}
    beside = lambda kind: {"WARC-Record-ID": F.replace(main, F.lit("<urn:capture:"), F.lit(f"<urn:{kind}:")), "WARC-Concurrent-To": main, **common}
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "), F.col("bytes").cast("string"), F.lit(CRLF * 2))
    records = F.array(
        record("request", {**beside("request"), "Content-Type": F.lit("application/http;msgtype=request")}, F.concat(F.lit("GET "), url, F.lit(f" HTTP/1.1{CRLF * 2}"))),
        record(
            F.when(again, "revisit").otherwise("response"),
            {
                "WARC-Record-ID": main, **common, "Content-Type": F.lit("application/http;msgtype=response"),
                "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
                "WARC-Profile": F.when(again, REVISIT_PROFILE), "WARC-Refers-To": F.when(again, name(F.col("first_page"), F.col("first_row"))),
            },
            F.when(again, http).otherwise(F.concat(http, "payload")),
        ),
        record("metadata", {**beside("metadata"), "Content-Type": F.lit("application/warc-fields")}, F.concat(F.lit("payload-length: "), F.col("bytes").cast("string"), F.lit(CRLF))),
    )
    # A record ends with two line breaks, which the text writer puts after every row.
    captures.select(F.explode(records)).write.option("lineSep", CRLF * 2).option("compression", "gzip").text(path)


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of every record of one archive file."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            key, _, value = line.decode().partition(":")
            headers[key.strip().lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))


RECORD = (
    "transaction string, type string, record_id string, refers_to string, url string, date string, "
    "payload_digest string, payload_bytes long, http_headers string, payload binary, fields string"
)


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archive files in ``path``.

    Length and digest of a response's payload are taken from the payload itself.
    """
    names = [x.split()[0] for x in RECORD.split(", ")]
    types = [pa.int64() if " long" in x else pa.binary() if " binary" in x else pa.string() for x in RECORD.split(", ")]

    def row(headers: dict[str, str], block: bytes) -> tuple:
        kind = headers["warc-type"]
        head, body = block.split(b"\r\n\r\n", 1) if kind in ("response", "revisit") else (b"", b"")
        digest, size = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None, None
        if kind == "response":
            digest, size = base64.b32encode(hashlib.sha1(body).digest()).decode(), len(body)
        return (
            headers.get("warc-concurrent-to", headers["warc-record-id"]), kind, headers["warc-record-id"], headers.get("warc-refers-to"),
            headers.get("warc-target-uri"), headers.get("warc-date"), digest, size, head.decode(),
            body if payloads and kind == "response" else None, block.decode() if kind in ("metadata", "request") else None,
        )

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                with gzip.GzipFile(fileobj=io.BytesIO(content.as_buffer())) as stream:
                    for headers, block in parse_records(io.BufferedReader(stream, 1 << 20)):
                        rows.append(row(headers, block))
                        held += len(block)
                        if held > 16 << 20 or len(rows) >= 10_000:
                            yield pack(rows)
                            rows, held = [], 0
                if rows:
                    yield pack(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(parse, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Join the records of each transaction: ``transaction`` with ``request``, ``response`` and ``metadata``.

    ``response`` holds the response or revisit record. A part that an archive lacks is null.
    """
    main = F.col("type").isin("response", "revisit")
    one = lambda when, column: F.first(F.when(when, F.col(column)), ignorenulls=True)
    response = ["type", "record_id", "refers_to", "url", "date", "payload_digest", "payload_bytes", "http_headers", "payload"]
    joined = records.groupBy("transaction").agg(
        *(one(main, c).alias(c) for c in response),
        one(F.col("type") == "request", "fields").alias("request"),
        one(F.col("type") == "metadata", "fields").alias("metadata"),
    )
    return joined.select("transaction", F.struct("request").alias("request"), F.struct(*response).alias("response"), F.struct(F.col("metadata").alias("fields")).alias("metadata"))
