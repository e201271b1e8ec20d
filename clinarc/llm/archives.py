"""Web captures written as WARC archives, and put together again from them.

Each capture is three records: the request, the response and a metadata
record, tied to the response by ``WARC-Concurrent-To``.  A page whose payload
equals that of another is a revisit: it names the other's response and leaves
the payload out.  The archives are compressed with gzip.  Reading parses the archives record by record and joins the
three again into one nested row a capture.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinarc.session import new_run_folder

CRLF = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_OK = "HTTP/1.1 200 OK" + CRLF + "Content-Type: text/html; charset=utf-8" + CRLF * 2
BASE32_OF_DIGITS = ("0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def sha1_base32(text: Column) -> Column:
    """Upper-case base32 of the SHA-1 of a text: every 5 hex digits are 4 base32 digits."""
    digest = F.sha1(text)
    groups = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.upper(F.concat(*groups)), *BASE32_OF_DIGITS)


def _record(kind: str, capture: Column, uri: Column, date: str, headers: list[Column], body: Column) -> Column:
    """One record without the empty lines that end it."""
    lines = [F.lit("WARC/1.1"), F.lit(f"WARC-Type: {kind}"), F.concat(F.lit("WARC-Record-ID: "), _record_id(capture, kind)),
             F.concat(F.lit("WARC-Target-URI: "), uri), F.lit(f"WARC-Date: {date}"), *headers,
             F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string"))]
    return F.concat(F.concat_ws(CRLF, *lines), F.lit(CRLF * 2), body)


def _record_id(capture: Column, kind: str) -> Column:
    return F.concat(F.lit(f"<urn:capture:{'response' if kind == 'revisit' else kind}:"), capture, F.lit(">"))


def write_captures(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, date: str = "2026-03-01T00:00:00Z", pages_per_file: int = 4_000) -> None:
    """Write every page as request, response (or revisit) and metadata record below ``folder``.

    Every row is a capture of its own, whose records carry an id made for it;
    ``page_id`` stands in the metadata record.  Of pages with equal payloads of
    at least ``min_revisit_bytes`` bytes, one with the largest ``page_id`` is
    the response and the others revisit it.  A NULL html is an empty payload
    and a NULL url an empty address.  Pages without id are left out of this
    comparison.
    """
    spark, payload = pages.sparkSession, F.coalesce("html", F.lit(""))
    named = pages.select(F.expr("uuid()").alias("capture"), "page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "").alias("url"),
                         payload.alias("payload"), sha1_base32(payload).alias("digest"))
    # stored first, so that a task that runs again finds the ids that revisits name
    path = new_run_folder(spark, "named-pages")
    named.write.option("compression", "zstd").parquet(path)
    rows = spark.read.schema(named.schema).parquet(path)
    # a row for each payload met more than once; stored first, so that Spark knows its size when it joins
    stored = new_run_folder(spark, "repeated-payloads")
    repeated = (rows.where((F.octet_length("payload") >= min_revisit_bytes) & F.col("page_id").isNotNull()).groupBy("digest")
                .agg(F.max(F.struct("page_id", "capture")).alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"))
    repeated.write.parquet(stored)
    rows = rows.join(spark.read.schema(repeated.schema).parquet(stored), "digest", "left")
    capture = F.col("capture")
    length = F.concat(F.lit("X-Payload-Length: "), F.octet_length("payload").cast("string"))
    digest = F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest"))
    tied = F.concat(F.lit("WARC-Concurrent-To: "), _record_id(capture, "response"))
    refers = [F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("original.capture"), "response")),
              F.concat(F.lit("X-Refers-To-Page: "), F.col("original.page_id").cast("string"))]
    http = F.lit("Content-Type: application/http;msgtype=response")
    answer = F.when(
        F.col("page_id").isNotNull() & (F.col("original.capture") != capture),
        _record("revisit", capture, F.col("url"), date, [F.lit(f"WARC-Profile: {REVISIT_PROFILE}"), *refers, digest, length, http], F.lit(HTTP_OK)),
    ).otherwise(_record("response", capture, F.col("url"), date, [digest, length, http], F.concat(F.lit(HTTP_OK), F.col("payload"))))
    host, path = (F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#]*)([^#]*)", i) for i in (1, 2))
    request = _record("request", capture, F.col("url"), date, [tied, F.lit("Content-Type: application/http;msgtype=request")],
                      F.concat(F.lit("GET "), path, F.lit(" HTTP/1.1" + CRLF + "Host: "), host, F.lit(CRLF * 2)))
    about = _record("metadata", capture, F.col("url"), date, [tied, F.lit("Content-Type: application/warc-fields")],
                    F.concat(F.lit("page_id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(CRLF)))
    (rows.select(F.concat_ws(CRLF * 2, request, answer, about)).write.option("lineSep", CRLF * 2)
     .option("maxRecordsPerFile", pages_per_file).option("compression", "gzip").text(folder))


def _records(data: bytes) -> Iterator[tuple[dict[str, str], memoryview]]:
    """Headers and block of each record of an archive."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split(CRLF)
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no record begins at byte {at}")
        headers = dict(line.split(": ", 1) for line in lines[1:])
        begin = end + 4
        at = begin + int(headers["Content-Length"]) + 4
        yield headers, memoryview(data)[begin:at - 4]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["kind", "record_id", "concurrent_to", "refers_to", "refers_to_page", "url", "digest", "payload_bytes", "fields"]
    for batch in batches:
        for content in batch.column(0):
            rows = []
            for headers, block in _records(gzip.decompress(content.as_buffer())):
                kind, digest, size, fields = headers["WARC-Type"], None, None, None
                if kind == "response":
                    payload = block[bytes(block[:4096]).index(b"\r\n\r\n") + 4:]
                    digest, size = base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
                    if f"sha1:{digest}" != headers["WARC-Payload-Digest"]:
                        raise ValueError(f"payload of {headers['WARC-Record-ID']} is damaged")
                elif kind == "revisit":
                    digest, size = headers["WARC-Payload-Digest"].removeprefix("sha1:"), int(headers["X-Payload-Length"])
                else:
                    fields = bytes(block).decode()
                rows.append((kind, headers["WARC-Record-ID"], headers.get("WARC-Concurrent-To"), headers.get("WARC-Refers-To"), headers.get("X-Refers-To-Page"),
                             headers.get("WARC-Target-URI"), digest, size, fields))
            columns = list(zip(*rows)) or [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if n == "payload_bytes" else pa.string()) for n, c in zip(names, columns)], names=names)


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """One row a capture, with its records nested: ``request``, ``response`` and ``metadata``.

    The response's payload digest is worked out anew from the payload and
    compared with its header.  A revisit has the digest and length of the
    payload it stands for, the record it ``refers_to`` and that page's id.
    """
    files = spark.read.format("binaryFile").load(folder).select("content")
    records = files.mapInArrow(_parse, "kind string, record_id string, concurrent_to string, refers_to string, refers_to_page string, url string, digest string, payload_bytes long, fields string")
    # the records of a capture share the response's id; they meet in one shuffle and the archives are read once
    capture = F.coalesce("concurrent_to", "record_id")

    def pick(kinds: list[str], *columns: str) -> Column:
        return F.max(F.when(F.col("kind").isin(*kinds), F.struct(*columns)))

    return records.groupBy(capture.alias("capture_id")).agg(
        pick(["request"], "record_id", "fields").alias("request"),
        pick(["response", "revisit"], "kind", "record_id", "url", "digest", "payload_bytes", "refers_to", "refers_to_page").alias("response"),
        pick(["metadata"], "record_id", "fields").alias("metadata"))
