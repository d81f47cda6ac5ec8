"""WARC archives in which each payload is stored once.

Records are written as text files, gzip-compressed by Spark's writer, so any
file system that Spark knows will do. A record whose payload another record
holds is a revisit: it names that record and has no payload of its own.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.session import materialize

CRLF = "\r\n"
DATE = "2026-03-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def sha1_base32(data: Column) -> Column:
    """Bare upper-case base32 of the SHA-1, eight digits from each 40 bits."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(headers: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``headers`` with ``refers_to``: the largest page_id of equal payloads, null where the record keeps its payload.

    Only headers travel by digest. Counting first leaves the groups that have
    copies, one row each; a hot payload then splits like any skewed join.
    Payloads under ``min_bytes`` are always stored. Rows that share the
    largest page_id, and rows without one, keep their payload.
    """
    groups = (
        headers.where(F.col("payload_bytes") >= min_bytes)
        .groupBy(F.col("payload_digest").alias("of_digest"))
        .agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    same = (F.col("payload_digest") == F.col("of_digest")) & (F.col("payload_bytes") >= min_bytes)
    joined = headers.join(materialize(groups), same, "left")
    return joined.withColumn("refers_to", F.when(F.col("page_id") != F.col("original"), F.col("original"))).drop("of_digest", "original")


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, records_per_file: int = 50_000) -> None:
    """Write one record for each row of ``pages`` (page_id, url, html) under ``path``.

    The payload is the html in UTF-8, empty for null. Copies become revisits
    of the record that :func:`resolve_revisits` picks.
    """
    html = F.coalesce("html", F.lit(""))
    rows = resolve_revisits(
        pages.select(
            "page_id", "url", html.alias("html"), F.octet_length(html).cast("long").alias("payload_bytes"),
            sha1_base32(F.encode(html, "UTF-8")).alias("payload_digest"),
        ),
        min_bytes,
    )
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "), "payload_bytes", F.lit(CRLF * 2)
    )
    revisit = F.col("refers_to").isNotNull()
    body = F.when(revisit, F.lit("")).otherwise(F.col("html"))

    def line(name: str, value: Column, bare: bool = False) -> Column:
        """A header line; concat_ws leaves it out if the value is null."""
        return F.concat(F.lit(f"{name}: "), value if bare else F.concat(F.lit("<urn:page:"), value, F.lit(">")))

    record = F.concat(
        F.concat_ws(
            CRLF,
            F.lit("WARC/1.0"),
            line("WARC-Type", F.when(revisit, "revisit").otherwise("response"), bare=True),
            line("WARC-Record-ID", F.coalesce(F.col("page_id").cast("string"), F.lit("none"))),
            line("WARC-Refers-To", F.col("refers_to").cast("string")),
            F.when(revisit, F.lit(f"WARC-Profile: {PROFILE}")),
            F.lit(f"WARC-Date: {DATE}"),
            line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]+", ""), bare=True),
            line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest"), bare=True),
            F.lit("Content-Type: application/http; msgtype=response"),
            line("Content-Length", (F.octet_length(http) + F.octet_length(body)).cast("string"), bare=True),
        ),
        F.lit(CRLF * 2), http, body, F.lit(CRLF),
    )
    out = rows.select(record.alias("value")).write.option("maxRecordsPerFile", records_per_file)
    out.text(path, compression="gzip", lineSep=CRLF)


def parse_archive(data: bytes) -> Iterator[tuple]:
    """Records of one gzip-compressed archive; a stored payload must match its digest."""
    f = gzip.GzipFile(fileobj=io.BytesIO(data))
    while line := f.readline():
        if not line.strip():
            continue
        head = {}
        while line := f.readline().strip():
            name, _, value = line.decode("utf-8").partition(": ")
            head[name] = value
        http, _, payload = f.read(int(head["Content-Length"])).partition(b"\r\n\r\n")
        digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
        if head["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"damaged payload in {head['WARC-Record-ID']}")
        ids = [int(m[1]) if (m := re.search(r"urn:page:(-?\d+)>", head.get(k, ""))) else None for k in ("WARC-Record-ID", "WARC-Refers-To")]
        yield ids[0], int(re.search(rb"Content-Length: (\d+)", http)[1]), digest, head["WARC-Type"], ids[1]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Headers of all records under ``path``, one row each."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [x.split()[0] for x in RECORDS.split(", ")]
        for batch in batches:
            for data in batch["content"]:
                yield pd.DataFrame(list(parse_archive(data)), columns=names, dtype=object)

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(parse, RECORDS)
