"""Web archives in WARC format, with repeated payloads stored once.

Only payload digests and ids are grouped to find repeats. Of equal payloads one record keeps
the content (response); the others become short revisit records that refer to it.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.session import ship_package

#: Smaller payloads are always stored, since a revisit record would save nothing.
LEAST_REVISIT_BYTES = 1000
#: About this many payload bytes go into one archive file.
ARCHIVE_BYTES = 32 << 20
#: Ends every record. The archives are text files with this line separator.
RECORD_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HEADER = re.compile(rb"([^:\r\n]+): *([^\r\n]*)\r\n")


def resolve_revisits(headers: DataFrame) -> DataFrame:
    """Add record_type and refers_to to headers (id, payload_digest, payload_bytes).

    Of the records with equal digests and at least LEAST_REVISIT_BYTES, the one with the
    largest id is the response. Only digests, sizes and ids are moved; a digest's largest id
    is found before the shuffle in every task, and Spark splits a skewed join's large keys.
    """
    large = headers.where(F.col("payload_bytes") >= LEAST_REVISIT_BYTES)
    originals = (large.groupBy("payload_digest").agg(F.max("id").alias("original"), F.count("*").alias("_n"))
                 .where(F.col("_n") > 1).drop("_n"))
    joined = headers.join(originals, "payload_digest", "left")
    revisits = (F.col("payload_bytes") >= LEAST_REVISIT_BYTES) & (F.col("original") != F.col("id"))
    return joined.select(*headers.columns, F.when(revisits, "revisit").otherwise("response").alias("record_type"),
                         F.when(revisits, F.col("original")).alias("refers_to"))


def _line(name: str, value: Column) -> Column:
    """A header line; control characters in the value become spaces, so it stays one line."""
    return F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"\p{Cntrl}+", " "), F.lit("\r\n"))


def record_text(url: Column, payload: Column, captured: Column) -> Column:
    """A whole WARC record without its end. Other fields come from columns of resolve_revisits."""
    revisit = F.col("record_type") == "revisit"
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    _line("Content-Length", F.col("payload_bytes")), F.lit("\r\n"))
    block = F.concat(http, F.when(revisit, "").otherwise(payload))
    return F.concat(
        F.lit("WARC/1.1\r\n"), _line("WARC-Type", F.col("record_type")),
        _line("WARC-Record-ID", F.format_string("<urn:page:%d>", F.col("id"))),
        _line("WARC-Date", F.date_format(captured, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.coalesce(_line("WARC-Target-URI", url), F.lit("")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        F.when(revisit, F.concat(_line("WARC-Refers-To", F.format_string("<urn:page:%d>", F.col("refers_to"))),
                                 _line("WARC-Profile", F.lit(REVISIT_PROFILE)))).otherwise(""),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        _line("Content-Length", F.octet_length(block)), F.lit("\r\n"), block)


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   captured: Column | None = None, compression: str = "gzip") -> None:
    """Write a WARC record for every page into new archive files under ``path``.

    A null payload is empty; a null URL leaves its header out. ``captured`` is the capture
    time (default: now). Keys must be whole numbers. The files are WARC in Spark's own naming,
    each compressed as a whole; choose "none" for readers that seek to single records. A lost
    task writes its file again.
    """
    body = F.coalesce(F.col(payload), F.lit(""))
    headers = pages.select(F.col(key).alias("id"), F.sha1(body.cast("binary")).alias("payload_digest"),
                           F.octet_length(body).cast("long").alias("payload_bytes"))
    total = headers.agg(F.sum("payload_bytes")).first()[0] or 0
    archives = int(total // ARCHIVE_BYTES) + 1
    rows = (pages.select(F.col(key).alias("id"), F.col(url).alias("url"), body.alias("payload"))
            .repartition(archives, "id").join(resolve_revisits(headers).dropDuplicates(["id"]), "id"))
    record = record_text(F.col("url"), F.col("payload"), F.current_timestamp() if captured is None else captured)
    rows.select(record.alias("value")).write.option("lineSep", RECORD_END).text(path, compression=compression)


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an archive, cut by the records' own lengths."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at) + 4
        headers = {k.decode().lower(): v.decode("utf-8") for k, v in _HEADER.findall(content[at:end])}
        length = int(headers["content-length"])
        yield headers, content[end:end + length]
        at = end + length + len(RECORD_END)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """id, url, record_type, refers_to, payload_bytes, payload_digest, payload of all records.

    A response's digest and size are taken from the payload it holds, and must agree with its
    headers; a revisit has those of the payload it refers to, and a null payload.
    """
    ship_package(spark)
    columns = ("id long, url string, record_type string, refers_to long, payload_bytes long, "
               "payload_digest string, payload string")

    def number(urn: str | None) -> int | None:
        return int(urn.rpartition(":")[2].rstrip(">")) if urn else None

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for headers, block in parse_records(gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    size = int(dict(_HEADER.findall(head + b"\r\n"))[b"Content-Length"])
                    digest = headers["warc-payload-digest"].partition(":")[2]
                    stored = headers["warc-type"] == "response"
                    if stored and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
                        raise ValueError(f"damaged record {headers['warc-record-id']}")
                    rows.append((number(headers["warc-record-id"]), headers.get("warc-target-uri"),
                                 headers["warc-type"], number(headers.get("warc-refers-to")), size, digest,
                                 payload.decode("utf-8") if stored else None))
                frame = pd.DataFrame(rows, columns=[c.split()[0] for c in columns.split(", ")])
                yield frame.astype({"refers_to": "Int64"})

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return archives.select("content").mapInPandas(read, columns)
