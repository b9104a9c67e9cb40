"""Web archives (WARC 1.1): writing pages and reading them back.

Writing is a text output of Spark: a record ends with two line breaks, which
are the output's line separator, so archives are written in parallel and
committed like any other output. Pages with a payload that another page holds
too become revisit records. Records longer than a segment are continued in
further records, which may lie in any file.

Reading takes whole files, whose size the writer bounds, unpacks them as a
stream, puts segments together by their origin record, checks the total length
and decodes chunked transfers.
"""
from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.sources.tables import read_table
from fleetlake.storage import new_output_dir

CRLF = "\r\n"
#: Code points of a segment's content, and of a chunk of a transfer.
SEGMENT, CHUNK = 65_536, 8_192
#: Records in a file: with the longest segments, under 1 GB before compression.
FILE_RECORDS = 4_096

RECORDS = ("record_id string, type string, refers_to string, payload_digest string, "
           "segment int, total_length long, block binary")


def base32(hexadecimal: Column) -> Column:
    """40 hexadecimal digits of a SHA-1 in base 32."""
    groups = [F.lpad(F.conv(F.substring(hexadecimal, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def parts(text: Column, size: int) -> Column:
    """``text`` in parts of ``size`` code points; an empty text has none."""
    return F.transform(F.filter(F.sequence(F.lit(0), F.length(text), F.lit(size)), lambda at: at < F.length(text)),
                       lambda at: F.substring(text, at + 1, F.lit(size)))


def header(*fields: tuple[str, Column]) -> Column:
    """Header lines; fields without a value are left out."""
    return F.concat(*[F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(CRLF)), F.lit(""))
                      for name, value in fields], F.lit(CRLF))


def write(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row of ``record_id``, ``url``, ``payload`` (all text) below ``folder``.

    Of pages with equal payloads, that with the largest ``rank`` is written in
    full and the others as revisits of it. A null payload counts as empty, a
    null URL as that of the record; line breaks in URLs are escaped.
    ``record_id`` must be a unique URI. Other columns are ignored.
    """
    pages = pages.select("record_id", "rank", F.coalesce("payload", F.lit("")).alias("payload"),
                         F.regexp_replace(F.coalesce("url", "record_id"), r"\s", "%20").alias("url"))
    pages = pages.withColumn("digest", base32(F.sha1(F.col("payload").cast("binary"))))
    firsts = (pages.select("digest", "rank", "record_id").groupBy("digest")
              .agg(F.max(F.struct("rank", "record_id")).alias("first"))
              .select("digest", F.col("first.record_id").alias("first_id")))
    pages = pages.join(firsts, "digest")
    again = F.col("record_id") != F.col("first_id")
    length = F.octet_length("payload")
    http = F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}")
    chunks = F.transform(parts(F.col("payload"), CHUNK), lambda c: F.concat(
        F.lower(F.hex(F.octet_length(c))), F.lit(CRLF), c, F.lit(CRLF)))
    block = F.when(again, F.concat(http, F.lit("Content-Length: "), length.cast("string"), F.lit(CRLF * 2))).otherwise(
        F.concat(http, F.lit(f"Transfer-Encoding: chunked{CRLF * 2}"), F.array_join(chunks, ""), F.lit(f"0{CRLF * 2}")))
    segments = (pages.withColumn("block", block)
                .select("record_id", "first_id", "url", "digest", again.alias("again"),
                        F.octet_length("block").alias("total"), F.ceil(F.length("block") / SEGMENT).alias("count"),
                        F.posexplode(parts(F.col("block"), SEGMENT)).alias("at", "content")))
    first, last = F.col("at") == 0, F.col("at") + 1 == F.col("count")
    split = F.col("count") > 1
    record = F.concat(F.lit(f"WARC/1.1{CRLF}"), header(
        ("WARC-Type", F.when(~first, "continuation").when(F.col("again"), "revisit").otherwise("response")),
        ("WARC-Record-ID", F.when(first, F.concat(F.lit("<"), "record_id", F.lit(">")))
         .otherwise(F.concat(F.lit("<"), "record_id", F.lit("#"), F.col("at") + 1, F.lit(">")))),
        ("WARC-Date", F.lit(date)), ("WARC-Target-URI", F.col("url")),
        ("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha1:"), "digest"))),
        ("WARC-Profile", F.when(first & F.col("again"),
                                F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        ("WARC-Refers-To", F.when(first & F.col("again"), F.concat(F.lit("<"), "first_id", F.lit(">")))),
        ("WARC-Segment-Number", F.when(split, F.col("at") + 1)),
        ("WARC-Segment-Origin-ID", F.when(~first, F.concat(F.lit("<"), "record_id", F.lit(">")))),
        ("WARC-Segment-Total-Length", F.when(split & last, F.col("total"))),
        ("Content-Type", F.when(first, F.lit("application/http; msgtype=response"))),
        ("Content-Length", F.octet_length("content"))), "content")
    (segments.select(record.alias("value")).write.option("lineSep", CRLF * 2).option("compression", "gzip")
     .option("maxRecordsPerFile", FILE_RECORDS).text(folder))


def records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and content of each record of an unpacked archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no record begins with {line[:40]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        size = int(fields["content-length"])
        content = stream.read(size)
        if len(content) != size:
            raise ValueError(f"record {fields.get('warc-record-id')} is cut short")
        yield fields, content


def read_records(spark: SparkSession, folder: str, segmented: bool) -> DataFrame:
    """Records of all archives of ``folder``, either those in segments or the others."""
    def bare(uri: str | None) -> str | None:
        return uri.strip("<>") if uri else None

    def rows(content: bytes) -> Iterator[tuple]:
        raw = io.BytesIO(content)
        with gzip.open(raw) if content[:2] == b"\x1f\x8b" else raw as stream:
            for f, block in records(stream):
                number = f.get("warc-segment-number")
                if (number is not None) == segmented:
                    yield (bare(f.get("warc-segment-origin-id") or f["warc-record-id"]), f["warc-type"],
                           bare(f.get("warc-refers-to")), f.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                           int(number or 1), int(f.get("warc-segment-total-length") or 0), block)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in RECORDS.split(", ")]
        for files in batches:
            for content in files["content"]:
                held, size = [], 0
                for row in rows(content):
                    held.append(row)
                    size += len(row[-1])
                    if size > 8_000_000:
                        yield pd.DataFrame(held, columns=names)
                        held, size = [], 0
                if held:
                    yield pd.DataFrame(held, columns=names)

    return spark.read.format("binaryFile").load(folder).select("content").mapInPandas(run, RECORDS)


def joined_segments(segments: DataFrame) -> DataFrame:
    """One row per record from its segments, in order; a missing part or a wrong length is an error."""
    ordered = F.sort_array(F.collect_list(F.struct("segment", "block")))
    whole = segments.groupBy("record_id").agg(
        F.max(F.when(F.col("segment") == 1, F.struct("type", "refers_to", "payload_digest"))).alias("first"),
        F.max("segment").alias("last"), F.count("*").alias("n"), F.max("total_length").alias("total_length"),
        ordered.alias("parts"))
    block = F.unhex(F.array_join(F.transform("parts", lambda p: F.hex(p.block)), ""))
    whole = whole.select("record_id", "first.*", "last", "n", "total_length", block.alias("block"))
    wrong = (F.col("last") != F.col("n")) | (F.octet_length("block") != F.col("total_length"))
    return whole.select("record_id", "type", "refers_to", "payload_digest", F.when(
        wrong, F.raise_error(F.concat(F.lit("incomplete segments of "), "record_id"))).otherwise(F.col("block")).alias("block"))


CONTENT_LENGTH = re.compile(rb"\r\ncontent-length: *(\d+)", re.I)


def http_payload(block: bytes) -> tuple[int, bytes]:
    """Length and bytes of the payload of an HTTP response; a revisit has the length only."""
    head, _, body = block.partition(b"\r\n\r\n")
    if b"\r\ntransfer-encoding: chunked" not in head.lower():
        stated = CONTENT_LENGTH.search(head)
        return int(stated[1]) if stated else len(body), body
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].partition(b";")[0], 16)
        if not size:
            break
        out.append(body[end + 2:end + 2 + size])
        at = end + 4 + size
    payload = b"".join(out)
    return len(payload), payload


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Pages of all archives of ``folder``: ``record_id``, ``type``, ``refers_to``, ``payload_digest``,
    ``payload_bytes``, ``payload`` (null for revisits).

    A response whose payload doesn't match its digest is an error.
    """
    @F.pandas_udf("payload_bytes long, payload binary")
    def payload(blocks: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(map(http_payload, blocks)), columns=["payload_bytes", "payload"])

    whole = read_records(spark, folder, segmented=False).select(
        "record_id", "type", "refers_to", "payload_digest", "block")
    pages = (whole.unionByName(joined_segments(read_records(spark, folder, segmented=True)))
             .withColumn("p", payload("block")))
    digest = base32(F.sha1("p.payload"))
    wrong = (F.col("type") == "response") & (digest != F.col("payload_digest"))
    return pages.select("record_id", "type", "refers_to", F.when(
        wrong, F.raise_error(F.concat(F.lit("wrong digest of "), "record_id"))).otherwise(
        F.col("payload_digest")).alias("payload_digest"),
        "p.payload_bytes", F.when(F.col("type") == "response", F.col("p.payload")).alias("payload"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back: its payload's length and digest, and its kind of record."""
    pages = read_table(spark, folder, "pages")
    archives = new_output_dir(spark, "warc")
    write(pages.select(F.concat(F.lit("urn:page:"), "page_id").alias("record_id"), F.col("page_id").alias("rank"),
                       "url", F.col("html").alias("payload")), archives)
    page = lambda c: F.substring_index(c, ":", -1).cast("long")
    return read(spark, archives).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
        page("refers_to").alias("refers_to"))
