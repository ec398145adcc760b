"""WARC archives in which equal payloads are stored once.

The payloads' digests, without the payloads, are shuffled to find the original
of each group of equal ones; every other record becomes a revisit that refers to
it. Archives are written and read by Spark's own file sources, so they can lie
in any store, and a task that is run again replaces its own file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
ARCHIVE_BYTES = 32 << 20
RECORD_END = "\r\n\r\n"


def payload_digest(payload: Column) -> Column:
    """Bare upper-case base32 SHA-1 of a binary column."""
    digits = F.sha1(payload)
    letters = []
    for group in range(8):  # 5 hexadecimal digits make 4 letters
        value = F.conv(F.substring(digits, 5 * group + 1, 5), 16, 10).cast("int")
        letters += [F.substring(F.lit(BASE32), F.shiftright(value, shift).bitwiseAND(31) + 1, F.lit(1)) for shift in (15, 10, 5, 0)]
    return F.concat(*letters)


def resolve_revisits(headers: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: the id of the original that a record repeats, else null.

    ``headers`` has ``page_id``, ``payload_bytes`` and ``payload_digest``. The
    original of equal payloads is the record with the largest id. Payloads under
    ``least_bytes`` are never revisits.
    """
    originals = (
        headers.where(F.col("payload_bytes") >= least_bytes)
        .groupBy(F.col("payload_digest").alias("_digest"))
        .agg(F.max("page_id").alias("_original"), F.count("*").alias("_records"))
        .where(F.col("_records") > 1)
    )
    repeats = (F.col("payload_digest") == F.col("_digest")) & (F.col("payload_bytes") >= least_bytes)
    return headers.join(originals, repeats, "left").select(
        *headers.columns, F.when(F.col("_original") != F.col("page_id"), F.col("_original")).alias("refers_to")
    )


def _record(payload: Column, written_at: str) -> Column:
    """One record without its end: header, HTTP header and, if new, the payload."""
    repeat = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("payload_bytes"), F.lit("\r\n\r\n"))
    uri = F.regexp_replace(F.coalesce(F.col("url"), F.lit("")), r"[\x00-\x20\x7F]", "%20")
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(repeat, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"),
        F.col("page_id"),
        F.lit(">\r\nWARC-Date: " + written_at),
        F.when(uri != "", F.concat(F.lit("\r\nWARC-Target-URI: "), uri)).otherwise(""),
        F.lit("\r\nWARC-Payload-Digest: sha1:"),
        F.col("payload_digest"),
        F.when(
            repeat,
            F.concat(
                F.lit("\r\nWARC-Refers-To: <urn:page:"),
                F.col("refers_to"),
                F.lit(">\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            ),
        ).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.length(http) + F.when(repeat, 0).otherwise(F.col("payload_bytes")),
        F.lit("\r\n\r\n"),
    )
    return F.concat(header, http, F.when(repeat, F.lit("")).otherwise(payload))


def write_archives(
    pages: DataFrame, path: str, written_at: str, least_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES
) -> None:
    """Write one record for each row of ``pages`` below the new folder ``path``.

    ``pages`` has ``page_id`` (unique, not null), ``url`` and ``html``; other
    columns are ignored. A null page has an empty payload. ``written_at`` is the
    date of the fresh headers. Files hold about ``archive_bytes`` each and are
    compressed with gzip.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    headers = pages.select("page_id", F.octet_length(payload).cast("bigint").alias("payload_bytes"), payload_digest(payload.cast("binary")).alias("payload_digest"))
    total = headers.agg(F.sum("payload_bytes") + 600 * F.count("*")).first()[0] or 0
    decided = resolve_revisits(headers, least_bytes).withColumnRenamed("page_id", "_page_id")
    files = -(-total // archive_bytes) or 1
    rows = pages.select("page_id", "url", "html").repartition(files, "page_id")
    rows = rows.join(decided, F.col("page_id") == F.col("_page_id"))
    # The end of a record is the separator that the text writer puts after each row.
    records = rows.select(_record(payload, written_at).alias("record")).write.option("lineSep", RECORD_END)
    records.option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(path)


_HEADER_SCHEMA = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload binary"


def _records(archive: memoryview) -> Iterator[tuple]:
    at = 0
    while at < len(archive):
        size = 1024
        while (end := bytes(archive[at : at + size]).find(b"\r\n\r\n")) < 0:
            size *= 2
        fields = dict(line.split(": ", 1) for line in bytes(archive[at : at + end]).decode().split("\r\n")[1:])
        block = archive[at + end + 4 : at + end + 4 + int(fields["Content-Length"])]
        http_end = bytes(block[:1024]).index(b"\r\n\r\n")
        http = dict(line.split(": ", 1) for line in bytes(block[:http_end]).decode().split("\r\n")[1:])
        kind = fields["WARC-Type"]
        original = fields.get("WARC-Refers-To")
        yield (
            int(fields["WARC-Record-ID"][len("<urn:page:") : -1]),
            int(http["Content-Length"]),
            fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            kind,
            int(original[len("<urn:page:") : -1]) if original else None,
            None if kind == "revisit" else block[http_end + 4 :],
        )
        at += end + 4 + len(block) + len(RECORD_END)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read the records of archives back, one row each.

    A revisit has no ``payload``. Each archive is read whole by one task.
    """
    schema = pa.schema(
        [
            ("page_id", pa.int64()),
            ("payload_bytes", pa.int64()),
            ("payload_digest", pa.string()),
            ("record_type", pa.string()),
            ("refers_to", pa.int64()),
            ("payload", pa.binary()),
        ]
    )

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for record in _records(memoryview(zlib.decompress(content.as_buffer(), wbits=31))):
                    rows.append(record if payloads else (*record[:5], None))
                    held += len(record[5] or b"") + 200
                    if held > 8 << 20:
                        yield _batch(rows, schema)
                        rows, held = [], 0
                if rows:
                    yield _batch(rows, schema)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.where("length > 0").select("content").mapInArrow(parse, _HEADER_SCHEMA)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows))
    columns[5] = [None if p is None else bytes(p) for p in columns[5]]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
