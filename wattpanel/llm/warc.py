"""Read and write WARC (ISO 28500) web archives, either uncompressed or gzipped per record."""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattpanel.llm.execution import Columns, map_stream

HEADERS_TYPE = "array<struct<name: string, value: string>>"

# Maps output columns to the WARC header fields they are read from.
_FIELDS = {
    "record_id": "warc-record-id",
    "type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "profile": "warc-profile",
    "truncated": "warc-truncated",
}
_RESPONSE_SCHEMA = f"status int, headers {HEADERS_TYPE}, payload binary"
_SCHEMA = ", ".join(
    [*(f"{name} string" for name in _FIELDS), _RESPONSE_SCHEMA, "error string"]
)

_GZIP_MAGIC = b"\x1f\x8b"
_BATCH_BYTES = 4 * 1024 * 1024
_RECORD_OVERHEAD = 1024


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read WARC records from a directory or glob. Each task holds the raw bytes of one file in memory at a time."""
    return parse_records(spark.read.format("binaryFile").load(path))


def parse_records(archives_df: DataFrame) -> DataFrame:
    """Parse the archives in the ``content`` column into one row per record. Null or empty archives produce no rows.

    The columns are ``record_id``, ``type``, ``url``, ``date``, ``profile`` and ``truncated``, each null if absent or
    malformed; the HTTP ``status`` and ``headers``, if there is a response; and the raw ``payload``.
    Corrupt input produces a row with only ``error`` set, and parsing resumes at the next record that can be found.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows, n_bytes = [], 0
        for content in (
            content for batch in batches for content in batch["content"].drop_null()
        ):
            for row in _iter_records(content.as_py()):
                rows.append(row)
                n_bytes += _RECORD_OVERHEAD + len(row[-2] or b"")
                if n_bytes >= _BATCH_BYTES:
                    yield list(zip(*rows))
                    rows, n_bytes = [], 0
        if rows:
            yield list(zip(*rows))

    records_df = map_stream(
        archives_df.select(F.col("content").cast("binary")), parse_batches, _SCHEMA
    )
    return records_df.withColumns(
        {"date": F.try_to_timestamp("date"), "url": F.btrim("url", F.lit("<>"))}
    )


def format_record(
    fields: Mapping[str, Column], status: Column, headers: Column, payload: Column
) -> Column:
    """Serialize an HTTP response as a binary WARC record, omitting null fields. ``status`` has the form '200 OK'."""
    http_header_lines = F.transform(
        headers, lambda header: F.concat(header["name"], F.lit(": "), header["value"])
    )
    http_head = F.concat_ws(
        "\r\n", F.concat(F.lit("HTTP/1.1 "), status), http_header_lines, F.lit("\r\n")
    )
    body = F.coalesce(payload.cast("binary"), F.lit(b""))
    fields = {
        **fields,
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_head) + F.length(body),
    }
    warc_header_lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    record_head = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), *warc_header_lines, F.lit(""), http_head
    )
    return F.concat(record_head.cast("binary"), body, F.lit(b"\r\n\r\n"))


def _iter_records(content: bytes) -> Iterator[tuple]:
    stream = (
        gzip.GzipFile(fileobj=io.BytesIO(content))
        if content.startswith(_GZIP_MAGIC)
        else io.BytesIO(content)
    )
    is_resyncing = False
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                record = _parse_record(stream)
                is_resyncing = record[-1] is not None
                yield record
            elif line.strip() and not is_resyncing:
                is_resyncing = True
                yield _make_error_record("text outside a record")
    except (OSError, EOFError, zlib.error):
        yield _make_error_record("broken compression")


def _parse_record(stream: BinaryIO) -> tuple:
    fields = {name.lower(): value for name, value in _parse_headers(stream, "utf-8")}
    length = fields.get("content-length", "")
    if not length.isdecimal() or len(length) > 9:
        return _make_error_record("no usable Content-Length")
    block = stream.read(int(length))
    if len(block) < int(length):
        return _make_error_record("the archive ends within a record")

    status, headers = None, None
    if block.startswith(b"HTTP/"):
        response = io.BytesIO(block)
        code = b"".join(response.readline().split()[1:2])
        status = int(code) if code.isdigit() and len(code) == 3 else None
        headers = _parse_headers(response, "latin-1")
        block = response.read()
    return *map(fields.get, _FIELDS.values()), status, headers, block, None


def _parse_headers(stream: BinaryIO, encoding: str) -> list[tuple[str, str]]:
    """Parse (name, value) pairs up to the next empty line, unfolding continuation lines that start with whitespace."""
    headers = []
    while line := stream.readline().rstrip(b"\r\n").decode(encoding, "replace"):
        if line[0] in " \t" and headers:
            name, value = headers.pop()
            value += " " + line.lstrip(" \t")
        else:
            name, _, value = line.partition(":")
        headers.append((name.strip(), value.strip(" \t")))
    return headers


def _make_error_record(reason: str) -> tuple:
    return *[None] * (len(_FIELDS) + 3), reason
