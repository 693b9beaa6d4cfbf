"""Test WARC parsing and revisit resolution. All records, including the malformed ones, are synthetic."""

from __future__ import annotations

import datetime as dt
import gzip
import random

from pyspark.sql import functions as F

from tests.llm.support import collect_by_id, with_conflicting_columns
from tests.support import values
from wattpanel.llm.revisits import canonical_url, resolve_revisits
from wattpanel.llm.warc import format_record, parse_records, read_records
from wattpanel.session import create_local_dataframe

PROFILE_HEADER = (
    "WARC-Profile: http://netpreserve.org/warc/1.0/revisit/server-not-modified\r\n"
)


def make_warc_record(
    record_id: str,
    url: str,
    offset_seconds: int | None,
    block: bytes,
    warc_type: str = "response",
    more: str = "",
) -> bytes:
    date = (
        "soon"
        if offset_seconds is None
        else f"{dt.datetime(2024, 1, 1) + dt.timedelta(seconds=offset_seconds):%Y-%m-%dT%H:%M:%SZ}"
    )
    header = f"WARC/1.0\r\nWARC-Type: {warc_type}\r\nWARC-Record-ID: {record_id}\r\nWARC-Date: {date}\r\nWARC-Target-URI: {url}\r\n"
    return (
        f"{header}{more}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def make_http_response(status: int, *headers: str, body: bytes = b"") -> bytes:
    return "\r\n".join([f"HTTP/1.1 {status} Status", *headers, "", ""]).encode() + body


def make_revisit_record(
    record_id: str, url: str, offset_seconds: int | None, *headers: str
) -> bytes:
    return make_warc_record(
        record_id,
        url,
        offset_seconds,
        make_http_response(304, *headers),
        "revisit",
        PROFILE_HEADER,
    )


def parse_archives(spark, *archives: bytes | None):
    return parse_records(
        with_conflicting_columns(
            create_local_dataframe(
                spark, [(archive,) for archive in archives], "content binary"
            )
        )
    )


def test_plain_and_compressed_files_yield_same_records(spark, tmp_path):
    body = b"\xff\x00\r\n\r\nWARC/1.0\r\n" * 400_000
    response = make_http_response(200, "X-Long: one", "\ttwo", "x:1", body=body)
    records = [
        make_warc_record("a", "<http://a.example/>", 0, response),
        make_warc_record("b", "", 1, b"i"),
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    rows = read_records(spark, str(tmp_path)).orderBy("record_id").collect()
    assert rows[0] == rows[1] and rows[2] == rows[3]
    assert (rows[0].url, rows[0].status, rows[0].payload == body) == (
        "http://a.example/",
        200,
        True,
    )
    assert list(map(tuple, rows[0].headers)) == [("X-Long", "one two"), ("x", "1")]
    assert (rows[2].status, rows[2].headers, rows[2].payload) == (None, None, b"i")


def test_reports_corruption_and_continues_parsing(spark):
    valid_record = make_warc_record(
        "good", "http://a.example/", 0, make_http_response(200, body=b"page")
    )
    archives = [
        None,
        b"",
        b"junk\nmore\n" + valid_record,
        b"WARC/1.0\r\n\r\nlost\r\n" + valid_record,
    ]
    archives += [valid_record[:-7], gzip.compress(valid_record)[:40]]
    parsed_df = parse_archives(spark, *archives)
    assert values(parsed_df.where("error IS NULL"), "record_id") == ["good", "good"]
    assert values(parsed_df.where("error IS NOT NULL"), "error") == [
        "broken compression",
        "no usable Content-Length",
        "text outside a record",
        "the archive ends within a record",
    ]


def test_formatted_records_round_trip(spark):
    original_df = parse_archives(
        spark,
        make_warc_record(
            "a",
            "http://a.example/é",
            0,
            make_http_response(200, "A: b", "A: c", body=b"\xff\r\n"),
        ),
    )
    fields = {"WARC-Target-URI": F.col("url"), "WARC-Profile": F.col("profile")}
    serialized = format_record(
        fields, F.lit("200 OK"), original_df.headers, original_df.payload
    )
    reparsed_df = parse_records(original_df.select(serialized.alias("content")))
    columns = ["url", "profile", "status", "headers", "payload", "error"]
    assert (
        reparsed_df.select(columns).collect() == original_df.select(columns).collect()
    )


def test_canonical_urls(spark):
    # The first URL contains dummy credentials.
    cases = {
        "HTTP://User:pw@A.Example:80": "http://a.example/",
        "https://a.example:443/P/q?b=2&utm_source=x&a=1#top": "https://a.example/P/q?a=1&b=2",
        "https://a.example:80/?utm_medium=y": "https://a.example:80/",
        "http://a.example?why?": "http://a.example/?why?",
        "dns:a.example": None,
        "": None,
        None: None,
    }
    urls_df = create_local_dataframe(spark, [(url,) for url in cases], "url string")
    assert dict(urls_df.select("url", canonical_url(F.col("url"))).collect()) == cases


def test_etag_and_last_modified_validation(spark):
    monday = "Last-Modified: Mon"
    friday = "Last-Modified: Fri"
    cases = [
        (['ETag: "1"', monday], ['etag: "1"', friday], "resolved"),
        (['ETag: "1"', monday], ['ETag: "2"', monday], "changed"),
        (['ETag: "1"'], ['ETag: W/"1"'], "resolved"),
        (['ETag: W/"1"'], ['ETag: "1"'], "changed"),
        (['ETag: "1"', monday], [monday], "resolved"),
        ([monday], [friday], "changed"),
        ([monday], ['ETag: "1"'], "unverified"),
        ([], [], "unverified"),
    ]
    archives = [
        make_warc_record(
            "full",
            f"http://{i}.example",
            0,
            make_http_response(200, *original_headers, body=b"page"),
        )
        + make_revisit_record(str(i), f"HTTP://{i}.example/#x", 5, *revisit_headers)
        for i, (original_headers, revisit_headers, _) in enumerate(cases)
    ]
    actual = values(
        resolve_revisits(parse_archives(spark, *archives)),
        "record_id",
        "outcome",
        "payload",
    )
    assert actual == [
        (str(i), case[2], b"page" if case[2] == "resolved" else None)
        for i, case in enumerate(cases)
    ]


def test_only_permitted_headers_are_updated(spark):
    original_headers = [
        'ETag: "1"',
        "Content-Length: 4",
        "Link: a",
        "Link: b",
        "Server: old",
        "Content-Encoding: br",
    ]
    revisit_headers = [
        'ETag: "1"',
        "Content-Length: 0",
        "LINK: c",
        "Content-Encoding: gzip",
    ]
    revisit_headers += ["Connection: close, X-Hop", "X-Hop: 1"]
    archive = make_warc_record(
        "a", "http://a.example", 0, make_http_response(200, *original_headers)
    ) + make_revisit_record("b", "http://a.example", 1, *revisit_headers)
    merged_headers = [
        ": ".join(header)
        for header in resolve_revisits(parse_archives(spark, archive)).first().headers
    ]
    assert merged_headers == [
        "Content-Length: 4",
        "Server: old",
        "Content-Encoding: br",
        'ETag: "1"',
        "LINK: c",
    ]


def test_originals_match_brute_force_with_skewed_urls_and_timestamp_ties(spark):
    rng = random.Random(1)
    archives = []
    captures = {200: [], 304: [], 404: [], 206: []}
    for i, status in enumerate(rng.choices(list(captures), [2, 8, 1, 1], k=900)):
        url, offset_seconds = (
            f"http://{rng.choice([0, rng.randrange(40)])}.example",
            900 * rng.randrange(100),
        )
        record_id = f"{i:04}"
        archives.append(
            make_warc_record(
                record_id,
                url,
                offset_seconds,
                make_http_response(status, "ETag: x", body=record_id.encode()),
            )
        )
        captures[status].append((record_id, url, offset_seconds))
    expected = {}
    for record_id, url, offset_seconds in captures[304]:
        candidates = [
            (original_offset, original_id)
            for original_id, original_url, original_offset in captures[200]
            if original_url == url and original_offset < offset_seconds
        ]
        expected[record_id] = (
            (max(candidates)[1], max(candidates)[1].encode())
            if candidates
            else (None, None)
        )
    actual = collect_by_id(
        resolve_revisits(parse_archives(spark, *archives)), "record_id"
    )
    assert {
        record_id: (row.original_id, row.payload) for record_id, row in actual.items()
    } == expected


def test_edge_case_records_and_extra_columns(spark):
    url = "http://a.example"
    original = make_warc_record("full", url, 0, make_http_response(200, "ETag: x"))
    revisit = make_revisit_record("twice", url, 9, "ETag: x")
    truncated = make_warc_record(
        "short",
        url,
        5,
        make_http_response(200, "ETag: y"),
        more="WARC-Truncated: length\r\n",
    )
    edge_cases = [
        make_revisit_record("undated", url, None),
        make_revisit_record("nowhere", "?", 9),
        make_warc_record("bare", url, 9, b"", "revisit", PROFILE_HEADER),
    ]
    digest_revisit = make_warc_record(
        "other profile",
        url,
        9,
        make_http_response(200),
        "revisit",
        "WARC-Profile: identical-payload-digest\r\n",
    )
    records_df = with_conflicting_columns(
        parse_archives(
            spark,
            original,
            original,
            truncated,
            revisit,
            revisit,
            digest_revisit,
            b"junk",
            *edge_cases,
        )
    )
    assert values(resolve_revisits(records_df), "record_id", "outcome") == [
        ("bare", "unverified"),
        ("nowhere", "no_original"),
        ("twice", "resolved"),
        ("twice", "resolved"),
        ("undated", "no_original"),
    ]


def test_empty_table(spark):
    assert resolve_revisits(parse_archives(spark)).collect() == []
