"""Tests for WARC parsing and revisits. Records are synthetic; one file is truncated on purpose."""

import gzip
import random
from datetime import datetime

from pyspark.sql import functions as F

from tests.llm.corpus import sort_null_safe, table
from tillbook.llm.revisits import resolve_revisits
from tillbook.llm.warc import canonicalize_url, parse_records, read_archives

PROFILE = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"


def record(
    record_id, day, status, headers=(), body=b"", url="http://a.example/p", fields=()
) -> bytes:
    block = "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode() + body
    type_fields = (
        ["WARC-Type: revisit", PROFILE] if status == 304 else ["WARC-Type: response"]
    )
    lines = [
        "WARC/1.1",
        *type_fields,
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: {url}",
        *fields,
    ]
    lines += [
        f"WARC-Date: 2024-01-{day:02}T02:30:00Z",
        f"Content-Length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def parse_raw_records(spark, records):
    return parse_records(table(spark, [(raw,) for raw in records], "record binary"))


def test_warc_files_round_trip(spark, tmp_path):
    body = b"\xff\x00\r\n\r\nWARC/1.1\r\n" * 3
    records = [
        record(f"r{n}", n + 1, 200, ["X-Long: é", "\tb"], body) for n in range(3)
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    compressed = [gzip.compress(raw) for raw in records]
    (tmp_path / "whole.warc.gz").write_bytes(b"".join(compressed))
    (tmp_path / "cut.warc.gz").write_bytes(compressed[0] + compressed[1][:60])

    raw_df = read_archives(spark, str(tmp_path))
    expected = [raw[:-4] for raw in records]
    actual = [(row.record and bytes(row.record),) for row in raw_df.collect()]
    assert sort_null_safe(actual) == sort_null_safe(
        (x,) for x in [*expected, *expected, expected[0], None]
    )
    first = parse_records(raw_df).where("record_id = 'r0'").first()
    assert (first.date, first.http_status) == (datetime(2024, 1, 1, 2, 30), 200)
    assert (first.http_headers, first.payload) == ([("X-Long", "é b")], body)


def test_canonicalizes_urls(spark):
    cases = {
        "HTTPS://user@WWW.A.example:443/x/../P//q/./": "a.example/P/q",
        "http://a.example/p/?b=2&utm_source=z&a=1#top": "a.example/p?a=1&b=2",
        "http://a.example": "a.example",
        "http://a.example:8080/?gclid=1": "a.example:8080",
        "http://a.example:80/p": "a.example/p",
        "http://a.example:443/p": "a.example:443/p",
        "https://a.example:80/p": "a.example:80/p",
        "ftp://a.example/f": "ftp://a.example/f",
        "/no/host": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in cases], "url string")
    assert (
        dict(urls_df.withColumn("canonical", canonicalize_url(F.col("url"))).collect())
        == cases
    )


def test_revisit_validation_header_merging_and_malformed_records(spark):
    original_headers = [
        'ETag: "v2"',
        "Last-Modified: then",
        "Content-Length: 3",
        "Age: 1",
        "age: 2",
    ]
    revisit_headers = [
        'etag: W/"v2"',
        "Content-Length: 0",
        "AGE: 9",
        "Connection: close",
    ]
    body = b"new" * 1_000_000
    records = [
        record("old", 2, 200, ['ETag: "v1"'], b"old"),
        *[
            record(
                "new",
                4,
                200,
                original_headers,
                body,
                fields=["WARC-Payload-Digest: sha1:AA"],
            )
        ]
        * 2,
        record("error", 5, 500, ['ETag: "v2"'], b"oops"),
        record(
            "marked", 5, 200, ['ETag: "v2"'], b"n", fields=["WARC-Truncated: length"]
        ),
        record("short", 5, 200, ['ETag: "v2"'], b"0123456789")[:-9],
        record("early", 2, 304, ['ETag: "v1"']),
        record("same instant", 4, 304, ['ETag: "v1"']),
        record("fresh", 6, 304, revisit_headers, url="https://www.a.example/p/#x"),
        record("stale", 6, 304, ['ETag: "v1"', "Last-Modified: then"]),
        record(
            "digest", 6, 304, ['ETag: "v2"'], fields=["WARC-Payload-Digest: sha1:BB"]
        ),
        record("dated", 6, 304, ["Last-Modified: then"]),
        *[record("bare", 6, 304)] * 2,
        record("elsewhere", 6, 304, url="http://b.example/p"),
        record("no url", 6, 304, url=""),
        record("no date", 99, 304),
        None,
        b"",
        b"\xff not a record",
    ]
    rows = resolve_revisits(
        parse_raw_records(spark, records).withColumn("outcome", F.lit("x"))
    ).collect()
    actual = (
        (row.record_id, row.outcome, row.original_id, len(row.payload or ""))
        for row in rows
    )
    assert sort_null_safe(actual) == [
        ("bare", "unvalidated", "new", len(body)),
        ("bare", "unvalidated", "new", len(body)),
        ("dated", "validated", "new", len(body)),
        ("digest", "validator_mismatch", "new", 0),
        ("early", "no_earlier_response", None, 0),
        ("elsewhere", "no_earlier_response", None, 0),
        ("fresh", "validated", "new", len(body)),
        ("no date", "malformed", None, 0),
        ("no url", "malformed", None, 0),
        ("same instant", "validated", "old", 3),
        ("stale", "validator_mismatch", "new", 0),
    ]
    assert next(row.http_headers for row in rows if row.record_id == "fresh") == [
        ("Last-Modified", "then"),
        ("Content-Length", "3"),
        ("etag", 'W/"v2"'),
        ("AGE", "9"),
    ]


def test_compares_digests_only_with_same_algorithm_and_encoding(spark):
    def make_capture(record_id, day, status, digest, tag="v1"):
        fields = [f"WARC-Payload-Digest: {digest}"]
        return record(record_id, day, status, [f'ETag: "{tag}"'], fields=fields)

    records = [
        make_capture("page", 1, 200, "sha1:" + "A" * 32),
        make_capture("other algorithm", 2, 304, "md5:" + "0" * 33),
        make_capture("other encoding", 2, 304, "sha1:" + "0" * 40),
        make_capture("other encoding and tag", 2, 304, "sha1:" + "0" * 40, tag="v2"),
        make_capture("other value", 2, 304, "SHA1:" + "B" * 32),
    ]
    assert dict(
        resolve_revisits(parse_raw_records(spark, records))[
            "record_id", "outcome"
        ].collect()
    ) == {
        "other algorithm": "validated",
        "other encoding": "validated",
        "other encoding and tag": "validator_mismatch",
        "other value": "validator_mismatch",
    }


def test_hop_by_hop_headers_listed_in_connection_are_not_merged(spark):
    revisit_headers = [
        "Connection: close, X-Hop",
        "connection: x-other",
        "x-hop: 2",
        "X-Other: 2",
        "Age: 2",
    ]
    records = [
        record("page", 1, 200, ["X-Hop: 1", "Age: 1"]),
        record("again", 2, 304, revisit_headers),
    ]
    merged_headers = (
        resolve_revisits(parse_raw_records(spark, records)).first().http_headers
    )
    assert merged_headers == [("X-Hop", "1"), ("Age", "2")]


def test_revisits_match_brute_force_with_skewed_urls(spark, spread_out):
    rng = random.Random(0)
    captures = [
        (
            rng.choice([0, 0, rng.randint(1, 30)]),
            rng.randint(1, 28),
            f"r{n:03}",
            rng.random() < 0.1,
        )
        for n in range(600)
    ]
    records = [
        record(
            record_id,
            day,
            200 if is_full else 304,
            [],
            record_id.encode() * is_full,
            f"http://h/{page}",
        )
        for page, day, record_id, is_full in captures
    ]
    expected = []
    for page, day, record_id, is_full in captures:
        earlier = [
            other
            for other in captures
            if other[3] and other[0] == page and other[1] < day
        ]
        expected += [(record_id, max(earlier)[2] if earlier else None)] * (not is_full)
    actual_df = resolve_revisits(parse_raw_records(spark, records)).selectExpr(
        "record_id", "string(payload)"
    )
    assert sort_null_safe(actual_df.collect()) == sort_null_safe(expected)


def test_empty_input_returns_no_rows(spark):
    assert resolve_revisits(parse_raw_records(spark, [])).collect() == []
