"""All records and URLs in these tests are synthetic."""

import gzip
import random
from datetime import UTC, datetime, timedelta

from pyspark.sql import functions as F

from rollbook.llm.urls import canonical_url
from rollbook.llm.warc import parse_records, read_records, resolve_revisits
from tests.llm.support import with_conflicting_columns

PROFILE = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"
START = datetime(2024, 1, 1, tzinfo=UTC)


def record(
    record_id, record_type, url, offset_seconds, status, headers, payload=b"", fields=()
):
    http_message = (
        "\r\n".join([f"HTTP/1.1 {status} X", *headers, "\r\n"]).encode() + payload
    )
    warc_headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Target-URI": url,
        "WARC-Date": (
            None
            if offset_seconds is None
            else (START + timedelta(seconds=offset_seconds)).isoformat()
        ),
        "Content-Length": len(http_message),
    } | dict(fields)
    lines = [
        f"{field}: {value}"
        for field, value in warc_headers.items()
        if value is not None
    ]
    return (
        "\r\n".join(["WARC/1.1", *lines, "\r\n"]).encode() + http_message + b"\r\n\r\n"
    )


def response(
    record_id, url, offset_seconds, *headers, payload=b"body", status=200, fields=()
):
    return record(
        record_id, "response", url, offset_seconds, status, headers, payload, fields
    )


def revisit(record_id, url, offset_seconds, *headers, profile=PROFILE):
    return record(
        record_id,
        "revisit",
        url,
        offset_seconds,
        304,
        headers,
        fields={"WARC-Profile": profile},
    )


def parse_raw_records(spark, records):
    return parse_records(
        spark.createDataFrame([(raw,) for raw in records], "record binary")
    )


def test_canonical_urls(spark):
    cases = {
        "HTTP://User@Example.COM.:80": "http://example.com/",
        "<https://example.com:443/a/./b/../C#top>": "https://example.com/a/C",
        "https://example.com:80/a/..": "https://example.com:80/",
        "http://example.com/%7euser/%2f%zz%": "http://example.com/~user/%2F%zz%",
        "http://example.com?b=2&utm_source=x&a=9&&a=1": "http://example.com/?a=9&a=1&b=2",
        "http://[::1]:8080//x/?gclid=1": "http://[::1]:8080//x/",
        "not a url": None,
        "": None,
        None: None,
    }
    urls = spark.createDataFrame([(url,) for url in cases], "url string")
    assert dict(urls.select("url", canonical_url("url")).collect()) == cases


def test_parsing_preserves_payload_bytes_and_tolerates_malformed_records(spark):
    payload = bytes(range(256)) + b"\r\n\r\n" + b"x" * 2_000_000
    raw_record = response(
        "r", "http://example.com/é", 1.5, "X-Long: a", "\tb: c", payload=payload
    )
    parsed_df = parse_raw_records(
        spark, [raw_record, raw_record[:500], None, b"", b"\xff junk: 1\r\n\r\n"]
    )
    valid, truncated, *malformed = parsed_df.withColumn(
        "captured_at", F.unix_millis("captured_at")
    ).collect()
    assert valid[:4] == (
        "r",
        "response",
        "http://example.com/é",
        START.timestamp() * 1000 + 1500,
    )
    assert valid[5:] == (False, 200, [("X-Long", "a b: c")], payload)
    assert truncated.truncated and all(set(row) == {None} for row in malformed)


def test_plain_and_compressed_files_are_read_record_by_record(spark, tmp_path):
    payloads = [
        bytes(range(256)),
        b"",
        b"ends in a blank line\r\n\r\n",
        b"\r\n\r\nWARC \r\n",
        b"z",
    ]
    records = [
        response(i, "http://example.com/", i, payload=payload)
        for i, payload in enumerate(payloads)
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    actual = sorted(read_records(spark, str(tmp_path)).collect())
    assert actual == sorted(parse_raw_records(spark, records * 2).collect())


def test_http_validators_determine_revisit_outcome(spark):
    cases = [
        (['ETag: "1"'], ['etag: "1"'], "resolved"),
        (['ETag: "1"'], ['ETag: W/"1"'], "resolved"),
        (['ETag: W/"1"'], ['ETag: "1"'], "validator_mismatch"),
        (
            ['ETag: "1"', "Last-Modified: A"],
            ['ETag: "2"', "Last-Modified: A"],
            "validator_mismatch",
        ),
        (['ETag: "1"', "Last-Modified: A"], ["Last-Modified: A"], "resolved"),
        (["Last-Modified: A"], ["Last-Modified: B"], "validator_mismatch"),
        ([], ['ETag: "1"'], "validator_mismatch"),
        (['ETag: "1"'], [], "no_validator"),
        ([], [], "resolved"),
    ]
    records = []
    for i, (origin_headers, revisit_headers, _) in enumerate(cases):
        url = f"http://example.com/{i}"
        records += [
            response("full", url, 0, *origin_headers),
            revisit(i, url, 1, *revisit_headers),
        ]
    rows = sorted(resolve_revisits(parse_raw_records(spark, records)).collect())
    assert [row.outcome for row in rows] == [outcome for _, _, outcome in cases]
    assert all((row.payload == b"body") == (row.outcome == "resolved") for row in rows)


def test_only_permitted_headers_are_merged(spark):
    origin_headers = [
        "Content-Length: 4",
        "Vary: a",
        "vary: b",
        "Expires: old",
        "Date: old",
    ]
    revisit_headers = [
        "Content-Length: 0",
        "VARY: c",
        "Expires: new",
        "Connection: close, Expires",
        "Age: 1",
    ]
    url = "http://example.com/"
    records = parse_raw_records(
        spark,
        [
            response("full", url, 0, *origin_headers),
            revisit("again", url, 1, *revisit_headers),
        ],
    )
    merged = [": ".join(header) for header in resolve_revisits(records).first().headers]
    assert merged == [
        "Content-Length: 4",
        "Expires: old",
        "Date: old",
        "VARY: c",
        "Age: 1",
    ]


def test_origins_match_brute_force_search_with_skewed_urls(spark):
    rng = random.Random(0)
    offsets = [0, 1e-6, 0.5, 2, 3_600, 86_400 * 20, -86_400 * 30_000, 86_400 * 900]
    visits = [
        (f"{i:03}", rng.choice("aaabcdefgh"), rng.choice(offsets) + rng.choice(offsets))
        for i in range(600)
    ]
    responses, revisits = visits[:90], visits[90:]
    records = [
        response(record_id, f"http://example.com/{page}#x", offset)
        for record_id, page, offset in responses
    ]
    records += [
        revisit(record_id, f"http://EXAMPLE.com:80/{page}", offset)
        for record_id, page, offset in revisits
    ]
    expected = {
        record_id: max(
            [
                (t, origin_id)
                for origin_id, p, t in responses
                if p == page and t < offset
            ],
            default=(0, None),
        )[1]
        for record_id, page, offset in revisits
    }
    actual_df = resolve_revisits(parse_raw_records(spark, records)).select(
        "record_id", "origin_record_id"
    )
    assert sorted(actual_df.collect()) == sorted(expected.items())


def test_handles_edge_case_records_duplicates_and_conflicting_columns(spark):
    url = "http://example.com/"
    records = [
        *[response("empty", url, 0, payload=b""), revisit("twice", url, 9)] * 2,
        response("failed", url, 1, status=503),
        response("cut", url, 2, fields={"WARC-Truncated": "length"}),
        response("undated", url, None),
        revisit(None, url, 9, profile=None),
        revisit("no url", None, 9),
        revisit("no time", url, None),
        revisit(
            "by digest",
            url,
            9,
            profile="http://example.com/revisit/identical-payload-digest",
        ),
        None,
    ]
    rows = resolve_revisits(
        with_conflicting_columns(
            parse_raw_records(spark, records), "url", "at", "origin"
        )
    ).collect()
    assert sorted(((r.record_id, r.outcome, r.payload) for r in rows), key=str) == [
        ("no time", "no_earlier_response", None),
        ("no url", "no_earlier_response", None),
        *[("twice", "resolved", b"")] * 2,
        (None, "resolved", b""),
    ]
    assert resolve_revisits(parse_raw_records(spark, [])).collect() == []
