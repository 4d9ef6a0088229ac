"""Test WARC I/O and revisit resolution on a synthetic crawl that includes deliberately corrupted files."""

import gzip
import random

import pytest
from pyspark.sql.functions import array, col, isnull, lit, struct

from adloom.llm.revisits import canonicalize_url, resolve_crawl, resolve_revisits
from adloom.llm.warc import (
    format_headers,
    get_header_value,
    index_warc,
    build_warc_record,
    with_payloads,
    write_warc,
)
from tests.support.compare import assert_same_rows, collect_tuples

URL = "http://example.org/a"


def record(record_type, name, url, capture_time, http_head, body=b"", warc="") -> bytes:
    block = f"HTTP/1.1 {http_head}\r\n\r\n".encode() + body
    date = (
        capture_time
        if isinstance(capture_time, str)
        else f"2021-01-01T{capture_time // 60:02d}:{capture_time % 60:02d}:00Z"
    )
    header = f"WARC/1.1\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: {name}\r\nwarc-target-uri: {url}\r\n"
    header += f"WARC-Date: {date}\r\n{warc}Content-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def response(name, time, headers="", body=b"", url=URL, status="200 OK", warc=""):
    return record(
        "response", name, url, time, f"{status}\r\n{headers}".strip(), body, warc
    )


def revisit(name, time, headers="", url=URL, warc=""):
    return record(
        "revisit", name, url, time, f"304 Not Modified\r\n{headers}".strip(), warc=warc
    )


def resolve_payloads(spark, warc_dir):
    index_df = index_warc(spark, str(warc_dir)).withColumns(
        {"url": lit("extra"), "outcome": lit(None)}
    )
    return with_payloads(resolve_revisits(index_df), str(warc_dir))


def test_canonicalizes_urls(spark):
    cases = {
        "<HTTP://me@Example.ORG:80?b=2&utm_source=x&a=1#top>": "http://example.org/?a=1&b=2",
        "https://example.org:443/A/?": "https://example.org/A/",
        "https://example.org:80/": "https://example.org:80/",
        "no address": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in cases], "url string")
    assert (
        dict(collect_tuples(urls_df.select("url", canonicalize_url(col("url")))))
        == cases
    )


@pytest.mark.parametrize(
    "name, pack",
    [
        ("a.warc", b"".join),
        ("a.warc.gz", lambda records: b"".join(map(gzip.compress, records))),
        ("whole.warc.gz", lambda records: gzip.compress(b"".join(records))),
    ],
)
def test_revisit_outcomes_headers_and_payloads(spark, tmp_path, name, pack):
    large_payload = random.Random(0).randbytes(300_000) + b"\r\n\r\nWARC/1.1\r\n"
    response_headers = (
        'Content-Length: 3\r\nETag: "v1"\r\nVary: a\r\nVary: b\r\nServer: one\r\n two'
    )
    revisit_headers = 'etag: W/"v1"\r\nVary: c\r\nContent-Length: 0\r\nConnection: close, X-Hop\r\nX-Hop: 1'
    records = [
        revisit("early", 10),
        response("first", 10, response_headers, b"old"),
        response("missing", 20, status="404 Not Found"),
        response("cut", 21, warc="WARC-Truncated: length\r\n"),
        *[revisit("twice", 200, revisit_headers, "HTTP://EXAMPLE.org:80/a#x")] * 2,
        response("loser", 300, body=b"tie"),
        response(
            "second",
            300,
            "Last-Modified: Monday",
            large_payload,
            warc="WARC-Payload-Digest: sha1:A\r\n",
        ),
        revisit("stale", 301, 'ETag: "v1"'),
        revisit("by time", 302, "Last-Modified: Monday"),
        revisit(
            "by digest",
            303,
            "Last-Modified: Monday",
            warc="WARC-Payload-Digest: sha1:B\r\n",
        ),
        revisit("elsewhere", 304, url="http://example.org/b"),
        revisit("undated", "soon"),
        revisit("nowhere", 305, url=""),
    ]
    (tmp_path / name).write_bytes(pack(records))
    merged_headers = (
        'Content-Length: 3\r\nServer: one two\r\netag: W/"v1"\r\nVary: c\r\n'
    )
    result_df = resolve_payloads(spark, tmp_path)
    assert_same_rows(
        result_df.select(
            "record_id",
            "outcome",
            "source_id",
            format_headers(col("headers")),
            "payload",
        ),
        [
            *[("twice", "resolved", "first", merged_headers, b"old")] * 2,
            (
                "by time",
                "resolved",
                "second",
                "Last-Modified: Monday\r\n",
                large_payload,
            ),
            *[
                (name, "validator_mismatch", "second", None, None)
                for name in ("stale", "by digest")
            ],
            *[
                (name, "no_earlier_response", None, None, None)
                for name in ("early", "elsewhere")
            ],
            *[(name, "unusable", None, None, None) for name in ("undated", "nowhere")],
        ],
    )


def test_latest_prior_response_matches_brute_force_with_skewed_urls(spark, tmp_path):
    rng = random.Random(0)
    urls = [f"{URL}/{rng.choice([0, rng.randrange(20)])}" for _ in range(900)]
    captures = list(
        zip(
            urls,
            rng.sample(range(1440), 900),
            rng.choices([True, False], [1, 6], k=900),
        )
    )
    for part in range(3):
        records = [
            (response if is_response else revisit)(time, time, url=url)
            for url, time, is_response in captures[part::3]
        ]
        (tmp_path / f"{part}.warc").write_bytes(b"".join(records))
    expected = [
        (
            time,
            max(
                (
                    t
                    for u, t, other_is_response in captures
                    if other_is_response and u == url and t < time
                ),
                default=None,
            ),
        )
        for url, time, is_response in captures
        if not is_response
    ]
    result_df = resolve_payloads(spark, tmp_path).select(
        col("record_id").cast("int"), col("source_id").cast("int")
    )
    assert_same_rows(result_df, expected)


def test_corrupt_files_yield_valid_records_and_an_error_row(spark, tmp_path):
    valid_record = response("sound", 1, body=b"text")
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(valid_record) + gzip.compress(valid_record)[:30]
    )
    (tmp_path / "cut.warc").write_bytes(valid_record + valid_record[:-9])
    (tmp_path / "junk.warc").write_bytes(b"no archive")
    (tmp_path / "empty.warc").write_bytes(b"")
    result_df = index_warc(spark, str(tmp_path)).select("place.path", isnull("error"))
    truncated_file_rows = [
        (name, is_valid)
        for name in ("cut.warc", "cut.warc.gz")
        for is_valid in (True, False)
    ]
    assert_same_rows(result_df, [*truncated_file_rows, ("junk.warc", False)])


def test_reader_recovers_after_corrupt_records_and_reports_errors(spark, tmp_path):
    def flip_bit(data: bytes, offset: int) -> bytes:
        return data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :]

    corruptors = {
        "start.warc.gz": lambda data: flip_bit(gzip.compress(data), 0),
        "middle.warc.gz": lambda data: flip_bit(gzip.compress(data), 60),
        "payload.warc.gz": lambda data: flip_bit(gzip.compress(data, 0), 20_000),
        "cut.warc.gz": lambda data: gzip.compress(data)[:30_000],
        "cut.warc": lambda data: data[:-60],
    }
    noise = random.Random(0).randbytes(40_000) + b"\x1f\x8b\x08 WARC/ and so on " * 5
    for name, corrupt in corruptors.items():
        url, pack = f"{URL}/{name}", gzip.compress if name.endswith(".gz") else bytes
        old_record, new_record = (
            pack(response(n, time, body=n.encode(), url=url))
            for n, time in (("old", 1), ("new", 3))
        )
        corrupt_record = corrupt(response("lost", 4, body=noise, url=url))
        (tmp_path / name).write_bytes(
            corrupt_record
            + old_record
            + corrupt_record
            + new_record
            + pack(revisit(name, 5, url=url))
        )
    rows = collect_tuples(
        resolve_crawl(spark, str(tmp_path)).select(
            "record_id", "outcome", "payload", "error"
        )
    )
    assert_same_rows(
        [row for row in rows if not row[3]],
        [(n, "resolved", b"new", None) for n in corruptors],
    )
    error_rows = [(outcome, error.split()[5]) for _, outcome, _, error in rows if error]
    assert_same_rows(error_rows, [("damaged", name) for name in corruptors] * 2)


def test_very_long_headers_are_not_truncated(spark, tmp_path):
    filler = "a" * (2 << 20)
    long_fields = {"status": f"200 {filler}", "warc": f"WARC-Note: {filler}\r\n"}
    response_record = response(
        "stored", 1, f'X-Long: {filler}\r\nETag: "v"', b"body", **long_fields
    )
    (tmp_path / "a.warc").write_bytes(
        response_record + revisit("again", 2, 'ETag: "v"')
    )
    result_df = resolve_crawl(spark, str(tmp_path))
    assert collect_tuples(
        result_df.select("payload", get_header_value("headers", "X-Long"))
    ) == [(b"body", filler)]


def test_records_round_trip_and_empty_directory_returns_no_rows(spark, tmp_path):
    assert resolve_payloads(spark, tmp_path).count() == 0
    rows = [("a", b"\x00\xff\r\n"), ("é", b""), ("b", None)]
    headers = array(
        struct(lit("WARC-Record-ID").alias("name"), col("id").alias("value"))
    )
    records_df = spark.createDataFrame(rows, "id string, block binary")
    write_warc(
        records_df.select(build_warc_record(headers, col("block")).alias("record")),
        str(tmp_path),
    )
    result_df = with_payloads(index_warc(spark, str(tmp_path)), str(tmp_path))
    assert_same_rows(
        result_df.select(get_header_value("warc_headers", "warc-record-id"), "payload"),
        rows[:2],
    )
