"""Test the WARC round trip, file format and merged index using synthetic pages."""

import base64
import gzip
import hashlib
import re
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowtide.llm.capture_index import loser_tree_merge, url_key
from rowtide.llm.warc import UNKNOWN_DATE, write_archive
from rowtide.llm.warc_records import Capture, build_record, parse_record
from tests.llm.corpus import sort_rows, random_text

HOT_URL = "https://www.example.com/news"
PAGES = [
    *(
        (n, HOT_URL, f"<p>{n % 7}", f"2024-03-{1 + n * 11 % 28:02} 02:30:00")
        for n in range(150)
    ),
    *(
        (n, f"http://host{n % 13}.example.org/{n}", random_text(n, 40), None)
        for n in range(150, 250)
    ),
    (-1, None, None, None),
    (300, "", "", None),
    (
        301,
        "http://example.net/a b\r\nWARC-Type: é",
        "한글\r\n\r\nWARC/1.1\r\n\r\n",
        None,
    ),
    (302, "not a url", random_text(0, 100_000), None),
    *[(303, "http://example.net/twice", "the same row", None)] * 2,
    (None, "http://example.net/no-id", "the same row", None),
]


def make_pages(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string, at string")
    return df.withColumns(
        dict.fromkeys(("payload", "digest", "date", "file"), F.lit(0))
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("archive"))
    captured_at = F.col("at").cast("timestamp_ntz")
    return write_archive(
        make_pages(spark, PAGES),
        target,
        captured_at,
        file_bytes=8000,
        captures_per_part=20,
    )


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.tuples(st.integers(0, 9))).map(sorted), max_size=12))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(loser_tree_merge(runs)) == sorted(item for run in runs for item in run)


def test_round_trips_all_pages_and_deduplicates_payloads(archive):
    expected = []
    for page_id, _, html, _ in PAGES:
        payload = (html or "").encode()
        matching_ids = (n for n, _, other, _ in PAGES if (other or "") == (html or ""))
        first_id = min(n for n in matching_ids if n is not None)
        record_fields = (
            ("response", None, payload)
            if page_id == first_id
            else ("revisit", first_id, None)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), digest, *record_fields))
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert sort_rows(archive.read().select(*columns).collect()) == sort_rows(expected)


def test_files_are_valid_gzipped_warc_and_revisits_reference_responses(archive):
    headers = []
    for file in Path(archive.folder, "records").iterdir():
        buffer = gzip.decompress(file.read_bytes())
        while buffer:
            header, buffer = buffer.split(b"\r\n\r\n", 1)
            headers.append(dict(re.findall(rb"\r\n([\w-]+): ([^\r]*)", header)))
            length = int(headers[-1][b"Content-Length"])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and buffer[length : length + 4] == b"\r\n\r\n"
            )
            buffer = buffer[length + 4 :]
    response_ids = {
        h[b"WARC-Record-ID"] for h in headers if h[b"WARC-Type"] == b"response"
    }
    referenced_ids = {
        h[b"WARC-Refers-To"] for h in headers if h[b"WARC-Type"] == b"revisit"
    }
    assert (
        len(headers) == len(PAGES)
        and len(referenced_ids) == 9
        and referenced_ids <= response_ids
    )


def test_index_is_globally_sorted_and_hot_url_spans_partitions(archive):
    index = (
        archive.index()
        .orderBy("part", "place")
        .select("url_key", "date", "page_id")
        .collect()
    )
    assert len(index) == len(PAGES) and index == sorted(index)
    assert index[0]["date"] == UNKNOWN_DATE
    history = archive.history("HTTP://example.com:80/news#top").collect()
    expected = sorted(
        (ts.replace(" ", "T") + "Z", n) for n, url, _, ts in PAGES if url == HOT_URL
    )
    assert [(row.date, row.page_id) for row in history] == expected
    assert len({row.part for row in history}) > 4


def test_url_key_canonicalizes_urls(spark):
    expected = {
        "https://me@WWW.Example.com:443/A?y=2&x=1#top": "com,example)/a?x=1&y=2",
        "http://blog.example.com:8080": "com,example,blog:8080)/",
        None: ")/",
    }
    actual = (
        spark.range(1)
        .select(*(url_key(F.lit(url).cast("string")) for url in expected))
        .first()
    )
    assert list(actual) == list(expected.values())


def test_small_payloads_can_skip_deduplication_and_timestamps_are_utc(
    spark, tmp_path, as_if_huge
):
    rows = [(n, HOT_URL, html, None) for n, html in enumerate(["abc", "abcd"] * 15)]
    stored = write_archive(
        make_pages(spark, rows), str(tmp_path), F.timestamp_seconds(F.lit(61)), 4
    )
    actual = stored.read().select("page_id", "refers_to", "date").collect()
    expected = [
        (n, 1 if n % 2 and n > 1 else None, "1970-01-01T00:01:01Z") for n in range(30)
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_detects_corrupt_payload():
    record = gzip.decompress(
        build_record(Capture(1, HOT_URL, UNKNOWN_DATE), b"original", None)
    )
    with pytest.raises(ValueError, match="damaged"):
        parse_record(gzip.compress(record.replace(b"original", b"0riginal")))


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert write_archive(make_pages(spark, []), str(tmp_path)).read().collect() == []
