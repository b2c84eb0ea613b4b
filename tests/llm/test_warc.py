"""Tests for WARC round trips and the merged capture index. Pages and archive corruption are synthetic."""

import base64
import gzip
import hashlib
import random
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import sort_rows, random_text, with_clashing_columns
from tests.support import at, collect_dicts, make_df, collect_sorted_tuples
from wakeline.llm.capture_index import build_capture_index, merge_sorted, url_key
from wakeline.llm.warc import read_archives, write_archives

PAGE_SCHEMA = {
    "page_id": "bigint",
    "url": "string",
    "html": "string",
    "fetched_at": "timestamp",
}
CRAWLED_AT = at("01-01 00:00")


def pages(spark, rows):
    return with_clashing_columns(
        make_df(spark, [dict(zip(PAGE_SCHEMA, row)) for row in rows], PAGE_SCHEMA)
    )


def test_edge_case_pages_round_trip_and_large_duplicates_become_revisits(
    spark, tmp_path
):
    large_html = "é" * 500
    small_html = "x" * 999
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"
    page_bodies = [
        (1, large_html),
        (9, large_html),
        (9, large_html),
        (None, large_html),
        (2, small_html),
        (3, small_html),
        (4, None),
        (5, ""),
    ]
    page_bodies += [(6, warc_like_html), (7, random_text("long", 500_000))]
    urls = ["http://a.example/\r\nWARC-Type: x", None, "", "https://b.example/é ü"]
    rows = [
        (page_id, urls[i % 4], html) for i, (page_id, html) in enumerate(page_bodies)
    ]
    archives_df = write_archives(
        pages(spark, rows), f"file://{tmp_path}/new", CRAWLED_AT, archive_bytes=500
    )

    expected = []
    for page_id, html in page_bodies:
        payload = (html or "").encode()
        is_revisit = html == large_html and page_id != 9
        record = ("revisit", 9, None) if is_revisit else ("response", None, payload)
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *record,
                CRAWLED_AT,
            )
        )
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
        "fetched_at",
    )
    assert collect_sorted_tuples(
        read_archives(archives_df, with_payloads=True), *columns
    ) == sort_rows(expected)


def test_records_are_standard_gzip_members_readable_by_offset(spark, tmp_path):
    rows = [(page_id, f"http://a.example/{page_id}", "y" * 1000) for page_id in (1, 2)]
    archives_df = write_archives(
        pages(spark, rows).coalesce(1), str(tmp_path), CRAWLED_AT
    )
    records = []
    for capture in collect_dicts(read_archives(archives_df).orderBy("page_id")):
        gzip_member = Path(capture["archive"]).read_bytes()[capture["offset"] :][
            : capture["length"]
        ]
        header, _, remainder = (
            gzip.decompress(gzip_member).decode().partition("\r\n\r\n")
        )
        version, *header_lines = header.split("\r\n")
        records.append(dict(line.split(": ", 1) for line in header_lines))
        assert (version, remainder[int(records[-1]["Content-Length"]) :]) == (
            "WARC/1.1",
            "\r\n\r\n",
        )
    revisit, response = records
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert revisit["WARC-Refers-To-Target-URI"] == "http://a.example/2"
    assert revisit["WARC-Date"] == "2026-01-01T00:00:00Z"


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (lambda data: data[:-9], "cut short"),
        (
            lambda data: gzip.compress(gzip.decompress(data).replace(b"body", b"bodx")),
            "does not match",
        ),
    ],
)
def test_corrupt_archive_fails_job(spark, tmp_path, damage, complaint):
    archives_df = write_archives(
        pages(spark, [(1, "http://a.example", "body")]), str(tmp_path), CRAWLED_AT
    )
    (archive_path,) = tmp_path.iterdir()
    archive_path.write_bytes(damage(archive_path.read_bytes()))
    with pytest.raises(Exception, match=complaint):
        read_archives(archives_df).collect()


def test_reads_third_party_archive(spark, tmp_path):
    def make_record(block, **fields):
        header = "".join(
            f"WARC-{name.replace('_', '-')}: {value}\r\n"
            for name, value in fields.items()
        )
        return gzip.compress(
            f"WARC/1.0\r\n{header}Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n".encode()
        )

    digest = hashlib.sha1(b"body")
    archive_path = tmp_path / "other.warc.gz"
    fields = {
        "Date": "2026-01-01T00:00:00Z",
        "Payload_Digest": f"sha1:{base64.b32encode(digest.digest()).decode()}",
    }
    response = make_record(
        "HTTP/1.1 200 OK\r\n\r\nbody",
        Type="response",
        Target_URI="http://a.example/",
        **fields,
    )
    archive_path.write_bytes(make_record("software: other", Type="warcinfo") + response)
    captures_df = read_archives(
        spark.createDataFrame([(str(archive_path),)], "archive string")
    )
    assert collect_sorted_tuples(captures_df, "page_id", "url", "payload_digest") == [
        (None, "http://a.example/", digest.hexdigest())
    ]


def test_url_key_canonicalizes_to_surt():
    assert (
        url_key("HTTPS://me@www.News.example:443/A/?b=2&a=1#top")
        == "example,news)/a?a=1&b=2"
    )
    assert url_key("http://news.example:8080") == "example,news:8080)/"
    assert url_key(None) == url_key("") == ")/"


@settings(database=None)
@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=12))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(merge_sorted(runs)) == sorted(item for run in runs for item in run)


def test_index_is_globally_sorted_when_hot_url_spans_multiple_ranges(spark, tmp_path):
    rng = random.Random(2)
    hosts = ["busy", "www.busy", "busy", *"abcz"]
    rows = [
        (
            page_id,
            f"http://{rng.choice(hosts)}.example/",
            "",
            CRAWLED_AT + timedelta(hours=rng.randrange(5)),
        )
        for page_id in range(300)
    ]
    archives_df = write_archives(
        pages(spark, [*rows, rows[0]]), str(tmp_path), CRAWLED_AT, archive_bytes=5000
    )
    index_df = build_capture_index(read_archives(archives_df), range_captures=20)

    capture_counts, expected = Counter(), []
    for position, (key, _, page_id) in enumerate(
        sorted((url_key(url), t, n) for n, url, _, t in [*rows, rows[0]])
    ):
        capture_counts[key] += 1
        expected.append((position, key, page_id, capture_counts[key]))
    assert (
        collect_sorted_tuples(index_df, "position", "url_key", "page_id", "capture_no")
        == expected
    )


def test_empty_input_produces_no_archives_and_empty_index(spark, tmp_path):
    assert build_capture_index(
        read_archives(write_archives(pages(spark, []), str(tmp_path), CRAWLED_AT))
    ).isEmpty()
    assert not list(tmp_path.iterdir())
