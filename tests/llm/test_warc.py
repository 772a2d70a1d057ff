"""Tests for WARC round trips and capture index ordering. All pages are synthetic."""

import gzip
import hashlib
import io
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql.functions import timestamp_seconds

from fantally.llm import capture_index
from fantally.llm.capture_index import (
    build_capture_index,
    merge_sorted,
    resolve_revisits,
    url_key,
)
from fantally.llm.warc import read_archives, read_crawl, write_archives
from fantally.llm.warc_records import decode_records, encode_record
from tests.llm.corpus import as_multiset, make_documents_df, random_text
from tests.support import make_df

PAGES_SCHEMA = "page_id bigint, url string, html string"
SUMMARY_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]


def round_trip_warc(spark, rows, folder, **options):
    """Write pages to WARC and read them back, using page_id as the capture time in epoch seconds."""
    pages_df = make_documents_df(spark, rows, PAGES_SCHEMA)
    write_archives(pages_df, str(folder), timestamp_seconds("page_id"), **options)
    return read_archives(spark, str(folder))


def expected_summary(page_id, html, refers_to=None):
    payload = (html or "").encode()
    record_type = "response" if refers_to is None else "revisit"
    return (
        page_id,
        len(payload),
        hashlib.sha1(payload).hexdigest(),
        record_type,
        refers_to,
    )


def test_edge_case_pages_round_trip_and_large_duplicates_refer_to_latest_capture(
    spark, tmp_path
):
    large_html, small_html = "é" * 500, "x" * 999
    revisits = [
        (1, "x://a/1", large_html),
        (1, "x://a/1", large_html),
        (None, None, large_html),
    ]
    responses = [
        (9, "x://a/9", large_html),
        (9, "x://a/9", large_html),
        (2, "x://a/2", small_html),
        (3, "x://a/3", small_html),
        (4, None, None),
        (5, "", ""),
        (6, "x://a/é b\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\0😀\r\n\r\n"),
        (-7, "x://a/long", random_text(random.Random(1), 300_000)),
    ]
    records_df = round_trip_warc(spark, revisits + responses, tmp_path)
    stored_rows = (
        records_df.filter("record_type = 'response'")
        .select("page_id", "payload")
        .collect()
    )
    assert as_multiset(stored_rows) == as_multiset(
        (page_id, (html or "").encode()) for page_id, _, html in responses
    )
    assert (
        records_df.filter("page_id = 6").first().url
        == "x://a/é%20b%0D%0AWARC-Type:%20revisit"
    )

    resolved_df = resolve_revisits(build_capture_index(records_df, f"{tmp_path}/index"))
    expected = [expected_summary(page_id, html) for page_id, _, html in responses]
    expected += [
        expected_summary(page_id, html, refers_to=9) for page_id, _, html in revisits
    ]
    assert as_multiset(resolved_df.select(SUMMARY_COLUMNS).collect()) == as_multiset(
        expected
    )


def test_writes_standard_warc_and_ignores_unlisted_files(spark, tmp_path):
    records_df = round_trip_warc(spark, [(61, "x://a/", "hi")], tmp_path)
    (warc_path,) = tmp_path.glob("*.warc.gz")
    warc_header, http_header, payload, _ = gzip.decompress(
        warc_path.read_bytes()
    ).split(b"\r\n\r\n")
    assert warc_header.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert b"\r\nWARC-Date: 1970-01-01T00:01:01.000000Z\r\n" in warc_header
    assert (
        warc_header.endswith(b"Content-Length: %d" % (len(http_header) + 6))
        and payload == b"hi"
    )

    (tmp_path / "left-by-a-lost-task.warc.gz").write_bytes(warc_path.read_bytes())
    assert records_df.count() == 1
    with pytest.raises(AnalysisException, match="already exists"):
        round_trip_warc(spark, [], tmp_path)


@pytest.mark.parametrize(
    "damage", [lambda data: data[:-3], lambda data: data[:20] + data[25:]]
)
def test_decode_records_raises_on_corrupt_file(damage):
    with pytest.raises(ValueError, match="offset 0"):
        list(
            decode_records(
                io.BytesIO(damage(encode_record({"WARC-Type": "resource"}, b"abc")))
            )
        )


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=12))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(merge_sorted(runs)) == sorted(item for run in runs for item in run)


def test_index_is_sorted_and_hot_url_spans_range_partitions(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(capture_index, "CAPTURES_PER_RANGE", 40)
    rng = random.Random(2)
    urls = ["https://hot.example/"] * 20 + [
        f"http://s{n % 7}.example/é{n}" for n in range(30)
    ]
    rows = [(rng.randrange(-50, 50), rng.choice(urls), "page") for _ in range(400)]
    build_capture_index(
        round_trip_warc(spark, rows, tmp_path, file_bytes=9000), f"{tmp_path}/index"
    )
    assert len(list(tmp_path.glob("*.warc.gz"))) > 9

    partitions = [
        pq.read_table(path).to_pylist()
        for path in sorted(tmp_path.glob("index/part-*"))
    ]
    captures = [capture for partition in partitions for capture in partition]
    sort_keys = [
        (row["url_key"], row["captured_at"], row["file"], row["offset"])
        for row in captures
    ]
    assert sort_keys == sorted(set(sort_keys)) and len(sort_keys) == 400
    assert max(map(len, partitions)) <= 40
    for row in captures[::40]:
        record_bytes = Path(tmp_path, row["file"]).read_bytes()[row["offset"] :][
            : row["length"]
        ]
        assert f"URI: {row['url']}\r\n".encode() in gzip.decompress(record_bytes)


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "HTTPS://u@WWW.Example.org:443/A?c=2&b=1#top": "org,example)/a?b=1&c=2",
        "http://a.example.org:8080": "org,example,a:8080)/",
        "about:blank": "about:blank",
        None: "",
    }
    urls_df = make_df(spark, [(url,) for url in expected_keys], "url string")
    assert dict(urls_df.select("url", url_key("url")).collect()) == expected_keys


def test_empty_input_produces_no_archives_and_empty_index(spark, tmp_path):
    index_df = build_capture_index(
        round_trip_warc(spark, [], tmp_path), f"{tmp_path}/index"
    )
    assert (
        resolve_revisits(index_df).collect() == list(tmp_path.glob("*.warc.gz")) == []
    )


def test_multiple_crawls_merge_into_one_history_per_url(spark, tmp_path):
    def make_record(record_type, record_id, url, month, body=b"", refers_to=None):
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Target-URI": url,
            "WARC-Date": f"2024-0{month}-15T00:00:00Z",
            "WARC-Refers-To": refers_to,
        }
        return encode_record(headers, b"HTTP/1.1 200 OK\r\n\r\n" + body)

    records_by_file = {
        "a late crawl é/0.warc.gz": [
            make_record("warcinfo", "<i>", None, 3),
            make_record("response", "<c>", "<https://www.b.example/>", 3, b"changed"),
            make_record("revisit", "<d>", "http://a.example/", 3, refers_to="<b>"),
        ],
        "early/0.warc.gz": [
            make_record("request", "<q>", "http://b.example/", 1),
            make_record("response", "<a>", "http://b.example/", 1, b"first"),
            make_record("response", "<b>", "http://a.example/", 2, b"same"),
        ],
        "early/notes.txt": [b"no archive"],
    }
    crawls_dir = tmp_path / "all crawls"
    crawls_dir.mkdir()
    assert read_crawl(spark, str(crawls_dir)).collect() == []
    for name, records in records_by_file.items():
        (crawls_dir / name).parent.mkdir(exist_ok=True)
        (crawls_dir / name).write_bytes(b"".join(records))

    index_df = build_capture_index(
        read_crawl(spark, str(crawls_dir)), f"{tmp_path}/index"
    )
    history_df = resolve_revisits(index_df).orderBy("part", "position")
    assert history_df.select(
        "url_key", "record_id", "payload_bytes", "file"
    ).collect() == [
        ("example,a)/", "<b>", 4, "early/0.warc.gz"),
        ("example,a)/", "<d>", 4, "a late crawl é/0.warc.gz"),
        ("example,b)/", "<a>", 5, "early/0.warc.gz"),
        ("example,b)/", "<c>", 7, "a late crawl é/0.warc.gz"),
    ]
