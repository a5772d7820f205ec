"""Tests for WARC round trips and the sort order of the merged capture index."""

import base64
import gzip
import hashlib
import re
from collections import Counter
from random import Random

import pytest
from pyspark.errors import PythonException

from isopleth.llm import captures, queries, warc
from isopleth.llm.urls import url_key
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import assert_rows_equal, at, collect_rows

PAGE_SCHEMA = "page_id long, url string, html string"


def test_sample_page_archives_are_readable_by_independent_parser(
    spark, sample_dir, tmp_path
):
    pages = collect_rows(queries.read_table(spark, sample_dir, "pages"))
    payloads = {page_id: html.encode() for page_id, _, html in pages}
    digests = {
        n: base64.b32encode(hashlib.sha1(data).digest()) for n, data in payloads.items()
    }
    expected = [
        (n, len(payloads[n]), digests[n].decode(), "response", None) for n in payloads
    ]
    assert_rows_equal(
        queries.archived_pages(spark, sample_dir, str(tmp_path)), expected
    )

    parsed_payloads = {}
    for path in tmp_path.iterdir():
        with gzip.open(path) as archive:
            while version := archive.readline():
                header_text = b"".join(iter(archive.readline, b"\r\n")).decode()
                headers = dict(re.findall(r"(.*?): (.*)\r", header_text))
                block = archive.read(int(headers["Content-Length"]))
                assert version == b"WARC/1.1\r\n" and archive.read(4) == b"\r\n\r\n"
                if headers["WARC-Type"] == "response":
                    parsed_payloads[int(headers["Page-ID"])] = block.partition(
                        b"\r\n\r\n"
                    )[2]
    assert parsed_payloads == payloads


def test_edge_case_pages_round_trip_and_payloads_are_deduplicated(table, tmp_path):
    # The last two URLs and the first payload deliberately mimic headers to test header injection.
    urls = [None, "", "http://é.example/a b", "http://x/\r\nWARC-Type: evil", "a: b"]
    texts = [
        "\r\n\r\nWARC/1.1\r\n\r\n",
        generate_text(Random(0), 300_000),
        *EDGE_CASE_TEXTS,
    ] * 2
    rows = [(n, urls[n % 5], text) for n, text in enumerate(texts)]
    pages = with_conflicting_columns(
        table(PAGE_SCHEMA, [(None, None, "one"), *rows, *rows[:3]])
    )
    records = warc.read_records(
        warc.write_archives(pages, str(tmp_path / "new folder"))
    )
    payloads = [(text or "").encode() for text in texts]
    expected = [
        (
            n,
            payload,
            *(("response", None) if original_id == n else ("revisit", original_id)),
        )
        for n, payload in [*enumerate(payloads), (None, b"one")]
        for original_id in [payloads.index(payload)]
    ]
    resolved_df = warc.resolve_revisits(records)
    assert_rows_equal(
        resolved_df.select("page_id", "payload", "record_type", "refers_to"), expected
    )


def test_merged_index_of_two_crawls_is_sorted_by_url_and_capture_time(table, tmp_path):
    rng = Random(0)
    paths = ["hot"] * 6 + ["é", "🌍", "￿", "a", "a/b", "b?x=1"]
    days = [at(f"2020-01-0{day}") for day in range(1, 10)]
    rows = [
        (n, f"http://s.example/{rng.choice(paths)}", str(n), rng.choice(days))
        for n in range(300)
    ]
    first_runs, second_runs = (
        warc.write_archives(
            table(f"{PAGE_SCHEMA}, seen timestamp", crawl),
            str(tmp_path / name),
            "seen",
            0,
            5000,
        )
        for name, crawl in (("a", rows[:200]), ("b", rows[200:]))
    )
    index = (
        captures.merge_runs(first_runs.union(second_runs), 40)
        .orderBy("position")
        .collect()
    )
    assert len({row.archive for row in index}) > 20
    assert [row.position for row in index] == list(range(1, 301))
    assert index == sorted(
        index, key=lambda row: (row.url_key, row.captured_at, row.record_id)
    )
    capture_counts = Counter()
    for row in index:
        capture_counts[row.url_key] += 1
        assert row.capture_no == capture_counts[row.url_key]
        assert row.captured_at == f"{rows[row.page_id][3]:%Y-%m-%dT%H:%M:%SZ}"


def test_equivalent_urls_canonicalize_to_same_key(table):
    expected_keys = {
        "HTTPS://me@WWW.Example.org:443/Page/?b=2&a=1#top": "org,example)/page?a=1&b=2",
        "example.org/page?a=1&b=2": "org,example)/page?a=1&b=2",
        "http://m.example.org:8080": "org,example,m:8080)/",
        None: ")/",
    }
    assert_rows_equal(
        table("url string", zip(expected_keys)).select("url", url_key("url")),
        expected_keys.items(),
    )


def test_write_rejects_overwrite_and_read_fails_on_corrupt_archive(table, tmp_path):
    pages = table(PAGE_SCHEMA, [(1, "http://a.example", "text")])
    runs = warc.write_archives(pages, str(tmp_path))
    with pytest.raises(ValueError, match="not empty"):
        warc.write_archives(pages, str(tmp_path))
    [archive] = tmp_path.iterdir()
    archive.write_bytes(
        archive.read_bytes()[:-20] + bytes(20)
    )  # Deliberately corrupt the archive.
    with pytest.raises(PythonException, match="decompressing"):
        warc.read_records(runs).collect()


def test_empty_input_produces_empty_index(table, tmp_path):
    index = captures.merge_runs(
        warc.write_archives(table(PAGE_SCHEMA, []), str(tmp_path))
    )
    assert collect_rows(warc.resolve_revisits(warc.read_records(index))) == []
