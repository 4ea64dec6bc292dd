"""Archives round trip, member by member, with odd pages."""

from __future__ import annotations

import gzip
import io
import json

import pytest

from cohortlens.llm import warc

PAGES = [
    (1, "http://a/1", "<p>same</p>"),
    (2, "http://a/2\r\nWARC-Type: warcinfo", "<p>same</p>"),
    (3, None, None),
    (4, "http://a/é", ""),
    (5, "http://a/5", "WARC/1.1\r\n\r\n" * 3 + "\r\n\r\n"),
    (6, "http://a/6", "é漢" * 900_000),
    (6, "http://a/6", "é漢" * 900_000),
    (None, "http://a/7", "<p>same</p>"),
]


def pages_df(spark):
    return spark.createDataFrame([(*row, "clash") for row in PAGES], "page_id long, url string, html string, digest string").repartition(2)


def test_round_trip(spark, tmp_path):
    marked = warc.mark_revisits(pages_df(spark))
    archives = warc.write_whole_file_archives(marked, f"file:{tmp_path}/whole", "2024-01-01T00:00:00Z")
    index = warc.normalise_archives(archives, f"{tmp_path}/records")
    first = {"<p>same</p>": 1, "": 3}
    expected = []
    for page, url, html in PAGES:
        payload = (html or "").encode()
        refers = first.get(html or "")
        refers = None if refers == page else refers
        kind = "response" if refers is None else "revisit"
        expected.append((page, url, None if refers else payload, len(payload), warc.payload_digest(payload), kind, refers))
    found = [tuple(bytes(v) if isinstance(v, bytearray) else v for v in row) for row in warc.read_records(index).collect()]
    assert sorted(map(repr, found)) == sorted(map(repr, expected))

    # Every member can be read alone, and the index beside the archive says where it is.
    for archive in {row.archive for row in index.collect()}:
        data = open(archive, "rb").read()
        entries = [json.loads(line) for line in open(archive + warc.INDEX_SUFFIX)]
        assert sum(entry["length"] for entry in entries) == len(data)
        for entry in entries:
            member = gzip.decompress(data[entry["offset"] : entry["offset"] + entry["length"]])
            assert member.startswith(b"WARC/1.1\r\n") and entry["record_id"].encode() in member


def test_missing_html_is_an_empty_payload(spark, tmp_path):
    pages = spark.createDataFrame([(1, None, None, None)], "page_id long, url string, html string, refers_to long")
    archives = warc.write_whole_file_archives(pages, f"file:{tmp_path}/whole", "2024-01-01T00:00:00Z")
    (record,) = warc.read_records(warc.normalise_archives(archives, f"file:{tmp_path}/records")).collect()
    assert (record.page_id, record.payload_bytes, record.record_type) == (1, 0, "response")


def test_small_payloads_can_stay_full_records(spark):
    marked = warc.mark_revisits(pages_df(spark), least_bytes=5)
    assert sorted(r.page_id or 0 for r in marked.where("refers_to IS NOT NULL").collect()) == [0, 2]


def test_broken_archives_are_refused():
    record = warc.record_bytes(1, None, b"text", None, "2024-01-01T00:00:00Z")
    for broken in (record[:60], record[:-6], b"HTTP/1.1 200 OK\r\n\r\n"):
        with pytest.raises(ValueError):
            list(warc.split_members(io.BytesIO(broken), io.BytesIO()))
    assert len(list(warc.split_members(io.BytesIO(record * 3), io.BytesIO()))) == 3


def test_empty_table(spark, tmp_path):
    archives = warc.write_whole_file_archives(warc.mark_revisits(pages_df(spark).where("false")), f"{tmp_path}/w", "")
    assert warc.read_records(warc.normalise_archives(archives, f"{tmp_path}/r")).count() == 0
