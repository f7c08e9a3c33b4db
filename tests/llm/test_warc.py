import base64
import gzip
import hashlib
import json
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

from starmart.llm import queries, warc
from tests.llm.support import create_df, sorted_rows, random_text

PAGES_SCHEMA = "page_id long, url string, html string"
# Synthetic third-party records with a folded header, nonstandard header casing and a payload that resembles a record.
FOREIGN_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\ncontent-length: 0\r\n\r\n\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI:\r\n  file:///a\r\nContent-Length: 16\r\n\r\n"
    b"\r\n\r\nWARC/1.0\r\n\xff\x00\r\n\r\n",
]


def read_uri_bytes(uri):
    return Path(unquote(urlparse(uri).path)).read_bytes()


def run_normalise(spark, data_dir, content):
    (data_dir / "in.warc.gz").write_bytes(content)
    sources = [((data_dir / "in.warc.gz").as_uri(),)] * 2 + [(None,)]
    return warc.normalise_archives(
        create_df(spark, sources, "archive string"), str(data_dir / "out put")
    )


def expected_pages(rows):
    first_id_by_payload = {}
    for page_id, _, html in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        payload = (html or "").encode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        dedup_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *dedup_fields


def test_writes_each_record_as_gzip_member_at_sidecar_offset(spark, tmp_path):
    warc_bytes = b"".join(FOREIGN_RECORDS)
    manifest_df = run_normalise(
        spark, tmp_path, gzip.compress(warc_bytes[:70]) + gzip.compress(warc_bytes[70:])
    )
    (manifest_row,) = manifest_df.collect()
    archive = read_uri_bytes(manifest_row.archive)
    entries = map(json.loads, read_uri_bytes(manifest_row.sidecar).splitlines())
    assert [
        gzip.decompress(archive[entry["offset"] :][: entry["length"]])
        for entry in entries
    ] == FOREIGN_RECORDS
    assert gzip.decompress(archive) == warc_bytes and manifest_row.n_records == 2

    (record,) = warc.read_records(
        warc.read_index(manifest_df).filter("url = 'file:///a'")
    ).collect()
    assert (record.record_type, record.payload) == (
        "resource",
        b"\r\n\r\nWARC/1.0\r\n\xff\x00",
    )


@pytest.mark.parametrize(
    "content",
    # Deliberately corrupted test archives.
    [
        gzip.compress(FOREIGN_RECORDS[1])[:-12],
        gzip.compress(FOREIGN_RECORDS[1][:-10]),
        gzip.compress(b"<html>"),
    ],
    ids=["cut stream", "cut record", "no record"],
)
def test_corrupt_archive_error_includes_file_name(spark, tmp_path, content):
    with pytest.raises(Exception, match=r"WarcError: \S+in\.warc\.gz"):
        run_normalise(spark, tmp_path, content)


def test_edge_case_pages_round_trip(spark, tmp_path, rng):
    rows = [
        (5, None, None),
        (3, "http://a.example/ü b\r\nWARC-Type: x", ""),
        (None, "u", "hot"),
        (None, "u", "alone"),
    ]
    rows += [
        (-1, "u", "WARC/1.1\r\n\r\n字"),
        (7, "u", random_text(rng, 400_000)),
        (8, "u", "twice"),
        (8, "u", "twice"),
    ]
    rows += [(page_id, "u", "hot") for page_id in range(40, 10, -1)]
    create_df(spark, rows, PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert sorted_rows(
        queries.archived_pages(spark, str(tmp_path)).collect()
    ) == sorted_rows(expected_pages(rows))


def test_empty_input_writes_no_archives(spark, tmp_path):
    archives_df = warc.write_pages(
        create_df(spark, [], PAGES_SCHEMA), str(tmp_path / "whole")
    )
    assert archives_df.collect() == []
    assert (
        warc.read_records(
            warc.read_index(
                warc.normalise_archives(archives_df, str(tmp_path / "seekable"))
            )
        ).collect()
        == []
    )


def test_query_matches_python_reference(spark, small_dir):
    expected = expected_pages(queries.read_table(spark, small_dir, "pages").collect())
    assert sorted_rows(
        queries.archived_pages(spark, small_dir).collect()
    ) == sorted_rows(expected)
