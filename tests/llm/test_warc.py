"""Tests for WARC format validity, write/read round trips and byte-range coalescing."""

import base64
import gzip
import hashlib
import re

import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import functions as F

from haulsight.llm import jobs
from haulsight.llm.warc import WarcArchive, coalesce_ranges
from tests.llm.building import generate_text, to_sorted_tuples, with_conflicting_columns

# Synthetic pages, each with the page ID of its expected revisit target, if any.
# One payload mimics a WARC record and one URL attempts header injection.
PAGES = [
    (5, "http://a.example/", "<p>same é</p>", 3),
    (3, "http://b.example/ü ?", "<p>same é</p>", None),
    (3, "http://b.example/ü ?", "<p>same é</p>", None),
    (None, "http://c.example/", "<p>same é</p>", 3),
    (None, "http://d.example/", "nameless", None),
    (6, None, None, None),
    (7, "", "", 6),
    (
        8,
        "http://e.example/\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\0",
        None,
    ),
    (9, "http://f.example/", generate_text("long", 200_000), None),
]


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def write_test_archive(spark, archive_dir, rows, **options):
    archive = WarcArchive(spark, str(archive_dir))
    pages_df = spark.createDataFrame(
        [row[:3] for row in rows], "page_id long, url string, html string"
    ).coalesce(2)
    archive.write(with_conflicting_columns(pages_df), **options)
    return archive


def test_edge_case_pages_round_trip(spark, tmp_path, without_broadcasts):
    archive = write_test_archive(
        spark, tmp_path / "a folder", PAGES, max_file_bytes=600
    )

    result = archive.read(archive.index()).collect()

    expected = []
    for page_id, url, html, original_id in PAGES:
        payload = (html or "").encode()
        record_type, stored_payload = (
            ("revisit", None) if original_id else ("response", payload)
        )
        expected.append(
            (
                page_id,
                url,
                record_type,
                original_id,
                len(payload),
                digest(html),
                stored_payload,
            )
        )
    assert to_sorted_tuples(result) == to_sorted_tuples(expected)
    assert len(list(tmp_path.glob("*/records/*.warc.gz"))) > 2


def test_files_can_be_read_sequentially_without_index(spark, tmp_path):
    write_test_archive(spark, tmp_path, PAGES)

    headers = []
    for file in tmp_path.glob("records/*.warc.gz"):
        remaining = gzip.decompress(file.read_bytes())
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            headers.append(
                dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode("ascii")))
            )
            content_length = int(headers[-1]["Content-Length"])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and remaining[content_length : content_length + 4] == b"\r\n\r\n"
            )
            remaining = remaining[content_length + 4 :]
    responses = {
        fields["WARC-Record-ID"]: fields
        for fields in headers
        if fields["WARC-Type"] == "response"
    }
    revisits = [fields for fields in headers if fields["WARC-Type"] == "revisit"]
    assert (len(headers), len(revisits)) == (len(PAGES), 3)
    for fields in revisits:
        assert (
            responses[fields["WARC-Refers-To"]]["WARC-Payload-Digest"]
            == fields["WARC-Payload-Digest"]
        )


def test_reads_only_selected_records_and_detects_corruption(spark, tmp_path):
    rows = [
        (page_id, f"http://site.example/{page_id}", f"page {page_id % 10}")
        for page_id in range(40)
    ]
    archive = write_test_archive(spark, tmp_path, rows, min_revisit_bytes=100)
    corrupt_entry = archive.index().filter("page_id = 11").first()
    with open(tmp_path / "records" / corrupt_entry.file, "r+b") as file:
        file.seek(corrupt_entry.offset + corrupt_entry.length - 8)
        file.write(b"\0" * 8)

    result = archive.read(
        archive.index().filter(F.col("url").rlike("/1[023]$"))
    ).collect()

    assert {row.page_id: row.payload for row in result} == {
        10: b"page 0",
        12: b"page 2",
        13: b"page 3",
    }
    with pytest.raises(PythonException, match="CRC"):
        archive.read(archive.index()).collect()


def test_revisits_resolve_to_original_payloads(spark, tmp_path):
    archive = write_test_archive(spark, tmp_path, PAGES)

    result = archive.read(
        archive.responses(
            archive.index().filter("page_id IS NULL OR page_id IN (6, 7)")
        )
    ).collect()

    assert {row.page_id: row.payload.decode() for row in result} == {
        3: "<p>same é</p>",
        None: "nameless",
        6: "",
    }


def test_coalesces_nearby_byte_ranges():
    file_offsets = [
        ("a", 0),
        ("a", 10),
        ("a", 25),
        ("a", 41),
        ("a", 51),
        ("a", 61),
        ("a", 71),
        ("a", 81),
        ("b", 91),
    ]
    entries = [
        {"file": file, "offset": offset, "length": 10} for file, offset in file_offsets
    ]

    groups = coalesce_ranges(entries, max_gap=5, max_bytes=40)

    assert [[entry["offset"] for entry in group] for group in groups] == [
        [0, 10, 25],
        [41, 51, 61, 71],
        [81],
        [91],
    ]


def test_empty_archive_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    archive = write_test_archive(spark, tmp_path, [])

    assert archive.read(archive.index()).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_test_archive(spark, tmp_path, PAGES)


def test_job_archives_duplicate_payloads_as_revisits(spark, small_dir):
    pages = spark.read.parquet(f"{small_dir}/pages.parquet").collect()
    min_id_by_html = {page.html: page.page_id for page in sorted(pages, reverse=True)}

    def build_expected_row(page):
        type_and_ref = (
            ("response", None)
            if min_id_by_html[page.html] == page.page_id
            else ("revisit", min_id_by_html[page.html])
        )
        return page.page_id, len(page.html.encode()), digest(page.html), *type_and_ref

    assert to_sorted_tuples(
        jobs.archive_pages(spark, small_dir).collect()
    ) == to_sorted_tuples(map(build_expected_row, pages))
