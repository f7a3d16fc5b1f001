"""Archives round-trip, conform to the WARC and seekable Zstandard formats, and support random access."""

import base64
import hashlib
import struct
from datetime import UTC, datetime

import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PySparkException

from skyledger.llm import jobs
from skyledger.llm.seekable import SeekableReader
from skyledger.llm.warc import fetch_records, read_archive, write_archive
from tests.llm.corpus import sort_rows, generate_text, table

PAGES_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "html": pa.string(),
        "payload": pa.string(),
    }
)
URL = "https://example.org/a?b=c"


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.fixture
def archive(spark, tmp_path):
    pages = table(
        spark,
        PAGES_SCHEMA,
        [(page_id, URL, generate_text(page_id, 200)) for page_id in range(80)],
    )
    archive_dir = tmp_path / "an archive"
    captured_at = datetime(2025, 3, 1, tzinfo=UTC)
    return (
        write_archive(
            pages, str(archive_dir), captured_at, frame_bytes=4000, bundle_bytes=4000
        ),
        archive_dir,
    )


def test_edge_case_pages_round_trip(spark, at_scale, tmp_path):
    # The first page's payload contains a fake WARC record boundary.
    boundary_payload = "é😀\0\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    large_payload = "long " * 600_000
    rows = [
        (1, "http://example.org/é\r\nX: y", boundary_payload),
        (2, None, None),
        (3, "", ""),
        (4, URL, large_payload, "extra"),
    ]
    rows += [(None, URL, "same"), (5, URL, "same"), (5, URL, "same"), (6, URL, "same")]
    rows += [(page_id, URL, "same") for page_id in range(6, 300)]
    records = read_archive(
        write_archive(table(spark, PAGES_SCHEMA, rows), str(tmp_path)), str(tmp_path)
    ).collect()

    responses = {r.record_id: r for r in records if r.record_type == "response"}
    assert sort_rows(
        (r.page_id, r.url, r.payload) for r in records if r.refers_to is None
    ) == [
        (1, "http://example.org/%C3%A9%0D%0AX:%20y", boundary_payload.encode()),
        (2, None, b""),
        (4, URL, large_payload.encode()),
        (5, URL, b"same"),
        (5, URL, b"same"),
        (None, URL, b"same"),
    ]
    revisits = sorted(
        (r.page_id, r.refers_to, r.payload)
        for r in records
        if r.record_type == "revisit"
    )
    assert revisits == [
        (3, 2, None),
        (6, 5, None),
        *((page_id, 5, None) for page_id in range(6, 300)),
    ]
    expected = [(row[0], len((row[2] or "").encode()), digest(row[2])) for row in rows]
    assert sort_rows(
        (r.page_id, r.payload_bytes, r.payload_digest) for r in records
    ) == sort_rows(expected)
    decompressed = b"".join(
        zstandard.open(path).read() for path in tmp_path.glob("bundles/*")
    )
    referenced_ids = {
        line[16:].decode()
        for line in decompressed.split(b"\r\n")
        if line.startswith(b"WARC-Refers-To: ")
    }
    assert {responses[record_id].page_id for record_id in referenced_ids} == {2, 5}


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = table(
        spark,
        PAGES_SCHEMA,
        [(1, URL, "abc"), (2, URL, "abc"), (3, URL, "abé"), (4, URL, "abé")],
    )
    records = read_archive(
        write_archive(pages, str(tmp_path), min_revisit_bytes=4), str(tmp_path)
    )
    assert dict(records.select("page_id", "refers_to").collect()) == {
        1: None,
        2: None,
        3: None,
        4: 3,
    }


def test_independent_reader_locates_every_record_from_seek_table_and_index(archive):
    index, archive_dir = archive
    entries = index.collect()
    assert (
        max(entry.frame for entry in entries) > 0
        and max(entry.offset for entry in entries) > 0
    )
    assert len({entry.bundle for entry in entries}) > 4
    for entry in entries:
        data = (archive_dir / "bundles" / entry.bundle).read_bytes()
        num_frames, flags, magic = struct.unpack("<IBI", data[-9:])
        sizes = [
            size
            for size, _, _ in struct.iter_unpack(
                "<III", data[-9 - 12 * num_frames : -9]
            )
        ]
        expected = (128, 0x8F92EAB1, 0x184D2A5E, 12 * num_frames + 9)
        assert (flags, magic, *struct.unpack_from("<II", data, sum(sizes))) == expected
        frame = zstandard.decompress(
            data[sum(sizes[: entry.frame]) :][: sizes[entry.frame]]
        )
        record = frame[entry.offset :][: entry.length].decode()
        assert record.startswith(
            f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: {entry.record_id}\r\n"
        )
        assert "WARC-Date: 2025-03-01T00:00:00Z\r\n" in record
        assert record.endswith(f"{generate_text(entry.page_id, 200)}\r\n\r\n")


def test_corrupt_frame_is_detected_and_other_frames_remain_readable(archive):
    index, archive_dir = archive
    for path in archive_dir.glob("bundles/*"):
        # Deliberately corrupt the first frame.
        path.write_bytes(path.read_bytes()[:100] + bytes(20) + path.read_bytes()[120:])
    intact_entries = index.filter("frame > 0")
    fetched = fetch_records(intact_entries, str(archive_dir)).select(
        "page_id", "payload"
    )
    assert dict(fetched.collect()) == {
        row.page_id: generate_text(row.page_id, 200).encode()
        for row in intact_entries.collect()
    }
    with pytest.raises(PySparkException):
        read_archive(index, str(archive_dir)).collect()


def test_orphaned_bundle_from_failed_task_is_ignored(archive):
    index, archive_dir = archive
    truncated = next(archive_dir.glob("bundles/*")).read_bytes()[:-100]
    (archive_dir / "bundles" / "lost.warc.zst").write_bytes(truncated)
    assert sorted(
        row.page_id for row in read_archive(index, str(archive_dir)).collect()
    ) == list(range(80))
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(pa.BufferReader(truncated))


def test_empty_input_creates_empty_archive_that_cannot_be_overwritten(spark, tmp_path):
    assert (
        read_archive(
            write_archive(table(spark, PAGES_SCHEMA, []), str(tmp_path)), str(tmp_path)
        ).count()
        == 0
    )
    with pytest.raises(PySparkException, match="already exists"):
        write_archive(table(spark, PAGES_SCHEMA, []), str(tmp_path))


def test_job_round_trips_every_page(spark, small_dir):
    pages = jobs.read_corpus_table(spark, small_dir, "pages").collect()
    records = (
        jobs.archived_pages(spark, small_dir)
        .select("page_id", "payload_bytes", "payload_digest")
        .collect()
    )
    assert sorted(map(tuple, records)) == sorted(
        (p.page_id, len(p.html.encode()), digest(p.html)) for p in pages
    )
