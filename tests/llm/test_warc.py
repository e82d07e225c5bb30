import base64
import hashlib
import io
from pathlib import Path

import pytest
import zstandard

from airtally.llm import queries
from airtally.llm.seekable_zstd import SeekableReader, SeekableWriter
from airtally.llm.warc import WarcArchive
from tests.llm.samples import generate_text, read_sample_rows, with_conflicting_columns
from tests.support import collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def digest(html: str) -> str:
    return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()


@pytest.fixture
def folder(tmp_path) -> Path:
    return tmp_path / "an archive"


@pytest.fixture
def archive(spark, folder):
    def write_archive(rows, **options) -> WarcArchive:
        pages_df = with_conflicting_columns(
            spark.createDataFrame(rows, PAGES_SCHEMA).coalesce(2)
        )
        return WarcArchive(spark, str(folder)).write(pages_df, **options)

    return write_archive


def test_sample_pages_round_trip(spark, sample_dir):
    expected = [
        (
            page["page_id"],
            len(page["html"].encode()),
            digest(page["html"]),
            "response",
            None,
        )
        for page in read_sample_rows(sample_dir, "pages")
    ]
    assert collect_sorted_rows(queries.archived_pages(spark, sample_dir)) == sorted(
        expected
    )


def test_edge_case_rows_round_trip_and_duplicate_payloads_become_revisits(archive):
    # Synthetic payload that mimics the boundary between two WARC records.
    boundary_payload = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    long_payload = generate_text(1, 300_000)
    rows = [
        (3, "u3", boundary_payload),
        (2, "a b\r\nX: y", boundary_payload),
        (2, "a b\r\nX: y", boundary_payload),
    ]
    rows += [
        (None, "u", boundary_payload),
        (4, None, None),
        (5, "", ""),
        (6, "é", long_payload),
    ]
    warc = archive(rows)
    columns = (
        "page_id",
        "url",
        "record_type",
        "original_page_id",
        "payload",
        "payload_bytes",
    )
    payload_size = len(boundary_payload.encode())
    assert collect_sorted_rows(warc.with_original_page(warc.records()), *columns) == [
        (None, "u", "revisit", 2, None, payload_size),
        (
            2,
            "a%20b%0D%0AX:%20y",
            "response",
            None,
            boundary_payload.encode(),
            payload_size,
        ),
        (3, "u3", "revisit", 2, None, payload_size),
        (4, "about:blank", "response", None, b"", 0),
        (5, "about:blank", "revisit", 4, None, 0),
        (6, "é", "response", None, long_payload.encode(), len(long_payload)),
    ]


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(archive):
    warc = archive(
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
        min_revisit_bytes=3,
    )
    record_types = [
        record_type
        for _, record_type in collect_sorted_rows(
            warc.records(), "page_id", "record_type"
        )
    ]
    assert record_types == ["response", "response", "response", "revisit"]


def test_fetch_reads_only_target_frame_and_orphaned_bundles_are_ignored(
    spark, archive, folder
):
    rows = [
        (page_id, f"u{page_id}", generate_text(page_id, 100)) for page_id in range(120)
    ]
    warc = archive(rows, frame_bytes=4_000, bundle_bytes=8_000)
    bundles = sorted((folder / "bundles").glob("*.warc.zst"))
    compressed = b"".join(bundle.read_bytes() for bundle in bundles)
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert len(bundles) > 2 and decompressed.count(b"WARC/1.1\r\n") == 120

    # Simulate a partial file left by a failed task, then corrupt an indexed bundle.
    (folder / "bundles" / "stray.warc.zst").write_bytes(bundles[0].read_bytes()[:100])
    assert warc.records().count() == 120
    entry = warc.index().filter("frame = 1 AND offset > 0").first()
    with (folder / "bundles" / entry.bundle).open("r+b") as file:
        file.write(bytes(20))
    record_ids_df = spark.createDataFrame([(entry.record_id,)], "record_id string")
    assert collect_sorted_rows(warc.fetch(record_ids_df), "payload") == [
        (rows[entry.page_id][2].encode(),)
    ]
    with pytest.raises(Exception, match="Zstd"):
        warc.records().count()


def test_empty_input_writes_empty_archive(archive):
    assert archive([]).records().isEmpty()


def test_rejects_truncated_file():
    stream = io.BytesIO()
    writer = SeekableWriter(stream, frame_bytes=5, level=1)
    assert [writer.append(record) for record in (b"ab", b"cde", b"f")] == [
        (0, 0),
        (0, 2),
        (1, 0),
    ]
    writer.finish()
    assert SeekableReader(stream).frame(1) == b"f"
    for truncated in (b"", stream.getvalue()[:-1], stream.getvalue()[1:]):
        with pytest.raises(ValueError):
            SeekableReader(io.BytesIO(truncated))
