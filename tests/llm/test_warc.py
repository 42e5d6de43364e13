"""Tests for WARC archives: round trips, on-disk format and random access to records."""

import hashlib
import io
import re
import struct
from datetime import UTC, datetime
from pathlib import Path

import pytest
import zstandard

from tallyhouse.llm import queries, warc
from tallyhouse.llm.seekable import CorruptBundleError, FrameReader, FrameWriter
from tallyhouse.operators.frames import materialize
from tests.llm.support import prose
from tests.support.compare import assert_same_rows

# All pages are synthetic. One payload mimics the boundary between two WARC records.
FAKE_WARC_HEADERS = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\n" * 30
)
PAGES = [
    *[(n, f"https://example.org/{n}", f"<p>{prose(300, n)}</p>") for n in range(40)],
    *[(n, f"https://example.org/{n}", "é" * 500) for n in range(100, 160)],
    *[(n, f"https://example.org/{n}", "x" * 999) for n in (200, 201)],
    *[
        (n, "https://example.org/a: b\r\nPage-ID: 1", FAKE_WARC_HEADERS)
        for n in (210, 211)
    ],
    (220, None, None),
    (221, "", ""),
    (222, "https://example.org/long", prose(400_000, "long")),
    (None, "https://example.org/no-id", "é" * 500),
    (-5, "https://example.org/世界", "\x00"),
    *[(230, "https://example.org/repeated", "r" * 1000)] * 2,
    (229, "https://example.org/repeated", "r" * 1000),
]


def create_pages_df(spark, rows):
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(3)
    return pages_df.selectExpr(
        "*", "1 AS payload", "2 AS salt", "3 AS content", "4 AS record_id"
    )


def reference_warc_records(rows):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    for page_id, payload in payloads:
        canonical_id = max(
            id_ for id_, data in payloads if data == payload and id_ is not None
        )
        is_revisit = len(payload) >= 1000 and page_id != canonical_id
        type_fields = ("revisit", canonical_id) if is_revisit else ("response", None)
        yield page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_fields


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("warc") / "with space")
    warc_date = datetime(2025, 3, 9, 8, 30, tzinfo=UTC)
    warc.write_warc(
        create_pages_df(spark, PAGES),
        path,
        warc_date,
        frame_bytes=8000,
        bundle_bytes=10_000,
    )
    return path


@pytest.mark.parametrize("rows", [PAGES, []])
def test_archived_pages_matches_reference(spark, tmp_path, rows):
    create_pages_df(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    actual_df = queries.archived_pages(spark, str(tmp_path))
    assert actual_df.schema.simpleString() == (
        "struct<page_id:bigint,payload_bytes:bigint,payload_digest:string,"
        "record_type:string,refers_to:bigint>"
    )
    assert_same_rows(actual_df, reference_warc_records(rows))


def test_payloads_round_trip_and_are_deduplicated(spark, archive):
    records_df = materialize(warc.read_warc(spark, archive))
    assert (
        records_df.where("record_type = 'revisit' AND length(payload) = 0").count()
        == 62
    )
    resolved_df = warc.resolve_revisits(records_df, "payload").select(
        "page_id", "url", "payload"
    )
    expected = [
        (
            page_id,
            (url or "about:blank").replace("\r\n", "%0D%0A"),
            (html or "").encode(),
        )
        for page_id, url, html in PAGES
    ]
    assert_same_rows(resolved_df, expected)


def test_standard_zstd_decompressor_reads_valid_records_at_indexed_offsets(
    spark, archive
):
    index = warc.read_index(spark, archive).collect()
    files = list(Path(archive, "bundles").iterdir())
    assert len(files) > 3 and {file.name for file in files} == {
        row.bundle for row in index
    }
    for file in files:
        data = file.read_bytes()
        n_frames, descriptor, magic = struct.unpack("<IBI", data[-9:])
        seek_table = data[-(17 + 12 * n_frames) : -9]
        assert (descriptor, magic) == (0x80, 0x8F92EAB1)
        assert struct.unpack("<II", seek_table[:8]) == (0x184D2A5E, 9 + 12 * n_frames)
        frames, offset = [], 0
        for compressed_size, decompressed_size, _ in struct.iter_unpack(
            "<III", seek_table[8:]
        ):
            frames.append(zstandard.decompress(data[offset : offset + compressed_size]))
            offset += compressed_size
            assert len(frames[-1]) == decompressed_size
        stream = zstandard.ZstdDecompressor().stream_reader(
            data, read_across_frames=True
        )
        assert stream.read() == b"".join(frames)

        for row in (row for row in index if row.bundle == file.name):
            record = frames[row.frame][row.offset : row.offset + row.length]
            header, body = record.split(b"\r\n\r\n", 1)
            version, *lines = header.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            assert (version, fields["WARC-Date"]) == (
                "WARC/1.1",
                "2025-03-09T08:30:00Z",
            )
            assert fields["WARC-Record-ID"] == row.record_id
            assert re.fullmatch(
                r"<urn:uuid:\w{8}-\w{4}-8\w{3}-a\w{3}-\w{12}>", row.record_id
            )
            assert body[int(fields["Content-Length"]) :] == b"\r\n\r\n"
            assert ("WARC-Profile" in fields) == (fields["WARC-Type"] == "revisit")


def test_fetch_records_reads_only_required_frames(spark, target):
    warc.write_warc(
        create_pages_df(spark, PAGES[:40]).coalesce(1), target, frame_bytes=8000
    )
    (bundle,) = Path(target, "bundles").iterdir()
    # Simulate a corrupt first frame and an orphan file from a lost task.
    bundle.write_bytes(bytes(100) + bundle.read_bytes()[100:])
    bundle.with_name("leftover.warc.zst").write_bytes(b"cut off")

    keys_df = spark.createDataFrame(
        [[20], [21], [39], [39], [77], [None]], "page_id long"
    )
    fetched_df = warc.fetch_records(keys_df, target, by="page_id")
    expected = [(n, PAGES[n][2].encode()) for n in (20, 21, 39)]
    assert_same_rows(fetched_df.select("page_id", "payload"), expected)
    assert_same_rows(
        warc.fetch_records(fetched_df, target).select("page_id", "payload"), expected
    )
    with pytest.raises(Exception, match=f"Frame 0 of {bundle.name} is damaged"):
        warc.read_warc(spark, target).count()


def test_frame_reader_detects_truncation_and_checksum_mismatch():
    buffer = io.BytesIO()
    writer = FrameWriter(buffer)
    assert [writer.add(data) for data in (b"one", b"", b"three")] == [0, 1, 2]
    writer.finish()
    data = buffer.getvalue()
    assert [FrameReader(buffer, "f").read(n) for n in (2, 1, 0)] == [
        b"three",
        b"",
        b"one",
    ]
    for truncated in (data[:-1], data[-20:], b""):
        with pytest.raises(CorruptBundleError):
            FrameReader(io.BytesIO(truncated), "f")
    with pytest.raises(CorruptBundleError, match="checksum"):
        FrameReader(io.BytesIO(data[:-13] + bytes(4) + data[-9:]), "f").read(2)


@pytest.mark.parametrize("damage", ["no frames", "too few frames", "joined files"])
def test_seek_table_must_cover_entire_file(damage):
    buffer = io.BytesIO()
    writer = FrameWriter(buffer)
    assert [writer.add(b"same") for _ in range(3)] == [0, 1, 2]
    writer.finish()
    data = buffer.getvalue()
    # Simulate corruption that leaves a valid checksum for every frame in the seek table.
    corrupted = {
        "no frames": data[:-9] + struct.pack("<I", 0) + data[-5:],
        "too few frames": data[:-9] + struct.pack("<I", 2) + data[-5:],
        "joined files": data + data,
    }
    with pytest.raises(CorruptBundleError, match="account for"):
        FrameReader(io.BytesIO(corrupted[damage]), "f")


def test_duplicate_payloads_do_not_skew_write_tasks(spark, target, monkeypatch):
    monkeypatch.setattr("tallyhouse.operators.frames.MAX_BROADCAST_ROWS", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    warc.write_warc(
        create_pages_df(session, [(n, "u", "c" * 1000) for n in range(800)]), target
    )
    counts = [
        row[1]
        for row in warc.read_index(spark, target).groupBy("bundle").count().collect()
    ]
    assert sum(counts) == 800 and max(counts) < 400
