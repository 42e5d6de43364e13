"""Read and write web pages as WARC 1.1 records in seekable Zstandard bundles.

An archive is a directory. `bundles/` contains `.warc.zst` files, whose frames each hold complete
records. `index/` is a Parquet table that maps each record ID to its bundle, frame and offset within
the frame. Tasks write the bundles and Spark commits the index, so a bundle belongs to the archive
only if the index references it. Orphaned files from lost executors are never read.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import get_bytes_and_offsets, split_batches_by_bytes
from tallyhouse.llm.frames import (
    bytes_column,
    salted_join,
    salt_column,
    text_column,
    write_table,
)
from tallyhouse.llm.seekable import FrameReader, FrameWriter
from tallyhouse.llm.shared_files import create_folder, open_folder
from tallyhouse.operators.frames import materialize_lookup, repartition_for_parallelism
from tallyhouse.sources.files import Location

# Standard WARC profile for a revisit whose payload is identical to that of the referenced record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_INDEX_SCHEMA = "record_id string, page_id long, bundle string, frame long, offset long, length long"
_RECORD_PARTS_SCHEMA = pa.schema({"header": pa.string(), "payload": pa.binary()})
_BLANK_LINE = b"\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(rb"\r\nContent-Length: (\d+)")


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    frame_bytes: int = 1 << 20,
    bundle_bytes: int = 128 << 20,
) -> None:
    """Write one WARC record per page (page_id, url, html) to `folder`, which must not exist yet.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest page_id is
    written as a response, and the others as revisits that reference it and have no payload. Null
    IDs sort lowest, and ties are broken by record ID. The record ID is a hash of the three columns,
    so duplicate rows produce duplicate records. All other columns are ignored, regardless of name.

    Null html becomes an empty payload. A null or empty URL is written as about:blank, and line
    breaks in URLs are percent-encoded. `captured_at` defaults to now. Empty input produces an empty
    archive.

    A frame holds up to `frame_bytes` before compression, or a single larger record, of which a task
    keeps several copies in memory. A bundle is closed once it reaches `bundle_bytes`. The folder
    must be accessible to PyArrow. The html is shuffled only if there are too many duplicated
    payloads to broadcast their digests.
    """
    folder = Location(pages.sparkSession, folder).uri()
    date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    records = _format_records(
        _attach_originals(_build_captures(pages), min_revisit_bytes), date
    )

    def write_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = split_batches_by_bytes(batches, "record", frame_bytes, row_bytes=0)
        for first in frames:
            yield from _write_bundle(
                f"{folder}/bundles", chain([first], frames), bundle_bytes
            )

    write_table(records.mapInArrow(write_bundles, _INDEX_SCHEMA), f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: record_id, page_id, bundle, frame, and offset and length within the frame."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records in an archive, parsing its bundles one frame at a time.

    The columns are record_id, record_type, page_id, url, captured_at, payload_digest (as declared
    in the header), refers_to (a record_id) and payload. Revisits have an empty payload; see
    `resolve_revisits`. A corrupt bundle fails the job with an error that names the bundle.
    """
    folder = Location(spark, folder).uri()

    def scan_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (bundle,) in _iter_rows(batches):
            with open_folder(folder).open_input_file(f"bundles/{bundle}") as file:
                reader = FrameReader(file, bundle)
                for frame_index in range(len(reader)):
                    yield _split_records(reader.read(frame_index))

    bundles = read_index(spark, folder).select("bundle").distinct()
    return _parse_records(
        repartition_for_parallelism(bundles).mapInArrow(
            scan_bundles, "header string, payload binary"
        )
    )


def fetch_records(keys: DataFrame, folder: str, by: str = "record_id") -> DataFrame:
    """Return the `read_warc` rows that match `keys` on the column `by` (record_id or page_id).

    Only frames with matching records are read, once each. Null and unknown keys match nothing.
    """
    folder = Location(keys.sparkSession, folder).uri()

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bundle, bundle_rows in groupby(_iter_rows(batches), itemgetter(0)):
            with open_folder(folder).open_input_file(f"bundles/{bundle}") as file:
                reader = FrameReader(file, bundle)
                for frame_index, frame_rows in groupby(bundle_rows, itemgetter(1)):
                    frame = reader.read(frame_index)
                    records = [
                        frame[offset : offset + length]
                        for *_, offset, length in frame_rows
                    ]
                    yield _split_records(b"".join(records))

    index = read_index(keys.sparkSession, folder)
    locations = index.join(keys.select(by).distinct(), by, "left_semi")
    locations = repartition_for_parallelism(
        locations.select("bundle", "frame", "offset", "length"), "bundle"
    )
    sorted_locations = locations.sortWithinPartitions(locations.columns)
    return _parse_records(
        sorted_locations.mapInArrow(read_records, "header string, payload binary")
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Populate `columns` of each revisit from the response it references.

    `records` are persisted rows from `read_warc`, and `columns` are `payload` or columns derived
    from it. They are set to null if the referenced response is missing from `records`.
    """
    revisits = records.where("refers_to IS NOT NULL")
    referenced_ids = revisits.selectExpr("refers_to AS record_id").distinct()
    originals = (
        records.join(referenced_ids, "record_id", "left_semi")
        .select(F.col("record_id").alias("refers_to"), *columns)
        .dropDuplicates(["refers_to"])
    )
    resolved = salted_join(revisits.drop(*columns), originals, "refers_to", "record_id")
    return records.where("refers_to IS NULL").unionByName(resolved)


def _build_captures(pages: DataFrame) -> DataFrame:
    """Normalize pages and add a `content` hash and a deterministic `record_id`.

    Payloads are identified by SHA-256, since SHA-1 is vulnerable to collision attacks.
    """
    url = r"replace(replace(coalesce(nullif(url, ''), 'about:blank'), '\r', '%0D'), '\n', '%0A')"
    record_hash = (
        "sha2(concat_ws(' ', hex(content), coalesce(string(page_id), ''), url), 256)"
    )
    # Format the hash as a version 8 UUID, which allows application-defined bits.
    uuid_regex_args = (
        "'^(.{8})(.{4})(.{3})(.{3})(.{12}).*', '<urn:uuid:$1-$2-8$3-a$4-$5>'"
    )
    payload = bytes_column("html").alias("payload")
    return (
        pages.select(
            F.col("page_id").cast("long"), text_column("url").alias("url"), payload
        )
        .selectExpr(
            "page_id",
            f"{url} AS url",
            "payload",
            "unhex(sha2(payload, 256)) AS content",
        )
        .selectExpr(
            "*", f"regexp_replace({record_hash}, {uuid_regex_args}) AS record_id"
        )
    )


def _attach_originals(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Add the `original` record ID for each duplicated payload of at least `min_bytes`.

    Duplicates are salted to avoid skew, so the lookup has at most one row per payload and salt.
    """
    captures = captures.withColumn("salt", salt_column(captures, "record_id"))
    duplicates = (
        captures.where(F.length("payload") >= min_bytes)
        .groupBy("content", "salt")
        .agg(F.expr("max(struct(page_id, record_id)) AS last"), F.expr("count(*) AS n"))
        .selectExpr(
            "*",
            "max(last) OVER (PARTITION BY content) AS original",
            "sum(n) OVER (PARTITION BY content) AS copies",
        )
        .where("copies > 1")
        .selectExpr("content", "salt", "original.record_id AS original")
    )
    return captures.join(materialize_lookup(duplicates), ["content", "salt"], "left")


def _format_records(captures: DataFrame, date: str) -> DataFrame:
    http_header = r"""concat(
        'HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n',
        'Content-Length: ', length(payload), '\r\n\r\n')"""
    header = rf"""concat_ws(
        '\r\n',
        'WARC/1.1',
        'WARC-Type: ' || if(refers_to IS NULL, 'response', 'revisit'),
        'WARC-Record-ID: ' || record_id,
        'WARC-Date: {date}',
        'WARC-Target-URI: ' || url,
        'WARC-Payload-Digest: sha1:' || sha1(payload),
        'WARC-Refers-To: ' || refers_to,
        if(refers_to IS NULL, NULL, 'WARC-Profile: {REVISIT_PROFILE}'),
        'Page-ID: ' || page_id,
        'Content-Type: application/http; msgtype=response',
        'Content-Length: ' || length(block),
        '\r\n')"""
    block = f"binary({http_header}) || if(refers_to IS NULL, payload, X'')"
    return (
        captures.selectExpr("*", "nullif(original, record_id) AS refers_to")
        .selectExpr("*", f"{block} AS block")
        .selectExpr(
            "record_id",
            "page_id",
            f"binary({header}) || block || X'0D0A0D0A' AS record",
        )
    )


def _write_bundle(
    folder: str, frames: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write frames to a new bundle until it reaches `max_bytes`, and yield their index rows."""
    bundle_name = f"{uuid.uuid4().hex}.warc.zst"
    with create_folder(folder).open_output_stream(
        bundle_name, compression=None
    ) as file:
        writer = FrameWriter(file)
        for records in frames:
            data, offsets = get_bytes_and_offsets(records["record"])
            yield pa.record_batch(
                {
                    "record_id": records["record_id"],
                    "page_id": records["page_id"],
                    "bundle": pa.repeat(bundle_name, len(records)),
                    "frame": pa.repeat(writer.add(data.data), len(records)),
                    "offset": offsets[:-1],
                    "length": offsets[1:] - offsets[:-1],
                }
            )
            if file.tell() >= max_bytes:
                break
        writer.finish()


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*batch.to_pydict().values())


def _split_records(data: bytes) -> pa.RecordBatch:
    """Split complete records by Content-Length, so payloads may contain arbitrary bytes."""
    headers, payloads, start = [], [], 0
    while start < len(data):
        header_end = data.index(_BLANK_LINE, start)
        block_start = header_end + len(_BLANK_LINE)
        end = block_start + int(
            _CONTENT_LENGTH_PATTERN.search(data, start, header_end)[1]
        )
        headers.append(data[start:header_end])
        payloads.append(
            data[data.index(_BLANK_LINE, block_start) + len(_BLANK_LINE) : end]
        )
        start = end + len(_BLANK_LINE)
    return pa.record_batch([headers, payloads], _RECORD_PARTS_SCHEMA)


def _parse_records(parts: DataFrame) -> DataFrame:
    return parts.selectExpr(
        r"str_to_map(header, '\r\n', ': ') AS field", "payload"
    ).selectExpr(
        "field['WARC-Record-ID'] AS record_id",
        "field['WARC-Type'] AS record_type",
        "bigint(field['Page-ID']) AS page_id",
        "field['WARC-Target-URI'] AS url",
        "timestamp(field['WARC-Date']) AS captured_at",
        "field['WARC-Payload-Digest'] AS payload_digest",
        "field['WARC-Refers-To'] AS refers_to",
        "payload",
    )
