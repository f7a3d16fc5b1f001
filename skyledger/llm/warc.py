"""Archive web pages as WARC records in seekable Zstandard bundles, and read them back.

An archive is a folder with ``bundles/*.warc.zst``, which any Zstandard decoder decompresses to plain
WARC, and a Parquet ``index`` mapping record ids to frames and offsets. Every task attempt writes
uniquely named bundles, and Spark commits the index. A bundle belongs to the archive only if the
index references it, so failed, retried and speculative tasks do not create duplicates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger import filesystem
from skyledger.llm.seekable import SeekableReader, SeekableWriter
from skyledger.llm.warc_records import format_record, parse_record
from skyledger.operators.skew import broadcast_if_small, lookup_join, get_task_count
from skyledger.workspace import stage

INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_BATCH_ROWS = 256


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    frame_bytes: int = 2**20,
    bundle_bytes: int = 256 * 2**20,
    level: int = 3,
) -> DataFrame:
    """Write one record per ``page_id``, ``url``, ``html`` row to a new archive and return its index (``INDEX_SCHEMA``).

    The payload is the UTF-8 encoded html. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the smallest id is stored as a response and the rest as revisits of it.
    A frame is flushed once it reaches ``frame_bytes``, and a bundle rolls over at ``bundle_bytes``
    compressed. Records never span frames, so an oversized page produces a larger frame. Offsets are
    relative to the start of the decompressed frame.

    Null html becomes an empty payload. A null or empty url reads back as null, and characters not
    allowed in a header are percent-encoded. A page with a null id is always a response and is never
    referenced by a revisit. Duplicate rows produce duplicate records of the same type. Other columns
    are ignored, and empty input produces an empty archive. Fails if the folder already has an index.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
    )
    # Records store SHA-1 digests, but SHA-1 collisions can be crafted, so deduplicate on SHA-256.
    pages = pages.withColumns(
        {
            "content": F.unhex(F.sha2("payload", 256)),
            "payload_bytes": F.length("payload"),
        }
    )
    revisits = stage(
        _find_revisits(pages.where(F.col("payload_bytes") >= min_revisit_bytes)),
        "revisits",
    )
    records = pages.join(
        broadcast_if_small(revisits), ["page_id", "content"], "left"
    ).select(
        "page_id",
        F.make_valid_utf8("url").alias("url"),
        "refers_to",
        "payload_bytes",
        F.unhex(F.sha1("payload")).alias("sha1"),
        F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"),
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_bundles,
        _bundle_folder_uri(pages, folder),
        date,
        frame_bytes,
        bundle_bytes,
        level,
    )
    records.mapInArrow(write_partition, from_arrow_schema(INDEX_SCHEMA)).write.parquet(
        f"{folder}/index"
    )
    return pages.sparkSession.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def read_archive(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Read all records (``RECORD_SCHEMA``) from the bundles listed in ``index``, using each bundle's seek table.

    Digests and checksums are verified, and corrupt data raises an error. A revisit has the size and digest
    of its full payload, but a null ``payload``. That column is omitted if ``payloads`` is false.
    """
    schema = (
        RECORD_SCHEMA
        if payloads
        else RECORD_SCHEMA.remove(RECORD_SCHEMA.get_field_index("payload"))
    )
    bundles = (
        index.select("bundle")
        .distinct()
        .repartition(get_task_count(index.sparkSession))
    )
    return bundles.mapInArrow(
        partial(_scan_bundles, _bundle_folder_uri(index, folder), schema),
        from_arrow_schema(schema),
    )


def fetch_records(index_entries: DataFrame, folder: str) -> DataFrame:
    """Fetch one record (``RECORD_SCHEMA``) per index entry. Only the referenced frames are read, once each."""
    locations = index_entries.select("bundle", "frame", "offset")
    locations = locations.repartition(
        get_task_count(index_entries.sparkSession), "bundle", "frame"
    )
    fetch_partition = partial(
        _fetch_from_bundles, _bundle_folder_uri(index_entries, folder)
    )
    return locations.sortWithinPartitions("bundle", "frame").mapInArrow(
        fetch_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def _bundle_folder_uri(df: DataFrame, folder: str) -> str:
    return quote(
        filesystem.qualify_path(df.sparkSession, f"{folder}/bundles"), safe="/:@"
    ).replace("s3a://", "s3://", 1)


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Find pages that duplicate a lower id's payload. Only digests are shuffled by content; pages are joined by id."""
    digests = stage(
        pages.select("page_id", "content").where(F.col("page_id").isNotNull()),
        "digests",
    )
    originals = digests.groupBy("content").agg(
        F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")
    )
    originals = stage(
        originals.where(F.col("refers_to") < F.col("last")).drop("last"), "originals"
    )
    candidates = lookup_join(digests, originals, ["content"], spread_by="page_id")
    return candidates.where(F.col("page_id") > F.col("refers_to")).distinct()


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, _BATCH_ROWS):
            yield from batch.slice(start, _BATCH_ROWS).to_pylist()


def _build_frames(
    pages: Iterable[dict], date: str, frame_bytes: int
) -> Iterator[tuple[bytearray, list[dict]]]:
    """Yield each frame's uncompressed content and the partial index entries for its records."""
    content, entries = bytearray(), []
    for page in pages:
        record_id, record = format_record(page, date)
        id_fields = {"record_id": record_id, "page_id": page["page_id"]}
        entries.append({**id_fields, "offset": len(content), "length": len(record)})
        content += record
        if len(content) >= frame_bytes:
            yield content, entries
            content, entries = bytearray(), []
    if entries:
        yield content, entries


def _write_bundles(
    uri: str,
    date: str,
    frame_bytes: int,
    bundle_bytes: int,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    frames = _build_frames(_rows(batches), date, frame_bytes)
    for first_frame in frames:
        bundle_name = f"{uuid4().hex}.warc.zst"
        fs.create_dir(folder)
        with fs.open_output_stream(
            f"{folder}/{bundle_name}", compression=None
        ) as stream:
            writer = SeekableWriter(stream, level)
            for content, entries in chain([first_frame], frames):
                frame_location = {
                    "bundle": bundle_name,
                    "frame": writer.add_frame(content),
                }
                yield pa.RecordBatch.from_pylist(
                    [entry | frame_location for entry in entries], INDEX_SCHEMA
                )
                if stream.tell() >= bundle_bytes:
                    break
            writer.add_seek_table()


def _scan_bundles(
    uri: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    for row in _rows(batches):
        with fs.open_input_file(f"{folder}/{row['bundle']}") as file:
            reader = SeekableReader(file)
            for content in map(reader.read_frame, range(len(reader.frames))):
                records, offset = [], 0
                while offset < len(content):
                    record, offset = parse_record(content, offset)
                    records.append(record)
                yield pa.RecordBatch.from_pylist(records, schema)


def _fetch_from_bundles(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    for bundle_name, bundle_entries in groupby(_rows(batches), itemgetter("bundle")):
        with fs.open_input_file(f"{folder}/{bundle_name}") as file:
            reader = SeekableReader(file)
            for frame_index, frame_entries in groupby(
                bundle_entries, itemgetter("frame")
            ):
                content = reader.read_frame(frame_index)
                yield pa.RecordBatch.from_pylist(
                    [
                        parse_record(content, entry["offset"])[0]
                        for entry in frame_entries
                    ],
                    RECORD_SCHEMA,
                )
