"""Tests that compaction limits a stream's batch directory count and preserves rows across replays and failures."""

from __future__ import annotations

from pathlib import Path
from uuid import uuid4

import pytest

from skyledger import filesystem
from skyledger.operators.skew import BATCHES_PER_MERGE, RANGE_ROWS
from skyledger.plans import monitors
from skyledger.schemas import FLIGHT_EVENTS, LONG, TEXT, build_schema
from skyledger.session import overridden
from skyledger.sinks.catalog import CatalogDatabase
from skyledger.sinks.folders import CSV, PARQUET
from skyledger.sinks.merging import CompactingBatchFolder
from tests.building import at, frame, write_input_file, message, collect_sorted_rows

NOTES_SCHEMA = build_schema(number=LONG, note=TEXT)
NOTE_TEXTS = [None, "", " two\nlines, "]


@pytest.fixture(autouse=True)
def three_batches_per_merge(spark):
    with overridden(spark, {BATCHES_PER_MERGE: "3"}):
        yield


def label(batch_id: int, stream: str = "stream") -> str:
    return f"{stream}-{batch_id:010d}"


def make_note_rows(*batch_ids: int) -> list[tuple]:
    return [(batch_id, NOTE_TEXTS[batch_id % 3]) for batch_id in sorted(batch_ids)]


def append_batches(
    folder: CompactingBatchFolder, batch_ids, stream: str = "stream"
) -> None:
    for batch_id in batch_ids:
        batch_df = folder.spark.sql(
            "SELECT bigint(?) AS number, string(?) AS note",
            [*make_note_rows(batch_id)[0]],
        )
        folder.append(batch_df, label(batch_id, stream))


def list_batches_on_disk(base_dir: Path) -> list[str]:
    return sorted(entry.name.removeprefix("batch=") for entry in base_dir.iterdir())


def crash(*_):
    raise OSError("made to fail")


@pytest.mark.parametrize(
    "file_format", [PARQUET, CSV], ids=lambda file_format: file_format.name
)
def test_batches_are_compacted_and_replay_is_idempotent(spark, tmp_path, file_format):
    for _ in range(2):
        folder = CompactingBatchFolder(spark, str(tmp_path), NOTES_SCHEMA, file_format)
        append_batches(folder, [0, 1, 2, 3, 3, 1, 4, 5])
        assert list_batches_on_disk(tmp_path) == [f"{label(0)}..{label(4)}", label(5)]
        assert collect_sorted_rows(folder.read()) == make_note_rows(*range(6))


def test_compaction_skips_directories_at_target_size(spark, tmp_path):
    append_batches(
        CompactingBatchFolder(spark, str(tmp_path), NOTES_SCHEMA, full_bytes=1),
        range(4),
    )
    assert list_batches_on_disk(tmp_path) == [label(batch_id) for batch_id in range(4)]


def test_compaction_skips_batches_from_other_streams_and_earlier_runs(spark, tmp_path):
    append_batches(CompactingBatchFolder(spark, str(tmp_path), NOTES_SCHEMA), [0])
    folder = CompactingBatchFolder(spark, str(tmp_path), NOTES_SCHEMA)
    append_batches(folder, [7, 8], "other")
    append_batches(folder, [1, 2, 3, 4])
    assert list_batches_on_disk(tmp_path) == [
        label(7, "other"),
        label(8, "other"),
        label(0),
        f"{label(1)}..{label(3)}",
        label(4),
    ]
    assert collect_sorted_rows(folder.read(without="stream")) == make_note_rows(7, 8)


def test_read_ignores_stale_directories_left_after_compaction(
    spark, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made to fail"):
        patch.setattr(filesystem.OwnedDirectory, "remove", crash)
        append_batches(
            CompactingBatchFolder(spark, str(tmp_path), NOTES_SCHEMA), range(4)
        )
    folder = CompactingBatchFolder(spark, str(tmp_path), NOTES_SCHEMA)
    append_batches(folder, [3])
    assert len(list_batches_on_disk(tmp_path)) == 5 and collect_sorted_rows(
        folder.read()
    ) == make_note_rows(0, 1, 2, 3)


@pytest.mark.parametrize("dies", [None, "before the swap", "within the swap"])
def test_catalog_swaps_in_compacted_partitions(spark, tmp_path, monkeypatch, dies):
    database_name = f"merged_{uuid4().hex}"

    def append_and_read_ids(batch_ids):
        database = CatalogDatabase(spark, database_name, str(tmp_path))
        database.ensure_history()
        for batch_id in batch_ids:
            database.append_history(
                frame(spark, "flight_history", [{"id": batch_id}]), label(batch_id)
            )
        return collect_sorted_rows(database.read(FLIGHT_EVENTS), "id")

    def fail_during_swap(database, compacted, _):
        database._show_batches(compacted)
        crash()

    if dies:
        with monkeypatch.context() as patch, pytest.raises(
            OSError, match="made to fail"
        ):
            patch.setattr(
                CatalogDatabase,
                "_swap_batches",
                fail_during_swap if dies == "within the swap" else crash,
            )
            append_and_read_ids(range(4))
    assert append_and_read_ids([0, 1, 2, 3, 1]) == [(0,), (1,), (2,), (3,)]
    assert (
        spark.sql(f"SHOW PARTITIONS {database_name}.{FLIGHT_EVENTS.name}").count() == 2
    )


def test_monitor_compacts_output_of_backlog_ranges(spark, tmp_path):
    phases = ["climbing", "en_route", "descending", "climbing"]
    messages = [
        message(n, at(minutes=n), flight_id="AI101", status=phase)
        for n, phase in enumerate(phases)
    ]
    write_input_file(tmp_path, "report_messages", messages)
    with overridden(spark, {RANGE_ROWS: "1"}):
        changes_df = monitors.stream_status_changes(
            spark, str(tmp_path), str(tmp_path / "work")
        )
    assert collect_sorted_rows(changes_df, "message_id", "status") == list(
        enumerate(phases)
    )
    assert len({path.rpartition("/")[0] for path in changes_df.inputFiles()}) == 2
