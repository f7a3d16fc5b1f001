"""Test that sinks tolerate failed writes and that retries are idempotent."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from skyledger import filesystem
from skyledger.operators.csv_lines import extract_data_lines
from skyledger.schemas import LONG, REPORT_COLUMNS, build_schema
from skyledger.sinks.airline_figures import AirlineAggregates
from skyledger.sinks.archive import DailyArchive, LoadedFiles
from skyledger.sinks.folders import BatchFolder
from skyledger.sinks.topics import FolderTopic
from skyledger.sinks.versioned import MergeOnReadTable, CopyOnWriteTable, SnapshotTable
from skyledger.sources.tables import stream_parquet
from skyledger.streaming.runner import Runner, await_queries
from skyledger.workspace import stage
from tests.building import at, inject_task_failure, frame, collect_sorted_rows

KEY_AMOUNT_SCHEMA = build_schema(key=LONG, amount=LONG)


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(rows, KEY_AMOUNT_SCHEMA)


def add_up(stored, changes):
    return (
        stored.unionByName(changes).groupBy("key").agg(F.sum("amount").alias("amount"))
    )


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path, pairs):
    folder = BatchFolder(spark, str(tmp_path), KEY_AMOUNT_SCHEMA)
    assert collect_sorted_rows(folder.read()) == []
    folder.append(pairs((1, 1)), "first")
    with pytest.raises(Exception, match="made to fail"):
        folder.append(inject_task_failure(pairs((2, 2))), "second")
    assert collect_sorted_rows(folder.read()) == [(1, 1)]
    for _ in range(2):
        folder.append(pairs((2, 2)), "second")
    assert collect_sorted_rows(folder.read()) == [(1, 1), (2, 2)]


@pytest.mark.parametrize("label", ["", "../outside", "it's", "a*"])
def test_append_rejects_path_unsafe_labels(spark, tmp_path, pairs, label):
    with pytest.raises(ValueError, match="label"):
        BatchFolder(spark, str(tmp_path), KEY_AMOUNT_SCHEMA).append(pairs(), label)


def test_failed_replace_preserves_previous_snapshot(spark, tmp_path, pairs):
    table = SnapshotTable(spark, str(tmp_path), KEY_AMOUNT_SCHEMA)
    table.replace(pairs((1, 1)), "first")
    with pytest.raises(Exception, match="made to fail"):
        table.replace(inject_task_failure(pairs((2, 2))), "second")
    assert collect_sorted_rows(table.read()) == [(1, 1)]
    table.replace(pairs(), "second")
    assert collect_sorted_rows(table.read()) == []


def test_table_expires_only_snapshots_written_by_same_instance(spark, tmp_path, pairs):
    SnapshotTable(spark, str(tmp_path), KEY_AMOUNT_SCHEMA).replace(pairs(), "earlier")
    table = SnapshotTable(spark, str(tmp_path), KEY_AMOUNT_SCHEMA)
    for label in "abcd":
        table.replace(pairs((1, 1)), label)
    assert [version_dir.rpartition("-")[2] for version_dir in table.versions()] == [
        "earlier",
        "c",
        "d",
    ]


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(
    spark, tmp_path, pairs
):
    table = CopyOnWriteTable(
        spark, str(tmp_path), KEY_AMOUNT_SCHEMA, part=F.floor(F.col("key") / 10)
    )
    table.merge(pairs((-1, 1), (11, 1), (12, 1)), add_up, "a")
    unaffected_files = {path for path in table.read().inputFiles() if "part=-1" in path}
    for label in "bbcdd":
        table.merge(pairs((11, 1), (21, 1)), add_up, label)
    assert collect_sorted_rows(table.read()) == [(-1, 1), (11, 4), (12, 1), (21, 3)]
    assert unaffected_files and unaffected_files <= set(table.read().inputFiles())


def test_airline_aggregates_round_once_and_skip_already_merged_batches(spark, tmp_path):
    def make_batch_df(*speeds):
        reports = [
            {"flight_id": "AI101", "event_time": at(), "speed_kmh": speed}
            for speed in speeds
        ]
        return frame(spark, "flight_history", reports)

    AirlineAggregates(spark, str(tmp_path)).merge(make_batch_df(800, 800, 801), "first")
    aggregates = AirlineAggregates(spark, str(tmp_path))
    aggregates.merge(make_batch_df(800, None), "late")
    aggregates.merge(inject_task_failure(make_batch_df(1)), "first")
    assert collect_sorted_rows(aggregates.read(), "updates", "avg_speed_kmh") == [
        (5, 800.3)
    ]


def test_archive_overwrites_only_requested_date_partition(spark, tmp_path):
    def make_history_df(source):
        reports = [
            {"event_time": event_time, "source": source}
            for event_time in (at(), at(days=1), None)
        ]
        return frame(spark, "flight_history", reports)

    archive = DailyArchive(spark, str(tmp_path))
    for _ in range(2):
        archive.write(make_history_df("old"))
    existing_files = set(archive.read().inputFiles())
    archive.write(make_history_df("new"), days=[at().date()])
    manifest_rows = collect_sorted_rows(
        archive.manifest(), "event_date", "source", "reports"
    )
    assert manifest_rows == [
        (None, "old", 1),
        (at().date(), "new", 1),
        (at(days=1).date(), "old", 1),
    ]
    assert len(existing_files & set(archive.read().inputFiles())) == 2


def test_csv_load_is_idempotent_and_quarantines_malformed_lines(spark, tmp_path):
    # The second line is intentionally truncated.
    valid_line = (
        "simulator,AI101,,,2025-03-05T05:30:00.000+05:30,1.5,2.5,1,2,3,climbing,AAA,BBB"
    )
    truncated_line = "simulator,AI1"

    def make_files_df(*file_names):
        content = "\n".join([",".join(REPORT_COLUMNS), valid_line, truncated_line])
        return frame(
            spark,
            "history_files",
            [{"file_name": name, "content": content} for name in file_names],
        )

    loaded_files = LoadedFiles(spark, str(tmp_path))
    for file_names in (["a.csv"], ["a.csv", "b.csv"], ["b.csv"]):
        loaded_files.load(extract_data_lines(make_files_df(*file_names)))
    assert collect_sorted_rows(loaded_files.reports(), "file_name", "event_time") == [
        ("a.csv", at()),
        ("b.csv", at()),
    ]
    assert collect_sorted_rows(loaded_files.quarantine()) == [
        ("a.csv", truncated_line),
        ("b.csv", truncated_line),
    ]


def test_stage_writes_to_shared_checkpoint_dir(spark, pairs):
    staged_df = stage(pairs((1, 1)), "example")
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert collect_sorted_rows(staged_df) == [(1, 1)]
    assert all(path.startswith(checkpoint_uri) for path in staged_df.inputFiles())


def test_merge_on_read_table_compacts_deltas_and_ignores_replayed_batches(
    spark, tmp_path, pairs
):
    table = MergeOnReadTable(
        spark,
        str(tmp_path),
        KEY_AMOUNT_SCHEMA,
        lambda df: add_up(df, pairs()),
        fan_in=2,
    )
    for label in "abbcdde":
        table.add(pairs((1, 1), (ord(label), 1)), label)
    assert collect_sorted_rows(table.read()) == [
        (1, 5),
        (97, 1),
        (98, 1),
        (99, 1),
        (100, 1),
        (101, 1),
    ]
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2


@pytest.mark.parametrize("files_moved", [0, 1])
def test_retry_after_failed_publish_creates_no_duplicates(
    spark, tmp_path, pairs, monkeypatch, files_moved
):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    sink = BatchFolder(spark, str(tmp_path / "out"), KEY_AMOUNT_SCHEMA)

    def fail_during_move(_, source, target):
        for file in sorted(Path(source).glob("part-*"), reverse=True)[:files_moved]:
            Path(target).mkdir()
            file.rename(Path(target, file.name))
        raise OSError("made to fail")

    def consume():
        messages_df = stream_parquet(spark, topic.path, KEY_AMOUNT_SCHEMA)
        await_queries(
            Runner(str(tmp_path / "checkpoints")).for_each_batch(
                "copy", messages_df, sink.append
            )
        )
        return collect_sorted_rows(sink.read())

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made to fail"):
        patch.setattr(filesystem, "move", fail_during_move)
        topic.publish(pairs((1, 1), (2, 2)), "first")
    assert len(consume()) == files_moved
    for _ in range(2):
        topic.publish(pairs((1, 1), (2, 2)), "first")
    assert (
        consume()
        == collect_sorted_rows(topic.read(KEY_AMOUNT_SCHEMA))
        == [(1, 1), (2, 2)]
    )
