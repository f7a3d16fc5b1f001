"""Tests for consumer configuration, sources and failure handling."""

from __future__ import annotations

import csv
from dataclasses import replace
from pathlib import Path
from unittest.mock import MagicMock
from uuid import uuid4

import pytest
from pyspark.errors import StreamingQueryException

from skyledger import workspace
from skyledger.operators.figures import AIRLINE_PERF, LIVE_COUNTS
from skyledger.plans import ingest
from skyledger.sinks.folders import FileFormat
from skyledger.sinks.outputs import CsvSink, TableSink, backfill
from skyledger.sinks.topics import KafkaTopic
from skyledger.sources.feeds import (
    build_kafka_options,
    messages_from_kafka,
    stream_kafka,
    stream_landed_messages,
)
from skyledger.sources.tables import table_path
from skyledger.streaming.consumer import (
    ConsumerSettings,
    open_sinks,
    rebuild_aggregates,
    run_consumer,
    start_aggregates_stream,
    start_history_stream,
)
from skyledger.streaming.runner import await_queries
from tests.building import (
    at,
    inject_task_failure,
    write_input_file,
    message,
    collect_sorted_rows,
)
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture
def settings(tmp_path):
    write_input_file(
        tmp_path,
        "report_messages",
        [message(1, at(), status="climbing"), message(2, at(), origin="TOOLONG")],
    )
    return ConsumerSettings(
        output_dir=str(tmp_path / "output"),
        checkpoint_dir=str(tmp_path / "checkpoints"),
        messages_path=table_path(str(tmp_path), "report_messages"),
        database=f"db_{uuid4().hex}",
        trigger_interval=None,
    )


def break_down(*_):
    raise OSError("made to fail")


def test_settings_apply_defaults_then_environment_then_overrides():
    # The password is a dummy value.
    environment = {
        "SINK": "BOTH",
        "PG_HOST": "db.example",
        "PG_PASSWORD": "not-a-secret",
        "KAFKA_TOPIC": "ignored",
    }
    resolved = ConsumerSettings.from_environment(environment, topic="positions")
    assert (resolved.sink, resolved.topic, resolved.trigger_interval) == (
        "BOTH",
        "positions",
        "10 seconds",
    )
    assert resolved.database.startswith("jdbc:postgresql://db.example:5432/")
    assert resolved.password not in repr(resolved)
    assert ConsumerSettings.from_environment({}).sink == "csv"


def test_sink_name_is_case_insensitive_and_validated_before_startup(spark, settings):
    for sink, expected_types in (
        ("CSV", [CsvSink]),
        ("Postgres", [TableSink]),
        ("both", [CsvSink, TableSink]),
    ):
        assert (
            list(map(type, open_sinks(spark, replace(settings, sink=sink))))
            == expected_types
        )
    with pytest.raises(ValueError, match="unknown sink"):
        replace(settings, sink="parquet")


def test_kafka_records_get_unique_ids_from_partition_and_offset(spark):
    records = [
        (partition, offset, at(), b"{}")
        for partition in range(3)
        for offset in range(3)
    ]
    kafka_df = spark.createDataFrame(
        records, "partition int, offset long, timestamp timestamp, value binary"
    )
    assert len(
        set(collect_sorted_rows(messages_from_kafka(kafka_df), "message_id"))
    ) == len(records)
    assert (
        build_kafka_options("broker:9092", "positions", "latest", tasks=500)[
            "minPartitions"
        ]
        == 500
    )


def test_history_table_contains_accepted_reports_with_audit_columns(spark, any_dir):
    table = ingest.stream_history_table(spark, any_dir).toArrow()
    assert table["ingested_at"].null_count == 0
    assert_same_rows(
        table.drop_columns("ingested_at"), run_sql(ingest.ACCEPTED_REPORTS_SQL, any_dir)
    )


def test_csv_outputs_can_be_read_without_spark(spark, settings):
    run_consumer(spark, settings)
    files = Path(settings.output_dir, "airport_traffic").glob("*.csv")
    assert [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ] == [
        {
            "window_start": "2025-03-05T00:00:00.000000Z",
            "window_end": "2025-03-05T00:01:00.000000Z",
            "origin": "TOOLONG",
            "departures": "1",
        }
    ]


def test_late_data_updates_old_windows(spark, settings, tmp_path):
    (sink,) = open_sinks(spark, settings)
    runner = replace(settings, trigger_interval="100 milliseconds").runner
    query = start_aggregates_stream(
        stream_landed_messages(spark, settings.messages_path), [sink], runner
    )
    try:
        for message_id, event_time in ((3, at(days=400)), (4, at(seconds=30))):
            write_input_file(
                tmp_path,
                "report_messages",
                [message(message_id, event_time, status="climbing")],
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert (at(), at(minutes=1), "climbing", 2) in collect_sorted_rows(
        sink.read_figure(LIVE_COUNTS)
    )


def test_new_checkpoint_preserves_existing_history(spark, settings):
    run_consumer(spark, settings, figures=())
    (sink,) = run_consumer(
        spark,
        replace(settings, checkpoint_dir=f"{settings.checkpoint_dir}-new"),
        figures=(),
    )
    assert sink.read_history().count() == 4


def test_metric_write_failure_stops_long_running_consumer(spark, settings, monkeypatch):
    monkeypatch.setattr(CsvSink, "replace_figure", break_down)
    with pytest.raises(StreamingQueryException, match="made to fail"):
        run_consumer(spark, replace(settings, trigger_interval="100 milliseconds"))
    assert spark.streams.active == []


def test_retry_after_failure_between_sink_writes_is_idempotent(
    spark, settings, monkeypatch
):
    dual_sink_settings = replace(settings, sink="both")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made to fail"
    ):
        patch.setattr(TableSink, "append_history", break_down)
        run_consumer(spark, dual_sink_settings, figures=())
    assert [
        sink.read_history().count() for sink in open_sinks(spark, dual_sink_settings)
    ] == [2, 0]
    sinks = run_consumer(spark, dual_sink_settings, figures=())
    assert [sink.read_history().count() for sink in sinks] == [2, 1]
    assert collect_sorted_rows(sinks[1].read_refused_reports(), "id", "reason") == [
        (2, "too_long")
    ]


def test_backfill_overwrites_metrics_only_on_success(spark, settings):
    (sink,) = run_consumer(spark, settings, figures=())
    for _ in range(2):
        backfill(sink.read_history(), [sink], [LIVE_COUNTS])
    with pytest.raises(Exception, match="made to fail"):
        backfill(inject_task_failure(sink.read_history()), [sink], [LIVE_COUNTS])
    assert collect_sorted_rows(
        sink.read_figure(LIVE_COUNTS), "status", "flight_count"
    ) == [(None, 1), ("climbing", 1)]


@pytest.mark.parametrize("sink", ["csv", "postgres"])
def test_rebuilt_windows_survive_later_batches_and_rebuilds(
    spark, settings, tmp_path, sink
):
    run_consumer(spark, replace(settings, sink=sink), figures=())
    recovery_dir = tmp_path / "later"
    messages_path = table_path(str(recovery_dir), "report_messages")
    recovery_settings = replace(
        settings,
        sink=sink,
        checkpoint_dir=str(recovery_dir / "checkpoints"),
        messages_path=messages_path,
    )
    for expected_count in 2, 3:
        rebuild_aggregates(spark, recovery_settings)
        write_input_file(
            recovery_dir,
            "report_messages",
            [message(10 + expected_count, at(), status="climbing")],
        )
        (output_sink,) = run_consumer(spark, recovery_settings, figures=[LIVE_COUNTS])
        assert collect_sorted_rows(
            output_sink.read_figure(LIVE_COUNTS).dropna(), "status", "flight_count"
        ) == [("climbing", expected_count)]


def test_recovery_reads_each_existing_history_batch_once(
    spark, settings, tmp_path, monkeypatch
):
    (sink,) = run_consumer(
        spark, replace(settings, checkpoint_dir=str(tmp_path / "lost")), figures=()
    )
    (existing_batch_path,) = sink.history.batches().values()
    write_input_file(tmp_path, "flight_history", [{"event_time": at()}])
    original_read, read_paths = FileFormat.read, []

    def read_spy(file_format, spark, schema, paths):
        read_paths.extend(paths)
        return original_read(file_format, spark, schema, paths)

    monkeypatch.setattr(FileFormat, "read", read_spy)
    for expected_count in 6, 7:
        write_input_file(tmp_path, "report_messages", [message(expected_count, at())])
        read_paths.clear()
        summary_df = ingest.recover_consumer(spark, str(tmp_path), str(tmp_path))
        assert read_paths.count(existing_batch_path) == 1
        assert collect_sorted_rows(
            summary_df.filter("output_name = 'flight_events'"), "messages"
        ) == [(expected_count,)]
        assert sink.read_history().count() == expected_count


# Synthetic edge cases: null timestamps and keys, text that needs CSV quoting, a duplicate ID and a malformed message.
EDGE_CASE_HISTORY = [
    {},
    {"status": ""},
    {"event_time": at()},
    *[{"id": 9, "event_time": at(), "origin": 'A,"\n'}] * 2,
]
EDGE_CASE_MESSAGES = [
    {**message(1), "value": b"{broken"},
    message(2, status=""),
    *[message(3, at(), flight_id="")] * 2,
]


@pytest.mark.parametrize(
    ("history", "messages"),
    [
        (EDGE_CASE_HISTORY, EDGE_CASE_MESSAGES),
        ([], EDGE_CASE_MESSAGES),
        (EDGE_CASE_HISTORY, []),
    ],
)
def test_recovery_counts_all_edge_case_reports(spark, tmp_path, history, messages):
    write_input_file(tmp_path, "flight_history", history)
    write_input_file(tmp_path, "report_messages", messages)
    assert_same_rows(
        ingest.recover_consumer(spark, str(tmp_path)),
        run_sql(ingest.RECOVER_CONSUMER_SQL, str(tmp_path)),
    )


@pytest.mark.parametrize("sink", ["csv", "postgres"])
def test_rebuild_combines_current_run_with_earlier_history(
    spark, settings, tmp_path, sink
):
    for message_id, speed in (3, 800), (4, 500):
        write_input_file(
            tmp_path,
            "report_messages",
            [
                message(
                    message_id,
                    at(),
                    flight_id="AI1",
                    speed_kmh=speed,
                    altitude_ft=speed,
                )
            ],
        )
        run_settings = replace(
            settings,
            sink=sink,
            checkpoint_dir=str(tmp_path / f"checkpoints-{message_id}"),
        )
        (output_sink,) = run_consumer(spark, run_settings, figures=())
    assert rebuild_aggregates(spark, run_settings) == 3
    assert collect_sorted_rows(output_sink.read_figure(AIRLINE_PERF).dropna()) == [
        (at(), at(minutes=2), "AI", 3, 700, 800)
    ]


def test_both_sinks_share_one_read_without_extra_caching_job(spark, settings):
    """Expect four Spark jobs: write the CSV history, check for rejected reports, quarantine them and write the table."""
    sinks = open_sinks(spark, replace(settings, sink="both"))
    for sink in sinks:
        sink.prepare(history=True, figures=())
    query = start_history_stream(
        stream_landed_messages(spark, settings.messages_path), sinks, settings.runner
    )
    await_queries(query)
    assert sum(progress.numInputRows for progress in query.recentProgress) == 2
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(query.runId)) == 4
    assert [sink.read_history().count() for sink in sinks] == [2, 1]


@pytest.mark.parametrize("taken", [[], EDGE_CASE_MESSAGES])
@pytest.mark.parametrize(
    "refused", [[], [message(4, at(), flight_id="AI1", latitude=1e4)] * 2]
)
def test_both_sinks_handle_edge_case_and_empty_batches(spark, tmp_path, taken, refused):
    write_input_file(tmp_path, "report_messages", taken + refused)
    reconciled_df = ingest.stream_both_sinks(spark, str(tmp_path), str(tmp_path))
    in_both = [(None, 2, 2, None, None), ("", 2, 2, at(), at())] if taken else []
    in_csv_only = [("AI1", 2, 0, at(), None)] if refused else []
    assert collect_sorted_rows(reconciled_df) == in_both + in_csv_only
    assert (tmp_path / "output" / "quarantine").exists() == bool(refused)


def test_local_paths_are_rejected_on_a_cluster(spark, settings, monkeypatch):
    monkeypatch.setattr(workspace, "is_local", lambda _: False)
    for overrides in {"output_dir": "./output"}, {
        "output_dir": f"file://{settings.output_dir}"
    }:
        with pytest.raises(ValueError, match="local to one machine"):
            run_consumer(spark, replace(settings, **overrides))


def get_recorded_options(mock: MagicMock) -> dict:
    """Return the format and options set by chained calls on a mocked reader or writer."""
    options = {}
    for call_path, args, kwargs in mock.mock_calls:
        method = call_path.rpartition(".")[2]
        if method in ("format", "option", "options"):
            options |= kwargs or dict([(method, *args)[-2:]])
    return options


def test_kafka_is_read_from_latest_offsets_and_written_without_keys(spark):
    mock_spark = MagicMock(conf=spark.conf, sparkContext=spark.sparkContext)
    mock_messages_df = MagicMock()
    stream_kafka(mock_spark, "broker:9092", "positions")
    KafkaTopic("broker:9092", "positions").publish(mock_messages_df, "label")
    common_options = {"format": "kafka", "kafka.bootstrap.servers": "broker:9092"}
    read_options = {
        "subscribe": "positions",
        "startingOffsets": "latest",
        "minPartitions": 4,
    }
    assert get_recorded_options(mock_spark) == {
        **common_options,
        **read_options,
        "maxOffsetsPerTrigger": 8_000_000,
    }
    assert get_recorded_options(mock_messages_df) == {
        **common_options,
        "topic": "positions",
    }
    mock_messages_df.select.assert_called_once_with("value")
