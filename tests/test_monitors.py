"""Test producers and streaming monitors across micro-batches, using small sets of synthetic messages."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from skyledger.operators.skew import RANGE_ROWS
from skyledger.plans import feeds, monitors
from skyledger.schemas import WIRE_REPORT_SCHEMA
from skyledger.session import overridden
from skyledger.sinks.folders import BatchFolder
from skyledger.sources.tables import stream_table
from skyledger.streaming.runner import Runner
from skyledger.streaming.windows import bounded_counts
from tests.building import at, write_input_file, message, collect_sorted_rows


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes messages to a new input file and resumes a streaming job."""

    def write_and_resume(job, *messages):
        write_input_file(tmp_path, "report_messages", messages)
        return job(spark, str(tmp_path), str(tmp_path / "work"))

    return write_and_resume


def test_live_feed_publishes_eleven_fields_with_string_timestamp(spark, tmp_path: Path):
    body = json.dumps({"states": [["abc001", "AI101", "Veldoria", 0, 0, 80, 20]]})
    write_input_file(
        tmp_path,
        "feed_snapshots",
        [{"observed_at": at(), "http_status": 200, "body": body}],
    )
    feeds.feed_publish_reports(spark, str(tmp_path), str(tmp_path / "work"))
    ((value,),) = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "work" / "topic")), "value"
    )
    assert list(json.loads(value)) == WIRE_REPORT_SCHEMA.names[:11]
    assert json.loads(value)["timestamp"] == "2025-03-05T00:00:00.000000+00:00"


def test_bounded_counts_use_no_state_store_and_quarantine_rejected_messages(
    spark, tmp_path
):
    on_time_messages = [message(minute, at(minutes=minute)) for minute in range(200)]
    write_input_file(
        tmp_path,
        "report_messages",
        [
            *on_time_messages,
            message(200, at(), published_at=at(minutes=11)),
            message(201),
        ],
    )
    messages_df = stream_table(spark, str(tmp_path), "report_messages")
    table = bounded_counts(
        messages_df, str(tmp_path / "output"), Runner(str(tmp_path / "checkpoints"))
    )
    assert table.final().count() == len(on_time_messages)
    assert table.queries[0].lastProgress.stateOperators == []
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "output" / "set_aside")), "message_id"
    ) == [(200,), (201,)]


def test_bounded_counts_include_event_at_maximum_allowed_lateness(deliver):
    earliest_time, published_at, latest_time = (
        at(minutes=minutes, seconds=59) for minutes in (0, 10, 20)
    )
    deliver(
        monitors.stream_bounded_counts,
        message(1, earliest_time),
        message(2, latest_time, published_at),
    )
    counts_df = deliver(
        monitors.stream_bounded_counts, message(3, earliest_time, published_at)
    )
    assert collect_sorted_rows(counts_df, "window_start", "flight_count") == [
        (at(), 2),
        (at(minutes=20), 1),
    ]


def test_signal_lost_alerts_once_when_other_messages_advance_event_time(deliver):
    job = monitors.stream_signal_lost
    airborne_fields = {"flight_id": "AI101", "altitude_ft": 5000}
    assert deliver(
        job, message(1, at(), **airborne_fields), message(2, at(minutes=5))
    ).isEmpty()
    assert collect_sorted_rows(
        deliver(job, message(3, at(minutes=5, microseconds=1))), "message_id"
    ) == [(1,)]
    assert collect_sorted_rows(
        deliver(job, message(4, at(minutes=20), **airborne_fields)), "message_id"
    ) == [(1,)]


def test_late_message_merges_two_sessions(deliver):
    def make_message(minute):
        return message(minute, at(minutes=minute), flight_id="AI101")

    assert (
        deliver(
            monitors.stream_flight_sessions, make_message(0), make_message(10)
        ).count()
        == 2
    )
    assert collect_sorted_rows(
        deliver(monitors.stream_flight_sessions, make_message(5))
    ) == [("AI101", at(), at(minutes=10), 3, None)]


def test_late_arriving_plan_replaces_unmatched_row(deliver, tmp_path):
    trip = {"flight_id": "AI101", "origin": "AAA", "destination": "BBB"}
    write_input_file(tmp_path, "flight_routes", [])
    unmatched_df = deliver(monitors.stream_plan_match, message(1, at(), **trip))
    assert collect_sorted_rows(unmatched_df, "message_id", "route_id") == [(1, None)]
    write_input_file(
        tmp_path, "flight_routes", [{"route_id": 7, "planned_at": at(hours=-6), **trip}]
    )
    assert collect_sorted_rows(
        deliver(monitors.stream_plan_match), "message_id", "route_id"
    ) == [(1, 7)]


def test_bounded_counts_include_all_events_from_out_of_order_files(deliver):
    for message_id, hours in enumerate((30, 2, 0, 2)):
        counts_df = deliver(
            monitors.stream_bounded_counts, message(message_id, at(hours=hours))
        )
    assert collect_sorted_rows(counts_df, "window_start", "flight_count") == [
        (at(), 1),
        (at(hours=2), 2),
        (at(hours=30), 1),
    ]


@pytest.mark.parametrize(
    "job",
    [
        monitors.upsert_latest_positions,
        monitors.stream_flight_sessions,
        monitors.stream_status_changes,
    ],
)
def test_small_batch_writes_only_changed_rows(deliver, tmp_path, job):
    def make_messages(flight_count, minute):
        report = {"time": at(minutes=minute), "status": "climbing"}
        return [
            message(minute * 10_000 + i, flight_id=f"AI{i}", **report)
            for i in range(flight_count)
        ]

    write_input_file(tmp_path, "flight_history", [])
    deliver(job, *make_messages(5000, 0))
    existing_files = set(tmp_path.glob("work/**/*.parquet"))
    assert deliver(job, *make_messages(100, 1)).count() == 5000
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in set(tmp_path.glob("work/**/*.parquet")) - existing_files
        )
        == 100
    )


def test_plan_match_prunes_date_partitions_not_needed_by_batch(deliver, tmp_path):
    trip = {"flight_id": "AI101", "origin": "AAA", "destination": "BBB"}
    write_input_file(
        tmp_path,
        "flight_routes",
        [{"planned_at": at(days=day, hours=-1), **trip} for day in (0, 5, 10)],
    )
    deliver(monitors.stream_plan_match)
    # Corrupt the middle day's partition so that the test fails if it is read.
    sorted(tmp_path.glob("work/output/filed_plans/*/*/*.parquet"))[1].write_bytes(
        b"corrupt"
    )
    matched_df = deliver(
        monitors.stream_plan_match,
        message(1, at(), **trip),
        message(2, at(days=10), **trip),
    )
    assert collect_sorted_rows(matched_df, "message_id", "route_id") == [(1, 1), (2, 3)]


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (monitors.stream_status_changes, [0, 2, 4]),
        (monitors.stream_signal_lost, [1, 3]),
    ],
)
def test_backlog_commits_per_range_and_resumes_after_failure(
    spark, deliver, tmp_path, monkeypatch, job, expected
):
    timeline = [
        (0, "climbing"),
        (3, "climbing"),
        (9, "en_route"),
        (10, "en_route"),
        (20, "descending"),
    ]
    flight = {"flight_id": "AI101", "altitude_ft": 9000}
    backlog = [
        message(n, at(minutes=minute), status=status, **flight)
        for n, (minute, status) in enumerate(timeline)
    ]
    original_append = BatchFolder.append

    def fail_after_fourth_append(folder, df, label):
        original_append(folder, df, label)
        assert len(folder.batches()) < 4, "made to fail"

    with overridden(spark, {RANGE_ROWS: "1"}):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made to fail"
        ):
            patch.setattr(BatchFolder, "append", fail_after_fourth_append)
            deliver(job, *reversed(backlog))
        assert [
            row[0] for row in collect_sorted_rows(deliver(job), "message_id")
        ] == expected
    assert len(list(tmp_path.glob("work/output/*/batch=*"))) == len(timeline)
