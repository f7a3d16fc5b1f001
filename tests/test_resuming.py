"""Test that incremental input and crash recovery do not change the final result of any streaming job."""

from __future__ import annotations

from contextlib import suppress

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from skyledger.schemas import INPUT_TABLES
from tests.building import at, write_input_file, message, collect_sorted_rows, stored
from tests.comparing import JOBS, SQL_STATEMENTS, assert_same_rows, run_sql

STREAMING_JOBS = [
    "consumer_all_outputs",
    "feed_to_live_map",
    "merge_airline_perf",
    "recover_consumer",
    "route_reports",
    "routes_to_dashboard",
    "shared_topic_feeds",
    "stream_aggregate_tables",
    "stream_both_sinks",
    "stream_bounded_counts",
    "stream_box_entries",
    "stream_dedup_messages",
    "stream_flight_sessions",
    "stream_inbound_traffic",
    "stream_plan_match",
    "stream_signal_lost",
    "stream_sliding_speed",
    "stream_status_changes",
    "upsert_latest_positions",
]

# Sort keys that define the arrival order of rows in each streamed table.
ARRIVAL_ORDER_COLUMNS = {
    "report_messages": ["published_at", "message_id"],
    "feed_snapshots": ["snapshot_id"],
    "flight_routes": ["route_id"],
    "route_progress": ["progress_id"],
}
INPUT_CHUNK_COUNT = 3


def piece(table: pa.Table, order: list[str], chunk_index: int) -> pa.Table:
    chunk_size = -(-table.num_rows // INPUT_CHUNK_COUNT)
    return table.sort_by([(column, "ascending") for column in order]).slice(
        chunk_index * chunk_size, chunk_size
    )


def inject_failure_before_commit(patch: pytest.MonkeyPatch) -> list[int]:
    """Make every ``foreachBatch`` query fail after writing a batch, so that the batch is replayed on restart."""
    original_foreach_batch = DataStreamWriter.foreachBatch
    written_batch_ids = []

    def register_failing_callback(writer, write_batch):
        def write_and_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            written_batch_ids.append(batch_id)
            raise OSError("made to fail")

        return original_foreach_batch(writer, write_and_fail)

    patch.setattr(DataStreamWriter, "foreachBatch", register_failing_callback)
    return written_batch_ids


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_result_is_unchanged_by_restarts_and_crash_recovery(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    data_dir = str(tmp_path / "data")
    work_dir = str(tmp_path / "work")
    for table_name in INPUT_TABLES.keys() - ARRIVAL_ORDER_COLUMNS.keys():
        write_input_file(data_dir, table_name, stored(awkward_dir, table_name))
    for chunk_index in range(INPUT_CHUNK_COUNT):
        for table_name, sort_columns in ARRIVAL_ORDER_COLUMNS.items():
            write_input_file(
                data_dir,
                table_name,
                piece(stored(awkward_dir, table_name), sort_columns, chunk_index),
            )
        if chunk_index == 1:
            with monkeypatch.context() as patch, suppress(StreamingQueryException):
                written_batch_ids = inject_failure_before_commit(patch)
                JOBS[name](spark, data_dir, work_dir)
            assert written_batch_ids
        result_df = JOBS[name](spark, data_dir, work_dir)
    assert_same_rows(result_df, run_sql(SQL_STATEMENTS[name], awkward_dir))


def test_resumed_merges_and_replays_process_new_input_exactly_once(spark, tmp_path):
    def run_job(job_name, *columns):
        return collect_sorted_rows(
            JOBS[job_name](spark, str(tmp_path), str(tmp_path / job_name)), *columns
        )

    for report_id, speed, expected_aggregates in (
        (1, 800, (2, 450.0)),
        (2, 600, (4, 400.0)),
        (None, None, (4, 400.0)),
    ):
        if report_id:
            report = {
                "id": report_id,
                "flight_id": "AI1",
                "event_time": at(),
                "speed_kmh": speed,
            }
            write_input_file(tmp_path, "flight_history", [report])
            write_input_file(
                tmp_path,
                "report_messages",
                [message(report_id, at(), flight_id="AI2", speed_kmh=100)],
            )
        assert run_job("merge_airline_perf", "updates", "avg_speed_kmh") == [
            expected_aggregates
        ]
        assert run_job("encode_reports", "id") == [(1,), (2,)][:report_id]
