"""Tests that typed tables behave the same in the Spark catalog and over JDBC.

The JDBC tests use the in-memory Derby database bundled with Spark. It runs embedded
and opens no port.
"""

from __future__ import annotations

from decimal import Decimal
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from skyledger.operators.figures import METRICS, LIVE_COUNTS
from skyledger.operators.live_map import latest_positions, latest_positions_sql
from skyledger.operators.wire import decode_reports
from skyledger.plans.live_map import LATEST_POSITIONS_SQL
from skyledger.sinks.catalog import CatalogDatabase
from skyledger.sinks.jdbc import Dialect, JdbcDatabase
from skyledger.sinks.outputs import TableSink
from tests.building import at, inject_task_failure, frame, message, collect_sorted_rows
from tests.comparing import assert_same_rows, run_sql

DERBY_DIALECT = Dialect(instant_type="TIMESTAMP", has_window_functions=False)


def prepare_output_tables(database, base_dir) -> TableSink:
    sink = TableSink(database, str(base_dir / "quarantine"))
    sink.prepare(history=True, figures=METRICS)
    return sink


@pytest.fixture
def catalog(spark, tmp_path):
    return prepare_output_tables(
        CatalogDatabase(spark, f"db_{uuid4().hex}", str(tmp_path / "tables")), tmp_path
    )


@pytest.fixture
def jdbc(spark, tmp_path):
    return prepare_output_tables(
        JdbcDatabase(
            spark, f"jdbc:derby:memory:{uuid4().hex};create=true", {}, DERBY_DIALECT
        ),
        tmp_path,
    )


@pytest.fixture(params=["catalog", "jdbc"])
def tables(request):
    return request.getfixturevalue(request.param)


def reports(spark, *origins):
    messages = [
        message(
            message_id,
            at(microseconds=message_id),
            flight_id="AI101",
            latitude=1.00005,
            origin=origin,
        )
        for message_id, origin in enumerate(origins)
    ]
    return decode_reports(frame(spark, "report_messages", messages)).withColumnRenamed(
        "message_id", "id"
    )


def counts(spark, *statuses):
    return spark.createDataFrame(
        [(at(), at(minutes=1), status, 1) for status in statuses], LIVE_COUNTS.schema
    )


def test_history_append_is_idempotent_and_quarantines_rejected_rows(spark, tables):
    for _ in range(2):
        tables.append_history(reports(spark, "AAA", None, "TOOLONG"), "first")
    tables.append_history(reports(spark), "empty")
    with pytest.raises(Exception, match="made to fail"):
        tables.append_history(inject_task_failure(reports(spark, "BBB")), "broken")
    tables.prepare(history=True, figures=METRICS)
    assert collect_sorted_rows(
        tables.read_history().dropna(subset=["id", "ingested_at"]),
        "event_time",
        "origin",
        "latitude",
    ) == [
        (at(), "AAA", Decimal("1.0001")),
        (at(microseconds=1), None, Decimal("1.0001")),
    ]
    rejected_df = tables.read_refused_reports()
    assert collect_sorted_rows(rejected_df, "origin", "column_name", "reason") == [
        ("TOOLONG", "origin", "too_long")
    ]


def test_metric_overwrite_is_all_or_nothing(spark, tables):
    tables.replace_figure(LIVE_COUNTS, counts(spark, "climbing"), "first")
    assert collect_sorted_rows(tables.read_figure(LIVE_COUNTS), "status") == [
        ("climbing",)
    ]
    tables.replace_figure(LIVE_COUNTS, counts(spark, "en_route", None), "second")
    with pytest.raises(Exception, match="made to fail"):
        tables.database.replace(
            LIVE_COUNTS.table,
            inject_task_failure(tables.read_figure(LIVE_COUNTS)),
            "broken",
        )
    assert collect_sorted_rows(tables.read_figure(LIVE_COUNTS)) == [
        (at(), at(minutes=1), "en_route", 1)
    ]
    assert collect_sorted_rows(
        tables.read_refused_figure(LIVE_COUNTS), "status", "reason"
    ) == [(None, "null_key")]
    tables.replace_figure(LIVE_COUNTS, counts(spark), "empty")
    assert (
        collect_sorted_rows(tables.read_figure(LIVE_COUNTS))
        == collect_sorted_rows(tables.read_refused_figure(LIVE_COUNTS))
        == []
    )


def test_nul_character_unsupported_by_postgresql_is_quarantined(spark, jdbc):
    jdbc.append_history(reports(spark, "AAA", "A\0A"), "first")
    assert collect_sorted_rows(jdbc.read_history(), "origin") == [("AAA",)]
    assert collect_sorted_rows(jdbc.read_refused_reports(), "origin", "reason") == [
        ("A\0A", "nul_character")
    ]


def test_key_violation_rolls_back_overwrite(spark, jdbc):
    jdbc.replace_figure(LIVE_COUNTS, counts(spark, "climbing"), "first")
    duplicate_key_df = counts(spark, "en_route").withColumn(
        "flight_count", F.explode(F.lit([1, 2]))
    )
    with pytest.raises(Exception, match="duplicate key"):
        jdbc.database.replace(LIVE_COUNTS.table, duplicate_key_df, "second")
    assert collect_sorted_rows(jdbc.read_figure(LIVE_COUNTS), "status") == [
        ("climbing",)
    ]


def test_append_deduplicates_task_retries_but_keeps_resent_reports(spark, jdbc):
    resent_df = frame(
        spark, "flight_history", [{"flight_id": "AI101", "ingested_at": at()}] * 2
    )
    jdbc.database.append_history(resent_df.union(resent_df), "first")
    assert collect_sorted_rows(jdbc.read_history(), "id", "flight_id") == [
        (1, "AI101"),
        (2, "AI101"),
    ]


def test_latest_positions_view_reflects_each_new_batch(spark, catalog):
    for batch_label, origins in (("first", ["AAA"]), ("second", ["AAA", "BBB"])):
        catalog.append_history(reports(spark, *origins), batch_label)
        assert collect_sorted_rows(
            spark.table(f"{catalog.database.name}.latest_positions"), "origin"
        ) == [(origins[-1],)]


def test_lost_catalog_is_rebuilt_from_existing_files(spark, catalog, tmp_path):
    catalog.append_history(reports(spark, "AAA"), "first")
    catalog.replace_figure(LIVE_COUNTS, counts(spark, "climbing"), "first")
    rebuilt_sink = prepare_output_tables(
        CatalogDatabase(spark, f"db_{uuid4().hex}", catalog.database.location), tmp_path
    )
    assert_same_rows(rebuilt_sink.read_history(), catalog.read_history())
    assert collect_sorted_rows(rebuilt_sink.read_figure(LIVE_COUNTS), "status") == [
        ("climbing",)
    ]


def test_view_sql_matches_reference_query_in_another_engine(awkward_dir):
    actual = run_sql(latest_positions_sql("flight_history"), awkward_dir)
    assert_same_rows(actual, run_sql(LATEST_POSITIONS_SQL, awkward_dir))


def test_message_ids_are_preserved_and_break_ties(spark, tables):
    messages = [
        message(message_id, at(), flight_id="AI101", origin=origin)
        for message_id, origin in ((70, "AAA"), (30, "BBB"))
    ]
    tied_df = decode_reports(
        frame(spark, "report_messages", messages)
    ).withColumnRenamed("message_id", "id")
    for batch_label in "old-0", "new-0":
        tables.append_history(tied_df, batch_label)
    assert (
        collect_sorted_rows(tables.read_history(), "id", "origin")
        == [(30, "BBB")] * 2 + [(70, "AAA")] * 2
    )
    assert collect_sorted_rows(latest_positions(tables.read_history()), "origin") == [
        ("AAA",)
    ]
    assert collect_sorted_rows(tables.read_reports(without="new"), "origin") == [
        ("AAA",),
        ("BBB",),
    ]


def test_reads_can_filter_batches_by_run(spark, tables):
    tables.append_history(reports(spark, "AAA", "OLDLONG"), "old-0")
    tables.append_history(reports(spark, "BBB", "NEWLONG"), "new-0")
    assert collect_sorted_rows(tables.read_history(only="new"), "origin") == [("BBB",)]
    assert collect_sorted_rows(tables.read_reports(only="new"), "origin") == [
        ("BBB",),
        ("NEWLONG",),
    ]
