"""Tests for dashboard metrics, the live map and table constraints, using a few synthetic messages."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.operators.figures import (
    AIRLINE_PERF,
    AIRPORT_TRAFFIC,
    METRICS,
    LIVE_COUNTS,
    compute_metric,
    compute_stacked_metrics,
    unstack,
)
from skyledger.operators.limits import select_valid_rows, refused, with_rejection_reason
from skyledger.operators.live_map import VIEW_NAME, latest_positions
from skyledger.operators.wire import decode_reports
from skyledger.plans import live_map
from tests.building import at, frame, write_input_file, message, collect_sorted_rows
from tests.comparing import assert_same_rows

_FIELDS = ("flight_id", "speed_kmh", "altitude_ft", "status", "origin")
_SAMPLE_REPORTS = [
    (at(), "AI101", 800, 1000, "climbing", "AAA"),
    (at(seconds=59.999999), "AI101", 800, 2000, "climbing", "AAA"),
    (at(minutes=1), "AI101", 800, 36000, "en_route", "AAA"),
    (at(minutes=1.5), "AIC202", 801, 38000, "en_route", None),
    (at(minutes=2), "6E300", 700, 9000, "descending", "BBB"),
    (at(minutes=2), "6E300", 700.5, 8000, "descending", "BBB"),
    (None, "AI101", 1, 1, "en_route", "AAA"),
    (at(minutes=3), None, None, None, None, None),
    (at(seconds=30), "", 0, 0, "en_route", None),
]


@pytest.fixture(scope="module")
def reports(spark):
    messages = [
        message(message_id, event_time, **dict(zip(_FIELDS, values)))
        for message_id, (event_time, *values) in enumerate(_SAMPLE_REPORTS)
    ]
    return decode_reports(frame(spark, "report_messages", messages)).withColumnRenamed(
        "message_id", "id"
    )


def test_live_counts_count_messages_not_distinct_flights(reports):
    assert collect_sorted_rows(compute_metric(reports, LIVE_COUNTS)) == [
        (at(), at(minutes=1), "climbing", 2),
        (at(), at(minutes=1), "en_route", 1),
        (at(minutes=1), at(minutes=2), "en_route", 2),
        (at(minutes=2), at(minutes=3), "descending", 2),
        (at(minutes=3), at(minutes=4), None, 1),
    ]


def test_airline_perf_groups_by_two_character_prefix_and_rounds_means_half_up(reports):
    assert collect_sorted_rows(
        compute_metric(reports, AIRLINE_PERF).drop("window_end")
    ) == [
        (at(), "", 1, 0.0, 0),
        (at(), "AI", 4, 800.3, 38000),
        (at(minutes=2), None, 1, None, None),
        (at(minutes=2), "6E", 2, 700.0, 9000),
    ]


def test_airport_traffic_excludes_null_origins(reports):
    rows = collect_sorted_rows(
        compute_metric(reports, AIRPORT_TRAFFIC).drop("window_end")
    )
    assert rows == [
        (at(), "AAA", 2),
        (at(minutes=1), "AAA", 1),
        (at(minutes=2), "BBB", 2),
    ]


@pytest.mark.parametrize("figure", METRICS, ids=lambda metric: metric.name)
def test_single_pass_metrics_match_separate_aggregations(reports, figure):
    assert_same_rows(
        unstack(compute_stacked_metrics(reports), figure),
        compute_metric(reports, figure),
    )


@pytest.mark.parametrize(("untimed_wins", "shown_ft"), [(True, 1), (False, 36000)])
def test_latest_positions_breaks_ties_by_id_and_can_rank_null_timestamps_last(
    reports, untimed_wins, shown_ft
):
    latest_rows = collect_sorted_rows(
        latest_positions(reports, untimed_wins=untimed_wins), "flight_id", "altitude_ft"
    )
    assert latest_rows == [
        (None, None),
        ("", 0),
        ("6E300", 8000),
        ("AI101", shown_ft),
        ("AIC202", 38000),
    ]


def test_latest_positions_view_is_sorted_and_reflects_appended_rows(spark, tmp_path):
    write_input_file(
        tmp_path,
        "flight_history",
        [
            {"flight_id": flight_id, "event_time": at()}
            for flight_id in ("b", None, "B", "")
        ],
    )
    assert [
        row.flight_id
        for row in live_map.latest_positions(spark, str(tmp_path)).collect()
    ] == ["", "B", "b", None]
    write_input_file(
        tmp_path,
        "flight_history",
        [{"id": 9, "flight_id": "B", "event_time": at(hours=1)}],
    )
    assert ("B", at(hours=1)) in collect_sorted_rows(
        spark.table(VIEW_NAME), "flight_id", "event_time"
    )


def test_keyed_table_rejects_rows_with_first_matching_reason(spark):
    rows = [
        ("fits", 2**31 - 1),
        (None, 1),
        ("s" * 21, 2**31),
        ("large", 2**31),
        ("twice", 1),
        ("twice", 2),
    ]
    metric_df = spark.createDataFrame(
        [(at(), at(minutes=1), *row) for row in rows], LIVE_COUNTS.schema
    )
    checked_df = with_rejection_reason(metric_df, schemas.LIVE_COUNTS)
    assert collect_sorted_rows(
        select_valid_rows(checked_df, schemas.LIVE_COUNTS), "status", "flight_count"
    ) == [rows[0]]
    assert collect_sorted_rows(refused(checked_df), "status", "reason") == [
        (None, "null_key"),
        ("large", "overflow"),
        ("s" * 21, "too_long"),
        ("twice", "duplicate_key"),
        ("twice", "duplicate_key"),
    ]


def test_coordinates_use_decimal_rounding_and_are_rejected_on_overflow(spark):
    messages = [
        message(message_id, latitude=latitude)
        for message_id, latitude in enumerate(
            [1.00005, -1.00005, 9999.99994, 9999.99995]
        )
    ]
    reports_df = decode_reports(
        frame(spark, "report_messages", messages)
    ).withColumnRenamed("message_id", "id")
    checked_df = with_rejection_reason(reports_df, schemas.FLIGHT_EVENTS).withColumn(
        "ingested_at", F.lit(at())
    )
    valid_rows = collect_sorted_rows(
        select_valid_rows(checked_df, schemas.FLIGHT_EVENTS), "id", "latitude"
    )
    assert valid_rows == [
        (0, Decimal("1.0001")),
        (1, Decimal("-1.0001")),
        (2, Decimal("9999.9999")),
    ]
    assert collect_sorted_rows(refused(checked_df), "id", "column_name", "reason") == [
        (3, "latitude", "overflow")
    ]
