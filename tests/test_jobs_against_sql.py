"""Tests that every job expressible in plain SQL matches its reference query."""

from __future__ import annotations

import re

import pytest

from tests.comparing import (
    JOBS,
    SQL_STATEMENTS,
    assert_same_rows,
    get_physical_plan,
    run_sql,
)

# Jobs that switch query plans for hot keys or large lookup tables.
ADAPTIVE_JOBS = [
    "box_visits",
    "close_encounters",
    "departure_delays",
    "discover_airfields",
    "distance_flown",
    "frozen_positions",
    "holding_patterns",
    "identity_clusters",
    "ingest_delay",
    "nearest_airport",
    "phase_segments",
    "planned_box_demand",
    "position_jumps",
    "resample_tracks",
    "route_deviation",
    "route_efficiency",
    "stream_box_entries",
    "stream_inbound_traffic",
    "stream_plan_match",
    "stream_status_changes",
    "topic_partition_audit",
]


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_sql_on_sample_data(spark, small_dir, name):
    result_df = JOBS[name](spark, small_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )
    assert_same_rows(result_df, run_sql(SQL_STATEMENTS[name], small_dir))


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_sql_on_edge_case_data(spark, awkward_dir, name):
    expected = run_sql(SQL_STATEMENTS[name], awkward_dir)
    assert expected.num_rows > 0
    assert_same_rows(JOBS[name](spark, awkward_dir), expected)


@pytest.mark.parametrize("name", ADAPTIVE_JOBS)
def test_job_matches_sql_with_large_input_plan(spark, awkward_dir, at_scale, name):
    assert_same_rows(
        JOBS[name](spark, awkward_dir), run_sql(SQL_STATEMENTS[name], awkward_dir)
    )
