"""Tests that approximate aggregates stay within their documented error bounds."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from skyledger.operators.summaries import estimate_distinct_aircraft, aircraft_sketches
from skyledger.plans import traffic
from tests.building import collect_sorted_rows, stored


def test_distinct_aircraft_per_day_and_in_total(spark, any_dir):
    aircraft_by_group = defaultdict(list)
    for row in stored(any_dir, "flight_history").to_pylist():
        if row["event_time"] and row["icao24"]:
            for day in (row["event_time"].date(), None):
                aircraft_by_group[row["origin_country"], day].append(row["icao24"])
    estimates = collect_sorted_rows(traffic.approx_distinct_aircraft(spark, any_dir))
    assert len(estimates) == len(aircraft_by_group)
    for country, day, report_count, approx_count in estimates:
        exact_count = len(set(aircraft_by_group[country, day]))
        assert report_count == len(aircraft_by_group[country, day])
        assert abs(approx_count - exact_count) <= max(0.05 * exact_count, 2)


def test_sketches_stay_small_and_deduplicate_aircraft_across_days(spark):
    history_df = spark.range(600_000).selectExpr(
        "'Veldoria' AS origin_country",
        "timestamp_seconds(id DIV 2) AS event_time",
        "hex(id % 250000) AS icao24",
    )
    sketches_df = aircraft_sketches(history_df)
    assert all(
        len(sketch) < 17_000 for (sketch,) in collect_sorted_rows(sketches_df, "sketch")
    )
    assert (
        abs(
            dict(
                collect_sorted_rows(
                    estimate_distinct_aircraft(sketches_df), "event_date", "aircraft"
                )
            )[None]
            - 250_000
        )
        < 0.05 * 250_000
    )


def test_approx_quantiles_are_observed_values_within_rank_error(spark, medium_dir):
    values_by_group = defaultdict(list)
    for row in stored(medium_dir, "flight_history").to_pylist():
        for measure in ("speed_kmh", "altitude_ft"):
            if row[measure] is not None:
                values_by_group[
                    row["flight_id"] and row["flight_id"][:2], row["status"], measure
                ].append(row[measure])
    estimates = collect_sorted_rows(traffic.approx_airline_quantiles(spark, medium_dir))
    assert len(estimates) == len(values_by_group)
    for airline, status, measure, count, *quantiles in estimates:
        values = np.array(values_by_group[airline, status, measure])
        assert count == len(values)
        for probability, quantile in zip((0.05, 0.5, 0.95), quantiles, strict=True):
            assert quantile in values
            assert (values < quantile).sum() <= (probability + 0.01) * count + 1
            assert (values <= quantile).sum() >= (probability - 0.01) * count - 1
