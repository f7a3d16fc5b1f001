"""Test model accuracy on held-out days and check for data leakage. Hand-built journeys are synthetic."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from skyledger.models import destination
from skyledger.models.anomalies import score_journey_anomalies
from skyledger.models.arrival_time import predict_remaining_minutes
from skyledger.models.zones import cluster_traffic_zones
from tests.building import at, frame, collect_sorted_rows, stored

WEST = (20.0, 72.0)
EAST = (20.0, 84.0)
NORTH = (30.0, 77.0)


def join_with_history(result_df: DataFrame, data_dir: str) -> pd.DataFrame:
    history_pdf = stored(data_dir, "flight_history").to_pandas()
    return (
        result_df.toArrow()
        .to_pandas()
        .merge(history_pdf, on="id", validate="one_to_one")
    )


def make_flight_reports(
    flight_id: str, start: tuple, end: tuple, detour_deg: float = 0.0, **overrides
) -> list[dict]:
    """Build reports for a 90-minute flight from ``start`` to ``end`` that deviates up to ``detour_deg`` north."""
    fractions = np.linspace(0, 1, 91)
    path = (
        np.array(start)
        + np.outer(fractions, np.subtract(end, start))
        + np.outer(np.sin(np.pi * fractions), (detour_deg, 0))
    )
    defaults = {
        "flight_id": flight_id,
        "origin": "WST",
        "destination": "EST",
        "altitude_ft": 36000,
        "speed_kmh": 830,
    }
    return [
        {
            **defaults,
            **overrides,
            "event_time": at(minutes=minute),
            "latitude": lat,
            "longitude": lon,
        }
        for minute, (lat, lon) in enumerate(path)
    ]


@pytest.mark.parametrize(("places", "zones"), [(0, 0), (3, 3), (13, 12)])
def test_clustering_uses_all_zones_for_positions_metres_apart(spark, places, zones):
    positions = [
        {"latitude": 20.01 + i / 10_000, "longitude": 80.01} for i in range(places)
    ] * 2
    assigned_zones = collect_sorted_rows(
        cluster_traffic_zones(frame(spark, "flight_history", positions)), "zone"
    )
    assert (len(assigned_zones), len(set(assigned_zones))) == (len(positions), zones)


def test_flags_anomalous_journeys_with_main_cause(spark):
    normal_reports = [
        report
        for i in range(20)
        for report in make_flight_reports(
            f"OK{i}", WEST, EAST, i * 0.005, speed_kmh=820 + i
        )
    ]
    normal_reports[40] |= {"latitude": 0.0, "altitude_ft": 99999}
    anomalous_reports = [
        *make_flight_reports("FAR", WEST, EAST, 2.0),
        *make_flight_reports("LOW", WEST, EAST, altitude_ft=9000),
    ]
    anomalous_reports += [
        *make_flight_reports("SLOW", WEST, EAST, speed_kmh=400),
        make_flight_reports("FRAGMENT", WEST, EAST, altitude_ft=0)[45],
    ]
    history_df = frame(spark, "flight_history", normal_reports + anomalous_reports)
    airports = [
        {"code": code, "latitude": lat, "longitude": lon}
        for code, (lat, lon) in (("WST", WEST), ("EST", EAST))
    ]
    scored_df = score_journey_anomalies(history_df, frame(spark, "airports", airports))
    assert scored_df.count() == 24
    causes = dict(
        collect_sorted_rows(scored_df.where("unusual"), "flight_id", "main_cause")
    )
    assert causes == {"FAR": "path", "LOW": "altitude", "SLOW": "speed"}


def test_remaining_minutes_model_labels_complete_trips_and_trains_only_before_cutoff(
    spark,
):
    def make_trip(flight_id, last_status, *minutes):
        report = {
            "flight_id": flight_id,
            "destination": "EST",
            "latitude": 20,
            "status": last_status,
        }
        return [
            {**report, "event_time": at(minutes=m), "longitude": lon}
            for m, lon in zip(minutes, (81, 84))
        ]

    airports_df = frame(
        spark, "airports", [{"code": "EST", "latitude": 20.0, "longitude": 84.0}]
    )
    for landing_minute in 110, 120:
        reports = (
            make_trip("EARLY", "descending", 0, 25)
            + make_trip("LATE", "descending", 95, landing_minute)
            + make_trip("LOST", None, 0)
        )
        predictions_df = predict_remaining_minutes(
            frame(spark, "flight_history", reports), airports_df, at(minutes=100)
        )
        assert collect_sorted_rows(predictions_df)[:4] == [
            (1, "train", 25, 25),
            (2, "train", 0, 0),
            (3, "test", landing_minute - 95, 25),
            (4, "test", 0, 0),
        ]
        assert collect_sorted_rows(predictions_df)[4][:3] == (5, "unlabelled", None)
