"""Predict remaining flight time in minutes with a model trained on completed trips."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import MINUTE, elapsed_time
from skyledger.functions.geo import Point, distance_km
from skyledger.functions.reports import (
    DESCENDING,
    JOURNEY_GAP,
    PHASES,
    has_fix,
    all_not_null,
)
from skyledger.models.training import TRAIN, band, split, fit_and_predict
from skyledger.operators.journeys import time_ordered_struct
from skyledger.operators.measures import max_measure
from skyledger.operators.routes import DESTINATION, with_airport_coordinates
from skyledger.operators.sessions import with_session
from skyledger.workspace import stage


def predict_remaining_minutes(
    history: DataFrame, airports: DataFrame, train_until: datetime
) -> DataFrame:
    """Predict minutes to arrival per report with a regression tree on remaining distance, altitude, speed and phase.

    A trip is complete if its last report is descending. Whole trips are assigned to train or test
    by end time, so that no arrival time leaks from a test trip into training.
    """
    fixes = history.filter(all_not_null("flight_id") & has_fix())
    with_distance = with_airport_coordinates(
        fixes, airports, "destination", how="inner"
    ).withColumn("km_to_go", distance_km(Point.of(), Point.of(*DESTINATION)))
    features = {
        "distance": band(F.sqrt("km_to_go"), 0, 120),
        "altitude": band(F.col("altitude_ft") / 4000, 0, 10),
        "speed": band(F.col("speed_kmh") / 100, 0, 10),
        "phase": band(
            F.array_position(F.lit(list(PHASES)), F.col("status")), 0, len(PHASES)
        ),
    }
    trip_key = ["flight_id", "destination"]
    report_features = with_distance.withColumns(features).select(
        *trip_key, "event_time", "id", "status", *features
    )
    is_complete = F.col("last.status") == DESCENDING
    sessionised = with_session(
        report_features,
        trip_key,
        JOURNEY_GAP,
        last=max_measure(time_ordered_struct("status")),
    )
    labelled = sessionised.select(
        "id",
        split(is_complete, "ended_at", train_until),
        F.when(is_complete, elapsed_time("event_time", "ended_at", MINUTE)).alias(
            "actual_minutes"
        ),
        *features,
    )
    examples = stage(labelled, "trips")
    training_bins = (
        examples.filter(F.col("split") == TRAIN)
        .groupBy(*features)
        .agg(
            F.round(F.avg("actual_minutes"), 3).alias("label"),
            F.count("*").alias("weight"),
        )
    )
    predictions = fit_and_predict(
        examples,
        DecisionTreeRegressor(maxDepth=7, maxBins=128, seed=0),
        training_bins,
        list(features),
    )
    return predictions.select(
        "id", "split", "actual_minutes", F.col("prediction").alias("predicted_minutes")
    )
