"""Learn flight phases from the route feed to label the live feed, whose status is always en_route."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import MINUTE, elapsed_time
from skyledger.functions.reports import (
    JOURNEY_GAP,
    PHASES,
    ROUTE_FEED,
    has_known_flight_id,
    all_not_null,
)
from skyledger.models.training import TRAIN, band, split, fit_and_predict
from skyledger.operators.ordering import KeyOrder
from skyledger.workspace import stage

# Row offsets for computing the climb rate, in order of preference. A duplicate row yields no rate.
_RATE_OFFSETS = (2, 3, 1)


def predict_phases(history: DataFrame, train_until: datetime) -> DataFrame:
    """Predict each report's phase with a decision tree on altitude, speed and the climb rates before and after it.

    Classes are weighted equally so that cruise does not dominate the other two phases.
    """
    phases = F.lit(list(PHASES))
    status = F.col("status")
    label = F.when(
        (F.col("source") == ROUTE_FEED) & status.isin(*PHASES),
        F.array_position(phases, status) - 1,
    )
    is_valid = has_known_flight_id() & all_not_null("event_time", "altitude_ft")
    reports = history.select(
        "flight_id",
        "event_time",
        "id",
        "altitude_ft",
        "speed_kmh",
        label.alias("label"),
    )
    ordering = KeyOrder(
        reports,
        ["flight_id"],
        ["event_time", "id"],
        prepare=lambda df: df.filter(is_valid),
    )
    flight_window = ordering.window()

    def compute_climb_rate(direction: int) -> Column:
        rates = []
        for offset in _RATE_OFFSETS:
            other_time, other_altitude = (
                F.lead(name, direction * offset).over(flight_window)
                for name in ("event_time", "altitude_ft")
            )
            minutes = elapsed_time("event_time", other_time, MINUTE)
            rate = F.try_divide(
                other_altitude.cast("long") - F.col("altitude_ft"), minutes
            )
            rates.append(F.when(F.abs(minutes) <= JOURNEY_GAP / MINUTE, rate))
        return F.coalesce(*rates)

    climb_rates = {
        "rate_before": compute_climb_rate(-1),
        "rate_after": compute_climb_rate(1),
    }
    features = {
        "altitude": band(F.col("altitude_ft") / 2000, 0, 22),
        "speed": band(F.col("speed_kmh") / 100, 0, 10),
        **{
            name: band(F.asinh(F.col(name) / 50) * 2 + 0.5, -10, 10)
            for name in climb_rates
        },
    }
    rates_df = ordering.with_overlap(max(_RATE_OFFSETS)).withColumns(climb_rates)
    features_df = ordering.without_overlap(rates_df).withColumns(features)
    split_col = split(all_not_null("label"), "event_time", train_until)
    dataset = stage(features_df.select("id", split_col, "label", *features), "phases")
    train_df = (
        dataset.filter(F.col("split") == TRAIN)
        .groupBy(*features, "label")
        .count()
        .withColumn(
            "weight", F.col("count") / F.sum("count").over(Window.partitionBy("label"))
        )
    )
    classifier = DecisionTreeClassifier(
        maxDepth=5, seed=0, probabilityCol="", rawPredictionCol=""
    )
    predicted_phase = F.get(phases, F.col("prediction").cast("int"))
    return fit_and_predict(dataset, classifier, train_df, list(features)).select(
        "id", "split", predicted_phase.alias("predicted_status")
    )
