"""Detect anomalous journeys by scoring them against per-route baselines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import Point, central_angle
from skyledger.functions.reports import JOURNEY_GAP, has_fix, has_known_flight_id
from skyledger.models.training import band
from skyledger.operators.routes import (
    DESTINATION,
    ORIGIN,
    with_endpoints,
    with_off_route_km,
)
from skyledger.operators.sessions import with_session
from skyledger.operators.skew import find_hot_keys, salted_join
from skyledger.workspace import stage

_NUM_SECTIONS = 10
_ROUTE_KEY = ["origin", "destination"]
_JOURNEY_KEY = ["flight_id", *_ROUTE_KEY, "started_at", "ended_at"]

# The scored metrics and their minimum spreads (km, ft and km/h). Smaller differences are noise.
_MIN_SPREAD = {"path": 5.0, "altitude": 1000.0, "speed": 20.0}

# The network-wide baseline has the same weight as this many journeys on the route itself.
_NETWORK_WEIGHT = 3
_IQR_PER_SIGMA = 1.349


def score_journey_anomalies(
    history: DataFrame,
    airports: DataFrame,
    threshold: float = 3.0,
    min_reports: int = 5,
) -> DataFrame:
    """Return one row per journey between known airports, with path, altitude and speed anomaly scores.

    Each route is split into sections. A section's baseline is the median and spread across its
    journeys, shrunk towards the network-wide baseline for routes with few journeys. A metric's score
    is the root mean square of the journey's robust z-scores against those baselines; ``score`` is
    the maximum of the three and ``main_cause`` names that metric. Fragments with fewer than
    ``min_reports`` reports, e.g. from clock errors, are scored but never flagged as ``unusual``.
    """
    sections = stage(_compute_section_medians(history, airports), "journey-sections")
    join_keys = [*_ROUTE_KEY, "section"]
    with_baselines = salted_join(
        sections,
        _compute_baselines(sections),
        join_keys,
        find_hot_keys(sections, join_keys),
        spread_by="started_at",
    )

    def score_metric(metric: str) -> Column:
        z_score = (F.col(metric) - F.col(f"normal_{metric}")) / F.col(
            f"spread_{metric}"
        )
        return F.sqrt(F.avg(z_score * z_score)).alias(f"{metric}_score")

    max_score = F.greatest(*(f"{metric}_score" for metric in _MIN_SPREAD))
    main_cause = F.coalesce(
        *(
            F.when(F.col(f"{metric}_score") == max_score, metric)
            for metric in _MIN_SPREAD
        )
    )
    is_anomaly = (max_score > threshold) & (F.col("reports") >= min_reports)
    return (
        with_baselines.groupBy(*_JOURNEY_KEY)
        .agg(F.sum("reports").alias("reports"), *map(score_metric, _MIN_SPREAD))
        .withColumns(
            {
                "score": max_score,
                "main_cause": main_cause,
                "unusual": F.coalesce(is_anomaly, F.lit(False)),
            }
        )
    )


def _compute_section_medians(history: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute the median of each metric per journey and section, to suppress individual bad reports."""
    fixes = with_off_route_km(
        with_endpoints(
            history.filter(has_known_flight_id() & has_fix()), airports, how="inner"
        )
    )
    position = Point.of()
    origin = Point.of(*ORIGIN)
    destination = Point.of(*DESTINATION)
    fixes = fixes.withColumns(
        {
            "behind": central_angle(origin, position),
            "ahead": central_angle(position, destination),
        }
    )
    report_metrics = fixes.select(
        "id",
        "flight_id",
        *_ROUTE_KEY,
        "event_time",
        band(
            F.try_divide("behind", F.col("behind") + F.col("ahead")) * _NUM_SECTIONS,
            0,
            _NUM_SECTIONS - 1,
        ).alias("section"),
        F.col("off_route_km").alias("path"),
        F.col("altitude_ft").cast("double").alias("altitude"),
        F.col("speed_kmh").cast("double").alias("speed"),
    )
    medians = (
        F.percentile_approx(metric, 0.5, 100).alias(metric) for metric in _MIN_SPREAD
    )
    return (
        with_session(report_metrics, ["flight_id", *_ROUTE_KEY], JOURNEY_GAP)
        .groupBy(*_JOURNEY_KEY, "section")
        .agg(F.count("*").alias("reports"), *medians)
    )


def _compute_baselines(sections: DataFrame) -> DataFrame:
    def build_quartile_exprs(level: str) -> list[Column]:
        return [
            F.percentile_approx(metric, [0.25, 0.5, 0.75], 1000).alias(
                f"{level}_{metric}"
            )
            for metric in _MIN_SPREAD
        ]

    route_stats = sections.groupBy(*_ROUTE_KEY, "section").agg(
        F.count("*").alias("journeys"), *build_quartile_exprs("route")
    )
    network_stats = sections.groupBy("section").agg(*build_quartile_exprs("network"))
    num_other_journeys = F.col("journeys") - 1
    route_weight = num_other_journeys / (num_other_journeys + _NETWORK_WEIGHT)

    def blend_quartile(metric: str, quartile: int) -> Column:
        return (
            route_weight * F.col(f"route_{metric}")[quartile]
            + (1 - route_weight) * F.col(f"network_{metric}")[quartile]
        )

    baseline_columns = {}
    for metric, min_spread in _MIN_SPREAD.items():
        baseline_columns[f"normal_{metric}"] = blend_quartile(metric, 1)
        spread = (
            blend_quartile(metric, 2) - blend_quartile(metric, 0)
        ) / _IQR_PER_SIGMA
        baseline_columns[f"spread_{metric}"] = F.hypot(spread, F.lit(min_spread))
    # Safe to broadcast: the network stats have only one row per section.
    return (
        route_stats.join(F.broadcast(network_stats), "section")
        .withColumns(baseline_columns)
        .select(*_ROUTE_KEY, "section", *baseline_columns)
    )
