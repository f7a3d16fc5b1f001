"""Scheduling metrics: trip durations, turnaround times, punctuality and planned airspace demand."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    HOUR,
    MINUTE,
    elapsed_time,
    floor_div,
    to_micros,
    micros_between,
    utc_date,
)
from skyledger.functions.geo import EARTH_RADIUS_KM
from skyledger.functions.reports import CLIMBING, DESCENDING, airline, all_not_null
from skyledger.operators.boxes import clip_routes_to_boxes
from skyledger.operators.flight_plans import TRIP_KEY, departure_delays
from skyledger.operators.journeys import infer_routes, trips
from skyledger.operators.measures import max_measure, total
from skyledger.operators.routes import with_endpoints
from skyledger.operators.sessions import sessions
from skyledger.operators.skew import lookup_join
from skyledger.operators.summaries import compute_exact_percentiles
from skyledger.workspace import stage


def trip_times(
    history: DataFrame, percentiles: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Compute mean and exact percentile durations in minutes per route, for trips observed from climb to descent."""
    complete_trips = trips(history).filter(
        (F.col("first.status") == CLIMBING) & (F.col("last.status") == DESCENDING)
    )
    route = F.struct("origin", "destination")
    duration = micros_between("started_at", "ended_at")
    durations = stage(
        complete_trips.select(route.alias("route"), duration.alias("took")),
        "trip-times",
    )
    return compute_exact_percentiles(
        durations,
        "route",
        "took",
        percentiles,
        minutes=total(F.col("took") / to_micros(MINUTE)),
    ).select(
        "route.*",
        F.col("size").alias("trips"),
        (F.col("minutes") / F.col("size")).alias("mean_minutes"),
        *(
            (F.col(f"p{percentile}") / to_micros(MINUTE)).alias(
                f"p{percentile}_minutes"
            )
            for percentile in percentiles
        ),
    )


def find_turnarounds(history: DataFrame, airports: DataFrame) -> DataFrame:
    """Find turnarounds, where a live-feed aircraft's next journey starts at the airport where its previous one ended.

    Journeys are at least half an hour apart, so even the hottest address has at most 48 rows per day to sort.
    """
    aircraft_window = Window.partitionBy("icao24").orderBy("started_at")
    return (
        infer_routes(history, airports)
        .withColumn(
            "next", F.lead(F.struct("origin", "started_at")).over(aircraft_window)
        )
        .filter(F.col("destination") == F.col("next.origin"))
        .select(
            "icao24",
            F.col("destination").alias("airport"),
            F.col("ended_at").alias("landed_at"),
            F.col("next.started_at").alias("departed_at"),
            elapsed_time("ended_at", "next.started_at", MINUTE).alias("ground_minutes"),
        )
    )


def current_plans(routes: DataFrame, max_refile_gap: timedelta = HOUR) -> DataFrame:
    """Return the latest filing of each plan that has a non-null flight, route and planned time.

    Filings for the same flight and route form one plan if consecutive times are at most ``max_refile_gap`` apart.
    """
    filings = routes.filter(all_not_null(*TRIP_KEY, "planned_at"))
    latest = max_measure(F.struct("route_id", "planned_at"))
    return sessions(
        filings, TRIP_KEY, max_refile_gap, time="planned_at", last=latest
    ).select(*TRIP_KEY, "last.*")


def compute_punctuality(
    routes: DataFrame, history: DataFrame, grace: timedelta = 15 * MINUTE
) -> DataFrame:
    """Compute planned, flown and on-time (at most ``grace`` late) counts and delays per airline and planned date."""
    delay_minutes = F.col("delay_seconds") / MINUTE.total_seconds()
    return (
        departure_delays(stage(current_plans(routes), "current-plans"), history)
        .groupBy(airline(), utc_date("planned_at").alias("planned_date"))
        .agg(
            F.count("*").alias("plans"),
            F.count("first_seen").alias("flown"),
            F.count_if(F.col("delay_seconds") <= grace.total_seconds()).alias(
                "on_time"
            ),
            F.avg(delay_minutes).alias("mean_delay_minutes"),
            F.max(delay_minutes).alias("max_delay_minutes"),
        )
    )


def compute_planned_demand(
    routes: DataFrame,
    airports: DataFrame,
    boxes: DataFrame,
    speed_kmh: float = 800.0,
    spacing_km: float = 10.0,
) -> DataFrame:
    """Count the plans crossing each box per hour, assuming on-time departures and a constant ``speed_kmh``.

    A plan counts in every hour in which it is inside a box or on its boundary, however briefly. Candidate boxes
    are looked up per route segment of at most ``spacing_km``; the segment length never affects the result.
    """

    def get_hour_index(fraction_col: str) -> Column:
        hours_flown = (
            F.col(fraction_col) * F.col("angle_rad") * EARTH_RADIUS_KM / speed_kmh
        )
        return floor_div(
            F.unix_micros("planned_at") + F.floor(hours_flown * to_micros(HOUR)),
            to_micros(HOUR),
        )

    plans = stage(current_plans(routes), "current-plans")
    route_keys = ["origin", "destination"]
    distinct_routes = with_endpoints(
        plans.select(*route_keys).distinct(), airports, how="inner"
    )
    crossings = clip_routes_to_boxes(distinct_routes, boxes, spacing_km).select(
        *route_keys, "angle_rad", "box_id", "enters", "leaves"
    )
    return (
        lookup_join(
            plans, stage(crossings, "box-stretches"), route_keys, spread_by="route_id"
        )
        .withColumn(
            "hour",
            F.explode(F.sequence(get_hour_index("enters"), get_hour_index("leaves"))),
        )
        .groupBy(
            "box_id",
            F.timestamp_micros(F.col("hour") * to_micros(HOUR)).alias("hour_start"),
        )
        .agg(F.count_distinct("route_id").alias("plans"))
    )
