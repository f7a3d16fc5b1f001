"""Sessionise flight reports into journeys separated by long inactivity gaps."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    HOUR,
    MINUTE,
    elapsed_time,
    follows_within,
    window_index,
    window_start,
)
from skyledger.functions.reports import (
    CLIMBING,
    DESCENDING,
    JOURNEY_GAP,
    LIVE_FEED,
    has_fix,
    all_not_null,
)
from skyledger.operators.measures import max_measure, min_measure, count_measure, total
from skyledger.operators.nearest import AirportIndex
from skyledger.operators.sessions import sessions


def time_ordered_struct(*columns: Column | str) -> Column:
    """Wrap ``columns`` in a struct ordered by event time and id, so min and max select the first and last report."""
    return F.struct("event_time", "id", *columns)


def summarize_journeys(history: DataFrame, gap: timedelta = JOURNEY_GAP) -> DataFrame:
    """Return one summary row per journey, numbered within each flight id."""
    journeys = sessions(
        history.filter(all_not_null("flight_id", "event_time")),
        ["flight_id"],
        gap,
        reports=count_measure(),
        first_known=min_measure(
            F.when(all_not_null("origin"), time_ordered_struct("origin"))
        ),
        last_known=max_measure(
            F.when(all_not_null("destination"), time_ordered_struct("destination"))
        ),
        max_altitude_ft=max_measure("altitude_ft"),
        speed_total=total("speed_kmh"),
        speed_count=total(all_not_null("speed_kmh").cast("int")),
    )
    return journeys.select(
        "flight_id",
        F.col("session_no").alias("journey_no"),
        "started_at",
        "ended_at",
        "reports",
        "first_known.origin",
        "last_known.destination",
        "max_altitude_ft",
        F.try_divide("speed_total", "speed_count").alias("avg_speed_kmh"),
    )


def trips(history: DataFrame, gap: timedelta = JOURNEY_GAP) -> DataFrame:
    """Return one row per journey of a flight on a known route, with the status of its ``first`` and ``last`` report."""
    trip_key = ["flight_id", "origin", "destination"]
    valid_reports = history.filter(all_not_null("event_time"))
    for name in trip_key:
        valid_reports = valid_reports.filter(F.col(name) != "")
    return sessions(
        valid_reports,
        trip_key,
        gap,
        first=min_measure(time_ordered_struct("status")),
        last=max_measure(time_ordered_struct("status")),
    )


def count_airport_movements(
    history: DataFrame, gap: timedelta = JOURNEY_GAP
) -> DataFrame:
    """Count takeoffs (trips that start climbing) and landings (trips that end descending) per airport and hour."""

    def build_movement(airport_column: str, report_column: str, status: str) -> Column:
        return F.struct(
            F.col(airport_column).alias("airport"),
            window_start(f"{report_column}.event_time", HOUR).alias("hour_start"),
            F.when(F.col(f"{report_column}.status") == status, status).alias("status"),
        )

    movements = F.array(
        build_movement("origin", "first", CLIMBING),
        build_movement("destination", "last", DESCENDING),
    )
    return (
        trips(history, gap)
        .select(F.inline(movements))
        .filter(all_not_null("status"))
        .groupBy("airport", "hour_start")
        .agg(
            F.count_if(F.col("status") == CLIMBING).alias("takeoffs"),
            F.count_if(F.col("status") == DESCENDING).alias("landings"),
        )
    )


def infer_routes(
    history: DataFrame,
    airports: DataFrame,
    within_km: float = 25.0,
    below_ft: int = 5000,
) -> DataFrame:
    """Infer the origin and destination of each aircraft's live-feed journeys.

    The first and last fix are matched to the nearest airport within ``within_km`` if their altitude is under ``below_ft``.
    """
    fix = time_ordered_struct("latitude", "longitude", "altitude_ft")
    live_reports = history.filter(
        (F.col("source") == LIVE_FEED) & (F.col("icao24") != "") & has_fix()
    )
    journeys = sessions(
        live_reports,
        ["icao24"],
        JOURNEY_GAP,
        reports=count_measure(),
        first=min_measure(fix),
        last=max_measure(fix),
    )
    index = AirportIndex(airports, within_km)
    for name, endpoint in (("origin", "first"), ("destination", "last")):
        journeys = index.with_nearest(
            journeys, f"{endpoint}.latitude", f"{endpoint}.longitude"
        )
        journeys = journeys.withColumn(
            name, F.when(F.col(f"{endpoint}.altitude_ft") < below_ft, F.col("airport"))
        )
    return journeys.select(
        "icao24", "started_at", "ended_at", "reports", "origin", "destination"
    )


def find_coverage_gaps(
    history: DataFrame, gap_threshold: timedelta = 5 * MINUTE
) -> DataFrame:
    """Find reporting gaps longer than ``gap_threshold`` within journeys, with the last known state before each.

    Such a gap cannot fit inside a time bucket of that size, so only each bucket's first and last reports are needed.
    """
    state_columns = ("latitude", "longitude", "altitude_ft")
    buckets = (
        history.filter(all_not_null("flight_id", "event_time"))
        .groupBy("flight_id", window_index("event_time", gap_threshold).alias("block"))
        .agg(
            F.min("event_time").alias("first_time"),
            F.max(time_ordered_struct(*state_columns)).alias("last"),
        )
    )
    gaps = buckets.withColumns(
        {
            "lost_at": F.col("last.event_time"),
            "regained_at": F.lead("first_time").over(
                Window.partitionBy("flight_id").orderBy("block")
            ),
        }
    )
    gap_bounds = ("lost_at", "regained_at")
    return gaps.filter(
        ~follows_within(*gap_bounds, gap_threshold)
        & follows_within(*gap_bounds, JOURNEY_GAP)
    ).select(
        "flight_id",
        *gap_bounds,
        elapsed_time(*gap_bounds).alias("gap_seconds"),
        *(f"last.{name}" for name in state_columns),
    )
