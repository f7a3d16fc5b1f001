"""Track analytics based on comparing each report with the previous and next reports."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    HOUR,
    MINUTE,
    elapsed_time,
    floor_div,
    follows_within,
    to_micros,
    micros_between,
    utc_date,
    window_index,
    window_start_time,
)
from skyledger.functions.evaluation import evaluate_once
from skyledger.functions.geo import Point, central_angle, distance_km, turn_deg
from skyledger.functions.reports import (
    JOURNEY_GAP,
    MAX_PLAUSIBLE_KMH,
    PHASES,
    airline,
    has_fix,
    has_known_flight_id,
    all_not_null,
)
from skyledger.operators.measures import max_measure, min_measure, count_measure, total
from skyledger.operators.ordering import KeyOrder
from skyledger.operators.routes import (
    DESTINATION,
    with_airport_coordinates,
    with_arc_position,
)

_PREVIOUS_POSITION = ("previous.latitude", "previous.longitude")


def build_flight_tracks(
    history: DataFrame, condition: Column, *columns: Column | str
) -> KeyOrder:
    """Order each flight's reports matching ``condition`` by time, deduplicating timestamps by highest id."""

    def select_reports(df: DataFrame) -> DataFrame:
        return df.filter(condition).select("flight_id", "event_time", "id", *columns)

    return KeyOrder(
        history,
        ["flight_id"],
        ["event_time"],
        keep_highest="id",
        prepare=select_reports,
    )


def legs(history: DataFrame) -> DataFrame:
    """Return one row per pair of consecutive fixes of an identified flight, with distance, duration and speed."""
    tracks = build_flight_tracks(
        history, has_known_flight_id() & has_fix(), "latitude", "longitude"
    )
    pairs = tracks.with_neighbours("id", "event_time", "latitude", "longitude").filter(
        all_not_null("previous")
    )
    leg_metrics = pairs.select(
        "id",
        "flight_id",
        "event_time",
        F.col("previous.id").alias("previous_id"),
        distance_km(Point.of(*_PREVIOUS_POSITION), Point.of()).alias("distance_km"),
        elapsed_time("previous.event_time", "event_time").alias("gap_seconds"),
    )
    return leg_metrics.withColumn(
        "implied_kmh",
        F.col("distance_km") / F.col("gap_seconds") * HOUR.total_seconds(),
    )


def position_jumps(
    history: DataFrame, min_km: float = 10.0, max_kmh: float = MAX_PLAUSIBLE_KMH
) -> DataFrame:
    """Return the legs with an implausible speed and a distance too large to be noise."""
    return legs(history).filter(
        (F.col("distance_km") > min_km) & (F.col("implied_kmh") > max_kmh)
    )


def distance_flown(history: DataFrame, max_kmh: float = MAX_PLAUSIBLE_KMH) -> DataFrame:
    """Aggregate legs per airline and day, excluding position jumps and gaps between journeys."""
    is_valid_leg = (F.col("gap_seconds") <= JOURNEY_GAP.total_seconds()) & (
        F.col("implied_kmh") <= max_kmh
    )
    return (
        legs(history)
        .filter(is_valid_leg)
        .groupBy(airline(), utc_date("event_time").alias("event_date"))
        .agg(
            F.count("*").alias("legs"),
            F.count_distinct("flight_id").alias("flights"),
            F.sum("distance_km").alias("distance_km"),
            (F.sum("gap_seconds") / HOUR.total_seconds()).alias("flown_hours"),
        )
    )


def route_efficiency(
    history: DataFrame, airports: DataFrame, max_kmh: float = MAX_PLAUSIBLE_KMH
) -> DataFrame:
    """Compare the distance flown with the progress made toward the destination, per route.

    Both are summed over legs, so partially tracked trips contribute their observed part and jumps are
    excluded. ``extra_share`` is the detour per kilometre of progress, or null if progress is under 1 km.
    """
    route_cols = ["origin", "destination"]
    tracks = build_flight_tracks(
        history,
        has_known_flight_id() & has_fix() & all_not_null(*route_cols),
        "latitude",
        "longitude",
        *route_cols,
    )
    pairs = tracks.with_neighbours(
        "event_time", "latitude", "longitude", *route_cols
    ).filter(_same_run_conditions(*route_cols)[0])
    previous = Point.of(*_PREVIOUS_POSITION)
    current = Point.of()
    destination = Point.of(*DESTINATION)
    flown_km = F.col("flown_km")
    gained_km = F.col("gained_km")
    return (
        with_airport_coordinates(pairs, airports, "destination", how="inner")
        .withColumn("flown_km", evaluate_once(distance_km(previous, current)))
        .filter(
            flown_km
            <= max_kmh * elapsed_time("previous.event_time", "event_time", HOUR)
        )
        .groupBy(*route_cols)
        .agg(
            F.count("*").alias("legs"),
            F.sum(flown_km).alias("flown_km"),
            F.sum(
                distance_km(previous, destination) - distance_km(current, destination)
            ).alias("gained_km"),
        )
        .withColumn("extra_share", F.when(gained_km >= 1, flown_km / gained_km - 1))
    )


def resample(
    history: DataFrame, interval: timedelta = MINUTE, max_gap: timedelta = 10 * MINUTE
) -> DataFrame:
    """Resample tracks at a fixed ``interval``. Each fix emits the ticks after the previous fix up to its own time."""
    tracks = build_flight_tracks(
        history,
        has_known_flight_id() & has_fix(),
        "latitude",
        "longitude",
        "altitude_ft",
    )
    can_interpolate = follows_within("previous.event_time", "event_time", max_gap)
    lower_bound_micros = F.when(
        can_interpolate, F.unix_micros("previous.event_time")
    ).otherwise(F.unix_micros("event_time") - 1)
    first_tick = floor_div(lower_bound_micros, to_micros(interval)) + 1
    last_tick = window_index("event_time", interval)
    start = Point.of(*_PREVIOUS_POSITION)
    end = Point.of("own.latitude", "own.longitude")
    ticks = (
        tracks.with_neighbours("event_time", "latitude", "longitude", "altitude_ft")
        .filter(first_tick <= last_tick)
        .withColumn("own", F.struct("latitude", "longitude", "altitude_ft"))
        .withColumn("angle", central_angle(start, end))
        .withColumn("tick_no", F.explode(F.sequence(first_tick, last_tick)))
        .withColumn("tick", window_start_time(F.col("tick_no"), interval))
    )
    fraction = micros_between("previous.event_time", "tick") / micros_between(
        "previous.event_time", "event_time"
    )
    start_altitude = F.col("previous.altitude_ft").cast("double")
    end_altitude = F.col("own.altitude_ft")
    interpolated = with_arc_position(ticks, start, end, F.col("angle"), fraction)
    interpolated = interpolated.withColumn(
        "altitude_ft", start_altitude + (end_altitude - start_altitude) * fraction
    )
    is_on_fix = F.col("tick") == F.col("event_time")
    return interpolated.select(
        "flight_id",
        "tick",
        *(
            F.when(is_on_fix, F.col("own")[name].cast("double"))
            .otherwise(F.col(name))
            .alias(name)
            for name in ("latitude", "longitude", "altitude_ft")
        ),
    )


def frozen_positions(
    history: DataFrame, min_duration: timedelta = MINUTE, moving_kmh: int = 100
) -> DataFrame:
    """Find runs in which an aircraft repeats the same position although its reported speed indicates movement."""
    is_valid_report = (F.col("icao24") != "") & all_not_null(
        "event_time", "latitude", "longitude"
    )
    tracks = KeyOrder(
        history,
        ["icao24"],
        ["event_time", "id"],
        prepare=lambda df: df.filter(is_valid_report),
    )
    matches_previous, matches_next = _same_run_conditions("latitude", "longitude")
    runs = tracks.collapse_runs(
        tracks.with_neighbours("event_time", "latitude", "longitude").filter(
            matches_previous | matches_next
        ),
        ["latitude", "longitude"],
        matches_previous,
        matches_next,
        started_at=min_measure("event_time"),
        ended_at=max_measure("event_time"),
        reports=count_measure(),
        top_speed=max_measure("speed_kmh"),
    )
    is_frozen = (
        micros_between("started_at", "ended_at") >= to_micros(min_duration)
    ) & (F.col("top_speed") > moving_kmh)
    return runs.filter(is_frozen).select(
        "icao24", "started_at", "ended_at", "latitude", "longitude", "reports"
    )


def phase_segments(history: DataFrame) -> DataFrame:
    """Return each flight's climb, cruise and descent segments with their mean rate of climb."""
    has_phase = all_not_null("flight_id", "event_time") & F.col("status").isin(*PHASES)
    tracks = build_flight_tracks(history, has_phase, "status", "altitude_ft")
    segments = tracks.collapse_runs(
        tracks.with_neighbours("event_time", "status"),
        ["status"],
        *_same_run_conditions("status"),
        started_at=min_measure("event_time"),
        ended_at=max_measure("event_time"),
        reports=count_measure(),
        first_ft=max_measure(F.when(F.col("opens"), F.col("altitude_ft"))),
        last_ft=max_measure(F.when(F.col("closes"), F.col("altitude_ft"))),
    )
    climb_rate = F.try_divide(
        F.col("last_ft").cast("long") - F.col("first_ft"),
        elapsed_time("started_at", "ended_at", MINUTE),
    )
    return segments.select(
        "flight_id",
        "started_at",
        "ended_at",
        "status",
        "reports",
        climb_rate.alias("climb_ft_per_min"),
    )


def holding_patterns(
    history: DataFrame,
    window: timedelta = 15 * MINUTE,
    max_gap: timedelta = 3 * MINUTE,
    min_altitude_ft: int = 1000,
) -> DataFrame:
    """Aggregate, per flight and day, the reports whose net turn over the trailing ``window`` reaches 360 degrees.

    Each turn is added at its event time and subtracted ``window`` later. A single running sum then gives
    every net turn in linear time, even where a sliding window frame would hold millions of rows.
    """
    is_airborne = (
        all_not_null("event_time")
        & F.col("heading_deg").between(0, 360)
        & (F.col("altitude_ft") >= min_altitude_ft)
    )
    tracks = build_flight_tracks(
        history, has_known_flight_id() & is_airborne, "heading_deg"
    )
    is_within_gap = follows_within("previous.event_time", "event_time", max_gap)
    turn = F.when(
        is_within_gap, turn_deg(F.col("previous.heading_deg"), F.col("heading_deg"))
    ).otherwise(0)

    def build_turn_event(delay: timedelta, sign: int) -> Column:
        event_time = F.timestamp_micros(F.unix_micros("event_time") + to_micros(delay))
        return F.struct(
            event_time.alias("event_time"),
            F.lit(sign < 0).alias("expiry"),
            (sign * turn).alias("turn"),
        )

    turn_events = tracks.with_neighbours("event_time", "heading_deg").select(
        "flight_id",
        F.inline(
            F.array(build_turn_event(timedelta(), 1), build_turn_event(window, -1))
        ),
    )
    return (
        tracks.with_running(turn_events, then_by=["expiry"], net_turn=total("turn"))
        .filter(~F.col("expiry") & (F.abs("net_turn") >= 360))
        .groupBy("flight_id", utc_date("event_time").alias("event_date"))
        .agg(
            F.count("*").alias("reports"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.max(F.abs("net_turn")).alias("max_turn_deg"),
        )
    )


def same_journey_conditions() -> tuple[Column, Column]:
    """Return predicates for whether the ``previous`` and ``next`` rows are within ``JOURNEY_GAP`` of this row."""
    return (
        follows_within("previous.event_time", "event_time", JOURNEY_GAP),
        follows_within("event_time", "next.event_time", JOURNEY_GAP),
    )


def _same_run_conditions(*columns: str) -> tuple[Column, Column]:
    """Like ``same_journey_conditions``, but also require the neighbours to match this row on ``columns``."""
    matches_previous, matches_next = same_journey_conditions()
    for name in columns:
        matches_previous &= F.col("previous")[name] == F.col(name)
        matches_next &= F.col("next")[name] == F.col(name)
    return matches_previous, matches_next
