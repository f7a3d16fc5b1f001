"""The latest report for each flight, for the live map and point-in-time playback."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.clock import MINUTE, floor_div, to_micros, window_start_time
from skyledger.functions.geo import Point, distance_km
from skyledger.functions.reports import has_fix, all_not_null
from skyledger.operators.routes import DESTINATION, with_airport_coordinates

VIEW_NAME = "latest_positions"

# Flight attributes shown on the live map, between the flight_id and event_time columns.
DETAIL_COLUMNS = (
    "source",
    "latitude",
    "longitude",
    "altitude_ft",
    "speed_kmh",
    "status",
    "origin",
    "destination",
)
MAP_COLUMNS = ("flight_id", *DETAIL_COLUMNS, "event_time")


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row that sorts last by ``order``; nulls sort first.

    Map-side aggregation means each input task shuffles only one row per key, regardless of skew.
    """
    value_struct = F.struct(*(name for name in rows.columns if name not in keys))
    deduplicated = rows.groupBy(*keys).agg(
        F.max_by(value_struct, F.struct(*order)).alias("winner")
    )
    return deduplicated.select(*keys, "winner.*").select(*rows.columns)


def latest_positions(
    history: DataFrame, tiebreak: Sequence[str] = ("id",), untimed_wins: bool = True
) -> DataFrame:
    """Return the latest row for each flight id, breaking ties by the greatest ``tiebreak`` values.

    A null event time ranks as the latest, matching PostgreSQL's descending sort order.
    Pass ``untimed_wins=False`` so that one bad timestamp cannot permanently mask a flight's updates.
    """
    reports = history.select(*dict.fromkeys((*MAP_COLUMNS, *tiebreak)))
    null_order = [F.col("event_time").isNull()] if untimed_wins else []
    return greatest_per_key(
        reports, ["flight_id"], [*null_order, "event_time", *tiebreak]
    ).select(*MAP_COLUMNS)


def latest_positions_sql(history_table: str) -> str:
    """Return standard SQL for ``latest_positions`` over ``history_table``, for use in Spark or database views.

    Spark reduces each input partition to one row per flight before shuffling for the window function.
    """
    columns = ", ".join(MAP_COLUMNS)
    return f"""
        SELECT {columns}
        FROM (
            SELECT {columns},
                   row_number() OVER (PARTITION BY flight_id ORDER BY event_time DESC NULLS FIRST, id DESC) AS age
            FROM {history_table}
        ) AS ranked
        WHERE age = 1
    """


def create_live_map_view(spark: SparkSession, history_table: str) -> DataFrame:
    """Create or replace the live-map temporary view. Each read relists ``history_table`` to pick up new rows."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {VIEW_NAME} AS {latest_positions_sql(history_table)}"
    )
    return spark.table(VIEW_NAME)


def sort_by_flight_id(positions: DataFrame) -> DataFrame:
    return positions.orderBy(F.asc_nulls_last("flight_id"))


def arrival_estimates(history: DataFrame, airports: DataFrame) -> DataFrame:
    """Estimate remaining distance and minutes from each flight's latest fix with a destination in ``airports``."""
    fixes = history.filter(all_not_null("flight_id") & has_fix()).select(
        "flight_id",
        "event_time",
        "id",
        "latitude",
        "longitude",
        "speed_kmh",
        "destination",
    )
    enriched_fixes = with_airport_coordinates(
        fixes, airports, "destination", how="inner"
    )
    remaining_km = distance_km(Point.of(), Point.of(*DESTINATION))
    return greatest_per_key(enriched_fixes, ["flight_id"], ["event_time", "id"]).select(
        "flight_id",
        "event_time",
        "destination",
        remaining_km.alias("remaining_km"),
        F.when(F.col("speed_kmh") > 0, remaining_km / F.col("speed_kmh") * 60).alias(
            "minutes_to_go"
        ),
    )


def build_playback_frames(
    history: DataFrame,
    frame_interval: timedelta = 5 * MINUTE,
    max_age: timedelta = 10 * MINUTE,
) -> DataFrame:
    """Return each flight's latest position as of each frame, provided its age is less than ``max_age``.

    Only the last report before a frame can appear in that frame or a later one, so reports are
    deduplicated per flight and frame before being exploded across frames.
    """

    def last_frame_before(offset: timedelta) -> Column:
        return floor_div(
            F.unix_micros("event_time") + to_micros(offset) - 1,
            to_micros(frame_interval),
        )

    display_columns = ("event_time", "latitude", "longitude", "altitude_ft", "status")
    keys = ["flight_id", "frame"]
    order_columns = ["event_time", "id"]
    reports = history.filter(
        all_not_null("flight_id", "event_time", "latitude", "longitude")
    ).select(
        "flight_id",
        "id",
        *display_columns,
        (last_frame_before(timedelta()) + 1).alias("frame"),
    )
    last_frame = last_frame_before(max_age)
    candidates = (
        greatest_per_key(reports, keys, order_columns)
        .filter(F.col("frame") <= last_frame)
        .withColumn("frame", F.explode(F.sequence("frame", last_frame)))
    )
    frames = greatest_per_key(candidates, keys, order_columns)
    return frames.select(
        window_start_time(F.col("frame"), frame_interval).alias("frame_time"),
        "flight_id",
        *display_columns,
    )
