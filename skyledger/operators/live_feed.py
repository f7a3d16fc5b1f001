"""Parse polled live-feed snapshots into position reports."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, VariantType

from skyledger.functions.clock import MINUTE, window_start
from skyledger.functions.json_text import number_element, text_element, with_parsed_json
from skyledger.functions.reports import (
    EN_ROUTE,
    LIVE_FEED,
    UNKNOWN_FLIGHT,
    MONITORED_REGION,
    BoundingBox,
    null_if_empty,
    all_not_null,
)
from skyledger.schemas import build_schema

# Array index of each field in a state vector.
TEXT_ELEMENTS = {"icao24": 0, "callsign": 1, "origin_country": 2}
NUMBER_ELEMENTS = {
    "longitude": 5,
    "latitude": 6,
    "altitude_m": 7,
    "speed_ms": 9,
    "heading": 10,
}

# Conversion factors from feed units to report units.
FEET_PER_METRE = 3.28084
KMH_PER_MS = 3.6

# Columns that identify a state vector's position in the feed.
FEED_POSITION_COLUMNS = ("snapshot_id", "state_index")

_BODY_SCHEMA = build_schema(states=ArrayType(VariantType()))
_TRIM_PATTERN = r"(?U)\A\s+|(?<!\s)\s++\z"


def explode_states(snapshots: DataFrame) -> DataFrame:
    """Explode snapshots into one typed row per state vector, in feed units. Skip failed and unparseable polls."""
    vectors = _parse_snapshot_bodies(snapshots.filter(_is_successful_poll())).select(
        "snapshot_id",
        F.posexplode("answer.states").alias("state_index", "state"),
        "observed_at",
    )
    return vectors.select(
        *FEED_POSITION_COLUMNS,
        "observed_at",
        *(
            text_element(F.col("state"), index).alias(name)
            for name, index in TEXT_ELEMENTS.items()
        ),
        *(
            number_element(F.col("state"), index).alias(name)
            for name, index in NUMBER_ELEMENTS.items()
        ),
    )


def normalize_states(states: DataFrame) -> DataFrame:
    """Convert state vectors to 11-field reports plus ``FEED_POSITION_COLUMNS``, using poll time as event time.

    The flight id is coalesced before trimming, so a whitespace-only callsign produces an empty id.
    """
    raw_flight_id = F.coalesce(
        null_if_empty("callsign"), null_if_empty("icao24"), F.lit(UNKNOWN_FLIGHT)
    )
    return states.select(
        *FEED_POSITION_COLUMNS,
        F.lit(LIVE_FEED).alias("source"),
        F.regexp_replace(raw_flight_id, _TRIM_PATTERN, "").alias("flight_id"),
        "icao24",
        "origin_country",
        F.col("observed_at").alias("event_time"),
        F.bround("latitude", 4).alias("latitude"),
        F.bround("longitude", 4).alias("longitude"),
        _round_to_int(F.col("altitude_m") * FEET_PER_METRE).alias("altitude_ft"),
        _round_to_int(F.col("speed_ms") * KMH_PER_MS).alias("speed_kmh"),
        _round_to_int(F.col("heading")).alias("heading_deg"),
        F.lit(EN_ROUTE).alias("status"),
    )


def extract_live_reports(
    snapshots: DataFrame, region: BoundingBox = MONITORED_REGION
) -> DataFrame:
    """Return a report for each state vector with a position inside ``region``."""
    return normalize_states(explode_states(snapshots).filter(region.holds_position()))


def compute_poll_health(
    snapshots: DataFrame,
    region: BoundingBox = MONITORED_REGION,
    window: timedelta = 10 * MINUTE,
) -> DataFrame:
    """Count polls and state vectors by outcome for each window, parsing each response body once."""
    entries = _parse_snapshot_bodies(
        snapshots.withColumn("body", F.when(_is_successful_poll(), F.col("body")))
    ).select(
        window_start("observed_at", window).alias("window_start"),
        _is_successful_poll().alias("succeeded"),
        all_not_null("answer").alias("readable"),
        F.posexplode_outer("answer.states").alias("state_index", "state"),
    )
    position_columns = {
        name: number_element(F.col("state"), NUMBER_ELEMENTS[name])
        for name in ("latitude", "longitude")
    }
    is_vector = all_not_null("state_index")
    has_position = all_not_null(*position_columns)
    return (
        entries.withColumns(position_columns)
        .groupBy("window_start")
        .agg(
            F.count_if(~is_vector | (F.col("state_index") == 0)).alias("polls"),
            F.count_if(~F.col("succeeded")).alias("failed"),
            F.count_if(F.col("succeeded") & ~F.col("readable")).alias("unreadable"),
            F.count_if(F.col("readable") & ~is_vector).alias("without_states"),
            F.count_if(is_vector).alias("vectors"),
            F.count_if(is_vector & ~has_position).alias("no_position"),
            F.count_if(region.holds_position()).alias("kept"),
            F.count_if(has_position & ~region.holds_position()).alias("outside_box"),
        )
    )


def _is_successful_poll() -> Column:
    return all_not_null("http_status") & (F.col("http_status") < 400)


def _parse_snapshot_bodies(snapshots: DataFrame) -> DataFrame:
    return with_parsed_json(snapshots, "answer", F.col("body"), _BODY_SCHEMA)


def _round_to_int(value: Column) -> Column:
    """Round half to even and cast to int. Null inputs become zero; 32-bit overflow returns null."""
    return F.rint(F.coalesce(value, F.lit(0.0))).try_cast("int")
