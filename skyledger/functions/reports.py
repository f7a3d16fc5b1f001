"""Constants and column expressions for interpreting and validating position report fields."""

from __future__ import annotations

import operator
from datetime import timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# The `source` and `status` values emitted by the two feeds, and the placeholder for a missing flight id.
LIVE_FEED, ROUTE_FEED = "opensky", "simulator"
PHASES = CLIMBING, EN_ROUTE, DESCENDING = ("climbing", "en_route", "descending")
UNKNOWN_FLIGHT = "UNKNOWN"

# Flight ids are reused, so a gap between reports longer than this starts a new journey.
JOURNEY_GAP = timedelta(minutes=30)

# Upper bound on an airliner's ground speed.
MAX_PLAUSIBLE_KMH = 1500.0

# Valid (min, max) range of each measure for a civil aircraft.
VALID_MEASURE_RANGES = {
    "altitude_ft": (-1500, 60_000),
    "speed_kmh": (0, MAX_PLAUSIBLE_KMH),
    "heading_deg": (0, 360),
}


class BoundingBox(NamedTuple):
    """Inclusive latitude and longitude bounds. The box crosses the antimeridian if ``lon_min > lon_max``."""

    lat_min: float
    lon_min: float
    lat_max: float
    lon_max: float

    def holds_position(self) -> Column:
        east_of_min = F.col("longitude") >= self.lon_min
        west_of_max = F.col("longitude") <= self.lon_max
        in_lon_range = (
            east_of_min & west_of_max
            if self.lon_min <= self.lon_max
            else east_of_min | west_of_max
        )
        return F.col("latitude").between(self.lat_min, self.lat_max) & in_lon_range


# The region covered by the live feed.
MONITORED_REGION = BoundingBox(lat_min=6, lon_min=68, lat_max=37, lon_max=98)


def all_not_null(*columns: str) -> Column:
    """Check whether all ``columns`` are non-null."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in columns))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def has_valid_position() -> Column:
    """Check whether the latitude and longitude are within their valid ranges."""
    return BoundingBox(-90, -180, 90, 180).holds_position()


def has_fix() -> Column:
    """Check whether the report has both an event time and a valid position."""
    return all_not_null("event_time") & has_valid_position()


def has_known_flight_id() -> Column:
    """Check that ``flight_id`` is not null, empty or the unknown-flight placeholder."""
    return (
        all_not_null("flight_id")
        & (F.col("flight_id") != "")
        & (F.col("flight_id") != UNKNOWN_FLIGHT)
    )


def airline() -> Column:
    """Extract the airline code as the first two characters of the flight id, without validation."""
    return F.substring("flight_id", 1, 2).alias("airline")
