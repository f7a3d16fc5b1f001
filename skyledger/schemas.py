"""Schemas for the wire message, the input tables and the typed output tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VarcharType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIME = TimestampType()
FLAG = BooleanType()
DEGREES = DecimalType(8, 4)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# A position report as serialized in a JSON message.
WIRE_REPORT_SCHEMA = build_schema(
    source=TEXT,
    flight_id=TEXT,
    icao24=TEXT,
    origin_country=TEXT,
    timestamp=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    altitude_ft=INT,
    speed_kmh=INT,
    heading_deg=INT,
    status=TEXT,
    origin=TEXT,
    destination=TEXT,
)

# A decoded report: the same fields, with the timestamp string parsed into event_time.
REPORT_SCHEMA = StructType(
    [
        StructField("event_time", TIME) if f.name == "timestamp" else f
        for f in WIRE_REPORT_SCHEMA
    ]
)
REPORT_COLUMNS = tuple(REPORT_SCHEMA.names)


@dataclass(frozen=True)
class TypedTable:
    """An output table whose rows must satisfy its column types and primary key."""

    name: str
    columns: StructType
    key: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        """The DataFrame schema, with VARCHAR columns mapped to unbounded strings."""
        return build_schema(
            **{
                f.name: TEXT if isinstance(f.dataType, VarcharType) else f.dataType
                for f in self.columns
            }
        )


# The tables that dashboards read, with the lengths, precisions and keys they expect.
FLIGHT_EVENTS = TypedTable(
    "flight_events",
    build_schema(
        id=LONG,
        source=VarcharType(20),
        flight_id=VarcharType(20),
        icao24=VarcharType(10),
        origin_country=VarcharType(50),
        event_time=TIME,
        latitude=DEGREES,
        longitude=DEGREES,
        altitude_ft=INT,
        speed_kmh=INT,
        heading_deg=INT,
        status=VarcharType(20),
        origin=VarcharType(5),
        destination=VarcharType(5),
        ingested_at=TIME,
    ),
)
LIVE_COUNTS = TypedTable(
    "live_counts",
    build_schema(
        window_start=TIME, window_end=TIME, status=VarcharType(20), flight_count=INT
    ),
    key=("window_start", "status"),
)
AIRLINE_PERF = TypedTable(
    "airline_perf",
    build_schema(
        window_start=TIME,
        window_end=TIME,
        airline=VarcharType(5),
        updates=INT,
        avg_speed_kmh=DecimalType(6, 1),
        max_altitude_ft=INT,
    ),
    key=("window_start", "airline"),
)
AIRPORT_TRAFFIC = TypedTable(
    "airport_traffic",
    build_schema(
        window_start=TIME, window_end=TIME, origin=VarcharType(5), departures=INT
    ),
    key=("window_start", "origin"),
)

INPUT_TABLES = {
    "flight_history": FLIGHT_EVENTS.schema,
    "report_messages": build_schema(
        message_id=LONG,
        topic_partition=INT,
        topic_offset=LONG,
        published_at=TIME,
        value=BinaryType(),
    ),
    "feed_snapshots": build_schema(
        snapshot_id=LONG, observed_at=TIME, http_status=INT, body=TEXT
    ),
    "history_files": build_schema(file_name=TEXT, written_at=TIME, content=TEXT),
    "flight_routes": build_schema(
        route_id=LONG,
        flight_id=TEXT,
        origin=TEXT,
        destination=TEXT,
        step=DOUBLE,
        planned_at=TIME,
    ),
    "route_progress": build_schema(
        progress_id=LONG,
        route_id=LONG,
        flight_id=TEXT,
        origin=TEXT,
        destination=TEXT,
        fraction=DOUBLE,
        cruise_ft=INT,
        reported_at=TIME,
        speed_kmh=INT,
        heading_deg=INT,
        origin_country=TEXT,
    ),
    "airports": build_schema(code=TEXT, latitude=DOUBLE, longitude=DOUBLE),
    "watch_boxes": build_schema(
        box_id=LONG,
        box_name=TEXT,
        lat_min=DOUBLE,
        lon_min=DOUBLE,
        lat_max=DOUBLE,
        lon_max=DOUBLE,
    ),
}
