"""Traffic statistics over the stored history."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    MINUTE,
    floor_div,
    utc_date,
    window_index,
    window_start,
    window_start_time,
)
from skyledger.functions.geo import EARTH_RADIUS_KM, Point
from skyledger.functions.reports import (
    airline,
    has_valid_position,
    has_known_flight_id,
    null_if_empty,
    all_not_null,
)
from skyledger.operators.figures import AIRPORT_TRAFFIC, compute_metric
from skyledger.operators.measures import (
    max_measure,
    merge_agg_exprs,
    row_agg_exprs,
    count_measure,
    total,
)
from skyledger.operators.routes import with_endpoints


def count_active_flights(history: DataFrame, window: timedelta = MINUTE) -> DataFrame:
    """Return exact counts of messages, distinct flights and distinct aircraft per time window."""
    return (
        history.filter(all_not_null("event_time"))
        .groupBy(window_start("event_time", window).alias("window_start"))
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct(F.when(has_known_flight_id(), F.col("flight_id"))).alias(
                "flights"
            ),
            F.count_if(~has_known_flight_id()).alias("unidentified"),
            F.count_distinct(null_if_empty("icao24")).alias("aircraft"),
        )
    )


def busiest_origins(history: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` origins per minute, each with its share of all departures in that minute."""
    minute_window = Window.partitionBy("window_start")
    ranked = compute_metric(history, AIRPORT_TRAFFIC).select(
        "window_start",
        F.row_number()
        .over(minute_window.orderBy(F.desc("departures"), "origin"))
        .alias("place"),
        "origin",
        "departures",
        (F.col("departures") / F.sum("departures").over(minute_window)).alias("share"),
    )
    return ranked.filter(F.col("place") <= top_n)


def compute_route_flows(history: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute the daily origin-destination matrix."""
    group_cols = ["event_date", "origin", "destination"]
    per_flight = (
        history.filter(all_not_null("event_time", "origin", "destination"))
        .withColumn("event_date", utc_date("event_time"))
        .groupBy(*group_cols, "flight_id")
        .agg(
            F.count("*").alias("reports"),
            F.sum("speed_kmh").alias("total"),
            F.count("speed_kmh").alias("speeds"),
        )
    )
    flows = per_flight.groupBy(*group_cols).agg(
        F.sum("reports").alias("reports"),
        F.count("flight_id").alias("flights"),
        F.count_distinct(airline()).alias("airlines"),
        F.try_divide(F.sum("total"), F.sum("speeds")).alias("avg_speed_kmh"),
    )
    route_km = F.col("angle_rad") * EARTH_RADIUS_KM
    return with_endpoints(flows, airports).select(
        *flows.columns, route_km.alias("route_km")
    )


def build_traffic_cube(history: DataFrame) -> DataFrame:
    """Build a cube over day, source, airline and status; ``totalled`` is a bitmask of the rolled-up dimensions.

    The cube is built from per-flight aggregates instead of raw reports. A flight belongs to one airline,
    so distinct flight counts are additive across airlines and that dimension is rolled up last, on few rows.
    """
    measures = {
        "updates": count_measure(),
        "speed_total": total("speed_kmh"),
        "speed_count": total(all_not_null("speed_kmh").cast("int")),
        "max_altitude_ft": max_measure("altitude_ft"),
    }
    dimension_bits = {"event_date": 8, "source": 4, "airline": 2, "status": 1}

    def expand_grouping_sets(df: DataFrame, masks: Column) -> DataFrame:
        dimension_exprs = {
            name: F.when(F.col("totalled").bitwiseAND(bit) == 0, F.col(name))
            for name, bit in dimension_bits.items()
        }
        return df.withColumn("totalled", F.explode(masks)).withColumns(dimension_exprs)

    per_flight = (
        history.filter(all_not_null("event_time"))
        .groupBy(
            utc_date("event_time").alias("event_date"), "source", "status", "flight_id"
        )
        .agg(airline(), *row_agg_exprs(measures))
    )
    per_airline = (
        expand_grouping_sets(
            per_flight,
            F.lit([mask for mask in range(16) if not mask & dimension_bits["airline"]]),
        )
        .groupBy("totalled", *dimension_bits)
        .agg(F.count_distinct("flight_id").alias("flights"), *merge_agg_exprs(measures))
    )
    cube = (
        expand_grouping_sets(
            per_airline,
            F.array("totalled", F.col("totalled") + dimension_bits["airline"]),
        )
        .groupBy("totalled", *dimension_bits)
        .agg(F.sum("flights").alias("flights"), *merge_agg_exprs(measures))
    )
    mean_speed = F.round(F.try_divide("speed_total", "speed_count"), 1)
    return cube.select(
        "totalled",
        *dimension_bits,
        "updates",
        "flights",
        mean_speed.alias("avg_speed_kmh"),
        "max_altitude_ft",
    )


def detect_spikes(
    history: DataFrame,
    window: timedelta = 15 * MINUTE,
    lookback: int = 8,
    factor: float = 3.0,
    min_departures: int = 10,
) -> DataFrame:
    """Find windows where an origin has at least ``factor`` times its mean traffic of the prior ``lookback`` windows."""
    counts = (
        history.filter(all_not_null("event_time", "origin"))
        .groupBy("origin", window_index("event_time", window).alias("window_no"))
        .agg(F.count("*").alias("departures"))
    )
    lookback_window = (
        Window.partitionBy("origin").orderBy("window_no").rangeBetween(-lookback, -1)
    )
    departures = F.col("departures")
    baseline = F.col("baseline")
    return (
        counts.withColumn(
            "baseline", F.sum(departures).over(lookback_window) / lookback
        )
        .filter(
            (departures >= min_departures)
            & (baseline > 0)
            & (departures >= factor * baseline)
        )
        .select(
            "origin",
            window_start_time(F.col("window_no"), window).alias("window_start"),
            departures,
            baseline,
            (departures / baseline).alias("ratio"),
        )
    )


def build_density_grid(
    history: DataFrame, cell_degrees: float = 0.5, band_ft: int = 10_000
) -> DataFrame:
    """Compute the report count, distinct flight count and mean speed per grid cell and altitude band."""
    cell_lat, cell_lon = (
        F.floor(degrees / cell_degrees) * float(cell_degrees) for degrees in Point.of()
    )
    band = floor_div(F.col("altitude_ft").cast("long"), band_ft) * band_ft
    return (
        history.filter(has_valid_position())
        .groupBy(
            cell_lat.alias("cell_lat"),
            cell_lon.alias("cell_lon"),
            band.alias("band_ft"),
        )
        .agg(
            F.count("*").alias("reports"),
            F.count_distinct("flight_id").alias("flights"),
            F.avg("speed_kmh").alias("avg_speed_kmh"),
        )
    )
