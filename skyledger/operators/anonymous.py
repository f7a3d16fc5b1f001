"""Link reports with no callsign or ICAO address into aircraft tracks by dead reckoning."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import HOUR, MINUTE, floor_div, to_micros
from skyledger.functions.geo import EARTH_RADIUS_KM, Point, Vector
from skyledger.functions.reports import has_fix, has_known_flight_id, null_if_empty
from skyledger.operators.graphs import connected_components
from skyledger.operators.live_map import greatest_per_key
from skyledger.operators.measures import min_measure, count_measure
from skyledger.operators.nearest_fits import nearest_fits
from skyledger.operators.ordering import KeyOrder
from skyledger.operators.skew import (
    find_hot_keys_in_sample,
    sample_for_skew,
    slice_rows,
    get_task_count,
)
from skyledger.operators.surface_grid import SurfaceGrid
from skyledger.session import pickle_by_value
from skyledger.workspace import stage

# Tile width and maximum leg length as multiples of the search radius; tile duration as a multiple of the time limit.
_TILE_REACHES = 64
_LEG_REACHES = 16
_TILE_WAITS = 6
_BATCH_FIXES = 32_768


def link_anonymous_tracks(
    history: DataFrame,
    within_km: float = 5.0,
    within: timedelta = 5 * MINUTE,
    min_altitude_ft: int = 1000,
) -> DataFrame:
    """Return each anonymous airborne report's ``id``, ``track_id`` (its track's first report id) and ``point_no``.

    A later report matches an earlier one if it follows by at most ``within`` and lies ``within_km``
    of the position extrapolated from the earlier one's speed and heading. Two reports are linked
    if each is the other's nearest match in time, so tracks never branch. Reports are deduplicated
    on time and position, keeping the highest id.
    """
    is_anonymous = ~has_known_flight_id() & null_if_empty("icao24").isNull()
    is_flying = (
        (F.col("altitude_ft") >= min_altitude_ft)
        & (F.col("speed_kmh") > 0)
        & F.col("heading_deg").between(0, 360)
    )
    fixes = history.filter(is_anonymous & has_fix() & is_flying).select(
        "id",
        F.unix_micros("event_time").alias("time"),
        "latitude",
        "longitude",
        "speed_kmh",
        "heading_deg",
    )
    fixes = stage(
        greatest_per_key(fixes, ["time", "latitude", "longitude"], ["id"]),
        "anonymous-fixes",
    )

    components = connected_components(
        _find_mutual_nearest_matches(fixes, within_km, within)
    )
    track_points = fixes.join(components.withColumnRenamed("node", "id"), "id", "left")
    track_points = stage(
        track_points.select("id", "time", F.coalesce("component", "id").alias("track")),
        "anonymous-tracks",
    )
    ordering = KeyOrder(track_points, ["track"], ["time", "id"])
    numbered_points = ordering.with_running(
        track_points,
        start=min_measure(F.struct("time", "id")),
        point_no=count_measure(),
    )
    return numbered_points.select("id", F.col("start.id").alias("track_id"), "point_no")


def _find_mutual_nearest_matches(
    fixes: DataFrame, within_km: float, within: timedelta
) -> DataFrame:
    """Return the pairs of fixes ``a`` and ``b`` that are each other's nearest match in time.

    The number of matching pairs is quadratic in traffic density, so they are never materialised.
    Each batch of tiles emits at most one match per row, and the nearest across all batches is kept.
    """
    spark = fixes.sparkSession
    row_count = fixes.count()
    num_batches = max(
        min(math.ceil(row_count / slice_rows(spark, row_count)), get_task_count(spark)),
        row_count // _BATCH_FIXES + 1,
    )
    batched_df = _split_skewed_tiles(fixes, within_km, within).withColumn(
        "batch", F.pmod("part", F.lit(num_batches)).cast("int")
    )
    # Compute the vectors after the shuffle, as they are several times wider than the source reports.
    vectors = [*Point.of().vector().named(), *_heading_vector().named("ahead_")]
    batched_df = batched_df.drop("part").repartitionById(num_batches, "batch")
    batched_df = batched_df.select(
        "batch", "id", "time", "later", "speed_kmh", "from_km", "to_km", *vectors
    )

    search = pickle_by_value(nearest_fits)
    search_args = (within_km, to_micros(within), EARTH_RADIUS_KM)
    schema = batched_df.select(
        "id", "later", F.col("time").alias("fit_time"), F.col("id").alias("fit_id")
    ).schema
    matches = batched_df.groupBy("batch").applyInArrow(
        lambda batch: search(batch, *search_args), schema
    )
    sort_key = F.struct("fit_time", "fit_id")
    nearest_matches = matches.groupBy("id", "later").agg(
        F.when(F.col("later"), F.max(sort_key)["fit_id"])
        .otherwise(F.col("id"))
        .alias("a"),
        F.when(F.col("later"), F.col("id"))
        .otherwise(F.min(sort_key)["fit_id"])
        .alias("b"),
    )
    return (
        nearest_matches.groupBy("a", "b")
        .count()
        .filter(F.col("count") == 2)
        .select("a", "b")
    )


def _split_skewed_tiles(
    fixes: DataFrame, within_km: float, within: timedelta
) -> DataFrame:
    """Return the rows of ``_assign_tiles`` with ``tile`` replaced by the partition key ``part``.

    A tile without skew maps to one key. In a hot tile, the legs and the positions are each salted
    into several buckets, and every pair of leg bucket and position bucket gets its own key.
    """
    tiled_df = _assign_tiles(fixes, within_km, within)
    sample_df = sample_for_skew(fixes)
    hot_tiles = (
        None
        if sample_df is None
        else find_hot_keys_in_sample(
            _assign_tiles(sample_df, within_km, within), ["tile"]
        )
    )
    if hot_tiles is None:
        return tiled_df.withColumnRenamed("tile", "part")
    num_salts = F.coalesce(F.ceil(F.sqrt("slices")), F.lit(1))
    salt = F.pmod(F.xxhash64("id"), num_salts)
    other_salt = F.col("other")
    pair_index = F.when(F.col("later"), other_salt * num_salts + salt).otherwise(
        salt * num_salts + other_salt
    )
    replicated_df = tiled_df.join(hot_tiles, "tile", "left").withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return replicated_df.withColumn("part", F.xxhash64("tile", pair_index)).drop(
        "tile", "slices", "other"
    )


def _assign_tiles(fixes: DataFrame, within_km: float, within: timedelta) -> DataFrame:
    """Assign each fix to its space-time ``tile``, flagged ``later``, and its projected course to all reachable tiles.

    A course is split into legs spanning ``from_km`` to ``to_km``; at airliner speeds there is only one.
    """
    grid = SurfaceGrid(_TILE_REACHES * within_km)
    position = Point.of()
    leg_km = _LEG_REACHES * within_km
    first_period, last_period = (
        floor_div(F.col("time") + offset, _TILE_WAITS * to_micros(within))
        for offset in (0, to_micros(within))
    )
    positions_df = fixes.select(
        "*",
        *grid.cell(position),
        first_period.alias("period"),
        F.lit(True).alias("later"),
    )

    # Cap the course at the Earth's circumference to bound implausible speeds; beyond that it repeats.
    course_km = F.least(
        F.col("speed_kmh") * (within / HOUR), F.lit(2 * math.pi * EARTH_RADIUS_KM)
    )
    legs = fixes.withColumn(
        "leg", F.explode(F.sequence(F.lit(0), F.floor(course_km / leg_km)))
    )
    leg_index = F.col("leg")
    legs = legs.withColumns(
        {
            "from_km": leg_index * leg_km,
            "to_km": F.least((leg_index + 1) * leg_km, course_km),
        }
    )
    angle = (F.col("from_km") + F.col("to_km")) / 2 / EARTH_RADIUS_KM
    midpoint = (
        position.vector()
        .times(F.cos(angle))
        .plus(_heading_vector().times(F.sin(angle)))
    )
    legs = legs.select("*", *midpoint.named()).withColumns(
        Vector.of().point()._asdict()
    )
    legs = grid.with_cells_near(legs, Point.of("lat", "lon"), within_km + leg_km / 2)
    legs = legs.withColumn(
        "period", F.explode(F.sequence(first_period, last_period))
    ).withColumn("later", F.lit(False))

    tile = F.xxhash64("ring", "sector", "period").alias("tile")
    return legs.unionByName(positions_df, allowMissingColumns=True).select(
        *fixes.columns, "later", "from_km", "to_km", tile
    )


def _heading_vector() -> Vector:
    """Return the unit tangent vector in the direction of a report's heading."""
    position = Point.of()
    lat = F.radians(position.lat)
    lon = F.radians(position.lon)
    heading = F.radians("heading_deg")
    north = Vector(-F.sin(lat) * F.cos(lon), -F.sin(lat) * F.sin(lon), F.cos(lat))
    return north.times(F.cos(heading)).plus(
        Vector(-F.sin(lon), F.cos(lon), F.lit(0.0)).times(F.sin(heading))
    )
