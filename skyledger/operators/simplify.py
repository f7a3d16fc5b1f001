"""Simplify tracks by top-down splitting on time-synchronised distance (Meratnia and de By, 2004).

A track segment is split at its maximum-error row until every row is within the tolerance. Segments
up to a size limit are simplified within a single task. Longer ones are first split by the same rule
using Spark aggregations, so the result does not depend on that limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import floor_div, follows_within, micros_between
from skyledger.functions.geo import (
    DEGENERATE_ANGLE_TOLERANCE,
    EARTH_RADIUS_KM,
    Point,
    Vector,
    interpolate_arc,
    angle_between,
)
from skyledger.functions.reports import JOURNEY_GAP, has_fix, has_known_flight_id
from skyledger.operators.live_map import greatest_per_key
from skyledger.operators.measures import max_measure, min_measure, count_measure
from skyledger.operators.ordering import KeyOrder
from skyledger.operators.sessions import sessions
from skyledger.operators.skew import broadcast_if_small
from skyledger.session import pickle_by_value
from skyledger.workspace import stage

_COLUMNS = ["id", "flight_id", "event_time", "latitude", "longitude"]

# Errors are rounded to this angle (a few micrometres on the ground) so that near-equal values tie.
_TIE_TOLERANCE = 1e-12


def simplify_tracks(
    history: DataFrame, tolerance_km: float = 2.0, rows_per_task: int = 250_000
) -> DataFrame:
    """Return the fixes needed to reconstruct each journey to within ``tolerance_km`` at every reported time."""
    tolerance = tolerance_km / EARTH_RADIUS_KM
    fixes = history.filter(has_known_flight_id() & has_fix()).select(*_COLUMNS)
    segmented_fixes = fixes.withColumns({"stretch": F.lit(0), "borrowed": F.lit(False)})
    long_flights = (
        fixes.groupBy("flight_id")
        .count()
        .filter(F.col("count") > rows_per_task)
        .select("flight_id")
    )
    long_flights = stage(long_flights, "long-flights")
    if not long_flights.isEmpty():
        long_flights = broadcast_if_small(long_flights)
        split_fixes = _split_long_tracks(
            fixes.join(long_flights, "flight_id", "left_semi"), tolerance, rows_per_task
        )
        segmented_fixes = segmented_fixes.join(
            long_flights, "flight_id", "left_anti"
        ).unionByName(split_fixes)

    sort_cols = ["flight_id", "stretch", "event_time", "id"]
    segment_window = Window.partitionBy(*sort_cols[:2]).orderBy(*sort_cols[2:])
    continues_journey = follows_within(
        F.lag("event_time").over(segment_window), "event_time", JOURNEY_GAP
    )
    prepared = (
        segmented_fixes.withColumn(
            "outranked",
            F.lead("event_time").over(segment_window).eqNullSafe(F.col("event_time")),
        )
        .filter(~F.col("outranked"))
        .withColumn("opens", ~F.coalesce(continues_journey, F.lit(False)))
        .sortWithinPartitions(*sort_cols)
        .select(
            *_COLUMNS,
            "opens",
            "borrowed",
            F.unix_micros("event_time").alias("time"),
            *Point.of().vector().named(),
        )
    )
    return prepared.mapInArrow(
        partial(pickle_by_value(_simplify_batches), tolerance=tolerance), fixes.schema
    )


def _split_long_tracks(fixes: DataFrame, tolerance: float, max_rows: int) -> DataFrame:
    """Split the fixes of very long flights into segments of at most ``max_rows`` rows.

    Each split point ends one segment and is duplicated, flagged as ``borrowed``, to start the next.
    """
    deduplicated = stage(
        greatest_per_key(fixes, ["flight_id", "event_time"], ["id"]), "long-tracks"
    )
    numbered = KeyOrder(deduplicated, ["flight_id"], ["event_time"]).with_running(
        deduplicated, row_no=count_measure()
    )
    point = F.struct("row_no", "event_time", *Point.of().vector().named())
    points = stage(numbered.select(*_COLUMNS, point.alias("point")), "numbered-tracks")

    journeys = sessions(
        points,
        ["flight_id"],
        JOURNEY_GAP,
        first=min_measure("point"),
        last=max_measure("point"),
    )
    initial_segments = F.array(_segment_struct("first", "last", follows_split=False))
    segments = stage(
        journeys.select("flight_id", F.inline(initial_segments)), "stretches"
    )
    is_oversized = ~F.col("straight") & (
        F.col("last.row_no") - F.col("first.row_no") >= max(max_rows, 2)
    )
    while not segments.filter(is_oversized).isEmpty():
        split_segments = _split_at_max_error(
            _join_points_to_segments(points, segments.filter(is_oversized), max_rows),
            tolerance,
        )
        segments = stage(
            segments.filter(~is_oversized).unionByName(split_segments), "stretches"
        )

    is_overlap = F.col("follows_split") & (
        F.col("point.row_no") == F.col("first.row_no")
    )
    candidates = _join_points_to_segments(points, segments, max_rows).filter(
        ~(F.col("straight") & _is_interior_point())
    )
    return candidates.select(
        *_COLUMNS, F.col("first.row_no").alias("stretch"), is_overlap.alias("borrowed")
    )


def _segment_struct(
    first_col: str, last_col: str, follows_split: Column | bool, straight: bool = False
) -> Column:
    """Build a segment struct from two endpoints. ``straight`` means its interior rows are known to be redundant."""
    endpoints = (F.col(first_col).alias("first"), F.col(last_col).alias("last"))
    return F.struct(
        *endpoints,
        F.lit(follows_split).alias("follows_split"),
        F.lit(straight).alias("straight"),
    )


def _join_points_to_segments(
    points: DataFrame, segments: DataFrame, block_rows: int
) -> DataFrame:
    """Range-join each point to the segments that contain it, using blocks of row numbers as an equi-join key."""
    first_row_no, last_row_no, point_row_no = (
        F.col(f"{name}.row_no") for name in ("first", "last", "point")
    )
    block_ids = F.sequence(
        floor_div(first_row_no, block_rows), floor_div(last_row_no, block_rows)
    )
    segment_blocks = broadcast_if_small(
        segments.withColumn("block", F.explode(block_ids))
    )
    joined = points.withColumn("block", floor_div(point_row_no, block_rows)).join(
        segment_blocks, ["flight_id", "block"]
    )
    return joined.filter(point_row_no.between(first_row_no, last_row_no))


def _is_interior_point() -> Column:
    return (F.col("point.row_no") > F.col("first.row_no")) & (
        F.col("point.row_no") < F.col("last.row_no")
    )


def _split_at_max_error(segment_points: DataFrame, tolerance: float) -> DataFrame:
    """Split each segment at its maximum-error row, or mark it ``straight`` if no error exceeds ``tolerance``."""
    start = Vector.of("first.")
    end = Vector.of("last.")
    follows_split = F.col("follows_split")
    fraction = micros_between("first.event_time", "event_time") / micros_between(
        "first.event_time", "last.event_time"
    )
    error = (
        F.rint(
            angle_between(Vector.of("point."), Vector.of("expected_")) / _TIE_TOLERANCE
        )
        * _TIE_TOLERANCE
    )
    split_candidate = F.struct(
        error.alias("error"), (-F.col("point.row_no")).alias("earliness"), "point"
    )
    subsegments = F.array(
        _segment_struct("first", "worst.point", follows_split),
        _segment_struct("worst.point", "last", True),
    )
    unsplit = F.array(_segment_struct("first", "last", follows_split, straight=True))
    return (
        segment_points.filter(_is_interior_point())
        .withColumn("angle", angle_between(start, end))
        .select(
            "*",
            *interpolate_arc(start, end, F.col("angle"), fraction).named("expected_"),
        )
        .groupBy("flight_id", "first", "last", "follows_split")
        .agg(F.max(split_candidate).alias("worst"))
        .select(
            "flight_id",
            F.inline(
                F.when(F.col("worst.error") > tolerance, subsegments).otherwise(unsplit)
            ),
        )
    )


def _simplify_batches(
    batches: Iterator[pa.RecordBatch], tolerance: float
) -> Iterator[pa.RecordBatch]:
    for table in _align_batches_to_segments(batches):
        positions = np.stack([table[axis].to_numpy() for axis in "xyz"])
        keep_mask = _compute_keep_mask(
            table["opens"].to_numpy(), table["time"].to_numpy(), positions, tolerance
        )
        yield from table.select(_COLUMNS).filter(
            keep_mask & ~table["borrowed"].to_numpy()
        ).to_batches()


def _align_batches_to_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables that end on segment boundaries."""
    pending = []
    for batch in batches:
        start_indices = np.flatnonzero(batch["opens"].to_numpy(zero_copy_only=False))
        if pending and start_indices.size:
            yield pa.Table.from_batches([*pending, batch.slice(0, start_indices[-1])])
            pending = []
            batch = batch.slice(start_indices[-1])
        pending.append(batch)
    if pending:
        yield pa.Table.from_batches(pending)


def _compute_keep_mask(
    is_start: np.ndarray, times: np.ndarray, positions: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of the rows to keep. All segments in a batch are split together, one level at a time."""
    is_end = np.append(is_start[1:], True)
    keep_mask, first_idx, last_idx = (
        is_start | is_end,
        np.flatnonzero(is_start),
        np.flatnonzero(is_end),
    )
    while (has_interior := last_idx - first_idx > 1).any():
        first_idx, last_idx = first_idx[has_interior], last_idx[has_interior]
        max_error_idx, max_errors = _find_max_error_rows(
            first_idx, last_idx, times, positions
        )
        first_idx, split_idx, last_idx = (
            idx[max_errors > tolerance] for idx in (first_idx, max_error_idx, last_idx)
        )
        keep_mask[split_idx] = True
        first_idx, last_idx = np.append(first_idx, split_idx), np.append(
            split_idx, last_idx
        )
    return keep_mask


def _find_max_error_rows(
    first_idx: np.ndarray,
    last_idx: np.ndarray,
    times: np.ndarray,
    positions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and error of each segment's maximum-error interior row, taking the earliest on ties."""
    sizes = last_idx - first_idx - 1
    offsets = np.cumsum(sizes) - sizes
    per_row = partial(np.repeat, repeats=sizes, axis=-1)
    interior_idx = np.arange(sizes.sum()) + per_row(first_idx + 1 - offsets)
    start = positions[:, first_idx]
    end = positions[:, last_idx]
    angle = _angle_between(start, end)
    has_arc = np.minimum(angle, np.pi - angle) >= DEGENERATE_ANGLE_TOLERANCE
    fraction = (
        (times[interior_idx] - per_row(times[first_idx]))
        / per_row(times[last_idx] - times[first_idx])
        * per_row(has_arc)
    )
    angle = per_row(np.where(has_arc, angle, np.pi / 2))
    expected = np.sin(angle * (1 - fraction)) * per_row(start) + np.sin(
        angle * fraction
    ) * per_row(end)
    errors = (
        np.rint(
            _angle_between(positions.take(interior_idx, axis=1), expected)
            / _TIE_TOLERANCE
        )
        * _TIE_TOLERANCE
    )
    max_errors = np.maximum.reduceat(errors, offsets)
    tied_idx = np.flatnonzero(errors == per_row(max_errors))
    return interior_idx[tied_idx[np.searchsorted(tied_idx, offsets)]], max_errors


def _angle_between(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the angles between corresponding columns of two arrays whose rows are x, y and z."""
    sine_squared = sum(
        (a[axis - 1] * b[axis] - a[axis] * b[axis - 1]) ** 2 for axis in range(3)
    )
    return np.arctan2(np.sqrt(sine_squared), (a * b).sum(axis=0))
