"""Exact nearest-airport search as an equi-join on grid cells."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.geo import EARTH_RADIUS_KM, Point, Vector, angle_between
from skyledger.operators.skew import lookup_join, get_task_count
from skyledger.workspace import stage

# The grid starts as two 180-degree hemispheres; each level divides the cell side length by its factor.
_GRID_SPLIT_FACTORS = (4, 8, 4)
_CELL_DEGREES = 180 / math.prod(_GRID_SPLIT_FACTORS)

# Tolerance for treating chord lengths as equal, as a fraction of the Earth's radius (a few micrometres).
_TIE_TOLERANCE = 1e-12


class AirportIndex:
    """A spatial index mapping each grid cell to the few airports that could be nearest to a point in it.

    Airports farther away than ``within_km`` are excluded from lookups.
    """

    def __init__(self, airports: DataFrame, within_km: float = math.inf) -> None:
        self._within_km = within_km
        sorted_candidates = F.sort_array(F.collect_list(F.struct("code", *Vector.of())))
        cells = _find_candidate_airports(airports, within_km).groupBy(
            "sector", "row", "column"
        )
        self._cells = stage(
            cells.agg(sorted_candidates.alias("candidates")).drop("sector"),
            "airport-index",
        )

    def with_nearest(
        self, df: DataFrame, lat: str = "latitude", lon: str = "longitude"
    ) -> DataFrame:
        """Add the nearest ``airport`` and its ``distance_km``, breaking ties by the lowest airport code."""
        point = Point.of(lat, lon)
        query_vector = Vector.of("here_")
        cell_key = (
            _cell_index(point.lat, 90).alias("row"),
            _cell_index(point.lon, 180).alias("column"),
        )

        def rounded_chord_length(airport: Column) -> Column:
            return F.rint(
                query_vector.minus(Vector(airport.x, airport.y, airport.z)).length()
                / _TIE_TOLERANCE
            )

        km = F.col("km")
        in_range = km <= self._within_km
        indexed_df = df.select("*", *cell_key, *point.vector().named("here_"))
        return (
            lookup_join(
                indexed_df,
                self._cells,
                ["row", "column"],
                F.struct(*df.columns),
                "left",
                F.size("candidates"),
            )
            .withColumn("chords", F.transform("candidates", rounded_chord_length))
            .withColumn(
                "best",
                F.array_position("chords", F.array_min("chords")).cast("int") - 1,
            )
            .withColumn("nearest", F.get("candidates", "best"))
            .withColumn(
                "km",
                angle_between(query_vector, Vector.of("nearest.")) * EARTH_RADIUS_KM,
            )
            .withColumns(
                {
                    "airport": F.when(in_range, F.col("nearest.code")),
                    "distance_km": F.when(in_range, km),
                }
            )
            .select(*dict.fromkeys([*df.columns, "airport", "distance_km"]))
        )


def _cell_index(degrees: Column, max_degrees: int) -> Column:
    return F.least(
        F.floor((degrees + max_degrees) / _CELL_DEGREES),
        F.lit(int(2 * max_degrees / _CELL_DEGREES) - 1),
    ).cast("int")


def _find_candidate_airports(airports: DataFrame, within_km: float) -> DataFrame:
    """Refine the grid level by level, pruning airports that cannot be nearest to any point in a cell.

    Every point in a cell is within ``cell_radius`` of its centre. An airport can therefore be closer than
    the one nearest to the centre only if their perpendicular bisector plane passes within that radius.
    """
    airport = Vector.of()
    centre = Vector.of("centre_")
    candidates = airports.select(
        "code", *Point.of().vector().named(), F.lit(0).alias("row")
    )
    candidates = candidates.withColumn("column", F.explode(F.lit([0, 1])))
    cell_degrees = 180.0
    for level, factor in enumerate(_GRID_SPLIT_FACTORS):
        cell_degrees /= factor
        for axis in ("row", "column"):
            candidates = candidates.withColumn(
                axis,
                F.explode(
                    F.sequence(F.col(axis) * factor, F.col(axis) * factor + factor - 1)
                ),
            )
        if level == 0:
            candidates = candidates.withColumn(
                "sector", F.col("row") * 2 * factor + F.col("column")
            )
            candidates = candidates.repartition(
                min(get_task_count(airports.sparkSession), 2 * factor**2), "sector"
            )
        centre_point = Point(
            (F.col("row") + 0.5) * cell_degrees - 90,
            (F.col("column") + 0.5) * cell_degrees - 180,
        )
        cell_radius = math.radians(cell_degrees) / math.sqrt(2)
        cell_window = Window.partitionBy("sector", "row", "column")
        bisector_normal = Vector.of("best.").minus(airport)
        candidates = (
            candidates.select("*", *centre_point.vector().named("centre_"))
            .withColumn(
                "best",
                F.max_by(F.struct(*airport), centre.dot(airport)).over(cell_window),
            )
            .filter(
                centre.dot(bisector_normal)
                <= cell_radius * bisector_normal.length() + _TIE_TOLERANCE
            )
            .filter(
                centre.minus(airport).length()
                <= cell_radius + within_km / EARTH_RADIUS_KM
            )
            .select(*candidates.columns)
        )
    return candidates
