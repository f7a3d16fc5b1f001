"""Find close encounters between flights using an equi-join on a grid over position, altitude and time."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import SECOND, floor_div, to_micros
from skyledger.functions.evaluation import evaluate_once
from skyledger.functions.geo import EARTH_RADIUS_KM, Point, Vector
from skyledger.functions.reports import has_fix, has_known_flight_id
from skyledger.operators.skew import (
    PROBES_PER_SLICE,
    find_hot_keys_in_sample,
    sample_for_skew,
    salted_join,
    slice_rows,
)
from skyledger.operators.surface_grid import SurfaceGrid
from skyledger.operators.tracks import build_flight_tracks
from skyledger.workspace import stage

# Candidate cell widths as multiples of the search radius. Larger cells shuffle fewer rows but need more comparisons.
_CELL_REACHES = (16, 8, 4, 2)
_COMPARISONS_PER_COPY = 4

# Maximum fixes per collected array. A flight with more in one cell is split across several arrays.
_BUNDLE_FIXES = 4096

# Columns carried through the join. Coordinates are much cheaper to shuffle than the vectors used for distances.
_PLACE = ("time", "feet", "latitude", "longitude")


@dataclass(frozen=True)
class _Grid:
    """A grid whose cells are ``reaches`` times the search range in distance, altitude and forward time."""

    km: float
    feet: int
    time: timedelta
    reaches: int

    @property
    def copies(self) -> float:
        """The mean number of cells searched per fix: its own and half of the others in range."""
        return (1 + (1 + 2 / self.reaches) ** 4) / 2

    def work(self, candidates_per_cell: float) -> float:
        """Estimate the cost per fix, in comparisons. Only half of the candidates in its own cell are compared."""
        return (
            self.copies * _COMPARISONS_PER_COPY
            + (self.copies - 0.5) * candidates_per_cell
        )

    def own_cell(self) -> Column:
        """Return the hash of the cell containing the fix. Hash collisions only cause extra comparisons."""
        return F.xxhash64(
            self._period(0),
            self._layer(0),
            *SurfaceGrid(self.reaches * self.km).cell(Point.of()),
        )

    def with_reached_cells(self, fixes: DataFrame) -> DataFrame:
        """Replicate each fix to its own ``cell``, flagged ``at_home``, and to every later cell in range.

        Cells are ordered by period and then by hash, so a pair spanning two cells is searched from one side only.
        """
        fixes = fixes.withColumn("home", self.own_cell())
        nearby_cells = SurfaceGrid(self.reaches * self.km).with_cells_near(
            fixes, Point.of(), self.km
        )
        return (
            nearby_cells.withColumn(
                "period",
                F.explode(
                    F.sequence(self._period(0), self._period(to_micros(self.time)))
                ),
            )
            .withColumn(
                "layer",
                F.explode(
                    F.sequence(self._layer(1 - self.feet), self._layer(self.feet - 1))
                ),
            )
            .withColumn("cell", F.xxhash64("period", "layer", "ring", "sector"))
            .filter(
                (F.col("period") > self._period(0)) | (F.col("cell") >= F.col("home"))
            )
            .withColumn("at_home", F.col("cell") == F.col("home"))
        )

    def _period(self, offset_micros: int) -> Column:
        return floor_div(
            F.col("time") + offset_micros,
            self.reaches * to_micros(max(self.time, SECOND)),
        )

    def _layer(self, offset_ft: int) -> Column:
        return floor_div(F.col("feet") + offset_ft, self.reaches * self.feet)


def close_encounters(
    history: DataFrame,
    within_km: float = 5.0,
    within: timedelta = 30 * SECOND,
    vertical_separation_ft: int = 1000,
    min_altitude_ft: int = 1000,
) -> DataFrame:
    """Return one row per pair of airborne flights with fixes that are close in distance, altitude and time.

    Fixes are collected into arrays per cell and flight, which are exploded only after the join has
    been filtered to different flights. Fixes of the same flight are therefore never paired, however
    dense they are. Denser traffic uses smaller cells, and hot cells are salted across several tasks.
    """
    is_airborne = (
        has_known_flight_id() & has_fix() & (F.col("altitude_ft") >= min_altitude_ft)
    )
    tracks = build_flight_tracks(
        history, is_airborne, "latitude", "longitude", "altitude_ft"
    )
    chunk_id = F.xxhash64(
        *tracks.partition,
        floor_div(F.row_number().over(tracks.window()), _BUNDLE_FIXES),
    )
    derived_columns = {
        "time": F.unix_micros("event_time"),
        "feet": F.col("altitude_ft").cast("long"),
        "bundle": chunk_id,
    }
    fixes = tracks.without_overlap(tracks.with_overlap(0)).withColumns(derived_columns)
    fixes = stage(
        fixes.select("id", "flight_id", "latitude", "longitude", *derived_columns),
        "fixes",
    )

    grids = [
        _Grid(within_km, vertical_separation_ft, within, scale)
        for scale in _CELL_REACHES
    ]
    sample_df = sample_for_skew(fixes)
    grid, hot_cells = grids[0], None
    if sample_df is not None:
        grid = _choose_lowest_cost_grid(grids, sample_df, fixes.count())
        hot_cells = find_hot_keys_in_sample(
            sample_df.withColumn("cell", grid.own_cell()), ["cell"]
        )

    grouped_fixes = fixes.groupBy(
        grid.own_cell().alias("cell"), F.col("flight_id").alias("other_id"), "bundle"
    )
    grouped_fixes = grouped_fixes.agg(
        F.collect_list(F.struct(*_PLACE)).alias("others")
    ).drop("bundle")
    replicated_fixes = grid.with_reached_cells(fixes).select(
        "cell", "id", *_PLACE, "at_home", "flight_id"
    )
    flight = F.col("flight_id")
    other_flight = F.col("other_id")
    is_unique_pair = F.when(F.col("at_home"), flight < other_flight).otherwise(
        flight != other_flight
    )
    pairs = (
        salted_join(
            replicated_fixes, grouped_fixes, ["cell"], hot_cells, spread_by="id"
        )
        .filter(is_unique_pair)
        .select("flight_id", "other_id", *_PLACE, F.explode("others").alias("other"))
        .filter(F.abs(F.col("other.time") - F.col("time")) <= to_micros(within))
        .filter(F.abs(F.col("other.feet") - F.col("feet")) < vertical_separation_ft)
    )

    points = (Point.of(), Point.of("other.latitude", "other.longitude"))
    position, other_position = (
        point.vector().times(EARTH_RADIUS_KM) for point in points
    )
    chord_km = Vector.of().length()
    id_cols = ("flight_id", "other_id")
    time_cols = ("time", "other.time")
    return (
        pairs.select("*", *position.minus(other_position).named())
        .withColumn(
            "km",
            evaluate_once(
                2 * EARTH_RADIUS_KM * F.asin(chord_km / (2 * EARTH_RADIUS_KM))
            ),
        )
        .filter(F.col("km") <= within_km)
        .groupBy(
            F.least(*id_cols).alias("flight_a"), F.greatest(*id_cols).alias("flight_b")
        )
        .agg(
            F.count("*").alias("close_pairs"),
            F.timestamp_micros(F.min(F.least(*time_cols))).alias("first_time"),
            F.timestamp_micros(F.max(F.greatest(*time_cols))).alias("last_time"),
            F.min("km").alias("min_distance_km"),
        )
    )


def _choose_lowest_cost_grid(
    grids: list[_Grid], sample_df: DataFrame, total_rows: int
) -> _Grid:
    """Return the cheapest grid per fix, estimated from how often sampled fixes of different flights share a cell."""
    cell_keys = F.array(*(grid.own_cell() for grid in grids))
    cells = sample_df.select("flight_id", F.posexplode(cell_keys).alias("grid", "cell"))
    by_cell = cells.groupBy("grid", "cell", "flight_id").count().groupBy("grid", "cell")
    pair_counts = by_cell.agg(
        (F.sum("count") ** 2 - F.sum(F.col("count") ** 2)).alias("pairs")
    )
    sampled_pairs = dict(pair_counts.groupBy("grid").sum("pairs").collect())
    sample_fraction = PROBES_PER_SLICE / slice_rows(sample_df.sparkSession, total_rows)
    candidates_per_cell = {
        grid: sampled_pairs.get(index, 0) / sample_fraction**2 / total_rows
        for index, grid in enumerate(grids)
    }
    return min(grids, key=lambda grid: grid.work(candidates_per_cell[grid]))
