"""Find each report's nearest match in time within a batch of nearby reports, without enumerating all matches."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

# An index entry packs the hash of a 3D grid cell into the high bits and a batch row index into the low bits.
_ROW_BITS = 32
_ROW_MASK = 2**_ROW_BITS - 1
_SPATIAL_HASH_WEIGHTS = np.array([73_856_093, 19_349_663, 83_492_791])
_CORNER_OFFSETS = np.indices((2, 2, 2)).reshape(3, 8)

# When few searches remain active, each checks several candidates at once to fill a pass of this size.
_CANDIDATES_PER_PASS = 4096
_HOUR_MICROS = 3_600_000_000


def nearest_fits(
    batch: pa.Table, within_km: float, within_micros: int, radius_km: float
) -> pa.Table:
    """Return ``fit_time`` and ``fit_id`` of each leg's first matching point and each point's last matching leg.

    Rows with ``later`` set are observed points; the others are legs of a course from ``from_km`` to ``to_km``.
    A leg is indexed by the grid cell at the midpoint of each of its steps and a point by the eight
    surrounding cells, so a matching pair always shares a cell.
    """
    batch = batch.sort_by([("time", "ascending"), ("id", "ascending")])
    ids, times, is_later, speed, from_km, to_km = (
        batch[name].to_numpy()
        for name in ("id", "time", "later", "speed_kmh", "from_km", "to_km")
    )
    position, heading = (
        np.array([batch[prefix + axis].to_numpy() for axis in "xyz"])
        for prefix in ("", "ahead_")
    )

    def extrapolate(rows: np.ndarray, km: np.ndarray) -> np.ndarray:
        return position.take(rows, 1) * np.cos(km / radius_km) + heading.take(
            rows, 1
        ) * np.sin(km / radius_km)

    def is_match(leg: np.ndarray, point: np.ndarray) -> np.ndarray:
        expected = extrapolate(
            leg, speed[leg] * ((times[point] - times[leg]) / _HOUR_MICROS)
        )
        return (
            _angle_between(expected, position.take(point, 1)) * radius_km <= within_km
        )

    step_km = 2 * within_km
    legs = np.flatnonzero(~is_later)
    points = np.flatnonzero(is_later)
    cell_size = (2 * within_km + step_km) / radius_km + 1e-9
    step_counts = np.maximum(np.ceil((to_km - from_km)[legs] / step_km), 1)
    leg_idx, step_idx = np.nonzero(
        np.arange(step_counts.max(initial=0)) < step_counts[:, None]
    )
    legs = legs[leg_idx]
    leg_entries = _build_index_entries(
        extrapolate(legs, from_km[legs] + (step_idx + 0.5) * step_km) / cell_size, legs
    )
    min_cell = np.floor(position[:, points] / cell_size - 0.5)
    point_entries = np.concatenate(
        [
            _build_index_entries(min_cell + corner[:, None], points)
            for corner in _CORNER_OFFSETS.T
        ]
    )

    # Find the latest preceding match by running the forward search in reverse time order.
    max_row = len(times) - 1
    reversed_entries = (
        entries + max_row - 2 * (entries & _ROW_MASK)
        for entries in (point_entries, leg_entries)
    )
    backward = _find_next_match(
        *reversed_entries,
        -times[::-1],
        within_micros,
        lambda point, leg: is_match(max_row - leg, max_row - point),
    )
    matches = np.where(
        is_later,
        max_row - backward[::-1],
        _find_next_match(leg_entries, point_entries, times, within_micros, is_match),
    )
    found = (matches >= 0) & (matches <= max_row)
    return pa.table(
        {
            "id": ids[found],
            "later": is_later[found],
            "fit_time": times[matches[found]],
            "fit_id": ids[matches[found]],
        }
    )


def _build_index_entries(positions: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Pack each position's cell hash with its row index. Hash collisions only cost extra comparisons."""
    return (
        _SPATIAL_HASH_WEIGHTS @ np.floor(positions).astype(np.int64) % 2**30
    ) << _ROW_BITS | rows


def _find_next_match(
    queries: np.ndarray,
    index: np.ndarray,
    times: np.ndarray,
    max_gap: int,
    is_match: Callable,
) -> np.ndarray:
    """Return each row's first later row within ``max_gap`` that shares a cell and passes ``is_match``, or -1.

    All of a row's cells are scanned together in time order. A match in one cell bounds the scan
    in all of them, so the search terminates sooner in denser traffic.
    """
    start = np.searchsorted(times, times, "right")
    end = np.searchsorted(times, times + max_gap, "right")
    best = end.copy()
    index = np.append(np.sort(index), np.iinfo(np.int64).max)
    queries = np.sort(queries)
    queries = queries[np.diff(queries, prepend=-1) > 0]
    rows = queries & _ROW_MASK
    cells = queries & ~_ROW_MASK
    cursors = np.searchsorted(index, cells + start[rows])
    width = 1
    while (active := index.take(cursors, mode="clip") - cells < best[rows]).any():
        rows = rows[active]
        cells = cells[active]
        cursors = cursors[active]
        candidates = (
            index.take(cursors[:, None] + np.arange(width), mode="clip")
            - cells[:, None]
        )
        query_idx, offset = np.nonzero(candidates < best[rows, None])
        row = rows[query_idx]
        candidate = candidates[query_idx, offset]
        matched = is_match(row, candidate)
        np.minimum.at(best, row[matched], candidate[matched])
        cursors += width
        width = min(2 * width, _CANDIDATES_PER_PASS // len(rows) + 1)
    return np.where(best < end, best, -1)


def _angle_between(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    cross = (
        a[1] * b[2] - a[2] * b[1],
        a[2] * b[0] - a[0] * b[2],
        a[0] * b[1] - a[1] * b[0],
    )
    return np.arctan2(
        np.sqrt(sum(component * component for component in cross)), (a * b).sum(axis=0)
    )
