"""NumPy spherical geometry helpers for the brute-force reference implementations used to test operators."""

from __future__ import annotations

import numpy as np

EARTH_RADIUS_KM = 6371.0


def to_unit_vector(latitude, longitude) -> np.ndarray:
    lat = np.radians(np.asarray(latitude, float))
    lon = np.radians(np.asarray(longitude, float))
    return np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=-1
    )


def angle(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return 2 * np.arctan2(
        np.linalg.norm(a - b, axis=-1), np.linalg.norm(a + b, axis=-1)
    )


def km(a: tuple, b: tuple) -> np.ndarray:
    """Return the great-circle distance in km between two (latitude, longitude) pairs."""
    return EARTH_RADIUS_KM * angle(to_unit_vector(*a), to_unit_vector(*b))
