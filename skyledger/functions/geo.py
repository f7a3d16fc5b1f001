"""Geometry on a spherical Earth."""

from __future__ import annotations

import math
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# Endpoints within this many radians of being coincident or antipodal have no unique great circle.
DEGENERATE_ANGLE_TOLERANCE = 1e-6


class Vector(NamedTuple):
    """Earth-centred Cartesian coordinates, which avoid the discontinuities at the antimeridian and the poles."""

    x: Column
    y: Column
    z: Column

    @classmethod
    def of(cls, prefix: str = "") -> Vector:
        """Build a vector from the columns or struct fields ``<prefix>x``, ``<prefix>y`` and ``<prefix>z``."""
        return cls(*(F.col(prefix + axis) for axis in cls._fields))

    def named(self, prefix: str = "") -> list[Column]:
        return [value.alias(prefix + axis) for axis, value in zip(self._fields, self)]

    def plus(self, other: Vector) -> Vector:
        return Vector(*(a + b for a, b in zip(self, other)))

    def minus(self, other: Vector) -> Vector:
        return Vector(*(a - b for a, b in zip(self, other)))

    def times(self, factor: Column | float) -> Vector:
        return Vector(*(a * factor for a in self))

    def dot(self, other: Vector) -> Column:
        return self.x * other.x + self.y * other.y + self.z * other.z

    def cross(self, other: Vector) -> Vector:
        return Vector(
            self.y * other.z - self.z * other.y,
            self.z * other.x - self.x * other.z,
            self.x * other.y - self.y * other.x,
        )

    def length(self) -> Column:
        return F.sqrt(self.dot(self))

    def point(self) -> Point:
        """Convert this vector to a latitude and longitude."""
        xy_norm = F.sqrt(self.x * self.x + self.y * self.y)
        return Point(
            F.degrees(F.atan2(self.z, xy_norm)), F.degrees(F.atan2(self.y, self.x))
        )


class Point(NamedTuple):
    """A latitude and a longitude in degrees."""

    lat: Column
    lon: Column

    @classmethod
    def of(cls, lat: str = "latitude", lon: str = "longitude") -> Point:
        return cls(F.col(lat).cast("double"), F.col(lon).cast("double"))

    def vector(self) -> Vector:
        lat = F.radians(self.lat)
        lon = F.radians(self.lon)
        return Vector(F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))


def central_angle(a: Point, b: Point) -> Column:
    """Return the central angle between two points in radians, from 0 to pi.

    The haversine and its complement are each a sum of non-negative terms, so the result is never
    NaN and is exact for both coincident and antipodal points.
    """
    hav_dlat, hav_dlon, hav_lat_sum = (
        F.pow(F.sin(F.radians(d) / 2), 2)
        for d in (b.lat - a.lat, b.lon - a.lon, a.lat + b.lat)
    )
    haversine = hav_dlat * (1 - hav_dlon) + (1 - hav_lat_sum) * hav_dlon
    complement = (1 - hav_dlat) * (1 - hav_dlon) + hav_lat_sum * hav_dlon
    return 2 * F.atan2(F.sqrt(haversine), F.sqrt(complement))


def distance_km(a: Point, b: Point) -> Column:
    return central_angle(a, b) * EARTH_RADIUS_KM


def is_coincident(angle: Column) -> Column:
    return angle < DEGENERATE_ANGLE_TOLERANCE


def is_antipodal(angle: Column) -> Column:
    return angle >= math.pi - DEGENERATE_ANGLE_TOLERANCE


def interpolate_arc(
    start: Vector, end: Vector, angle: Column, fraction: Column
) -> Vector:
    """Interpolate ``fraction`` of the way along the shorter arc (slerp), returning an unnormalised vector.

    Falls back to ``start`` if the endpoints are coincident or antipodal.
    """
    is_degenerate = is_coincident(angle) | is_antipodal(angle)
    start_weight = F.when(is_degenerate, 1.0).otherwise(F.sin(angle * (1 - fraction)))
    end_weight = F.when(is_degenerate, 0.0).otherwise(F.sin(angle * fraction))
    return start.times(start_weight).plus(end.times(end_weight))


def arc_crossings(
    start: Vector, tangent: Vector, lats: Iterable[Column], lons: Iterable[Column]
) -> list[Column]:
    """Return candidate angles from ``start`` at which a half great circle crosses the given parallels and meridians.

    The candidates are a superset of the actual crossings. ``tangent`` is the unit vector 90 degrees
    further along the circle. A parallel that is never reached yields NaN or null.
    """
    vertex_angle = F.atan2(tangent.z, start.z)
    max_z = F.hypot(tangent.z, start.z)
    vertex_offsets = [
        F.acos(F.try_divide(F.sin(F.radians(lat)), max_z)) for lat in lats
    ]
    meridian_normals = [
        Vector(-F.sin(F.radians(lon)), F.cos(F.radians(lon)), F.lit(0.0))
        for lon in lons
    ]
    return [
        *(
            F.pmod(vertex_angle + sign * offset, F.lit(2 * math.pi))
            for offset in vertex_offsets
            for sign in (-1, 1)
        ),
        *(
            F.pmod(F.atan2(-start.dot(normal), tangent.dot(normal)), F.lit(math.pi))
            for normal in meridian_normals
        ),
    ]


def angle_between(a: Vector, b: Vector) -> Column:
    """Return the angle in radians between two vectors of any length."""
    return F.atan2(a.cross(b).length(), a.dot(b))


def cross_track_km(position: Vector, pole: Vector) -> Column:
    """Return the signed cross-track distance from a unit vector to the great circle defined by ``pole``."""
    sine = F.try_divide(position.dot(pole), pole.length())
    return (
        F.asin(F.when(F.abs(sine) > 1, F.signum(sine)).otherwise(sine))
        * EARTH_RADIUS_KM
    )


def bearing_deg(a: Point, b: Point) -> Column:
    """Return the initial great-circle bearing from ``a`` to ``b``, clockwise from north, from -180 to 180."""
    lat_a = F.radians(a.lat)
    lat_b = F.radians(b.lat)
    dlon = F.radians(b.lon - a.lon)
    northward = F.cos(lat_a) * F.sin(lat_b) - F.sin(lat_a) * F.cos(lat_b) * F.cos(dlon)
    return F.degrees(F.atan2(F.cos(lat_b) * F.sin(dlon), northward))


def course_deg(position: Vector, velocity: Vector) -> Column:
    """Return the course over ground for ``velocity`` at ``position``, clockwise from north, from 0 to 360."""
    normal = position.cross(velocity)
    eastward = normal.z * position.length()
    northward = normal.cross(position).z
    return F.pmod(F.degrees(F.atan2(eastward, northward)), F.lit(360.0))


def turn_deg(from_heading: Column, to_heading: Column) -> Column:
    """Return the shortest signed turn between two headings, in the range [-180, 180)."""
    return F.pmod(to_heading - from_heading + 180, F.lit(360)) - 180
