"""A global grid of approximately square cells, used as equi-join keys for nearby positions."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import EARTH_RADIUS_KM, Point


@dataclass(frozen=True)
class SurfaceGrid:
    """A spatial grid of latitude rings ``cell_km`` high, each divided into as many sectors of that width as fit."""

    cell_km: float

    def cell(self, point: Point) -> list[Column]:
        """Return the ``ring`` and ``sector`` of the cell containing ``point``."""
        ring = self._ring(point.lat)
        return [
            ring.alias("ring"),
            F.pmod(self._sector(ring, point.lon), self._sectors(ring)).alias("sector"),
        ]

    def with_cells_near(
        self, df: DataFrame, point: Point, radius_km: float
    ) -> DataFrame:
        """Explode each row into one per cell (``ring``, ``sector``) that may be within ``radius_km`` of ``point``."""
        radius_rad = min(radius_km / EARTH_RADIUS_KM + 1e-9, math.pi)
        ring = F.col("ring")
        radius_deg = math.degrees(radius_rad)
        excludes_pole = F.abs(point.lat) + radius_deg < 90
        lon_delta = F.when(
            excludes_pole,
            F.degrees(F.asin(math.sin(radius_rad) / F.cos(F.radians(point.lat)))),
        ).otherwise(180)
        first_sector = self._sector(ring, point.lon - lon_delta)
        last_sector = F.least(
            self._sector(ring, point.lon + lon_delta),
            first_sector + self._sectors(ring) - 1,
        )
        rings = F.sequence(
            self._ring(point.lat - radius_deg), self._ring(point.lat + radius_deg)
        )
        return (
            df.withColumn("ring", F.explode(rings))
            .withColumn("sector", F.explode(F.sequence(first_sector, last_sector)))
            .withColumn("sector", F.pmod("sector", self._sectors(ring)))
        )

    @property
    def _degrees(self) -> float:
        return math.degrees(self.cell_km / EARTH_RADIUS_KM)

    def _ring(self, latitude: Column) -> Column:
        return F.floor(latitude / self._degrees)

    def _sectors(self, ring: Column) -> Column:
        return F.greatest(
            F.floor(
                F.cos(F.radians((ring + 0.5) * self._degrees)) * 360 / self._degrees
            ),
            F.lit(1),
        )

    def _sector(self, ring: Column, longitude: Column) -> Column:
        return F.floor((longitude + 180) / 360 * self._sectors(ring))
