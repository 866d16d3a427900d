"""Great-circle distance and the cell keys that turn radius searches into equi-joins.

Spark has no spatial index, and a bare distance predicate plans as a nested
loop. Instead every point gets a cell key, and a query point lists the few
cells that can hold a point within the search radius; an equi-join on the
key then brings only nearby candidates together, and the exact haversine
test runs on those.

Cells are latitude bands as tall as the radius, cut into longitude cells at
least as wide as the widest longitude gap a pair within the radius can have
in that band and its two neighbours. The scheme needs no statistics of the
data, wraps around the antimeridian and degrades to one cell near the poles.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres, as used for haversine distances.
EARTH_RADIUS_M = 6_371_000.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _turned(lon: Column | str) -> Column:
    """The same longitude between -180 and 180 degrees."""
    x = _col(lon)
    return F.when(F.abs(x) <= 180.0, x).otherwise(F.pmod(x + F.lit(180.0), F.lit(360.0)) - F.lit(180.0))


def haversine_m(lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str) -> Column:
    """Great-circle distance in metres between points given in degrees."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    half_dphi = (p2 - p1) / 2
    half_dlmb = (F.radians(_col(lon2)) - F.radians(_col(lon1))) / 2
    h = F.sin(half_dphi) * F.sin(half_dphi) + F.cos(p1) * F.cos(p2) * F.sin(half_dlmb) * F.sin(half_dlmb)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


class CellGrid:
    """Cell keys for radius searches of ``radius_m`` metres."""

    def __init__(self, radius_m: float):
        if radius_m <= 0:
            raise ValueError("radius_m must be positive")
        self.radius_m = float(radius_m)
        self.band_deg = min(180.0, math.degrees(self.radius_m / EARTH_RADIUS_M))
        self.n_bands = max(1, math.ceil(180.0 / self.band_deg))
        self.half_chord = math.sin(min(math.pi / 2, self.radius_m / (2 * EARTH_RADIUS_M)))

    def band(self, lat: Column | str) -> Column:
        # Clamped first: an impossible latitude is no band of its own, and no overflow.
        inside = F.least(F.greatest(_col(lat), F.lit(-90.0)), F.lit(90.0))
        b = F.floor((inside + F.lit(90.0)) / F.lit(self.band_deg)).cast("int")
        return F.least(b, F.lit(self.n_bands - 1))

    def _reach_deg(self, band: Column) -> Column:
        """Widest longitude gap of a pair within the radius, band +/- 1."""
        lo = F.greatest(F.lit(-90.0), F.lit(-90.0) + (band - 1) * F.lit(self.band_deg))
        hi = F.least(F.lit(90.0), F.lit(-90.0) + (band + 2) * F.lit(self.band_deg))
        phi = F.radians(F.greatest(F.abs(lo), F.abs(hi)))
        s = F.lit(self.half_chord) / F.cos(phi)
        return F.when(s >= 1.0, F.lit(180.0)).otherwise(F.degrees(2 * F.asin(s)))

    def _n_cells(self, band: Column) -> Column:
        return F.greatest(F.lit(1), F.floor(F.lit(360.0) / self._reach_deg(band)).cast("int"))

    def cell(self, band: Column, lon: Column | str) -> Column:
        n = self._n_cells(band)
        width = F.lit(360.0) / n
        return F.pmod(F.floor((_turned(lon) + F.lit(180.0)) / width).cast("int"), n)

    def key(self, lat: Column | str, lon: Column | str) -> Column:
        """``struct(band, cell)`` of a point."""
        b = self.band(lat)
        return F.struct(b.alias("band"), self.cell(b, lon).alias("cell"))

    def neighbour_keys(self, lat: Column | str, lon: Column | str) -> Column:
        """Keys of every cell that may hold a point within the radius."""
        b = self.band(lat)
        reach = self._reach_deg(b)
        lon_c = _turned(lon)
        bands = F.sequence(
            F.greatest(b - 1, F.lit(0)), F.least(b + 1, F.lit(self.n_bands - 1))
        )

        def cells_in(bb: Column) -> Column:
            n = self._n_cells(bb)
            width = F.lit(360.0) / n
            lo = F.floor((lon_c - reach + F.lit(180.0)) / width).cast("int")
            hi = F.floor((lon_c + reach + F.lit(180.0)) / width).cast("int")
            span = F.when(hi - lo + 1 >= n, F.sequence(F.lit(0), n - 1)).otherwise(
                F.transform(F.sequence(lo, hi), lambda c: F.pmod(c, n))
            )
            return F.transform(span, lambda c: F.struct(bb.alias("band"), c.alias("cell")))

        return F.array_distinct(F.flatten(F.transform(bands, cells_in)))
