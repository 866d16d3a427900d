"""Mean distances from places to whole clusters, without going through all pairs.

Seen from afar, the distances to the sites of a cell add up like those to a
few weighted nodes (Fong and Darve, 2009: interpolation at Chebyshev nodes).
So a place is compared site by site with the cells around it only, and by
nodes with ever larger cells farther away. Cells are near enough to be taken
site by site up to where the interpolation is good to nine digits or more.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargegrid.functions.geo import EARTH_RADIUS_M

#: Nodes of a cell in each direction.
NODES = 7
#: A cell is far away from this many times half its width on.
FAR = 4.0
#: Sites of the smallest cells, about, as long as there are not more than ``MAX_CELLS`` of these.
CELL_SITES = 200
MAX_CELLS = 20_000
MAX_LEVEL = 21
#: Blocks of 8 x 8 cells are worked on together.
BLOCK_LEVELS = 3
#: Distances held at once.
CHUNK = 1 << 16


def cell_width(level: int) -> float:
    """Width of a level's cells in degrees; each has 2 x 2 cells of the next level."""
    return 180.0 / 2**level


def on_map(lat: str, lon: str) -> list[Column]:
    """Coordinates of the same places, with those beyond 90 and 180 degrees brought back."""
    up, along = F.radians(lat), F.radians(lon)
    inside = (F.abs(F.col(lat)) <= 90) & (F.abs(F.col(lon)) <= 180)
    turned = F.degrees(F.atan2(F.cos(up) * F.sin(along), F.cos(up) * F.cos(along)))
    return [F.when(inside, F.col(lat)).otherwise(F.degrees(F.asin(F.sin(up)))).alias(lat), F.when(inside, F.col(lon)).otherwise(turned).alias(lon)]


def row_and_column(level: int) -> tuple[Column, Column]:
    """Place of the cell that holds ``lat`` and ``lon``."""
    width = cell_width(level)
    row = F.least(F.floor((F.col("lat") + 90.0) / width), F.lit(2**level - 1))
    return row.cast("long"), F.floor((F.col("lon") + 180.0) / width).cast("long")


def cell_level(sites: DataFrame, cell_sites: int = CELL_SITES) -> int:
    """The level whose cells have about ``cell_sites`` of the ``sites``, or the finest with few enough cells."""
    levels = range(1, MAX_LEVEL + 1)
    cells = [F.approx_count_distinct(F.struct(*row_and_column(level))).alias(str(level)) for level in levels]
    counts = sites.agg(F.count(F.lit(1)).alias("sites"), *cells).first()
    level = 1
    while level < MAX_LEVEL and counts["sites"] > cell_sites * counts[str(level)] and counts[str(level + 1)] <= MAX_CELLS:
        level += 1
    return level


def cell_moments(sites: DataFrame, level: int) -> DataFrame:
    """Chebyshev moments of the ``weight`` in each cell of a cluster.

    ``sites`` have ``key``, a number for cluster and cell, ``label``, ``lat``, ``lon`` and ``weight``.
    """
    row, column = row_and_column(level)
    width = cell_width(level)

    def angle(degrees: Column, at: Column) -> Column:
        return F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), 2 * (degrees / width - at) - 1)))

    placed = sites.select("key", "label", "weight", row.alias("row"), column.alias("column"), "lat", "lon").select(
        "key", "label", "weight", "row", "column",
        angle(F.col("lat") + 90.0, F.col("row")).alias("up"), angle(F.col("lon") + 180.0, F.col("column")).alias("along"),
    )
    waves = [F.cos(k * F.col(name)).alias(f"{name}_{k}") for name in ("up", "along") for k in range(NODES)]
    waves = placed.select("key", "label", "weight", "row", "column", *waves)
    sums = [F.sum(F.col("weight") * F.col(f"up_{k}") * F.col(f"along_{m}")) for k in range(NODES) for m in range(NODES)]
    return waves.groupBy("key", "label", "row", "column").agg(F.array(*sums).alias("moments"))


_ANGLES = (np.arange(NODES) + 0.5) * np.pi / NODES
_PLACES = np.cos(_ANGLES)


def _shares(at: np.ndarray) -> np.ndarray:
    """Share of each node in a value at places ``at`` between -1 and 1."""
    k = np.arange(1, NODES)
    waves = np.cos(np.arccos(np.clip(at, -1, 1))[:, None] * k)
    return (1 + 2 * waves @ np.cos(np.outer(k, _ANGLES))) / NODES


#: Shares of a cell's nodes in those of its lower and upper half.
_HALVES = np.stack([_shares((_PLACES - 1) / 2), _shares((_PLACES + 1) / 2)])


def _on_sphere(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    lat, lon = np.radians(lat), np.radians(lon)
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])


def _squared_chords(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    total = np.subtract.outer(a[0], b[0]) ** 2
    for k in (1, 2):
        step = np.subtract.outer(a[k], b[k])
        total += np.multiply(step, step, out=step)
    return total


def _arcs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Angles between all places ``a`` and ``b`` on the sphere."""
    half = _squared_chords(a, b)
    np.sqrt(half, out=half)
    half *= 0.5
    return 2 * np.arcsin(np.minimum(half, 1.0, out=half), out=half)


def _add_sums(total: np.ndarray, a: np.ndarray, b: np.ndarray, weight: np.ndarray, column: np.ndarray) -> None:
    """Add the weighted angles from each place ``a`` to the places ``b`` to the ``column`` of each of these, in ascending order."""
    step = max(1, CHUNK // max(1, a.shape[1]))
    for first in range(0, b.shape[1], step):
        own = column[first : first + step]
        new = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        arcs = _arcs(a, b[:, first : first + step])
        arcs *= weight[first : first + step]
        total[:, own[new]] += np.add.reduceat(arcs, new, axis=1)


def _ranges(first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All numbers from each ``first`` up to its ``end``."""
    n = end - first
    return np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())


def _alike(values: np.ndarray, by: np.ndarray) -> list[np.ndarray]:
    """``values`` in groups of those with equal ``by``."""
    order = np.argsort(by, kind="stable")
    return np.split(values[order], np.flatnonzero(np.diff(by[order])) + 1)


@dataclass
class _Cells:
    """Cells of one level, those of a cluster and of a larger cell side by side."""

    width: float
    row: np.ndarray
    column: np.ndarray
    weights: np.ndarray
    middle: np.ndarray
    cluster: np.ndarray
    #: Cells of the next level: those of cell ``i`` are ``parts[i]`` to ``parts[i + 1]``.
    parts: np.ndarray | None

    def nodes(self, cells: np.ndarray) -> np.ndarray:
        """Where the nodes of ``cells`` are on the sphere."""
        lat = (self.row[cells, None] + (_PLACES + 1) / 2) * self.width - 90
        lon = (self.column[cells, None] + (_PLACES + 1) / 2) * self.width - 180
        lat, lon = np.broadcast_arrays(lat[:, :, None], lon[:, None, :])
        return _on_sphere(lat.ravel(), lon.ravel())


class ClusterCells:
    """Clusters as cells of all sizes. Tasks get it whole: it has some ``MAX_CELLS`` cells, however many sites there are."""

    def __init__(self, cells: pd.DataFrame, level: int):
        row, column = cells["row"].to_numpy(np.int64), cells["column"].to_numpy(np.int64)
        names, cluster = np.unique(cells["label"].to_numpy(dtype=str), return_inverse=True)
        place = np.zeros(len(cells), dtype=np.int64)
        for bit in range(level + 2):
            place |= ((row >> bit) & 1) << (2 * bit + 1) | ((column >> bit) & 1) << (2 * bit)
        order = np.lexsort([place, cluster])
        row, column, cluster, place = row[order], column[order], cluster[order], place[order]
        moments = np.stack(cells["moments"].to_numpy())[order].reshape(-1, NODES, NODES)
        to_nodes = 2 * np.cos(np.outer(_ANGLES, np.arange(NODES))) / NODES
        to_nodes[:, 0] /= 2
        weights = to_nodes @ moments @ to_nodes.T
        self.keys = cells["key"].to_numpy(np.int64)[order]
        self.by_key = np.argsort(self.keys)
        self.place = place
        self.size = np.bincount(cluster, moments[:, 0, 0], len(names))
        self.levels: list[_Cells] = []
        parts, owner = None, cluster
        for at in range(level, -1, -1):
            width = cell_width(at)
            middle = _on_sphere((row + 0.5) * width - 90, (column + 0.5) * width - 180)
            self.levels.append(_Cells(width, row, column, weights, middle, owner, parts))
            if at:
                new = np.append(True, (owner[1:] != owner[:-1]) | (place[1:] >> 2 != place[:-1] >> 2))
                first = np.flatnonzero(new)
                up, along = _HALVES[row & 1], _HALVES[column & 1]
                weights = np.add.reduceat(up.transpose(0, 2, 1) @ weights @ along, first)
                parts = np.append(first, len(new))
                row, column, place, owner = row[first] >> 1, column[first] >> 1, place[first] >> 2, owner[first]
        self.levels.reverse()
        self.top = np.searchsorted(owner, np.arange(len(names) + 1))
        # No site's mean distance to a cluster differs from its distance to the cluster's centre by more than ``spread``.
        leaves, amount = self.levels[-1], moments[:, 0, 0]
        centre = np.stack([np.bincount(cluster, amount * x, len(names)) for x in leaves.middle])
        length = np.sqrt((centre**2).sum(axis=0))
        first = leaves.middle[:, np.searchsorted(cluster, np.arange(len(names)))]
        self.centre = np.where(length > 1e-9 * self.size, centre / np.maximum(length, 1e-300), first)
        self.reach = np.radians(leaves.width) * 0.7072
        own = self.centre[:, cluster]
        away = 2 * np.arcsin(np.minimum(1, np.sqrt(((leaves.middle - own) ** 2).sum(axis=0)) / 2))
        self.spread = np.bincount(cluster, amount * (away + self.reach), len(names)) / self.size

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Numbers of the smallest cells with these ``keys``."""
        return self.by_key[np.searchsorted(self.keys, keys, sorter=self.by_key)]

    def wanted(self, cells: np.ndarray, slack: float = 0.0) -> np.ndarray:
        """Clusters of ``cells`` that lie in one place, and all that may be the nearest other one of a site there."""
        own = self.levels[-1].cluster[cells]
        away = _arcs(self.levels[-1].middle[:, cells[:1]], self.centre)[0]
        least, most = away - self.spread - self.reach, away + self.spread + self.reach
        # The nearest cluster may be the site's own: then the second one counts.
        limit = np.partition(most, 1)[1] if len(most) > 1 else np.inf
        return np.union1d(own, np.flatnonzero(least <= limit + 1e-12 + slack))

    def split(self, cell: int, clusters: np.ndarray) -> tuple[list[tuple[_Cells, np.ndarray]], np.ndarray]:
        """The cells of ``clusters`` as seen from ``cell``: far ones of each level, and the smallest ones that are near."""
        middle = self.levels[-1].middle[:, [cell]]
        near = _ranges(self.top[clusters], self.top[clusters + 1])
        far = []
        for level in self.levels:
            limit = FAR * np.radians(level.width) / 2 + self.reach
            if limit < 1:
                chords = _squared_chords(middle, level.middle[:, near])[0]
                # Distances have a kink on the other side of the earth, too.
                there = (chords > limit**2) & (chords < 4 - limit**2)
                if there.any():
                    far.append((level, near[there]))
                    near = near[~there]
            if level.parts is not None:
                near = _ranges(level.parts[near], level.parts[near + 1])
        return far, near

    def near_cells(self, keys: np.ndarray) -> np.ndarray:
        """Keys of all cells whose sites are needed one by one for those in the cells with these ``keys``."""
        if len(self.size) < 2:  # there is no silhouette
            return keys[:0]
        cells = self.find(keys)
        near = [self.split(own[0], self.wanted(own, slack=1e-9))[1] for own in _alike(cells, self.place[cells])]
        return self.keys[np.unique(np.concatenate(near))]

    def distances(self, cell: int, clusters: np.ndarray, lat: np.ndarray, lon: np.ndarray, sites: dict) -> np.ndarray:
        """Sums of the distances from places in ``cell`` to all points of each of ``clusters``, as angles.

        ``sites`` has places and weights of the sites of each near cell.
        """
        places = _on_sphere(lat, lon)
        far, near = self.split(cell, clusters)
        own = self.levels[-1]
        few = len(lat) <= NODES**2
        seen_from = places if few else own.nodes(np.array([cell]))
        total = np.zeros((seen_from.shape[1], len(clusters)))
        for level, cells in far:
            column = np.repeat(np.searchsorted(clusters, level.cluster[cells]), NODES**2)
            _add_sums(total, seen_from, level.nodes(cells), level.weights[cells].ravel(), column)
        if not few:
            up = _shares(2 * ((lat + 90) / own.width - own.row[cell]) - 1)
            along = _shares(2 * ((lon + 180) / own.width - own.column[cell]) - 1)
            total = (up[:, :, None] * along[:, None, :]).reshape(len(lat), -1) @ total
        if len(near):
            held = [sites[k] for k in near]
            column = np.repeat(np.searchsorted(clusters, own.cluster[near]), [len(weight) for _, weight in held])
            _add_sums(total, places, np.concatenate([x for x, _ in held], axis=1), np.concatenate([w for _, w in held]), column)
        return total

    def silhouettes(self, places: pd.DataFrame, sites: pd.DataFrame) -> np.ndarray:
        """Silhouette of each of ``places`` (``key``, ``lat``, ``lon``).

        ``sites`` (``key``, ``s_lat``, ``s_lon``, ``weight``) are those of all near cells.
        """
        out = np.zeros(len(places))
        if len(self.size) < 2:
            return out
        sites = sites.sort_values("key", kind="stable")
        keys, first = np.unique(sites["key"].to_numpy(), return_index=True)
        where, weight = _on_sphere(sites["s_lat"].to_numpy(), sites["s_lon"].to_numpy()), sites["weight"].to_numpy(float)
        ends = np.append(first, len(sites))
        held = {k: (where[:, a:b], weight[a:b]) for k, a, b in zip(self.find(keys), ends[:-1], ends[1:], strict=True)}
        cells, lat, lon = self.find(places["key"].to_numpy()), places["lat"].to_numpy(), places["lon"].to_numpy()
        for rows in _alike(np.arange(len(places)), self.place[cells]):
            clusters = self.wanted(np.unique(cells[rows]))
            sums = self.distances(cells[rows[0]], clusters, lat[rows], lon[rows], held)
            own = np.searchsorted(clusters, self.levels[-1].cluster[cells[rows]])
            n, at = np.round(self.size[clusters]), np.arange(len(rows))
            a = sums[at, own] / np.maximum(n[own] - 1, 1)
            means = sums / n
            means[at, own] = np.inf
            b = means.min(axis=1)
            largest = np.maximum(a, b)
            out[rows] = np.divide(b - a, largest, out=np.zeros(len(rows)), where=(largest > 0) & (n[own] > 1))
        return out
