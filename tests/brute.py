"""Plain Python / NumPy versions of the spatial definitions, for small inputs."""

from __future__ import annotations

import numpy as np

R = 6_371_000.0


def haversine(lat1, lon1, lat2, lon2):
    p1, p2 = np.radians(lat1), np.radians(lat2)
    h = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin((np.radians(lon2) - np.radians(lon1)) / 2) ** 2
    return 2 * R * np.arcsin(np.minimum(1.0, np.sqrt(h)))


def _on_segment(px, py, x1, y1, x2, y2) -> bool:
    cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
    return cross == 0 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2)


def _crosses(px, py, ring) -> bool:
    inside = False
    n = len(ring)
    for i in range(n):
        (x1, y1), (x2, y2) = ring[i], ring[(i + 1) % n]
        if (y1 > py) != (y2 > py) and px < (x2 - x1) * (py - y1) / (y2 - y1) + x1:
            inside = not inside
    return inside


def _on_ring(px, py, ring) -> bool:
    n = len(ring)
    return any(_on_segment(px, py, *ring[i], *ring[(i + 1) % n]) for i in range(n))


def contains(polygons, lon, lat) -> bool:
    for poly in polygons:
        outer, holes = poly[0], poly[1:]
        if _crosses(lon, lat, outer) and not _on_ring(lon, lat, outer):
            if all(not _crosses(lon, lat, h) and not _on_ring(lon, lat, h) for h in holes):
                return True
    return False


def dbscan(ids, lat, lon, eps, min_samples):
    """Labels and core flags by the definition, with a full distance matrix."""
    order = np.argsort(np.asarray(ids, dtype=object))
    ids = [ids[i] for i in order]
    lat, lon = np.asarray(lat)[order], np.asarray(lon)[order]
    d = haversine(lat[:, None], lon[:, None], lat[None, :], lon[None, :])
    near = d <= eps
    core = near.sum(axis=1) >= min_samples
    comp = [-1] * len(ids)
    for i in range(len(ids)):
        if not core[i] or comp[i] != -1:
            continue
        stack, comp[i] = [i], i
        while stack:
            j = stack.pop()
            for k in np.nonzero(near[j] & core)[0]:
                if comp[k] == -1:
                    comp[k] = i
                    stack.append(k)
    labels = {}
    for i in range(len(ids)):
        if core[i]:
            labels[ids[i]] = (ids[comp[i]], True)
        else:
            cores = np.nonzero(near[i] & core)[0]
            labels[ids[i]] = (ids[comp[cores.min()]], False) if len(cores) else ("-1", False)
    return labels


def silhouette(labels: dict, coords: dict):
    pts = [(p, l) for p, (l, _) in labels.items() if l != "-1"]
    if not pts:
        return None
    ids = [p for p, _ in pts]
    lab = np.array([l for _, l in pts], dtype=object)
    lat = np.array([coords[p][0] for p in ids])
    lon = np.array([coords[p][1] for p in ids])
    k = len(set(lab))
    n = len(ids)
    if k < 2 or n < 3 or k == n:
        return None
    d = haversine(lat[:, None], lon[:, None], lat[None, :], lon[None, :])
    s = np.zeros(n)
    uniq = sorted(set(lab))
    for i in range(n):
        own = lab == lab[i]
        size = own.sum()
        if size == 1:
            continue
        a = d[i, own].sum() / (size - 1)
        b = min(d[i, lab == c].mean() for c in uniq if c != lab[i])
        s[i] = 0.0 if a == b == 0 else (b - a) / max(a, b)
    return float(s.mean())
