"""Categorical labels used by the dashboard and the projections."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# National occupation codes and the city's status labels they stand for.
STATUS_LABELS = {
    "occupe": "Occupé (en charge)",
    "libre": "Disponible",
    "inconnu": "Inconnu",
}

AVAILABLE = "Disponible"
OCCUPIED = "Occupé (en charge)"
UNKNOWN = "Inconnu"

# Power classes, upper bounds inclusive, in kW.
POWER_SLOW = "Lente (≤7 kW)"
POWER_NORMAL = "Normale (7-22 kW)"
POWER_FAST = "Rapide (>22 kW)"

# Projected EVs per charge point: below 15 green, below 35 amber, else red.
STRESS_GREEN_BELOW = 15.0
STRESS_AMBER_BELOW = 35.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalise_status(status: Column | str) -> Column:
    """Map the national occupation codes onto the city's labels (exact match)."""
    s = _col(status)
    expr = s
    for raw, label in STATUS_LABELS.items():
        expr = F.when(s == raw, F.lit(label)).otherwise(expr)
    return expr


def power_class(kw: Column | str) -> Column:
    """Slow (0, 7], normal (7, 22], fast (22, 999] kW; NULL otherwise."""
    p = _col(kw)
    return (
        F.when((p > 0) & (p <= 7), F.lit(POWER_SLOW))
        .when((p > 7) & (p <= 22), F.lit(POWER_NORMAL))
        .when((p > 22) & (p <= 999), F.lit(POWER_FAST))
    )


def stress_level(pressure: Column | str) -> Column:
    """``VERT`` below 15 EVs per point, ``AMBRE`` below 35, else ``ROUGE``."""
    p = _col(pressure)
    return (
        F.when(p < STRESS_GREEN_BELOW, F.lit("VERT"))
        .when(p < STRESS_AMBER_BELOW, F.lit("AMBRE"))
        .when(p.isNotNull(), F.lit("ROUGE"))
    )


def district_label(district: Column | str, long: bool = False) -> Column:
    """``1er``, ``2e`` ... ``20e``; with ``long``, followed by `` arr.``."""
    d = _col(district)
    short = F.when(d == 1, F.lit("1er")).otherwise(F.concat(d.cast("string"), F.lit("e")))
    return F.concat(short, F.lit(" arr.")) if long else short
