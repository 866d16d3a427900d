"""Readers of the landed inputs and writers of the stored tables."""

from chargegrid.sources.tables import RawTables
from chargegrid.sources.store import Store

__all__ = ["RawTables", "Store"]
