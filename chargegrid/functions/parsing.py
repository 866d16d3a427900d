"""Parsers for the raw feeds' text columns: districts, codes, points, times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# First whole-word postcode of the city: five digits starting with 75.
# (?U) makes word boundaries Unicode-aware, so an accented letter glued to
# the digits hides them, as in Python's ``re``.
POSTCODE_PATTERN = r"(?U)\b(75\d{3})\b"

# Commune codes of the 20 districts: 751 followed by 01 to 20.
DISTRICT_CODE_PATTERN = r"^751(0[1-9]|1[0-9]|20)\z"

# A date and time with its offset, as the status logs write it.
INSTANT_PATTERN = r"^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}([.]\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)\s*\z"

# Characters that may surround a value in the feeds.
WHITE_SPACE = " \t\n\r\x0b\x0c\xa0"

DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _district_in_range(two_digits: Column) -> Column:
    n = two_digits.try_cast(T.IntegerType())
    return F.when(n.between(1, 20), n)


def district_from_address(address: Column | str) -> Column:
    """District number from a free-text address.

    Only the first whole-word ``75ddd`` token counts; its last two digits give
    the district when they are 1 to 20, so ``75116`` is 16 and ``75508`` is 8.
    A bad first token gives NULL even when a good one follows.
    """
    token = F.regexp_extract(_col(address), POSTCODE_PATTERN, 1)
    return _district_in_range(F.when(token != "", F.substring(token, 4, 2)))


def district_from_code(code: Column | str) -> Column:
    """District number from a commune code, accepting ``75112.0``."""
    head = F.substring_index(_col(code), ".", 1)
    return F.when(head.rlike(r"^751[0-9]{2}\z"),_district_in_range(F.substring(head, 4, 2)))


def district_from_iris(iris: Column | str) -> Column:
    """District number from the first five characters of an IRIS code."""
    commune = F.substring(_col(iris), 1, 5)
    return F.when(commune.rlike(DISTRICT_CODE_PATTERN), F.substring(commune, 4, 2).cast("int"))


def commune_code(district: Column | str) -> Column:
    """Commune code of a district: ``751`` and the district on two digits."""
    d = _col(district)
    return F.when(d.isNotNull(), F.concat(F.lit("751"), F.lpad(d.cast("string"), 2, "0")))


def _number(text: Column) -> Column:
    """A number in decimal text; words such as ``Infinity`` and suffixes such as ``48.8d`` are NULL."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast(T.DoubleType()))


def parse_lat_lon(text: Column | str) -> tuple[Column, Column]:
    """``"lat, lon"`` split at the first comma; unreadable parts are NULL."""
    parts = F.split(_col(text), ",", 2)
    return _number(F.get(parts, 0)), _number(F.get(parts, 1))


def parse_lon_lat_bracketed(text: Column | str) -> tuple[Column, Column]:
    """``"[lon, lat]"`` (longitude first) into (lat, lon)."""
    parts = F.split(F.translate(_col(text), "[] ", ""), ",", 2)
    return _number(F.get(parts, 1)), _number(F.get(parts, 0))


def parse_instant(text: Column | str) -> Column:
    """An ISO 8601 time with offset or ``Z`` as an instant; NULL if unreadable.

    Text without a date or an offset is unreadable: its instant would depend
    on the day of the run or on the session's time zone.
    """
    return F.when(_col(text).rlike(INSTANT_PATTERN), _col(text).try_cast(T.TimestampType()))


def point_id_from_log_id(log_id: Column | str) -> Column:
    """Roaming point id from the city log's id: the ``*`` separators removed."""
    return F.replace(_col(log_id), F.lit("*"), F.lit(""))
