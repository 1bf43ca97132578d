"""Strict numeric parsing and casts that never raise on malformed input or return NaN."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nanvl, rint, when

from blotter.functions.text import strip

DECIMAL_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

_ANCHORED_NUMBER = rf"^{DECIMAL_NUMBER}\z"
_EXACT_INTEGER_LIMIT = 2.0**53


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Infinity times zero is NaN. Avoiding a conditional means an expensive ``number`` is evaluated only once.
    return nanvl(number + number * 0.0, lit(None))


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double, ignoring surrounding whitespace.

    A plain cast would also accept ``12D``, ``0x1p3``, ``NaN`` and ``inf``; this returns null for them.
    """
    stripped = strip(text)
    numeric_text = when(text.rlike(_ANCHORED_NUMBER), text).when(
        stripped.rlike(_ANCHORED_NUMBER), stripped
    )
    return finite(numeric_text.try_cast("double"))


def is_fractional(number: Column) -> Column:
    """Return whether a number has a fractional part; false for null."""
    return coalesce(number != rint(number), lit(False))


def whole_number(number: Column) -> Column:
    """Cast a double to bigint if it is an exact integer; return null otherwise. Fractions are never rounded."""
    return when(
        (number == rint(number)) & (F.abs(number) < _EXACT_INTEGER_LIMIT),
        number.try_cast("bigint"),
    )


def nearest_int(number: Column) -> Column:
    """Round to the nearest 32-bit integer, with ties away from zero; return null on overflow."""
    return F.round(number).try_cast("int")
