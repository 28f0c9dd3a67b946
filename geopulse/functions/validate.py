"""Explicit shape checks for text fields of delivered files.

Every pattern is anchored with ``\\A`` and ``\\z``: Java's ``$`` would also
match before a trailing line terminator and let ``"12\\r"`` pass as a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optionally signed integer.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# Optionally signed decimal: digits with at most one dot, at least one digit.
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Wall-clock time written as yyyy-MM-dd HH:mm:ss.
DATETIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def is_integer_text(field) -> Column:
    """Optionally signed integer text (NULL for NULL input)."""
    return _c(field).rlike(INTEGER_PATTERN)


def is_decimal_text(field) -> Column:
    """Optionally signed decimal text with digits and at most one dot."""
    return _c(field).rlike(DECIMAL_PATTERN)


def parse_wall_clock(field) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as ``timestamp_ntz``; NULL unless a real calendar time.

    The shape check rejects a bare year or a missing time that ``try_cast``
    would otherwise accept; ``try_cast`` then rejects impossible dates such as
    February 30.
    """
    field = _c(field)
    return F.when(field.rlike(DATETIME_PATTERN), field.try_cast("timestamp_ntz"))


def parse_int(field) -> Column:
    """Integer text as INT; NULL unless the text is an integer that fits."""
    field = _c(field)
    return F.when(is_integer_text(field), field.try_cast("int"))


def parse_long(field) -> Column:
    """Integer text as BIGINT; NULL unless the text is an integer that fits."""
    field = _c(field)
    return F.when(is_integer_text(field), field.try_cast("long"))


def parse_decimal(field) -> Column:
    """Decimal text as DOUBLE; NULL unless the text has the decimal shape."""
    field = _c(field)
    return F.when(is_decimal_text(field), field.try_cast("double"))


def empty_to_null(field) -> Column:
    """NULL for a missing or empty field, the text unchanged otherwise."""
    field = _c(field)
    return F.when(field != "", field)
