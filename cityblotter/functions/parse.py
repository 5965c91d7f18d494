"""Parsing of landed text fields into typed values.

The landed feeds carry every field as text. These rules decide which text is a value:

* a time parses only from ISO text ``YYYY-MM-DD[T or space]HH:MM:SS[.fraction]`` that names a real
  zone-less time; anything else (empty, ``N/A``, US style, ``2023-02-30``) is NULL;
* a coordinate parses to ``decimal(25,20)`` from plain or exponent decimal text (``47.6``, ``0E-9``);
  ``NaN``, malformed or out-of-range text is NULL.

All checks are JVM-side expressions (regex guard + ``try_cast``), so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cityblotter.schemas import COORD

ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c) -> Column:
    """ISO zone-less text to ``timestamp_ntz``; impossible dates and other layouts give NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_TIMESTAMP), c.try_cast("timestamp_ntz"))


def is_number_text(c) -> Column:
    """True when the text is a plain or exponent decimal number (surrounding spaces ignored)."""
    c = _col(c)
    return F.coalesce(c.rlike(DECIMAL_TEXT), F.lit(False))


def parse_coordinate(c) -> Column:
    """Decimal text to ``decimal(25,20)``; NaN, malformed or more than five integer digits give NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), F.trim(c).try_cast(COORD))


def blank(c) -> Column:
    """True when the text is NULL or empty after trimming spaces."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == "")
