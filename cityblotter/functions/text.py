"""Text normalisation used to compare free-text fields (addresses, call types, patrol codes)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _squeeze(c) -> Column:
    # Every run of white space (any Unicode space) becomes one blank, then ends are trimmed.
    return F.trim(F.regexp_replace(_col(c), r"(?U)\s+", " "))


def normalize_text(c) -> Column:
    """Trim, collapse inner white space to one space and upper-case (addresses)."""
    return F.upper(_squeeze(c))


def canonical_lower(c) -> Column:
    """Trim, collapse inner white space and lower-case (fire call types)."""
    return F.lower(_squeeze(c))


def upper_or_null(c) -> Column:
    """Trim and upper-case; empty text becomes NULL (patrol codes, categories)."""
    u = F.upper(F.trim(_col(c)))
    return F.when(u != "", u)


def upper_trim(c) -> Column:
    """Trim and upper-case, keeping empty text as it is."""
    return F.upper(F.trim(_col(c)))
