"""Surrogate keys.

``stable_key`` derives a 64-bit id from a natural key, so every table computes the same id for the same
entity without a lookup join, and a re-run over the same input produces the same ids. Each part is encoded
as ``<length>:<text>`` (``~`` for NULL) before hashing, so ``('ab','c')`` and ``('a','bc')`` and NULL
positions never collide by construction; only a 64-bit hash collision can, and the star build checks
uniqueness before it writes.

``legacy_name_hash`` reproduces the old 32-bit neighborhood id: Murmur3 (seed 42) of the district and
neighborhood names joined with no separator, 42 when either is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _encode(c) -> Column:
    c = (F.col(c) if isinstance(c, str) else c).cast("string")
    return F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), c), F.lit("~"))


def stable_key(*parts) -> Column:
    """64-bit id from the encoded natural key parts."""
    return F.xxhash64(F.concat_ws("|", *[_encode(p) for p in parts]))


def legacy_name_hash(district, neighborhood) -> Column:
    """32-bit Murmur3 of ``district || neighborhood`` with seed 42 (Spark's ``hash``)."""
    d = F.col(district) if isinstance(district, str) else district
    n = F.col(neighborhood) if isinstance(neighborhood, str) else neighborhood
    return F.hash(F.concat(d, n))
