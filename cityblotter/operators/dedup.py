"""Keep one row per key.

The survivor is the smallest row in a fixed column order, NULLs last, picked with ``min(struct(...))``. Partial aggregation runs before the shuffle, so a key that holds a third of all rows
is reduced to one row per map task instead of landing whole in one reducer (a ``row_number`` window would
sort the hot key in a single task). All NULL keys count as one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedup_by_key(df: DataFrame, keys: list[str], order: list[str] | None = None) -> DataFrame:
    """One row per distinct ``keys``; all columns of a survivor come from the same input row."""
    cols = df.columns
    order = list(order or [])
    rest = [c for c in cols if c not in keys and c not in order]
    ranked = order + rest
    # A struct orders NULL first, so a flag before each column moves it last.
    packed = F.struct(*[part for i, c in enumerate(ranked)
                        for part in (F.col(f"`{c}`").isNull().alias(f"missing{i}"), F.col(f"`{c}`").alias(f"c{i}"))])
    agg = df.groupBy(*keys).agg(F.min(packed).alias("_r"))
    return agg.select(*[F.col(f"`{k}`") if k in keys else F.col("_r")[f"c{ranked.index(k)}"].alias(k) for k in cols])
