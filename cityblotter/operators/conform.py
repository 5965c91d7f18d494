"""Row repair and schema conformance."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cityblotter.functions.parse import is_number_text


def bind_by_position(df: DataFrame, names: list[str]) -> DataFrame:
    """Name the first ``len(names)`` columns by position (a headered file whose header may be wrong).

    Missing trailing columns become NULL text, extra columns are dropped, like a CSV bound to a schema.
    """
    cols = df.columns
    out = []
    for i, name in enumerate(names):
        out.append(F.col(f"`{cols[i]}`").alias(name) if i < len(cols) else F.lit(None).cast("string").alias(name))
    return df.select(*out)


def bind_by_name(df: DataFrame, names: list[str]) -> DataFrame:
    """The named columns in this order; a missing one becomes NULL text, others are dropped."""
    return df.select(*[F.col(f"`{n}`") if n in df.columns else F.lit(None).cast("string").alias(n) for n in names])


def shifted_row_flag(last_field: str) -> Column:
    """A row is in the shifted layout when its last field holds a number (the latitude) instead of a time."""
    return F.col(last_field).isNotNull() & is_number_text(F.col(last_field))


def repair_shifted_columns(df: DataFrame, first: str, last: str, flag: str | None = None) -> DataFrame:
    """Undo the shifted layout over the span ``first..last`` (inclusive, by column name).

    In a shifted row the value that belongs in ``last`` sits in ``first``, and every other column of the span
    holds its right-hand neighbour's value. Shifted rows are detected by ``shifted_row_flag(last)``; a shifted
    row whose last field is NULL cannot be told apart and passes unchanged. One ``select``, no UDF.
    """
    cols = df.columns
    if first not in cols or last not in cols:
        raise ValueError(f"columns {first!r} and {last!r} must both be present to repair shifted rows")
    i0, i1 = cols.index(first), cols.index(last)
    if i1 <= i0:
        raise ValueError("the repaired span must run left to right")
    shifted = shifted_row_flag(last)
    out = []
    for i, name in enumerate(cols):
        c = F.col(f"`{name}`")
        if i0 <= i < i1:
            out.append(F.when(shifted, F.col(f"`{cols[i + 1]}`")).otherwise(c).alias(name))
        elif i == i1:
            out.append(F.when(shifted, F.col(f"`{cols[i0]}`")).otherwise(c).alias(name))
        else:
            out.append(c)
    if flag:
        out.append(shifted.alias(flag))
    return df.select(*out)


def add_missing_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Add each schema column the frame lacks as a typed NULL; existing columns are kept as they are."""
    missing = {f.name: F.lit(None).cast(f.dataType) for f in schema.fields if f.name not in df.columns}
    return df.withColumns(missing) if missing else df


def project_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Keep the schema's columns in its order, casting each to its declared type."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def union_conformed(frames: list[DataFrame], schema: T.StructType) -> DataFrame:
    """UNION ALL of frames after each is conformed to ``schema``."""
    conformed = [project_to_schema(add_missing_columns(f, schema), schema) for f in frames]
    return reduce(DataFrame.unionByName, conformed)


def tag_source(df: DataFrame, column: str, value: str) -> DataFrame:
    return df.withColumn(column, F.lit(value))
