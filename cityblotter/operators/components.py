"""Connected components of an edge table, in a logarithmic number of rounds and without a limit on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityblotter.session import materialize


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    """``edges`` with ``m``, the smallest of ``u`` and its neighbours.

    The minimum combines before the shuffle and the join is an ordinary equi-join, so adaptive execution can
    split a node that has very many neighbours.
    """
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(smallest.withColumn("m", F.least("m", "u")), "u")


def _fingerprint(edges: DataFrame) -> tuple:
    low = F.xxhash64("u", "v").bitwiseAND(0xFFFFFFFF)
    row = edges.agg(F.count("*").alias("n"), F.sum(low).alias("s")).first()
    return row["n"], row["s"]


def connected_components(spark: SparkSession, edges: DataFrame, left: str | Column = "u",
                         right: str | Column = "v") -> DataFrame:
    """One row (``node``, ``component``) per node that has an edge; ``component`` is the smallest node reachable.

    Alternates two steps until the edges no longer change: every node hands its larger neighbours to its
    smallest neighbour, then every node hands its smaller neighbours to the smallest of them. Paths shorten
    geometrically, so a chain of a million nodes takes tens of rounds, not a million. Each round is written to
    the shared checkpoint folder. Self-edges, repeated edges and edges with a NULL end add nothing.
    """
    a, b = (F.col(x) if isinstance(x, str) else x for x in (left, right))
    edges = edges.select(a.alias("u"), b.alias("v")).filter("u <> v")
    edges = materialize(spark, edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(),
                        "component-edges")
    before = _fingerprint(edges)
    while before[0]:
        both = edges.union(edges.select("v", "u"))
        large = _smallest_neighbour(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        starred = _smallest_neighbour(large)
        small = starred.select("u", F.col("m").alias("v")).union(
            starred.filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")))
        edges = materialize(spark, small.distinct(), "component-edges")
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
