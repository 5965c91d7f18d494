"""Mixing of sources to target weights by weighted sampling without replacement (exponential keys)."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityblotter.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
MOST_EPOCHS = 3
_KEY, _ID, _TEXT, _EPOCHS = (f"__mixture_{name}" for name in ("key", "id", "text", "epochs"))


def source_targets(sizes: DataFrame) -> DataFrame:
    """``target`` words for each row (``source``, ``source_size``): its weight's share of all words, at most three epochs.

    Sources in code-point order, NULL last, weigh 1, 2, 3, 1, 2, 3 and so on. What a source can't take goes to the others
    by weight. Sorted by the share at which they fill up, the sources that do come first, so running sums settle it.
    """
    place = Window.orderBy(F.col("source").asc_nulls_last())
    by_fill = Window.orderBy(F.col("most") / F.col("weight"), "place")
    every, before = by_fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing), by_fill.rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = (sizes.withColumn("place", F.row_number().over(place))
              .withColumns({"weight": (F.col("place") - 1) % 3 + 1, "most": MOST_EPOCHS * F.col("source_size")}))
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0))
    weights = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    ranked = (ranked.withColumn("share", left / weights)
              .withColumn("full", F.col("most") <= F.col("share") * F.col("weight")))
    # Where the first source that doesn't fill up stands, the share is what all such sources get for each unit of weight.
    level = F.max(F.when(~F.col("full"), F.col("share"))).over(every)
    return ranked.select("source", "source_size", F.when(F.col("full"), F.col("most").cast("double"))
                         .otherwise(level * F.col("weight")).alias("target"))


def running_words(rows: DataFrame, fineness: float) -> DataFrame:
    """``rows`` with ``reached``, the words of their source up to and including them in the order of their keys.

    Keys are cut into ranges of which each holds about as many rows as there are ranges. Words are summed by range, the
    range sums are added up along each source, and only rows of one range are sorted together. Rows that tie in key and
    id get the same sum; ``together`` are their own words.
    """
    cut = F.floor(F.log("key") * fineness)
    rows = rows.withColumn("range", cut)
    up_to = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    base = (rows.groupBy("source", "range").agg(F.sum("size").alias("range_words"))
            .withColumn("base", F.coalesce(F.sum("range_words").over(up_to), F.lit(0)))
            .select(F.col("source").alias("s"), F.col("range").alias("r"), "base"))
    inside = Window.partitionBy("source", "range").orderBy("key", "doc_id")
    ties = Window.partitionBy("source", "range", "key", "doc_id")
    return (rows.withColumns({"inside": F.sum("size").over(inside), "together": F.sum("size").over(ties)})
            .join(base, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r")))
            .withColumn("reached", F.col("base") + F.col("inside")).drop("range", "inside", "s", "r", "base"))


def default_quality(text: Column, size: Column) -> Column:
    """Weight from 0.1 to 1: texts full of markup-like symbols come late."""
    return F.greatest(F.lit(0.1), 1 - F.regexp_count(text, F.lit(r"[#*$%&|<>]")) / F.greatest(size, F.lit(1)))


def mix_sources(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", quality: Column | None = None, seed: int = 7) -> DataFrame:
    """How often each document is taken so that every source comes close to its target number of words.

    A source first gives all of its documents as often as whole epochs fit its target. The rest comes from a weighted
    sample: each document draws an exponential key, divided by its quality weight, and documents are taken in the order
    of keys while they fit; the gap that remains is filled from later documents, until none is left that fits it.
    Returns one row per input row: ``doc_id``, ``text_key`` (a hash of the text), ``source``, ``size`` in words,
    ``source_size``, ``target`` and ``epochs``. Draws depend on id, text and ``seed`` only, so reruns agree and rows that
    repeat id and text are taken alike. NULL texts have no words; documents without words come with every epoch and
    with the first key reached. NULL is a source of its own. Other columns of ``docs`` are ignored.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    size = F.regexp_count(text, F.lit(WORD)).cast("long")
    draw = (F.shiftrightunsigned(F.xxhash64(F.col(id_column), text, F.lit(seed)), 11) + 0.5) / float(1 << 53)
    key = -F.log(draw) / (default_quality(text, size) if quality is None else quality)
    rows = materialize(spark, docs.select(F.col(id_column).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"),
                                          F.col(source_column).cast("string").alias("source"), size.alias("size"),
                                          key.alias("key")), "sampling-keys")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    targets = materialize(spark, source_targets(sizes.drop("rows")), "source-targets")
    fineness = math.sqrt(rows.count()) + 1
    named = targets.withColumnRenamed("source", "s")
    left = (rows.join(named, F.col("source").eqNullSafe(F.col("s"))).drop("s")
            .withColumn("whole", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
            .withColumn("gap", F.col("target") - F.col("whole") * F.col("source_size")))
    settled = []
    left = materialize(spark, running_words(left, fineness), "sampling-order")
    # Each pass takes at least the first documents of every source that has some left, so the passes end.
    while not settled or not left.isEmpty():
        fits = F.col("reached") <= F.col("gap")
        used = left.filter(fits).groupBy(F.col("source").alias("s")).agg(F.max("reached").alias("used"))
        settled.append(left.filter(fits).withColumn("extra", F.lit(1)))
        left = (left.filter(~fits).join(used, F.col("source").eqNullSafe(F.col("s")), "left").drop("s", "reached")
                .withColumn("gap", F.col("gap") - F.coalesce("used", F.lit(0))).drop("used"))
        settled.append(left.filter("together > gap").withColumn("extra", F.lit(0)))
        left = materialize(spark, running_words(left.filter("together <= gap").drop("together"), fineness), "sampling-order")
    columns = ["doc_id", "text_key", "source", "size", "source_size", "target", (F.col("whole") + F.col("extra")).alias("epochs")]
    return reduce(DataFrame.union, [part.select(*columns) for part in settled])


def take_mixture(spark: SparkSession, docs: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` as often as :func:`mix_sources` takes them, with their columns."""
    taken = materialize(spark, mix_sources(spark, docs, **settings).filter("epochs > 0")
                        .groupBy("doc_id", "text_key").agg(F.max("epochs").alias("epochs")), "mixture")
    keyed = docs.withColumn(_KEY, F.xxhash64(F.coalesce(F.col("text"), F.lit(""))))
    taken = taken.select(F.col("doc_id").alias(_ID), F.col("text_key").alias(_TEXT), F.col("epochs").alias(_EPOCHS))
    return (keyed.join(taken, F.col("doc_id").eqNullSafe(F.col(_ID)) & (F.col(_KEY) == F.col(_TEXT)))
            .withColumn(_EPOCHS, F.explode(F.sequence(F.lit(1), F.col(_EPOCHS).cast("int")))).select(*docs.columns))
