"""Dense places and touching sets of places, found on nested cells instead of by comparing all pairs.

Places lie in square cells that halve from level to level, and a cell is known by the smallest box around its places. Two boxes
that are wholly within the radius, or wholly beyond it, settle all pairs of their places at once; only pairs of cells that the
radius cuts are looked at again in smaller cells. Single places are compared last, where few are left. A crowded spot with n
places so costs far less than its n * n pairs.

Places are rows (``kind``, ``owner``, ``longitude``, ``latitude``, ``weight``, ``need``, ``gx``, ``gy``), one for each owner and
location; see ``on_grid``. Distances are planar kilometres from exact coordinate differences; the radius itself is inside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityblotter.functions.geometry import KM_PER_DEG_LAT, KM_PER_DEG_LON
from cityblotter.session import materialize

#: Cells of the last grid level are 2 ** LEVELS times smaller than those of the first.
LEVELS = 12
#: A first cell's width in radii: its diagonal is shorter than the radius, and two cells further on is out of reach.
WIDTH = 0.55
#: Single places are compared once no open pair of cells holds more pairs of places than this.
FEW_PAIRS = 10_000


def on_grid(places: DataFrame, radius_km: float) -> DataFrame:
    """Add ``gx`` and ``gy``, the cell of the last grid level; shifting them right gives the cells of earlier levels."""
    width = radius_km * WIDTH / 2 ** LEVELS
    return places.withColumns({"gx": F.floor(F.col("longitude").cast("double") * KM_PER_DEG_LON / width),
                               "gy": F.floor(F.col("latitude").cast("double") * KM_PER_DEG_LAT / width)})


def first_cell(column: str) -> Column:
    return F.shiftright(column, LEVELS)


def _cells(places: DataFrame, level: int, single: bool, name: str) -> DataFrame:
    """Cells with places as one struct column; with ``single``, each place is a cell of its own."""
    grid = [F.shiftright(g, LEVELS - level).alias(c) for g, c in (("gx", "cx"), ("gy", "cy"))]
    cells = places.groupBy("kind", "owner", *grid, *(["longitude", "latitude"] if single else [])).agg(
        F.min("longitude").alias("x0"), F.max("longitude").alias("x1"), F.min("latitude").alias("y0"), F.max("latitude").alias("y1"),
        F.sum("weight").alias("weight"), F.count("*").alias("places"), F.max("need").alias("need"))
    return cells.select(F.struct("kind", "owner", "cx", "cy", "x0", "x1", "y0", "y1", "weight", "places", "need").alias(name))


def _distance(x: Column, y: Column) -> Column:
    dx, dy = x * KM_PER_DEG_LON, y * KM_PER_DEG_LAT
    return F.sqrt(dx * dx + dy * dy)


def _judged(pairs: DataFrame, radius_km: float) -> DataFrame:
    """Pairs of cells that are not wholly apart; ``sure`` if all their places are within the radius of each other."""
    def ends(axis: str) -> tuple[Column, Column]:
        return ((F.col(f"a.{axis}0") - F.col(f"b.{axis}1")).cast("double"), (F.col(f"b.{axis}0") - F.col(f"a.{axis}1")).cast("double"))

    nearest = _distance(*[F.greatest(*ends(axis), F.lit(0.0)) for axis in "xy"])
    farthest = _distance(*[F.greatest(*[-end for end in ends(axis)]) for axis in "xy"])
    return pairs.where(nearest <= radius_km).withColumn("sure", farthest <= radius_km)


def _first_pairs(left: DataFrame, right: DataFrame, rule: str) -> DataFrame:
    steps = F.sequence(F.lit(-2), F.lit(2))
    a = _cells(left, 0, False, "a").select("a", F.explode(steps).alias("i")).select(
        "a", (F.col("a.cx") + F.col("i")).alias("nx"), F.explode(steps).alias("j")).withColumn("ny", F.col("a.cy") + F.col("j"))
    return a.join(_cells(right, 0, False, "b"), F.expr(f"nx = b.cx AND ny = b.cy AND {rule}")).select("a", "b")


def _smaller(pairs: DataFrame, left: DataFrame, right: DataFrame, level: int, above: int, single: bool) -> DataFrame:
    """The pairs again, with each cell replaced by the smaller ones in it."""
    for places, old in ((left, "a"), (right, "b")):
        inside = " AND ".join([f"{old}.kind = part.kind", f"{old}.owner = part.owner",
                               *(f"{old}.{c} = shiftright(part.{c}, {level - above})" for c in ("cx", "cy"))])
        pairs = pairs.join(_cells(places, level, single, "part"), F.expr(inside)).drop(old).withColumnRenamed("part", old)
    return pairs


def _next_level(pairs: DataFrame, level: int) -> tuple[int, bool] | None:
    """Where to look at the open pairs next: (level, whether at single places); None if there are none."""
    most = pairs.agg(F.max(F.col("a.places") * F.col("b.places"))).first()[0]
    if most is None:
        return None
    return (LEVELS, True) if most <= FEW_PAIRS or level == LEVELS else (min(LEVELS, level + 2), False)


def dense_places(spark: SparkSession, places: DataFrame, radius_km: float) -> DataFrame:
    """Places with a total weight of at least ``need`` within the radius, their own included, among those of their owner.

    A cell is settled as soon as the cells surely near it weigh enough, or all that may be near weigh too little.
    """
    found = places.limit(0)
    level, single = 0, False
    pairs = _first_pairs(places, places, "a.kind = b.kind AND a.owner = b.owner").withColumn("have", F.lit(0).cast("long"))
    while True:
        pairs = materialize(spark, _judged(pairs, radius_km), "cell-pairs")
        weight = F.col("b.weight")
        sums = pairs.groupBy("a", "have").agg(F.sum(F.when(F.col("sure"), weight).otherwise(0)).alias("near"),
                                              F.sum(F.when(F.col("sure"), 0).otherwise(weight)).alias("open"))
        sums = materialize(spark, sums.select("a", (F.col("have") + F.col("near")).alias("have"), "open"), "cell-sums")
        dense = sums.where("have >= a.need").select("a.*").alias("c")
        inside = ["p.kind = c.kind", "p.owner = c.owner", f"shiftright(p.gx, {LEVELS - level}) = c.cx",
                  f"shiftright(p.gy, {LEVELS - level}) = c.cy", "p.longitude BETWEEN c.x0 AND c.x1", "p.latitude BETWEEN c.y0 AND c.y1"]
        found = found.union(places.alias("p").join(dense, F.expr(" AND ".join(inside)), "left_semi"))
        undecided = sums.where("have < a.need AND have + open >= a.need").select("a", "have")
        pairs = materialize(spark, pairs.where("NOT sure").drop("have", "sure").join(undecided, "a"), "open-cell-pairs")
        following = _next_level(pairs, level)
        if following is None:
            return materialize(spark, found, "dense-places")
        pairs = _smaller(pairs, places, places, following[0], level, following[1])
        level, single = following


def touching(spark: SparkSession, left: DataFrame, right: DataFrame, rule: str, radius_km: float) -> DataFrame:
    """Distinct pairs (``left_owner``, ``right_owner``) of which a place of one is within the radius of a place of the other.

    ``rule`` is an SQL condition on ``kind`` and ``owner`` of ``a`` (left) and ``b`` (right). Pairs of owners already found are
    not looked at in smaller cells.
    """
    owners = [F.col("a.owner").alias("left_owner"), F.col("b.owner").alias("right_owner")]
    level, found, pairs = 0, [], _first_pairs(left, right, rule)
    while True:
        pairs = materialize(spark, _judged(pairs, radius_km), "cell-pairs")
        found.append(materialize(spark, pairs.where("sure").select(*owners).distinct(), "touching-owners"))
        known = F.expr("a.owner = left_owner AND b.owner = right_owner")
        pairs = materialize(spark, pairs.where("NOT sure").drop("sure").join(found[-1], known, "left_anti"), "open-cell-pairs")
        following = _next_level(pairs, level)
        if following is None:
            break
        pairs, level = _smaller(pairs, left, right, following[0], level, following[1]), following[0]
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out
