"""Point-in-polygon join on native Spark expressions.

Spark has no polygon type, so containment is evaluated with array lambdas over polygon edges, and a
uniform grid turns the theta join into an equi-join:

1. Polygon side (small, bounded by the map): every part is cut into the grid cells its bounding box covers.
   A cell that no edge touches lies wholly inside or wholly outside the part; outside cells are dropped and
   inside cells match without any edge test. A cell an edge touches keeps only the edges that a rightward
   ray from a point in the cell can meet (its horizontal band, right of the cell's left side).
2. Point side (large): each point computes its cell and joins on ``(cell_x, cell_y)``; the exact test runs
   in the join condition, so a point with no containing polygon still yields its row in a left join.

Containment is strict: a point on an edge or vertex of any ring is outside, holes are outside. A ray
crossing count decides the rest. The sign of each edge's cross product is taken in double arithmetic and
re-evaluated exactly in decimal arithmetic when it is within rounding distance of zero, so points lying
exactly on slanted edges are still recognised as boundary points.

The polygon side is broadcast only when its measured edge count is under a limit; beyond that the join is a
shuffle on the cell key (adaptive execution splits a hot cell).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_CELL_SIZE = 0.005  # degrees
DEFAULT_BROADCAST_EDGE_LIMIT = 2_000_000  # edges (~40 bytes each) kept in one broadcast copy
_EPS = 1e-9
_EXACT = "decimal(21,15)"


def _edges_of_part(part: Column) -> Column:
    """All ring edges of one part as ``struct(ax, ay, bx, by)``; an open ring is closed implicitly."""
    def ring_edges(ring):
        n = F.size(ring)
        return F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.struct(
            ring[i][0].alias("ax"), ring[i][1].alias("ay"),
            ring[F.pmod(i + 1, n)][0].alias("bx"), ring[F.pmod(i + 1, n)][1].alias("by")))
    return F.flatten(F.transform(F.filter(part, lambda r: F.size(r) > 0), ring_edges))


def _cross_sign(e, x: Column, y: Column, xe: Column | None, ye: Column | None) -> Column:
    cross = (e["bx"] - e["ax"]) * (y - e["ay"]) - (e["by"] - e["ay"]) * (x - e["ax"])
    if xe is None:
        return F.signum(cross)
    ax, ay = e["ax"].cast(_EXACT), e["ay"].cast(_EXACT)
    bx, by = e["bx"].cast(_EXACT), e["by"].cast(_EXACT)
    exact = (bx - ax) * (ye - ay) - (by - ay) * (xe - ax)
    return F.when(F.abs(cross) > F.lit(_EPS), F.signum(cross)).otherwise(F.signum(exact))


def _crosses(e, x, y, xe=None, ye=None) -> Column:
    # A rightward ray from (x, y) crosses the edge: the edge spans y (half-open) and the point is left of it.
    return ((e["ay"] > y) != (e["by"] > y)) & ((_cross_sign(e, x, y, xe, ye) > 0) == (e["by"] > e["ay"]))


def _on_edge(e, x, y, xe=None, ye=None) -> Column:
    # Cheap box comparisons first: ``And`` short-circuits, so the cross product runs only near the edge.
    return ((x >= F.least(e["ax"], e["bx"])) & (x <= F.greatest(e["ax"], e["bx"]))
            & (y >= F.least(e["ay"], e["by"])) & (y <= F.greatest(e["ay"], e["by"]))
            & (_cross_sign(e, x, y, xe, ye) == 0))


def strictly_inside(edges: Column, x: Column, y: Column, xe: Column | None = None, ye: Column | None = None) -> Column:
    """True when (x, y) is strictly inside the region bounded by ``edges`` (even-odd rule, boundary outside)."""
    on = F.exists(edges, lambda e: _on_edge(e, x, y, xe, ye))
    crossings = F.size(F.filter(edges, lambda e: _crosses(e, x, y, xe, ye)))
    return (~on) & (crossings % 2 == 1)


def polygon_cells(polygons: DataFrame, attrs: list[str], parts_col: str = "parts",
                  cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """Cell index of a polygon layer: one row per (polygon, cell) that can contain a point.

    Columns: ``attrs``, ``cell_x``, ``cell_y``, ``full`` (the cell lies inside a part, no test needed) and
    ``parts`` (per part, the edges a point in this cell must be tested against).
    """
    s = float(cell_size)
    p = (polygons.select(*attrs, F.posexplode(F.col(parts_col)).alias("_part", "_rings"))
         .where(F.col("_rings").isNotNull())
         .select(*attrs, "_part", _edges_of_part(F.col("_rings")).alias("_edges"))
         .where(F.size("_edges") > 0)
         .withColumn("_minx", F.array_min(F.transform("_edges", lambda e: F.least(e["ax"], e["bx"]))))
         .withColumn("_maxx", F.array_max(F.transform("_edges", lambda e: F.greatest(e["ax"], e["bx"]))))
         .withColumn("_miny", F.array_min(F.transform("_edges", lambda e: F.least(e["ay"], e["by"]))))
         .withColumn("_maxy", F.array_max(F.transform("_edges", lambda e: F.greatest(e["ay"], e["by"]))))
         .withColumn("cell_x", F.explode(F.sequence(F.floor(F.col("_minx") / s), F.floor(F.col("_maxx") / s))))
         .withColumn("cell_y", F.explode(F.sequence(F.floor(F.col("_miny") / s), F.floor(F.col("_maxy") / s)))))
    x0 = F.col("cell_x") * s - _EPS
    x1 = (F.col("cell_x") + 1) * s + _EPS
    y0 = F.col("cell_y") * s - _EPS
    y1 = (F.col("cell_y") + 1) * s + _EPS
    # A cell no edge touches is wholly inside or wholly outside the part: test its centre once.
    touched = F.exists("_edges", lambda e: (F.greatest(e["ay"], e["by"]) >= y0) & (F.least(e["ay"], e["by"]) <= y1)
                       & (F.greatest(e["ax"], e["bx"]) >= x0) & (F.least(e["ax"], e["bx"]) <= x1))
    cx = (F.col("cell_x") + 0.5) * s
    cy = (F.col("cell_y") + 0.5) * s
    centre_inside = F.size(F.filter("_edges", lambda e: _crosses(e, cx, cy))) % 2 == 1
    p = p.withColumn("_mode", F.when(touched, F.lit(2)).when(centre_inside, F.lit(1)).otherwise(F.lit(0)))
    p = p.where(F.col("_mode") > 0)
    # Edges a rightward ray from a point of the cell can meet: the cell's horizontal band, right of its left side.
    band = F.filter("_edges", lambda e: (F.greatest(e["ay"], e["by"]) >= y0) & (F.least(e["ay"], e["by"]) <= y1)
                    & (F.greatest(e["ax"], e["bx"]) >= x0))
    p = p.withColumn("_band", F.when(F.col("_mode") == 2, band))
    empty = F.array().cast("array<array<struct<ax:double,ay:double,bx:double,by:double>>>")
    return (p.groupBy(*attrs, "cell_x", "cell_y")
            .agg(F.max(F.col("_mode") == 1).alias("full"), F.collect_list("_band").alias("parts"))
            .withColumn("parts", F.when(F.col("full"), empty).otherwise(F.col("parts"))))


def point_cell(lon: Column, lat: Column, cell_size: float = DEFAULT_CELL_SIZE) -> tuple[Column, Column]:
    s = float(cell_size)
    return (F.floor(lon.cast("double") / s), F.floor(lat.cast("double") / s))


_INDEX_CACHE: dict = {}


def _cell_index(polygons: DataFrame, attrs: list[str], parts_col: str, cell_size: float, limit: int):
    """The cell index of a polygon layer and whether it is small enough to broadcast.

    The index is bounded by the map, not by the points. It is cached under a digest of the shapes and their names, so jobs
    over the same map share one build, and a map that was replaced under the same path is indexed anew. The index that it
    takes the place of is released.
    """
    spark = polygons.sparkSession
    shape = F.xxhash64(*[F.col(f"`{a}`") for a in attrs], parts_col)
    content = polygons.agg(F.count("*"), F.bit_xor(shape), F.sum(shape.bitwiseAND(0xFFFFFFFF))).first()
    digest = ",".join(map(str, content))
    use = (spark.sparkContext.applicationId, tuple(attrs), parts_col, float(cell_size), limit)
    hit = _INDEX_CACHE.get(use)
    if hit is not None and hit[0] == digest:
        return hit[1:]
    cells = polygon_cells(polygons, attrs, parts_col, cell_size)
    # The digest is part of the plan: Spark tells cached tables apart by their plans, and a plan names files, not contents.
    renamed = cells.select(*[F.col(a).alias(a) for a in attrs], F.col("cell_x").alias("_pcx"),
                           F.col("cell_y").alias("_pcy"), F.col("full").alias("_full"),
                           F.col("parts").alias("_pparts"), F.lit(digest).alias("_digest")).cache()
    size = renamed.agg(F.sum(F.aggregate("_pparts", F.lit(0), lambda a, q: a + F.size(q))).alias("n"),
                       F.count(F.lit(1)).alias("rows")).first()
    small = (size["n"] or 0) + (size["rows"] or 0) <= limit
    if hit is not None:
        hit[1].unpersist()
    _INDEX_CACHE[use] = (digest, renamed, small)
    return renamed, small


def join_points_to_polygons(points: DataFrame, polygons: DataFrame, attrs: list[str], *,
                            lon: str = "longitude", lat: str = "latitude", parts_col: str = "parts",
                            how: str = "left", cell_size: float = DEFAULT_CELL_SIZE,
                            broadcast_edge_limit: int = DEFAULT_BROADCAST_EDGE_LIMIT) -> DataFrame:
    """Tag each point row with every polygon that strictly contains it.

    ``how='left'`` keeps points in no polygon (and points with NULL coordinates) once with NULL ``attrs``;
    ``how='inner'`` keeps matches only. A point in k polygons yields k rows. ``attrs`` must not clash with
    the point columns.
    """
    renamed, small = _cell_index(polygons, attrs, parts_col, cell_size, broadcast_edge_limit)
    right = F.broadcast(renamed) if small else renamed

    # Coordinates are decimals. Turned into doubles here, once for each point: in the condition it would happen for each edge.
    cx, cy = point_cell(F.col("_x"), F.col("_y"), cell_size)
    pts = points.withColumns({"_x": F.col(lon).cast("double"), "_y": F.col(lat).cast("double")}).withColumns({"_cx": cx, "_cy": cy})
    x, y = F.col("_x"), F.col("_y")
    xe = F.col(lon).cast(_EXACT)
    ye = F.col(lat).cast(_EXACT)
    cond = ((F.col("_cx") == F.col("_pcx")) & (F.col("_cy") == F.col("_pcy"))
            & (F.col("_full") | F.exists("_pparts", lambda q: strictly_inside(q, x, y, xe, ye))))
    joined = pts.join(right, cond, how)
    return joined.drop("_x", "_y", "_cx", "_cy", "_pcx", "_pcy", "_full", "_pparts", "_digest")
