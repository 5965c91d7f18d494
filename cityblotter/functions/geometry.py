"""Planar polygon geometry as native array expressions.

A polygon layer row carries ``parts``: ``array<array<array<array<double>>>>`` -- parts, rings, vertices,
``[x, y]`` with x = longitude and y = latitude. The first ring of a part is its outer ring, later rings are
holes. A GeoJSON ``Polygon`` is one part; a ``MultiPolygon`` is a list of parts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Planar kilometres per degree near the city (longitude scaled at latitude 47.61 degrees).
KM_PER_DEG_LON = 111.32 * math.cos(math.radians(47.61))
KM_PER_DEG_LAT = 110.574

POLYGON_JSON = "array<array<array<double>>>"
MULTIPOLYGON_JSON = "array<array<array<array<double>>>>"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_parts(geometry_type, coordinates) -> Column:
    """GeoJSON coordinates text to the parts array; NULL for an unknown type or text that does not fit it."""
    t, c = _col(geometry_type), _col(coordinates)
    return (F.when(t == "Polygon", F.array(F.from_json(c, POLYGON_JSON)))
            .when(t == "MultiPolygon", F.from_json(c, MULTIPOLYGON_JSON)))


def parts_well_formed(parts) -> Column:
    """True when every part, ring and vertex is present and every vertex is a pair of numbers."""
    p = _col(parts)
    vertex_ok = lambda v: v.isNotNull() & (F.size(v) == 2) & F.get(v, F.lit(0)).isNotNull() & F.get(v, F.lit(1)).isNotNull()
    ring_ok = lambda r: r.isNotNull() & F.forall(r, vertex_ok)
    part_ok = lambda q: q.isNotNull() & (F.size(q) > 0) & F.forall(q, ring_ok)
    return F.coalesce(p.isNotNull() & (F.size(p) > 0) & F.forall(p, part_ok), F.lit(False))


def plain_number(v) -> Column:
    """Shortest decimal text that reads back as the same double, without an exponent (0.0001, -122.43, 47)."""
    v = _col(v)
    text = v.cast("string")
    plain = F.regexp_replace(text, r"\.0$", "")
    # Exponent form (1.0E-4): expand through a wide decimal and drop trailing zeros.
    expanded = F.call_function("to_char", text.cast("decimal(38,28)"), F.lit("S" + "9" * 10 + "D" + "9" * 28))
    expanded = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.trim(expanded), r"0+$", ""), r"\.$", ""), r"^\+", "")
    expanded = F.regexp_replace(expanded, r"^(-?)\.", "$10.")
    return F.when(v == 0, F.lit("0")).when(text.contains("E"), expanded).otherwise(plain)


def _ring_wkt(ring: Column) -> Column:
    return F.array_join(F.transform(ring, lambda v: F.concat(plain_number(v[0]), F.lit(" "), plain_number(v[1]))), ", ")


def _polygon_wkt(part: Column) -> Column:
    return F.concat(F.lit("("), F.array_join(F.transform(part, lambda r: F.concat(F.lit("("), _ring_wkt(r), F.lit(")"))), ", "), F.lit(")"))


def parts_to_wkt(geometry_type, parts) -> Column:
    """WKT text: ``POLYGON ((x y, ...), (hole))`` or ``MULTIPOLYGON (((...)), ((...)))`` by geometry type."""
    t, p = _col(geometry_type), _col(parts)
    return (F.when(t == "Polygon", F.concat(F.lit("POLYGON "), _polygon_wkt(p[0])))
            .when(t == "MultiPolygon",
                  F.concat(F.lit("MULTIPOLYGON ("), F.array_join(F.transform(p, _polygon_wkt), ", "), F.lit(")"))))


def ring_signed_area(ring: Column, kx: float = 1.0, ky: float = 1.0) -> Column:
    """Shoelace signed area (counter-clockwise positive), taken relative to the first vertex for accuracy."""
    n = F.size(ring)
    x0, y0 = ring[0][0], ring[0][1]
    total = F.aggregate(
        F.sequence(F.lit(0), n - 2), F.lit(0.0),
        lambda acc, i: acc + ((ring[i][0] - x0) * (ring[i + 1][1] - y0) - (ring[i + 1][0] - x0) * (ring[i][1] - y0)))
    return F.when(n >= 3, total * F.lit(0.5 * kx * ky)).otherwise(F.lit(0.0))


def _ring_moment(ring: Column, axis: int) -> Column:
    """Sum of (c_i + c_{i+1}) * cross_i relative to the first vertex, for the centroid along one axis."""
    n = F.size(ring)
    x0, y0 = ring[0][0], ring[0][1]
    origin = x0 if axis == 0 else y0

    def term(acc, i):
        cross = (ring[i][0] - x0) * (ring[i + 1][1] - y0) - (ring[i + 1][0] - x0) * (ring[i][1] - y0)
        return acc + ((ring[i][axis] - origin) + (ring[i + 1][axis] - origin)) * cross

    return F.when(n >= 3, F.aggregate(F.sequence(F.lit(0), n - 2), F.lit(0.0), term)).otherwise(F.lit(0.0))


def region_area(parts, kx: float = 1.0, ky: float = 1.0) -> Column:
    """Area of all parts: outer rings count positive and holes negative, whatever the ring direction."""
    p = _col(parts)
    part_area = lambda q: F.aggregate(
        F.transform(q, lambda r, j: F.when(j == 0, F.abs(ring_signed_area(r, kx, ky)))
                    .otherwise(-F.abs(ring_signed_area(r, kx, ky)))), F.lit(0.0), lambda a, b: a + b)
    return F.aggregate(F.transform(p, part_area), F.lit(0.0), lambda a, b: a + b)


def region_centroid(parts) -> Column:
    """Area-weighted centroid ``struct(x, y)`` of all parts, holes weighted negatively."""
    p = _col(parts)
    rings = F.flatten(F.transform(p, lambda q: F.transform(q, lambda r, j: F.struct(
        F.when(j == 0, F.lit(1.0)).otherwise(F.lit(-1.0)).alias("w"),
        ring_signed_area(r).alias("s"),
        _ring_moment(r, 0).alias("mx"), _ring_moment(r, 1).alias("my"),
        r[0][0].alias("x0"), r[0][1].alias("y0")))))
    # Ring centroid = origin + moment / (6 * signed area); weight = +-|signed area|.
    weighted = F.transform(rings, lambda g: F.struct(
        (g["w"] * F.abs(g["s"])).alias("a"),
        F.when(g["s"] != 0, g["w"] * F.abs(g["s"]) * (g["x0"] + g["mx"] / (6 * g["s"]))).otherwise(0.0).alias("ax"),
        F.when(g["s"] != 0, g["w"] * F.abs(g["s"]) * (g["y0"] + g["my"] / (6 * g["s"]))).otherwise(0.0).alias("ay")))
    total = F.aggregate(weighted, F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("ax"), F.lit(0.0).alias("ay")),
                        lambda acc, g: F.struct((acc["a"] + g["a"]).alias("a"), (acc["ax"] + g["ax"]).alias("ax"),
                                                (acc["ay"] + g["ay"]).alias("ay")))
    return F.struct((total["ax"] / total["a"]).alias("x"), (total["ay"] / total["a"]).alias("y"))


def planar_km_x(lon) -> Column:
    return _col(lon).cast("double") * F.lit(KM_PER_DEG_LON)


def planar_km_y(lat) -> Column:
    return _col(lat).cast("double") * F.lit(KM_PER_DEG_LAT)
