import json
import re
from decimal import Decimal


from cityblotter.functions.geometry import parse_parts, parts_to_wkt
from cityblotter.operators.spatial import join_points_to_polygons


def _rect(x0, y0, x1, y1):
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]


def _hole(x0, y0, x1, y1):
    return [[x0, y0], [x0, y1], [x1, y1], [x1, y0], [x0, y0]]


POLYS = [
    ("Square", "Polygon", json.dumps([_rect(0, 0, 4, 4)])),
    ("Donut", "Polygon", json.dumps([_rect(4, 0, 8, 4), _hole(5, 1, 7, 3)])),
    ("Islands", "MultiPolygon", json.dumps([[_rect(0, 5, 1, 6)], [_rect(2, 5, 3, 6)]])),
    ("Overlap", "Polygon", json.dumps([_rect(3, 3, 3.75, 4.5)])),
    ("Slanted", "Polygon", json.dumps([[[10, 0], [13, 1], [11, 4], [10, 0]]])),
]

CASES = [
    ((1, 1), {"Square"}), ((4, 2), set()), ((0, 0), set()), ((6, 2), set()), ((5, 2), set()),
    ((4.5, 1), {"Donut"}), ((2.5, 5.5), {"Islands"}), ((1.5, 5.5), set()), ((3.5, 3.5), {"Square", "Overlap"}),
    ((9, 9), set()), ((None, 1), set()),
    # Exactly on the slanted edge (10,0)-(13,1): boundary, so outside; a hair inside is inside.
    ((11.5, 0.5), set()), ((11.5, 0.51), {"Slanted"}),
]


def _layer(spark):
    df = spark.createDataFrame(POLYS, "name string, geometry_type string, coordinates string")
    return df.select("name", parse_parts("geometry_type", "coordinates").alias("parts"))


def test_containment_edge_cases(spark):
    pts = spark.createDataFrame([(i, None if p[0] is None else Decimal(str(p[0])), Decimal(str(p[1])))
                                 for i, (p, _) in enumerate(CASES)], "id int, longitude decimal(25,20), latitude decimal(25,20)")
    for cell in (0.5, 1.0, 7.0):
        got = {}
        for r in join_points_to_polygons(pts, _layer(spark), ["name"], cell_size=cell).collect():
            got.setdefault(r["id"], set())
            if r["name"] is not None:
                got[r["id"]].add(r["name"])
        assert [got[i] for i in range(len(CASES))] == [c[1] for c in CASES], cell


def test_unmatched_points_are_kept_once_and_inner_drops_them(spark):
    pts = spark.createDataFrame([(1, Decimal("9"), Decimal("9")), (2, Decimal("1"), Decimal("1"))],
                                "id int, longitude decimal(25,20), latitude decimal(25,20)")
    left = join_points_to_polygons(pts, _layer(spark), ["name"]).collect()
    inner = join_points_to_polygons(pts, _layer(spark), ["name"], how="inner").collect()
    assert sorted((r["id"], r["name"]) for r in left) == [(1, None), (2, "Square")]
    assert [(r["id"], r["name"]) for r in inner] == [(2, "Square")]


def test_wkt_text(spark):
    df = spark.createDataFrame([("Polygon", json.dumps([[[0.0001, 1], [-122.43, 47], [0.0001, 1]]]))],
                               "geometry_type string, coordinates string")
    wkt = df.select(parts_to_wkt("geometry_type", parse_parts("geometry_type", "coordinates"))).first()[0]
    assert wkt == "POLYGON ((0.0001 1, -122.43 47, 0.0001 1))"


def _inside_part(part, x, y):
    count = 0
    for ring in part:
        n = len(ring)
        for i in range(n):
            ax, ay = ring[i]
            bx, by = ring[(i + 1) % n]
            cross = (bx - ax) * (y - ay) - (by - ay) * (x - ax)
            if cross == 0 and min(ax, bx) <= x <= max(ax, bx) and min(ay, by) <= y <= max(ay, by):
                return False
            if (ay > y) != (by > y) and (cross > 0) == (by > ay):
                count += 1
    return count % 2 == 1


def test_matches_exact_brute_force_on_real_map(spark, tiny):
    """Every landed point of the smallest folder, tagged by the join and by exact rational arithmetic."""
    from cityblotter.plans.star import assign_points

    fire = spark.read.parquet(f"{tiny}/fire_calls.parquet")
    crime = spark.read.parquet(f"{tiny}/crime_offenses.parquet")
    hoods = spark.read.parquet(f"{tiny}/neighborhoods.parquet")
    got = {}
    for r in assign_points(fire, crime, hoods).collect():
        got.setdefault((r["longitude"], r["latitude"]), set())
        if r["objectid"] is not None:
            got[(r["longitude"], r["latitude"])].add(r["objectid"])
    polys = []
    for r in hoods.collect():
        c = json.loads(r["coordinates"], parse_float=Decimal, parse_int=Decimal)
        polys.append((r["objectid"], [c] if r["geometry_type"] == "Polygon" else c))
    for (x, y), ids in got.items():
        expected = {oid for oid, parts in polys if any(_inside_part(p, x, y) for p in parts)}
        assert ids == expected, (x, y)


def test_a_map_replaced_under_the_same_path_is_used_at_once(spark, scratch):
    from cityblotter.plans import staging, star

    # Squares and names made up for the test.
    def districts(name, corner):
        ring = [[corner, 0], [corner + 1, 0], [corner + 1, 1], [corner, 1], [corner, 0]]
        (spark.createDataFrame([(1, name, "n", "Polygon", str([ring]))],
                               "objectid long, l_hood string, s_hood string, geometry_type string, coordinates string")
         .coalesce(1).write.mode("overwrite").parquet(f"{scratch}/map"))
        points = spark.createDataFrame([(0.5, 0.5), (1.5, 0.5)], "longitude double, latitude double")
        tagged = star.tag_neighborhoods(points, staging.distinct_polygons(spark.read.parquet(f"{scratch}/map")))
        return {r["longitude"]: r["district"] for r in tagged.collect()}

    assert districts("old", 0) == {0.5: "old", 1.5: None}
    assert districts("new", 1) == {0.5: None, 1.5: "new"}
    assert districts("old", 0) == {0.5: "old", 1.5: None}


def test_coordinates_become_doubles_once_for_each_point(spark):
    pts = spark.createDataFrame([(Decimal("1"), Decimal("1"))], "longitude decimal(25,20), latitude decimal(25,20)")
    plan = join_points_to_polygons(pts, _layer(spark), ["name"])._jdf.queryExecution().optimizedPlan().toString()
    condition = next(line for line in plan.splitlines() if "Join LeftOuter" in line)
    assert "exists(" in condition and not re.search(r"cast\((longitude|latitude)#\d+L? as double\)", condition)
