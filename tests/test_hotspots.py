import math
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from cityblotter.functions.geometry import KM_PER_DEG_LAT, KM_PER_DEG_LON
from cityblotter.operators import density
from cityblotter.plans import hotspots, inputs


def near(a, b):
    dx, dy = float(a[0] - b[0]) * KM_PER_DEG_LON, float(a[1] - b[1]) * KM_PER_DEG_LAT
    return math.sqrt(dx * dx + dy * dy) <= 0.05


def by_definition(rows):
    """Clusters from all pairs of places, kind by kind."""
    places = defaultdict(list)
    for kind, key, x, y in rows:
        places[kind, x, y].append(key)
    total = {k: sum(r[0] == k for r in rows) for k in {r[0] for r in rows}}
    rows_of_map = defaultdict(list)  # strips wider than the radius
    for p in places:
        rows_of_map[int(p[2] * 1000 // 1)].append(p)
    around = {p: [q for strip in (-1, 0, 1) for q in rows_of_map[int(p[2] * 1000 // 1) + strip]
                  if abs(p[1] - q[1]) < 1 and near(p[1:], q[1:])] for p in places}
    core = {p for p in places if (n := sum(len(places[q]) for q in around[p] if q[0] == p[0])) >= 10 and 5000 * n >= total[p[0]]}
    cluster = {}
    for start in core:
        todo = [start] if start not in cluster else []
        while todo:
            p = todo.pop()
            if p not in cluster:
                cluster[p] = start
                todo += [q for q in around[p] if q in core and q[0] == p[0]]
    out = set()
    for name in set(cluster.values()):
        own = [p for p in core if cluster[p] == name]
        reach = {q for p in own for q in around[p]}
        keys = [k for p in own for k in places[p]]
        points = sum(len(places[q]) for q in reach if q[0] == name[0])
        out.add((name[0], min(keys), len(keys), points, round(points / total[name[0]], 9),
                 round(sum(float(p[1]) * len(places[p]) for p in own) / len(keys), 9),
                 round(sum(float(p[2]) * len(places[p]) for p in own) / len(keys), 9),
                 len({cluster[q] for q in reach if q in core and q[0] != name[0]})))
    return out


def result(df):
    return {tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()}


@pytest.mark.parametrize("few_pairs", [30, 10_000])
def test_hotspots_of_made_up_points(spark, monkeypatch, few_pairs):
    monkeypatch.setattr(density, "FEW_PAIRS", few_pairs)
    rng = random.Random(5)
    rows = []
    for spot in range(9):
        x, y = -122.3 + rng.uniform(-.004, .004), 47.6 + rng.uniform(-.003, .003)
        for _ in range(rng.choice([9, 12, 60])):
            rows.append((rng.choice(["fire", "crime"]), round(rng.gauss(x, .0004), 6), round(rng.gauss(y, .0003), 6)))
    rows += [("fire", -122.2, 47.5)] * 10 + [("crime", -122.2, 47.5)] * 9 + [("crime", 0.0, 0.0001)] * 11
    rows = [(k, f"{k[0]}{i}", Decimal(str(x)), Decimal(str(y))) for i, (k, x, y) in enumerate(rows)]
    table = spark.createDataFrame(rows, "kind string, record_key string, longitude decimal(25,20), latitude decimal(25,20)")
    expected = by_definition(rows)
    assert len(expected) > 4 and any(r[-1] for r in expected) and any(r[2] < r[3] for r in expected)
    assert result(hotspots.hotspots(spark, table)) == expected


def test_no_points_no_hotspots(spark):
    table = spark.createDataFrame([], "kind string, record_key string, longitude decimal(25,20), latitude decimal(25,20)")
    assert hotspots.hotspots(spark, table).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_hotspots_of_both_feeds(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    rows = [tuple(r) for r in hotspots.incident_points(inputs.fire_landed(spark, root), inputs.crime_landed(spark, root)).collect()]
    assert result(hotspots.incident_hotspot_clusters_by_type(spark, root)) == by_definition(rows)
