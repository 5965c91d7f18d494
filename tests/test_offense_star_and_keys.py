"""The offense star and permanent keys against plain code over a whole small table."""

from collections import defaultdict

import pytest

from cityblotter.plans import offense_star, staging, star


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_offense_star(spark, data_root, scratch, folder):
    root = f"{data_root}/{folder}"
    got = {r.offense_id: r for r in offense_star.offense_star_refresh(spark, root, scratch).collect()}
    versions = defaultdict(list)
    for r in staging.repaired_crime(spark.read.parquet(f"{root}/crime_offenses.parquet")).collect():
        versions[r.offense_id].append(tuple(r))
    first = {k: min(v, key=lambda t: [(x is None, x or "") for x in t]) for k, v in versions.items() if k is not None}
    names = staging.repaired_crime(spark.read.parquet(f"{root}/crime_offenses.parquet")).columns
    points = spark.createDataFrame([(k, *(v[names.index(c)] for c in ("longitude", "latitude"))) for k, v in first.items()],
                                   "offense_id string, longitude string, latitude string")
    points = points.select("offense_id", *(staging.parse_coordinate(c).alias(c) for c in ("longitude", "latitude")))
    places = defaultdict(list)
    for r in star.tag_neighborhoods(points, staging.distinct_polygons(spark.read.parquet(f"{root}/neighborhoods.parquet"))).collect():
        places[r.offense_id].append(r.neighborhood)
    assert got.keys() == first.keys()
    for k, v in first.items():
        clean = lambda x: (x or "").strip(" ").upper() or None
        texts = [clean(v[names.index(c)]) for c in offense_star.OFFENSE_TYPE + offense_star.PATROL_AREA]
        assert list(got[k][3:12]) == texts and got[k].report_number == v[0]
        assert got[k].fact_rows == len(places[k]) and got[k].neighborhoods == sorted({n for n in places[k] if n is not None})
