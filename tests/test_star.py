from cityblotter.plans import  star


def _inputs(spark, tiny):
    return (spark.read.parquet(f"{tiny}/fire_calls.parquet"), spark.read.parquet(f"{tiny}/crime_offenses.parquet"),
            spark.read.parquet(f"{tiny}/neighborhoods.parquet"))


def test_all_incidents_is_stable_and_keyed(spark, tiny):
    fire, crime, hoods = _inputs(spark, tiny)
    a = star.all_incidents(fire, crime, hoods)
    b = star.all_incidents(fire.repartition(3), crime.repartition(5), hoods)
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.select("incident_id").distinct().count() == a.count()
    staged = star.staged_incidents(fire, crime).count()
    assert a.select("incident_type", "incident_number", "report_number").distinct().count() == staged


def test_tagged_incidents_carry_the_key_of_their_polygon(spark):
    """A square and two points made up for the test."""
    from cityblotter.plans import staging, star

    hoods = spark.createDataFrame([(1, "d", "n", "Polygon", "[[[0, 0], [0.01, 0], [0.01, 0.01], [0, 0.01], [0, 0]]]")],
                                  "objectid long, l_hood string, s_hood string, geometry_type string, coordinates string")
    points = spark.createDataFrame([(0.005, 0.005), (0.015, 0.005)], "longitude double, latitude double")
    tagged = star.tag_neighborhoods(points, staging.distinct_polygons(hoods)).collect()
    key = star.neighborhood_dimension(hoods).first()["neighborhood_id"]
    assert {r["longitude"]: r["neighborhood_id"] for r in tagged} == {0.005: key, 0.015: None}
