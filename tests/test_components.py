from cityblotter.operators.components import connected_components


def test_long_chain_is_one_component(spark):
    chain = [(i, i + 1) for i in range(1000)] + [(2000, 2001), (2001, 2000), (3000, 3000), (None, 5)]
    found = connected_components(spark, spark.createDataFrame(chain, "u long, v long"))
    expected = [(i, 0) for i in range(1001)] + [(2000, 2000), (2001, 2000)]
    assert sorted(tuple(r) for r in found.collect()) == expected
