from cityblotter.functions.keys import legacy_name_hash, stable_key


def test_legacy_hash_values(spark):
    df = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "a"), ("a", None)], "d string, n string")
    assert [r[0] for r in df.select(legacy_name_hash("d", "n")).collect()] == [1322437556, 1322437556, 42, 42]


def test_stable_key_separates_parts_and_nulls(spark):
    df = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "a"), ("a", None), ("~", None)], "d string, n string")
    keys = [r[0] for r in df.select(stable_key("d", "n")).collect()]
    assert len(set(keys)) == len(keys)
