"""Gap-free series over counts made up for the test."""

from cityblotter.operators.series import fill_daily, fill_range


def test_counts_are_made_once_and_gaps_filled(spark):
    counts = spark.range(2).selectExpr("'a' AS k", "CAST(2020 + 2 * id AS int) AS year", "date_add(DATE '2020-01-01', CAST(2 * id AS int)) AS day", "id + 1 AS incidents")
    daily = fill_daily(counts.drop("year"), ["k"])
    yearly = fill_range(counts.drop("day"), ["k"], "year", "incidents")
    for filled in (daily, yearly):
        assert "Range" not in filled._jdf.queryExecution().executedPlan().toString()
    assert sorted((r["day"].day, r["incidents"]) for r in daily.collect()) == [(1, 1), (2, 0), (3, 2)]
    assert sorted((r["year"], r["incidents"]) for r in yearly.collect()) == [(2020, 1), (2021, 0), (2022, 2)]
