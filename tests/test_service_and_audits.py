"""Feed pages, audits of a stored star and of broken shapes, and forecast weeks."""

import pytest
from cityblotter.sources.service import read_feed_pages


def test_pages_hold_every_record_once_in_order(spark, tiny):
    service = spark.read.parquet(f"{tiny}/service_records.parquet")
    got = {r[0]: tuple(r)[1:] for r in read_feed_pages(spark, service.repartition(5)).collect()}
    expected = {}
    for feed in ("fire", "crime"):
        rows = [r for r in service.collect() if r["feed"] == feed]
        rows.sort(key=lambda r: (r["sort_time"] is None, r["sort_time"] or 0, r["record_id"]))
        expected |= {r["record_id"]: (feed, i // 1000 * 1000, i % 1000, r["body"]) for i, r in enumerate(rows)}
    assert got == expected
    with pytest.raises(ValueError):
        read_feed_pages(spark, service, ("water",))


@pytest.mark.parametrize("records", [0, 1, 100, 2345])
def test_feed_service_is_read_page_by_page(spark, records):
    from cityblotter.sources.paged import register_feed_service

    # A service made up for the test: it answers from a list and refuses requests without a unique order.
    def fetch(request):
        assert request.order[-1] == "record_id" and request.size in (1, 100)
        return [(i, f"body {i}") for i in range(request.offset, min(request.offset + request.size, records))]

    register_feed_service(spark, "listed_feed", fetch)
    read = spark.read.format("listed_feed").options(feed="fire", page_size=100, pages_in_task=3).load()
    assert sorted(map(tuple, read.collect())) == [(i, "fire", i // 100 * 100, i % 100, f"body {i}") for i in range(records)]
    assert read.rdd.getNumPartitions() == max(1, -(-records // 300))


def test_a_failing_page_fails_the_run(spark):
    from cityblotter.sources.paged import register_feed_service

    def fetch(request):
        if request.offset == 500 and request.size > 1:
            raise OSError("no answer")
        return [(i, "") for i in range(request.offset, min(request.offset + request.size, 900))]

    cut = ()

    def short(request):
        return [(i, "") for i in range(request.offset, min(request.offset + request.size - (request.offset in cut and request.size > 1), 900))]

    for name, reader, message, cut in (("failing_feed", fetch, "no answer", ()), ("short_feed", short, "fewer than 100", (100,)),
                                       ("late_short_feed", short, "fewer than 100", (800, 700))):
        register_feed_service(spark, name, reader)
        with pytest.raises(Exception, match=message):
            spark.read.format(name).options(feed="crime", page_size=100, pages_in_task=4).load().collect()
    with pytest.raises(Exception, match="unknown feed"):
        spark.read.format("short_feed").options(feed="water").load().collect()
