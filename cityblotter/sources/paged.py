"""A feed service as a Spark source: pages are requested in parallel, each by offset, size and a unique order.

``register_feed_service`` takes any function that answers a :class:`PageRequest`, for instance with an HTTP call::

    register_feed_service(spark, "city_feed", fetch_page)
    spark.read.format("city_feed").option("feed", "fire").load()
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from cityblotter.sources.service import FEEDS

# The field that each feed is paged by. It has ties, so the record's own id follows; without it a page border could lose records.
ORDERS = {"fire": ("datetime", "record_id"), "crime": ("offense_start_datetime", "record_id")}


class PageRequest(NamedTuple):
    feed: str
    order: tuple[str, ...]
    offset: int
    size: int


PageReader = Callable[[PageRequest], list[tuple[int, str]]]  # (record id, body) of the page's records in order; none past the end


class OffsetRange(InputPartition):
    def __init__(self, first: int, end: int | None):
        self.first, self.end = first, end


def count_pages(has_records: Callable[[int], bool]) -> int:
    """Number of pages that have records, found with a logarithmic number of questions."""
    if not has_records(0):
        return 0
    last = 1
    while has_records(last):
        last *= 2
    known = last // 2
    while last - known > 1:
        middle = (known + last) // 2
        known, last = (middle, last) if has_records(middle) else (known, middle)
    return last


class _FeedReader(DataSourceReader):
    def __init__(self, fetch: PageReader, feed: str, page_size: int, pages_in_task: int):
        self.fetch, self.feed, self.page_size, self.pages_in_task = fetch, feed, page_size, pages_in_task

    def _request(self, offset: int, size: int) -> list[tuple[int, str]]:
        return self.fetch(PageRequest(self.feed, ORDERS[self.feed], offset, size))

    def partitions(self) -> list[OffsetRange]:
        pages = count_pages(lambda page: bool(self._request(page * self.page_size, 1)))
        starts = range(0, max(pages, 1), self.pages_in_task)
        # The last range has no end: it goes on to the first empty page, so records that came in since are read too.
        return [OffsetRange(s * self.page_size, (s + self.pages_in_task) * self.page_size if s != starts[-1] else None) for s in starts]

    def read(self, partition: OffsetRange) -> Iterator[tuple]:
        offset, before = partition.first, self.page_size
        while partition.end is None or offset < partition.end:
            page = self._request(offset, self.page_size)
            # Only the last page of all may be short.
            if page and before < self.page_size or len(page) < self.page_size and partition.end is not None:
                raise RuntimeError(f"{self.feed}: a page before offset {offset + self.page_size} has fewer than {self.page_size} records")
            if not page:
                return
            for place, (record_id, body) in enumerate(page):
                yield record_id, self.feed, offset, place, body
            offset, before = offset + self.page_size, len(page)


def register_feed_service(spark: SparkSession, name: str, fetch: PageReader) -> None:
    """Make a feed service readable as ``spark.read.format(name)``.

    Options: ``feed`` (``fire`` or ``crime``; others raise ``ValueError``), ``page_size`` (1000) and ``pages_in_task`` (20), how
    many pages one task asks for. An error of ``fetch`` and a short page before the end fail the job; none shortens the result.
    """
    class FeedService(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> str:
            return "record_id long, feed string, page_offset long, row_in_page int, body string"

        def reader(self, schema) -> DataSourceReader:
            feed = self.options.get("feed")
            if feed not in FEEDS:
                raise ValueError(f"unknown feed: {feed}")
            return _FeedReader(fetch, feed, int(self.options.get("page_size", 1000)), int(self.options.get("pages_in_task", 20)))

    spark.dataSource.register(FeedService)
