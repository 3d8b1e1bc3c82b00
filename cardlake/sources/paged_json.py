"""Spark data source for exploring a paginated API without setting up fetch runs.

    paged_json.register(spark)
    spark.read.format("paged_json").load("https://api.example/cards")
    spark.read.format("paged_json").option("pages", 40).load("https://api.example/cards?page={page}")

Without ``pages``, each URL gets its own task, which follows next links. With it, the URLs are templates
whose pages are distributed across ``connections`` tasks. ``maxPages`` limits the page count in both modes.
"""

import json
import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from cardlake.sources.http import (
    DEFAULT_CONNECTIONS,
    Transport,
    follow_next_links,
    http_get,
    request_page,
)
from cardlake.sources.tables import RESPONSE_SCHEMA

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class PagedReader(DataSourceReader):
    """Batch reader with one partition per start URL or range of page numbers."""

    def __init__(self, options, get: Transport):
        self.get = get
        self.urls = (
            json.loads(options["paths"]) if "paths" in options else [options["path"]]
        )
        self.pages, self.cap = (
            int(options[key]) if key in options else None
            for key in ("pages", "maxPages")
        )
        self.connections = int(options.get("connections", DEFAULT_CONNECTIONS))
        if self.cap is not None and self.cap < 1:
            raise ValueError("maxPages must be at least 1.")

    def partitions(self) -> list[InputPartition]:
        if self.pages is None:
            return [InputPartition(url) for url in self.urls]
        last_page = min(self.pages, self.cap or self.pages)
        return [
            InputPartition(range(first_page, last_page + 1, self.connections))
            for first_page in range(1, self.connections + 1)
        ]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        if self.pages is None:
            yield from follow_next_links(self.get, partition.value, self.cap)
            return
        for url in self.urls:
            for page in partition.value:
                yield request_page(self.get, url.replace("{page}", str(page)), page)


def register(spark: SparkSession, get: Transport = http_get) -> None:
    """Register the ``paged_json`` data source with the session."""

    class PagedJson(DataSource):
        @classmethod
        def name(cls) -> str:
            return "paged_json"

        def schema(self) -> str:
            return RESPONSE_SCHEMA

        def reader(self, schema) -> PagedReader:
            return PagedReader(self.options, get)

    spark.dataSource.register(PagedJson)
