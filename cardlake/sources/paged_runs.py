"""Batch and streaming Spark data source that paginates through many fetch runs.

The source reads *cursors*: rows holding a run's next URL and the URLs it has visited. Each cursor file is one
partition, whose task follows next links through a `TransportFactory` for either the live or a recorded API.

Batch reads push down filters on ``run_id`` and ``page`` to avoid unnecessary requests. In streaming reads, an offset
is a *step*: a set of cursors and the number of pages each may advance. The last row of an unfinished run carries
its updated cursor, and the consumer that writes the rows uses those cursors to add the next step.
"""

import json
import math
import sys
import uuid
from collections.abc import Iterator
from contextlib import closing

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    LessThan,
    LessThanOrEqual,
)

from cardlake.scratch import new_scratch_path
from cardlake.sources.http import DEFAULT_CONNECTIONS, TransportFactory, LinkPaginator
from cardlake.sources.recorded import resolve_file_system, open_parquet
from cardlake.sources.tables import RESPONSE_SCHEMA
from cardlake.storage.files import Folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A response with its run metadata and validation outcome. ``page`` is the 1-based request number within the run.
FETCH_SCHEMA = (
    f"run_id bigint, feed string, run_date date, {RESPONSE_SCHEMA}, outcome string"
)

# Resume state that a stream adds to the last row of an unfinished run.
RESUME_STATE_SCHEMA = "next_url string, visited binary"

_CURSOR_COLUMNS = ["run_id", "feed", "run_date", "next_url", "visited"]


class RunReader(DataSourceReader):
    """Batch reader that paginates each run to the end, or to the last page the pushed filters can match."""

    def __init__(self, api: TransportFactory, files: list[str]):
        self.api, self.files = api, files
        self.last_page, self.run_ids = math.inf, None

    def pushFilters(self, filters: list[Filter]) -> list[Filter]:
        for predicate in filters:
            values = (
                [predicate.value]
                if isinstance(predicate, EqualTo)
                else predicate.value if isinstance(predicate, In) else None
            )
            if values is not None and predicate.attribute == ("run_id",):
                self.run_ids = (
                    set(values)
                    if self.run_ids is None
                    else self.run_ids.intersection(values)
                )
            elif values is not None and predicate.attribute == ("page",):
                self.last_page = min(
                    self.last_page, max(filter(None, values), default=0)
                )
            elif isinstance(
                predicate, (LessThan, LessThanOrEqual)
            ) and predicate.attribute == ("page",):
                self.last_page = min(
                    self.last_page, predicate.value - isinstance(predicate, LessThan)
                )
        # Reaching a page requires fetching all earlier pages, so Spark still has to apply every filter.
        return filters

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(file) for file in self.files]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        return (
            row[:-2]
            for row in _advance(
                self.api, partition.value, math.inf, self.last_page, self.run_ids
            )
        )


class RunStreamReader(DataSourceStreamReader):
    """Stream reader that uses the latest step in a `StreamStepLog` folder as its offset."""

    def __init__(self, api: TransportFactory, folder: str):
        self.api, self.folder = api, folder

    def initialOffset(self) -> dict:
        return {"step": 0}

    def latestOffset(self) -> dict:
        file_system, folder = resolve_file_system(self.folder)
        entries = file_system.get_file_info(
            fs.FileSelector(folder, allow_not_found=True)
        )
        latest_path = max(
            (entry.path for entry in entries if entry.extension == "json"), default=None
        )
        if latest_path is None:
            return self.initialOffset()
        with file_system.open_input_stream(latest_path) as stream:
            return json.loads(stream.readall())

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        files = end["cursors"] if end["step"] > start["step"] else []
        return [
            InputPartition((file, end["pages"], end["last_page"] or math.inf))
            for file in files
        ]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        return _advance(self.api, *partition.value)


class StreamStepLog:
    """Log of a stream's steps, numbered from 1. Add a step only after the output of all earlier steps is written."""

    def __init__(
        self, spark: SparkSession, root: str, page_cap: int | None, connections: int
    ):
        self._spark = spark
        self._folder = Folder(spark, root)
        self._page_cap = page_cap
        self._connections = connections

    def count(self) -> int:
        return len(self._folder.names("offsets"))

    def add(self, cursors: DataFrame, num_pages: int) -> None:
        """Append a step that advances each of ``cursors`` by up to ``num_pages``."""
        files = _write_cursors(
            cursors,
            f"{self._folder.path}/cursors/{uuid.uuid4().hex}",
            self._connections,
        )
        offset = {
            "step": self.count() + 1,
            "cursors": files,
            "pages": num_pages,
            "last_page": self._page_cap,
        }
        self._folder.create(f"offsets/{offset['step']:08d}.json", json.dumps(offset))

    def stream(self, api: TransportFactory) -> DataFrame:
        """Stream each step's responses as one micro-batch, with `FETCH_SCHEMA` and `RESUME_STATE_SCHEMA` columns."""
        schema = f"{FETCH_SCHEMA}, {RESUME_STATE_SCHEMA}"
        return self._spark.readStream.load(
            f"{self._folder.path}/offsets", _register(self._spark, api), schema
        )


def build_initial_cursors(runs: DataFrame) -> DataFrame:
    """Create a cursor at the ``start_url`` of each run."""
    return runs.withColumns({"next_url": F.col("start_url"), "visited": F.lit(b"")})


def read_runs(
    runs: DataFrame, api: TransportFactory, connections: int = DEFAULT_CONNECTIONS
) -> DataFrame:
    """Return each run's paginated responses in `FETCH_SCHEMA`. Enables filter pushdown for the session.

    Every action repeats the requests, so write the result to storage first. This matters most for queries that
    read it twice, because Spark keeps only one set of pushed filters per loaded source.
    """
    spark = runs.sparkSession
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    files = _write_cursors(
        build_initial_cursors(runs), new_scratch_path(spark, "cursors"), connections
    )
    responses = spark.read.load(
        format=_register(spark, api), schema=FETCH_SCHEMA, cursors=json.dumps(files)
    )
    # Always push a filter, since a query without one would inherit the previous query's filters.
    return responses.filter(F.col("page") >= 1)


def _register(spark: SparkSession, api: TransportFactory) -> str:
    """Register a data source backed by ``api`` and return its format name."""
    format_name = f"paged_runs_{uuid.uuid4().hex}"

    class PagedRuns(DataSource):
        @classmethod
        def name(cls) -> str:
            return format_name

        def reader(self, schema) -> RunReader:
            return RunReader(api, json.loads(self.options["cursors"]))

        def streamReader(self, schema) -> RunStreamReader:
            return RunStreamReader(api, self.options["path"])

    spark.dataSource.register(PagedRuns)
    return format_name


def _write_cursors(cursors: DataFrame, path: str, connections: int) -> list[str]:
    cursors.select(_CURSOR_COLUMNS).repartitionByRange(
        connections, "run_id"
    ).sortWithinPartitions("run_id").write.parquet(path)
    folder = Folder(cursors.sparkSession, path)
    return [f"{folder.path}/{name}" for name in folder.names()]


def _advance(
    api: TransportFactory,
    cursor_file: str,
    num_pages: float,
    last_page: float,
    run_ids: set | None = None,
) -> Iterator[tuple]:
    """Fetch up to ``num_pages`` for each cursor in ``cursor_file``, without going past ``last_page``."""
    with closing(open_parquet(cursor_file)) as cursors:
        for batch in cursors.iter_batches(batch_size=256, use_threads=False):
            for run_id, *run_metadata, url, visited in zip(*batch.to_pydict().values()):
                if run_ids is not None and run_id not in run_ids:
                    continue
                paginator = LinkPaginator(api(run_id), url, visited)
                step_end_page = paginator.pages + num_pages
                for response, outcome in paginator.advance(
                    min(step_end_page, last_page)
                ):
                    should_resume = (
                        paginator.next_url is not None
                        and response.page == step_end_page < last_page
                    )
                    cursor = (
                        (paginator.next_url, paginator.visited)
                        if should_resume
                        else (None, None)
                    )
                    yield run_id, *run_metadata, *response, outcome, *cursor
