"""Serve recorded responses in place of the live API, for replays and offline use."""

import sys
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial

import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.scratch import new_scratch_path
from cardlake.sources.http import HttpResult, Transport
from cardlake.storage.files import Folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_REQUEST_KEY = ["run_id", "url"]

# A task decodes one row group to serve a request, and caches the last few for the run's subsequent pages.
_GROUP_BYTES, _HELD_GROUPS = 1 << 20, 16


class RecordedApi:
    """A `TransportFactory` backed by files sorted by run and URL. Unrecorded requests return an empty `HttpResult`.

    Only the ``files`` paths and their maximum request keys, ``max_keys``, are serialized with a task.
    """

    def __init__(self, max_keys: list[tuple[int, str]], files: list[str]):
        self._last_requests = max_keys
        self._files = files
        self._held = {}
        self._footer: tuple[str, pq.FileMetaData] | None = None

    def __call__(self, run_id: int) -> Transport:
        return partial(self._answer, run_id)

    def _answer(self, *request_key) -> HttpResult:
        file_index = bisect_left(self._last_requests, request_key)
        for file in self._files[file_index : file_index + 1]:
            for group in self._groups_around(file, request_key):
                if response := self._answers(file, group).get(request_key):
                    return response
        return HttpResult()

    def _groups_around(self, file: str, request_key: tuple) -> Iterator[int]:
        if self._footer is None or self._footer[0] != file:
            with open_parquet(file) as parquet_file:
                self._footer = file, parquet_file.metadata
        footer = self._footer[1]
        for group in range(footer.num_row_groups):
            column_stats = (
                footer.row_group(group).column(column).statistics
                for column in range(len(request_key))
            )
            if all(
                not (stats and stats.has_min_max) or stats.min <= value <= stats.max
                for stats, value in zip(column_stats, request_key)
            ):
                yield group

    def _answers(self, file: str, group: int) -> dict[tuple, HttpResult]:
        if (file, group) not in self._held:
            if len(self._held) == _HELD_GROUPS:
                del self._held[next(iter(self._held))]
            with open_parquet(file) as parquet_file:
                rows = zip(
                    *parquet_file.read_row_group(group, use_threads=False)
                    .to_pydict()
                    .values()
                )
            self._held[file, group] = {
                (run_id, url): HttpResult(*response) for run_id, url, *response in rows
            }
        return self._held[file, group]


def recorded_api(responses: DataFrame) -> RecordedApi:
    """Deduplicate, sort and write ``responses`` to the shared folder so that any task can look them up."""
    spark = responses.sparkSession
    path = Folder(spark, new_scratch_path(spark, "recorded-api")).path
    deduplicated = responses.select(*_REQUEST_KEY, *HttpResult._fields).dropDuplicates(
        _REQUEST_KEY
    )
    deduplicated.orderBy(_REQUEST_KEY).write.option(
        "parquet.block.size", _GROUP_BYTES
    ).parquet(path)
    stored_responses = spark.read.schema(deduplicated.schema).parquet(path)
    max_key_by_file = stored_responses.groupBy("_metadata.file_name").agg(
        F.max(F.struct(_REQUEST_KEY))
    )
    upper_bounds = sorted(
        (tuple(max_key), name) for name, max_key in max_key_by_file.collect()
    )
    return RecordedApi(
        [max_key for max_key, _ in upper_bounds],
        [f"{path}/{name}" for _, name in upper_bounds],
    )


def resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and path."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), rest
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else path)


def open_parquet(path: str) -> pq.ParquetFile:
    file_system, file_path = resolve_file_system(path)
    return pq.ParquetFile(file_path, filesystem=file_system)
