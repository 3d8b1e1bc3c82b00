"""Fetch pages from the live API on the executors.

Responses have the columns of the ``api_responses`` table, plus any others passed through from the
input row. Failed requests are returned as ordinary rows and left to fetch validation. Results are
lazy and every action would repeat the requests, so write them to storage before using them.
"""

import hashlib
import json
import math
import re
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from http.client import HTTPException
from itertools import batched, chain
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardlake.cards import MIN_HTTP_ERROR_STATUS, HTTP_TIMEOUT
from cardlake.functions.links import link_entry_regex
from cardlake.sources.tables import RESPONSE_SCHEMA

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Default limit on concurrent requests. Callers can raise it if the API supports more.
DEFAULT_CONNECTIONS = 8

_NEXT_LINK_PATTERN = re.compile(link_entry_regex("next"))
_ROWS_PER_BATCH = 64
_DIGEST_BYTES = 16


class HttpResult(NamedTuple):
    """The result of an HTTP request. All fields are None if no response was received."""

    status: int | None = None
    link: str | None = None
    body: str | None = None


class ResponseRecord(NamedTuple):
    """A response with its request metadata, in table column order."""

    url: str
    page: int
    fetched_at: datetime
    elapsed_ms: int
    status: int | None
    link: str | None
    body: str | None


Transport = Callable[[str], HttpResult]

# Returns the transport to use for a given run ID.
TransportFactory = Callable[[int], Transport]


class LinkPaginator:
    """A resumable paginator that follows next links. ``next_url`` and ``visited`` are its complete resume state."""

    def __init__(self, get: Transport, next_url: str | None, visited: bytes = b""):
        self._get, self.next_url = get, next_url
        self._digests = set(map(bytes, batched(visited, _DIGEST_BYTES)))

    @property
    def pages(self) -> int:
        return len(self._digests)

    @property
    def visited(self) -> bytes:
        return b"".join(sorted(self._digests))

    def advance(
        self, last_page: float = math.inf
    ) -> Iterator[tuple[ResponseRecord, str]]:
        """Yield each response and its `outcome` until pagination ends, fails, hits a cycle or reaches ``last_page``."""
        while self.next_url is not None and self.pages < last_page:
            self._digests.add(_hash_url(self.next_url))
            response = request_page(self._get, self.next_url, self.pages)
            fetch_outcome = outcome(response)
            next_links = _NEXT_LINK_PATTERN.findall(response.link or "")
            has_next = (
                fetch_outcome == "ok"
                and next_links
                and _hash_url(next_links[-1]) not in self._digests
            )
            self.next_url = next_links[-1] if has_next else None
            yield response, fetch_outcome


def live_api(run_id: int) -> Transport:
    """`TransportFactory` for the live API. Every run uses the same transport."""
    return http_get


def http_get(url: str) -> HttpResult:
    """Send a GET request with a timeout and no retries."""
    # Next links are untrusted input, and urllib would otherwise open local files on the executor.
    if not url.lower().startswith(("http://", "https://")):
        return HttpResult()
    try:
        try:
            response = urllib.request.urlopen(url, timeout=HTTP_TIMEOUT)
        except urllib.error.HTTPError as error:
            response = error
        with response:
            link = ", ".join(response.headers.get_all("Link", [])) or None
            charset = response.headers.get_content_charset("utf-8")
            return HttpResult(
                response.status, link, response.read().decode(charset, "replace")
            )
    except (OSError, HTTPException, ValueError, LookupError):
        return HttpResult()


def request_page(get: Transport, url: str, page: int) -> ResponseRecord:
    """Request one page and record the response timestamp and latency."""
    start_time = time.monotonic()
    result = get(url)
    elapsed_ms = int((time.monotonic() - start_time) * 1000)
    return ResponseRecord(
        url, page, datetime.now(UTC).replace(tzinfo=None), elapsed_ms, *result
    )


def outcome(response: HttpResult | ResponseRecord) -> str:
    """Apply fetch validation during pagination, returning 'no_answer', 'http_error', 'not_json' or 'ok'."""
    if response.status is None:
        return "no_answer"
    if response.status >= MIN_HTTP_ERROR_STATUS:
        return "http_error"
    try:
        # len skips unnecessary number conversion; int rejects NaN and Infinity, which are not valid JSON.
        json.loads(
            response.body or "", parse_int=len, parse_float=len, parse_constant=int
        )
    except (ValueError, RecursionError):
        return "not_json"
    return "ok"


def follow_next_links(
    get: Transport, url: str, page_cap: int | None = None
) -> Iterator[ResponseRecord]:
    """Yield responses starting at ``url`` until pagination ends, fails, hits a cycle or reaches ``page_cap``."""
    return (
        response
        for response, _ in LinkPaginator(get, url).advance(
            math.inf if page_cap is None else page_cap
        )
    )


def fetch_chains(
    runs: DataFrame,
    get: Transport = http_get,
    page_cap: int | None = None,
    connections: int = DEFAULT_CONNECTIONS,
) -> DataFrame:
    """Follow next links from each row's ``start_url``. Runs are fetched in parallel, and each run's pages sequentially."""
    return _fetch_responses(
        runs,
        ["start_url"],
        lambda url: follow_next_links(get, url, page_cap),
        connections,
    )


def fetch_pages(
    requests: DataFrame,
    get: Transport = http_get,
    connections: int = DEFAULT_CONNECTIONS,
) -> DataFrame:
    """Request each row's ``url`` once, labeled with its ``page``. Pages are fetched in parallel, even within a run."""
    return _fetch_responses(
        requests,
        ["url", "page"],
        lambda url, page: [request_page(get, url, page)],
        connections,
    )


def _hash_url(url: str) -> bytes:
    return hashlib.blake2b(
        url.encode(errors="replace"), digest_size=_DIGEST_BYTES
    ).digest()


def _fetch_responses(
    df: DataFrame, arg_columns: list[str], fetch: Callable, connections: int
) -> DataFrame:
    """Call ``fetch`` with each row's ``arg_columns`` and emit one row per response, passing other columns through."""
    passthrough_schema = df.drop(*arg_columns).schema
    schema = StructType([*passthrough_schema, *StructType.fromDDL(RESPONSE_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)
    passthrough_columns = passthrough_schema.names

    def iter_responses(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            for response in fetch(*(row[name] for name in arg_columns)):
                yield {
                    name: row[name] for name in passthrough_columns
                } | response._asdict()

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(iter_responses(batches), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return df.repartition(connections, *df.columns).mapInArrow(fetch_partition, schema)
