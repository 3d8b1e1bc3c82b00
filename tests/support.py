"""Test helpers for building small tables and comparing results."""

import importlib
import json
import pkgutil
from collections import Counter
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

import cardlake
from cardlake.cards import FIELDS, SERVING_COLUMNS
from cardlake.definitions import load_sql_definitions, with_common_ctes
from cardlake.operators import chains, joins, matching
from cardlake.sources.tables import InputTables

_TEXT = pa.string()
_ID = pa.int64()
_DAY = pa.date32()
_TIME = pa.timestamp("us")
_CARD_STRUCT = pa.struct(
    {field: pa.list_(_TEXT) if field == "subtypes" else _TEXT for field in FIELDS}
)
_SERVING_SCHEMA = dict.fromkeys(SERVING_COLUMNS, _TEXT)

SCHEMAS = {
    "fetch_runs": dict(
        run_id=_ID, feed=_TEXT, start_url=_TEXT, run_date=_DAY, started_at=_TIME
    ),
    "api_responses": dict(
        run_id=_ID,
        url=_TEXT,
        page=pa.int32(),
        fetched_at=_TIME,
        elapsed_ms=pa.int32(),
        status=pa.int32(),
        link=_TEXT,
        body=_TEXT,
    ),
    "raw_pages": dict(
        page_id=_ID,
        snapshot_date=_DAY,
        feed=_TEXT,
        landed_at=_TIME,
        cards=pa.list_(_CARD_STRUCT),
    ),
    "final_cards": dict(snapshot_date=_DAY, **_SERVING_SCHEMA),
    "served_cards": _SERVING_SCHEMA,
    "search_requests": dict(
        request_id=_ID, visitor_id=_ID, requested_at=_TIME, logged_at=_TIME, term=_TEXT
    ),
}

NOON = datetime(2025, 1, 5, 12)


def day(day_number: int) -> date:
    return date(2025, 1, 1) + timedelta(days=day_number - 1)


def card(name: str, **overrides) -> dict:
    return {"id": name, "name": name, "imageurl": f"img/{name}"} | overrides


def page(page_id: int, day_number: int, *cards: dict | None, feed: str = "a") -> dict:
    return dict(
        page_id=page_id,
        snapshot_date=day(day_number),
        feed=feed,
        landed_at=NOON,
        cards=list(cards),
    )


def make_final_card(day_number: int, name: str, **overrides) -> dict:
    return (
        dict.fromkeys(SERVING_COLUMNS, "")
        | dict(snapshot_date=day(day_number), name=name, imageurl="img")
        | overrides
    )


def run(run_id: int, feed: str = "a", day_number: int = 5) -> dict:
    """Build a fetch run row whose start time increases with ``run_id``."""
    started_at = NOON + timedelta(minutes=run_id)
    return dict(
        run_id=run_id,
        feed=feed,
        start_url=url(1),
        run_date=day(day_number),
        started_at=started_at,
    )


def url(page_number: int) -> str:
    return f"https://api.example/cards?page={page_number}"


def make_response(
    run_id: int, page_number: int, *names: str, to: int | None = None, **overrides
) -> dict:
    """Build an API response row with one card per name and an optional next link to page ``to``."""
    body = json.dumps(
        {
            "cards": [
                {"id": name, "name": name, "imageUrl": f"img/{name}"} for name in names
            ]
        }
    )
    link = None if to is None else f'<{url(to)}>; rel="next"'
    defaults = dict(
        run_id=run_id,
        url=url(page_number),
        page=page_number,
        fetched_at=NOON,
        status=200,
        link=link,
        body=body,
    )
    return defaults | overrides


def make_request(
    request_id: int, term: str | None, minutes: float = 0, visitor_id: int | None = 1
) -> dict:
    timestamp = NOON + timedelta(minutes=minutes)
    return dict(
        request_id=request_id,
        visitor_id=visitor_id,
        requested_at=timestamp,
        logged_at=timestamp,
        term=term,
    )


def make_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table]))


def make_df(spark, table: str, rows: list[dict]):
    """Create a DataFrame with the schema of the given input table. Missing columns are null."""
    return arrow_to_df(spark, make_arrow_table(table, rows))


def arrow_to_df(spark, table: pa.Table):
    with setting(spark, "spark.sql.timestampType", "TIMESTAMP_NTZ"):
        return (
            spark.createDataFrame(table)
            if table.num_rows
            else spark.createDataFrame(table).limit(0)
        )


def columns(spark, **values: list):
    return arrow_to_df(spark, pa.table(values))


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    """Write all input tables as Parquet. Tables not provided are written empty."""
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, rows.get(table, [])), data_dir / f"{table}.parquet"
        )
    return str(data_dir)


class StreamInputDir:
    """A streaming file source directory for one input table."""

    def __init__(self, spark, tmp_path, table):
        self.folder = tmp_path / f"{table}.parquet"
        self.table = table
        self.folder.mkdir()
        self.stream = InputTables(spark, str(tmp_path)).stream(table, files_per_batch=1)

    def deliver(self, batch):
        pq.write_table(
            make_arrow_table(self.table, batch),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def rows(result, *column_names: str) -> Counter:
    """Convert a DataFrame or Arrow table to a multiset of row tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    records = zip(
        *(table.column(name).to_pylist() for name in column_names or table.column_names)
    )
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in records
    )


def values(result, column_name: str) -> list:
    """Return a column's values in ascending order, nulls last."""
    column_values = [value for (value,) in rows(result, column_name).elements()]
    return sorted(column_values, key=lambda value: (value is None, value))


def run_reference_sql(data_dir: str, job_name: str) -> pa.Table:
    """Run a job's SQL definition in DuckDB and return the result."""
    return _query_duckdb(data_dir, load_sql_definitions()[job_name])


def sql(data_dir: str, query: str) -> pa.Table:
    return _query_duckdb(data_dir, with_common_ctes(query))


def _query_duckdb(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def get_job(name: str):
    """Look up a job function by name. Jobs take ``(spark, data_dir)``."""
    for module in pkgutil.walk_packages(cardlake.__path__, "cardlake."):
        if (
            module.name.startswith(("cardlake.plans.", "cardlake.streaming."))
            and not module.ispkg
        ):
            job = vars(importlib.import_module(module.name)).get(name)
            if job is not None:
                return job
    raise LookupError(name)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_columns(df) -> list[set[str]]:
    """Return the column names of each shuffle in the initial physical plan of ``df``."""
    shuffle_columns = []
    nodes = [df._jdf.queryExecution().executedPlan().initialPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            shuffle_columns.append(set(node.schema().fieldNames()))
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return shuffle_columns


@contextmanager
def setting(spark, key: str, value: str):
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


@contextmanager
def large_data_paths(spark):
    """Force large-data code paths on small inputs: no auto-broadcast, salted keys and small blocks."""
    with patch.object(joins, "SLICE_ROWS", 3), patch.object(chains, "BLOCK_PAGES", 4):
        with patch.object(matching, "FIRST_RANGE", 12), setting(
            spark, "spark.sql.autoBroadcastJoinThreshold", "-1"
        ):
            yield


def run_concurrently(request, run_job: Callable[[str], object]) -> dict[str, Future]:
    """Call ``run_job`` concurrently with the ``name`` parameter of each selected test that uses this fixture.

    Small Spark jobs spend most of their time in query planning, which uses only one core per job.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(run_job, name)
            for name in [test.callspec.params["name"] for test in tests]
        }


class Stopped(Exception):
    """Raised to simulate a killed job."""


def stop(*_):
    raise Stopped


@contextmanager
def stopping_before_commit(table):
    """Simulate a job being killed after ``table`` writes its files but before it commits the new version."""
    table._commit = stop
    try:
        yield
    finally:
        del table._commit
