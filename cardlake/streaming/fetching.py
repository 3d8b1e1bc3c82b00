"""Resumable ingestion that uses the paginated API as a streaming source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.scratch import new_scratch_path
from cardlake.sources import http
from cardlake.sources.paged_runs import (
    FETCH_SCHEMA,
    RESUME_STATE_SCHEMA,
    StreamStepLog,
    build_initial_cursors,
)
from cardlake.sources.recorded import recorded_api
from cardlake.sources.tables import InputTables
from cardlake.storage.versioned import VersionedTable
from cardlake.streaming import batches

PAGES_PER_BATCH = 16

# For long runs, the pages fetched per batch grow up to this multiple of the initial value.
_MAX_GROWTH_FACTOR = 32


def fetch_log_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the table where `fetch_feeds` logs every response, partitioned by ``batch``."""
    return VersionedTable(
        spark, root, f"{FETCH_SCHEMA}, {RESUME_STATE_SCHEMA}, batch bigint", "batch"
    )


def fetch_feeds(
    runs: DataFrame,
    transport_factory: http.TransportFactory,
    fetch_log: VersionedTable,
    max_pages: int | None = None,
    pages_per_batch: int = PAGES_PER_BATCH,
    connections: int = http.DEFAULT_CONNECTIONS,
) -> None:
    """Follow each run's pagination links until the last page, a failure, a cycle or ``max_pages``, logging all responses.

    Each batch fetches ``pages_per_batch`` pages per unfinished run and commits them with the run's resume
    state. For the few long runs, the page count then doubles with each batch, up to a limit.

    On restart, the job first finishes interrupted runs, then starts those not yet in ``fetch_log``.
    Only requests from an uncommitted batch are repeated.
    """
    if min(pages_per_batch, connections, 1 if max_pages is None else max_pages) < 1:
        raise ValueError(
            "The page cap, the pages of a batch and the connections must be at least 1."
        )
    steps = StreamStepLog(
        fetch_log.spark, f"{fetch_log.root}/_steps", max_pages, connections
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A committed batch is not evaluated on replay, so it sends no requests.
        if not batches.is_batch_applied(fetch_log, batch_id):
            fetch_log.append(
                batch_df.withColumn("batch", F.lit(batch_id)),
                {"batch": batch_id, "step": steps.count()},
            )
        if fetch_log.version().notes["step"] == steps.count():
            unfinished_runs = fetch_log.read([batch_id]).filter(
                F.col("next_url").isNotNull()
            )
            if (first_row := unfinished_runs.select("page").first()) is not None:
                steps.add(
                    unfinished_runs,
                    min(first_row.page, _MAX_GROWTH_FACTOR * pages_per_batch),
                )

    query = batches.start(
        steps.stream(transport_factory),
        fetch_log,
        process_batch,
        {"processingTime": "0 seconds"},
    )
    try:
        query.processAllAvailable()
        new_runs = runs.join(
            fetch_log.read().filter(F.col("page") == 1), "run_id", "left_anti"
        )
        if not new_runs.isEmpty():
            steps.add(build_initial_cursors(new_runs), pages_per_batch)
            # The first call can return early if a trigger polled for steps just before this one was added.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()


def get_landed_requests(fetch_log: VersionedTable) -> DataFrame:
    """Return one row per logged request, numbered within its run."""
    requests = fetch_log.read().withColumnRenamed("page", "fetch_no")
    return requests.select(
        "run_id",
        "fetch_no",
        "feed",
        "run_date",
        "url",
        "outcome",
        "status",
        "link",
        "body",
    )


def stream_fetch_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every run as a stream from recorded API responses, and return the logged requests."""
    tables = InputTables(spark, data_dir)
    fetch_log = fetch_log_table(spark, new_scratch_path(spark, "fetched"))
    fetch_feeds(tables.fetch_runs(), recorded_api(tables.api_responses()), fetch_log)
    return get_landed_requests(fetch_log)
