"""Detect stalled runs whose next page does not arrive before its deadline.

A *request* is one URL that a run expects a response for. Spark keeps state per request: its earliest deadline and
response time. This aggregate is insensitive to row order and duplicates, and it spreads a run with many pages across
all tasks. Stream time is the maximum event time seen so far, and a pending request times out once stream time passes
its deadline.

Spark's built-in event-time timeouts require a watermark, which would drop the late rows needed to retract false
alerts. Instead, the few requests with a future deadline are kept in a small table that each micro-batch checks
against the stream time.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardlake.cards import HTTP_TIMEOUT
from cardlake.operators.ranking import top_per_group
from cardlake.operators.responses import RESPONSE_KEY, annotate_responses
from cardlake.scratch import new_scratch_path
from cardlake.sources.tables import InputTables
from cardlake.storage.versioned import VersionedTable
from cardlake.streaming import batches
from cardlake.streaming.deltas import DeltaTable

TIMEOUT = timedelta(seconds=HTTP_TIMEOUT)

# ``feed`` is set only on the request for a run's first page.
_PENDING_REQUEST_SCHEMA = (
    "run_id bigint, url string, feed string, deadline timestamp_ntz"
)


@dataclass(frozen=True)
class StallWatch:
    """State tables for stall detection.

    ``verdicts`` holds each run's first request and all timed-out requests. ``waiting`` holds the pending requests.
    """

    verdicts: DeltaTable
    waiting: VersionedTable

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "StallWatch":
        def get_latest_verdicts(verdicts: DataFrame) -> DataFrame:
            return top_per_group(verdicts, RESPONSE_KEY, [F.desc("revision")], 1)

        verdicts = DeltaTable(
            spark,
            f"{root}/verdicts",
            f"{_PENDING_REQUEST_SCHEMA}, is_missed boolean, revision bigint",
            get_latest_verdicts,
        )
        return cls(
            verdicts, VersionedTable(spark, f"{root}/waiting", _PENDING_REQUEST_SCHEMA)
        )

    def time(self) -> datetime:
        """Return the maximum event time processed so far."""
        return datetime.fromisoformat(
            self.waiting.version().notes.get("time", datetime.min.isoformat())
        )

    def runs(self) -> DataFrame:
        """Return each known run with ``is_stalled`` and, if stalled, its first missed deadline and awaited URL."""
        first_missed = F.min(F.when(F.col("is_missed"), F.struct("deadline", "url")))
        run_statuses = (
            self.verdicts.read()
            .groupBy("run_id")
            .agg(
                F.max("feed").alias("feed"),
                first_missed.isNotNull().alias("is_stalled"),
                first_missed["deadline"].alias("stalled_at"),
                first_missed["url"].alias("awaited_url"),
            )
        )
        return run_statuses.filter(F.col("feed").isNotNull())


def start_stall_detection(
    runs: DataFrame,
    responses: DataFrame,
    watch: StallWatch,
    timeout: timedelta = TIMEOUT,
    trigger: batches.Trigger = None,
) -> StreamingQuery:
    """Alert on each request pending longer than ``timeout``, and retract the alert if a late row met the deadline.

    The timeout for ``start_url`` begins when the run starts, and the timeout for a valid response's next link begins
    when that response was fetched. Any status counts as a response, including errors. State is never evicted because
    rows can arrive arbitrarily late, so use the RocksDB state store for long-running streams.
    """
    event_time = F.col("time")
    annotated = annotate_responses(responses).withColumnRenamed("fetched_at", "time")
    null_ts = F.lit(None).cast("timestamp_ntz")
    response = F.struct(
        "url",
        null_ts.alias("deadline"),
        F.when(F.col("status").isNotNull(), event_time).alias("answered_at"),
    )
    next_request = F.struct(
        F.col("next_url").alias("url"),
        (event_time + timeout).alias("deadline"),
        null_ts.alias("answered_at"),
    )
    has_next_page = F.col("problem").isNull() & F.col("next_url").isNotNull()
    event_array = F.when(has_next_page, F.array(response, next_request)).otherwise(
        F.array(response)
    )
    events = annotated.select("run_id", event_time, F.inline(event_array))
    run_starts = runs.select(
        "run_id",
        "feed",
        F.col("start_url").alias("url"),
        F.col("started_at").alias("time"),
    )
    request_events = events.unionByName(
        run_starts.withColumn("deadline", event_time + timeout),
        allowMissingColumns=True,
    )
    min_aggs = (
        F.min(column).alias(column) for column in ("feed", "deadline", "answered_at")
    )
    request_states = request_events.groupBy(RESPONSE_KEY).agg(
        *min_aggs, F.max(event_time).alias("time")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with batches.held(batch) as updates:
            # Consume the whole batch even if it was already applied; Spark needs this to commit its state.
            stream_time = max(
                watch.time(), updates.agg(F.max(event_time)).first()[0] or datetime.min
            )
            if not batches.is_batch_applied(watch.waiting, batch_id):
                _evaluate_deadlines(watch, updates, stream_time, batch_id)

    return batches.start(
        request_states, watch.waiting, process_batch, trigger, "update"
    )


def expire_pending_requests(watch: StallWatch, until: datetime = datetime.max) -> None:
    """Time out all pending requests, or only those due before ``until``.

    Call this once the stream has stopped and no more rows will arrive.
    """
    pending = watch.waiting.read()
    is_due = F.col("deadline") < _timestamp_literal(until)
    watch.verdicts.append(
        _with_revision(
            watch, pending.filter(is_due).withColumn("is_missed", F.lit(True))
        )
    )
    watch.waiting.overwrite(pending.filter(~is_due))


def _evaluate_deadlines(
    watch: StallWatch, updates: DataFrame, stream_time: datetime, batch_id: int
) -> None:
    unchanged = watch.waiting.read().join(updates, RESPONSE_KEY, "left_anti")
    is_unmet = F.col("deadline").isNotNull() & ~F.coalesce(
        F.col("answered_at") <= F.col("deadline"), F.lit(False)
    )
    requests = updates.unionByName(unchanged, allowMissingColumns=True)
    requests = requests.withColumn(
        "is_missed", is_unmet & (F.col("deadline") < _timestamp_literal(stream_time))
    )

    should_emit = F.col("is_missed") | F.col("feed").isNotNull()
    retractions = requests.filter(~should_emit).join(
        watch.verdicts.deltas().filter("is_missed"), RESPONSE_KEY, "left_semi"
    )
    watch.verdicts.add(
        _with_revision(watch, requests.filter(should_emit).unionByName(retractions)),
        batch_id,
    )
    watch.waiting.discard_own_unused()
    watch.waiting.overwrite(
        requests.filter(is_unmet & ~F.col("is_missed")),
        {"batch": batch_id, "time": stream_time.isoformat()},
    )


def _with_revision(watch: StallWatch, verdicts: DataFrame) -> DataFrame:
    return verdicts.withColumn("revision", F.lit(watch.verdicts.version().number))


def _timestamp_literal(timestamp: datetime) -> Column:
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def stream_stalled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the runs and their responses, expire all pending requests, and return each run's stall status."""
    tables = InputTables(spark, data_dir)
    watch = StallWatch.at(spark, new_scratch_path(spark, "stalls"))
    start_stall_detection(
        tables.stream("fetch_runs"), tables.stream("api_responses"), watch
    ).awaitTermination()
    expire_pending_requests(watch)
    return watch.runs()
