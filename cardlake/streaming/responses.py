"""Streaming jobs that ingest and monitor API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardlake.functions import links
from cardlake.operators.responses import RESPONSE_KEY, annotate_responses, is_http_error
from cardlake.scratch import new_scratch_path
from cardlake.sources.tables import SCHEMAS, InputTables
from cardlake.storage.layers import RawArchive
from cardlake.storage.versioned import VersionedTable
from cardlake.streaming import batches
from cardlake.streaming.deltas import DeltaTable

_HTTP_TOO_MANY_REQUESTS = 429

_RUN_TOTALS_SCHEMA = (
    "expected_pages bigint, failed_responses bigint, last_fetched_at timestamp_ntz"
)


def quarantine_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the table for responses that fail validation, stored in full with the reason in ``problem``."""
    schema = f"{SCHEMAS['api_responses']}, problem string, fetch_date date"
    return VersionedTable(spark, root, schema, "fetch_date")


def start_landing(
    responses: DataFrame,
    archive: RawArchive,
    quarantine: VersionedTable,
    trigger: batches.Trigger = None,
) -> StreamingQuery:
    """Deduplicate responses, then archive valid ones and quarantine invalid ones, partitioned by fetch date."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_pages = batch_df.filter(F.col("problem").isNull()).select(
            *RESPONSE_KEY,
            F.col("page").alias("page_id"),
            F.col("fetched_at").alias("landed_at"),
            F.col("body").alias("page"),
            F.col("fetch_date").alias("snapshot_date"),
        )
        batches.append(archive, batch_id, valid_pages)
        batches.append(
            quarantine, batch_id, batch_df.filter(F.col("problem").isNotNull())
        )

    annotated_df = annotate_responses(responses).select(
        *responses.columns, "problem", F.to_date("fetched_at").alias("fetch_date")
    )
    return batches.start_deduplicated(
        annotated_df, RESPONSE_KEY, "fetched_at", archive, process_batch, trigger
    )


def landing_report(archive: RawArchive, quarantine: VersionedTable) -> DataFrame:
    """Report whether each response was landed or quarantined, with card counts for landed responses."""
    landed_df = archive.pages().select(
        *RESPONSE_KEY,
        F.col("snapshot_date").alias("fetch_date"),
        F.lit("landed").alias("outcome"),
        F.coalesce(F.array_size("cards"), F.lit(0)).alias("card_count"),
    )
    quarantined_df = quarantine.read().select(
        *RESPONSE_KEY, "fetch_date", F.lit("quarantined").alias("outcome")
    )
    return landed_df.unionByName(quarantined_df, allowMissingColumns=True)


def health_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the target table for `start_health`. Latency sums and counts are stored to allow incremental updates."""
    count_fields = "response_count bigint, timeout_count bigint, throttled_count bigint, error_count bigint"
    latency_fields = "timed_count bigint, total_ms bigint, max_ms int"
    return VersionedTable(
        spark,
        root,
        f"window_start timestamp_ntz, {count_fields}, {latency_fields}, day date",
        "day",
    )


def start_health(
    responses: DataFrame, table: VersionedTable, trigger: batches.Trigger = None
) -> StreamingQuery:
    """Maintain hourly API health metrics. Each batch rewrites only the daily partitions it affects."""
    latency_ms = F.when(F.col("status").isNotNull(), F.col("elapsed_ms"))
    additive_metrics = {
        "response_count": F.lit(True),
        "timeout_count": F.col("status").isNull(),
        "throttled_count": F.col("status") == _HTTP_TOO_MANY_REQUESTS,
        "error_count": is_http_error(),
        "timed_count": latency_ms.isNotNull(),
        "total_ms": latency_ms,
    }

    def aggregate_hourly(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in additive_metrics)
        return df.groupBy("day", "window_start").agg(
            *sums, F.max("max_ms").alias("max_ms")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        metrics_df = batch_df.select(
            F.to_date("fetched_at").alias("day"),
            F.window("fetched_at", "1 hour")["start"].alias("window_start"),
            *(
                F.coalesce(value.cast("bigint"), F.lit(0)).alias(name)
                for name, value in additive_metrics.items()
            ),
            latency_ms.alias("max_ms"),
        )
        batches.merge(table, batch_id, metrics_df, aggregate_hourly)

    timings = responses.select(*RESPONSE_KEY, "fetched_at", "status", "elapsed_ms")
    return batches.start_deduplicated(
        timings, RESPONSE_KEY, "fetched_at", table, process_batch, trigger
    )


def read_hourly_health(table: VersionedTable) -> DataFrame:
    """Read the hourly metrics, with the mean latency of requests that received a response."""
    mean_ms = F.try_divide("total_ms", "timed_count").alias("mean_ms")
    count_columns = [
        "response_count",
        "timeout_count",
        "throttled_count",
        "error_count",
    ]
    return table.read().select("window_start", *count_columns, mean_ms, "max_ms")


def progress_table(spark: SparkSession, root: str) -> DeltaTable:
    """Return the table for `start_progress`. A run is 'failed' after any invalid response, else 'complete' or 'waiting'."""
    aggregations = [
        F.max("expected_pages").alias("expected_pages"),
        F.sum("failed_responses").alias("failed_responses"),
        F.max("last_fetched_at").alias("last_fetched_at"),
    ]

    # Different URLs may share a page number, so distinct pages are tracked in a bitmap with one 64-bit
    # word per row. Most runs fit in a single row, while very long runs are spread across many.
    def merge_progress(df: DataFrame) -> DataFrame:
        return df.groupBy("run_id", "page_word").agg(
            F.bit_or("page_bits").alias("page_bits"), *aggregations
        )

    def summarize_runs(df: DataFrame) -> DataFrame:
        runs = df.groupBy("run_id").agg(
            F.sum(F.bit_count("page_bits")).alias("received_pages"), *aggregations
        )
        is_complete = F.col("received_pages") == F.col("expected_pages")
        state = (
            F.when(F.col("failed_responses") > 0, "failed")
            .when(is_complete, "complete")
            .otherwise("waiting")
        )
        return runs.withColumn("state", state)

    return DeltaTable(
        spark,
        root,
        f"run_id bigint, page_word int, page_bits bigint, {_RUN_TOTALS_SCHEMA}",
        merge_progress,
        summarize_runs,
    )


def start_progress(
    responses: DataFrame, table: DeltaTable, trigger: batches.Trigger = None
) -> StreamingQuery:
    """Track the received pages, expected pages and failed responses of each run."""
    last_page = F.array_max(
        F.transform(links.extract_link_urls("link", "last"), links.page_number)
    )
    updates_df = annotate_responses(responses).select(
        *RESPONSE_KEY,
        F.shiftright("page", 6).alias("page_word"),
        F.expr("if(page >= 1, shiftleft(1L, page % 64), 0L)").alias("page_bits"),
        F.greatest(F.lit(1), F.col("page"), last_page).alias("expected_pages"),
        F.col("problem").isNotNull().cast("bigint").alias("failed_responses"),
        F.col("fetched_at").alias("last_fetched_at"),
    )
    return batches.start_deduplicated(
        updates_df, RESPONSE_KEY, "last_fetched_at", table, table.add, trigger
    )


def stream_land_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream responses into the archive and quarantine tables, and return the landing report."""
    root = new_scratch_path(spark, "landing")
    archive = RawArchive(spark, f"{root}/raw")
    quarantine = quarantine_table(spark, f"{root}/quarantine")
    start_landing(
        InputTables(spark, data_dir).stream("api_responses"), archive, quarantine
    ).awaitTermination()
    return landing_report(archive, quarantine)


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly API health metrics: requests, timeouts, errors and latency."""
    table = health_table(spark, new_scratch_path(spark, "health"))
    start_health(
        InputTables(spark, data_dir).stream("api_responses"), table
    ).awaitTermination()
    return read_hourly_health(table)


def stream_run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the progress of each fetch run as its responses arrive."""
    table = progress_table(spark, new_scratch_path(spark, "progress"))
    start_progress(
        InputTables(spark, data_dir).stream("api_responses"), table
    ).awaitTermination()
    count_columns = ["received_pages", "expected_pages", "failed_responses"]
    return table.read().select("run_id", *count_columns, "state", "last_fetched_at")
