"""The extract job: store each feed's pages as that day's raw snapshot."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.cards import MAX_PAGES, SNAPSHOT_KEY
from cardlake.operators import chains
from cardlake.operators.joins import SizedTable, skew_join, materialize_with_size
from cardlake.operators.ranking import top_per_group
from cardlake.operators.responses import RESPONSE_KEY, annotate_responses
from cardlake.scratch import checkpoint, checkpoint_with_metric, new_scratch_path
from cardlake.sources.tables import InputTables
from cardlake.storage.layers import RawArchive

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExtractResult:
    """The successful runs, the fetches of all runs, the dates written, and the number of failed runs.

    A run's ``is_stored`` is false if another run for the same feed and date superseded it, and ``is_unfit`` is true if
    it fetched an unusable response. ``snapshots`` holds the (feed, date) keys stored in the archive's ``folders``.
    """

    runs: DataFrame
    fetches: DataFrame
    days: list[date]
    failures: int
    snapshots: SizedTable
    folders: list[str]


def latest_run_order() -> list[Column]:
    """Return the sort order that puts the latest run first, breaking ties by ``run_id``."""
    return [F.desc("started_at"), F.desc("run_id")]


def extract(
    archive: RawArchive,
    runs: DataFrame,
    responses: DataFrame,
    run_dates: Sequence[date] | None = None,
    page_cap: int | None = None,
    unfit: Callable[[DataFrame], DataFrame] | None = None,
) -> ExtractResult:
    """Paginate the runs for ``run_dates`` (default: all) and store the latest successful run per feed and date.

    Every fetch of a run is validated before anything is written, so a failed run leaves the existing
    snapshot unchanged. The archive is updated atomically, and the job is idempotent.

    ``unfit`` optionally selects responses that are valid but unusable. A run that fetched one is stored only if
    its feed and date have no usable run.
    """
    if run_dates is not None:
        runs = runs.filter(F.col("run_date").isin(*run_dates))
        responses = skew_join(responses, runs.select("run_id"), "run_id", "left_semi")
    fetches, failure_count = checkpoint_with_metric(
        chains.fetches(runs, responses, page_cap), F.count_if("is_failure")
    )
    if failure_count:
        _log.warning("%d runs failed and are not stored.", failure_count)
    successful_runs = runs.join(fetches.filter("is_failure"), "run_id", "left_anti")
    if unfit is None:
        successful_runs = successful_runs.withColumn("is_unfit", F.lit(False))
    else:
        unusable_fetches = fetches.join(unfit(responses), RESPONSE_KEY, "left_semi")
        unusable_runs = unusable_fetches.select("run_id", F.lit(True).alias("is_unfit"))
        successful_runs = checkpoint(
            successful_runs.join(unusable_runs.distinct(), "run_id", "left").fillna(
                False, "is_unfit"
            )
        )
    successful_runs = checkpoint(
        _with_is_stored(successful_runs, successful_runs, "is_unfit")
    )

    runs_to_store = successful_runs.filter("is_stored")
    snapshots = materialize_with_size(
        _select_run_snapshot_keys(runs_to_store).select(SNAPSHOT_KEY)
    )
    folders = archive.replace_keys(
        build_archive_pages(runs_to_store, fetches, responses), snapshots
    )
    days = [
        day
        for day, day_folders in archive.locations().items()
        if set(day_folders).intersection(folders)
    ]
    return ExtractResult(
        successful_runs, fetches, days, failure_count, snapshots, folders
    )


def build_archive_pages(
    runs: DataFrame, fetches: DataFrame, responses: DataFrame
) -> DataFrame:
    """Build the archive rows for ``runs``, with one page for each of their ``fetches``.

    Deduplication and the join share a single shuffle of the response bodies.
    """
    page_keys = skew_join(
        fetches.select(*RESPONSE_KEY, F.col("fetch_no").alias("page_id")),
        _select_run_snapshot_keys(runs),
        "run_id",
    )
    bodies = responses.select(
        *RESPONSE_KEY,
        F.col("fetched_at").alias("landed_at"),
        F.col("body").alias("page")
    )
    return bodies.dropDuplicates(RESPONSE_KEY).join(
        page_keys.hint("shuffle_hash"), RESPONSE_KEY
    )


def replace_snapshots(
    archive: RawArchive, pages: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Replace the given ``snapshots`` with ``pages``. Files that contain none of them are not rewritten.

    Returns the given (feed, date) keys that already existed in the archive.
    """
    keys = materialize_with_size(snapshots.select(SNAPSHOT_KEY))
    existing_keys = checkpoint(archive.read_keys(keys, keys_only=True))
    archive.replace_keys(pages, keys, found=existing_keys)
    return existing_keys.select(SNAPSHOT_KEY).distinct()


def merge_runs(archive: RawArchive, runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Upsert runs into the archive with all their responses, ignoring pagination links.

    A run is successful if it has responses and all of them pass validation. The latest successful run per feed
    and date replaces that snapshot. Returns those runs, with ``is_rerun`` true if the snapshot already existed.
    """
    by_fetch = annotate_responses(responses).groupBy(
        *RESPONSE_KEY, F.col("page").alias("fetch_no")
    )
    fetches = checkpoint(by_fetch.agg(F.count("problem").alias("problems")))
    error_counts = fetches.groupBy("run_id").agg(F.sum("problems").alias("problems"))
    successful_runs = runs.join(
        error_counts.filter(F.col("problems") == 0), "run_id", "left_semi"
    )
    latest_runs = checkpoint(_get_latest_run_per_snapshot(successful_runs))
    replaced_keys = replace_snapshots(
        archive,
        build_archive_pages(latest_runs, fetches, responses),
        _select_run_snapshot_keys(latest_runs),
    )
    reruns = replaced_keys.select(
        "feed", F.col("snapshot_date").alias("run_date"), F.lit(True).alias("is_rerun")
    )
    flagged_runs = latest_runs.join(reruns, ["feed", "run_date"], "left").fillna(
        False, "is_rerun"
    )
    return checkpoint(flagged_runs.select(*latest_runs.columns, "is_rerun"))


def summarise_runs(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each run's pagination progress and expected extract outcome: 'stored', 'outdone' or 'failed'."""
    pagination_stats = (
        chains.follow_pagination(runs, responses)
        .groupBy("run_id")
        .agg(
            F.coalesce(F.max("stop"), F.lit("loop")).alias("ending"),
            F.count("*").alias("fetch_count"),
            F.coalesce(F.sum("card_count"), F.lit(0)).alias("card_count"),
            F.max_by("url", "hop").alias("last_url"),
        )
    )
    runs_with_stats = checkpoint(runs.join(pagination_stats, "run_id"))
    has_failed = F.col("ending").isin(*chains.FAILURE_REASONS)
    outcome = (
        F.when(has_failed, "failed")
        .when(F.col("is_stored"), "stored")
        .otherwise("outdone")
    )
    flagged_runs = _with_is_stored(runs_with_stats, runs_with_stats.filter(~has_failed))
    return flagged_runs.select(
        "run_id",
        "feed",
        "run_date",
        outcome.alias("outcome"),
        *pagination_stats.columns[1:]
    )


def _with_is_stored(
    runs: DataFrame, successful_runs: DataFrame, *penalty_columns: str
) -> DataFrame:
    stored_runs = _get_latest_run_per_snapshot(
        successful_runs, *penalty_columns
    ).select("run_id", F.lit(True).alias("is_stored"))
    return runs.join(stored_runs, "run_id", "left").fillna(False, "is_stored")


def _get_latest_run_per_snapshot(runs: DataFrame, *penalty_columns: str) -> DataFrame:
    return top_per_group(
        runs, ["feed", "run_date"], [*penalty_columns, *latest_run_order()], 1
    )


def _select_run_snapshot_keys(runs: DataFrame) -> DataFrame:
    return runs.select("run_id", "feed", F.col("run_date").alias("snapshot_date"))


def extract_raw_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extract without a page cap, and return each stored page with its card count."""
    tables = InputTables(spark, data_dir)
    archive = RawArchive(spark, new_scratch_path(spark, "raw"))
    extract(archive, tables.fetch_runs(), tables.api_responses())
    cards = F.from_json("page", "cards array<string>")["cards"]
    return archive.read().select(
        "feed",
        F.col("snapshot_date").alias("run_date"),
        F.col("page_id").cast("int").alias("fetch_no"),
        "run_id",
        "url",
        F.coalesce(F.array_size(cards), F.lit(0)).alias("card_count"),
        F.col("page").alias("page_json"),
    )


def extract_first_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetches of every successful run when the extract stops at the default page cap."""
    tables = InputTables(spark, data_dir)
    fetches = chains.fetches(tables.fetch_runs(), tables.api_responses(), MAX_PAGES)
    # The page cap bounds the size of each window partition.
    has_failed = F.bool_or("is_failure").over(Window.partitionBy("run_id"))
    return (
        fetches.withColumn("is_failure", has_failed)
        .filter(~F.col("is_failure"))
        .drop("is_failure")
    )


def fetch_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an on-call report with one row per run, including its outcome and last URL."""
    tables = InputTables(spark, data_dir)
    return summarise_runs(tables.fetch_runs(), tables.api_responses())


def rerun_replaces_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the fetched runs into an archive seeded with the raw pages, and summarise each snapshot."""
    tables = InputTables(spark, data_dir)
    archive = RawArchive(spark, new_scratch_path(spark, "raw"))
    existing_pages = tables.raw_pages()
    archive.import_pages(existing_pages)
    merged_runs = merge_runs(archive, tables.fetch_runs(), tables.api_responses())

    snapshot_stats = (
        archive.pages()
        .groupBy(SNAPSHOT_KEY)
        .agg(
            F.max("run_id").alias("run_id"),
            F.count("*").alias("page_count"),
            F.coalesce(F.sum(F.array_size("cards")), F.lit(0)).alias("card_count"),
        )
    )
    reruns = merged_runs.select(
        "feed", F.col("run_date").alias("snapshot_date"), "is_rerun"
    )
    action = (
        F.when(F.col("run_id").isNull(), "kept")
        .when(F.col("is_rerun"), "replaced")
        .otherwise("added")
    )
    return snapshot_stats.join(reruns, SNAPSHOT_KEY, "left").select(
        *SNAPSHOT_KEY, "run_id", action.alias("action"), "page_count", "card_count"
    )
