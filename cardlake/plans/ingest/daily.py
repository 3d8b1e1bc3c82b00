"""The daily job: extract, register, clean, validate and publish all feeds in one batch."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.cards import SERVING_COLUMNS
from cardlake.functions.widths import any_too_wide
from cardlake.operators.joins import skew_join, materialize_with_size
from cardlake.operators.ranking import top_per_group
from cardlake.operators.records import clean, parse_pages
from cardlake.operators.responses import RESPONSE_KEY
from cardlake.plans.ingest.extract import ExtractResult, extract, latest_run_order
from cardlake.scratch import checkpoint
from cardlake.sources.tables import InputTables
from cardlake.storage.clustered import PART_COLUMN
from cardlake.storage.lake import Lake

_log = logging.getLogger(__name__)


def run_daily(
    lake: Lake,
    runs: DataFrame,
    responses: DataFrame,
    run_dates: Sequence[date] | None = None,
    page_cap: int | None = None,
) -> ExtractResult:
    """Process the runs for ``run_dates`` (default: all) through every lake layer. Failed runs do not block others.

    Each step is atomic and idempotent, so an interrupted job can be resumed by rerunning it.
    In each layer, only the files that contain one of the fetched feeds are
    rewritten.

    A run with a value over its column width limit is not published. If an earlier run for the same feed and
    date is within the limits, it is stored instead, so the layers always contain the published run.
    """
    extract_result = extract(
        lake.raw, runs, responses, run_dates, page_cap, _find_oversized_responses
    )
    lake.catalog.register(extract_result.days)
    cleaned = clean(
        lake.raw.pages_in(extract_result.folders),
        "snapshot_date",
        *lake.final.lineage,
        PART_COLUMN,
    )
    cards = lake.final.read_parts(
        lake.final.replace_keys(cleaned, extract_result.snapshots)
    )
    if rejected_count := extract_result.runs.filter("is_unfit").count():
        _log.warning(
            "%d runs have values that are too wide, and are not served.", rejected_count
        )
    _publish_latest_runs(
        lake, extract_result.runs.filter("is_stored AND NOT is_unfit"), cards
    )
    return extract_result


def _find_oversized_responses(responses: DataFrame) -> DataFrame:
    return (
        clean(parse_pages(responses, "body"), *RESPONSE_KEY)
        .filter(any_too_wide())
        .select(RESPONSE_KEY)
    )


def _publish_latest_runs(lake: Lake, runs: DataFrame, cards: DataFrame) -> None:
    """Serve each feed from its most recently started run, new or already published, even if it has no cards."""
    new_runs = runs.select(*lake.published.schema.names, F.lit(True).alias("is_new"))
    candidate_runs = new_runs.unionByName(
        lake.published.read().withColumn("is_new", F.lit(False))
    )
    latest_runs = checkpoint(
        top_per_group(
            candidate_runs, ["feed"], [*latest_run_order(), F.desc("is_new")], 1
        )
    )

    runs_to_publish = materialize_with_size(
        latest_runs.filter("is_new").select("run_id", "feed", "run_date")
    )
    serving_rows = skew_join(cards.drop("feed"), runs_to_publish, "run_id").hint(
        "rebalance", PART_COLUMN
    )
    lake.serving.publish(
        serving_rows, runs_to_publish._replace(rows=runs_to_publish.rows.select("feed"))
    )
    lake.published.overwrite(latest_runs)


def daily_snapshot_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for all recorded runs, and return the serving table."""
    tables = InputTables(spark, data_dir)
    lake = Lake.fresh(spark)
    run_daily(lake, tables.fetch_runs(), tables.api_responses())
    return spark.table(lake.serving.name).select("feed", "run_date", *SERVING_COLUMNS)
