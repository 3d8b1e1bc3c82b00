"""Pagination by next link or page number, against the recorded or live API."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.cards import MAX_PAGES
from cardlake.functions import links
from cardlake.operators import chains
from cardlake.operators.ranking import explode_range
from cardlake.operators.responses import RESPONSE_KEY, annotate_responses
from cardlake.scratch import checkpoint, new_scratch_path
from cardlake.sources import http
from cardlake.sources.paged_runs import FETCH_SCHEMA, read_runs
from cardlake.sources.recorded import recorded_api
from cardlake.sources.tables import SCHEMAS, InputTables
from cardlake.storage.versioned import VersionedTable


def expected_pages(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per run and ``page``, with its ``url``, up to the first response's 'last' link."""
    start_pages = runs.withColumnRenamed("start_url", "url")
    last_links = responses.select(
        *RESPONSE_KEY, links.extract_link_url("link", "last").alias("last_url")
    )
    first_pages = start_pages.join(
        last_links.dropDuplicates(RESPONSE_KEY), RESPONSE_KEY, "left"
    )
    with_page_count = first_pages.withColumn(
        "pages", F.greatest(links.page_number("last_url").try_cast("int"), F.lit(1))
    )
    pages = explode_range(with_page_count, "pages", "page")
    url = F.when(F.col("page") == 1, F.col("url")).otherwise(
        links.set_page_parameter("last_url", F.col("page"))
    )
    return pages.select(
        *start_pages.drop("url").columns, F.col("page").cast("int"), url.alias("url")
    )


def get_page_statuses(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the outcome ('ok', 'failed' or 'missing') and card count of each expected page."""
    outcome = F.when(F.col("problem").isNull(), "ok").otherwise("failed")
    page_result = F.struct("url", outcome.alias("outcome"), "card_count")
    page_results = (
        annotate_responses(responses)
        .groupBy("run_id", "page")
        .agg(F.min(page_result).alias("answer"))
    )
    return (
        expected_pages(runs, responses)
        .join(page_results, ["run_id", "page"], "left")
        .select(
            "run_id",
            "page",
            F.coalesce("answer.outcome", F.lit("missing")).alias("outcome"),
            "answer.card_count",
        )
    )


def fetch_numbered(
    runs: DataFrame,
    get: http.Transport = http.http_get,
    page_cap: int | None = None,
    connections: int = http.DEFAULT_CONNECTIONS,
) -> DataFrame:
    """Fetch each run's first page, then its remaining pages in parallel. Each page is requested once."""
    start_pages = runs.withColumnRenamed("start_url", "url").withColumn(
        "page", F.lit(1)
    )
    first_responses = checkpoint(http.fetch_pages(start_pages, get, connections))
    remaining_pages = expected_pages(runs, first_responses).filter(F.col("page") > 1)
    pages_to_fetch = (
        remaining_pages
        if page_cap is None
        else remaining_pages.filter(F.col("page") <= page_cap)
    )
    return first_responses.unionByName(
        http.fetch_pages(pages_to_fetch, get, connections)
    )


def response_log_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the landing table for fetched responses, partitioned by ``run_date``."""
    return VersionedTable(
        spark, root, f"{SCHEMAS['api_responses']}, run_date date", "run_date"
    )


def fetch_and_land_runs(
    response_log: VersionedTable,
    runs: DataFrame,
    get: http.Transport = http.http_get,
    page_cap: int | None = None,
    connections: int = http.DEFAULT_CONNECTIONS,
    by_number: bool = False,
) -> None:
    """Fetch the runs not yet in ``response_log``, by next link or ``by_number``, and append their responses.

    All responses are committed atomically, so an interrupted job leaves no partially fetched run.
    Failed runs are also logged and are not fetched again; to retry a feed, add a new run for it.
    """
    landed_runs = response_log.read(response_log.partitions_of(runs)).filter(
        F.col("page") == 1
    )
    pending_runs = runs.join(landed_runs, "run_id", "left_anti").select(
        "run_id", "run_date", "start_url"
    )
    fetch = fetch_numbered if by_number else http.fetch_chains
    response_log.append(fetch(pending_runs, get, page_cap, connections))


def crawl_link_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's full pagination chain and its stop reason: 'complete', 'missing', 'failed' or 'loop'."""
    tables = InputTables(spark, data_dir)
    visits = chains.follow_pagination(tables.fetch_runs(), tables.api_responses())
    return chains.with_final_stop_reason(visits).select(
        "run_id", F.col("hop").cast("int"), "url", "next_url", "ending"
    )


def scan_numbered_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate every run by page number, using the recorded responses instead of the live API."""
    tables = InputTables(spark, data_dir)
    return get_page_statuses(tables.fetch_runs(), tables.api_responses())


def request_first_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each run's first pages from the recorded API through the data source, store them, and count their cards.

    The default page cap is an ordinary filter that is pushed down to the source, so later pages are never requested.
    """
    tables = InputTables(spark, data_dir)
    response_log = VersionedTable(
        spark, new_scratch_path(spark, "responses"), FETCH_SCHEMA
    )
    response_log.append(
        read_runs(tables.fetch_runs(), recorded_api(tables.api_responses())).filter(
            F.col("page") <= MAX_PAGES
        )
    )
    landed_responses = annotate_responses(response_log.read()).withColumnRenamed(
        "page", "fetch_no"
    )
    return landed_responses.select(
        "run_id", "fetch_no", "url", "outcome", "status", "card_count"
    )


def fetch_live_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every run from the live API, store the responses, and return the status of each response."""
    response_log = response_log_table(spark, new_scratch_path(spark, "responses"))
    fetch_and_land_runs(response_log, InputTables(spark, data_dir).fetch_runs())
    return annotate_responses(response_log.read()).select(
        *RESPONSE_KEY,
        "page",
        "run_date",
        "fetched_at",
        "elapsed_ms",
        "status",
        "problem",
        "card_count",
        "next_url",
    )
