"""Search terms from the request log, normalized the same way as in the browser."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.functions.text import trim_white_space
from cardlake.sources.tables import InputTables

# With this many tracked terms, the sketch overestimates by less than 0.03% of the total requests.
_MAX_TRACKED_TERMS = 10_000
_MIN_TERM_SUPPORT = 0.0045


def trim_request_terms(requests: DataFrame, *extra_columns: str) -> DataFrame:
    """Drop requests with a null term, deduplicate the rest and trim their terms."""
    deduplicated = (
        requests.filter(F.col("term").isNotNull())
        .select("request_id", "term", *extra_columns)
        .distinct()
    )
    return deduplicated.withColumn("term", trim_white_space("term"))


def get_valid_searches(requests: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the requests that the browser accepts as searches: those with a non-empty trimmed term."""
    return trim_request_terms(requests, *extra_columns).filter(F.col("term") != "")


def count_terms(requests: DataFrame, lower_case: bool) -> DataFrame:
    """Return each distinct search ``term`` with its ``request_count``."""
    term = F.lower("term") if lower_case else F.col("term")
    return (
        get_valid_searches(requests)
        .groupBy(term.alias("term"))
        .agg(F.count("*").alias("request_count"))
    )


def find_frequent_terms(
    requests: DataFrame, min_support: float = _MIN_TERM_SUPPORT
) -> DataFrame:
    """Return the terms whose estimated share of searches is at least ``min_support``, using a frequent-items sketch."""
    k = int(2 / min_support)
    top_k = F.call_function(
        "approx_top_k",
        F.lower("term"),
        F.lit(k),
        F.lit(max(_MAX_TRACKED_TERMS, 20 * k)),
    )
    summary = get_valid_searches(requests).agg(
        top_k.alias("top"), F.count("*").alias("total_requests")
    )
    terms = summary.select(F.inline("top").alias("term", "estimate"), "total_requests")
    return terms.filter(F.col("estimate") >= F.col("total_requests") * min_support)


def clean_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the logged terms as the browser does, and flag the blank ones that it rejects."""
    return trim_request_terms(
        InputTables(spark, data_dir).search_requests()
    ).withColumn("accepted", F.col("term") != "")


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the terms worth caching: all with at least 0.5% of searches, and none with less than 0.4%."""
    return find_frequent_terms(InputTables(spark, data_dir).search_requests())
