"""Batch replay of logged name searches, supporting the same wildcards as the browser.

Patterns and names are deduplicated before matching, so popular terms and frequently reprinted
names are matched only once.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.cards import MAX_SEARCH_RESULTS, SERVING_COLUMNS
from cardlake.functions import dates
from cardlake.functions.patterns import (
    fits,
    extract_contains_literal,
    term_pattern,
    like_to_regex,
)
from cardlake.operators.joins import (
    skew_join,
    skew_join_grouped,
    materialize_with_size,
    repartition_for_parallelism,
)
from cardlake.operators.matching import (
    NameRangeIndex,
    index_patterns,
    match_merged_names,
    sum_by_pattern,
    meet,
    sum_by_name,
)
from cardlake.operators.ranking import top_per_group
from cardlake.plans.search.browser import alphabetical_order
from cardlake.plans.search.terms import get_valid_searches, count_terms
from cardlake.scratch import checkpoint
from cardlake.sources.tables import InputTables


def count_names(cards: DataFrame) -> DataFrame:
    """Return each distinct non-null ``name`` with its ``row_count``."""
    return (
        cards.filter(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.count("*").alias("row_count"))
    )


def get_first_page_names(
    patterns: DataFrame, name_index: NameRangeIndex, size: int = MAX_SEARCH_RESULTS
) -> DataFrame:
    """For each distinct ``pattern``, return the names of its first ``size`` matching cards in alphabetical order.

    ``name_index`` is built from `count_names`. The ``before`` column counts the matching cards with earlier names.
    A pattern is dropped after the name range that fills its page, so broad patterns skip most of their matches.
    """
    pending = materialize_with_size(
        index_patterns(patterns).withColumn("found", F.lit(0).cast("bigint"))
    )
    batches = []
    running_total = F.col("found") + F.sum("row_count").over(
        Window.partitionBy("pattern").orderBy("name")
    )
    for range_number, postings in enumerate(name_index, 1):
        matches = meet(pending, postings, F.lower("name")).select(
            "pattern", "found", "name", "row_count"
        )
        top_matches = top_per_group(matches, ["pattern"], ["name"], size).withColumn(
            "before", running_total - F.col("row_count")
        )
        page_names = top_matches.filter(F.col("before") < size).drop("found")
        if range_number == len(name_index):
            batches.append(page_names)
            break
        batches.append(checkpoint(page_names))
        batch_counts = (
            batches[-1].groupBy("pattern").agg(F.sum("row_count").alias("gain"))
        )
        updated = pending.rows.join(batch_counts, "pattern", "left").withColumn(
            "found", F.expr("found + coalesce(gain, 0)")
        )
        pending = materialize_with_size(
            updated.filter(F.col("found") < size).drop("gain")
        )
        if not pending.size:
            break
    return reduce(DataFrame.unionByName, batches)


def shown_cards(
    shown: DataFrame, cards: DataFrame, size: int = MAX_SEARCH_RESULTS
) -> DataFrame:
    """Join `get_first_page_names` output to its cards, numbered per pattern in ``hit_no``. ``shown`` is read multiple times."""

    def limit_rows_per_name(df: DataFrame) -> DataFrame:
        return top_per_group(df, ["name"], alphabetical_order()[1:], size, "row_no")

    joined = skew_join_grouped(
        shown, cards.filter(F.col("name").isNotNull()), "name", limit_rows_per_name
    )
    hits = joined.withColumn("hit_no", (F.col("before") + F.col("row_no")).cast("int"))
    return hits.filter(F.col("hit_no") <= size).select(
        "pattern", "hit_no", *SERVING_COLUMNS
    )


def get_search_results(requests: DataFrame, cards: DataFrame) -> DataFrame:
    """Return the cards that the browser displays for each search. Searches with no match produce no rows."""
    searches = checkpoint(
        repartition_for_parallelism(
            get_valid_searches(requests), "request_id"
        ).withColumn("pattern", term_pattern("term"))
    )
    page_names = checkpoint(
        get_first_page_names(
            searches.select("pattern").distinct(), NameRangeIndex(count_names(cards))
        )
    )
    return skew_join(searches, shown_cards(page_names, cards), "pattern").select(
        "request_id", "hit_no", "term", *SERVING_COLUMNS
    )


def count_matches(requests: DataFrame, cards: DataFrame) -> DataFrame:
    """Count the matching rows and names per term, and classify its results as empty, complete or truncated."""
    terms = _build_term_patterns(requests, lower_case=False)
    names = count_names(cards).select(
        "name", F.col("row_count").alias("match_rows"), F.lit(1).alias("match_names")
    )
    match_counts = sum_by_pattern(terms, names, ["match_rows", "match_names"])
    match_rows = F.col("match_rows")
    outcome = (
        F.when(match_rows == 0, "none")
        .when(match_rows <= MAX_SEARCH_RESULTS, "complete")
        .otherwise("cut")
    )
    return (
        skew_join(terms, match_counts, "pattern", "left")
        .drop("pattern")
        .fillna(0)
        .withColumn("outcome", outcome)
    )


def compute_search_demand(requests: DataFrame, cards: DataFrame) -> DataFrame:
    """Count the matching requests, matching terms and exact-match requests for each name."""
    terms = _build_term_patterns(requests, lower_case=True)
    names = count_names(cards).select("name")
    by_pattern = terms.groupBy("pattern")
    patterns = by_pattern.agg(
        F.sum("request_count").alias("request_count"), F.count("*").alias("term_count")
    )
    demand = sum_by_name(patterns, names, ["request_count", "term_count"])
    # A term containing a backslash may fail to match an identical name.
    self_matching_terms = terms.filter(
        fits(
            F.col("term"), extract_contains_literal("pattern"), like_to_regex("pattern")
        )
    )
    exact_counts = self_matching_terms.select(
        "term", F.col("request_count").alias("exact_requests")
    )
    return (
        demand.withColumn("term", F.lower("name"))
        .join(exact_counts, "term", "left")
        .drop("term")
        .fillna(0)
    )


def replay_on_snapshots(requests: DataFrame, final: DataFrame) -> DataFrame:
    """Count the rows each search matches in the latest final snapshot as of its request date."""
    snapshot_dates = [
        row.snapshot_date for row in final.select("snapshot_date").distinct().collect()
    ]
    searches = checkpoint(
        get_valid_searches(requests, "requested_at").select(
            "request_id",
            term_pattern("term").alias("pattern"),
            dates.latest_date_on_or_before(
                snapshot_dates, F.to_date("requested_at")
            ).alias("snapshot_date"),
        )
    )
    # Match each pattern-name pair once across all dates. Both collections are bounded by the number of days.
    searched_dates = F.sort_array(F.collect_set("snapshot_date"))
    patterns = (
        searches.dropna(subset="snapshot_date")
        .groupBy("pattern")
        .agg(searched_dates.alias("days"))
    )
    names = _aggregate_daily_counts(
        final.select("name", "snapshot_date", F.lit(1).alias("count"))
    )
    daily_counts = F.explode("rows").alias("snapshot_date", "count")
    matches = match_merged_names(
        patterns,
        names,
        lambda df: _aggregate_daily_counts(df.select("name", daily_counts)),
    )
    daily_matches = matches.select(
        "pattern", "rows", F.explode("days").alias("snapshot_date")
    )
    snapshot_row_count = F.col("rows")[F.col("snapshot_date")]
    match_counts = daily_matches.groupBy("pattern", "snapshot_date").agg(
        F.sum(snapshot_row_count).alias("match_rows")
    )

    with_counts = skew_join(
        searches, match_counts, ["pattern", "snapshot_date"], "left"
    ).fillna(0, "match_rows")
    shown_rows = F.least("match_rows", F.lit(MAX_SEARCH_RESULTS)).cast("int")
    return with_counts.select(
        "request_id", "snapshot_date", "match_rows", shown_rows.alias("shown_rows")
    )


def compute_search_impact(
    requests: DataFrame, old: DataFrame, new: DataFrame
) -> DataFrame:
    """Return the terms whose matching names differ between the ``old`` and ``new`` cards."""
    combined = old.select("name", F.lit(False).alias("side")).unionByName(
        new.select("name", F.lit(True).alias("side"))
    )
    names = combined.groupBy("name").agg(
        F.bool_or(~F.col("side")).alias("is_old"), F.bool_or("side").alias("is_new")
    )
    is_old, is_new = F.col("is_old"), F.col("is_new")
    flags = {
        "old_names": is_old,
        "new_names": is_new,
        "lost_names": ~is_new,
        "gained_names": ~is_old,
    }
    terms = _build_term_patterns(requests, lower_case=False)
    flagged_names = names.withColumns(
        {column: flag.cast("int") for column, flag in flags.items()}
    )
    changed_patterns = sum_by_pattern(terms, flagged_names, list(flags)).filter(
        F.col("lost_names") + F.col("gained_names") > 0
    )
    return skew_join(terms, changed_patterns, "pattern").drop("pattern")


def _aggregate_daily_counts(counts: DataFrame) -> DataFrame:
    """Return each ``name`` with ``rows``, a map from ``snapshot_date`` to the sum of ``count``."""
    daily_totals = counts.groupBy("name", "snapshot_date").agg(
        F.sum("count").alias("count")
    )
    counts_by_date = F.map_from_entries(
        F.collect_list(F.struct("snapshot_date", "count"))
    )
    return daily_totals.groupBy("name").agg(counts_by_date.alias("rows"))


def _build_term_patterns(requests: DataFrame, lower_case: bool) -> DataFrame:
    return checkpoint(
        count_terms(requests, lower_case).withColumn("pattern", term_pattern("term"))
    )


def search_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every logged search against the serving table."""
    tables = InputTables(spark, data_dir)
    return get_search_results(tables.search_requests(), tables.served_cards())


def search_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per term to identify searches with empty or truncated results."""
    tables = InputTables(spark, data_dir)
    return count_matches(tables.search_requests(), tables.served_cards())


def card_search_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the search demand for each served card name."""
    tables = InputTables(spark, data_dir)
    return compute_search_demand(tables.search_requests(), tables.served_cards())


def search_as_of_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each logged search against the latest final snapshot as of its request date."""
    tables = InputTables(spark, data_dir)
    return replay_on_snapshots(tables.search_requests(), tables.final_cards())


def publish_search_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which searches would lose or gain names if the latest final snapshot were published."""
    tables = InputTables(spark, data_dir)
    final_cards = tables.final_cards()
    latest_snapshot = final_cards.filter(
        F.col("snapshot_date") == final_cards.agg(F.max("snapshot_date")).scalar()
    )
    return compute_search_impact(
        tables.search_requests(), tables.served_cards(), latest_snapshot
    )
