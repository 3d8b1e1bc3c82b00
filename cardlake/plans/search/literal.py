"""Literal (no wildcard) search: relevance ranking, accent-insensitive matching and spelling correction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.cards import MAX_SEARCH_RESULTS
from cardlake.functions.patterns import literal_pattern
from cardlake.functions.text import fold_accents
from cardlake.operators.edits import choose_segment_count, join_within_two_edits
from cardlake.operators.matching import NameRangeIndex, match_patterns
from cardlake.operators.ranking import top_per_group
from cardlake.plans.search.replay import count_names, get_first_page_names
from cardlake.plans.search.terms import count_terms
from cardlake.scratch import checkpoint, checkpoint_with_metric
from cardlake.sources.tables import InputTables

_MATCH_KINDS = ["exact", "prefix", "inside"]


def rank_matching_names(requests: DataFrame, cards: DataFrame) -> DataFrame:
    """Return each term's top names, ranked by match kind (exact, prefix, substring), then by descending row count."""
    terms = count_terms(requests, lower_case=True).select(
        "term", literal_pattern("term").alias("pattern")
    )
    lowered_name = F.lower("name")
    match_kind = (
        F.when(lowered_name == F.col("term"), 0)
        .when(lowered_name.startswith(F.col("term")), 1)
        .otherwise(2)
    )
    matches = match_patterns(terms, count_names(cards)).select(
        "term", "name", "row_count", match_kind.alias("kind")
    )
    top_matches = top_per_group(
        matches,
        ["term"],
        ["kind", F.desc("row_count"), "name"],
        MAX_SEARCH_RESULTS,
        "hit_no",
    )
    return top_matches.select(
        "term",
        "hit_no",
        "name",
        F.lit(_MATCH_KINDS)[F.col("kind")].alias("match_kind"),
        "row_count",
    )


def find_accent_only_matches(requests: DataFrame, cards: DataFrame) -> DataFrame:
    """Return the names that contain a term only after both are accent-folded."""
    folded_terms = checkpoint(
        count_terms(requests, lower_case=True).select(
            "term", fold_accents("term").alias("folded")
        )
    )
    terms = folded_terms.filter(F.col("folded") != "").select(
        "term", literal_pattern("folded").alias("pattern")
    )
    names = checkpoint(count_names(cards).withColumn("folded", fold_accents("name")))
    is_direct_match = F.lower("name").contains(F.col("term"))
    return (
        match_patterns(terms, names, "folded")
        .filter(~is_direct_match)
        .select("term", "name", "row_count")
    )


def suggest_spellings(requests: DataFrame, cards: DataFrame) -> DataFrame:
    """For each term with no substring match, suggest the closest full name within edit distance 2, if any."""
    terms = checkpoint(count_terms(requests, lower_case=True))
    names = (
        count_names(cards)
        .filter(F.col("name") != "")
        .withColumn("spelling", F.lower("name"))
    )
    names, name_count = checkpoint_with_metric(names, F.count("*"))
    term_patterns = terms.withColumn("pattern", literal_pattern("term"))
    matches = get_first_page_names(
        term_patterns.select("pattern").distinct(),
        NameRangeIndex(names.drop("spelling")),
        size=1,
    )
    unmatched_terms = checkpoint(
        term_patterns.join(matches, "pattern", "left_anti").drop("pattern")
    )

    candidates = join_within_two_edits(
        unmatched_terms.select("term"),
        "term",
        names,
        "spelling",
        choose_segment_count(name_count),
    )
    nearest = candidates.groupBy("term").agg(
        F.min(F.struct("distance", -F.col("row_count"), "name")).alias("nearest")
    )
    return unmatched_terms.join(nearest, "term", "left").select(
        "term",
        "request_count",
        F.col("nearest.name").alias("suggestion"),
        "nearest.distance",
    )


def search_literal_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the logged terms without wildcards and rank the matching names by relevance."""
    tables = InputTables(spark, data_dir)
    return rank_matching_names(tables.search_requests(), tables.served_cards())


def search_accent_blind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches that searches miss only because of accents or their Unicode representation."""
    tables = InputTables(spark, data_dir)
    return find_accent_only_matches(tables.search_requests(), tables.served_cards())


def suggest_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a card name for each logged term that returns no results."""
    tables = InputTables(spark, data_dir)
    return suggest_spellings(tables.search_requests(), tables.served_cards())
