"""Card browser queries against the serving table, and formatting of their results."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.cards import (
    MAX_SEARCH_RESULTS,
    DISPLAY_DEFAULTS,
    SERVING_COLUMNS,
    SERVING_SCHEMA,
)
from cardlake.functions import patterns
from cardlake.functions.text import default_if_empty
from cardlake.operators.ranking import add_global_row_number
from cardlake.scratch import new_scratch_path
from cardlake.sources.tables import InputTables
from cardlake.storage.catalog import ServingTable, unique_name

DEFAULT_TERM = "Ring"


def alphabetical_order() -> list[Column]:
    """Return the browser's sort order: all serving columns, ascending by code point, nulls last."""
    return [F.asc_nulls_last(column) for column in SERVING_COLUMNS]


def take_unordered_hits(cards: DataFrame, limit: int = MAX_SEARCH_RESULTS) -> DataFrame:
    """Return up to ``limit`` arbitrary rows, numbered in ``hit_no``. Each task stops scanning at the limit."""
    hit_no = F.row_number().over(Window.orderBy(*alphabetical_order()))
    return cards.limit(limit).select(hit_no.alias("hit_no"), *SERVING_COLUMNS)


def filter_by_name(cards: DataFrame, term: str, literal: bool = False) -> DataFrame:
    """Return the cards whose name contains ``term``, ignoring case. ``literal`` disables wildcards."""
    pattern = _build_like_pattern(term, literal)
    return cards.filter(
        patterns.fits(
            F.lower("name"),
            patterns.extract_contains_literal(pattern),
            patterns.like_to_regex(pattern),
        )
    )


def search(serving_table: ServingTable, term: str, literal: bool = False) -> DataFrame:
    """Apply `filter_by_name` to a published table, skipping files whose signature rules out a match."""
    return filter_by_name(
        serving_table.read_candidates(_build_like_pattern(term, literal)), term, literal
    )


def _build_like_pattern(term: str, literal: bool) -> Column:
    return (patterns.literal_pattern if literal else patterns.term_pattern)(F.lit(term))


def with_display_defaults(cards: DataFrame) -> DataFrame:
    """Replace null and empty values with the browser's default labels."""
    return cards.withColumns(
        {
            column: default_if_empty(column, label)
            for column, label in DISPLAY_DEFAULTS.items()
        }
    )


def as_json(value: Column) -> Column:
    """Serialize a card or an array of cards to the API's JSON format, which includes null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def decode_cards(encoded: DataFrame, json_column: str = "card_json") -> DataFrame:
    """Parse the JSON object in ``json_column`` and append its fields as serving columns."""
    decoded = encoded.withColumn(
        "card", F.from_json(json_column, SERVING_SCHEMA, {"mode": "FAILFAST"})
    )
    return decoded.select(*encoded.columns, "card.*")


def paginate(cards: DataFrame, page_size: int = MAX_SEARCH_RESULTS) -> DataFrame:
    """Split a stored table into alphabetically sorted pages of ``page_size`` rows."""
    # Break ties by file position so that a large group of exact duplicates can span multiple tasks.
    with_tiebreaker = cards.withColumn("copy", F.monotonically_increasing_id())
    numbered = add_global_row_number(
        with_tiebreaker, [*alphabetical_order(), "copy"], "place"
    )
    return numbered.select(
        (F.expr(f"place div {page_size}") + 1).alias("page_no"),
        (F.col("place") % page_size + 1).cast("int").alias("slot_no"),
        *SERVING_COLUMNS,
    )


def list_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards for the browser's start page."""
    return take_unordered_hits(InputTables(spark, data_dir).served_cards())


def search_cards_by_name(
    spark: SparkSession, data_dir: str, term: str = DEFAULT_TERM
) -> DataFrame:
    """Return the browser's results for a single search. The limit applies after the filter."""
    return take_unordered_hits(
        filter_by_name(InputTables(spark, data_dir).served_cards(), term)
    )


def search_signed_files(
    spark: SparkSession, data_dir: str, term: str = DEFAULT_TERM
) -> DataFrame:
    """Write the served cards clustered by name and return all matches, using signature-based file skipping."""
    serving_table = ServingTable(
        spark, new_scratch_path(spark, "serving"), unique_name("cards"), key=["name"]
    )
    serving_table.adopt(InputTables(spark, data_dir).served_cards())
    return search(serving_table, term)


def display_card_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving table with the browser's display defaults applied."""
    return with_display_defaults(InputTables(spark, data_dir).served_cards())


def card_json_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each served card as an API JSON object, along with the columns parsed back from it."""
    cards = InputTables(spark, data_dir).served_cards()
    return decode_cards(
        cards.select(as_json(F.struct(*SERVING_COLUMNS)).alias("card_json"))
    )


def browse_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate the whole serving table deterministically so that users can browse beyond the first page."""
    return paginate(InputTables(spark, data_dir).served_cards())
