"""Audit reports on the contents of API responses and the validation errors that fail a run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.cards import FIELDS, JSON_KEYS, MAX_PAGES
from cardlake.functions import documents
from cardlake.operators.joins import skew_join
from cardlake.operators.records import fill_null_strings, parse_pages
from cardlake.operators.responses import (
    RESPONSE_KEY,
    explode_card_objects,
    filter_valid_responses,
    annotate_responses,
)
from cardlake.scratch import checkpoint
from cardlake.sources.tables import InputTables


def failed_responses(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each response that fails validation, with the reason and its run's failure count."""
    validation_results = annotate_responses(responses).select(
        *RESPONSE_KEY, "page", "status", F.col("problem").alias("reason")
    )
    failures = checkpoint(
        validation_results.filter(F.col("reason").isNotNull()).distinct()
    )
    failure_counts = failures.groupBy("run_id").agg(F.count("*").alias("run_failures"))
    run_details = failure_counts.join(
        runs.select("run_id", "feed", "run_date"), "run_id", "left"
    )
    return skew_join(failures, run_details, "run_id").select(
        *failures.columns, "feed", "run_date", "run_failures"
    )


def flatten_cards(responses: DataFrame) -> DataFrame:
    """Return one row per card in each valid response. Keys not declared in any schema go to ``extra_json``."""
    unique_responses = responses.select(*RESPONSE_KEY, "status", "body").dropDuplicates(
        RESPONSE_KEY
    )
    cards = explode_card_objects(parse_pages(unique_responses, "body"))
    with_extras = cards.withColumn(
        "extras", F.map_filter("card", lambda key, _: ~key.isin(*JSON_KEYS))
    )
    # Parse declared fields the same way as the cleaning step. A variant would reformat numbers and sort keys.
    parsed_card = F.element_at("cards", F.col("position"))
    string_columns = [
        parsed_card[field].alias(field) for field in FIELDS if field != "subtypes"
    ]
    flattened = with_extras.select(
        *RESPONSE_KEY,
        "position",
        *string_columns,
        F.array_size(documents.elements(F.col("card")["subtypes"])).alias(
            "subtype_count"
        ),
        F.array_join(F.sort_array(F.map_keys("extras")), ",").alias("extra_keys"),
        F.to_json("extras").alias("extra_json"),
    )
    return fill_null_strings(flattened)


def measure_page_cap_loss(responses: DataFrame, page_cap: int = MAX_PAGES) -> DataFrame:
    """Count each run's pages and distinct card ids within ``page_cap``, and those found only beyond it."""
    cards = F.explode_outer(documents.elements("document", "$.cards")).alias("card")
    card_rows = filter_valid_responses(responses).select(*RESPONSE_KEY, "page", cards)
    card_id = F.try_variant_get("card", "$.id", "variant")
    # Unpivot pages and ids into (kind, item) rows to count both in a single pass.
    items_by_kind = F.create_map(
        F.lit("page"),
        F.col("url"),
        F.lit("id"),
        F.when(F.schema_of_variant(card_id) == "STRING", card_id.cast("string")),
    )
    items = card_rows.select(
        "run_id", "page", F.explode(items_by_kind).alias("kind", "item")
    ).dropna()
    distinct_items = items.groupBy("run_id", "kind", "item").agg(
        (F.min("page") <= page_cap).alias("within")
    )
    is_page = F.col("kind") == "page"
    is_within_cap = F.col("within")
    counts = distinct_items.groupBy("run_id").agg(
        F.count_if(is_page & is_within_cap).alias("pages_within"),
        F.count_if(is_page & ~is_within_cap).alias("pages_beyond"),
        F.count_if(~is_page & is_within_cap).alias("ids_within"),
        F.count_if(~is_page & ~is_within_cap).alias("ids_lost"),
    )
    return counts.withColumn(
        "lost_share", F.try_divide("ids_lost", F.col("ids_within") + F.col("ids_lost"))
    )


def fetch_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every response that fails its run before any data is written."""
    tables = InputTables(spark, data_dir)
    return failed_responses(tables.fetch_runs(), tables.api_responses())


def flatten_response_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the fetched pages without losing any field."""
    return flatten_cards(InputTables(spark, data_dir).api_responses())


def page_cap_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much data each run would lose under the default page cap."""
    return measure_page_cap_loss(InputTables(spark, data_dir).api_responses())
