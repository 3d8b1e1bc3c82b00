"""Daily statistics for the archive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.cards import DISPLAY_DEFAULTS
from cardlake.functions.text import default_if_empty, null_if_empty
from cardlake.operators.records import last_occurrences, occurrences
from cardlake.scratch import new_scratch_path
from cardlake.sources.tables import InputTables
from cardlake.storage.versioned import VersionedTable

_COUNTED_FIELDS = ["id", "name", "artist"]
_MAIN_RARITIES = ("common", "uncommon", "rare")

# 2**14 registers give a sketch of about 8 KB with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def rollup_by_rarity(pages: DataFrame) -> DataFrame:
    """Count cards, distinct ids and distinct names per day by feed and rarity. A null feed or rarity marks a subtotal."""
    cards = occurrences(pages).withColumn(
        "rarity", default_if_empty("rarity", DISPLAY_DEFAULTS["rarity"])
    )
    grouping_sets = [
        ["snapshot_date", *dimensions]
        for dimensions in (["feed", "rarity"], ["feed"], ["rarity"], [])
    ]
    return cards.groupingSets(grouping_sets, "snapshot_date", "feed", "rarity").agg(
        F.count("*").alias("card_count"),
        F.count_distinct("id").alias("id_count"),
        F.count_distinct("name").alias("name_count"),
    )


def pivot_types_by_rarity(pages: DataFrame) -> DataFrame:
    """Count card ids per day and main type, with one column per rarity."""
    cards = last_occurrences(occurrences(pages), "snapshot_date").fillna(
        "", ["type", "rarity"]
    )
    main_type = F.trim(F.substring_index("type", "\N{EM DASH}", 1)).alias("main_type")
    rarity = F.trim(F.lower("rarity"))
    return cards.groupBy("snapshot_date", main_type).agg(
        *(F.count_if(rarity == name).alias(f"{name}_cards") for name in _MAIN_RARITIES),
        F.count_if(~rarity.isin("", *_MAIN_RARITIES)).alias("other_cards"),
        F.count_if(rarity == "").alias("missing_cards"),
        F.count("*").alias("card_count"),
    )


def sketch_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the table that stores one HyperLogLog sketch per day and counted field."""
    return VersionedTable(
        spark, root, "snapshot_date date, field string, sketch binary", "snapshot_date"
    )


def store_sketches(sketches: VersionedTable, pages: DataFrame) -> None:
    """Overwrite the sketches for the dates in ``pages``. Dates with no cards get empty sketches."""
    cards = pages.select("snapshot_date", F.inline_outer("cards"))
    sketch_aggs = [
        F.hll_sketch_agg(null_if_empty(field), _HLL_LG_CONFIG_K).alias(field)
        for field in _COUNTED_FIELDS
    ]
    daily_sketches = cards.groupBy("snapshot_date").agg(*sketch_aggs)
    sketches.replace(
        daily_sketches.unpivot("snapshot_date", _COUNTED_FIELDS, "field", "sketch")
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct counts for each field."""
    date_window = Window.partitionBy("field").orderBy(F.unix_date("snapshot_date"))
    period_sketches = {
        "day": F.col("sketch"),
        "week": F.hll_union_agg("sketch").over(date_window.rangeBetween(-6, 0)),
        "to_date": F.hll_union_agg("sketch").over(date_window),
    }
    estimates = sketches.withColumns(
        {
            period: F.hll_sketch_estimate(sketch)
            for period, sketch in period_sketches.items()
        }
    )
    unpivoted = estimates.unpivot(
        ["snapshot_date", "field"], list(period_sketches), "period", "estimate"
    )
    return unpivoted.select("snapshot_date", "period", "field", "estimate")


def rarity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cards by feed and rarity, with exact distinct counts in every subtotal."""
    return rollup_by_rarity(
        InputTables(spark, data_dir).raw_pages("id", "name", "rarity")
    )


def card_type_by_rarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the main card types against rarity."""
    return pivot_types_by_rarity(
        InputTables(spark, data_dir).raw_pages("id", "type", "rarity")
    )


def approx_distinct_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily HyperLogLog sketches and estimate distinct ids, names and artists from the sketches alone."""
    sketches = sketch_table(spark, new_scratch_path(spark, "sketches"))
    store_sketches(sketches, InputTables(spark, data_dir).raw_pages(*_COUNTED_FIELDS))
    return estimate_distinct_counts(sketches.read())
