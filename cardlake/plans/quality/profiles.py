"""Data quality profiles for detecting anomalous feed snapshots."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.cards import (
    CONTENT_FIELDS,
    FIELDS,
    SERVING_COLUMNS,
    SNAPSHOT_KEY,
    SUBTYPE_SEPARATOR,
)
from cardlake.functions.text import digest
from cardlake.operators.ranking import most_common
from cardlake.operators.records import occurrences
from cardlake.plans.quality.losses import compute_cleaning_funnel
from cardlake.sources.tables import InputTables

# The volume baseline is the median of up to seven previous snapshots and requires at least three.
_BASELINE_SNAPSHOTS, _FEWEST_SNAPSHOTS = 7, 3
_DROP_BELOW, _SURGE_ABOVE = 0.5, 1.5

_PERCENTILES_PER_MILLE = [500, 900, 990, 999]


def compute_completeness(pages: DataFrame) -> DataFrame:
    """Compute null, empty and distinct counts and the maximum length per snapshot and card field."""
    cards = occurrences(pages).withColumn(
        "subtypes", F.array_join("subtypes", SUBTYPE_SEPARATOR)
    )
    unpivoted = cards.unpivot(SNAPSHOT_KEY, list(FIELDS), "field", "value")
    value_counts = unpivoted.groupBy(*SNAPSHOT_KEY, "field", "value").agg(
        F.count("*").alias("cards")
    )

    def count_cards_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("cards")).otherwise(0))

    profile = value_counts.groupBy(*SNAPSHOT_KEY, "field").agg(
        F.sum("cards").alias("card_count"),
        count_cards_where(F.col("value").isNull()).alias("null_count"),
        count_cards_where(F.col("value") == "").alias("empty_count"),
        F.count_if(F.col("value") != "").alias("distinct_count"),
        F.max(F.length("value")).alias("max_length"),
    )
    return profile.withColumn("all_missing", F.col("distinct_count") == 0)


def find_duplicate_ids(pages: DataFrame) -> DataFrame:
    """Return the ids duplicated within a snapshot, with their number of distinct content variants."""
    cards = occurrences(pages).filter(F.col("id").isNotNull())
    return (
        cards.groupBy(*SNAPSHOT_KEY, "id")
        .agg(
            F.count("*").alias("copy_count"),
            F.count_distinct("page_id").alias("page_count"),
            F.min("page_id").alias("first_page_id"),
            F.count_distinct(digest(*CONTENT_FIELDS)).alias("variant_count"),
        )
        .filter(F.col("copy_count") > 1)
    )


def detect_volume_anomalies(pages: DataFrame) -> DataFrame:
    """Flag snapshots whose publishable card count is far below or above the feed's rolling median."""
    baseline_window = (
        Window.partitionBy("feed")
        .orderBy("snapshot_date")
        .rowsBetween(-_BASELINE_SNAPSHOTS, -1)
    )
    volumes = compute_cleaning_funnel(pages).withColumn(
        "recent", F.sort_array(F.collect_list("kept_cards").over(baseline_window))
    )
    snapshot_count = F.array_size("recent")
    median_low, median_high = (
        F.get("recent", F.floor(n / 2).cast("int"))
        for n in (snapshot_count - 1, snapshot_count)
    )
    with_baseline = volumes.withColumn(
        "baseline",
        F.when(snapshot_count >= _FEWEST_SNAPSHOTS, (median_low + median_high) / 2),
    )

    volume = F.col("kept_cards")
    baseline = F.col("baseline")
    alert = F.when(volume < baseline * _DROP_BELOW, "drop").when(
        volume > baseline * _SURGE_ABOVE, "surge"
    )
    return with_baseline.select(
        *SNAPSHOT_KEY, volume, baseline, alert.otherwise("none").alias("alert")
    )


def find_shared_images(cards: DataFrame) -> DataFrame:
    """Return the image URLs used by multiple names on the same day, with the most frequent name."""
    image_name_counts = cards.groupBy("snapshot_date", "imageurl", "name").agg(
        F.count("*").alias("rows")
    )
    image_stats = image_name_counts.groupBy("snapshot_date", "imageurl").agg(
        F.count("*").alias("name_count"),
        F.sum("rows").alias("row_count"),
        most_common("name", "rows").alias("top_name"),
        F.max("rows").alias("top_rows"),
    )
    return image_stats.filter(F.col("name_count") > 1)


def compute_length_percentiles(cards: DataFrame) -> DataFrame:
    """Compute daily percentiles of value length for each serving column.

    Lengths have low cardinality, so a histogram is as compact as a sketch and gives exact results.
    """
    lengths = cards.select(
        "snapshot_date", *(F.length(column).alias(column) for column in SERVING_COLUMNS)
    )
    unpivoted = lengths.unpivot(
        "snapshot_date", list(SERVING_COLUMNS), "column_name", "length"
    )
    histogram = unpivoted.groupBy("snapshot_date", "column_name", "length").agg(
        F.count("*").alias("rows")
    )
    column_window = Window.partitionBy("snapshot_date", "column_name")
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum("rows").over(column_window.orderBy("length")),
            "row_count": F.sum("rows").over(column_window),
        }
    ).withColumn("per_mille", F.explode(F.lit(_PERCENTILES_PER_MILLE)))
    upper_tail = cumulative.filter(
        F.col("up_to") * 1000 >= F.col("row_count") * F.col("per_mille")
    )
    return upper_tail.groupBy("snapshot_date", "column_name", "per_mille").agg(
        F.min("length").alias("length_estimate"),
        F.max("row_count").alias("row_count"),
        F.max("length").alias("max_length"),
    )


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile field completeness to detect when a feed stops sending a field."""
    return compute_completeness(InputTables(spark, data_dir).raw_pages())


def repeated_card_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards duplicated by overlapping or repeated pages, and report whether the duplicates conflict."""
    return find_duplicate_ids(InputTables(spark, data_dir).raw_pages())


def snapshot_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag truncated or duplicated snapshots before they overwrite good data."""
    return detect_volume_anomalies(InputTables(spark, data_dir).raw_pages("imageurl"))


def image_url_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placeholder and misassigned images in the final snapshots."""
    return find_shared_images(InputTables(spark, data_dir).final_cards())


def approx_value_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lengths of exported values for comparison with the serving column widths."""
    return compute_length_percentiles(InputTables(spark, data_dir).final_cards())
