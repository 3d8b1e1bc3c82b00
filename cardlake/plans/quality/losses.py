"""Data loss reports: which cards never reach the serving table, why, and which can be recovered."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.cards import FIELDS, SERVING_COLUMNS
from cardlake.functions.text import digest, is_non_empty, null_if_empty
from cardlake.functions.widths import wide_columns
from cardlake.operators.joins import skew_join
from cardlake.operators.records import (
    clean,
    explode_records,
    flatten,
    join_array,
    occurrences,
)
from cardlake.scratch import new_scratch_path
from cardlake.sources.tables import InputTables
from cardlake.storage.versioned import VersionedTable

_POSITION_COLUMNS = ["page_id", "position", "snapshot_date", "feed"]


def compute_cleaning_funnel(pages: DataFrame) -> DataFrame:
    """Count each snapshot's pages and their card elements by cleaning outcome."""
    elements = pages.select(
        "feed", "snapshot_date", F.posexplode_outer("cards").alias("position", "card")
    )
    is_element = F.col("position").isNotNull()
    image_url = F.col("card.imageurl")
    return elements.groupBy("feed", "snapshot_date").agg(
        F.count_if(~is_element | (F.col("position") == 0)).alias("page_count"),
        F.count_if(~is_element).alias("empty_pages"),
        F.count("position").alias("element_count"),
        F.count_if(is_element & F.col("card").isNull()).alias("null_cards"),
        F.count_if(F.col("card").isNotNull() & image_url.isNull()).alias("null_images"),
        F.count_if(image_url == "").alias("empty_images"),
        F.count_if(image_url != "").alias("kept_cards"),
    )


def validation_output_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return an output table for `quarantine_invalid_cards`: raw cards with their page position, partitioned by day."""
    string_columns = ", ".join(
        f"{column} string" for column in ("feed", *FIELDS, "reason", "wide_columns")
    )
    return VersionedTable(
        spark,
        root,
        f"page_id bigint, position int, snapshot_date date, {string_columns}",
        "snapshot_date",
    )


def quarantine_invalid_cards(
    pages: DataFrame, quarantine: VersionedTable, valid: VersionedTable
) -> None:
    """Write records that cleaning would drop or the export would reject to ``quarantine``, the rest to ``valid``."""
    elements = explode_records(pages).withColumn("is_card", F.col("card").isNotNull())
    cards = join_array(flatten(elements))
    reason = (
        F.when(~F.col("is_card"), "no_card")
        .when(~is_non_empty("imageurl"), "no_image")
        .when(wide_columns() != "", "too_wide")
    )
    validated = cards.withColumn("reason", reason).withColumn(
        "wide_columns",
        F.when(F.col("reason") == "too_wide", wide_columns()).otherwise(""),
    )
    days = quarantine.partitions_of(pages)
    quarantine.replace(validated.filter(F.col("reason").isNotNull()), days)
    valid.replace(validated.filter(F.col("reason").isNull()), days)


def impute_images(pages: DataFrame) -> DataFrame:
    """Impute missing image URLs by forward-filling per id, falling back to a card with the same name and day."""
    cards = occurrences(pages).withColumn("imageurl", null_if_empty("imageurl"))
    is_missing_image = F.col("imageurl").isNull()

    def build_image_lookup(key: str, df: DataFrame) -> DataFrame:
        per_day = df.groupBy(key, "snapshot_date")
        return per_day.agg(
            F.min("imageurl").alias(f"same_{key}"),
            F.bool_or(is_missing_image).alias("is_needed"),
        )

    forward_fill = F.last("same_id", ignorenulls=True).over(
        Window.partitionBy("id").orderBy("snapshot_date")
    )
    lookups = {
        "id": build_image_lookup(
            "id", cards.filter(F.col("id").isNotNull())
        ).withColumn("same_id", forward_fill),
        "name": build_image_lookup("name", cards.filter(is_non_empty("name"))),
    }
    imputed = cards.filter(is_missing_image)
    for key, lookup in lookups.items():
        candidates = lookup.filter(
            F.col("is_needed") & F.col(f"same_{key}").isNotNull()
        ).drop("is_needed")
        imputed = skew_join(
            imputed, candidates, [key, "snapshot_date"], "left", costly=True
        )

    source = F.when(F.col("same_id").isNotNull(), "same_id").when(
        F.col("same_name").isNotNull(), "same_name"
    )
    return imputed.select(
        "page_id",
        "position",
        "snapshot_date",
        "id",
        "name",
        F.coalesce("same_id", "same_name").alias("imageurl"),
        source.otherwise("none").alias("source"),
    )


def reconcile(pages: DataFrame, final: DataFrame) -> DataFrame:
    """Compare the stored final rows with the cleaned raw pages per day, taking duplicate counts into account."""
    expected = clean(pages, "snapshot_date").withColumn("expected", F.lit(1))
    combined = expected.unionByName(
        final.withColumn("stored", F.lit(1)), allowMissingColumns=True
    )
    row_counts = combined.groupBy("snapshot_date", digest(*SERVING_COLUMNS)).agg(
        F.count("expected").alias("expected"), F.count("stored").alias("stored")
    )
    count_diff = F.col("stored") - F.col("expected")
    daily_counts = row_counts.groupBy("snapshot_date").agg(
        F.sum("expected").alias("expected_rows"),
        F.sum("stored").alias("stored_rows"),
        F.sum(F.greatest(-count_diff, F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(count_diff, F.lit(0))).alias("surplus_rows"),
    )
    raw_days = pages.select("snapshot_date", F.lit(True).alias("has_raw")).distinct()
    state = (
        F.when(F.col("has_raw").isNull(), "no_raw")
        .when(F.col("missing_rows") + F.col("surplus_rows") == 0, "equal")
        .when(F.col("stored_rows") == 0, "no_final")
        .otherwise("differs")
    )
    return (
        daily_counts.join(raw_days, "snapshot_date", "full")
        .fillna(0)
        .select(*daily_counts.columns, state.alias("state"))
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many raw cards cleaning keeps and how many it drops for each reason."""
    return compute_cleaning_funnel(InputTables(spark, data_dir).raw_pages("imageurl"))


def quarantine_unfit_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw cards into valid and invalid records, and return the quarantined ones."""
    root = new_scratch_path(spark, "sorted")
    quarantine = validation_output_table(spark, f"{root}/quarantine")
    valid = validation_output_table(spark, f"{root}/fit")
    quarantine_invalid_cards(
        InputTables(spark, data_dir).raw_pages(), quarantine, valid
    )
    return quarantine.read().select(
        *_POSITION_COLUMNS, "id", "name", "reason", "wide_columns"
    )


def fill_missing_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute image URLs for the cards that cleaning would drop because they have none."""
    return impute_images(
        InputTables(spark, data_dir).raw_pages("id", "name", "imageurl")
    )


def reconcile_raw_and_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the final snapshots that are missing, stale or no longer backed by raw pages."""
    tables = InputTables(spark, data_dir)
    return reconcile(tables.raw_pages(*SERVING_COLUMNS), tables.final_cards())
