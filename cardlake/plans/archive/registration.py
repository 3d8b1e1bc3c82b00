"""Register the raw archive in the SQL catalog and report on its daily partitions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.functions import dates
from cardlake.scratch import new_scratch_path
from cardlake.sources.tables import InputTables
from cardlake.storage.catalog import CardCatalog, unique_name
from cardlake.storage.layers import RawArchive


def build_path_manifest(pages: DataFrame) -> DataFrame:
    """Return each day's partition values, summary counts and the YYYY/MM/DD paths used by external tools."""
    daily_stats = pages.groupBy("snapshot_date").agg(
        F.count_distinct("feed").alias("feed_count"),
        F.count("*").alias("page_count"),
        F.coalesce(F.sum(F.array_size(F.array_compact("cards"))), F.lit(0)).alias(
            "card_count"
        ),
        F.count_if(F.to_date("landed_at") > F.col("snapshot_date")).alias("late_pages"),
    )
    date_path = dates.date_folder_path("snapshot_date")
    return daily_stats.select(
        "snapshot_date",
        *dates.partition_values("snapshot_date"),
        F.concat_ws(
            "/", F.lit("raw"), date_path, dates.snapshot_file_name("snapshot_date")
        ).alias("raw_path"),
        F.concat_ws("/", F.lit("final"), date_path).alias("final_path"),
        *daily_stats.columns[1:],
    )


def missed_days(pages: DataFrame) -> DataFrame:
    """Return the date ranges with no snapshot, between each feed's first date and the archive's latest date."""
    latest_date = pages.agg(F.max("snapshot_date")).scalar()
    snapshots = pages.select("feed", "snapshot_date").distinct()
    next_date = F.lead("snapshot_date").over(
        Window.partitionBy("feed").orderBy("snapshot_date")
    )
    gaps = snapshots.withColumn("resumed", next_date).select(
        "feed",
        F.date_add("snapshot_date", 1).alias("gap_start"),
        F.coalesce(F.date_sub("resumed", 1), latest_date).alias("gap_end"),
        F.col("resumed").isNull().alias("still_open"),
    )
    gap_days = (F.datediff("gap_end", "gap_start") + 1).alias("missed_days")
    return gaps.select("feed", "gap_start", "gap_end", gap_days, "still_open").filter(
        F.col("missed_days") > 0
    )


def register_catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw pages, register all daily partitions, and return the cards read through the catalog."""
    catalog = CardCatalog(
        RawArchive(spark, new_scratch_path(spark, "raw")), unique_name("raw_cards")
    )
    catalog.archive.import_pages(InputTables(spark, data_dir).raw_pages())
    catalog.register()
    return catalog.cards()


def snapshot_path_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw daily partitions for registration and auditing."""
    return build_path_manifest(InputTables(spark, data_dir).raw_pages("rarity"))


def missed_snapshot_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feed's missing snapshot dates. The daily job does not backfill them automatically."""
    return missed_days(InputTables(spark, data_dir).raw_pages())
