"""Current and point-in-time views of the card catalogue."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.cards import CONTENT_FIELDS, SERVING_COLUMNS
from cardlake.operators.joins import skew_join
from cardlake.operators.records import cast_fields_to_string, clean, occurrences
from cardlake.sources.tables import InputTables

# A date with no runs, so every feed falls back to an earlier snapshot.
DEFAULT_DATE = date(2024, 12, 29)


def get_latest_snapshots(pages: DataFrame) -> DataFrame:
    """Return the latest ``snapshot_date`` for each feed, including snapshots whose pages have no cards."""
    return pages.groupBy("feed").agg(F.max("snapshot_date").alias("snapshot_date"))


def get_current_cards(pages: DataFrame) -> DataFrame:
    """Return each id's latest values, when it was seen, and whether it is in its feed's latest snapshot."""
    cards = cast_fields_to_string(
        occurrences(pages).filter(F.col("id").isNotNull()), CONTENT_FIELDS
    )
    card_summaries = cards.groupBy("id").agg(
        F.max_by(
            F.struct("feed", *CONTENT_FIELDS),
            F.struct("snapshot_date", "page_id", "position"),
        ).alias("last"),
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
        F.array_size(F.collect_set("snapshot_date")).cast("bigint").alias("days_seen"),
    )
    current_cards = card_summaries.select(
        "id", "last.*", "first_seen", "last_seen", "days_seen"
    )
    is_listed = F.col("last_seen") == F.col("snapshot_date")
    with_latest_snapshot = skew_join(
        current_cards, get_latest_snapshots(pages), "feed", costly=True
    )
    return with_latest_snapshot.select(
        *current_cards.columns, is_listed.alias("is_listed")
    )


def get_cards_as_of(pages: DataFrame, as_of_date: date) -> DataFrame:
    """Return the cleaned cards from each feed's latest snapshot on or before ``as_of_date``."""
    eligible_pages = pages.filter(F.col("snapshot_date") <= as_of_date)
    latest_pages = skew_join(
        eligible_pages,
        get_latest_snapshots(eligible_pages),
        ["feed", "snapshot_date"],
        "left_semi",
    )
    return clean(latest_pages, "feed", "snapshot_date")


def current_card_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all snapshots into one current row per card."""
    return get_current_cards(InputTables(spark, data_dir).raw_pages())


def catalog_as_of_date(
    spark: SparkSession, data_dir: str, as_of_date: date = DEFAULT_DATE
) -> DataFrame:
    """Rebuild the cleaned catalogue as of a past date, even if runs were missed on that date."""
    return get_cards_as_of(
        InputTables(spark, data_dir).raw_pages(*SERVING_COLUMNS), as_of_date
    )
