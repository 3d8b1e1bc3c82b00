"""Change detection between snapshots.

Every window is partitioned by card or feed, so its size is bounded by the number of snapshot dates.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.cards import CONTENT_FIELDS, SNAPSHOT_KEY
from cardlake.functions.text import digest
from cardlake.operators.joins import skew_join
from cardlake.operators.records import (
    cast_fields_to_string,
    last_occurrences,
    occurrences,
)
from cardlake.sources.tables import InputTables


def build_snapshot_calendar(pages: DataFrame) -> DataFrame:
    """Return each snapshot with its sequence number within the feed and the previous and next snapshot dates."""
    feed_window = Window.partitionBy("feed").orderBy("snapshot_date")
    return (
        pages.select(SNAPSHOT_KEY)
        .distinct()
        .withColumns(
            {
                "snapshot_no": F.row_number().over(feed_window),
                "previous_date": F.lag("snapshot_date").over(feed_window),
                "next_date": F.lead("snapshot_date").over(feed_window),
            }
        )
    )


def deduplicate_daily_cards(pages: DataFrame) -> DataFrame:
    """Return the latest record per id and snapshot date across all feeds, with content fields as strings."""
    cards = cast_fields_to_string(
        last_occurrences(occurrences(pages), "snapshot_date"), CONTENT_FIELDS
    )
    return cards.select("id", "snapshot_date", *CONTENT_FIELDS)


def detect_card_changes(pages: DataFrame) -> DataFrame:
    """Return the ids that were added, removed or changed since each feed's previous snapshot."""
    cards = occurrences(pages).withColumn("digest", digest(*CONTENT_FIELDS))
    latest = last_occurrences(cards, *SNAPSHOT_KEY).select(
        *SNAPSHOT_KEY, "id", "name", "digest"
    )
    with_calendar = skew_join(
        latest, build_snapshot_calendar(pages), SNAPSHOT_KEY, costly=True
    )

    card_window = Window.partitionBy("feed", "id").orderBy("snapshot_date")
    in_previous_snapshot = (
        F.lag("snapshot_date").over(card_window).eqNullSafe(F.col("previous_date"))
    )
    in_next_snapshot = (
        F.lead("snapshot_date").over(card_window).eqNullSafe(F.col("next_date"))
    )
    # Each row can emit two events: an addition or change in this snapshot, and a removal in the feed's next one.
    change_type = F.when(~in_previous_snapshot, "added").when(
        F.lag("digest").over(card_window) != F.col("digest"), "changed"
    )
    compared = with_calendar.withColumns(
        {"arrival": change_type, "departure": F.when(~in_next_snapshot, "removed")}
    )
    events = F.stack(
        F.lit(2),
        "snapshot_date",
        "previous_date",
        "arrival",
        "next_date",
        "snapshot_date",
        "departure",
    )
    changes = compared.select(
        "feed", "id", "name", events.alias("snapshot_date", "previous_date", "change")
    )
    return changes.dropna(subset="change").select(
        *SNAPSHOT_KEY, "id", "previous_date", "change", "name"
    )


def detect_field_changes(pages: DataFrame) -> DataFrame:
    """Return field-level changes since each id's previous snapshot, flagging reverts to an earlier value."""
    card_window = Window.partitionBy("id").orderBy("snapshot_date")
    values = F.array(*CONTENT_FIELDS)
    compared = deduplicate_daily_cards(pages).select(
        "id",
        "snapshot_date",
        F.lag("snapshot_date").over(card_window).alias("previous_date"),
        F.lag(values).over(card_window).alias("old"),
        values.alias("new"),
    )
    # Keep each id's first snapshot until the final filter, because a later change may revert to its values.
    changed_cards = compared.filter(~F.col("old").eqNullSafe(F.col("new")))
    unpivoted = changed_cards.select(
        "*", F.posexplode("new").alias("index", "new_value")
    ).select(
        "id",
        "snapshot_date",
        F.lit(list(CONTENT_FIELDS))[F.col("index")].alias("field"),
        "previous_date",
        F.col("old")[F.col("index")].alias("old_value"),
        "new_value",
    )
    changed_fields = unpivoted.filter(
        ~F.col("old_value").eqNullSafe(F.col("new_value"))
    )
    occurrence_no = F.row_number().over(
        Window.partitionBy("id", "field", "new_value").orderBy("snapshot_date")
    )
    return changed_fields.withColumn("is_revert", occurrence_no > 1).filter(
        F.col("previous_date").isNotNull()
    )


def compute_presence_spans(pages: DataFrame) -> DataFrame:
    """Return the spans of consecutive snapshots in which each id appears in a feed."""
    presence = (
        occurrences(pages)
        .filter(F.col("id").isNotNull())
        .select(*SNAPSHOT_KEY, "id")
        .distinct()
    )
    with_calendar = skew_join(
        presence, build_snapshot_calendar(pages), SNAPSHOT_KEY, costly=True
    )
    card_window = Window.partitionBy("feed", "id")
    # Gaps and islands: the number of snapshots an id has missed so far is constant within a span.
    missed_count = F.col("snapshot_no") - F.row_number().over(
        card_window.orderBy("snapshot_date")
    )
    spans = (
        with_calendar.withColumn("missed", missed_count)
        .groupBy("feed", "id", "missed")
        .agg(
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
            F.count("*").alias("snapshot_count"),
            F.bool_or(F.col("next_date").isNull()).alias("is_open"),
        )
    )
    span_no = F.row_number().over(card_window.orderBy("missed")).alias("span_no")
    return spans.select(
        "feed", "id", span_no, "first_date", "last_date", "snapshot_count", "is_open"
    )


def daily_card_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cards that each feed added, removed or changed between consecutive snapshots."""
    return detect_card_changes(InputTables(spark, data_dir).raw_pages())


def field_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change log of card fields with their old and new values."""
    return detect_field_changes(InputTables(spark, data_dir).raw_pages())


def card_presence_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report presence spans to distinguish withdrawn cards from those intermittently missed by pagination."""
    return compute_presence_spans(InputTables(spark, data_dir).raw_pages("id"))
