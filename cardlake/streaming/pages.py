"""Streaming jobs that clean and serve raw pages as they arrive, rather than in a daily batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardlake.cards import SERVING_COLUMNS, SERVING_SCHEMA, SNAPSHOT_KEY
from cardlake.operators.joins import skew_join
from cardlake.operators.records import clean, last_occurrences
from cardlake.plans.history.state import get_latest_snapshots
from cardlake.scratch import new_scratch_path
from cardlake.sources.tables import InputTables
from cardlake.storage.layers import FinalLayer
from cardlake.streaming import batches
from cardlake.streaming.deltas import DeltaTable

_POSITION_SCHEMA = "page_id bigint, position int"
_SNAPSHOT_KEY_SCHEMA = "feed string, snapshot_date date"


def start_cleaning(
    pages: DataFrame, final_layer: FinalLayer, trigger: batches.Trigger = None
) -> StreamingQuery:
    """Append each page's cleaned cards to its snapshot date partition, regardless of arrival time."""
    cards = clean(pages, "snapshot_date", *final_layer.lineage)
    return batches.start(
        cards,
        final_layer,
        lambda df, batch_id: batches.append(final_layer, batch_id, df),
        trigger,
    )


def latest_cards_table(spark: SparkSession, root: str) -> DeltaTable:
    """Return the target table for `start_upserts`."""
    return DeltaTable(
        spark,
        root,
        f"id string, snapshot_date date, {_POSITION_SCHEMA}, {SERVING_SCHEMA}",
        last_occurrences,
    )


def start_upserts(
    pages: DataFrame, table: DeltaTable, trigger: batches.Trigger = None
) -> StreamingQuery:
    """Upsert the latest record with an image for each card ID. Late pages from older snapshots never overwrite newer data."""
    return batches.start(
        clean(pages, "id", "snapshot_date", "page_id", "position"),
        table,
        table.add,
        trigger,
    )


def feed_cards_table(spark: SparkSession, root: str) -> DeltaTable:
    """Return the serving table for `start_serving`. Each snapshot has a marker row so that empty ones are tracked too."""

    def filter_latest_snapshots(df: DataFrame) -> DataFrame:
        return skew_join(df, get_latest_snapshots(df), SNAPSHOT_KEY, "left_semi")

    def drop_marker_rows(df: DataFrame) -> DataFrame:
        return df.filter(F.col("imageurl").isNotNull())

    return DeltaTable(
        spark,
        root,
        f"{_SNAPSHOT_KEY_SCHEMA}, {SERVING_SCHEMA}",
        filter_latest_snapshots,
        drop_marker_rows,
    )


def start_serving(
    pages: DataFrame, table: DeltaTable, trigger: batches.Trigger = None
) -> StreamingQuery:
    """Maintain a serving table with only the cleaned cards from each feed's latest snapshot."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        snapshot_markers = batch_df.select(SNAPSHOT_KEY).distinct()
        table.add(
            clean(batch_df, *SNAPSHOT_KEY).unionByName(
                snapshot_markers, allowMissingColumns=True
            ),
            batch_id,
        )

    return batches.start(
        pages.select(*SNAPSHOT_KEY, "cards"), table, process_batch, trigger
    )


def stream_clean_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw pages as a stream, and return the final layer."""
    final_layer = FinalLayer(
        spark, new_scratch_path(spark, "final"), "parquet", lineage=_POSITION_SCHEMA
    )
    start_cleaning(
        InputTables(spark, data_dir).stream("raw_pages"), final_layer
    ).awaitTermination()
    return final_layer.read().select(
        "page_id", "position", "snapshot_date", *SERVING_COLUMNS
    )


def stream_upsert_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest publishable version of every card, and return the resulting table."""
    table = latest_cards_table(spark, new_scratch_path(spark, "latest"))
    start_upserts(
        InputTables(spark, data_dir).stream("raw_pages"), table
    ).awaitTermination()
    return table.read().drop("position")


def stream_serve_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each feed's latest snapshot into the serving table, and return its contents."""
    table = feed_cards_table(spark, new_scratch_path(spark, "serving"))
    start_serving(
        InputTables(spark, data_dir).stream("raw_pages"), table
    ).awaitTermination()
    return table.read()
