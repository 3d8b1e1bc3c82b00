"""Incremental updates to the serving table, using upserts and deltas instead of a full overwrite."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.cards import SERVING_COLUMNS
from cardlake.functions import dates
from cardlake.functions.widths import any_too_wide, fitted_columns, wide_columns
from cardlake.operators.joins import materialize_with_size
from cardlake.operators.ranking import top_per_group
from cardlake.scratch import checkpoint, new_scratch_path
from cardlake.sources.tables import InputTables
from cardlake.storage.catalog import ServingTable, unique_name
from cardlake.storage.layers import FinalLayer

_CARD_KEY = ["name", "imageurl"]


def card_table(spark: SparkSession, root: str, name: str) -> ServingTable:
    """Return a serving table for `upsert`, clustered by name and image URL."""
    return ServingTable(spark, root, name, extra="action string", key=_CARD_KEY)


def upsert(serving: ServingTable, cards: DataFrame, quarantine: FinalLayer) -> None:
    """Merge final snapshots into the serving table on name and image URL, and record each row's ``action``.

    The latest version of a card replaces all served rows with the same key. Oversized rows overwrite
    their day's partition in ``quarantine`` instead. The update is atomic and rewrites only the files
    that contain an incoming key. Other rows keep their existing action.
    """
    quarantine.replace(
        cards.filter(any_too_wide()).withColumn("wide_columns", wide_columns())
    )

    valid_cards = cards.filter(~any_too_wide()).select(
        "snapshot_date", *fitted_columns()
    )
    latest_first = [
        F.desc(column)
        for column in ("snapshot_date", "subtypes", "text", "artist", "rarity")
    ]
    incoming = checkpoint(
        top_per_group(valid_cards, _CARD_KEY, latest_first, 1).drop("snapshot_date")
    )

    keys = materialize_with_size(incoming.select(_CARD_KEY))
    existing_keys = (
        serving.read_keys(keys)
        .select(*_CARD_KEY, F.lit("replaced").alias("action"))
        .distinct()
    )
    serving.publish(
        incoming.join(existing_keys, _CARD_KEY, "left").fillna("inserted", "action"),
        keys,
    )


def deltas(served: DataFrame, cards: DataFrame) -> DataFrame:
    """Return the day-over-day change in each distinct row's count, starting from ``served``."""
    days = sorted(
        row.snapshot_date for row in cards.select("snapshot_date").distinct().collect()
    )
    first_day = F.lit(days[0] if days else None).cast("date")
    # Each row contributes +1 to its own snapshot date and -1 to the next one.
    signs = F.array(
        F.struct(F.col("snapshot_date").alias("day"), F.lit(1).alias("sign")),
        F.struct(
            dates.next_date(days, F.col("snapshot_date")).alias("day"),
            F.lit(-1).alias("sign"),
        ),
    )
    signed_rows = cards.select(*SERVING_COLUMNS, F.inline(signs)).unionByName(
        served.withColumns({"day": first_day, "sign": F.lit(-1)})
    )
    grouped = signed_rows.filter(F.col("day").isNotNull()).groupBy(
        F.col("day").alias("snapshot_date"), *SERVING_COLUMNS
    )
    return grouped.agg(F.sum("sign").alias("delta")).filter(F.col("delta") != 0)


def upsert_serving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the serving table with the served cards, upsert the pending final snapshots, and return the table."""
    tables = InputTables(spark, data_dir)
    root = new_scratch_path(spark, "upsert")
    serving = card_table(spark, f"{root}/serving", unique_name("cards"))
    serving.adopt(tables.served_cards().withColumn("action", F.lit("kept")))
    quarantine = FinalLayer(
        spark, f"{root}/quarantine", "parquet", lineage="wide_columns string"
    )
    upsert(serving, tables.final_cards(), quarantine)
    return serving.read()


def final_snapshot_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts and deletes between consecutive snapshots of the serving table, which has no primary key."""
    tables = InputTables(spark, data_dir)
    return deltas(tables.served_cards(), tables.final_cards())
