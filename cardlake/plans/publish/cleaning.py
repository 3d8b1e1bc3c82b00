"""The cleaning job: transform each day's raw pages into its final snapshot."""

from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.cards import SERVING_COLUMNS
from cardlake.operators.records import clean
from cardlake.scratch import new_scratch_path
from cardlake.sources.tables import InputTables
from cardlake.storage.layers import FinalLayer, RawArchive
from cardlake.storage.versioned import FORMAT_OPTIONS


def clean_days(
    archive: RawArchive, final: FinalLayer, days: Iterable[date] | None = None
) -> None:
    """Overwrite the final snapshots for ``days`` (default: all raw days). Requires no shuffle.

    A day whose cards are all filtered out becomes empty. A day missing from the archive is an error,
    since emptying it would destroy a snapshot that can no longer be rebuilt.
    """
    days = archive.require(days)
    final.replace(clean(archive.pages(days), "snapshot_date", *final.lineage), days)


def backfill(pages: DataFrame, final: FinalLayer) -> list[date]:
    """Clean the days in ``pages`` that have no rows in ``final``, and return the newly populated days.

    All days are committed atomically, so a partially written day is never treated as complete.
    """
    completed_days = _list_non_empty_days(final)
    pending = pages.filter(~F.col("snapshot_date").isin(completed_days))
    final.replace(clean(pending, "snapshot_date", *final.lineage))
    return sorted(set(_list_non_empty_days(final)) - set(completed_days))


def _list_non_empty_days(final: FinalLayer) -> list[date]:
    return [day for day, folders in final.locations().items() if folders]


def clean_final_snapshots(
    spark: SparkSession, data_dir: str, fmt: str = "json"
) -> DataFrame:
    """Archive the raw pages as JSON, clean every day, and return the final layer."""
    archive = RawArchive(spark, new_scratch_path(spark, "raw"))
    archive.import_pages(InputTables(spark, data_dir).raw_pages())
    final = FinalLayer(spark, new_scratch_path(spark, "final"), fmt)
    clean_days(archive, final)
    return final.read()


def backfill_final_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the existing final layer, backfill its missing days, and return the whole layer."""
    tables = InputTables(spark, data_dir)
    final = FinalLayer(spark, new_scratch_path(spark, "final"), "parquet")
    final.replace(tables.final_cards())
    backfilled_days = backfill(tables.raw_pages(*SERVING_COLUMNS), final)
    return final.read().withColumn(
        "backfilled", F.col("snapshot_date").isin(backfilled_days)
    )


def final_format_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the final snapshots in every format, read them back, and return the union."""
    root = new_scratch_path(spark, "formats")
    cards = InputTables(spark, data_dir).final_cards()
    dfs = []
    for fmt in FORMAT_OPTIONS:
        final = FinalLayer(spark, f"{root}/{fmt}", fmt)
        final.replace(cards)
        dfs.append(final.read().select(F.lit(fmt).alias("format"), "*"))
    return reduce(DataFrame.unionByName, dfs)
