"""Vacuum job: reclaim the storage left behind by overwrites and interrupted writes."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.cards import SERVING_COLUMNS
from cardlake.operators.records import clean
from cardlake.scratch import new_scratch_path
from cardlake.sources.tables import InputTables
from cardlake.storage.catalog import ServingTable, unique_name
from cardlake.storage.files import Folder
from cardlake.storage.layers import FinalLayer
from cardlake.storage.versioned import FORMAT_OPTIONS, VersionedTable


def reclaim(table: VersionedTable, keep_versions: int = 1) -> int:
    """Delete files written by ``table`` that its last ``keep_versions`` do not reference, and return the bytes freed.

    Files left by other runs are never deleted; `unneeded_files` lists them. Retained versions are untouched, so
    reads stay consistent throughout and an interrupted run is safe to retry.
    """
    folder = Folder(table.spark, table.root)
    unreferenced = table.own_unused(keep_versions)
    freed_bytes = sum(
        folder.extent(name)[1] for name in unreferenced if folder.exists(name)
    )
    table.discard_own_unused(keep_versions)
    return freed_bytes


def stored_rows(table: VersionedTable) -> int:
    """Count the rows in all data files under the table root, including unreferenced files."""
    paths = [f"{table.root}/{name}" for name in Folder(table.spark, table.root).names()]
    reader = table.spark.read.options(
        recursiveFileLookup=True, **FORMAT_OPTIONS[table.fmt]
    )
    return reader.load(paths, table.fmt, table.schema).count() if paths else 0


def reclaim_replaced_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a serving table and a final layer day by day, vacuum both, and report row counts and bytes freed."""
    tables = InputTables(spark, data_dir)
    root = new_scratch_path(spark, "reclaim")
    final_cards = tables.final_cards()
    pages = tables.raw_pages(*SERVING_COLUMNS)

    serving = ServingTable(spark, f"{root}/serving", unique_name("cards"))
    serving.adopt(tables.served_cards())
    _write_each_day(final_cards, lambda _, cards: serving.adopt(cards))

    final = FinalLayer(spark, f"{root}/final")
    final.replace(final_cards)
    _write_each_day(
        pages,
        lambda day, day_pages: final.replace(clean(day_pages, "snapshot_date"), [day]),
    )

    report = []
    for name, table in (("serving", serving), ("final", final)):
        written_rows = stored_rows(table)
        freed_bytes = reclaim(table)
        report.append(
            (name, written_rows, table.read().count(), stored_rows(table), freed_bytes)
        )
    metrics_schema = (
        "written_rows bigint, live_rows bigint, stored_rows bigint, freed_bytes bigint"
    )
    return spark.createDataFrame(report, f"table_name string, {metrics_schema}")


def _write_each_day(df: DataFrame, write_fn: Callable) -> None:
    for (day,) in sorted(df.select("snapshot_date").distinct().collect()):
        write_fn(day, df.filter(F.col("snapshot_date") == day))
