"""The dated-folder job: write raw and cleaned snapshots partitioned by year, month and day for non-Spark tools."""

from collections.abc import Iterable
from datetime import date
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.cards import JSON_KEYS, card_type
from cardlake.functions.dates import PARTITION_COLUMNS
from cardlake.operators.records import clean
from cardlake.scratch import new_scratch_path
from cardlake.sources.tables import InputTables
from cardlake.storage.catalog import unique_name
from cardlake.storage.dated import DatedFolders
from cardlake.storage.files import Folder
from cardlake.storage.layers import FINAL_SCHEMA
from cardlake.storage.partitions import ExternalTable

# Each raw JSON line is one page: its cards with the API's field names, plus the archive's ingestion metadata.
_RAW_SCHEMA = f"feed string, page_id bigint, landed_at timestamp_ntz, cards array<{card_type(JSON_KEYS)}>"


def write_dated_folders(
    pages: DataFrame, root: str, days: Iterable[date] | None = None
) -> None:
    """Overwrite ``raw/YYYY/MM/DD/cards_YYYY-MM-DD.json`` and ``final/YYYY/MM/DD`` for ``days`` (default: all)."""
    days = (
        [day for (day,) in pages.select("snapshot_date").distinct().collect()]
        if days is None
        else list(days)
    )
    layers = _build_layers(pages.sparkSession, root)
    layers["raw"].replace(pages, days)
    layers["final"].replace(clean(pages, "snapshot_date"), days)


def register_dated_folders(
    spark: SparkSession, root: str, name: str
) -> dict[str, ExternalTable]:
    """Register all dated folders under ``root`` as the external tables ``<name>_raw`` and ``<name>_final``."""
    layers = _build_layers(spark, root).items()
    return {
        layer: folders.register(f"{name}_{layer}", f"Dated {layer} snapshots")
        for layer, folders in layers
    }


def describe_partitions(
    spark: SparkSession, root: str, tables: dict[str, ExternalTable]
) -> DataFrame:
    """List each layer's registered partitions with their path relative to ``root`` and counts read via the catalog."""
    prefix = urlparse(Folder(spark, root).path).path
    partition_locations = [
        (layer, date(*values), table.location(values).partition(prefix)[2].strip("/"))
        for layer, table in tables.items()
        for values in table.partitions()
    ]
    day = F.make_date(*PARTITION_COLUMNS).alias("snapshot_date")
    lengths = F.transform(
        F.array_compact("cards"),
        lambda card: F.coalesce(F.length(card["text"]), F.lit(0)),
    )
    raw = spark.table(tables["raw"].name).select(
        F.lit("raw").alias("layer"), day, lengths.alias("lengths")
    )
    final = spark.table(tables["final"].name).select(
        F.lit("final"), day, F.array(F.length("text"))
    )
    counts = (
        raw.union(final)
        .groupBy("layer", "snapshot_date")
        .agg(
            F.count("*").alias("row_count"),
            F.sum(F.array_size("lengths")).alias("card_count"),
            F.sum(
                F.expr("aggregate(lengths, 0L, (total, length) -> total + length)")
            ).alias("text_length"),
        )
    )
    partitions = spark.createDataFrame(
        partition_locations, "layer string, snapshot_date date, folder string"
    )
    return partitions.join(counts, ["layer", "snapshot_date"], "left").fillna(0)


def _build_layers(spark: SparkSession, root: str) -> dict[str, DatedFolders]:
    return {
        "raw": DatedFolders(spark, f"{root}/raw", _RAW_SCHEMA, leaf="cards_{}.json"),
        "final": DatedFolders(spark, f"{root}/final", FINAL_SCHEMA),
    }


def publish_dated_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both layers as dated folders, register them in the catalog, and return a summary of their partitions."""
    root = new_scratch_path(spark, "dated")
    write_dated_folders(InputTables(spark, data_dir).raw_pages(), root)
    return describe_partitions(
        spark, root, register_dated_folders(spark, root, unique_name("dated"))
    )
