"""Compaction and snapshot expiration to limit the growth of the raw archive."""

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.cards import SNAPSHOT_KEY
from cardlake.functions import documents
from cardlake.operators.records import parse_pages
from cardlake.scratch import checkpoint, new_scratch_path
from cardlake.sources.tables import InputTables
from cardlake.storage.catalog import CardCatalog, unique_name
from cardlake.storage.layers import PAGE_HEADER_SCHEMA, RawArchive
from cardlake.storage.versioned import VersionedTable

RETENTION_DAYS = 7


class CompactionError(RuntimeError):
    """Raised when the compacted files do not match the source JSON files."""


def columnar_archive(spark: SparkSession, root: str) -> VersionedTable:
    """Return the compacted archive table. ``page`` retains the raw JSON when it cannot be rebuilt from ``cards``."""
    schema = f"snapshot_date date, {PAGE_HEADER_SCHEMA}, cards {documents.CARDS_TYPE}, page string"
    return VersionedTable(spark, root, schema, "snapshot_date")


def compact(
    archive: RawArchive, target: VersionedTable, days: Iterable[date] | None = None
) -> list[date]:
    """Compact the given days (all by default) into a few Parquet files, and return the days that were rewritten.

    Pages are parsed with the declared schema. Days already compacted from their current source folders
    are skipped. The new files are committed only after their page and card counts have been validated.
    """
    compacted_sources = target.version().notes
    sources = {
        day: folders
        for day, folders in archive.locations(days).items()
        if compacted_sources.get(str(day)) != folders
    }
    if not sources:
        return []
    raw_pages = archive.read(sources)
    observation = Observation()
    pages = parse_pages(raw_pages).withColumn(
        "page", F.nullif("page", documents.encode_page("cards"))
    )
    element_count = F.coalesce(F.sum(F.array_size("cards")), F.lit(0)).alias("elements")

    def validate_counts(written_df: DataFrame) -> None:
        written_counts = (
            written_df.groupBy("snapshot_date")
            .agg(F.count("*").alias("pages"), element_count)
            .collect()
        )
        if {row.snapshot_date: row.pages for row in written_counts} != dict(
            raw_pages.groupBy("snapshot_date").count().collect()
        ):
            raise CompactionError("The numbers of pages differ.")
        if (
            written_counts
            and sum(row.elements for row in written_counts)
            != observation.get["elements"]
        ):
            raise CompactionError("The numbers of cards differ.")

    # Rebalancing coalesces small partitions into fewer files and splits large ones.
    rebalanced = pages.hint("rebalance", "snapshot_date").observe(
        observation, element_count
    )
    target.replace(
        rebalanced,
        sources,
        {str(day): folders for day, folders in sources.items()},
        validate_counts,
    )
    return list(sources)


def expire(catalog: CardCatalog, retention_days: int = RETENTION_DAYS) -> DataFrame:
    """Remove expired snapshots from the catalog's archive, and return each snapshot's expiration status.

    A snapshot expires when it is at least ``retention_days`` older than the archive's latest date, unless it is
    its feed's most recent. Only files containing expired snapshots are rewritten; empty partitions are unregistered.
    Unreferenced folders are deleted only if this run wrote them. Older ones are listed by
    ``archive.unused_folders()`` and left for the storage owner to clean up.
    """
    if retention_days < 1:
        raise ValueError("The retention must be at least one day.")
    archive = catalog.archive
    latest_date = max(
        (day for day, folders in archive.locations().items() if folders), default=None
    )
    snapshots = (
        archive.read().groupBy(SNAPSHOT_KEY).agg(F.count("*").alias("pages_before"))
    )
    is_past_retention = (
        F.datediff(F.lit(latest_date).cast("date"), "snapshot_date") >= retention_days
    )
    has_newer_snapshot = F.col("snapshot_date") < F.max("snapshot_date").over(
        Window.partitionBy("feed")
    )
    expiry_status = checkpoint(
        snapshots.withColumn("is_expired", is_past_retention & has_newer_snapshot)
    )

    daily_status = (
        expiry_status.groupBy("snapshot_date")
        .agg(F.bool_or("is_expired"), F.bool_and("is_expired"))
        .collect()
    )
    if partially_expired_days := [
        day
        for day, any_expired, all_expired in daily_status
        if any_expired and not all_expired
    ]:
        expired = expiry_status.filter(
            F.col("is_expired") & F.col("snapshot_date").isin(partially_expired_days)
        )
        archive.replace_keys(archive.read([]), expired.select(SNAPSHOT_KEY))
    archive.drop(day for day, _, all_expired in daily_status if all_expired)
    # Sync every registered partition, not just those changed here, so that an interrupted run is completed too.
    catalog.declare()
    catalog.register(catalog.days())
    archive.discard_own_unused()
    return expiry_status


def compact_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw pages as JSON, compact them, and return per-page statistics from the compacted table."""
    archive = RawArchive(spark, new_scratch_path(spark, "raw"))
    archive.import_pages(InputTables(spark, data_dir).raw_pages())
    compacted = columnar_archive(spark, new_scratch_path(spark, "compacted"))
    compact(archive, compacted)

    def sum_over_cards(metric_fn: Callable[[Column], Column]) -> Column:
        values = F.coalesce(F.array_compact(F.transform("cards", metric_fn)), F.array())
        return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x)

    return compacted.read().select(
        "page_id",
        "snapshot_date",
        "feed",
        "landed_at",
        F.array_size("cards").alias("element_count"),
        sum_over_cards(lambda card: card.isNotNull().cast("int"))
        .cast("int")
        .alias("card_count"),
        sum_over_cards(lambda card: F.array_size(card["subtypes"])).alias(
            "subtype_count"
        ),
        sum_over_cards(lambda card: F.length(card["text"])).alias("text_length"),
    )


def query_compacted_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw pages, compact all but the latest day, and return the cards from a view over both formats."""
    archive = RawArchive(spark, new_scratch_path(spark, "raw"))
    archive.import_pages(InputTables(spark, data_dir).raw_pages())
    catalog = CardCatalog(
        archive,
        unique_name("raw_cards"),
        columnar_archive(spark, new_scratch_path(spark, "compacted")),
    )
    compact(archive, catalog.compacted, archive.partitions()[:-1])
    catalog.register()
    return catalog.cards()


def expire_old_snapshots(
    spark: SparkSession, data_dir: str, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Archive the raw pages, apply the retention policy to that copy, and count each snapshot's pages before and after."""
    catalog = CardCatalog(
        RawArchive(spark, new_scratch_path(spark, "raw")), unique_name("raw_cards")
    )
    catalog.archive.import_pages(InputTables(spark, data_dir).raw_pages())
    catalog.register()
    expiry_status = expire(catalog, retention_days)
    counts_after = (
        catalog.archive.read()
        .groupBy(SNAPSHOT_KEY)
        .agg(F.count("*").alias("pages_after"))
    )
    report = expiry_status.join(counts_after, SNAPSHOT_KEY, "left").fillna(
        0, "pages_after"
    )
    return report.select(*SNAPSHOT_KEY, "is_expired", "pages_before", "pages_after")
