"""Card history table (SCD Type 2) with one row per card version, updated incrementally by day."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.cards import CONTENT_FIELDS
from cardlake.plans.history.changes import deduplicate_daily_cards
from cardlake.scratch import new_scratch_path
from cardlake.sources.tables import InputTables
from cardlake.storage.versioned import VersionedTable


def history_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the history table, partitioned by ``valid_to`` so that closed versions are never rewritten."""
    fields = ", ".join(f"{field} string" for field in CONTENT_FIELDS)
    schema = f"id string, version_no int, valid_from date, valid_to date, {fields}"
    return VersionedTable(spark, root, schema, "valid_to")


def merge_days(history: VersionedTable, pages: DataFrame) -> list[date]:
    """Merge the snapshot dates of ``pages`` that are not yet in the history, and return those dates.

    Only open versions are read. The list of merged dates is committed atomically with the rows,
    so the merge is idempotent and safe to resume. A new date earlier than an already merged one
    raises ``ValueError``; rebuild the history in that case.
    """
    merged_days = [
        date.fromisoformat(day) for day in history.version().notes.get("days", [])
    ]
    new_days = sorted(
        {
            row.snapshot_date
            for row in pages.select("snapshot_date").distinct().collect()
        }
        - set(merged_days)
    )
    if not new_days:
        return []
    if merged_days and new_days[0] < merged_days[-1]:
        raise ValueError(
            f"The history has reached {merged_days[-1]}, so {new_days[0]} comes too late."
        )

    daily_cards = deduplicate_daily_cards(
        pages.filter(F.col("snapshot_date").isin(new_days))
    ).withColumnRenamed("snapshot_date", "valid_from")
    open_versions = history.read([None]).drop("valid_to")
    timeline = open_versions.unionByName(daily_cards, allowMissingColumns=True)
    history.replace(
        _versions(timeline),
        notes={"days": [str(day) for day in merged_days + new_days]},
    )
    return new_days


def _versions(timeline: DataFrame) -> DataFrame:
    """Keep the rows where an id's values change, and continue the version numbering from its open version."""
    id_window = Window.partitionBy("id").orderBy("valid_from")
    content = F.struct(*CONTENT_FIELDS)
    version_starts = timeline.withColumn(
        "is_new", ~F.lag(content).over(id_window).eqNullSafe(content)
    ).filter("is_new")
    first_version_no = F.coalesce(F.first("version_no").over(id_window), F.lit(1))
    return version_starts.withColumns(
        {
            "version_no": first_version_no + F.row_number().over(id_window) - 1,
            "valid_to": F.lead("valid_from").over(id_window),
        }
    )


def card_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the history for all but the latest date, merge that date incrementally, and return the table."""
    pages = InputTables(spark, data_dir).raw_pages()
    history = history_table(spark, new_scratch_path(spark, "history"))
    latest_date = pages.agg(F.max("snapshot_date")).first()[0]
    merge_days(
        history, pages.filter(F.col("snapshot_date") < F.lit(latest_date).cast("date"))
    )
    merge_days(history, pages)
    return history.read()
