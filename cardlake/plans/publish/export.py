"""The export job: validate a final snapshot against the column widths and publish it to the serving table."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.cards import WIDTHS
from cardlake.functions.widths import any_too_wide, fitted_columns, needed_width
from cardlake.scratch import new_scratch_path
from cardlake.sources.tables import InputTables
from cardlake.storage.catalog import ServingTable, unique_name
from cardlake.storage.database import (
    Database,
    embedded_database,
    read_table,
    replace_table,
)
from cardlake.storage.layers import FinalLayer

# Session settings under this prefix configure the database connection: "url" and any JDBC properties.
JDBC_CONFIG_PREFIX = "spark.cardlake.jdbc."

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExportReport:
    """The exported day, if any, and the number of oversized rows for each rejected day."""

    exported: date | None
    rejected: dict[date, int]


def validate_column_widths(cards: DataFrame, days: Iterable[date] = ()) -> ExportReport:
    """Select the latest day with no width violations. ``days`` are candidates even if they have no rows."""
    violation_counts = dict(
        cards.groupBy("snapshot_date").agg(F.count_if(any_too_wide())).collect()
    )
    rejected = {
        day: row_count
        for day, row_count in sorted(violation_counts.items())
        if row_count
    }
    for day, row_count in rejected.items():
        _log.warning(
            "The snapshot of %s is rejected: %d rows are too wide.", day, row_count
        )
    return ExportReport(
        max({*days, *violation_counts} - rejected.keys(), default=None), rejected
    )


def export_days(
    final: FinalLayer, serving: ServingTable, days: Iterable[date] | None = None
) -> ExportReport:
    """Export ``days`` (default: all) in date order, skipping rejected days.

    Reading the final layer lowercases its column names to match the table. Each valid day would
    overwrite the previous one, so only the latest is written.
    """
    days = final.require(days)
    report = validate_column_widths(final.read(days), days)
    if report.exported is not None:
        serving.publish(final.read([report.exported]))
    return report


def export_to_database(
    cards: DataFrame, database: Database, table: str = "cards"
) -> ExportReport:
    """Overwrite ``table`` with the latest valid day in ``cards``, or leave it unchanged if there is none."""
    report = validate_column_widths(cards)
    if report.exported is not None:
        replace_table(
            database,
            table,
            cards.filter(F.col("snapshot_date") == report.exported).select(
                fitted_columns()
            ),
        )
    return report


def find_oversized_values(cards: DataFrame) -> DataFrame:
    """Return each distinct value that exceeds its column width, with its row count per day."""
    unpivoted = cards.filter(any_too_wide()).unpivot(
        "snapshot_date", list(WIDTHS), "column_name", "value"
    )
    width = F.coalesce(
        *(
            F.when(F.col("column_name") == column, limit)
            for column, limit in WIDTHS.items()
        )
    )
    with_lengths = unpivoted.withColumns(
        {"value_length": needed_width("value"), "width": width}
    )
    violations = with_lengths.filter(F.col("value_length") > F.col("width"))
    return violations.groupBy(violations.columns).agg(F.count("*").alias("row_count"))


def export_serving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the final snapshots as JSON, export them, and return the serving table."""
    final = FinalLayer(spark, new_scratch_path(spark, "final"))
    final.replace(InputTables(spark, data_dir).final_cards())
    serving = ServingTable(
        spark, new_scratch_path(spark, "serving"), unique_name("cards")
    )
    export_days(final, serving)
    return serving.read()


def export_relational_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest valid day into the database table ``cards``, and return the table's contents.

    The connection is configured by the session's ``spark.cardlake.jdbc.*`` settings. A local session
    without them falls back to an embedded database. If no day is valid, the table is left empty.
    """
    jdbc_keys = [key for key in spark.conf.getAll if key.startswith(JDBC_CONFIG_PREFIX)]
    settings = {
        key.removeprefix(JDBC_CONFIG_PREFIX): spark.conf.get(key) for key in jdbc_keys
    }
    database = (
        Database(settings.pop("url"), settings)
        if "url" in settings
        else embedded_database(spark)
    )
    cards = InputTables(spark, data_dir).final_cards()
    if export_to_database(cards, database).exported is None:
        replace_table(database, "cards", cards.limit(0))
    return read_table(spark, database, "cards")


def width_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every value in the final snapshots that would cause the export to reject its day."""
    return find_oversized_values(InputTables(spark, data_dir).final_cards())
