"""Column expressions that convert snapshot dates to partition values and paths."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

PARTITION_COLUMNS = ("partition_year", "partition_month", "partition_day")


def partition_values(day: Column | str) -> list[Column]:
    """Return the year, month and day as the catalog table's integer partition columns."""
    parts = (F.year(day), F.month(day), F.dayofmonth(day))
    return [part.alias(name) for part, name in zip(parts, PARTITION_COLUMNS)]


def date_folder_path(day: Column | str) -> Column:
    """Format a date as the folder path ``YYYY/MM/DD``."""
    return F.replace(_format_date(day), F.lit("-"), F.lit("/"))


def snapshot_file_name(day: Column | str) -> Column:
    """Format a date as the file name ``cards_YYYY-MM-DD.json``."""
    return F.concat(F.lit("cards_"), _format_date(day), F.lit(".json"))


def latest_date_on_or_before(days: Sequence[date], day: Column) -> Column:
    """Return the latest date in ``days`` on or before ``day``, or null if there is none."""
    return F.array_max(
        F.filter(_date_array_literal(days), lambda candidate: candidate <= day)
    )


def next_date(days: Sequence[date], day: Column) -> Column:
    """Return the entry after ``day`` in ``days`` (sorted ascending), or null if ``day`` is the last."""
    date_array = _date_array_literal(days)
    return F.get(date_array, F.array_position(date_array, day).cast("int"))


def _format_date(day: Column | str) -> Column:
    return F.to_date(day).cast("string")


def _date_array_literal(days: Sequence[date]) -> Column:
    return F.lit([day.isoformat() for day in days]).cast("array<date>")
