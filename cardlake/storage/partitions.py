"""Partition management for external tables. Adding, relocating or dropping a partition only changes metadata."""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

# Identifies a partition, with one value per partition column.
PartitionValues = tuple[int, ...]


@dataclass(frozen=True)
class ExternalTable:
    """The external catalog table ``name``, partitioned by the integer columns in ``by``."""

    spark: SparkSession
    name: str
    by: Sequence[str]

    def declare(
        self, columns: str, fmt: str, root: str, comment: str, **options: str
    ) -> None:
        """Create the table if it does not exist."""
        partition_ddl = "".join(
            f", {column} {'bigint' if column == 'part' else 'int'}"
            for column in self.by
        )
        options_sql = ", ".join(
            f"{key} {quote_sql_string(value)}" for key, value in options.items()
        )
        options_clause = f"OPTIONS ({options_sql})" if options else ""
        self.spark.sql(
            f"""
            CREATE TABLE IF NOT EXISTS {validate_table_name(self.name)} ({columns}{partition_ddl}) USING {fmt} {options_clause}
            PARTITIONED BY ({", ".join(self.by)}) COMMENT {quote_sql_string(comment)} LOCATION {quote_sql_string(root)}"""
        )

    def partitions(self) -> set[PartitionValues]:
        rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return {tuple(map(int, re.findall(r"=(\d+)", row.partition))) for row in rows}

    def location(self, values: PartitionValues) -> str:
        rows = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.name} {self._spec(values)}"
        ).collect()
        return next(row.data_type for row in rows if row.col_name == "Location")

    def add(self, locations: Mapping[PartitionValues, str]) -> None:
        """Add partitions at the given locations, skipping any that already exist."""
        if clauses := [
            f"{self._spec(values)} LOCATION {quote_sql_string(location)}"
            for values, location in locations.items()
        ]:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(clauses)}"
            )

    def move(self, values: PartitionValues, location: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} {self._spec(values)} SET LOCATION {quote_sql_string(location)}"
        )

    def drop(self, partitions: Iterable[PartitionValues]) -> None:
        if specs := ", ".join(map(self._spec, partitions)):
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {specs}")

    def analyse(self, values: PartitionValues) -> None:
        """Compute row count and size statistics for all partitions matching the prefix ``values``."""
        self.spark.sql(
            f"ANALYZE TABLE {self.name} {self._spec(values)} COMPUTE STATISTICS"
        )

    def _spec(self, values: PartitionValues) -> str:
        return f"PARTITION ({', '.join(f'{column}={value}' for column, value in zip(self.by, values))})"


def day_values(day: date) -> PartitionValues:
    """Convert a date to (year, month, day) partition values."""
    return day.year, day.month, day.day


def define_view(spark: SparkSession, name: str, comment: str, query: str) -> None:
    """Create a view, or atomically replace its query if it already exists."""
    exists = spark.catalog.tableExists(name)
    spark.sql(
        f"ALTER VIEW {name} AS {query}"
        if exists
        else f"CREATE VIEW {name} COMMENT {quote_sql_string(comment)} AS {query}"
    )


def quote_sql_string(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def validate_table_name(name: str) -> str:
    """Return ``name`` if it is a valid SQL table identifier; otherwise raise ValueError."""
    if not re.fullmatch(r"\w+(\.\w+){0,2}", name, re.ASCII):
        raise ValueError(f"Not a table name: {name!r}")
    return name
