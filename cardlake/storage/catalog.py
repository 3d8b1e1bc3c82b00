"""Catalog tables and views that expose the storage layers to SQL users.

All tables are external, so altering or dropping one never modifies its files. Each part of a clustered table is
registered as a partition, and readers query a view. New parts are registered first and stay invisible because the
view filters on a maximum part number. The view is then updated atomically, and only then are stale parts dropped.
"""

import uuid
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.cards import SERVING_COLUMNS, SERVING_SCHEMA, WIDTHS, card_type
from cardlake.functions.dates import PARTITION_COLUMNS
from cardlake.functions.widths import enforced_columns
from cardlake.operators.joins import SizedTable
from cardlake.storage import signatures
from cardlake.storage.clustered import PART_COLUMN, ClusteredTable, parse_part_number
from cardlake.storage.layers import (
    LINE_CARDS_SQL,
    LINE_OPTIONS,
    LINE_SCHEMA,
    RawArchive,
)
from cardlake.storage.partitions import (
    ExternalTable,
    PartitionValues,
    validate_table_name,
    day_values,
    define_view,
    quote_sql_string,
)
from cardlake.storage.versioned import VersionedTable

# Card fields exposed in the catalog.
CATALOG_FIELDS = ("id", "name", "artist", "type", "manacost", "rarity")

_DATE_SQL_TEMPLATE = "make_date({}, {}, {})"

# Signature path relative to a write's directory. Spark ignores underscore-prefixed paths when reading the table.
_SIGNATURES_PATH = "_signatures/grams"


class CardCatalog:
    """Manages the ``<name>_pages`` table over a raw archive and the ``<name>`` view with one row per card.

    If a ``compacted`` archive is provided, the view reads a day from its Parquet files, through the
    ``<name>_compacted`` table, as long as they are up to date with that day's JSON files.
    """

    def __init__(
        self, archive: RawArchive, name: str, compacted: VersionedTable | None = None
    ):
        self.archive = archive
        self.compacted = compacted
        self.spark = archive.spark
        self.view = validate_table_name(name)
        self.table = f"{name}_pages"
        self._pages = ExternalTable(
            self.spark, self.table, [*PARTITION_COLUMNS, PART_COLUMN]
        )
        self._columnar = ExternalTable(
            self.spark, f"{name}_compacted", PARTITION_COLUMNS
        )

    def declare(self) -> None:
        """Create the tables and the view if they do not exist."""
        self._declare_tables()
        if not self.spark.catalog.tableExists(self.view):
            self._switch([], {})

    def register(self, days: Iterable[date] | None = None) -> None:
        """Register the partitions for ``days`` (default: all) at their current locations."""
        self._declare_tables()
        days = self.archive.partitions() if days is None else list(days)
        self._switch(days, self.archive.locations(days))

    def unregister(self, days: Iterable[date]) -> None:
        """Drop any partitions registered for ``days``."""
        self._switch(list(days), {})

    def days(self) -> list[date]:
        """Return the registered days in ascending order."""
        return sorted({date(*values[:3]) for values in self._pages.partitions()})

    def cards(self) -> DataFrame:
        """Return the cards for all registered days."""
        return self.spark.table(self.view)

    def _declare_tables(self) -> None:
        comment = "Raw pages of the card feeds, one row per page"
        self._pages.declare(
            LINE_SCHEMA, "json", self.archive.root, comment, **LINE_OPTIONS
        )
        if self.compacted is not None:
            # Spark cannot prune multiple nested fields through a generator, so declare only the exposed ones.
            self._columnar.declare(
                f"cards array<{card_type(CATALOG_FIELDS)}>",
                "parquet",
                self.compacted.root,
                comment,
            )

    def _switch(self, days: list[date], locations: dict[date, list[str]]) -> None:
        """Point the view at ``locations`` for ``days``, leaving other days unchanged."""
        existing = self._pages.partitions()
        affected_days = set(map(day_values, days))
        desired = {
            (*day_values(day), parse_part_number(path)): path
            for day, paths in locations.items()
            for path in paths
        }
        stale = {
            values for values in existing if values[:3] in affected_days
        } - desired.keys()
        self._pages.add(
            {values: path for values, path in desired.items() if values not in existing}
        )
        columnar, stale_columnar = self._add_columnar(affected_days, locations)
        query = self._query((existing | desired.keys()) - stale, stale, columnar)
        define_view(
            self.spark, self.view, "Raw cards, one row per element of a page", query
        )
        self._pages.drop(stale)
        self._columnar.drop(stale_columnar)

    def _add_columnar(
        self, affected_days: set[PartitionValues], locations: dict[date, list[str]]
    ) -> tuple[set[PartitionValues], set[PartitionValues]]:
        """Register the days compacted from ``locations`` and return the up-to-date and stale partitions."""
        if self.compacted is None:
            return set(), set()
        existing = self._columnar.partitions()
        sources = self.compacted.version().notes
        compacted = self.compacted.locations(
            day for day, paths in locations.items() if sources.get(str(day)) == paths
        )
        desired = {
            day_values(day): paths[0] for day, paths in compacted.items() if paths
        }
        self._columnar.add(desired)
        for values in existing & desired.keys():
            self._columnar.move(values, desired[values])
        for month in {values[:2] for values in desired}:
            self._columnar.analyse(month)
        return (existing - affected_days) | desired.keys(), (
            existing & affected_days
        ) - desired.keys()

    def _query(
        self,
        current: set[PartitionValues],
        stale: set[PartitionValues],
        columnar: set[PartitionValues],
    ) -> str:
        select_list = ", ".join([*CATALOG_FIELDS, *PARTITION_COLUMNS])
        date_sql = _DATE_SQL_TEMPLATE.format(*PARTITION_COLUMNS)
        max_part_by_day = {
            values[:3]: values[3]
            for values in sorted(current)
            if values[:3] not in columnar
        }
        bounds = ", ".join(
            f"{_DATE_SQL_TEMPLATE.format(*values)}, {part}L"
            for values, part in max_part_by_day.items()
        )
        conditions = [
            (
                f"{PART_COLUMN} <= try_element_at(map({bounds}), {date_sql})"
                if bounds
                else "false"
            )
        ]
        if stale:
            in_list = ", ".join(
                quote_sql_string("/".join(map(str, values))) for values in sorted(stale)
            )
            conditions.append(
                f"format_string('%d/%d/%d/%d', {', '.join(self._pages.by)}) NOT IN ({in_list})"
            )
        query = f"SELECT {select_list} FROM {self.table} LATERAL VIEW inline({LINE_CARDS_SQL}) card"
        query += f" WHERE {' AND '.join(conditions)}"
        if columnar:
            in_list = ", ".join(
                _DATE_SQL_TEMPLATE.format(*values) for values in sorted(columnar)
            )
            query += f" UNION ALL SELECT {select_list} FROM {self._columnar.name} LATERAL VIEW inline(cards) card"
            query += f" WHERE {date_sql} IN ({in_list})"
        return query


class ServingTable(ClusteredTable):
    """The table queried by the card browser. Its catalog entry switches to each new version atomically.

    ``extra`` is DDL for additional columns appended to the serving columns. Setting ``key`` enables incremental
    publishing by key. Each file gets a Bloom filter of its card name n-grams, used by `read_candidates`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        extra: str = "",
        key: Sequence[str] = (),
    ):
        extra_ddl = f", {extra}" if extra else ""
        super().__init__(spark, root, SERVING_SCHEMA + extra_ddl, key=key)
        types = {column: f"varchar({width})" for column, width in WIDTHS.items()}
        self._columns = (
            ", ".join(
                f"{column} {types.get(column, 'string')}" for column in SERVING_COLUMNS
            )
            + extra_ddl
        )
        self.name = validate_table_name(name)

    def publish(
        self, rows: DataFrame, keys: DataFrame | SizedTable | None = None
    ) -> None:
        """Replace all rows, or only those matching ``keys``. Readers see the old rows until the write completes.

        Column widths are enforced on write: excess spaces are trimmed, and any other overflow fails the write.
        """
        enforced_df = rows.withColumns(enforced_columns())
        if keys is None:
            self.overwrite(enforced_df)
        else:
            self.replace_keys(enforced_df, keys)
        self._register()

    def adopt(self, rows: DataFrame) -> None:
        """Overwrite this table with the rows of an existing one, without enforcing column widths."""
        self.overwrite(rows)
        self._register()

    def read_candidates(self, pattern: Column) -> DataFrame:
        """Read only the files that may contain a name matching ``pattern``."""
        folders = set(self._paths(None))
        write_dirs = {
            folder.removeprefix(f"{self.root}/").partition("/")[0] for folder in folders
        }
        signature_paths = [
            f"{self.root}/{write_dir}/{_SIGNATURES_PATH}" for write_dir in write_dirs
        ]
        files = signatures.find_candidate_files(self.spark, signature_paths, pattern)
        if files is None:
            return self.read()
        paths = (f"{self.root}/{file}" for file in files)
        return self.read_parts(
            [path for path in paths if path.rpartition("/")[0] in folders]
        ).drop(PART_COLUMN)

    def _save(self, rows: DataFrame, path: str) -> None:
        super()._save(rows, path)
        file_col = F.substring_index(
            "_metadata.file_path", "/", -2 - len(self._folder_columns)
        ).alias("file")
        names_df = (
            self.spark.read.schema("name string").parquet(path).select(file_col, "name")
        )
        signatures.write_signatures(names_df, f"{path}/{_SIGNATURES_PATH}")

    def _register(self) -> None:
        folders = self._paths(None)
        comment = "The cards that the browser shows"
        if not self.key:
            location = quote_sql_string(folders[0])
            table_ddl = (
                f"{self.name} ({self._columns}) USING parquet LOCATION {location}"
            )
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table_ddl}")
            self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION {location}")
            self.spark.catalog.refreshTable(self.name)
            return
        parts_table = ExternalTable(self.spark, f"{self.name}_parts", [PART_COLUMN])
        parts_table.declare(self._columns, "parquet", self.root, comment)
        existing = parts_table.partitions()
        desired = {(parse_part_number(folder),): folder for folder in folders}
        parts_table.add(
            {
                values: folder
                for values, folder in desired.items()
                if values not in existing
            }
        )
        [max_part], stale = max(desired, default=[0]), sorted(existing - desired.keys())
        query = f"SELECT {', '.join(self.schema.names)} FROM {parts_table.name} WHERE {PART_COLUMN} <= {max_part}"
        if stale:
            query += f" AND {PART_COLUMN} NOT IN ({', '.join(str(part) for (part,) in stale)})"
        define_view(self.spark, self.name, comment, query)
        parts_table.drop(stale)


def unique_name(prefix: str) -> str:
    """Generate a table name that is unique across jobs."""
    return f"{prefix}_{uuid.uuid4().hex}"
