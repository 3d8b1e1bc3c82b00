"""Hash-clustered tables that support replacing rows by key without a full rewrite.

Each write is range-partitioned by a hash of the key, with Spark sizing the ranges by bytes. Each range becomes
a *part* stored in its own folder. A heavily skewed key is spread across multiple parts::

    <root>/write=00000007-5f0c.../snapshot_date=2025-01-05/part=117440518/part-*.parquet

Version metadata records each part's min and max hash. A replacement reads only the parts whose range covers one
of its keys, and rewrites only those that actually contain one. New rows go into separate parts, so replacing the
same keys again copies no data. Rows copied unchanged inherit the hash range of their source part.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, LongType, StructField, StructType

from cardlake.operators.joins import SizedTable, skew_join, materialize_with_size
from cardlake.session import get_broadcast_threshold
from cardlake.storage.versioned import Partition, Version, VersionedTable, label_of

PART_COLUMN = "part"

# Width of the key hash. This caps the number of distinct hashes a replacement collects to the driver.
_HASH_BITS = 20

# A part number holds the version that added it in its high bits, followed by this many low bits.
_PART_BITS = 24


class ClusteredTable(VersionedTable):
    """A `VersionedTable` whose files are clustered by the ``key`` columns. An empty key disables clustering.

    Input that already has a ``part`` column keeps that grouping and is written without a shuffle. This suits
    row-wise transformations of the `read_parts` output of a table with the same key.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        partition: str | None = None,
        fmt: str = "parquet",
        key: Sequence[str] = (),
    ):
        super().__init__(spark, root, schema, partition, fmt)
        self.key = list(key)
        if self.key:
            self._folder_columns.append(PART_COLUMN)
            self._stored_schema = StructType(
                [*self.schema, StructField(PART_COLUMN, LongType())]
            )

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        return super().read(partitions).drop(PART_COLUMN)

    def read_parts(self, paths: Sequence[str]) -> DataFrame:
        """Read the given table folders or files, including the ``part`` column."""
        return self._load(list(paths))

    def read_keys(
        self, keys: DataFrame | SizedTable, keys_only: bool = False
    ) -> DataFrame:
        """Read the rows matching ``keys``, including the ``part`` column. Parts are pruned by hash range.

        ``keys`` must contain the key columns, plus the partition column if there is one. Null keys never match.
        If ``keys_only`` is set, return one row per key and part, omitting the other columns.
        """
        keys = materialize_with_size(keys)
        df = self.read_parts(self._covering(keys.rows))
        join_keys = keys.rows.columns
        return skew_join(
            df.select(*join_keys, PART_COLUMN).distinct() if keys_only else df,
            keys,
            join_keys,
            "left_semi",
            costly=keys_only,
        )

    def replace_keys(
        self,
        df: DataFrame,
        keys: DataFrame | SizedTable,
        metadata: dict | None = None,
        found: DataFrame | None = None,
    ) -> list[str]:
        """Atomically replace the rows matching ``keys`` with ``df`` and return the folders containing the new rows.

        Callers that just ran `read_keys` for the same keys can pass the result as ``found`` to avoid a second scan.
        """
        if not self.key:
            raise ValueError(f"{self.root} has no key.")
        base_version = self.version()
        keys = materialize_with_size(keys)
        partitions = self.partitions_of(keys.rows) if self.partition else [None]
        affected_paths = (
            self._holding(keys, found) if self._paths(partitions) else set()
        )
        clustered_df = self._placed(df)
        if affected_paths:
            # Keys that are new to the table delete no rows, but can make the key set too large to broadcast.
            keys = (
                keys
                if found is None
                else materialize_with_size(found.select(keys.rows.columns).distinct())
            )
            retained_df = skew_join(
                self.read_parts(sorted(affected_paths)),
                keys,
                keys.rows.columns,
                "left_anti",
            )
            retained_df = retained_df.withColumn(
                PART_COLUMN, self._renumbered(F.col(PART_COLUMN)) + 1
            )
            # A broadcast join preserves the grouping by part, so only a shuffle join needs a rebalance.
            if keys.size > get_broadcast_threshold(self.spark):
                retained_df = retained_df.hint("rebalance", *self._folder_columns)
            clustered_df = clustered_df.unionByName(
                retained_df, allowMissingColumns=True
            )

        written_folders = super()._write(clustered_df)
        folders = (
            {label_of(partition): [] for partition in partitions}
            | dict.fromkeys(written_folders, [])
            | base_version.folders
        )
        for label, old_folders in folders.items():
            unchanged_folders = [
                folder
                for folder in old_folders
                if f"{self.root}/{folder}" not in affected_paths
            ]
            folders[label] = unchanged_folders + written_folders.get(label, [])
        self._commit(
            base_version,
            folders,
            (metadata or {})
            | {
                "ranges": self._moved_ranges(
                    base_version, affected_paths, written_folders
                )
            },
        )
        return [
            f"{self.root}/{folder}"
            for new_folders in written_folders.values()
            for folder in new_folders
            if parse_part_number(folder) % 2 == 0
        ]

    def _write(self, df: DataFrame) -> dict[str, list[str]]:
        return super()._write(self._placed(df) if self.key else df)

    def _commit(
        self,
        base_version: Version,
        folders: dict[str, list[str]],
        metadata: dict | None,
    ) -> None:
        if self.key:
            metadata = metadata or {}
            metadata = metadata | {
                "ranges": self._ranges(
                    folders,
                    base_version.notes.get("ranges", {}) | metadata.get("ranges", {}),
                )
            }
        super()._commit(base_version, folders, metadata)

    def _hash(self) -> Column:
        return F.shiftrightunsigned(
            F.xxhash64(*(F.col(name).cast("string") for name in self.key)),
            64 - _HASH_BITS,
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        if PART_COLUMN in df.columns:
            return df.withColumn(PART_COLUMN, self._renumbered(F.col(PART_COLUMN)))
        atomic_columns = [
            field.name for field in df.schema if isinstance(field.dataType, AtomicType)
        ]
        # Salting with the partition ID lets even exact duplicates spread across multiple ranges.
        salted_df = df.withColumn(
            "_salt", F.xxhash64(F.spark_partition_id(), *atomic_columns)
        )
        repartitioned_df = salted_df.repartitionByRange(
            *self._folder_columns[:-1], self._hash(), "_salt"
        ).drop("_salt")
        return repartitioned_df.withColumn(
            PART_COLUMN, self._renumbered(F.spark_partition_id())
        )

    def _renumbered(self, group_id: Column) -> Column:
        """Return an even part number for the next version. Odd numbers are reserved for rows copied unchanged."""
        return F.lit(self.version().number + 1 << _PART_BITS).cast(
            "bigint"
        ) + 2 * group_id % (1 << _PART_BITS)

    def _ranges(
        self, folders: dict[str, list[str]], known_ranges: dict[str, list[int]]
    ) -> dict[str, list[int]]:
        """Return each folder's hash range, scanning the folders missing from ``known_ranges``."""
        ranges = {
            folder: known_ranges.get(folder)
            for part_folders in folders.values()
            for folder in part_folders
        }
        if new_paths := [
            f"{self.root}/{folder}"
            for folder, bounds in ranges.items()
            if bounds is None
        ]:
            computed_ranges = self._by_part(
                self.read_parts(new_paths),
                folders,
                F.array(F.min(self._hash()), F.max(self._hash())),
            )
            ranges.update(computed_ranges)
        return ranges

    def _moved_ranges(
        self,
        base_version: Version,
        affected_paths: set[str],
        written_folders: dict[str, list[str]],
    ) -> dict[str, list[int]]:
        """Return the hash ranges inherited by folders of copied rows, merging them when source parts share a target."""
        bounds_by_part = defaultdict(list)
        max_parts = 1 << _PART_BITS
        for (label, part), folder in _index_folders_by_part(
            base_version.folders
        ).items():
            if f"{self.root}/{folder}" in affected_paths:
                bounds_by_part[label, 2 * part % max_parts + 1] += base_version.notes[
                    "ranges"
                ][folder]
        bounds_by_folder = {
            folder: bounds_by_part[label, part % max_parts]
            for (label, part), folder in _index_folders_by_part(written_folders).items()
        }
        return {
            folder: [min(hashes), max(hashes)]
            for folder, hashes in bounds_by_folder.items()
            if hashes
        }

    def _covering(self, keys: DataFrame) -> list[str]:
        """Return the paths of the parts whose hash range covers any of ``keys``."""
        ranges = self.version().notes.get("ranges")
        if not ranges:
            return []
        hashes = sorted(
            keys.select(self._hash()).distinct().toArrow().column(0).to_pylist()
        )
        paths = self._paths(self.partitions_of(keys) if self.partition else None)
        bounds = ((path, *ranges[path.removeprefix(f"{self.root}/")]) for path in paths)
        return [
            path
            for path, low, high in bounds
            if bisect_left(hashes, low) < bisect_right(hashes, high)
        ]

    def _holding(self, keys: SizedTable, found: DataFrame | None) -> set[str]:
        match_counts = self._by_part(
            self.read_keys(keys) if found is None else found,
            self.version().folders,
            F.count("*"),
        )
        return {f"{self.root}/{folder}" for folder in match_counts}

    def _by_part(
        self, df: DataFrame, folders: dict[str, list[str]], agg_expr: Column
    ) -> dict:
        """Aggregate ``df`` by part and return the results keyed by source folder."""
        folder_by_part = _index_folders_by_part(folders)
        aggregated_df = df.groupBy(
            self.partition or F.lit(None).alias("whole"), PART_COLUMN
        ).agg(agg_expr)
        return {
            folder_by_part[label_of(partition), part]: value
            for partition, part, value in aggregated_df.collect()
        }


def parse_part_number(folder: str) -> int:
    """Parse the part number from a folder path. Parts added by later versions have higher numbers."""
    return int(folder.rpartition("=")[2])


def _index_folders_by_part(folders: dict[str, list[str]]) -> dict[tuple[str, int], str]:
    return {
        (label, parse_part_number(folder)): folder
        for label, part_folders in folders.items()
        for folder in part_folders
    }
