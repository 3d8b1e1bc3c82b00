"""Versioned, partitioned tables with atomic commits.

Spark's overwrite modes delete before they write, so an interrupted job leaves a partial table.
Here every write goes to a new directory, and a small numbered manifest then lists the directories
that make up the table::

    <root>/write=00000007-5f0c.../snapshot_date=2025-01-05/part-*.json
    <root>/_versions/00000007.json

Readers see the previous version until the manifest is committed. A job can therefore read a table
while writing its next version, and a failed job can simply be rerun. Concurrent writers are not supported.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from cardlake.operators.records import lowercase_column_names
from cardlake.storage.files import Folder

Partition = date | int | None

# Reader and writer options that make strings round-trip unchanged in each format.
FORMAT_OPTIONS = {
    "json": {},
    "parquet": {},
    "orc": {},
    "csv": {
        "header": True,
        "multiLine": True,
        "lineSep": "\n",
        "quoteAll": True,
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}

# Spark's directory name for a null partition value. An unpartitioned table is treated as a single null partition.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
VERSIONS_DIR = "_versions"


@dataclass(frozen=True)
class Version:
    """A version manifest: each partition's directories, plus job metadata (``notes``) committed with the data."""

    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class VersionLog:
    """A table's commit log of numbered manifests. Old manifests may have been deleted."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def numbers(self) -> list[int]:
        return [
            int(name.removesuffix(".json")) for name in self._folder.names(VERSIONS_DIR)
        ]

    def read(self, number: int) -> Version:
        return (
            Version(**json.loads(self._folder.read_text(version_file_name(number))))
            if number
            else Version()
        )

    def add(self, version: Version) -> None:
        """Commit ``version`` as the current version. Raise `FileExistsError` if another writer committed first."""
        if max(self.numbers(), default=0) >= version.number:
            raise FileExistsError(
                f"{self._folder.path} already has version {version.number}."
            )
        self._folder.create(
            version_file_name(version.number), json.dumps(asdict(version))
        )

    def needed_by(self, numbers: Iterable[int]) -> set[str]:
        """Return the manifests and data directories these versions reference, including parent directories."""
        referenced = set()
        for version in map(self.read, numbers):
            referenced.add(version_file_name(version.number))
            referenced.update(
                path
                for folders in version.folders.values()
                for folder in folders
                for path in _list_path_prefixes(folder)
            )
        return referenced


class VersionedTable:
    """A table under ``root``, optionally partitioned by one date or integer column.

    Stored files use the column name casing from ``schema``; DataFrames use lowercase column names.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str | StructType,
        partition: str | None = None,
        fmt: str = "parquet",
    ):
        if fmt not in FORMAT_OPTIONS:
            raise ValueError(
                f"Unknown format {fmt!r}; choose one of {', '.join(FORMAT_OPTIONS)}."
            )
        self.spark = spark
        self.partition = partition
        self.fmt = fmt
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._folder = Folder(spark, root)
        self.root = self._folder.path
        self._log = VersionLog(self._folder)
        self._latest = Version()
        self._stored_schema = self.schema
        self._folder_columns = [partition] if partition else []
        self._own: set[str] = set()

    def version(self) -> Version:
        """Return the current version, or version 0 if nothing has been written."""
        number = max(self._log.numbers(), default=0)
        if number != self._latest.number:
            self._latest = self._log.read(number)
        return self._latest

    def locations(
        self, partitions: Iterable[Partition] | None = None
    ) -> dict[Partition, list[str]]:
        """Map the given partitions (default: all) to their directories. Empty partitions have no directories."""
        requested_labels = (
            None if partitions is None else set(map(label_of, partitions))
        )
        return {
            self._value(label): [f"{self.root}/{folder}" for folder in folders]
            for label, folders in sorted(self.version().folders.items())
            if requested_labels is None or label in requested_labels
        }

    def partitions(self) -> list[Partition]:
        """List the committed partitions, including empty ones."""
        return list(self.locations())

    def require(self, partitions: Iterable[Partition] | None) -> list[Partition]:
        """Return the given partitions, or all if ``None``. Raise `LookupError` if any is missing."""
        existing = self.partitions()
        requested = existing if partitions is None else list(partitions)
        missing = [
            str(partition) for partition in requested if partition not in existing
        ]
        if missing:
            raise LookupError(f"{self.root} has nothing for {', '.join(missing)}.")
        return requested

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the distinct partition values in ``df``."""
        return [row[0] for row in df.select(self.partition).distinct().collect()]

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the given partitions (default: all) from the current version."""
        return self._load(self._paths(partitions))

    def read_version(self, number: int) -> DataFrame:
        """Read the table as of an earlier version, provided its files have been retained."""
        paths = [
            f"{self.root}/{folder}"
            for folders in self._log.read(number).folders.values()
            for folder in folders
        ]
        return self._load(paths).select([name.lower() for name in self.schema.names])

    def overwrite(self, df: DataFrame, notes: dict | None = None) -> None:
        """Overwrite the whole table."""
        base = self.version()
        self._commit(base, self._write(df), notes)

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[Partition] = (),
        notes: dict | None = None,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df``, and truncate any of ``partitions`` that receive no rows.

        ``verify`` is called on the newly written data before the commit, and can raise to abort it.
        """
        base, written = self.version(), self._write(df)
        if verify is not None:
            verify(
                self._load(
                    [
                        f"{self.root}/{folder}"
                        for folders in written.values()
                        for folder in folders
                    ]
                )
            )
        truncated = {label_of(partition): [] for partition in partitions}
        self._commit(base, base.folders | truncated | written, notes)

    def append(self, df: DataFrame, notes: dict | None = None) -> None:
        """Append rows to their partitions."""
        base, written = self.version(), self._write(df)
        updated = {
            label: base.folders.get(label, []) + folders
            for label, folders in written.items()
        }
        self._commit(base, base.folders | updated, notes)

    def consolidate(
        self, partitions: Iterable[Partition] | None = None, max_folders: int = 1
    ) -> None:
        """Compact any of the given partitions (default: all) that span more than ``max_folders`` directories."""
        locations = self.locations(partitions)
        fragmented = [
            partition
            for partition, folders in locations.items()
            if len(folders) > max_folders
        ]
        if fragmented:
            self.replace(self.read(fragmented))

    def drop(self, partitions: Iterable[Partition]) -> None:
        """Drop partitions from the table."""
        base = self.version()
        labels = set(map(label_of, partitions))
        if labels & base.folders.keys():
            self._commit(
                base, {k: v for k, v in base.folders.items() if k not in labels}, None
            )

    def note(self, notes: dict) -> None:
        """Commit ``notes`` as a metadata-only update."""
        base = self.version()
        self._commit(base, base.folders, notes)

    def unused_folders(self) -> list[str]:
        """List directories left by earlier versions or failed writes. Only delete them while no job is running."""
        write_dirs = [
            name for name in self._folder.names() if name.startswith("write=")
        ]
        stored = {
            folder
            for write_dir in write_dirs
            for folders in self._written(write_dir).values()
            for folder in folders
        }
        return [
            f"{self.root}/{folder}"
            for folder in sorted(stored - self._log.needed_by([self.version().number]))
        ]

    def own_unused(self, keep_versions: int = 1) -> list[str]:
        """List the directories and manifests written by this instance that no retained version references."""
        unused = self._own - self._log.needed_by(
            self._log.numbers()[-max(keep_versions, 1) :]
        )
        return sorted(
            path for path in unused if unused.isdisjoint(_list_path_prefixes(path)[:-1])
        )

    def discard_own_unused(self, keep_versions: int = 1) -> None:
        """Delete the paths listed by `own_unused`. This instance never deletes anything else."""
        unused = set(self.own_unused(keep_versions))
        for path in sorted(unused):
            self._folder.remove(path)
        self._own = {
            path for path in self._own if unused.isdisjoint(_list_path_prefixes(path))
        }

    def _save(self, df: DataFrame, path: str) -> None:
        columns = [
            F.col(field.name.lower()).cast(field.dataType).alias(field.name)
            for field in self._stored_schema
        ]
        df.select(columns).write.save(
            path, self.fmt, partitionBy=self._folder_columns, **FORMAT_OPTIONS[self.fmt]
        )

    def _load(self, paths: list[str]) -> DataFrame:
        df = self._scan(
            paths,
            self._stored_schema,
            self.fmt,
            mode="FAILFAST",
            **FORMAT_OPTIONS[self.fmt],
        )
        return lowercase_column_names(df)

    def _scan(
        self, paths: list[str], schema: StructType, fmt: str, **options
    ) -> DataFrame:
        if not paths:
            null_columns = [
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in schema
            ]
            return self.spark.range(1).select(null_columns).limit(0)
        return self.spark.read.load(
            paths, fmt, schema, basePath=self.root, **options
        ).select(schema.names)

    def _paths(self, partitions: Iterable[Partition] | None) -> list[str]:
        return [path for paths in self.locations(partitions).values() for path in paths]

    def _write(self, df: DataFrame) -> dict[str, list[str]]:
        write_dir = f"write={self.version().number + 1:08d}-{uuid.uuid4().hex}"
        self._own.add(write_dir)
        self._save(df, f"{self.root}/{write_dir}")
        written = self._written(write_dir)
        self._own.update(
            path
            for folders in written.values()
            for folder in folders
            for path in _list_path_prefixes(folder)
        )
        return written

    def _written(self, write_dir: str) -> dict[str, list[str]]:
        folders = [write_dir]
        for _ in self._folder_columns:
            folders = [
                f"{folder}/{name}"
                for folder in folders
                for name in self._folder.names(folder)
            ]
        if self.partition is None:
            return {_NULL_PARTITION: folders}
        folders_by_partition = {}
        for folder in folders:
            folders_by_partition.setdefault(
                folder.split("/")[1].partition("=")[2], []
            ).append(folder)
        return folders_by_partition

    def _commit(
        self, base: Version, folders: dict[str, list[str]], notes: dict | None
    ) -> None:
        version = Version(base.number + 1, folders, base.notes | (notes or {}))
        self._log.add(version)
        self._own.add(version_file_name(version.number))
        self._latest = version

    def _value(self, label: str) -> Partition:
        if label == _NULL_PARTITION:
            return None
        return (
            date.fromisoformat(label)
            if self.schema[self.partition].dataType == DateType()
            else int(label)
        )


def version_file_name(number: int) -> str:
    """Return the path of a version's manifest, relative to the table root."""
    return f"{VERSIONS_DIR}/{number:08d}.json"


def parse_write_version(write_dir: str) -> int:
    """Parse the target version from a write directory name. Return 0 if the name does not match."""
    match = re.fullmatch(r"write=(\d+)-[0-9a-f]{32}", write_dir)
    return int(match[1]) if match else 0


def label_of(partition: Partition) -> str:
    """Format a partition value as it appears in directory names and in a `Version`."""
    return _NULL_PARTITION if partition is None else str(partition)


def _list_path_prefixes(path: str) -> list[str]:
    return list(accumulate(path.split("/"), "{}/{}".format))
