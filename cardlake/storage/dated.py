"""JSON Lines folders partitioned by year, month and day, for tools that cannot read versioned tables.

These folders have fixed paths, so a metadata commit cannot swap them. Instead, each write is staged in
``_incoming`` and, once complete, renamed into place one day at a time. The previous folder is backed up under
``_replaced`` so that it can be restored. Readers see either all of a day's old rows or all of its new ones, except
between the two renames. If a job is interrupted, the next write or partition discovery completes its renames.
"""

import json
import re
import uuid
from collections.abc import Iterable
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardlake.functions.dates import PARTITION_COLUMNS
from cardlake.storage.files import Folder
from cardlake.storage.partitions import ExternalTable, day_values

INCOMING, REPLACED = "_incoming", "_replaced"

# Commit marker listing the days in a write. Created only after all of them are fully staged.
COMPLETE_DAYS_FILE = "_days.json"

_JSON_OPTIONS = {
    "encoding": "UTF-8",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


class DatedFolders:
    """Date partitions at ``<root>/YYYY/MM/DD[/<leaf>]``. A ``{}`` in ``leaf`` is replaced with the date."""

    def __init__(self, spark: SparkSession, root: str, schema: str, leaf: str = ""):
        self.spark = spark
        self.schema = schema
        self._leaf = leaf
        self._folder = Folder(spark, root)
        self.root = self._folder.path

    def replace(self, df: DataFrame, days: Iterable[date]) -> None:
        """Overwrite only the ``snapshot_date`` partitions in ``days``, emptying those that have no rows in ``df``."""
        self._finish_writes()
        days, staging_dir = sorted(set(days)), f"{INCOMING}/{uuid.uuid4().hex}"
        fields = StructType.fromDDL(self.schema)
        columns = [
            F.col(field.name.lower()).cast(field.dataType).alias(field.name)
            for field in fields
        ]
        output_df = df.filter(F.col("snapshot_date").isin(days)).select(
            *columns, "snapshot_date"
        )
        output_df.write.options(**_JSON_OPTIONS).partitionBy("snapshot_date").json(
            f"{self.root}/{staging_dir}"
        )
        for empty_partition in {f"snapshot_date={day}" for day in days}.difference(
            self._folder.names(staging_dir)
        ):
            self._folder.create(f"{staging_dir}/{empty_partition}/part-00000.json", "")
        self._folder.create(
            f"{staging_dir}/{COMPLETE_DAYS_FILE}", json.dumps(list(map(str, days)))
        )
        self._finish_writes()
        self._folder.remove(staging_dir)

    def discover(self) -> dict[date, str]:
        """Discover each day's folder from path names alone, including external writes. Skip non-date paths."""
        self._finish_writes()
        paths, locations = ["."], {}
        for digits in (4, 2, 2):
            entries = (
                (path, entry) for path in paths for entry in self._folder.names(path)
            )
            paths = [
                f"{path}/{entry}"
                for path, entry in entries
                if re.fullmatch(f"[0-9]{{{digits}}}", entry)
            ]
        for path in paths:
            with suppress(ValueError):
                day = date(*map(int, path.split("/")[1:]))
                if self._folder.exists(leaf_path := self._name(day)):
                    # Other tools may write the leaf as a single file, but a partition location must be a folder.
                    locations[day] = (
                        f"{self.root}/{leaf_path if self._folder.is_folder(leaf_path) else path.removeprefix('./')}"
                    )
        return locations

    def register(self, name: str, comment: str) -> ExternalTable:
        """Create the catalog table ``name`` if needed and sync its partitions with the discovered folders."""
        table = ExternalTable(self.spark, name, PARTITION_COLUMNS)
        table.declare(self.schema, "json", self.root, comment, **_JSON_OPTIONS)
        existing = table.partitions()
        discovered = {
            day_values(day): folder for day, folder in self.discover().items()
        }
        table.add(
            {
                values: folder
                for values, folder in discovered.items()
                if values not in existing
            }
        )
        table.drop(existing - discovered.keys())
        self.spark.catalog.refreshTable(name)
        return table

    def _name(self, day: date) -> str:
        return f"{day.isoformat().replace('-', '/')}/{self._leaf.format(day)}".rstrip(
            "/"
        )

    def _finish_writes(self) -> None:
        for write_id in self._folder.names(INCOMING):
            if self._folder.exists(f"{INCOMING}/{write_id}/{COMPLETE_DAYS_FILE}"):
                for staged_partition in self._folder.names(f"{INCOMING}/{write_id}"):
                    target_path = self._name(
                        date.fromisoformat(staged_partition.partition("=")[2])
                    )
                    if self._folder.exists(target_path):
                        self._folder.move(
                            target_path, f"{REPLACED}/{uuid.uuid4().hex}/{target_path}"
                        )
                    self._folder.move(
                        f"{INCOMING}/{write_id}/{staged_partition}", target_path
                    )
