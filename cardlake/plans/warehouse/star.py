"""Star schema over the raw archive: one fact per card and daily snapshot, and dimensions with stable surrogate keys.

Dimensions and the bridge table are append-only and are written before the facts that reference them. A load
therefore becomes visible atomically when it overwrites its fact partitions, and an interrupted load can be rerun.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.cards import SNAPSHOT_KEY, SUBTYPE_SEPARATOR
from cardlake.operators.joins import skew_join
from cardlake.operators.ranking import add_global_row_number
from cardlake.operators.records import fill_null_strings, occurrences
from cardlake.scratch import checkpoint, new_scratch_path
from cardlake.sources.tables import InputTables
from cardlake.storage.versioned import VersionedTable

_DIMENSION_FIELDS = ("name", "type", "artist", "rarity")

# A fact references its whole subtype list by one key, which the bridge table maps to individual subtypes.
_FACT_DIMENSIONS = (*_DIMENSION_FIELDS, "subtype_list")
_FACT_KEY = [*SNAPSHOT_KEY, "id"]


@dataclass(frozen=True)
class Warehouse:
    """Date-partitioned ``facts``, ``dimensions`` of ``(<name>_key, <name>)``, and a list-to-subtype ``bridge``."""

    facts: VersionedTable
    dimensions: dict[str, VersionedTable]
    bridge: VersionedTable

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "Warehouse":
        key_schema = ", ".join(f"{name}_key bigint" for name in _FACT_DIMENSIONS)
        fact_schema = f"feed string, snapshot_date date, id string, copy_count bigint, {key_schema}"
        return cls(
            VersionedTable(spark, f"{root}/facts", fact_schema, "snapshot_date"),
            {
                name: VersionedTable(
                    spark, f"{root}/{name}", f"{name}_key bigint, {name} string"
                )
                for name in (*_FACT_DIMENSIONS, "subtype")
            },
            VersionedTable(
                spark,
                f"{root}/bridge",
                "subtype_list_key bigint, position int, subtype_key bigint",
            ),
        )

    def cards(self) -> DataFrame:
        """Return all facts joined to their dimensions, with subtypes concatenated into one string."""
        subtypes = skew_join(
            self.bridge.read(), self.dimensions["subtype"].read(), "subtype_key"
        )
        ordered_subtypes = F.sort_array(
            F.collect_list(F.struct("position", "subtype"))
        )["subtype"]
        subtype_lists = subtypes.groupBy("subtype_list_key").agg(
            F.array_join(ordered_subtypes, SUBTYPE_SEPARATOR).alias("subtypes")
        )
        cards = fill_null_strings(
            skew_join(self.facts.read(), subtype_lists, "subtype_list_key", "left"),
            ["subtypes"],
        )
        for name in _DIMENSION_FIELDS:
            cards = skew_join(
                cards, self.dimensions[name].read(), f"{name}_key", costly=True
            )
        dimension_columns = (
            column for name in _DIMENSION_FIELDS for column in (f"{name}_key", name)
        )
        return cards.select(*_FACT_KEY, "copy_count", *dimension_columns, "subtypes")

    def check_keys(self, facts: DataFrame) -> None:
        """Check referential integrity: raise if a foreign key in ``facts`` or the bridge has no dimension row."""
        foreign_keys = _unpivot_dimensions(
            facts, {name: f"{name}_key" for name in _FACT_DIMENSIONS}
        )
        foreign_keys = foreign_keys.union(
            _unpivot_dimensions(
                self.bridge.read(),
                {"subtype_list": "subtype_list_key", "subtype": "subtype_key"},
            )
        )
        dimension_keys = self.members().select("dimension", F.col("key").alias("value"))
        orphan = (
            foreign_keys.distinct()
            .join(dimension_keys, ["dimension", "value"], "left_anti")
            .first()
        )
        if orphan is not None:
            raise ValueError(
                f"The dimension {orphan.dimension} has no key {orphan.value}."
            )

    def members(self) -> DataFrame:
        """Return the members of all dimensions as ``(key, value, dimension)`` rows."""
        tables = (
            table.read().toDF("key", "value").withColumn("dimension", F.lit(name))
            for name, table in self.dimensions.items()
        )
        return reduce(DataFrame.union, tables)


def load_days(
    warehouse: Warehouse, pages: DataFrame, days: Iterable[date] | None = None
) -> None:
    """Overwrite the facts for ``days`` (default: all days in ``pages``). Days can be loaded or reloaded in any order."""
    days = warehouse.facts.partitions_of(pages) if days is None else list(days)
    cards = occurrences(pages.filter(F.col("snapshot_date").isin(days))).filter(
        F.col("id").isNotNull()
    )
    subtypes = F.to_json(F.array_compact(F.coalesce("subtypes", F.array()))).alias(
        "subtype_list"
    )
    last_occurrence = F.max(
        F.struct("page_id", "position", *_DIMENSION_FIELDS, subtypes)
    ).alias("last")
    grouped = (
        fill_null_strings(cards, _DIMENSION_FIELDS)
        .groupBy(_FACT_KEY)
        .agg(F.count("*").alias("copy_count"), last_occurrence)
    )
    facts = checkpoint(grouped.select(*_FACT_KEY, "copy_count", "last.*"))

    _extend_dimensions(warehouse, facts)
    _extend_bridge(warehouse)
    for name in _FACT_DIMENSIONS:
        facts = skew_join(
            facts, warehouse.dimensions[name].read(), name, "left", costly=True
        ).drop(name)
    warehouse.facts.replace(
        facts.hint("rebalance", "snapshot_date"), days, verify=warehouse.check_keys
    )


def _extend_dimensions(warehouse: Warehouse, facts: DataFrame) -> None:
    """Append new dimension members, with surrogate keys that continue from the maximum across all dimensions."""
    subtypes = facts.select(
        F.lit("subtype"), F.explode(F.from_json("subtype_list", "array<string>"))
    )
    values = (
        _unpivot_dimensions(facts, {name: name for name in _FACT_DIMENSIONS})
        .union(subtypes)
        .distinct()
    )
    members = warehouse.members()
    new_members = add_global_row_number(
        values.join(members, ["dimension", "value"], "left_anti"),
        ["dimension", "value"],
        "number",
    )
    surrogate_key = F.col("number") + 1 + (members.agg(F.max("key")).first()[0] or 0)
    for (name,) in new_members.select("dimension").distinct().collect():
        dimension_rows = new_members.filter(F.col("dimension") == name).select(
            surrogate_key.alias(f"{name}_key"), F.col("value").alias(name)
        )
        warehouse.dimensions[name].append(dimension_rows.hint("rebalance"))


def _extend_bridge(warehouse: Warehouse) -> None:
    new_lists = (
        warehouse.dimensions["subtype_list"]
        .read()
        .join(warehouse.bridge.read(), "subtype_list_key", "left_anti")
    )
    elements = F.posexplode(F.from_json("subtype_list", "array<string>")).alias(
        "position", "subtype"
    )
    exploded = new_lists.select("subtype_list_key", elements).withColumn(
        "position", F.col("position") + 1
    )
    warehouse.bridge.append(
        skew_join(exploded, warehouse.dimensions["subtype"].read(), "subtype", "left")
    )


def _unpivot_dimensions(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Unpivot ``df`` into ``(dimension, value)`` rows. ``columns`` maps each dimension to its source column."""
    renamed = df.select(
        *(F.col(column).alias(dimension) for dimension, column in columns.items())
    )
    return renamed.unpivot([], list(columns), "dimension", "value")


def load_card_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw snapshots into a new warehouse, and return its facts joined back to their dimensions."""
    warehouse = Warehouse.at(spark, new_scratch_path(spark, "warehouse"))
    load_days(
        warehouse,
        InputTables(spark, data_dir).raw_pages("id", *_DIMENSION_FIELDS, "subtypes"),
    )
    return warehouse.cards()
