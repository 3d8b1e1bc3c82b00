"""Normalize API responses into a cards table and one child table per array, with no predefined schema.

A row is identified by its response key and ``row_path``, the array positions from the card down. It references its
parent through ``parent_table`` and ``parent_path``. Each field gets one typed column per observed value type.
Feeds with dynamic keys would need unbounded columns, so the rarest fields overflow into a key-value table.

Each load writes a new folder, then atomically commits that folder and its columns in a versioned manifest.
An interrupted load leaves the tables unchanged, and previously loaded responses are skipped.
"""

import json
import math
import re
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.functions import documents
from cardlake.operators.descent import descend
from cardlake.operators.responses import RESPONSE_KEY, filter_valid_responses
from cardlake.scratch import new_scratch_path
from cardlake.sources.tables import InputTables
from cardlake.storage.files import Folder
from cardlake.storage.housekeeping import MANIFESTS

# Maximum number of columns across all tables. Each table's link columns count as one.
MOST_COLUMNS = 2000

# Target JSON bytes per task. Parsed nodes are over ten times larger and should aggregate without spilling.
TASK_BYTES = 12 << 20

_SQL_TYPES_BY_KIND = {"string": "string", "number": "double", "boolean": "boolean"}
_RESPONSE_KEY_SCHEMA = "run_id bigint, url string"
_LINK_COLUMN_TYPES = {
    "row_path": "string",
    "parent_table": "string",
    "parent_path": "string",
}
_FIELD_SCHEMA = "table_name string, column_name string, kind string"
_CELL_SCHEMA = (
    f"{_RESPONSE_KEY_SCHEMA}, table_name string, row_path string, column_name string, kind string, "
    "text_value string, number_value double"
)
_PARALLEL_WRITES = 8


class NestedTables:
    """Normalized tables stored under ``root``. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = Folder(spark, root)

    def manifest(self) -> dict:
        """Return the latest manifest: the folders of all ``loads``, and ``tables`` with their ``folders`` and ``columns``."""
        names = self._folder.names(MANIFESTS)
        return (
            json.loads(self._folder.read_text(f"{MANIFESTS}/{names[-1]}"))
            if names
            else {"loads": [], "tables": {}}
        )

    def read(self, name: str) -> DataFrame:
        """Read one table. Columns added after a row was written are null for that row."""
        table = self.manifest()["tables"][name]
        columns = _LINK_COLUMN_TYPES | {
            column: _SQL_TYPES_BY_KIND[kind]
            for column, (_, kind) in table["columns"].items()
        }
        return self._scan(
            table["folders"],
            ", ".join(
                [
                    _RESPONSE_KEY_SCHEMA,
                    *(f"`{c}` {sql_type}" for c, sql_type in columns.items()),
                ]
            ),
        )

    def cells(self) -> DataFrame:
        """Unpivot all tables to one row per stored value, labeled with its original API field name."""
        manifest = self.manifest()
        dfs = [self._scan(manifest.get("overflow", []), _CELL_SCHEMA)]
        for name, table in manifest["tables"].items():
            cells = [
                _build_cell(F.col(column), F.lit(field), kind)
                for column, (field, kind) in table["columns"].items()
            ]
            if cells:
                dfs.append(
                    self.read(name).select(
                        *RESPONSE_KEY,
                        F.lit(name),
                        "row_path",
                        F.inline(F.array(*cells)),
                    )
                )
        return reduce(DataFrame.union, dfs).filter(
            F.col("text_value").isNotNull() | F.col("number_value").isNotNull()
        )

    def load(self, responses: DataFrame) -> None:
        """Append the valid responses that have not been loaded yet."""
        manifest = self.manifest()
        load_id = f"load-{uuid.uuid4().hex}"
        loaded_keys = self._scan(
            [f"{previous_load}/responses" for previous_load in manifest["loads"]],
            _RESPONSE_KEY_SCHEMA,
        )
        deduplicated = _repartition_responses(
            responses.select(*RESPONSE_KEY, "status", "body")
        ).dropDuplicates(RESPONSE_KEY)
        rows = _build_table_rows(
            filter_valid_responses(
                deduplicated.join(loaded_keys, RESPONSE_KEY, "left_anti")
            )
        )
        table_names, has_overflow = self._add_columns(manifest["tables"], rows)

        table_number = F.array_position(
            F.lit(table_names).cast("array<string>"), F.col("table_name")
        )
        indexed_rows = rows.withColumn("table", table_number - 1)
        indexed_rows.write.parquet(
            f"{self._folder.path}/{load_id}/staged", partitionBy="table"
        )
        staged = self._scan([f"{load_id}/staged"], indexed_rows.schema)
        outputs = {f"{load_id}/responses": staged.select(RESPONSE_KEY).distinct()}
        for table_number, name in enumerate(table_names):
            table, folder = manifest["tables"][name], f"{load_id}/table-{table_number}"
            table["folders"].append(folder)
            typed_columns = (
                F.col(kind)[field].alias(column)
                for column, (field, kind) in table["columns"].items()
            )
            outputs[folder] = staged.filter(F.col("table") == table_number).select(
                *RESPONSE_KEY, *_LINK_COLUMN_TYPES, *typed_columns
            )
        if has_overflow:
            manifest.setdefault("overflow", []).append(f"{load_id}/overflow")
            outputs[f"{load_id}/overflow"] = self._without_column(
                manifest["tables"], staged
            )
        with ThreadPoolExecutor(_PARALLEL_WRITES) as pool:
            list(
                pool.map(
                    lambda folder: outputs[folder].write.parquet(
                        f"{self._folder.path}/{folder}"
                    ),
                    outputs,
                )
            )
        self._folder.remove(f"{load_id}/staged")
        manifest["loads"].append(load_id)
        self._commit(manifest)

    def _add_columns(self, tables: dict, rows: DataFrame) -> tuple[list[str], bool]:
        """Add the most frequent new fields to ``tables``. Return the table names to write and whether any field overflowed."""
        fields_per_kind = (
            _transform_map_entries(
                kind, lambda name, _, kind=kind: F.array(name, F.lit(kind))
            )
            for kind in _SQL_TYPES_BY_KIND
        )
        fields = rows.select(
            "table_name",
            F.explode(F.concat(F.array(F.array()), *fields_per_kind)).alias("field"),
        )
        field_counts = (
            fields.groupBy(fields.columns)
            .count()
            .orderBy(F.desc("count"), *fields.columns)
        )
        top_fields = field_counts.limit(2 * MOST_COLUMNS + 1).collect()
        column_budget = MOST_COLUMNS - sum(
            1 + len(table["columns"]) for table in tables.values()
        )
        has_overflow = False
        # Each table sorts before its fields because it is counted once for every row.
        for name, field, _ in top_fields:
            if name in tables and (
                not field or field in tables[name]["columns"].values()
            ):
                continue
            has_overflow = column_budget <= 0
            column_budget = column_budget - 1
            if has_overflow:
                break
            columns = tables.setdefault(name, {"folders": [], "columns": {}})["columns"]
            if field:
                column_name = f"{re.sub('[^a-z0-9]', '_', field[0].lower())}_{field[1]}"
                columns[
                    (
                        f"{column_name}_{len(columns)}"
                        if column_name in columns
                        else column_name
                    )
                ] = field
        return (
            sorted(tables if has_overflow else {row.table_name for row in top_fields}),
            has_overflow,
        )

    def _without_column(self, tables: dict, rows: DataFrame) -> DataFrame:
        """Return the values in ``rows`` that have no column in ``tables``, using the schema of `cells`."""
        mapped_fields = [
            (name, *field)
            for name, table in tables.items()
            for field in table["columns"].values()
        ]
        cells = F.concat(
            *(
                _transform_map_entries(
                    kind, lambda name, value, kind=kind: _build_cell(value, name, kind)
                )
                for kind in _SQL_TYPES_BY_KIND
            )
        )
        values = rows.select(*RESPONSE_KEY, "table_name", "row_path", F.inline(cells))
        mapped_df = self.spark.createDataFrame(mapped_fields, _FIELD_SCHEMA)
        return values.join(F.broadcast(mapped_df), mapped_df.columns, "left_anti")

    def _commit(self, manifest: dict) -> None:
        self._folder.create(
            f"{MANIFESTS}/{len(manifest['loads']):08d}.json",
            json.dumps(manifest, indent=1),
        )

    def _scan(self, folders: list[str], schema) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(
            *(f"{self._folder.path}/{folder}" for folder in folders)
        )


def _repartition_responses(responses: DataFrame) -> DataFrame:
    """Repartition by response key into about `TASK_BYTES` per task, so later steps can reuse the partitioning."""
    total_bytes = responses.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    num_partitions = max(
        responses.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / TASK_BYTES),
    )
    return responses.repartition(num_partitions, *RESPONSE_KEY)


def _build_table_rows(pages: DataFrame) -> DataFrame:
    """Flatten the cards in ``pages`` into rows for all tables, each with one field-to-value map per value type."""
    cards = F.posexplode_outer(documents.elements("document", "$.cards")).alias(
        "index", "node"
    )
    null_string = F.lit(None).cast("string")
    roots = (
        pages.select(*RESPONSE_KEY, cards)
        .filter(documents.members("node").isNotNull())
        .select(
            *RESPONSE_KEY,
            F.lit("cards").alias("table_name"),
            (F.col("index") + 1).cast("string").alias("row_path"),
            *(
                null_string.alias(name)
                for name in ("parent_table", "parent_path", "field")
            ),
            "node",
        )
    )
    row_key = [*RESPONSE_KEY, "table_name", *_LINK_COLUMN_TYPES]
    field_name = F.coalesce("field", F.lit("value"))

    def build_child_columns(key: Column, position: Column) -> dict[str, Column]:
        """Map an object member to a field of the same row, and an array element to a row of a child table."""
        element_columns = {
            "table_name": F.concat_ws(".", "table_name", field_name),
            "row_path": F.concat_ws(".", "row_path", position.cast("string")),
            "parent_table": F.col("table_name"),
            "parent_path": F.col("row_path"),
        }
        field = F.when(
            key.isNotNull(),
            F.concat_ws(".", "field", F.regexp_replace(key, r"[\\.]", r"\\$0")),
        )
        updates = {
            column: F.when(key.isNull(), value).otherwise(F.col(column))
            for column, value in element_columns.items()
        }
        return updates | {"field": field}

    def aggregate_nodes(nodes: DataFrame) -> DataFrame:
        node_kind = F.when(
            F.col("kind").isin(*documents.NUMERIC_TYPES), "number"
        ).otherwise(F.col("kind"))
        entries = (
            F.collect_list(
                F.when(
                    node_kind == kind,
                    F.struct(field_name, F.col("scalar").cast(sql_type)),
                )
            ).alias(kind)
            for kind, sql_type in _SQL_TYPES_BY_KIND.items()
        )
        is_expanded = F.col("kind").isNotNull()
        grouped = nodes.groupBy(row_key).agg(
            *entries,
            F.collect_set(~is_expanded).alias("unopened"),
            (F.bool_and(is_expanded) & F.bool_or(F.col("field").isNull())).alias(
                "is_whole"
            ),
        )
        return grouped.withColumn("unopened", F.explode("unopened"))

    # A row's fields may be nested at depths reached in different passes. Only those rows need a shuffle to merge.
    partial_rows = descend(roots, build_child_columns, aggregate_nodes)
    merged = (
        partial_rows.filter("NOT is_whole")
        .groupBy(row_key)
        .agg(*(F.flatten(F.collect_list(k)).alias(k) for k in _SQL_TYPES_BY_KIND))
    )
    rows = partial_rows.filter("is_whole").select(merged.columns).union(merged)
    return rows.withColumns(
        {kind: F.map_from_entries(kind) for kind in _SQL_TYPES_BY_KIND}
    )


def _transform_map_entries(
    kind: str, func: Callable[[Column, Column], Column]
) -> Column:
    return F.transform(
        F.map_entries(kind), lambda entry: func(entry["key"], entry["value"])
    )


def _build_cell(value: Column, name: Column, kind: str) -> Column:
    text, number = (F.lit(None), value) if kind == "number" else (value, F.lit(None))
    fields = F.struct(name, F.lit(kind), text.cast("string"), number.cast("double"))
    return fields.cast(
        "struct<column_name:string,kind:string,text_value:string,number_value:double>"
    )


def load_nested_feed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every field of all valid responses into new tables, and read them back as one row per value."""
    tables = NestedTables(spark, new_scratch_path(spark, "nested"))
    tables.load(InputTables(spark, data_dir).api_responses())
    return tables.cells()
