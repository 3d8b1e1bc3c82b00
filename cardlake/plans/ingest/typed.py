"""Load all fetched pages into one nested raw table whose schema is inferred from the data.

Each task collects the JSON types at every path of its pages, and the results are merged into one schema. The pages
are then cast from variant to that schema. Both steps run in the JVM.
"""

from collections import defaultdict
from itertools import chain, count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from cardlake.operators.responses import RESPONSE_KEY, annotate_responses
from cardlake.plans.ingest.schema import infer_path_types
from cardlake.scratch import checkpoint, new_scratch_path
from cardlake.sources.tables import InputTables
from cardlake.storage.versioned import VersionedTable

# A feed with more paths than this is using data values as keys. Its rarest paths stay untyped in each page's raw body.
MOST_PATHS = 2000

# Values nested deeper than this are stored as JSON strings.
MAX_DEPTH = 32

_SCALAR_TYPES = {
    "boolean": BooleanType(),
    "long": LongType(),
    "decimal": DecimalType(38),
    "double": DoubleType(),
}
_HEADER_SCHEMA = "run_id bigint, url string, fetched_at timestamp_ntz, status int, body string, reason string, set_aside int"


class TypedRawTable:
    """Typed raw table at ``root``. Each load atomically replaces its pages, schema and quarantined responses."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def load(self, responses: DataFrame) -> None:
        """Store each distinct response, as a typed page if it is an object whose ``cards`` are objects or nulls."""
        annotated = annotate_responses(responses.dropDuplicates(RESPONSE_KEY))
        cards_schema = F.schema_of_variant(
            F.try_variant_get("document", "$.cards", "variant")
        )
        rejection_reason = F.coalesce(
            "problem",
            F.when(~F.col("body").rlike(r"\A\s*\{"), "not_object"),
            F.when(~cards_schema.rlike(r"\A(VOID|ARRAY<(VOID|OBJECT))"), "bad_cards"),
        )
        response_columns = [*RESPONSE_KEY, "fetched_at", "status", "body", "document"]
        validated = checkpoint(
            annotated.select(*response_columns, rejection_reason.alias("reason"))
        )

        is_valid = F.col("reason").isNull()
        page_type, covers_all_paths = infer_type(validated.filter(is_valid))
        page = F.try_variant_get(
            "document", "$", _to_ddl_with_json_keys(page_type)
        ).cast(page_type)
        rows = validated.withColumns(
            {
                "page": F.when(is_valid, page),
                "body": F.when(~is_valid | F.lit(not covers_all_paths), F.col("body")),
                "set_aside": (~is_valid).cast("int"),
            }
        )
        self._table(page_type).overwrite(
            rows, {"page": StructField("page", page_type).jsonValue()}
        )

    def pages(self) -> DataFrame:
        """Return one row per valid page, with its contents in the nested column ``page``.

        Fields are named after their JSON keys, unless a key is empty or differs from another only by case. `Typed`
        looks fields up by their original keys. ``body`` is null unless the feed has more than `MOST_PATHS` paths.
        """
        return self._stored().read([0]).drop("reason", "set_aside")

    def set_aside(self) -> DataFrame:
        """Return quarantined responses in full. ``reason`` is the validation error, 'not_object' or 'bad_cards'."""
        return self._stored().read([1]).drop("page", "set_aside")

    def _stored(self) -> VersionedTable:
        page_field_json = self._table(StringType()).version().notes.get("page")
        return self._table(
            StructField.fromJson(page_field_json).dataType
            if page_field_json
            else StringType()
        )

    def _table(self, page_type: DataType) -> VersionedTable:
        return VersionedTable(
            self.spark,
            self.root,
            StructType.fromDDL(_HEADER_SCHEMA).add("page", page_type),
            "set_aside",
        )


class Typed(NamedTuple):
    """A column and its inferred type, for queries that must tolerate schema changes between loads."""

    column: Column
    type: DataType

    def member(self, key: str) -> "Typed":
        """Return the value for ``key`` (case-sensitive), or null if no page has it."""
        if self.type == StringType():
            return Typed(
                F.try_variant_get(
                    F.try_parse_json(self.column), "$", "map<string,string>"
                )[key],
                self.type,
            )
        fields = self.type.fields if isinstance(self.type, StructType) else []
        matching_field = next(
            (field for field in fields if field.metadata["key"] == key), None
        )
        if matching_field is None:
            return Typed(F.lit(None).cast("string"), StringType())
        return Typed(self.column[matching_field.name], matching_field.dataType)

    def array(self) -> "Typed":
        """Return the value if it is an array, otherwise null."""
        if isinstance(self.type, ArrayType):
            return self
        return Typed(
            F.try_variant_get(F.try_parse_json(self.text()), "$", "array<string>"),
            ArrayType(StringType()),
        )

    def element(self, column: Column) -> "Typed":
        """Wrap ``column``, an element of this `array`, with the array's element type."""
        return Typed(column, self.type.elementType)

    def text(self) -> Column:
        """Return strings unchanged and other values as JSON. Whole numbers omit the fraction, even as doubles."""
        if self.type == DoubleType():
            integer_value = F.when(
                self.column % 1 == 0, self.column.try_cast("decimal(38,0)")
            )
            return F.coalesce(integer_value.cast("string"), self.column.cast("string"))
        return (
            self.column.cast("string")
            if isinstance(self.type, AtomicType)
            else F.to_json(self.column)
        )

    def as_type(self, target_type: DataType) -> Column:
        """Cast the value to ``target_type``, returning null if the cast fails."""
        return (
            self.column
            if self.type == target_type
            else self.text().try_cast(target_type)
        )


def infer_type(pages: DataFrame) -> tuple[DataType, bool]:
    """Return a common type for the variant ``document`` of all pages, and whether it covers all their paths.

    Integers and fractional numbers widen to double. Other type conflicts, nulls and empty objects become strings.
    """
    path_types = infer_path_types(
        pages, F.array().cast("array<string>"), lambda key: F.array_append("path", key)
    )
    # A path never occurs on more pages than its parent, so the retained paths form a tree.
    paths = (
        path_types.orderBy(F.desc("page_count"), F.size("path"), "path")
        .limit(MOST_PATHS + 1)
        .collect()
    )
    children_by_path = defaultdict(dict)
    for row in paths[:MOST_PATHS]:
        if row.path:
            children_by_path[tuple(row.path[:-1])][row.path[-1]] = row.data_type

    def build_type(path: tuple, type_name: str) -> DataType:
        children = children_by_path[path] if len(path) < MAX_DEPTH else {}
        if type_name == "array":
            return ArrayType(build_type((*path, None), children.get(None, "string")))
        if type_name != "struct" or not children:
            return _SCALAR_TYPES.get(type_name, StringType())
        fields = {}
        for key, child_type_name in children.items():
            candidate_names = chain(
                [key or "_"], (f"{key}_{suffix}" for suffix in count(2))
            )
            available_names = (
                name for name in candidate_names if name == key or name not in children
            )
            name = next(
                name for name in available_names if name.upper().lower() not in fields
            )
            fields[name.upper().lower()] = StructField(
                name, build_type((*path, key), child_type_name), metadata={"key": key}
            )
        return StructType(
            [fields[casefolded_name] for casefolded_name in sorted(fields)]
        )

    return build_type((), "struct"), len(paths) <= MOST_PATHS


def _to_ddl_with_json_keys(data_type: DataType) -> str:
    """Return the DDL for an inferred type, using the original JSON keys as field names."""
    if isinstance(data_type, StructType):
        fields = (
            f"`{field.metadata['key'].replace('`', '``')}`:{_to_ddl_with_json_keys(field.dataType)}"
            for field in data_type
        )
        return f"struct<{','.join(fields)}>"
    return (
        f"array<{_to_ddl_with_json_keys(data_type.elementType)}>"
        if isinstance(data_type, ArrayType)
        else data_type.simpleString()
    )


def extract_undeclared_fields(pages: DataFrame) -> DataFrame:
    """Return one row per card in the typed pages, with selected fields that are not declared in any schema."""
    cards = Typed(F.col("page"), pages.schema["page"].dataType).member("cards").array()
    exploded = pages.select(
        *RESPONSE_KEY, F.posexplode(cards.column).alias("index", "card")
    )
    get_field = cards.element(F.col("card")).member
    elements = get_field("elements").array()
    notes = get_field("notes").array()
    return exploded.filter(F.col("card").isNotNull()).select(
        *RESPONSE_KEY,
        (F.col("index") + 1).alias("position"),
        *(
            get_field(key).text().alias(key.lower())
            for key in ("id", "name", "imageUrl")
        ),
        get_field("symbolCount").as_type(DoubleType()).alias("symbol_count"),
        *(get_field(key).text().alias(key) for key in ("might", "serial")),
        get_field("foil").as_type(BooleanType()).alias("foil"),
        get_field("printing").member("copies").as_type(LongType()).alias("copies"),
        get_field("printing").member("sealed").as_type(BooleanType()).alias("sealed"),
        F.array_join(
            F.transform(elements.column, lambda x: elements.element(x).text()), ","
        ).alias("elements"),
        F.array_size(notes.column).alias("note_count"),
        notes.element(F.try_element_at(notes.column, F.lit(-1)))
        .member("date")
        .text()
        .alias("last_note_date"),
    )


def load_typed_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all fetched pages with one inferred schema, and return each card's undeclared fields from that table."""
    table = TypedRawTable(spark, new_scratch_path(spark, "typed"))
    table.load(InputTables(spark, data_dir).api_responses())
    return extract_undeclared_fields(table.pages())
