"""Schema inference and schema drift detection for the feed."""

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.functions import dates, documents
from cardlake.operators.descent import descend
from cardlake.operators.responses import (
    RESPONSE_KEY,
    explode_card_objects,
    filter_valid_responses,
)
from cardlake.scratch import checkpoint
from cardlake.sources.tables import InputTables


def infer_schema(responses: DataFrame) -> DataFrame:
    """Run `infer_path_types` on the valid JSON object responses. Paths use '.' for keys and '[]' for array elements.

    Integers are reported as 'long' regardless of magnitude.
    """

    def build_child_path(key: Column) -> Column:
        return F.when(key.isNull(), F.concat("path", F.lit("[]"))).otherwise(
            F.concat_ws(".", "path", key)
        )

    object_responses = responses.filter(F.col("body").rlike(r"\A\s*\{")).select(
        *RESPONSE_KEY, "status", "body"
    )
    path_types = infer_path_types(
        filter_valid_responses(object_responses.dropDuplicates(RESPONSE_KEY)),
        F.lit(None).cast("string"),
        build_child_path,
    )
    return path_types.filter(F.col("path").isNotNull()).replace(
        "decimal", "long", "data_type"
    )


def infer_path_types(
    pages: DataFrame, root_path: Column, build_child_path: Callable[[Column], Column]
) -> DataFrame:
    """Return each ``path`` in the ``document`` of distinct responses, with its merged type and value and page counts.

    ``root_path`` is the top-level path. ``build_child_path`` maps a child's key (null for array elements) to its path.
    """
    type_flags = documents.JSON_TYPE_FLAGS
    is_unexpanded = F.col("kind").isNull().alias("unopened")
    type_flag = F.coalesce(
        *(
            F.when(F.col("kind") == json_type, flag)
            for json_type, flag in type_flags.items()
        )
    )
    type_combos = [[json_type] for json_type in type_flags] + [
        combo
        for size in (2, 3)
        for combo in combinations(documents.NUMERIC_TYPES, size)
    ]
    type_by_mask = {
        sum(type_flags[json_type] for json_type in combo): combo[-1]
        for combo in type_combos
    }
    merged_type = F.coalesce(
        *(
            F.when(F.bit_or("kinds") == mask, json_type)
            for mask, json_type in type_by_mask.items()
        ),
        F.lit("string")
    )

    def summarise_nodes(nodes: DataFrame) -> DataFrame:
        by_page = nodes.groupBy(*RESPONSE_KEY, "path", is_unexpanded)
        page_stats = by_page.agg(
            F.bit_or(type_flag).alias("kinds"), F.count(type_flag).alias("filled")
        )
        return page_stats.groupBy("path", "unopened").agg(
            F.bit_or("kinds").alias("kinds"),
            F.sum("filled").alias("value_count"),
            F.count_if(F.col("filled") > 0).alias("page_count"),
        )

    root_nodes = pages.select(
        *RESPONSE_KEY, root_path.alias("path"), F.col("document").alias("node")
    )
    summaries = descend(
        root_nodes, lambda key, _: {"path": build_child_path(key)}, summarise_nodes
    ).groupBy("path")
    counts = (F.sum(name).alias(name) for name in ("value_count", "page_count"))
    return summaries.agg(merged_type.alias("data_type"), *counts)


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Return the card fields that are added, removed or change JSON type between consecutive fetch dates."""
    field_types = checkpoint(_get_field_types_by_day(responses))
    days = sorted(
        row.fetch_date for row in field_types.select("fetch_date").distinct().collect()
    )
    populated_fields = field_types.filter(F.col("types") != "")
    current_fields = populated_fields.filter(
        F.col("fetch_date").isin(days[1:])
    ).withColumnRenamed("types", "new_types")
    previous_fields = populated_fields.filter(
        F.col("fetch_date").isin(days[:-1])
    ).withColumnRenamed("types", "old_types")
    previous_fields = previous_fields.withColumn(
        "fetch_date", dates.next_date(days, F.col("fetch_date"))
    )

    old_types = F.col("old_types")
    new_types = F.col("new_types")
    changed_fields = previous_fields.join(
        current_fields, ["fetch_date", "field"], "full"
    ).filter(~old_types.eqNullSafe(new_types))
    change_type = (
        F.when(old_types.isNull(), "added")
        .when(new_types.isNull(), "removed")
        .otherwise("retyped")
    )
    return changed_fields.select(
        "fetch_date", "field", change_type.alias("change"), old_types, new_types
    )


def _get_field_types_by_day(responses: DataFrame) -> DataFrame:
    """Return each field's non-null JSON types per date. Every date with cards has a row, even if they are empty."""
    cards = explode_card_objects(responses).select(
        F.to_date("fetched_at").alias("fetch_date"), "card"
    )
    fields = cards.select("fetch_date", F.explode_outer("card").alias("field", "value"))
    variant_type = F.substring_index(F.schema_of_variant("value"), "<", 1)
    observed_types = fields.select(
        "fetch_date", "field", variant_type.alias("declared")
    ).distinct()
    json_type = F.when(
        F.col("declared").isin("ARRAY", "BOOLEAN", "OBJECT", "STRING"),
        F.lower("declared"),
    )
    json_types = F.collect_set(json_type.when(F.col("declared") != "VOID", "number"))
    return observed_types.groupBy("fetch_date", "field").agg(
        F.array_join(F.sort_array(json_types), ",").alias("types")
    )


def infer_feed_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the feed's nested schema as the union over all fetched pages."""
    return infer_schema(InputTables(spark, data_dir).api_responses())


def schema_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report day-over-day schema drift in the card fields."""
    return detect_schema_drift(InputTables(spark, data_dir).api_responses())
