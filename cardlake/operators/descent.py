"""Traversal of arbitrarily nested JSON documents, entirely inside the JVM.

Each generator expands one level: it re-emits every node with its JSON type and adds the node's unexpanded
children. Unlike a recursive query, chained generators need no shuffle or materialization between levels.
Only documents nested deeper than the generator chain require another pass.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions import documents
from cardlake.scratch import checkpoint, checkpoint_with_metric

LEVELS_PER_PASS = 7

# Maps a child's key (null for an array element) and 1-based position to the columns that differ from its parent's.
TraversalStep = Callable[[Column, Column], dict[str, Column]]


def descend(
    roots: DataFrame, step: TraversalStep, summarise: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Traverse each row's variant ``node``, apply ``summarise`` to the nodes of each pass, and union the results.

    ``summarise`` receives each node's ``kind`` (a type in `documents.JSON_TYPE_FLAGS`, or 'null') and ``scalar`` (its
    variant value, unless it is an object or array). Nodes that a pass has not expanded have no ``kind``, and
    ``summarise`` must flag rows derived from them as ``unopened``.
    """
    summaries = []
    while True:
        nodes = _expand_nodes(roots, step)
        summary, unexpanded_count = checkpoint_with_metric(
            summarise(nodes.drop("node")), F.count_if("unopened")
        )
        summaries.append(summary.filter(~F.col("unopened")).drop("unopened"))
        if not unexpanded_count:
            return reduce(DataFrame.union, summaries)
        roots = checkpoint(nodes.filter(F.col("kind").isNull()).select(roots.columns))


def _expand_nodes(roots: DataFrame, step: TraversalStep) -> DataFrame:
    context_names = roots.drop("node").columns
    position = F.col("_place")
    members = F.col("_members")
    elements = F.col("_elements")
    is_parent = position == 0
    parsed_cols = [
        "*",
        documents.members("node").alias("_members"),
        documents.elements("node").alias("_elements"),
    ]

    container_type = F.when(members.isNotNull(), "struct").when(
        elements.isNotNull(), "array"
    )
    json_type = container_type.otherwise(documents.scalar_json_type("node"))
    annotated_cols = [
        *map(F.col, context_names),
        F.coalesce("kind", json_type).alias("kind"),
        F.coalesce(
            "scalar", F.when(members.isNull() & elements.isNull(), F.col("node"))
        ).alias("scalar"),
        F.map_keys(members).alias("_keys"),
        F.concat(
            F.array(F.lit(None)), F.coalesce(F.map_values(members), elements, F.array())
        ).alias("_children"),
    ]
    # With a non-outer explode, Spark would add a filter on the array and so parse every node twice.
    exploded_cols = ["*", F.posexplode_outer("_children").alias("_place", "node")]

    child_values = step(F.get("_keys", position - 1), position)
    parent_values = {
        name: F.when(is_parent, F.col(name))
        for name in [*child_values, "kind", "scalar"]
    }
    output_cols = [
        (
            parent_values[name].otherwise(child_values[name]).alias(name)
            if name in child_values
            else F.col(name)
        )
        for name in context_names
    ]
    output_cols += [
        parent_values["kind"].alias("kind"),
        parent_values["scalar"].alias("scalar"),
        F.col("node"),
    ]

    nodes = roots.withColumns(
        {"kind": F.lit(None).cast("string"), "scalar": F.lit(None).cast("variant")}
    )
    for _ in range(LEVELS_PER_PASS):
        nodes = (
            nodes.select(parsed_cols)
            .select(annotated_cols)
            .select(exploded_cols)
            .select(output_cols)
        )
    return nodes
