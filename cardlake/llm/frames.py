"""DataFrame transformations shared by several operators."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from cardlake.operators.joins import skew_join
from cardlake.operators.ranking import add_global_row_number, top_per_group
from cardlake.scratch import new_scratch_path
from cardlake.session import get_parallelism


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` to shared scratch storage, so that it is computed once and survives executor loss."""
    path = new_scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column, replacing any existing column of the same name."""
    temp_col = f"_{uuid.uuid4().hex}"
    with_struct = df.withColumn(temp_col, struct)
    return (
        with_struct.drop(*with_struct.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Pack all columns of ``df`` into a ``row`` struct to avoid name collisions, and add ``columns`` alongside it."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def row_hash(df: DataFrame) -> Column:
    """Hash the atomic fields of the ``row`` struct from `pack_rows`, for use as a deterministic tiebreaker."""
    fields = df.schema["row"].dataType
    return F.xxhash64(
        *(
            F.col("row")[field.name]
            for field in fields
            if isinstance(field.dataType, AtomicType)
        )
    )


def join_selected_rows(
    docs: DataFrame, key: Column, selections: DataFrame
) -> DataFrame:
    """Deduplicate ``docs`` on ``key`` and join the packed rows (see `pack_rows`) to ``selections``.

    ``selections`` should have at most a few rows per ``document``.
    """
    # Match the key types, including nullability, so the join reuses the window's shuffle and rows are shuffled once.
    packed = pack_rows(docs, document=key.cast(selections.schema["document"].dataType))
    return top_per_group(packed, ["document"], [row_hash(packed)], 1).join(
        selections, "document"
    )


def add_group_row_number(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a zero-based row number within each group, the ``group_size``, and the group's offset as ``group_start``.

    Rows are numbered by a distributed global sort, so groups may be of any size. ``group_col`` must not be null.
    """
    numbered = add_global_row_number(df, [group_col, *order_by], output_col)
    stats = numbered.groupBy(group_col).agg(
        F.min(output_col).alias("group_start"), F.count("*").alias("group_size")
    )
    return skew_join(numbered, stats, group_col).withColumn(
        output_col, F.col(output_col) - F.col("group_start")
    )


def hash_range_bucket(spark: SparkSession, hash_value: Column) -> Column:
    """Map a 64-bit hash to an order-preserving range bucket, with several buckets per task."""
    return F.shiftright(hash_value, 64 - (4 * get_parallelism(spark)).bit_length())


def add_running_total(
    df: DataFrame,
    group_col: str,
    block: Column,
    order_by: Sequence[Column | str],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``amount`` over the preceding rows of each group, ordered by ``block`` and then ``order_by``.

    A window partitioned only by group would put each group in a single task. Instead, rows are summed within
    each block, and only the block totals are combined per group. ``group_col`` and ``block`` must not be null.
    """
    blocks = df.withColumns({"_block": block, "_amount": amount.cast("bigint")})
    totals = blocks.groupBy(group_col, "_block").agg(F.sum("_amount").alias("_amount"))
    offsets = totals.select(
        group_col,
        "_block",
        _exclusive_running_sum([group_col], ["_block"]).alias("_base"),
    )
    summed = blocks.withColumn(
        output_col, _exclusive_running_sum([group_col, "_block"], order_by)
    ).join(offsets, [group_col, "_block"])
    return summed.withColumn(output_col, F.col(output_col) + F.col("_base")).drop(
        "_block", "_amount", "_base"
    )


def exact_percentiles(
    df: DataFrame, group: Column, value: Column, quantiles: Sequence[float]
) -> dict[object, list[float]]:
    """Compute exact percentiles of a positive ``value`` for a small number of groups, ignoring null groups.

    Spark's ``percentile`` gives the same result but holds all distinct values of a group in one task. Here values
    are ranked in narrow blocks, and only the two values around each percentile are collected to the driver.
    """
    values = df.select(
        group.alias("group"), value.cast("double").alias("value")
    ).dropna()
    counts = values.groupBy("group", "value").count()
    ranked = add_running_total(
        counts,
        "group",
        F.floor(1024 * F.log2("value")),
        ["value"],
        F.col("count"),
        "before",
    )
    sizes = counts.groupBy("group").agg(F.sum("count").alias("size"))
    exploded = ranked.join(F.broadcast(sizes), "group").select(
        "*", F.posexplode(F.lit(list(quantiles))).alias("no", "share")
    )
    targets = exploded.withColumn("place", F.col("share") * (F.col("size") - 1))
    neighbors = targets.filter(
        (F.col("before") <= F.ceil("place"))
        & (F.col("before") + F.col("count") > F.floor("place"))
    )
    bounds = neighbors.groupBy("group", "no", "place").agg(
        F.min("value"), F.max("value")
    )
    percentiles = {}
    for group_key, _, rank, low, high in sorted(bounds.collect()):
        percentiles.setdefault(group_key, []).append(low + rank % 1 * (high - low))
    return percentiles


def _exclusive_running_sum(
    keys: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("_amount").over(window) - F.col("_amount")
