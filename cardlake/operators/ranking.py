"""Ranking and row numbering that avoid shuffling a large group into a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.scratch import checkpoint
from cardlake.session import get_parallelism

_BLOCK_SIZE = 4096


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the top ``limit`` rows per group, with a 1-based row number in ``rank_col`` if given.

    For limits up to 1000, Spark also applies the limit before the shuffle (``WindowGroupLimit``), so
    each input partition shuffles at most ``limit`` rows per group.
    """
    column = rank_col or "_rank"
    ranked = df.withColumn(
        column, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(column) <= limit).drop("_rank")


def most_common(value_col: str, count_col: str) -> Column:
    """Return an aggregate selecting the ``value_col`` with the highest ``count_col``. Ties go to the smallest value."""
    return F.min(F.struct(-F.col(count_col), value_col))[value_col]


def add_global_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a 0-based global row number.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the sizes of the
    preceding partitions. Ties land in the same partition, so ``order_by`` should be unique per row.
    ``num_partitions`` defaults to the session's `get_parallelism`.
    """
    sorted_df = df.repartitionByRange(
        num_partitions or get_parallelism(df.sparkSession), *order_by
    ).sortWithinPartitions(*order_by)
    # The low 33 bits of this id are the row index within the partition.
    local_index = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    numbered = checkpoint(
        sorted_df.withColumns(
            {"_range": F.spark_partition_id(), output_col: local_index}
        )
    )
    partition_sizes = dict(numbered.groupBy("_range").count().collect())
    offsets = [
        0,
        *accumulate(
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
    ]
    offset = F.from_json(F.lit(str(offsets)), "array<bigint>")[F.col("_range")]
    return numbered.withColumn(output_col, F.col(output_col) + offset).drop("_range")


def explode_range(df: DataFrame, end_col: str, output_col: str) -> DataFrame:
    """Repeat each row with ``output_col`` ranging from 1 to ``end_col``, inclusive.

    Large ranges are split into blocks and repartitioned first, so no single task expands an entire one.
    """
    block_starts = F.sequence(
        F.lit(1).cast("bigint"),
        F.col(end_col).cast("bigint"),
        F.lit(_BLOCK_SIZE).cast("bigint"),
    )
    blocks = df.filter(F.col(end_col) >= 1).withColumn(
        "_first", F.explode(block_starts)
    )
    repartitioned = blocks.repartition(
        get_parallelism(df.sparkSession), *blocks.columns
    )
    numbers = F.sequence(
        "_first", F.least(F.col("_first") + (_BLOCK_SIZE - 1), F.col(end_col))
    )
    return repartitioned.withColumn(output_col, F.explode(numbers)).drop("_first")
