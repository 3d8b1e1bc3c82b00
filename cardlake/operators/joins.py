"""Joins that keep partitions balanced when the join keys are skewed."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from cardlake.scratch import checkpoint, checkpoint_with_metric
from cardlake.session import get_broadcast_threshold, get_parallelism

# A key with more rows than this is split into salt buckets of about this size.
SLICE_ROWS = 2000

# Number of hot keys to salt per task. Any other key holds at most a quarter of an average task's rows.
SPLIT_KEYS_PER_TASK = 4


class SizedTable(NamedTuple):
    """A materialized DataFrame and its estimated size in bytes."""

    rows: DataFrame
    size: int


def materialize_with_size(facts: DataFrame | SizedTable) -> SizedTable:
    """Materialize a table and estimate its size once, for reuse across calls to `skew_join`."""
    return (
        facts
        if isinstance(facts, SizedTable)
        else SizedTable(
            *checkpoint_with_metric(facts, F.sum(_estimate_row_bytes(facts)))
        )
    )


def skew_join(
    rows: DataFrame,
    facts: DataFrame | SizedTable,
    on: str | Sequence[str],
    how: str = "inner",
    costly: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to the lookup table ``facts``, which has few rows per key.

    ``facts`` is materialized unless it is already a `SizedTable`, and broadcast if it is within the session's
    broadcast threshold. Otherwise the join is `salted`, which scans the keys of ``rows`` an extra time; set
    ``costly`` to checkpoint ``rows`` if it is expensive to recompute. ``tasks`` sets the salted join's partition count.

    Spark's adaptive skew join handling is not sufficient here: it skips joins where one side is an aggregate
    on the join key, and it ignores join fan-out.
    """
    keys = [on] if isinstance(on, str) else list(on)
    facts, size_bytes = materialize_with_size(facts)
    if size_bytes <= get_broadcast_threshold(rows.sparkSession):
        return rows.join(F.broadcast(facts), keys, how)
    return salted(checkpoint(rows) if costly else rows, facts, keys, how, tasks)


def skew_join_grouped(
    rows: DataFrame,
    details: DataFrame,
    key: str,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    how: str = "inner",
) -> DataFrame:
    """Apply `skew_join` to ``rows`` and ``aggregate_fn(details)``, which must be an aggregate or window by ``key``.

    If ``details`` is too large to broadcast, the join reuses the aggregation's partitioning to avoid a second
    shuffle. Only the hot keys, which would overload those tasks, are joined separately. ``rows`` is read several times.
    """
    details, size_bytes = materialize_with_size(details)
    if size_bytes <= get_broadcast_threshold(rows.sparkSession):
        return skew_join(rows, aggregate_fn(details), key, how)
    key_hash = F.xxhash64(F.col(key).cast("string"))
    is_hot_key = _salt_bucket_count(rows.select(key_hash.alias("_hash"))) > 1

    def filter_by_hash(df: DataFrame, condition: Column) -> DataFrame:
        return df.withColumn("_hash", key_hash).filter(condition).drop("_hash")

    unskewed = filter_by_hash(rows, ~is_hot_key).join(
        aggregate_fn(filter_by_hash(details, ~is_hot_key)).hint("merge"), key, how
    )
    tasks = get_parallelism(rows.sparkSession)
    return unskewed.unionByName(
        skew_join(
            filter_by_hash(rows, is_hot_key),
            aggregate_fn(filter_by_hash(details, is_hot_key)),
            key,
            how,
            tasks=tasks,
        )
    )


def salted(
    rows: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Run a shuffle join that salts the hot keys of ``rows`` and replicates their ``facts`` to every salt bucket."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would repeat the copied facts.")
    # Cast to string so that an int key on one side hashes the same as a bigint key on the other.
    key_hash = F.xxhash64(*(F.col(key).cast("string") for key in keys))
    num_buckets = _salt_bucket_count(rows.select(key_hash.alias("_hash")))
    # The salt does not depend on row order, so a retried task assigns the same buckets. The
    # partition id spreads exact duplicate rows across buckets.
    atomic_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, AtomicType)
    ]
    salt = F.xxhash64(F.spark_partition_id(), *atomic_columns)

    bucket = F.when(num_buckets > 1, F.pmod(salt, num_buckets)).otherwise(0).cast("int")
    salted_rows = (
        rows.withColumn("_hash", key_hash).withColumn("_slice", bucket).drop("_hash")
    )
    all_buckets = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    replicated_facts = (
        facts.withColumn("_hash", key_hash)
        .withColumn("_slice", all_buckets)
        .drop("_hash")
    )
    if tasks is not None:
        salted_rows, replicated_facts = (
            df.repartition(tasks, *keys, "_slice")
            for df in (salted_rows, replicated_facts)
        )
    # Force a sort-merge join; otherwise Spark might underestimate the size and broadcast anyway.
    return salted_rows.join(
        replicated_facts.hint("merge"), [*keys, "_slice"], how
    ).drop("_slice")


def repartition_for_parallelism(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``rows`` across the whole cluster, for small inputs with expensive per-row work."""
    # Partition by a hash, because Spark would skip repartitioning by the keys after an aggregation on them.
    return rows.repartition(get_parallelism(rows.sparkSession), F.xxhash64(*keys))


def _salt_bucket_count(hashes: DataFrame) -> Column:
    """Count rows per key ``_hash`` and return an expression for each key's number of salt buckets."""
    hot_keys = hashes.groupBy("_hash").count().filter(F.col("count") > SLICE_ROWS)
    salting_limit = SPLIT_KEYS_PER_TASK * get_parallelism(hashes.sparkSession)
    hashes_by_bucket_count = defaultdict(list)
    # Round bucket counts up to powers of two so that the CASE expression needs only a few IN lists.
    for key_hash, row_count in (
        hot_keys.orderBy(F.desc("count")).limit(salting_limit).collect()
    ):
        hashes_by_bucket_count[
            min(1 << (row_count // SLICE_ROWS).bit_length(), salting_limit)
        ].append(f"{key_hash}L")
    cases = [
        f"WHEN _hash IN ({', '.join(literals)}) THEN {num_buckets}"
        for num_buckets, literals in hashes_by_bucket_count.items()
    ]
    return F.expr(f"CASE {' '.join(cases)} ELSE 1 END") if cases else F.lit(1)


def _estimate_row_bytes(rows: DataFrame) -> Column:
    size_bytes = F.lit(8 * (len(rows.columns) + 1)).cast("bigint")
    for field in rows.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif not isinstance(field.dataType, AtomicType):
            size_bytes += F.coalesce(F.octet_length(F.to_json(field.name)), F.lit(0))
    return size_bytes
