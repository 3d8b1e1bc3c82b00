"""Shard assignment that minimises data movement as the shard count grows.

Jump consistent hashing (Lamping and Veach, 2014) computes a key's shard from only the key and the shard
count, without a hash ring or lookup table. Scaling from n to n + 1 shards moves 1 / (n + 1) of the rows,
all of them into the new shard.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.frames import (
    hash_range_bucket,
    add_group_row_number,
    pack_rows,
    row_hash,
    add_running_total,
    stored,
)

# The multiplier of the paper's 64-bit linear congruential generator.
_LCG_MULTIPLIER = np.uint64(2862933555777941757)


def jump_shard(key: Column, num_shards: int) -> Column:
    """Return the zero-based shard of ``key``. Keys are hashed as strings, so 7 and "7" match; null is a valid key."""
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")

    def compute_shard_ids(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), num_shards))

    # Make the result non-nullable: joining on a nullable column adds a filter that would evaluate the UDF twice.
    return F.coalesce(
        F.arrow_udf(compute_shard_ids, "int")(F.xxhash64(key.cast("string"))), F.lit(0)
    )


def assign_shards(
    docs: DataFrame, num_shards: int, key: str = "doc_id", order: str | None = None
) -> DataFrame:
    """Add ``shard``, derived from the ``key`` column, and ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by a hash of ``doc_id``, which shuffles each shard deterministically and spreads a skewed
    key across many tasks. If ``order`` is given, slots are sorted by that column first, with nulls first.
    Text content is not inspected. Every row gets its own slot, including duplicates and rows with nulls.
    Empty input returns no rows.
    """
    packed_rows = pack_rows(
        docs.drop(*{"shard", "slot"} - {key, order}),
        shard=jump_shard(F.col(key), num_shards),
    )
    return _with_slot(packed_rows, order).select("row.*", "shard", "slot")


def assign_shards_with_growth(
    entries: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Like `assign_shards`, but also add ``grown_shard``, the row's shard after scaling to ``new_num_shards``.

    Both assignments are computed in one pass and materialised, so ``entries`` should hold metadata without the text.
    """
    shard, grown_shard = (
        jump_shard(F.col(key), count) for count in (num_shards, new_num_shards)
    )
    added_columns = ["shard", "slot", "grown_shard"]
    sharded = stored(
        pack_rows(
            entries.drop(*set(added_columns) - {key}),
            shard=shard,
            grown_shard=grown_shard,
        ),
        "shards",
    )
    return _with_slot(sharded, None).select("row.*", *added_columns)


def rows_to_move(
    docs: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows whose ``shard`` differs from their ``new_shard`` after resharding."""
    assignments = docs.withColumns(
        {
            "shard": jump_shard(F.col(key), num_shards),
            "new_shard": jump_shard(F.col(key), new_num_shards),
        }
    )
    return assignments.filter(F.col("shard") != F.col("new_shard"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write `assign_shards` output to the new directory ``path``, partitioned as ``shard=<n>/`` and sorted by slot."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Map unsigned 64-bit keys to shards, advancing each key until its next jump would pass the last shard."""
    rng_state = keys.copy()
    shard_ids = np.zeros(len(keys), np.int32)
    active = np.arange(len(keys))
    while len(active):
        rng_state[active] = rng_state[active] * _LCG_MULTIPLIER + np.uint64(1)
        next_shard = (shard_ids[active] + 1.0) * (
            2.0**31 / ((rng_state[active] >> np.uint64(33)) + 1.0)
        )
        active = active[next_shard < num_shards]
        next_shard = next_shard[next_shard < num_shards]
        shard_ids[active] = next_shard
    return shard_ids


def _with_slot(packed_rows: DataFrame, order: str | None) -> DataFrame:
    """Add ``slot`` to `pack_rows` output that already has a ``shard`` column."""
    hashed_rows = packed_rows.withColumn(
        "draw", F.xxhash64(F.lit("slot"), F.col("row.doc_id").cast("string"))
    )
    sort_keys = ["draw", row_hash(packed_rows)]
    if order is None:
        return add_running_total(
            hashed_rows,
            "shard",
            hash_range_bucket(packed_rows.sparkSession, F.col("draw")),
            sort_keys,
            F.lit(1),
            "slot",
        )
    return add_group_row_number(
        hashed_rows, "shard", [F.col("row")[order], *sort_keys], "slot"
    )
