"""Nearest-neighbour search over sets in near-linear time.

Similar sets tend to share MinHash values, so sorting by a few of those values places them close
together (Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002). Each set is
compared with its neighbours in several such sort orders. Unlike bucketing, sorting does not suffer
from skew when many sets are alike. Similarity scores are exact, but some pairs may be missed.

Exact mode finds every pair using prefix filtering: two sufficiently similar sets must share an item that is
among the rarest of each (Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search", 2007), so only
those pairs are compared. Its cost grows with the number of candidates, which is quadratic when many sets are alike.
"""

import math
import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.operators.joins import skew_join, repartition_for_parallelism
from cardlake.operators.ranking import add_global_row_number
from cardlake.scratch import checkpoint, checkpoint_with_metric

_HASHES, _HASHES_PER_ORDER = 64, 8

# In larger inputs, more sets sort between two similar ones, so more sort orders are needed to maintain recall.
_ORDERS_PER_DOUBLING = 2

# Lookahead distance within a sort order, and the number of positions per window partition.
_REACH, _BLOCK = 8, 8192

# Rows sorted and compared per task. Larger inputs use more tasks rather than more memory per task.
TASK_PLACES = 12 * _BLOCK


def find_most_similar(
    sets: DataFrame, threshold: float, limit: int, exact: bool = False
) -> DataFrame:
    """Return up to ``limit`` nearest neighbours per ``key``, as (key, other, hit_no, similarity).

    ``items`` must be an array of distinct integers. Only pairs with Jaccard similarity >= ``threshold`` are returned.
    """
    if exact:
        similar_pairs = _filter_similar_pairs(
            _rare_item_candidates(sets, threshold), threshold
        )
    else:
        pairs, num_partitions = _sorted_neighbour_pairs(sets)
        # Take the top k per block before the shuffle: a pair outside a block's top k cannot be in the global top k.
        similar_pairs = _top_neighbours(
            _filter_similar_pairs(pairs, threshold, "block"), limit, "block"
        ).repartition(num_partitions, "key")
    return _top_neighbours(similar_pairs, limit).distinct()


def _filter_similar_pairs(
    pairs: DataFrame, threshold: float, *passthrough_cols: str
) -> DataFrame:
    """Keep the pairs with similarity >= ``threshold`` and emit each in both directions."""
    with_overlap = pairs.withColumn(
        "shared", F.array_size(F.array_intersect("items", "other_items"))
    )
    similarity = F.col("shared") / (
        F.array_size("items") + F.array_size("other_items") - F.col("shared")
    )
    symmetric_pairs = F.array(
        F.struct("key", "other"),
        F.struct(F.col("other").alias("key"), F.col("key").alias("other")),
    )
    is_similar = (F.col("similarity") >= threshold) & (F.col("key") != F.col("other"))
    scored = with_overlap.withColumn("similarity", similarity)
    return scored.select(
        *passthrough_cols, F.inline(F.when(is_similar, symmetric_pairs)), "similarity"
    )


def _top_neighbours(
    similar_pairs: DataFrame, limit: int, *partition_cols: str
) -> DataFrame:
    # Use dense_rank so that duplicate pairs from different sort orders count only once towards the limit.
    hit_rank = F.dense_rank().over(
        Window.partitionBy(*partition_cols, "key").orderBy(
            F.desc("similarity"), "other"
        )
    )
    return similar_pairs.select(
        "key", "other", hit_rank.alias("hit_no"), "similarity"
    ).filter(F.col("hit_no") <= limit)


def _sorted_neighbour_pairs(sets: DataFrame) -> tuple[DataFrame, int]:
    """Return sorted-neighbourhood candidate pairs, partitioned by ``block``, and the number of partitions."""
    signature = F.transform(
        F.sequence(F.lit(0), F.lit(_HASHES - 1)),
        lambda seed: F.array_min(F.transform("items", lambda item: F.hash(item, seed))),
    )
    with_signature, set_count = checkpoint_with_metric(
        repartition_for_parallelism(sets, "key").withColumn("minima", signature),
        F.count("*"),
    )
    order_count = math.ceil(_ORDERS_PER_DOUBLING * math.log2(set_count + 2))
    num_partitions = max(
        sets.sparkSession.sparkContext.defaultParallelism,
        math.ceil(set_count * order_count / TASK_PLACES),
    )
    numbered = add_global_row_number(
        _minhash_sort_keys(with_signature, order_count),
        ["order", "sort_key", "key"],
        "place",
        num_partitions,
    )
    # Copy each block's first rows into the previous block so that pairs across block boundaries are not missed.
    block_ids = F.expr(
        f"explode(sequence(greatest(place - {_REACH}, 0) div {_BLOCK}, place div {_BLOCK}))"
    )
    with_block = numbered.select("key", "place", block_ids.alias("block"))
    with_items = skew_join(
        with_block, with_signature.select("key", "items"), "key", tasks=num_partitions
    ).repartition(num_partitions, "block")

    block_window = Window.partitionBy("block").orderBy("place")
    lookahead = F.array(
        [
            F.lead(F.struct("key", "items"), offset).over(block_window)
            for offset in range(1, _REACH + 1)
        ]
    )
    neighbours = F.inline("ahead").alias("other", "other_items")
    return (
        with_items.withColumn("ahead", lookahead).select(
            "block", "key", "items", neighbours
        ),
        num_partitions,
    )


def _rare_item_candidates(sets: DataFrame, threshold: float) -> DataFrame:
    sets = checkpoint(sets.select("key", "items"))
    items = sets.select(
        "key", F.size("items").alias("size"), F.explode("items").alias("item")
    )
    frequency_rank = F.row_number().over(
        Window.partitionBy("key").orderBy("count", "item")
    )
    ranked = skew_join(items, items.groupBy("item").count(), "item").withColumn(
        "rank", frequency_rank
    )
    min_overlap = F.ceil(F.round(threshold * F.col("size"), 6))
    prefix_items = checkpoint(
        ranked.filter(F.col("rank") <= F.col("size") - min_overlap + 1).select(
            "key", "item"
        )
    )
    prefix_matches = skew_join(
        repartition_for_parallelism(prefix_items, "key"),
        prefix_items.toDF("other", "item"),
        "item",
    )
    candidates = prefix_matches.filter("key < other").drop("item").distinct()
    return skew_join(
        skew_join(checkpoint(candidates), sets, "key"),
        sets.toDF("other", "other_items"),
        "other",
    )


def _minhash_sort_keys(signed: DataFrame, order_count: int) -> DataFrame:
    """Return one row per set and sort order, with that order's MinHash values as ``sort_key``."""
    rng = random.Random(0)
    hash_indices = [
        rng.sample(range(_HASHES), _HASHES_PER_ORDER) for _ in range(order_count)
    ]
    hash_indices_expr = F.from_json(F.lit(str(hash_indices)), "array<array<int>>")
    per_order = signed.select(
        "key", "minima", F.posexplode(hash_indices_expr).alias("order", "chosen")
    )
    sort_key = F.array(
        [F.col("minima")[F.col("chosen")[index]] for index in range(_HASHES_PER_ORDER)]
    )
    return per_order.select("key", "order", sort_key.alias("sort_key"))
