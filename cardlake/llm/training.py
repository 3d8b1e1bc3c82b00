"""Distributed model training on a bounded sample of labelled documents."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.expressions import valid_utf8_text
from cardlake.llm.frames import stored
from cardlake.operators.joins import repartition_for_parallelism
from cardlake.session import get_parallelism

# Target number of training examples per shard.
EXAMPLES_PER_SHARD = 500

# Updates are quantized to multiples of this step so that their mean does not depend on summation order.
_QUANTIZATION_STEP = 2.0**-24


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``(text, label)`` for a deterministic sample of at most ``max_examples`` documents.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1); rows with a null are dropped. The ids are sampled first and
    broadcast, so ``docs`` is scanned without a shuffle. Texts are deduplicated, and conflicting labels resolve to 1.
    """
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = docs.select("doc_id", valid_utf8_text().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    sampled_docs = stored(
        texts.groupBy("doc_id", "label").agg(F.min("text").alias("text")), "drawn-texts"
    )
    # Deduplicate by hash to avoid shuffling the texts. The limit gives the planner a bound on the number of hashes.
    hashed = (
        sampled_docs.select(F.xxhash64("text").alias("hash"), "doc_id", "label")
        .orderBy("hash")
        .limit(max_examples)
    )
    deduplicated_ids = hashed.groupBy("hash").agg(
        F.min("doc_id").alias("doc_id"), F.max("label").alias("label")
    )
    examples = (
        sampled_docs.drop("label")
        .join(F.broadcast(deduplicated_ids), "doc_id")
        .select("text", "label")
    )
    return stored(repartition_for_parallelism(examples, "text"), "examples")


def sample_by_hash(examples: DataFrame, max_examples: int) -> DataFrame:
    """Return the ``max_examples`` distinct rows of ``examples`` with the lowest hashes."""
    hashed = examples.withColumn("_draw", F.xxhash64(*examples.columns))
    sampled_hashes = (
        hashed.select("_draw").distinct().orderBy("_draw").limit(max_examples)
    )
    return stored(
        hashed.join(F.broadcast(sampled_hashes), "_draw").drop("_draw").distinct(),
        "examples",
    )


def fit_by_parameter_mixing(
    examples: DataFrame,
    parameters: np.ndarray,
    update_fn: Callable[[np.ndarray, pa.Table], np.ndarray],
    epochs: int,
) -> np.ndarray:
    """Train by iterative parameter mixing (McDonald, Hall and Mann, 2010).

    ``examples`` must have a ``text`` column. In each epoch, ``update_fn`` computes a parameter delta for every
    shard. Each parameter's delta is averaged over only the shards that changed it, so words that occur in few
    shards are learned as fast as common ones. Only the parameter updates are collected to the driver.
    """
    num_shards = math.ceil(examples.count() / EXAMPLES_PER_SHARD)
    if not num_shards:
        return parameters
    sharded = examples.withColumn(
        "shard", F.pmod(F.xxhash64("text"), F.lit(num_shards))
    )
    by_shard = sharded.repartition(
        min(num_shards, get_parallelism(examples.sparkSession)), "shard"
    ).groupBy("shard")
    for _ in range(epochs):
        deltas = by_shard.applyInArrow(
            _make_shard_updater(parameters, update_fn), "index int, units bigint"
        )
        mean_deltas = (
            deltas.groupBy("index")
            .agg((F.sum("units") / F.count("*")).alias("units"))
            .toArrow()
        )
        parameters = parameters.copy()
        parameters[mean_deltas["index"].to_numpy()] += (
            mean_deltas["units"].to_numpy() * _QUANTIZATION_STEP
        )
    return parameters


def sigmoid(scores: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * scores)


def _make_shard_updater(
    parameters: np.ndarray, update_fn: Callable[[np.ndarray, pa.Table], np.ndarray]
):
    def compute_shard_update(shard: pa.Table) -> pa.Table:
        delta = update_fn(parameters, shard.sort_by("text"))
        indices = np.flatnonzero(delta)
        return pa.table(
            {
                "index": indices.astype(np.int32),
                "units": np.rint(delta[indices] / _QUANTIZATION_STEP).astype(np.int64),
            }
        )

    return compute_shard_update
