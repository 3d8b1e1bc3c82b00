"""Mix data sources to target weights, interleaving them evenly across the output.

The mix is a sequence of fixed-size slots. Slot i maps to the point i * phi modulo 1, where phi is the golden
ratio, and is assigned to the source whose cumulative weight interval contains that point. This is a
low-discrepancy sequence, so any contiguous range of slots matches the weights to within a few slots.

Each source is a stream of documents, reshuffled every epoch and split into slot-sized blocks. The n-th slot
of a source receives its n-th block. The stream ends exactly at the source's target word count: the last block
is truncated, surplus slots stay empty, and any missing slots are appended to the mix. Only document keys and
sizes are shuffled, never the text.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.expressions import WHITE_SPACE, text_or_empty
from cardlake.llm.frames import (
    join_selected_rows,
    hash_range_bucket,
    add_running_total,
    stored,
)
from cardlake.operators.ranking import explode_range
from cardlake.session import get_parallelism

Source = str | None

# Weights are configuration, held in memory and broadcast. A column of higher cardinality is not a usable source key.
MAX_SOURCES = 100_000

BLOCK_WORDS = 2048

# 2^64 divided by the golden ratio. Integer multiples wrap around exactly, whereas floats would lose precision.
_GOLDEN_RATIO_INCREMENT = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MixPlan:
    """The schedule and per-document statistics of a mix.

    ``pieces`` is the schedule: starting at ``position``, ``slot`` holds ``n_words`` words of ``doc_id``, beginning
    at ``first_word``, for ``epoch``. ``documents`` has ``doc_id``, ``source``, ``size``, ``source_size``, the
    source's ``target`` and the number of words ``taken``, including repeats. Both have the join key ``document``.
    """

    pieces: DataFrame
    documents: DataFrame
    block_words: int


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float] | Sequence[float],
    corpus_fraction: float = 1.0,
    max_epochs: int = 3,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``corpus_fraction`` times the word count of ``docs``, split across ``source`` by ``weights``.

    Sources missing from a mapping have zero weight. A sequence is assigned cyclically to the sources in code point
    order, nulls last. Each source is capped at ``max_epochs`` epochs, and its shortfall is redistributed to the
    others. Every source gets its target rounded to whole words, even if that is far smaller than a block.

    Null or empty texts have size 0 and are never selected, and long texts span multiple slots. Null sources and
    ids are treated as ordinary values. Rows are deduplicated on id, text and source. Empty input produces an
    empty mix. The result is deterministic.
    """
    doc_sizes = stored(
        docs.select(_key().alias("document"), _word_count().alias("size")).distinct(),
        "sizes",
    )
    source_sizes = _collect_source_sizes(doc_sizes)
    source_weights = (
        weights
        if isinstance(weights, Mapping)
        else dict(zip(source_sizes, cycle(weights)))
    )
    targets = compute_capped_targets(
        source_sizes, source_weights, corpus_fraction, max_epochs
    )
    doc_targets = _with_source_targets(doc_sizes, source_sizes, targets)

    epochs = F.explode(F.expr("sequence(0, int((quota - 1) div source_size))"))
    doc_epochs = doc_targets.filter(
        (F.col("size") > 0) & (F.col("quota") > 0)
    ).withColumn("epoch", epochs)
    pieces = _schedule_pieces(doc_epochs, targets, block_words, seed)
    words_taken = pieces.groupBy("document").agg(F.sum("n_words").alias("taken"))
    return MixPlan(
        pieces.select(
            "slot",
            "position",
            "source",
            "doc_id",
            "epoch",
            "first_word",
            "n_words",
            "document",
        ),
        doc_targets.join(words_taken, "document", "left").select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            F.zeroifnull("taken").alias("taken"),
            "document",
        ),
        block_words,
    )


def select_mixed_documents(docs: DataFrame, mix: MixPlan) -> DataFrame:
    """Return each row of ``docs`` once per occurrence in ``mix``. Use `reading_order` to order the result.

    Each source's last document may be truncated. That copy is included if at least half of it is scheduled.
    """
    copies = F.round(F.col("taken") / F.col("size")).cast("int").alias("copies")
    copy_counts = mix.documents.filter(F.col("taken") > 0).select("document", copies)
    return join_selected_rows(docs, _key(), copy_counts).select(
        F.inline(F.array_repeat("row", "copies"))
    )


def reading_order(
    mixed_docs: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0
) -> DataFrame:
    """Return ``document``, ``doc_id``, ``epoch`` and ``mix_offset`` for each row of `select_mixed_documents`.

    The text is not included. The offset is the number of words scheduled before the row. The schedule needs no extra
    column in the mixed table: its rows form the source streams, the n-th copy of a document belongs to epoch n, and
    the seed determines the order. Sources are therefore interleaved by weight, and repeats are an epoch apart.

    A row with no words counts as one word so that every row gets an offset. Empty input produces no rows.
    """
    copy_counts = mixed_docs.groupBy(
        _key().alias("document"), F.greatest(_word_count(), F.lit(1)).alias("size")
    ).count()
    epoch = (F.col("copy") - 1).cast("int").alias("epoch")
    doc_epochs = stored(
        explode_range(copy_counts, "count", "copy").select("document", "size", epoch),
        "readings",
    )
    source_sizes = _collect_source_sizes(doc_epochs)
    first_pieces = _schedule_pieces(
        _with_source_targets(doc_epochs, source_sizes, source_sizes),
        source_sizes,
        block_words,
        seed,
    ).filter(F.col("first_word") == 0)
    offset = (F.col("slot") * block_words + F.col("position")).alias("mix_offset")
    return stored(
        first_pieces.select("document", "doc_id", "epoch", offset), "reading-order"
    )


def join_document_rows(order_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each row of a `reading_order` to its row in ``docs``, appending the non-key columns of ``order_df``."""
    extra_columns = order_df.drop("document", "doc_id").columns
    return join_selected_rows(docs.drop(*extra_columns), _key(), order_df).select(
        "row.*", *extra_columns
    )


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    corpus_fraction: float,
    max_epochs: int,
) -> dict[Source, float]:
    """Allocate ``corpus_fraction`` of the total size by weight, capping each source at ``max_epochs`` times its size."""
    if min([corpus_fraction, *weights.values()]) < 0 or max_epochs < 1:
        raise ValueError(
            "Weights and share must not be negative, and there must be at least one epoch."
        )
    positive_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    words_left = Fraction(corpus_fraction) * sum(sizes.values())
    weight_left = sum(positive_weights.values())
    targets = dict.fromkeys(sizes, 0.0)
    # Process sources in the order they hit their cap, so each target includes all earlier redistribution.
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        target = min(
            max_epochs * sizes[source],
            words_left * positive_weights[source] / weight_left,
        )
        words_left = words_left - target
        weight_left = weight_left - positive_weights[source]
        targets[source] = float(target)
    return targets


def build_source_schedule(
    spark: SparkSession, weights: Sequence[float], n_slots: int
) -> DataFrame:
    """Assign each ``slot`` a ``source_number`` (an index into ``weights``) and its ``rank`` within that source."""
    cumulative = np.cumsum(weights)

    def assign_source(slot: pa.Array) -> pa.Array:
        point = (
            (slot.to_numpy().view(np.uint64) + np.uint64(1)) * _GOLDEN_RATIO_INCREMENT
            >> np.uint64(11)
        ) / 2.0**53
        return pa.array(
            np.searchsorted(cumulative / cumulative[-1], point, side="right"),
            pa.int32(),
        )

    slot_sources = (
        spark.range(n_slots)
        .toDF("slot")
        .withColumn("source_number", F.arrow_udf(assign_source, "int")("slot"))
    )
    bucket = F.floor(F.col("slot") / (n_slots // (4 * get_parallelism(spark)) + 1))
    return add_running_total(
        stored(slot_sources, "slots"),
        "source_number",
        bucket,
        ["slot"],
        F.lit(1),
        "rank",
    )


def _word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(f"[^{WHITE_SPACE}]+")).cast("bigint")


def _key() -> Column:
    return F.struct(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.col("source").cast("string").alias("source"),
    )


def _collect_source_sizes(doc_sizes: DataFrame) -> dict[Source, int]:
    totals = doc_sizes.groupBy("document.source").agg(F.sum("size"))
    rows = totals.orderBy(F.asc_nulls_last("source")).limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"There are more than {MAX_SOURCES} sources. Group them before mixing."
        )
    return dict(rows)


def _with_source_targets(
    doc_sizes: DataFrame,
    source_sizes: Mapping[Source, int],
    targets: Mapping[Source, float],
) -> DataFrame:
    columns = {
        "source": pa.array(source_sizes.keys(), pa.string()),
        "source_number": pa.array(range(len(source_sizes)), pa.int32()),
        "source_size": pa.array(source_sizes.values(), pa.int64()),
        "target": pa.array(targets.values(), pa.float64()),
        "quota": pa.array(map(round, targets.values()), pa.int64()),
    }
    sources = F.broadcast(
        doc_sizes.sparkSession.createDataFrame(pa.table(columns)).limit(
            len(source_sizes)
        )
    )
    joined = doc_sizes.join(
        sources, F.col("document.source").eqNullSafe(F.col("source"))
    )
    return joined.withColumn("doc_id", F.col("document.doc_id"))


def _schedule_pieces(
    doc_epochs: DataFrame, targets: Mapping[Source, float], block_words: int, seed: int
) -> DataFrame:
    """Shuffle each source per epoch, split it into blocks and assign slots. Return one row per document piece."""
    randomized = doc_epochs.withColumn(
        "draw", F.xxhash64(F.lit(seed), "epoch", "document")
    )
    bucket = F.struct(
        "epoch",
        hash_range_bucket(doc_epochs.sparkSession, F.col("draw")).alias("draws"),
    )
    with_offsets = add_running_total(
        randomized,
        "source_number",
        bucket,
        ["draw", "document"],
        F.col("size"),
        "offset",
    )
    within_quota = with_offsets.withColumn(
        "stop", F.least(F.col("offset") + F.col("size"), "quota")
    ).filter("offset < stop")

    ranks = F.expr(f"sequence(offset div {block_words}, (stop - 1) div {block_words})")
    start = F.greatest("offset", F.col("rank") * block_words)
    end = F.least("stop", (F.col("rank") + 1) * block_words)
    pieces = within_quota.withColumn("rank", F.explode(ranks)).withColumns(
        {
            "position": start % block_words,
            "first_word": start - F.col("offset"),
            "n_words": end - start,
        }
    )
    block_counts = [
        (round(target) + block_words - 1) // block_words for target in targets.values()
    ]
    return pieces.join(
        _assign_slots(doc_epochs.sparkSession, block_counts), ["source_number", "rank"]
    )


def _assign_slots(spark: SparkSession, block_counts: list[int]) -> DataFrame:
    """Assign blocks to slots with `build_source_schedule`, appending a slot for each block left unassigned."""
    schedule = build_source_schedule(spark, block_counts, sum(block_counts)).select(
        "source_number", "rank", "slot"
    )
    slot_counts = dict(schedule.groupBy("source_number").count().collect())
    missing_ranks = (
        range(slot_counts.get(source_number, 0), n_blocks)
        for source_number, n_blocks in enumerate(block_counts)
    )
    unassigned = [
        (source_number, rank)
        for source_number, ranks in enumerate(missing_ranks)
        for rank in ranks
    ]
    if not unassigned:
        return schedule
    extra_slots = [
        *zip(*unassigned),
        range(sum(block_counts), sum(block_counts) + len(unassigned)),
    ]
    return schedule.union(
        spark.createDataFrame(pa.table(list(map(list, extra_slots)), schedule.columns))
    )
