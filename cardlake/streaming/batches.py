"""Exactly-once micro-batch writes to versioned tables.

Each table version records the ID of the last batch applied. After a restart, Spark replays the
unfinished batch, and tables that have already committed it skip the write.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardlake.storage.versioned import Partition, VersionedTable

Trigger = Mapping[str, str | bool] | None

# Writes one micro-batch, given its DataFrame and batch ID.
BatchHandler = Callable[[DataFrame, int], object]

# Reduces existing or incoming rows with the table's schema to one row per key.
Combiner = Callable[[DataFrame], DataFrame]

# A daily partition of seen keys is compacted once it spans more than this many directories.
_MOST_KEY_FOLDERS = 32


def start(
    stream: DataFrame,
    table: VersionedTable,
    handler: BatchHandler,
    trigger: Trigger = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``handler`` on each micro-batch. The checkpoint is stored under ``table`` to keep their batch IDs in sync."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # This only affects the query's cloned session. Without the setting, a small cached batch keeps
        # all shuffle partitions and writes one tiny file for each.
        batch_df.sparkSession.conf.set(
            "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"
        )
        handler(batch_df, batch_id)

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{table.root}/_stream"
    )
    return (
        writer.outputMode(output_mode)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def start_deduplicated(
    stream: DataFrame,
    keys: list[str],
    time: str,
    table: VersionedTable,
    handler: BatchHandler,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Like `start`, but deduplicate on ``keys`` across batches, no matter how late a duplicate arrives.

    Duplicates are exact copies, so they share the same event ``time``. Seen keys are therefore partitioned
    by day, and each batch is checked only against the days it contains. Spark's streaming ``dropDuplicates``
    would keep every key in state indefinitely and shuffle all copies of a row to a single task.
    """
    schema = f"{stream.select(keys).schema.toDDL()}, key_day date"
    seen_keys = VersionedTable(table.spark, f"{table.root}/_seen", schema, "key_day")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Keys are committed last, so a batch replayed before that commit yields the same new rows.
        if is_batch_applied(seen_keys, batch_id):
            return
        with held(
            batch_df.dropDuplicates(keys).withColumn("key_day", F.to_date(time))
        ) as deduped_df:
            days = seen_keys.partitions_of(deduped_df)
            with held(
                seen_keys.read(days).join(deduped_df.select(keys), keys, "left_semi")
            ) as duplicate_keys_df:
                new_df = deduped_df.join(duplicate_keys_df, keys, "left_anti")
                handler(new_df.drop("key_day"), batch_id)
                append(seen_keys, batch_id, new_df.select(*keys, "key_day"))
        seen_keys.consolidate(days, _MOST_KEY_FOLDERS)
        seen_keys.discard_own_unused()

    return start(stream, table, process_batch, trigger)


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the context. Spark recomputes them if an executor is lost."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def is_batch_applied(table: VersionedTable, batch_id: int) -> bool:
    """Return whether this batch has already been committed to ``table``."""
    return table.version().notes.get("batch", -1) >= batch_id


def append(table: VersionedTable, batch_id: int, rows: DataFrame) -> None:
    """Idempotently append a batch to ``table``."""
    if not is_batch_applied(table, batch_id):
        # Each manifest lists every directory, so retaining them all would take space quadratic in the batch count.
        table.discard_own_unused()
        table.append(rows, {"batch": batch_id})


def replace(
    table: VersionedTable, batch_id: int, rows: DataFrame, partitions: list[Partition]
) -> None:
    """Idempotently overwrite the given partitions of ``table`` with ``rows``."""
    if not is_batch_applied(table, batch_id):
        # Files replaced by the previous batch were retained until now for in-flight readers.
        table.discard_own_unused()
        table.replace(
            rows.hint("rebalance", table.partition), partitions, {"batch": batch_id}
        )


def merge(
    table: VersionedTable, batch_id: int, rows: DataFrame, combine: Combiner
) -> list[Partition]:
    """Merge a batch into ``table`` using ``combine``, and return the affected partitions."""
    with held(combine(rows)) as updates_df:
        affected_partitions = table.partitions_of(updates_df)
        replace(
            table,
            batch_id,
            combine(table.read(affected_partitions).unionByName(updates_df)),
            affected_partitions,
        )
    return affected_partitions
