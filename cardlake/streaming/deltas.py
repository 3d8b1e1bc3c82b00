"""Keyed merge-on-read tables that append streaming updates to keep write amplification low."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from cardlake.storage.versioned import Partition, VersionedTable, label_of
from cardlake.streaming import batches

# A delta is compacted with all later deltas once they total this many times its size in bytes.
COMPACTION_RATIO = 3


class DeltaTable(VersionedTable):
    """A merge-on-read table that stores one *delta* per batch and reduces them to the current rows with ``combine``.

    ``combine`` must return the same result whether its input is raw or partially combined. ``finalize`` optionally
    transforms the combined rows for readers. Small deltas are compacted into progressively larger ones, so both the
    delta count and the number of rewrites per row grow only logarithmically with table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        combine: batches.Combiner,
        finalize: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        super().__init__(spark, root, schema)
        self._combine, self._present = combine, finalize

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        return self._present(self._combine(super().read(partitions)))

    def deltas(self) -> DataFrame:
        """Read the stored deltas without merging them, including superseded rows."""
        return super().read()

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Idempotently append a batch as a new delta, then compact if needed."""
        if not batches.is_batch_applied(self, batch_id):
            batches.append(self, batch_id, self._combine(batch_df))
            self._fold()

    def _fold(self) -> None:
        base = self.version()
        deltas = base.folders[label_of(None)]
        if len(deltas) <= COMPACTION_RATIO:
            return
        sizes = [self._folder.extent(delta)[1] for delta in deltas]
        start = next(
            (
                i
                for i, size in enumerate(sizes[:-1])
                if COMPACTION_RATIO * size <= sum(sizes[i + 1 :])
            ),
            None,
        )
        if start is not None:
            [compacted] = self._write(
                self._combine(self._load(self._paths(None)[start:]))
            ).values()
            self._commit(base, {label_of(None): deltas[:start] + compacted}, None)
