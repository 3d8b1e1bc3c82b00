"""Line-level deduplication: remove boilerplate shared by many documents, such as menus, footers and license notices.

Only line hashes and positions are sorted. The result is one run-length encoded bitmap of kept lines per
document, which is much smaller than the text and can be stored instead of it. Every step runs in the JVM.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.expressions import (
    WHITE_SPACE,
    ascii_lower,
    bind_once,
    document_key,
    expand_runs,
    runs,
    text_or_empty,
)
from cardlake.llm.frames import pack_rows, stored
from cardlake.operators.joins import skew_join

# Identify each line by two 64-bit hashes, since a single hash would collide on a large corpus.
_HASH_COLUMNS = ["high", "low"]


def build_keep_bitmaps(
    docs: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """Return one row per ``document`` with ``n_lines``, ``n_dropped`` and the ``(start, length)`` runs to ``keep``.

    Lines are compared after trimming whitespace and lowercasing ASCII letters. A normalized line with at least
    ``min_length`` code points that occurs in at least ``min_documents`` documents is dropped everywhere. With
    ``keep_first``, its first occurrence by document id and position is kept.

    A null or empty text counts as one empty line. Rows with the same id and text count as one document. Null ids
    are valid and sort first. Each text is split in a single task, however long it is. Empty input returns no rows.
    """
    lines = stored(_hash_lines(docs, min_length), "line-hashes")
    line_stats = (
        _first_occurrences(lines)
        .groupBy(*_HASH_COLUMNS)
        .agg(F.count("*").alias("documents"), _first_occurrence_position(keep_first))
    )
    flagged = skew_join(
        lines,
        line_stats.filter(F.col("documents") >= min_documents),
        _HASH_COLUMNS,
        "left",
    )
    is_kept = F.col("documents").isNull() | (
        F.col("spared") == F.struct("document", "position")
    )
    per_doc = flagged.groupBy("document").agg(
        (F.max("position") + 1).cast("bigint").alias("n_lines"),
        F.collect_set(F.when(is_kept, F.col("position"))).alias("kept"),
    )
    n_dropped = F.col("n_lines") - F.size("kept")
    return per_doc.select(
        "document",
        "n_lines",
        n_dropped.alias("n_dropped"),
        runs(F.col("kept")).alias("keep"),
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Remove the dropped lines from ``text`` and add ``n_lines``, ``n_dropped`` and ``keep``.

    All rows are preserved. A text with no dropped lines is unchanged, even if null. A text with every line
    dropped becomes the empty string.
    """
    bitmap_cols = ["n_lines", "n_dropped", "keep"]
    joined = pack_rows(docs.drop(*bitmap_cols), document=document_key()).join(
        bitmaps, "document", "left"
    )
    unpacked = joined.select("row.*", *bitmap_cols)
    kept_lines = bind_once(
        _split_lines(),
        lambda lines: F.transform(expand_runs(F.col("keep")), lambda i: lines[i]),
    )
    return unpacked.withColumn(
        "text",
        F.when(F.col("n_dropped") > 0, F.array_join(kept_lines, "\n")).otherwise(
            F.col("text")
        ),
    )


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return each line's document, position and hashes. Lines shorter than ``min_length`` get null hashes."""
    keyed = docs.select(document_key().alias("document"), "text")
    lines = keyed.select(
        "document", F.posexplode(_split_lines()).alias("position", "line")
    )
    trimmed = lines.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE)))
    normalized = trimmed.withColumn("line", ascii_lower(F.col("line")))
    is_long_enough = F.length("line") >= min_length
    hashes = (
        F.when(is_long_enough, F.xxhash64(F.lit(name), "line")).alias(name)
        for name in _HASH_COLUMNS
    )
    return normalized.select("document", "position", *hashes)


def _first_occurrences(lines: DataFrame) -> DataFrame:
    """Return the first occurrence of each line in each document, streaming over sorted range partitions.

    The partition key includes the document to avoid skew: a very common line spans many partitions. The window
    needs no extra shuffle or sort, and the downstream count pre-aggregates to one row per line and partition.
    """
    partitioned = lines.filter(F.col("high").isNotNull()).repartitionByRange(
        *_HASH_COLUMNS, "document"
    )
    ordered = partitioned.sortWithinPartitions(*_HASH_COLUMNS, "document", "position")
    prev_position = F.lag("position").over(
        Window.partitionBy(*_HASH_COLUMNS, "document").orderBy("position")
    )
    return ordered.withColumn("before", prev_position).filter(F.col("before").isNull())


def _first_occurrence_position(keep_first: bool) -> Column:
    location = F.struct("document", "position")
    return F.when(F.lit(keep_first), F.min(location)).alias("spared")
