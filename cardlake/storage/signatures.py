"""N-gram Bloom filters for file skipping in name pattern searches.

A file's *signature* is a Bloom filter over the character n-grams of its lowercased card names. A matching name
must contain every n-gram of the pattern's literal segments, so a file missing any of them can be skipped.

Signatures are stored sparsely, with one row per nonzero 64-bit word, sorted by word index. This keeps them
small for small files and lets a search read only the words it probes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.functions.patterns import extract_literal_segments

# Unigrams handle rare scripts and symbols. The longest n-grams stay selective for large files.
GRAM_LENGTHS = (1, 3, 5)

_SIGNATURE_SCHEMA = "file string, word int, bits bigint"

# Maximum number of 64-bit words per signature (2 MB).
_NUM_SIGNATURE_WORDS = 1 << 18

# Probing a subset of a pattern's words never causes false negatives, and this many is enough for pruning.
_MAX_PROBE_WORDS = 64


def write_signatures(names_df: DataFrame, path: str) -> None:
    """Build per-file signatures from the ``file`` and ``name`` columns and write them to the new folder ``path``."""
    grouped = _hash_ngrams(
        names_df.select("file", F.lower("name").alias("text"))
    ).groupBy("file", "word")
    grouped.agg(F.bit_or("bits").alias("bits")).sortWithinPartitions(
        "word"
    ).write.parquet(path)


def find_candidate_files(
    spark: SparkSession, paths: Sequence[str], pattern: Column
) -> list[str] | None:
    """Return the files whose signatures in ``paths`` may match ``pattern``, or None if it has no literal text."""
    literals_df = spark.range(1, numPartitions=1).select(
        F.explode(extract_literal_segments(pattern)).alias("text")
    )
    probe_masks = dict(
        _hash_ngrams(literals_df)
        .groupBy("word")
        .agg(F.bit_or("bits"))
        .orderBy("word")
        .limit(_MAX_PROBE_WORDS)
        .collect()
    )
    if not probe_masks or not paths:
        return [] if probe_masks else None
    required_bits = F.expr(
        f"map({', '.join(f'{word}, {bits}L' for word, bits in probe_masks.items())})[word]"
    )
    signatures_df = (
        spark.read.schema(_SIGNATURE_SCHEMA)
        .parquet(*paths)
        .filter(F.col("word").isin(*probe_masks))
    )
    match_counts_df = (
        signatures_df.filter(F.col("bits").bitwiseAND(required_bits) == required_bits)
        .groupBy("file")
        .count()
    )
    return sorted(
        row.file
        for row in match_counts_df.filter(F.col("count") == len(probe_masks)).collect()
    )


def _hash_ngrams(df: DataFrame) -> DataFrame:
    """Explode ``text`` into n-grams and hash each to a ``word`` index and a two-bit mask in ``bits``."""
    lengths_df = df.withColumn("length", F.explode(F.lit(list(GRAM_LENGTHS)))).filter(
        "length <= length(text)"
    )
    offsets_df = lengths_df.withColumn(
        "start", F.expr("explode(sequence(1, length(text) - length + 1))")
    )
    hashed_df = offsets_df.withColumn(
        "hash", F.expr("xxhash64(substring(text, start, length))")
    )
    bitmask = F.expr(
        "shiftleft(1L, int(hash & 63)) | shiftleft(1L, int(hash >> 6 & 63))"
    )
    return hashed_df.withColumns(
        {
            "word": F.expr(f"int(hash >> 12 & {_NUM_SIGNATURE_WORDS - 1})"),
            "bits": bitmask,
        }
    )
