"""Rule-based quality filters that reject documents by compression ratio.

The compression ratio of prose falls within a narrow band. Repeated text, spam and boilerplate fall below it;
encoded data and noise fall above it. Short texts compress less well, so the band depends on length. It is applied
to the whole text and to each chunk, since a repetitive part and a random part can average out to a normal ratio.

`fit_bands` estimates the bands from all documents labelled good in a corpus. The Python UDF only computes metrics:
the thresholds are Spark expressions, and evaluation needs no shuffle.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.expressions import WHITE_SPACE, valid_utf8_text, apply_text_udf
from cardlake.llm.frames import pack_rows, exact_percentiles, stored, with_struct_fields
from cardlake.operators.joins import skew_join, materialize_with_size
from cardlake.session import get_broadcast_threshold


@dataclass(frozen=True)
class Bands:
    """The ``lowest`` and ``highest`` compression ratio accepted at each of the ascending lengths in ``n_bytes``.

    The ratio is compressed size over original size. Bounds are interpolated in log length. Chunks have their own.
    """

    n_bytes: list[float]
    lowest: list[float]
    highest: list[float]
    chunk_bytes: int
    chunk_limits: list[float]


# Wide enough for any prose under zstandard at `COMPRESSION_LEVEL`, so they reject only obvious junk.
DEFAULT_BANDS = Bands(
    n_bytes=[16, 64, 256, 1024, 4096, 65536, 1048576],
    lowest=[0.60, 0.50, 0.38, 0.30, 0.25, 0.17, 0.10],
    highest=[2.00, 1.25, 0.95, 0.76, 0.70, 0.62, 0.58],
    chunk_bytes=1024,
    chunk_limits=[0.30, 0.76],
)
COMPRESSION_LEVEL = 3

# Characters that are counted as symbols.
SYMBOLS = b"#*$%&|<>"

# Deleting whitespace and UTF-8 continuation bytes leaves one byte per code point of each word.
_UNCOUNTED_BYTES = WHITE_SPACE.encode() + bytes(range(0x80, 0xC0))

# Minimum sample sizes for estimating a median and tail percentiles, respectively.
_FOR_A_MEDIAN, _FOR_TAILS = 5, 250

_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "n_bytes bigint, ratio double, chunk_ratios array<double>"
)


def evaluate_quality(
    docs: DataFrame,
    bands: Bands = DEFAULT_BANDS,
    max_bad_chunks: float = 0.4,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add text metrics, ``base_failed``, the rejection ``reason`` (null if accepted) and ``kept``.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
    earlier line), ``n_repeat_words`` (words in a repeated trigram), ``n_bytes``, the compression ``ratio`` and
    ``chunk_ratios``. The base rules require at least ``min_words`` words, at most ``max_repeat_percent`` percent of
    them repeated. The ratio must also be in band, as must all but a fraction ``max_bad_chunks`` of the chunks.

    Rows are evaluated independently and without truncation, so ids and duplicates have no effect. A null or empty
    text has no words and a null ratio, and is ``too_short``. A text shorter than a chunk has no chunks, and a long
    text needs about forty times its size in memory. Bounds are inclusive. Empty input produces no rows.
    """

    def make_metrics_fn():
        compressor = zstandard.ZstdCompressor(
            level=COMPRESSION_LEVEL, write_content_size=False
        )
        return lambda texts: [
            _compute_text_metrics(text.encode(), compressor, bands.chunk_bytes)
            for text in texts
        ]

    metrics = with_struct_fields(docs, apply_text_udf(make_metrics_fn, _METRICS_SCHEMA))
    too_short = F.col("n_words") < min_words
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    min_ratio, max_ratio = (
        _interpolate_by_length(bands.n_bytes, bounds)
        for bounds in (bands.lowest, bands.highest)
    )
    n_bad_chunks = F.size(
        F.filter("chunk_ratios", lambda ratio: ~ratio.between(*bands.chunk_limits))
    )
    reason = (
        F.when(too_short, "too_short")
        .when(too_repetitive, "repeated_words")
        .when(F.col("ratio") < min_ratio, "repetitive")
        .when(F.col("ratio") > max_ratio, "incompressible")
        .when(n_bad_chunks > max_bad_chunks * F.size("chunk_ratios"), "bad_chunks")
    )
    return metrics.withColumns(
        {
            "base_failed": too_short | too_repetitive,
            "reason": reason,
            "kept": reason.isNull(),
        }
    )


def drop_low_quality(docs: DataFrame, **thresholds) -> DataFrame:
    """Return the rows of ``docs`` that pass `evaluate_quality` with the given ``thresholds``."""
    return (
        evaluate_quality(pack_rows(docs, text=F.col("text")), **thresholds)
        .filter("kept")
        .select("row.*")
    )


def fit_bands(docs: DataFrame, labels: DataFrame, tail: float = 0.003) -> Bands:
    """Fit bands to all distinct texts that are labelled 1 in ``(doc_id, label)`` and pass the base rules.

    The median ratio is computed per length bin, with two bins per doubling. The spread around that curve is estimated
    over merged adjacent bins, and the band excludes the fraction ``tail`` on each side. `DEFAULT_BANDS` apply far
    outside the observed lengths, or if there are fewer than 250 examples. All percentiles are exact.
    """
    good_metrics = _good_document_metrics(docs, labels)
    length_bin = F.floor(2 * F.log2("n_bytes"))
    histogram = sorted(
        good_metrics.groupBy(length_bin)
        .count()
        .filter(F.col("count") >= _FOR_A_MEDIAN)
        .collect()
    )
    if sum(count for _, count in histogram) < _FOR_TAILS:
        return DEFAULT_BANDS

    bin_ids, counts = zip(*histogram)
    metric_medians = (
        exact_percentiles(good_metrics, length_bin, F.col(metric), [0.5])
        for metric in ("n_bytes", "ratio")
    )
    lengths, medians = (
        [median_by_bin[bin_id][0] for bin_id in bin_ids]
        for median_by_bin in metric_medians
    )
    group_ids = _merge_small_bins(counts, max(_FOR_TAILS, 2 / tail))
    bin_group = F.map_from_arrays(
        F.lit(list(bin_ids)).cast("array<bigint>"), F.lit(group_ids)
    )[length_bin]
    spreads = exact_percentiles(
        good_metrics,
        bin_group,
        F.col("ratio") / _interpolate_by_length(lengths, medians),
        [tail, 1 - tail],
    )
    # Chunks have a fixed length and thus few distinct ratios, so a single exact percentile aggregate is cheap.
    chunks = good_metrics.select(F.explode("chunk_ratios").alias("ratio"))
    chunk_limits, n_chunks = chunks.agg(
        F.percentile("ratio", [tail, 1 - tail]), F.count("*")
    ).first()

    fitted_points = [
        (length, *(median * factor for factor in spreads[group_id]))
        for length, median, group_id in zip(lengths, medians, group_ids)
    ]
    default_points = zip(
        DEFAULT_BANDS.n_bytes, DEFAULT_BANDS.lowest, DEFAULT_BANDS.highest
    )
    points = sorted(
        fitted_points
        + [
            point
            for point in default_points
            if not lengths[0] / 2 < point[0] < 2 * lengths[-1]
        ]
    )
    chunk_limits = (
        chunk_limits if n_chunks >= _FOR_TAILS else DEFAULT_BANDS.chunk_limits
    )
    return Bands(*map(list, zip(*points)), DEFAULT_BANDS.chunk_bytes, chunk_limits)


def _good_document_metrics(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ratios of each distinct text that is labelled good and passes the base rules. No text is shuffled."""
    good_ids = materialize_with_size(
        labels.filter(F.col("label") == 1).select("doc_id").dropna().distinct()
    )
    texts = docs.select(
        "doc_id", "text", F.xxhash64(valid_utf8_text()).alias("text_hash")
    )
    # If the ids are too large to broadcast, join them only to the metrics, which are far smaller than the texts.
    if good_ids.size <= get_broadcast_threshold(docs.sparkSession):
        texts = skew_join(texts, good_ids, "doc_id", "left_semi")
    ratio_columns = ["text_hash", "n_bytes", "ratio", "chunk_ratios"]
    metrics = stored(
        evaluate_quality(texts).select("doc_id", "base_failed", *ratio_columns),
        "ratios",
    )
    good_metrics = skew_join(
        metrics.filter(~F.col("base_failed")), good_ids, "doc_id", "left_semi"
    )
    return stored(good_metrics.select(ratio_columns).distinct(), "good-ratios")


def _merge_small_bins(counts: Sequence[int], min_size: float) -> list[int]:
    """Return a group id per bin, merging adjacent bins so that each group reaches ``min_size`` if the total does."""
    group_ids, group_id, group_size = [], 0, 0
    for i, count in enumerate(counts):
        if group_size >= min_size and sum(counts[i:]) >= min_size:
            group_id, group_size = group_id + 1, 0
        group_ids.append(group_id)
        group_size += count
    return group_ids


def _interpolate_by_length(lengths: Sequence[float], values: Sequence[float]) -> Column:
    """Interpolate ``values`` in log length at the ``n_bytes`` column, clamping outside the range of ``lengths``."""
    n_bytes = F.col("n_bytes")
    value = F.when(n_bytes <= lengths[0], values[0])
    for (start_length, start_value), (end_length, end_value) in pairwise(
        zip(lengths, values)
    ):
        slope = (end_value - start_value) / math.log(end_length / start_length)
        value = value.when(
            n_bytes <= end_length, start_value + slope * F.log(n_bytes / start_length)
        )
    return value.otherwise(values[-1])


def _compute_text_metrics(
    text: bytes, compressor: zstandard.ZstdCompressor, chunk_bytes: int
) -> tuple:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    # Align the last chunk to the end of the text, overlapping the previous one, so all chunks have the same length.
    last_start = len(text) - chunk_bytes
    starts = [*range(0, last_start, chunk_bytes), last_start] if last_start >= 0 else []
    return (
        len(words),
        len(text.translate(None, _UNCOUNTED_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(text),
        len(compressor.compress(text)) / len(text) if text else None,
        [
            len(compressor.compress(text[start : start + chunk_bytes])) / chunk_bytes
            for start in starts
        ],
    )


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    return len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
