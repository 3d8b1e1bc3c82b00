"""Fuzzy string matching within edit distance 1 or 2, using blocking keys instead of an all-pairs comparison.

An edit inserts, deletes or substitutes one code point.
"""

import json
import math
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.operators.joins import skew_join, repartition_for_parallelism


def with_one_edit_keys(df: DataFrame, text_col: str) -> DataFrame:
    """Add the join keys ``before`` and ``after``: the prefix and suffix around each gap of zero or one code point.

    Two strings share a key if and only if their edit distance is at most 1.
    """
    gaps = df.withColumn("_kept", F.explode(F.sequence(F.lit(0), F.length(text_col))))
    gaps = gaps.withColumn("_gap", F.explode(F.lit([0, 1]))).filter(
        F.col("_kept") + F.col("_gap") <= F.length(text_col)
    )
    keys = {
        "before": F.left(text_col, "_kept"),
        "after": F.substr(text_col, F.col("_kept") + F.col("_gap") + 1),
    }
    return gaps.withColumns(keys).drop("_kept", "_gap")


def choose_segment_count(target_count: int) -> int:
    """Choose a segment count that keeps false candidates rare: more targets require shorter deleted segments."""
    return max(4, math.ceil(math.log10(target_count + 1)) + 1)


def join_within_two_edits(
    probes: DataFrame,
    probe_col: str,
    targets: DataFrame,
    target_col: str,
    num_segments: int,
) -> DataFrame:
    """Return all pairs of rows whose strings are within edit distance 2, with their ``distance``.

    Each target is split into ``num_segments`` segments. Two edits affect at most two of them, so a matching probe
    contains the others unchanged, though possibly shifted. Both sides are keyed by what remains after deleting
    each pair of segments. The segment count affects only performance. A pair appears once per shared key.
    """
    keyed_probes = _with_segment_deletion_keys(
        repartition_for_parallelism(probes, probe_col),
        probe_col,
        num_segments,
        growths=(-1, 0, 1),
    )
    keyed_targets = _with_segment_deletion_keys(
        repartition_for_parallelism(targets, target_col),
        target_col,
        num_segments,
        growths=(0,),
    )
    candidates = skew_join(keyed_probes, keyed_targets, "remainder").drop("remainder")
    return candidates.withColumn(
        "distance", F.levenshtein(probe_col, target_col, 2)
    ).filter(F.col("distance") >= 0)


def _with_segment_deletion_keys(
    df: DataFrame, text_col: str, num_segments: int, growths: tuple[int, ...]
) -> DataFrame:
    """Emit one keyed row per pair of deleted segments and combination of their length changes (``growths``)."""
    deletions = [
        dict(
            first=first,
            second=second,
            first_growth=first_growth,
            second_growth=second_growth,
        )
        for first, second in combinations(range(num_segments), 2)
        for first_growth, second_growth in product(growths, repeat=2)
        # For adjacent segments, only the combined length change matters.
        if second > first + 1 or second_growth in (0, first_growth)
    ]
    deletion_schema = (
        "array<struct<first:int,second:int,first_growth:int,second_growth:int>>"
    )
    exploded = df.select(
        "*", F.inline(F.from_json(F.lit(json.dumps(deletions)), deletion_schema))
    )
    first, second, first_growth, second_growth = map(F.col, deletions[0])
    target_length = F.length(text_col) - first_growth - second_growth

    def segment_start(segment: Column) -> Column:
        return F.floor(target_length * segment / num_segments).cast("int")

    prefix = F.left(text_col, segment_start(first))
    middle = F.substring(
        text_col,
        segment_start(first + 1) + first_growth + 1,
        segment_start(second) - segment_start(first + 1),
    )
    suffix = F.right(text_col, target_length - segment_start(second + 1))
    blocking_key = F.xxhash64(target_length, first, second, prefix, middle, suffix)
    return exploded.filter(target_length >= 0).select(
        *df.columns, blocking_key.alias("remainder")
    )
