"""Match many patterns against many names using an n-gram index instead of a cross join.

A name can only match a pattern if it contains every n-gram of the pattern's literal text. Each pattern
is indexed by one of its n-grams, each name is exploded into all of its own, and only the pairs that
share a join key are tested. This misses no matches and produces no duplicate candidate pairs.

A wildcard-only pattern just requires a minimum length. It is indexed by that length, and each name also
gets a join key for every length up to its own.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions.patterns import (
    fits,
    extract_literal_segments,
    extract_contains_literal,
    like_to_regex,
)
from cardlake.operators.joins import (
    SizedTable,
    skew_join,
    materialize_with_size,
    repartition_for_parallelism,
)
from cardlake.operators.ranking import top_per_group
from cardlake.scratch import checkpoint
from cardlake.session import get_broadcast_threshold

# Each literal segment is split into n-grams of the largest of these lengths that fits.
NGRAM_LENGTHS = (1, 2, 3, 4, 6, 9)

# Approximate number of names in the first `NameRangeIndex` range. The cumulative count grows 8x with each range.
FIRST_RANGE = 512

# Approximate number of evenly spaced n-grams sampled from a long literal segment when choosing its join key.
_NGRAMS_PER_SEGMENT = 32

# Shorter n-grams occur in many names even when few patterns contain them, so they are only used as a fallback.
_SELECTIVE_NGRAM_LENGTH = 3

# Overhead that `materialize_with_size` assumes for a row with one string column, excluding the string itself.
_KEY_ROW_BYTES = 16


class NameRangeIndex:
    """Postings for distinct names (see `build_postings`), split into alphabetical ranges that grow by a factor of 8.

    A search with a limit can scan the ranges in order and stop once it has enough matches. If ``reused`` is set,
    each range's postings are checkpointed on first access and shared by later searches.
    """

    def __init__(self, names: DataFrame, reused: bool = False):
        self._names = checkpoint(names)
        self._reused = reused
        self._stored = {}
        # Level n samples about 1 in 8^n names, so a fixed rank per level gives the range bounds without a global sort.
        name_hash = F.shiftrightunsigned(F.xxhash64("name"), 16) + 1
        with_level = self._names.select(
            "name", F.floor(F.log(8.0, (1 << 48) / name_hash)).alias("level")
        )
        top_names = top_per_group(with_level, ["level"], ["name"], FIRST_RANGE, "place")
        upper_bounds = sorted(
            row.name
            for row in top_names.filter(F.col("place") == FIRST_RANGE).collect()
        )
        self._bounds = list(pairwise([None, *upper_bounds, None]))

    def __len__(self) -> int:
        return len(self._bounds)

    def __iter__(self) -> Iterator[DataFrame]:
        for lower, upper in self._bounds:
            if lower not in self._stored:
                names = (
                    self._names
                    if lower is None
                    else self._names.filter(F.col("name") > lower)
                )
                postings = build_postings(
                    names if upper is None else names.filter(F.col("name") <= upper)
                )
                self._stored[lower] = checkpoint(postings) if self._reused else postings
            yield self._stored[lower]


def match_patterns(
    patterns: DataFrame, names: DataFrame, search_col: str = "name"
) -> DataFrame:
    """Return the row pairs where the lowercased ``search_col`` matches the ``pattern`` column.

    The result has the columns of both inputs. ``patterns`` must not contain duplicate rows.
    """
    return meet(
        index_patterns(patterns), build_postings(names, search_col), F.lower(search_col)
    ).select(*patterns.columns, *names.columns)


def match_merged_names(
    patterns: DataFrame, names: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Variant of `match_patterns` for callers that only aggregate per pattern. The result has no ``name`` column.

    ``merge_fn`` must aggregate to one row per ``name``. Wildcard-only patterns are joined to one pre-aggregated row
    per name length instead of to every name.
    """
    names = repartition_for_parallelism(names, "name")
    histogram = merge_fn(
        names.withColumn("name", _length_placeholder("name"))
    ).withColumnRenamed("name", "lowered")
    lowered = names.withColumn("lowered", F.lower("name")).drop("name")
    return meet(
        index_patterns(patterns),
        _ngram_postings(lowered).unionByName(_length_postings(histogram)),
        F.col("lowered"),
    )


def sum_by_pattern(
    patterns: DataFrame, names: DataFrame, sum_cols: Sequence[str]
) -> DataFrame:
    """Sum ``sum_cols`` over the rows whose ``name`` matches each distinct ``pattern``, omitting unmatched patterns.

    Wildcard-only patterns are joined to a histogram of name lengths instead of to individual names.
    """
    sums = [F.sum(column).alias(column) for column in sum_cols]
    distinct_patterns = patterns.select("pattern").distinct()
    name_values = names.select("name", *sum_cols)
    return (
        match_merged_names(
            distinct_patterns, name_values, lambda rows: rows.groupBy("name").agg(*sums)
        )
        .groupBy("pattern")
        .agg(*sums)
    )


def sum_by_name(
    patterns: DataFrame, names: DataFrame, sum_cols: Sequence[str]
) -> DataFrame:
    """Sum ``sum_cols`` over the ``patterns`` matching each of the distinct ``names``. Unmatched names get null.

    Wildcard-only patterns are pre-aggregated per name length, so each name only needs a lookup on its length.
    """
    sums = [F.sum(column).alias(column) for column in sum_cols]
    pattern_index = materialize_with_size(index_patterns(patterns))
    lowered = checkpoint(
        repartition_for_parallelism(names, "name").select(
            "name", F.lower("name").alias("lowered")
        )
    )
    lengths = lowered.select(_length_placeholder("name").alias("lowered")).distinct()
    sums_by_length = (
        meet(pattern_index, _length_postings(lengths), F.col("lowered"))
        .groupBy("lowered")
        .agg(*sums)
    )
    wildcard_sums = skew_join(
        lowered.withColumn("lowered", _length_placeholder("name")),
        sums_by_length,
        "lowered",
        "left",
    )
    ngram_matches = meet(
        pattern_index, _ngram_postings(lowered), F.col("lowered")
    ).select("name", *sum_cols)
    return (
        ngram_matches.union(wildcard_sums.select("name", *sum_cols))
        .groupBy("name")
        .agg(*sums)
    )


def index_patterns(patterns: DataFrame) -> DataFrame:
    """Add each ``pattern``'s join ``key`` and its match condition, either a ``plain`` substring or a ``regex``."""
    ngrams = F.flatten(F.transform(extract_literal_segments("pattern"), _sample_ngrams))
    length_keys = F.array(_length_key(F.regexp_count("pattern", F.lit("_"))))
    selective_ngrams = F.filter(
        "grams", lambda ngram: F.length(ngram) >= _SELECTIVE_NGRAM_LENGTH
    )
    fallback_keys = F.when(F.array_size("grams") > 0, F.col("grams")).otherwise(
        length_keys
    )
    keys = F.when(F.array_size(selective_ngrams) > 0, selective_ngrams).otherwise(
        fallback_keys
    )
    with_ngrams = repartition_for_parallelism(patterns, "pattern").withColumn(
        "grams", ngrams
    )
    # Key selection shuffles each row once per candidate key, so add the match conditions afterwards.
    keyed = with_rarest_key(with_ngrams.select(*patterns.columns, keys.alias("keys")))
    with_literal = keyed.withColumn("plain", extract_contains_literal("pattern"))
    return with_literal.withColumn(
        "regex", F.when(F.col("plain").isNull(), like_to_regex("pattern"))
    )


def build_postings(names: DataFrame, search_col: str = "name") -> DataFrame:
    """Explode each row into one posting per n-gram or length ``key`` of its lowercased ``search_col``."""
    lowered = repartition_for_parallelism(names, search_col).withColumn(
        "lowered", F.lower(search_col)
    )
    return (
        _ngram_postings(lowered).unionByName(_length_postings(lowered)).drop("lowered")
    )


def meet(
    patterns: DataFrame | SizedTable, posted: DataFrame, lowered: Column
) -> DataFrame:
    """Join the outputs of `index_patterns` and `build_postings`, and keep the matching pairs.

    ``lowered`` is the expression for a posting's lowercased text.
    """
    patterns = materialize_with_size(patterns)
    candidates = skew_join(_prune_unused_postings(posted, patterns), patterns, "key")
    return candidates.filter(fits(lowered, F.col("plain"), F.col("regex")))


def find_candidate_pairs(queries: DataFrame, texts: DataFrame) -> DataFrame:
    """Return a superset of the row pairs where the text's ``keys`` contain all of the query's ``keys``.

    The result has the remaining columns of both inputs. Only a row id is shuffled with each text key.
    """
    texts = checkpoint(texts.withColumn("_text_id", F.monotonically_increasing_id()))
    postings = texts.select(
        "_text_id", F.explode(F.array_distinct("keys")).alias("key")
    )
    candidates = skew_join(postings, with_rarest_key(queries), "key").drop("key")
    return candidates.join(texts.drop("keys"), "_text_id").drop("_text_id")


def with_rarest_key(queries: DataFrame) -> DataFrame:
    """Replace the ``keys`` array with ``key``, its least frequent element across rows. Ties prefer longer keys.

    Any element would give the same matches, but the rarest avoids a join explosion between all the
    queries and texts that share a common word. Rows without keys are dropped.
    """
    other_cols = [column for column in queries.columns if column != "keys"]
    exploded = checkpoint(queries).select(
        *other_cols, F.explode(F.array_distinct("keys")).alias("key")
    )
    shared_key_counts = (
        exploded.groupBy("key")
        .agg(F.count("*").alias("sharers"))
        .filter(F.col("sharers") > 1)
    )
    sort_key = F.struct(
        F.coalesce("sharers", F.lit(1)), -F.length("key"), F.xxhash64("key"), "key"
    )
    return (
        skew_join(exploded, shared_key_counts, "key", "left")
        .groupBy(*other_cols)
        .agg(F.min(sort_key)["key"].alias("key"))
    )


def explode_ngrams(rows: DataFrame, text: str, lengths: tuple[int, ...]) -> DataFrame:
    """Explode ``text`` into one row per distinct n-gram of the given lengths, adding ``gram`` and ``first_position``."""
    with_length = rows.withColumn("_length", F.explode(F.lit(list(lengths)))).filter(
        F.col("_length") <= F.length(text)
    )
    last_start = F.length(text) - F.col("_length") + 1
    with_position = with_length.withColumn(
        "first_position", F.explode(F.sequence(F.lit(1), last_start))
    )
    ngrams = with_position.withColumn(
        "gram", F.substring(text, F.col("first_position"), F.col("_length"))
    )
    return ngrams.filter(F.position("gram", text) == F.col("first_position")).drop(
        "_length"
    )


def _prune_unused_postings(posted: DataFrame, patterns: SizedTable) -> DataFrame:
    """Before a shuffle join, drop postings with short keys that no pattern uses.

    The length cutoff is chosen so that the patterns' short keys fit within the broadcast threshold. Most postings
    have keys of only a few characters, whose cardinality is bounded by the alphabet regardless of the pattern count.
    """
    remaining_bytes = get_broadcast_threshold(posted.sparkSession)
    length_expr = F.length("key")
    if not 0 < remaining_bytes < patterns.size:
        return posted
    keys = checkpoint(patterns.rows.select("key").distinct())
    is_short = F.lit(True)
    for key_length, size_bytes in sorted(
        keys.groupBy(length_expr)
        .agg(F.sum(F.octet_length("key") + _KEY_ROW_BYTES))
        .collect()
    ):
        remaining_bytes -= size_bytes
        if remaining_bytes < 0:
            is_short = length_expr < key_length
            break
    short_keys = keys.filter(is_short).withColumnRenamed("key", "_asked")
    joined = posted.join(
        F.broadcast(short_keys), F.col("key") == F.col("_asked"), "left"
    )
    return joined.filter(~is_short | F.col("_asked").isNotNull()).drop("_asked")


def _ngram_postings(names: DataFrame) -> DataFrame:
    return (
        explode_ngrams(names, "lowered", NGRAM_LENGTHS)
        .drop("first_position")
        .withColumnRenamed("gram", "key")
    )


def _length_postings(names: DataFrame) -> DataFrame:
    exploded = names.withColumn(
        "key", F.explode(F.sequence(F.lit(0), F.length("lowered")))
    )
    return exploded.withColumn("key", _length_key(F.col("key")))


def _length_placeholder(name: str) -> Column:
    """Return a placeholder string that represents all names with the same lowercased length."""
    return F.repeat(F.lit("x"), F.length(F.lower(name)))


def _length_key(length: Column) -> Column:
    """Return the join key for a length. Its uppercase prefix avoids collisions with n-grams, which are lowercase."""
    return F.concat(F.lit("L"), length.cast("string"))


def _sample_ngrams(run: Column) -> Column:
    """Sample evenly spaced n-grams of the largest length that fits the literal segment ``run``."""
    ngram_length = F.greatest(*(F.when(F.length(run) >= n, n) for n in NGRAM_LENGTHS))
    last_start = F.length(run) - ngram_length + 1
    starts = F.sequence(
        F.lit(1), last_start, F.ceil(last_start / _NGRAMS_PER_SEGMENT).cast("int")
    )
    return F.transform(starts, lambda start: F.substring(run, start, ngram_length))
