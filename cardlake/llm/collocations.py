"""Collocation mining: find phrases whose words co-occur far more often with each other than with other words.

A phrase's score is the minimum over all splits into a prefix and a suffix. A split scores
``(count / prefix count) * (count / suffix count)``, scaled by `SCORE_SCALE`. The counts come from `phrase_counts`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.frames import add_group_row_number, stored
from cardlake.llm.phrase_counts import frequent_phrases
from cardlake.operators.joins import skew_join

SCORE_SCALE = 1_000_000


def mine_collocations(
    docs: DataFrame,
    min_count: int = 10,
    longest: int = 3,
    absorbed_percent: int = 50,
    top: int | None = None,
    **count_options,
) -> DataFrame:
    """Find and rank phrases of two to ``longest`` words that occur at least ``min_count`` times in a ``lang``.

    See `rank_collocations` for the output. ``count_options`` are passed to `frequent_phrases`, whose input rules
    apply: a null ``lang`` becomes 'und', null or empty text has no words, duplicate rows are each counted, texts
    are not truncated, and other columns are ignored. Empty input returns no rows.
    """
    return rank_collocations(
        frequent_phrases(docs, min_count, longest, **count_options),
        absorbed_percent,
        top,
    )


def rank_collocations(
    phrases: DataFrame, absorbed_percent: int = 50, top: int | None = None
) -> DataFrame:
    """Score and rank the multi-word `frequent_phrases`, optionally keeping only the ``top`` per ``lang``.

    ``cut`` is the number of words before the lowest-scoring split; ties go to the earliest split. ``first_count``
    and ``rest_count`` are the prefix and suffix counts, and ``lang_words`` is the language's total word count.
    A phrase is dropped if a longer frequent phrase contains it and has at least ``absorbed_percent`` percent of its
    ``count``. ``rank`` starts at 1 and is ordered by ``score`` and ``count`` descending, then by phrase in byte order.
    """
    candidates = phrases.filter(F.col("n_words") > 1)
    with_superphrases = candidates.join(
        _max_superphrase_counts(candidates), ["lang", "phrase"], "left"
    )
    is_subsumed = 100 * _to_decimal("host_count") >= absorbed_percent * _to_decimal(
        "count"
    )
    scored = stored(
        _lowest_scoring_splits(
            with_superphrases.filter(~F.coalesce(is_subsumed, F.lit(False))), phrases
        ),
        "collocations",
    )

    order = [F.desc("score"), F.desc("count"), "phrase"]
    ranked = add_group_row_number(scored, "lang", order, "rank").withColumn(
        "rank", F.col("rank") + 1
    )
    totals = phrases.filter(F.col("n_words") == 0).select(
        "lang", F.col("count").alias("lang_words")
    )
    with_totals = skew_join(
        ranked if top is None else ranked.filter(F.col("rank") <= top), totals, "lang"
    )
    return with_totals.select(
        "lang",
        "rank",
        "phrase",
        "count",
        "cut",
        "first_count",
        "rest_count",
        "lang_words",
        "score",
    )


def _max_superphrase_counts(candidates: DataFrame) -> DataFrame:
    """For each multi-word subphrase, return the highest count among the longer candidates that contain it."""
    with_lengths = candidates.filter(F.col("n_words") > 2).withColumn(
        "length", F.explode(F.expr("sequence(2, n_words - 1)"))
    )
    spans = with_lengths.withColumn(
        "start", F.explode(F.expr("sequence(1, n_words - length + 1)"))
    )
    subphrase = _slice_phrase(F.col("start"), F.col("length")).alias("phrase")
    return spans.groupBy("lang", subphrase).agg(F.max("count").alias("host_count"))


def _lowest_scoring_splits(candidates: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return each candidate with its lowest-scoring split. Common words are hot join keys, handled by `skew_join`."""
    splits = candidates.withColumn("cut", F.explode(F.expr("sequence(1, n_words - 1)")))
    prefix_and_suffix = F.array(
        _slice_phrase(F.lit(1), F.col("cut")),
        _slice_phrase(F.col("cut") + 1, F.col("n_words")),
    )
    parts = splits.select(
        "lang",
        "phrase",
        "count",
        "cut",
        F.posexplode(prefix_and_suffix).alias("side", "part"),
    )
    part_counts = phrases.select(
        "lang", F.col("phrase").alias("part"), F.col("count").alias("part_count")
    )
    with_counts = skew_join(parts, part_counts, ["lang", "part"]).repartition(
        "lang", "phrase"
    )
    by_split = with_counts.groupBy("lang", "phrase", "count", "cut")
    prefix_count, suffix_count = (
        F.max(F.when(F.col("side") == side, F.col("part_count"))) for side in (0, 1)
    )
    split_counts = by_split.agg(
        prefix_count.alias("first_count"), suffix_count.alias("rest_count")
    )

    numerator = SCORE_SCALE * _to_decimal("count") * _to_decimal("count")
    denominator = _to_decimal("first_count") * _to_decimal("rest_count")
    scored_split = F.struct(
        F.call_function("div", numerator, denominator).alias("score"),
        "cut",
        "first_count",
        "rest_count",
    )
    min_splits = split_counts.groupBy("lang", "phrase", "count").agg(
        F.min(scored_split).alias("weakest")
    )
    return min_splits.select("lang", "phrase", "count", "weakest.*")


def _slice_phrase(start: Column, length: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), start, length), " ")


def _to_decimal(count_col: str) -> Column:
    """Cast a count column to decimal so that products stay exact up to 38 digits."""
    return F.col(count_col).cast("decimal(19,0)")
