"""Toxic span detection and document scoring with a linear-chain conditional random field (Lafferty et al., 2001).

The CRF tags each word as toxic or non-toxic. Emission scores come from hashed word and prefix features, and a
learned transition weight couples adjacent words. Forward-backward computes each word's marginal probability,
and runs of high-probability words form the spans. The document score is a logistic regression over the top
marginals and their sum, so one clear insult outweighs one ambiguous word in a long text.

`train_tagger` trains on word-level labels. When only document-level labels are available, `label_words`
first derives weak word-level labels from them.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.expressions import valid_utf8_text, apply_text_udf, batch_texts
from cardlake.llm.frames import stored, with_struct_fields
from cardlake.llm.training import (
    sample_by_hash,
    fit_by_parameter_mixing,
    sample_labelled_documents,
    sigmoid,
)
from cardlake.llm.words import WordBatch, hash_to_bucket
from cardlake.operators.joins import skew_join

# Stems are word prefixes of these lengths, taken after appending a space as an end-of-word marker.
STEM_LENGTHS = range(3, 9)
FEATURE_BITS = 20

MAX_EXAMPLES = 12_000

_SPANS_TYPE = "array<struct<start: int, end: int, probability: double>>"
_BIAS, _TRANSITION = -2, -1
_LANE_LENGTH = 64
_NUM_SUMMARY_FEATURES = 7


@dataclass(frozen=True)
class Tagger:
    """A fitted CRF and the logistic regression weights that map a text's summary features to its score.

    ``weights`` holds one entry per hashed feature, followed by the bias and the toxic-to-toxic transition weight.
    """

    weights: np.ndarray
    score_weights: np.ndarray


def tag_toxicity(
    docs: DataFrame, tagger: Tagger, span_threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, and the toxic ``spans``.

    A span is a run of words with marginals of at least ``span_threshold``. It has zero-based code point offsets
    ``start`` (inclusive) and ``end`` (exclusive), and its maximum marginal as ``probability``.

    Each row is scored independently and in full, so IDs and duplicates have no effect. A null text or one without
    words has no spans and scores like a text of non-toxic words. A long text is processed as a single sequence,
    using about 40 times its size in memory. Empty input returns no rows.
    """

    def tag_batch(texts: list[str]) -> list[tuple]:
        words = WordBatch(texts)
        marginals = _predict_marginals(words, tagger.weights)
        scores = sigmoid(_summary_features(words, marginals) @ tagger.score_weights)
        return list(zip(scores, _extract_spans(words, marginals, span_threshold)))

    return with_struct_fields(
        docs, apply_text_udf(lambda: tag_batch, f"score double, spans {_SPANS_TYPE}")
    )


def train_tagger(
    examples: DataFrame, max_examples: int = MAX_EXAMPLES, **fit_kwargs
) -> Tagger:
    """Train on at most ``max_examples`` distinct rows of ``text``, binary ``label`` and toxic ``spans``.

    A word is toxic if it starts inside a ``(start, end)`` span. Rows with a null text or label are dropped. With no
    examples or no spans, the tagger detects nothing. ``fit_kwargs`` may set ``passes`` and the ``steps`` per pass.
    """
    valid_examples = examples.select(
        "text", "label", F.coalesce("spans", F.array()).alias("spans")
    ).dropna()
    return _fit_tagger(
        sample_by_hash(
            valid_examples.withColumn("text", valid_utf8_text()), max_examples
        ),
        **fit_kwargs,
    )


def _fit_tagger(examples: DataFrame, passes: int = 3, steps: int = 20) -> Tagger:
    initial_weights = np.zeros((1 << FEATURE_BITS) + 2, np.float32)
    initial_weights[_BIAS] = -8.0
    weights = fit_by_parameter_mixing(
        examples,
        initial_weights,
        lambda current, shard: _compute_adagrad_update(current, shard, steps),
        passes,
    )

    def summarise_batch(texts: list[str]) -> list[np.ndarray]:
        words = WordBatch(texts)
        return list(_summary_features(words, _predict_marginals(words, weights)))

    summary_table = examples.select(
        "label",
        apply_text_udf(lambda: summarise_batch, "array<double>").alias("summary"),
    ).toArrow()
    features = (
        summary_table["summary"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_SUMMARY_FEATURES)
    )
    return Tagger(weights, _fit_logistic(features, summary_table["label"].to_numpy()))


def train_from_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> Tagger:
    """Train a tagger on at most ``max_examples`` documents, using ``(doc_id, label)`` rows where 1 means toxic."""
    return _fit_tagger(
        label_words(sample_labelled_documents(docs, labels, max_examples))
    )


def label_words(sample: DataFrame) -> DataFrame:
    """Add ``spans`` to ``(text, label)`` rows, marking the words in toxic texts that start with a toxic cue."""
    cues = find_toxic_cues(sample)

    def make_cue_matcher():
        stems = WordBatch(cues)
        cue_hashes = np.array(
            [stems.hashes(len(cue))[index] for index, cue in enumerate(cues)], np.uint64
        )

        def match_cues(texts: list[str]) -> list[list]:
            words = WordBatch(texts)
            matches_cue = np.any(
                [np.isin(words.hashes(length), cue_hashes) for length in STEM_LENGTHS],
                axis=0,
            )
            return _extract_spans(words, matches_cue.astype(float), 1.0)

        return match_cues

    spans = (
        F.when(F.col("label") == 1, apply_text_udf(make_cue_matcher, _SPANS_TYPE))
        .otherwise(F.array())
        .alias("spans")
    )
    return stored(sample.select("text", "label", spans), "labelled-words")


def find_toxic_cues(
    sample: DataFrame, min_lift: float = 10.0, min_credit: float = 2.0, top_k: int = 5
) -> list[str]:
    """Return the stems most predictive of ``label`` 1 in ``sample``. Whole-word stems end in a space.

    A stem must be at least ``min_lift`` times as frequent among the distinct words of toxic texts as among those of
    clean texts. Some harmless rare words also pass this filter, by chance or through near-duplicates. Each toxic text
    therefore assigns credit to its ``top_k`` strongest stems, 1 to the strongest and much less to weaker ones, and a
    cue needs a total of ``min_credit``. The number of cues is thus bounded by the sample size.
    """
    distinct_words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )
    tokenized = sample.select(
        F.xxhash64("text").alias("example"), "label", distinct_words.alias("words")
    )
    words = tokenized.select(
        "example", "label", F.explode_outer("words").alias("word")
    ).dropna()
    label_counts = [
        F.count_if(F.col("label") == label).alias(name)
        for label, name in enumerate(["clean", "toxic"])
    ]
    vocabulary = stored(words.groupBy("word").agg(*label_counts), "vocabulary")
    total_clean, total_toxic = vocabulary.agg(F.sum("clean"), F.sum("toxic")).first()
    if not total_clean or not total_toxic:
        return []

    stems = (
        F.left(F.concat("word", F.lit(" ")), F.lit(length)) for length in STEM_LENGTHS
    )
    stem = F.explode(F.array_distinct(F.array(*stems)))
    stem_counts = (
        vocabulary.withColumn("stem", stem)
        .groupBy("stem")
        .sum("clean", "toxic")
        .toDF("stem", "clean", "toxic")
    )
    lift = (F.col("toxic") / total_toxic) / ((F.col("clean") + 0.5) / total_clean)
    candidate_stems = stem_counts.filter((F.col("toxic") > 1) & (lift >= min_lift))
    candidate_stems = candidate_stems.select(
        "stem", (F.col("toxic") * F.log(lift)).alias("strength")
    )

    matches = skew_join(
        words.filter(F.col("label") == 1).withColumn("stem", stem),
        candidate_stems,
        "stem",
    )
    best_per_word = matches.groupBy("example", "word").agg(
        F.max(F.struct("strength", "stem")).alias("best")
    )
    rank_window = Window.partitionBy("example").orderBy(F.desc("best"))
    relative_strength = (
        F.col("best.strength") / F.first("best.strength").over(rank_window)
    ).alias("share")
    ranked = best_per_word.select(
        "example",
        "best.stem",
        relative_strength,
        F.dense_rank().over(rank_window).alias("place"),
    )
    top_stems = ranked.filter(F.col("place") <= top_k).distinct()
    # Sum whole thousandths so the floating-point result does not depend on row order.
    credit = F.sum(F.round(1000 * F.col("share") ** 2)) / 1000
    cues = (
        top_stems.groupBy("stem")
        .agg(credit.alias("credit"))
        .filter(F.col("credit") >= min_credit)
    )
    return sorted(row.stem for row in cues.collect() if len(WordBatch([row.stem])) == 1)


def forward_backward(
    scores: np.ndarray, transition: float, has_previous: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unary marginals (a word is toxic) and pairwise marginals (it and the previous word both are).

    ``scores`` are the per-word emission log odds. A new sequence starts wherever ``has_previous`` is false.
    """
    odds = np.exp(np.clip(scores, -40.0, 40.0), dtype=float)
    transition_factors = np.where(
        has_previous, np.exp(np.clip(float(transition), -10.0, 10.0)), 1.0
    )
    forward = _forward_odds(odds, transition_factors)
    backward = _forward_odds(odds[::-1], np.roll(transition_factors, -1)[::-1])[::-1]
    unary_odds = forward * backward / odds
    prev_forward = np.roll(forward, 1)
    pair_weight = transition_factors * prev_forward * backward
    return unary_odds / (1.0 + unary_odds), has_previous * pair_weight / (
        1.0 + prev_forward + backward + pair_weight
    )


def _forward_odds(odds: np.ndarray, transition_factors: np.ndarray) -> np.ndarray:
    """Compute each word's odds of being toxic given the words up to and including it.

    The recurrence is sequential, so it is vectorised over fixed-length lanes. Each iteration initialises a lane
    from the previous lane's final state, until the initial states reach a fixed point. The result is exact and
    converges quickly because the influence of earlier words decays along the chain.
    """
    padding = (0, -len(odds) % _LANE_LENGTH)
    lane_odds, lane_transitions = (
        np.pad(values, padding).reshape(-1, _LANE_LENGTH).T.copy()
        for values in (odds, transition_factors)
    )
    result = np.empty_like(lane_odds)
    initial_states = np.zeros(lane_odds.shape[1])
    while True:
        state = initial_states
        for step in range(_LANE_LENGTH):
            state = result[step] = (
                lane_odds[step] * (1.0 + lane_transitions[step] * state) / (1.0 + state)
            )
        if np.array_equal(initial_states[1:], state[:-1]):
            return result.T.ravel()[: len(odds)]
        initial_states = np.append(0.0, state[:-1])


def _predict_marginals(words: WordBatch, weights: np.ndarray) -> np.ndarray:
    scores = weights[_BIAS] + sum(
        weights[feature] for feature in _extract_features(words)
    )
    return forward_backward(scores, weights[_TRANSITION], _has_previous_word(words))[0]


def _summary_features(words: WordBatch, marginals: np.ndarray) -> np.ndarray:
    """Build per-text features: intercept, top three marginals, top confidence, log sum of marginals and log length.

    Length is scaled by the top marginal, so it only affects texts that contain a likely toxic word.
    """
    rows = []
    for text_marginals in np.split(marginals, words.first_word[1:-1]):
        third, second, first = np.sort(np.append(text_marginals, [0.0] * 3))[-3:]
        confidence = -math.log10(1.0001 - first)
        log_length = math.log10(1 + len(text_marginals)) - 2.5
        rows.append(
            (
                1.0,
                first,
                second,
                third,
                confidence,
                math.log1p(text_marginals[text_marginals > 0.1].sum()),
                first * log_length,
            )
        )
    return np.array(rows)


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.2
) -> np.ndarray:
    """Fit logistic regression by Newton's method, regularised towards a prior that uses only the top marginal."""
    prior = np.array([-4.0, 5.0, *[0.0] * (_NUM_SUMMARY_FEATURES - 2)])
    weights = prior.copy()
    for _ in range(100):
        scores = sigmoid(features @ weights)
        hessian = (features.T * scores * (1 - scores)) @ features + l2_penalty * np.eye(
            _NUM_SUMMARY_FEATURES
        )
        step = np.linalg.solve(
            hessian, features.T @ (labels - scores) - l2_penalty * (weights - prior)
        )
        weights += step / max(1.0, np.abs(step).max())
    return weights.round(6)


def _extract_features(words: WordBatch) -> list[np.ndarray]:
    hashes = [words.hashes(), *(words.hashes(length) for length in STEM_LENGTHS)]
    return [
        hash_to_bucket(hashed + np.uint64(feature_type), FEATURE_BITS)
        for feature_type, hashed in enumerate(hashes)
    ]


def _has_previous_word(words: WordBatch) -> np.ndarray:
    return np.diff(words.text, prepend=-1) == 0


def _extract_spans(
    words: WordBatch, marginals: np.ndarray, threshold: float
) -> list[list[tuple]]:
    """For each text, return the offsets and maximum marginal of every run of words at or above ``threshold``."""
    is_toxic = marginals >= threshold
    continues_span = is_toxic & np.roll(is_toxic, 1) & _has_previous_word(words)
    spans = [[] for _ in words.text_start[1:]]
    for first, last in zip(
        np.flatnonzero(is_toxic & ~continues_span),
        np.flatnonzero(is_toxic & ~np.roll(continues_span, -1)),
    ):
        text_offset = words.text_start[words.text[first]]
        span = (
            words.start[first] - text_offset,
            words.end[last] - text_offset,
            marginals[first : last + 1].max(),
        )
        spans[words.text[first]].append(span)
    return spans


def _encode_examples(shard: pa.Table) -> tuple[np.ndarray, ...]:
    """Return the hash, features, has-previous-word flag and tag of every word in a shard of examples."""
    spans_iter = iter(shard["spans"].to_pylist())
    encoded_batches = []
    for texts in batch_texts(shard["text"]):
        words = WordBatch(texts)
        in_span = np.zeros(len(words.codes), bool)
        for text_offset, text, text_spans in zip(words.text_start, texts, spans_iter):
            for span in text_spans:
                in_span[text_offset : text_offset + len(text)][
                    span["start"] : span["end"]
                ] = True
        encoded_batches.append(
            (
                words.hashes(),
                np.stack(_extract_features(words), axis=1),
                _has_previous_word(words),
                in_span[words.start],
            )
        )
    return tuple(map(np.concatenate, zip(*encoded_batches)))


def _compute_adagrad_update(
    weights: np.ndarray, shard: pa.Table, steps: int, l2_penalty: float = 0.05
) -> np.ndarray:
    """Run AdaGrad to increase the likelihood of a shard's tags and return the weight delta."""
    hashes, features, has_previous, tags = _encode_examples(shard)
    _, first_indices, word_ids = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    active_indices, features = np.unique(features[first_indices], return_inverse=True)
    active_indices = np.append(active_indices, [_BIAS, _TRANSITION])
    local_weights = weights[active_indices].astype(float)
    squared_grad_sum = np.full(len(active_indices), 0.1)
    n_toxic_pairs = np.count_nonzero(tags & np.roll(tags, 1) & has_previous)
    for _ in range(steps):
        scores = local_weights[features].sum(axis=1)[word_ids] + local_weights[_BIAS]
        unary_marginals, pairwise_marginals = forward_backward(
            scores, local_weights[_TRANSITION], has_previous
        )
        residuals = np.bincount(word_ids, tags - unary_marginals, len(first_indices))
        gradient = (
            np.bincount(
                features.ravel(),
                residuals.repeat(features.shape[1]),
                len(active_indices),
            )
            - l2_penalty * local_weights
        )
        gradient[[_BIAS, _TRANSITION]] = (
            residuals.sum(),
            n_toxic_pairs - pairwise_marginals.sum(),
        )
        squared_grad_sum += gradient**2
        local_weights += gradient / np.sqrt(squared_grad_sum)
    delta = np.zeros_like(weights)
    delta[active_indices] = local_weights - weights[active_indices]
    # Zero out negligible updates so they do not dilute other shards' updates during parameter mixing.
    return np.where(np.abs(delta) > 0.02, delta, 0.0)
