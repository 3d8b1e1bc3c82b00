"""Language identification with a nearest-centroid classifier.

Each text is represented as a unit vector of TF-IDF weights over hashed character n-grams. Each language has several
centroids, fitted by spherical k-means, because its texts vary in style and length. A text is rejected if it is much
farther from its nearest centroid than is typical for that language's training texts of the same size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.expressions import valid_utf8_text, apply_text_udf, batch_texts
from cardlake.llm.frames import stored, with_struct_fields
from cardlake.llm.words import SPACE, code_points, normalize_code_points
from cardlake.operators.ranking import top_per_group

UNDETERMINED_LANGUAGE = "und"
MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 16

# Every task holds all centroids in memory, at 256 KB each.
MAX_CENTROIDS = 1024

_NUM_FEATURES = 1 << FEATURE_BITS

# Text size is measured as log2 of the number of distinct features.
_SIZE_BUCKETS = np.arange(FEATURE_BITS + 1)


@dataclass(frozen=True)
class LanguageModel:
    """Per-feature IDF weights and a ``centroids`` matrix with one column per entry of ``languages``.

    ``usual`` has one row per entry: the median cosine similarity of that language's texts in each size bucket.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    usual: np.ndarray


def train_language_model(
    docs: DataFrame, num_centroids: int = 4, max_per_language: int = 1000
) -> LanguageModel:
    """Train a model on the rows of ``docs`` that have a ``lang`` and a text with at least one letter.

    Document frequencies use all of these rows. Each language's ``num_centroids`` centroids and median similarities
    are fitted on at most ``max_per_language`` distinct texts; duplicates and unusable rows do not count toward
    that limit. If there are no usable rows, the model has no languages.
    """
    is_usable = F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    labeled = docs.filter(is_usable).select(
        "lang", valid_utf8_text().alias("text"), F.xxhash64("doc_id").alias("copy")
    )
    idf = _compute_idf(labeled)

    def fit(key: tuple, sample: pa.Table) -> pa.Table:
        centroids, medians = _spherical_kmeans(
            [_tfidf_vector(text, idf) for text in sorted(sample["text"].to_pylist())],
            num_centroids,
        )
        return pa.table(
            {
                "lang": [key[0].as_py()] * len(centroids),
                "centroid": list(centroids),
                "usual": [medians] * len(centroids),
            }
        )

    sample = _sample_per_language(
        labeled, max_per_language, MAX_CENTROIDS // num_centroids
    )
    fitted = sample.groupBy("lang").applyInArrow(
        fit, "lang string, centroid array<float>, usual array<double>"
    )
    fitted = fitted.toArrow().sort_by("lang")
    matrix, medians = (
        fitted[name].combine_chunks().flatten().to_numpy()
        for name in ("centroid", "usual")
    )
    languages = fitted["lang"].to_pylist()
    return LanguageModel(
        idf,
        matrix.reshape(-1, _NUM_FEATURES).T.copy(),
        languages,
        medians.reshape(-1, len(_SIZE_BUCKETS)),
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, min_share: float = 0.6
) -> DataFrame:
    """Add the ``nearest`` language, the cosine similarity to its centroid as ``score``, ``rejected`` and ``language``.

    A text is rejected if its score is below ``min_share`` times the language's median for texts of that size.
    ``language`` is then ``und``.

    Each row is classified independently on its full text, so ids and duplicates have no effect. Null texts and texts
    without letters are rejected with score 0 and nearest ``und``, as are all texts if the model has no languages.
    Ties go to the first language in the model. A long text needs about 60 times its size in memory. Empty input
    returns no rows.
    """

    def classify(text: str) -> tuple[str, float, bool]:
        if not model.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED_LANGUAGE, 0.0, True
        features, weights = _tfidf_vector(text, model.idf)
        cosines = weights @ model.centroids.take(features, axis=0)
        best = cosines.argmax()
        median = np.interp(np.log2(len(features)), _SIZE_BUCKETS, model.usual[best])
        return (
            model.languages[best],
            min(1.0, float(cosines[best])),
            bool(cosines[best] < min_share * median),
        )

    schema = "nearest string, score double, rejected boolean"
    prediction = apply_text_udf(
        lambda: lambda texts: list(map(classify, texts)), schema
    )
    language = F.when(F.col("rejected"), UNDETERMINED_LANGUAGE).otherwise(
        F.col("nearest")
    )
    return with_struct_fields(docs, prediction).withColumn("language", language)


def _ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed n-gram features and their counts, after normalizing the text and collapsing spaces."""
    codes = normalize_code_points(code_points(f" {text} "))
    codes = codes[np.append(True, (codes[1:] != SPACE) | (codes[:-1] != SPACE))]
    hashes = np.ones(len(codes) + 1, np.uint32)
    ngrams = []
    for offset in range(min(MAX_NGRAM_LENGTH, len(codes))):
        hashes = (hashes[:-1] ^ codes[offset:]) * np.uint32(0x9E3779B1)
        ngrams.append(hashes >> (32 - FEATURE_BITS))
    return np.unique(np.concatenate(ngrams), return_counts=True)


def _tfidf_vector(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    features, counts = _ngram_counts(text)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return features, weights / np.linalg.norm(weights)


def _compute_idf(labeled: DataFrame) -> np.ndarray:
    """Compute IDF weights from per-task document frequencies, with the total document count as an extra feature."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(_NUM_FEATURES + 1, np.int64)
        for batch in batches:
            doc_freqs[_NUM_FEATURES] += batch.num_rows
            for texts in batch_texts(batch["text"]):
                features = np.concatenate([_ngram_counts(text)[0] for text in texts])
                doc_freqs += np.bincount(features, minlength=_NUM_FEATURES + 1)
        seen = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"feature": seen, "documents": doc_freqs[seen]})

    partial_counts = labeled.select("text").mapInArrow(
        count_documents, "feature bigint, documents bigint"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_freqs = np.zeros(_NUM_FEATURES + 1)
    doc_freqs[totals["feature"].to_numpy()] = totals["documents"].to_numpy()
    return (
        1 + np.log((1 + doc_freqs[_NUM_FEATURES]) / (1 + doc_freqs[:_NUM_FEATURES]))
    ).astype(np.float32)


def _sample_per_language(
    labeled: DataFrame, sample_size: int, max_languages: int
) -> DataFrame:
    """Sample the ``sample_size`` distinct texts with the lowest hashes from each language.

    Sampling and the choice among duplicates use only hashes. The selected texts are joined back afterwards.
    """
    hashed = labeled.withColumn("draw", F.xxhash64("text"))
    distinct = stored(
        hashed.groupBy("lang", "draw").agg(F.min("copy").alias("copy")), "text-hashes"
    )
    sizes = distinct.groupBy("lang").count()
    if sizes.count() > max_languages:
        raise ValueError(
            f"There are more than {max_languages} languages. Ask for fewer centroids."
        )
    # Distinct hashes are uniformly distributed, so only about twice the sample size needs ranking at any input size.
    expected_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("count")
    candidates = (
        distinct.join(F.broadcast(sizes), "lang")
        .filter(expected_rank < 2 * sample_size + 50)
        .drop("count")
    )
    sampled = top_per_group(candidates, ["lang"], ["draw"], sample_size)
    return (
        hashed.join(F.broadcast(sampled), sampled.columns)
        .select("lang", "text")
        .distinct()
    )


def _spherical_kmeans(
    vectors: list[tuple], k: int, iterations: int = 8
) -> tuple[np.ndarray, np.ndarray]:
    """Run spherical k-means, initialized with equal-sized clusters ordered by text size.

    Returns the centroids and the median cosine similarity for each size bucket.
    """
    features, weights = map(np.concatenate, zip(*vectors))
    lengths = np.array([len(indices) for indices, _ in vectors])
    starts = np.cumsum(lengths) - lengths
    labels = (
        lengths.argsort(kind="stable").argsort() * min(k, len(vectors)) // len(vectors)
    )
    for _ in range(iterations):
        feature_labels = labels.repeat(lengths)
        sums = np.array(
            [
                np.bincount(
                    features, weights * (feature_labels == label), _NUM_FEATURES
                )
                for label in np.unique(labels)
            ]
        )
        centroids = (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(
            np.float32
        )
        cosines = np.array(
            [
                np.add.reduceat(weights * centroid[features], starts)
                for centroid in centroids
            ]
        )
        labels = cosines.argmax(axis=0)
    sizes = np.rint(np.log2(lengths))
    medians = [
        np.median(cosines.max(axis=0)[sizes == size]) for size in np.unique(sizes)
    ]
    bucket_medians = np.interp(_SIZE_BUCKETS, np.unique(sizes), medians)
    # Below the smallest observed size, assume the similarity scales with the square root of the feature count.
    return centroids, bucket_medians * np.minimum(
        1.0, 2.0 ** ((_SIZE_BUCKETS - sizes.min()) / 2)
    )
