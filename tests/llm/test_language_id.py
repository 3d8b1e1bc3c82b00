import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardlake.llm.language_id import (
    FEATURE_BITS,
    identify_language,
    train_language_model,
)
from tests.llm.support import (
    collect_by_id,
    documents,
    listed,
    make_edge_case_documents,
    generate_text,
)
from tests.support import rows

# Consonants and vowels for each synthetic language. The last language uses two scripts.
LANGUAGES = {
    "north": [("bdfgklmnprstvw", "aeiou")],
    "south": [("bcdlmnprstvz", "aeioé")],
}
LANGUAGES["east"] = [("бвгдклмн", "аеиоу"), ("βγδκλμν", "αειου")]


def examples(start_id: int, count: int) -> list[tuple]:
    doc_ids = range(start_id, start_id + count)
    return [
        (n, generate_text(n, 8 + n % 30 * 6, *scripts[n % len(scripts)]), lang)
        for lang, scripts in LANGUAGES.items()
        for n in doc_ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_examples = [
        (1, None, "none"),
        (2, "12 !", "none"),
        (None, "a text without a language", None),
    ]
    return train_language_model(
        documents(spark, examples(0, 90) + invalid_examples, clashing=True),
        max_per_language=40,
    )


def test_each_language_has_multiple_unit_norm_centroids(model):
    assert set(model.languages) == set(LANGUAGES) and all(
        model.languages.count(lang) > 1 for lang in LANGUAGES
    )
    assert np.linalg.norm(model.centroids, axis=0) == pytest.approx(1, abs=1e-3)


def test_identifies_language_of_held_out_texts(spark, model):
    predictions = listed(identify_language(documents(spark, examples(1000, 60)), model))
    assert all(
        row["nearest"] == row["lang"] and 0 < row["score"] <= 1 for row in predictions
    )
    assert sum(row["rejected"] for row in predictions) <= 2


def reference_features(text: str) -> Counter:
    padded, features = f" {text} ", Counter()
    for start in range(len(padded)):
        ngram_hash = 1
        for character in padded[start : start + 4]:
            ngram_hash = (ngram_hash ^ ord(character)) * 0x9E3779B1 % 2**32
            features[ngram_hash >> 32 - FEATURE_BITS] += 1
    return features


def test_scores_match_tf_idf_cosine_similarity(spark, model):
    texts = [text for _, text, _ in examples(0, 90)]
    doc_freq = Counter(
        feature for text in texts for feature in reference_features(text)
    )
    for row in listed(identify_language(documents(spark, examples(2000, 5)), model)):
        vector = {
            feature: (1 + math.log(count))
            * (1 + math.log((1 + len(texts)) / (1 + doc_freq[feature])))
            for feature, count in reference_features(row["text"]).items()
        }
        similarities = sum(
            weight * model.centroids[feature] for feature, weight in vector.items()
        ) / math.hypot(*vector.values())
        assert (row["nearest"], row["score"]) == (
            model.languages[similarities.argmax()],
            pytest.approx(similarities.max(), abs=1e-4),
        )


def test_training_is_robust_to_many_duplicate_and_null_texts(spark):
    valid_docs = documents(spark, examples(0, 20))
    is_duplicate = F.col("id") % 2 == 0
    noise_docs = spark.range(60_000).select(
        "id",
        F.when(is_duplicate, "ba"),
        F.when(is_duplicate, "north").otherwise("south"),
    )
    model = train_language_model(
        valid_docs.select("doc_id", "text", "lang").union(noise_docs),
        max_per_language=40,
    )
    assert rows(identify_language(valid_docs, model), "lang", "nearest") == {
        (lang, lang): 20 for lang in LANGUAGES
    }


def test_breaks_language_ties_alphabetically(spark):
    docs = documents(spark, [(1, "the same words", "b"), (2, "the same words", "a")])
    assert rows(identify_language(docs, train_language_model(docs)), "nearest") == {
        ("a",): 2
    }


def test_rejects_unknown_language(spark, model):
    docs = documents(
        spark,
        [(1, generate_text(1, 200, "hjqxzt", "yäöa")), (2, "東京は日本の首都です")],
    )
    predictions = collect_by_id(identify_language(docs, model)).values()
    assert all(
        row["rejected"] and row["language"] == "und" and row["nearest"] in LANGUAGES
        for row in predictions
    )


def test_handles_edge_cases(spark, model):
    predictions = identify_language(
        documents(spark, make_edge_case_documents(), clashing=True), model
    )
    non_alphabetic = predictions.filter("doc_id <= 4")
    assert rows(non_alphabetic, "nearest", "score", "rejected") == {
        ("und", 0.0, True): 4
    }
    assert rows(
        predictions.filter("doc_id IN (6, 7, 8) OR doc_id IS NULL"), "language"
    ) == {("north",): 6}


def test_model_without_examples_predicts_undetermined(spark):
    docs = documents(spark, [(1, "words", None)])
    assert rows(identify_language(docs, train_language_model(docs)), "language") == {
        ("und",): 1
    }
