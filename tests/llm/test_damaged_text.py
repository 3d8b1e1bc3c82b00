"""Tests for invalid UTF-8 in crawled text, which Spark passes through but Python cannot decode."""

import pytest
from pyspark.sql import functions as F

from cardlake.llm.language_id import identify_language, train_language_model
from cardlake.llm.quality_classifier import score_quality, train_quality_model
from cardlake.llm.quality_rules import drop_low_quality, evaluate_quality
from cardlake.llm.simhash import fingerprint
from cardlake.llm.toxicity import tag_toxicity, train_tagger
from tests.llm.support import labels, generate_text
from tests.support import rows, run_concurrently

# Deliberately corrupted with an invalid byte and a truncated multi-byte sequence.
INVALID_UTF8 = b"caf\xe9 " + generate_text(1, 60).encode() + b" \xe6\x9d"
REPAIRED_UTF8 = INVALID_UTF8.decode(errors="replace").encode()


def toxicity(docs):
    examples = docs.withColumns(
        {
            "label": F.lit(0),
            "spans": F.array().cast("array<struct<start: int, end: int>>"),
        }
    )
    return tag_toxicity(docs, train_tagger(examples, passes=1)).select("score")


def quality(docs):
    return score_quality(
        docs, train_quality_model(docs, labels(docs.sparkSession, [(0, 1)]), passes=1)
    ).select("score")


OPERATORS = {
    "fingerprint": lambda docs: docs.select(fingerprint().alias("fingerprint")),
    "rules": lambda docs: evaluate_quality(docs).select(
        "n_words", "word_chars", "ratio"
    ),
    "language": lambda docs: identify_language(docs, train_language_model(docs)).select(
        "nearest", "score"
    ),
    "toxicity": toxicity,
    "quality": quality,
}


def corpus(spark, *texts: bytes):
    binary_df = spark.createDataFrame(
        list(enumerate(texts)), "doc_id bigint, text binary"
    )
    return binary_df.withColumns(
        {"text": F.col("text").cast("string"), "lang": F.lit("en")}
    )


@pytest.fixture(scope="module")
def results(request, spark):
    return run_concurrently(
        request,
        lambda name: rows(OPERATORS[name](corpus(spark, INVALID_UTF8, REPAIRED_UTF8))),
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_treats_invalid_bytes_as_replacement_character(results, name):
    assert list(results[name].result().values()) == [2]


def test_quality_filter_preserves_original_bytes(spark):
    assert (
        drop_low_quality(corpus(spark, INVALID_UTF8))
        .select(F.col("text").cast("binary"))
        .first()[0]
        == INVALID_UTF8
    )
