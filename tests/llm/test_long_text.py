"""Tests that multi-megabyte texts are not truncated. The texts and the trailing toxic word are synthetic."""

import pytest
from pyspark.sql import functions as F

from cardlake.llm.language_id import identify_language, train_language_model
from cardlake.llm.quality_classifier import (
    PASSAGE_LENGTH,
    QualityModel,
    initialize_weights,
    score_quality,
)
from cardlake.llm.quality_rules import evaluate_quality
from cardlake.llm.toxicity import tag_toxicity, train_tagger
from tests.llm.support import documents, generate_text
from tests.support import run_concurrently

OTHER_SCRIPT = ("бвгдклмн", "аеиоу")

# The text is mostly Cyrillic, which an operator only detects if it reads past the first 50,000 words.
LONG_TEXT = (
    f"{'ba ' * 50_000}{(generate_text(1, 10_000, *OTHER_SCRIPT) + ' ') * 90}zyxx"
)


def last_span_end(docs):
    examples = [(f"ba zyxx {n}", 1, [(3, 7)]) for n in range(20)]
    schema = "text string, label int, spans array<struct<start: int, end: int>>"
    tagger = train_tagger(docs.sparkSession.createDataFrame(examples, schema), passes=1)
    return tag_toxicity(docs, tagger).select(F.element_at("spans", -1)["end"])


def language(docs):
    training_docs = documents(
        docs.sparkSession,
        [
            (1, generate_text(2, 300), "north"),
            (2, generate_text(2, 300, *OTHER_SCRIPT), "east"),
        ],
    )
    return identify_language(docs, train_language_model(training_docs)).select(
        "nearest"
    )


OPERATOR_CASES = {
    "words": (lambda docs: evaluate_quality(docs).select("n_words"), 950_001),
    "passages": (
        lambda docs: score_quality(docs, QualityModel(initialize_weights())).select(
            F.size("attention")
        ),
        round((len(LONG_TEXT) + 1) / PASSAGE_LENGTH),
    ),
    "last_span_end": (last_span_end, len(LONG_TEXT)),
    "language": (language, "east"),
}


@pytest.fixture(scope="module")
def found(request, spark):
    docs = documents(spark, [(1, LONG_TEXT)])
    return run_concurrently(
        request, lambda name: OPERATOR_CASES[name][0](docs).collect()
    )


@pytest.mark.parametrize("name", OPERATOR_CASES)
def test_processes_long_text_without_truncation(found, name):
    assert len(LONG_TEXT.encode()) > 8_000_000 and found[name].result() == [
        (OPERATOR_CASES[name][1],)
    ]
