import math
import random
from itertools import product

import numpy as np
import pytest

from cardlake.llm import toxicity
from cardlake.llm.words import WordBatch
from tests.llm.support import (
    collect_by_id,
    documents,
    labels,
    listed,
    make_edge_case_documents,
    generate_text,
)

# Synthetic toxic terms: one standalone word and several variants of a shared stem.
INSULTS = ["zyxx", *(f"quorch{suffix}" for suffix in ("a", "en", "ig", "os", "ul"))]


def example(doc_id: int) -> str:
    words = generate_text(doc_id, 60).split()
    rng = random.Random(doc_id)
    for _ in range(0 if doc_id % 5 else rng.randint(1, 3)):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def tagger(spark):
    docs = documents(
        spark,
        [(n, example(n)) for n in range(700)] + make_edge_case_documents()[:3],
        clashing=True,
    )
    label_rows = [(n, int(n % 5 == 0)) for n in range(600)] + [
        (None, 1),
        (3, None),
        (4, 0),
        (9999, 1),
    ]
    return toxicity.train_from_documents(docs, labels(spark, label_rows))


def test_marginals_match_brute_force_enumeration():
    scores = np.random.default_rng(1).normal(0, 2, 9)
    transition = 1.3
    has_previous = np.array([0, 1, 1, 1, 0, 0, 1, 1, 1], bool)
    tag_sequences = np.array(list(product([0, 1], repeat=9)))
    pairs = tag_sequences * np.roll(tag_sequences, 1, axis=1) * has_previous
    potentials = np.exp(tag_sequences @ scores + transition * pairs.sum(axis=1))
    unary_marginals, pairwise_marginals = toxicity.forward_backward(
        scores, transition, has_previous
    )
    assert unary_marginals == pytest.approx(
        potentials @ tag_sequences / potentials.sum()
    )
    assert pairwise_marginals == pytest.approx(potentials @ pairs / potentials.sum())


def test_forward_backward_is_exact_on_long_sequence():
    scores = np.random.default_rng(2).normal(-6, 0.3, 1000)
    transition_potential = math.exp(6)
    odds = 0.0
    for score in scores:
        odds = math.exp(score) * (1 + transition_potential * odds) / (1 + odds)
    unary_marginals, _ = toxicity.forward_backward(scores, 6, np.arange(1000) > 0)
    assert unary_marginals[-1] == pytest.approx(odds / (1 + odds), rel=1e-9)


def test_classifies_held_out_documents_correctly(spark, tagger):
    result = collect_by_id(
        toxicity.tag_toxicity(
            documents(spark, [(n, example(n)) for n in range(600, 800)]), tagger
        )
    )
    assert [n for n in sorted(result) if result[n]["score"] >= 0.3] == list(
        range(600, 800, 5)
    )


def test_scores_match_brute_force_enumeration(spark, tagger):
    texts = ["ba zyxx quorchen de ki", "mo lu ta", "quorchette ba ba ba zyxx ne"]
    for row in listed(
        toxicity.tag_toxicity(documents(spark, list(enumerate(texts))), tagger)
    ):
        words, (bias, transition) = row["text"].split(), tagger.weights[-2:]
        emissions = [
            bias
            + tagger.weights[
                np.ravel(toxicity._extract_features(WordBatch([word])))
            ].sum()
            for word in words
        ]
        tag_sequences = np.array(list(product([0, 1], repeat=len(words))))
        potentials = np.exp(
            tag_sequences @ emissions
            + transition * (tag_sequences[:, 1:] * tag_sequences[:, :-1]).sum(axis=1)
        )
        marginals = sorted(potentials @ tag_sequences / potentials.sum(), reverse=True)
        toxic_mass = sum(marginal for marginal in marginals if marginal > 0.1)
        log_length = math.log10(1 + len(words)) - 2.5
        features = [
            1,
            *marginals[:3],
            -math.log10(1.0001 - marginals[0]),
            math.log1p(toxic_mass),
            marginals[0] * log_length,
        ]
        assert row["score"] == pytest.approx(
            1 / (1 + math.exp(-tagger.score_weights @ features)), abs=1e-4
        )


def test_spans_locate_toxic_terms_by_code_point_offset(spark, tagger):
    texts = [
        "😀 é, ZYXX quorchen! ba",
        f"{generate_text(1, 100_000)} quorchos",
        "ba quorchette ba",
        generate_text(2, 100_000),
    ]
    result = collect_by_id(
        toxicity.tag_toxicity(documents(spark, list(enumerate(texts))), tagger)
    )
    span_texts = [
        [text[span["start"] : span["end"]] for span in result[n]["spans"]]
        for n, text in enumerate(texts)
    ]
    assert span_texts == [["ZYXX quorchen"], ["quorchos"], ["quorchette"], []]
    assert result[1]["score"] >= 0.3 > result[3]["score"]


def test_tagger_learns_context_from_labelled_spans(spark):
    texts = [
        (f"{generate_text(n, 20)} ", "grim toad" if n % 2 else "toad")
        for n in range(200)
    ]
    examples = [
        (prefix + suffix, n % 2, [(len(prefix), len(prefix + suffix))][: n % 2])
        for n, (prefix, suffix) in enumerate(texts)
    ]
    train_df = spark.createDataFrame(
        examples, "text string, label int, spans array<struct<start: int, end: int>>"
    )
    docs = documents(spark, [(1, "ba grim toad"), (2, "ba toad")])
    result = collect_by_id(toxicity.tag_toxicity(docs, toxicity.train_tagger(train_df)))
    assert [(span["start"], span["end"]) for span in result[1]["spans"]] == [
        (3, 12)
    ] and not result[2]["spans"]


def test_handles_edge_case_documents(spark, tagger):
    result = listed(
        toxicity.tag_toxicity(
            documents(spark, make_edge_case_documents(), clashing=True), tagger
        )
    )
    assert len(result) == len(make_edge_case_documents()) and all(
        0 <= row["score"] < 0.3 and not row["spans"] for row in result
    )


def test_tagger_trained_without_toxic_examples_flags_nothing(spark):
    docs = documents(spark, [(1, None), (2, "zyxx")])
    result = listed(
        toxicity.tag_toxicity(
            docs, toxicity.train_from_documents(docs, labels(spark, [(1, 0)]))
        )
    )
    assert all(row["score"] < 0.3 and not row["spans"] for row in result)
