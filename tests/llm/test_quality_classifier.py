import numpy as np
import pytest

from cardlake.llm import quality_classifier as classifier
from tests.llm.support import (
    collect_by_id,
    documents,
    labels,
    listed,
    make_edge_case_documents,
    generate_text,
)
from tests.support import values

# Synthetic spam, inserted as one passage into every third document.
SPAM = "BUY!! NOW!! $$$ " * 25


def example(doc_id: int) -> str:
    passages = [
        generate_text(10 * doc_id + index, 75) for index in range(2 + doc_id % 5)
    ]
    if doc_id % 3 == 0:
        passages.insert(doc_id % 2 * len(passages), SPAM)
    return " ".join(passages)


def train(spark, n_partitions: int):
    docs = documents(
        spark, [(n, example(n)) for n in range(600)] + [(600, None)], clashing=True
    )
    labels_df = labels(
        spark,
        [(n, int(n % 3 > 0)) for n in range(601)] + [(None, 1), (1, None), (2, 1)],
    )
    return classifier.train_quality_model(
        docs.repartition(n_partitions), labels_df, passes=2
    )


@pytest.fixture(scope="module")
def model(spark):
    return train(spark, 2)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    features, sizes = classifier.passage_features([example(0), example(1), ""])
    weights = rng.normal(0, 0.3, len(classifier.initialize_weights()))
    targets = np.array([0, 1, 1])

    def compute_loss(params):
        score = classifier.forward_pass(params, features, sizes).score
        return -np.log(np.where(targets, score, 1 - score)).mean()

    gradient = classifier.loss_gradient(weights, features, sizes, targets)
    for direction in rng.normal(0, 1e-6, (5, len(weights))):
        assert 2 * gradient @ direction == pytest.approx(
            compute_loss(weights + direction) - compute_loss(weights - direction),
            rel=1e-4,
        )


def test_scores_match_unbatched_reference(spark, model):
    layers = classifier._layer_views(model.weights.astype(float))
    for row in listed(
        classifier.score_quality(
            documents(spark, [(n, example(n)) for n in range(800, 812)]), model
        )
    ):
        passages, _ = classifier.passage_features([row["text"]])
        embeddings = [
            np.tanh(passage @ layers.encoder + layers.encoder_bias)
            for passage in passages
        ]
        exp_logits = [
            np.exp(
                np.tanh(embedding @ layers.content)
                / (1 + np.exp(-embedding @ layers.gate))
                @ layers.attention
            )
            for embedding in embeddings
        ]
        odds = np.exp(
            np.average(embeddings, axis=0, weights=exp_logits) @ layers.output
            + layers.output_bias[0]
        )
        assert row["attention"] == pytest.approx(
            [weight / sum(exp_logits) for weight in exp_logits], abs=1e-4
        )
        assert row["score"] == pytest.approx(odds / (1 + odds), abs=1e-4)


def test_spam_passage_determines_prediction_and_has_highest_attention(spark, model):
    result = collect_by_id(
        classifier.score_quality(
            documents(spark, [(n, example(n)) for n in range(700, 790)]), model
        )
    )
    assert all((row["score"] >= 0.5) == (n % 3 > 0) for n, row in result.items())
    spam_first_attention = [
        row["attention"][:: -1 if n % 2 else 1]
        for n, row in result.items()
        if n % 3 == 0
    ]
    assert all(np.argmax(attention) == 0 for attention in spam_first_attention)


def test_training_is_independent_of_partitioning(spark, model):
    assert np.array_equal(train(spark, 5).weights, model.weights)


def test_handles_edge_case_documents(spark, model):
    result = listed(
        classifier.score_quality(
            documents(spark, make_edge_case_documents(), clashing=True), model
        )
    )
    assert len(result) == len(make_edge_case_documents())
    for row in result:
        assert 0 <= row["score"] <= 1 and sum(row["attention"]) == pytest.approx(
            1, abs=1e-3
        )
        assert len(row["attention"]) == max(
            1, round((len(row["text"] or "") + 1) / classifier.PASSAGE_LENGTH)
        )


def test_model_trained_without_labels_scores_one_half(spark):
    docs = documents(spark, [(1, None), (2, "some words")])
    untrained_model = classifier.train_quality_model(docs, labels(spark, []))
    assert values(classifier.score_quality(docs, untrained_model), "score") == [
        0.5,
        0.5,
    ]
