"""Validate clustering, estimates and models against brute-force references and held-out data."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardlake.plans.history import identity
from cardlake.plans.learning import anomalies, rarity, texts
from cardlake.plans.statistics import daily
from cardlake.sources.tables import InputTables
from tests import brute_force
from tests.support import card, make_df, page, read_rows, rows, values, write_tables


def test_artist_alias_groups_match_brute_force(spark, data_dir):
    counts = Counter(
        card["artist"]
        for card in brute_force.raw_cards(read_rows(data_dir, "raw_pages"))
    )
    normalized_names = {
        artist: re.sub(" +", " ", artist.lower()).strip(" ")
        for artist in counts
        if (artist or "").strip(" ")
    }

    def is_alias_pair(*artists):
        first, second = (normalized_names[artist] for artist in artists)
        return first == second or (
            min(len(first), len(second)) >= 8
            and brute_force.edit_distance(first, second, 1) == 1
        )

    assert rows(identity.artist_alias_groups(spark, data_dir)) == Counter(
        (
            artist,
            counts[artist],
            min(group, key=lambda member: (-counts[member], member)),
            len(group),
        )
        for group in brute_force.groups(normalized_names, is_alias_pair)
        for artist in group
    )


def test_approx_distinct_counts_are_within_tolerance(spark, tmp_path):
    rng = random.Random(0)

    def generate_cards():
        return [
            card(f"n{rng.randrange(500)}", id=f"i{rng.randrange(10**5)}", artist="")
            for _ in range(500)
        ]

    pages = [
        page(page_id, day_number, *generate_cards())
        for page_id, day_number in enumerate([1, 2, 7, 8, 9] * 12)
    ]
    pages += [page(100, 20), page(101, 21, None)]
    cards = brute_force.raw_cards(pages)
    estimates = daily.approx_distinct_cards(
        spark, write_tables(tmp_path, raw_pages=pages)
    ).collect()
    assert len({row[:3] for row in estimates}) == len(estimates) == 7 * 9
    for row in estimates:
        window_days = {"day": 1, "week": 7, "to_date": 999}[row.period]
        exact_count = len(
            {
                card[row.field]
                for card in cards
                if 0 <= (row.snapshot_date - card["day"]).days < window_days
            }
            - {""}
        )
        assert abs(row.estimate - exact_count) <= 0.05 * exact_count


def test_similar_cards_have_exact_jaccard_scores_and_near_optimal_top_k(
    spark, data_dir
):
    word_sets = defaultdict(frozenset)
    for served_card in read_rows(data_dir, "served_cards"):
        if served_card["name"] is not None and brute_force.words(
            served_card["text"] or ""
        ):
            word_sets[served_card["name"]] |= brute_force.words(served_card["text"])
    exact_scores = defaultdict(dict)
    for (name, words), (other_name, other_words) in permutations(word_sets.items(), 2):
        if 2 * len(words & other_words) >= len(words | other_words):
            exact_scores[name][other_name] = len(words & other_words) / len(
                words | other_words
            )
    suggestions = defaultdict(list)
    for row in sorted(
        texts.similar_card_suggestions(spark, data_dir).collect(),
        key=lambda row: row.hit_no,
    ):
        suggestions[row.name].append((-row.similarity, row.similar_name))
        assert (row.similarity, row.hit_no) == (
            exact_scores[row.name][row.similar_name],
            len(suggestions[row.name]),
        )
    assert all(
        hits == sorted(set(hits)) and len(hits) <= 5 for hits in suggestions.values()
    )
    optimal_total = sum(
        sum(sorted(scores.values())[-5:]) for scores in exact_scores.values()
    )
    assert (
        -sum(similarity for hits in suggestions.values() for similarity, _ in hits)
        >= 0.9 * optimal_total
        > 0
    )


def test_theme_quality_is_comparable_to_k_means_with_restarts(
    spark, sample_dir, tmp_path
):
    themes = texts.topic_table(spark, str(tmp_path))
    assignments = texts.fit_topics(
        InputTables(spark, sample_dir).served_cards(), themes
    ).collect()
    text_counts = Counter(
        card["text"] for card in read_rows(sample_dir, "served_cards")
    )
    expected_counts = {
        text: count
        for text, count in text_counts.items()
        if brute_force.words(text or "")
    }
    assert {row.text: row.row_count for row in assignments} == expected_counts

    word_sets = [brute_force.words(row.text) for row in assignments]
    vocabulary = sorted(frozenset.union(*word_sets))
    vectors = np.array(
        [
            [(word in words) / len(words) ** 0.5 for word in vocabulary]
            for words in word_sets
        ]
    )

    def between_cluster_sum_of_squares(labels):
        clusters = (vectors[labels == label] for label in set(labels))
        return sum(
            len(cluster) * np.sum((cluster.mean(0) - vectors.mean(0)) ** 2)
            for cluster in clusters
        )

    def run_k_means(seed):
        centroids = vectors[
            np.random.default_rng(seed).choice(len(vectors), 8, replace=False)
        ]
        for _ in range(50):
            labels = np.argmin(
                (centroids**2).sum(1) - 2 * vectors @ centroids.T, axis=1
            )
            centroids = np.array([vectors[labels == k].mean(0) for k in set(labels)])
        return labels

    assert between_cluster_sum_of_squares(
        np.array([row.theme for row in assignments])
    ) >= 0.7 * max(
        between_cluster_sum_of_squares(run_k_means(seed)) for seed in range(10)
    )
    assert rows(themes.read(), "theme", "text_count") == Counter(
        Counter(row.theme for row in assignments).items()
    )
    assert all(
        len(typical_words) == 10
        for [typical_words] in themes.read().select("typical_words").collect()
    )


def test_fewer_texts_than_themes(spark, tmp_path):
    served_cards = [
        {"text": text} for text in ("Draw a card.", "a CARD, draw", "Rest", "123", None)
    ]
    assignments_df = texts.cluster_card_themes(
        spark, write_tables(tmp_path, served_cards=served_cards)
    )
    themes = dict(assignments_df.drop("row_count").collect())
    assert (
        len(themes) == 3
        and themes["Draw a card."] == themes["a CARD, draw"] != themes["Rest"]
    )


def test_rarity_model_beats_baseline_without_label_leakage(spark, sample_dir, tmp_path):
    cards_df = rarity.build_labelled_cards(InputTables(spark, sample_dir).raw_pages())
    majority_class = rarity.train(cards_df, str(tmp_path / "model"))
    predictions_df = rarity.predict(cards_df, str(tmp_path / "model"))
    report = rarity.evaluate(predictions_df, majority_class)
    assert report.test_rows >= 150 and report.accuracy >= report.baseline + 0.1

    mislabelled_df = cards_df.withColumn(
        "rarity", F.when(F.col("split") == "test", "Wrong").otherwise(F.col("rarity"))
    )
    rarity.train(mislabelled_df, str(tmp_path / "again"))
    retrained_predictions_df = rarity.predict(mislabelled_df, str(tmp_path / "again"))
    assert rows(retrained_predictions_df, "id", "predicted_rarity") == rows(
        predictions_df, "id", "predicted_rarity"
    )


@pytest.mark.parametrize(("known", "expected"), [("Rare", "Rare"), ("", None)])
def test_rarity_with_one_label_or_none(spark, tmp_path, known, expected):
    pages = [page(1, 1, card("Ring", rarity=known), card("Bell"), {"id": "bare"})]
    predictions_df = rarity.predict_missing_rarity(
        spark, write_tables(tmp_path, raw_pages=pages)
    )
    assert values(predictions_df, "predicted_rarity") == [expected] * 3


def test_corrupted_cards_have_higher_anomaly_scores(spark, sample_dir, tmp_path):
    profile = anomalies.profile_table(spark, str(tmp_path))
    anomalies.fit_profile(profile, InputTables(spark, sample_dir).raw_pages())
    clean_cards = brute_force.raw_cards(read_rows(sample_dir, "raw_pages"))[::40]
    # Synthetic feed errors for this test.
    corruptions = [
        {"rarity": "{2}{F}"},
        {"imageurl": "<html>404</html>"},
        {"name": "x" * 900},
        {"manacost": "Common"},
        {"type": "???"},
    ]
    corrupted_cards = [
        clean_card | corruptions[i % len(corruptions)]
        for i, clean_card in enumerate(clean_cards)
    ]
    scored_rows = anomalies.score(
        profile,
        make_df(
            spark, "raw_pages", [page(0, 9, *clean_cards), page(1, 9, *corrupted_cards)]
        ),
    ).collect()
    clean_rows, corrupted_rows = (
        [row for row in sorted(scored_rows) if row.page_id == page_id]
        for page_id in (0, 1)
    )
    assert (
        np.mean(
            [
                [corrupted.score > clean.score for clean in clean_rows]
                for corrupted in corrupted_rows
            ]
        )
        > 0.85
    )
    assert (
        all(row.needs_review for row in corrupted_rows)
        and np.mean([row.needs_review for row in clean_rows]) < 0.1
    )
    assert corrupted_rows[0].reason == "rarity: {2}{F}"
