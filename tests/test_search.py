"""Test nondeterministic searches and those with no SQL equivalent against brute-force implementations."""

from collections import Counter
from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from cardlake.cards import MAX_SEARCH_RESULTS, SERVING_COLUMNS
from cardlake.functions.patterns import term_pattern
from cardlake.operators import joins, matching
from cardlake.plans.search import browser, indexes, literal, replay, terms
from cardlake.sources.tables import InputTables
from cardlake.storage.catalog import ServingTable, unique_name
from tests import brute_force
from tests.support import (
    make_arrow_table,
    columns,
    make_df,
    read_rows,
    make_request,
    rows,
    setting,
    get_shuffle_columns,
    values,
)


def assert_valid_search_result(result, matching_cards):
    result = result.toArrow()
    assert values(result, "hit_no") == list(
        range(1, min(len(matching_cards), MAX_SEARCH_RESULTS) + 1)
    )
    assert rows(result, *SERVING_COLUMNS) <= rows(
        make_arrow_table("served_cards", matching_cards)
    )


def test_list_cards_returns_served_cards(spark, data_dir):
    assert_valid_search_result(
        browser.list_cards(spark, data_dir), read_rows(data_dir, "served_cards")
    )


@pytest.mark.parametrize(
    "term",
    ["Ring", "æON", "a%g", "r_ng", "_", "\\%", "100\\", "\\Ring", "$1", "' OR 1=1 --"],
)
def test_search_by_name_matches_brute_force(spark, odd_dir, term):
    named_cards = [
        card for card in read_rows(odd_dir, "served_cards") if card["name"] is not None
    ]
    matching_cards = [
        card for card in named_cards if brute_force.matches_like(card["name"], term)
    ]
    assert_valid_search_result(
        browser.search_cards_by_name(spark, odd_dir, term), matching_cards
    )


def make_numbered_cards(spark, count):
    names_df = spark.range(count).select(
        F.concat(F.lit("Card "), F.md5(F.hex("id"))).alias("name")
    )
    return make_df(spark, "served_cards", []).unionByName(
        names_df, allowMissingColumns=True
    )


@pytest.fixture
def pairs(monkeypatch):
    """Record the number of candidate (pattern, name) pairs generated by each search step."""
    counts, original_meet = [], matching.meet

    def counting_wrapper(*args):
        counts.append((candidates_df := original_meet(*args)).count())
        return candidates_df

    for module in (matching, replay):
        monkeypatch.setattr(module, "meet", counting_wrapper)
    return counts


def test_candidate_count_for_common_terms_stays_flat_as_names_grow_tenfold(
    spark, pairs
):
    requests_df = make_df(
        spark,
        "search_requests",
        [make_request(i, term) for i, term in enumerate("%_a")],
    )
    pair_counts = []
    for count in (2000, 20_000):
        cards_df = make_numbered_cards(spark, count)
        expected_names = values(
            cards_df.orderBy("name").limit(MAX_SEARCH_RESULTS), "name"
        )
        assert rows(
            replay.get_search_results(requests_df, cards_df), "hit_no", "name"
        ) == dict.fromkeys(enumerate(expected_names, 1), 3)
        pair_counts.append(sum(pairs) - sum(pair_counts))
    assert pair_counts[1] < 1.05 * pair_counts[0] < 2000


def test_wildcard_variants_join_only_length_histogram(spark, pairs):
    wildcard_terms = ["%" * length for length in range(1, 51)] + [
        "%_%" * 37,
        "_" * 37,
        "_" * 38,
    ]
    requests_df = make_df(
        spark,
        "search_requests",
        [make_request(i, term) for i, term in enumerate(wildcard_terms)],
    )
    assert rows(
        replay.count_matches(requests_df, make_numbered_cards(spark, 5000)),
        "match_names",
    ) == {(5000,): 52, (0,): 1}
    assert pairs == [2]


def test_wildcards_on_past_snapshot_join_only_length_histogram(spark, pairs):
    requests_df = make_df(
        spark,
        "search_requests",
        [make_request(i, term) for i, term in enumerate(["%", "__", "_" * 38])],
    )
    snapshot_dates = F.explode(
        F.lit([date(2020, 1, 1), date(2020, 1, 2), date(2020, 1, 2)])
    )
    replayed_df = replay.replay_on_snapshots(
        requests_df,
        make_numbered_cards(spark, 5000).withColumn("snapshot_date", snapshot_dates),
    )
    assert rows(replayed_df, "request_id", "match_rows") == {
        (0, 10_000): 1,
        (1, 10_000): 1,
        (2, 0): 1,
    }
    assert pairs == [2]


def test_wildcard_demand_is_aggregated_once_per_name_length(spark, pairs):
    # The last name expands to two code points when lowercased.
    cards_df = make_numbered_cards(spark, 5000).union(
        make_df(spark, "served_cards", [{"name": ""}, {"name": "İ"}])
    )
    search_terms = ["%", "%", "%%", *("_" * length for length in range(1, 41))]
    requests_df = make_df(
        spark,
        "search_requests",
        [make_request(i, term) for i, term in enumerate(search_terms)],
    )
    assert rows(
        replay.compute_search_demand(requests_df, cards_df),
        "request_count",
        "term_count",
    ) == {(40, 39): 5000, (3, 2): 1, (5, 4): 1}
    assert sum(pairs) == 38 + 1 + 3


def test_spelling_suggestions_short_circuit_for_matching_terms(spark, pairs):
    cards_df = make_numbered_cards(spark, 3000).union(
        make_df(spark, "served_cards", [{"name": "Zebra"}])
    )
    requests_df = make_df(
        spark,
        "search_requests",
        [make_request(i, term) for i, term in enumerate(["a", "zeb", "zebar"])],
    )
    assert rows(
        literal.suggest_spellings(requests_df, cards_df), "term", "suggestion"
    ) == {("zebar", "Zebra"): 1}
    assert sum(pairs) < 1000


@pytest.mark.parametrize("limit, most_per_name", [("200", 25), ("5k", 5)])
def test_unused_postings_are_pruned_before_shuffle(
    spark, monkeypatch, limit, most_per_name
):
    names = [f"Amber Ring {i:03d}" for i in range(100)] + ["", "İ", "100%", "🜂"]
    search_terms = [
        *names[:100],
        "a_ber ring 007",
        "i̇",
        "\\%",
        "🜂",
        "07",
        "042",
        "g 05",
        "_" * 14,
        "_" * 15,
    ]
    patterns_df = columns(spark, term=search_terms).withColumn(
        "pattern", term_pattern("term")
    )
    monkeypatch.setattr(joins, "salted", salted_spy := Mock(wraps=joins.salted))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", limit):
        matches = rows(
            matching.match_patterns(
                patterns_df, columns(spark, name=[*names, *names, None])
            ),
            "term",
            "name",
        )
    assert matches == {
        (term, name): 2
        for term in search_terms
        for name in names
        if brute_force.matches_like(name, term)
    }
    postings_df = salted_spy.call_args.args[0]
    assert postings_df.columns == [
        "name",
        "key",
    ] and postings_df.count() < most_per_name * 2 * len(names)


def test_single_character_index_key_is_used_only_as_fallback(spark):
    indexed_df = matching.index_patterns(
        columns(spark, pattern=["%a_ber%", "%e_ber%", "%e_e%"])
    )
    assert rows(indexed_df, "pattern", "key") == {
        ("%a_ber%", "ber"): 1,
        ("%e_ber%", "ber"): 1,
        ("%e_e%", "e"): 1,
    }


def test_index_key_selection_does_not_shuffle_predicate_columns(spark, as_if_large):
    indexed_df = matching.index_patterns(
        columns(spark, pattern=["%ring%", "%_ring%", "_%", None])
    )
    assert not any(
        column_names & {"plain", "regex"}
        for column_names in get_shuffle_columns(indexed_df)
    )
    assert rows(indexed_df, "key", "plain") == {
        ("ring", "ring"): 1,
        ("ring", None): 1,
        ("L1", None): 1,
        (None, None): 1,
    }


def test_cards_are_ranked_and_joined_in_one_shuffle(spark, as_if_large):
    matched_names_df = columns(spark, pattern=["%ring%"], name=["Ring"], before=[0])
    hits_df = replay.shown_cards(
        matched_names_df,
        make_df(spark, "served_cards", [{"name": "Ring"}, {"name": "Bell"}]),
    )
    assert [
        column_names
        for column_names in get_shuffle_columns(hits_df)
        if "text" in column_names
    ] == [set(SERVING_COLUMNS)]


def test_search_results_handle_nulls_duplicates_and_hot_keys(spark, as_if_large):
    served_cards = [{"name": "Ring", "text": text} for text in (None, "a", "a")] + [
        {"name": "Bell"},
        {"name": None},
    ]
    requests = [
        make_request(i, term)
        for i, term in enumerate(
            ["r", "i", "n", "g", "ring", "bell", None, " ", "none"]
        )
    ]
    results_df = replay.get_search_results(
        make_df(spark, "search_requests", requests * 2),
        make_df(spark, "served_cards", served_cards),
    )
    expected_ring_hits = {
        (i, hit_no, text): 1
        for i in range(5)
        for hit_no, text in enumerate(["a", "a", None], 1)
    }
    assert rows(results_df, "request_id", "hit_no", "text") == expected_ring_hits | {
        (5, 1, None): 1
    }


def test_rare_term_search_skips_files_that_cannot_match(
    spark, odd_dir, tmp_path, many_files
):
    serving = ServingTable(
        spark, str(tmp_path / "it's served"), unique_name("cards"), key=["name"]
    )
    serving.adopt(
        InputTables(spark, odd_dir)
        .served_cards()
        .union(make_numbered_cards(spark, 2000))
    )
    serving.publish(
        make_df(spark, "served_cards", [{"name": "Straße 2"}]),
        columns(spark, name=["Straße", "Straße 2"]),
    )
    names = [name for name in values(serving.read(), "name") if name is not None]
    max_files_by_term = {
        "STRAßE": 1,
        "æ": 1,
        "l_ck%0\\%": 2,
        "no such name": 0,
        "ring": 9,
        "__": 9,
    }
    for term, max_files in max_files_by_term.items():
        results_df = browser.search(serving, term)
        assert values(results_df, "name") == [
            name for name in names if brute_force.matches_like(name, term)
        ]
        assert len(results_df.inputFiles()) <= max_files


def test_literal_search_does_not_interpret_wildcards(spark):
    cards_df = make_df(
        spark,
        "served_cards",
        [{"name": name} for name in ("A_B", "axb", "a\\_b", None)],
    )
    assert values(browser.filter_by_name(cards_df, "a_b", literal=True), "name") == [
        "A_B"
    ]
    assert values(browser.filter_by_name(cards_df, "\\", literal=True), "name") == [
        "a\\_b"
    ]


def test_display_defaults_are_idempotent(spark, odd_dir):
    display_df = browser.display_card_view(spark, odd_dir)
    assert rows(browser.with_display_defaults(display_df)) == rows(display_df)


def test_trigram_index_matches_full_scan(spark, odd_dir, tmp_path):
    index = indexes.trigram_table(spark, str(tmp_path))
    indexes.build_trigram_index(
        index, make_df(spark, "served_cards", [{"name": "Stale Ring"}])
    )
    indexes.build_trigram_index(index, InputTables(spark, odd_dir).served_cards())
    name_counts = brute_force.count_names(read_rows(odd_dir, "served_cards"))
    for term in ("RING", "h ring", "00%", "zzz"):
        expected = sorted(name for name in name_counts if term.lower() in name.lower())
        assert values(indexes.find_names_containing(index, term), "name") == expected


def test_accent_insensitive_search_matches_brute_force(spark, data_dir):
    term_counts = brute_force.count_terms(read_rows(data_dir, "search_requests"))
    name_counts = brute_force.count_names(read_rows(data_dir, "served_cards"))
    normalized = {text: brute_force.fold(text) for text in [*term_counts, *name_counts]}
    expected = Counter(
        (term, name, count)
        for term in term_counts
        for name, count in name_counts.items()
        if normalized[term]
        and normalized[term] in normalized[name]
        and term not in name.lower()
    )
    assert expected and rows(literal.search_accent_blind(spark, data_dir)) == expected


def test_spelling_suggestions_match_brute_force(spark, data_dir):
    name_counts = brute_force.count_names(read_rows(data_dir, "served_cards"))
    expected = Counter()
    for term, count in brute_force.count_terms(
        read_rows(data_dir, "search_requests")
    ).items():
        if not any(term in name.lower() for name in name_counts):
            candidates = [
                (
                    brute_force.edit_distance(term, name.lower(), 2),
                    -name_counts[name],
                    name,
                )
                for name in name_counts
                if name
            ]
            distance, _, name = min(
                (candidate for candidate in candidates if candidate[0] is not None),
                default=(None,) * 3,
            )
            expected[term, count, name, distance] += 1
    assert rows(literal.suggest_spelling(spark, data_dir)) == expected


def test_frequent_terms_stay_within_error_bounds_when_sketch_overflows(spark):
    search_terms = [f"rare {i}" for i in range(40_000)]
    search_terms += [
        f" Often {count}" for count in range(150, 300, 10) for _ in range(count)
    ]
    requests = [
        make_request(i, term) for i, term in enumerate([*search_terms, None, " "])
    ]
    exact_counts = brute_force.count_terms(requests)
    total = len(search_terms)
    estimates = terms.find_frequent_terms(
        make_df(spark, "search_requests", requests + requests[-500:])
    ).collect()
    required, allowed = (
        {term for term in exact_counts if exact_counts[term] >= min_share * total}
        for min_share in (0.005, 0.004)
    )
    assert required <= {row.term for row in estimates} <= allowed
    assert all(
        abs(row.estimate - exact_counts[row.term]) <= 0.001 * total
        and row.total_requests == total
        for row in estimates
    )
