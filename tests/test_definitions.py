"""Test that every job with a SQL definition returns the same result as that reference query."""

import pytest

from cardlake.definitions import load_sql_definitions
from tests.support import (
    get_job,
    large_data_paths,
    rows,
    run_concurrently,
    run_reference_sql,
    write_tables,
)

JOBS_WITH_SQL = sorted(load_sql_definitions())

# Jobs whose output is not fully specified or cannot be expressed in SQL. Other modules test their output.
JOBS_WITHOUT_SQL = [
    "approx_distinct_cards",
    "approx_frequent_terms",
    "artist_alias_groups",
    "cluster_card_themes",
    "fetch_live_collection",
    "flatten_response_cards",
    "list_cards",
    "load_card_warehouse",
    "predict_missing_rarity",
    "score_unusual_cards",
    "search_accent_blind",
    "search_cards_by_name",
    "similar_card_suggestions",
    "suggest_spelling",
]


def run_all(request, spark, data_dir):
    return run_concurrently(
        request,
        lambda name: (
            get_job(name)(spark, data_dir).toArrow(),
            run_reference_sql(data_dir, name),
        ),
    )


def assert_equal(actual, expected):
    assert actual.column_names == expected.column_names
    assert rows(actual) == rows(expected)
    return actual


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_dir):
    return run_all(request, spark, sample_dir)


@pytest.fixture(scope="module")
def on_odd(request, spark, odd_dir):
    with large_data_paths(spark):
        return run_all(request, spark, odd_dir)


@pytest.fixture(scope="module")
def on_empty(request, spark, tmp_path_factory):
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"))
    return run_concurrently(
        request, lambda name: get_job(name)(spark, empty_dir).collect()
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_reference_sql_on_sample_tables(on_sample, name):
    assert assert_equal(*on_sample[name].result()).num_rows


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_reference_sql_on_edge_cases_without_broadcast(on_odd, name):
    assert assert_equal(*on_odd[name].result()).num_rows


@pytest.mark.parametrize("name", JOBS_WITH_SQL + JOBS_WITHOUT_SQL)
def test_empty_input_returns_no_rows(on_empty, name):
    assert not on_empty[name].result()
