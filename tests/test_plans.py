"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest

from cardlake.operators.records import clean
from cardlake.sources.tables import InputTables
from tests.support import get_job, get_physical_plan


def test_cleaning_has_no_shuffle_or_python_udf(spark, sample_dir):
    plan = get_physical_plan(
        clean(InputTables(spark, sample_dir).raw_pages(), "snapshot_date")
    )
    assert not re.search("Exchange|Python", plan)


def test_report_prunes_unused_nested_card_fields(spark, sample_dir):
    assert "cards:array<struct<imageurl:string>>" in get_physical_plan(
        get_job("cleaning_funnel")(spark, sample_dir)
    )


def test_date_filter_is_pushed_down_to_scan(spark, sample_dir):
    assert "LessThanOrEqual(snapshot_date" in get_physical_plan(
        get_job("catalog_as_of_date")(spark, sample_dir)
    )


def test_literal_search_uses_contains_instead_of_regex(spark, sample_dir):
    plan = get_physical_plan(get_job("search_cards_by_name")(spark, sample_dir))
    assert "Contains(lower(name" in plan and "RLIKE" not in plan


@pytest.mark.parametrize(
    "name", ["cost_curve", "card_type_by_rarity", "search_literal_ranked"]
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, name):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_physical_plan(get_job(name)(spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "name",
    ["search_match_counts", "search_rules_text", "card_name_mentions", "subtype_pairs"],
)
def test_pair_matching_avoids_nested_loop_cartesian_and_broadcast_joins(
    spark, odd_dir, as_if_large, name
):
    assert not re.search(
        "NestedLoop|Cartesian|Broadcast",
        get_physical_plan(get_job(name)(spark, odd_dir)),
    )
