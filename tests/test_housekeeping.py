"""Tests for obsolete file cleanup and plain date-partitioned directories."""

import json

import pytest
from cardlake.plans.archive.reclaim import reclaim, reclaim_replaced_files
from cardlake.plans.publish.dated import register_dated_folders, write_dated_folders
from cardlake.storage.layers import FinalLayer
from tests.support import (
    Stopped,
    card,
    day,
    make_final_card,
    make_df,
    page,
    rows,
    sql,
    stopping_before_commit,
    values,
)


def cards(spark, *card_specs):
    return make_df(
        spark, "final_cards", [make_final_card(*spec) for spec in card_specs]
    ).coalesce(1)


@pytest.fixture
def final(spark, tmp_path):
    """Return a final layer with three committed versions and an interrupted write before and after the last."""
    layer = FinalLayer(spark, str(tmp_path / "lake" / "final"))
    layer.replace(cards(spark, (1, "a"), (2, "b")))
    for name in ("c", "d"):
        layer.replace(cards(spark, (2, name)))
        with stopping_before_commit(layer), pytest.raises(Stopped):
            layer.replace(cards(spark, (2, "lost")))
    return layer


def test_stale_writer_fails_even_after_conflicting_commit_is_reclaimed(spark, final):
    def commit_and_reclaim(_):
        final.note({"first": 1})
        final.note({"second": 2})
        reclaim(final)

    with pytest.raises(FileExistsError):
        FinalLayer(spark, final.root).replace(
            cards(spark, (1, "slow")), verify=commit_and_reclaim
        )


def test_reclaim_leaves_only_live_rows_after_overwrites(spark, odd_dir):
    expected = sql(
        odd_dir,
        """
        SELECT table_name, count(*), count(*) FILTER (is_live) AS live, live AS stored FROM (
            SELECT 'serving' AS table_name, false AS is_live FROM served_cards
            UNION ALL SELECT 'serving', snapshot_date = max(snapshot_date) OVER () FROM final_cards
            UNION ALL SELECT 'final', snapshot_date NOT IN (SELECT snapshot_date FROM raw_pages) FROM final_cards
            UNION ALL SELECT 'final', true FROM cleaned
        ) GROUP BY table_name""",
    )
    report = reclaim_replaced_files(spark, odd_dir)
    assert (
        rows(report.drop("freed_bytes")) == rows(expected)
        and min(values(report, "freed_bytes")) > 0
    )
