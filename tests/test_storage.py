"""Test the storage layers across round trips, reruns and interrupted writes."""

import os
from datetime import datetime
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardlake.cards import SERVING_COLUMNS
from cardlake.scratch import IterationState, new_scratch_path, get_shared_folder
from cardlake.storage.catalog import CardCatalog, ServingTable, unique_name
from cardlake.storage.layers import FinalLayer, RawArchive
from cardlake.storage.versioned import FORMAT_OPTIONS
from tests.support import (
    Stopped,
    make_arrow_table,
    card,
    columns,
    day,
    make_final_card,
    make_df,
    page,
    get_physical_plan,
    rows,
    stop,
    stopping_before_commit,
    values,
)

EDGE_CASE_STRINGS = [
    "",
    " ",
    " a ",
    "\\N",
    "null",
    '"',
    '""',
    "\\",
    '\\"',
    ",",
    "\r",
    "\n",
    "a\r\nb",
    "\x00",
    '\x00"',
    "\ufeffa",
    "#",
    "🜂",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=4), max_size=4
).map("".join)


def cards(spark, *card_specs):
    return make_df(
        spark, "final_cards", [make_final_card(*spec) for spec in card_specs]
    )


@pytest.fixture
def final(spark, tmp_path):
    layer = FinalLayer(spark, str(tmp_path / "final"))
    layer.replace(cards(spark, (1, "a"), (2, "b")))
    return layer


def test_replace_overwrites_only_affected_partitions(spark, final):
    original_locations = final.locations([day(1)])
    final.replace(cards(spark, (2, "c"), (3, "d")))
    assert values(final.read(), "name") == ["a", "c", "d"]
    assert final.locations([day(1)]) == original_locations


def test_empty_partition_is_listed_until_dropped(spark, final):
    final.replace(cards(spark), [day(2)])
    assert (final.partitions(), values(final.read(), "name")) == (
        [day(1), day(2)],
        ["a"],
    )
    final.drop([day(2)])
    assert final.partitions() == [day(1)]


def test_uncommitted_write_is_not_visible(spark, final):
    with stopping_before_commit(final), pytest.raises(Stopped):
        final.replace(cards(spark, (2, "c")))
    reopened = FinalLayer(spark, final.root)
    assert values(reopened.read(), "name") == ["a", "b"]
    assert len(reopened.unused_folders()) == 1


def test_table_can_be_overwritten_from_itself(final):
    final.replace(final.read().withColumn("name", F.upper("name")))
    assert values(final.read(), "name") == ["A", "B"]


def test_concurrent_write_fails_on_commit_conflict(spark, final):
    with pytest.raises(FileExistsError):
        final.replace(
            cards(spark, (1, "late")),
            verify=lambda _: FinalLayer(spark, final.root).drop([day(2)]),
        )
    assert values(final.read(), "name") == ["a"]


def test_writer_deletes_only_its_own_unused_folders(spark, final):
    [original_folder] = final.locations()[day(1)]
    second_writer = FinalLayer(spark, final.root)
    second_writer.replace(cards(spark, (1, "c")))
    second_writer.replace(cards(spark, (1, "d")))
    second_writer.discard_own_unused()
    assert second_writer.unused_folders() == [original_folder]
    assert values(second_writer.read(), "name") == ["b", "d"]


def test_snapshot_date_filter_prunes_partitions(final):
    plan = get_physical_plan(final.read().filter(F.col("snapshot_date") == day(2)))
    assert "PartitionFilters: [isnotnull(snapshot_date" in plan


@pytest.mark.parametrize("fmt", FORMAT_OPTIONS)
@settings(
    max_examples=3,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(more=st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=40, max_size=60))
def test_strings_round_trip_in_every_format(spark, fmt, more):
    records = [
        make_final_card(1, "") | dict.fromkeys(SERVING_COLUMNS, value)
        for value in EDGE_CASE_STRINGS + more
    ]
    layer = FinalLayer(spark, new_scratch_path(spark, "formats"), fmt)
    layer.replace(make_df(spark, "final_cards", records))
    assert rows(layer.read()) == rows(make_arrow_table("final_cards", records))


def test_archive_preserves_raw_page_content(spark, tmp_path):
    pages = [
        '{"cards":[{"id":"é🜂","extra":{"n":1.50}}],"page":2}',
        '"text"',
        "null",
        '{\r\n"cards": []\n}',
    ]
    archive = RawArchive(spark, str(tmp_path))
    landed_at = datetime(2025, 3, 9, 2, 30, 0, 1)
    metadata = dict(
        feed=['é,"page":}'] * 4, landed_at=[landed_at] * 4, snapshot_date=[day(1)] * 4
    )
    archive.replace(columns(spark, page=pages, **metadata))
    archive.replace(archive.read())
    expected = {
        (text.replace("\r", " ").replace("\n", " "), 'é,"page":}', landed_at): 1
        for text in pages
    }
    assert rows(archive.read(), "page", "feed", "landed_at") == expected
    assert rows(archive.pages(), "feed", "landed_at") == {('é,"page":}', landed_at): 4}


def test_catalog_exposes_registered_partitions_without_duplicates(spark, tmp_path):
    catalog = CardCatalog(
        RawArchive(spark, str(tmp_path / "it's raw")), unique_name("raw")
    )
    catalog.archive.import_pages(
        make_df(spark, "raw_pages", [page(n, n, card(f"c{n}")) for n in (1, 2, 3)])
    )
    for _ in range(2):
        catalog.register([day(1), day(2)])
    assert rows(catalog.cards(), "name", "partition_day") == {
        ("c1", 1): 1,
        ("c2", 2): 1,
    }
    assert spark.catalog.getTable(catalog.table).tableType == "EXTERNAL"

    catalog.archive.import_pages(
        make_df(spark, "raw_pages", [page(4, 2, card("rerun"))])
    )
    catalog.archive.append(
        columns(spark, snapshot_date=[day(1)], page=['{"cards":[7,{"name":"late"}]}'])
    )
    catalog.register([day(1), day(2)])
    assert values(catalog.cards(), "name") == ["c1", "late", "rerun", None]


def test_serving_table_publish_is_atomic(spark, tmp_path):
    serving = ServingTable(spark, str(tmp_path), unique_name("cards"))
    serving.publish(cards(spark, (1, "old")))
    with stopping_before_commit(serving), pytest.raises(Stopped):
        serving.publish(cards(spark, (1, "lost")))
    assert values(spark.table(serving.name), "name") == ["old"]
    serving.publish(cards(spark, (1, "new")))
    assert values(spark.table(serving.name), "name") == ["new"]


def test_serving_table_rejects_values_exceeding_varchar_length(spark, tmp_path):
    serving = ServingTable(spark, str(tmp_path), unique_name("cards"))
    serving.publish(cards(spark, (1, "🜂" * 255 + "   ")))
    with pytest.raises(Exception, match=r"Too wide for name varchar\(255\)"):
        serving.publish(cards(spark, (1, "fits"), (1, "x" * 300)))
    assert (
        values(spark.table(serving.name), "name")
        == values(serving.read(), "name")
        == ["🜂" * 255]
    )


def test_serving_table_rejects_sql_injection_in_table_name(spark, tmp_path):
    with pytest.raises(ValueError):
        ServingTable(spark, str(tmp_path), "cards; DROP TABLE other")


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = Mock(conf={"spark.checkpoint.dir": "hdfs:///shared"})
    (
        cluster_session.sparkContext.master,
        cluster_session.sparkContext.getCheckpointDir.return_value,
    ) = ("yarn", None)
    assert new_scratch_path(cluster_session, "step").startswith("hdfs:///shared/step-")
    cluster_session.conf = {}
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_iteration_state_keeps_only_latest_checkpoint(spark):
    state = IterationState(spark)
    first_df, _ = state.advance(spark.range(3), F.count("*"))
    first_files = first_df.inputFiles()
    second_df, total = state.advance(
        first_df.select((F.col("id") * 2).alias("id")), F.sum("id")
    )
    assert (values(second_df, "id"), total) == ([0, 2, 4], 6)
    assert not any(os.path.exists(urlparse(file).path) for file in first_files)
