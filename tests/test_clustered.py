"""Test that replacing a few keys in a clustered table keeps write amplification low."""

import random
from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from cardlake.plans.ingest.daily import run_daily
from cardlake.storage import catalog as catalog_module
from cardlake.storage.catalog import ServingTable, unique_name
from cardlake.storage.clustered import ClusteredTable
from cardlake.storage.lake import Lake
from cardlake.storage.layers import RawArchive
from cardlake.storage.partitions import ExternalTable
from cardlake.streaming.deltas import DeltaTable
from tests.support import (
    Stopped,
    card,
    columns,
    day,
    make_df,
    page,
    get_physical_plan,
    make_response,
    rows,
    run,
    setting,
    stop,
    stopping_before_commit,
    values,
)


def files(table) -> set[str]:
    return set(table.read().inputFiles())


def stored_bytes(table) -> int:
    return sum(
        file.stat().st_size
        for file in Path(table.root.removeprefix("file:")).rglob("part-*")
    )


@pytest.fixture
def table(spark, tmp_path, many_files):
    feeds_table = ClusteredTable(
        spark, str(tmp_path), "feed bigint, value string", key=["feed"]
    )
    feeds_table.overwrite(
        spark.range(20_000).select(
            (F.col("id") % 100).alias("feed"), F.sha1(F.hex("id")).alias("value")
        )
    )
    return feeds_table


def test_replacing_one_key_rewrites_only_its_files(spark, table):
    files_before = files(table)
    bytes_before = stored_bytes(table)
    key_df = columns(spark, feed=[7])
    key_files = set(table.read_keys(key_df).inputFiles())
    table.replace_keys(columns(spark, feed=[7], value=["new"]), key_df)
    assert (
        len(files_before) == 8
        and len(key_files) <= 2
        and files_before - files(table) == key_files
    )
    assert stored_bytes(table) - bytes_before < bytes_before / 3

    # The key now has its own part, so no other rows are copied.
    files_before = files(table)
    bytes_before = stored_bytes(table)
    table.replace_keys(columns(spark, feed=[7], value=["newer"]), key_df)
    assert (
        len(files_before - files(table)) == 1
        and stored_bytes(table) - bytes_before < bytes_before / 100
    )
    assert (values(table.read_keys(key_df), "value"), table.read().count()) == (
        ["newer"],
        19_801,
    )


def test_copied_rows_are_not_shuffled(spark, table, monkeypatch):
    monkeypatch.setattr(table, "_save", save_spy := Mock(wraps=table._save))
    table.replace_keys(
        columns(spark, feed=[7], value=["new"]), columns(spark, feed=[7])
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(
        save_spy.call_args.args[0]
    )
    assert table.read().count() == 19_801


def test_copied_rows_are_not_shuffled_with_many_new_keys(spark, table, monkeypatch):
    keys_df = columns(spark, feed=[7, None, *range(100, 1000)])
    monkeypatch.setattr(table, "_save", save_spy := Mock(wraps=table._save))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1k"):
        table.replace_keys(
            columns(spark, feed=[7], value=["new"]),
            keys_df,
            found=table.read_keys(keys_df, keys_only=True),
        )
    assert "Exchange hashpartitioning" not in get_physical_plan(
        save_spy.call_args.args[0]
    )
    assert table.read().count() == 19_801


def test_copied_rows_are_not_read_back(spark, table, monkeypatch):
    parts_before = set(table.locations()[None])
    monkeypatch.setattr(table, "read_parts", read_spy := Mock(wraps=table.read_parts))
    new_parts = table.replace_keys(
        columns(spark, feed=[7], value=["new"]), columns(spark, feed=[7])
    )
    assert {
        path for call in read_spy.call_args_list for path in call.args[0]
    } - parts_before == set(new_parts)
    assert table.read_keys(columns(spark, feed=list(range(100)))).count() == 19_801


def test_key_lookup_after_merging_two_parts(spark, tmp_path):
    table = ClusteredTable(spark, str(tmp_path), "feed bigint", key=["feed"])
    for feeds in ([1, 2], [3, 4]):
        table.append(columns(spark, feed=feeds))
    table.replace_keys(table.read([]), columns(spark, feed=[1, 3]))
    assert len(table.locations()[None]) == 1
    assert [
        values(table.read_keys(columns(spark, feed=[feed])), "feed")
        for feed in (1, 2, 3, 4)
    ] == [[], [2], [], [4]]


def test_raw_archive_compresses_pages(spark, tmp_path):
    archive = RawArchive(spark, str(tmp_path))
    archive.import_pages(
        make_df(
            spark,
            "raw_pages",
            [page(n, 1, card(f"a {n}"), card(f"b {n}")) for n in range(2000)],
        )
    )
    assert stored_bytes(archive) < sum(map(len, values(archive.read(), "page"))) / 3
    assert values(archive.pages().select(F.inline("cards")), "name") == sorted(
        f"{letter} {n}" for letter in "ab" for n in range(2000)
    )


def test_interrupted_replacement_leaves_table_unchanged(spark, table):
    files_before = files(table)
    with stopping_before_commit(table), pytest.raises(Stopped):
        table.replace_keys(
            columns(spark, feed=[7], value=["lost"]), columns(spark, feed=[7, 8])
        )
    assert files(table) == files_before


def test_duplicate_rows_are_distributed_across_parts(spark, table):
    table.overwrite(
        spark.range(8000, numPartitions=8).select(
            F.lit(1).alias("feed"), F.lit("same").alias("value")
        )
    )
    assert len(files(table)) >= 4


def test_random_replacements_match_reference_without_broadcast(
    spark, tmp_path, many_files, as_if_large
):
    table = ClusteredTable(
        spark,
        str(tmp_path),
        "feed string, day date, value bigint",
        "day",
        "json",
        ["feed"],
    )
    rng, expected = random.Random(1), []
    all_keys = [
        (feed, day(day_number))
        for feed in ["", "é", *"abcdefghij"]
        for day_number in (1, 2)
    ]
    for value in range(4):
        keys = rng.sample(all_keys, 12)
        new_rows = [(*key, value) for key in keys for _ in range(rng.randrange(3))]
        table.replace_keys(
            spark.createDataFrame(new_rows, table.schema),
            spark.createDataFrame(keys, "feed string, day date"),
        )
        expected = [row for row in expected if row[:2] not in keys] + new_rows
    assert rows(table.read()) == Counter(expected)


def test_daily_job_for_one_feed_rewrites_only_its_files_in_each_layer(
    spark, many_files
):
    lake = Lake.fresh(spark)
    layers = [lake.raw, lake.final, lake.serving]

    def ingest_runs(*runs):
        run_daily(
            lake,
            make_df(spark, "fetch_runs", list(runs)),
            make_df(spark, "api_responses", responses),
        )

    responses = [make_response(n, 1, f"card {n}") for n in range(101)]
    ingest_runs(*(run(n, f"feed {n}") for n in range(100)))
    files_before = list(map(files, layers))
    ingest_runs(run(100, "feed 7"))
    for layer, old_files in zip(layers, files_before):
        assert len(old_files) >= 6 and len(old_files - files(layer)) == 1
    expected_names = sorted(f"card {n}" for n in range(101) if n != 7)
    assert [
        values(df, "name")
        for df in (
            lake.catalog.cards(),
            lake.final.read(),
            spark.table(lake.serving.name),
        )
    ] == [expected_names] * 3


@pytest.mark.parametrize(
    "stopped, shown",
    [((catalog_module, "define_view"), "old"), ((ExternalTable, "drop"), "new")],
)
def test_publish_is_atomic_for_sql_readers(
    spark, tmp_path, monkeypatch, stopped, shown
):
    serving = ServingTable(spark, str(tmp_path), unique_name("cards"), key=["name"])
    serving.publish(
        make_df(
            spark,
            "served_cards",
            [{"name": "a", "text": "old"}, {"name": "b", "text": "other"}],
        )
    )
    update_args = make_df(
        spark, "served_cards", [{"name": "a", "text": "new"}]
    ), columns(spark, name=["a"])
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(*stopped, stop)
        serving.publish(*update_args)
    assert values(spark.table(serving.name), "text") == [shown, "other"]
    serving.publish(*update_args)
    assert (
        values(spark.table(serving.name), "text")
        == values(spark.table(f"{serving.name}_parts"), "text")
        == ["new", "other"]
    )


def test_compacts_small_batches_without_rewriting_large_batch(spark, tmp_path):
    def merge_states(states_df):
        return states_df.groupBy("key").agg(F.max("value").alias("value"))

    table = DeltaTable(spark, str(tmp_path), "key bigint, value bigint", merge_states)
    table.add(
        spark.range(100_000).select(F.col("id").alias("key"), F.lit(0).alias("value")),
        0,
    )
    large_batch_files = files(table)
    for batch_id in [*range(1, 9), 8]:
        table.add(columns(spark, key=[5], value=[batch_id]), batch_id)
    assert large_batch_files < files(table) and len(table.locations()[None]) <= 5
    assert rows(table.read(), "value") == {(0,): 99_999, (8,): 1}
    assert len(list(tmp_path.glob("_versions/*.json"))) <= 3
