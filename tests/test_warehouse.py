"""Test loads that persist state between runs: audited publishing, the star schema and the nested tables."""

import json
import re
from collections import Counter
from functools import reduce
from unittest.mock import Mock

import pytest

from cardlake import cli
from cardlake.operators.responses import filter_valid_responses
from cardlake.plans.publish.audited import Publisher, audit_and_publish, restore
from cardlake.plans.warehouse import nested
from cardlake.plans.warehouse.nested import NestedTables
from cardlake.plans.warehouse.star import Warehouse, load_card_warehouse, load_days
from cardlake.storage.catalog import unique_name
from tests.support import (
    Stopped,
    card,
    day,
    make_df,
    page,
    read_rows,
    make_response,
    rows,
    run,
    stopping_before_commit,
    values,
    write_tables,
)


def test_audited_publish_resumes_quarantines_and_restores_snapshots(spark, tmp_path):
    publisher = Publisher.at(spark, str(tmp_path), unique_name("cards"))
    initial_pages = [
        page(1, 1, card("x"), card("y")),
        page(2, 1, card("o"), feed="b"),
        page(3, 2, card("z")),
    ]
    with stopping_before_commit(publisher.serving), pytest.raises(Stopped):
        audit_and_publish(publisher, make_df(spark, "raw_pages", initial_pages))
    audit_and_publish(
        publisher,
        make_df(
            spark,
            "raw_pages",
            [*initial_pages, page(4, 3, card("z")), page(5, 4, card("z"))],
        ),
    )

    expected_decisions = [
        ("a", 1, "published"),
        ("b", 1, "published"),
        ("a", 2, "held"),
        ("a", 3, "held"),
        ("a", 4, "published"),
    ]
    assert rows(publisher.log.read(), "feed", "snapshot_date", "decision") == {
        (feed, day(n), decision): 1 for feed, n, decision in expected_decisions
    }
    assert rows(publisher.set_aside.read(), "name", "decision") == {("z", "held"): 2}
    assert rows(spark.table(publisher.serving.name), "name") == {("z",): 1, ("o",): 1}
    restore(publisher, "a", day(1))
    assert rows(spark.table(publisher.serving.name), "name") == {
        ("x",): 1,
        ("y",): 1,
        ("o",): 1,
    }
    with pytest.raises(LookupError):
        restore(publisher, "a", day(2))


def test_late_snapshot_is_logged_and_quarantined_once(spark, tmp_path):
    publisher = Publisher.at(spark, str(tmp_path), unique_name("cards"))
    pages = [page(1, 2, card("x"))]
    audit_and_publish(publisher, make_df(spark, "raw_pages", pages))
    for _ in range(2):
        audit_and_publish(
            publisher,
            make_df(spark, "raw_pages", [*pages, page(2, 1, card("y"), card("z"))]),
        )
    log_entries = rows(
        publisher.log.read(), "snapshot_date", "decision", "row_count", "served_date"
    )
    assert log_entries == {
        (day(2), "published", 1, day(2)): 1,
        (day(1), "late", 2, day(2)): 1,
    }
    assert (
        values(publisher.set_aside.read(), "name"),
        values(publisher.serving.read(), "name"),
    ) == (["y", "z"], ["x"])


def test_warehouse_deduplicates_cards_keeping_last_occurrence(spark, odd_dir):
    latest_by_key = {}
    copy_counts = Counter()
    fields = ["name", "type", "artist", "rarity"]
    for raw_page in sorted(
        read_rows(odd_dir, "raw_pages"), key=lambda row: row["page_id"]
    ):
        for raw_card in (
            raw_card
            for raw_card in raw_page["cards"] or []
            if raw_card and raw_card["id"] is not None
        ):
            key = (raw_page["feed"], raw_page["snapshot_date"], raw_card["id"])
            subtypes = ", ".join(
                subtype for subtype in raw_card["subtypes"] or [] if subtype is not None
            )
            latest_by_key[key], copy_counts[key] = (
                *(raw_card[field] or "" for field in fields),
                subtypes,
            ), copy_counts[key] + 1
    actual = load_card_warehouse(spark, odd_dir).toArrow()
    expected = Counter(
        (*key, copy_counts[key], *attributes)
        for key, attributes in latest_by_key.items()
    )
    assert (
        rows(actual, "feed", "snapshot_date", "id", "copy_count", *fields, "subtypes")
        == expected
    )
    for field in fields:
        assert (
            len(rows(actual, field))
            == len(rows(actual, f"{field}_key"))
            == len(rows(actual, field, f"{field}_key"))
        )


def test_reload_preserves_surrogate_keys_and_overwrites_only_affected_partitions(
    spark, tmp_path
):
    warehouse = Warehouse.at(spark, str(tmp_path))
    load_days(
        warehouse,
        make_df(spark, "raw_pages", [page(1, 2, card("m")), page(2, 3, card("gone"))]),
    )
    dimension_before = rows(warehouse.dimensions["name"].read())
    new_pages_df = make_df(
        spark,
        "raw_pages",
        [page(3, 1, card("a", subtypes=["x", None, "", "x"]), card("m")), page(4, 3)],
    )
    with stopping_before_commit(warehouse.bridge), pytest.raises(Stopped):
        load_days(warehouse, new_pages_df)
    load_days(warehouse, new_pages_df)

    dimension_after = rows(warehouse.dimensions["name"].read())
    assert dimension_before < dimension_after and dimension_after.total() == 3
    expected = [(day(1), "a", "x, , x"), (day(1), "m", ""), (day(2), "m", "")]
    assert rows(warehouse.cards(), "snapshot_date", "name", "subtypes") == Counter(
        expected
    )
    with pytest.raises(ValueError, match="no key"):
        warehouse.check_keys(
            warehouse.facts.read().replace(max(dimension_before)[0], 999, "name_key")
        )


def test_only_rows_nested_beyond_single_pass_depth_are_shuffled(spark, capsys):
    nested_card = reduce(lambda acc, depth: {"n": depth, "in": acc}, range(9), "end")
    bodies = [
        {"cards": [nested_card]},
        *({"cards": [{"name": f"card {n}", "tags": ["a", "b"]}]} for n in range(200)),
    ]
    responses_df = make_df(
        spark,
        "api_responses",
        [make_response(1, n, body=json.dumps(body)) for n, body in enumerate(bodies)],
    )
    table_rows_df = nested._build_table_rows(filter_valid_responses(responses_df))
    table_rows = table_rows_df.collect()
    table_rows_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert len(table_rows) == 601 and 1 <= sum(map(float, shuffle_row_counts)) <= 2
    assert [(row.string, row.number) for row in table_rows if row.number] == [
        (
            {".".join(["in"] * 9): "end"},
            {"in." * depth + "n": 8 - depth for depth in range(9)},
        )
    ]


def test_partition_count_scales_with_total_response_size(spark, tmp_path, monkeypatch):
    responses = [make_response(1, n, f"card {n}") for n in range(100)]
    expected_partitions = 2 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        nested,
        "TASK_BYTES",
        sum(len(response["body"]) for response in responses)
        / (expected_partitions - 0.5),
    )
    monkeypatch.setattr(nested, "descend", descend_spy := Mock(wraps=nested.descend))
    tables = NestedTables(spark, str(tmp_path))
    tables.load(make_df(spark, "api_responses", responses))
    assert (
        descend_spy.call_args.args[0].rdd.getNumPartitions(),
        tables.read("cards").count(),
    ) == (expected_partitions, 100)


def test_cli_commands_publish_restore_and_load(spark, tmp_path):
    responses = [
        make_response(1, 1, "Old Ring"),
        make_response(2, 1, "Old Ring", "Bell"),
    ]
    write_tables(
        tmp_path, fetch_runs=[run(1, "a", 5), run(2, "a", 20)], api_responses=responses
    )
    table_name = unique_name("cards")
    expected_names = ["Bell", "Old Ring", "Old Ring"]

    def run_cli(command):
        cli.main(command.replace("@", f"{tmp_path}/").split())

    run_cli(
        "extract --raw @raw --runs @fetch_runs.parquet --responses @api_responses.parquet"
    )
    run_cli(f"publish --raw @raw --audited @audited --table {table_name}")
    assert values(spark.table(table_name), "name") == expected_names[:2]
    run_cli(f"restore --audited @audited --table {table_name} --feed a --to 2025-01-05")
    assert values(spark.table(table_name), "name") == expected_names[2:]
    run_cli("warehouse --raw @raw --warehouse @star")
    assert (
        values(Warehouse.at(spark, f"{tmp_path}/star").cards(), "name")
        == expected_names
    )
    run_cli("unnest --responses @api_responses.parquet --warehouse @nested")
    assert (
        values(
            NestedTables(spark, f"{tmp_path}/nested")
            .cells()
            .filter("column_name = 'name'"),
            "text_value",
        )
        == expected_names
    )
