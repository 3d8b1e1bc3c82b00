"""Tests for jobs that maintain the storage layers: state after reruns, rejections and interruptions."""

import json
import os
import re

import pytest
from pyspark.sql import functions as F

from cardlake import cli
from cardlake.cards import SERVING_COLUMNS
from cardlake.plans.archive import upkeep
from cardlake.plans.history import versions
from cardlake.plans.publish import cleaning, export, merging
from cardlake.plans.quality import losses
from cardlake.sources.tables import InputTables
from cardlake.storage.catalog import CardCatalog, ServingTable, unique_name
from cardlake.storage.layers import FinalLayer, RawArchive
from tests.support import (
    Stopped,
    card,
    columns,
    day,
    make_final_card,
    make_df,
    page,
    get_physical_plan,
    make_response,
    rows,
    run,
    run_reference_sql,
    stopping_before_commit,
    values,
    write_tables,
)


@pytest.fixture
def archive(spark, tmp_path):
    raw = RawArchive(spark, str(tmp_path / "raw"))
    raw.import_pages(
        make_df(spark, "raw_pages", [page(1, 1, card("a")), page(2, 2, card("b"))])
    )
    return raw


@pytest.fixture
def final(spark, tmp_path):
    return FinalLayer(spark, str(tmp_path / "final"))


@pytest.fixture
def serving(spark, tmp_path):
    return ServingTable(spark, str(tmp_path / "serving"), unique_name("cards"))


def test_rerun_without_valid_cards_empties_partition_and_serving_table(
    spark, archive, final, serving
):
    cleaning.clean_days(archive, final)
    export.export_days(final, serving)
    assert values(spark.table(serving.name), "name") == ["b"]

    archive.import_pages(
        make_df(spark, "raw_pages", [page(3, 2, card("c", imageurl=""))])
    )
    cleaning.clean_days(archive, final, [day(2)])
    export.export_days(final, serving, [day(2)])
    assert (
        values(final.read(), "name"),
        values(spark.table(serving.name), "name"),
    ) == (["a"], [])


def test_missing_partition_raises_lookup_error(archive, final, serving):
    with pytest.raises(LookupError, match="2025-01-09"):
        cleaning.clean_days(archive, final, [day(9)])
    with pytest.raises(LookupError, match="2025-01-01"):
        export.export_days(final, serving, [day(1)])


def test_backfill_resumes_after_interruption_and_skips_existing_partitions(
    spark, archive, final
):
    final.replace(make_df(spark, "final_cards", [make_final_card(1, "stale")]))
    with stopping_before_commit(final), pytest.raises(Stopped):
        cleaning.backfill(archive.pages(), final)
    assert cleaning.backfill(archive.pages(), final) == [day(2)]
    locations_before = final.locations()
    assert cleaning.backfill(archive.pages(), final) == []
    assert (final.locations(), values(final.read(), "name")) == (
        locations_before,
        ["b", "stale"],
    )


def test_rejected_snapshot_is_reported_and_leaves_serving_table_unchanged(
    spark, final, serving
):
    cards = [
        make_final_card(1, "x" * 255 + "  "),
        make_final_card(2, "fits"),
        make_final_card(2, "x" * 256),
    ]
    final.replace(make_df(spark, "final_cards", cards))
    assert export.export_days(final, serving) == export.ExportReport(
        day(1), {day(2): 1}
    )
    assert export.export_days(final, serving, [day(2)]) == export.ExportReport(
        None, {day(2): 1}
    )
    assert values(spark.table(serving.name), "name") == ["x" * 255]


def test_upsert_is_idempotent(spark, odd_dir, tmp_path):
    serving = merging.card_table(spark, str(tmp_path / "serving"), unique_name("cards"))
    serving.adopt(
        InputTables(spark, odd_dir).served_cards().withColumn("action", F.lit("kept"))
    )
    quarantine = FinalLayer(
        spark, str(tmp_path / "quarantine"), lineage="wide_columns string"
    )
    for _ in range(2):
        merging.upsert(serving, InputTables(spark, odd_dir).final_cards(), quarantine)
        assert rows(serving.read(), *SERVING_COLUMNS) == rows(
            run_reference_sql(odd_dir, "upsert_serving_table"), *SERVING_COLUMNS
        )
    assert quarantine.read().count() == sum(
        values(run_reference_sql(odd_dir, "width_violations"), "row_count")
    )


def test_every_element_is_either_valid_or_quarantined(spark, tmp_path):
    quarantine, valid_table = (
        losses.validation_output_table(spark, str(tmp_path / name))
        for name in ("unfit", "fit")
    )
    pages = [
        page(
            1,
            1,
            None,
            card("ok"),
            card("bare", imageurl=None),
            card("wide", rarity="r" * 51, artist="a" * 256),
        )
    ]
    losses.quarantine_invalid_cards(
        make_df(spark, "raw_pages", pages), quarantine, valid_table
    )
    expected = {
        (1, "no_card", ""): 1,
        (3, "no_image", ""): 1,
        (4, "too_wide", "artist,rarity"): 1,
    }
    assert rows(quarantine.read(), "position", "reason", "wide_columns") == expected
    assert values(valid_table.read(), "name") == ["ok"]

    losses.quarantine_invalid_cards(
        make_df(spark, "raw_pages", [page(1, 1, card("mended"))]),
        quarantine,
        valid_table,
    )
    assert (quarantine.read().count(), values(valid_table.read(), "name")) == (
        0,
        ["mended"],
    )


class TestCompaction:
    def test_preserves_all_data(self, spark, odd_dir, tmp_path):
        archive = RawArchive(spark, str(tmp_path / "raw"))
        compacted = upkeep.columnar_archive(spark, str(tmp_path / "new"))
        pages = InputTables(spark, odd_dir).raw_pages()
        extra_field_page = '{"cards":[{"id":"x","foil":true}]}'
        archive.import_pages(pages)
        archive.replace(
            columns(spark, snapshot_date=[day(30)], page=[extra_field_page])
        )
        upkeep.compact(archive, compacted)
        stored = compacted.read().filter(F.col("page").isNull()).select(pages.columns)
        assert sorted(stored.collect()) == sorted(pages.collect())
        assert values(compacted.read([day(30)]), "page") == [extra_field_page]

    def test_recompacts_only_changed_partitions(self, spark, archive, tmp_path):
        compacted = upkeep.columnar_archive(spark, str(tmp_path / "new"))
        assert upkeep.compact(archive, compacted) == [day(1), day(2)]
        assert upkeep.compact(archive, compacted) == []
        archive.import_pages(make_df(spark, "raw_pages", [page(3, 2)]))
        assert upkeep.compact(archive, compacted) == [day(2)]
        assert values(compacted.read(), "page_id") == [1, 3]

    def test_view_reads_parquet_until_compacted_partition_is_stale(
        self, spark, archive, tmp_path
    ):
        name = unique_name("raw")
        catalog = CardCatalog(
            archive, name, upkeep.columnar_archive(spark, str(tmp_path / "new"))
        )
        catalog.register()
        rows_before = rows(catalog.cards())
        upkeep.compact(archive, catalog.compacted)
        catalog.register()
        plan = get_physical_plan(catalog.cards().filter("partition_day = 2"))
        assert rows(catalog.cards()) == rows_before and "Format: JSON" not in plan
        assert re.search(
            r"Format: Parquet.*\(1 paths\).*struct<id:string,name:string,artist:string",
            plan,
        )
        partition_spec = "partition_year=2025, partition_month=1, partition_day=2"
        assert "1 rows" in str(
            spark.sql(
                f"DESCRIBE EXTENDED {name}_compacted PARTITION ({partition_spec})"
            ).collect()
        )

        archive.import_pages(make_df(spark, "raw_pages", [page(3, 2, card("rerun"))]))
        catalog.register([day(2)])
        assert values(catalog.cards(), "name") == ["a", "rerun"]

    def test_output_with_missing_page_is_not_committed(
        self, spark, archive, tmp_path, monkeypatch
    ):
        compacted = upkeep.columnar_archive(spark, str(tmp_path / "new"))
        original_save = compacted._save
        monkeypatch.setattr(
            compacted,
            "_save",
            lambda pages, path: original_save(pages.filter("page_id = 1"), path),
        )
        with pytest.raises(upkeep.CompactionError):
            upkeep.compact(archive, compacted)
        assert compacted.partitions() == []


def test_snapshot_expiration_can_be_retried_after_interruption(
    spark, tmp_path, monkeypatch
):
    catalog = CardCatalog(RawArchive(spark, str(tmp_path)), unique_name("raw"))
    snapshots = [(1, "a"), (2, "a"), (2, "gone"), (3, "a"), (4, "a"), (10, "a")]
    pages = [
        page(page_id, day_no, card(f"{feed}{day_no}"), feed=feed)
        for page_id, (day_no, feed) in enumerate(snapshots)
    ]
    catalog.archive.import_pages(make_df(spark, "raw_pages", pages))
    catalog.register()
    [oldest_partition_dir] = catalog.archive.locations()[day(1)]

    def interrupt(_):
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(catalog, "register", interrupt)
        upkeep.expire(catalog)
    assert not any(values(upkeep.expire(catalog), "is_expired"))
    assert (catalog.days(), values(catalog.cards(), "name")) == (
        [day(2), day(4), day(10)],
        ["a10", "a4", "gone2"],
    )
    assert not os.path.exists(oldest_partition_dir.removeprefix("file:"))


def test_incremental_history_merge_matches_full_rebuild(spark, odd_dir, tmp_path):
    pages = InputTables(spark, odd_dir).raw_pages()
    history = versions.history_table(spark, str(tmp_path))
    for cutoff_date in (day(-9), day(-8), day(-8), day(-4)):
        versions.merge_days(
            history, pages.filter(F.col("snapshot_date") <= cutoff_date)
        )
    with stopping_before_commit(history), pytest.raises(Stopped):
        versions.merge_days(history, pages)
    versions.merge_days(history, pages)
    assert rows(history.read()) == rows(
        run_reference_sql(odd_dir, "card_version_history")
    )
    with pytest.raises(ValueError, match="too late"):
        versions.merge_days(
            history, make_df(spark, "raw_pages", [page(1, -2, card("x"))])
        )


def test_imports_snapshots_from_year_month_day_directories(archive, tmp_path):
    snapshot_dir = tmp_path / "old" / "2025" / "01" / "02" / "cards_2025-01-02.json"
    snapshot_dir.mkdir(parents=True)
    (snapshot_dir / "part-0.json").write_text(
        '{"cards":[{"name":"x","foil":true}]}\n\n{"cards":[{"name":"y"}]}\n'
    )
    for _ in range(2):
        cli.main(["import", "--source", str(tmp_path / "old"), "--raw", archive.root])
    inferred = archive.inferred_pages([day(2)]).select("feed", F.inline("page.cards"))
    expected = {("a", "b", None): 1, ("cards", "x", True): 1, ("cards", "y", None): 1}
    assert rows(inferred, "feed", "name", "foil") == expected


def test_cli_fails_when_nothing_is_extracted_or_exported(spark, tmp_path):
    write_tables(
        tmp_path, fetch_runs=[run(1)], api_responses=[make_response(1, 1, status=500)]
    )
    input_args = [
        "--runs",
        f"{tmp_path}/fetch_runs.parquet",
        "--responses",
        f"{tmp_path}/api_responses.parquet",
    ]
    with pytest.raises(SystemExit, match="1 runs failed"):
        cli.main(["extract", "--raw", f"{tmp_path}/raw", *input_args])
    with pytest.raises(SystemExit, match="No snapshot was exported"):
        cli.main(
            [
                "export",
                "--final",
                f"{tmp_path}/final",
                "--serving",
                f"{tmp_path}/serving",
            ]
        )
