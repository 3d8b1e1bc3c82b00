"""Test that streaming output is independent of arrival order, micro-batch size and restarts."""

import json
import random
from functools import partial
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from cardlake.sources.tables import InputTables
from cardlake.storage.layers import FinalLayer, RawArchive
from cardlake.streaming import batches, pages, requests, responses
from tests.support import (
    StreamInputDir,
    make_arrow_table,
    card,
    day,
    make_df,
    page,
    read_rows,
    make_request,
    make_response,
    rows,
    get_shuffle_columns,
    run_concurrently,
    stopping_before_commit,
    values,
)


def landing(spark, root, _):
    archive = RawArchive(spark, f"{root}/raw")
    quarantine = responses.quarantine_table(spark, f"{root}/bad")
    read_report = partial(responses.landing_report, archive, quarantine)
    return (
        lambda stream: responses.start_landing(stream, archive, quarantine),
        quarantine,
        read_report,
    )


def health(spark, root, _):
    table = responses.health_table(spark, root)
    return (
        lambda stream: responses.start_health(stream, table),
        table,
        lambda: responses.read_hourly_health(table),
    )


def progress(spark, root, _):
    table = responses.progress_table(spark, root)
    return lambda stream: responses.start_progress(stream, table), table, table.read


def cleaning(spark, root, _):
    table = FinalLayer(spark, root, lineage="page_id bigint, position int")
    return lambda stream: pages.start_cleaning(stream, table), table, table.read


def upserts(spark, root, _):
    table = pages.latest_cards_table(spark, root)
    return lambda stream: pages.start_upserts(stream, table), table, table.read


def serving(spark, root, _):
    table = pages.feed_cards_table(spark, root)
    return lambda stream: pages.start_serving(stream, table), table, table.read


def answers(spark, root, data_dir):
    table = requests.search_result_table(spark, root)
    cards_df = InputTables(spark, data_dir).served_cards()
    return (
        lambda stream: requests.start_search_results(stream, cards_df, table),
        table,
        table.read,
    )


def trends(spark, root, _):
    count_table = requests.term_count_table(spark, f"{root}/counts")
    trend_table = requests.trend_table(spark, f"{root}/top")
    return (
        lambda stream: requests.start_trends(stream, count_table, trend_table),
        trend_table,
        trend_table.read,
    )


def sessions(spark, root, _):
    table = requests.session_table(spark, root)
    return (
        lambda stream: requests.start_sessions(stream, table),
        table,
        lambda: requests.read_sessions(table),
    )


# Each job factory returns (function to start the query, last table written, function to read the result).
JOBS = {
    "stream_land_responses": ("api_responses", landing),
    "stream_fetch_health": ("api_responses", health),
    "stream_run_progress": ("api_responses", progress),
    "stream_clean_cards": ("raw_pages", cleaning),
    "stream_upsert_cards": ("raw_pages", upserts),
    "stream_serve_latest_snapshot": ("raw_pages", serving),
    "stream_answer_searches": ("search_requests", answers),
    "stream_trending_terms": ("search_requests", trends),
    "stream_search_sessions": ("search_requests", sessions),
}


def run_stream_with_restarts(spark, odd_dir, tmp_path, job_name):
    source_table, make_job = JOBS[job_name]
    input_dir = StreamInputDir(spark, tmp_path, source_table)
    records = read_rows(odd_dir, source_table)
    random.Random(0).shuffle(records)
    start_query, last_written_table, read_result = make_job(
        spark, str(tmp_path / "out"), odd_dir
    )

    input_dir.deliver(records[:40])
    start_query(input_dir.stream).awaitTermination()

    input_dir.deliver(records[40:-3])
    with stopping_before_commit(last_written_table), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        start_query(input_dir.stream).awaitTermination()
    start_query(input_dir.stream).awaitTermination()

    # Force Spark to replay a fully written micro-batch by deleting its commit log entry.
    for commit_file in (tmp_path / "out").rglob("commits/*1*"):
        commit_file.unlink()
    input_dir.deliver(records[-3:])
    start_query(input_dir.stream).awaitTermination()
    return read_result().toArrow()


@pytest.fixture(scope="module")
def delivered(request, spark, odd_dir, tmp_path_factory):
    job_dirs = {job_name: tmp_path_factory.mktemp(job_name) for job_name in JOBS}
    return run_concurrently(
        request,
        lambda job_name: run_stream_with_restarts(
            spark, odd_dir, job_dirs[job_name], job_name
        ),
    )


def test_drops_duplicates_after_seen_keys_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "_MOST_KEY_FOLDERS", 1)
    input_dir = StreamInputDir(spark, tmp_path, "api_responses")
    table = responses.progress_table(spark, str(tmp_path / "out"))
    failed_response = make_response(1, 63, status=500)
    for batch in (
        [failed_response],
        [make_response(1, 64), make_response(1, 64, url="other")],
        [failed_response],
    ):
        input_dir.deliver(batch)
    responses.start_progress(input_dir.stream, table).awaitTermination()
    assert rows(
        table.read(), "received_pages", "expected_pages", "failed_responses"
    ) == {(2, 64, 1): 1}


def test_newer_empty_snapshot_supersedes_older_pages(spark, tmp_path):
    input_dir = StreamInputDir(spark, tmp_path, "raw_pages")
    table = pages.feed_cards_table(spark, str(tmp_path / "out"))
    first_batch = [page(1, 1, card("old")), page(2, 1, card("other"), feed="b")]
    for batch in (first_batch, [page(3, 2)], [], [page(4, 1, card("late"))]):
        input_dir.deliver(batch)
    pages.start_serving(input_dir.stream, table).awaitTermination()
    assert rows(table.read(), "name", "snapshot_date") == {("other", day(1)): 1}


def test_late_request_merges_sessions_across_midnight(spark, tmp_path):
    input_dir = StreamInputDir(spark, tmp_path, "search_requests")
    table = requests.session_table(spark, str(tmp_path / "out"))
    input_dir.deliver(
        [
            make_request(1, " first", 700),
            make_request(2, None, 760),
            make_request(3, "next", 790.001),
        ]
    )
    input_dir.deliver(
        [
            make_request(4, "tie", 730),
            make_request(5, " last ", 730),
            make_request(1, " first", 700),
        ]
    )
    requests.start_sessions(input_dir.stream, table).awaitTermination()
    actual = rows(
        requests.read_sessions(table), "request_count", "list_count", "last_term"
    )
    assert actual == {(4, 1, " last "): 1, (1, 0, "next"): 1}


def test_search_results_are_json_arrays_of_cards(spark, tmp_path):
    input_dir = StreamInputDir(spark, tmp_path, "search_requests")
    table = requests.search_result_table(spark, str(tmp_path / "out"))
    served_cards = [{"name": "Ring"}] * 102 + [
        {"name": "Bell", "text": '"é"\n'},
        {"name": None},
    ]
    input_dir.deliver(
        [
            make_request(i, term)
            for i, term in enumerate(["bell", "ring", None, " ", "list", "%"], 1)
        ]
    )
    requests.start_search_results(
        input_dir.stream, make_df(spark, "served_cards", served_cards), table
    ).awaitTermination()

    results = sorted(table.read().collect())
    assert (
        json.loads(results[0].cards)
        == make_arrow_table("served_cards", served_cards[102:103]).to_pylist()
    )
    assert [row.shown_rows for row in results] == [1, 102, 102, 0, 0, 102]
    assert all(len(json.loads(row.cards)) == row.shown_rows for row in results)
    assert values(table.read().filter("is_cut"), "request_id") == [3, 6]


def test_large_search_results_are_not_shuffled_after_serialization(
    spark, tmp_path, monkeypatch, as_if_large
):
    input_dir = StreamInputDir(spark, tmp_path, "search_requests")
    table = requests.search_result_table(spark, str(tmp_path / "out"))
    cards_df = make_df(
        spark,
        "served_cards",
        [{"name": "Ring"}] * 103 + [{"name": "Bell"}, {"name": None}],
    )
    input_dir.deliver(
        [
            make_request(i, term)
            for i, term in enumerate(["bell", "ring", None, " ", "none"])
        ]
        * 2
    )
    monkeypatch.setattr(table, "_save", save_spy := Mock(wraps=table._save))
    monkeypatch.setattr(
        requests, "shown_cards", shown_cards_spy := Mock(wraps=requests.shown_cards)
    )
    requests.start_search_results(input_dir.stream, cards_df, table).awaitTermination()

    actual = [
        (row.shown_rows, len(json.loads(row.cards)), row.is_cut)
        for row in sorted(table.read().collect())
    ]
    assert actual == [
        (1, 1, False),
        (102, 102, True),
        (102, 102, True),
        (0, 0, False),
        (0, 0, False),
    ]
    assert not any(
        "cards" in column_names
        for column_names in get_shuffle_columns(save_spy.call_args.args[0])
    )
    assert shown_cards_spy.call_args.args[1] is cards_df
