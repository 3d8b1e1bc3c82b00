"""Tests for the batch and streaming API data sources and for stalled run detection."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cardlake import cli
from cardlake.plans.ingest.extract import extract
from cardlake.plans.ingest.typed import TypedRawTable
from cardlake.sources import http, recorded
from cardlake.sources.paged_runs import StreamStepLog, read_runs
from cardlake.sources.recorded import recorded_api
from cardlake.storage.layers import RawArchive
from cardlake.streaming.fetching import (
    fetch_feeds,
    fetch_log_table,
    get_landed_requests,
)
from cardlake.streaming.stalls import (
    StallWatch,
    expire_pending_requests,
    start_stall_detection,
)
from tests.support import (
    NOON,
    StreamInputDir,
    Stopped,
    make_df,
    read_rows,
    make_response,
    rows,
    run,
    run_reference_sql,
    stopping_before_commit,
    url,
)


def chain(run_id: int, page_count: int) -> list[dict]:
    return [
        make_response(run_id, page_no, to=page_no + 1 if page_no < page_count else None)
        for page_no in range(1, page_count + 1)
    ]


class RequestLoggingApi:
    """Fake API that replays recorded responses and logs each request to a file."""

    def __init__(self, spark, tmp_path, responses):
        replay_api = recorded_api(make_df(spark, "api_responses", responses))
        self._path = tmp_path / "requests"
        log_path = str(self._path)

        def api(run_id):
            def get(request_url):
                with open(log_path, "a") as log:
                    log.write(f"{run_id} {request_url.rpartition('=')[2]}\n")
                return replay_api(run_id)(request_url)

            return get

        self.api = api

    def requests(self) -> Counter:
        return Counter(
            tuple(map(int, line.split()))
            for line in self._path.read_text().splitlines()
        )


def expected_request_counts(pages_by_run: dict[int, int]) -> Counter:
    return Counter(
        (run_id, page)
        for run_id, page_count in pages_by_run.items()
        for page in range(1, page_count + 1)
    )


@pytest.mark.parametrize("body", [None, "", "<html>", '{"cards":[]} junk', '{"n":NaN}'])
def test_pagination_stops_on_invalid_json(body):
    steps = http.LinkPaginator(
        lambda _: http.HttpResult(200, f"<{url(2)}>; rel=next", body), url(1)
    ).advance()
    assert [outcome for _, outcome in steps] == ["not_json"]


def test_recorded_api_reads_across_files_and_row_groups(spark, many_files, monkeypatch):
    monkeypatch.setattr(recorded, "_GROUP_BYTES", 2000)
    responses = chain(5, 3000) + [
        row for run_id in range(-3, 300) if run_id != 5 for row in chain(run_id, 2)
    ]
    api = recorded_api(make_df(spark, "api_responses", responses + responses[:50]))
    assert all(
        api(row["run_id"])(row["url"]) == (row["status"], row["link"], row["body"])
        for row in responses
    )
    assert api(5)(url(0)) == api(-9)(url(1)) == api(999)(url(1)) == http.HttpResult()


def test_run_and_page_filter_pushdown_skips_requests(spark, tmp_path):
    logging_api = RequestLoggingApi(
        spark, tmp_path, chain(1, 15) + chain(2, 3) + chain(3, 15)
    )
    pages = read_runs(
        make_df(spark, "fetch_runs", [run(1), run(2), run(3)]),
        logging_api.api,
        connections=2,
    )
    actual = rows(
        pages.filter(
            (F.col("page") <= 11) & F.col("run_id").isin(1, 2) & (F.col("page") > 1)
        ),
        "run_id",
        "page",
    )
    assert (
        logging_api.requests()
        == expected_request_counts({1: 11, 2: 3})
        == actual + expected_request_counts({1: 1, 2: 1})
    )
    assert pages.count() == 33


def test_restarted_fetch_skips_landed_pages(spark, tmp_path, monkeypatch):
    looping = [*chain(2, 5)[:4], make_response(2, 5, to=2)]
    failing = [
        make_response(3, 1, to=2),
        make_response(3, 2, to=3, status=500),
        make_response(3, 3),
    ]
    logging_api = RequestLoggingApi(
        spark, tmp_path, chain(1, 9) + looping + failing + chain(4, 1)
    )
    log = fetch_log_table(spark, str(tmp_path / "log"))
    original_add = StreamStepLog.add

    def stop_after_first_batch(step_log, *args):
        if step_log.count():
            raise Stopped
        original_add(step_log, *args)

    def fetch(*run_ids):
        fetch_feeds(
            make_df(spark, "fetch_runs", list(map(run, run_ids))),
            logging_api.api,
            log,
            7,
            pages_per_batch=3,
            connections=2,
        )

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(StreamStepLog, "add", stop_after_first_batch)
        fetch(1, 2, 3)
    assert rows(
        get_landed_requests(log), "run_id", "fetch_no"
    ) == expected_request_counts({1: 3, 2: 3, 3: 2})

    fetch(1, 2, 3, 4, 5)
    assert (
        rows(get_landed_requests(log), "run_id", "fetch_no")
        == logging_api.requests()
        == expected_request_counts({1: 7, 2: 5, 3: 2, 4: 1, 5: 1})
    )
    assert rows(
        get_landed_requests(log).filter("outcome != 'ok'"), "run_id", "outcome"
    ) == {(3, "http_error"): 1, (5, "no_answer"): 1}


class StreamHarness:
    def __init__(self, spark, tmp_path, **settings):
        self.runs, self.responses = (
            StreamInputDir(spark, tmp_path, table)
            for table in ("fetch_runs", "api_responses")
        )
        self.watch = StallWatch.at(spark, str(tmp_path / "watch"))
        self._settings = settings

    def deliver(self, runs, responses):
        """Write a batch of input and restart the streaming query to process it."""
        self.runs.deliver(runs)
        self.responses.deliver(responses)
        start_stall_detection(
            self.runs.stream, self.responses.stream, self.watch, **self._settings
        ).awaitTermination()


def test_stall_is_detected_by_global_event_time_and_retracted_by_late_page(
    spark, tmp_path
):
    def event_time(seconds):
        return NOON + timedelta(seconds=seconds)

    def get_stalled_runs():
        return rows(
            harness.watch.runs().filter("is_stalled"),
            "run_id",
            "stalled_at",
            "awaited_url",
        )

    harness = StreamHarness(spark, tmp_path, timeout=timedelta(seconds=5))
    harness.deliver(
        [run(0)],
        [
            make_response(0, 1, to=2, fetched_at=event_time(1)),
            make_response(9, 1, fetched_at=event_time(6)),
        ],
    )
    assert not get_stalled_runs()
    harness.deliver([], [make_response(9, 2, fetched_at=event_time(6.000001))])
    assert get_stalled_runs() == {(0, event_time(6), url(2)): 1}
    harness.deliver([], [make_response(0, 2, fetched_at=event_time(6), status=500)])
    assert rows(harness.watch.runs()) == {(0, "a", False, None, None): 1}


def test_stall_detection_is_independent_of_arrival_order_and_restarts(
    spark, sample_dir, tmp_path
):
    harness = StreamHarness(spark, tmp_path)
    runs, responses = (
        read_rows(sample_dir, table) for table in ("fetch_runs", "api_responses")
    )
    random.Random(0).shuffle(responses)
    harness.deliver(runs[:60], responses[:300])
    with stopping_before_commit(harness.watch.waiting), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        harness.deliver(runs[50:], responses[300:600])
    harness.deliver([], responses[550:])
    expire_pending_requests(harness.watch)
    assert rows(harness.watch.runs()) == rows(
        run_reference_sql(sample_dir, "stream_stalled_runs")
    )


def test_cli_fetch_watch_and_infer_commands(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path)
    harness.runs.deliver([run(1), run(2, "b"), run(3, "c")])
    harness.responses.deliver(chain(1, 3) + chain(2, 2)[:1] + chain(3, 1))

    def run_cli(command):
        cli.main(command.replace("@", f"{tmp_path}/").split())

    run_cli(
        "fetch --runs @fetch_runs.parquet --recorded @api_responses.parquet --landing @fetched --connections 2"
    )
    archive = RawArchive(spark, f"{tmp_path}/raw")
    extract(
        archive,
        spark.read.parquet(str(harness.runs.folder)),
        fetch_log_table(spark, f"{tmp_path}/fetched").read(),
    )
    assert rows(archive.read(), "run_id", "page_id") == expected_request_counts(
        {1: 3, 3: 1}
    )
    run_cli(
        "watch --runs @fetch_runs.parquet --responses @api_responses.parquet --root @watch"
    )
    assert rows(harness.watch.runs().filter("is_stalled"), "run_id", "awaited_url") == {
        (2, url(2)): 1
    }
    run_cli("infer --responses @api_responses.parquet --root @typed")
    assert TypedRawTable(spark, f"{tmp_path}/typed").pages().count() == 5
