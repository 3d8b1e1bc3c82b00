"""Tests for ingestion from the API to the serving table: reruns, failures and interruptions."""

import io
import json
import urllib.error
import urllib.request
from collections import Counter
from email.message import Message
from operator import itemgetter

import pytest
from pyspark.sql import functions as F

from cardlake.cards import HTTP_TIMEOUT, JSON_KEYS
from cardlake.plans.ingest import audit, paging
from cardlake.plans.ingest.daily import run_daily
from cardlake.plans.ingest.extract import extract, merge_runs, rerun_replaces_snapshot
from cardlake.scratch import checkpoint
from cardlake.sources import http, paged_json
from cardlake.storage.lake import Lake
from cardlake.storage.layers import RawArchive
from tests.support import (
    Stopped,
    day,
    make_df,
    page,
    make_response,
    rows,
    run,
    sql,
    stopping_before_commit,
    url,
    values,
    write_tables,
)


def fetched(spark, runs, responses):
    return make_df(spark, "fetch_runs", runs), make_df(
        spark, "api_responses", responses
    )


def read_archived_runs(archive):
    return rows(archive.read(), "feed", "snapshot_date", "run_id")


def served(spark, lake):
    return sorted(rows(spark.table(lake.serving.name), "feed", "name").elements())


@pytest.mark.parametrize("store", [extract, merge_runs])
def test_rerun_replaces_only_its_own_feed_and_date(spark, tmp_path, store):
    archive = RawArchive(spark, str(tmp_path))
    runs = [run(1, "a", 5), run(2, "b", 5), run(3, "a", 6)]
    store(
        archive,
        *fetched(
            spark,
            runs,
            [
                make_response(1, 1, to=2),
                make_response(1, 2),
                make_response(2, 1),
                make_response(3, 1),
            ],
        ),
    )

    responses_with_failure = [
        make_response(4, 1),
        make_response(5, 1, to=2),
        make_response(5, 2, status=500),
    ]
    reruns = fetched(spark, [run(4, "a", 5), run(5, "b", 5)], responses_with_failure)
    for _ in range(2):
        store(archive, *reruns)
        assert read_archived_runs(archive) == {
            ("a", day(5), 4): 1,
            ("b", day(5), 2): 1,
            ("a", day(6), 3): 1,
        }


def test_merge_scans_responses_once_to_validate_and_once_to_write(
    spark, tmp_path, as_if_large
):
    rows_read = spark.sparkContext.accumulator(0)
    count_reads = F.udf(
        lambda: rows_read.add(1) is None, "boolean"
    ).asNondeterministic()
    runs, responses = fetched(
        spark, [run(1)], [make_response(1, 1), make_response(1, 2), make_response(1, 2)]
    )
    archive = RawArchive(spark, str(tmp_path))
    merge_runs(archive, runs, responses.filter(count_reads()))
    assert rows_read.value == 2 * 3 and read_archived_runs(archive) == {
        ("a", day(5), 1): 2
    }


def test_merge_output_distinguishes_replaced_from_added_snapshots(
    spark, tmp_path, as_if_large
):
    pages = [
        page(page_id, 5, {"name": "old"}, feed=feed)
        for page_id, feed in enumerate(["a", "a", "b", None])
    ]
    runs = [
        run(1, "a"),
        run(1, "a"),
        run(2, "b"),
        run(3, "c"),
        run(4, None),
        run(5, "d"),
    ]
    responses = [
        make_response(run_id, 1, "x", "y") for run_id in (1, 1, 2, 3, 4, None)
    ] + [make_response(2, 1, body=None)]
    data_dir = write_tables(
        tmp_path, raw_pages=pages, fetch_runs=runs, api_responses=responses
    )
    result = rerun_replaces_snapshot(spark, data_dir)
    assert rows(result, "feed", "run_id", "action", "page_count", "card_count") == {
        ("a", 1, "replaced", 1, 2): 1,
        ("b", None, "kept", 1, 1): 1,
        ("c", 3, "added", 1, 2): 1,
        (None, 4, "added", 2, 3): 1,
    }
    assert not any("raw_pages" in file for file in result.inputFiles())


def test_extract_respects_run_dates_and_page_cap(spark, tmp_path):
    archive = RawArchive(spark, str(tmp_path))
    responses = [
        make_response(1, 1),
        make_response(2, 1, to=2),
        make_response(2, 2, to=3),
        make_response(2, 3, status=None),
    ]
    extract(
        archive,
        *fetched(spark, [run(1, "a", 5), run(2, "a", 6)], responses),
        run_dates=[day(6)],
        page_cap=2,
    )
    assert read_archived_runs(archive) == {("a", day(6), 2): 2}


def test_daily_job_handles_consecutive_days_interruptions_and_reruns(spark):
    lake = Lake.fresh(spark)
    runs = [
        run(1, "a", 5),
        run(2, "b", 5),
        run(3, "c", 5),
        run(4, "a", 6),
        run(5, "b", 6),
        run(6, "c", 6),
    ]
    responses = [
        make_response(1, 1, "a5"),
        make_response(2, 1, "b5"),
        make_response(3, 1, "c5"),
    ]
    responses += [
        make_response(4, 1, "a6", "a6"),
        make_response(5, 1, "x" * 256),
        make_response(6, 1),
    ]
    inputs = fetched(spark, runs, responses)

    run_daily(lake, *inputs, [day(5)])
    assert served(spark, lake) == [("a", "a5"), ("b", "b5"), ("c", "c5")]

    with stopping_before_commit(lake.serving), pytest.raises(Stopped):
        run_daily(lake, *inputs, [day(6)])
    assert served(spark, lake) == [("a", "a5"), ("b", "b5"), ("c", "c5")]

    # Feed b's new run exceeds a column width limit, and feed c's has no cards. Rerunning the older date reverts nothing.
    for run_date in (day(6), day(5)):
        run_daily(lake, *inputs, [run_date])
        assert served(spark, lake) == [("a", "a6"), ("a", "a6"), ("b", "b5")]
    assert lake.catalog.days() == lake.final.partitions() == [day(5), day(6)]
    assert lake.catalog.cards().count() == lake.final.read().count() == 6


def test_daily_job_falls_back_to_earlier_same_day_run_on_width_violation(spark):
    lake = Lake.fresh(spark)
    names = ["first", "second", "x" * 256, "y" * 256]
    responses = [make_response(run_id, 1, name) for run_id, name in enumerate(names)]
    run_daily(lake, *fetched(spark, [run(run_id) for run_id in range(4)], responses))
    assert (served(spark, lake), read_archived_runs(lake.raw)) == (
        [("a", "second")],
        {("a", day(5), 1): 1},
    )
    assert values(lake.final.read(), "name") == ["second"]


def test_json_exceeding_variant_limits_passes_validation_and_is_served(spark):
    extra_fields = [
        f'"deep":{"[" * 1100}{"]" * 1100}',
        f'"long":{"7" * 1200}',
        f'"{"k" * 60_000}\\n":1',
    ]
    valid = [
        f'{{"cards":[{{{field},"name":"{name}","imageUrl":"img"}}]}}'
        for name, field in zip("abc", extra_fields)
    ]
    # Deliberately malformed versions of the valid bodies.
    invalid = [
        text
        for body in valid
        for text in (
            body[:-1],
            f"{body},1",
            f'{body},"x":1',
            body.replace('"img"', "NaN"),
        )
    ]
    responses = [
        make_response(run_id, 1, body=body)
        for run_id, body in enumerate(valid + invalid)
    ]
    inputs = fetched(
        spark, [run(run_id, str(run_id)) for run_id in range(len(responses))], responses
    )
    assert values(audit.failed_responses(*inputs), "run_id") == list(
        range(3, len(responses))
    )
    assert [
        http.outcome(http.HttpResult(200, None, row["body"])) == "ok"
        for row in responses
    ] == [True] * 3 + [False] * 12
    run_daily(lake := Lake.fresh(spark), *inputs)
    assert served(spark, lake) == [("0", "a"), ("1", "b"), ("2", "c")]


def test_flattening_preserves_keys_not_in_schema(spark, data_dir):
    def to_string(value):
        return (
            ""
            if value is None
            else (
                value
                if isinstance(value, str)
                else json.dumps(value, separators=(",", ":"))
            )
        )

    expected = []
    for row in sql(
        data_dir,
        "SELECT run_id, url, position, card::VARCHAR AS card FROM response_cards",
    ).to_pylist():
        card = json.loads(row.pop("card"))
        row |= {
            key.lower(): to_string(card.get(key))
            for key in JSON_KEYS
            if key != "subtypes"
        }
        row["subtype_count"] = (
            len(card["subtypes"]) if isinstance(card.get("subtypes"), list) else None
        )
        extra_fields = {
            key: value for key, value in card.items() if key not in JSON_KEYS
        }
        expected.append(
            row
            | {"extra_keys": ",".join(sorted(extra_fields)), "extra_json": extra_fields}
        )

    flattened = audit.flatten_response_cards(spark, data_dir).toArrow().to_pylist()
    actual = [row | {"extra_json": json.loads(row["extra_json"])} for row in flattened]
    sort_key = itemgetter("run_id", "url", "position")
    assert sorted(actual, key=sort_key) == sorted(expected, key=sort_key)


def make_fake_transport(log_path, pages=5, broken=()):
    """Return a transport that generates synthetic responses and logs each request to a file."""
    result_cls, last_url = http.HttpResult, url(pages)

    def get(request_url):
        with open(log_path, "a") as log:
            log.write(request_url + "\n")
        url_prefix, page_no = request_url.rsplit("=", 1)
        next_link = (
            f'<{url_prefix}={int(page_no) + 1}>; rel="next", '
            if int(page_no) < pages
            else ""
        )
        return result_cls(
            503 if int(page_no) in broken else 200,
            f'{next_link}<{last_url}>; rel="last"',
            '{"cards":[{"id":"x"}]}',
        )

    return get


def read_request_counts(log_path):
    return Counter(log_path.read_text().split())


@pytest.mark.parametrize("by_number", [False, True])
def test_live_runs_are_fetched_once_and_can_be_extracted(spark, tmp_path, by_number):
    log = paging.response_log_table(spark, str(tmp_path / "log"))
    runs = make_df(spark, "fetch_runs", [run(1), run(2, "b")])
    for _ in range(2):
        paging.fetch_and_land_runs(
            log,
            runs,
            make_fake_transport(tmp_path / "requests", pages=9),
            page_cap=5,
            by_number=by_number,
        )
    assert read_request_counts(tmp_path / "requests") == {
        url(page_no): 2 for page_no in range(1, 6)
    }

    archive = RawArchive(spark, str(tmp_path / "raw"))
    extract(archive, runs, log.read(), page_cap=5)
    assert read_archived_runs(archive) == {("a", day(5), 1): 5, ("b", day(5), 2): 5}


def test_live_pagination_stops_on_failure_cycle_or_page_cap(tmp_path):
    assert (
        len(
            list(
                http.follow_next_links(
                    make_fake_transport(tmp_path / "log", broken=[2]), url(1)
                )
            )
        )
        == 2
    )
    assert (
        len(
            list(
                http.follow_next_links(
                    make_fake_transport(tmp_path / "log", pages=15), url(1), page_cap=11
                )
            )
        )
        == 11
    )
    assert (
        len(
            list(
                http.follow_next_links(
                    lambda _: http.HttpResult(200, f"<{url(2)}>; rel=next", "{}"),
                    url(1),
                )
            )
        )
        == 2
    )


def test_numbered_pages_are_each_requested_once(spark, tmp_path):
    runs = make_df(spark, "fetch_runs", [run(1)])
    log_path = tmp_path / "requests"
    responses = checkpoint(
        paging.fetch_numbered(runs, make_fake_transport(log_path, broken=[2]))
    )
    assert read_request_counts(log_path) == {url(page_no): 1 for page_no in range(1, 6)}
    assert rows(paging.get_page_statuses(runs, responses), "outcome", "card_count") == {
        ("ok", 1): 4,
        ("failed", None): 1,
    }


def test_data_source_paginates_by_link_and_by_page_number(spark, tmp_path):
    paged_json.register(spark, make_fake_transport(tmp_path / "requests"))
    assert values(spark.read.load(url(1), "paged_json"), "page") == [1, 2, 3, 4, 5]
    assert values(
        spark.read.load([url(1), url(5)], "paged_json", maxPages=2), "url"
    ) == [url(1), url(2), url(5)]
    assert values(
        spark.read.load(url("{page}"), "paged_json", pages=20, maxPages=11), "page"
    ) == list(range(1, 12))


def test_http_get_returns_failures_as_results_without_retrying(monkeypatch):
    headers, timeouts = Message(), []
    headers["Link"], headers["Link"] = "<a>; rel=prev", "<b>; rel=next"
    errors = [
        urllib.error.HTTPError(
            url(1), 429, "Slow down", headers, io.BytesIO("é".encode())
        ),
        TimeoutError(),
    ]

    def fake_urlopen(request_url, timeout):
        timeouts.append(timeout)
        raise errors.pop(0)

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert http.http_get(url(1)) == (429, "<a>; rel=prev, <b>; rel=next", "é")
    assert (
        http.http_get(url(1))
        == http.http_get("file:///etc/hostname")
        == (None, None, None)
    )
    assert timeouts == [HTTP_TIMEOUT] * 2
