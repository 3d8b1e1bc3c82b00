"""Streaming jobs that compute search results, trending terms and sessions from browser requests."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardlake.cards import MAX_SEARCH_RESULTS, SERVING_COLUMNS
from cardlake.functions.patterns import term_pattern
from cardlake.functions.text import trim_white_space
from cardlake.operators.joins import skew_join, skew_join_grouped, materialize_with_size
from cardlake.operators.matching import NameRangeIndex
from cardlake.operators.ranking import top_per_group
from cardlake.plans.search.browser import take_unordered_hits, as_json
from cardlake.plans.search.replay import count_names, shown_cards, get_first_page_names
from cardlake.scratch import checkpoint, new_scratch_path
from cardlake.session import get_broadcast_threshold
from cardlake.sources.tables import InputTables
from cardlake.storage.versioned import VersionedTable
from cardlake.streaming import batches

SESSION_GAP = timedelta(minutes=30)

_TREND_WINDOW = "24 hours"
_TREND_STEP = "6 hours"
_TREND_TERMS = 10
_ONE_DAY = timedelta(days=1)

_LIST_KIND = "list"
_EMPTY_RESULT = {"shown_rows": 0, "is_cut": False, "cards": "[]"}


def _start_request_stream(
    requests: DataFrame,
    table: VersionedTable,
    handler: batches.BatchHandler,
    trigger: batches.Trigger,
) -> StreamingQuery:
    return batches.start_deduplicated(
        requests, ["request_id"], "requested_at", table, handler, trigger
    )


def search_result_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the target table for `start_search_results`. ``cards`` is the JSON array that the API would return."""
    return VersionedTable(
        spark,
        root,
        "request_id bigint, kind string, shown_rows int, is_cut boolean, cards string",
    )


def start_search_results(
    requests: DataFrame,
    cards: DataFrame,
    table: VersionedTable,
    trigger: batches.Trigger = None,
) -> StreamingQuery:
    """Write one result per request from ``cards``: 'list' for a null term, 'rejected' for a blank one, else 'search'."""
    term = F.col("term")
    kind = (
        F.when(term.isNull(), _LIST_KIND)
        .when(term == "", "rejected")
        .otherwise("search")
    )
    # Non-search requests use their kind as the join key. It cannot collide with a pattern, which starts with a wildcard.
    pattern = F.when(kind == "search", term_pattern(term)).otherwise(kind)

    # Precompute everything that does not depend on the requests. Fetch one extra card to detect
    # truncated results.
    limit = MAX_SEARCH_RESULTS + 1
    name_index = NameRangeIndex(count_names(cards), reused=True)
    list_hits = checkpoint(
        take_unordered_hits(cards, limit).withColumn("pattern", F.lit(_LIST_KIND))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        patterns = (
            batch_df.filter(F.col("kind") == "search").select("pattern").distinct()
        )
        first_page_names = checkpoint(get_first_page_names(patterns, name_index, limit))
        hits = shown_cards(
            first_page_names, _prefilter_cards(cards, first_page_names), limit
        ).unionByName(list_hits)
        results = skew_join_grouped(
            batch_df, hits, "pattern", _encode_search_results, "left"
        )
        batches.append(table, batch_id, results.fillna(_EMPTY_RESULT))

    trimmed_df = requests.withColumn("term", trim_white_space(term))
    classified_df = trimmed_df.select(
        "request_id", "requested_at", kind.alias("kind"), pattern.alias("pattern")
    )
    return _start_request_stream(classified_df, table, process_batch, trigger)


def _prefilter_cards(cards: DataFrame, first_page_names: DataFrame) -> DataFrame:
    """Semi-join ``cards`` to ``first_page_names`` if the names can be broadcast; otherwise return all cards to avoid a shuffle."""
    names = materialize_with_size(first_page_names.select("name").distinct())
    return (
        skew_join(cards, names, "name", "left_semi")
        if names.size <= get_broadcast_threshold(cards.sparkSession)
        else cards
    )


def _encode_search_results(hits: DataFrame) -> DataFrame:
    is_shown = F.col("hit_no") <= MAX_SEARCH_RESULTS
    shown_hits = F.collect_list(
        F.when(is_shown, F.struct("hit_no", F.struct(*SERVING_COLUMNS).alias("card")))
    )
    return hits.groupBy("pattern").agg(
        F.count_if(is_shown).alias("shown_rows"),
        F.bool_or(~is_shown).alias("is_cut"),
        as_json(F.sort_array(shown_hits)["card"]).alias("cards"),
    )


def term_count_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the table of request counts per window and term."""
    schema = "window_start timestamp_ntz, term string, request_count bigint, day date"
    return VersionedTable(spark, root, schema, "day")


def trend_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the table of top terms per window."""
    count_fields = "request_count bigint, previous_count bigint"
    schema = f"window_start timestamp_ntz, term_rank int, term string, {count_fields}, day date"
    return VersionedTable(spark, root, schema, "day")


def start_trends(
    requests: DataFrame,
    counts: VersionedTable,
    trends: VersionedTable,
    trigger: batches.Trigger = None,
) -> StreamingQuery:
    """Maintain term counts and the top ten terms for each 24-hour sliding window."""
    terms = requests.select(
        "request_id", "requested_at", F.lower(trim_white_space("term")).alias("term")
    )

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("day", "window_start", "term").agg(
            F.sum("request_count").alias("request_count")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        windows = F.window("requested_at", _TREND_WINDOW, _TREND_STEP)
        windowed_df = batch_df.select(windows["start"].alias("window_start"), "term")
        updates_df = windowed_df.withColumns(
            {"request_count": F.lit(1), "day": F.to_date("window_start")}
        )
        affected_days = batches.merge(counts, batch_id, updates_df, sum_counts)
        # Also recompute the following day, whose windows use these counts as previous_count.
        days = sorted(
            {
                day + offset
                for day in affected_days
                for offset in (timedelta(0), _ONE_DAY)
            }
        )
        top_terms = _get_top_terms(
            counts.read(days), counts.read(day - _ONE_DAY for day in days)
        )
        batches.replace(trends, batch_id, top_terms, days)

    return _start_request_stream(
        terms.filter(F.col("term") != ""), counts, process_batch, trigger
    )


def _get_top_terms(counts: DataFrame, previous_counts: DataFrame) -> DataFrame:
    top_terms = top_per_group(
        counts,
        ["window_start"],
        [F.desc("request_count"), "term"],
        _TREND_TERMS,
        "term_rank",
    )
    shifted_start = (F.col("window_start") + F.lit(_ONE_DAY)).alias("window_start")
    previous_df = previous_counts.select(
        shifted_start, "term", F.col("request_count").alias("previous_count")
    )
    return top_terms.join(previous_df, ["window_start", "term"], "left").fillna(
        0, "previous_count"
    )


def session_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the target table for `start_sessions`, partitioned by session end date."""
    session_fields = "session_start timestamp_ntz, session_end timestamp_ntz, request_count bigint, list_count bigint"
    last_search_field = (
        "last_search struct<requested_at:timestamp_ntz,request_id:bigint,term:string>"
    )
    return VersionedTable(
        spark,
        root,
        f"visitor_id bigint, {session_fields}, {last_search_field}, day date",
        "day",
    )


def start_sessions(
    requests: DataFrame, sessions: VersionedTable, trigger: batches.Trigger = None
) -> StreamingQuery:
    """Sessionize requests by visitor. A late request may extend a session or merge two sessions."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        events = batch_df.select(
            "visitor_id",
            F.col("requested_at").alias("session_start"),
            F.col("requested_at").alias("session_end"),
            F.lit(1).alias("request_count"),
            F.col("term").isNull().cast("int").alias("list_count"),
            F.when(
                F.col("term").isNotNull(),
                F.struct("requested_at", "request_id", "term"),
            ).alias("last_search"),
            F.window("requested_at", f"{SESSION_GAP.seconds} seconds").alias("piece"),
        )
        # A visitor's requests in one gap-sized tumbling window always share a session. Pre-aggregating them
        # limits the window function's input to 48 rows per visitor per day, even for bots.
        with batches.held(_merge_session_fragments(events)) as fragments:
            # Sessions ending before the earliest new request minus the session gap cannot change.
            first_day = fragments.agg(
                F.to_date(F.min("session_start") - F.lit(SESSION_GAP))
            ).first()[0]
            affected_days = [
                day
                for day in sessions.partitions()
                if first_day is not None and day >= first_day
            ]
            numbered_df = _assign_session_numbers(
                sessions.read(affected_days).unionByName(fragments)
            )
            batches.replace(
                sessions, batch_id, _merge_session_fragments(numbered_df), affected_days
            )

    return _start_request_stream(
        requests.dropna(subset="visitor_id").drop("logged_at"),
        sessions,
        process_batch,
        trigger,
    )


def _assign_session_numbers(pieces: DataFrame) -> DataFrame:
    visitor_window = Window.partitionBy("visitor_id").orderBy(
        "session_start", "session_end"
    )
    expires_at = F.max("session_end").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    ) + F.lit(SESSION_GAP)
    flagged_df = pieces.withColumn("after_gap", F.col("session_start") > expires_at)
    return flagged_df.withColumn("piece", F.count_if("after_gap").over(visitor_window))


def _merge_session_fragments(pieces: DataFrame) -> DataFrame:
    merged_df = pieces.groupBy("visitor_id", "piece").agg(
        F.min("session_start").alias("session_start"),
        *(F.max(name).alias(name) for name in ("session_end", "last_search")),
        *(F.sum(name).alias(name) for name in ("request_count", "list_count")),
    )
    return merged_df.drop("piece").withColumn("day", F.to_date("session_end"))


def read_sessions(sessions: VersionedTable) -> DataFrame:
    """Read all sessions, including open ones, with the last search term of each."""
    return (
        sessions.read()
        .withColumn("last_term", F.col("last_search.term"))
        .drop("last_search", "day")
    )


def stream_answer_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process search requests as a stream, and return each one's kind, result count and truncation flag."""
    tables = InputTables(spark, data_dir)
    results = search_result_table(spark, new_scratch_path(spark, "answers"))
    start_search_results(
        tables.stream("search_requests"), tables.served_cards(), results
    ).awaitTermination()
    return results.read().drop("cards")


def stream_trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten search terms per 24-hour window, sliding every six hours, with their previous-day counts."""
    root = new_scratch_path(spark, "trends")
    counts = term_count_table(spark, f"{root}/counts")
    trends = trend_table(spark, f"{root}/top")
    start_trends(
        InputTables(spark, data_dir).stream("search_requests"), counts, trends
    ).awaitTermination()
    return trends.read().drop("day")


def stream_search_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each visitor's requests into sessions as they arrive."""
    sessions = session_table(spark, new_scratch_path(spark, "sessions"))
    start_sessions(
        InputTables(spark, data_dir).stream("search_requests"), sessions
    ).awaitTermination()
    return read_sessions(sessions)
