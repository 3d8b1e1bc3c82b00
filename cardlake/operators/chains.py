"""Traversal of pagination chains of any length through recorded responses.

Following one link at a time would take one join per page, and traversing a run in a single task
would make the longest chain the bottleneck. Instead, a window groups linked pages that are adjacent
in page order into a *segment* (the ``stretch`` column). Only the jumps between segments are then
followed, by pointer doubling. Page numbers speed up the traversal but never affect its result.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions import links
from cardlake.operators.joins import skew_join
from cardlake.operators.responses import RESPONSE_KEY, annotate_responses
from cardlake.scratch import IterationState, checkpoint

# Maximum range of page numbers in a segment, which bounds the window partitions below.
BLOCK_PAGES = 4096

# Stop reasons that mark a run as failed.
FAILURE_REASONS = ("missing", "failed")

_BLOCK_KEY = ["run_id", "collection", "block"]


def follow_pagination(
    runs: DataFrame, responses: DataFrame, max_hops: int | None = None
) -> DataFrame:
    """Return one row per run and URL reachable from its ``start_url``, with a 1-based ``hop``.

    ``stop`` is set where traversal cannot continue: 'missing' if there is no response, 'failed' if the
    response fails validation, 'complete' if there is no next link. A run with no such row ends in a
    cycle or at ``max_hops``. The result also includes ``next_url`` and ``card_count``.
    """
    pages = checkpoint(_build_chain_segments(responses))
    entries = _segment_entry_hops(runs, pages, max_hops)
    segment_window = Window.partitionBy(*_BLOCK_KEY, "stretch").orderBy("place")
    position = F.coalesce("place", F.lit(0))
    visits = pages.join(entries, RESPONSE_KEY, "full").select(
        *RESPONSE_KEY,
        (F.min(F.col("hop") - position).over(segment_window) + position).alias("hop"),
        "next_url",
        "card_count",
        F.when(F.col("place").isNull(), "missing")
        .otherwise(F.col("stop"))
        .alias("stop"),
    )
    return visits.filter(
        F.col("hop").isNotNull() if max_hops is None else F.col("hop") <= max_hops
    )


def with_final_stop_reason(visits: DataFrame) -> DataFrame:
    """Add ``ending`` to a traversal made without ``max_hops``: the ``stop`` of each run's last row, or 'loop'."""
    visits = checkpoint(visits)
    run_stats = visits.groupBy("run_id").agg(
        F.max("hop").alias("hop"), F.count("stop").alias("stops")
    )
    cycle_ends = run_stats.filter(F.col("stops") == 0).select(
        "run_id", "hop", F.lit("loop").alias("ending")
    )
    with_cycle_ends = skew_join(visits, cycle_ends, ["run_id", "hop"], "left")
    return with_cycle_ends.withColumn("ending", F.coalesce("stop", "ending"))


def fetches(
    runs: DataFrame, responses: DataFrame, page_cap: int | None = None
) -> DataFrame:
    """Return each run's fetches: run_id, fetch_no, url, next_url, card_count and ``is_failure``.

    Without a cap, a run ends before it would refetch a URL. With a cap, it makes up to ``page_cap``
    fetches, repeating any cycle until the cap is reached. A run always ends at its first failure.
    """
    if page_cap is not None and page_cap < 1:
        raise ValueError("The page cap must be at least 1.")
    visits = follow_pagination(runs, responses, page_cap)
    numbered = (
        visits.withColumn("fetch_no", F.col("hop"))
        if page_cap is None
        else _unroll_cycles(visits, page_cap)
    )
    is_failure = F.coalesce(F.col("stop").isin(*FAILURE_REASONS), F.lit(False))
    return numbered.select(
        "run_id",
        F.col("fetch_no").cast("int"),
        "url",
        "next_url",
        "card_count",
        is_failure.alias("is_failure"),
    )


def _build_chain_segments(responses: DataFrame) -> DataFrame:
    """Deduplicate responses and add each one's segment, position (``place``) and jump out of the segment."""
    stop_reason = F.when(F.col("problem").isNotNull(), "failed").when(
        F.col("next_url").isNull(), "complete"
    )
    pages = annotate_responses(responses).select(
        *RESPONSE_KEY, "page", "next_url", "card_count", stop_reason.alias("stop")
    )
    pages = pages.dropDuplicates(RESPONSE_KEY).withColumns(
        {
            "collection": F.xxhash64(links.strip_page_parameter("url")),
            "block": F.floor(F.col("page") / BLOCK_PAGES),
            "onward": F.when(F.col("stop").isNull(), F.col("next_url")),
        }
    )
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("page", "url")
    is_segment_start = ~F.lag("onward").over(block_window).eqNullSafe(F.col("url"))
    pages = pages.withColumns(
        {"place": F.row_number().over(block_window), "starts": is_segment_start}
    )
    pages = pages.withColumn("stretch", F.count_if("starts").over(block_window))
    segment_window_desc = Window.partitionBy(*_BLOCK_KEY, "stretch").orderBy(
        F.desc("place")
    )
    return pages.withColumns(
        {
            "jump_url": F.first("onward").over(segment_window_desc),
            "jump_hops": F.row_number().over(segment_window_desc).cast("bigint"),
        }
    ).drop("page", "onward", "starts")


def _segment_entry_hops(
    runs: DataFrame, pages: DataFrame, max_hops: int | None
) -> DataFrame:
    """Return the URLs at which a run enters a segment, each with the earliest hop that reaches it."""
    start_urls = runs.select(
        "run_id", F.col("start_url").alias("url"), F.lit(1).cast("bigint").alias("hop")
    )
    segment_exits = pages.filter(
        (F.col("jump_hops") == 1) & F.col("jump_url").isNotNull()
    )
    jump_targets = segment_exits.select("run_id", F.col("jump_url").alias("url"))
    candidates = (
        start_urls.unionByName(jump_targets, True)
        .groupBy(RESPONSE_KEY)
        .agg(F.min("hop").alias("hop"))
    )
    jumps = pages.select(*RESPONSE_KEY, "jump_url", "jump_hops")
    state = IterationState(runs.sparkSession)
    entries, reached_count = state.advance(
        candidates.join(jumps, RESPONSE_KEY, "left"), F.count("hop")
    )
    while True:
        # After k iterations, each run's first 2**k entries are resolved and each jump spans 2**k segments.
        entries, new_reached_count = state.advance(
            _pointer_jump(entries, max_hops), F.count("hop")
        )
        if new_reached_count == reached_count:
            return entries.filter(F.col("hop").isNotNull()).select(*RESPONSE_KEY, "hop")
        reached_count = new_reached_count


def _pointer_jump(entries: DataFrame, max_hops: int | None) -> DataFrame:
    next_jumps = entries.select(
        "run_id",
        F.col("url").alias("jump_url"),
        F.col("jump_url").alias("second_url"),
        F.col("jump_hops").alias("second_hops"),
    )
    doubled_jumps = entries.join(next_jumps, ["run_id", "jump_url"], "left").select(
        *RESPONSE_KEY,
        "hop",
        F.col("second_url").alias("jump_url"),
        (F.col("jump_hops") + F.col("second_hops")).alias("jump_hops"),
    )
    propagated_hops = entries.filter(F.col("jump_url").isNotNull()).select(
        "run_id",
        F.col("jump_url").alias("url"),
        (F.col("hop") + F.col("jump_hops")).alias("hop"),
    )
    propagated_hops = propagated_hops.filter(
        F.col("hop").isNotNull() if max_hops is None else F.col("hop") <= max_hops
    )
    grouped = doubled_jumps.unionByName(propagated_hops, True).groupBy(RESPONSE_KEY)
    return grouped.agg(
        *(F.min(column).alias(column) for column in ("hop", "jump_url", "jump_hops"))
    )


def _unroll_cycles(visits: DataFrame, page_cap: int) -> DataFrame:
    """Assign fetch numbers up to ``page_cap``, repeating the pages of a cycle as needed."""
    run_window = Window.partitionBy("run_id")
    next_link = F.when(F.col("stop").isNull(), F.col("next_url"))
    with_last_hop = visits.withColumns(
        {
            "last_hop": F.max("hop").over(run_window),
            "last_link": F.max_by(next_link, "hop").over(run_window),
        }
    )
    cycle_start = F.max(F.when(F.col("url") == F.col("last_link"), F.col("hop"))).over(
        run_window
    )
    repeat_interval = F.when(
        F.col("hop") >= cycle_start, F.col("last_hop") - cycle_start + 1
    ).otherwise(page_cap)
    fetch_numbers = F.sequence("hop", F.lit(page_cap).cast("bigint"), "again_after")
    return with_last_hop.withColumn("again_after", repeat_interval).withColumn(
        "fetch_no", F.explode(fetch_numbers)
    )
