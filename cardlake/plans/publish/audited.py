"""Audited publishing: snapshots that fail the audit are quarantined, and the last good one stays live."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.cards import SERVING_COLUMNS, SERVING_SCHEMA, SNAPSHOT_KEY, WIDTHS
from cardlake.functions.widths import any_too_wide, is_too_wide
from cardlake.operators.joins import SizedTable, skew_join, materialize_with_size
from cardlake.operators.records import clean
from cardlake.scratch import checkpoint, new_scratch_path
from cardlake.sources.tables import InputTables
from cardlake.storage.catalog import ServingTable, unique_name
from cardlake.storage.clustered import PART_COLUMN, ClusteredTable
from cardlake.storage.versioned import VersionedTable

# Hold a snapshot that retains less than this fraction of the served rows, up to MAX_HELD_SNAPSHOTS consecutive times.
MIN_RETAINED_RATIO = 0.5
MAX_HELD_SNAPSHOTS = 2

# Days per audit batch. Each day is compared with all earlier ones in the batch, as any of them may be served by then.
BATCH_DAYS = 31

_SNAPSHOT_KEY_SCHEMA = "feed string, snapshot_date date"
_OUTCOME_SCHEMA = "row_count bigint, retained_share double, decision string, served_date date, served_rows bigint"


@dataclass(frozen=True)
class Publisher:
    """The tables used by the audited publish job.

    ``feeds`` tracks each feed's audit watermark and which of the ``published`` snapshots it serves.
    Writing it is the commit point for a decision: earlier steps are safe to retry, and ``serving``
    is synced with it afterwards or by the next run.
    """

    feeds: VersionedTable
    published: ClusteredTable
    set_aside: ClusteredTable
    log: ClusteredTable
    serving: ServingTable

    @classmethod
    def at(cls, spark: SparkSession, root: str, name: str = "cards") -> "Publisher":
        def daily_table(table: str, columns: str) -> ClusteredTable:
            return ClusteredTable(
                spark,
                f"{root}/{table}",
                f"{_SNAPSHOT_KEY_SCHEMA}, {columns}",
                "snapshot_date",
                key=["feed"],
            )

        state_schema = "feed string, audited_date date, served_date date, served_rows bigint, held int"
        return cls(
            feeds=VersionedTable(spark, f"{root}/feeds", state_schema),
            published=daily_table("published", SERVING_SCHEMA),
            set_aside=daily_table("set_aside", f"decision string, {SERVING_SCHEMA}"),
            log=daily_table("log", _OUTCOME_SCHEMA),
            serving=ServingTable(
                spark, f"{root}/serving", name, extra=_SNAPSHOT_KEY_SCHEMA, key=["feed"]
            ),
        )


def audit_and_publish(publisher: Publisher, pages: DataFrame) -> None:
    """Audit the unprocessed snapshots in ``pages`` in date order and publish those that pass.

    A snapshot that arrives after a later one from its feed was audited is logged as 'late' and quarantined.
    """
    _update_serving(publisher)
    snapshots = checkpoint(
        pages.select(SNAPSHOT_KEY)
        .distinct()
        .join(publisher.feeds.read(), "feed", "left")
    )
    is_new = F.coalesce(F.col("snapshot_date") > F.col("audited_date"), F.lit(True))
    _quarantine_late_snapshots(publisher, pages, snapshots.filter(~is_new))
    pending = snapshots.filter(is_new).select(SNAPSHOT_KEY)
    days = sorted(publisher.log.partitions_of(pending))
    for start in range(0, len(days), BATCH_DAYS):
        in_batch = F.col("snapshot_date").isin(days[start : start + BATCH_DAYS])
        _publish_batch(
            publisher,
            pages.filter(in_batch),
            materialize_with_size(pending.filter(in_batch)),
        )


def restore(publisher: Publisher, feed: str, day: date) -> None:
    """Restore ``feed`` to the snapshot it published on ``day``. Subsequent snapshots are audited against it."""
    is_target_feed = F.col("feed") == feed
    state = publisher.feeds.read()
    log_entry = (
        publisher.log.read([day])
        .filter(is_target_feed & (F.col("decision") == "published"))
        .first()
    )
    if (
        log_entry is None
        or state.filter(is_target_feed & (F.col("audited_date") >= day)).isEmpty()
    ):
        raise LookupError(f"{feed} has published nothing on {day}.")
    restored = {"served_date": day, "served_rows": log_entry.row_count, "held": 0}
    updates = {
        name: F.when(is_target_feed, F.lit(value)).otherwise(F.col(name))
        for name, value in restored.items()
    }
    publisher.feeds.overwrite(state.withColumns(updates))
    _update_serving(publisher)


def _quarantine_late_snapshots(
    publisher: Publisher, pages: DataFrame, candidates: DataFrame
) -> None:
    days = publisher.log.partitions_of(candidates)
    if not days:
        return
    late = checkpoint(
        candidates.join(publisher.log.read(days), SNAPSHOT_KEY, "left_anti")
    )
    keys = materialize_with_size(late.select(SNAPSHOT_KEY))
    if keys.size:
        outcome = {
            "decision": F.lit("late"),
            "retained_share": F.lit(None).cast("double"),
        }
        cards = skew_join(clean(pages, *SNAPSHOT_KEY), keys, SNAPSHOT_KEY, "left_semi")
        quarantined = publisher.set_aside.read_parts(
            publisher.set_aside.replace_keys(cards.withColumns(outcome), keys)
        )
        row_counts = quarantined.groupBy(SNAPSHOT_KEY).agg(
            F.count("*").alias("row_count")
        )
        publisher.log.replace_keys(
            late.join(row_counts, SNAPSHOT_KEY, "left").fillna(0).withColumns(outcome),
            keys,
        )


def _publish_batch(publisher: Publisher, pages: DataFrame, pending: SizedTable) -> None:
    # Only trailing spaces are truncated. Oversized values stay intact so they cannot falsely match a served value.
    truncated = {
        c: F.when(is_too_wide(c), F.col(c)).otherwise(F.substring(c, 1, width))
        for c, width in WIDTHS.items()
    }
    cards = skew_join(
        clean(pages, *SNAPSHOT_KEY).withColumns(truncated),
        pending,
        SNAPSHOT_KEY,
        "left_semi",
    )
    served = publisher.serving.read_keys(pending.rows.select("feed").distinct()).drop(
        PART_COLUMN
    )
    stats = cards.groupBy(SNAPSHOT_KEY).agg(
        F.count("*").alias("row_count"), F.max(any_too_wide()).alias("too_wide")
    )
    retained_ratios = _compute_retained_ratios(cards.unionByName(served))
    metrics = pending.rows.join(stats, SNAPSHOT_KEY, "left").join(
        retained_ratios, SNAPSHOT_KEY, "left"
    )
    decisions = checkpoint(
        _compute_publish_decisions(
            metrics.fillna({"row_count": 0, "too_wide": False}), publisher.feeds.read()
        )
    )

    audited_cards = skew_join(
        cards, decisions.select(*SNAPSHOT_KEY, "decision"), SNAPSHOT_KEY
    )
    is_published = F.col("decision") == "published"
    for table, df in (
        (publisher.published, audited_cards.filter(is_published)),
        (publisher.set_aside, audited_cards.filter(~is_published)),
        (publisher.log, decisions),
    ):
        table.replace_keys(df, pending)

    state = F.struct(
        F.col("snapshot_date").alias("audited_date"),
        "served_date",
        "served_rows",
        "held",
    )
    latest_state = (
        decisions.groupBy("feed")
        .agg(F.max(state).alias("state"))
        .select("feed", "state.*")
    )
    publisher.feeds.overwrite(
        publisher.feeds.read()
        .join(latest_state, "feed", "left_anti")
        .unionByName(latest_state)
    )
    _update_serving(publisher)


def _compute_retained_ratios(cards: DataFrame) -> DataFrame:
    """Return ``shares`` per snapshot: the fraction of distinct rows it retains from each earlier one of its feed."""
    row_hash = F.unhex(F.sha2(F.to_json(F.struct(*SERVING_COLUMNS)), 256))
    days_per_row = cards.groupBy("feed", row_hash).agg(
        F.sort_array(F.collect_set("snapshot_date")).alias("days")
    )
    day_set_counts = days_per_row.groupBy("feed", "days").count()
    day_pairs = day_set_counts.withColumn("earlier", F.explode("days")).withColumn(
        "snapshot_date", F.explode("days")
    )
    ordered_pairs = day_pairs.filter(F.col("earlier") <= F.col("snapshot_date"))
    overlaps = ordered_pairs.groupBy("feed", "earlier", "snapshot_date").agg(
        F.sum("count").alias("shared")
    )
    # The maximum is the earlier snapshot's overlap with itself, which is its distinct row count.
    ratio = F.col("shared") / F.max("shared").over(
        Window.partitionBy("feed", "earlier")
    )
    entries = overlaps.withColumn("entry", F.struct("earlier", ratio))
    return entries.groupBy(SNAPSHOT_KEY).agg(
        F.map_from_entries(F.collect_list("entry")).alias("shares")
    )


def _compute_publish_decisions(metrics: DataFrame, state: DataFrame) -> DataFrame:
    """Fold over each feed's snapshots from its stored ``state``, since each decision depends on the previous ones."""

    def next_state(acc: Column, snapshot: Column) -> Column:
        ratio = F.coalesce(
            F.try_element_at(snapshot["shares"], acc["served_date"]), F.lit(0.0)
        )
        ratio = F.when(acc["served_rows"] > 0, ratio)
        should_hold = (ratio < MIN_RETAINED_RATIO) & (acc["held"] < MAX_HELD_SNAPSHOTS)
        decision = (
            F.when(snapshot["too_wide"], "too_wide")
            .when(should_hold, "held")
            .otherwise("published")
        )
        is_published = decision == "published"
        return F.struct(
            ratio.alias("retained_share"),
            decision.alias("decision"),
            F.when(is_published, snapshot["snapshot_date"])
            .otherwise(acc["served_date"])
            .alias("served_date"),
            F.when(is_published, snapshot["row_count"])
            .otherwise(acc["served_rows"])
            .alias("served_rows"),
            F.when(decision == "held", acc["held"] + 1).otherwise(0).alias("held"),
        )

    feed_window = Window.partitionBy("feed").orderBy("snapshot_date")
    history = F.collect_list(
        F.struct("snapshot_date", "row_count", "too_wide", "shares")
    ).over(feed_window)
    with_state = (
        metrics.withColumn("history", history)
        .join(state, "feed", "left")
        .fillna({"served_rows": 0, "held": 0})
    )
    initial_state = F.struct(
        F.lit(None), F.lit(None), "served_date", "served_rows", "held"
    ).cast(
        "struct<retained_share:double,decision:string,served_date:date,served_rows:bigint,held:int>"
    )
    outcomes = with_state.select(
        *SNAPSHOT_KEY,
        "row_count",
        F.aggregate("history", initial_state, next_state).alias("outcome"),
    )
    return outcomes.select(*SNAPSHOT_KEY, "row_count", "outcome.*")


def _update_serving(publisher: Publisher) -> None:
    """Sync the serving table with ``feeds``, replacing the rows of each feed whose served snapshot differs."""
    if publisher.feeds.version().number == publisher.serving.version().notes.get(
        "feeds", 0
    ):
        return
    desired = (
        publisher.feeds.read()
        .filter("served_rows > 0")
        .select("feed", F.col("served_date").alias("snapshot_date"))
    )
    current = (
        publisher.serving.read()
        .select("feed", F.col("snapshot_date").alias("shown_date"))
        .distinct()
    )
    changed = checkpoint(
        desired.join(current, "feed", "full").filter(
            "snapshot_date IS DISTINCT FROM shown_date"
        )
    )
    incoming = publisher.published.read_keys(changed.select(SNAPSHOT_KEY).dropna())
    publisher.serving.publish(incoming.drop(PART_COLUMN), changed.select("feed"))
    publisher.serving.note({"feeds": publisher.feeds.version().number})


def publish_audited_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit and publish all raw snapshots into an empty serving table, and return the audit log."""
    publisher = Publisher.at(
        spark, new_scratch_path(spark, "audited"), unique_name("cards")
    )
    audit_and_publish(publisher, InputTables(spark, data_dir).raw_pages())
    return publisher.log.read()
