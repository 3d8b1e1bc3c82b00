"""Command-line interface to the scheduled jobs, for ``python -m cardlake`` and ``spark-submit``."""

import argparse
import json
import os
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cardlake.cards import SERVING_COLUMNS, SNAPSHOT_KEY
from cardlake.plans.archive import upkeep
from cardlake.plans.ingest import daily, extract, paging, typed
from cardlake.plans.publish import audited, cleaning, dated, export
from cardlake.plans.search import browser
from cardlake.plans.warehouse import nested, star
from cardlake.session import build_session
from cardlake.sources import calendar_folders, http
from cardlake.sources.recorded import recorded_api
from cardlake.sources.tables import SCHEMAS
from cardlake.storage.catalog import CardCatalog, ServingTable
from cardlake.storage.database import Database
from cardlake.storage.housekeeping import unneeded_files
from cardlake.storage.lake import Lake
from cardlake.storage.layers import FinalLayer, RawArchive
from cardlake.storage.versioned import FORMAT_OPTIONS
from cardlake.streaming import fetching, stalls

# Database credentials come from environment variables so that they do not appear in the process list.
_CREDENTIAL_ENV_VARS = {"user": "CARDLAKE_DB_USER", "password": "CARDLAKE_DB_PASSWORD"}

_OPTIONS = {
    "--day": dict(
        type=date.fromisoformat,
        action="append",
        help="YYYY-MM-DD, repeatable; all days if left out",
    ),
    "--runs": dict(required=True, help="Parquet table of fetch runs"),
    "--responses": dict(
        required=True,
        help="Parquet table of responses; with --live, the folder to land them in",
    ),
    "--landing": dict(required=True, help="folder in which the answers land"),
    "--recorded": dict(
        help="Parquet table of responses to ask in the place of the live API"
    ),
    "--timeout": dict(
        type=float,
        default=stalls.TIMEOUT.total_seconds(),
        help="seconds that a page may take",
    ),
    "--live": dict(action="store_true", help="fetch the runs from the API first"),
    "--by-number": dict(
        action="store_true",
        help="with --live, fetch a run's pages in parallel by their numbers",
    ),
    "--connections": dict(
        type=int, default=http.DEFAULT_CONNECTIONS, help="most connections open at once"
    ),
    "--page-cap": dict(type=int, help="stop each chain after this many pages"),
    "--source": dict(
        required=True, help="folder that holds YYYY/MM/DD/cards_YYYY-MM-DD.json"
    ),
    "--feed": dict(
        default="cards", help="name of the feed that is imported or restored"
    ),
    "--lake": dict(required=True, help="root folder of all layers"),
    "--raw": dict(required=True, help="folder of the raw archive"),
    "--final": dict(required=True, help="folder of the final layer"),
    "--serving": dict(required=True, help="folder of the serving table"),
    "--audited": dict(
        required=True, help="root folder of the audited serving table and its history"
    ),
    "--warehouse": dict(required=True, help="root folder of the tables to load"),
    "--to": dict(
        type=date.fromisoformat,
        required=True,
        help="date of the published snapshot to serve again",
    ),
    "--compacted": dict(required=True, help="folder of the columnar archive"),
    "--columnar": dict(
        help="folder of the columnar archive, from which the view is to read the compacted days"
    ),
    "--root": dict(required=True, help="root folder"),
    "--keep": dict(type=int, default=1, help="versions of each table to spare"),
    "--format": dict(
        choices=list(FORMAT_OPTIONS), default="json", help="format of the final layer"
    ),
    "--table": dict(default="cards", help="name of the serving table"),
    "--catalog": dict(default="cards_raw", help="name of the view of raw cards"),
    "--url": dict(
        required=True,
        help=f"JDBC URL; the login is taken from {' and '.join(_CREDENTIAL_ENV_VARS.values())}",
    ),
    "--retention": dict(type=int, default=upkeep.RETENTION_DAYS, help="days to keep"),
    "--term": dict(help="text in the name; the start page if left out"),
    "--literal": dict(action="store_true", help="take wildcards in the term literally"),
}
_FETCH_OPTIONS = [
    "--runs",
    "--responses",
    "--live",
    "--by-number",
    "--connections",
    "--page-cap",
    "--day",
]


def run_daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the daily pipeline: extract, register, clean and publish."""
    lake = Lake.at(spark, args.lake, args.table, args.format)
    _require_snapshot(
        daily.run_daily(
            lake, *_load_runs_and_responses(spark, args), args.day, args.page_cap
        )
    )


def run_extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the fetched pages as raw snapshots."""
    archive = RawArchive(spark, args.raw)
    _require_snapshot(
        extract.extract(
            archive, *_load_runs_and_responses(spark, args), args.day, args.page_cap
        )
    )


def run_fetch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Execute fetch runs as a resumable stream."""
    runs = spark.read.schema(SCHEMAS["fetch_runs"]).parquet(args.runs)
    reader = spark.read.schema(SCHEMAS["api_responses"])
    fetch_log = fetching.fetch_log_table(spark, args.landing)
    api = (
        recorded_api(reader.parquet(args.recorded)) if args.recorded else http.live_api
    )
    fetching.fetch_feeds(
        runs, api, fetch_log, args.page_cap, connections=args.connections
    )


def run_watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Process newly arrived run and response files, and record stalled runs."""
    input_paths = {"fetch_runs": args.runs, "api_responses": args.responses}
    streams = (
        spark.readStream.schema(SCHEMAS[table]).parquet(path)
        for table, path in input_paths.items()
    )
    stall_watch = stalls.StallWatch.at(spark, args.root)
    stalls.start_stall_detection(
        *streams, stall_watch, timedelta(seconds=args.timeout)
    ).awaitTermination()


def run_import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import raw snapshots from YYYY/MM/DD folders into the archive."""
    pages = calendar_folders.read_pages(spark, args.source, args.feed)
    extract.replace_snapshots(
        RawArchive(spark, args.raw), pages, pages.select(SNAPSHOT_KEY).distinct()
    )


def run_register(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register raw date partitions in the catalog."""
    _build_catalog(RawArchive(spark, args.raw), args).register(args.day)


def run_clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild final snapshots from the raw archive."""
    cleaning.clean_days(
        RawArchive(spark, args.raw),
        FinalLayer(spark, args.final, args.format),
        args.day,
    )


def run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill missing final snapshots from the raw archive."""
    cleaning.backfill(
        RawArchive(spark, args.raw).pages(), FinalLayer(spark, args.final, args.format)
    )


def run_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the serving table with the latest final snapshot that satisfies its constraints."""
    final = FinalLayer(spark, args.final, args.format)
    serving = ServingTable(spark, args.serving, args.table)
    _require_export(export.export_days(final, serving, args.day))


def run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite a database table with the latest final snapshot that satisfies its constraints."""
    credentials = {
        key: os.environ[env_var]
        for key, env_var in _CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    cards = FinalLayer(spark, args.final, args.format).read(args.day)
    _require_export(
        export.export_to_database(
            cards, Database(args.url, credentials, args.connections), args.table
        )
    )


def run_publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Audit new raw snapshots against the serving table, and publish those that pass."""
    pages = RawArchive(spark, args.raw).pages(args.day)
    audited.audit_and_publish(
        audited.Publisher.at(spark, args.audited, args.table), pages
    )


def run_restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll back a feed to a previously published snapshot."""
    audited.restore(
        audited.Publisher.at(spark, args.audited, args.table), args.feed, args.to
    )


def run_warehouse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load raw date partitions into the fact and dimension tables."""
    star.load_days(
        star.Warehouse.at(spark, args.warehouse),
        RawArchive(spark, args.raw).pages(args.day),
        args.day,
    )


def run_unnest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Normalize all response fields into linked parent and child tables."""
    nested.NestedTables(spark, args.warehouse).load(
        spark.read.schema(SCHEMAS["api_responses"]).parquet(args.responses)
    )


def run_infer(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the responses as one nested table with an inferred schema."""
    typed.TypedRawTable(spark, args.root).load(
        spark.read.schema(SCHEMAS["api_responses"]).parquet(args.responses)
    )


def run_date_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write raw and cleaned snapshots as JSON Lines in YYYY/MM/DD folders."""
    archive = RawArchive(spark, args.raw)
    days = archive.require(args.day)
    dated.write_dated_folders(archive.pages(days), args.root, days)


def run_discover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register existing YYYY/MM/DD folders in the catalog without moving them."""
    dated.register_dated_folders(spark, args.root, f"{args.table}_dated")


def run_unneeded(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the obsolete files of the tables under a folder as JSON Lines. Nothing is deleted."""
    for entry in unneeded_files(spark, args.root, args.keep):
        print(json.dumps(entry._asdict()))


def run_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact raw date partitions into columnar files."""
    upkeep.compact(
        RawArchive(spark, args.raw),
        upkeep.columnar_archive(spark, args.compacted),
        args.day,
    )


def run_expire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Expire old snapshots from the raw archive, and print the folders that can now be deleted."""
    archive = RawArchive(spark, args.raw)
    upkeep.expire(_build_catalog(archive, args), args.retention)
    print(*archive.unused_folders(), sep="\n")


def run_search(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the card browser's search results as JSON Lines."""
    serving = ServingTable(spark, args.serving, "cards")
    cards = (
        serving.read()
        if args.term is None
        else browser.search(serving, args.term, args.literal)
    )
    results = browser.take_unordered_hits(cards)
    for row in results.select(browser.as_json(F.struct(*SERVING_COLUMNS))).collect():
        print(row[0])


_COMMANDS = {
    "daily": (run_daily, ["--lake", "--table", "--format", *_FETCH_OPTIONS]),
    "extract": (run_extract, ["--raw", *_FETCH_OPTIONS]),
    "fetch": (
        run_fetch,
        ["--runs", "--landing", "--recorded", "--page-cap", "--connections"],
    ),
    "watch": (run_watch, ["--runs", "--responses", "--root", "--timeout"]),
    "import": (run_import, ["--source", "--feed", "--raw"]),
    "register": (run_register, ["--raw", "--catalog", "--columnar", "--day"]),
    "clean": (run_clean, ["--raw", "--final", "--format", "--day"]),
    "backfill": (run_backfill, ["--raw", "--final", "--format"]),
    "export": (run_export, ["--final", "--format", "--serving", "--table", "--day"]),
    "load": (
        run_load,
        ["--final", "--format", "--url", "--table", "--connections", "--day"],
    ),
    "publish": (run_publish, ["--raw", "--audited", "--table", "--day"]),
    "restore": (run_restore, ["--audited", "--table", "--feed", "--to"]),
    "warehouse": (run_warehouse, ["--raw", "--warehouse", "--day"]),
    "unnest": (run_unnest, ["--responses", "--warehouse"]),
    "infer": (run_infer, ["--responses", "--root"]),
    "date-folders": (run_date_folders, ["--raw", "--root", "--day"]),
    "discover": (run_discover, ["--root", "--table"]),
    "unneeded": (run_unneeded, ["--root", "--keep"]),
    "compact": (run_compact, ["--raw", "--compacted", "--day"]),
    "expire": (run_expire, ["--raw", "--catalog", "--columnar", "--retention"]),
    "search": (run_search, ["--serving", "--term", "--literal"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cardlake")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    args.command(SparkSession.getActiveSession() or build_session(), args)


def _load_runs_and_responses(spark: SparkSession, args: argparse.Namespace) -> tuple:
    runs = spark.read.schema(SCHEMAS["fetch_runs"]).parquet(args.runs)
    if not args.live:
        return runs, spark.read.schema(SCHEMAS["api_responses"]).parquet(args.responses)
    selected_runs = (
        runs if args.day is None else runs.filter(F.col("run_date").isin(args.day))
    )
    response_log = paging.response_log_table(spark, args.responses)
    paging.fetch_and_land_runs(
        response_log,
        selected_runs,
        page_cap=args.page_cap,
        connections=args.connections,
        by_number=args.by_number,
    )
    return runs, response_log.read(args.day).drop("run_date")


def _build_catalog(archive: RawArchive, args: argparse.Namespace) -> CardCatalog:
    return CardCatalog(
        archive,
        args.catalog,
        args.columnar and upkeep.columnar_archive(archive.spark, args.columnar),
    )


def _require_snapshot(result: extract.ExtractResult) -> None:
    if not result.days:
        raise SystemExit(f"No snapshot was stored; {result.failures} runs failed.")


def _require_export(report: export.ExportReport) -> None:
    if report.exported is None:
        raise SystemExit("No snapshot was exported; the table is as it was.")
